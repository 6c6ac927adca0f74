"""Synthetic row generators for each table.

Each function maps numbered random draws to rows of one table, sampling foreign keys from `tables`. The draw number
becomes the row's id if the table has one. Draws with no eligible parent row are dropped. Capacity is not checked, so
bookings may overlap. Output is deterministic for a given seed, regardless of input order or partitioning.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_position,
    col,
    count,
    count_if,
    date_add,
    lit,
    when,
)

from bunkflow.functions.draws import RandomColumnGenerator
from bunkflow.functions.rules import GENDERS, MIXED, NIGHTS_PER_BOOKING, UNITS_PER_LINE
from bunkflow.operators.joins import join_parent
from bunkflow.operators.keys import repeat_rows
from bunkflow.operators.ordered import with_global_row_number
from bunkflow.operators.parallel import run_in_parallel
from bunkflow.operators.picks import join_random_parent
from bunkflow.plans.generation import vocabulary
from bunkflow.sources.tables import Tables

# Inclusive ranges.
EMPLOYEE_AGE_RANGE = (18, 65)
BEDS_PER_ROOM_RANGE = (1, 8)
PRICE_RANGE = (500, 5000)

BOOKING_HORIZON_DAYS = 30
HISTORY_YEARS = 30

# Mixed is ordered between the single-gender types so that each gender's eligible rooms form a contiguous range.
_ROOM_TYPES = (GENDERS[0], MIXED, GENDERS[1])


def employees(draws: DataFrame, rng: RandomColumnGenerator, today: date) -> DataFrame:
    min_age, max_age = EMPLOYEE_AGE_RANGE
    birth_date = rng.day_between(
        "birth",
        date_add(_add_years(today, -max_age - 1), 1),
        _add_years(today, -min_age),
    )
    return draws.select(
        col("draw").alias("id"),
        vocabulary.random_person_name(rng).alias("full_name"),
        birth_date.alias("date_of_birth"),
    )


def clients(draws: DataFrame, rng: RandomColumnGenerator, tables: Tables) -> DataFrame:
    return join_random_parent(
        draws, tables.employees.select("employee_id"), "employee_id", rng
    ).select(
        col("draw").alias("id"),
        vocabulary.random_person_name(rng).alias("full_name"),
        vocabulary.random_phone_number(rng).alias("phone"),
        rng.one_of("gender", GENDERS).alias("gender"),
        "employee_id",
    )


def hostels(draws: DataFrame, rng: RandomColumnGenerator) -> DataFrame:
    return draws.select(
        col("draw").alias("id"),
        vocabulary.city_name(rng).alias("city"),
        vocabulary.random_hostel_name(rng).alias("name"),
    )


def rooms(draws: DataFrame, rng: RandomColumnGenerator, tables: Tables) -> DataFrame:
    sampled_df = join_random_parent(
        draws, tables.comforts.select("comfort_id"), "comfort_id", rng
    )
    sampled_df = join_random_parent(
        sampled_df, tables.hostels.select("hostel_id"), "hostel_id", rng
    )
    return sampled_df.select(
        col("draw").alias("id"),
        rng.one_of("room type", _ROOM_TYPES).alias("type_of_gender"),
        rng.between("beds", *BEDS_PER_ROOM_RANGE).alias("number_of_seats"),
        col("comfort_id").alias("type_comfort"),
        "hostel_id",
    )


def seats(rooms_df: DataFrame, first_id: int) -> DataFrame:
    """Generate `number_of_seats` rows per room, with sequential ids starting at `first_id` in room id order."""
    beds = repeat_rows(
        rooms_df.select(col("id").alias("room_id"), "number_of_seats"),
        "number_of_seats",
        "bed",
    )
    indexed_beds = with_global_row_number(
        beds.select("room_id", "bed"), "position", ["room_id", "bed"]
    )
    return indexed_beds.select(
        (col("position") + (first_id - 1)).alias("id"), "room_id"
    )


def prices(draws: DataFrame, rng: RandomColumnGenerator, today: date) -> DataFrame:
    return draws.select(
        col("draw").alias("id"),
        rng.between("amount", *PRICE_RANGE).alias("price"),
        rng.day_between("start", _add_years(today, -1), lit(today)).alias("start_date"),
        rng.day_between("end", lit(today), _add_years(today, 1)).alias("end_date"),
    )


def services(draws: DataFrame, rng: RandomColumnGenerator, tables: Tables) -> DataFrame:
    sampled_df = join_random_parent(
        draws, tables.prices.select("price_id"), "price_id", rng
    )
    sampled_df = join_random_parent(
        sampled_df, tables.hostels.select("hostel_id"), "hostel_id", rng
    )
    name = rng.one_of("name", vocabulary.SERVICE_NAMES)
    return sampled_df.select(
        col("draw").alias("id"),
        name.alias("name"),
        col("price_id").alias("price_service"),
        "hostel_id",
    )


def reservations(
    draws: DataFrame, rng: RandomColumnGenerator, tables: Tables, today: date
) -> DataFrame:
    beds = join_parent(tables.seats, tables.rooms, "room_id")
    start = date_add(lit(today), rng.between("start", 0, BOOKING_HORIZON_DAYS))
    return _pick_guest_and_place(draws, rng, tables, beds, "seat_id").select(
        "client_id", "seat_id", *_random_date_range(start, rng)
    )


def stays(
    draws: DataFrame, rng: RandomColumnGenerator, tables: Tables, today: date
) -> DataFrame:
    start = rng.day_between("start", _add_years(today, -HISTORY_YEARS), lit(today))
    return _pick_guest_and_place(draws, rng, tables, tables.rooms, "room_id").select(
        col("draw").alias("accommodation_id"),
        "client_id",
        "room_id",
        *_random_date_range(start, rng)
    )


def service_lines(
    draws: DataFrame, rng: RandomColumnGenerator, tables: Tables
) -> DataFrame:
    """Generate service lines for random stays, each with a service sold by the stay's hostel."""
    # Sorting by hostel gives each hostel's services a contiguous range of positions.
    hostel_services = tables.services.select("hostel_id", "service_id").filter(
        col("hostel_id").isNotNull()
    )
    sampled_df, indexed_services = run_in_parallel(
        draws.sparkSession,
        lambda: join_random_parent(
            draws,
            tables.stays.select("accommodation_id", "room_id"),
            "accommodation_id",
            rng,
        ),
        lambda: with_global_row_number(
            hostel_services, "position", hostel_services.columns
        ),
    )
    ranges = indexed_services.groupBy("hostel_id").agg(
        F.min("position").alias("first"), count("*").alias("choices")
    )
    joined_df = join_parent(
        sampled_df,
        join_parent(tables.rooms, ranges, "hostel_id"),
        "room_id",
        origin=tables.stays,
    )
    lines = joined_df.withColumn(
        "position", col("first") + rng.below("service", col("choices"))
    )
    return join_parent(lines, indexed_services.drop("hostel_id"), "position").select(
        "service_id",
        "accommodation_id",
        rng.between("units", *UNITS_PER_LINE).alias("cnt"),
    )


def _pick_guest_and_place(
    draws: DataFrame,
    rng: RandomColumnGenerator,
    tables: Tables,
    places: DataFrame,
    id_column: str,
) -> DataFrame:
    """Sample a client for each draw, then a room or bed compatible with the client's gender.

    The join key is the global row number of the room or bed. Joining on gender would be skewed, with only three keys.
    """
    room_type_index = array_position(lit(list(_ROOM_TYPES)), col("type_of_gender"))
    valid_places = places.select(room_type_index.alias("section"), id_column).filter(
        col("section") > 0
    )
    sampled_clients, indexed_places = run_in_parallel(
        draws.sparkSession,
        lambda: join_random_parent(
            draws, tables.clients.select("client_id", "gender"), "client_id", rng
        ),
        lambda: with_global_row_number(valid_places, "position", valid_places.columns),
    )
    count_exprs = (count_if(col("section") == index) for index in (1, 2, 3))
    first_type_count, mixed_count, last_type_count = indexed_places.agg(
        *count_exprs
    ).first()

    gender = col("gender")
    range_start = when(gender == _ROOM_TYPES[0], 1).otherwise(first_type_count + 1)
    same_gender_count = (
        when(gender == _ROOM_TYPES[0], first_type_count)
        .when(gender == _ROOM_TYPES[2], last_type_count)
        .otherwise(0)
    )
    position = range_start + rng.below(
        id_column, same_gender_count.cast("bigint") + mixed_count
    )
    return sampled_clients.withColumn("position", position).join(
        indexed_places, "position"
    )


def _random_date_range(
    start: Column, rng: RandomColumnGenerator
) -> tuple[Column, Column]:
    return start.alias("start_date"), date_add(
        start, rng.between("nights", *NIGHTS_PER_BOOKING)
    ).alias("end_date")


def _add_years(today: date, years: int) -> Column:
    return add_months(lit(today), 12 * years)
