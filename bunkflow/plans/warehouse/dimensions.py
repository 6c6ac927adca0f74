"""Build the rows of the eight dimension tables.

The source has no creation dates, so a row's effective date is the start of its earliest related stay, or today if there
is none. Strings are truncated to the warehouse column widths, and nulls are preserved.
"""

from collections.abc import Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_format,
    date_from_unix_date,
    dayofmonth,
    dayofyear,
    lit,
    month,
    quarter,
    unix_date,
    weekday,
    weekofyear,
    when,
    year,
)

from bunkflow.defaults import CALENDAR_END, CALENDAR_START, HOLIDAYS
from bunkflow.functions.dates import is_active_at, date_key, day_number
from bunkflow.functions.text import truncate_column
from bunkflow.operators.joins import join_small_table, join_parent
from bunkflow.operators.keys import hash_id_to_key, with_key_and_details
from bunkflow.plans.warehouse.model import WAREHOUSE_MODEL, Warehouse
from bunkflow.sources.tables import Tables

# Widths of the warehouse's string columns. Truncating to one character maps both Male and Mixed rooms to "M".
COLUMN_WIDTHS = {
    "full_name": 100,
    "name": 100,
    "city": 50,
    "type": 50,
    "phone": 20,
    "gender": 1,
    "type_of_gender": 1,
}


class Calendar(NamedTuple):
    """The inclusive date range and the holidays of the date dimension."""

    first_day: date = CALENDAR_START
    last_day: date = CALENDAR_END
    holidays: Sequence[date] = HOLIDAYS


def build_date_rows(
    spark: SparkSession, calendar: Calendar = Calendar(), also: Sequence[int] = ()
) -> DataFrame:
    """Build one row per day, extending the range to cover the day numbers in `also`. Uses ISO weeks; Monday is 1."""
    day = col("full_date")
    bounds = [day_number(calendar.first_day), day_number(calendar.last_day), *also]
    days = spark.range(min(bounds), max(bounds) + 1, numPartitions=1)
    return days.select(
        date_from_unix_date(col("id").cast("int")).alias("full_date")
    ).select(
        date_key(day).alias("date_key"),
        day,
        (weekday(day) + 1).cast("tinyint").alias("day_of_week"),
        date_format(day, "EEEE").alias("day_name"),
        dayofmonth(day).cast("tinyint").alias("day_of_month"),
        dayofyear(day).cast("smallint").alias("day_of_year"),
        weekofyear(day).cast("tinyint").alias("week_of_year"),
        date_format(day, "MMMM").alias("month_name"),
        month(day).cast("tinyint").alias("month_of_year"),
        quarter(day).cast("tinyint").alias("quarter"),
        year(day).cast("smallint").alias("year"),
        (weekday(day) >= 5).alias("is_weekend"),
        unix_date(day)
        .isin(list(map(day_number, calendar.holidays)))
        .alias("is_holiday"),
    )


def build_client_rows(tables: Tables, now: datetime) -> DataFrame:
    """Build the initial SCD Type 2 version of every client card."""
    # Use sequential surrogate keys, since only these guarantee unused keys for later versions of a row.
    keyed_df = with_key_and_details(
        tables.clients,
        "client_key",
        ["client_id"],
        _get_earliest_dates(tables.stays, "client_id"),
    )
    df = _fill_missing_effective_date(keyed_df, now)
    return _conform_dimension(
        "dim_client",
        df.withColumns(
            {"registration_date": col("effective_date"), "version_number": lit(1)}
        ),
    )


def build_employee_rows(tables: Tables, now: datetime) -> DataFrame:
    """Build employee rows, effective from their earliest client's date. Age is a year difference ignoring birthdays."""
    clients = _with_effective_date(
        tables.clients, tables.stays, "client_id", now
    ).withColumnRenamed("effective_date", "start_date")
    df = _with_effective_date(tables.employees, clients, "employee_id", now)
    return _conform_dimension(
        "dim_employee", df.withColumn("age", now.year - year("date_of_birth"))
    )


def build_hostel_rows(tables: Tables, now: datetime) -> DataFrame:
    """Build one row per hostel, effective from the first stay in any of its rooms."""
    first_stay_dates = tables.stays.groupBy("room_id").agg(
        F.min("start_date").alias("start_date")
    )
    used_rooms = tables.rooms.join(first_stay_dates, "room_id")
    return _conform_dimension(
        "dim_hostel", _with_effective_date(tables.hostels, used_rooms, "hostel_id", now)
    )


def build_comfort_rows(tables: Tables, now: datetime) -> DataFrame:
    """Build one row per comfort class, effective from the first stay in a room of that class."""
    comfort_classes = tables["comfortt"].withColumnRenamed("id", "comfort_id")
    first_stay_dates = tables.stays.groupBy("room_id").agg(
        F.min("start_date").alias("start_date")
    )
    used_rooms = tables.rooms.join(first_stay_dates, "room_id")
    return _conform_dimension(
        "dim_comfort",
        _with_effective_date(comfort_classes, used_rooms, "comfort_id", now),
    )


def build_room_rows(tables: Tables, warehouse: Warehouse) -> DataFrame:
    """Build rows for rooms whose hostel and comfort class are in the warehouse, using the hostel's effective date."""
    rooms = join_parent(
        tables.rooms, warehouse.keys("dim_hostel", "effective_date"), "hostel_id"
    )
    return _conform_dimension(
        "dim_room", join_small_table(rooms, warehouse.keys("dim_comfort"), "comfort_id")
    )


def seat_rows(tables: Tables, warehouse: Warehouse, now: datetime) -> DataFrame:
    """Build rows for beds whose room is in the warehouse, using the room's effective date.

    Only an active reservation marks a bed as busy; a stay does not.
    """
    busy_seats = (
        tables.reservations.filter(is_active_at(now))
        .select("seat_id", lit(True).alias("busy"))
        .distinct()
    )
    seats = join_parent(tables.seats, busy_seats, "seat_id", "left").fillna(
        False, "busy"
    )
    df = join_parent(
        seats,
        warehouse.keys("dim_room", "effective_date"),
        "room_id",
        origin=tables.seats,
    )
    return _conform_dimension(
        "dim_seat", df.withColumn("status", when(col("busy"), "busy").otherwise("free"))
    )


def build_service_rows(
    tables: Tables, warehouse: Warehouse, now: datetime
) -> DataFrame:
    """Build rows for services whose hostel is in the warehouse, effective from their first use.

    As in the source system, `price` holds the id of the price row. The actual amount is in `resolved_price`.
    """
    usages = join_parent(tables.service_lines, tables.stays, "accommodation_id")
    services = join_small_table(
        tables.services,
        tables.prices.select("price_id", "unit_price"),
        "price_id",
        "left",
    )
    services = join_parent(services, warehouse.keys("dim_hostel"), "hostel_id")
    renamed_df = services.withColumnsRenamed(
        {"price_id": "price", "unit_price": "resolved_price"}
    )
    return _conform_dimension(
        "dim_service", _with_effective_date(renamed_df, usages, "service_id", now)
    )


def _with_effective_date(
    df: DataFrame, events: DataFrame, key: str, now: datetime
) -> DataFrame:
    """Add `effective_date` as the earliest `start_date` of each row's events, defaulting to today."""
    return _fill_missing_effective_date(
        df.join(_get_earliest_dates(events, key), key, "left"), now
    )


def _get_earliest_dates(events: DataFrame, key: str) -> DataFrame:
    return events.groupBy(key).agg(F.min("start_date").alias("effective_date"))


def _fill_missing_effective_date(df: DataFrame, now: datetime) -> DataFrame:
    return df.withColumn("effective_date", coalesce("effective_date", lit(now.date())))


def _conform_dimension(name: str, df: DataFrame) -> DataFrame:
    """Conform rows to a dimension's schema and mark them as current, with no expiration date.

    Rows of a versioned dimension must already have surrogate keys.
    """
    key, *columns = WAREHOUSE_MODEL[name].columns
    current_df = df.withColumns(
        {"current_flag": lit(True), "expiration_date": lit(None).cast("date")}
    )
    projection = (
        (
            truncate_column(column, COLUMN_WIDTHS[column])
            if column in COLUMN_WIDTHS
            else column
        )
        for column in columns
    )
    return current_df.select(
        (
            key
            if WAREHOUSE_MODEL[name].has_versions
            else hash_id_to_key(columns[0]).alias(key)
        ),
        *projection
    )
