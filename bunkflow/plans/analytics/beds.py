"""Bed eligibility and assignment, room and hostel occupancy, and hostel, client and room timelines."""

import heapq
from collections.abc import Iterator
from datetime import date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    dayofmonth,
    desc,
    explode,
    greatest,
    isnotnull,
    lag,
    last_day,
    least,
    lit,
    max_by,
    min_by,
    months_between,
    pmod,
    row_number,
    sequence,
    struct,
    trunc,
    unix_date,
    when,
    zeroifnull,
)

from bunkflow.defaults import CALENDAR_END, CALENDAR_START, NOW
from bunkflow.functions.dates import has_nights
from bunkflow.functions.rules import GENDERS, MIXED, room_allows_gender
from bunkflow.operators.joins import join_small_table, join_parent
from bunkflow.operators.ordered import with_group_row_number
from bunkflow.operators.parallel import run_in_parallel
from bunkflow.operators.skew import split_off_large_groups
from bunkflow.operators.spans import (
    clip_spans,
    explode_nights,
    count_concurrent_spans,
    with_run_start,
    remove_overlaps,
)
from bunkflow.sources.tables import Source, open_tables

# Number of salt buckets per room type when joining beds.
_BED_BUCKETS = 1024


def eligible_seats(spark: SparkSession, source: Source) -> DataFrame:
    """List the eligible beds for each distinct gender value in the clients table.

    Mixed rooms accept any value, including null and misspelled genders. Male and Female rooms accept only that gender.
    """
    tables = open_tables(spark, source)
    allowed_types = array_compact(
        array(lit(MIXED), when(col("gender").isin(*GENDERS), col("gender")))
    )
    # Room type has only three values. Salt it into thousands of join keys, replicating the few gender rows per bucket.
    eligibility = (
        tables.clients.select("gender")
        .distinct()
        .withColumn("type_of_gender", explode(allowed_types))
        .withColumn("lane", explode(sequence(lit(0), lit(_BED_BUCKETS - 1))))
    )
    salt = pmod(F.hash("seat_id"), lit(_BED_BUCKETS))
    beds = join_parent(tables.seats, tables.rooms, "room_id").withColumn("lane", salt)
    return beds.join(eligibility, ["type_of_gender", "lane"]).select(
        "gender", "seat_id", "room_id"
    )


def free_seats_for_dates(
    spark: SparkSession,
    source: Source,
    arrival: date = date(2025, 6, 20),
    departure: date = date(2025, 6, 23),
) -> DataFrame:
    """Count eligible and available beds for a date range, and find the lowest available price, per hostel and gender.

    A reservation blocks one bed. A stay has no bed id, so it blocks the whole room, as in the hostel documents.
    """
    tables = open_tables(spark, source)
    overlaps_trip = (
        has_nights() & (col("start_date") < departure) & (col("end_date") > arrival)
    )
    reserved = (
        tables.reservations.filter(overlaps_trip)
        .select("seat_id", lit(True).alias("reserved"))
        .distinct()
    )
    occupied = (
        tables.stays.filter(overlaps_trip)
        .select("room_id", lit(True).alias("occupied"))
        .distinct()
    )
    bed_counts = (
        join_parent(tables.seats, reserved, "seat_id", "left")
        .groupBy("room_id")
        .agg(
            count("*").alias("beds"),
            count_if(col("reserved").isNull()).alias("unreserved"),
        )
    )
    rooms = join_parent(
        bed_counts.join(tables.rooms, "room_id"), occupied, "room_id", "left"
    ).fillna(False, "occupied")
    exploded_gender = explode(lit(list(GENDERS)))
    free_beds = when(~col("occupied"), col("unreserved"))
    availability = (
        join_small_table(rooms, tables.comforts, "comfort_id", "left")
        .withColumn("gender", exploded_gender)
        .filter(room_allows_gender(col("gender")))
        .groupBy("hostel_id", "gender")
        .agg(
            F.sum("beds").alias("suitable_seats"),
            zeroifnull(F.sum(free_beds)).alias("free_seats"),
            F.min(when(free_beds > 0, col("comfort_price"))).alias("lowest_price"),
        )
    )
    spine = tables.hostels.select("hostel_id", exploded_gender.alias("gender"))
    return spine.join(availability, ["hostel_id", "gender"], "left").fillna(
        0, ["suitable_seats", "free_seats"]
    )


def monthly_occupancy(
    spark: SparkSession,
    source: Source,
    first_night: date = CALENDAR_START,
    last_night: date = CALENDAR_END,
) -> DataFrame:
    """Compute guest nights, peak guest count and bed occupancy rate per hostel and month.

    `occupancy` is null for a hostel without seat rows, and above 1 for an overbooked one.
    """
    tables = open_tables(spark, source)
    hostel_rooms = join_parent(
        tables.rooms, tables.hostels, "hostel_id", "left_semi"
    ).select("room_id", "hostel_id")
    stays = join_parent(tables.stays, hostel_rooms, "room_id")
    clipped = clip_spans(stays, first_night, last_night + timedelta(days=1))
    first_month = trunc("start_date", "month")
    max_month_offset = months_between(
        trunc(date_sub("end_date", 1), "month"), first_month
    ).cast("int")
    nights_in_month = datediff(
        least("end_date", add_months("month_start", 1)),
        greatest("start_date", "month_start"),
    )
    monthly_stats = (
        count_concurrent_spans(clipped, ["hostel_id"])
        .withColumn("month", explode(sequence(lit(0), max_month_offset)))
        .withColumn("month_start", add_months(first_month, col("month")))
        .groupBy("hostel_id", "month_start")
        .agg(
            F.sum(col("headcount") * nights_in_month).alias("guest_nights"),
            F.max("headcount").alias("peak_guests"),
        )
    )
    beds = (
        join_parent(tables.seats, tables.rooms, "room_id")
        .groupBy("hostel_id")
        .agg(count("*").alias("seat_count"))
    )
    bed_nights = col("seat_count") * dayofmonth(last_day("month_start"))
    return (
        monthly_stats.join(beds, "hostel_id", "left")
        .withColumn("occupancy", col("guest_nights") / bed_nights)
        .fillna(0, "seat_count")
    )


def assign_seats_to_stays(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each stay the lowest available bed id in its room, or null if the room is full.

    Stays are processed by start date, then id. A bed becomes available again on its guest's departure date.

    Each assignment depends on earlier ones, so a room must be processed sequentially. Since a room cannot admit more
    guests per day than it has beds, excess daily arrivals in hot rooms are filtered out first. This bounds the rows to
    process by the room's bed count times its days of history, regardless of how many stays reference it.
    """
    tables = open_tables(spark, source)
    seats = tables.seats.filter(isnotnull("room_id"))
    bed_counts = seats.groupBy("room_id").agg(count("*").alias("beds"))
    stays = tables.stays.filter(isnotnull("room_id") & has_nights()).drop("client_id")
    (candidates, overflow), numbered_seats = run_in_parallel(
        spark,
        lambda: _split_overflow_stays(stays, bed_counts),
        lambda: with_group_row_number(seats, "bed", ["room_id"], ["seat_id"]),
    )
    assigned = join_parent(
        _assign_beds_first_fit(candidates, bed_counts),
        numbered_seats,
        ["room_id", "bed"],
        "left",
    )
    return assigned.unionByName(overflow, allowMissingColumns=True).select(
        "accommodation_id", "room_id", "seat_id"
    )


def _split_overflow_stays(
    stays: DataFrame, bed_counts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split stays into assignment candidates and overflow: a hot room's daily arrivals beyond its bed count."""
    regular_stays, hot_stays = split_off_large_groups(stays, ["room_id"])
    if hot_stays is None:
        return regular_stays, stays.filter(lit(False))
    ranked = with_group_row_number(
        hot_stays, "place", ["room_id", "start_date"], ["accommodation_id"]
    )
    arrivals = join_parent(
        ranked, bed_counts, "room_id", "left", origin=hot_stays
    ).fillna(0, "beds")
    within_capacity = col("place") <= col("beds")
    return regular_stays.union(
        arrivals.filter(within_capacity).select(stays.columns)
    ), arrivals.filter(~within_capacity)


def _assign_beds_first_fit(stays: DataFrame, bed_counts: DataFrame) -> DataFrame:
    """Assign each stay the lowest free `bed` number, from 1 to its room's `beds`. Only used beds are held in memory."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def assign_beds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_room = None
        capacity = 0
        vacated = []
        occupied = []
        for batch in batches:
            assigned = []
            for room, room_beds, start, end in zip(
                *(column.to_numpy().tolist() for column in batch.columns[1:])
            ):
                if room != current_room:
                    current_room = room
                    capacity = room_beds
                    vacated = []
                    occupied = []
                while occupied and occupied[0][0] <= start:
                    heapq.heappush(vacated, heapq.heappop(occupied)[1])
                bed = None
                if len(occupied) < capacity and start < end:
                    bed = heapq.heappop(vacated) if vacated else len(occupied) + 1
                    heapq.heappush(occupied, (end, bed))
                assigned.append(bed)
            yield batch.select(["accommodation_id", "room_id"]).append_column(
                "bed", pa.array(assigned, pa.int64())
            )

    # Union each room's bed count as a header row sorted before its stays, to avoid a join.
    epoch_day_cols = {"start": unix_date("start_date"), "end": unix_date("end_date")}
    return (
        stays.withColumns(epoch_day_cols)
        .unionByName(bed_counts, allowMissingColumns=True)
        .select("accommodation_id", "room_id", "beds", *epoch_day_cols)
        .fillna(0, ["beds", *epoch_day_cols])
        .repartition("room_id")
        .sortWithinPartitions("room_id", desc("beds"), "start", "accommodation_id")
        .mapInArrow(assign_beds, "accommodation_id bigint, room_id bigint, bed bigint")
        .filter(isnotnull("accommodation_id"))
    )


def front_desk_sheet(
    spark: SparkSession, source: Source, now: datetime = NOW, days: int = 14
) -> DataFrame:
    """Count daily arrivals, departures, guests and reserved beds per hostel for `days` days starting today.

    Includes only stays and reservations of at least one night. A double-booked bed counts once per night.
    """
    tables = open_tables(spark, source)
    start = now.date()
    end = now.date() + timedelta(days=days)
    hostel_rooms = join_parent(
        tables.rooms, tables.hostels, "hostel_id", "left_semi"
    ).select("room_id", "hostel_id")
    stays_in_range = join_parent(tables.stays, hostel_rooms, "room_id").filter(
        has_nights() & (col("end_date") >= start) & (col("start_date") < end)
    )
    # A stay is reported up to and including its departure date.
    spans = stays_in_range.select(
        "hostel_id",
        "start_date",
        col("start_date").alias("arrives"),
        col("end_date").alias("leaves"),
    )
    stay_days = explode_nights(
        clip_spans(spans.withColumn("end_date", date_add("leaves", 1)), start, end),
        "day",
    )
    bed_nights = explode_nights(
        remove_overlaps(clip_spans(tables.reservations, start, end), ["seat_id"]), "day"
    )
    # Each bed has at most one row per day here, so only a room with very many beds can be a hot key.
    bed_nights_with_room = bed_nights.join(tables.seats, "seat_id")
    reserved_nights = join_parent(
        bed_nights_with_room, hostel_rooms, "room_id", origin=tables.seats
    )
    date_spine = explode_nights(
        tables.hostels.withColumns({"start_date": lit(start), "end_date": lit(end)}),
        "day",
    )
    return (
        stay_days.unionByName(reserved_nights, allowMissingColumns=True)
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy("hostel_id", "day")
        .agg(
            count_if(col("day") == col("arrives")).alias("arrivals"),
            count_if(col("day") == col("leaves")).alias("departures"),
            count_if(col("day") < col("leaves")).alias("guests"),
            count("seat_id").alias("reserved_seats"),
        )
    )


def client_trips(
    spark: SparkSession, source: Source, max_gap_nights: int = 2
) -> DataFrame:
    """Sessionize each client's stays into trips, starting a new trip after a gap longer than `max_gap_nights`.

    Each trip includes the hostels of its first and last arrival (lowest id breaks ties) and the days since the previous
    trip. Includes only stays of at least one night in a known hostel.
    """
    tables = open_tables(spark, source)
    hostel_rooms = join_parent(
        tables.rooms, tables.hostels, "hostel_id", "left_semi"
    ).select("room_id", "hostel_id")
    daily_arrivals = (
        join_parent(tables.stays, hostel_rooms, "room_id")
        .filter(isnotnull("client_id") & has_nights())
        .groupBy("client_id", "start_date")
        .agg(
            F.max("end_date").alias("leaves"),
            count("*").alias("stays"),
            F.min("hostel_id").alias("hostel_id"),
        )
    )
    client_window = Window.partitionBy("client_id").orderBy("start_date")
    trips = (
        with_run_start(
            daily_arrivals.withColumn(
                "end_date", date_add("leaves", max_gap_nights + 1)
            ),
            ["client_id"],
        )
        .groupBy("client_id", "run_start")
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("leaves").alias("end_date"),
            F.sum("stays").alias("stay_count"),
            min_by("hostel_id", "start_date").alias("first_hostel_id"),
            max_by("hostel_id", "start_date").alias("last_hostel_id"),
        )
    )
    return trips.select(
        "client_id",
        row_number().over(client_window).alias("trip_number"),
        *trips.columns[2:],
        datediff("start_date", lag("end_date").over(client_window)).alias(
            "days_since_last_trip"
        ),
    )


def room_vacancies(
    spark: SparkSession, source: Source, now: datetime = NOW, days: int = 365
) -> DataFrame:
    """Count each room's vacant nights and find its longest vacancy in the `days` days before today.

    `longest_from` is the first night of the longest vacancy (earliest on ties), or null if the room was never vacant.
    """
    tables = open_tables(spark, source)
    start = now.date() - timedelta(days=days)
    end = now.date()
    occupied_spans = remove_overlaps(clip_spans(tables.stays, start, end), ["room_id"])
    # A gap ends when the next occupied span starts. A sentinel row at the period's end closes each room's final gap.
    sentinels = tables.rooms.select("room_id", lit(end).alias("start_date"))
    gap_start = coalesce(
        lag("end_date").over(Window.partitionBy("room_id").orderBy("start_date")),
        lit(start),
    )
    gap_nights = datediff("start_date", "empty_from")
    vacancies = (
        occupied_spans.unionByName(sentinels, allowMissingColumns=True)
        .withColumn("empty_from", gap_start)
        .groupBy("room_id")
        .agg(
            F.sum(gap_nights).alias("vacant_nights"),
            F.max(gap_nights).alias("longest_vacancy"),
            min_by(
                "empty_from", when(gap_nights > 0, struct(-gap_nights, "empty_from"))
            ).alias("longest_from"),
        )
    )
    return tables.rooms.select("room_id", "hostel_id").join(vacancies, "room_id")
