"""Detect conflicting stays and reservations. A check-out and a check-in on the same day do not conflict."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_sub,
    desc,
    explode,
    lag,
    lead,
    lit,
    when,
    zeroifnull,
)

from bunkflow.functions.dates import has_nights
from bunkflow.operators.joins import join_small_table, join_parent
from bunkflow.operators.spans import (
    count_enclosed,
    count_concurrent_spans,
    remove_overlaps,
)
from bunkflow.sources.folders import materialize
from bunkflow.sources.tables import Source, open_tables

_BED_AND_DATES = ["seat_id", "start_date", "end_date"]


def overbooked_rooms(spark: SparkSession, source: Source) -> DataFrame:
    """Find each run of consecutive nights on which a room had more stays than its `number_of_seats`."""
    tables = open_tables(spark, source)
    periods = count_concurrent_spans(tables.stays, ["room_id"]).join(
        tables.rooms, "room_id"
    )
    periods = periods.filter(col("headcount") > col("number_of_seats"))
    room_window = Window.partitionBy("room_id").orderBy("start_date")
    is_run_start = ~col("start_date").eqNullSafe(lag("end_date").over(room_window))
    return (
        periods.withColumn("opened", when(is_run_start, col("start_date")))
        .withColumn("first_night", F.max("opened").over(room_window))
        .groupBy("room_id", "first_night")
        .agg(
            date_sub(F.max("end_date"), 1).alias("last_night"),
            F.max("headcount").alias("peak_guests"),
            F.max("number_of_seats").alias("number_of_seats"),
        )
    )


def duplicate_stays(spark: SparkSession, source: Source) -> DataFrame:
    """Find stays that duplicate another stay's client, room and dates under a new id, causing a double charge.

    `original_id` is the lowest id in the duplicate group, and `overcharge` is the room price, if known.
    """
    tables = open_tables(spark, source)
    dedup_keys = ["client_id", "room_id", "start_date", "end_date"]
    duplicate_groups = (
        tables.stays.dropna()
        .groupBy(dedup_keys)
        .agg(
            F.min("accommodation_id").alias("original_id"), count("*").alias("entries")
        )
        .filter(col("entries") > 1)
    )
    # Materialize the groups so Spark knows their size. The result is usually small, which avoids reshuffling the stays.
    matched_stays = join_parent(tables.stays, materialize(duplicate_groups), dedup_keys)
    duplicates = matched_stays.filter(col("accommodation_id") > col("original_id"))
    with_rooms = join_parent(
        duplicates, tables.rooms, "room_id", "left", origin=tables.stays
    )
    return join_small_table(with_rooms, tables.comforts, "comfort_id", "left").select(
        "accommodation_id",
        "original_id",
        *dedup_keys,
        col("comfort_price").alias("overcharge")
    )


def double_booked_seats(spark: SparkSession, source: Source) -> DataFrame:
    """Find reservations that overlap another client's reservation for the same bed.

    Returns one row per distinct reservation, with the number of conflicting clients (`rival_clients`) and the first
    conflicting night (`first_clash`).

    Avoids a pairwise self-join, so the cost stays linear for beds with many reservations. Each client's reservations
    for a bed are trimmed to disjoint intervals. Running totals count the intervals that overlap a reservation, as well
    as the gaps between one client's intervals, which are subtracted so that each client is counted once.
    """
    bookings = open_tables(spark, source).reservations.filter(has_nights())
    intervals = remove_overlaps(bookings, ["seat_id", "client_id"])
    next_start = lead("start_date").over(
        Window.partitionBy("seat_id", "client_id").orderBy("start_date")
    )
    intervals = materialize(intervals.withColumn("next_start", next_start))
    timeline = _build_bed_timeline(intervals, bookings)

    start_stats = timeline.select(
        "seat_id", col("day").alias("start_date"), "ended_so_far", "first_clash"
    )
    end_stats = timeline.select(
        "seat_id", col("day").alias("end_date"), "begun_earlier"
    )
    conflicts = join_parent(bookings, start_stats, ["seat_id", "start_date"])
    conflicts = materialize(
        conflicts.filter(col("first_clash") < col("end_date")).distinct()
    )
    gaps = (
        intervals.select("seat_id", "end_date", "next_start")
        .dropna()
        .toDF("seat_id", "start_date", "end_date")
    )
    counts = join_parent(conflicts, end_stats, ["seat_id", "end_date"])
    counts = join_parent(
        counts,
        count_enclosed(conflicts, gaps, ["seat_id"]),
        _BED_AND_DATES,
        "left",
        conflicts,
    )
    client_count = col("begun_earlier") - col("ended_so_far") - zeroifnull("enclosed")
    return counts.select(
        *bookings.columns, (client_count - 1).alias("rival_clients"), "first_clash"
    )


def _build_bed_timeline(intervals: DataFrame, bookings: DataFrame) -> DataFrame:
    """Return running interval counts and the next double-booked night per bed and booking start or end date."""
    starts = intervals.select(
        "seat_id", col("start_date").alias("day"), lit(1).alias("begun")
    )
    ends = intervals.select(
        "seat_id", col("end_date").alias("day"), lit(1).alias("ended")
    )
    lookup_days = bookings.select(
        "seat_id", explode(array("start_date", "end_date")).alias("day")
    )
    days = starts.unionByName(ends, allowMissingColumns=True).unionByName(
        lookup_days, allowMissingColumns=True
    )
    bed_window = Window.partitionBy("seat_id")
    cumulative = bed_window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    reverse_cumulative = bed_window.orderBy(desc("day")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    conflict_night = when(col("begun_so_far") - col("ended_so_far") > 1, col("day"))
    return materialize(
        days.groupBy("seat_id", "day")
        .agg(count("begun").alias("begun"), count("ended").alias("ended"))
        .withColumns(
            {
                "begun_so_far": F.sum("begun").over(cumulative),
                "ended_so_far": F.sum("ended").over(cumulative),
            }
        )
        .select(
            "seat_id",
            "day",
            "ended_so_far",
            (col("begun_so_far") - col("begun")).alias("begun_earlier"),
            F.min(conflict_night).over(reverse_cumulative).alias("first_clash"),
        )
    )
