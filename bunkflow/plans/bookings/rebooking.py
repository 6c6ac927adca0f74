"""Reassign reservations whose bed is double-booked or incompatible with the guest's gender."""

from collections import defaultdict
from collections.abc import Iterator
from datetime import datetime
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    explode,
    get,
    lead,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    unix_date,
    when,
    xxhash64,
)

from bunkflow.defaults import NOW
from bunkflow.functions.dates import has_nights
from bunkflow.functions.rules import GENDERS, MIXED, room_allows_gender
from bunkflow.operators.joins import join_small_table, join_parent, lookup_parents
from bunkflow.operators.ordered import with_group_row_number
from bunkflow.operators.sweeps import sweep_groups
from bunkflow.sources.folders import materialize
from bunkflow.sources.tables import Source, Tables, open_tables

# A hostel's beds are hashed into buckets ("wings") of roughly this size, each processed by its own task.
BEDS_PER_WING = 4096

_BOOKING_COLUMNS = ["client_id", "seat_id", "start_date", "end_date"]
_REQUIREMENT_COLUMNS = ["hostel_id", "gender", "start_date", "end_date"]
_WING_KEY = ["hostel_id", "wing"]

# Sentinel epoch days for unbounded intervals, outside the range of all dates.
_NO_START, _NO_END = -(1 << 31), (1 << 31) - 1


def rebook_reservations(
    spark: SparkSession, source: Source, now: datetime = NOW
) -> DataFrame:
    """Assign each active reservation a conflict-free, gender-compatible bed in its hostel, if one is available.

    Bookings are ordered by start date, client and end date. A booking is `kept` if its bed is compatible and it does
    not overlap a previously kept booking for that bed. Any other booking moves to a compatible free bed for its whole
    duration, preferring single-gender rooms and then the bed whose next booking starts soonest. `final_seat_id` is null
    only if no such bed remains after all assignments. Reservations are deduplicated, those with a missing client, bed,
    room or hostel are excluded, and stays are ignored.
    """
    tables = open_tables(spark, source)
    bookings = materialize(
        _with_kept_flag(materialize(_get_active_bookings(tables, now)))
    )
    kept = bookings.filter(col("kept"))
    displaced = bookings.filter(~col("kept"))
    rooms = join_small_table(
        tables.rooms, displaced.select("hostel_id").distinct(), "hostel_id", "left_semi"
    )
    beds = materialize(
        join_parent(tables.seats, rooms, "room_id").select(
            "seat_id", "hostel_id", "type_of_gender"
        )
    )
    assignments = bookings.join(
        _reassign_displaced(displaced.drop("kept"), kept, beds),
        _BOOKING_COLUMNS,
        "left",
    )
    final_seat = when(col("kept"), col("seat_id")).otherwise(col("final_seat_id"))
    return assignments.select(
        *_BOOKING_COLUMNS, "kept", final_seat.alias("final_seat_id")
    )


def _get_active_bookings(tables: Tables, now: datetime) -> DataFrame:
    """Return active bookings with their hostel and a gender compatibility flag, `suits`.

    Any `gender` that only Mixed rooms accept is normalized to Mixed.
    """
    df = tables.reservations.filter(
        has_nights() & (col("end_date") > now.date())
    ).distinct()
    df = lookup_parents(df, tables.clients.select("client_id", "gender"), "client_id")
    df = lookup_parents(df, tables.seats, "seat_id")
    df = lookup_parents(df, tables.rooms, "room_id")
    df = lookup_parents(df, tables.hostels.select("hostel_id"), "hostel_id")
    gender = when(col("gender").isin(*GENDERS), col("gender")).otherwise(MIXED)
    return df.select(
        *_BOOKING_COLUMNS,
        "hostel_id",
        gender.alias("gender"),
        room_allows_gender(gender).alias("suits")
    )


def _with_kept_flag(bookings: DataFrame) -> DataFrame:
    """Add a `kept` flag marking the bookings that keep their original bed.

    Only the first booking per bed and start date can be kept, so even a heavily skewed bed has at most one candidate
    per day.
    """
    first_booking = F.min(struct("client_id", "end_date")).alias("first")
    first_per_day = (
        bookings.filter(col("suits"))
        .groupBy("seat_id", "start_date")
        .agg(first_booking)
    )
    candidates = first_per_day.select("seat_id", "start_date", "first.*")
    schema = "client_id bigint, start_date date, end_date date"
    kept = sweep_groups(
        candidates, ["seat_id"], ["start_date"], _keep_non_overlapping, schema
    ).withColumn("kept", lit(True))
    return (
        bookings.drop("suits")
        .join(kept, _BOOKING_COLUMNS, "left")
        .fillna(False, "kept")
    )


def _keep_non_overlapping(bookings: Iterator[tuple]) -> Iterator[tuple]:
    free_from = _NO_START
    for booking in bookings:
        if booking.start_date >= free_from:
            free_from = booking.end_date
            yield booking.client_id, booking.start_date, booking.end_date


def _reassign_displaced(
    displaced: DataFrame, kept: DataFrame, beds: DataFrame
) -> DataFrame:
    """Return the displaced bookings that can be reassigned, with the new bed in `final_seat_id`.

    Each booking is first hashed to one wing of its hostel. In hostels with multiple wings, unassigned bookings are
    retried in a wing that still has availability, until no such wing remains.
    """
    bed_count = count("*")
    hostel_sizes = beds.groupBy("hostel_id").agg(
        bed_count.alias("beds"), ceil(bed_count / BEDS_PER_WING).alias("wings")
    )
    beds = materialize(
        join_parent(beds, hostel_sizes, "hostel_id").withColumn(
            "wing", _hash_bucket(col("wings"), "seat_id")
        )
    )
    # Cap bookings with the same requirements at the hostel's bed count, since no more than that can be assigned.
    ranked = join_parent(
        with_group_row_number(
            displaced, "place", _REQUIREMENT_COLUMNS, ["client_id", "seat_id"]
        ),
        hostel_sizes,
        "hostel_id",
    )
    waiting = ranked.filter(col("place") <= col("beds")).select(
        *displaced.columns, "wings"
    )
    waiting = materialize(
        waiting.withColumn("wing", _hash_bucket(col("wings"), *_BOOKING_COLUMNS))
    )

    booked_intervals = kept.select("seat_id", "start_date", "end_date")
    pass_results = []
    free_intervals = _find_free_intervals(beds, booked_intervals)
    order_by = ["start_date", "end_date", "client_id", "seat_id", "free_from"]
    while True:
        events = free_intervals.unionByName(
            waiting.drop("wings"), allowMissingColumns=True
        )
        schema = "client_id bigint, seat_id bigint, start_date date, end_date date, final_seat_id bigint"
        pass_results.append(
            materialize(
                sweep_groups(events, _WING_KEY, order_by, _assign_best_fit, schema)
            )
        )
        waiting = materialize(
            waiting.filter(col("wings") > 1)
            .join(pass_results[-1], _BOOKING_COLUMNS, "left_anti")
            .drop("wing")
        )
        if waiting.isEmpty():
            return reduce(DataFrame.union, pass_results).drop(*_WING_KEY)
        booked_intervals = booked_intervals.union(
            pass_results[-1].select("final_seat_id", "start_date", "end_date")
        )
        free_intervals = materialize(
            _find_free_intervals(beds.filter(col("wings") > 1), booked_intervals)
        )
        waiting = materialize(
            _route_to_available_wing(waiting, free_intervals, attempt=len(pass_results))
        )


def _hash_bucket(choices: Column, *hash_columns: Column | str) -> Column:
    return pmod(xxhash64(*hash_columns), choices)


def _find_free_intervals(beds: DataFrame, booked_intervals: DataFrame) -> DataFrame:
    """Return the gaps around each bed's bookings as [`free_from`, `free_until`) intervals in epoch days."""
    start, end = (
        unix_date(column).alias(column) for column in ("start_date", "end_date")
    )
    with_sentinels = booked_intervals.select("seat_id", start, end).union(
        beds.select("seat_id", lit(_NO_START), lit(_NO_START))
    )
    next_start = lead("start_date", default=_NO_END).over(
        Window.partitionBy("seat_id").orderBy("start_date")
    )
    gaps = with_sentinels.select(
        "seat_id", col("end_date").alias("free_from"), next_start.alias("free_until")
    )
    bed_attributes = beds.select("seat_id", *_WING_KEY, "type_of_gender")
    return gaps.filter(col("free_from") < col("free_until")).join(
        bed_attributes, "seat_id"
    )


def _route_to_available_wing(
    waiting: DataFrame, free_intervals: DataFrame, attempt: int
) -> DataFrame:
    """Assign each waiting booking a `wing` with a compatible free bed, dropping bookings that have none."""
    exploded_wing = explode(sequence(lit(0), col("wings") - 1))
    requirements = (
        waiting.select(*_REQUIREMENT_COLUMNS, "wings")
        .distinct()
        .withColumn("wing", exploded_wing)
    )
    availability = free_intervals.groupBy(
        *_WING_KEY, "type_of_gender", "free_from"
    ).agg(F.max("free_until").alias("free_until"))
    is_free = (col("free_from") <= unix_date("start_date")) & (
        unix_date("end_date") <= col("free_until")
    )
    matches = requirements.join(availability, _WING_KEY).filter(
        is_free & room_allows_gender(col("gender"))
    )
    candidate_wings = matches.groupBy(_REQUIREMENT_COLUMNS).agg(
        sort_array(collect_set("wing")).alias("choices")
    )
    wing = get(
        "choices",
        _hash_bucket(size("choices"), lit(attempt), *_BOOKING_COLUMNS).cast("int"),
    )
    return (
        join_parent(waiting, candidate_wings, _REQUIREMENT_COLUMNS)
        .withColumn("wing", wing)
        .drop("choices")
    )


def _assign_best_fit(events: Iterator[tuple]) -> Iterator[tuple]:
    """Assign each booking in one wing to the best-fitting free interval.

    `events` must contain the free intervals first, followed by the bookings in start date order.
    """
    intervals_by_gender, interval_arrays = defaultdict(list), None
    for event in events:
        if event.start_date is None:
            intervals_by_gender[event.type_of_gender].append(
                (event.seat_id, event.free_from, event.free_until)
            )
            continue
        if interval_arrays is None:
            interval_arrays = {
                gender: np.array(intervals_by_gender[gender], np.int64).reshape(-1, 3).T
                for gender in (*GENDERS, MIXED)
            }
        for seat_ids, starts, ends in (
            interval_arrays[gender] for gender in dict.fromkeys([event.gender, MIXED])
        ):
            candidate_indices = np.flatnonzero(
                (starts <= event.start_date) & (event.end_date <= ends)
            )
            if len(candidate_indices):
                best_index = candidate_indices[ends[candidate_indices].argmin()]
                # Bookings are sorted by start date, so this sweep can discard the free time before this booking.
                starts[best_index] = event.end_date
                yield event.client_id, event.seat_id, event.start_date, event.end_date, int(
                    seat_ids[best_index]
                )
                break
