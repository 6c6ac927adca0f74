"""Link each reservation to the stay it converted into."""

import heapq
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    datediff,
    isnotnull,
    isnull,
    lit,
    when,
)

from bunkflow.operators.joins import join_parent
from bunkflow.operators.keys import number_duplicates, repeat_rows
from bunkflow.operators.ordered import with_group_row_number
from bunkflow.operators.parallel import run_in_parallel
from bunkflow.operators.sweeps import sweep_groups
from bunkflow.sources.folders import materialize
from bunkflow.sources.tables import Source, open_tables

_DATE_COLUMNS = ["start_date", "end_date"]
_LINK_RUNS_SCHEMA = "start_date date, end_date date, arrival date, bookings_before bigint, stays_before bigint, links bigint"


def link_reservations_to_stays(spark: SparkSession, source: Source) -> DataFrame:
    """Link each reservation to at most one stay, and each stay to at most one reservation.

    There is no foreign key between the two, and the warehouse lets one stay convert any number of bookings. Here, a
    stay matches a booking of the same client if it starts within the booked dates (inclusive). The first pass finds a
    maximum matching with stays in the booked bed's room; the second does the same for the remaining rows in any room.
    Duplicate reservations count as separate bookings, and the result does not depend on row order.

    Returns every reservation with the matched stay's `accommodation_id`, a `same_room` flag, and the arrival delay in
    `days_late`. All three are null for unmatched reservations.
    """
    tables = open_tables(spark, source)
    numbered = number_duplicates(tables.reservations, "copy")
    bookings = materialize(
        join_parent(
            numbered, tables.seats, "seat_id", "left", origin=tables.reservations
        )
    )
    stays = tables.stays.select(
        "accommodation_id", "client_id", "room_id", col("start_date").alias("arrival")
    )

    by_room = materialize(
        _match_bookings_to_stays(bookings, stays, ["client_id", "room_id"])
    )
    same_room = by_room.filter(isnotnull("accommodation_id")).withColumn(
        "same_room", lit(True)
    )
    unmatched_stays = materialize(
        stays.join(same_room, "accommodation_id", "left_anti")
    )
    by_client = _match_bookings_to_stays(
        by_room.filter(isnull("accommodation_id")).select(bookings.columns),
        unmatched_stays,
        ["client_id"],
    )
    linked = same_room.unionByName(
        by_client.withColumn("same_room", when(isnotnull("accommodation_id"), False))
    )
    days_late = datediff("arrival", "start_date").alias("days_late")
    return linked.select(
        *tables.reservations.columns, "accommodation_id", "same_room", days_late
    )


def _match_bookings_to_stays(
    bookings: DataFrame, stays: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all bookings, adding `accommodation_id` and `arrival` from a maximum matching with stays on `keys`.

    Bookings with the same dates are interchangeable, as are arrivals on the same day. The sweep runs on their counts
    only, so the work for even a heavily skewed client is bounded by the number of distinct dates. Individual rows are
    then paired by joining on rank.
    """
    is_eligible = coalesce(col("start_date") <= col("end_date"), lit(False))
    for key in keys:
        is_eligible &= isnotnull(key)
    eligible_bookings, stays = bookings.filter(is_eligible), stays.dropna(
        subset=[*keys, "arrival"]
    )
    booking_counts = eligible_bookings.groupBy(
        *keys, col("start_date").alias("day"), "end_date"
    ).agg(count("*").alias("n"))
    arrival_counts = stays.groupBy(*keys, col("arrival").alias("day")).agg(
        count("*").alias("n")
    )
    events = booking_counts.unionByName(arrival_counts, allowMissingColumns=True)
    order_by = ["day", asc_nulls_last("end_date")]
    link_runs, ranked_bookings, ranked_stays = run_in_parallel(
        bookings.sparkSession,
        lambda: materialize(
            sweep_groups(
                events, keys, order_by, _match_earliest_end_first, _LINK_RUNS_SCHEMA
            )
        ),
        lambda: with_group_row_number(
            eligible_bookings,
            "booking_rank",
            [*keys, *_DATE_COLUMNS],
            ["seat_id", "copy"],
        ),
        lambda: with_group_row_number(
            stays, "stay_rank", [*keys, "arrival"], ["accommodation_id"]
        ),
    )

    rank_columns = {
        f"{side}_rank": col(f"{side}s_before") + col("link")
        for side in ("booking", "stay")
    }
    stay_join_keys = [*keys, "arrival", "stay_rank"]
    booking_join_keys = [*keys, *_DATE_COLUMNS, "booking_rank"]
    links = (
        repeat_rows(link_runs, "links", "link")
        .withColumns(rank_columns)
        .join(ranked_stays, stay_join_keys)
    )
    linked = ranked_bookings.join(
        links.select(*booking_join_keys, "accommodation_id", "arrival"),
        booking_join_keys,
        "left",
    )
    return linked.drop("booking_rank").unionByName(
        bookings.filter(~is_eligible), allowMissingColumns=True
    )


def _match_earliest_end_first(events: Iterator[tuple]) -> Iterator[tuple]:
    """Match each day's arrivals to the open bookings that end first, giving a maximum matching (Glover, 1967)."""
    open_bookings = []
    for event in events:
        while open_bookings and open_bookings[0][0] < event.day:
            heapq.heappop(open_bookings)
        if event.end_date is not None:
            heapq.heappush(open_bookings, (event.end_date, event.day, 0, event.n))
            continue
        stays_matched = 0
        while open_bookings and stays_matched < event.n:
            end, start, bookings_matched, booking_count = heapq.heappop(open_bookings)
            link_count = min(booking_count - bookings_matched, event.n - stays_matched)
            yield start, end, event.day, bookings_matched, stays_matched, link_count
            stays_matched += link_count
            if bookings_matched + link_count < booking_count:
                heapq.heappush(
                    open_bookings,
                    (end, start, bookings_matched + link_count, booking_count),
                )
