"""Replay logged booking requests, accepting or rejecting each as a validating service would."""

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from bunkflow.functions.rules import NIGHTS_PER_BOOKING, room_allows_gender
from bunkflow.operators.joins import join_small_table, join_parent, lookup_parents
from bunkflow.operators.ordered import with_preceding_aggregates
from bunkflow.operators.spans import remove_overlaps
from bunkflow.operators.sweeps import sweep_groups
from bunkflow.plans.requests.parsing import (
    REQUEST_ORDER,
    parse_changes,
    filter_valid_requests,
)
from bunkflow.sources.folders import materialize
from bunkflow.sources.tables import Source, Tables, open_tables

_KEY_COLUMNS = ["client_id", "seat_id"]
_DATE_COLUMNS = ["start_date", "end_date"]


def admit_booking_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Replay booking requests in order, accepting each only if the guest is eligible and the bed is available.

    All existing reservations start out active. A DELETE cancels those for its client and bed, and a date change moves
    their start dates one day earlier without validation. The `decision` for a POST is the first match among:
    `bad_dates` unless it covers 1 to 90 nights; `unknown_reference` if its client, bed or room is missing;
    `wrong_gender`; `taken` if it overlaps an active booking, even the guest's own; otherwise `accepted`, which makes
    the booking active. Stays are ignored.

    Each decision depends on earlier decisions for the same bed. Availability only decreases between cancellations, so
    only the first POST for a given date range in that interval can be accepted. The sweep processes just those POSTs
    and the changes that can affect a booking.
    """
    tables = open_tables(spark, source)
    parsed = filter_valid_requests(parse_changes(tables.requests, "reservation"))
    requests = materialize(
        parsed.select(*REQUEST_ORDER, "verb", *_KEY_COLUMNS, *_DATE_COLUMNS)
    )
    posts = materialize(
        _with_refusal_reason(requests.filter(col("verb") == "POST"), tables)
    )
    valid_posts = posts.filter(isnull("refusal")).drop("refusal")

    requested_beds = valid_posts.select("seat_id").distinct()
    reservations = materialize(
        join_small_table(tables.reservations, requested_beds, "seat_id", "left_semi")
    )
    booking_keys = (
        reservations.select(_KEY_COLUMNS)
        .union(valid_posts.select(_KEY_COLUMNS))
        .distinct()
    )
    changes = materialize(
        join_parent(
            requests.filter(col("verb") != "POST"),
            booking_keys,
            _KEY_COLUMNS,
            "left_semi",
        )
    )
    events = _get_candidate_posts(valid_posts, changes).unionByName(changes)
    events = events.unionByName(
        _build_initial_state(reservations, changes), allowMissingColumns=True
    )
    accepted = sweep_groups(
        events, ["seat_id"], REQUEST_ORDER, _accept_bookings, "request_id bigint"
    )

    outcomes = posts.join(
        accepted.select("request_id", lit("accepted").alias("outcome")),
        "request_id",
        "left",
    )
    decision = coalesce("refusal", "outcome", lit("taken"))
    return outcomes.select(
        "request_id", *_KEY_COLUMNS, *_DATE_COLUMNS, decision.alias("decision")
    )


def _with_refusal_reason(posts: DataFrame, tables: Tables) -> DataFrame:
    """Add a `refusal` column with the first failed validation, or null. These checks ignore other bookings."""
    clients = tables.clients.select(
        "client_id", "gender", lit(True).alias("has_client")
    )
    rooms = tables.rooms.select(
        "room_id", "type_of_gender", lit(True).alias("has_room")
    )
    enriched = lookup_parents(posts, clients, "client_id", "left")
    enriched = lookup_parents(enriched, tables.seats, "seat_id", "left")
    enriched = lookup_parents(enriched, rooms, "room_id", "left")
    refusal = (
        when(
            ~zeroifnull(datediff("end_date", "start_date")).between(
                *NIGHTS_PER_BOOKING
            ),
            "bad_dates",
        )
        .when(isnull("has_client") | isnull("has_room"), "unknown_reference")
        .when(~room_allows_gender(col("gender")), "wrong_gender")
    )
    return enriched.select(*posts.columns, refusal.alias("refusal"))


def _get_candidate_posts(valid_posts: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the earliest POST per bed, date range and number of preceding cancellations for that bed."""
    is_cancellation = col("verb") == "DELETE"
    requests = valid_posts.unionByName(changes.filter(is_cancellation))
    with_counts = with_preceding_aggregates(
        requests,
        ["seat_id"],
        REQUEST_ORDER,
        cancellations=(F.sum, when(is_cancellation, 1)),
    )
    grouped_posts = with_counts.filter(~is_cancellation).groupBy(
        "verb", "seat_id", *_DATE_COLUMNS, "cancellations"
    )
    earliest_posts = grouped_posts.agg(
        F.min(struct(*REQUEST_ORDER, "client_id")).alias("first")
    )
    return earliest_posts.select("verb", "seat_id", *_DATE_COLUMNS, "first.*")


def _build_initial_state(reservations: DataFrame, changes: DataFrame) -> DataFrame:
    """Compact the existing reservations into the sweep's initial state.

    For each client and bed referenced by a change, keep the longest booking per start date. The rest are reduced to
    disjoint intervals per bed with a null client id.
    """
    changed_keys = changes.select(_KEY_COLUMNS).distinct()
    unchanged = remove_overlaps(
        join_parent(reservations, changed_keys, _KEY_COLUMNS, "left_anti"), ["seat_id"]
    )
    changed = join_parent(
        reservations.dropna(), changed_keys, _KEY_COLUMNS, "left_semi"
    ).groupBy(*_KEY_COLUMNS, "start_date")
    return changed.agg(F.max("end_date").alias("end_date")).unionByName(
        unchanged, allowMissingColumns=True
    )


def _accept_bookings(events: Iterator[tuple]) -> Iterator[tuple]:
    """Yield the ids of accepted POSTs for one bed. Events without a verb come first and seed the initial state."""
    bookings_by_client = defaultdict(list)
    starts = []
    ends = []

    def add_booking(client_id: int | None, start: int, end: int) -> None:
        bookings_by_client[client_id].append((start, end))
        if start < end:
            insort(starts, start)
            insort(ends, end)

    for event in events:
        if event.verb is None:
            add_booking(event.client_id, event.start_date, event.end_date)
        elif event.verb != "POST":
            for start, end in bookings_by_client.pop(event.client_id, []):
                if start < end:
                    del starts[bisect_left(starts, start)], ends[bisect_left(ends, end)]
                if event.verb == "PUT":
                    add_booking(event.client_id, start - 1, end)
        # The bed is available if every booking that starts before the requested end has ended by the requested start.
        elif bisect_left(starts, event.end_date) == bisect_right(
            ends, event.start_date
        ):
            add_booking(event.client_id, event.start_date, event.end_date)
            yield (event.request_id,)
