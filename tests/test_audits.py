import pytest
from pyspark.sql.functions import col

from bunkflow.plans.audits import conflicts, integrity, sql
from bunkflow.sources.schemas import OPERATIONAL_SPECS
from bunkflow.sources.store import Store
from tests.building import day, make_minimal_tables
from tests.comparing import (
    assert_matches_sql,
    to_multiset,
    job_name,
    read_source_rows,
    to_tuples,
)


@pytest.mark.parametrize(
    "job, query",
    [
        (integrity.audit_references, sql.FOREIGN_KEY_VIOLATIONS),
        (integrity.audit_booking_rules, sql.RULE_VIOLATIONS),
        (integrity.warehouse_dropped_stays, sql.DROPPED_STAYS),
        (integrity.reconcile_service_costs, sql.SERVICE_COST_COMPARISON),
        (conflicts.overbooked_rooms, sql.OVERBOOKED_RUNS),
        (conflicts.double_booked_seats, sql.CLASHING_RESERVATIONS),
        (conflicts.duplicate_stays, sql.REPEATED_STAYS),
        (integrity.quarantine_orphans, sql.ORPHAN_COUNTS),
    ],
    ids=job_name,
)
def test_matches_sql(spark, on_each_source, job, query):
    on_each_source(lambda source: assert_matches_sql(job(spark, source), source, query))


def test_expired_price_causes_three_way_cost_mismatch(spark, make_source):
    source = make_source(
        accommodation=[(1, None, None, None, None)],
        price=[(7, 600, day(-9), day(0))],
        service=[(1, "Bar", 7, None)],
        service_accommodation=[(1, 1, 2)],
    )
    assert to_tuples(integrity.reconcile_service_costs(spark, source)) == [
        (1, 14, 1200, 0, 1, False)
    ]


def test_overbooked_period_spans_same_day_turnover(spark, make_source):
    periods = [(0, 9), (1, 3), (3, 5), (4, 5), (6, 7)]
    stays = [
        (n, None, 1, day(start), day(end)) for n, (start, end) in enumerate(periods)
    ]
    overbooked_df = conflicts.overbooked_rooms(
        spark, make_source(rooms=[(1, None, 1, None, None)], accommodation=stays)
    )
    assert to_multiset(overbooked_df) == to_multiset(
        [(1, day(1), day(4), 3, 1), (1, day(6), day(6), 2, 1)]
    )


def test_double_booking_counts_distinct_clients_and_ignores_adjacent_reservations(
    spark, make_source
):
    periods = [
        (1, 0, 100),
        (2, 3, 4),
        (2, 4, 5),
        (2, 60, 61),
        (3, 100, 101),
        (1, 0, 100),
    ]
    source = make_source(
        reservation=[
            (client_id, 1, day(start), day(end)) for client_id, start, end in periods
        ]
    )
    conflicts_df = conflicts.double_booked_seats(spark, source).select(
        "client_id", "rival_clients", "first_clash"
    )
    assert to_multiset(conflicts_df) == to_multiset(
        [(1, 1, day(3)), (2, 1, day(3)), (2, 1, day(4)), (2, 1, day(60))]
    )


def test_quarantine_removes_all_orphans_without_data_loss(spark, odd, target):
    integrity.quarantine_orphans(spark, odd, target)
    assert (
        to_tuples(
            integrity.audit_references(spark, target).filter(col("orphan_count") > 0)
        )
        == []
    )
    store = Store(spark, target)
    for name in OPERATIONAL_SPECS:
        combined_df = (
            store.operational(name)
            .read()
            .union(store.table(f"{name}_orphans").read().drop("broken_link"))
        )
        assert to_multiset(combined_df) == to_multiset(
            read_source_rows(odd, name)
        ), name


def test_quarantine_cascades_from_missing_hostel_to_rooms_seats_and_reservations(
    spark, make_source, target
):
    source = make_source(
        **make_minimal_tables(hostel=[], reservation=[(1, 5, None, None)])
    )
    counts_df = (
        integrity.quarantine_orphans(spark, source, target)
        .filter(col("quarantined") > 0)
        .drop("kept")
    )
    assert dict(to_tuples(counts_df)) == {"rooms": 1, "seat": 2, "reservation": 1}
    assert to_tuples(Store(spark, target).table("reservation_orphans").read()) == [
        (1, 5, None, None, "seat_id")
    ]
