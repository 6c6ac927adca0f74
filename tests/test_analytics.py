import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from bunkflow.operators import skew
from bunkflow.plans.analytics import beds, guests, services, sql
from bunkflow.sources.store import Store
from tests import brute_force
from tests.building import day, make_minimal_tables
from tests.comparing import (
    assert_matches_sql,
    to_multiset,
    job_name,
    run_sql,
    read_source_rows,
    to_tuples,
)


@pytest.mark.parametrize(
    "job, query",
    [
        (beds.eligible_seats, sql.ELIGIBLE_SEATS),
        (beds.free_seats_for_dates, sql.FREE_SEATS),
        (beds.monthly_occupancy, sql.MONTHLY_OCCUPANCY),
        (guests.client_lifetime_value, sql.LIFETIME_VALUES),
        (guests.cohort_retention, sql.COHORT_RETENTION),
        (guests.reservation_conversion_rates, sql.CONVERSION_RATES),
        (services.top_services_per_hostel, sql.TOP_SERVICES),
        (services.service_bundles, sql.SERVICE_BUNDLES),
        (guests.approx_frequent_clients, sql.FREQUENT_CLIENTS),
        (guests.roommate_pairs, sql.ROOMMATE_PAIRS),
        (services.prices_to_renew, sql.PRICES_TO_RENEW),
        (beds.front_desk_sheet, sql.DESK_SHEET),
        (beds.client_trips, sql.TRIPS),
        (beds.room_vacancies, sql.ROOM_VACANCIES),
    ],
    ids=job_name,
)
def test_matches_sql(spark, on_each_source, job, query):
    on_each_source(lambda source: assert_matches_sql(job(spark, source), source, query))


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("busy_above", [3, skew.HOT_KEY_ROWS])
def test_seat_assignment_matches_sequential_reference(
    spark, on_each_source, configure, monkeypatch, busy_above
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", busy_above)
    monkeypatch.setattr(skew, "HOT_PARTITION_SHARE", 0)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})

    def check(source):
        stays, seats = (
            to_tuples(run_sql(source, f"FROM {table}"))
            for table in ("accommodation", "seat")
        )
        assert to_multiset(beds.assign_seats_to_stays(spark, source)) == to_multiset(
            brute_force.assign_seats(stays, seats)
        )

    on_each_source(check)


def test_unassigned_stay_does_not_block_later_assignments(spark, make_source):
    periods = [(0, 2), (0, 5), (1, 9), (2, 3), (5, 6)]
    stays = [
        (n, None, 1, day(start), day(end)) for n, (start, end) in enumerate(periods)
    ]
    assignments_df = beds.assign_seats_to_stays(
        spark, make_source(accommodation=stays, seat=[(30, 1), (20, 1)])
    )
    assert [seat_id for *_, seat_id in sorted(to_tuples(assignments_df))] == [
        20,
        30,
        None,
        20,
        20,
    ]


def test_front_desk_sheet_includes_departures_and_counts_distinct_beds(
    spark, make_source
):
    stays = [
        (1, 1, 1, day(-3), day(0)),
        (2, 1, 1, day(0), day(1)),
        (3, 1, 1, day(1), day(1)),
    ]
    bookings = [(1, 5, day(-1), day(2)), (2, 5, day(1), day(2)), (1, 6, day(1), day(2))]
    source = make_source(
        **make_minimal_tables(accommodation=stays, reservation=bookings)
    )
    sheet_df = beds.front_desk_sheet(spark, source, days=3).drop("hostel_id")
    assert sorted(to_tuples(sheet_df)) == [
        (day(0), 1, 1, 1, 1),
        (day(1), 0, 1, 0, 2),
        (day(2), 0, 0, 0, 0),
    ]


def test_trips_merge_stays_at_most_two_nights_apart(spark, make_source):
    periods = [(0, 9), (1, 2), (11, 12), (15, 16)]
    stays = [(n, 1, 1, day(start), day(end)) for n, (start, end) in enumerate(periods)]
    trips_df = beds.client_trips(
        spark, make_source(**make_minimal_tables(accommodation=stays))
    )
    assert sorted(to_tuples(trips_df)) == [
        (1, 1, day(0), day(12), 3, 1, 1, None),
        (1, 2, day(15), day(16), 1, 1, 1, 3),
    ]


def test_vacancies_for_unused_full_and_partly_used_rooms(spark, make_source):
    rooms = [(n, None, None, None, None) for n in (1, 2, 3)]
    source = make_source(
        rooms=rooms,
        accommodation=[(1, 1, 2, day(-99), day(99)), (2, 1, 3, day(-6), day(-4))],
    )
    vacancies_df = beds.room_vacancies(spark, source, days=10).drop("hostel_id")
    assert sorted(to_tuples(vacancies_df)) == [
        (1, 10, 10, day(-10)),
        (2, 0, 0, None),
        (3, 8, 4, day(-10)),
    ]


def test_roommate_groups_match_connected_components(spark, on_each_source):
    def check(source):
        pairs = [pair[:2] for pair in to_tuples(run_sql(source, sql.ROOMMATE_PAIRS))]
        assert to_multiset(guests.roommate_groups(spark, source)) == to_multiset(
            brute_force.components(pairs)
        )

    on_each_source(check)


def test_duplicate_card_clusters_match_connected_components(spark, on_each_source):
    def check(source):
        cards = read_source_rows(source, "client_registration_card")
        ids_by_match_key = defaultdict(list)
        for card in cards:
            phone_digits = re.sub(
                "[^0-9]", "", re.split("[xX]", card["phone"] or "")[0]
            )
            name_tokens = tuple(
                token for token in (card["full_name"] or "").lower().split(" ") if token
            )
            if len(phone_digits) >= 7:
                ids_by_match_key[phone_digits].append(card["id"])
            if name_tokens and card["employee_id"] is not None:
                ids_by_match_key[name_tokens, card["employee_id"]].append(card["id"])
        components = brute_force.components(
            pair for ids in ids_by_match_key.values() for pair in combinations(ids, 2)
        )
        expected = {card["id"]: (card["id"], card["id"], 1) for card in cards} | {
            row[0]: row for row in components
        }
        assert to_multiset(guests.duplicate_client_cards(spark, source)) == to_multiset(
            list(expected.values())
        )

    on_each_source(check)


def test_hostel_scores_match_exact_page_rank(spark, on_each_source):
    def check(source):
        moves = to_tuples(run_sql(source, sql.HOSTEL_MOVES))
        ranked = to_tuples(guests.hostel_flow_rank(spark, source))
        exact = brute_force.page_rank(
            [hostel["id"] for hostel in read_source_rows(source, "hostel")], moves
        )
        assert {hostel_id: score for hostel_id, _, _, score in ranked} == pytest.approx(
            exact, abs=1e-9
        )
        for hostel_id, moves_in, moves_out, _ in ranked:
            assert moves_in == sum(
                count for _, destination, count in moves if destination == hostel_id
            )
            assert moves_out == sum(
                count for origin, _, count in moves if origin == hostel_id
            )

    on_each_source(check)


def test_includes_bundle_exactly_at_min_support(spark, make_source):
    line_items = (
        [(1, stay_id, 1) for stay_id in range(1400)]
        + [(2, stay_id, 1) for stay_id in range(7)]
        + [(3, n, 1) for n in range(6)]
    )
    catalogue = [
        (1, "Bar", None, None),
        (2, " SPA", None, None),
        (3, "Gym", None, None),
    ]
    bundles_df = services.service_bundles(
        spark, make_source(service=catalogue, service_accommodation=line_items)
    )
    assert to_tuples(bundles_df) == [(("bar", "spa"), 7, 0.005)]


def test_approx_distinct_guests_is_within_tolerance(spark, on_each_source):
    def check(source):
        exact = {
            row[:4]: row[4]
            for row in to_tuples(run_sql(source, sql.EXACT_DISTINCT_GUESTS))
        }
        estimated = {
            row[:4]: row[4]
            for row in to_tuples(guests.approx_distinct_guests(spark, source))
        }
        assert estimated == pytest.approx(exact, rel=0.15, abs=3)
        n_within_tolerance = sum(
            abs(estimated[group] - count) <= max(1, 0.05 * count)
            for group, count in exact.items()
        )
        assert n_within_tolerance >= 0.95 * len(exact)

    on_each_source(check)


def test_stored_sketches_roll_up_over_year_range(spark, make_source, target):
    stays = [
        (n, n % 50 + 10 * (n % 3), 1, day(-365 * (n % 3)), None) for n in range(300)
    ]
    source = make_source(
        hostel=[(1, None, None)], rooms=[(1, None, None, None, 1)], accommodation=stays
    )
    guests.approx_distinct_guests(spark, source, target)
    recent_sketches_df = (
        Store(spark, target).table("guest_sketches").read().filter(col("year") >= 2024)
    )
    assert to_tuples(
        guests.roll_up_guests(recent_sketches_df).filter(col("grain") == "all")
    ) == [("all", None, None, 200, 60)]


def test_approx_bill_quantiles_are_observed_values_within_rank_tolerance(
    spark, on_each_source
):
    def check(source):
        bills_by_group = {
            (comfort, year): bills
            for comfort, year, bills in to_tuples(run_sql(source, sql.SORTED_BILLS))
        }
        estimated = to_tuples(guests.approx_bill_quantiles(spark, source))
        assert {row[:2]: row[2] for row in estimated} == {
            group: len(bills) for group, bills in bills_by_group.items()
        }
        for comfort, year, count, *values in estimated:
            for quantile, value in zip((0.5, 0.9, 0.99), values, strict=True):
                lower_rank = bisect_left(bills_by_group[comfort, year], value)
                upper_rank = bisect_right(bills_by_group[comfort, year], value)
                assert (
                    lower_rank < upper_rank
                    and lower_rank / count <= quantile + 0.01
                    and upper_rank / count >= quantile - 0.01
                )

    on_each_source(check)
