import json
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from bunkflow.operators import skew
from bunkflow.operators.parallel import run_in_parallel
from bunkflow.plans.bookings import rebooking, sql
from bunkflow.plans.bookings.admission import admit_booking_requests
from bunkflow.plans.bookings.linking import link_reservations_to_stays
from bunkflow.plans.bookings.rebooking import rebook_reservations
from bunkflow.sources.tables import Tables, open_tables
from tests import brute_force
from tests.building import TODAY, day, make_minimal_tables, make_request
from tests.comparing import (
    assert_matches_sql,
    to_multiset,
    job_name,
    read_source_rows,
    to_tuples,
)

CARDS_TABLE = "client_registration_card"


def read_rows_by_id(source: str, table: str) -> dict[int, dict]:
    return {row["id"]: row for row in read_source_rows(source, table)}


def map_seats_to_rooms(source: str) -> dict[int, dict]:
    rooms = read_rows_by_id(source, "rooms")
    return {
        seat["id"]: rooms[seat["room_id"]]
        for seat in read_source_rows(source, "seat")
        if seat["room_id"] in rooms
    }


def is_gender_compatible(room: dict, client: dict) -> bool:
    return room["type_of_gender"] == "Mixed" or room["type_of_gender"] == client[
        "gender"
    ] in ("Male", "Female")


@pytest.fixture
def crowded(make_source, monkeypatch, many_partitions) -> str:
    """Build a skewed source with a few heavily booked clients and seats, all treated as hot keys."""
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 3)
    monkeypatch.setattr(skew, "HOT_PARTITION_SHARE", 0)
    rng = random.Random(3)

    def make_random_booking():
        start = rng.randint(-2, 40)
        return (
            rng.randint(1, 4),
            rng.choice([1, rng.randint(1, 24)]),
            day(start),
            day(start + rng.randint(-1, 4)),
        )

    def make_random_request(request_id):
        client_id, seat_id, *dates = make_random_booking()
        verb = rng.choices(["POST", "PUT", "DELETE"], [8, 2, 1])[0]
        payload = json.dumps(
            dict(zip(("start_date", "end_date"), map(str, dates), strict=True))
        )
        return make_request(
            request_id,
            verb,
            "reservation",
            payload,
            rng.randint(0, 99),
            client_id=client_id,
            seat_id=seat_id,
        )

    tables = make_minimal_tables(
        rooms=[
            (n, gender, 6, 1, 1)
            for n, gender in enumerate(["Male", "Female", "Mixed", "mixed"])
        ],
        seat=[(n, (n + 1) % 4) for n in range(1, 25)],
        client_registration_card=[
            (n, None, None, g, 1)
            for n, g in enumerate(["Male", "Female", "Mixed", None], 1)
        ],
        reservation=[make_random_booking() for _ in range(400)]
        + [(1, 1, day(3), day(9))] * 30,
        accommodation=[
            (n, rng.randint(1, 4), rng.randint(0, 3), day(rng.randrange(13) * 3), None)
            for n in range(350)
        ],
        api_request=[make_random_request(n) for n in range(900)],
    )
    return make_source(**tables)


def max_matching_size(candidate_stays: list[list[int]]) -> int:
    """Return the size of a maximum bipartite matching of bookings to stays, using augmenting paths."""
    booking_by_stay = {}

    def try_augment(booking: int, visited: set) -> bool:
        for stay_id in candidate_stays[booking]:
            if stay_id not in visited:
                visited.add(stay_id)
                if stay_id not in booking_by_stay or try_augment(
                    booking_by_stay[stay_id], visited
                ):
                    booking_by_stay[stay_id] = booking
                    return True
        return False

    return sum(try_augment(booking, set()) for booking in range(len(candidate_stays)))


def check_links(spark, source: str) -> Counter:
    rows = to_tuples(link_reservations_to_stays(spark, source))
    arrivals_by_client = defaultdict(list)
    room_id_by_seat = {
        seat["id"]: seat["room_id"] for seat in read_source_rows(source, "seat")
    }
    for stay_id, client_id, room_id, start, _ in (
        row.values() for row in read_source_rows(source, "accommodation")
    ):
        arrivals_by_client[client_id] += [(stay_id, room_id, start)] if start else []
    link_counts = Counter(row[4] for row in rows if row[4] is not None)
    same_room_candidates = []
    for client_id, seat_id, start, end, stay_id, *link in rows:
        candidates = {
            candidate_id: [
                room_id is not None and room_id == room_id_by_seat.get(seat_id),
                (arrival - start).days,
            ]
            for candidate_id, room_id, arrival in arrivals_by_client[client_id]
            if start and end and start <= arrival <= end
        }
        assert (
            link == [None, None] and candidates.keys() <= link_counts.keys()
            if stay_id is None
            else link == candidates[stay_id]
        )
        same_room_candidates.append(
            [
                candidate_id
                for candidate_id, (is_same_room, _) in candidates.items()
                if is_same_room
            ]
        )
    assert to_multiset([row[:4] for row in rows]) == to_multiset(
        read_source_rows(source, "reservation")
    ) and set(link_counts.values()) <= {1}
    assert sum(row[5] is True for row in rows) == max_matching_size(
        same_room_candidates
    )
    return to_multiset(rows)


def check_admissions(spark, source: str) -> set[str]:
    clients = read_rows_by_id(source, CARDS_TABLE)
    room_by_seat = map_seats_to_rooms(source)
    bookings_by_seat = defaultdict(list)
    expected = []
    for client_id, seat_id, *dates in (
        row.values() for row in read_source_rows(source, "reservation")
    ):
        bookings_by_seat[seat_id] += [(client_id, *dates)] if all(dates) else []
    for request, body in brute_force.parse_ordered_requests(
        read_source_rows(source, "api_request"), "reservation"
    ):
        client_id, seat_id = request["client_id"], request["seat_id"]
        if request["verb"] == "DELETE":
            bookings_by_seat[seat_id] = [
                booking
                for booking in bookings_by_seat[seat_id]
                if booking[0] != client_id
            ]
        elif request["verb"] == "PUT" and "start_date" in (body or {}):
            bookings_by_seat[seat_id] = [
                (owner_id, start - timedelta(owner_id == client_id), end)
                for owner_id, start, end in bookings_by_seat[seat_id]
            ]
        elif request["verb"] == "POST" and None not in (client_id, seat_id, body):
            start, end = (
                brute_force.cast_value(body.get(field), "date")
                for field in ("start_date", "end_date")
            )
            if not (start and end and 1 <= (end - start).days <= 90):
                decision = "bad_dates"
            elif client_id not in clients or seat_id not in room_by_seat:
                decision = "unknown_reference"
            elif not is_gender_compatible(room_by_seat[seat_id], clients[client_id]):
                decision = "wrong_gender"
            elif any(
                max(start, booked_start) < min(end, booked_end)
                for _, booked_start, booked_end in bookings_by_seat[seat_id]
            ):
                decision = "taken"
            else:
                decision = "accepted"
                bookings_by_seat[seat_id].append((client_id, start, end))
            expected.append(
                (request["request_id"], client_id, seat_id, start, end, decision)
            )
    assert to_multiset(admit_booking_requests(spark, source)) == to_multiset(expected)
    return {row[-1] for row in expected}


def check_rebooking(spark, source: str) -> Counter:
    clients = read_rows_by_id(source, CARDS_TABLE)
    hostels = read_rows_by_id(source, "hostel")
    room_by_seat = {
        seat_id: room
        for seat_id, room in map_seats_to_rooms(source).items()
        if room["hostel_id"] in hostels
    }
    rows = to_tuples(rebook_reservations(spark, source))
    bookings_by_seat = defaultdict(list)
    distinct_bookings = set(to_multiset(read_source_rows(source, "reservation")))
    active_bookings = [
        (c, s, start, end)
        for c, s, start, end in distinct_bookings
        if c in clients
        and s in room_by_seat
        and start
        and end
        and end > max(start, TODAY)
    ]
    assert to_multiset([row[:4] for row in rows]) == to_multiset(active_bookings)

    def can_assign(candidate_seat_id, client_id, seat_id, start, end) -> bool:
        is_free = all(
            end <= booked_start or booked_end <= start
            for booked_start, booked_end in bookings_by_seat[candidate_seat_id]
        )
        return (
            is_free
            and room_by_seat[candidate_seat_id]["hostel_id"]
            == room_by_seat[seat_id]["hostel_id"]
            and is_gender_compatible(
                room_by_seat[candidate_seat_id], clients[client_id]
            )
        )

    for *booking, keeps_seat, final_seat_id in sorted(
        rows, key=lambda row: (row[2], row[0], row[3])
    ):
        assert keeps_seat == can_assign(booking[1], *booking) and (
            final_seat_id == booking[1] or not keeps_seat
        )
        bookings_by_seat[booking[1]] += [booking[2:]] * keeps_seat
    for *booking, _, final_seat_id in (
        row for row in rows if not row[4] and row[5] is not None
    ):
        assert can_assign(final_seat_id, *booking)
        bookings_by_seat[final_seat_id].append(booking[2:])
    assert not any(
        can_assign(candidate_seat_id, *row[:4])
        for row in rows
        if row[5] is None
        for candidate_seat_id in room_by_seat
    )
    return to_multiset(rows)


@pytest.mark.parametrize("check", [check_links, check_admissions, check_rebooking])
def test_invariants_hold_on_every_source(spark, on_each_source, check):
    on_each_source(lambda source: check(spark, source))


@pytest.mark.parametrize(
    "job, query",
    [
        (admit_booking_requests, sql.ADMISSION_DECISIONS),
        (rebook_reservations, sql.KEPT_BOOKINGS),
    ],
    ids=job_name,
)
def test_matches_sql(spark, on_each_source, job, query):
    on_each_source(
        lambda source: assert_matches_sql(
            job(spark, source).drop("final_seat_id"), source, query
        )
    )


def test_admissions_match_reference_with_hot_seat_keys(spark, crowded):
    assert check_admissions(spark, crowded) == {
        "bad_dates",
        "wrong_gender",
        "taken",
        "accepted",
    }


@pytest.mark.parametrize(
    "job, check",
    [(link_reservations_to_stays, check_links), (rebook_reservations, check_rebooking)],
)
def test_result_is_valid_and_order_independent_with_hot_keys_and_many_seat_buckets(
    spark, crowded, monkeypatch, job, check
):
    monkeypatch.setattr(rebooking, "BEDS_PER_WING", 6)
    tables = open_tables(spark, crowded)
    repartitioned = Tables(lambda name: tables[name].repartition(3))
    expected, actual = run_in_parallel(
        spark,
        lambda: check(spark, crowded),
        lambda: to_multiset(job(spark, repartitioned)),
    )
    assert (
        expected == actual
        and len({(row[5] is None, row[4] is True, row[5] is True) for row in expected})
        == 3
    )
