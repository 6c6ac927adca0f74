import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bunkflow.operators.parallel import parallel_map
from bunkflow.plans.tables import changes, operations, sql
from bunkflow.sources.schemas import MUTABLE_SPECS, SchemaError
from bunkflow.sources.store import Store
from tests import brute_force
from tests.building import day, make_request
from tests.comparing import (
    to_multiset,
    job_name,
    to_records,
    read_source_rows,
    to_tuples,
)


@pytest.mark.parametrize(
    "job, verb, tables",
    [
        (changes.append_rows, "POST", list(MUTABLE_SPECS)),
        (changes.delete_by_key, "DELETE", list(MUTABLE_SPECS)),
        (changes.shift_start_date, "PUT", ["reservation", "accommodation"]),
        (
            changes.update_by_key,
            "PUT",
            sorted(set(MUTABLE_SPECS) - {"reservation", "accommodation", "seat"}),
        ),
    ],
    ids=job_name,
)
def test_batch_changes_match_sequential_replay(spark, odd, target, job, verb, tables):
    requests = [
        request
        for request in read_source_rows(odd, "api_request")
        if request["verb"] == verb
    ]

    def check_table(table):
        job(spark, odd, target, table=table)
        expected = brute_force.replay_table(
            MUTABLE_SPECS[table], read_source_rows(odd, table), requests
        )
        assert to_multiset(Store(spark, target).table(table).read()) == expected, table

    parallel_map(spark, tables, check_table)


def test_every_table_is_listed_in_descending_order(spark, odd, many_partitions):
    def check_table(table):
        rows = to_records(operations.list_table_desc(spark, odd, table))
        keys = [[row[column] for column in MUTABLE_SPECS[table].key] for row in rows]
        assert keys == sorted(keys, reverse=True), table
        assert [row.pop("row_position") for row in rows] == list(
            range(1, len(rows) + 1)
        ), table
        assert to_multiset(rows) == to_multiset(read_source_rows(odd, table)), table

    parallel_map(spark, MUTABLE_SPECS, check_table)


def test_lookup_by_key_returns_matching_rows_for_every_table(spark, odd):
    requests_by_id = {
        request["request_id"]: request
        for request in read_source_rows(odd, "api_request")
        if request["verb"] == "GET"
    }

    def check_table(table):
        spec = MUTABLE_SPECS[table]
        expected = [
            (request_id, *row.values())
            for row in read_source_rows(odd, table)
            for request_id, request in requests_by_id.items()
            if request["entity"] == table
            and all(
                row[column] == request[spec.shared_name(column)] for column in spec.key
            )
        ]
        assert expected and to_multiset(
            operations.lookup_by_key(spark, odd, table)
        ) == to_multiset(expected), table

    parallel_map(spark, MUTABLE_SPECS, check_table)


def test_shift_start_date_shifts_duplicate_key_reservations_independently(
    spark, make_source
):
    put_request = make_request(
        1, "PUT", "reservation", {"start_date": "2030-01-01"}, client_id=1, seat_id=1
    )
    source = make_source(
        reservation=[(1, 1, day(-5), day(0)), (1, 1, day(5), day(9))],
        api_request=[put_request, put_request],
    )
    shifted_df = changes.shift_start_date(spark, source)
    assert to_multiset(shifted_df) == to_multiset(
        [(1, 1, day(-6), day(0), 1), (1, 1, day(4), day(9), 1)]
    )


def test_append_preserves_existing_files_quarantines_invalid_requests_and_is_idempotent(
    spark, make_source, target
):
    post_requests = [
        make_request(1, "POST", "seat", {}, seat_id=2, room_id=7),
        make_request(2, "POST", "seat", {}, seat_id=2, room_id=8),
        make_request(3, "POST", "seat", {}, seat_id=1),
        make_request(4, "POST", "seat", {}),
        make_request(5, "POST", "seat", "{", seat_id=3),
    ]
    source = make_source(seat=[(1, 1)], api_request=post_requests)
    store = Store(spark, target)
    for _ in range(2):
        assert to_multiset(
            changes.append_rows(spark, source, target, "seat")
        ) == to_multiset([(1, 1), (2, 7)])
    assert [write.kind for write in store.table("seat").history()] == ["full", "append"]
    quarantined_df = (
        store.table("seat_unusable_requests").read().select("request_id", "problem")
    )
    assert dict(to_tuples(quarantined_df)) == {
        2: "id_taken",
        3: "id_taken",
        4: "missing_key",
        5: "bad_payload",
    }


@pytest.mark.parametrize(
    "job, table",
    [
        (changes.append_rows, "comfortt"),
        (changes.append_rows, "guests"),
        (changes.update_by_key, "seat"),
        (changes.update_by_key, "reservation"),
        (changes.shift_start_date, "price"),
    ],
)
def test_unsupported_table_raises_schema_error(spark, empty, job, table):
    with pytest.raises(SchemaError):
        job(spark, empty, table=table)
