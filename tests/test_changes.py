"""Tests for incremental changes applied to one target. All names and phone numbers are synthetic."""

import pytest

from bunkflow.operators.parallel import parallel_map
from bunkflow.plans.tables import sql
from bunkflow.plans.tables.changes import (
    append_rows,
    chain_table_changes,
    delete_by_key,
    shift_start_date,
    update_by_key,
)
from bunkflow.plans.tables.corrections import correct_rows
from bunkflow.sources.schemas import MUTABLE_SPECS
from bunkflow.sources.store import Store, StoredTable
from bunkflow.sources.tables import open_tables
from tests import brute_force
from tests.building import day, make_request
from tests.comparing import assert_matches_sql, to_multiset, read_source_rows, to_tuples


def make_request_batch(spark, source: str, condition: str):
    tables = open_tables(spark, source)
    return tables.replacing(api_request=tables.requests.filter(condition))


def shift(request_id: int, stay: int = 1) -> tuple:
    return make_request(
        request_id,
        "PUT",
        "accommodation",
        {"start_date": None},
        request_id,
        accommodation_id=stay,
    )


def test_single_batch_matches_sql(spark, on_each_source):
    query = sql.ROWS_AFTER_ONE_BATCH
    on_each_source(
        lambda source: assert_matches_sql(
            chain_table_changes(spark, source), source, query
        )
    )


def test_batches_match_sequential_replay_and_are_idempotent(spark, odd, target):
    early_filter = "sent_at < '2025-06-18'"
    late_filter = "sent_at >= '2025-06-18'"
    for condition in (early_filter, late_filter):
        chain_table_changes(
            spark,
            make_request_batch(spark, odd, condition),
            target,
            list(MUTABLE_SPECS),
        )
    store = Store(spark, target)
    request_log = read_source_rows(odd, "api_request")
    history_before = {name: store.table(name).history() for name in MUTABLE_SPECS}
    rerun_df = chain_table_changes(
        spark, make_request_batch(spark, odd, early_filter), target
    )
    assert_matches_sql(
        rerun_df, odd, sql.rows_after_batches_sql(early_filter, late_filter)
    )
    assert history_before == {
        name: store.table(name).history() for name in MUTABLE_SPECS
    }

    for name, spec in MUTABLE_SPECS.items():
        rows = read_source_rows(odd, name)
        for is_late in (False, True):
            for verb in ("POST", "PUT", "DELETE"):
                batch = [
                    req
                    for req in request_log
                    if req["verb"] == verb and (req["sent_at"].day >= 18) == is_late
                ]
                rows = [
                    dict(zip(spec.columns, row))
                    for row in brute_force.replay_table(spec, rows, batch).elements()
                ]
        assert to_multiset(store.table(name).read()) == to_multiset(rows), name


def test_overlapping_out_of_order_batches_match_single_batch(spark, odd):
    cases = [
        (delete_by_key, "seat"),
        (delete_by_key, "reservation"),
        (shift_start_date, "reservation"),
    ]
    cases += [
        (update_by_key, "client_registration_card"),
        (update_by_key, "service_accommodation"),
    ]
    request_log = read_source_rows(odd, "api_request")

    def check(case):
        (job, table), store = case, Store(spark)
        for condition in ("request_id > 4000", "request_id < 6000"):
            job(spark, make_request_batch(spark, odd, condition), store.folder, table)
        requests = [
            req
            for req in request_log
            if req["verb"] == ("DELETE" if job is delete_by_key else "PUT")
        ]
        assert to_multiset(store.table(table).read()) == brute_force.replay_table(
            MUTABLE_SPECS[table], read_source_rows(odd, table), requests
        )

    parallel_map(spark, cases, check)


def test_date_shift_is_applied_exactly_once_after_failed_write(
    spark, make_source, target, monkeypatch
):
    post_request = make_request(
        1, "POST", "accommodation", {"start_date": "2026-01-01"}, accommodation_id=2
    )
    source = make_source(
        accommodation=[(1, 7, 7, day(0), None)],
        api_request=[post_request, shift(2, stay=2)],
    )
    append_rows(spark, source, target, "accommodation")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(StoredTable, "overwrite", lambda *_: 1 / 0)
        shift_start_date(spark, source, target, "accommodation")
    for days in (1, 0):
        shifted_df = shift_start_date(spark, source, target, "accommodation")
        assert sorted(to_tuples(shifted_df)) == [
            (1, 7, 7, day(0), None, 0),
            (2, None, None, day(199), None, days),
        ]
