"""Tests for tables updated from the request stream. All rows are synthetic."""

import pytest
from pyspark.errors import StreamingQueryException

from bunkflow.plans.tables.changes import shift_start_date
from bunkflow.sources.schemas import MUTABLE_SPECS
from bunkflow.sources.store import StoredTable
from bunkflow.sources.tables import open_tables
from bunkflow.streaming import sql
from bunkflow.streaming.boards import stream_table_changes
from tests.brute_force import replay_table
from tests.building import add_file, day, make_edge_case_tables, make_request
from tests.comparing import assert_matches_sql, to_multiset, read_source_rows, to_tuples


def test_streamed_sample_matches_sql(spark, sample, target):
    result_df = stream_table_changes(
        spark, sample, target, names=["accommodation", "client_registration_card"]
    )
    assert_matches_sql(result_df, sample, sql.LIVE_STAYS_AND_CLIENTS)
    row_counts_df = (
        stream_table_changes(spark, sample, target).groupBy("table_name").count()
    )
    assert_matches_sql(row_counts_df, sample, sql.LIVE_TABLE_SIZES)


def test_out_of_order_requests_match_sequential_replay(spark, make_source, target):
    tables = make_edge_case_tables(seed=2)
    source = make_source(**tables | {"api_request": tables["api_request"][1::2]})
    add_file(source, "api_request", tables["api_request"][0::2])
    stream_table_changes(spark, source, target, files_per_batch=1)
    live_tables = open_tables(spark, target)
    request_log = read_source_rows(source, "api_request")
    for name, spec in MUTABLE_SPECS.items():
        assert to_multiset(live_tables[name]) == replay_table(
            spec, read_source_rows(source, name), request_log
        ), name
    assert to_multiset(live_tables["comfortt"]) == to_multiset(
        read_source_rows(source, "comfortt")
    )


def test_date_shift_is_not_reapplied_after_partial_failure_or_by_batch_job(
    spark, make_source, target, monkeypatch
):
    requests = [
        make_request(
            1, "PUT", "accommodation", {"start_date": None}, accommodation_id=1
        ),
        make_request(
            2, "PUT", "reservation", {"start_date": None}, client_id=7, seat_id=8
        ),
    ]
    source = make_source(
        accommodation=[(1, 7, 7, day(0), None)],
        reservation=[(7, 8, day(0), None)],
        api_request=requests,
    )
    original_overwrite = StoredTable.overwrite

    def fail_reservation_overwrite(table, *args):
        if table.folder.endswith("/reservation"):
            raise ConnectionError("lost")
        original_overwrite(table, *args)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patch.setattr(StoredTable, "overwrite", fail_reservation_overwrite)
        stream_table_changes(spark, source, target)
    assert (
        to_tuples(stream_table_changes(spark, source, target).select("start_date"))
        == [(day(-1),)] * 2
    )
    assert to_tuples(shift_start_date(spark, source, target)) == [
        (7, 8, day(-1), None, 0)
    ]


def test_empty_tables_stay_empty(spark, empty):
    assert stream_table_changes(spark, empty).isEmpty()
