import re
from datetime import date

import pytest

from bunkflow.cli import build_parser
from bunkflow.operators.parallel import parallel_map
from bunkflow.plans.tables import sql
from bunkflow.plans.tables.archiving import archive_history, get_archive_table
from bunkflow.plans.tables.corrections import (
    Correction,
    apply_corrections,
    correct_rows,
)
from bunkflow.sources.schemas import MUTABLE_SPECS, SchemaError
from bunkflow.sources.store import Store, StoredTable
from bunkflow.sources.tables import open_tables
from tests.building import day, make_minimal_tables
from tests.comparing import assert_matches_sql, to_multiset, read_source_rows, to_tuples


def test_corrections_apply_once_per_matching_row_and_named_batch_is_idempotent(
    spark, make_source, target
):
    bookings = [
        (1, 5, day(0), day(2)),
        (1, 5, day(0), day(2)),
        (1, 5, None, None),
        (1, 6, day(0), day(2)),
    ]
    source = make_source(
        **make_minimal_tables(
            reservation=bookings, service_accommodation=[(1, 2, 9), (1, 2, None)]
        )
    )
    name_updates_df = spark.createDataFrame(
        [(1, None), (7, "Unknown"), (None, "No id")], "id int, name string"
    )
    corrections = [
        Correction("shift", "reservation", [(1, 5), (1, 5), (1, 99)]),
        Correction("delete", "reservation", [(1, 6)]),
        Correction("update", "service_accommodation", [(1, 2)], "5"),
        Correction("update", "hostel", name_updates_df),
        Correction("fetch", "seat", [5, None]),
        Correction("delete", "price", []),
    ]
    assert to_multiset(
        apply_corrections(spark, source, corrections, target, batch="monday")
    ) == to_multiset(
        [
            *[("shift", "reservation", 1, 5, "2025-06-15", "2025-06-14")] * 2,
            ("shift", "reservation", 1, 5, None, None),
            ("delete", "reservation", 1, 6, "2025-06-15", None),
            ("update", "service_accommodation", 1, 2, "9", "5"),
            ("update", "service_accommodation", 1, 2, None, "5"),
            ("update", "hostel", 1, None, "Sleepy Otter", None),
            ("fetch", "seat", 5, None, None, None),
        ]
    )
    apply_corrections(spark, source, corrections, target, batch="monday")
    assert to_multiset(open_tables(spark, target).reservations) == to_multiset(
        [*[(1, 5, day(-1), day(2))] * 2, (1, 5, None, None)]
    )


def test_every_table_supports_delete_by_key_file(spark, odd, target):
    def check(name):
        deleted_df = correct_rows(
            spark, odd, "delete", name, f"{odd}/{name}.parquet", target=target
        )
        assert (
            deleted_df.count() == len(read_source_rows(odd, name))
            and open_tables(spark, target)[name].isEmpty()
        ), name

    parallel_map(spark, MUTABLE_SPECS, check)


def test_invalid_correction_aborts_batch_before_any_write(spark, odd, target):
    conflicting_df = spark.createDataFrame([(1, 5), (1, None)], "id int, price int")
    for invalid_args in (
        ("shift", "price", [1]),
        ("update", "seat", [1]),
        ("fetch", "reservation", [1]),
    ):
        with pytest.raises(SchemaError):
            correct_rows(spark, odd, *invalid_args)
    corrections = [
        Correction("delete", "seat", [1]),
        Correction("update", "price", conflicting_df),
    ]
    with pytest.raises(SchemaError, match="several different values"):
        apply_corrections(spark, odd, corrections, target)
    assert not Store(spark, target).operational("seat").exists()


def test_cli_parses_keys_and_corrections():
    corrections_arg = (
        "delete reservation 1:5,2:-6;update hostel keys.parquet Merry Otter"
    )
    args = build_parser().parse_args(
        [
            "apply_corrections",
            "--source=s",
            "--target=t",
            "--corrections",
            corrections_arg,
        ]
    )
    assert args.corrections == [
        Correction("delete", "reservation", [(1, 5), (2, -6)]),
        Correction("update", "hostel", "keys.parquet", "Merry Otter"),
    ]


def test_archive_matches_sql(spark, on_each_source):
    on_each_source(
        lambda source: assert_matches_sql(
            archive_history(spark, source), source, sql.ROWS_BY_ARCHIVE_YEAR
        )
    )


def test_failed_archive_resumes_with_new_cutoff_without_loss_or_duplicates(
    spark, odd, target, monkeypatch
):
    original_rewrite = StoredTable.rewrite
    archive = Store(spark)

    def fail_service_usage_rewrite(table, rows):
        if table.folder == f"{target}/service_accommodation" and table.exists():
            raise ConnectionError("lost")
        return original_rewrite(table, rows)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(StoredTable, "rewrite", fail_service_usage_rewrite)
        archive_history(spark, odd, target, archive.folder, cutoff=date(2024, 7, 1))
    resumed_df = archive_history(spark, odd, target, archive.folder, cutoff=day(-5))
    assert to_multiset(resumed_df) == to_multiset(
        archive_history(spark, odd, cutoff=day(-5))
    )
    for name in ("accommodation", "reservation", "service_accommodation"):
        archived_df = get_archive_table(archive, name).read().drop("archive_year")
        assert to_multiset(
            archived_df.union(open_tables(spark, target)[name])
        ) == to_multiset(read_source_rows(odd, name)), name
    partition_df = get_archive_table(archive, "accommodation").read([2024])
    assert {
        end_date.year for (end_date,) in to_tuples(partition_df.select("end_date"))
    } == {2024}
    plan = partition_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("FileScan")
        == len(re.findall(r"PartitionFilters: \[[^]]*\(year#\w+ = 2024\)", plan))
        == 1
    )
