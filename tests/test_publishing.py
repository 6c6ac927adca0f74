import pytest

from bunkflow.plans.warehouse.model import WAREHOUSE_MODEL, Warehouse
from bunkflow.plans.warehouse.publishing import publish_warehouse
from bunkflow.sources.database import Database
from tests.building import day, make_minimal_tables
from tests.comparing import to_multiset, to_tuples

TABLE_NAMES_SUBQUERY = "(SELECT tablename FROM sys.systables) names"


def compute_table_metrics(table_name: str, rows: list[tuple]) -> tuple:
    values = [value for row in rows for value in row]
    text_length = sum(len(value) for value in values if isinstance(value, str))
    return (
        table_name,
        len(rows),
        len({row[0] for row in rows}),
        values.count(None),
        text_length,
    )


def test_publish_warehouse_writes_all_tables_and_is_idempotent(
    spark, odd, target, database, monkeypatch
):
    report_df = publish_warehouse(spark, odd, database, target)
    rows_by_table = {
        name: to_tuples(Warehouse(spark, target)[name]) for name in WAREHOUSE_MODEL
    }
    assert report_df.columns == [
        "table_name",
        "row_count",
        "distinct_keys",
        "null_count",
        "text_length",
    ]
    assert to_multiset(report_df) == to_multiset(
        [compute_table_metrics(name, rows) for name, rows in rows_by_table.items()]
    )

    monkeypatch.setattr(Database, "append", None)
    assert to_multiset(publish_warehouse(spark, odd, database, target)) == to_multiset(
        report_df
    )
    for name in WAREHOUSE_MODEL:
        assert to_multiset(spark.read.jdbc(database.url, name)) == to_multiset(
            rows_by_table[name]
        ), name


def test_rerun_loads_only_empty_tables_and_reports_database_metrics(
    spark, make_source, target, database
):
    # Synthetic names that a database might trim, treat as null, or count as more than one character.
    hostels = [(1, "", " 🛏 Otter\t ")]
    source = make_source(
        **make_minimal_tables(hostel=hostels, accommodation=[(1, 1, 1, day(0), day(2))])
    )
    existing_rows = [(7, "Theirs"), (7, None)]
    database.append(
        spark.createDataFrame(existing_rows, "comfort_key bigint, type string"),
        "dim_comfort",
    )
    original_stage = Database._stage

    def fail_after_staging_dim_seat(self, df, staging):
        original_stage(self, df, staging)
        if staging.startswith("dim_seat"):
            raise ConnectionError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Database, "_stage", fail_after_staging_dim_seat)
        publish_warehouse(spark, source, database, target)
    assert [database.row_count(spark, name) for name in ("dim_room", "dim_seat")] == [
        1,
        0,
    ]
    assert ("FACT_ACCOMMODATION",) not in to_tuples(
        spark.read.jdbc(database.url, TABLE_NAMES_SUBQUERY)
    )

    report_df = publish_warehouse(spark, source, database, target)
    expected = {
        name: to_tuples(Warehouse(spark, target)[name]) for name in WAREHOUSE_MODEL
    } | {"dim_comfort": existing_rows}
    assert to_multiset(report_df) == to_multiset(
        [compute_table_metrics(name, rows) for name, rows in expected.items()]
    )
    assert ("fact_service_usage", 0, 0, 0, 0) in to_tuples(report_df)
    assert (
        to_tuples(
            spark.read.jdbc(database.url, "dim_hostel").select(
                "hostel_id", "city", "name"
            )
        )
        == hostels
    )
