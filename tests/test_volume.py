"""Test the shuffle, file and memory costs of large-table query plans by forcing them on small synthetic tables."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from bunkflow.operators import joins, keys, skew
from bunkflow.operators.joins import join_parent
from bunkflow.plans.analytics import guests
from bunkflow.plans.audits import integrity
from bunkflow.plans.audits import sql as audits_sql
from bunkflow.plans.lodging import with_conversion
from bunkflow.plans.warehouse import facts, loading
from bunkflow.plans.warehouse import sql as warehouse_sql
from bunkflow.plans.warehouse.model import Warehouse
from bunkflow.sources import partitions
from bunkflow.sources.folders import materialize
from bunkflow.sources.store import Store
from bunkflow.sources.tables import open_tables
from tests.building import day, make_minimal_tables
from tests.comparing import assert_matches_sql, to_multiset, drop_surrogate_keys


@pytest.mark.parametrize(
    "large_from, count, files_each", [(0, 2, 4), (1 << 30, 2, 1), (0, 33, 1)]
)
def test_only_small_or_finely_partitioned_writes_are_repartitioned(
    spark, target, monkeypatch, configure, large_from, count, files_each
):
    monkeypatch.setattr(partitions, "LARGE_BYTES", large_from)
    configure({partitions.ID_PARTITIONS_SETTING: str(count)})
    table = Store(spark, target).table(
        "things", partitioning=partitions.partition_by_id_range(spark, "id")
    )
    df = spark.range(0, 4096, numPartitions=4)
    table.overwrite(df, None)
    partition_files = [
        list(partition_dir.glob("part-*"))
        for partition_dir in Path(table.current_paths()[0]).glob("ids_of*")
    ]
    assert {len(files) for files in partition_files} == {files_each}
    assert (
        pq.read_metadata(partition_files[0][0]).row_group(0).column(0).compression
        == "ZSTD"
    )
    assert to_multiset(table.read()) == to_multiset(df)


def list_shuffles(df) -> list[tuple[str, int]]:
    """Return the keys and partition count of each hash-partitioned shuffle in the physical plan."""
    plan = re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())
    return [
        (shuffle_key, int(count))
        for shuffle_key, count in re.findall(
            r"Exchange hashpartitioning\((.*), (\d+)\), [A-Z]", plan
        )
    ]


def test_surrogate_key_counters_are_not_shuffled_as_columns(spark):
    df = spark.range(100).selectExpr("id * 7 AS id")
    for keyed_df, shuffle_count in (keys.with_surrogate_key(df, "key", ["id"]), 1), (
        keys.with_surrogate_key_for_duplicates(df, "key"),
        2,
    ):
        assert len(list_shuffles(keyed_df)) == shuffle_count and list_shuffles(
            keyed_df
        )[0][0].startswith("pmod(")


@pytest.mark.parametrize("hot_rows, by_day", [(20_000, 0), (3, 1)])
def test_conversion_adds_second_shuffle_only_for_hot_client_keys(
    spark, odd, configure, monkeypatch, hot_rows, by_day
):
    tables = open_tables(spark, odd)
    expected = to_multiset(with_conversion(tables.reservations, tables.stays))
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", hot_rows)
    conversion_df = with_conversion(tables.reservations, tables.stays)
    shuffle_keys = [shuffle_key for shuffle_key, _ in list_shuffles(conversion_df)]
    assert (
        shuffle_keys[shuffle_keys.index("client_id") :].count("client_id, start_date")
        == by_day
    )
    assert to_multiset(conversion_df) == expected


@pytest.fixture
def crowded(make_source, configure, monkeypatch) -> str:
    """Create a source whose stays and service lines are too large to broadcast and span at least 12 tasks."""
    hostel_id, room_id, client_id = (
        make_minimal_tables()[name][0][0]
        for name in ("hostel", "rooms", "client_registration_card")
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    monkeypatch.setattr(skew, "TASK_BYTES", 4096)
    tables = make_minimal_tables(
        price=[(1, 10, day(-9), day(9))],
        service=[(1, "Towel", 1, hostel_id)],
        accommodation=[
            (stay_id, client_id, room_id, day(stay_id % 50), day(60))
            for stay_id in range(12_000)
        ],
        service_accommodation=[(1, stay_id, 2) for stay_id in range(12_000)],
    )
    return make_source(**tables)


def test_service_lines_are_not_shuffled_to_join_small_service_table(
    spark, crowded, target
):
    loading.fact_service_usage(spark, crowded, target)
    usage_df = facts.build_service_usage_rows(
        open_tables(spark, crowded), Warehouse(spark, target)
    )
    assert "service_id" not in dict(list_shuffles(usage_df))
    assert_matches_sql(
        drop_surrogate_keys(usage_df), crowded, warehouse_sql.FACT_SERVICE_USAGE
    )


def test_partitioned_json_is_compressed(spark, target):
    partitioning = partitions.partition_by_id_range(spark, "id")._replace(min_bytes=0)
    table = Store(spark, target).table("things", "id bigint", "json", partitioning)
    table.replace(spark.range(600))
    assert {part_file.suffix for part_file in Path(target).rglob("part-*")} == {".gz"}
    assert to_multiset(table.read()) == to_multiset(spark.range(600))


def test_stays_are_not_shuffled_to_join_small_room_table(spark, crowded, target):
    loading.fact_accommodation(spark, crowded, target)
    stays_df = facts.stay_rows(open_tables(spark, crowded), Warehouse(spark, target))
    assert "room_id" not in dict(list_shuffles(stays_df))
    assert_matches_sql(
        drop_surrogate_keys(stays_df), crowded, warehouse_sql.FACT_ACCOMMODATION
    )


def test_small_tasks_partition_count_uses_table_size_instead_of_session_config(
    spark, crowded, configure
):
    configure({"spark.sql.shuffle.partitions": "999"})
    tables = open_tables(spark, crowded)
    joined_df = join_parent(
        tables.service_lines, tables.stays, "accommodation_id", small_tasks=True
    )
    assert [count for _, count in list_shuffles(joined_df)] == [
        skew.estimate_task_count(tables.service_lines)
    ] * 2
    assert to_multiset(joined_df) == to_multiset(
        tables.service_lines.join(tables.stays, "accommodation_id")
    )


def test_hostel_flow_rank_uses_small_shuffle_partitions(spark, crowded, monkeypatch):
    shuffles = []
    original_materialize = guests.materialize
    monkeypatch.setattr(
        guests,
        "materialize",
        lambda df: shuffles.extend(list_shuffles(df)) or original_materialize(df),
    )
    assert guests.hostel_flow_rank(spark, crowded).first()["score"] == pytest.approx(1)
    assert dict(shuffles)["client_id"] >= 12


def test_booking_rules_audit_uses_small_shuffle_partitions(spark, crowded):
    violations_df = integrity.audit_booking_rules(spark, crowded)
    assert dict(list_shuffles(violations_df))["accommodation_id"] >= 12
    assert_matches_sql(violations_df, crowded, audits_sql.RULE_VIOLATIONS)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    "hot_rows, with_one_shuffle", [(20_000, True), (90, True), (3, False)]
)
def test_parent_and_detail_joins_share_shuffle(
    spark, configure, monkeypatch, how, hot_rows, with_one_shuffle
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", hot_rows)
    card_expr = "nullif(if(id < 300, 0, id % 40), 5) AS card"
    day_expr = "nullif(id % 9, 3) AS day"
    df = materialize(spark.range(600).selectExpr(card_expr, day_expr, "id"))
    details_df = materialize(
        spark.range(280, 400).selectExpr(card_expr, day_expr, "nullif(id, 290) AS bed")
    )
    parent_df = materialize(
        spark.range(45).selectExpr("nullif(id % 30, 4) AS card", "id AS desk")
    )
    joined_df = joins.join_parent_and_details(
        df, parent_df, details_df, "card", "day", how, df
    )
    assert (len(list_shuffles(joined_df)) == 2) == with_one_shuffle
    expected_df = df.join(details_df, ["card", "day"], "left").join(
        parent_df, "card", how
    )
    assert to_multiset(joined_df.select(expected_df.columns)) == to_multiset(
        expected_df
    )
