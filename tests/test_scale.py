"""Test large-scale query plans by forcing them on small data: broadcasts disabled, salted joins and split groups."""

import re
from collections import Counter
from threading import Event

import pytest
from pyspark.sql.functions import col, greatest, lit, spark_partition_id, when

from bunkflow.operators import joins, skew
from bunkflow.operators.joins import join_parent
from bunkflow.operators.parallel import parallel_map, run_in_parallel
from bunkflow.plans.reports import front_desk
from bunkflow.plans.warehouse import loading
from bunkflow.sources.tables import open_tables
from bunkflow.streaming import boards
from tests.comparing import to_multiset, job_name, to_records


@pytest.fixture
def no_broadcasts(configure, many_partitions):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def max_task_row_share(df) -> float:
    """Return the largest fraction of rows produced by a single task."""
    rows_per_task = Counter(
        row["task"] for row in to_records(df.withColumn("task", spark_partition_id()))
    )
    return max(rows_per_task.values()) / rows_per_task.total()


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    "hot_key, how", [(7, "inner"), (7, "left_semi"), (None, "left"), (-1, "left_anti")]
)
def test_salted_join_distributes_duplicate_rows_across_tasks(
    spark, configure, hot_key, how
):
    configure({"spark.sql.shuffle.partitions": "32"})
    join_key = when(col("id") % 2 == 0, lit(hot_key)).otherwise(col("id") % 5000)
    df = spark.range(0, 90_000, numPartitions=32).select(join_key.alias("key"))
    parent_df = spark.range(4000).select(
        col("id").cast("int").alias("key"), col("id").alias("value")
    )
    joined_df = join_parent(df, parent_df, "key", how)
    assert to_multiset(joined_df) == to_multiset(df.join(parent_df, "key", how))
    assert (
        max_task_row_share(joined_df)
        < 0.15
        < 0.5
        <= max_task_row_share(df.join(parent_df, "key", how))
    )


def test_needs_large_shuffle_only_when_both_sides_are_large(spark):
    def join_ranges(size):
        return spark.range(size).join(spark.range(size), "id")

    large_df = spark.range(10**9)
    small_df = spark.range(1000)
    assert skew.needs_large_shuffle(large_df, large_df) and skew.needs_large_shuffle(
        large_df, join_ranges(200_000)
    )
    assert not any(
        skew.needs_large_shuffle(*sides)
        for sides in (
            (large_df, small_df),
            (large_df, join_ranges(5000)),
            (small_df, large_df),
        )
    )


def test_key_is_hot_only_above_partition_share_threshold(spark):
    df = spark.range(4_000_000).select(
        when(col("id") < 1_000_000, -1).otherwise(col("id") % 60).alias("key")
    )
    assert to_multiset(
        df.filter(skew.build_hot_key_condition(df, ["key"], at_most=100)).distinct()
    ) == to_multiset([(-1,)])


@pytest.fixture
def sampled(monkeypatch) -> list:
    """Record the DataFrames sampled for hot key detection."""
    sampled_dfs = []
    original_sample = skew.sample_hottest
    monkeypatch.setattr(
        skew,
        "sample_hottest",
        lambda df, *limits: sampled_dfs.append(df) or original_sample(df, *limits),
    )
    skew._cached_stats_entry.cache_clear()
    return sampled_dfs


@pytest.mark.usefixtures("no_broadcasts")
def test_lookups_and_batches_do_not_sample_or_shuffle_full_table(spark, odd, sampled):
    reports = (
        front_desk.stay_details,
        front_desk.client_stays,
        front_desk.client_reservations,
    )
    parallel_map(spark, reports, lambda report: report(spark, odd, ids=[1]).count())
    boards.stream_stay_bills(spark, odd)
    assert sampled and not any(
        odd in file for df in sampled for file in df.inputFiles()
    )

    batch_df = spark.range(3).toDF("accommodation_id")
    joined_df = joins.lookup_parents(
        batch_df, open_tables(spark, odd).stays, "accommodation_id", "left"
    )
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(
        r"BroadcastHashJoin .* LeftSemi.*\n(.*Filter.*\n)?.*FileScan .*client_id", plan
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_warehouse_load_samples_each_table_and_key_once(spark, odd, sampled):
    loading.build_warehouse(spark, odd)
    plans = [
        (*df.inputFiles(), re.sub(r"#\d+", "", skew._get_optimized_plan(df).toString()))
        for df in sampled
    ]
    assert plans and len(set(plans)) == len(plans)


@pytest.mark.usefixtures("no_broadcasts")
def test_aqe_splits_unsalted_hot_key_in_join_with_aggregate(spark, configure):
    configure(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    df = (
        spark.range(90_000)
        .repartition(8)
        .withColumn("key", greatest(col("id") - 60_000, lit(0)))
    )
    assert max_task_row_share(join_parent(df, df.groupBy("key").count(), "key")) < 0.2


@pytest.mark.usefixtures("no_broadcasts")
def test_surrogate_keys_and_salted_joins_are_deterministic_after_shuffle_output_loss(
    spark, odd, monkeypatch
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 20)
    monkeypatch.setattr(skew, "HOT_PARTITION_SHARE", 0)
    spark_env = spark._jsc.sc().env()
    load_finished = Event()

    def load_reservations():
        try:
            return to_multiset(loading.fact_reservation(spark, odd))
        finally:
            load_finished.set()

    def drop_shuffle_output():
        # Spark aborts a stage after four consecutive failures.
        for _ in range(3):
            load_finished.wait(1.5)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    result_with_failures, _ = run_in_parallel(
        spark, load_reservations, drop_shuffle_output
    )
    assert result_with_failures == load_reservations()


@pytest.mark.parametrize(
    "job, at_the_scan",
    [
        (front_desk.current_residence, "GreaterThan(end_date,2025-06-15)"),
        (
            front_desk.reservations_last_month,
            "GreaterThanOrEqual(start_date,2025-05-15)",
        ),
        (front_desk.clients_by_gender, "EqualTo(gender,Female)"),
        (front_desk.stays_by_comfort, "EqualTo(type_comfort,2)"),
        (front_desk.checkins_by_day, "ReadSchema: struct<start_date:date>"),
        (front_desk.client_stays, "EqualTo(entity,client_stays)"),
    ],
    ids=job_name,
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, odd, capsys, job, at_the_scan
):
    job(spark, odd).explain("formatted")
    assert at_the_scan in capsys.readouterr().out
