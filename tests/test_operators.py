import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, desc, rand, spark_partition_id, when

from bunkflow.functions.draws import RandomColumnGenerator
from bunkflow.operators import joins, keys, skew, spans
from bunkflow.operators.graphs import connected_components, page_rank
from bunkflow.operators.ordered import with_global_row_number, with_preceding_aggregates
from bunkflow.operators.parallel import parallel_map, run_in_parallel
from bunkflow.operators.picks import create_draws, join_random_parent
from tests import brute_force
from tests.building import day
from tests.comparing import to_multiset, to_tuples

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_surrogate_keys_are_unique_and_independent_of_order_and_partitioning(
    spark, configure
):
    df = spark.range(-10_000, 10_000)
    first = dict(to_tuples(keys.with_surrogate_key(df, "key", ["id"], after=50)))
    configure({"spark.sql.shuffle.partitions": "3"})
    second = dict(
        to_tuples(keys.with_surrogate_key(df.orderBy(rand(1)), "key", ["id"], after=50))
    )
    assert first == second
    assert len(first) == 20_000 and min(first) > 50


def test_number_duplicates_distributes_hot_key_across_tasks(spark):
    duplicate_count = 10 * keys.COPIES_PER_CHUNK + 1
    df = spark.range(duplicate_count + 3).select(
        when(col("id") < 3, col("id") % 2).alias("value")
    )
    numbered_df = keys.number_duplicates(df, "copy")
    assert to_multiset(numbered_df) == to_multiset(
        [(0, 1), (0, 2), (1, 1), *((None, n) for n in range(1, duplicate_count + 1))]
    )
    assert (
        max(to_multiset(numbered_df.select(spark_partition_id())).values())
        < duplicate_count / 2
    )


def test_surrogate_keys_for_duplicates_are_unique_deterministic_and_distributed(spark):
    duplicate_count = 20 * keys.COPIES_PER_CHUNK + 1
    df = spark.range(duplicate_count + 5000).select(
        when(col("id") < 5000, col("id") % 3000).alias("value")
    )
    keyed_df = keys.with_surrogate_key_for_duplicates(df, "key", after=50)
    value_by_key = dict(to_tuples(keyed_df))
    assert (
        Counter(zip(value_by_key.values())) == to_multiset(df)
        and min(value_by_key) > 50
    )
    assert (
        dict(
            to_tuples(
                keys.with_surrogate_key_for_duplicates(
                    df.repartition(3), "key", after=50
                )
            )
        )
        == value_by_key
    )
    assert (
        max(to_multiset(keyed_df.select(spark_partition_id(), col("key") > 0)).values())
        < duplicate_count / 2
    )


def test_repeat_rows_drops_null_and_non_positive_counts(spark):
    df = spark.createDataFrame([(None,), (-1,), (0,), (2,)], "times int")
    assert to_multiset(keys.repeat_rows(df, "times", "copy")) == to_multiset(
        [(2, 1), (2, 2)]
    )


@pytest.mark.parametrize("size", [0, 1, 5000])
def test_global_row_numbers_are_consecutive_in_sort_order(spark, size):
    values = random.Random(1).sample(range(-(2**60), 2**60), size)
    numbered_df = with_global_row_number(
        spark.createDataFrame(zip(values), "value bigint"), "place", [desc("value")]
    )
    assert sorted(to_tuples(numbered_df)) == list(
        enumerate(sorted(values, reverse=True), start=1)
    )


@pytest.mark.parametrize("small_group", [10, 100, 5000])
def test_preceding_aggregates_match_window_when_groups_are_split(
    spark, monkeypatch, small_group
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", small_group)
    monkeypatch.setattr(skew, "HOT_PARTITION_SHARE", 0)
    group = when(col("id") % 2 == 0, 50).otherwise(col("id") % 97)
    value = when(col("id") % 5 > 0, F.hash("id") % 1000)
    df = spark.range(3000).select("id", group.alias("group"), value.alias("value"))
    aggregates = {"total": F.sum, "least": F.min, "most": F.max}
    preceding_window = (
        Window.partitionBy("group")
        .orderBy(desc("id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.withColumns(
        {
            name: aggregate("value").over(preceding_window)
            for name, aggregate in aggregates.items()
        }
    )
    measures = {
        name: (aggregate, col("value")) for name, aggregate in aggregates.items()
    }
    assert to_multiset(
        with_preceding_aggregates(df, ["group"], [desc("id")], **measures)
    ) == to_multiset(expected_df)


@pytest.fixture
def random_spans(spark):
    rng = random.Random(2)
    starts = [(rng.randint(1, 3), rng.randint(-20_400, -20_100)) for _ in range(120)]
    rows = [
        (key, day(start), day(start + rng.choice([-2, 0, 1, 2, 3, 40])))
        for key, start in starts
    ]
    return spark.createDataFrame(
        [*rows, *rows[:9], (1, None, day(0))], "key int, start_date date, end_date date"
    )


def expand_nights(rows):
    return [
        (key, start + timedelta(n))
        for key, start, end in rows
        if start
        for n in range((end - start).days)
    ]


def test_remove_overlaps_covers_each_night_once(random_spans):
    trimmed = to_tuples(spans.remove_overlaps(random_spans, ["key"]))
    assert sorted(expand_nights(trimmed)) == sorted(
        set(expand_nights(to_tuples(random_spans)))
    )


def test_count_concurrent_spans_matches_nightly_counts(random_spans):
    periods = to_tuples(spans.count_concurrent_spans(random_spans, ["key"]))
    headcount_by_night = {
        night: headcount
        for *period, headcount in periods
        for night in expand_nights([period])
    }
    assert headcount_by_night == Counter(expand_nights(to_tuples(random_spans)))


def test_count_enclosed_matches_brute_force(random_spans):
    dates_near_epoch = {
        column: date_sub(column, 20_260) for column in ("start_date", "end_date")
    }
    for df in (random_spans, random_spans.withColumns(dates_near_epoch)):
        df = df.filter(col("start_date") <= col("end_date"))
        rows = to_tuples(df)
        pairs = [
            (outer, inner)
            for outer in set(rows)
            for inner in rows
            if outer[0] == inner[0]
        ]
        expected_counts = Counter(
            outer
            for outer, inner in pairs
            if outer[1] < inner[1] and inner[2] < outer[2]
        )
        assert expected_counts and to_multiset(
            spans.count_enclosed(df, df, ["key"])
        ) == to_multiset([(*span, n) for span, n in expected_counts.items()])


def test_binned_range_join_returns_each_pair_once(random_spans):
    events_df = random_spans.select("key", col("start_date").alias("day"))
    is_in_range = (col("start_date") <= col("day")) & (col("day") < col("end_date"))
    expected_df = random_spans.join(events_df, "key").filter(is_in_range)
    assert to_multiset(
        spans.join_days_within(random_spans, events_df, ["key"], "day")
    ) == to_multiset(expected_df)


def test_connected_components_handles_chains_stars_and_random_edges(spark):
    rng = random.Random(3)
    chain_edges = [(n, n + 1) for n in range(-300, -1)]
    star_edges = [(5000, leaf) for leaf in range(4000, 4300)]
    random_edges = [(rng.randrange(1000), rng.randrange(1000)) for _ in range(550)]
    edges = [
        *chain_edges,
        *star_edges,
        *random_edges,
        *random_edges[:20],
        (2**62, 2**62),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    assert to_multiset(components_df) == to_multiset(brute_force.components(edges))


def test_page_rank_handles_dangling_and_isolated_nodes(spark):
    rng = random.Random(4)
    edges = [
        (src, dst, rng.randint(1, 9))
        for src in range(12)
        for dst in rng.sample(range(16), 5)
        if src != dst
    ]
    edges_df = spark.createDataFrame(
        edges, "origin bigint, destination bigint, weight bigint"
    )
    scores = dict(to_tuples(page_rank(spark.range(20).toDF("node"), edges_df)))
    assert scores == pytest.approx(
        brute_force.page_rank(list(range(20)), edges), abs=1e-9
    )


@pytest.mark.parametrize("ids", [[], [7, 8, 9, 10], [-(2**62), 0, 5, 2**62]])
def test_join_random_parent_samples_uniformly_regardless_of_id_gaps(spark, ids):
    parent_df = spark.createDataFrame(
        [(n, str(n)) for n in ids], "parent bigint, label string"
    )
    sample_counts = to_multiset(
        join_random_parent(
            create_draws(spark, 8000),
            parent_df,
            "parent",
            RandomColumnGenerator(1, "test"),
        ).select("parent", "label")
    )
    assert set(sample_counts) == {(n, str(n)) for n in ids}
    assert all(1850 < count < 2150 for count in sample_counts.values())


@pytest.mark.parametrize(
    "catalogue_rows, is_broadcast", [(10, True), (joins.CATALOGUE_BYTES, False)]
)
def test_lookup_table_is_broadcast_only_when_small(
    spark, configure, capsys, catalogue_rows, is_broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    joins.join_small_table(spark.range(5), spark.range(catalogue_rows), "id").explain()
    assert ("Broadcast" in capsys.readouterr().out) == is_broadcast


def test_parallel_map_waits_for_dependencies_and_skips_downstream_of_failure(spark):
    dependencies = {"c": "b", "b": "a", "a": "", "y": "x", "x": "a"}
    completed = []

    def process_item(item):
        if item == "x":
            raise ConnectionError("lost")
        spark.range(3).count()
        completed.append(item)

    with pytest.raises(ConnectionError):
        parallel_map(spark, dependencies, process_item, after=dependencies.get)
    assert completed == ["a", "b", "c"]


def test_run_in_parallel_raises_after_other_actions_complete(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: completed.append(spark.range(3).count())
        )
    assert completed == [3]
