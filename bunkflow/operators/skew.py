"""Input size estimation and hot key detection ahead of a shuffle.

These estimates only affect how rows are distributed across tasks, never which rows appear in a result.
"""

import math
from collections.abc import Sequence
from functools import lru_cache
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, xxhash64

# A key is hot if it exceeds both this row count and this fraction of an average shuffle partition.
HOT_KEY_ROWS = 20_000
HOT_PARTITION_SHARE = 0.25

# Expected number of sampled rows for a key at the hot key threshold. Determines the sampling fraction.
_SAMPLED_ROWS_PER_HOT_KEY = 100

# Target on-disk bytes per join or sort task, for jobs that set their own partition count.
TASK_BYTES = 10 << 20

# Tables up to this on-disk size are quick to process in a single task.
_SMALL_TABLE_BYTES = 4 << 20

# Approximate ratio of decompressed, joined size to on-disk size.
_JOIN_GROWTH_FACTOR = 16

_STATS_CACHE_LOCK = Lock()


def build_hot_key_condition(
    rows: DataFrame, keys: Sequence[str], at_most: int
) -> Column | None:
    """Build a predicate matching the top `at_most` hot keys in `rows`, or return None if there are no hot keys.

    The predicate is never null and is consistent for equal keys in any DataFrame with these columns. Results are
    cached, so joins on the same input and keys share one sampling pass.
    """
    key_hash = xxhash64(*(col(key).try_cast(rows.schema[key].dataType) for key in keys))
    limits = (
        HOT_KEY_ROWS,
        HOT_PARTITION_SHARE / get_shuffle_partitions(rows.sparkSession),
        at_most,
    )
    fingerprints = rows.select(key_hash.alias("fingerprint"))
    # The cache key needs both: the plan string omits file paths, and the hash covers them but may collide.
    plan = _get_optimized_plan(fingerprints).canonicalized()
    lock, stats = _get_stats_cache_entry(
        plan.toString(), plan.semanticHash(), stored_bytes(fingerprints), limits
    )
    with lock:
        if "hottest" not in stats:
            stats["hottest"] = sample_hottest(fingerprints, *limits)
    return key_hash.isin(stats["hottest"]) if stats["hottest"] else None


def sample_hottest(
    fingerprints: DataFrame, min_rows: int, min_share: float, at_most: int
) -> list[int]:
    """Return the most frequent fingerprints estimated by sampling to exceed `min_rows` and `min_share` of all rows."""
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    counts_df = (
        fingerprints.sample(fraction=fraction, seed=0).rollup("fingerprint").count()
    )
    # Take one extra row for the rollup's grand total, which has a null fingerprint and is among the largest counts.
    counts = dict(
        counts_df.filter(col("count") > min_rows * fraction)
        .orderBy(desc("count"))
        .take(at_most + 1)
    )
    return [
        value
        for value, count in counts.items()
        if value is not None and count > min_share * counts[None]
    ]


def has_few_duplicates(rows: DataFrame, at_most: int) -> bool:
    """Check by sampling that no row of a large stored table occurs more than `at_most` times.

    Estimated counts must not exceed half the limit, which keeps the probability of a miss below 1e-12. Returns False
    without sampling if the DataFrame is small or expensive to recompute.
    """
    if stored_bytes(rows) <= get_broadcast_threshold(
        rows.sparkSession
    ) or not is_simple_scan(rows):
        return False
    fingerprints = rows.select(xxhash64(*rows.columns).alias("fingerprint"))
    return not sample_hottest(fingerprints, max(at_most // 2, 1), 0, 1)


def split_off_large_groups(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups that fit in one task and oversized groups (None if there are none).

    The number of groups split off is capped at the shuffle partition count, N. No group outside the top N can be larger
    than an average partition.
    """
    is_large = build_hot_key_condition(
        rows, keys, at_most=get_shuffle_partitions(rows.sparkSession)
    )
    return (
        (rows, None)
        if is_large is None
        else (rows.filter(~is_large), rows.filter(is_large))
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(rows: DataFrame) -> int:
    """Estimate the task count for at most `TASK_BYTES` of on-disk input per task and at least one task per core."""
    return max(
        math.ceil(input_bytes(rows) / TASK_BYTES),
        rows.sparkSession.sparkContext.defaultParallelism,
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def needs_large_shuffle(rows: DataFrame, parents: DataFrame) -> bool:
    """Return whether a join may shuffle `rows` and the input is large enough for key skew to matter."""
    threshold = get_broadcast_threshold(rows.sparkSession)
    if (
        stored_bytes(rows) <= min(_SMALL_TABLE_BYTES, threshold)
        or stored_bytes(parents) <= threshold
    ):
        return False
    # Spark estimates a join as the product of its sides. Parents with small inputs are still broadcast at runtime.
    return (
        _sum_leaf_bytes(_get_optimized_plan(parents)) * _JOIN_GROWTH_FACTOR > threshold
    )


def input_bytes(rows: DataFrame) -> int:
    """Return the total on-disk size of a DataFrame's inputs without optimizing its plan."""
    return _sum_leaf_bytes(rows._jdf.queryExecution().analyzed())


def stored_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for a DataFrame, derived from its input file sizes."""
    return _get_optimized_plan(rows).stats().sizeInBytes()


def is_simple_scan(rows: DataFrame) -> bool:
    """Return whether a DataFrame only projects and filters one table, so recomputing it needs no shuffle."""
    plan = _get_optimized_plan(rows)
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return plan.children().isEmpty()


def _get_stats_cache_entry(*question) -> tuple[Lock, dict]:
    """Return the lock and stats dict for a cache key. The first thread to acquire the lock populates the dict."""
    with _STATS_CACHE_LOCK:
        return _cached_stats_entry(question)


@lru_cache(maxsize=256)
def _cached_stats_entry(question: tuple) -> tuple[Lock, dict]:
    return Lock(), {}


def _sum_leaf_bytes(plan) -> int:
    leaves = plan.collectLeaves()
    return sum(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )


def _get_optimized_plan(rows: DataFrame):
    return rows._jdf.queryExecution().optimizedPlan()
