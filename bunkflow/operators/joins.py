"""Skew-tolerant joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    explode,
    greatest,
    inline_outer,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from bunkflow.operators.skew import (
    get_broadcast_threshold,
    build_hot_key_condition,
    is_simple_scan,
    needs_large_shuffle,
    get_shuffle_partitions,
    stored_bytes,
    estimate_task_count,
)
from bunkflow.sources.folders import materialize

# Maximum on-disk size of a table that `join_small_table` broadcasts.
CATALOGUE_BYTES = 8 << 20

# Salt at most this many hot keys. Any other key holds under 1% of the rows and is left to adaptive execution (AQE).
_MAX_SALTED_KEYS = 100


def join_parent(
    rows: DataFrame,
    parents: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    origin: DataFrame | None = None,
    small_tasks: bool = False,
) -> DataFrame:
    """Join `rows` to `parents` on a key that may be heavily skewed in `rows`.

    `parents` grows with the data, so there is no broadcast hint: Spark broadcasts it while it is under the threshold.
    Above that, hot keys are salted. The salt comes from the source partition id, which is stable across task retries,
    and the matching parent rows are replicated for every salt value. `how` is `inner` or any of the `left` joins.

    Hot keys are detected in `origin`, the stored table that `rows` derives from. It can be omitted if `rows` is a
    simple scan. Other inputs without an `origin` are not computed twice, and rely only on `prepare_for_skew_join`.

    AQE sizes tasks by compressed bytes, so it packs many narrow rows into each task. With `small_tasks`, the task count
    of a large shuffle scales with the size of `origin`, which bounds the amount of data each task sorts.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if origin is None and is_simple_scan(rows):
        origin = rows
    is_large = origin is not None and needs_large_shuffle(origin, parents)
    is_hot = (
        build_hot_key_condition(origin, keys, at_most=_MAX_SALTED_KEYS)
        if is_large
        else None
    )

    def build_join(
        left: DataFrame, right: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        if is_large and small_tasks:
            num_partitions = estimate_task_count(origin)
            # If both sides ended in a bare repartition, Spark would raise their partition count to the session default.
            right = prepare_for_skew_join(
                right.repartition(
                    num_partitions, *(greatest(key, key) for key in join_keys)
                ),
                join_keys,
            )
            left = left.repartition(num_partitions, *join_keys)
        return left.join(right, join_keys, how)

    if is_hot is None:
        return build_join(rows, prepare_for_skew_join(parents, keys), keys)

    num_salts = when(is_hot, get_shuffle_partitions(rows.sparkSession)).otherwise(1)
    salted_df = rows.withColumn("_lane", spark_partition_id() % num_salts)
    replicated_parents = parents.withColumn(
        "_lane", explode(sequence(lit(0), num_salts - 1))
    )
    return build_join(salted_df, replicated_parents, [*keys, "_lane"]).drop("_lane")


def join_parent_and_details(
    rows: DataFrame,
    parents: DataFrame,
    details: DataFrame,
    on: str,
    detail_key: str,
    how: str,
    origin: DataFrame,
) -> DataFrame:
    """Left-join `rows` to `details` by `on` and `detail_key`, then join to `parents` by `on` as `join_parent` does.

    If both joins would shuffle `rows`, they share one shuffle: the details are unioned with the rows and attached by a
    window function. Hot keys are salted by `detail_key`. Only a hot composite key falls back to two shuffles.
    """
    keys = [on, detail_key]
    both_need_shuffle = needs_large_shuffle(origin, details) and needs_large_shuffle(
        origin, parents
    )
    if (
        not both_need_shuffle
        or build_hot_key_condition(origin, keys, at_most=_MAX_SALTED_KEYS) is not None
    ):
        enriched_df = join_parent(rows, details, keys, "left", origin)
        return join_parent(enriched_df, parents, on, how, origin, small_tasks=True)

    is_hot = build_hot_key_condition(origin, [on], at_most=_MAX_SALTED_KEYS)
    num_salts = (
        lit(1)
        if is_hot is None
        else when(is_hot, get_shuffle_partitions(rows.sparkSession)).otherwise(1)
    )
    detail_structs = details.dropna(subset=keys).select(
        *keys, struct(*details.drop(*keys).columns).alias("_detail")
    )
    enriched_df = (
        rows.unionByName(detail_structs, allowMissingColumns=True)
        .withColumn("_lane", pmod(F.hash(detail_key), num_salts))
        .repartition(estimate_task_count(origin), on, "_lane")
        .withColumn(
            "_details",
            collect_list("_detail").over(Window.partitionBy(on, "_lane", detail_key)),
        )
        .filter(isnull("_detail"))
        .select(*rows.columns, "_lane", inline_outer("_details"))
    )
    replicated_parents = parents.withColumn(
        "_lane", explode(sequence(lit(0), num_salts - 1))
    )
    return enriched_df.join(replicated_parents, [on, "_lane"], how).drop("_lane")


def lookup_parents(
    subset_df: DataFrame, parents: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Apply `join_parent` to a subset of rows, such as a batch, that may be much smaller than `parents`.

    Unless `parents` can be broadcast, the subset is materialized so that hot key detection scans only the subset. If
    it is small, `parents` is pre-filtered to its keys with a broadcast semi-join before any shuffle.
    """
    if stored_bytes(parents) <= get_broadcast_threshold(parents.sparkSession):
        return subset_df.join(parents, on, how)
    subset_df = materialize(subset_df)
    if stored_bytes(subset_df) <= CATALOGUE_BYTES:
        parents = parents.join(
            broadcast(subset_df.select(on).distinct()), on, "left_semi"
        )
    return join_parent(subset_df, parents, on, how)


def materialize_for_size_estimate(parents: DataFrame, origin: DataFrame) -> DataFrame:
    """Materialize `parents`, a join result, if its unknown size could cause a full shuffle of `origin`."""
    return materialize(parents) if needs_large_shuffle(origin, parents) else parents


def prepare_for_skew_join(parents: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hide the partitioning of `parents` from the planner so that AQE can split skewed join partitions.

    AQE only does so if both sides are shuffled for the join itself, but an aggregate on the same key would keep its
    partitioning. `greatest(key, key)` leaves the key unchanged, but the planner does not recognise the equivalence.
    """
    return parents.withColumns({key: greatest(key, key) for key in keys})


def join_small_table(
    rows: DataFrame, catalogue: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table that is normally tiny and has too few keys to distribute a shuffle evenly.

    The table is broadcast if its files are small, even with auto-broadcast disabled. Otherwise `join_parent` is used.
    """
    if stored_bytes(catalogue) <= CATALOGUE_BYTES:
        return rows.join(
            broadcast(catalogue), on if isinstance(on, str) else list(on), how
        )
    return join_parent(rows, catalogue, on, how)
