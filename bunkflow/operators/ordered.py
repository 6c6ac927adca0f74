"""Row numbering and running aggregates over a whole table or over groups of any size.

A window processes each group in one task. A whole table or a large group is instead range-partitioned into equally
sized slices, and each slice is combined with a small summary of the preceding ones. The slices are materialized because
range boundaries are sampled, and both passes must see the same boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from bunkflow.operators.skew import split_off_large_groups, estimate_task_count
from bunkflow.sources.folders import checkpoint, materialize

# Number of low bits in which `monotonically_increasing_id` stores the row's index within its partition.
_ROW_BITS = 33

Measure = tuple[Callable[[Column | str], Column], Column]

# Functions that merge two partial results of each supported aggregate. Either result may be null.
_COMBINE = {
    F.sum: lambda left, right: coalesce(left + right, left, right),
    F.min: least,
    F.max: greatest,
}


def with_global_row_number(
    df: DataFrame, name: str, order: Sequence[Column | str]
) -> DataFrame:
    """Sort `df` globally by `order` and prepend a consecutive, 1-based row number."""
    sorted_df = checkpoint(
        df.orderBy(*order).withColumn(name, monotonically_increasing_id())
    )
    slice_id = shiftright(name, _ROW_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(slice_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=1,
    )
    slice_offset = get(lit(list(offsets)).cast("array<bigint>"), slice_id)
    return sorted_df.select(
        (slice_offset + col(name).bitwiseAND((1 << _ROW_BITS) - 1)).alias(name),
        *df.columns
    )


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    small_tasks: bool = False,
    **measures: Measure
) -> DataFrame:
    """Add a column per measure that aggregates the preceding rows in the group, or is null if there are none.

    A measure pairs `F.sum`, `F.min` or `F.max` with the value to aggregate. Keys must be non-null, and `order` must
    have no ties within a group. `df` is scanned several times, so it should be cheap to read.
    See `join_parent` for `small_tasks`.
    """
    small_df, large_df = split_off_large_groups(df, keys)
    if small_tasks:
        small_df = small_df.repartition(estimate_task_count(df), *keys)
    windowed_df = small_df.withColumns(_build_window_aggregates(keys, order, measures))
    return (
        windowed_df
        if large_df is None
        else windowed_df.union(_aggregate_by_slices(large_df, keys, order, measures))
    )


def with_group_row_number(
    df: DataFrame, name: str, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based row number within each group."""
    counted_df = with_preceding_aggregates(df, keys, order, **{name: (F.sum, lit(1))})
    return counted_df.withColumn(name, coalesce(name, lit(0)) + 1)


def _build_window_aggregates(
    keys: Sequence[str], order: Sequence[Column | str], measures: Mapping[str, Measure]
) -> dict[str, Column]:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return {
        name: aggregate(value).over(preceding_window)
        for name, (aggregate, value) in measures.items()
    }


def _aggregate_by_slices(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    measures: Mapping[str, Measure],
) -> DataFrame:
    sliced_df = materialize(
        df.repartitionByRange(*keys, *order).withColumn("_slice", spark_partition_id())
    )
    slice_keys = [*keys, "_slice"]
    slice_totals = sliced_df.groupBy(slice_keys).agg(
        *(aggregate(value).alias(name) for name, (aggregate, value) in measures.items())
    )
    slice_measures = {
        name: (aggregate, col(name)) for name, (aggregate, _) in measures.items()
    }
    # Safe to broadcast: each row starts a group or a slice, and neither can outnumber the partitions.
    preceding_totals = broadcast(
        slice_totals.withColumns(
            _build_window_aggregates(keys, ["_slice"], slice_measures)
        )
    )
    local_aggregates = _build_window_aggregates(slice_keys, order, measures)
    merged_aggregates = (
        _COMBINE[aggregate](col(name), local_aggregates[name]).alias(name)
        for name, (aggregate, _) in measures.items()
    )
    return sliced_df.join(preceding_totals, slice_keys).select(
        *df.columns, *merged_aggregates
    )
