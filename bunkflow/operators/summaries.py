"""Helpers for building small summary DataFrames over multiple large tables."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, from_json, inline, lit, zeroifnull


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with one row and no columns, for selecting literals."""
    return spark.range(1, numPartitions=1).select()


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], **column_types: str
) -> DataFrame:
    """Create a small DataFrame from literal config rows. Unlike `createDataFrame`, this starts no Python worker."""
    rows_json = json.dumps([dict(zip(column_types, row, strict=True)) for row in rows])
    schema = f"array<struct<{', '.join(map(': '.join, column_types.items()))}>>"
    return single_row_df(spark).select(
        inline(from_json(lit(rows_json), schema, {"mode": "FAILFAST"}))
    )


def create_metrics_df(
    spark: SparkSession, metrics: Mapping[str, float | None]
) -> DataFrame:
    """Create a single-row DataFrame with one `double` column per metric."""
    return single_row_df(spark).select(
        *(lit(value).cast("double").alias(name) for name, value in metrics.items())
    )


def create_labels_df(
    spark: SparkSession, column: str, labels: Iterable[str]
) -> DataFrame:
    """Create one row per label. Union these rows in before aggregating to keep empty groups in the result."""
    return single_row_df(spark).select(explode(lit(list(labels))).alias(column))


def sum_by_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of column sums per DataFrame, even if empty, with its name in `label_col`. True counts as 1."""
    labeled_dfs = [
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    ]
    labeled_dfs.append(create_labels_df(labeled_dfs[0].sparkSession, label_col, dfs))
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labeled_dfs
    )
    count_cols = [column for column in unioned.columns if column != label_col]
    return unioned.groupBy(label_col).agg(
        *(zeroifnull(F.sum(col(c).cast("bigint"))).alias(c) for c in count_cols)
    )


def count_rows_by_table(label_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its name in `label_col` and its `row_count`."""
    return sum_by_label(
        label_col,
        {name: df.select(lit(1).alias("row_count")) for name, df in tables.items()},
    )
