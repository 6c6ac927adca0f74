"""Batch lookups and updates by key. For a single key, pass a one-row batch.

Keys may be composite and need not be unique in the table. Null or unknown keys in a batch match nothing.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, date_sub, lit, max_by, struct, when

from bunkflow.operators.joins import join_parent


def look_up(table: DataFrame, lookups: DataFrame, key: Sequence[str]) -> DataFrame:
    """Inner-join `lookups` to `table`, returning the non-key lookup columns followed by the table's columns."""
    extra_columns = [column for column in lookups.columns if column not in key]
    # A unique id can only be skewed on the lookup side. A composite key can also be heavily duplicated in the table.
    matched_df = (
        join_parent(lookups, table, key)
        if len(key) == 1
        else join_parent(table, lookups, key)
    )
    return matched_df.select(*extra_columns, *table.columns)


def update_column(
    table: DataFrame,
    updates: DataFrame,
    key: Sequence[str],
    column: str,
    order: Sequence[str],
) -> DataFrame:
    """Set `column` to each key's latest update by `order`, even if null, and add an `updated` flag."""
    latest_df = updates.groupBy(*key).agg(
        max_by(column, struct(*order)).alias("_value"), lit(True).alias("updated")
    )
    return (
        join_parent(table, latest_df, key, "left")
        .withColumn(column, when(col("updated"), col("_value")).otherwise(col(column)))
        .select(*table.columns, col("updated").isNotNull().alias("updated"))
    )


def move_earlier(
    table: DataFrame, shifts: DataFrame, key: Sequence[str], column: str
) -> DataFrame:
    """Subtract one day from `column` for each row of `shifts` with the same key, and add `days_shifted`."""
    shift_counts = shifts.groupBy(*key).agg(count("*").alias("days_shifted"))
    return (
        join_parent(table, shift_counts, key, "left")
        .fillna(0, "days_shifted")
        .withColumn(column, date_sub(column, col("days_shifted").cast("int")))
        .select(*table.columns, "days_shifted")
    )
