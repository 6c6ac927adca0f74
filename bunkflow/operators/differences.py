"""Change detection between two versions of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from bunkflow.operators.skew import build_hot_key_condition, needs_large_shuffle
from bunkflow.operators.upserts import upsert
from bunkflow.sources.folders import materialize
from bunkflow.sources.store import StoredTable

CHANGE_TYPES = ("inserted", "updated", "deleted")


def diff_row_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each distinct row whose count changed, with `surplus` as its count in `after` minus that in `before`.

    Large tables skip map-side aggregation unless a row is heavily duplicated: it would barely shrink the shuffle, and
    each task would buffer or spill its entire input. Both DataFrames should be cheap to re-read.
    """
    signed_df = before.withColumn("surplus", lit(-1)).unionByName(
        after.withColumn("surplus", lit(1))
    )
    if (
        needs_large_shuffle(before, after)
        and build_hot_key_condition(signed_df, before.columns, at_most=1) is None
    ):
        signed_df = signed_df.repartition(*before.columns)
    return (
        signed_df.groupBy(before.columns)
        .agg(F.sum("surplus").alias("surplus"))
        .filter(col("surplus") != 0)
    )


def merge_changes(
    table: StoredTable,
    old_df: DataFrame,
    new_df: DataFrame,
    key: Sequence[str],
    ignored_columns: Sequence[str] = (),
    batch: str | None = None,
) -> DataFrame:
    """Merge the changes from `old_df`, a subset of `table`, to `new_df` into the table, and return the changed rows.

    `key` must be unique and non-null. Each returned row has a `change_type`; deleted rows have null value columns.
    Rows that differ only in `ignored_columns` are not updated, and partitions without changed rows are not rewritten.
    """
    value_columns = [column for column in old_df.columns if column not in key]
    compared_values = struct(
        *(column for column in value_columns if column not in ignored_columns)
    )
    change_type = (
        when(isnull("_old"), "inserted")
        .when(isnull("_new"), "deleted")
        .otherwise("updated")
    )
    changes_df = materialize(
        old_df.select(*key, compared_values.alias("_old"))
        .join(
            new_df.select(*key, *value_columns, compared_values.alias("_new")),
            list(key),
            "full",
        )
        .filter(~col("_old").eqNullSafe(col("_new")))
        .select(*old_df.columns, change_type.alias("change_type"), "_old")
    )
    upserts_df = changes_df.filter(col("change_type") != "deleted").select(
        old_df.columns
    )
    upsert(
        table,
        upserts_df,
        key,
        changes_df.filter(isnotnull("_old")).select(*key, "_old.*"),
        batch,
    )
    return changes_df.drop("_old")


def change_flags(changes_df: DataFrame) -> DataFrame:
    """Return one boolean column per change type, for counting changes."""
    return changes_df.select(
        *((col("change_type") == kind).alias(kind) for kind in CHANGE_TYPES)
    )
