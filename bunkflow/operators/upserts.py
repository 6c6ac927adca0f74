"""Key-based lookups and upserts on stored tables, limited to the affected partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from bunkflow.operators.sieves import filter_by_batch
from bunkflow.operators.skew import is_simple_scan
from bunkflow.sources.folders import materialize
from bunkflow.sources.store import StoredTable


def read_matching_rows(table: StoredTable, keys: DataFrame) -> DataFrame:
    """Read the stored rows that match a row of `keys` on all of its columns. `keys` should be cheap to recompute.

    If `keys` lacks the partition column, a column-pruned scan first finds the partitions to read.
    """

    def filter_by_keys(df: DataFrame) -> DataFrame:
        return filter_by_batch(df, keys.distinct(), keys.columns)

    if not table.is_partitioned():
        return filter_by_keys(table.read_or_empty())
    partition_source = (
        keys
        if table.partitioning.column in keys.columns
        else filter_by_keys(table.read())
    )
    return filter_by_keys(table.read(table.partitions_of(partition_source)))


def upsert(
    table: StoredTable,
    updates: DataFrame,
    key: Sequence[str],
    old: DataFrame | None = None,
    batch: str | None = None,
) -> None:
    """Upsert `updates`, replacing the stored rows whose key appears in `updates` or `old`. Key matching is null-safe.

    Only the partitions of `updates` and `old` are read and rewritten, so `old` must contain any stored rows that are
    being deleted or moved to another partition. Writes are idempotent when `batch` is given.
    """
    if not table.exists():
        table.overwrite(updates, None, batch)
        return
    updates = (
        updates
        if is_simple_scan(updates) and updates.inputFiles()
        else materialize(updates)
    )
    affected = (
        updates if old is None else updates.unionByName(old, allowMissingColumns=True)
    )
    partitions = table.partitions_of(affected)
    composite_key = struct(*key).alias("_key")
    existing = table.read(partitions).select("*", composite_key)
    unchanged = filter_by_batch(
        existing, affected.select(composite_key).distinct(), "_key", "left_anti"
    ).drop("_key")
    table.overwrite(unchanged.unionByName(updates), partitions, batch)
