"""Surrogate key generation and duplicate row numbering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    first,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from bunkflow.operators.skew import has_few_duplicates, get_shuffle_partitions

# Number of independent counters that generate keys. A trillion rows give about a million per counter.
KEY_COUNTERS = 1 << 20

# Maximum number of copies of a row that a task generates at once.
COPIES_PER_CHUNK = 4096


def with_surrogate_key(
    df: DataFrame, name: str, natural_key: Sequence[str], after: int = 0
) -> DataFrame:
    """Prepend a unique surrogate key greater than `after`, deterministic regardless of row order or partitioning.

    `natural_key` must be unique. It is hashed to a counter, and counter `c` generates `c`, `c + KEY_COUNTERS`, etc.
    This needs one balanced shuffle and no global sort, and unlike a plain hash it cannot collide. Keys have gaps.
    """
    turn = (
        row_number()
        .over(Window.partitionBy("_counter").orderBy(*natural_key))
        .cast("bigint")
        - 1
    )
    return _repartition_by_counter(df, natural_key).select(
        _key(turn, after).alias(name), *df.columns
    )


def with_key_and_details(
    df: DataFrame, name: str, natural_key: Sequence[str], details: DataFrame
) -> DataFrame:
    """Add a key as `with_surrogate_key` does and left-join `details`, which must be unique on `natural_key`.

    The details are unioned with `df` before repartitioning by counter, so both operations share one shuffle.
    """
    detail_struct = struct(*details.drop(*natural_key).columns).alias("_detail")
    union_df = df.unionByName(
        details.dropna(subset=natural_key).select(*natural_key, detail_struct),
        allowMissingColumns=True,
    )
    window = Window.partitionBy("_counter").orderBy(*natural_key)
    turn = (
        count_if(isnull("_detail")).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        - 1
    )
    row_detail = first("_detail", ignorenulls=True).over(
        window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    return (
        _repartition_by_counter(union_df, natural_key)
        .withColumns({"_turn": turn, "_own": row_detail})
        .filter(isnull("_detail"))
        .select(_key(col("_turn"), 0).alias(name), *df.columns, "_own.*")
    )


def with_surrogate_key_for_duplicates(
    df: DataFrame, name: str, after: int = 0
) -> DataFrame:
    """Add a key as `with_surrogate_key` does, allowing duplicate rows.

    Duplicates are counted, split into chunks across counters, and expanded only after key assignment, so no task holds
    all copies of a row. A large table whose duplicates each fit in one chunk skips the count and gets the same keys.
    """
    chunk_key = [*df.columns, "_first"]
    if has_few_duplicates(df, COPIES_PER_CHUNK):
        single_chunk_df = df.withColumn("_first", lit(1).cast("bigint"))
        return with_surrogate_key(single_chunk_df, name, chunk_key, after).drop(
            "_first"
        )
    running_window = (
        Window.partitionBy("_counter")
        .orderBy(*chunk_key)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    chunk_size = col("_last") - col("_first") + 1
    return (
        _repartition_by_counter(
            _split_into_chunks(_count_duplicates(df), "_copies"), chunk_key
        )
        .withColumn("_taken", F.sum(chunk_size).over(running_window))
        .withColumn(
            "_turn", explode(sequence(col("_taken") - chunk_size, col("_taken") - 1))
        )
        .select(_key(col("_turn"), after).alias(name), *df.columns)
    )


def hash_id_to_key(id_column: str) -> Column:
    """Hash a unique `bigint` id to a surrogate key, without a shuffle or lookup.

    xxHash64 is invertible on a single 64-bit value, so distinct ids never collide.
    """
    return xxhash64(id_column)


def xor_key_with_id_hash(df: DataFrame, entity: str) -> DataFrame:
    """XOR `<entity>_key` with `hash_id_to_key` of `<entity>_id`. Applying it twice restores the key; null stays null.

    Hashes do not compress in a shuffle. XOR turns a key that equals its id's hash into zero, which does.
    """
    return df.withColumn(
        f"{entity}_key", col(f"{entity}_key").bitwiseXOR(hash_id_to_key(f"{entity}_id"))
    )


def get_max_key(df: DataFrame, column: str) -> int:
    """Return the maximum value of a key column, or 0 if there are no rows."""
    return df.agg(coalesce(F.max(column), lit(0))).first()[0]


def repeat_rows(df: DataFrame, count_column: str, index_column: str) -> DataFrame:
    """Repeat each row the number of times given in `count_column`, numbering the copies from 1 in `index_column`.

    Rows with a null, zero or negative count are dropped. Rows with large counts are first split into chunks and
    repartitioned across the cluster; all others are exploded without a shuffle.
    """
    small_df = _split_into_chunks(
        df.filter(col(count_column).between(1, COPIES_PER_CHUNK)), count_column
    )
    large_df = _split_into_chunks(
        df.filter(col(count_column) > COPIES_PER_CHUNK), count_column
    )
    # Chunks are tiny until exploded. An explicit partition count stops Spark from coalescing them into one task.
    repartitioned_df = large_df.repartition(
        get_shuffle_partitions(df.sparkSession), *large_df.columns
    )
    return (
        small_df.union(repartitioned_df)
        .withColumn(index_column, explode(sequence("_first", "_last")))
        .drop("_first", "_last")
    )


def number_duplicates(df: DataFrame, index_column: str) -> DataFrame:
    """Number duplicate rows 1, 2, ... in `index_column`, making every row unique.

    Duplicates are counted and re-expanded, because a window would send all copies of a row to one task.
    """
    return repeat_rows(_count_duplicates(df), "_copies", index_column).drop("_copies")


def _count_duplicates(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))


def _split_into_chunks(df: DataFrame, count_column: str) -> DataFrame:
    """Split each row's range from 1 to `count_column` into chunks with inclusive bounds `_first` and `_last`."""
    count = col(count_column).cast("bigint")
    chunks = df.withColumn(
        "_first", explode(sequence(lit(1), count, lit(COPIES_PER_CHUNK)))
    )
    return chunks.withColumn(
        "_last", least(count, col("_first") + (COPIES_PER_CHUNK - 1))
    )


def _repartition_by_counter(df: DataFrame, natural_key: Sequence[str]) -> DataFrame:
    """Repartition by counter. The `_counter` column is added after the shuffle, since hashes do not compress."""
    counter = pmod(xxhash64(*natural_key), lit(KEY_COUNTERS))
    return df.repartition(counter).withColumn("_counter", counter)


def _key(turn: Column, after: int) -> Column:
    return turn * KEY_COUNTERS + col("_counter") + (after + 1)
