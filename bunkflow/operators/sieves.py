"""Bloom filtering that keeps unmatched rows out of the shuffle when joining a batch to a large table.

The Bloom filter is stored as a table of 64-bit words. Its size is bounded, so it can be broadcast even when the batch
cannot. It has no false negatives but allows some false positives, so an exact join always follows.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from bunkflow.operators import joins
from bunkflow.operators.skew import needs_large_shuffle, stored_bytes
from bunkflow.sources.folders import materialize

# Maximum Bloom filter size in words. Exceeding its key capacity only raises the false positive rate.
SIEVE_WORDS = 1 << 20

# Gives a false positive rate of about 1%.
_KEYS_PER_WORD = 4

# Offsets into a key's hash from which its bit positions are read.
_BIT_OFFSETS = (40, 46, 52)


def split_by_bloom_filter(
    df: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df`, without shuffling it, into rows that may match a key in `batch` and rows that definitely do not.

    Returns `(df, None)` if the join is already cheap or the batch has more than half as many rows as `df`. Both
    DataFrames are scanned several times, so they should be cheap to read.
    """
    if not needs_large_shuffle(df, batch):
        return df, None
    batch_keys = batch.select(*(_cast_key_to_match(batch, key, df) for key in keys))
    batch_count = batch_keys.count()
    if 2 * batch_count > df.count():
        return df, None
    key_hash = xxhash64(*keys)
    word_index = pmod(
        key_hash, lit(min(batch_count // _KEYS_PER_WORD + 1, SIEVE_WORDS))
    )
    bit_positions = (
        shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in _BIT_OFFSETS
    )
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (call_function("shiftleft", lit(1).cast("long"), p) for p in bit_positions),
    )
    bloom_filter = broadcast(
        materialize(
            batch_keys.groupBy(word_index.alias("_word")).agg(
                bit_or(mask).alias("_bits")
            )
        )
    )
    might_match = (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) == mask)
    return df.join(bloom_filter, might_match, "left_semi"), df.join(
        bloom_filter, might_match, "left_anti"
    )


def filter_by_batch(
    df: DataFrame, batch: DataFrame, on: str | Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Apply a `left_semi` or `left_anti` join to a batch that grows with the data but matches a small fraction of `df`.

    A small batch is broadcast. For a larger one, its Bloom filter is broadcast and only candidate rows are shuffled.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if stored_bytes(batch) <= joins.CATALOGUE_BYTES:
        return joins.join_small_table(df, batch, keys, how).select(df.columns)
    candidates_df, unmatched_df = split_by_bloom_filter(df, batch, keys)
    origin = None if unmatched_df is None else df
    filtered_df = joins.join_parent(candidates_df, batch, keys, how, origin).select(
        df.columns
    )
    return (
        filtered_df
        if unmatched_df is None or how == "left_semi"
        else filtered_df.union(unmatched_df)
    )


def _cast_key_to_match(batch: DataFrame, key: str, df: DataFrame) -> Column:
    """Cast a batch key column to its type in `df`, since equal values of different types hash differently."""
    target_type = df.schema[key].dataType
    return (
        col(key)
        if dict(batch.dtypes)[key] == target_type.simpleString()
        else col(key).try_cast(target_type).alias(key)
    )
