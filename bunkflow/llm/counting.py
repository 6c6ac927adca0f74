"""Build corpus-wide count tables of hashed keys and join them back to the documents containing those keys.

1. `store_blocks` encodes the documents in equally sized blocks.
2. `tally` explodes each block into its distinct keys and partitions them by hash range. Counts are pre-aggregated, so
   a block emits one row per key regardless of its frequency.
3. `build_count_table` sums the per-block counts, and `join_counts` joins the totals back to them. Both use native Spark
   operators and reuse the partitioning from `tally`, so the keys are shuffled only once.

A corpus has several keys per word, so shuffling one row per key would move many times the size of the text. Instead,
the keys of each block and range are shuffled as arrays, and the totals are returned as variable-length integers.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, get, lit, posexplode, shiftleft

from bunkflow.llm.texts import (
    rebatch_by_text_size,
    lengths_to_offsets,
    compress_integers,
    positions_within_runs,
    run_lengths,
    run_start_mask,
    select_id_and_text,
    decompress_integers,
)
from bunkflow.operators.skew import get_shuffle_partitions
from bunkflow.sources.folders import materialize_bucketed

# Bytes of text per block, and keys per hash range of a count table. These bound task memory.
BLOCK_BYTES = 12 << 20
KEYS_PER_RANGE = 1 << 20

Arrays = Sequence[np.ndarray]
ExplodeFn = Callable[[Arrays], Iterable[np.ndarray]]

# Takes a count table index and the in-block counts of a block's distinct keys, in ascending key order.
# Returns each key's count outside the block.
ExternalCountLookup = Callable[[int, np.ndarray], np.ndarray]
FinalizeFn = Callable[[Arrays, ExternalCountLookup], Mapping]

_BLOCK_SCHEMA = (
    "block bigint, n_keys bigint, doc_ids array<bigint>, arrays array<binary>"
)
_RUN_SCHEMA = """
    hash_range int, origin struct<block: bigint, place: bigint>,
    high array<byte>, middle array<int>, low array<byte>, n array<int>
"""
_KEY_COLUMNS = ["hash_range", "key"]

# A block splits each table's keys into two lists: singletons, which need no stored count, and repeated keys.
# A key's `place` packs its list id into the high bits and its position in that list into the low bits.
_POSITION_BITS = 32


def store_blocks(docs: DataFrame, encode: Callable[[pa.Array], Arrays]) -> DataFrame:
    """Encode the texts in blocks and materialize the result.

    `encode` must return arrays of non-negative integers, the first of which has one element per key.
    The table is bucketed by block so that `join_counts` does not shuffle it.
    """
    block_bytes = BLOCK_BYTES

    def encode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, batch in enumerate(
            rebatch_by_text_size(batches, block_bytes),
            TaskContext.get().partitionId() << 32,
        ):
            arrays = encode(batch["text"])
            yield pa.record_batch(
                {
                    "block": [block_id],
                    "n_keys": [len(arrays[0])],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(batch)], batch["doc_id"]
                    ),
                    "arrays": [[compress_integers(array) for array in arrays]],
                }
            )
        # Release unused Arrow memory, since later stages on this worker need it for NumPy.
        pa.default_memory_pool().release_unused()

    return materialize_bucketed(
        select_id_and_text(docs).mapInArrow(encode_blocks, _BLOCK_SCHEMA), "block"
    )


def count_keys(blocks: DataFrame) -> int:
    return blocks.agg(F.sum("n_keys")).first()[0] or 0


def tally(
    blocks: DataFrame, explode: ExplodeFn, keys: int, tables: int = 1
) -> DataFrame:
    """Return one row per `block` and distinct key, with its `place` and in-block count `n`, partitioned by hash range.

    `explode` yields a block's 64-bit hashes for each of the `tables` count tables, and `keys` is an upper bound on the
    keys per table. The top bits of a hash select its `hash_range`, and another 48 bits form its `key` in that range.
    The collision rate is therefore about 1 in 250 million, up to 70 billion keys, when all 64 bits are in use.
    """
    num_ranges = max(
        1 + keys // KEYS_PER_RANGE,
        get_shuffle_partitions(blocks.sparkSession) // tables,
    )

    def build_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, arrays in zip(
                batch["block"].to_pylist(), batch["arrays"], strict=True
            ):
                for table, hashes in enumerate(explode(_unpack_column(arrays.values))):
                    yield from _build_hash_runs(block_id, table, hashes, num_ranges)

    runs = (
        blocks.select("block", "arrays")
        .mapInArrow(build_runs, _RUN_SCHEMA)
        .repartitionById(num_ranges * tables, "hash_range")
    )
    position = col("position")
    high = get("high", position).cast("bigint")
    middle = col("value").cast("bigint")
    return runs.select("*", posexplode("middle").alias("position", "value")).select(
        "hash_range",
        (shiftleft(high, 40) + shiftleft(middle, 8) + get("low", position)).alias(
            "key"
        ),
        "origin.block",
        (col("origin.place") + position).alias("place"),
        coalesce(get("n", position), lit(1)).alias("n"),
    )


def build_count_table(block_counts: DataFrame, min_blocks: int = 1) -> DataFrame:
    """Return the `total` of each key in at least `min_blocks` blocks. A key unique to a block has no external count."""
    # Reference both columns so the aggregation reads the same columns as the join and the two share one shuffle.
    num_blocks = count(col("block") + col("place"))
    counts = block_counts.groupBy(_KEY_COLUMNS).agg(
        F.sum("n").alias("total"), num_blocks.alias("blocks")
    )
    return counts.filter(col("blocks") >= min_blocks).drop("blocks")


def join_counts(
    blocks: DataFrame,
    block_counts: DataFrame,
    counts: DataFrame,
    finalize: FinalizeFn,
    schema: str,
) -> DataFrame:
    """Return one row per document in `blocks`, with its `doc_id` and the `schema` columns computed by `finalize`.

    `finalize` receives a block's arrays and a lookup for its external counts: each key's total in `counts` minus the
    block's own `n` in `block_counts`.
    """

    def finalize_block(block: pa.Table, encoded_totals: pa.Table) -> pa.Table:
        def lookup_external_counts(table: int, local_counts: np.ndarray) -> np.ndarray:
            external_counts = np.zeros(len(local_counts), np.int64)
            for list_id, key_indices in _split_by_frequency(table, local_counts):
                positions, totals = _decode_totals(
                    encoded_totals.filter(encoded_totals["list"].to_numpy() == list_id)
                )
                external_counts[key_indices[positions]] = totals
            return external_counts

        columns = finalize(
            _unpack_column(block["arrays"][0].values), lookup_external_counts
        )
        return pa.table({"doc_id": block["doc_ids"][0].values, **columns})

    # A shuffle hash join is safe because each hash range of the count table is sized to fit in task memory.
    joined_df = block_counts.join(counts.hint("shuffle_hash"), _KEY_COLUMNS)
    external_counts_df = joined_df.select(
        "block", "place", (col("total") - col("n")).alias("total")
    )
    totals_by_block = external_counts_df.mapInArrow(
        _encode_totals, "block bigint, list bigint, steps binary, totals binary"
    ).groupBy("block")
    return (
        blocks.groupBy("block")
        .cogroup(totals_by_block)
        .applyInArrow(finalize_block, f"doc_id bigint, {schema}")
    )


def _split_by_frequency(
    table: int, counts: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    return enumerate(
        (np.flatnonzero(counts == 1), np.flatnonzero(counts > 1)), 2 * table
    )


def _build_hash_runs(
    block: int, table: int, hashes: np.ndarray, num_ranges: int
) -> Iterator[pa.RecordBatch]:
    """Yield a block's distinct hashes and their counts, packed into one row per list and hash range."""
    hashes = np.sort(hashes)
    is_run_start = run_start_mask(hashes)
    distinct_hashes = hashes[is_run_start]
    counts = run_lengths(is_run_start).astype(np.int32)
    for list_id, key_indices in _split_by_frequency(table, counts):
        keys = distinct_hashes[key_indices]
        # The byte after the range bits rarely changes across sorted keys, so it compresses well in the shuffle.
        range_ids, high = np.divmod(
            ((keys >> np.uint64(32)) * np.uint64(num_ranges)) >> np.uint64(24), 256
        )
        starts = np.flatnonzero(run_start_mask(range_ids))
        run_offsets = np.append(starts, len(keys)).astype(np.int32)
        origins = [np.full(len(starts), block), starts + (list_id << _POSITION_BITS)]
        count_lists = pa.ListArray.from_arrays(run_offsets, counts[key_indices])
        yield pa.record_batch(
            {
                "hash_range": range_ids[starts].astype(np.int32) + table * num_ranges,
                "origin": pa.StructArray.from_arrays(origins, ["block", "place"]),
                "high": pa.ListArray.from_arrays(run_offsets, high.astype(np.int8)),
                "middle": pa.ListArray.from_arrays(
                    run_offsets, (keys >> np.uint64(8)).astype(np.int32)
                ),
                "low": pa.ListArray.from_arrays(run_offsets, keys.astype(np.int8)),
                "n": (
                    count_lists
                    if list_id % 2
                    else pa.nulls(len(count_lists), count_lists.type)
                ),
            }
        )


def _encode_totals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Delta-encode each run of ascending `place` values as one row, omitting totals equal to the common value of 1.

    Each value in `steps` packs the delta from the previous position above two flag bits: whether it starts a run, and
    whether it has an explicit total.
    """
    for batch in batches:
        block_ids, packed_positions, totals = (
            column.to_numpy() for column in batch.columns
        )
        list_ids = packed_positions >> _POSITION_BITS
        positions = packed_positions & ((1 << _POSITION_BITS) - 1)
        deltas = np.diff(positions, prepend=0)
        has_total = totals != 1
        is_run_start = (
            run_start_mask(block_ids) | run_start_mask(list_ids) | (deltas < 0)
        )
        run_offsets = np.append(np.flatnonzero(is_run_start), len(batch))
        yield pa.record_batch(
            {
                "block": block_ids[is_run_start],
                "list": list_ids[is_run_start],
                "steps": _to_varints(
                    4 * np.where(is_run_start, positions, deltas)
                    + 2 * is_run_start
                    + has_total,
                    run_offsets,
                ),
                "totals": _to_varints(
                    totals[has_total], lengths_to_offsets(has_total)[run_offsets]
                ),
            }
        )


def _decode_totals(encoded_totals: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    packed_deltas = _from_varints(encoded_totals["steps"])
    deltas = packed_deltas >> 2
    is_run_start = packed_deltas & 2 > 0
    totals = np.ones(len(packed_deltas), np.int64)
    totals[packed_deltas & 1 > 0] = _from_varints(encoded_totals["totals"])
    prefix_sums = np.cumsum(deltas)
    return (
        prefix_sums
        - np.repeat(
            prefix_sums[is_run_start] - deltas[is_run_start], run_lengths(is_run_start)
        ),
        totals,
    )


def _to_varints(values: np.ndarray, run_offsets: np.ndarray) -> pa.Array:
    """Encode runs of non-negative integers as varints: 7 bits per byte, with the high bit marking each first byte."""
    byte_offsets = lengths_to_offsets(
        1 + np.searchsorted(1 << np.arange(7, 63, 7), values, side="right")
    )
    data = np.empty(byte_offsets[-1], np.uint8)
    write_positions = byte_offsets[:-1]
    start_flag = 0x80
    while len(values):
        data[write_positions] = values & 0x7F | start_flag
        has_more_bytes = values > 0x7F
        values = values[has_more_bytes] >> 7
        write_positions = write_positions[has_more_bytes] + 1
        start_flag = 0
    buffers = [
        None,
        pa.py_buffer(byte_offsets[run_offsets].astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(run_offsets) - 1, buffers)


def _from_varints(runs: pa.ChunkedArray) -> np.ndarray:
    data = np.frombuffer(b"".join(runs.to_pylist()), np.uint8)
    is_first_byte = data > 0x7F
    return np.add.reduceat(
        (data & 0x7F) << 7 * positions_within_runs(run_lengths(is_first_byte)),
        np.flatnonzero(is_first_byte),
    )


def _unpack_column(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [decompress_integers(packed) for packed in column.to_pylist()]
