"""Build and search a distributed sorted index, range-partitioned into blocks of roughly equal size.

A block's index entries are the build side. Queries are the probe side (`is_visitor`), and are replicated to every block
they could match. A task holds one block's entries in memory at a time and streams its probe rows, so a block can have
any number of probes.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

from bunkflow.llm.texts import run_start_mask, sorted_unique
from bunkflow.operators.skew import get_shuffle_partitions

BLOCK_ROWS = 1 << 17

_SAMPLES_PER_BLOCK = 16
# Bounds the number of sampled keys collected to the driver. Larger inputs get larger blocks instead.
_MAX_SAMPLES = 1 << 22

SearchFn = Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]


def compute_block_boundaries(entries: DataFrame, key: str) -> np.ndarray:
    """Return ascending block boundaries for the materialized `entries`. They affect partitioning, never results."""
    stride = max(1, BLOCK_ROWS // _SAMPLES_PER_BLOCK, entries.count() // _MAX_SAMPLES)
    sampled_keys = (
        entries.filter(pmod(xxhash64(*entries.columns), stride) == 0)
        .select(key)
        .toArrow()
    )
    return sorted_unique(
        np.sort(sampled_keys[key].to_numpy())[_SAMPLES_PER_BLOCK::_SAMPLES_PER_BLOCK]
    )


def assign_blocks(boundaries: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return np.searchsorted(boundaries, keys, side="right")


def search_blocks(
    df: DataFrame, build_index: Callable[[pa.RecordBatch], SearchFn], schema: str
) -> DataFrame:
    """Index each block's entries with `build_index` and return the search results for its probe rows.

    `df` must have a `block` column, an `is_visitor` flag marking probe rows, and any other columns the index needs.
    """

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block_batches in groupby(
            _split_by_block_and_role(batches),
            key=lambda batch: batch["block"][0].as_py(),
        ):
            entry_batches, search_fn = [], None
            for batch in block_batches:
                if not batch["is_visitor"][0].as_py():
                    entry_batches.append(batch)
                elif entry_batches:
                    search_fn = search_fn or build_index(
                        pa.concat_batches(entry_batches)
                    )
                    yield from search_fn(batch)

    # The rows are small but expensive to process, so adaptive query execution must not coalesce their partitions.
    partitioned_df = df.repartition(get_shuffle_partitions(df.sparkSession), "block")
    return partitioned_df.sortWithinPartitions("block", "is_visitor").mapInArrow(
        search_partition, schema
    )


def to_block_rows(
    entries: pa.RecordBatch, block_ids: np.ndarray, is_probe: bool
) -> pa.RecordBatch:
    """Append the `block` and `is_visitor` columns required by `search_blocks`."""
    probe_flags = pa.array(np.full(len(entries), is_probe))
    return entries.append_column(
        "block", pa.array(block_ids, pa.int64())
    ).append_column("is_visitor", probe_flags)


def _split_by_block_and_role(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        probe_flags = batch["is_visitor"].to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(
            run_start_mask(batch["block"].to_numpy()) | run_start_mask(probe_flags)
        )
        for start, stop in pairwise([*starts.tolist(), len(batch)]):
            yield batch.slice(start, stop - start)
