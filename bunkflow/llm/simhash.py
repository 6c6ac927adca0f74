"""Near-duplicate document detection using the Hamming distance between SimHash fingerprints.

Distinct fingerprints are sorted by Gray code rank, so that neighbours share most of their leading bits. Consecutive
fingerprints are grouped into tree nodes, and consecutive nodes into parent nodes. Each node stores the bits common to
all its descendants, excluding those stored by its ancestors. A search accumulates mismatched bits as it descends and
prunes a subtree as soon as they exceed the threshold. See Charikar, "Similarity estimation techniques from rounding
algorithms" (2002), and Tang et al., "Efficient processing of Hamming-distance-based similarity-search queries over
MapReduce" (2015).

Allowing r mismatches at any position would prune very few upper-level nodes. However, if the bits are split into r + 1
parts, there is always a rotation whose first k parts contain fewer than k mismatches, for every k (Qin and Xiao,
"Pigeonring", 2018). The index is therefore built once per rotation, and the search applies a threshold to each prefix.
This causes no false negatives, and each fingerprint probes only a few blocks regardless of corpus size.

Within a block, "residents" are the indexed rows and "visitors" are the query rows that probe them.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_and,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    lit,
    lower,
    lpad,
    struct,
)

from bunkflow.llm.blocks import (
    SearchFn,
    assign_blocks,
    compute_block_boundaries,
    to_block_rows,
    search_blocks,
)
from bunkflow.llm.texts import (
    rebatch_by_text_size,
    lengths_to_offsets,
    lengths_to_run_ids,
    positions_within_runs,
    run_start_mask,
    split_words,
    select_id_and_text,
)
from bunkflow.operators.graphs import connected_components
from bunkflow.operators.joins import join_small_table
from bunkflow.sources.folders import materialize

SHINGLE_SEED = 42

_FINGERPRINT_BITS = 64
_BRANCHING_FACTOR = 4
_BATCH_BYTES = 2 << 20
_SHINGLE_BATCH_SIZE = 1 << 18
_VISIT_BATCH_SIZE = 1 << 16

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)
_ENTRY_SCHEMA = "doc_id bigint, rotation bigint, code bigint"
_BLOCK_ROW_SCHEMA = f"{_ENTRY_SCHEMA}, block bigint, is_visitor boolean"

# Batches of (query indices, matching leaf indices).
SearchHits = Iterator[tuple[np.ndarray, np.ndarray]]


def simhash_duplicates(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Cluster the `documents` table in `source` by SimHash, using three-word shingles and a Hamming radius of 3."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    clusters = find_simhash_duplicates(docs, shingle_words=3, radius=3)
    clusters = clusters.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), _FINGERPRINT_BITS // 4, "0")
    )
    if target is None:
        return clusters
    clusters.write.parquet(target)
    return spark.read.parquet(target)


def find_simhash_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Cluster documents into connected components, linking fingerprints within Hamming distance `radius`.

    Returns one row per input row: `doc_id`, `fingerprint` (see `simhash_documents`), `component_id` (the minimum id in
    the component) and `kept` (whether `doc_id` equals `component_id`). The search has no false negatives. Texts without
    words have fingerprint 0 and are linked normally. Rows with the same id share a component. Rows with a null id are
    never linked, have a null component and are kept. Other columns are ignored, and empty input returns no rows.
    """
    fingerprints = materialize(simhash_documents(docs, shingle_words))
    linkable = fingerprints.dropna(subset="doc_id")
    id_bounds = F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    distinct = materialize(linkable.groupBy("fingerprint").agg(*id_bounds))
    duplicate_fingerprints = distinct.filter(col("first") < col("last")).drop("last")
    exact_edges = join_small_table(
        linkable, duplicate_fingerprints, "fingerprint"
    ).select("doc_id", "first")
    edges = exact_edges.union(
        link_fingerprints(
            distinct.select(col("first").alias("doc_id"), "fingerprint"), radius
        )
    )

    components = materialize(
        connected_components(edges).select(col("node").alias("doc_id"), "component")
    )
    component = coalesce("component", "doc_id")
    return join_small_table(fingerprints, components, "doc_id", "left").select(
        *fingerprints.columns,
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def simhash_documents(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's `doc_id` and the 64-bit SimHash `fingerprint` of its untruncated text, without a shuffle.

    A bit is set if it is set in the XXH64 hashes of more than half of the shingles, counting duplicates, so ties give
    0. A shingle is `shingle_words` consecutive words, ASCII-lowercased and joined by spaces. A shorter text produces a
    single shingle, and a null text or one without words produces none.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
            fingerprints = _compute_simhashes(batch["text"], shingle_words)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": fingerprints}
            )

    return select_id_and_text(docs).mapInArrow(
        fingerprint_batches, "doc_id bigint, fingerprint bigint"
    )


def link_fingerprints(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """Return edges (`a`, `b`) connecting exactly the ids whose fingerprints are transitively within `radius` bits.

    `fingerprints` must be materialized, with one `doc_id` per distinct `fingerprint` and no nulls. Tasks emit only a
    spanning forest of their matches, so a dense cluster of similar fingerprints is never expanded into all its pairs.
    """
    entries, blocks = _partition_index_entries(fingerprints, radius)
    routed = entries.mapInArrow(
        partial(_route_entries, radius, blocks), _BLOCK_ROW_SCHEMA
    )
    return search_blocks(
        routed, partial(_build_block_index, radius, _build_links), "a bigint, b bigint"
    )


def match_known_documents(
    docs: DataFrame, known: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Match new documents against previously stored fingerprints, without rereading the original texts.

    `known` must be the output of `simhash_documents` with the same `shingle_words`. See `match_fingerprints`.
    """
    return match_fingerprints(
        materialize(simhash_documents(docs, shingle_words)), known, radius
    )


def match_fingerprints(
    fingerprints: DataFrame, known: DataFrame, radius: int = 3
) -> DataFrame:
    """Return each `doc_id` and `fingerprint` with its nearest `known_id` and the Hamming `distance` to it.

    `fingerprints` must be materialized. Ties are broken by lowest id, and both match columns are null if nothing is
    within `radius`. The search has no false negatives. Null and duplicate ids are passed through, and null fingerprints
    never match. Known rows containing nulls are ignored, as are other columns. Empty input returns no rows.
    """
    fingerprints, known = (
        df.select("doc_id", "fingerprint") for df in (fingerprints, known)
    )
    distinct_known = (
        known.dropna()
        .groupBy("fingerprint")
        .agg(F.min("doc_id").cast("bigint").alias("doc_id"))
    )
    entries, blocks = _partition_index_entries(distinct_known, radius)
    residents = entries.withColumnRenamed("home", "block").withColumn(
        "is_visitor", lit(False)
    )
    # Query each distinct fingerprint once, using the fingerprint itself as the query id.
    queries = (
        fingerprints.select("fingerprint")
        .dropna()
        .distinct()
        .withColumn("doc_id", col("fingerprint"))
    )
    visitors = queries.mapInArrow(
        partial(_route_queries, radius, blocks), _BLOCK_ROW_SCHEMA
    )
    schema = "fingerprint bigint, distance bigint, known_id bigint"
    matches = search_blocks(
        residents.union(visitors),
        partial(_build_block_index, radius, _find_nearest_matches),
        schema,
    )
    nearest = matches.groupBy("fingerprint").agg(
        F.min(struct("distance", "known_id")).alias("nearest")
    )
    joined = join_small_table(fingerprints, materialize(nearest), "fingerprint", "left")
    return joined.select(
        "doc_id", "fingerprint", "nearest.known_id", "nearest.distance"
    )


def _partition_index_entries(
    fingerprints: DataFrame, radius: int
) -> tuple[DataFrame, Broadcast]:
    """Return the index entries with their block id (`home`), and a broadcast table of each block's common bits."""
    if not 0 <= radius < _FINGERPRINT_BITS // 4:
        raise ValueError(f"radius must lie between 0 and {_FINGERPRINT_BITS // 4 - 1}")
    entries = materialize(
        fingerprints.mapInArrow(
            partial(_rotate_fingerprints, radius), f"{_ENTRY_SCHEMA}, gray_rank bigint"
        )
    )
    boundaries = compute_block_boundaries(entries, "gray_rank")

    @arrow_udf("bigint")
    def compute_block_id(rotation: pa.Array, rank: pa.Array) -> pa.Array:
        return pa.array(
            rotation.to_numpy() * (len(boundaries) + 1)
            + assign_blocks(boundaries, rank.to_numpy())
        )

    assigned_entries = entries.withColumn(
        "home", compute_block_id("rotation", "gray_rank")
    ).drop("gray_rank")
    shared_bits = bit_and("code").alias("ones"), bitwise_not(bit_or("code")).alias(
        "zeros"
    )
    # Safe to collect: there is one row per block, and `compute_block_boundaries` caps the number of blocks.
    blocks = (
        assigned_entries.groupBy("rotation", "home")
        .agg(*shared_bits)
        .toArrow()
        .sort_by("home")
    )
    return assigned_entries, fingerprints.sparkSession.sparkContext.broadcast(blocks)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned 64-bit pattern in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class PatternTree:
    """A search tree over Gray-ordered bit patterns. `ones` and `zeros` are masks of each leaf's set and clear bits."""

    def __init__(self, ones: np.ndarray, zeros: np.ndarray):
        self._levels = []
        while len(ones) > _BRANCHING_FACTOR:
            starts = np.arange(0, len(ones), _BRANCHING_FACTOR)
            parent_ones = np.bitwise_and.reduceat(ones, starts)
            parent_zeros = np.bitwise_and.reduceat(zeros, starts)
            inherited_bits = np.repeat(parent_ones | parent_zeros, _BRANCHING_FACTOR)[
                : len(ones)
            ]
            self._levels.insert(0, (ones, (ones | zeros) & ~inherited_bits))
            ones, zeros = parent_ones, parent_zeros
        self._levels.insert(0, (ones, ones | zeros))

    def search(self, codes: np.ndarray, prefix_masks: list[np.uint64]) -> SearchHits:
        """Yield batches of (code, leaf) indices that differ in at most k bits of `prefix_masks[k]`, for every k."""
        stack = [
            (
                0,
                np.arange(len(codes)),
                np.zeros(len(codes), np.int64),
                np.zeros_like(codes),
            )
        ]
        while stack:
            depth, *frontier = stack.pop()
            if len(frontier[0]) > _VISIT_BATCH_SIZE:
                stack.append(
                    (depth, *(array[_VISIT_BATCH_SIZE:] for array in frontier))
                )
            query_idx, parents, diff_bits = (
                array[:_VISIT_BATCH_SIZE].repeat(_BRANCHING_FACTOR)
                for array in frontier
            )
            nodes = (
                parents * _BRANCHING_FACTOR
                + np.arange(len(parents)) % _BRANCHING_FACTOR
            )
            patterns, masks = self._levels[depth]
            diff_bits |= (
                codes[query_idx] ^ patterns.take(nodes, mode="clip")
            ) & masks.take(nodes, mode="clip")
            is_match = nodes < len(patterns)
            for max_distance, prefix_mask in enumerate(prefix_masks):
                is_match &= np.bitwise_count(diff_bits & prefix_mask) <= max_distance
            if depth + 1 == len(self._levels):
                yield query_idx[is_match], nodes[is_match]
            else:
                stack.append(
                    (
                        depth + 1,
                        query_idx[is_match],
                        nodes[is_match],
                        diff_bits[is_match],
                    )
                )


def _compute_simhashes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.vocabulary.cast(pa.large_binary())
    separator = pa.scalar(b" ", pa.large_binary())
    widths = np.minimum(words.lengths, shingle_words)
    shingle_counts = np.where(widths > 0, words.lengths - widths + 1, 0)
    all_doc_idx = lengths_to_run_ids(shingle_counts)
    all_offsets = lengths_to_offsets(words.lengths)[
        all_doc_idx
    ] + positions_within_runs(shingle_counts)

    bit_counts = np.zeros((len(texts), 8, 8), np.int64)
    for start in range(0, len(all_doc_idx), _SHINGLE_BATCH_SIZE):
        doc_idx, offsets = (
            values[start : start + _SHINGLE_BATCH_SIZE]
            for values in (all_doc_idx, all_offsets)
        )
        word_ids = words.ids[
            np.repeat(offsets, widths[doc_idx]) + positions_within_runs(widths[doc_idx])
        ]
        windows = pa.LargeListArray.from_arrays(
            lengths_to_offsets(widths[doc_idx]), vocabulary.take(word_ids)
        )
        shingles = pc.binary_join(windows, separator).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)),
            "<u8",
            len(shingles),
        )
        for byte_idx, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            histograms = np.bincount(
                doc_idx * 256 + values, minlength=256 * len(texts)
            ).reshape(-1, 256)
            bit_counts[:, byte_idx] += histograms @ _BYTE_TO_BITS
    majority_bits = (
        2 * bit_counts.reshape(-1, _FINGERPRINT_BITS) > shingle_counts[:, None]
    )
    return np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()


def _part_start(part: int, radius: int) -> int:
    return _FINGERPRINT_BITS * part // (radius + 1)


def _prefix_masks(rotation: int, radius: int) -> list[np.uint64]:
    """Return bit masks covering the first part of a rotated code, its first two parts, and so on."""
    widths = (
        _part_start(rotation + 1 + part, radius) - _part_start(rotation, radius)
        for part in range(radius + 1)
    )
    return [
        np.uint64((1 << _FINGERPRINT_BITS) - (1 << (_FINGERPRINT_BITS - width)))
        for width in widths
    ]


def _rotate_fingerprints(
    radius: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = _as_uint64(batch["fingerprint"])
        for rotation in range(radius + 1):
            shift = _part_start(rotation, radius)
            codes = (fingerprints << np.uint64(shift)) | (
                fingerprints >> np.uint64(-shift % _FINGERPRINT_BITS)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "rotation": np.full(len(batch), rotation),
                    "code": codes.view(np.int64),
                    # The Gray code is cyclic, so treating ranks as signed only shifts its starting point.
                    "gray_rank": gray_rank(codes).view(np.int64),
                }
            )


def _route_entries(
    radius: int, blocks: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each entry as an index row for its own block, and as a query row for that and any later candidate blocks."""
    find_candidate_blocks = _build_routing_index(radius, blocks.value)
    for batch in batches:
        entries = batch.drop_columns("home")
        home_blocks = batch["home"].to_numpy()
        yield to_block_rows(entries, home_blocks, False)
        for query_idx, block_ids in find_candidate_blocks(entries):
            should_probe = block_ids >= home_blocks[query_idx]
            yield to_block_rows(
                entries.take(query_idx[should_probe]), block_ids[should_probe], True
            )


def _route_queries(
    radius: int, blocks: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each rotation of each fingerprint as a query row for all its candidate blocks."""
    find_candidate_blocks = _build_routing_index(radius, blocks.value)
    for entries in _rotate_fingerprints(radius, batches):
        for query_idx, block_ids in find_candidate_blocks(entries):
            yield to_block_rows(
                entries.drop_columns("gray_rank").take(query_idx), block_ids, True
            )


def _build_routing_index(
    radius: int, blocks: pa.Table
) -> Callable[[pa.RecordBatch], SearchHits]:
    """Build one tree of blocks per rotation, and return a function that maps entries to candidate block ids."""
    trees = {}
    for rotation in pc.unique(blocks["rotation"]).to_pylist():
        subset = blocks.filter(pc.field("rotation") == rotation)
        trees[rotation] = subset["home"].to_numpy(), PatternTree(
            _as_uint64(subset["ones"]), _as_uint64(subset["zeros"])
        )

    def find_candidate_blocks(entries: pa.RecordBatch) -> SearchHits:
        for rotation, (block_ids, tree) in trees.items():
            rows = np.flatnonzero(entries["rotation"].to_numpy() == rotation)
            for query_idx, leaf_idx in tree.search(
                _as_uint64(entries["code"])[rows], _prefix_masks(rotation, radius)
            ):
                yield rows[query_idx], block_ids[leaf_idx]

    return find_candidate_blocks


def _build_block_index(
    radius: int, report: Callable[..., pa.RecordBatch], residents: pa.RecordBatch
) -> SearchFn:
    residents = residents.take(
        np.argsort(gray_rank(_as_uint64(residents["code"])).view(np.int64))
    )
    codes = _as_uint64(residents["code"])
    prefix_masks = _prefix_masks(residents["rotation"][0].as_py(), radius)
    tree = PatternTree(codes, ~codes)
    return lambda visitors: [
        report(
            residents, visitors, tree.search(_as_uint64(visitors["code"]), prefix_masks)
        )
    ]


def _build_links(
    residents: pa.RecordBatch, visitors: pa.RecordBatch, reached: SearchHits
) -> pa.RecordBatch:
    all_ids = np.append(residents["doc_id"].to_numpy(), visitors["doc_id"].to_numpy())
    unique_ids, node_idx = np.unique(all_ids, return_inverse=True)
    roots = np.arange(len(unique_ids))
    for query_idx, leaf_idx in reached:
        roots = _union_components(
            roots, node_idx[len(residents) + query_idx], node_idx[leaf_idx]
        )
    non_root_idx = np.flatnonzero(roots != np.arange(len(unique_ids)))
    return pa.record_batch(
        {"a": unique_ids[non_root_idx], "b": unique_ids[roots[non_root_idx]]}
    )


def _find_nearest_matches(
    residents: pa.RecordBatch, visitors: pa.RecordBatch, reached: SearchHits
) -> pa.RecordBatch:
    """Return the nearest indexed row for each matched query, retaining only the best match so far to bound memory."""
    best = np.zeros((3, 0), np.int64)
    for query_idx, leaf_idx in reached:
        distances = np.bitwise_count(
            _as_uint64(visitors["code"])[query_idx]
            ^ _as_uint64(residents["code"])[leaf_idx]
        )
        candidates = np.hstack(
            [best, [residents["doc_id"].to_numpy()[leaf_idx], distances, query_idx]]
        )
        candidates = candidates[:, np.lexsort(candidates)]
        best = candidates[:, run_start_mask(candidates[-1])]
    ids, distances, query_idx = best
    return pa.record_batch(
        {
            "fingerprint": visitors["doc_id"].take(query_idx),
            "distance": distances,
            "known_id": ids,
        }
    )


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge the components joined by the (`src`, `dst`) edges, and return the minimum node of each node's component."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _as_uint64(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return values.to_numpy().view(np.uint64)
