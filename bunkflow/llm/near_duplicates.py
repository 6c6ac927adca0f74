"""Detect near-duplicate documents using bottom-k sketches of their word shingles.

See Broder, "On the resemblance and containment of documents" (1997), for the sketch and its estimator, and Chaudhuri,
Ganti and Kaushik, "A primitive operator for similarity joins in data cleaning" (2006), for probing rare values only.
Where that still yields too many candidates, the prefix filter of Xiao, Wang, Lin and Yu, "Efficient similarity joins
for near duplicate detection" (2008), is applied to the full shingle sets.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct, to_json

from bunkflow.llm import counting
from bunkflow.llm.linking import cluster_similar_documents
from bunkflow.llm.texts import (
    hash_strings,
    ngram_hashes,
    lengths_to_offsets,
    lengths_to_run_ids,
    positions_within_runs,
    sorted_unique,
    split_words,
)
from bunkflow.operators.joins import join_small_table
from bunkflow.sources.folders import materialize

_SIGNATURE_SCHEMA = "n_shingles bigint, bytes bigint, digest binary, keys array<bigint>"
_PREFIX_SCHEMA = "keys array<bigint>, n_core bigint"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    Two documents are near duplicates if their sets of `shingle_words`-word shingles have a Jaccard similarity of at
    least `percent`. A sketch retains the `sketch_size` lowest hashes of a set. The false negative probability is at
    most `miss_chance` for a pair exactly at the threshold, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 75
    sketch_size: int = 128
    miss_chance: float = 1e-7

    def __post_init__(self):
        if min(self.shingle_words, self.sketch_size) < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words and sketch_size must be positive, and percent between 1 and 100"
            )
        if self.least_agreement() < 1:
            raise ValueError(
                "the sketch is too small to keep to miss_chance at this threshold"
            )

    def least_agreement(self) -> int:
        """Return how many values of a full sketch of their union near duplicates must share (a binomial quantile)."""
        size = self.sketch_size
        threshold = self.percent / 100
        if threshold == 1:
            return size
        log_odds = math.log(threshold / (1 - threshold))
        log_pmf = (
            math.log(math.comb(size, n)) + n * log_odds + size * math.log(1 - threshold)
            for n in range(size)
        )
        return sum(
            cdf <= self.miss_chance for cdf in accumulate(map(math.exp, log_pmf))
        )


def near_duplicates(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Cluster near duplicates in a folder's `documents` table (five-word shingles, Jaccard similarity >= 0.75)."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    clusters = find_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=75))
    if target is None:
        return clusters
    clusters.write.parquet(target)
    return spark.read.parquet(target)


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents into connected components of near duplicates.

    Every shingle is hashed once, and each document retains its lowest hashes. Candidate pairs come from the posting
    lists of those hashes. The sketch of a pair's union estimates their similarity and prunes most pairs; the rest are
    verified on their full shingle sets, so there are no false positives.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the minimum id in the cluster) and `kept`
    (whether the row has that id). Words are compared after ASCII lowercasing, and texts are never truncated. A text
    shorter than a shingle counts as one shingle. A null text, or one without words, has no shingles and is never
    linked. Rows with the same id belong to the same cluster. A row with a null id is kept, with a null component. Other
    columns are ignored, and empty input produces no rows.
    """
    sketcher = _Sketcher(config)

    def compute_prefix_keys(texts: DataFrame) -> DataFrame:
        return _map_with_document_frequencies(
            texts, sketcher.whole_sets, sketcher.prefixes, _PREFIX_SCHEMA
        )

    signatures = materialize(
        _map_with_document_frequencies(
            docs, sketcher.sketch, sketcher.choose_lists, _SIGNATURE_SCHEMA
        )
    )
    clusters = cluster_similar_documents(
        docs, signatures, sketcher.matcher, compute_prefix_keys
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, preserving all columns regardless of their names.

    Exactly one row per cluster is kept. If several share the minimum id, the one whose text sorts last is chosen.
    """
    id_counts = (
        find_near_duplicates(docs, config)
        .dropna(subset="doc_id")
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicate_ids = materialize(
        id_counts.filter(~col("kept") | (col("count") > 1)).select("doc_id", "kept")
    )
    rows = docs.select(col("doc_id").cast("bigint"), struct("*").alias("row"))
    unique_rows = join_small_table(rows, duplicate_ids, "doc_id", "left_anti")
    tied_rows = join_small_table(
        rows, duplicate_ids.filter(col("kept")), "doc_id", "left_semi"
    )
    deduplicated = tied_rows.groupBy("doc_id").agg(
        max_by("row", struct("row.text", to_json("row"))).alias("row")
    )
    return unique_rows.union(deduplicated).select("row.*")


def _map_with_document_frequencies(
    docs: DataFrame, encode: Callable, finalize: counting.FinalizeFn, schema: str
) -> DataFrame:
    """Encode each document with `encode`, then apply `finalize` with the document frequency of each encoded value."""
    blocks = counting.store_blocks(docs, encode)
    value_counts = counting.tally(
        blocks, lambda block: block[:1], counting.count_keys(blocks)
    )
    return counting.join_counts(
        blocks,
        value_counts,
        counting.build_count_table(value_counts, min_blocks=2),
        finalize,
        schema,
    )


def _select_rarest_shared_values(
    values: np.ndarray,
    sizes: np.ndarray,
    get_external_counts: counting.ExternalCountLookup,
    prefix_lengths: np.ndarray,
) -> tuple[pa.ListArray, np.ndarray]:
    """Select each set's `prefix_lengths` rarest values.

    Returns the values that also occur in another set, rarest first, and the number that are unique to each set.
    """
    _, inverse, block_counts = np.unique(
        values, return_inverse=True, return_counts=True
    )
    doc_frequencies = (block_counts + get_external_counts(0, block_counts))[inverse]
    set_ids = lengths_to_run_ids(sizes)
    prefix_indices = np.lexsort((values, doc_frequencies, set_ids))[
        positions_within_runs(sizes) < prefix_lengths[set_ids]
    ]
    shared_indices = prefix_indices[doc_frequencies[prefix_indices] > 1]
    shared_counts = np.bincount(set_ids[shared_indices], minlength=len(sizes))
    return (
        pa.ListArray.from_arrays(
            lengths_to_offsets(shared_counts).astype(np.int32),
            values[shared_indices].view(np.int64),
        ),
        prefix_lengths - shared_counts,
    )


class _Sketcher:
    """Shingling, sketching and matching steps that run on the executors."""

    def __init__(self, config: SimilarityConfig):
        self.width = config.shingle_words
        self.percent = config.percent
        self.size = config.sketch_size
        self.agreement = config.least_agreement()

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order, so the leading values form its sketch."""
        words = split_words(pc.ascii_lower(texts))
        hashes = ngram_hashes(
            hash_strings(words.vocabulary)[words.ids], words.lengths, self.width
        )
        spans = pairwise(lengths_to_offsets(words.lengths).tolist())
        return [
            sorted_unique(hashes[max(start, min(start + self.width, stop) - 1) : stop])
            for start, stop in spans
        ]

    def sketch(self, texts: pa.Array) -> counting.Arrays:
        sets = self.shingle_sets(texts)
        # Bottom-k hashes are skewed low. Swap their bytes to distribute them evenly across the hash ranges.
        values = np.concatenate([shingles[: self.size] for shingles in sets]).byteswap()
        digests = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, sets)), "<u8")
        return (
            values,
            np.array([len(shingles) for shingles in sets]),
            pc.binary_length(texts).to_numpy(),
            digests,
        )

    def choose_lists(
        self, block: counting.Arrays, get_external_counts: counting.ExternalCountLookup
    ) -> dict:
        """Select the posting lists that each document must probe for candidates.

        Two sketches that share n values still share one after each drops its n - 1 most frequent values. The long
        posting lists of common passages can therefore be skipped, as can lists that hold a single document.
        """
        set_sizes, text_bytes, digests = (array.view(np.int64) for array in block[1:])
        sketch_sizes = np.minimum(set_sizes, self.size)
        return {
            "n_shingles": set_sizes,
            "bytes": text_bytes,
            "digest": [digest.tobytes() for digest in digests.reshape(-1, 2)],
            "keys": _select_rarest_shared_values(
                block[0],
                sketch_sizes,
                get_external_counts,
                sketch_sizes - self._least_overlap(set_sizes) + 1,
            )[0],
        }

    def whole_sets(self, texts: pa.Array) -> counting.Arrays:
        sets = self.shingle_sets(texts)
        return np.concatenate(sets), np.array([len(shingles) for shingles in sets])

    def prefixes(
        self, block: counting.Arrays, get_external_counts: counting.ExternalCountLookup
    ) -> dict:
        """Compute each document's prefix filter keys. The filter has no false negatives.

        At threshold t, the rarest shingle that two near duplicates share is among the rarest 1 - t of the larger set,
        and among the rarest (1 - t) / (1 + t) of the smaller: 1/4 and 1/7 at t = 0.75. Common boilerplate therefore
        only produces candidate pairs among documents that contain little else.
        """
        sizes = block[1].view(np.int64)
        min_overlap_any = -(-self.percent * sizes // 100)
        min_overlap_larger = -(-2 * self.percent * sizes // (100 + self.percent))
        keys, n_unshared = _select_rarest_shared_values(
            block[0], sizes, get_external_counts, sizes - min_overlap_any + 1
        )
        return {"keys": keys, "n_core": sizes - min_overlap_larger + 1 - n_unshared}

    def matcher(self, texts: pa.Array) -> Callable[[int, np.ndarray], np.ndarray]:
        """Build a matcher that filters by sketch overlap, then by union sketch, then by exact Jaccard similarity."""
        hash_sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in hash_sets])
        unique_hashes, ranks = np.unique(np.concatenate(hash_sets), return_inverse=True)
        rank_sets = np.split(ranks, np.cumsum(sizes)[:-1])
        sketches = np.full((len(rank_sets), self.size), len(unique_hashes))
        for sketch, shingles in zip(sketches, rank_sets, strict=True):
            sketch[: len(shingles)] = shingles[: self.size]

        def find_matches(query: int, candidates: np.ndarray) -> np.ndarray:
            in_query = np.zeros(len(unique_hashes) + 1, bool)
            in_query[rank_sets[query][: self.size]] = True
            is_shared = in_query[sketches[candidates]]
            min_overlap = self._least_overlap(
                np.maximum(sizes[candidates], sizes[query])
            )
            has_min_overlap = is_shared.sum(axis=1) >= min_overlap
            candidates, is_shared, min_overlap = (
                candidates[has_min_overlap],
                is_shared[has_min_overlap],
                min_overlap[has_min_overlap],
            )

            rank_in_union = np.searchsorted(
                rank_sets[query][: self.size], sketches[candidates]
            ) + np.cumsum(~is_shared, axis=1)
            candidates = candidates[
                (is_shared & (rank_in_union < self.size)).sum(axis=1) >= min_overlap
            ]

            in_query[rank_sets[query]] = True
            intersection_sizes = np.array(
                [
                    np.count_nonzero(in_query[rank_sets[candidate]])
                    for candidate in candidates
                ],
                np.int64,
            )
            return candidates[
                100 * intersection_sizes
                >= self.percent
                * (sizes[query] + sizes[candidates] - intersection_sizes)
            ]

        return find_matches

    def _least_overlap(self, set_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum number of union sketch values that a set of each size must share with a near duplicate."""
        return np.clip(-(-set_sizes * self.percent // 100), 1, self.agreement)
