"""Document fingerprinting and near-duplicate detection: LSH bands generate candidates and edit distance verifies them.

A fingerprint is a randomised embedding of edit distance into Hamming distance.

At each step, a random walk over a text emits the current character and then either advances or stays, depending on a
random bit for that step and character. All texts share the same bits. After an edit, two walks are misaligned and drift
randomly until they resynchronise, after which their output is identical. So k edits change about k^2 steps, regardless
of text length. See Chakraborty, Goldenberg and Koucky, "Streaming algorithms for embedding and computing
edit distance in the low distance regime" (2016), and Zhang and Zhang, "EmbedJoin" (2017).

Where edits are dense, two walks diverge again before they can resynchronise. The walks used for band keys therefore
restart at *anchors*: content-defined positions throughout the text, which stay the same in an edited copy.
"""

import hashlib
import math
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, octet_length, sha2, unhex

from bunkflow.llm.linking import cluster_similar_documents
from bunkflow.llm.texts import (
    rebatch_by_text_size,
    lengths_to_offsets,
    mix64,
    select_id_and_text,
    valid_text,
)
from bunkflow.sources.folders import materialize

# Walks are vectorised across all texts in a batch, in chunks of this many characters.
_STRETCH = 64
_TAPE_BITS = 1 << 16

# Anchors are selected by hashing this many characters. Each round doubles the hashed width and uses an odd multiplier.
_ANCHOR_CHARACTERS = 8
_ANCHOR_HASH_ROUNDS = (
    (1, np.uint32(0x9E3779B1)),
    (2, np.uint32(0x85EBCA77)),
    (4, np.uint32(0xC2B2AE3D)),
)
_FIBONACCI_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# A band's walk grows by this many steps per level above the minimum level, so that it fits between edits even in
# short texts.
_BAND_STEPS_PER_LEVEL, _LEAST_BAND_LEVEL = 8, 7

# The alignment window slides once per chunk of characters. For limits above _NARROW_LIMIT, lower limits are tried first.
_ALIGNMENT_CHUNK_SIZE = 64
_NARROW_LIMIT = 1024

# Bit widths of the character trigram and 5-gram hashes used to prefilter pairs before alignment.
_TRIGRAM_BITS, _FIVEGRAM_BITS = 11, 18
_MISSING_FIVEGRAM = re.compile(rb"\0.{0,4}", re.DOTALL)

_BATCH_BYTES = 8 << 20
_COMPARISON_SCHEMA = "struct<sha256: string, fingerprint: binary, likeness: double, shared_bands: bigint, edits: bigint>"


@dataclass(frozen=True)
class EditEmbedding:
    """Edit distance embedding. Fingerprints are only comparable if computed with the same parameters.

    A fingerprint is one *level* byte followed, for each of the `walks`, by character hashes at `samples` evenly spaced
    steps up to 2^level, zero-padded after the walk ends. The level is the lowest that covers the whole walk. Every
    second sample is also a sample at the next level, so texts of any two lengths can be compared.

    A text gets up to `bands` bands, depending on its length. Each starts at one of the anchors with the lowest hashes
    and samples every second step of a walk of up to `band_steps` steps, which covers about half as many characters.
    """

    walks: int = 3
    samples: int = 128
    bands: int = 64
    band_steps: int = 56
    seed: int = 0

    def __post_init__(self):
        if min(self.walks, self.samples, self.bands, self.band_steps) < 1:
            raise ValueError("walks, samples, bands and band_steps must be positive")

    def fingerprints(self, texts: pa.Array) -> np.ndarray:
        """Return one row of fingerprint bytes per text. `texts` must not contain nulls."""
        encoded = texts.dictionary_encode()
        lengths = pc.utf8_length(encoded.dictionary).to_numpy().astype(np.int64)
        longest_first = np.argsort(-lengths, kind="stable")
        chunk_counts = -(-lengths[longest_first] // _STRETCH)
        offsets = lengths_to_offsets(chunk_counts) * _STRETCH
        spans = [
            slice(start, start + size)
            for start, size in zip(offsets[:-1], lengths[longest_first], strict=True)
        ]

        symbols = np.zeros(offsets[-1], np.uint16)
        for index, span in zip(longest_first, spans, strict=True):
            symbols[span] = _hash_code_points(encoded.dictionary[index].as_py())
        dwell_times = self._walk(symbols.reshape(-1, _STRETCH), chunk_counts).reshape(
            self.walks, len(symbols)
        )

        fingerprints = np.zeros((len(lengths), 1 + self.walks * self.samples), np.uint8)
        for index, span in zip(longest_first, spans, strict=True):
            fingerprints[index] = self._sample(symbols[span], dwell_times[:, span])
        return fingerprints[encoded.indices.to_numpy()]

    def likeness(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return row-wise fingerprint similarity: the fraction of matching samples in the best-matching walk."""
        level = np.maximum(first[:, 0], second[:, 0])
        first = self._at_level(first, level)
        second = self._at_level(second, level)
        sample_counts = ((first | second) != 0).sum(axis=2)
        return (1 - (first != second).sum(axis=2) / np.maximum(sample_counts, 1)).max(
            axis=1
        )

    def band_keys(self, texts: Sequence[str], levels: Sequence[int]) -> np.ndarray:
        """Return a row of 64-bit band keys per text at the given level, which may exceed its own. Keys may repeat."""
        levels = np.asarray(levels, np.int64)
        steps = np.minimum(
            _BAND_STEPS_PER_LEVEL * (2 + np.maximum(levels - _LEAST_BAND_LEVEL, 0)),
            self.band_steps,
        )
        padded = [
            np.pad(_hash_code_points(text), (0, self.band_steps + _ANCHOR_CHARACTERS))
            for text in texts
        ]
        max_positions = (
            len(text) - n_steps // 2
            for text, n_steps in zip(texts, steps.tolist(), strict=True)
        )
        anchors = np.array(
            list(map(self._anchors, padded, max_positions)), np.int64
        ).reshape(-1, self.bands)

        symbols = np.concatenate([np.zeros(0, np.uint32), *padded]).astype(np.uint16)
        random_bits = self._tape()
        positions = lengths_to_offsets(np.array(list(map(len, padded)), np.int64))[
            :-1, None
        ] + (anchors & 0xFFFFFFFF)
        keys = ((anchors >> 32) + (levels[:, None] << 32)).view(np.uint64)
        step_counters = keys.astype(np.uint16)
        for step in range(steps.max(initial=0)):
            emitted = symbols.take(positions)
            if step % 2:
                keys = (
                    keys + emitted * (step < steps)[:, None]
                ) * _FIBONACCI_MULTIPLIER
            positions += random_bits.take(emitted + step_counters)
            step_counters += 1
        return mix64(keys).view(np.int64)

    @staticmethod
    def level(length: int) -> int:
        """Return the level covering a walk's mean of two steps per character, plus over five standard deviations."""
        return (2 * length + 8 * math.isqrt(length)).bit_length()

    def _anchors(self, symbols: np.ndarray, max_position: int) -> np.ndarray:
        """Return the positions up to `max_position` with the lowest hashes, each with its hash in the upper 32 bits."""
        hashes = symbols[: max(max_position, 0) + _ANCHOR_CHARACTERS] + np.uint32(
            self.seed & 0xFFFF
        )
        for width, multiplier in _ANCHOR_HASH_ROUNDS:
            hashes = (hashes[:-width] * multiplier + hashes[width:]) * multiplier
        positions = np.argpartition(hashes, min(self.bands, len(hashes)) - 1)[
            : self.bands
        ]
        return np.resize(
            hashes[positions].astype(np.int64) << 32 | positions, self.bands
        )

    def _tape(self) -> np.ndarray:
        return np.unpackbits(self._random("tape", _TAPE_BITS // 8))

    def _walk(self, symbols: np.ndarray, chunk_counts: np.ndarray) -> np.ndarray:
        """Count the steps each walk spends on each character, given one row per chunk and each text's chunk count.

        A character's random bits are read from a shared circular buffer, using its symbol as the offset.
        """
        set_bits = np.flatnonzero(self._tape())
        positions = np.arange(_TAPE_BITS)
        dwell_lookup = (
            np.append(set_bits, set_bits[0] + _TAPE_BITS)[
                np.searchsorted(set_bits, positions)
            ]
            - positions
            + 1
        ).astype("u2")

        row_offsets = lengths_to_offsets(chunk_counts)[:-1]
        step_counters = np.tile(
            self._random("starts", 2 * self.walks).view("<u2"), len(chunk_counts)
        )
        dwell_times = np.empty((self.walks, *symbols.shape), np.uint8)
        for chunk_index in range(chunk_counts.max(initial=0)):
            rows = (
                row_offsets[: np.count_nonzero(chunk_counts > chunk_index)]
                + chunk_index
            )
            active_counters = step_counters[: len(rows) * self.walks]
            columns = np.ascontiguousarray(symbols[rows.repeat(self.walks)].T)
            for column in columns:
                column += active_counters
                dwell_lookup.take(column, out=column, mode="wrap")
                active_counters += column
            dwell_times[:, rows] = (
                columns.astype(np.uint8).reshape(_STRETCH, len(rows), self.walks).T
            )
        return dwell_times

    def _sample(self, symbols: np.ndarray, dwell_times: np.ndarray) -> np.ndarray:
        level = self.level(len(symbols))
        steps = (np.arange(self.samples) << level) // self.samples
        positions = np.concatenate(
            [
                walk.cumsum(dtype=np.int64).searchsorted(steps, "right")
                for walk in dwell_times
            ]
        )
        sampled = np.zeros(1 + len(positions), np.uint8)
        sampled[0], sampled[1:][positions < len(symbols)] = (
            level,
            symbols[positions[positions < len(symbols)]] % 255 + 1,
        )
        return sampled

    def _at_level(self, fingerprints: np.ndarray, levels: np.ndarray) -> np.ndarray:
        samples = fingerprints[:, 1:].reshape(
            len(fingerprints), self.walks, self.samples
        )
        level_deltas = levels.astype(np.int64) - fingerprints[:, 0]
        resampled = np.zeros_like(samples)
        for delta in set(level_deltas.tolist()):
            downsampled = samples[level_deltas == delta, :, :: 1 << delta]
            resampled[level_deltas == delta, :, : downsampled.shape[2]] = downsampled
        return resampled

    def _random(self, purpose: str, size: int) -> np.ndarray:
        """Derive random bytes from the seed without a library RNG, so stored fingerprints stay valid across upgrades."""
        return np.frombuffer(
            hashlib.shake_128(f"{purpose} {self.seed}".encode()).digest(size), np.uint8
        )


def edited_copies(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Cluster the `documents` table in `source` into near-duplicates that differ in up to 10% of their characters."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    clusters = find_edit_distance_duplicates(docs)
    if target is None:
        return clusters
    clusters.write.parquet(target)
    return spark.read.parquet(target)


def _hash_code_points(text: str) -> np.ndarray:
    """Hash each code point to 16 bits with Fibonacci hashing, which spreads out the letters of an alphabet."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4") * np.uint32(
        0x9E3779B1
    ) >> np.uint32(16)


@dataclass(frozen=True)
class EditDistanceThreshold:
    """Two texts match if their edit distance is at most `share` times the length of the longer text."""

    share: float = 0.1

    def __post_init__(self):
        if not 0 <= self.share <= 0.25:
            raise ValueError("share must lie between 0 and 0.25")

    def distance(self, first: str, second: str) -> int | None:
        """Return the edit distance between two full texts, or None if it exceeds the threshold."""
        return edit_distance(
            first, second, int(self.share * max(len(first), len(second)))
        )


def fingerprint_documents(
    docs: DataFrame,
    compare_with: Sequence[str] = (),
    embedding: EditEmbedding = EditEmbedding(),
    limit: EditDistanceThreshold = EditDistanceThreshold(),
) -> DataFrame:
    """Return `doc_id`, `n_chars` and the `fingerprint` of each row's full `text`. Equal texts have equal fingerprints.

    Each text column in `compare_with`, such as a later version, adds a struct column of the same name. It holds that
    text's `sha256` and `fingerprint`, the fingerprint similarity from 0 to 1 (`likeness`), the number of `shared_bands`
    (0 if the lengths rule out a match), and the number of `edits` if the texts share a band and match under `limit`.

    Null text is treated as empty, and two empty texts have `likeness` 1. Returns one row per input row, including rows
    with null or duplicate ids. Other columns are ignored, no shuffle is needed, and empty input gives empty output.
    """
    other_cols = [f"other{index}" for index in range(len(compare_with))]

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(
            batches, _BATCH_BYTES * (1 + len(other_cols)), ("text", *other_cols)
        ):
            texts = pa.concat_arrays(
                [batch[column] for column in ("text", *other_cols)]
            )
            base_fingerprints, *other_fingerprints = np.split(
                embedding.fingerprints(texts), 1 + len(other_cols)
            )
            n_chars = pc.utf8_length(batch["text"]).cast(pa.int64())
            columns = {
                "doc_id": batch["doc_id"],
                "n_chars": n_chars,
                "fingerprint": _to_binary_array(base_fingerprints),
            }
            for column, fingerprints in zip(
                other_cols, other_fingerprints, strict=True
            ):
                comparison = _compare_texts(
                    batch["text"],
                    base_fingerprints,
                    batch[column],
                    fingerprints,
                    embedding,
                    limit,
                )
                columns[column] = pa.record_batch(
                    {"sha256": batch[f"{column}_sha256"], **comparison}
                ).to_struct_array()
            yield pa.record_batch(columns)

    texts = docs.select(
        col("doc_id").cast("bigint"), valid_text(), *map(valid_text, compare_with)
    )
    texts = texts.toDF("doc_id", "text", *other_cols)
    texts = texts.select(
        "*", *(sha2(column, 256).alias(f"{column}_sha256") for column in other_cols)
    )
    fields = [
        "doc_id bigint",
        "n_chars bigint",
        "fingerprint binary",
        *(f"{name} {_COMPARISON_SCHEMA}" for name in other_cols),
    ]
    return texts.mapInArrow(fingerprint_batches, ", ".join(fields)).toDF(
        "doc_id", "n_chars", "fingerprint", *compare_with
    )


def find_edit_distance_duplicates(
    docs: DataFrame,
    embedding: EditEmbedding = EditEmbedding(),
    limit: EditDistanceThreshold = EditDistanceThreshold(),
) -> DataFrame:
    """Cluster matching documents into connected components: `doc_id`, `component_id` (the lowest id) and `kept`.

    Candidates that share a band are verified on their full texts, so there are no false positives. Recall is higher for
    pairs with fewer edits relative to their length. Null text is treated as empty, and all empty texts are duplicates.
    Rows with the same id share a component, and rows with a null id are kept with a null component. Empty input gives
    empty output.
    """

    def compute_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
            batch_texts = batch["text"].to_numpy(zero_copy_only=False)
            levels = np.array([embedding.level(len(text)) for text in batch_texts])
            # A matching text can be longer by the full edit budget, which may put it on the next level.
            max_levels = np.array(
                [
                    embedding.level(math.ceil(len(text) / (1 - limit.share)))
                    for text in batch_texts
                ]
            )
            level_mask = np.stack(
                [np.ones(len(batch), bool), max_levels > levels], axis=1
            )
            keys = embedding.band_keys(
                batch_texts.repeat(level_mask.sum(axis=1)),
                np.stack([levels, max_levels], axis=1)[level_mask],
            )
            offsets = lengths_to_offsets(
                level_mask.sum(axis=1) * embedding.bands
            ).astype(np.int32)
            key_lists = pa.ListArray.from_arrays(offsets, keys.ravel())
            yield batch.drop_columns("text").append_column("keys", key_lists)

    texts = select_id_and_text(docs).withColumns(
        {"digest": unhex(sha2("text", 256)), "bytes": octet_length("text")}
    )
    signatures = texts.mapInArrow(
        compute_signatures,
        "doc_id bigint, digest binary, bytes int, keys array<bigint>",
    )
    signatures = materialize(signatures.withColumn("keys", array_distinct("keys")))
    return cluster_similar_documents(
        docs, signatures, partial(_build_matcher, limit)
    ).select("doc_id", "component_id", "kept")


def _build_matcher(
    limit: EditDistanceThreshold, tile: pa.Array
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Build a matcher that prunes candidates by lower bounds on edit distance, so that few pairs need an alignment.

    An edit removes at most three trigrams and adds at most three. Each non-overlapping n-gram of one text that is
    missing from the other also requires an edit (Xiao, Wang and Lin, "Ed-Join", 2008).

    The most likely candidate is checked first, and texts already in the same component are skipped. A large cluster of
    near-duplicates therefore needs about one alignment per text.
    """
    texts = tile.to_pylist()
    lengths = pc.utf8_length(tile).to_numpy()
    symbols = list(map(_hash_code_points, texts))
    trigrams = (
        _hash_windows(text_symbols, 3, _TRIGRAM_BITS) for text_symbols in symbols
    )
    trigram_counts = np.array(
        [np.bincount(hashes, minlength=1 << _TRIGRAM_BITS) for hashes in trigrams],
        np.int32,
    )
    fivegrams = [
        _hash_windows(text_symbols, 5, _FIVEGRAM_BITS) for text_symbols in symbols
    ]
    components = np.arange(len(texts))

    def find_matches(query: int, candidates: np.ndarray) -> np.ndarray:
        max_edits = limit.share * np.maximum(lengths, lengths[query])
        candidates = candidates[
            np.abs(lengths[candidates] - lengths[query]) <= max_edits[candidates]
        ]
        trigram_distances = np.abs(
            trigram_counts[candidates] - trigram_counts[query]
        ).sum(axis=1)
        within_bound = trigram_distances <= 6 * max_edits[candidates]
        in_query = np.zeros(1 << _FIVEGRAM_BITS, bool)
        in_query[fivegrams[query]] = True

        def is_match(candidate: int) -> bool:
            min_edits = _MISSING_FIVEGRAM.subn(
                b"", in_query.take(fivegrams[candidate]).tobytes()
            )[1]
            return (
                min_edits <= max_edits[candidate]
                and limit.distance(texts[query], texts[candidate]) is not None
            )

        for candidate in candidates[within_bound][
            np.argsort(trigram_distances[within_bound])
        ]:
            if components[candidate] != components[query] and is_match(candidate):
                components[components == components[candidate]] = components[query]
        return candidates[components[candidates] == components[query]]

    return find_matches


def _hash_windows(symbols: np.ndarray, width: int, bits: int) -> np.ndarray:
    hashes = np.zeros(max(len(symbols) - width + 1, 0), np.uint32)
    for start in range(width):
        hashes = (hashes + symbols[start : start + len(hashes)]) * np.uint32(0x9E3779B1)
    return hashes >> np.uint32(32 - bits)


def edit_distance(first: str, second: str, limit: int) -> int | None:
    """Return the Levenshtein distance, or None if it exceeds `limit`."""
    shorter, longer = sorted((first, second), key=len)
    if len(longer) - len(shorter) > limit:
        return None
    # Try a lower limit first: alignment cost grows with the limit, and most long near-duplicates are well below it.
    if (
        limit > _NARROW_LIMIT
        and (distance := edit_distance(shorter, longer, limit // 8)) is not None
    ):
        return distance
    prefix_len = _common_prefix_length(shorter, longer)
    suffix_len = _common_prefix_length(
        shorter[prefix_len:][::-1], longer[prefix_len:][::-1]
    )
    return _myers_edit_distance(
        shorter[prefix_len : len(shorter) - suffix_len],
        longer[prefix_len : len(longer) - suffix_len],
        limit,
    )


def _common_prefix_length(shorter: str, longer: str) -> int:
    """Return the length of the common prefix, using galloping search."""
    position, stride = 0, 1
    while stride:
        if position + stride <= len(shorter) and longer.startswith(
            shorter[position : position + stride], position
        ):
            position, stride = position + stride, 2 * stride
        else:
            stride //= 2
    return position


def _myers_edit_distance(shorter: str, longer: str, limit: int) -> int | None:
    """Compute `edit_distance` with Myers's bit-vector algorithm (1999). Lengths must differ by at most `limit`.

    The distance matrix has one row per character of `longer`. A column is stored as `top_score`, the value just above
    a window of rows, plus the bit vectors `vp` and `vn` of positive and negative vertical deltas. `hp` and `hn` are the
    horizontal equivalents, and `d0` marks zero diagonal deltas. The window follows the diagonals reachable within
    `limit` edits. Values never decrease along the diagonal that ends in the result, which allows an early exit once
    the limit is exceeded.
    """
    distance = length_diff = len(longer) - len(shorter)
    slack = (limit - length_diff) // 2
    top = bottom = top_score = vp = vn = 0
    match_masks: dict[str, int] = {}

    def score_at(row: int) -> int:
        prefix_mask = (1 << (row - top)) - 1
        return (
            top_score + (vp & prefix_mask).bit_count() - (vn & prefix_mask).bit_count()
        )

    for start in range(0, len(shorter), _ALIGNMENT_CHUNK_SIZE):
        stop = min(start + _ALIGNMENT_CHUNK_SIZE, len(shorter))
        if (shift := start - slack - top) > 0:
            top_score, top, vp, vn = (
                score_at(top + shift),
                top + shift,
                vp >> shift,
                vn >> shift,
            )
            match_masks = {
                character: shifted
                for character, mask in match_masks.items()
                if (shifted := mask >> shift)
            }

        bit = first_new_bit = 1 << (bottom - top)
        for character in longer[bottom : stop + length_diff + slack]:
            match_masks[character] = match_masks.get(character, 0) | bit
            bit <<= 1
        window_mask, vp = bit - 1, vp | (bit - first_new_bit)
        bottom = top + window_mask.bit_length()

        for character in shorter[start:stop]:
            match_or_vn = match_masks.get(character, 0) | vn
            d0 = (((match_or_vn & vp) + vp) ^ vp) | match_or_vn
            hp = (vn | (window_mask ^ (d0 | vp))) << 1 | 1
            hn = (d0 & vp) << 1
            vp, vn = (
                hn | (window_mask ^ (d0 | hp))
            ) & window_mask, d0 & hp & window_mask
        top_score += stop - start
        if (distance := score_at(stop + length_diff)) > limit:
            return None
    return distance


def _compare_texts(
    texts: pa.Array,
    fingerprints: np.ndarray,
    other_texts: pa.Array,
    other_fingerprints: np.ndarray,
    embedding: EditEmbedding,
    limit: EditDistanceThreshold,
) -> dict:
    pairs = np.array(
        [
            texts.to_numpy(zero_copy_only=False),
            other_texts.to_numpy(zero_copy_only=False),
        ]
    )
    lengths = np.array(
        [pc.utf8_length(texts).to_numpy(), pc.utf8_length(other_texts).to_numpy()]
    )
    may_match = np.abs(lengths[0] - lengths[1]) <= limit.share * lengths.max(axis=0)
    levels = np.maximum(fingerprints[:, 0], other_fingerprints[:, 0])[may_match]
    shared_bands = np.zeros(len(texts), np.int64)
    left_keys, right_keys = (
        embedding.band_keys(side[may_match], levels).tolist() for side in pairs
    )
    shared_bands[may_match] = [
        len(set(left).intersection(right))
        for left, right in zip(left_keys, right_keys, strict=True)
    ]
    edits = [
        limit.distance(*pair) if n else None
        for pair, n in zip(pairs.T, shared_bands, strict=True)
    ]
    return {
        "fingerprint": _to_binary_array(other_fingerprints),
        "likeness": embedding.likeness(fingerprints, other_fingerprints),
        "shared_bands": shared_bands,
        "edits": pa.array(edits, pa.int64()),
    }


def _to_binary_array(fingerprints: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in fingerprints], pa.binary())
