"""Tokenise documents and pack them into fixed-length training sequences.

Documents are split into chunks, a packing plan is built from the chunk length histogram alone, and each chunk then
looks up its slot in the plan.

A plan maps each *pattern* of chunk lengths to the number of sequences that use it. Its cost and size depend on the
sequence length, not on the number of chunks. See Krell, Kosec, Perez and Fitzgibbon, "Efficient sequence packing
without cross-contamination" (2021).
"""

import json
import os
import re
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    sort_array,
    struct,
)
from tokenizers import Tokenizer

from bunkflow.llm.texts import (
    rebatch_by_text_size,
    lengths_to_offsets,
    lengths_to_run_ids,
    positions_within_runs,
    select_id_and_text,
    get_utf8_buffers,
)
from bunkflow.operators.joins import join_small_table
from bunkflow.sources.folders import materialize

# The tokenizer used to build training sequences.
TOKENIZER = "byte_bpe_50k.json"

_BATCH_BYTES = 4 << 20
_CHUNK_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary, lot bigint, place_in_lot bigint"

_FIT_ROUNDS = 4
_STEPS_PER_FIT = 60

PackingPlan = Counter[tuple[int, ...]]

# Maximum number of words in a worker's token cache. On overflow the newer half, which holds rarer words, is evicted.
REMEMBERED_WORDS = 1 << 19
_MAX_CACHE_BYTES = 32 << 20

# `tiktoken` splits by backtracking and merges in quadratic time, so longer words or runs of spaces bypass it.
_MAX_REGULAR_WORD_LENGTH = 256

# The pre-tokenisation regex of a byte-level BPE, and the bytes that map to themselves in its vocabulary.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Matches anything except Latin, Cyrillic and common punctuation, where all Unicode versions agree on what is a letter.
_UNICODE_VERSION_SENSITIVE_CHARACTER = (
    r"[^\x00-\x{036F}\x{0400}-\x{04FF}\x{2010}-\x{2027}]"
)


def packed_pieces(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Pack a folder's `documents` into 2,048-token sequences and return each chunk's slot and token id checksum."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    chunks = pack_documents(
        docs, get_tokenizer_path(TOKENIZER), capacity=2048, end_id=0
    )
    layout = chunks.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )
    if target is None:
        return layout
    layout.write.parquet(target)
    return spark.read.parquet(target)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    depth: int = 3,
) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most `capacity` tokens, aiming for the fewest sequences.

    `tokenizer_path` points to a `tokenizers` JSON file on the driver. Each document is encoded as its token ids plus
    `end_id`. Only documents that exceed the capacity are split: the first chunk may be shorter and the rest are full.

    Only the chunk length histogram is collected, and `plan_patterns` builds the plan from it. Each chunk then looks up
    its slot by its rank among chunks of the same length. Ranks are derived from per-partition counts, which avoids
    sorting the chunks or shuffling those of a frequent length into one partition.

    Every pattern of up to `depth` chunks is fitted. Depth 3 gives about capacity^2 / 12 patterns, which take a second
    at 2,048 tokens and gigabytes of memory beyond 16,384. For such long sequences use 2, which leaves more chunks to
    the best-fit pass.

    Returns one row per chunk: `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length`, `ids`
    (little-endian 32-bit integers), `sequence_id` (zero-based) and `offset` in that sequence, without gaps. Null text
    is treated as empty and yields one chunk containing `end_id`. Rows with null or duplicate ids are packed too. Slot
    assignment among chunks of equal length depends on the input partitioning. Texts are encoded in full, whatever
    their length or content. Other columns are ignored, and empty input produces empty output.
    """
    if capacity < 1 or end_id < 0 or depth not in (2, 3):
        raise ValueError(
            "capacity must be positive, end_id must not be negative, and depth must be 2 or 3"
        )
    chunks = materialize(
        _tokenize_into_chunks(docs, tokenizer_path, capacity, end_id),
        compression="zstd",
    )
    group_counts = chunks.groupBy("length", "lot").count()
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lot")
    ) - col("count")
    group_counts = materialize(group_counts.withColumn("earlier", rank_offset))

    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in group_counts.groupBy("length").sum("count").collect():
        histogram[length] = count
    length_offsets = lengths_to_offsets(histogram)
    slots_broadcast = docs.sparkSession.sparkContext.broadcast(
        tuple(build_slot_table(plan_patterns(histogram, depth)))
    )

    @arrow_udf("sequence_id bigint, offset bigint")
    def assign_slot(length: pa.Array, rank: pa.Array) -> pa.Array:
        slots = SlotTable(*slots_broadcast.value).place(
            length_offsets[length.to_numpy()] + rank.to_numpy()
        )
        return pa.StructArray.from_arrays(slots, names=["sequence_id", "offset"])

    ranked = join_small_table(chunks, group_counts.select("lot", "earlier"), "lot")
    assigned = ranked.withColumn(
        "slot", assign_slot("length", col("earlier") + col("place_in_lot"))
    )
    return assigned.select("doc_id", "piece", "start", "length", "ids", "slot.*")


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Aggregate `pack_documents` output by sequence into `ids`, `length`, and the chunks' `doc_ids` and `offsets`."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks, F.sum("length").alias("length"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            "length",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _tokenize_into_chunks(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise and chunk documents, numbering the chunks within each (partition, length) group identified by `lot`."""
    tokenizer_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Spark gives a task one core, so the tokenizer must not start threads of its own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its token cache.
        if "encoder" not in tokenizer_state.value:
            tokenizer_state.value["encoder"] = TokenEncoder(
                tokenizer_state.value["definition"]
            )
        group_sizes = np.zeros(capacity + 1, np.int64)
        for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
            ids, offsets = tokenizer_state.value["encoder"].encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
            doc_lengths = np.diff(offsets) + 1
            chunk_counts = -(-doc_lengths // capacity)
            doc_indices = lengths_to_run_ids(chunk_counts)
            chunk_indices = positions_within_runs(chunk_counts)
            chunk_ends = (
                doc_lengths[doc_indices]
                - (chunk_counts[doc_indices] - 1 - chunk_indices) * capacity
            )
            lengths = np.minimum(chunk_ends, capacity)

            batch_histogram = np.bincount(lengths, minlength=capacity + 1)
            group_positions = group_sizes[lengths]
            group_positions[
                np.argsort(lengths, kind="stable")
            ] += positions_within_runs(batch_histogram)
            group_sizes += batch_histogram
            buffers = [
                None,
                pa.py_buffer(lengths_to_offsets(lengths) * ids.itemsize),
                pa.py_buffer(ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_ends - lengths,
                    "length": lengths,
                    "ids": pa.Array.from_buffers(
                        pa.large_binary(), len(lengths), buffers
                    ).cast(pa.binary()),
                    "lot": TaskContext.get().partitionId() * (capacity + 1) + lengths,
                    "place_in_lot": group_positions,
                }
            )

    return select_id_and_text(docs).mapInArrow(tokenize_partition, _CHUNK_SCHEMA)


class SlotTable(NamedTuple):
    """Lookup table for a packing plan. Chunks are indexed by ascending length, and each run fills one pattern slot.

    Each run stores its first chunk (`first_piece`), its pattern's `first_sequence`, and the slot's token `offset`.
    """

    first_piece: np.ndarray
    first_sequence: np.ndarray
    offset: np.ndarray

    def place(self, chunk_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sequence id and the offset in that sequence for each chunk index."""
        run = np.searchsorted(self.first_piece, chunk_indices, side="right") - 1
        return (
            self.first_sequence[run] + chunk_indices - self.first_piece[run],
            self.offset[run],
        )


def plan_patterns(histogram: np.ndarray, depth: int = 3) -> PackingPlan:
    """Return patterns and repeat counts that exactly cover the chunks in `histogram`, whose last index is the capacity.

    Enumerates the patterns of up to `depth` chunks that fill a sequence exactly, fits their repeat counts to the
    histogram by non-negative least squares, and rounds them. The rounding residual is refitted, and any remaining
    chunks are packed with best-fit decreasing.
    """
    plan: PackingPlan = Counter()
    residual = histogram.astype(np.int64)
    for _ in range(_FIT_ROUNDS):
        patterns = enumerate_full_patterns(residual, depth)
        if not patterns.size:
            break
        repeats = _round_repeats(patterns, fit_repeats(patterns, residual), residual)
        patterns = patterns[:, repeats > 0]
        repeats = repeats[repeats > 0]
        for slot in patterns:
            np.subtract.at(residual, slot[slot > 0], repeats[slot > 0])
        for pattern, count in zip(patterns.T.tolist(), repeats.tolist(), strict=True):
            plan[tuple(filter(None, pattern))] += count
    return plan + best_fit_decreasing(residual)


def enumerate_full_patterns(histogram: np.ndarray, depth: int = 3) -> np.ndarray:
    """Return all exact-fit patterns of up to `depth` observed lengths, one per column, descending and zero-padded."""
    capacity = len(histogram) - 1
    is_present = np.append(True, histogram[1:] > 0)
    lengths = np.flatnonzero(is_present)
    columns = []
    for shortest in lengths[lengths <= capacity // 3] if depth == 3 else [0]:
        middle = lengths[(lengths >= shortest) & (2 * lengths <= capacity - shortest)]
        middle = middle[is_present[capacity - shortest - middle]]
        columns.append(
            np.array(
                [capacity - shortest - middle, middle, np.full(len(middle), shortest)]
            )
        )
    return np.concatenate(columns, axis=1)


def fit_repeats(
    patterns: np.ndarray, histogram: np.ndarray, steps: int = _STEPS_PER_FIT
) -> np.ndarray:
    """Fit pattern repeat counts to the histogram by non-negative least squares, weighted by chunk length.

    The weighting penalises long leftover chunks more than short ones, which are easy to pack. The solver is the
    multiplicative update of Daube-Witherspoon and Muehllehner (1986), which needs only sparse products.
    """
    weights = np.arange(len(histogram), dtype=float) ** 2
    numerator = (weights * histogram)[patterns].sum(axis=0)
    repeats = np.where(patterns > 0, histogram[patterns] / histogram.sum(), 1).prod(
        axis=0
    )
    for _ in range(steps):
        weighted_usage = weights * sum(
            np.bincount(slot, repeats, len(histogram)) for slot in patterns
        )
        repeats *= numerator / sum(weighted_usage[slot] for slot in patterns)
    return repeats


def best_fit_decreasing(histogram: np.ndarray) -> PackingPlan:
    """Pack chunks with best-fit decreasing, processing sequences that share a pattern as one group."""
    capacity = len(histogram) - 1
    groups_by_free_space: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(
        list
    )
    sorted_free_spaces: list[int] = []

    def add_group(pattern: tuple[int, ...], free_space: int, count: int) -> None:
        if count:
            if not groups_by_free_space[free_space]:
                insort(sorted_free_spaces, free_space)
            groups_by_free_space[free_space].append((pattern, count))

    for length in np.flatnonzero(histogram)[::-1].tolist():
        n_remaining = int(histogram[length])
        while n_remaining:
            best_fit_index = bisect_left(sorted_free_spaces, length)
            if best_fit_index == len(sorted_free_spaces):
                add_group((), capacity, -(-n_remaining // (capacity // length)))
            free_space = sorted_free_spaces[best_fit_index]
            pattern, n_available = groups_by_free_space[free_space].pop()
            if not groups_by_free_space[free_space]:
                del sorted_free_spaces[best_fit_index]
            chunks_per_sequence = min(free_space // length, n_remaining)
            n_filled = min(n_available, n_remaining // chunks_per_sequence)
            add_group(pattern, free_space, n_available - n_filled)
            add_group(
                pattern + (length,) * chunks_per_sequence,
                free_space - chunks_per_sequence * length,
                n_filled,
            )
            n_remaining -= chunks_per_sequence * n_filled

    plan: PackingPlan = Counter()
    for pattern, count in (
        group for groups in groups_by_free_space.values() for group in groups
    ):
        plan[pattern] += count
    return plan


def build_slot_table(plan: PackingPlan) -> SlotTable:
    depths = np.array(list(map(len, plan)), np.int64)
    repeats = np.array(list(plan.values()), np.int64)
    lengths = np.array([length for pattern in plan for length in pattern], np.int64)
    pattern_ids = lengths_to_run_ids(depths)
    starts = lengths_to_offsets(lengths)
    offsets = starts[:-1] - starts[lengths_to_offsets(depths)[pattern_ids]]
    order = np.argsort(lengths, kind="stable")
    return SlotTable(
        lengths_to_offsets(repeats[pattern_ids[order]])[:-1],
        lengths_to_offsets(repeats)[pattern_ids[order]],
        offsets[order],
    )


def _round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Round repeat counts without exceeding the available chunks, carrying each rounding error to the next pattern."""
    by_longest = np.argsort(patterns[0], kind="stable")
    rounded = np.zeros(len(repeats), np.int64)
    rounded[by_longest] = np.diff(np.rint(np.cumsum(repeats[by_longest])), prepend=0)

    # Allocate the chunks of each length to slots in pattern order until none remain.
    active = np.flatnonzero(rounded)
    lengths = patterns[:, active].T.ravel()
    requested = np.repeat(rounded[active], len(patterns))
    order = np.argsort(lengths, kind="stable")
    offsets = lengths_to_offsets(requested[order])
    available = np.empty_like(requested)
    available[order] = histogram[lengths[order]] - (
        offsets[:-1] - offsets[np.searchsorted(lengths[order], lengths[order])]
    )
    rounded[active] = (
        np.where(lengths > 0, np.clip(available, 0, requested), requested)
        .reshape(-1, len(patterns))
        .min(axis=1)
    )
    return rounded


class TokenEncoder:
    """Encodes text with a `tokenizers` definition, without adding special tokens, padding or truncating.

    In a byte-level BPE, the start of the whitespace character before a word is always a token boundary. For such
    tokenizers, texts are split there and each distinct word is encoded only once. Ordinary words are encoded by
    `tiktoken` with the definition's vocabulary, which produces the same ids several times faster. Other tokenizers
    encode each text without splitting.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._word_starts = _word_starts(json.loads(definition))
        self._tokenizer = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them. `texts` must not contain nulls."""
        if self._tokenizer is None:
            self._load()
        if self._word_starts is None:
            ids = _to_list_array([self._encode_one(text) for text in texts.to_pylist()])
            return ids.values.to_numpy(), ids.offsets.to_numpy()

        data, text_offsets = get_utf8_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        is_boundary[spaces] = self._word_starts[data[spaces + 1]]
        # Ignore the lookahead at a text's last byte, since the following byte belongs to the next text.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids = self._ids_of(
            pa.LargeStringArray.from_buffers(
                len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
            )
        )
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)],
        )

    def _load(self) -> None:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        if self._word_starts is not None:
            added_tokens = [
                token.content for token in tokenizer.get_added_tokens_decoder().values()
            ]
            self._merger = _merger(
                {
                    token: rank
                    for token, rank in tokenizer.get_vocab().items()
                    if token not in added_tokens
                }
            )
            self._unusual = "|".join(
                [_UNICODE_VERSION_SENSITIVE_CHARACTER, *map(re.escape, added_tokens)]
            )
            self._words, self._ids = pa.array([], pa.large_string()), _to_list_array([])
        self._tokenizer = tokenizer

    def _ids_of(self, words: pa.Array) -> pa.LargeListArray:
        while (
            len(self._words) > REMEMBERED_WORDS or self._words.nbytes > _MAX_CACHE_BYTES
        ):
            n_retained = min(len(self._words), REMEMBERED_WORDS) // 2
            self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]
        n_cached = len(self._words)
        indexed_words = pa.concat_arrays([self._words, words]).dictionary_encode()
        ids = pa.concat_arrays(
            [self._ids, self._encode_words(indexed_words.dictionary[n_cached:])]
        )
        self._words, self._ids = indexed_words.dictionary, ids
        return ids.take(indexed_words.indices[n_cached:])

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        is_long = pc.greater(pc.binary_length(words), _MAX_REGULAR_WORD_LENGTH)
        fallback_mask = pc.or_(
            is_long, pc.match_substring_regex(words, self._unusual)
        ).to_pylist()
        flagged = zip(words.to_numpy(zero_copy_only=False), fallback_mask, strict=True)
        encode_fast = self._merger.encode_ordinary
        return _to_list_array(
            [
                self._encode_one(word) if use_fallback else encode_fast(word)
                for word, use_fallback in flagged
            ]
        )

    def _encode_one(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _to_list_array(id_lists: list[list[int]]) -> pa.LargeListArray:
    offsets = lengths_to_offsets(np.fromiter(map(len, id_lists), np.int64))
    return pa.LargeListArray.from_arrays(
        offsets, np.fromiter(chain.from_iterable(id_lists), np.uint32, offsets[-1])
    )


def _merger(vocabulary: dict[str, int]) -> tiktoken.Encoding:
    unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    byte_decoder = dict(enumerate(unprintable, 256))
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in vocabulary.items()
    }
    return tiktoken.Encoding(
        "words", pat_str=_BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}
    )


def _word_starts(definition: dict) -> np.ndarray | None:
    """Return a mask of the byte values that allow a split before a preceding space, or None if splitting is unsafe."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    merged_tokens = ("".join(pair).replace(" ", "") for pair in model.get("merges", ()))
    is_plain_byte_level = (
        (model.get("type"), pre_tokenizer.get("type"), definition["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(
            model["vocab"].get(token) == rank
            for rank, token in enumerate(merged_tokens, 256)
        )
        and not any(
            token["lstrip"] or token["rstrip"] or not token["special"]
            for token in added_tokens
        )
        and all(
            "!" <= character <= "~"
            for token in added_tokens
            for character in token["content"]
        )
    )
    if not is_plain_byte_level:
        return None
    is_word_start = np.arange(256) > ord(" ")
    # Exclude the leading bytes of non-ASCII whitespace and of added tokens, which are extracted before splitting.
    is_word_start[
        [0xC2, 0xE1, 0xE2, 0xE3, *(ord(token["content"][0]) for token in added_tokens)]
    ] = False
    return is_word_start
