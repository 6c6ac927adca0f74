"""Text utilities for the operators: column sanitization, size-bounded batching, tokenization and n-gram hashing."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

# Throughout the package, a word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Odd multipliers with well-distributed bits: the increment and one of the mixing constants of SplitMix64.
_ROLLING_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)

# Assumed per-row overhead, so that batches of empty texts are still bounded.
_ROW_BYTES = 128


def valid_text(column: str = "text") -> Column:
    """Sanitize a text column: nulls become empty strings and invalid UTF-8 becomes replacement characters."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias(column)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and sanitized `text`, so other columns are pruned and cannot collide with internal names."""
    return docs.select(col("doc_id").cast("bigint"), valid_text())


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: flattened `ids` into `vocabulary`, with each text's word count in `lengths`."""

    vocabulary: pa.Array
    ids: np.ndarray
    lengths: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize non-null texts on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    # Leading or trailing whitespace produces an empty token.
    empty_idx = np.flatnonzero(ids == encoded.dictionary.index("").as_py())
    offsets = lengths_to_offsets(tokens.value_lengths().to_numpy())
    return TokenizedTexts(
        encoded.dictionary,
        np.delete(ids, empty_idx),
        np.diff(offsets - np.searchsorted(empty_idx, offsets)),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix bits to spread values over the full 64-bit range. The mapping is bijective, so it adds no collisions."""
    for multiplier in (_MIX_MULTIPLIER, _ROLLING_HASH_MULTIPLIER):
        values = (values ^ (values >> np.uint64(32))) * multiplier
    return values


def ngram_hashes(word_hashes: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram ending at each word. N-grams at the start of a text have fewer than `n` words."""
    text_starts = lengths_to_offsets(lengths)[:-1][lengths > 0]
    rolling_hashes = np.zeros_like(word_hashes)
    for _ in range(n):
        rolling_hashes[1:] = rolling_hashes[:-1] * _ROLLING_HASH_MULTIPLIER
        rolling_hashes[text_starts] = 0
        rolling_hashes += word_hashes
    return mix64(rolling_hashes)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch],
    target_bytes: int,
    columns: Sequence[str] = ("text",),
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, ending each batch with the row that reaches `target_bytes`. Texts are never split."""
    buffered, remaining_bytes = [], target_bytes
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            for column in columns
        )
        offsets = lengths_to_offsets(sum(sizes, _ROW_BYTES))
        start = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                len(batch),
            )
            buffered.append(batch.slice(start, stop - start))
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining_bytes = [], target_bytes
    if buffered:
        yield pa.concat_batches(buffered)


def slice_by_cost(costs: np.ndarray, target_cost: int) -> Iterator[slice]:
    """Yield consecutive slices, each ending with the element at which its cumulative cost reaches `target_cost`."""
    cumulative_costs = lengths_to_offsets(costs)
    start = 0
    while start < len(costs):
        stop = min(
            int(
                np.searchsorted(cumulative_costs, cumulative_costs[start] + target_cost)
            ),
            len(costs),
        )
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its run."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def run_lengths(is_start: np.ndarray) -> np.ndarray:
    return np.diff(np.flatnonzero(is_start), append=len(is_start))


def sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and the byte offsets of the texts."""
    _, offsets, data = (
        texts.cast(pa.large_binary()).take(np.arange(len(texts))).buffers()
    )
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def to_code_points(texts: pa.Array) -> np.ndarray:
    """Return the concatenated Unicode code points of non-null texts."""
    return np.frombuffer(
        str(get_utf8_buffers(texts)[0].data, "utf-8").encode("utf-32-le"), "<u4"
    )


def compress_integers(values: np.ndarray) -> bytes:
    """Compress non-negative integers with zstd. Bytes are grouped by significance so small values compress well."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    writer = zstandard.ZstdCompressor(level=1).compressobj(size=planes.size)
    chunks = [
        writer.compress(plane.tobytes())
        + writer.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([*chunks, writer.flush()])


def decompress_integers(compressed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(8, -1)
    return np.stack(list(planes), axis=1).view("<u8").ravel()
