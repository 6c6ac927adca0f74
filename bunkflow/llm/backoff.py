"""Score documents with a stupid-backoff n-gram model.

See Brants, Popat, Xu, Och and Dean, "Large language models in machine translation" (2007).
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, try_divide

from bunkflow.llm import counting
from bunkflow.llm.texts import (
    hash_strings,
    ngram_hashes,
    lengths_to_run_ids,
    positions_within_runs,
    run_lengths,
    run_start_mask,
    split_words,
)

_SCORE_SCHEMA = (
    "n_words bigint, n_backed_off bigint, n_unknown bigint, log10_score double"
)


def backoff_scores(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Score each row of a folder's `documents` table with a leave-one-out trigram model."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    scores = score_documents(docs, order=3, backoff=0.4)
    if target is None:
        return scores
    scores.write.parquet(target)
    return spark.read.parquet(target)


def score_documents(
    docs: DataFrame,
    training: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
) -> DataFrame:
    """Score how well corpus-wide n-gram counts predict each document's words.

    A word's score is `count(context word) / count(context)` for the longest context of up to `order - 1` words it was
    seen with, multiplied by `backoff` for each word dropped from the context. An out-of-vocabulary word backs off once
    more and is given a count of 1. Words are ASCII-lowercased, and contexts do not cross document boundaries. Counts
    are not pruned: each order has its own count table, partitioned by n-gram hash.

    Counts come from `training`. If it is omitted, each document is scored against all *other* rows of `docs`
    (leave-one-out), since no word would back off against its own counts. Duplicates therefore raise each other's score.

    Returns one row per input row: `doc_id` (nulls are preserved), `n_words`, `n_backed_off` (words not seen with their
    full context), `n_unknown`, `log10_score` (summed over words) and `perplexity`. Null or empty text has no words, a
    score of 0 and a null perplexity. Texts are never truncated. Other columns are ignored, and empty input returns no
    rows.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("order must be at least 1, and backoff above 0 and at most 1")
    blocks = counting.store_blocks(docs, _encode)
    training_blocks = (
        blocks if training is None else counting.store_blocks(training, _encode)
    )
    total_words = counting.count_keys(training_blocks)
    count_ngrams = partial(
        counting.tally,
        explode=partial(_explode_ngrams, order),
        keys=total_words,
        tables=order,
    )
    block_counts = count_ngrams(blocks)
    if training is None:
        corpus_counts = counting.build_count_table(block_counts, min_blocks=2)
    else:
        corpus_counts = counting.build_count_table(count_ngrams(training_blocks))
        block_counts = block_counts.withColumn("n", lit(0))
    score_fn = partial(_score_block, order, backoff, total_words, training is None)
    scores = counting.join_counts(
        blocks, block_counts, corpus_counts, score_fn, _SCORE_SCHEMA
    )
    return scores.withColumn(
        "perplexity", F.pow(10, -try_divide("log10_score", "n_words"))
    )


def _encode(texts: pa.Array) -> counting.Arrays:
    """Encode texts as word ids. Frequent words get the lowest ids, which compress best."""
    words = split_words(pc.ascii_lower(texts))
    ids_by_frequency = np.argsort(
        -np.bincount(words.ids, minlength=len(words.vocabulary)), kind="stable"
    )
    return (
        np.argsort(ids_by_frequency)[words.ids],
        hash_strings(words.vocabulary)[ids_by_frequency],
        words.lengths,
    )


def _iter_ngrams(
    order: int, block: counting.Arrays
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n from 1 to `order`, yield a mask of the words that end an n-gram and the hashes of those n-grams."""
    word_ids = block[0].view(np.int64)
    vocabulary = block[1]
    doc_lengths = block[2].view(np.int64)
    word_hashes = vocabulary[word_ids]
    positions = positions_within_runs(doc_lengths)
    for n in range(1, order + 1):
        is_ngram_end = positions >= n - 1
        yield is_ngram_end, ngram_hashes(word_hashes, doc_lengths, n)[is_ngram_end]


def _explode_ngrams(order: int, block: counting.Arrays) -> Iterator[np.ndarray]:
    return (ngrams for _, ngrams in _iter_ngrams(order, block))


def _score_block(
    order: int,
    backoff: float,
    words: int,
    leave_out: bool,
    block: counting.Arrays,
    elsewhere: counting.ExternalCountLookup,
) -> dict[str, np.ndarray]:
    doc_lengths = block[2].view(np.int64)
    doc_indices = lengths_to_run_ids(doc_lengths)
    is_backed_off = np.zeros(len(doc_indices), bool)
    context_counts = words - leave_out * doc_lengths[doc_indices]
    scores = -np.log10(np.maximum(context_counts, 1))
    for table_index, (is_ngram_end, ngrams) in enumerate(_iter_ngrams(order, block)):
        counts = np.zeros(len(doc_indices), np.int64)
        counts[is_ngram_end] = _lookup_ngram_counts(
            ngrams,
            partial(elsewhere, table_index),
            doc_indices[is_ngram_end] if leave_out else None,
        )
        is_seen = counts > 0
        scores[is_ngram_end] += math.log10(backoff)
        scores[is_seen] = np.log10(
            counts[is_seen] / np.maximum(context_counts[is_seen], counts[is_seen])
        )
        is_backed_off |= is_ngram_end & ~is_seen
        context_counts = np.roll(counts, 1)
        if table_index == 0:
            is_unknown = ~is_seen
    return {
        "n_words": doc_lengths,
        "n_backed_off": np.bincount(
            doc_indices[is_backed_off], minlength=len(doc_lengths)
        ),
        "n_unknown": np.bincount(doc_indices[is_unknown], minlength=len(doc_lengths)),
        "log10_score": np.bincount(doc_indices, scores, len(doc_lengths)).astype(float),
    }


def _lookup_ngram_counts(
    ngrams: np.ndarray, elsewhere: Callable, doc_indices: np.ndarray | None
) -> np.ndarray:
    """Return each n-gram's count outside its block. With `doc_indices`, also count the block's other documents."""
    sort_indices = np.argsort(ngrams)
    is_run_start = run_start_mask(ngrams[sort_indices])
    block_counts = run_lengths(is_run_start)
    sorted_counts = np.repeat(elsewhere(block_counts), block_counts)
    if doc_indices is not None:
        # Restore document order among equal n-grams. Two quicksorts are faster than one stable sort.
        sort_indices = (
            np.sort(np.cumsum(is_run_start) << 32 | sort_indices) & 0xFFFFFFFF
        )
        in_doc_counts = run_lengths(
            is_run_start | run_start_mask(doc_indices[sort_indices])
        )
        sorted_counts += np.repeat(block_counts, block_counts) - np.repeat(
            in_doc_counts, in_doc_counts
        )
    counts = np.empty_like(sorted_counts)
    counts[sort_indices] = sorted_counts
    return counts
