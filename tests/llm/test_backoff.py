import math
import random
import re
from collections import Counter

import pytest

from bunkflow.llm import counting
from bunkflow.llm.backoff import score_documents
from bunkflow.operators.parallel import run_in_parallel
from tests.comparing import to_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_prose,
    with_conflicting_columns,
    split_words,
)


def count_ngrams(text, order) -> Counter:
    words = split_words(text, lower=True)
    ends = range(1, len(words) + 1)
    return Counter(
        tuple(words[end - n : end]) for end in ends for n in range(min(order, end) + 1)
    )


def compute_reference_scores(text, count, order, backoff) -> tuple:
    words = split_words(text, lower=True)
    n_backoffs = 0
    n_oov = 0
    log_score = 0.0
    for end in range(1, len(words) + 1):
        ngram = tuple(words[max(0, end - order) : end])
        factor = 1.0
        while ngram and not count(ngram):
            ngram, factor = ngram[1:], factor * backoff
        log_score += math.log10(
            factor
            * (count(ngram) / count(ngram[:-1]) if ngram else 1 / max(count(()), 1))
        )
        n_backoffs = n_backoffs + (factor < 1)
        n_oov = n_oov + (not ngram)
    return (
        len(words),
        n_backoffs,
        n_oov,
        log_score,
        10 ** (-log_score / len(words)) if words else None,
    )


def assert_same_scores(actual, expected):
    def sort_key(row):
        return repr(row[:4])

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        assert actual_row == pytest.approx(expected_row)


@pytest.fixture
def rows(monkeypatch):
    monkeypatch.setattr(counting, "BLOCK_BYTES", 5000)
    monkeypatch.setattr(counting, "KEYS_PER_RANGE", 4000)
    rng = random.Random(1)
    texts = (
        [generate_prose(rng, rng.randint(1, 200)) for _ in range(60)]
        + EDGE_CASE_TEXTS
        + ["the of " * 3000, generate_prose(rng, 20_000)]
    )
    return [*enumerate(texts), (3, texts[3]), (4, texts[5]), (None, texts[6])]


def test_scores_documents_with_leave_one_out_counts(spark, rows):
    def check(order):
        corpus_counts = Counter()
        for _, text in rows:
            corpus_counts.update(count_ngrams(text, order))

        def score_leave_one_out(text):
            doc_counts = count_ngrams(text, order)
            return compute_reference_scores(
                text, lambda ngram: corpus_counts[ngram] - doc_counts[ngram], order, 0.4
            )

        scores_df = score_documents(
            with_conflicting_columns(create_df(spark, rows)), order=order
        )
        assert_same_scores(
            to_tuples(scores_df),
            [(doc_id, *score_leave_one_out(text)) for doc_id, text in rows],
        )

    run_in_parallel(spark, lambda: check(3), lambda: check(1))


@pytest.mark.parametrize("keys_per_range", [1 << 20, 500])
def test_scores_held_out_documents_with_training_counts_for_any_range_size(
    spark, rows, monkeypatch, keys_per_range
):
    monkeypatch.setattr(counting, "KEYS_PER_RANGE", keys_per_range)

    def check(training_rows):
        counts = sum((count_ngrams(text, 4) for _, text in training_rows), Counter())
        scores_df = score_documents(
            create_df(spark, rows),
            create_df(spark, training_rows),
            order=4,
            backoff=0.3,
        )
        expected = [
            (doc_id, *compute_reference_scores(text, counts.__getitem__, 4, 0.3))
            for doc_id, text in rows
        ]
        assert_same_scores(to_tuples(scores_df), expected)

    run_in_parallel(spark, lambda: check(rows[:30]), lambda: check([]))


def test_handles_empty_input_and_null_text(spark):
    assert to_tuples(score_documents(create_df(spark, []))) == []
    assert to_tuples(score_documents(create_df(spark, [(1, None)]))) == [
        (1, 0, 0, 0, 0.0, None)
    ]


def test_plan_explodes_aggregates_and_joins_ngrams_with_single_shuffle(spark, rows):
    scores_df = score_documents(create_df(spark, rows))
    scores_df.collect()
    plan = (
        scores_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert all(
        node in plan
        for node in (
            "Generate posexplode",
            "HashAggregate",
            "ShuffledHashJoin",
            "ReusedExchange",
        )
    )
    assert len(re.findall(r"- Exchange \w+\((?!block)", plan)) == 1
