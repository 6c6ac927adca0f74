import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from bunkflow.llm.quality import (
    CHARACTER_CLASSES,
    PUNCTUATION,
    _classify_character,
    fit_reference_profiles,
    jensen_shannon_distance,
    evaluate_document_quality,
    filter_documents_by_quality,
    quality_verdicts,
)
from bunkflow.operators import joins
from tests.comparing import to_multiset, to_records, read_source_rows, to_tuples
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENT_SCHEMA,
    FUNCTION_WORDS,
    EDGE_CASE_TEXTS,
    create_df,
    generate_prose,
    random_word,
    with_conflicting_columns,
    split_words,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_base_metrics(text) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(8)
        }
    )
    metrics = (
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
    )
    return (
        len(words),
        *metrics,
        n_repeat_words,
        len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
    )


@pytest.fixture(scope="module")
def planted() -> dict[tuple, str | None]:
    """Map each row to its expected rejection reason, or None. Low-quality rows are synthesized by corrupting clean prose."""
    rng = random.Random(4)
    cases = [
        (generate_prose(rng, rng.randint(25, 400), lang), lang, None)
        for lang in ("en", "de") * 30
    ]
    cases += [
        (generate_prose(rng, 300, "de"), lang, None) for lang in (None, "", "rare")
    ]
    cases += [
        (generate_prose(rng, 60_000), "en", None),
        (generate_prose(rng, 20), "en", None),
        (generate_prose(rng, 19), "en", "too_short"),
    ]
    cases += [(text, "en", "too_short") for text in EDGE_CASE_TEXTS]
    cases += [
        ((generate_prose(rng, 30) + "\n \n") * 4, "en", "repetitive"),
        (generate_prose(rng, 200).upper(), "en", "characters"),
        (generate_prose(rng, 200).replace(" ", "### "), None, "characters"),
        (
            generate_prose(rng, 300)
            + " "
            + " ".join(str(rng.random()) for _ in range(300)),
            "en",
            "characters",
        ),
        (" ".join(random_word(rng) for _ in range(300)), "en", "words"),
        (generate_prose(rng, 300, "de"), "en", "words"),
    ]
    return {
        (n if n % 50 else None, text, lang, None): reason
        for n, (text, lang, reason) in enumerate(cases)
    }


@pytest.fixture(scope="module")
def references(spark, planted):
    uppercase_row = next(
        row for row, reason in planted.items() if reason == "characters"
    )
    return fit_reference_profiles(
        create_df(spark, [*planted, *[uppercase_row] * 200], DOCUMENT_SCHEMA)
    )


def test_low_quality_duplicates_do_not_skew_reference_profiles(references):
    profiles = {row["lang"]: row for row in to_records(references)}
    assert set(profiles) == {"en", "de", "rare", ""}
    assert set(profiles["de"]["words"]) == set(FUNCTION_WORDS["de"])
    assert profiles["en"]["class_shares"][0] > 0.75 and sum(
        profiles["en"]["class_shares"]
    ) == pytest.approx(1)


def test_profiles_and_distances_match_reference_implementation(
    spark, planted, references
):
    def count_normalized_words(text):
        return Counter(word.lower().strip(PUNCTUATION) for word in split_words(text))

    def compute_class_shares(text):
        counts = Counter(map(_classify_character, text))
        return np.array([counts[name] / len(text) for name in CHARACTER_CLASSES])

    def compute_word_shares(counts):
        shares = [counts[word] / counts.total() for word in common_words]
        return [*shares, 1 - sum(shares)]

    def compute_js_distance(first, second):
        return math.sqrt(
            sum(
                p * math.log2(2 * p / sum(pair))
                for pair in zip(first, second)
                for p in pair
                if p
            )
            / 2
        )

    texts = [
        text
        for _, text, lang, _ in planted
        if lang == "en" and not compute_base_metrics(text)[-1]
    ]
    corpus_counts = sum(map(count_normalized_words, texts), Counter())
    common_words = sorted(corpus_counts, key=lambda word: (-corpus_counts[word], word))[
        :16
    ]
    medians = np.median(
        [np.rint(2000 * compute_class_shares(text)) for text in texts], axis=0
    )
    docs = create_df(
        spark, [(n, text, "en", None) for n, text in enumerate(texts)], DOCUMENT_SCHEMA
    )
    actual = sorted(
        to_tuples(
            evaluate_document_quality(docs, references).select(
                "doc_id", "character_distance", "word_distance"
            )
        )
    )
    for text, (_, character_distance, word_distance) in zip(texts, actual, strict=True):
        assert character_distance == pytest.approx(
            compute_js_distance(compute_class_shares(text), medians / medians.sum())
        )
        assert word_distance == pytest.approx(
            compute_js_distance(
                compute_word_shares(count_normalized_words(text)),
                compute_word_shares(corpus_counts),
            )
        )


def test_keeps_clean_documents_regardless_of_language_size_or_count(spark):
    rng = random.Random(5)
    doc_counts = {"one": 1, "two": 2, "nine": 9, "ten": 10} | dict.fromkeys(
        map(str, range(1100)), 2
    )
    clean_rows = [
        (generate_prose(rng, rng.randint(60, 400), "de"), lang)
        for lang, count in doc_counts.items()
        for _ in range(count)
    ]
    clean_rows += [(generate_prose(rng, 300), "en") for _ in range(50)]
    # Synthesize low-quality documents by uppercasing clean prose.
    low_quality_rows = [
        (generate_prose(rng, 300, "de").upper(), lang)
        for lang in ("two", "nine", "ten", "1099")
    ]
    assert to_multiset(
        filter_documents_by_quality(
            create_df(spark, clean_rows + low_quality_rows, "text string, lang string")
        )
    ) == to_multiset(clean_rows)


@pytest.mark.parametrize(
    "catalogue_bytes", [joins.CATALOGUE_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_duplicates_count_once_even_with_many_duplicated_texts(
    spark, configure, monkeypatch, catalogue_bytes
):
    monkeypatch.setattr(joins, "CATALOGUE_BYTES", catalogue_bytes)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    # Synthetic data. The short texts are below the minimum length, and each occurs more often than duplicated_text.
    short_texts = [f"stub {n}" for n in range(10_000)]
    unique_text, duplicated_text = (
        " ".join(f"{word} {word}{n}" for n in range(20)) for word in ("once", "twice")
    )
    docs = create_df(
        spark,
        [
            (text, "en")
            for text in [
                unique_text,
                duplicated_text,
                duplicated_text,
                *short_texts * 3,
            ]
        ],
        "text string, lang string",
    )
    profile_df = fit_reference_profiles(docs, common_words=2).select(
        "documents", "words", "word_shares"
    )
    assert to_tuples(profile_df) == [(2, ("once", "twice"), (0.25, 0.25))]


def test_rejects_only_low_quality_documents_with_expected_reason(
    spark, planted, references
):
    rows = [*planted, *list(planted)[:5]]
    verdicts_df = evaluate_document_quality(
        with_conflicting_columns(create_df(spark, rows, DOCUMENT_SCHEMA)), references
    )
    expected = [
        (row[0], *compute_base_metrics(row[1]), planted[row] is None, planted[row])
        for row in rows
    ]
    assert to_multiset(
        verdicts_df.select(*BASE_COLUMNS, "kept", "reason")
    ) == to_multiset(expected)


def test_filter_preserves_all_columns(spark, planted, references):
    filtered_df = filter_documents_by_quality(
        with_conflicting_columns(create_df(spark, list(planted), DOCUMENT_SCHEMA)),
        references,
    )
    assert to_multiset(filtered_df) == to_multiset(
        [
            (*row, *CONFLICTING_COLUMN_NAMES)
            for row, reason in planted.items()
            if reason is None
        ]
    )


def test_sample_metrics_are_exact_and_verdicts_agree_with_labels(spark, sample):
    verdicts = {
        row["doc_id"]: row for row in to_records(quality_verdicts(spark, sample))
    }
    expected = [
        (row["doc_id"], *compute_base_metrics(row["text"]))
        for row in read_source_rows(sample, "documents")
    ]
    assert to_multiset(
        [[row[name] for name in BASE_COLUMNS] for row in verdicts.values()]
    ) == to_multiset(expected)
    labelled = [
        (label["quality"], verdicts[label["doc_id"]])
        for label in read_source_rows(sample, "labels")
    ]
    assert (
        np.mean(
            [
                row["kept"]
                for is_high_quality, row in labelled
                if is_high_quality and not row["base_failed"]
            ]
        )
        > 0.99
    )
    assert (
        np.mean(
            [row["kept"] for is_high_quality, row in labelled if not is_high_quality]
        )
        < 0.1
    )


def test_only_base_rules_apply_without_reference_profile(spark):
    assert (
        to_tuples(evaluate_document_quality(create_df(spark, [], DOCUMENT_SCHEMA)))
        == []
    )
    docs = create_df(
        spark,
        [
            (1, generate_prose(random.Random(0), 99).upper(), "en", None),
            (2, None, None, None),
        ],
        DOCUMENT_SCHEMA,
    )
    verdicts_df = evaluate_document_quality(docs, fit_reference_profiles(docs.limit(0)))
    assert to_multiset(verdicts_df.select("kept", "word_distance")) == to_multiset(
        [(True, None), (False, None)]
    )
    assert to_multiset(
        evaluate_document_quality(docs).select("doc_id", "kept")
    ) == to_multiset([(1, True), (2, False)])


def test_jensen_shannon_distance_is_zero_for_equal_and_one_for_disjoint_distributions():
    distances = jensen_shannon_distance(
        np.array([[2, 2, 0], [0, 0, 7], [1, 0, 0], [0, 0, 0]]), np.array([0.5, 0.5, 0])
    )
    assert distances == pytest.approx([0, 1, 0.55792, np.nan], abs=1e-5, nan_ok=True)
