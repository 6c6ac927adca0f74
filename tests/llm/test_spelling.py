"""Tests for spelling variant grouping and normalization. All words are synthetic."""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from bunkflow.llm import blocks
from bunkflow.llm.spelling import (
    group_spelling_variants,
    extract_words,
    normalize_spellings,
    spelling_variants,
)
from bunkflow.operators import joins
from tests.comparing import to_multiset, read_source_rows, to_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    random_word,
    with_conflicting_columns,
    split_words,
)


def is_one_edit_apart(first: str, second: str) -> bool:
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(first, second, strict=True)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:n] + longer[n + 1 :] == shorter for n in range(len(longer))
    )


def group_variants(
    counts: dict[str, int], neighbours: dict[str, list[str]], dominance: int = 10
) -> Counter:
    top_neighbours = {
        word: min(
            neighbours[word], key=lambda other: (-counts[other], other), default=None
        )
        for word in counts
    }
    parents = {
        word: parent
        for word, parent in top_neighbours.items()
        if parent is not None and counts[parent] >= dominance * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return Counter(
        (
            w,
            parents.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(parents.get(w)),
        )
        for w, n in counts.items()
    )


def group_by_pairwise_comparison(
    counts: dict[str, int], dominance: int = 10
) -> Counter:
    return group_variants(
        counts,
        {
            word: [other for other in counts if is_one_edit_apart(word, other)]
            for word in counts
        },
        dominance,
    )


def group_by_edit_enumeration(raw_counts: Counter) -> Counter:
    counts = {word: n for word, n in raw_counts.items() if len(word) >= 7 and n >= 2}
    neighbours = defaultdict(set)
    deletion_index = defaultdict(list)
    for word in counts:
        for position in range(len(word)):
            prefix = word[:position]
            suffix = word[position + 1 :]
            for other in deletion_index[prefix, suffix] + [prefix + suffix] * (
                prefix + suffix in counts
            ):
                neighbours[word].add(other)
                neighbours[other].add(word)
            deletion_index[prefix, suffix].append(word)
    return group_variants(counts, neighbours)


def create_words_df(spark, counts: dict):
    return create_df(
        spark, [(word,) for word in Counter(counts).elements()], "word string"
    )


@pytest.mark.parametrize("block_rows", [16, 1 << 17])
def test_dense_vocabulary_grouping_matches_pairwise_comparison(
    spark, monkeypatch, block_rows
):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", block_rows)
    rng = random.Random(1)
    # "a" and "m" share a letter group, and the long words overflow the bits allocated to the letter counts.
    words = {"".join(rng.choices("ambé🛏", k=rng.randint(0, 5))) for _ in range(900)}
    words |= {
        "".join(rng.choices("ab", [9, 1], k=rng.randint(7, 18))) for _ in range(400)
    }
    words |= {
        "".join(letters) for size in (4, 5) for letters in permutations("cdefo", size)
    }
    counts = {word: rng.choice([1, 1, 2, 4, 8, 16, 32]) for word in sorted(words)}
    groups_df = group_spelling_variants(
        create_words_df(spark, counts), min_length=0, min_count=1, dominance=2
    )
    assert to_multiset(groups_df) == group_by_pairwise_comparison(counts, dominance=2)


def test_ties_break_lexicographically_and_chains_resolve_to_root(spark):
    counts = {
        "wanderer": 2000,
        "wandérer": 2000,
        "wandrer": 200,
        "wondrer": 20,
        "wondrar": 2,
        "wondrers": 3,
    }
    words_df = with_conflicting_columns(
        create_words_df(spark, counts | {"wandre": 5000, "wanderor": 1, None: 9})
    )
    assert sorted(to_tuples(group_spelling_variants(words_df))) == [
        ("wanderer", None, "wanderer", 2000, 2, None),
        ("wandrer", "wanderer", "wanderer", 200, 3, 2000),
        ("wandérer", None, "wandérer", 2000, 2, None),
        ("wondrar", "wondrer", "wanderer", 2, 1, 20),
        ("wondrer", "wandrer", "wanderer", 20, 3, 200),
        ("wondrers", None, "wondrers", 3, 1, None),
    ]


def test_handles_edge_case_and_very_long_texts_without_truncation(spark):
    long_word = "ab" * 300_000
    texts = [
        *EDGE_CASE_TEXTS,
        f"{long_word}c{long_word} " * 2,
        f"{long_word}{long_word}",
        "ÉCLAIRS×2,Éclairs×",
    ]
    docs = with_conflicting_columns(create_df(spark, [(None, text) for text in texts]))
    groups_by_word = {
        row[0]: row[1:]
        for row in to_tuples(
            group_spelling_variants(extract_words(docs), min_count=1, dominance=2)
        )
    }
    assert groups_by_word.pop("Éclairs×") == (None, "Éclairs×", 2, 0, None)
    assert sorted(
        (len(word), len(root), n_neighbours)
        for word, (_, root, _, n_neighbours, _) in groups_by_word.items()
    ) == [
        (1_200_000, 1_200_001, 1),
        (1_200_001, 1_200_001, 1),
    ]
    assert group_spelling_variants(extract_words(create_df(spark, []))).isEmpty()


def test_sample_grouping_matches_edit_enumeration(spark, sample):
    texts = (
        " ".join(split_words(row["text"], lower=True))
        for row in read_source_rows(sample, "documents")
    )
    counts = Counter(word for text in texts for word in re.findall("[a-zÀ-ÿ]+", text))
    assert to_multiset(spelling_variants(spark, sample)) == group_by_edit_enumeration(
        counts
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_normalization_corrects_deletion_typos(
    spark, configure, monkeypatch, broadcast
):
    if not broadcast:
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
        monkeypatch.setattr(joins, "CATALOGUE_BYTES", -1)
    rng = random.Random(4)
    vocabulary = [
        random_word(rng) + random_word(rng) + random_word(rng) for _ in range(20)
    ]

    def maybe_delete_letter(word: str) -> str:
        position = rng.randrange(1, len(word))
        return word[:position] + word[position + 1 :] if rng.random() < 0.05 else word

    case_styles = (str.lower, str.upper, str.capitalize)
    texts = [
        [rng.choice(case_styles)(word) for word in rng.choices(vocabulary, k=40)]
        for _ in range(150)
    ]
    clean_rows = [(n, ", ".join(words)) for n, words in enumerate(texts)]
    docs = create_df(
        spark,
        [
            (n, ", ".join(map(maybe_delete_letter, words)))
            for n, words in enumerate(texts)
        ],
    )
    assert (
        to_multiset(docs)
        != to_multiset(clean_rows)
        == to_multiset(
            normalize_spellings(
                docs, group_spelling_variants(extract_words(docs), min_count=1)
            )
        )
    )


def test_normalization_preserves_edge_case_rows_and_non_variant_text(spark):
    word_roots = [
        ("hostl", "hostel"),
        ("hostl", "hostile"),
        ("éclar", "éclair"),
        ("bed", "bed"),
        (None, "x"),
        ("x", None),
    ]
    groups_df = with_conflicting_columns(
        create_df(spark, word_roots, "word string, root string")
    )
    cases = [(text, text) for text in EDGE_CASE_TEXTS] + [
        ("hostl " * 200_000, "hostel " * 200_000)
    ]
    cases += [
        (
            "Hostl\tHOSTL-éclar 🛏 hostls bed2hostl",
            "Hostel\tHOSTEL-éclair 🛏 hostls bed2hostel",
        )
    ] * 2
    docs, expected_df = (
        with_conflicting_columns(create_df(spark, [(None, text) for text in texts]))
        for texts in zip(*cases)
    )
    normalized_df = normalize_spellings(docs, groups_df)
    assert normalized_df.columns == docs.columns and to_multiset(
        normalized_df
    ) == to_multiset(expected_df)
    assert to_multiset(normalize_spellings(docs, groups_df.limit(0))) == to_multiset(
        docs
    )
    assert normalize_spellings(create_df(spark, []), groups_df).isEmpty()
