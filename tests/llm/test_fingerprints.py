import hashlib
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from bunkflow.llm import fingerprints
from bunkflow.llm.fingerprints import (
    EditEmbedding,
    EditDistanceThreshold,
    edit_distance,
    find_edit_distance_duplicates,
    fingerprint_documents,
)
from tests.comparing import to_records, to_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_prose,
    with_conflicting_columns,
    replace_random_words,
)

EMBEDDING = EditEmbedding()


def walked_step_by_step(text: str) -> list[int]:
    """Compute the reference fingerprint: each step emits the current character and advances if its random bit is set."""
    random_bits = np.unpackbits(EMBEDDING._random("tape", 1 << 13)).tolist()
    symbols = fingerprints._hash_code_points(text).tolist()
    level = EMBEDDING.level(len(text))
    fingerprint = [level]
    for start in EMBEDDING._random("starts", 2 * EMBEDDING.walks).view("<u2").tolist():
        emitted, pos = [], 0
        for step in range(1 << level):
            emitted.append(symbols[pos] % 255 + 1 if pos < len(text) else 0)
            pos += (
                pos < len(text)
                and random_bits[(start + step + symbols[pos]) % len(random_bits)]
            )
        fingerprint += [
            emitted[(sample << level) // EMBEDDING.samples]
            for sample in range(EMBEDDING.samples)
        ]
    return fingerprint


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "Q", "Q" + text[pos]]) + text[pos + 1 :]
    return text


def test_batched_fingerprints_match_reference_implementation():
    rng = random.Random(11)
    texts = (
        [text or "" for text in EDGE_CASE_TEXTS]
        + ["a" * 64, "b" * 65]
        + [generate_prose(rng, n) for n in (3, 40, 41, 300, 7000)]
    )
    assert EMBEDDING.fingerprints(pa.array(texts)).tolist() == list(
        map(walked_step_by_step, texts)
    )
    assert EMBEDDING.fingerprints(pa.array([""])).tolist() == [walked_step_by_step("")]


def test_similarity_decreases_with_edit_count_and_tolerates_shifts():
    rng = random.Random(12)
    texts = [generate_prose(rng, rng.randint(200, 900)) for _ in range(60)]
    original_fingerprints = EMBEDDING.fingerprints(pa.array(texts))

    def mean_similarity(other_texts):
        return EMBEDDING.likeness(
            original_fingerprints, EMBEDDING.fingerprints(pa.array(other_texts))
        ).mean()

    similarities = [
        mean_similarity([apply_random_edits(rng, text, n_edits) for text in texts])
        for n_edits in (0, 2, 10, 100)
    ]
    assert (
        similarities == sorted(similarities, reverse=True)
        and similarities[0] == 1
        and similarities[2] > 0.85
    )
    assert mean_similarity(["Q" + text for text in texts]) > 0.98
    assert 0.4 < mean_similarity([text[: len(text) // 2] for text in texts]) < 0.6
    assert mean_similarity(texts[1:] + texts[:1]) < 0.15


def levenshtein(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


@settings(max_examples=500, deadline=None, database=None)
@given(st.text("ab🛏", max_size=9), st.text("ab🛏", max_size=9), st.integers(0, 10))
def test_bounded_edit_distance_matches_levenshtein(first, second, limit):
    distance = levenshtein(first, second)
    assert edit_distance(first, second, limit) == (
        distance if distance <= limit else None
    )


def test_edit_distance_is_exact_when_window_slides_and_widens(monkeypatch):
    monkeypatch.setattr(fingerprints, "_NARROW_LIMIT", 16)
    rng = random.Random(15)
    for _ in range(60):
        original = "".join(rng.choices("abcQ🛏", k=rng.randint(130, 260)))
        edited = apply_random_edits(
            rng, original[rng.randrange(70) :], rng.randint(1, 40)
        ) + "z" * rng.randrange(1, 70)
        distance = levenshtein(original, edited)
        actual = [
            edit_distance(original, edited, limit)
            for limit in (distance - 1, distance, distance + 1, 1000)
        ]
        assert actual == [None, distance, distance, distance]


def test_lower_bound_pruning_keeps_all_pairs_within_threshold():
    rng = random.Random(18)
    threshold = EditDistanceThreshold()
    for original in (
        generate_prose(rng, n_words) for n_words in (1, 2, 3, 10, 40, 100)
    ):
        texts = [
            original,
            "",
            *(
                apply_random_edits(rng, original, rng.randint(0, len(original) // 6))
                for _ in range(80)
            ),
        ]
        expected = [
            n
            for n, text in enumerate(texts)
            if threshold.distance(original, text) is not None
        ]
        assert (
            fingerprints._build_matcher(threshold, pa.array(texts))(
                0, np.arange(len(texts))
            ).tolist()
            == expected
        )


def test_near_duplicate_cluster_needs_one_alignment_per_document(monkeypatch):
    rng, aligned_pairs = random.Random(19), []
    original = generate_prose(rng, 100)
    texts = [apply_random_edits(rng, original, 10) for _ in range(100)]
    monkeypatch.setattr(
        fingerprints,
        "edit_distance",
        lambda *pair: aligned_pairs.append(pair) or edit_distance(*pair),
    )
    find_matches = fingerprints._build_matcher(EditDistanceThreshold(), pa.array(texts))
    assert all(
        find_matches(i, np.arange(i)).tolist() == list(range(i))
        for i in range(1, len(texts))
    )
    assert len(aligned_pairs) < len(texts)


def test_edit_distance_threshold_scales_with_text_length(spark):
    text = generate_prose(random.Random(16), 4000)
    cases = [(500, 50), (500, 51), (20_000, 2000), (20_000, 2001)]
    rows = [
        (n, text[:length], text[: length - n_edits] + "#" * n_edits)
        for n, (length, n_edits) in enumerate(cases)
    ]
    actual_df = fingerprint_documents(
        create_df(spark, rows, "doc_id bigint, text string, later string"), ["later"]
    )
    assert sorted(to_tuples(actual_df.select("doc_id", "later.edits"))) == [
        (0, 50),
        (1, None),
        (2, 2000),
        (3, None),
    ]


def test_finds_near_duplicates_with_two_percent_of_words_replaced(spark):
    rng = random.Random(17)
    originals = [
        generate_prose(rng, rng.randint(150, 700)).replace("\n", " ")
        for _ in range(100)
    ]
    near_duplicates = [
        replace_random_words(rng, text, len(text.split()) // 50) for text in originals
    ]
    component_ids = dict(
        to_tuples(
            find_edit_distance_duplicates(
                create_df(spark, list(enumerate(originals + near_duplicates)))
            ).drop("kept")
        )
    )
    assert all(component_ids[n] == n for n in range(100))
    assert np.mean([component_ids[100 + n] == n for n in range(100)]) >= 0.9


def test_recall_against_brute_force_is_at_least_90_percent_at_five_percent_edits(spark):
    rng = random.Random(2024)
    originals = [
        generate_prose(rng, rng.choice([8, 20, 50, 120, 300])) for _ in range(120)
    ]
    texts = originals + [
        apply_random_edits(rng, text, len(text) // 20) for text in originals
    ]
    pairs = combinations(range(len(texts)), 2)
    expected_pairs = [
        (a, b)
        for a, b in pairs
        if EditDistanceThreshold().distance(texts[a], texts[b]) is not None
    ]
    component_ids = dict(
        to_tuples(
            find_edit_distance_duplicates(
                create_df(spark, list(enumerate(texts)))
            ).drop("kept")
        )
    )
    assert (
        len(expected_pairs) == 120
        and np.mean([component_ids[a] == component_ids[b] for a, b in expected_pairs])
        >= 0.9
    )
    assert {
        (component_id, n)
        for n, component_id in component_ids.items()
        if component_id != n
    } <= set(expected_pairs)


def test_fingerprints_rows_and_compares_text_columns(spark):
    rng = random.Random(13)
    text = generate_prose(rng, 30_000)
    rows = [
        (1, text, "Q" + text),
        (1, text, text[::-1]),
        (None, None, ""),
        (2, "é🛏", None),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, rows, "doc_id bigint, text string, later string")
    )
    actual = to_records(fingerprint_documents(docs_df, compare_with=["later"]))
    assert [
        (row["doc_id"], row["n_chars"], row["later"]["edits"]) for row in actual
    ] == [
        (1, len(text), 1),
        (1, len(text), None),
        (None, 0, 0),
        (2, 2, None),
    ]
    assert [round(row["later"]["likeness"]) for row in actual] == [1, 0, 1, 0]
    assert (
        actual[0]["fingerprint"]
        == actual[1]["fingerprint"]
        != actual[1]["later"]["fingerprint"]
    )
    assert actual[3]["later"]["sha256"] == hashlib.sha256().hexdigest()
    assert to_tuples(fingerprint_documents(docs_df.limit(0))) == []


def test_lsh_bands_have_high_recall_and_verification_rejects_false_positives(spark):
    rng = random.Random(14)
    originals = [generate_prose(rng, rng.randint(150, 700)) for _ in range(200)]
    near_duplicates = [
        apply_random_edits(rng, text, rng.randint(1, 6)) for text in originals
    ]
    # Just over the 10% edit threshold, even when compared with a near-duplicate that has six edits.
    over_threshold = [text + "#" * (len(text) // 9 + 8) for text in originals]
    large_cluster = [apply_random_edits(rng, originals[0], 1) for _ in range(300)]
    rows = [
        *enumerate(originals + near_duplicates + over_threshold + large_cluster),
        (-1, None),
        (-2, ""),
        (None, originals[0]),
    ]
    component_ids = dict(
        to_tuples(find_edit_distance_duplicates(create_df(spark, rows)).drop("kept"))
    )
    assert all(component_ids[n] == n for n in [*range(200), *range(400, 600)])
    assert all(component_ids[200 + n] in (n, 200 + n) for n in range(200))
    assert np.mean([component_ids[200 + n] == n for n in range(200)]) >= 0.95
    assert {component_ids[n] for n in range(600, 900)} == {0} and (
        component_ids[-1],
        component_ids[None],
    ) == (-2, None)
