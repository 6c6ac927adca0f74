import random
from itertools import combinations

import pytest

from bunkflow.llm import counting, linking
from bunkflow.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
    near_duplicates,
)
from bunkflow.operators import joins
from bunkflow.operators.parallel import run_in_parallel
from tests.comparing import to_multiset, read_source_rows, to_tuples
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    create_df,
    find_connected_components,
    generate_prose,
    with_conflicting_columns,
    replace_random_words,
    split_words,
)


def shingles(text) -> set:
    words = split_words(text, lower=True)
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def brute_force_near_duplicates(rows) -> list[tuple]:
    doc_shingles = [(doc_id, shingles(text)) for doc_id, text in rows]
    docs_with_id = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in doc_shingles
        if doc_id is not None
    ]

    def is_similar(first, second):
        overlap = (
            len(first & second)
            if 4 * min(len(first), len(second)) >= 3 * max(len(first), len(second))
            else 0
        )
        return overlap and 100 * overlap >= 75 * (len(first) + len(second) - overlap)

    edges = [
        (a, b)
        for (a, first), (b, second) in combinations(docs_with_id, 2)
        if is_similar(first, second)
    ]
    component_ids = find_connected_components(dict(docs_with_id), edges)
    return [
        (
            doc_id,
            len(shingle_set),
            component_ids.get(doc_id),
            component_ids.get(doc_id) == doc_id,
        )
        for doc_id, shingle_set in doc_shingles
    ]


def make_near_duplicate_rows() -> list[tuple]:
    """Build rows with many duplicates, near-threshold pairs, a transitive chain, a shared passage and edge cases."""
    rng = random.Random(2)
    template = generate_prose(rng, 110)
    passage = generate_prose(rng, 70)
    long_text = generate_prose(rng, 30_000)
    texts = [replace_random_words(rng, template, rng.randint(0, 4)) for _ in range(150)]
    texts += [f"{generate_prose(rng, rng.randint(2, 40))} {passage}" for _ in range(80)]
    chain_words = split_words(generate_prose(rng, 900))
    texts += [" ".join(chain_words[start : start + 300]) for start in range(0, 600, 40)]
    for size in range(40, 1200, 30):
        original = generate_prose(rng, size)
        texts += [
            original,
            replace_random_words(
                rng, original, round(size * rng.uniform(0.024, 0.036))
            ),
        ]
    texts += (
        [template.upper()] * 40
        + EDGE_CASE_TEXTS * 2
        + [long_text, generate_prose(rng, 500) + " " + long_text]
    )
    texts += ["1 2 3 4 5 6 7 8", "1 2 3 4 5 6 7", "9 8 7 6 5 4 3", "9 8 7 6 5 4"]
    rows = list(zip(rng.sample(range(-50, 5000), len(texts)), texts, strict=True))
    return [*rows, rows[0], (rows[200][0], texts[300]), (None, template), (None, None)]


def test_components_match_brute_force(spark, sample):
    def check_sample():
        rows = [
            (row["doc_id"], row["text"])
            for row in read_source_rows(sample, "documents")
        ]
        assert to_multiset(near_duplicates(spark, sample)) == to_multiset(
            brute_force_near_duplicates(rows)
        )

    def check_empty_input():
        assert to_tuples(find_near_duplicates(create_df(spark, []))) == []

    run_in_parallel(spark, check_sample, check_empty_input)


@pytest.mark.parametrize("screen_above", [0, 1000])
def test_matches_brute_force_with_sliced_buckets_and_broadcast_disabled(
    spark, monkeypatch, configure, screen_above
):
    monkeypatch.setattr(linking, "SCREEN_ABOVE_SLICES", screen_above)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "CATALOGUE_BYTES", 0)
    monkeypatch.setattr(linking, "SLICE_TEXTS", 12)
    monkeypatch.setattr(counting, "BLOCK_BYTES", 50_000)
    monkeypatch.setattr(counting, "KEYS_PER_RANGE", 5000)
    rows = make_near_duplicate_rows()
    assert to_multiset(find_near_duplicates(create_df(spark, rows))) == to_multiset(
        brute_force_near_duplicates(rows)
    )


def test_documents_sharing_only_a_long_passage_are_not_compared_across_slices(
    spark, monkeypatch
):
    rng = random.Random(4)
    tile_row_counts = []
    original_link_tiles = linking._link_tiles
    monkeypatch.setattr(linking, "SLICE_TEXTS", 50)
    monkeypatch.setattr(
        linking,
        "_link_tiles",
        lambda *args: tile_row_counts.append(args[0].count())
        or original_link_tiles(*args),
    )
    passage = generate_prose(rng, 200)
    result_df = find_near_duplicates(
        create_df(
            spark, [(n, f"{passage} {generate_prose(rng, 45)}") for n in range(2000)]
        )
    )
    assert result_df.filter(result_df["kept"]).count() == 2000
    assert tile_row_counts[0] >= 2000 and tile_row_counts[1] == 0


def test_work_scales_linearly_for_near_duplicate_pairs_sharing_a_passage(
    spark, monkeypatch
):
    rng = random.Random(5)
    tile_row_counts = []
    original_link_tiles = linking._link_tiles
    monkeypatch.setattr(linking, "SLICE_TEXTS", 50)
    monkeypatch.setattr(
        linking,
        "_link_tiles",
        lambda *args: tile_row_counts.append(args[0].count())
        or original_link_tiles(*args),
    )
    passage = generate_prose(rng, 200)
    for num_docs in (1000, 4000):
        originals = [
            f"{passage} {generate_prose(rng, 45)}" for _ in range(num_docs // 2)
        ]
        paired_rows = [
            (2 * n + copy, f"{text} end{copy}")
            for n, text in enumerate(originals)
            for copy in (0, 1)
        ]
        tile_row_counts.clear()
        result_df = find_near_duplicates(create_df(spark, paired_rows)).select(
            "doc_id", "component_id"
        )
        assert dict(to_tuples(result_df)) == {n: n - n % 2 for n in range(num_docs)}
        assert sum(tile_row_counts) < 4 * num_docs


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    rng = random.Random(3)
    text = generate_prose(rng, 200)
    other_text = generate_prose(rng, 200)
    expected_rows = [(1, text), (3, other_text), (None, text), (7, None), (8, "")]
    rows = [
        *expected_rows,
        (1, text),
        (2, replace_random_words(rng, text, 1)),
        (4, other_text.lower()),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(create_df(spark, rows))
    )
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    assert to_multiset(deduplicated_df) == to_multiset(
        [(*row, *CONFLICTING_COLUMN_NAMES) for row in expected_rows]
    )


def test_sketch_filter_uses_strictest_threshold_within_false_negative_rate():
    assert SimilarityConfig().least_agreement() == 69
    assert SimilarityConfig(percent=100).least_agreement() == 128
    with pytest.raises(ValueError, match="too small"):
        SimilarityConfig(sketch_size=4)
