import random
from collections import Counter
from itertools import cycle

import pytest

from bunkflow.llm import mixing
from bunkflow.llm.mixing import plan_mix, plan_training_mix
from tests.comparing import to_multiset, to_records, to_tuples
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_df,
    uses_python_udf,
    with_conflicting_columns,
    split_words,
)

MAX_DOC_LENGTH = 30


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    doc_counts = {
        "hot": 1500,
        "b": 700,
        "Z": 12,
        "é": 400,
        "🛏": 90,
        "\uffee": 300,
        "": 200,
        None: 500,
    }
    records = [
        ("w " * rng.randint(0, MAX_DOC_LENGTH), source)
        for source, count in doc_counts.items()
        for _ in range(count)
    ]
    records += [(text, "b") for text in EDGE_CASE_TEXTS] + [(None, "wordless")]
    return [
        (doc_id, text, None, source) for doc_id, (text, source) in enumerate(records)
    ]


def compute_reference_targets(source_sizes, weights, budget) -> dict:
    capped = {}
    while uncapped := {
        source: weight for source, weight in weights.items() if source not in capped
    }:
        rate = (budget * sum(source_sizes.values()) - sum(capped.values())) / sum(
            uncapped.values()
        )
        newly_capped = {
            source: 3 * source_sizes[source]
            for source, weight in uncapped.items()
            if weight * rate > 3 * source_sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: weight * rate for source, weight in uncapped.items()
            }
        capped |= newly_capped
    return capped


def assert_meets_targets(allocation, rows, weights, budget):
    source_sizes, sampled_sizes = Counter(), Counter()
    for _, text, _, source in rows:
        source_sizes[source] += len(split_words(text))
    targets = compute_reference_targets(source_sizes, weights, budget)
    assert to_multiset([(r["doc_id"], r["size"]) for r in allocation]) == to_multiset(
        [(r[0], len(split_words(r[1]))) for r in rows]
    )
    for row in allocation:
        source = row["source"]
        assert (row["source_size"], row["target"]) == (
            source_sizes[source],
            pytest.approx(targets.get(source, 0)),
        )
        assert row["taken"] == row["size"] * row["copies"] and 0 <= row["copies"] <= 3
        sampled_sizes[source] += row["taken"]
    assert all(
        abs(sampled_sizes[source] - targets.get(source, 0)) <= MAX_DOC_LENGTH / 2
        for source in source_sizes
    )


def test_sources_meet_capped_targets_regardless_of_partitioning(spark, rows):
    docs = create_df(spark, rows, DOCUMENT_SCHEMA)
    mix = plan_training_mix(docs)
    sources = [*sorted({row[3] for row in rows} - {None}), None]
    assert_meets_targets(
        to_records(mix.allocation()), rows, dict(zip(sources, cycle([5, 2, 1]))), 1.0
    )
    assert to_multiset(
        plan_training_mix(docs.repartition(5)).allocation()
    ) == to_multiset(mix.allocation())
    assert not uses_python_udf(mix.allocation())


def test_mixes_are_nested_by_budget_and_match_allocation(spark, rows, monkeypatch):
    monkeypatch.setattr(mixing, "HISTOGRAM_BUCKETS", 16)
    rows = [*rows, rows[-2], (None, "a b", None, "b"), (None, "c", None, "b")]
    docs = with_conflicting_columns(create_df(spark, rows, DOCUMENT_SCHEMA))
    weights = {"hot": 1, "b": 2.5, None: 1}
    mix = plan_mix(docs, weights | {"absent": 9, "é": 0}, budgets=[0, 0.1, 0.6, 5])
    mixes = [to_multiset(mix.apply(docs, budget)) for budget in mix.budgets]
    assert not mixes[0] and mixes[1] < mixes[2] < mixes[3]
    assert set(mixes[3]) <= {(*row, *CONFLICTING_COLUMN_NAMES) for row in rows}
    for budget, mixed_rows in zip(mix.budgets, mixes, strict=True):
        allocation = to_records(mix.allocation(budget))
        assert_meets_targets(allocation, rows, weights, budget)
        expected_copies = Counter(
            row["doc_id"] for row in allocation for _ in range(row["copies"])
        )
        assert Counter(row[0] for row in mixed_rows.elements()) == expected_copies
    with pytest.raises(ValueError, match="planned"):
        mix.allocation(0.5)


def test_empty_input_returns_empty_mix(spark):
    docs = create_df(spark, [], DOCUMENT_SCHEMA)
    mix = plan_training_mix(docs)
    assert to_tuples(mix.allocation()) == to_tuples(mix.apply(docs)) == []


def test_thresholds_match_hash_ordered_cumulative_sum_with_very_long_text(spark, rows):
    docs = create_df(spark, [*rows, (-1, "w " * 1_000_000, None, "b")], DOCUMENT_SCHEMA)
    mix = plan_mix(docs, {"hot": 1, "b": 50, None: 0.3}, budgets=[0.9])
    allocation_by_id = {row["doc_id"]: row for row in to_records(mix.allocation())}
    cumulative_sizes = Counter()
    assert allocation_by_id[-1]["size"] == 1_000_000
    for _, doc_id in sorted(to_tuples(mix.sizes.select("hash", "doc_id"))):
        if size := (row := allocation_by_id[doc_id])["size"]:
            full_epochs, remainder = divmod(row["target"], row["source_size"])
            assert row["copies"] == full_epochs + (
                cumulative_sizes[row["source"]] + size / 2 <= remainder
            )
            cumulative_sizes[row["source"]] += size
