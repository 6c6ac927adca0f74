import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from bunkflow.llm.packing import TOKENIZER, get_tokenizer_path
from tests.comparing import to_multiset, to_records, to_tuples
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_df,
    generate_prose,
    with_conflicting_columns,
    replace_random_words,
    split_words,
)


def test_stages_consume_previous_output_and_rerun_skips_completed_stages(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(15)
    target = str(tmp_path / "target")
    clean_rows = [
        (n, generate_prose(rng, rng.randint(100, 300)), "en", ("a", "b", None)[n % 3])
        for n in range(150)
    ]
    clean_rows += [
        (150, generate_prose(rng, 3000), None, "a"),
        (None, generate_prose(rng, 200), "en", "a"),
    ]
    duplicate_rows = [
        (200 + n, replace_random_words(rng, clean_rows[n][1], 1), "en", "b")
        for n in range(30)
    ] + clean_rows[:3]
    # Synthetic low-quality documents.
    low_quality_rows = [
        (300 + n, text, "en", "a")
        for n, text in enumerate(
            [*EDGE_CASE_TEXTS, clean_rows[0][1].upper(), "again " * 90]
        )
    ]
    docs = with_conflicting_columns(
        create_df(
            spark, clean_rows + duplicate_rows + low_quality_rows, DOCUMENT_SCHEMA
        )
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    pieces = to_records(corpus_pipeline.run(spark, str(tmp_path), target))
    stage_dfs = [
        spark.read.parquet(f"{target}/{name}/attempt-1")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage_df.dtypes == docs.dtypes for stage_df in stage_dfs)
    filtered, deduplicated, mixed = (
        to_multiset(stage_df.select("doc_id", "text", "lang", "source"))
        for stage_df in stage_dfs
    )
    assert (filtered, deduplicated) == (
        to_multiset(clean_rows + duplicate_rows),
        to_multiset(clean_rows),
    )
    assert set(mixed) < set(deduplicated) and max(mixed.values()) <= 3

    words_by_source = Counter()
    total_words = sum(len(split_words(row[1])) for row in clean_rows)
    for _, text, _, source in mixed.elements():
        words_by_source[source] += len(split_words(text))
    assert [
        words_by_source[source] / total_words for source in ("a", "b", None)
    ] == pytest.approx([5 / 8, 2 / 8, 1 / 8], abs=0.05)
    first_piece_counts = Counter(
        piece["doc_id"] for piece in pieces if piece["piece"] == 0
    )
    assert first_piece_counts == Counter(row[0] for row in mixed.elements())

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert to_multiset(
        corpus_pipeline.run(spark, str(tmp_path), target)
    ) == to_multiset(pieces)


def test_interrupted_stage_is_retried_without_overwriting_partial_output(
    spark, tmp_path, monkeypatch
):
    docs = [(1, "some words", "en", "a")]
    create_df(spark, docs, DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    partial_file = tmp_path / "target" / "copy" / "attempt-1" / "part-0.parquet"
    partial_file.parent.mkdir(parents=True)
    # Simulate a truncated Parquet file.
    partial_file.write_bytes(b"PAR1")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("copy", lambda spark, docs, source: docs)]
    )
    assert (
        to_tuples(corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "target")))
        == docs
    )
    assert partial_file.read_bytes() == b"PAR1"


def test_rejects_target_created_from_different_input(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("copy", lambda spark, docs, source: docs)]
    )
    docs = create_df(spark, [(1, "some words", "en", "a")], DOCUMENT_SCHEMA)
    target = str(tmp_path / "target")
    docs.write.parquet(str(tmp_path / "first" / "documents.parquet"))
    corpus_pipeline.run(spark, str(tmp_path / "first"), target)
    for source in ("second", "first"):
        docs.write.parquet(str(tmp_path / source / "documents.parquet"), mode="append")
        with pytest.raises(ValueError, match="holds the stages of"):
            corpus_pipeline.run(spark, str(tmp_path / source), target)


def test_packing_stage_handles_very_long_whitespace_runs(spark):
    text = " " * 1_200_000 + "x" + "\n" * 1_200_000
    pieces_df = corpus_pipeline.pack_sequences(
        spark, create_df(spark, [(1, text, "en", "a")], DOCUMENT_SCHEMA), ""
    )
    ids = np.frombuffer(
        b"".join(ids for _, ids in sorted(to_tuples(pieces_df.select("piece", "ids")))),
        "<u4",
    )
    assert ids.tolist() == [
        *Tokenizer.from_file(get_tokenizer_path(TOKENIZER)).encode(text).ids,
        0,
    ]


def test_empty_input_returns_no_pieces(spark, tmp_path):
    create_df(spark, [], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert to_tuples(corpus_pipeline.run(spark, str(tmp_path))) == []
