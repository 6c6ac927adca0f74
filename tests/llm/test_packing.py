import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bunkflow.llm import packing
from bunkflow.llm.packing import (
    TOKENIZER,
    assemble_sequences,
    pack_documents,
    packed_pieces,
    get_tokenizer_path,
)
from tests.comparing import to_multiset, to_records, read_source_rows, to_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_prose,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u2003\u3000aZ9.'é́жß漢🛏<_½",
    "  ",
    "\n\n",
    "'s",
    "'ll",
    "<|endoftext|>",
    " the",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path(TOKENIZER))


@pytest.fixture(scope="module")
def encoder():
    return packing.TokenEncoder(Path(get_tokenizer_path(TOKENIZER)).read_text())


def assert_same_ids(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def split_into_pieces(rows, tokenizer, capacity) -> list[tuple]:
    pieces = []
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    for (doc_id, _), encoding in zip(rows, encodings, strict=True):
        ids = np.array([*encoding.ids, 0], "<u4")
        for piece_index, stop in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(stop - capacity, 0)
            pieces.append(
                (doc_id, piece_index, start, stop - start, ids[start:stop].tobytes())
            )
    return pieces


def count_gapless_sequences(pieces, capacity) -> int:
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8")
        ).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, tokenizer, texts):
    assert_same_ids(encoder, tokenizer, texts)


def test_encoder_matches_tokenizer_on_vocabulary_and_stable_characters_with_cache_eviction(
    encoder, tokenizer, monkeypatch
):
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 1000)
    character_texts = [
        f"a{c}a 1{c}1 .{c}. {c}{c}"
        for c in map(chr, [*range(0x500), *range(0x2000, 0x2030)])
    ]
    decoded_tokens = tokenizer.decode_batch(
        [[token_id] for token_id in range(tokenizer.get_vocab_size())]
    )
    for texts in (character_texts, decoded_tokens, character_texts):
        assert_same_ids(encoder, tokenizer, texts)


def test_other_tokenizers_fall_back_to_full_text_encoding():
    path = get_tokenizer_path("word_bpe_49k.json")
    assert_same_ids(
        packing.TokenEncoder(Path(path).read_text()),
        Tokenizer.from_file(path),
        ["", "Two  Words\n", *EDGE_CASE_FRAGMENTS],
    )


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**10]), min_size=1, max_size=40)
)
def test_plan_covers_length_histogram_exactly(counts):
    plan = packing.plan_patterns(np.array([0, *counts]))
    planned_counts = Counter()
    for pattern, repeats in plan.items():
        assert 0 < sum(pattern) <= len(counts) and repeats > 0
        planned_counts.update(
            {length: repeats * pattern.count(length) for length in pattern}
        )
    assert planned_counts == +Counter(dict(enumerate(counts, 1)))


@pytest.mark.parametrize("capacity", [30, 4096])
def test_enumerates_all_full_patterns_at_any_capacity(capacity):
    histogram = np.ones(capacity + 1, np.int64)
    # Closed-form counts of integer partitions into at most three parts and at most two parts, respectively.
    assert packing.enumerate_full_patterns(histogram).shape[1] == round(
        (capacity + 3) ** 2 / 12
    )
    assert (
        packing.enumerate_full_patterns(histogram, depth=2).shape[1]
        == capacity // 2 + 1
    )


def test_planner_finds_full_patterns_missed_by_best_fit_decreasing():
    histogram = np.bincount([44, 35, 21, 38, 33, 29] * 1000, minlength=101)
    assert (
        packing.plan_patterns(histogram).total()
        <= 2010
        < 2100
        < packing.best_fit_decreasing(histogram).total()
    )


def test_sample_packing_is_lossless_and_within_one_sequence_of_optimal(
    spark, sample, tokenizer
):
    rows = [
        (row["doc_id"], row["text"]) for row in read_source_rows(sample, "documents")
    ]
    expected = [
        (*piece, zlib.crc32(ids))
        for *piece, ids in split_into_pieces(rows, tokenizer, 2048)
    ]
    pieces = to_records(packed_pieces(spark, sample))
    assert to_multiset([list(piece.values())[:5] for piece in pieces]) == to_multiset(
        expected
    )
    assert (
        count_gapless_sequences(pieces, 2048)
        <= sum(piece["length"] for piece in pieces) / 2048 + 2
    )


def test_edge_case_rows_round_trip_through_packed_sequences(spark, tokenizer):
    rng = random.Random(6)
    texts = (
        EDGE_CASE_TEXTS
        + [" a" * size for size in (62, 63, 64, 127)]
        + [generate_prose(rng, 9000)]
        + ["hot text"] * 300
    )
    rows = [*enumerate(texts), (None, "no id"), (3, "x"), (3, "other")]
    packed_df = pack_documents(
        with_conflicting_columns(create_df(spark, rows)),
        get_tokenizer_path(TOKENIZER),
        capacity=64,
    )
    pieces = to_records(packed_df)
    sequences = {
        row["sequence_id"]: row for row in to_records(assemble_sequences(packed_df))
    }
    assert to_multiset([list(piece.values())[:5] for piece in pieces]) == to_multiset(
        split_into_pieces(rows, tokenizer, 64)
    )
    assert count_gapless_sequences(pieces, 64) == len(sequences)
    for piece in pieces:
        sequence = sequences[piece["sequence_id"]]
        assert sequence["ids"][4 * piece["offset"] :].startswith(piece["ids"])
        assert (
            sequence["doc_ids"][sequence["offsets"].index(piece["offset"])]
            == piece["doc_id"]
        )


def test_token_ids_match_tokenizer_for_very_long_whitespace_runs(spark, tokenizer):
    rows = list(enumerate([f"a{' ' * 2_000_000}b", "\n" * 2_000_000, "ab" * 100_000]))
    packed_df = pack_documents(create_df(spark, rows), get_tokenizer_path(TOKENIZER))
    assert to_multiset(packed_df.drop("sequence_id", "offset")) == to_multiset(
        split_into_pieces(rows, tokenizer, 2048)
    )


def test_empty_input_returns_no_pieces(spark):
    assert (
        to_tuples(pack_documents(create_df(spark, []), get_tokenizer_path(TOKENIZER)))
        == []
    )
