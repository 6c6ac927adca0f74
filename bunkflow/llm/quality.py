"""Filter out documents that are too short, repetitive, or too far from their language's reference profile."""

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    isnotnull,
    lit,
    lower,
    max_by,
    percentile,
    regexp_extract_all,
    row_number,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from bunkflow.llm.texts import (
    WORD_PATTERN,
    TokenizedTexts,
    rebatch_by_text_size,
    to_code_points,
    ngram_hashes,
    lengths_to_run_ids,
    positions_within_runs,
    run_start_mask,
    mix64,
    sorted_unique,
    split_words,
    valid_text,
)
from bunkflow.operators.joins import join_small_table
from bunkflow.sources.folders import materialize

CHARACTER_CLASSES = (
    "lower",
    "upper",
    "other_letter",
    "digit",
    "space",
    "punctuation",
    "symbol",
    "other",
)

# Markup or decorative symbols, and the punctuation of ordinary prose.
SYMBOLS = "#*$%&|<>"
PUNCTUATION = ".,;:?'\"()-–—‘’“”„«»¿…、。，"

# A common word needs a share of at least 1 / `_SHARE_BINS`, so each language has at most `_SHARE_BINS` candidates.
_SHARE_BINS = 2000

_BATCH_BYTES = 4 << 20
_PROFILE_SCHEMA = (
    "lang string, character_class bigint, share bigint, word string, weight double"
)
_VERDICT_SCHEMA = """
    doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, character_distance double, word_distance double, reason string
"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality filtering.

    A document fails the base rules if it has fewer than `min_words` words, or if more than `max_repeat_percent` of its
    words are covered by n-grams of `repeat_window` words that it contains more than once.

    Its character class and common word histograms must also be within a Jensen-Shannon distance (base 2) of its
    language's reference profile. Histograms of short texts are noisy, so each check requires a minimum length, and its
    squared threshold is increased by its `noise` divided by the text length.

    Profiles fitted on little text are noisy too, so the noise divided by the reference length is added as well, and
    the squared maximum distance is scaled by 1 + `thin_documents` / the reference's document count. Thresholds
    therefore tighten smoothly as a language gains data, with no corpus size cutoff that turns a rule on or off.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_character_distance: float = 0.18
    max_word_distance: float = 0.30
    min_characters_to_compare: int = 100
    min_words_to_compare: int = 50
    character_noise: float = 16.0
    word_noise: float = 6.0
    thin_documents: float = 4.0


def quality_verdicts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Compute quality metrics and a pass/fail verdict for each of a folder's `documents`."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    verdicts = evaluate_document_quality(docs, fit_reference_profiles(docs))
    if target is None:
        return verdicts
    verdicts.write.parquet(target)
    return spark.read.parquet(target)


def fit_reference_profiles(
    docs: DataFrame, rules: QualityRules = QualityRules(), common_words: int = 16
) -> DataFrame:
    """Fit and materialise a profile for each `lang` from all its documents that pass the base rules, however few.

    Each profile holds the `documents`, `characters` and `all_words` counts, the character `class_shares`, and the most
    frequent `words` with their `word_shares`.

    The corpus need not be clean. Each character class share is the median across documents, which is robust to
    outliers, and duplicate texts count once. Documents without a language are grouped under the language "".
    """
    texts = docs.select(valid_text("lang"), valid_text()).withColumn(
        "digest", xxhash64("lang", "text")
    )
    duplicates = materialize(texts.groupBy("digest").count().where(col("count") > 1))
    n_copies = coalesce("count", lit(1))
    weighted = join_small_table(texts, duplicates, "digest", "left").select(
        "lang", "text", (1 / n_copies).alias("weight")
    )
    features = weighted.mapInArrow(partial(_profile_batches, rules), _PROFILE_SCHEMA)
    weight = F.round(F.sum("weight")).cast("bigint").alias("weight")
    profile = materialize(
        features.groupBy("lang", "character_class", "share", "word").agg(weight)
    )

    count_exprs = {
        "documents": when(col("character_class") == 0, 1),
        "characters": F.length("word") + 1,
        "all_words": when(isnotnull("word"), 1),
    }
    medians = [
        percentile(
            when(col("character_class") == class_id, col("share")), 0.5, col("weight")
        )
        for class_id in range(len(CHARACTER_CLASSES))
    ]
    shares = (
        coalesce(try_divide(median, sum(medians)), lit(1 / len(medians)))
        for median in medians
    )
    lang_stats = materialize(
        profile.groupBy("lang").agg(
            *(
                F.sum(expr * col("weight")).alias(name)
                for name, expr in count_exprs.items()
            ),
            array(*shares).alias("class_shares"),
        )
    )

    candidates = join_small_table(
        profile.dropna(subset="word"), lang_stats.select("lang", "all_words"), "lang"
    )
    candidates = candidates.where(col("weight") * _SHARE_BINS >= col("all_words"))
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("weight"), "word"))
    entry = struct("rank", "word", (col("weight") / col("all_words")).alias("share"))
    top_words = (
        candidates.withColumn("rank", rank)
        .where(col("rank") <= common_words)
        .groupBy("lang")
    )
    references = lang_stats.join(
        top_words.agg(sort_array(collect_list(entry)).alias("common")), "lang", "left"
    )
    words, word_shares = (
        coalesce(f"common.{field}", array()) for field in ("word", "share")
    )
    return materialize(
        references.select(
            *lang_stats.columns, words.alias("words"), word_shares.alias("word_shares")
        )
    )


def evaluate_document_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Compute quality metrics on each untruncated text, with a `kept` flag and the `reason` for any rejection.

    Returns one row per input row, so empty input produces empty output. Besides `doc_id` and `n_words`, it includes
    `word_chars` (code points in words), `n_symbols`, `n_dup_lines` (lines that contain a word and duplicate an earlier
    line), `n_repeat_words`, `base_failed`, and the `character_distance` and `word_distance` from the reference profile.
    If `references` is omitted, profiles are fitted on `docs`.

    Null text is treated as empty and rejected as too short. A document whose `lang` is null or has no profile is
    compared with the language whose common words match it best, or with the language "" if none match. If that profile
    is missing too, its distances are null and only the base rules apply. Null and duplicate ids are passed through,
    and other columns are ignored.
    """

    def evaluate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
            yield pa.record_batch(
                {"doc_id": batch["row"], **_evaluate_batch(batch, rules)}
            )

    references = (
        fit_reference_profiles(docs, rules) if references is None else references
    )
    return _join_references(docs, col("doc_id").cast("bigint"), references).mapInArrow(
        evaluate_partition, _VERDICT_SCHEMA
    )


def filter_documents_by_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass `evaluate_document_quality`, preserving all input columns regardless of name."""

    @arrow_udf("boolean")
    def passes_rules(text: pa.Array, reference: pa.Array) -> pa.Array:
        batches = rebatch_by_text_size(
            [pa.record_batch({"text": text, "reference": reference})], _BATCH_BYTES
        )
        return pa.array(
            np.concatenate([_evaluate_batch(batch, rules)["kept"] for batch in batches])
        )

    references = (
        fit_reference_profiles(docs, rules) if references is None else references
    )
    return (
        _join_references(docs, struct("*"), references)
        .where(passes_rules("text", "reference"))
        .select("row.*")
    )


def jensen_shannon_distance(counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Return the row-wise distance of normalised `counts` from `shares`: 0 if equal, 1 if disjoint, NaN if empty."""
    with np.errstate(divide="ignore", invalid="ignore"):
        observed = counts / counts.sum(axis=1, keepdims=True)
        mixture = (observed + shares) / 2
        terms = sum(
            np.where(probs == 0, 0, probs * np.log2(probs / mixture))
            for probs in (observed, shares)
        )
        return np.sqrt(np.clip(terms.sum(axis=1) / 2, 0, 1))


def _join_references(docs: DataFrame, row: Column, references: DataFrame) -> DataFrame:
    """Join each document's `row` and `text` to its `reference`. No text is shuffled if the lookups can be broadcast."""
    rows = docs.select(row.alias("row"), valid_text("lang"), valid_text())
    known_langs = references.select("lang").where(col("lang") != "")
    unmatched = join_small_table(rows, known_langs, "lang", "left_anti")
    if unmatched.count():
        digest = xxhash64("lang", "text").alias("digest")
        detected = materialize(
            _detect_languages(unmatched.select(digest, "text"), references).where(
                col("lang") != ""
            )
        )
        relabelled = join_small_table(
            unmatched.select("row", digest, "text"), detected, "digest", "left"
        ).fillna("", "lang")
        rows = join_small_table(rows, known_langs, "lang", "left_semi").unionByName(
            relabelled.drop("digest")
        )
    reference_lookup = references.select("lang", struct("*").alias("reference"))
    return join_small_table(rows, reference_lookup, "lang", "left").drop("lang")


def _detect_languages(texts: DataFrame, references: DataFrame) -> DataFrame:
    """Return, for each text's `digest`, the `lang` whose common words give the highest Bhattacharyya coefficient."""
    top_words = references.select(
        "lang", inline(arrays_zip("words", "word_shares"))
    ).toDF("lang", "word", "share")
    words = texts.select(
        "digest",
        explode(regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0)).alias("word"),
    )
    matches = join_small_table(
        words.withColumn("word", btrim("word", lit(PUNCTUATION))), top_words, "word"
    )
    terms = matches.groupBy("digest", "lang", "word").agg(
        sqrt(count("*") * F.max("share")).alias("term")
    )
    scores = terms.groupBy("digest", "lang").agg(
        F.round(F.sum("term"), 6).alias("score")
    )
    return scores.groupBy("digest").agg(
        max_by("lang", struct("score", "lang")).alias("lang")
    )


def _profile_batches(
    rules: QualityRules, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield character class shares and weighted word counts by language for the texts that pass the base rules."""
    for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
        words = split_words(batch["text"])
        too_short, repetitive = _check_base_rules(
            words.lengths, _count_repeated_words(words, rules.repeat_window), rules
        )
        weights = batch["weight"].to_numpy() * ~(
            too_short | repetitive | (words.lengths == 0)
        )
        valid_indices = np.flatnonzero(weights)

        class_counts = _count_character_classes(batch["text"])[valid_indices]
        rows = np.repeat(valid_indices, len(CHARACTER_CLASSES))
        shares = (
            np.rint(
                _SHARE_BINS * class_counts / class_counts.sum(axis=1, keepdims=True)
            )
            .astype(np.int64)
            .ravel()
        )
        class_ids = np.tile(np.arange(len(CHARACTER_CLASSES)), len(valid_indices))
        yield _build_profile_batch(
            batch["lang"].take(rows),
            weights[rows],
            character_class=class_ids,
            share=shares,
        )

        languages = batch["lang"].dictionary_encode()
        normalized = _normalize_words(words.vocabulary).dictionary_encode()
        doc_indices = lengths_to_run_ids(words.lengths)
        n_languages = len(languages.dictionary)
        keys = (
            normalized.indices.to_numpy().astype(np.int64)[words.ids] * n_languages
            + languages.indices.to_numpy()[doc_indices]
        )
        pairs = pa.array(keys).dictionary_encode()
        sums = np.bincount(
            pairs.indices.to_numpy(), weights[doc_indices], len(pairs.dictionary)
        ).astype(float)
        word_ids, lang_ids = np.divmod(
            pairs.dictionary.to_numpy()[sums > 0], n_languages
        )
        yield _build_profile_batch(
            languages.dictionary.take(lang_ids),
            sums[sums > 0],
            word=normalized.dictionary.take(word_ids),
        )


def _build_profile_batch(
    lang: pa.Array, weight: np.ndarray, **columns
) -> pa.RecordBatch:
    types = {"character_class": pa.int64(), "share": pa.int64(), "word": lang.type}
    null_columns = {name: pa.nulls(len(lang), dtype) for name, dtype in types.items()}
    return pa.record_batch({"lang": lang, **null_columns, **columns, "weight": weight})


def _evaluate_batch(batch: pa.RecordBatch, rules: QualityRules) -> dict:
    words = split_words(batch["text"])
    class_counts = _count_character_classes(batch["text"])
    n_repeated = _count_repeated_words(words, rules.repeat_window)
    too_short, repetitive = _check_base_rules(words.lengths, n_repeated, rules)
    references = batch["reference"]
    n_chars = class_counts.sum(axis=1)
    character_distances, word_distances = _compute_reference_distances(
        references, words, class_counts
    )

    def compute_threshold(
        max_distance: float, noise: float, length: np.ndarray, length_field: str
    ) -> np.ndarray:
        n_docs, reference_length = (
            pc.struct_field(references, name).fill_null(1).to_numpy()
            for name in ("documents", length_field)
        )
        sample_correction = rules.thin_documents / n_docs
        return np.sqrt(
            max_distance**2 * (1 + sample_correction)
            + noise / np.maximum(length, 1)
            + noise / reference_length
        )

    character_threshold = compute_threshold(
        rules.max_character_distance, rules.character_noise, n_chars, "characters"
    )
    word_threshold = compute_threshold(
        rules.max_word_distance, rules.word_noise, words.lengths, "all_words"
    )
    failures = {
        "too_short": too_short,
        "repetitive": repetitive,
        "characters": (n_chars >= rules.min_characters_to_compare)
        & (character_distances > character_threshold),
        "words": (words.lengths >= rules.min_words_to_compare)
        & (word_distances > word_threshold),
    }
    failure_mask = np.array(list(failures.values()))
    passed = ~failure_mask.any(axis=0)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
    return {
        "n_words": words.lengths,
        "word_chars": np.bincount(
            lengths_to_run_ids(words.lengths), word_lengths, len(passed)
        ).astype(np.int64),
        "n_symbols": class_counts[:, CHARACTER_CLASSES.index("symbol")],
        "n_dup_lines": _count_duplicate_lines(batch["text"]),
        "n_repeat_words": n_repeated,
        "base_failed": too_short | repetitive,
        "kept": passed,
        "character_distance": pa.array(character_distances, from_pandas=True),
        "word_distance": pa.array(word_distances, from_pandas=True),
        "reason": pa.array(list(failures), batch["text"].type).take(
            pa.array(failure_mask.argmax(axis=0), mask=passed)
        ),
    }


def _check_base_rules(
    n_words: np.ndarray, n_repeated: np.ndarray, rules: QualityRules
) -> tuple[np.ndarray, np.ndarray]:
    return (
        n_words < rules.min_words,
        100 * n_repeated > rules.max_repeat_percent * n_words,
    )


def _compute_reference_distances(
    references: pa.StructArray, words: TokenizedTexts, class_counts: np.ndarray
) -> np.ndarray:
    """Return each text's character and word distances from its reference profile, or NaN if it has none."""
    lang_ids = (
        pc.struct_field(references, "lang")
        .dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
    )
    profiles = references.take(np.unique(lang_ids, return_index=True)[1])
    top_words = pc.struct_field(profiles, "words")
    word_shares = _to_padded_matrix(pc.struct_field(profiles, "word_shares"))
    word_shares = np.column_stack(
        [word_shares, np.maximum(0, 1 - word_shares.sum(axis=1))]
    )
    n_bins = word_shares.shape[1]

    indexed_words = top_words.flatten().dictionary_encode()
    list_lengths = top_words.value_lengths().fill_null(0).to_numpy()
    lookup_keys = indexed_words.indices.to_numpy().astype(np.int64) * len(
        profiles
    ) + lengths_to_run_ids(list_lengths)
    word_ids = (
        pc.index_in(_normalize_words(words.vocabulary), indexed_words.dictionary)
        .fill_null(-1)
        .to_numpy()[words.ids]
    )
    doc_indices = lengths_to_run_ids(words.lengths)[word_ids >= 0].astype(np.int64)
    word_ids = word_ids[word_ids >= 0].astype(np.int64)
    matches = (
        pc.index_in(
            word_ids * len(profiles) + lang_ids[doc_indices], pa.array(lookup_keys)
        )
        .fill_null(-1)
        .to_numpy()
    )
    flat_indices = (
        doc_indices[matches >= 0] * n_bins
        + positions_within_runs(list_lengths)[matches[matches >= 0]]
    )
    histogram = np.bincount(flat_indices, minlength=len(references) * n_bins).reshape(
        -1, n_bins
    )
    histogram[:, -1] = words.lengths - histogram.sum(axis=1)

    class_shares = _to_padded_matrix(
        pc.struct_field(profiles, "class_shares"), len(CHARACTER_CLASSES)
    )
    pairs = ((class_counts, class_shares), (histogram, word_shares))
    distances = [
        jensen_shannon_distance(counts, shares[lang_ids]) for counts, shares in pairs
    ]
    return np.where(
        references.is_valid().to_numpy(zero_copy_only=False), distances, np.nan
    )


def _to_padded_matrix(lists: pa.ListArray, min_width: int = 0) -> np.ndarray:
    """Convert numeric lists to a zero-padded matrix with one row per list."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=min_width)))
    matrix[lengths_to_run_ids(lengths), positions_within_runs(lengths)] = (
        lists.flatten().to_numpy()
    )
    return matrix


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.utf8_trim(pc.utf8_lower(words), PUNCTUATION)


def _count_character_classes(texts: pa.Array) -> np.ndarray:
    """Return a matrix of character counts with one row per text and one column per class."""
    code_points = to_code_points(texts)
    alphabet = [*range(128), *sorted_unique(code_points[code_points >= 128]).tolist()]
    class_lookup = np.zeros(alphabet[-1] + 1, np.int32)
    class_lookup[alphabet] = [
        CHARACTER_CLASSES.index(_classify_character(chr(code_point)))
        for code_point in alphabet
    ]
    n_classes = len(CHARACTER_CLASSES)
    flat_indices = (
        lengths_to_run_ids(pc.utf8_length(texts).to_numpy()) * n_classes
        + class_lookup[code_points]
    )
    return np.bincount(flat_indices, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )


def _classify_character(character: str) -> str:
    if character in SYMBOLS:
        return "symbol"
    if character in PUNCTUATION:
        return "punctuation"
    if character.isspace():
        return "space"
    category = unicodedata.category(character)
    fallback_class = {"L": "other_letter", "M": "other_letter", "N": "digit"}.get(
        category[0], "other"
    )
    return {"Ll": "lower", "Lu": "upper"}.get(category, fallback_class)


def _count_repeated_words(words: TokenizedTexts, ngram_size: int) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram occurring more than once in that text."""
    doc_indices = lengths_to_run_ids(words.lengths)
    # Include the document index in each word hash so that identical n-grams in different documents do not match.
    word_hashes = mix64(
        (doc_indices.astype(np.uint64) << np.uint64(32)) + words.ids.astype(np.uint64)
    )
    ngram_ends = np.flatnonzero(positions_within_runs(words.lengths) >= ngram_size - 1)
    ngrams = ngram_hashes(word_hashes, words.lengths, ngram_size)[ngram_ends]
    order = np.argsort(ngrams)
    is_duplicate = ~run_start_mask(ngrams[order])
    repeated_ends = ngram_ends[order[is_duplicate | np.roll(is_duplicate, -1)]]
    is_covered = np.zeros(len(doc_indices), bool)
    for offset in range(ngram_size):
        is_covered[repeated_ends - offset] = True
    return np.bincount(doc_indices[is_covered], minlength=len(words.lengths))


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the lines in each text that contain a word and duplicate an earlier line."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten().dictionary_encode()
    line_ids = lines.indices.to_numpy()
    doc_indices = lengths_to_run_ids(line_lists.value_lengths().to_numpy()).astype(
        np.int64
    )
    has_word = pc.match_substring_regex(lines.dictionary, WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )[line_ids]
    keys = np.sort((doc_indices[has_word] << 32) + line_ids[has_word])
    return np.bincount(keys[~run_start_mask(keys)] >> 32, minlength=len(texts))
