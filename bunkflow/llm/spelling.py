"""Group rare spelling variants with frequent words at edit distance 1.

Letters are bucketed into groups, and a word's *frequency vector* holds its letter count for each group. A single edit
decrements at most one count (a *deficit*) and increments at most one (a *surplus*). Words are indexed in a trie with
one level per count. A depth-first search with a budget of one deficit and one surplus therefore reaches every leaf that
could contain a match, and the candidates there are verified letter by letter. See Kahveci and Singh, "An efficient
index structure for string databases" (2001).

Anagrams share a leaf, and a single word can have thousands of them. Since an edit leaves one half of a word unchanged,
each leaf indexes its words by both halves, and only candidates that share a half with the query are verified.

Each trie path is packed into an integer key, so a node corresponds to a key range. Keys are range-partitioned into
equal-sized blocks, which can split a skewed leaf. A search descends the upper levels of the trie until a node falls
within a single block, then continues in that block.
"""

import re
import string
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from bunkflow.llm.blocks import (
    SearchFn,
    assign_blocks,
    compute_block_boundaries,
    to_block_rows,
    search_blocks,
)
from bunkflow.llm.texts import (
    slice_by_cost,
    to_code_points,
    lengths_to_offsets,
    lengths_to_run_ids,
    positions_within_runs,
    mix64,
    sorted_unique,
    select_id_and_text,
    valid_text,
)
from bunkflow.operators.joins import join_small_table, join_parent
from bunkflow.operators.ordered import with_global_row_number
from bunkflow.sources.folders import materialize

# ASCII letters plus the Latin-1 range U+00C0 to U+00FF.
LETTER = r"[A-Za-zÀ-ÿ]"

# Key layout: the count of each letter group modulo 8, followed by a hash of one half of the word.
_LETTER_GROUPS = 12
_COUNT_BITS = 3
_HALF_BITS = 26

# Search states track the edit budget used so far, and transitions are (count delta, next state). Each pair is searched
# in one direction only: from the word with the higher count at the first level where they differ.
_NOTHING, _DEFICIT, _BOTH = range(3)
_STATE_TRANSITIONS = {
    _NOTHING: ((0, _NOTHING), (-1, _DEFICIT)),
    _DEFICIT: ((0, _DEFICIT), (1, _BOTH)),
    _BOTH: ((0, _BOTH),),
}

_VERIFY_BATCH_LETTERS = 1 << 20

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_UPPER = str.maketrans(string.ascii_lowercase, string.ascii_uppercase)


def spelling_variants(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Group spelling variants in the `documents` table in `source`, for words of 7+ letters seen at least twice."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    groups = group_spelling_variants(
        extract_words(docs, min_length=7), min_length=7, min_count=2, dominance=10
    )
    if target is None:
        return groups
    groups.write.parquet(target)
    return spark.read.parquet(target)


def extract_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return a `doc_id` and an ASCII-lowercased `word` for each maximal sequence of at least `min_length` letters.

    Texts are never truncated, and null texts produce no rows. Null and duplicate ids are passed through.
    """
    tokens = regexp_extract_all("text", lit(f"{LETTER}{{{max(min_length, 1)},}}+"), 0)
    words = select_id_and_text(docs).select("doc_id", explode(tokens).alias("word"))
    return words.withColumn(
        "word", translate("word", string.ascii_uppercase, string.ascii_lowercase)
    )


def group_spelling_variants(
    occurrences: DataFrame, min_length: int = 7, min_count: int = 2, dominance: int = 10
) -> DataFrame:
    """Map each word to the more frequent spelling that it is likely a variant of.

    `occurrences` has one row per occurrence of a `word`. Returns `word`, `form`, `root`, `n`, `n_near` and `form_n` for
    each word with at least `min_length` code points and `min_count` occurrences. Two words are neighbours if they
    differ by one inserted, deleted or substituted code point. `form` is the most frequent neighbour (ties broken by
    code point order) if it is at least `dominance` times as frequent as the word, and null otherwise. `root` is the
    canonical spelling found by following `form` transitively, and may be the word itself.

    The search has no false negatives, and words are never truncated. Null words and other columns are ignored, and
    empty input returns no rows.
    """
    if dominance < 2:
        raise ValueError("dominance must be at least 2")
    # The `explode` blocks predicate pushdown, which would evaluate the upstream word expression twice.
    valid_words = occurrences.select(
        explode(array(make_valid_utf8("word"))).alias("word")
    )
    word_counts = (
        valid_words.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    vocabulary = materialize(word_counts.filter(col("n") >= min_count))
    words = with_global_row_number(vocabulary, "rank", [desc("n"), "word"])

    pairs = find_single_edit_pairs(words.select("rank", "word"))
    edges = pairs.select(
        F.stack(lit(2), "first", "second", "second", "first").alias("rank", "form_rank")
    )
    neighbours = edges.groupBy("rank").agg(
        count("*").alias("n_near"), F.min("form_rank").alias("form_rank")
    )
    top_neighbours = neighbours.join(
        words.toDF("form_rank", "form", "form_n"), "form_rank"
    )
    is_dominant = col("form_n") >= dominance * col("n")
    word_forms = materialize(
        words.join(top_neighbours, "rank", "left").select(
            "word",
            when(is_dominant, col("form")).alias("form"),
            "n",
            zeroifnull("n_near").alias("n_near"),
            when(is_dominant, col("form_n")).alias("form_n"),
        )
    )
    with_roots = join_parent(
        word_forms, _resolve_form_roots(word_forms), "form", "left"
    )
    return with_roots.select(
        "word",
        "form",
        coalesce("root", "form", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def normalize_spellings(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Replace each spelling variant in the documents with its root.

    `groups` maps `word` to `root`, as returned by `group_spelling_variants`; filter it first to exclude words known to
    be correct. Mappings containing nulls are ignored, and if a word has several roots, the first in code point order is
    used. All-caps and initial capitalization are preserved. The rest of the text is unchanged and never truncated.

    Returns one row per input row with all its columns, regardless of their names. Null texts and duplicate rows are
    preserved, and empty input returns no rows. Texts are shuffled only if the corrections are too large to broadcast.
    """
    roots = (
        groups.dropna(subset="word").groupBy("word").agg(F.min("root").alias("root"))
    )
    variants = materialize(roots.filter(col("word") != col("root")))
    min_length = variants.agg(F.min(F.length("word"))).first()[0]
    if min_length is None:
        return docs

    # Hash collisions are harmless: colliding texts share corrections, but a word has the same root in every text.
    keyed_docs = docs.select(
        xxhash64(valid_text()).alias("doc_id"), struct("*").alias("row")
    )
    matches = join_small_table(
        extract_words(keyed_docs.select("doc_id", "row.text"), min_length),
        variants,
        "word",
    )
    corrections = materialize(
        matches.groupBy("doc_id").agg(
            collect_set(struct("word", "root")).alias("corrections")
        )
    )

    @arrow_udf("string")
    def correct_texts(texts: pa.Array, correction_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(_apply_corrections, texts.to_pylist(), correction_lists.to_pylist()),
            pa.string(),
        )

    has_variants = isnotnull("corrections")
    text = coalesce(
        correct_texts(when(has_variants, make_valid_utf8("row.text")), "corrections"),
        "row.text",
    )
    joined = join_small_table(keyed_docs, corrections, "doc_id", "left")
    return joined.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def find_single_edit_pairs(words: DataFrame) -> DataFrame:
    """Return the ranks (`first`, `second`) of every pair of words at edit distance 1, with each pair listed once.

    `words` must be materialized, with a unique `rank` per distinct `word` and no nulls.
    """
    words = words.select("rank", "word")
    cuts = compute_block_boundaries(
        materialize(words.mapInArrow(_build_index_entries, "rank bigint, key bigint")),
        "key",
    )
    routed = words.mapInArrow(
        partial(_route_words, cuts),
        "rank bigint, word string, block bigint, is_visitor boolean",
    )
    return search_blocks(
        routed, partial(_build_subtrie, cuts), "first bigint, second bigint"
    )


def _apply_corrections(text: str | None, corrections: list[dict] | None) -> str | None:
    if text is None:
        return None
    roots = {correction["word"]: correction["root"] for correction in corrections}

    def replace_match(match: re.Match) -> str:
        original = match[0]
        word = match[0].translate(_LOWER)
        if word not in roots:
            return original
        root = roots[word]
        num_upper = (
            len(root)
            if word != original == original.translate(_UPPER)
            else int(original[0] != word[0])
        )
        return root[:num_upper].translate(_UPPER) + root[num_upper:]

    return re.sub(f"{LETTER}{{{min(map(len, roots))},}}", replace_match, text)


def _resolve_form_roots(word_forms: DataFrame) -> DataFrame:
    """Resolve the `root` of each `form` that is itself a variant, using pointer jumping.

    Word counts grow geometrically along a chain, so only a few iterations are needed.
    """
    variants = word_forms.dropna(subset="form").select(
        col("word").alias("form"), col("form").alias("root")
    )
    chains = materialize(
        variants.join(word_forms.select("form").distinct(), "form", "left_semi")
    )
    while not join_parent(chains, chains.toDF("root", "further"), "root").isEmpty():
        extended = join_parent(chains, chains.toDF("root", "further"), "root", "left")
        chains = materialize(
            extended.select("form", coalesce("further", "root").alias("root"))
        )
    return chains


class _SpellingBatch:
    """A batch of words with their code points, frequency vectors, and prefix and suffix hashes."""

    def __init__(self, words: pa.RecordBatch):
        self.ranks = words["rank"].to_numpy()
        self.letters = to_code_points(words["word"]).astype(np.int64)
        self.lengths = pc.utf8_length(words["word"]).to_numpy().astype(np.int64)
        self.starts = lengths_to_offsets(self.lengths)[:-1]
        word_idx = lengths_to_run_ids(self.lengths)
        positions = positions_within_runs(self.lengths)
        bin_idx = self.letters % _LETTER_GROUPS * len(words) + word_idx
        self.counts = np.bincount(
            bin_idx, minlength=_LETTER_GROUPS * len(words)
        ).reshape(_LETTER_GROUPS, -1)

        def accumulate_hashes(offsets: np.ndarray) -> np.ndarray:
            return np.append(
                np.uint64(0),
                mix64((self.letters + (offsets << 21)).view(np.uint64)).cumsum(),
            )

        from_start = accumulate_hashes(positions)
        from_end = accumulate_hashes(positions - self.lengths[word_idx])

        def hash_halves(length: np.ndarray) -> np.ndarray:
            ends = self.starts + self.lengths
            prefix = from_start[self.starts + length // 2] - from_start[self.starts]
            suffix = from_end[ends] - from_end[ends - (length + 1) // 2]
            hashes = (
                mix64(np.array([prefix, suffix])) >> np.uint64(65 - _HALF_BITS)
            ).view(np.int64)
            return 2 * hashes + [[0], [1]]

        self.halves, self.halves_if_shorter = hash_halves(self.lengths), hash_halves(
            np.maximum(self.lengths - 1, 0)
        )

    def keys(self) -> np.ndarray:
        """Return the index keys of each word, with prefix keys in row 0 and suffix keys in row 1."""
        return (
            sum(
                _encode_branch(level, counts)
                for level, counts in enumerate(self.counts)
            )
            + self.halves
        )

    def search(
        self, should_visit: Callable[..., np.ndarray]
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Traverse the trie depth-first, vectorized over all words in the batch.

        `should_visit(words, min_keys, max_keys)` returns a mask of the words that should descend into their next node.
        For each way of using the edit budget, yields the final state, the indices of the words that reach a leaf, and
        their two lookup keys in that leaf.
        """
        stack = [
            (
                0,
                _NOTHING,
                np.argsort(self.keys()[0]),
                np.zeros(len(self.ranks), np.int64),
            )
        ]
        while stack:
            level, state, words, nodes = stack.pop()
            visit_mask = should_visit(
                words, nodes, nodes + ((1 << _bits_below(level)) - 1)
            )
            words = words[visit_mask]
            nodes = nodes[visit_mask]
            if level == _LETTER_GROUPS:
                yield state, words, nodes + (
                    self.halves_if_shorter if state == _DEFICIT else self.halves
                )[:, words]
            elif len(words):
                for delta, next_state in _STATE_TRANSITIONS[state]:
                    counts = self.counts[level][words] + delta
                    valid = counts >= 0
                    stack.append(
                        (
                            level + 1,
                            next_state,
                            words[valid],
                            (nodes + _encode_branch(level, counts))[valid],
                        )
                    )


def _bits_below(level: int) -> int:
    return _HALF_BITS + _COUNT_BITS * (_LETTER_GROUPS - level)


def _encode_branch(level: int, counts: np.ndarray) -> np.ndarray:
    return (counts & ((1 << _COUNT_BITS) - 1)) << _bits_below(level + 1)


def _build_index_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for spellings in map(_SpellingBatch, batches):
        yield pa.record_batch(
            {"rank": np.tile(spellings.ranks, 2), "key": spellings.keys().ravel()}
        )


def _route_words(
    cuts: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each word as an index row for the blocks that hold its keys, and as a query row for its candidate blocks."""
    for batch in batches:
        spellings = _SpellingBatch(batch)
        index_routes = assign_blocks(cuts, spellings.keys()) * len(batch) + np.arange(
            len(batch)
        )
        for routes, is_query in (
            (index_routes.ravel(), False),
            (_find_candidate_blocks(cuts, spellings), True),
        ):
            block_ids, word_idx = np.divmod(sorted_unique(routes), len(batch))
            yield to_block_rows(batch.take(word_idx), block_ids, is_query)


def _find_candidate_blocks(cuts: np.ndarray, spellings: _SpellingBatch) -> np.ndarray:
    """Return the (block, word) pairs to probe, each encoded as `block_id * num_words + word_idx`."""
    routes, num_words = [], len(spellings.ranks)

    def route_or_descend(
        words: np.ndarray, min_keys: np.ndarray, max_keys: np.ndarray
    ) -> np.ndarray:
        block_ids = assign_blocks(cuts, min_keys)
        in_single_block = block_ids == assign_blocks(cuts, max_keys)
        routes.append(block_ids[in_single_block] * num_words + words[in_single_block])
        return ~in_single_block

    for _, words, keys in spellings.search(route_or_descend):
        routes.append((assign_blocks(cuts, keys) * num_words + words).ravel())
    return np.concatenate(routes)


def _build_subtrie(cuts: np.ndarray, block: pa.RecordBatch) -> SearchFn:
    indexed = _SpellingBatch(block)
    all_keys = indexed.keys().ravel()
    local_key_idx = np.flatnonzero(
        assign_blocks(cuts, all_keys) == block["block"][0].as_py()
    )
    local_key_idx = local_key_idx[np.argsort(all_keys[local_key_idx])]
    keys = all_keys[local_key_idx]
    key_to_word = local_key_idx % len(block)
    leaves = np.append(
        sorted_unique(keys >> _HALF_BITS << _HALF_BITS), np.iinfo(np.int64).max
    )

    def has_words(
        _: np.ndarray, min_keys: np.ndarray, max_keys: np.ndarray
    ) -> np.ndarray:
        return leaves[np.searchsorted(leaves, min_keys)] <= max_keys

    def find_pairs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        queries = _SpellingBatch(batch)
        probes = [
            np.array([np.full(len(idx), state), idx, *probe_keys])
            for state, idx, probe_keys in queries.search(has_words)
        ]
        state, words, prefix_keys, suffix_keys = np.concatenate(
            [np.zeros((4, 0), np.int64), *probes], axis=1
        )
        for probe_keys in (prefix_keys, suffix_keys):
            starts = np.searchsorted(keys, probe_keys)
            hits = np.flatnonzero(keys.take(starts, mode="clip") == probe_keys)
            sizes = np.searchsorted(keys, probe_keys[hits], side="right") - starts[hits]
            for chunk in slice_by_cost(
                sizes * (queries.lengths[words[hits]] + 1), _VERIFY_BATCH_LETTERS
            ):
                hit = np.repeat(hits[chunk], sizes[chunk])
                query_idx = words[hit]
                match_idx = key_to_word[
                    starts[hit] + positions_within_runs(sizes[chunk])
                ]
                is_candidate = queries.lengths[query_idx] - indexed.lengths[
                    match_idx
                ] == (state[hit] == _DEFICIT)
                # Deduplicate: words in the same leaf match in both directions, and those sharing both halves match twice.
                is_candidate &= (state[hit] != _NOTHING) | (
                    queries.ranks[query_idx] > indexed.ranks[match_idx]
                )
                is_candidate &= (probe_keys is prefix_keys) | (
                    prefix_keys[hit] != all_keys[match_idx]
                )
                query_idx = query_idx[is_candidate]
                match_idx = match_idx[is_candidate]
                verified = _is_one_edit_apart(queries, query_idx, indexed, match_idx)
                yield pa.record_batch(
                    {
                        "first": queries.ranks[query_idx[verified]],
                        "second": indexed.ranks[match_idx[verified]],
                    }
                )

    return find_pairs


def _is_one_edit_apart(
    longer: _SpellingBatch,
    long_idx: np.ndarray,
    shorter: _SpellingBatch,
    short_idx: np.ndarray,
) -> np.ndarray:
    """Return a mask of the candidate pairs that are at edit distance 1.

    The words in each pair must be distinct, and the first must be the same length as the second or one letter longer.
    They match if their common prefix and common suffix together cover all but one letter of the first word.
    """
    lengths = shorter.lengths[short_idx]
    length_diff = longer.lengths[long_idx] - lengths
    pair_idx = lengths_to_run_ids(lengths)
    positions = positions_within_runs(lengths)
    short_letters = shorter.letters[shorter.starts[short_idx][pair_idx] + positions]
    offsets = longer.starts[long_idx][pair_idx] + positions
    prefix_diff = longer.letters[offsets] != short_letters
    suffix_diff = longer.letters[offsets + length_diff[pair_idx]] != short_letters
    first_mismatch = lengths.copy()
    last_mismatch = np.full(len(long_idx), -1)
    np.minimum.at(first_mismatch, pair_idx[prefix_diff], positions[prefix_diff])
    np.maximum.at(last_mismatch, pair_idx[suffix_diff], positions[suffix_diff])
    return last_mismatch + length_diff <= first_mismatch
