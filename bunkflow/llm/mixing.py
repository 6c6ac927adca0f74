"""Resample the sources of a corpus to target weights, using only built-in functions and without sorting the documents.

Every document is hashed. A source's target is met by a whole number of full passes over its documents, plus one extra
copy of those whose hash is below a threshold. The threshold comes from a histogram of word counts by hash bucket: only
the bucket in which the target is reached is subdivided, until it holds a single hash. A larger budget has a higher
threshold, so the mix for a smaller budget is always a subset of the mix for a larger one.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    inline,
    isnan,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from bunkflow.llm.texts import WORD_PATTERN
from bunkflow.operators.joins import join_small_table
from bunkflow.operators.ordered import with_global_row_number
from bunkflow.operators.summaries import create_literal_df
from bunkflow.sources.folders import materialize

# Each pass over the document sizes narrows the threshold's range by this factor. A trillion documents need four passes.
HISTOGRAM_BUCKETS = 4096

# Weights assigned round-robin to the sources of the training mix.
SOURCE_WEIGHTS = (5, 2, 1)


class MixPlan(NamedTuple):
    """A sampling plan: the materialized document `sizes`, and the hash `thresholds` for each source and budget."""

    sizes: DataFrame
    thresholds: DataFrame
    budgets: tuple[float, ...]
    seed: int

    def allocation(self, budget: float | None = None) -> DataFrame:
        """Return the allocation for each row under one of the planned budgets (the first by default).

        The columns are `doc_id`, its `size` in words, its source's `source_size` and `target`, `taken` (words sampled,
        including repeats), the number of `copies` and the `source`.
        """
        sampled_words = (col("size") * col("copies")).alias("taken")
        allocated = self._with_copies(self.sizes, budget)
        return allocated.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "copies",
            "key.source",
        )

    def apply(self, docs: DataFrame, budget: float | None = None) -> DataFrame:
        """Return the planned number of copies of each document, preserving all columns regardless of their names."""
        allocated = self._with_copies(
            docs.select(
                _source_key(), _sampling_hash(self.seed), struct("*").alias("row")
            ),
            budget,
        )
        return allocated.select(
            "row", explode(array_repeat(lit(0), col("copies").cast("int")))
        ).select("row.*")

    def _with_copies(self, df: DataFrame, budget: float | None) -> DataFrame:
        if budget is not None and budget not in self.budgets:
            raise ValueError(
                f"the mix was planned for the budgets {self.budgets}, not for {budget}"
            )
        budget_thresholds = self.thresholds.filter(
            col("budget") == (self.budgets[0] if budget is None else budget)
        )
        copies = col("passes") + (col("hash") < col("threshold")).cast("bigint")
        return join_small_table(df, budget_thresholds, "key").withColumn(
            "copies", copies
        )


def source_mix(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Compute how many words the training mix samples from each row of a folder's `documents` table."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    allocation = plan_training_mix(docs).allocation()
    if target is None:
        return allocation
    allocation.write.parquet(target)
    return spark.read.parquet(target)


def plan_training_mix(docs: DataFrame) -> MixPlan:
    """Plan a corpus-sized mix with round-robin source weights of 5, 2, 1 and at most three passes over any source."""
    return plan_mix(
        docs,
        assign_round_robin_weights(docs, SOURCE_WEIGHTS),
        budgets=[1.0],
        max_repeats=3,
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    budgets: Sequence[float] = (1.0,),
    max_repeats: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan how many times to sample each document, so that each budget is split across the sources by weight.

    A budget is a multiple of the total word count of `docs`. `weights` is a mapping, or a DataFrame with `source` and
    `weight` columns. Each target is capped at `max_repeats` times its source's size, and any shortfall is redistributed
    to the other sources by weight. A source's sampled word count is within half a document of its target, and the mix
    is deterministic for a given `seed`.

    A null `source` is treated as its own source. Sources without a positive weight are excluded, and multiple weights
    for one source are summed. A null or empty text has size 0. The hash covers the nullable `doc_id` and the full text,
    so duplicate rows are sampled equally often, like one larger document. Texts are never truncated. Other columns are
    ignored, and empty input produces an empty mix.
    """
    budgets = tuple(dict.fromkeys(map(float, budgets)))
    if not budgets or min(budgets) < 0 or max_repeats < 1:
        raise ValueError(
            "there must be a budget, none may be negative, and max_repeats must be at least 1"
        )
    word_count = (
        coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
        .cast("bigint")
        .alias("size")
    )
    sizes = materialize(
        docs.select(
            col("doc_id").cast("bigint"),
            _source_key(),
            _sampling_hash(seed),
            word_count,
        )
    )
    sources = sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        sources.join(_build_weight_table(docs, weights), "key", "left").fillna(
            0, "weight"
        )
    )

    targets = [
        struct(
            lit(b).alias("budget"),
            _target_word_count(sources, b, max_repeats).alias("target"),
        )
        for b in budgets
    ]
    full_passes = coalesce(floor(try_divide("target", "source_size")), lit(0))
    source_targets = sources.select(
        "key", "source_size", inline(array(*targets))
    ).withColumn("passes", full_passes)
    remainder = col("target") - col("passes") * col("source_size")
    remaining_words = source_targets.select(
        "key", "budget", remainder.alias("wanted")
    ).filter(col("wanted") > 0)
    thresholds = source_targets.join(
        _compute_hash_thresholds(sizes, remaining_words), ["key", "budget"], "left"
    ).fillna(0, "threshold")
    return MixPlan(sizes, materialize(thresholds), budgets, seed)


def assign_round_robin_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in `cycle` round-robin to the sources, sorted by code point with nulls last."""
    ranked_sources = with_global_row_number(
        docs.select("source").distinct(), "place", [asc_nulls_last("source")]
    )
    weight_index = ((col("place") - 1) % len(cycle)).cast("int")
    return ranked_sources.select(
        "source",
        get(lit([float(weight) for weight in cycle]), weight_index).alias("weight"),
    )


def _source_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("key")


def _sampling_hash(seed: int) -> Column:
    return shiftrightunsigned(
        xxhash64(lit(seed), col("doc_id").cast("bigint"), "text"), 2
    ).alias("hash")


def _build_weight_table(
    docs: DataFrame, weights: DataFrame | Mapping[str | None, float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weights = create_literal_df(
            docs.sparkSession, weights.items(), source="string", weight="double"
        )
    weights = weights.select(_source_key(), col("weight").cast("double"))
    positive_weights = weights.filter((col("weight") > 0) & ~isnan("weight"))
    return positive_weights.groupBy("key").agg(F.sum("weight").alias("weight"))


def _target_word_count(sources: DataFrame, budget: float, max_repeats: int) -> Column:
    """Compute each source's target by raising the words per unit of weight until no further source reaches its cap."""
    cap = col("source_size").cast("double") * max_repeats
    words_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = col("weight") * words_per_weight > cap
        total_words = coalesce(F.sum("source_size"), lit(0))
        capped_words = coalesce(F.sum(when(is_capped, cap)), lit(0))
        totals = sources.agg(
            count_if(is_capped).alias("n_capped"),
            (total_words * budget - capped_words).alias("words"),
            zeroifnull(F.sum(when(~is_capped, col("weight")))).alias("weight"),
        ).first()
        if totals.n_capped <= n_capped or not totals.weight:
            return least(col("weight") * words_per_weight, cap)
        words_per_weight = totals.words / totals.weight
        n_capped = totals.n_capped


def _compute_hash_thresholds(sizes: DataFrame, remaining_words: DataFrame) -> DataFrame:
    """For each source and budget, find the hash threshold below which the total word count is closest to `wanted`."""
    full_range = {"low": lit(0).cast("bigint"), "high": lit((1 << 62) - 1)}
    hash_ranges = materialize(remaining_words.withColumns(full_range))
    needs_narrowing = True
    while needs_narrowing:
        hash_ranges = materialize(_narrow_hash_ranges(sizes, hash_ranges))
        needs_narrowing = not hash_ranges.filter(col("low") < col("high")).isEmpty()
    include_boundary_doc = 2 * col("wanted") >= col("words")
    return hash_ranges.select(
        "key",
        "budget",
        (col("low") + include_boundary_doc.cast("int")).alias("threshold"),
    )


def _narrow_hash_ranges(sizes: DataFrame, hash_ranges: DataFrame) -> DataFrame:
    """Bucket the hashes from `low` to `high`, and keep the bucket where the cumulative word count crosses `wanted`."""
    low = col("low")
    high = col("high")
    target_words = col("wanted")
    docs_in_range = join_small_table(
        sizes.filter(col("size") > 0), hash_ranges, "key"
    ).filter(col("hash").between(low, high))
    # Use integer division, because the hashes exceed the precision of a double.
    bucket_width = call_function("div", high - low, lit(HISTOGRAM_BUCKETS)) + 1
    bucket = call_function("div", col("hash") - low, bucket_width).alias("bucket")
    histogram = docs_in_range.groupBy("key", "budget", "wanted", bucket).agg(
        F.sum("size").alias("words"),
        F.min("hash").alias("low"),
        F.max("hash").alias("high"),
    )
    cumulative = histogram.withColumn(
        "upto",
        F.sum("words").over(Window.partitionBy("key", "budget").orderBy("bucket")),
    )
    preceding_words = col("upto") - col("words")
    boundary_buckets = cumulative.filter(
        (preceding_words <= target_words) & (target_words < col("upto"))
    )
    return boundary_buckets.select(
        "key",
        "budget",
        (target_words - preceding_words).alias("wanted"),
        "low",
        "high",
        "words",
    )
