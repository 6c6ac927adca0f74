"""Operators on spans of nights, represented as half-open intervals [`start_date`, `end_date`).

Rows are pre-aggregated by key and day, so a window partition holds at most one row per calendar day regardless of key
skew.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    unix_date,
    when,
)

from bunkflow.functions.dates import has_nights
from bunkflow.operators.joins import join_parent

# Range joins bin dates into blocks of 2 ** BLOCK_BITS days, roughly the upper end of a typical stay.
BLOCK_BITS = 4

# The offset makes any epoch day within 10,000 years of 1970 a positive integer that fits in _DAY_BITS bits.
_DAY_BITS = 23
_DAY_OFFSET = 1 << (_DAY_BITS - 1)


def clip_spans(spans: DataFrame, start: date, end: date) -> DataFrame:
    """Clip spans to [`start`, `end`), dropping those with no nights in that range."""
    overlapping = spans.filter(
        has_nights() & (col("end_date") > start) & (col("start_date") < end)
    )
    return overlapping.withColumns(
        {
            "start_date": greatest("start_date", lit(start)),
            "end_date": least("end_date", lit(end)),
        }
    )


def explode_nights(spans: DataFrame, date_col: str) -> DataFrame:
    """Explode spans into one row per night, dated in `date_col`. Spans can last for decades, so clip them first."""
    max_offset = datediff("end_date", "start_date") - 1
    exploded = spans.filter(has_nights()).withColumn(
        date_col, explode(sequence(lit(0), max_offset))
    )
    return exploded.withColumn(date_col, date_add("start_date", col(date_col)))


def with_run_start(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `run_start`, the start date of the run containing each span (gaps and islands).

    A run is a chain of spans that overlap by at least one night. Spans that are only adjacent are not chained.
    `spans` must have one row per key and `start_date`.
    """
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("start_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_run_start = _first_uncovered_night(keys) == col("start_date")
    marked = spans.withColumn("run_start", when(is_run_start, col("start_date")))
    return marked.withColumn("run_start", F.max("run_start").over(running_window))


def remove_overlaps(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return non-overlapping spans that cover the same nights per key as `spans`."""
    deduplicated = (
        spans.filter(has_nights())
        .groupBy(*keys, "start_date")
        .agg(F.max("end_date").alias("end_date"))
    )
    return deduplicated.withColumn("start_date", _first_uncovered_night(keys)).filter(
        has_nights()
    )


def count_concurrent_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split each key's timeline into periods with a constant number of concurrent spans.

    Returns the keys, `start_date`, `end_date` and `headcount` for periods with at least one active span.
    """
    deltas = array(
        struct(col("start_date").alias("day"), lit(1).alias("change")),
        struct(col("end_date").alias("day"), lit(-1).alias("change")),
    )
    day_window = Window.partitionBy(*keys).orderBy("day")
    return (
        spans.filter(has_nights())
        .select(*keys, inline(deltas))
        .groupBy(*keys, "day")
        .agg(F.sum("change").alias("change"))
        .select(
            *keys,
            col("day").alias("start_date"),
            lead("day").over(day_window).alias("end_date"),
            F.sum("change")
            .over(day_window.rowsBetween(Window.unboundedPreceding, 0))
            .alias("headcount"),
        )
        .filter(col("headcount") > 0)
    )


def join_days_within(
    spans: DataFrame, events: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Range join each span to the events with the same key whose `date_col` falls within the span.

    The join key includes a block of days, which limits comparisons to nearby events and spreads a hot key across tasks.
    Blocks that are still hot are salted. The inputs must not share column names other than the keys. `spans` may be
    scanned twice, so it should be cheap to recompute.
    """
    blocks = sequence(
        _day_block(col("start_date")), _day_block(date_sub("end_date", 1))
    )
    binned = spans.filter(has_nights()).withColumn("_block", explode(blocks))
    return (
        join_parent(
            binned,
            events.withColumn("_block", _day_block(col(date_col))),
            [*keys, "_block"],
            origin=binned,
        )
        .filter(
            (col("start_date") <= col(date_col)) & (col(date_col) < col("end_date"))
        )
        .drop("_block")
    )


def count_enclosed(
    spans: DataFrame, inner_spans: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count the same-key inner spans strictly contained in each distinct span as `enclosed`, omitting zero counts.

    Inner spans must not end before they start. Dyadic decomposition avoids a pairwise join: for two different start
    dates, exactly one aligned block of 2, 4, 8, ... days has the earlier in its first half and the later in its second.
    For each block where a span starts in the first half, it looks up a running count, ordered by end date, of the inner
    spans that start in the second half.
    """
    block_keys = [*keys, "_level", "_block"]
    in_second_half = col("_half") % 2 == 1

    def explode_blocks(df: DataFrame) -> DataFrame:
        levels = df.withColumn("_level", explode(sequence(lit(0), lit(_DAY_BITS - 1))))
        start = unix_date("start_date") + _DAY_OFFSET
        halves = levels.withColumn(
            "_half", call_function("shiftright", start, col("_level"))
        )
        return halves.withColumn("_block", shiftright("_half", 1))

    next_half_start = call_function("shiftleft", col("_half") + 1, col("_level"))
    reaches_second_half = next_half_start < unix_date("end_date") + _DAY_OFFSET
    queries = explode_blocks(spans.select(*keys, "start_date", "end_date").distinct())
    queries = queries.filter(~in_second_half & reaches_second_half)
    events = explode_blocks(inner_spans).filter(in_second_half)
    events = events.select(
        *block_keys, "end_date", lit(1).alias("ends"), lit(False).alias("is_asked")
    )
    by_day = events.union(
        queries.select(*block_keys, "end_date", lit(0), lit(True))
    ).groupBy(*block_keys, "end_date")
    preceding_window = (
        Window.partitionBy(*block_keys)
        .orderBy("end_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_totals = (
        by_day.agg(F.sum("ends").alias("ends"), F.max("is_asked").alias("is_asked"))
        .withColumn("enclosed", F.sum("ends").over(preceding_window))
        .filter(col("is_asked") & (col("enclosed") > 0))
    )
    block_counts = queries.join(running_totals, [*block_keys, "end_date"])
    return block_counts.groupBy(*keys, "start_date", "end_date").agg(
        F.sum("enclosed").alias("enclosed")
    )


def _first_uncovered_night(keys: Sequence[str]) -> Column:
    """Return the later of a span's start date and the latest end date of preceding spans with the same key."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("start_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return greatest("start_date", F.max("end_date").over(preceding_window))


def _day_block(day: Column) -> Column:
    return shiftright(unix_date(day), BLOCK_BITS)
