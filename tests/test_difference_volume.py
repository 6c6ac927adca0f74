"""Shuffle volume tests for table diffs. Small synthetic tables are forced to use large-table query plans."""

import pytest

from bunkflow.operators import skew
from bunkflow.operators.differences import diff_row_counts
from bunkflow.sources.folders import materialize
from tests.comparing import to_multiset
from tests.measuring import count_shuffled_rows


@pytest.mark.parametrize("hot_rows, shuffled", [(20_000, 400), (50, 202)])
def test_diff_aggregates_before_shuffle_only_when_skewed(
    spark, configure, monkeypatch, hot_rows, shuffled
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", hot_rows)
    before_df, after_df = (
        materialize(
            spark.range(start, start + 200, numPartitions=1).selectExpr(
                f"if(id < {null_from}, id, null) AS value"
            )
        )
        for start, null_from in ((0, 98), (1, 103))
    )
    diff_df = diff_row_counts(before_df, after_df)
    actual = []
    assert (
        count_shuffled_rows(spark, lambda: actual.extend(map(tuple, diff_df.collect())))
        == shuffled
    )
    assert to_multiset(actual) == to_multiset(
        [(0, -1), (None, -4), *((value, 1) for value in range(98, 103))]
    )
