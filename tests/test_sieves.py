"""Test that a batch too large to broadcast does not trigger a full-table shuffle. All test data is synthetic."""

import pytest
from pyspark.sql.functions import lit

from bunkflow.operators import joins, sieves
from bunkflow.operators.upserts import read_matching_rows, upsert
from bunkflow.sources.folders import materialize
from bunkflow.sources.store import Store
from tests.comparing import to_multiset
from tests.measuring import count_shuffled_rows


@pytest.fixture(autouse=True)
def nothing_is_small(configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "CATALOGUE_BYTES", 0)


@pytest.mark.parametrize("words", [sieves.SIEVE_WORDS, 1])
def test_filter_by_batch_matches_plain_join_for_any_bloom_filter_size(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieves, "SIEVE_WORDS", words)
    df = materialize(
        spark.range(3000).selectExpr(
            "nullif(id % 1000, 7) a", "string(id % 2) b", "id % 2000 c"
        )
    )
    batch_df = materialize(
        spark.range(200).selectExpr(
            "int(nullif(id * 7 % 700, 7)) a", "string(id % 3) b"
        )
    )
    for how in ("left_semi", "left_anti"):
        assert to_multiset(
            sieves.filter_by_batch(df, batch_df, ["a", "b"], how)
        ) == to_multiset(df.join(batch_df, ["a", "b"], how))


def test_upsert_prefilters_table_to_limit_shuffled_rows(spark, target):
    table = Store(spark, target).operational("seat")
    table.replace(
        spark.range(20_000).select("id", lit(1).cast("bigint").alias("room_id"))
    )
    batch_df = materialize(
        spark.range(0, 20_000, 100).select("id", lit(2).cast("bigint").alias("room_id"))
    )
    assert (
        count_shuffled_rows(
            spark, lambda: read_matching_rows(table, batch_df.select("id")).collect()
        )
        < 2000
    )
    # A table this small is also repartitioned on write, which shuffles each row once.
    assert count_shuffled_rows(spark, lambda: upsert(table, batch_df, ["id"])) < 22_000
    assert to_multiset(table.read()) == to_multiset(
        [(seat_id, 1 if seat_id % 100 else 2) for seat_id in range(20_000)]
    )
