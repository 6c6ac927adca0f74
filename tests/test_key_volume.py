"""Shuffle volume tests for surrogate keys. Small synthetic tables are forced to use large-table query plans."""

import pytest

from bunkflow.defaults import NOW
from bunkflow.operators import keys
from bunkflow.plans.warehouse import dimensions
from bunkflow.sources.folders import materialize
from bunkflow.sources.tables import open_tables
from tests.comparing import to_multiset
from tests.measuring import count_shuffled_rows
from tests.test_volume import list_shuffles


@pytest.mark.parametrize("copies, count", [(3, 1), (keys.COPIES_PER_CHUNK + 1, 2)])
def test_duplicates_are_preaggregated_only_above_chunk_size(
    spark, configure, copies, count
):
    exprs = (
        f"if(id < {copies}, -1, nullif(id % 700, 5)) AS a",
        f"if(id < {copies}, 0, nullif(id % 3, 1)) AS b",
    )
    df = materialize(spark.range(copies + 3000).selectExpr(*exprs))
    expected = to_multiset(keys.with_surrogate_key_for_duplicates(df, "key", after=50))
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    keyed_df = keys.with_surrogate_key_for_duplicates(df, "key", after=50)
    assert len(list_shuffles(keyed_df)) == count
    assert to_multiset(keyed_df) == expected


def test_joining_details_preserves_surrogate_keys(spark, monkeypatch):
    monkeypatch.setattr(keys, "KEY_COUNTERS", 7)
    df = spark.range(300).selectExpr(
        "nullif(id % 250, 5) AS card", "id % 250 * 2 AS desk"
    )
    details_df = spark.range(0, 400, 3).selectExpr(
        "nullif(id, 6) AS card", "nullif(id, 9) AS day"
    )
    keyed_df = keys.with_key_and_details(df, "key", ["card"], details_df)
    expected_df = keys.with_surrogate_key(df, "key", ["card"]).join(
        details_df, "card", "left"
    )
    assert keyed_df.columns == ["key", "card", "desk", "day"]
    assert to_multiset(keyed_df) == to_multiset(expected_df.select(keyed_df.columns))


def test_client_dimension_shuffles_cards_once_for_date_and_key(
    spark, make_source, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    # Synthetic registration cards.
    source = make_source(
        client_registration_card=[
            (card_id, "Guest", "0", "Male", 1) for card_id in range(500)
        ]
    )
    assert (
        count_shuffled_rows(
            spark, dimensions.build_client_rows(open_tables(spark, source), NOW).collect
        )
        == 500
    )
