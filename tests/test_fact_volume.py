"""Shuffle volume tests for fact loads and reads. Small synthetic tables are forced to use large-table query plans."""

import pytest

from bunkflow.defaults import NOW
from bunkflow.operators import keys
from bunkflow.plans.warehouse import facts, loading
from bunkflow.plans.warehouse.model import Warehouse
from bunkflow.sources.tables import open_tables
from tests.comparing import to_multiset


@pytest.fixture(scope="module")
def warehouse(spark, odd) -> Warehouse:
    loaded_warehouse = Warehouse(spark)
    loading.load_tables(
        loaded_warehouse,
        open_tables(spark, odd),
        NOW,
        ["dim_date", "fact_service_usage"],
    )
    return loaded_warehouse


def test_xor_encoding_zeroes_hashed_keys_and_round_trips_all_keys(spark):
    df = spark.range(40).selectExpr(
        "nullif(id, 7) AS seat_id", "if(id < 20, xxhash64(id), nullif(id, 30)) seat_key"
    )
    encoded_df = keys.xor_key_with_id_hash(df, "seat")
    assert to_multiset(
        encoded_df.filter("seat_id < 20").select("seat_key")
    ) == to_multiset([(0,)] * 19)
    assert to_multiset(keys.xor_key_with_id_hash(encoded_df, "seat")) == to_multiset(df)
