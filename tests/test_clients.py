"""All names and phone numbers in these tests are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from bunkflow.plans.clients.housekeeping import erase_clients, merge_duplicate_clients
from bunkflow.plans.documents.sql import RESERVATION_DOCUMENTS
from bunkflow.plans.reports.front_desk import export_reports
from bunkflow.plans.requests.parsing import validate_requests
from bunkflow.plans.tables.changes import update_by_key
from bunkflow.plans.tables.splitting import split_by_hostel
from bunkflow.plans.warehouse.maintenance import merge_client_history
from bunkflow.sources.store import Store
from bunkflow.sources.tables import open_tables
from tests.building import day
from tests.comparing import read_source_rows, to_tuples

CARDS_TABLE = "client_registration_card"


def test_duplicates_merge_into_lowest_id_with_first_non_null_values(
    spark, make_source, target
):
    cards = [
        (4, None, "999-1234", None, None),
        (6, "Bo", "9991234", "", 8),
        (9, "BO", None, "Male", 8),
    ]
    source = make_source(
        client_registration_card=[*cards, (5, "Cy", None, None, None)],
        accommodation=[
            (1, 4, 1, None, None),
            (2, 9, 1, None, None),
            (3, None, 1, None, None),
            (4, 77, 1, None, None),
        ],
        reservation=[
            (4, 1, day(0), day(1)),
            (6, 1, day(0), day(1)),
            (6, 1, day(0), day(1)),
        ],
    )
    merged_df = merge_duplicate_clients(spark, source, target)
    assert sorted(to_tuples(merged_df)) == [
        (4, "Bo", "999-1234", "", 8, 3, 2, 3, 3),
        (5, "Cy", None, None, None, 1, 0, 0, 0),
    ]
    stored = open_tables(spark, target)
    assert dict(to_tuples(stored.stays.select("accommodation_id", "client_id"))) == {
        1: 4,
        2: 4,
        3: None,
        4: 77,
    }
    assert to_tuples(stored.reservations) == [(4, 1, day(0), day(1))] * 3
    assert dict(to_tuples(Store(spark, target).table("client_id_map").read())) == {
        4: 4,
        5: 5,
        6: 4,
        9: 4,
    }


def test_merge_preserves_card_and_stay_totals(spark, on_each_source):
    def check(source):
        client_ids = {card["id"] for card in read_source_rows(source, CARDS_TABLE)}
        counts = to_tuples(
            merge_duplicate_clients(spark, source).select("card_count", "stay_count")
        )
        stay_count = sum(
            stay["client_id"] in client_ids
            for stay in read_source_rows(source, "accommodation")
        )
        assert (sum(row[0] for row in counts), sum(row[1] for row in counts)) == (
            len(client_ids),
            stay_count,
        )

    on_each_source(check)


def read_output_files(target: str) -> dict[Path, str]:
    part_files = [
        path for path in Path(target).rglob("part-*") if "drafts" not in path.parts
    ]
    return {
        p: (
            p.read_text()
            if p.suffix == ".json"
            else str(pq.ParquetFile(p).read().to_pylist())
        )
        for p in part_files
    }
