"""Shuffle volume tests for redacting the files of earlier table versions. All names are synthetic."""

from pathlib import Path

import pytest

from bunkflow.plans.clients import housekeeping
from bunkflow.sources.erasure import PiiSpec
from bunkflow.sources.folders import materialize
from bunkflow.sources.store import Store
from tests.comparing import to_multiset
from tests.measuring import count_shuffled_rows


@pytest.mark.parametrize("task_bytes, is_split", [("128m", False), ("20k", True)])
def test_redaction_shuffles_only_files_split_across_tasks(
    spark, target, configure, task_bytes, is_split
):
    configure({"spark.sql.files.maxPartitionBytes": task_bytes})
    table = Store(spark, target).table("cards", file_format="json")
    table.replace(
        spark.range(0, 3000, numPartitions=2).selectExpr(
            "id AS client_id", "'Bo' AS full_name"
        )
    )
    erased_ids_df = materialize(spark.range(0, 3000, 100))
    part_files = set(Path(target).glob("cards/v*/part-*"))

    def redact() -> None:
        housekeeping._redact_files(
            table, PiiSpec(("full_name",)), erased_ids_df, table.current_paths()
        )

    assert (count_shuffled_rows(spark, redact) >= 3000) == is_split
    assert set(Path(target).glob("cards/v*/part-*")) == part_files
    assert to_multiset(table.read()) == to_multiset(
        [(client_id, "Bo" if client_id % 100 else None) for client_id in range(3000)]
    )
