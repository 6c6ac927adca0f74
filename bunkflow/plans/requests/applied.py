"""Track the requests applied to each stored table for idempotency, and quarantine invalid requests."""

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from bunkflow.operators.upserts import read_matching_rows
from bunkflow.plans.requests.parsing import filter_invalid_requests
from bunkflow.sources.folders import materialize
from bunkflow.sources.schemas import REQUEST_LOG
from bunkflow.sources.store import Store, StoredTable

_REQUEST_COLUMNS = {
    column: data_type
    for column, data_type in REQUEST_LOG.columns.items()
    if column != "payload"
}
_APPLIED_REQUESTS_TABLE = "applied_requests"
_BATCH_PREFIX = "requests."


class RequestBatch(NamedTuple):
    """Registered `requests` and the name of the `batch` they will be applied in."""

    requests: DataFrame
    batch: str


class AppliedRequests:
    """Tracks the requests (without payloads) applied to a stored table since it was last reinitialised.

    A job records its requests under a new batch name with `register_batch`, then writes the table under that name. A
    batch counts as applied only once that write commits, so the table and its applied requests stay consistent if the
    job fails at any point.
    """

    def __init__(self, store: Store, table: StoredTable):
        self._store, self._table = store, table

    def batches(self) -> list[str]:
        return [
            commit.batch
            for commit in self._table.lineage()
            if (commit.batch or "").startswith(_BATCH_PREFIX)
        ]

    def read(self, *entities: str) -> DataFrame:
        """Return the applied requests for the given entities."""
        return _read_registered_requests(self._store, self.batches()).filter(
            col("entity").isin(*entities)
        )

    def leave_out(self, requests_df: DataFrame) -> DataFrame:
        """Filter out requests that have already been applied. The input must be deduplicated."""
        batches = self.batches()
        if not batches:
            return requests_df
        # A redelivery has the same `sent_at` as the original, so the scan can skip batches outside this time range.
        time_bounds = requests_df.agg(
            F.min("sent_at").cast("string"), F.max("sent_at").cast("string")
        ).first()
        in_time_range = col("sent_at").between(
            *(lit(bound).cast("timestamp_ntz") for bound in time_bounds)
        )
        unapplied_df = requests_df.join(
            _read_registered_requests(self._store, batches).filter(in_time_range),
            "request_id",
            "left_anti",
        )
        return materialize(unapplied_df.select(requests_df.columns))


def register_batch(
    store: Store, requests_df: DataFrame, operation: str
) -> RequestBatch:
    """Record requests under a new batch name before `operation` applies them to one or more tables in the store."""
    batch_name = f"{_BATCH_PREFIX}{uuid.uuid4().hex}.{operation}"
    requests_df.select(*_REQUEST_COLUMNS).write.parquet(
        f"{store.folder}/{_APPLIED_REQUESTS_TABLE}/{batch_name}"
    )
    return RequestBatch(_read_registered_requests(store, [batch_name]), batch_name)


def quarantine_requests(store: Store, table_name: str, parsed_df: DataFrame) -> None:
    """Append invalid requests and their `problem` to a quarantine table, skipping any it already contains."""
    table = store.table(table_name)
    invalid_df = filter_invalid_requests(parsed_df)
    if table.exists():
        invalid_df = invalid_df.join(
            read_matching_rows(table, invalid_df.select("request_id")),
            "request_id",
            "left_anti",
        )
    table.append(invalid_df)


def _read_registered_requests(store: Store, batches: list[str]) -> DataFrame:
    requests_table = store.table(
        _APPLIED_REQUESTS_TABLE, ", ".join(map(" ".join, _REQUEST_COLUMNS.items()))
    )
    return requests_table.scan(
        [f"{requests_table.folder}/{batch}" for batch in batches]
    )
