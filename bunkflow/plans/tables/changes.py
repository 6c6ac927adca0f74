"""Incrementally apply appends, updates, date shifts and deletes from the request log to stored tables.

Each change reads the target table, falling back to the source only if that table does not exist, so changes are
cumulative and can run in any order. A change is committed atomically with the requests it applied, and those requests
are skipped if they are redelivered. The source is never modified.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from bunkflow.operators.batches import move_earlier, update_column
from bunkflow.operators.joins import join_parent
from bunkflow.operators.parallel import parallel_map, run_in_parallel
from bunkflow.operators.upserts import read_matching_rows, upsert
from bunkflow.plans.requests.applied import (
    AppliedRequests,
    RequestBatch,
    register_batch,
    quarantine_requests,
)
from bunkflow.plans.requests.parsing import (
    REQUEST_ORDER,
    as_table_columns,
    filter_requests,
    shifts_start_date,
    parse_requests,
    filter_valid_requests,
)
from bunkflow.sources.folders import materialize
from bunkflow.sources.schemas import SchemaError, get_mutable_spec
from bunkflow.sources.store import Store
from bunkflow.sources.tables import Source, Tables, open_tables


class TableChanges:
    """Applies logged appends, updates, date shifts and deletes to one stored table."""

    def __init__(self, tables: Tables, store: Store, name: str):
        self.spec = get_mutable_spec(name)
        self.stored = store.operational(name)
        self._tables, self._store = tables, store
        self._applied = AppliedRequests(store, self.stored)

    def append(self) -> None:
        """Append rows from new POST requests and quarantine the invalid requests."""
        spark, spec = self._store.spark, self.spec
        _, posts_df = run_in_parallel(
            spark,
            lambda: self.stored.create_if_missing(self._tables[spec.name]),
            lambda: self._applied.leave_out(materialize(self._parsed("POST"))),
        )
        if self._has_nothing_new(posts_df):
            return
        validated_df = self._refuse_taken_ids(posts_df) if spec.has_id else posts_df
        inserts_df = spec.conformed(
            filter_valid_requests(validated_df).select(
                *as_table_columns(spec, spec.columns)
            )
        )
        request_batch, _ = run_in_parallel(
            spark,
            lambda: register_batch(self._store, posts_df, "append"),
            lambda: quarantine_requests(
                self._store, f"{spec.name}_unusable_requests", validated_df
            ),
        )
        self.stored.append(inserts_df, request_batch.batch)

    def update(self) -> DataFrame:
        """Set the editable column from the latest PUT per key. Returns one key row per new, non-stale valid request."""
        spec = self.spec
        if spec.editable is None or shifts_start_date(spec):
            raise SchemaError(f"no request sets a column of {spec.name}")
        puts_df = self._applied.leave_out(
            materialize(filter_valid_requests(self._parsed("PUT")).drop("payload"))
        )
        updates = puts_df.select(
            *as_table_columns(spec, [*spec.key, spec.editable]), *REQUEST_ORDER
        )
        if not self._has_nothing_new(puts_df):
            updates = self._unless_overtaken(updates)
            apply_updates = partial(
                update_column,
                updates=updates,
                key=spec.key,
                column=spec.editable,
                order=REQUEST_ORDER,
            )
            self._change(register_batch(self._store, puts_df, "update"), apply_updates)
        return updates.select(*spec.key)

    def shift(self) -> DataFrame:
        """Move the start date one day earlier for each new PUT request. Returns one key row per request."""
        spec = self.spec
        if not shifts_start_date(spec):
            raise SchemaError(f"no request moves the start of {spec.name}")
        return self._change_by_keys(
            "PUT", "shift", partial(move_earlier, key=spec.key, column=spec.editable)
        )

    def delete(self) -> None:
        """Delete all rows whose key matches a new DELETE request."""

        def drop_matching_rows(df: DataFrame, keys: DataFrame) -> DataFrame:
            return join_parent(df, keys.distinct(), self.spec.key, "left_anti")

        self._change_by_keys("DELETE", "delete", drop_matching_rows)

    def with_hits(self, keys: DataFrame, name: str) -> DataFrame:
        """Return the stored table with a column, aliased to `name`, counting each key's occurrences in `keys`."""
        key_counts_df = keys.groupBy(*self.spec.key).agg(count("*").alias(name))
        return join_parent(
            self.stored.read(), key_counts_df, self.spec.key, "left"
        ).select(*self.spec.columns, zeroifnull(name).alias(name))

    def _parsed(self, verb: str) -> DataFrame:
        return parse_requests(
            filter_requests(self._tables.requests, verb, self.spec.name),
            [self.spec.name],
        )

    def _keys(self, requests_df: DataFrame) -> DataFrame:
        return requests_df.select(*as_table_columns(self.spec, self.spec.key))

    def _has_nothing_new(self, requests_df: DataFrame) -> bool:
        return bool(self._applied.batches()) and requests_df.isEmpty()

    def _change_by_keys(
        self,
        verb: str,
        operation: str,
        transform: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> DataFrame:
        requests_df = self._applied.leave_out(filter_valid_requests(self._parsed(verb)))
        if self._has_nothing_new(requests_df):
            return self._keys(requests_df)
        request_batch = register_batch(self._store, requests_df, operation)
        keys = self._keys(request_batch.requests)
        self._change(request_batch, lambda df: transform(df, keys))
        return keys

    def _change(
        self, request_batch: RequestBatch, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply `transform`. The first write copies the source; later writes rewrite only the affected partitions."""
        if self.stored.exists():
            existing_df = materialize(
                read_matching_rows(self.stored, self._keys(request_batch.requests))
            )
            upsert(
                self.stored,
                transform(existing_df).select(*self.spec.columns),
                self.spec.key,
                existing_df,
                request_batch.batch,
            )
        else:
            self.stored.replace(
                transform(self._tables[self.spec.name]).select(*self.spec.columns),
                request_batch.batch,
            )

    def _unless_overtaken(self, updates: DataFrame) -> DataFrame:
        """Drop stale updates, keeping only those sent after the latest update already applied to their key."""
        if not self._applied.batches():
            return updates
        key_columns = list(self.spec.key)
        sort_key = struct(*REQUEST_ORDER)
        applied_puts_df = self._applied.read(self.spec.name).filter(
            col("verb") == "PUT"
        )
        latest_df = applied_puts_df.groupBy(
            *as_table_columns(self.spec, key_columns)
        ).agg(F.max(sort_key).alias("latest"))
        joined_df = join_parent(updates, latest_df, key_columns, "left")
        return materialize(
            joined_df.filter(isnull("latest") | (sort_key > col("latest"))).drop(
                "latest"
            )
        )

    def _refuse_taken_ids(self, posts_df: DataFrame) -> DataFrame:
        """Set `problem` to `id_taken` for valid POSTs whose ID is already in the table or in an earlier valid POST."""
        id_column = self.spec.shared_name(self.spec.key[0])
        first_request = min_by("request_id", struct(*REQUEST_ORDER)).alias(
            "first_request"
        )
        first_requests_df = (
            filter_valid_requests(posts_df).groupBy(id_column).agg(first_request)
        )
        existing_df = read_matching_rows(self.stored, self._keys(posts_df))
        existing_ids_df = existing_df.select(
            col(self.spec.key[0]).alias(id_column), lit(True).alias("in_table")
        ).distinct()
        joined_df = join_parent(posts_df, first_requests_df, id_column, "left")
        joined_df = join_parent(joined_df, existing_ids_df, id_column, "left").fillna(
            False, "in_table"
        )
        is_duplicate_id = col("in_table") | (col("request_id") != col("first_request"))
        return joined_df.withColumn(
            "problem", coalesce("problem", when(is_duplicate_id, "id_taken"))
        )


def append_rows(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    table: str = "reservation",
) -> DataFrame:
    """Append rows from logged POST requests to a stored table without rewriting it, and return the table.

    Foreign keys are not checked, but ID uniqueness is enforced: a POST with a duplicate ID is quarantined in
    `<table>_unusable_requests` with the other invalid requests. Previously applied requests are skipped.
    """
    changes = TableChanges(open_tables(spark, source), Store(spark, target), table)
    changes.append()
    return changes.stored.read()


def update_by_key(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    table: str = "client_registration_card",
) -> DataFrame:
    """Update a stored table's editable column from the latest logged PUT request for each key.

    The latest request is determined by send time, even if it arrived in an earlier batch. Returns all stored rows,
    with an `updated` flag marking those set by this run.
    """
    changes = TableChanges(open_tables(spark, source), Store(spark, target), table)
    return changes.with_hits(changes.update(), "updated").withColumn(
        "updated", col("updated") > 0
    )


def update_by_composite_key(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Update service line quantities from logged PUT requests. All lines sharing a key get its latest value."""
    return update_by_key(spark, source, target, "service_accommodation")


def shift_start_date(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    table: str = "reservation",
) -> DataFrame:
    """Move the start date of stored reservations or stays one day earlier per logged PUT, ignoring the submitted date.

    Each request is applied at most once. Returns all stored rows, with the shift from this run in `days_shifted`.
    """
    changes = TableChanges(open_tables(spark, source), Store(spark, target), table)
    return changes.with_hits(changes.shift(), "days_shifted")


def delete_by_key(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    table: str = "client_registration_card",
) -> DataFrame:
    """Delete the stored rows that match logged DELETE requests. Deletes do not cascade to referencing tables.

    A redelivered request does not delete a row inserted since it was first applied.
    """
    changes = TableChanges(open_tables(spark, source), Store(spark, target), table)
    changes.delete()
    return changes.stored.read()


def delete_by_composite_key(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    table: str = "service_accommodation",
) -> DataFrame:
    """Delete all stored rows whose two-column composite key matches a logged DELETE request."""
    return delete_by_key(spark, source, target, table)


def chain_table_changes(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    names: Sequence[str] = (
        "client_registration_card",
        "reservation",
        "service_accommodation",
    ),
) -> DataFrame:
    """Apply the request log to the given tables as one batch: appends, then updates or date shifts, then deletes.

    Call once per batch. Resubmitting a completed batch is a no-op, and an interrupted batch is resumed. Returns the
    stored rows of all the tables with their `table_name`, and ID columns renamed to match the request log.
    """
    tables = open_tables(spark, source)
    store = Store(spark, target)

    def apply_changes(table: TableChanges) -> DataFrame:
        table.append()
        if shifts_start_date(table.spec):
            table.shift()
        elif table.spec.editable:
            table.update()
        table.delete()
        df = table.stored.read().withColumnsRenamed(dict(table.spec.shared_names))
        return df.select(lit(table.spec.name).alias("table_name"), "*")

    dfs_by_table = parallel_map(
        spark,
        [TableChanges(tables, store, name) for name in dict.fromkeys(names)],
        apply_changes,
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), dfs_by_table.values()
    )
