"""Parse the raw request log into typed, validated requests."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    inline,
    isnotnull,
    isnull,
    lit,
    when,
)

from bunkflow.functions.payloads import parse_payload
from bunkflow.operators.parallel import run_in_parallel
from bunkflow.sources.folders import materialize
from bunkflow.sources.schemas import (
    MUTABLE_SPECS,
    REQUEST_LOG,
    TableSpec,
    get_mutable_spec,
)
from bunkflow.sources.store import Store
from bunkflow.sources.tables import Source, open_tables

CHANGE_VERBS = ("POST", "PUT", "DELETE")
VERBS = ("GET", *CHANGE_VERBS)

# Maps each report the service supports to the ID column it is queried by.
REPORT_KEYS = {
    "stay_details": "accommodation_id",
    "client_stays": "client_id",
    "client_reservations": "client_id",
}

# Requests are applied in this order, regardless of arrival time.
REQUEST_ORDER = ("sent_at", "request_id")


def filter_requests(log_df: DataFrame, verb: str, entity: str) -> DataFrame:
    """Return the raw requests with the given verb and entity, including redeliveries."""
    return log_df.filter((col("verb") == verb) & (col("entity") == entity))


def as_table_columns(spec: TableSpec, columns: Iterable[str]) -> list[Column]:
    """Return the parsed request fields for the given table columns, aliased to the table's column names."""
    return [col(spec.shared_name(column)).alias(column) for column in columns]


def map_by_entity(values_by_entity: Mapping[str, Column]) -> Column:
    """Return the value mapped to the request's entity, or null if the entity is not in the mapping."""
    return coalesce(
        *(
            when(col("entity") == entity, value)
            for entity, value in values_by_entity.items()
        )
    )


def is_payload_column(spec: TableSpec, column: str) -> bool:
    """Return whether a column is sent in the payload. Only IDs have dedicated columns in the request log."""
    return spec.shared_name(column) not in REQUEST_LOG.columns


def shifts_start_date(spec: TableSpec) -> bool:
    """Return whether a PUT on this table ignores the submitted value and moves the start date one day earlier."""
    return spec.editable == "start_date"


def parse_requests(
    log_df: DataFrame, tables: Iterable[str] = tuple(MUTABLE_SPECS)
) -> DataFrame:
    """Deduplicate the log, adding a typed column per payload field of `tables` and two validation columns.

    `status` is the service's response: the first match among `unknown_route`, `missing_key`, `bad_payload`,
    `missing_field` and `ok`. `problem` is the reason the request cannot be applied, or null if it is valid. It holds
    the error status, or `bad_value` for an accepted PUT whose non-null value does not match the column's type.
    """
    specs = [get_mutable_spec(name) for name in tables]
    payload_fields = {
        column: data_type
        for spec in specs
        for column, data_type in spec.columns.items()
        if is_payload_column(spec, column)
    }
    # Redeliveries are exact duplicates. Using `inline` prevents each downstream filter from re-parsing the payload.
    parsed_df = log_df.distinct().select(
        "*", inline(array(parse_payload("payload", payload_fields)))
    )

    is_put = col("verb") == "PUT"
    has_valid_value = map_by_entity(
        {spec.name: _is_valid_value(spec) for spec in specs}
    )
    status = (
        when(~_is_supported_route(specs), "unknown_route")
        .when(_is_missing_key(specs), "missing_key")
        .when(
            col("verb").isin("POST", "PUT") & ~col("is_object").eqNullSafe(True),
            "bad_payload",
        )
        .when(is_put & isnull(has_valid_value), "missing_field")
        .otherwise("ok")
    )
    problem = when(col("status") != "ok", col("status")).when(
        is_put & ~has_valid_value, "bad_value"
    )
    return parsed_df.withColumn("status", status).select(
        *REQUEST_LOG.columns, *payload_fields, "status", problem.alias("problem")
    )


def parse_changes(log_df: DataFrame, *tables: str) -> DataFrame:
    """Run `parse_requests` on the POST, PUT and DELETE requests for the given tables."""
    return parse_requests(
        log_df.filter(col("entity").isin(*tables) & col("verb").isin(*CHANGE_VERBS)),
        tables,
    )


def filter_valid_requests(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed requests that can be applied."""
    return parsed_df.filter(col("problem").isNull())


def filter_invalid_requests(parsed_df: DataFrame) -> DataFrame:
    """Return the requests that cannot be applied, with their original log columns and `problem`."""
    return parsed_df.filter(col("problem").isNotNull()).select(
        *REQUEST_LOG.columns, "problem"
    )


def validate_requests(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Deduplicate the request log and split it into the requests the table service accepts and those it rejects.

    Writes `accepted_requests` with parsed fields and `refused_requests` with status and raw payload. Returns the
    status of every request. Does not check whether a key exists in its table.
    """
    store = Store(spark, target)
    parsed_df = materialize(parse_requests(open_tables(spark, source).requests))
    is_ok = col("status") == "ok"
    accepted_df, rejected_df = run_in_parallel(
        spark,
        lambda: store.publish(
            "accepted_requests", parsed_df.filter(is_ok).drop("payload")
        ),
        lambda: store.publish(
            "refused_requests",
            parsed_df.filter(~is_ok).select(*REQUEST_LOG.columns, "status"),
        ),
    )
    output_columns = ["request_id", "verb", "entity", "status"]
    return accepted_df.select(output_columns).union(rejected_df.select(output_columns))


def _is_supported_route(specs: list[TableSpec]) -> Column:
    table_routes = [
        f"{verb} {spec.name}"
        for spec in specs
        for verb in VERBS
        if verb != "PUT" or spec.editable
    ]
    return concat_ws(" ", "verb", "entity").isin(
        *table_routes, *(f"GET {report}" for report in REPORT_KEYS)
    )


def _is_missing_key(specs: list[TableSpec]) -> Column:
    keys_by_entity = {
        spec.name: [spec.shared_name(column) for column in spec.key] for spec in specs
    }
    keys_by_entity |= {report: [column] for report, column in REPORT_KEYS.items()}
    return map_by_entity(
        {
            entity: reduce(or_, map(isnull, key))
            for entity, key in keys_by_entity.items()
        }
    )


def _is_valid_value(spec: TableSpec) -> Column:
    """Return whether a PUT's value is valid, or null if the field is missing. Ignored values are always valid."""
    if spec.editable is None:
        return lit(None).cast("boolean")
    if not is_payload_column(spec, spec.editable):
        return when(isnotnull(spec.shared_name(spec.editable)), True)
    is_explicit_null = col(f"{spec.editable}_sent_null")
    is_valid = (
        True if shifts_start_date(spec) else is_explicit_null | isnotnull(spec.editable)
    )
    return when(is_explicit_null.isNotNull(), is_valid)
