"""Synthetic request log generation, for testing request-processing jobs on tables of any size."""

from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get,
    lit,
    make_dt_interval,
    split,
    struct,
    to_json,
    when,
)

from bunkflow.defaults import NOW, SEED
from bunkflow.functions.dates import timestamp_ntz_literal
from bunkflow.functions.draws import RandomColumnGenerator
from bunkflow.operators.keys import with_surrogate_key
from bunkflow.operators.parallel import parallel_map, run_in_parallel
from bunkflow.operators.picks import create_draws, join_random_parent
from bunkflow.plans.generation import vocabulary
from bunkflow.plans.generation.dataset import generate_rows
from bunkflow.plans.requests.parsing import is_payload_column
from bunkflow.sources.schemas import MUTABLE_SPECS, REQUEST_LOG
from bunkflow.sources.store import Store
from bunkflow.sources.tables import Source, Tables, open_tables

_CLIENT_TABLE = "client_registration_card"

# Common front desk requests: POSTs that insert into these tables, and other requests that target an existing row.
POSTED_TABLES = (_CLIENT_TABLE, "reservation", "accommodation")
REQUEST_TYPES_BY_TABLE = {
    "employee": ("GET employee", "PUT employee"),
    _CLIENT_TABLE: (
        f"GET {_CLIENT_TABLE}",
        f"PUT {_CLIENT_TABLE}",
        "GET client_stays",
        "GET client_reservations",
    ),
    "accommodation": (
        "GET accommodation",
        "PUT accommodation",
        "DELETE accommodation",
        "GET stay_details",
    ),
}

_SECONDS_PER_DAY = 24 * 60 * 60


def gen_requests(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    per_kind: int | None = None,
    days: int = 14,
    seed: int = SEED,
    now: datetime = NOW,
) -> DataFrame:
    """Write an `api_request` log of valid requests against the source tables, spread over the `days` after `now`.

    `per_kind` is the number of requests to sample for each of the thirteen request types. It defaults to one per ten
    client cards.
    """
    tables = open_tables(spark, source)
    count = tables.clients.count() // 10 if per_kind is None else per_kind
    post_dfs, other_dfs = run_in_parallel(
        spark,
        lambda: parallel_map(
            spark,
            POSTED_TABLES,
            lambda name: _generate_post_requests(name, count, tables, seed, now.date()),
        ),
        lambda: parallel_map(
            spark,
            REQUEST_TYPES_BY_TABLE,
            lambda name: _generate_requests_for_existing_rows(
                name, count, tables, seed, now.date()
            ),
        ),
    )
    log_table = Store(spark, target).operational(REQUEST_LOG.name)
    requests = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [*post_dfs.values(), *other_dfs.values()],
    )
    offset_seconds = RandomColumnGenerator(seed, REQUEST_LOG.name).below(
        "second", days * _SECONDS_PER_DAY
    )
    missing_columns = {
        column: lit(None)
        for column in REQUEST_LOG.columns
        if column not in requests.columns
    }
    log_df = with_surrogate_key(requests, "draw", requests.columns).withColumns(
        missing_columns
        | {
            "request_id": col("draw"),
            "sent_at": timestamp_ntz_literal(now)
            + make_dt_interval(secs=offset_seconds),
        }
    )
    return log_table.replace(REQUEST_LOG.conformed(log_df))


def _generate_post_requests(
    name: str, count: int, tables: Tables, seed: int, today: date
) -> DataFrame:
    spec = MUTABLE_SPECS[name]
    id_columns = [
        col(column).alias(spec.shared_name(column))
        for column in spec.columns
        if not is_payload_column(spec, column)
    ]
    payload = to_json(
        struct(*(column for column in spec.columns if is_payload_column(spec, column)))
    )
    return generate_rows(name, count, tables, seed, today).select(
        lit("POST").alias("verb"),
        lit(name).alias("entity"),
        *id_columns,
        payload.alias("payload"),
    )


def _generate_requests_for_existing_rows(
    name: str, count: int, tables: Tables, seed: int, today: date
) -> DataFrame:
    spec = MUTABLE_SPECS[name]
    request_types = REQUEST_TYPES_BY_TABLE[name]
    rng = RandomColumnGenerator(seed, f"calls about {name}")
    id_column = spec.shared_name(spec.key[0])
    ids_df = tables[name].select(*spec.key).toDF(id_column)
    new_value = {
        "full_name": lambda: vocabulary.random_person_name(rng),
        "phone": lambda: vocabulary.random_phone_number(rng),
        "start_date": lambda: lit(today),
    }[spec.editable]()
    payload = to_json(struct(new_value.alias(spec.editable)))
    verb_and_entity = split(
        get(lit(list(request_types)), (col("draw") % len(request_types)).cast("int")),
        " ",
    )
    return join_random_parent(
        create_draws(ids_df.sparkSession, count * len(request_types)),
        ids_df,
        id_column,
        rng,
    ).select(
        verb_and_entity[0].alias("verb"),
        verb_and_entity[1].alias("entity"),
        id_column,
        when(verb_and_entity[0] == "PUT", payload).alias("payload"),
        col("draw").alias("call_number"),
    )
