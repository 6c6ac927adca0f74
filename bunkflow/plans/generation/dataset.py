"""Jobs that append synthetic rows to stored tables.

Each single-table job appends to a stored copy of the source table and returns the new rows. `count` is the number of
rows to request and defaults to the source table's row count. New ids continue from the maximum stored id.
"""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from bunkflow.defaults import NOW, SEED
from bunkflow.functions.draws import RandomColumnGenerator
from bunkflow.operators.keys import get_max_key
from bunkflow.operators.links import check_links
from bunkflow.operators.parallel import parallel_map, run_in_parallel
from bunkflow.operators.picks import create_draws
from bunkflow.operators.summaries import count_rows_by_table
from bunkflow.plans.generation import rows
from bunkflow.plans.tables.copying import append_to_database
from bunkflow.sources.database import Database
from bunkflow.sources.schemas import (
    MUTABLE_SPECS,
    FOREIGN_KEYS,
    OPERATIONAL_SPECS,
    SchemaError,
    parents_of,
)
from bunkflow.sources.store import Store
from bunkflow.sources.tables import Source, Tables, open_tables

# Seats are derived from rooms rather than generated randomly.
GENERATED_TABLES = tuple(name for name in MUTABLE_SPECS if name != "seat")


def generate_rows(
    table_name: str,
    count: int,
    tables: Tables,
    seed: int = SEED,
    today: date = NOW.date(),
) -> DataFrame:
    """Generate up to `count` new rows for a table, sampling foreign keys from `tables`. The rows are not stored."""
    spec = MUTABLE_SPECS[table_name]
    existing_df = tables[table_name]
    # Tables without an id offset the draw numbers by their row count, so a second batch does not repeat the first.
    offset = (
        get_max_key(existing_df, spec.key[0]) if spec.has_id else existing_df.count()
    )
    draws = create_draws(existing_df.sparkSession, count, first=offset + 1)
    rng = RandomColumnGenerator(seed, table_name)
    generators = {
        "employee": lambda: rows.employees(draws, rng, today),
        "client_registration_card": lambda: rows.clients(draws, rng, tables),
        "hostel": lambda: rows.hostels(draws, rng),
        "rooms": lambda: rows.rooms(draws, rng, tables),
        "price": lambda: rows.prices(draws, rng, today),
        "service": lambda: rows.services(draws, rng, tables),
        "reservation": lambda: rows.reservations(draws, rng, tables, today),
        "accommodation": lambda: rows.stays(draws, rng, tables, today),
        "service_accommodation": lambda: rows.service_lines(draws, rng, tables),
    }
    return generators[table_name]()


def gen_dataset(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    counts: Mapping[str, int] | None = None,
    seed: int = SEED,
    now: datetime = NOW,
    destination: Database | str | None = None,
) -> DataFrame:
    """Generate ten related tables, append them to the target in dependency order, and check referential integrity.

    `counts` sets the number of rows requested per table; omitted tables default to their source row count. Seats are
    generated for every new room. Only the comfort classes are copied from the source, after which the target is a
    complete source for other jobs. Later runs append without reusing ids. If `destination` is set, the new rows are
    also appended to that database, atomically per table, and the comfort classes are loaded if it has none.
    """
    source_tables = open_tables(spark, source)
    store = Store(spark, target)
    counts = counts or {}
    if unknown_tables := set(counts) - set(GENERATED_TABLES):
        raise SchemaError(
            f"no row count can be asked of {', '.join(sorted(unknown_tables))}"
        )
    requested_counts: dict[str, int] = {}
    appended_dfs: dict[str, DataFrame] = {}

    def read_target_table(name: str) -> DataFrame:
        return store.operational(name).read_or_empty()

    def generate_table(name: str) -> None:
        if name == "comfortt":
            store.operational(name).create_if_missing(source_tables[name])
            return
        if name == "seat":
            new_rows = rows.seats(
                appended_dfs["rooms"], get_max_key(read_target_table(name), "id") + 1
            )
        else:
            requested_counts[name] = (
                counts[name] if name in counts else source_tables[name].count()
            )
            new_rows = generate_rows(
                name,
                requested_counts[name],
                Tables(read_target_table),
                seed,
                now.date(),
            )
        appended_dfs[name] = store.operational(name).append(
            MUTABLE_SPECS[name].conformed(new_rows)
        )

    parallel_map(spark, OPERATIONAL_SPECS, generate_table, after=parents_of)
    if destination is not None:
        database = Database.at(destination)
        database.load_if_empty(read_target_table("comfortt"), "comfortt")
        append_to_database(spark, appended_dfs, database)
    id_columns = {
        name: spec.key[0] for name, spec in OPERATIONAL_SPECS.items() if spec.has_id
    }
    integrity_df = check_links(
        {name: read_target_table(name) for name in OPERATIONAL_SPECS},
        id_columns,
        FOREIGN_KEYS,
    )
    requested = coalesce(
        *(
            when(col("table_name") == name, count)
            for name, count in requested_counts.items()
        )
    )
    return (
        count_rows_by_table("table_name", appended_dfs)
        .join(
            integrity_df.select(
                "table_name", col("dangling_rows").alias("broken_references")
            ),
            "table_name",
        )
        .select(
            "table_name",
            requested.cast("bigint").alias("requested"),
            "row_count",
            "broken_references",
        )
    )


def gen_employees(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    count: int | None = None,
    seed: int = SEED,
    now: datetime = NOW,
) -> DataFrame:
    """Append employees with synthetic names, aged 18 to 65."""
    return _append_generated_rows("employee", spark, source, target, count, seed, now)


def gen_clients(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    count: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Append client cards with synthetic names and phone numbers, each registered by an existing employee."""
    return _append_generated_rows(
        "client_registration_card", spark, source, target, count, seed
    )


def gen_hostels(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    count: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Append hostels with synthetic names and cities."""
    return _append_generated_rows("hostel", spark, source, target, count, seed)


def gen_rooms(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    count: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Append Male, Female and Mixed rooms of 1 to 8 beds, referencing existing hostels and comfort classes."""
    return _append_generated_rows("rooms", spark, source, target, count, seed)


def gen_seats(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Append `number_of_seats` seat rows for each room, even if the room already has seats."""
    tables = open_tables(spark, source)
    store = Store(spark, target)
    existing_df = store.operational("seat").create_if_missing(tables["seat"])
    new_seats = rows.seats(tables["rooms"], get_max_key(existing_df, "id") + 1)
    return store.operational("seat").append(MUTABLE_SPECS["seat"].conformed(new_seats))


def gen_prices(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    count: int | None = None,
    seed: int = SEED,
    now: datetime = NOW,
) -> DataFrame:
    """Append prices of 500 to 5,000 that start within the past year and end within the next."""
    return _append_generated_rows("price", spark, source, target, count, seed, now)


def gen_services(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    count: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Append services from the chain's catalogue, referencing existing prices and hostels."""
    return _append_generated_rows("service", spark, source, target, count, seed)


def gen_reservations(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    count: int | None = None,
    seed: int = SEED,
    now: datetime = NOW,
) -> DataFrame:
    """Append reservations that start within 30 days, for beds compatible with each client's gender."""
    return _append_generated_rows(
        "reservation", spark, source, target, count, seed, now
    )


def gen_accommodations(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    count: int | None = None,
    seed: int = SEED,
    now: datetime = NOW,
) -> DataFrame:
    """Append stays over the past thirty years, in rooms compatible with each client's gender."""
    return _append_generated_rows(
        "accommodation", spark, source, target, count, seed, now
    )


def gen_service_usage(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    count: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Append service lines of 1 to 5 units, each for a service sold by the stay's hostel."""
    return _append_generated_rows(
        "service_accommodation", spark, source, target, count, seed
    )


def _append_generated_rows(
    name: str,
    spark: SparkSession,
    source: Source,
    target: str | None,
    count: int | None,
    seed: int,
    now: datetime = NOW,
) -> DataFrame:
    tables = open_tables(spark, source)
    store = Store(spark, target)
    target_table = store.operational(name)
    current_tables = (
        tables.replacing(**{name: target_table.read()})
        if target_table.exists()
        else tables
    )
    new_rows, _ = run_in_parallel(
        spark,
        lambda: generate_rows(
            name,
            tables[name].count() if count is None else count,
            current_tables,
            seed,
            now.date(),
        ),
        lambda: target_table.create_if_missing(tables[name]),
    )
    return target_table.append(MUTABLE_SPECS[name].conformed(new_rows))
