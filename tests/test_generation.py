from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col, raise_error, rand
from bunkflow.operators.parallel import parallel_map
from bunkflow.plans.audits.integrity import (
    audit_booking_rules,
    audit_references,
    warehouse_dropped_stays,
)
from bunkflow.plans.generation import dataset, traffic, vocabulary
from bunkflow.sources.schemas import (
    MUTABLE_SPECS,
    FOREIGN_KEYS,
    OPERATIONAL_SPECS,
    SchemaError,
)
from bunkflow.sources.store import Store
from bunkflow.sources.tables import Tables, open_tables
from tests.building import day, make_minimal_tables
from tests.comparing import (
    to_multiset,
    job_name,
    to_records,
    read_source_rows,
    to_tuples,
)


@pytest.mark.parametrize(
    "job, table",
    [
        (dataset.gen_employees, "employee"),
        (dataset.gen_clients, "client_registration_card"),
        (dataset.gen_hostels, "hostel"),
        (dataset.gen_rooms, "rooms"),
        (dataset.gen_seats, "seat"),
        (dataset.gen_prices, "price"),
        (dataset.gen_services, "service"),
        (dataset.gen_reservations, "reservation"),
        (dataset.gen_accommodations, "accommodation"),
        (dataset.gen_service_usage, "service_accommodation"),
    ],
    ids=job_name,
)
def test_generated_rows_are_complete_and_appended_with_valid_foreign_keys(
    spark, on_each_source, job, table
):
    spec = MUTABLE_SPECS[table]

    def check(source):
        store = Store(spark)
        result_df = job(spark, source, store.folder)
        existing_rows = read_source_rows(source, table)
        new_rows = to_records(result_df)
        assert result_df.dtypes == list(spec.columns.items())
        assert to_multiset(store.operational(table).read()) == to_multiset(
            existing_rows + new_rows
        )
        assert not any(
            value in (None, "") for row in new_rows for value in row.values()
        )
        for fk in (fk for fk in FOREIGN_KEYS if fk.table == table):
            parent_keys = {
                row[OPERATIONAL_SPECS[fk.parent].key[0]]
                for row in read_source_rows(source, fk.parent)
            }
            assert {row[fk.column] for row in new_rows} <= parent_keys
        if spec.has_id:
            first_id = max((row[spec.key[0]] for row in existing_rows), default=0) + 1
            assert sorted(row[spec.key[0]] for row in new_rows) == list(
                range(first_id, first_id + len(new_rows))
            )
        if table == "seat":
            seats_per_room = Counter(
                {
                    room["id"]: room["number_of_seats"] or 0
                    for room in read_source_rows(source, "rooms")
                }
            )
            assert Counter(row["room_id"] for row in new_rows) == +seats_per_room
        elif table == "service_accommodation":
            assert len(existing_rows) / 3 <= len(new_rows) <= len(existing_rows)
        else:
            assert len(new_rows) == len(existing_rows)

    on_each_source(check)


def test_generated_values_span_expected_ranges(spark, make_source):
    stays = [(1, 1, 1, None, None)]
    source_data = make_minimal_tables(
        price=[(1, 1, None, None)], service=[(1, "", 1, 1)], accommodation=stays
    )
    tables = open_tables(spark, make_source(**source_data))
    nights_expr = "datediff(end_date, start_date)"
    ranges = [
        ("employee", "date_of_birth", date(1959, 6, 16), date(2007, 6, 15)),
        ("rooms", "number_of_seats", 1, 8),
        ("price", "price", 500, 5000),
        ("price", "start_date", date(2024, 6, 15), day(0)),
        ("price", "end_date", day(0), date(2026, 6, 15)),
        ("reservation", "start_date", day(0), day(30)),
        ("reservation", nights_expr, 1, 90),
        ("accommodation", "start_date", date(1995, 6, 15), day(0)),
        ("accommodation", nights_expr, 1, 90),
        ("service_accommodation", "cnt", 1, 5),
    ]
    for table, expr, low, high in ranges:
        bounds_df = dataset.generate_rows(table, 300_000, tables).selectExpr(
            f"min({expr})", f"max({expr})"
        )
        assert to_tuples(bounds_df) == [(low, high)], (table, expr)
    assert {
        row["name"] for row in to_records(dataset.generate_rows("service", 500, tables))
    } == set(vocabulary.SERVICE_NAMES)
    cards = to_records(dataset.generate_rows("client_registration_card", 1000, tables))
    assert (
        min(len({card[column] for card in cards}) for column in ("full_name", "phone"))
        > 990
    )
    assert 440 < sum(card["gender"] == "Male" for card in cards) < 560


GUESTS = [
    (1, None, None, "Male", None),
    (2, None, None, "Female", None),
    (4, None, None, None, None),
]


def test_guests_are_distributed_uniformly_across_eligible_rooms(spark, make_source):
    room_types = {1: "Female", 2: "Mixed", 3: "Male", 4: "Male", 5: "mixed", 6: None}
    source = make_source(
        client_registration_card=GUESTS,
        rooms=[(n, kind, 1, 1, 1) for n, kind in room_types.items()],
    )
    stay_counts = to_multiset(
        dataset.gen_accommodations(spark, source, count=18_000).select(
            "client_id", "room_id"
        )
    )
    expected = {
        (1, 2): 2000,
        (1, 3): 2000,
        (1, 4): 2000,
        (2, 1): 3000,
        (2, 2): 3000,
        (4, 2): 6000,
    }
    assert dict(stay_counts) == pytest.approx(expected, rel=0.08)


def test_reservations_skip_only_draws_without_eligible_seat(spark, make_source):
    source = make_source(
        client_registration_card=GUESTS,
        rooms=[(1, "Male", 1, 1, 1)],
        seat=[(8, 1), (9, 2)],
    )
    booking_counts = to_multiset(
        dataset.gen_reservations(spark, source, count=3000).select(
            "client_id", "seat_id"
        )
    )
    assert dict(booking_counts) == pytest.approx({(1, 8): 1000}, rel=0.1)


def test_generated_rows_depend_on_seed_not_input_partitioning(
    spark, odd, many_partitions
):
    tables = open_tables(spark, odd)
    shuffled_tables = Tables(
        lambda name: tables[name].repartition(5).sortWithinPartitions(rand(2))
    )

    def check(name):
        baseline = to_multiset(dataset.generate_rows(name, 300, tables, seed=1))
        assert baseline == to_multiset(
            dataset.generate_rows(name, 300, shuffled_tables, seed=1)
        ), name
        assert baseline != to_multiset(
            dataset.generate_rows(name, 300, tables, seed=2)
        ), name

    parallel_map(spark, dataset.GENERATED_TABLES, check)


def test_dataset_defaults_to_source_row_counts(spark, on_each_source):
    def check(source):
        report = {
            name: counts
            for name, *counts in to_tuples(dataset.gen_dataset(spark, source))
        }
        assert report.keys() == MUTABLE_SPECS.keys()
        for name, (requested, stored, violations) in report.items():
            assert (requested, violations) == (
                None if name == "seat" else len(read_source_rows(source, name)),
                0,
            ), name
            assert stored == requested or name in (
                "seat",
                "service_accommodation",
            ), name

    on_each_source(check)


def test_incrementally_generated_dataset_passes_all_audits(spark, odd, target):
    counts = dict.fromkeys(dataset.GENERATED_TABLES, 40) | {"hostel": 3}
    for _ in range(2):
        dataset.gen_dataset(spark, odd, target, counts)
    tables = open_tables(spark, target)
    for name in set(counts) - {"service_accommodation"}:
        keys_df = (
            tables[name].select(*MUTABLE_SPECS[name].key)
            if MUTABLE_SPECS[name].has_id
            else tables[name]
        )
        assert len(to_multiset(keys_df)) == 2 * counts[name], name
    assert (
        to_tuples(
            audit_references(spark, target).filter(
                col("null_count") + col("orphan_count") > 0
            )
        )
        == []
    )
    assert (
        to_tuples(
            audit_booking_rules(spark, target).filter(
                (col("broken") > 0) | (col("checked") == 0)
            )
        )
        == []
    )
    assert warehouse_dropped_stays(spark, target).isEmpty()


def test_write_failure_is_propagated(spark, odd, monkeypatch):
    monkeypatch.setattr(
        vocabulary, "city_name", lambda rng: raise_error("lost").cast("string")
    )
    with pytest.raises(Exception, match="lost"):
        dataset.gen_dataset(spark, odd)


def test_explicit_seat_count_is_rejected(spark, empty):
    with pytest.raises(SchemaError, match="seat"):
        dataset.gen_dataset(spark, empty, counts={"seat": 5})


def test_empty_tables_generate_no_requests(spark, empty):
    assert traffic.gen_requests(spark, empty, per_kind=5).isEmpty()


def test_generated_rows_are_also_written_to_database_destination(
    spark, make_source, target, database
):
    counts = dict.fromkeys(dataset.GENERATED_TABLES, 5)
    dataset.gen_dataset(
        spark,
        make_source(**make_minimal_tables()),
        target,
        counts,
        destination=database,
    )
    target_tables = open_tables(spark, target)
    db_tables = open_tables(spark, database)
    assert all(
        parallel_map(
            spark,
            OPERATIONAL_SPECS,
            lambda name: to_multiset(db_tables[name])
            == to_multiset(target_tables[name]),
        ).values()
    )
