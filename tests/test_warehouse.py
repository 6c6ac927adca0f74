from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, raise_error

from bunkflow.defaults import HOLIDAYS, NOW
from bunkflow.plans.audits.integrity import warehouse_dropped_stays
from bunkflow.plans.warehouse import dimensions, loading, refresh, revenue, sql
from bunkflow.plans.warehouse.maintenance import (
    extend_calendar,
    merge_client_history,
    record_cancellations,
)
from bunkflow.plans.warehouse.model import WAREHOUSE_MODEL, Warehouse
from bunkflow.plans.warehouse.refresh import (
    refresh_all_facts,
    refresh_dimensions,
    refresh_stay_facts,
)
from bunkflow.sources import store
from bunkflow.sources.tables import Tables, open_tables
from tests import brute_force
from tests.building import day, make_edge_case_tables, make_minimal_tables, make_request
from tests.comparing import (
    assert_matches_sql,
    to_multiset,
    job_name,
    run_sql,
    read_source_rows,
    to_tuples,
    drop_surrogate_keys,
)


@pytest.fixture(scope="module")
def targets(tmp_path_factory, sample, odd, empty):
    """Return one warehouse directory per source, shared by tests that only load and read."""
    return {
        source: str(tmp_path_factory.mktemp("warehouse"))
        for source in (sample, odd, empty)
    }


@pytest.mark.parametrize(
    "job, query",
    [
        (loading.dim_client, sql.DIM_CLIENT),
        (loading.dim_employee, sql.DIM_EMPLOYEE),
        (loading.dim_seat, sql.DIM_SEAT),
        (loading.dim_room, sql.DIM_ROOM),
        (loading.dim_hostel, sql.DIM_HOSTEL),
        (loading.dim_comfort, sql.DIM_COMFORT),
        (loading.dim_service, sql.DIM_SERVICE),
        (loading.fact_accommodation, sql.FACT_ACCOMMODATION),
        (loading.fact_reservation, sql.FACT_RESERVATION),
        (loading.fact_service_usage, sql.FACT_SERVICE_USAGE),
        (loading.build_warehouse, sql.WAREHOUSE_SIZES),
        (revenue.close_monthly_revenue, sql.MONTHLY_LEDGER),
        (revenue.revenue_rollup, sql.REVENUE_ROLLUP),
        (revenue.revenue_by_day_type, sql.REVENUE_BY_DAY_TYPE),
    ],
    ids=job_name,
)
def test_matches_sql(spark, on_each_source, targets, job, query):
    on_each_source(
        lambda source: assert_matches_sql(
            drop_surrogate_keys(job(spark, source, targets[source])), source, query
        )
    )


def test_dim_date_matches_sql_and_known_dates(spark, empty):
    calendar_df = loading.dim_date(spark, empty)
    assert_matches_sql(calendar_df, empty, sql.DIM_DATE)
    attributes_df = calendar_df.select(
        "date_key", "day_of_week", "week_of_year", "is_holiday"
    )
    days_by_key = {key: values for key, *values in to_tuples(attributes_df)}
    assert len(days_by_key) == 11_323
    assert [days_by_key[19950101], days_by_key[20240101], days_by_key[20250101]] == [
        [7, 52, False],
        [1, 1, False],
        [3, 1, True],
    ]


@pytest.fixture(scope="module")
def odd_warehouse(spark, odd, targets):
    loading.build_warehouse(spark, odd, targets[odd])
    return Warehouse(spark, targets[odd])


def test_every_table_is_loaded_after_its_parents(odd_warehouse):
    written_at = {
        name: Path(*odd_warehouse.table(name).current_paths(), "_SUCCESS")
        .stat()
        .st_mtime
        for name in WAREHOUSE_MODEL
    }
    assert all(
        written_at[parent] < written_at[name]
        for name, table in WAREHOUSE_MODEL.items()
        for parent in table.parents
    )


def test_surrogate_and_natural_key_pairs_match_parent_tables(odd_warehouse):
    for name, table in WAREHOUSE_MODEL.items():
        for parent in table.parents:
            key_columns = WAREHOUSE_MODEL[parent].columns[:2]
            child_keys, parent_keys = (
                set(to_tuples(odd_warehouse[table_name].select(key_columns)))
                for table_name in (name, parent)
            )
            assert child_keys and child_keys <= parent_keys, (name, parent)


def test_every_stay_is_loaded_or_reported_as_dropped(spark, odd, odd_warehouse):
    loaded_df = odd_warehouse["fact_accommodation"]
    dropped_df = warehouse_dropped_stays(spark, odd)
    combined_df = loaded_df.select("accommodation_id").union(
        dropped_df.select("accommodation_id")
    )
    assert to_multiset(combined_df) == to_multiset(
        open_tables(spark, odd).stays.select("accommodation_id")
    )


def test_failed_load_stops_and_resumes_to_match_clean_load(
    spark, odd, odd_warehouse, target, monkeypatch
):
    tables = open_tables(spark, odd)
    warehouse = Warehouse(spark, target)
    original_seat_rows = dimensions.seat_rows
    repartitioned_tables = Tables(lambda name: tables[name].repartition(3))
    with monkeypatch.context() as patch, pytest.raises(Exception, match="lost"):
        error_expr = raise_error("lost").cast("string")
        patch.setattr(
            dimensions,
            "seat_rows",
            lambda *args: original_seat_rows(*args).withColumn("status", error_expr),
        )
        loading.build_warehouse(spark, repartitioned_tables, target)
    committed_paths = {
        name: warehouse.table(name).current_paths()
        for name in WAREHOUSE_MODEL
        if warehouse.table(name).exists()
    }
    assert "dim_room" in committed_paths and not {
        "dim_seat",
        "fact_accommodation",
        "fact_reservation",
    } & set(committed_paths)

    actions_df = loading.resume_warehouse_load(
        spark, repartitioned_tables, target
    ).select("table_name", "action")
    assert dict(to_tuples(actions_df)) == {
        name: "kept" if name in committed_paths else "loaded"
        for name in WAREHOUSE_MODEL
    }
    assert committed_paths == {
        name: warehouse.table(name).current_paths() for name in committed_paths
    }
    for name in WAREHOUSE_MODEL:
        assert to_multiset(warehouse[name]) == to_multiset(odd_warehouse[name]), name


def test_large_facts_are_partitioned_and_refresh_overwrites_only_affected_partitions(
    spark, make_source, target, monkeypatch
):
    monkeypatch.setattr(store, "input_bytes", lambda df: 1 << 40)
    stays = [(year, 1, 1, date(year, 1, 1), None) for year in (2001, 2013, 2025)]
    put_request = make_request(
        1, "PUT", "accommodation", {"start_date": None}, accommodation_id=2025
    )
    refresh_stay_facts(
        spark,
        make_source(
            **make_minimal_tables(accommodation=stays, api_request=[put_request])
        ),
        target,
    )
    for name in ("accommodation", "fact_accommodation"):
        paths = Warehouse(spark, target).store.table(name).current_paths()
        periods = [
            sorted(partition.name[-6:] for partition in Path(path).glob("period*"))
            for path in paths
        ]
        assert periods == [["200101", "201301", "202501"], ["202401"]], name
    stored_df = Warehouse(spark, target)["fact_accommodation"].select(
        "accommodation_id", "date_key"
    )
    assert sorted(to_tuples(stored_df)) == [
        (2001, 20010101),
        (2013, 20130101),
        (2025, 20241231),
    ]


def test_second_load_is_noop_even_if_source_changed(spark, sample, odd_warehouse):
    assert (
        loading.load_tables(
            odd_warehouse, open_tables(spark, sample), NOW + timedelta(days=9)
        )
        == set()
    )


def test_warehouse_matches_manually_computed_values(spark, make_source, target):
    tables = make_minimal_tables(
        rooms=[(1, "Mixed", 2, 1, 1), (2, "Male", 2, 1, 1), (3, "Female", 2, 1, 1)],
        seat=[(5, 1), (6, 1), (4, 2), (9, 2)],
        price=[(7, 600, day(-90), day(-60))],
        service=[(1, "Bar", 7, 1)],
        accommodation=[
            (1, 1, 1, day(10), day(20)),
            (2, 1, 1, day(30), day(31)),
            (3, 1, 3, day(50), day(51)),
        ],
        reservation=[
            (1, 9, day(10), day(11)),
            (1, 4, day(10), day(11)),
            (1, 6, day(25), day(29)),
            (1, 5, day(25), day(30)),
            (1, 5, day(25), day(30)),
        ],
        service_accommodation=[(1, 1, 2), (1, 3, 1)],
        client_registration_card=[
            (1, "Bo Guest", None, None, 1),
            (2, "Cy Absent", None, "Female", 1),
        ],
    )
    loading.build_warehouse(spark, make_source(**tables), target)
    warehouse = Warehouse(spark, target)

    def read_sorted_rows(name, *columns):
        return sorted(to_tuples(warehouse[name].select(*columns)))

    assert read_sorted_rows(
        "dim_client", "client_id", "gender", "registration_date"
    ) == [(1, None, day(10)), (2, "F", day(0))]
    assert read_sorted_rows("dim_employee", "age", "effective_date") == [(45, day(0))]
    assert read_sorted_rows("dim_room", "room_id", "type_of_gender") == [
        (1, "M"),
        (2, "M"),
        (3, "F"),
    ]
    assert read_sorted_rows(
        "fact_accommodation",
        "accommodation_id",
        "seat_id",
        "total_cost",
        "resolved_service_cost",
    ) == [
        (1, 4, 1014, 1200),
        (2, 5, 1000, 0),
    ]
    assert read_sorted_rows(
        "fact_service_usage", "accommodation_id", "date_key", "total_price"
    ) == [(1, 20250625, 1200)]
    conversion_flags = read_sorted_rows(
        "fact_reservation", "seat_id", "is_converted_to_accommodation"
    )
    assert conversion_flags == [(4, True), (5, True), (5, True), (6, False), (9, True)]

    warehouse.table("dim_seat").replace(
        warehouse["dim_seat"].filter(col("seat_id") != 5)
    )
    dangling_df = (
        loading.check_keys(warehouse)
        .filter(col("dangling_keys") > 0)
        .select("table_name", "dangling_keys")
    )
    assert dict(to_tuples(dangling_df)) == {
        "fact_accommodation": 1,
        "fact_reservation": 2,
    }


def test_client_versions_match_sql_and_have_unique_keys(spark, on_each_source):
    def check(source):
        versions_df = merge_client_history(spark, source)
        assert_matches_sql(
            drop_surrogate_keys(versions_df), source, sql.CLIENT_VERSIONS
        )
        assert set(to_multiset(versions_df.select("client_key")).values()) <= {1}

    on_each_source(check)


def test_incremental_and_repeated_client_history_merges_preserve_keys(
    spark, odd, target
):
    tables = open_tables(spark, odd)
    is_before_cutoff = col("sent_at") < date(2025, 6, 18)
    keys = set(
        to_tuples(
            loading.dim_client(spark, odd, target).select(
                "client_key", "client_id", "effective_date"
            )
        )
    )
    for batch_filter in (is_before_cutoff, ~is_before_cutoff, lit(True)):
        versions_df = merge_client_history(
            spark,
            tables.replacing(api_request=tables.requests.filter(batch_filter)),
            target,
        )
        previous_keys, keys = keys, set(
            to_tuples(versions_df.select("client_key", "client_id", "effective_date"))
        )
        assert previous_keys <= keys
    assert previous_keys == keys and len({key for key, *_ in keys}) == len(keys)
    assert_matches_sql(drop_surrogate_keys(versions_df), odd, sql.CLIENT_VERSIONS)


def test_late_arriving_phone_change_is_merged_in_event_time_order(
    spark, make_source, target
):
    def merge_phone_changes(*changes):
        requests = [
            make_request(
                n,
                "PUT",
                "client_registration_card",
                {"phone": phone},
                24 * n,
                client_id=1,
            )
            for n, phone in changes
        ]
        source = make_source(
            client_registration_card=[(1, None, "a", None, None)], api_request=requests
        )
        return sorted(
            to_tuples(
                merge_client_history(spark, source, target).drop(
                    "client_key", "client_id"
                )
            )
        )

    assert merge_phone_changes((2, "a"), (3, "c")) == [
        (1, "a", False, day(0), day(3)),
        (2, "c", True, day(3), None),
    ]
    assert merge_phone_changes((1, "b")) == [
        (1, "a", False, day(0), day(1)),
        (2, "b", False, day(1), day(2)),
        (3, "a", False, day(2), day(3)),
        (4, "c", True, day(3), None),
    ]


def test_version_made_redundant_by_late_change_is_retired_and_keeps_its_key(
    spark, make_source, target
):
    def merge_phone_change(hour, phone):
        requests = [
            make_request(
                hour,
                "PUT",
                "client_registration_card",
                {"phone": phone},
                hour,
                client_id=1,
            )
        ]
        source = make_source(
            client_registration_card=[(1, None, "a", None, None)], api_request=requests
        )
        return {
            key: tuple(values)
            for key, _, *values in to_tuples(
                merge_client_history(spark, source, target)
            )
        }

    initial_versions = merge_phone_change(48, "b")
    assert sorted(merge_phone_change(24, "b").values()) == [
        (1, "a", False, day(0), day(1)),
        (2, "b", True, day(1), None),
    ]
    stored_df = Warehouse(spark, target)["dim_client"]
    assert sorted(flag for (flag,) in to_tuples(stored_df.select("current_flag"))) == [
        False,
        False,
        True,
    ]
    final_versions = merge_phone_change(25, "c")
    assert sorted(final_versions[key][:2] for key in initial_versions) == [
        (1, "a"),
        (3, "b"),
    ]


def test_stay_fact_refresh_matches_full_reload_and_preserves_keys(
    spark, on_each_source
):
    def check(source):
        warehouse = Warehouse(spark)
        loaded_df = loading.fact_accommodation(spark, source, warehouse.store.folder)
        changes_df = refresh_stay_facts(spark, source, warehouse.store.folder)
        assert_matches_sql(
            drop_surrogate_keys(changes_df), source, sql.STAY_FACT_CHANGES
        )
        assert refresh_stay_facts(spark, source, warehouse.store.folder).isEmpty()
        refreshed_df = warehouse["fact_accommodation"]
        assert_matches_sql(
            drop_surrogate_keys(refreshed_df), source, sql.REFRESHED_STAY_FACT
        )

        keys_before, reported_keys, keys_after = (
            dict(to_tuples(df.select("accommodation_id", "accommodation_key")))
            for df in (loaded_df, changes_df, refreshed_df)
        )
        all_keys = {**keys_after, **keys_before}
        assert (
            keys_after.items() <= all_keys.items()
            and reported_keys.items() <= all_keys.items()
        )
        assert len(set(all_keys.values())) == len(all_keys)

    on_each_source(check)


def test_refresh_all_facts_matches_full_reload_without_dangling_keys(
    spark, on_each_source
):
    def check(source):
        warehouse = Warehouse(spark)

        def read_facts_by_key():
            return {
                fact: {key: values for key, *values in to_tuples(warehouse[fact])}
                for fact in sql.REFRESHED_FACTS
            }

        loading.load_tables(warehouse, open_tables(spark, source), NOW)
        facts_before = read_facts_by_key()
        reported_counts = {
            fact: counts
            for fact, *counts in to_tuples(
                refresh_all_facts(spark, source, warehouse.store.folder)
            )
        }
        for fact, new_rows in read_facts_by_key().items():
            old_rows = facts_before[fact]
            assert_matches_sql(
                drop_surrogate_keys(warehouse[fact]).drop("cancelled_at"),
                source,
                sql.REFRESHED_FACTS[fact],
            )
            updated_count = sum(
                old_rows[key] != new_rows[key]
                for key in old_rows.keys() & new_rows.keys()
            )
            assert reported_counts[fact] == [
                len(new_rows.keys() - old_rows.keys()),
                updated_count,
                len(old_rows.keys() - new_rows.keys()),
            ], fact
        has_key_violations = (col("dangling_keys") > 0) | (
            col("distinct_keys") < col("row_count")
        )
        assert loading.check_keys(warehouse).filter(has_key_violations).isEmpty()
        rerun_df = refresh_all_facts(spark, source, warehouse.store.folder)
        assert set(to_tuples(rerun_df.drop("table_name"))) == {(0, 0, 0)}

    on_each_source(check)


def test_dimension_refresh_upserts_rows_and_preserves_keys_and_dates(
    spark, make_source, target
):
    requests = [
        make_request(
            1, "POST", "hostel", {"name": "Quiet Heron", "city": "Elford"}, hostel_id=2
        ),
        make_request(
            2,
            "POST",
            "rooms",
            {"number_of_seats": 1},
            room_id=2,
            hostel_id=2,
            comfort_id=1,
        ),
        make_request(3, "POST", "seat", {}, seat_id=7, room_id=2),
        make_request(
            4,
            "POST",
            "client_registration_card",
            {"full_name": "Di New"},
            client_id=2,
            employee_id=1,
        ),
        make_request(
            5,
            "POST",
            "accommodation",
            {"start_date": "2025-06-20"},
            accommodation_id=9,
            client_id=2,
            room_id=2,
        ),
        make_request(6, "PUT", "hostel", {"name": "Merry Otter"}, hostel_id=1),
        make_request(
            7, "PUT", "client_registration_card", {"phone": None}, client_id=1
        ),
        make_request(8, "DELETE", "seat", seat_id=6),
    ]
    source = make_source(
        **make_minimal_tables(
            api_request=requests, reservation=[(1, 5, day(1), day(3))]
        )
    )
    warehouse = Warehouse(spark, target)
    next_day = NOW + timedelta(days=1)
    loading.build_warehouse(spark, source, target)
    (hostel_key,), (client_row,) = to_tuples(
        warehouse["dim_hostel"].select("hostel_key")
    ), to_tuples(warehouse["dim_client"])

    changed_df = refresh_dimensions(spark, source, target, next_day).filter(
        col("inserted") + col("updated") > 0
    )
    assert to_multiset(changed_df) == to_multiset(
        [
            ("dim_client", 1, 0),
            ("dim_hostel", 1, 1),
            ("dim_room", 1, 0),
            ("dim_seat", 1, 1),
        ]
    )
    assert (*hostel_key, 1, "Merry Otter", "Torhaven", True, day(0), None) in to_tuples(
        warehouse["dim_hostel"]
    )
    assert client_row in to_tuples(warehouse["dim_client"])
    assert dict(to_tuples(warehouse["dim_seat"].select("seat_id", "status"))) == {
        5: "busy",
        6: "free",
        7: "free",
    }
    assert (
        refresh_dimensions(spark, source, target, next_day)
        .filter(col("inserted") + col("updated") > 0)
        .isEmpty()
    )
    assert to_tuples(
        refresh_stay_facts(spark, source, target).select("change_type", "seat_id")
    ) == [("inserted", 7)]


def test_refreshed_dimensions_contain_all_rows_of_full_reload(
    spark, odd, after_the_log, target
):
    updated_source = after_the_log(
        "client_registration_card", "employee", "hostel", "rooms", "seat", "service"
    )
    preserved_columns = ["effective_date", "registration_date"]
    for name, *_ in to_tuples(refresh_dimensions(spark, odd, target)):
        stored_df = Warehouse(spark, target)[name]
        assert set(
            to_multiset(stored_df.select(WAREHOUSE_MODEL[name].key)).values()
        ) == {1}, name
        actual_df = (
            stored_df.select("client_id")
            if name == "dim_client"
            else drop_surrogate_keys(stored_df).drop(*preserved_columns)
        )
        assert to_multiset(
            run_sql(updated_source, sql.WAREHOUSE_TABLES[name]).select(
                actual_df.columns
            )
        ) <= to_multiset(actual_df), name


@pytest.mark.parametrize("order", [1, -1])
def test_dimension_refresh_preserves_changes_from_earlier_batches(
    spark, make_source, target, order
):
    batches = [
        [
            make_request(
                1, "PUT", "hostel", {"name": "Merry Otter"}, hour=2, hostel_id=1
            )
        ],
        [make_request(2, "PUT", "employee", {"full_name": "Ada Late"}, employee_id=1)],
    ]
    for requests in batches[::order]:
        refresh_dimensions(
            spark, make_source(**make_minimal_tables(api_request=requests)), target
        )
    warehouse = Warehouse(spark, target)
    names_df = (
        warehouse["dim_hostel"]
        .select("name")
        .union(warehouse["dim_employee"].select("full_name"))
    )
    assert to_multiset(names_df) == to_multiset([("Merry Otter",), ("Ada Late",)])


def test_refresh_recomputes_only_newly_changed_and_pending_stays(
    spark, make_source, target, monkeypatch
):
    stays = [(n, 1, 1, day(0), day(3)) for n in (1, 2, 3)]
    recomputed_ids = []
    requests = [
        make_request(
            1, "PUT", "accommodation", {"start_date": None}, accommodation_id=1
        ),
        make_request(
            2, "POST", "accommodation", {}, accommodation_id=9, client_id=2, room_id=1
        ),
        make_request(
            3, "POST", "client_registration_card", {}, client_id=2, employee_id=1
        ),
        make_request(4, "DELETE", "accommodation", accommodation_id=3),
        make_request(
            5, "PUT", "accommodation", {"start_date": None}, accommodation_id=2
        ),
    ]

    def spy_on_stay_rows(tables, warehouse, original_stay_rows=refresh.stay_rows):
        recomputed_ids.append({row[0] for row in to_tuples(tables.stays)})
        return original_stay_rows(tables, warehouse)

    monkeypatch.setattr(refresh, "stay_rows", spy_on_stay_rows)
    refresh_stay_facts(
        spark,
        make_source(
            **make_minimal_tables(accommodation=stays, api_request=requests[:2])
        ),
        target,
    )
    source = make_source(
        **make_minimal_tables(accommodation=stays, api_request=requests)
    )
    refresh_dimensions(spark, source, target)
    changes_df = refresh_stay_facts(spark, source, target).select(
        "accommodation_id", "change_type"
    )
    assert (recomputed_ids, dict(to_tuples(changes_df))) == (
        [{1, 9}, {2, 9}],
        {2: "updated", 3: "deleted", 9: "inserted"},
    )


def test_out_of_order_cancellations_match_sequential_replay(
    spark, odd, target, make_source
):
    tables = open_tables(spark, odd)
    requests = read_source_rows(odd, "api_request")
    key_columns = ["reservation_key", "client_id", "seat_id", "end_date_key"]
    keys = initial_keys = set(
        to_tuples(loading.fact_reservation(spark, odd, target).select(key_columns))
    )
    for batch_filter in ("request_id > 4000", "request_id < 6000"):
        fact_df = record_cancellations(
            spark,
            tables.replacing(api_request=tables.requests.filter(batch_filter)),
            target,
        )
        previous_keys, keys = keys, set(to_tuples(fact_df.select(key_columns)))
        assert (
            previous_keys <= keys and len({key for key, *_ in keys}) == fact_df.count()
        )
    assert initial_keys < keys

    reservations = brute_force.replay_reservations(
        read_source_rows(odd, "reservation"), requests
    )
    expected = to_multiset([])
    for cancellation_time in {cancelled_at for *_, cancelled_at in reservations}:
        source = make_source(
            **make_edge_case_tables()
            | {
                "reservation": [
                    row[:4] for row in reservations if row[4] == cancellation_time
                ]
            }
        )
        rows = to_tuples(
            run_sql(source, sql.FACT_RESERVATION).drop_columns(
                ["date_key", "is_cancelled"]
            )
        )
        expected.update(
            (*row[:-1], cancellation_time is not None, cancellation_time, row[-1])
            for row in rows
        )
    assert (
        to_multiset(fact_df.drop("reservation_key")) == expected
        and not fact_df.filter(col("is_cancelled")).isEmpty()
    )


def test_stays_outside_the_calendar_are_reported_until_it_is_extended(
    spark, make_source, target
):
    new_year = date(2026, 1, 1)
    distant_past = date(1582, 10, 10)
    stays = [
        (n, 1, 1, start, None)
        for n, start in enumerate([day(0), day(1), day(-3), new_year, None])
    ]
    source = make_source(
        **make_minimal_tables(
            accommodation=stays, reservation=[(9, 9, day(0), distant_past)]
        )
    )

    def get_day_type_counts():
        return to_multiset(
            revenue.revenue_by_day_type(spark, source, target).select(
                "year", "day_type", "days", "stay_count"
            )
        )

    unchanged_rows = [
        (2025, day_type, days, 1)
        for day_type, days in (("weekend", 102), ("workday", 253), ("holiday", 10))
    ]
    unchanged_rows.append((None, "undated", None, 1))
    assert get_day_type_counts() == to_multiset(
        [*unchanged_rows, (2026, "outside_calendar", None, 1)]
    )

    holidays = [*HOLIDAYS, new_year, date(2000, 1, 1)]
    date_table = Warehouse(spark, target).table("dim_date")
    calendar_df = extend_calendar(spark, source, target, holidays=holidays)
    stats_df = calendar_df.agg(
        F.min("date_key"), F.max("date_key"), count("*"), count_if("is_holiday")
    )
    assert to_tuples(stats_df) == [
        (15821010, 20260101, (new_year - distant_past).days + 1, 12)
    ]
    assert get_day_type_counts() == to_multiset(
        [*unchanged_rows, (2026, "holiday", 1, 1)]
    )
    paths_before = date_table.current_paths()
    assert (
        extend_calendar(spark, make_source(), target, day(0), day(1), holidays).count()
        == calendar_df.count()
    )
    assert date_table.current_paths() == paths_before
