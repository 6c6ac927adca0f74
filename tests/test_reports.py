import json
from datetime import date, datetime
from pathlib import Path

import pytest

from bunkflow.plans.reports import front_desk, sql
from bunkflow.plans.reports.front_desk import export_reports
from tests.building import day, make_minimal_tables
from tests.comparing import assert_matches_sql, to_multiset, job_name, to_tuples


@pytest.mark.parametrize(
    "job, query",
    [
        (front_desk.stay_details, sql.STAY_DETAILS),
        (front_desk.client_stays, sql.CLIENT_STAYS),
        (front_desk.client_reservations, sql.CLIENT_RESERVATIONS),
        (front_desk.current_residence, sql.CURRENT_STAYS),
        (front_desk.current_residents, sql.CURRENT_RESIDENTS),
        (front_desk.stays_by_comfort, sql.STAYS_BY_COMFORT),
        (front_desk.checkins_by_day, sql.CHECKINS_BY_DAY),
        (front_desk.clients_by_gender, sql.CLIENTS_BY_GENDER),
        (front_desk.clients_per_employee, sql.CLIENTS_PER_EMPLOYEE),
        (front_desk.reservations_last_month, sql.RESERVATIONS_LAST_MONTH),
        (front_desk.reservations_per_client, sql.RESERVATIONS_PER_CLIENT),
        (export_reports, sql.REPORT_SIZES),
    ],
    ids=job_name,
)
def test_matches_sql(spark, on_each_source, job, query):
    on_each_source(lambda source: assert_matches_sql(job(spark, source), source, query))


def test_stay_details_accepts_ids_as_list_or_dataframe(spark, make_source):
    source = make_source(
        **make_minimal_tables(
            accommodation=[(1, 1, 1, day(0), day(1)), (2, 1, 1, None, None)]
        )
    )
    expected = [
        (
            2,
            "Bo Guest",
            "+999 100 200 3000",
            "Ada Desk",
            1,
            "Mixed",
            2,
            "Basic",
            1000,
            None,
            None,
        )
    ]
    assert to_tuples(front_desk.stay_details(spark, source, [2, 2, 3])) == expected
    assert (
        to_tuples(front_desk.stay_details(spark, source, spark.range(2, 4))) == expected
    )


def test_current_residence_includes_future_stays_and_excludes_stays_ending_today(
    spark, make_source
):
    source = make_source(
        accommodation=[(1, 1, 1, day(-3), day(0)), (2, 1, 1, day(300), day(301))]
    )
    assert to_tuples(
        front_desk.current_residence(spark, source).select("accommodation_id")
    ) == [(2,)]


def test_last_month_cutoff_is_clamped_to_end_of_february(spark, make_source):
    source = make_source(
        reservation=[(1, 1, date(2025, 2, 27), None), (2, 1, date(2025, 2, 28), None)]
    )
    recent_df = front_desk.reservations_last_month(
        spark, source, now=datetime(2025, 3, 31, 9)
    )
    assert to_tuples(recent_df.select("client_id")) == [(2,)]


def test_clients_per_employee_groups_employees_with_same_name(spark, make_source):
    cards = [(n, None, None, None, 1 + n % 2) for n in range(5)]
    employees = [(1, "Ada", None), (2, "Ada", None), (3, "Idle", None)]
    source = make_source(employee=employees, client_registration_card=cards)
    assert to_tuples(front_desk.clients_per_employee(spark, source)) == [("Ada", 5)]


def test_gender_column_is_truncated_to_ten_characters_for_comparison(
    spark, make_source
):
    source = make_source(
        client_registration_card=[(1, None, None, "Undisclosed", None)]
    )
    assert front_desk.clients_by_gender(spark, source, "Undisclose").count() == 1
    assert front_desk.clients_by_gender(spark, source, "Undisclosed").count() == 0


def test_export_preserves_order_and_nulls_and_overwrites_previous_files(
    spark, sample, odd, target, many_partitions
):
    def read_export(name):
        part_files = sorted(Path(target, name).rglob("part-*"))
        return [
            json.loads(line)
            for part_file in part_files
            for line in part_file.read_bytes().splitlines()
        ]

    export_reports(spark, sample, target)
    export_reports(spark, odd, target, gender="Male")

    days = [row["day"] for row in read_export("checkins_by_day")]
    assert days == [None, *sorted(days[1:])] and "2025-06-15" in days
    for name, measure in (
        ("clients_per_employee", "count_clients"),
        ("reservations_per_client", "reservations_count"),
    ):
        counts = [row[measure] for row in read_export(name)]
        assert counts == sorted(counts, reverse=True)
    assert to_multiset(read_export("clients_by_gender")) == to_multiset(
        front_desk.clients_by_gender(spark, odd, "Male")
    )
    assert spark.read.json(f"{target}/clients_by_gender").count() == len(
        read_export("clients_by_gender")
    )
