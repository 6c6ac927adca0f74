"""Test splitting the operational tables by hostel. All hostels and people in these tests are fictional."""

from functools import reduce
from operator import or_

from bunkflow.operators.parallel import parallel_map
from bunkflow.plans.reports.front_desk import checkins_by_day
from bunkflow.plans.tables import sql
from bunkflow.plans.tables.splitting import read_hostel_tables, split_by_hostel
from bunkflow.sources.schemas import FOREIGN_KEYS, OPERATIONAL_SPECS
from tests.building import day, make_minimal_tables
from tests.comparing import (
    assert_matches_sql,
    to_multiset,
    to_records,
    read_source_rows,
    to_tuples,
)


def test_matches_sql(spark, on_each_source):
    on_each_source(
        lambda source: assert_matches_sql(
            split_by_hostel(spark, source), source, sql.ROWS_BY_HOSTEL_SET
        )
    )


def test_subsets_preserve_referential_integrity_and_cover_all_rows(spark, odd, target):
    split_by_hostel(spark, odd, target)

    def read_subset(hostel_id):
        return {
            name: to_records(read_hostel_tables(spark, target, hostel_id)[name])
            for name in OPERATIONAL_SPECS
        }

    subsets = parallel_map(
        spark,
        [None, *(row["id"] for row in read_source_rows(odd, "hostel"))],
        read_subset,
    )
    for name in OPERATIONAL_SPECS:
        assert reduce(
            or_, (to_multiset(tables[name]) for tables in subsets.values())
        ) == to_multiset(read_source_rows(odd, name)), name
    del subsets[None]
    for table, column, parent in FOREIGN_KEYS:
        parent_key = OPERATIONAL_SPECS[parent].key[0]
        parent_ids = {row[parent_key] for row in read_source_rows(odd, parent)}
        for tables in subsets.values():
            assert {row[column] for row in tables[table]} & parent_ids <= {
                row[parent_key] for row in tables[parent]
            }


def test_split_includes_parents_of_cross_hostel_service_but_not_their_other_children(
    spark, make_source, target
):
    tables = make_minimal_tables(
        hostel=[(1, "Torhaven", "Sleepy Otter"), (700, "Elford", "Quiet Heron")],
        rooms=[(1, "Mixed", 2, 1, 1), (2, "Male", 1, 1, 700)],
        price=[(7, 600, None, None), (8, 900, None, None)],
        service=[(1, "Bar", 7, 700), (2, "Spa", 8, 700)],
        accommodation=[(1, 1, 1, day(0), day(1))],
        service_accommodation=[(1, 1, 2), (1, 1, 2)],
    )
    for _ in range(2):
        split_by_hostel(spark, make_source(**tables), target)
    hostel_tables = read_hostel_tables(spark, target, 1)
    ids_by_table = {
        name: sorted(row[0] for row in to_tuples(hostel_tables[name]))
        for name in ("hostel", "rooms", "service", "price")
    }
    assert ids_by_table == {
        "hostel": [1, 700],
        "rooms": [1],
        "service": [1],
        "price": [7],
    }
    assert to_tuples(hostel_tables.service_lines) == [(1, 1, 2)] * 2 and to_tuples(
        checkins_by_day(spark, hostel_tables)
    ) == [(day(0), 1)]
