import json
from datetime import date, datetime

import pytest

from bunkflow.functions import dates, text
from bunkflow.functions.draws import RandomColumnGenerator
from bunkflow.functions.payloads import parse_json_object, strict_cast_variant
from bunkflow.operators.picks import create_draws
from tests.building import day
from tests.comparing import to_multiset, to_tuples


def evaluate(spark, schema, rows, expression):
    return [
        value
        for (value,) in to_tuples(
            spark.createDataFrame(rows, schema).select(expression)
        )
    ]


def test_period_ending_today_is_inactive_after_midnight(spark):
    periods = [(day(-14), day(0)), (day(0), day(1)), (day(1), day(2)), (None, day(5))]
    schema = "start_date date, end_date date"
    assert evaluate(
        spark, schema, periods, dates.is_active_at(datetime(2025, 6, 15, 12))
    ) == [False, True, False, None]
    assert evaluate(
        spark, schema, periods, dates.is_active_at(datetime(2025, 6, 15))
    ) == [True, True, False, None]


def test_truncate_to_hour_ignores_session_time_zone_dst_gap(spark, configure):
    configure({"spark.sql.session.timeZone": "Europe/Berlin"})
    df = spark.range(1).select(
        dates.timestamp_ntz_literal(datetime(2025, 3, 30, 2, 59, 59)).alias("sent_at")
    )
    assert to_tuples(df.select(dates.truncate_to_hour("sent_at"))) == [
        (datetime(2025, 3, 30, 2),)
    ]


def test_text_is_truncated_by_code_points(spark):
    assert evaluate(
        spark,
        "name string",
        [("🛏🛏🛏",), ("ëe",), (None,)],
        text.truncate_column("name", 2),
    ) == [
        "🛏🛏",
        "ë",
        None,
    ]


def test_normalize_phone_strips_extension(spark):
    # Synthetic phone numbers.
    expected = {
        "+999 (12) 34-56": "999123456",
        "9991234X5\n6": "9991234",
        "999123x4567": None,
        "٩٩٩١٢٣٤": None,
    }
    assert evaluate(
        spark, "phone string", zip(expected), text.normalize_phone("phone")
    ) == list(expected.values())


def test_normalize_name_changes_only_case_and_spaces(spark):
    expected = {"  ÅSA   Berg ": "åsa berg", "a\t\tb": "a\t\tb", "   ": None}
    assert evaluate(
        spark, "name string", zip(expected), text.normalize_name("name")
    ) == list(expected.values())


def test_payload_parser_accepts_only_single_json_objects(spark):
    # Synthetic malformed payloads: every prefix of a valid payload, plus that payload with trailing text.
    valid = '{"a": "x\\"}", "b": [1, {"c": null}], "a": 2}'
    suffixes = [
        " ",
        "x",
        "}",
        "]",
        ",",
        ",{}",
        "{}",
        ',{"_checksum":1}]',
        ',{"_checksum":"1"}]',
        "//",
    ]
    edge_cases = [
        "null",
        "1",
        '"{}"',
        "[{}]",
        "{'a': 1}",
        '{"a": 01}',
        '{"a": 1,}',
        '{"b": "\n"}',
        '{"b": "\\q"}',
        " {}\n",
    ]
    edge_cases += [
        '{"_checksum": [1]}',
        '{"b": {"c": 1, "c": 2}}',
        '{"a": 1e999}',
        '{"a": {"c": 1, "c": 2}}',
    ]
    payloads = (
        [valid[:length] for length in range(len(valid) + 1)]
        + [valid + suffix for suffix in suffixes]
        + edge_cases
    )

    def is_json_object(payload):
        try:
            return isinstance(json.loads(payload), dict)
        except ValueError:
            return False

    accepted = evaluate(
        spark,
        "payload string",
        zip(payloads),
        parse_json_object("payload", ["a"]).isNotNull(),
    )
    assert dict(zip(payloads, accepted)) == {
        payload: is_json_object(payload) for payload in payloads
    }


@pytest.mark.parametrize(
    "data_type, expected",
    [
        (
            "int",
            {
                "-7": -7,
                "2147483647": 2**31 - 1,
                "2147483648": None,
                "1.0": None,
                "1e1": None,
                '"1"': None,
            },
        ),
        (
            "string",
            {
                '" a "': " a ",
                '""': "",
                "1": None,
                "true": None,
                "null": None,
                '["a"]': None,
            },
        ),
        (
            "date",
            {
                '"2024-02-29"': date(2024, 2, 29),
                '"2025-02-29"': None,
                '"2025-6-1"': None,
                '"2025-06-01\\n"': None,
                '"2025-06-01T00:00"': None,
                '"0000-01-01"': None,
            },
        ),
    ],
)
def test_payload_values_are_not_coerced(spark, data_type, expected):
    payloads = [(f'{{"a": {raw_value}}}',) for raw_value in expected]
    cast_expr = strict_cast_variant(parse_json_object("payload", ["a"])["a"], data_type)
    assert evaluate(spark, "payload string", payloads, cast_expr) == list(
        expected.values()
    )


def test_random_columns_are_uniform_and_independent(spark):
    rng = RandomColumnGenerator(seed=3, topic="test")
    pair_counts = to_multiset(
        create_draws(spark, 48_000).select(
            rng.between("a", 1, 8), rng.between("b", -1, 4)
        )
    )
    assert set(pair_counts) == {(a, b) for a in range(1, 9) for b in range(-1, 5)}
    assert all(870 < count < 1130 for count in pair_counts.values())
