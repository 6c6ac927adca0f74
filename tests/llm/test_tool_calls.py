"""Tests for tool call linking and validation. All conversations, tools and calls are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import array_contains, col, lit, parse_json

from bunkflow.llm import tool_calls
from bunkflow.llm.tool_calls import link_tool_calls, find_schema_violations
from bunkflow.operators import skew
from tests.comparing import to_records, to_tuples
from tests.llm.corpus import create_df, uses_python_udf, with_conflicting_columns

CALL_SCHEMA = "conv_id bigint, turn bigint, call_id string, name string, arguments string, depends_on array<string>"
RESULT_SCHEMA = "conv_id bigint, turn bigint, call_id string, content string"

BOOKING_JSON_SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": "string", "minLength": 2, "maxLength": 5},
        "class": {"enum": ["basic", 2, None]},
        "note": {"type": ["string", "null"]},
        "v": {"const": {"a": 1, "b": [True]}},
        "guests": {
            "type": "array",
            "maxItems": 2,
            "items": {
                "required": ["age"],
                "properties": {"age": {"type": "integer", "exclusiveMinimum": 0}},
            },
        },
    },
}


def run_link_tool_calls(spark, calls, results):
    tools = [
        ("book", json.dumps(BOOKING_JSON_SCHEMA)),
        ("book", "{broken"),
        ("free", None),
        (None, "{}"),
    ]
    inputs = (
        (calls, CALL_SCHEMA),
        (results, RESULT_SCHEMA),
        (tools, "name string, parameters string"),
    )
    return link_tool_calls(
        *(
            with_conflicting_columns(create_df(spark, rows, schema))
            for rows, schema in inputs
        )
    )


def test_validates_nested_arguments(spark):
    cases = {
        '{"city": "Oslo", "class": null, "note": null, "guests": [{"age": 3.0}], "v": {"b": [true], "a": 1}}': [],
        '{"city": "🛏🛏", "class": 2, "guests": [7, {"age": 1, "more": 1}]}': [],
        "{}": ["$.city: required"],
        "[]": ["$: type"],
        "null": ["$: type"],
        '{"city": null, "note": 1}': ["$.city: type", "$.note: type"],
        '{"city": "x", "class": "2", "v": {}}': [
            "$.city: minLength",
            "$.class: enum",
            "$.v: const",
        ],
        '{"city": 1234567, "City": "Oslo"}': ["$.City: not allowed", "$.city: type"],
        '{"city": "Oslo", "guests": [{"age": 0}, {"age": "3"}, {}, {"age": 1.5}]}': [
            "$.guests: maxItems",
            "$.guests[0].age: exclusiveMinimum",
            "$.guests[1].age: type",
            "$.guests[2].age: required",
            "$.guests[3].age: type",
        ],
    }
    violations = find_schema_violations(
        parse_json("value"), parse_json(lit(json.dumps(BOOKING_JSON_SCHEMA)))
    )
    result_df = create_df(spark, [(value,) for value in cases], "value string").select(
        "value", violations.alias("found")
    )
    assert {row["value"]: row["found"] for row in to_records(result_df)} == cases


@pytest.fixture(scope="module")
def linked(spark) -> dict[tuple, dict]:
    calls = [
        (1, 1, "late", "free", None, ["first", None, "first"]),
        (
            1,
            2,
            "first",
            "book",
            ' { "guests":[{"age":2.50e0}],\n"city" : "\\u00c5s" } ',
            None,
        ),
        (
            1,
            2,
            "first",
            "book",
            ' { "guests":[{"age":2.50e0}],\n"city" : "\\u00c5s" } ',
            None,
        ),
        (
            1,
            3,
            "twice",
            "free",
            '{"b":{"z":1.10,"a":null},"a":"' + "x" * 300_000 + '"}',
            [],
        ),
        (1, 4, "twice", "book", "{}", []),
        (1, 5, "lost", "gone", '{"a":1,"a":2}', ["nowhere"]),
        (2, 1, "first", None, "", ["loop"]),
        (2, 2, "loop", "free", "{}", ["first"]),
        (2, 3, "behind", "free", "{}", ["loop", "self"]),
        (2, 4, "self", "free", "{}", ["self"]),
        (2, 5, None, "free", "{}", None),
        (None, None, "first", "free", "{} trailing", None),
    ]
    results = [
        (conv_id, 9, call_id, None)
        for conv_id, _, call_id, *_ in calls
        if call_id != "lost"
    ]
    results += [(1, 0, "twice", "early"), (1, 0, "orphan", '"quoted"\n')]
    linked_df = run_link_tool_calls(spark, calls, results)
    assert not uses_python_udf(linked_df)
    return {(row["conv_id"], row["position"]): row for row in to_records(linked_df)}


def test_reports_faults_and_sorts_calls_topologically(linked):
    assert {key: (row["call_id"], row["faults"]) for key, row in linked.items()} == {
        (1, 0): ("orphan", ["no_call"]),
        (1, 1): ("first", ["invalid_arguments"]),
        (1, 2): ("late", []),
        (1, 3): ("twice", ["repeated_call", "repeated_result", "result_before_call"]),
        (1, 4): (
            "lost",
            ["no_result", "unknown_dependency", "unknown_tool", "malformed_arguments"],
        ),
        (2, 0): ("first", ["cycle", "unknown_tool", "malformed_arguments"]),
        (2, 1): ("loop", ["cycle"]),
        (2, 2): ("behind", ["cycle"]),
        (2, 3): ("self", ["cycle"]),
        (2, 4): (None, ["no_id", "no_result"]),
        (2, 5): (None, ["no_id", "no_call"]),
        (None, 0): ("first", ["malformed_arguments"]),
    }
    assert [key for key, row in linked.items() if row["valid"]] == [(1, 2)]


def test_exchanges_are_canonical_json(linked):
    for row in linked.values():
        parsed = json.loads(row["exchange"])
        assert row["exchange"] == json.dumps(
            parsed, sort_keys=True, separators=(",", ":"), ensure_ascii=False
        )
    assert json.loads(linked[1, 1]["exchange"])["arguments"] == {
        "city": "Ås",
        "guests": [{"age": 2.5}],
    }
    assert json.loads(linked[1, 4]["exchange"])["arguments"] == '{"a":1,"a":2}'
    assert (
        linked[1, 2]["exchange"]
        == '{"arguments":{},"depends_on":["first"],"id":"late","name":"free","result":null}'
    )


@pytest.fixture
def passes(monkeypatch, many_partitions) -> list:
    """Record each pass over the dependencies. Split conversations as hot keys and treat all subgraphs as large."""
    monkeypatch.setattr(tool_calls, "DEPENDENCIES_PER_ROW", 0)
    recorded_states = []
    original_fn = tool_calls._shortened
    monkeypatch.setattr(
        tool_calls,
        "_shortened",
        lambda state: recorded_states.append(state) or original_fn(state),
    )
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 50)
    return recorded_states


def test_sorts_long_shuffled_conversation_in_few_passes(spark, passes):
    rng, levels, deps = random.Random(8), {}, {}
    for n in range(400):
        deps[n] = [
            m for m in ([n - 1], [n - 1], [n - 2], [n - 1, n - 2])[n % 4] if m >= 0
        ]
        levels[n] = max((levels[m] + 1 for m in deps[n]), default=0)
    # Log the first call last and the second call first, so the whole conversation must be sorted as one subgraph.
    turns = [399, 0, *rng.sample(range(1, 399), 398)]
    calls = [(1, turns[n], str(n), "free", "{}", list(map(str, deps[n]))) for n in deps]

    actual = sorted(
        to_tuples(run_link_tool_calls(spark, calls, []).select("position", "call_id"))
    )
    assert actual == list(
        enumerate(map(str, sorted(deps, key=lambda n: (levels[n], turns[n]))))
    )
    assert len(passes) <= 12


def test_preserves_order_of_long_nearly_sorted_conversation(spark, passes):
    deps = {n: [n - 2, n - 3] for n in range(3, 5000)} | {
        0: [],
        1: [],
        2: [],
        4000: [],
        70: [71],
    }
    calls = [
        (1, n, str(n), "free", "{}", list(map(str, dep_ids)))
        for n, dep_ids in deps.items()
    ]
    actual = [
        int(call_id)
        for _, call_id in sorted(
            to_tuples(
                run_link_tool_calls(spark, calls, []).select("position", "call_id")
            )
        )
    ]
    assert actual == [*range(70), 71, 70, *range(72, 5000)] and len(passes) == 1


def test_sorts_200_reversed_steps_of_parallel_calls_without_iterative_passes(
    spark, monkeypatch
):
    monkeypatch.setattr(tool_calls, "_levels", None)
    steps = [[f"{step:03}{branch}" for branch in "ab"] for step in range(200)]
    calls = [
        (1, -n, call_id, "free", "{}", steps[n - 1] if n else [])
        for n, step in enumerate(steps)
        for call_id in step
    ]
    actual = sorted(
        to_tuples(run_link_tool_calls(spark, calls, []).select("position", "call_id"))
    )
    assert actual == list(enumerate(call_id for step in steps for call_id in step))


@pytest.mark.parametrize("width", [2, 5])
def test_sorts_thousands_of_reversed_parallel_calls_in_few_passes(spark, passes, width):
    steps = [
        [f"{step:04}-{branch}" for branch in range(width)]
        for step in range(3000 // width)
    ]
    calls = [
        (1, -n, call_id, "free", "{}", steps[n - 1] if n else [])
        for n, step in enumerate(steps)
        for call_id in step
    ]
    actual = sorted(
        to_tuples(run_link_tool_calls(spark, calls, []).select("position", "call_id"))
    )
    assert actual == list(enumerate(call_id for step in steps for call_id in step))
    assert len(passes) <= 13


def test_cycle_fault_propagates_through_long_conversation_in_few_passes(spark, passes):
    # Even and odd calls form two chains, and only the even one starts with a cycle. The last call depends on both.
    deps = {n: [m for m in (n - 2, n - 4) if m >= 0] for n in range(3000)} | {
        0: [2],
        2999: [2997, 2998],
    }
    calls = [
        (1, n, str(n), "free", "{}", list(map(str, dep_ids)))
        for n, dep_ids in deps.items()
    ]
    blocked_df = (
        run_link_tool_calls(spark, calls, [])
        .filter(array_contains("faults", "cycle"))
        .select(col("call_id").cast("int"))
    )
    assert sorted(n for (n,) in to_tuples(blocked_df)) == [*range(0, 3000, 2), 2999]
    assert len(passes) <= 14


def compute_reference_faults(calls: dict, result_turns: dict) -> dict:
    """Return one conversation's expected faults by call ID. Each call is a (turn, name, arguments, deps) tuple."""
    resolved_ids = set()
    for _ in calls:
        resolved_ids |= {
            call_id
            for call_id, (*_, deps) in calls.items()
            if calls.keys() & deps <= resolved_ids
        }
    faults_by_call = {call_id: ["no_call"] for call_id in result_turns}
    for call_id, (turn, name, arguments, deps) in calls.items():
        is_json = arguments.endswith("}")
        city = is_json and json.loads(arguments).get("city")
        checks = {
            "no_result": call_id not in result_turns,
            "result_before_call": result_turns.get(call_id, turn) < turn,
            "unknown_dependency": not calls.keys() >= set(deps),
            "cycle": call_id not in resolved_ids,
            "unknown_tool": name == "gone",
            "malformed_arguments": not is_json,
            "invalid_arguments": name == "book"
            and is_json
            and not (isinstance(city, str) and 2 <= len(city) <= 5),
        }
        faults_by_call[call_id] = [
            fault for fault, applies in checks.items() if applies
        ]
    return faults_by_call


def test_random_logs_match_reference_faults_and_in_row_sort_matches_join_sort(
    spark, monkeypatch
):
    rng, calls, results, expected = random.Random(9), [], [], {}
    for conv_id in range(60):
        conv_calls, result_turns = {}, {
            f"c{n}": n + rng.randint(-1, 5) for n in range(22) if rng.random() < 0.9
        }
        for n in range(20):
            deps = [
                f"c{n + rng.choices([-3, -2, -1, 0, 1, 2], [8, 8, 20, 0.2, 1, 1])[0]}"
                for _ in range(n % 3)
            ]
            arguments = rng.choice(
                ['{"city": "Oslo"}'] * 5
                + ['{"city": "x"}', '{"city": 12}', "{}", '{"city"']
            )
            conv_calls[f"c{n}"] = (
                n + rng.randint(0, 1),
                rng.choice(["book", "book", "free", "gone"]),
                arguments,
                deps,
            )
        calls += [
            (conv_id, turn, call_id, *rest)
            for call_id, (turn, *rest) in conv_calls.items()
        ]
        results += [
            (conv_id, turn, call_id, "done") for call_id, turn in result_turns.items()
        ]
        expected |= {
            (conv_id, call_id): faults
            for call_id, faults in compute_reference_faults(
                conv_calls, result_turns
            ).items()
        }

    actual = {
        (row["conv_id"], row["call_id"]): row
        for row in to_records(run_link_tool_calls(spark, calls, results))
    }
    assert {key: row["faults"] for key, row in actual.items()} == expected
    deps_by_call = {
        (conv_id, call_id): deps for conv_id, _, call_id, _, _, deps in calls
    }
    for key, deps in deps_by_call.items():
        dep_positions = [
            actual[key[0], dep_id]["position"]
            for dep_id in deps
            if (key[0], dep_id) in deps_by_call
        ]
        assert (
            "cycle" in expected[key]
            or max(dep_positions, default=-1) < actual[key]["position"]
        )
    monkeypatch.setattr(tool_calls, "DEPENDENCIES_PER_ROW", 2)
    assert {
        (row["conv_id"], row["call_id"]): row
        for row in to_records(run_link_tool_calls(spark, calls, results))
    } == actual


def test_duplicates_with_same_id_and_turn_are_sorted_by_retained_call_dependencies(
    spark,
):
    calls = [
        (1, 1, "tied", "book", "{}", ["second"]),
        (1, 1, "tied", "free", "{}", ["first"]),
        (1, 2, "first", "free", "{}", []),
        (1, 3, "second", "free", "{}", []),
    ]
    rows = sorted(
        to_tuples(
            run_link_tool_calls(spark, calls, []).select(
                "position", "call_id", "exchange"
            )
        )
    )
    assert [call_id for _, call_id, _ in rows] == ["first", "tied", "second"]
    assert json.loads(rows[1][2])["depends_on"] == ["first"]


def test_call_is_invalid_when_schema_is_not_fully_supported(spark):
    unsupported = [
        {keyword: [{"type": "string"}]}
        for keyword in ("anyOf", "oneOf", "allOf", "items")
    ]
    unsupported += [
        {"$ref": "#/$defs/a"},
        {"not": {}},
        {"pattern": "^a"},
        {"multipleOf": 2},
        {"uniqueItems": True},
    ]
    unsupported += [{"exclusiveMinimum": True}, "object", None]
    unsupported += [
        {"properties": {"a": {"items": {"additionalProperties": schema}}}}
        for schema in unsupported
    ]
    supported = [
        BOOKING_JSON_SCHEMA,
        True,
        {
            "description": "{",
            "properties": {"pattern": {"const": {"not": 1}, "default": None}},
        },
    ]
    expected = {json.dumps(schema): ["unchecked_schema"] for schema in unsupported} | {
        "{broken": ["unchecked_schema"]
    }
    expected |= {json.dumps(schema): [] for schema in supported} | {
        None: [],
        '{"items": {"const": null}}': [],
    }
    expected['{"required": ["a"], "not": {}}'] = [
        "unchecked_schema",
        "invalid_arguments",
    ]

    tools = {str(n): schema for n, schema in enumerate(expected)}
    calls_df = create_df(
        spark,
        [(1, 1, name, name, '{"city": "Oslo"}', []) for name in tools],
        CALL_SCHEMA,
    )
    results_df = create_df(
        spark, [(1, 2, name, "done") for name in tools], RESULT_SCHEMA
    )
    rows = to_records(
        link_tool_calls(
            calls_df,
            results_df,
            create_df(spark, list(tools.items()), "name string, parameters string"),
        )
    )
    assert {tools[row["name"]]: row["faults"] for row in rows} == expected
    assert all(row["valid"] == (not row["faults"]) for row in rows)


def test_empty_input_returns_no_rows(spark):
    assert to_tuples(run_link_tool_calls(spark, [], [])) == []
