"""Link tool calls in conversations to their results, using only built-in Spark functions.

Calls and results are joined by id, and arguments are validated against JSON Schemas supplied as data. Calls are
sorted topologically, preserving log order wherever it already satisfies the dependencies.

A call logged before one of its dependencies spans an interval of the log. Overlapping intervals merge into a
*dependency group* (the `tangle` column), and every other call is a singleton group. Groups keep their log order, and
every cycle is contained in one group. Only dependencies within a group therefore need resolving, and an ordered log
of any length needs no iteration. Topological levels are normally computed within one row per group. Oversized groups
fall back to iterative joins, which produce the same result.

Ordering reads only ids, turns and dependencies. Arguments and results are joined last, by id, and never materialized.
"""

import operator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_max,
    array_position,
    array_remove,
    array_repeat,
    array_size,
    arrays_zip,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    create_map,
    element_at,
    exists,
    explode,
    flatten,
    forall,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    map_entries,
    map_keys,
    map_values,
    nvl2,
    parse_json,
    regexp_count,
    rint,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
    zip_with,
)

from bunkflow.operators.joins import join_small_table, join_parent
from bunkflow.operators.ordered import with_preceding_aggregates, with_group_row_number
from bunkflow.sources.folders import materialize, materialize_with_metrics

# Comparison order for deduplicating by id. Ordering columns come first, so ordering and linking pick the same row.
_CALL_COLUMNS = {
    "turn": "bigint",
    "depends_on": "array<string>",
    "name": "string",
    "arguments": "string",
}
_RESULT_COLUMNS = {"turn": "bigint", "content": "string"}

_CALL_KEY = ["conversation", "call_id"]

# Maximum number of dependencies in a group whose levels are computed within a single row.
DEPENDENCIES_PER_ROW = 2000

# In larger groups, shortcut calls with up to this many dependencies. No dependency list grows beyond its square.
_MAX_SKIPPED_WIDTH = 16

# Distances around a cycle double on each iteration, so cap them far above any real level.
_MAX_DISTANCE = 1 << 60

_NODE_ARRAY_TYPE = "array<struct<path: string, value: variant, schema: variant>>"

# Maps each bound keyword to the JSON type it applies to and the comparison that detects a violation.
_BOUND_KEYWORDS = {
    "minimum": ("number", operator.lt),
    "maximum": ("number", operator.gt),
    "exclusiveMinimum": ("number", operator.le),
    "exclusiveMaximum": ("number", operator.ge),
    "minLength": ("string", operator.lt),
    "maxLength": ("string", operator.gt),
    "minItems": ("array", operator.lt),
    "maxItems": ("array", operator.gt),
}

# Maps each keyword checked by `find_schema_violations` to the JSON types supported for its value.
_CHECKED_KEYWORDS = {
    "type": ["string", "array"],
    "enum": ["array"],
    "const": ["object", "array", "string", "number", "boolean", "null"],
    "required": ["array"],
    "properties": ["object"],
    "additionalProperties": ["object", "boolean"],
    "items": ["object", "boolean"],
    **{keyword: ["number"] for keyword in _BOUND_KEYWORDS},
}

# Keywords that impose no constraints on their own.
_ANNOTATION_KEYWORDS = (
    "$schema $id $comment $defs definitions title description default examples deprecated readOnly writeOnly format"
).split()


def tool_exchanges(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Link `tool_calls` to `tool_results` in the source directory and validate them against `tools`."""
    calls = spark.read.parquet(f"{source}/tool_calls.parquet")
    results = spark.read.parquet(f"{source}/tool_results.parquet")
    tools = spark.read.parquet(f"{source}/tools.parquet")
    exchanges = link_tool_calls(calls, results, tools)
    if target is None:
        return exchanges
    exchanges.write.parquet(target)
    return spark.read.parquet(target)


def link_tool_calls(
    calls: DataFrame, results: DataFrame, tools: DataFrame
) -> DataFrame:
    """Join calls to results, order them topologically, validate them, and serialize each pair as canonical JSON.

    - `calls`: `conv_id`, `turn`, `call_id`, the tool's `name`, `arguments` as JSON, and the call ids in `depends_on`.
    - `results`: `conv_id`, `turn`, `call_id` and `content`.
    - `tools`: `name` and a JSON Schema in `parameters`. For duplicate names, the valid schema that sorts first is used.

    Returns one row per conversation and call id: `conv_id`, `call_id`, `position`, `call_turn`, `result_turn`,
    `name`, `valid`, `faults`, `argument_errors` (see `find_schema_violations`) and `exchange`.

    `position` is zero-based within a conversation. A call follows all of its dependencies unless it has the `cycle`
    fault, and is otherwise ordered by turn (see `order_calls`). A conversation does not have to fit in a single task.
    `exchange` is compact JSON with recursively sorted keys and normalized escapes and decimals. Arguments that are
    malformed or contain duplicate keys are embedded as a string; null arguments become `{}`.

    A row is `valid` if it has none of the faults `no_id`, `no_call`, `no_result`, `repeated_call`, `repeated_result`,
    `result_before_call`, `unknown_dependency`, `cycle`, `unknown_tool`, `unchecked_schema`, `malformed_arguments` and
    `invalid_arguments`. All calls to a tool get `unchecked_schema` if its schema fails to parse or uses constraints
    that `find_schema_violations` does not support. A tool with null `parameters` accepts any arguments. A call gets
    `cycle` if it is part of a cycle or transitively depends on one, however far back in the log.

    Exact duplicates are dropped. If distinct calls or results share an id, the one with the earliest turn is kept. A
    row without an id matches nothing and gets its own output row. A null `conv_id` is treated as a regular
    conversation, and null turns sort first. Text is never truncated, extra columns are ignored, and the output is
    empty if there are no calls or results.
    """
    calls = _to_keyed_rows(calls, "call", _CALL_COLUMNS)
    results = _to_keyed_rows(results, "result", _RESULT_COLUMNS)

    # The positions cover every key, so left joins are sufficient and preserve the partitioning of the aggregates.
    linked = (
        _compute_positions(calls, results)
        .join(_get_earliest_per_key(calls, "call").hint("shuffle_hash"), "key", "left")
        .join(
            _get_earliest_per_key(results, "result").hint("shuffle_hash"), "key", "left"
        )
        .withColumn("name", col("call.name"))
    )
    errors = when(
        isnotnull("arguments"), find_schema_violations(col("arguments"), col("schema"))
    )
    return (
        join_small_table(linked, _parse_tool_schemas(tools), "name", "left")
        .withColumn(
            "arguments", _parse_strict_json(coalesce("call.arguments", lit("{}")))
        )
        .withColumn("argument_errors", coalesce(errors, array()))
        .withColumn("faults", _validation_errors())
        .select(
            "key.conversation.conv_id",
            "key.call_id",
            "position",
            col("call.turn").alias("call_turn"),
            col("result.turn").alias("result_turn"),
            "name",
            (size("faults") == 0).alias("valid"),
            "faults",
            "argument_errors",
            _to_canonical_json().alias("exchange"),
        )
    )


def _compute_positions(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Compute each key's `position`, flagging unknown dependencies (`has_unknown`) and cycles (`is_stuck`)."""
    call_metadata = materialize(
        calls.groupBy("key").agg(
            F.min(struct("row.turn", "row.depends_on")).alias("call")
        )
    )
    ordered = order_calls(
        call_metadata.select("key.conversation", "key.call_id", "call.*")
    ).select(
        _key(col("conversation"), col("call_id")),
        "tangle",
        "level",
        "turn",
        "has_unknown",
        isnull("level").alias("is_stuck"),
    )

    # Calls without an id and orphaned results have no dependencies, so they keep their log position.
    call_id = col("key.call_id")
    null_id_calls = call_metadata.filter(call_id.isNull()).select(
        "key", log_sort_key(col("call.turn"), call_id).alias("tangle")
    )
    orphaned_results = (
        results.groupBy("key")
        .agg(F.min(log_sort_key(col("row.turn"), call_id)).alias("tangle"))
        .join(call_metadata, "key", "left_anti")
    )
    unmatched = null_id_calls.union(orphaned_results).withColumn(
        "turn", col("tangle.turn")
    )

    entries = materialize(
        ordered.unionByName(unmatched, allowMissingColumns=True).select(
            "key.conversation", "*"
        )
    )
    ranked = with_group_row_number(
        entries,
        "rank",
        ["conversation"],
        ["tangle", asc_nulls_last("level"), "turn", "key"],
    )
    return ranked.select(
        "key", (col("rank") - 1).alias("position"), "has_unknown", "is_stuck"
    )


def _key(
    conversation: Column, call_id: Column, contents: Column | None = None
) -> Column:
    """Build the call/result join key. Rows without an id use a hash of `contents` to avoid false matches and skew."""
    surrogate_key = when(
        isnull(call_id), lit("") if contents is None else sha2(contents, 256)
    )
    fields = (
        conversation.alias("conversation"),
        call_id.alias("call_id"),
        surrogate_key.alias("stand_in"),
    )
    return struct(*fields).alias("key")


def _to_keyed_rows(df: DataFrame, name: str, column_types: dict[str, str]) -> DataFrame:
    row = struct(
        *(
            col(column).cast(dtype).alias(column)
            for column, dtype in column_types.items()
        )
    )
    key = _key(
        struct("conv_id"),
        col("call_id").cast("string"),
        concat(lit(name), to_json(row)),
    )
    return df.select(key, row.alias("row"))


def _get_earliest_per_key(df: DataFrame, name: str) -> DataFrame:
    grouped = df.withColumn("hash", xxhash64(to_json("row"))).groupBy("key")
    return grouped.agg(
        F.min("row").alias(name),
        (F.min("hash") != F.max("hash")).alias(f"{name}s_differ"),
    )


def _parse_tool_schemas(tools: DataFrame) -> DataFrame:
    """Parse one `schema` per tool, defaulting to `{}`, and flag malformed or unsupported schemas as `is_unchecked`."""
    valid_json = when(
        isnotnull(_parse_strict_json(col("parameters"))), col("parameters")
    )
    schemas = tools.groupBy("name").agg(
        parse_json(coalesce(F.min(valid_json), lit("{}"))).alias("schema"),
        ((count("parameters") > 0) & (count(valid_json) == 0)).alias("is_malformed"),
    )
    is_unchecked = col("is_malformed") | ~_is_schema_fully_supported(col("schema"))
    return materialize(
        schemas.select("name", "schema", is_unchecked.alias("is_unchecked"))
    )


def _is_schema_fully_supported(schema: Column) -> Column:
    """Check whether `find_schema_violations` supports every constraint in a variant schema and its subschemas."""
    supported_signatures = [
        f"{keyword}: {json_type}"
        for keyword, types in _CHECKED_KEYWORDS.items()
        for json_type in types
    ]

    def is_supported_keyword(entry: Column) -> Column:
        signature = concat_ws(": ", entry["key"], _json_type(entry["value"]))
        return entry["key"].isin(_ANNOTATION_KEYWORDS) | signature.isin(
            supported_signatures
        )

    def is_supported_subschema(node: Column) -> Column:
        return coalesce(
            forall(map_entries(_object_members(node)), is_supported_keyword),
            _json_type(node) == "boolean",
        )

    def get_subschemas(node: Column) -> Column:
        properties = map_values(
            _object_members(try_variant_get(node, "$.properties", "variant"))
        )
        other_schemas = (
            try_variant_get(node, path, "variant")
            for path in ("$.additionalProperties", "$.items")
        )
        return F.filter(
            concat(coalesce(properties, array()), array(*other_schemas)), isnotnull
        )

    def check_level(state: Column, _: Column) -> Column:
        supported = state["checked"] & forall(state["parts"], is_supported_subschema)
        return struct(
            flatten(transform(state["parts"], get_subschemas)).alias("parts"),
            supported.alias("checked"),
        )

    initial_state = struct(array(schema), lit(True)).cast(
        "struct<parts: array<variant>, checked: boolean>"
    )
    levels = sequence(lit(0), regexp_count(to_json(schema), lit(r"\{")))
    return aggregate(levels, initial_state, check_level, lambda state: state["checked"])


def _parse_strict_json(text: Column) -> Column:
    """Parse text into a variant, returning null unless it is exactly one JSON value.

    Spark stops parsing after the first value and ignores trailing content. To detect this, the text is wrapped in an
    array with its checksum, which only parses as the second element if there is no trailing content.
    """
    checksum = xxhash64(text)
    pair = try_parse_json(
        concat(lit("["), text, lit(","), checksum.cast("string"), lit("]"))
    )
    verified = F.filter(
        array(pair),
        lambda parsed: try_variant_get(parsed, "$[1]", "bigint") == checksum,
    )
    return try_variant_get(get(verified, 0), "$[0]", "variant")


def _validation_errors() -> Column:
    has_call = isnotnull("call")
    error_conditions = {
        "no_id": isnull("key.call_id"),
        "no_call": ~has_call,
        "no_result": isnull("result"),
        "repeated_call": col("calls_differ"),
        "repeated_result": col("results_differ"),
        "result_before_call": col("result.turn") < col("call.turn"),
        "unknown_dependency": col("has_unknown"),
        "cycle": col("is_stuck"),
        "unknown_tool": has_call & isnull("schema"),
        "unchecked_schema": col("is_unchecked"),
        "malformed_arguments": has_call & isnull("arguments"),
        "invalid_arguments": array_size("argument_errors") > 0,
    }
    return array_compact(
        array(*(when(condition, name) for name, condition in error_conditions.items()))
    )


def _to_canonical_json() -> Column:
    """Serialize an exchange as canonical JSON. Variants keep object keys sorted and serialize deterministically."""
    raw_arguments = col("call.arguments").cast("variant")
    fields = {
        "arguments": when(isnotnull("call"), coalesce("arguments", raw_arguments)),
        "depends_on": sort_array(
            array_distinct(array_compact(coalesce("call.depends_on", array())))
        ),
        "id": col("key.call_id"),
        "name": col("name"),
        "result": col("result.content"),
    }
    return to_json(
        struct(*(value.alias(name) for name, value in fields.items())),
        {"ignoreNullFields": "false"},
    )


def order_calls(calls: DataFrame) -> DataFrame:
    """Compute sort keys for each call with an id: `tangle` (its group's first `log_sort_key`) and topological `level`.

    `calls` has `conversation`, `turn`, `call_id` and the ids in `depends_on`. Ids that match no call are flagged in
    `has_unknown` and otherwise ignored. `level` is the length of the call's longest dependency chain within its group,
    or null if the call depends on a cycle in that group or an earlier one.
    """
    nodes = calls.dropna(subset="call_id").withColumn(
        "place", log_sort_key(col("turn"), col("call_id"))
    )
    edges = nodes.select(
        *_CALL_KEY, "place", explode(array_compact("depends_on")).alias("above")
    )
    parents = nodes.select(
        "conversation", col("call_id").alias("above"), col("place").alias("above_place")
    )
    joined = join_parent(
        edges, parents, ["conversation", "above"], "left", origin=edges
    )
    by_call = joined.unionByName(
        nodes.select(*_CALL_KEY, "place"), allowMissingColumns=True
    ).groupBy(*_CALL_KEY, "place")
    known_dependency = when(isnotnull("above_place"), struct("above", "above_place"))
    intervals = by_call.agg(
        greatest("place", F.max("above_place")).alias("reach"),
        collect_list(known_dependency).alias("awaits"),
        (count("above") > count("above_place")).alias("has_unknown"),
    )

    with_max_end = with_preceding_aggregates(
        materialize(intervals),
        ["conversation"],
        ["place"],
        earlier=(F.max, col("reach")),
    )
    group_start = when(
        isnull("earlier") | (col("earlier") < col("place")), col("place")
    )
    with_starts = materialize(
        with_max_end.withColumn("opens", group_start).drop("earlier")
    )
    with_groups = with_preceding_aggregates(
        with_starts, ["conversation"], ["place"], earlier=(F.max, col("opens"))
    )
    group_id = coalesce("opens", "earlier").alias("tangle")
    with_groups = materialize(
        with_groups.select(*_CALL_KEY, "place.turn", "awaits", "has_unknown", group_id)
    )

    dependencies = with_groups.select(*_CALL_KEY, "turn", "tangle", inline("awaits"))
    levels = _compute_levels_within_groups(dependencies)
    blocked_calls = levels.filter(isnull("level"))
    if not blocked_calls.isEmpty():
        blocked_calls = _find_calls_blocked_by_cycles(dependencies, blocked_calls)
        levels = levels.join(blocked_calls, _CALL_KEY, "left_anti").unionByName(
            blocked_calls
        )
    level = nvl2("is_levelled", "level", lit(0)).alias("level")
    with_levels = with_groups.join(
        levels.select(*_CALL_KEY, "level", lit(True).alias("is_levelled")),
        _CALL_KEY,
        "left",
    )
    return with_levels.select(*_CALL_KEY, "turn", "tangle", level, "has_unknown")


def _find_calls_blocked_by_cycles(
    dependencies: DataFrame, blocked_calls: DataFrame
) -> DataFrame:
    """Find all calls blocked by a cycle, treating each conversation as a single group from its first cycle onward."""
    first_cycles = blocked_calls.groupBy("conversation").agg(
        F.min("tangle").alias("tangle")
    )
    merged = join_parent(
        dependencies.drop("tangle"), first_cycles, "conversation", origin=dependencies
    )
    return _compute_levels_within_groups(merged).filter(isnull("level"))


def _compute_levels_within_groups(dependencies: DataFrame) -> DataFrame:
    """Compute the `level` of each call with a dependency in its own group; null if it is blocked by a cycle."""
    group_key = ["conversation", "tangle"]
    output_columns = [*_CALL_KEY, "tangle", "level"]
    internal_edges = materialize(
        dependencies.filter(col("above_place") >= col("tangle")).drop("above_place")
    )
    large_groups = materialize(
        internal_edges.groupBy(group_key)
        .count()
        .filter(col("count") > DEPENDENCIES_PER_ROW)
        .select(group_key)
    )

    by_call = join_small_table(
        internal_edges, large_groups, group_key, "left_anti"
    ).groupBy(*group_key, "call_id")
    calls = sort_array(collect_list(struct("call_id", "awaits"))).alias("calls")
    small_groups = (
        by_call.agg(collect_list("above").alias("awaits")).groupBy(group_key).agg(calls)
    )
    call_levels = arrays_zip(
        col("calls.call_id").alias("call_id"),
        _topological_levels(col("calls")).alias("level"),
    )
    levels = small_groups.select(*group_key, inline(call_levels)).select(output_columns)
    if not large_groups.isEmpty():
        remaining = join_small_table(
            internal_edges, large_groups, group_key, "left_semi"
        )
        remaining = materialize(
            remaining.groupBy(*_CALL_KEY, "turn", "tangle").agg(
                collect_list("above").alias("awaits")
            )
        )
        ranked = with_group_row_number(
            remaining, "stretch", ["conversation"], ["turn", "call_id"]
        )
        edge_columns = explode("awaits").alias("above"), lit(1).cast("bigint").alias(
            "gap"
        )
        resolved = _levels(ranked.select(*_CALL_KEY, "stretch", *edge_columns))
        resolved = resolved.withColumn(
            "level", when(col("awaited") == 0, array_max("bounds.gap"))
        )
        levels = levels.union(
            remaining.join(resolved, _CALL_KEY).select(output_columns)
        )
    return materialize(levels)


def _topological_levels(calls: Column) -> Column:
    """Compute levels for an array of calls using Kahn's algorithm. Dependencies not in the array have level 0."""

    def get_dependency_indices(call: Column) -> Column:
        indices = transform(
            call["awaits"],
            lambda dep_id: array_position(calls["call_id"], dep_id).cast("int"),
        )
        return array_remove(indices, 0)

    def assign_level(state: Column, level: Column) -> Column:
        def assign_if_ready(existing_level: Column, indices: Column) -> Column:
            is_ready = forall(
                indices, lambda index: isnotnull(element_at(state["levels"], index))
            )
            return coalesce(existing_level, when(is_ready, level))

        should_continue = (level == 1) | array_contains(state["levels"], level - 1)
        updated_levels = zip_with(state["levels"], state["awaited"], assign_if_ready)
        return when(
            should_continue, state.withField("levels", updated_levels)
        ).otherwise(state)

    null_levels = array_repeat(lit(None).cast("bigint"), size(calls))
    initial_state = struct(
        null_levels.alias("levels"),
        transform(calls, get_dependency_indices).alias("awaited"),
    )
    return aggregate(
        sequence(lit(1), size(calls).cast("bigint")), initial_state, assign_level
    )["levels"]


def log_sort_key(turn: Column, call_id: Column) -> Column:
    """Build a sort key for log order: by turn with nulls first, then by call id."""
    return struct(turn.alias("turn"), call_id.alias("call_id"))


def _levels(bounds: DataFrame) -> DataFrame:
    """Propagate lower bounds on levels, each a distance (`gap`) from a dependency, until all are relative to level 0.

    Each iteration replaces some dependencies with their own bounds (pointer jumping). This applies to those with at
    most one dependency themselves, which halves chains regardless of log position, and to those in the same block of
    the log (`stretch`). Blocks start as single calls and double each iteration, so a call soon depends only on the few
    external dependencies of its block.

    The iteration count is therefore logarithmic in the number of calls unless the graph is both deep and wide or
    scattered, and never exceeds the length of the longest chain. Returns each call's `bounds` and its number of
    unresolved dependencies (`awaited`), which is nonzero only for calls blocked by a cycle.
    """
    prev_unresolved = None
    while True:
        max_bounds = (
            bounds.groupBy(*_CALL_KEY, "stretch", "above")
            .agg(F.max("gap").alias("gap"))
            .groupBy(*_CALL_KEY, "stretch")
        )
        state, metrics = materialize_with_metrics(
            max_bounds.agg(
                collect_list(struct("above", "gap")).alias("bounds"),
                count("above").alias("awaited"),
            ),
            waiting=count_if(col("awaited") > 0),
        )
        # In an acyclic graph, every iteration resolves at least one more call.
        if metrics["waiting"] in (0, prev_unresolved):
            return state
        prev_unresolved = metrics["waiting"]
        bounds = _shortened(state)


def _shortened(state: DataFrame) -> DataFrame:
    state = state.withColumn("stretch", shiftright("stretch", 1))
    bounds = state.select(*_CALL_KEY, "stretch", "awaited", inline("bounds"))
    pending = bounds.dropna(subset="above")
    resolved = bounds.filter(isnull("above")).drop("awaited")
    within_width_limit = col("awaited") <= _MAX_SKIPPED_WIDTH
    parent = struct(
        "stretch", "awaited", when(within_width_limit, col("bounds")).alias("bounds")
    ).alias("parent")
    parents = state.select("conversation", col("call_id").alias("above"), parent)
    joined = join_parent(
        pending, parents, ["conversation", "above"], "left", origin=pending
    )

    can_shortcut = (col("parent.awaited") <= 1) | (
        within_width_limit & (col("parent.stretch") == col("stretch"))
    )
    # A call with no row in the state has no dependencies, so it is at level 0.
    parent_id = when(isnotnull("parent"), col("above")).alias("above")
    identity_step = array(struct(parent_id, lit(0).cast("bigint").alias("gap")))
    expanded = joined.withColumn(
        "step",
        explode(coalesce(when(can_shortcut, col("parent.bounds")), identity_step)),
    )
    distance = least(col("gap") + col("step.gap"), lit(_MAX_DISTANCE)).alias("gap")
    return expanded.select(*_CALL_KEY, "stretch", "step.above", distance).union(
        resolved
    )


def find_schema_violations(value: Column, schema: Column) -> Column:
    """Validate `value` against `schema` (both variants), returning sorted errors such as `$.guests[0].age: minimum`.

    Supports `type`, `enum`, `const`, `required`, `properties`, `additionalProperties`, `items`, and bounds on numbers,
    lengths and item counts, at any depth. Other keywords are ignored here and reported as `unchecked_schema` by
    `link_tool_calls`.

    The value is traversed breadth-first. The number of opening braces in the schema is an upper bound on its depth.
    """

    def validate_level(state: Column, _: Column) -> Column:
        errors = concat(
            state["found"], flatten(transform(state["nodes"], _violated_keywords))
        )
        return struct(
            flatten(transform(state["nodes"], _child_nodes)).alias("nodes"),
            errors.alias("found"),
        )

    root = array(_make_node(lit("$"), value, schema))
    initial_state = struct(root, array()).cast(
        f"struct<nodes: {_NODE_ARRAY_TYPE}, found: array<string>>"
    )
    levels = sequence(lit(0), regexp_count(to_json(schema), lit(r"\{")))
    return aggregate(
        levels, initial_state, validate_level, lambda state: sort_array(state["found"])
    )


def _violated_keywords(node: Column) -> Column:
    value = node["value"]
    schema = node["schema"]
    value_type = _json_type(node["value"])
    number = try_variant_get(value, "$", "double")
    single_type = try_variant_get(schema, "$.type", "string")
    allowed_types = coalesce(
        try_variant_get(schema, "$.type", "array<string>"), array(single_type)
    )
    enum_values = try_variant_get(schema, "$.enum", "array<variant>")
    is_allowed_integer = (
        array_contains(allowed_types, "integer")
        & (value_type == "number")
        & (number == rint(number))
    )
    length = F.length(try_variant_get(value, "$", "string"))
    size_by_type = {
        "number": number,
        "string": length,
        "array": size(_array_items(value)),
    }

    error_conditions = {
        "not allowed": to_json(schema) == "false",
        "type": isnotnull(get(allowed_types, 0))
        & ~array_contains(allowed_types, value_type)
        & ~is_allowed_integer,
        "const": to_json(try_variant_get(schema, "$.const", "variant"))
        != to_json(value),
        "enum": ~exists(enum_values, lambda x: to_json(x) == to_json(value)),
    }
    for keyword, (json_type, violates) in _BOUND_KEYWORDS.items():
        bound = try_variant_get(schema, f"$.{keyword}", "double")
        error_conditions[keyword] = (
            isnotnull(bound)
            & (value_type == json_type)
            & violates(size_by_type[json_type], bound)
        )
    errors = array(
        *(
            when(condition, concat(node["path"], lit(f": {name}")))
            for name, condition in error_conditions.items()
        )
    )
    missing_keys = array_except(
        try_variant_get(schema, "$.required", "array<string>"),
        map_keys(_object_members(value)),
    )
    required_errors = transform(
        missing_keys,
        lambda name: concat(node["path"], lit("."), name, lit(": required")),
    )
    return array_compact(concat(errors, coalesce(required_errors, array())))


def _child_nodes(node: Column) -> Column:
    """Return a child node for each object member or array item that has a subschema."""
    path, schema = node["path"], node["schema"]

    def to_member_node(entry: Column) -> Column:
        declared = try_element_at(
            _object_members(try_variant_get(schema, "$.properties", "variant")),
            entry["key"],
        )
        member_schema = coalesce(
            declared, try_variant_get(schema, "$.additionalProperties", "variant")
        )
        return _make_node(
            concat(path, lit("."), entry["key"]), entry["value"], member_schema
        )

    def to_item_node(value: Column, index: Column) -> Column:
        item_path = concat(path, lit("["), index.cast("string"), lit("]"))
        return _make_node(
            item_path, value, try_variant_get(schema, "$.items", "variant")
        )

    members = map_entries(_object_members(node["value"]))
    items = _array_items(node["value"])
    children = coalesce(
        transform(members, to_member_node),
        transform(items, to_item_node),
        array().cast(_NODE_ARRAY_TYPE),
    )
    return F.filter(children, lambda child: isnotnull(child["schema"]))


def _json_type(value: Column) -> Column:
    by_first_character = (
        "{",
        "object",
        "[",
        "array",
        '"',
        "string",
        "t",
        "boolean",
        "f",
        "boolean",
        "n",
        "null",
    )
    type_map = create_map(*map(lit, by_first_character))
    return coalesce(
        try_element_at(type_map, substring(to_json(value), 1, 1)), lit("number")
    )


def _make_node(path: Column, value: Column, schema: Column) -> Column:
    return struct(path.alias("path"), value.alias("value"), schema.alias("schema"))


def _object_members(value: Column) -> Column:
    return try_variant_get(value, "$", "map<string, variant>")


def _array_items(value: Column) -> Column:
    return try_variant_get(value, "$", "array<variant>")
