"""Convert chat logs with tool calls into validated, ordered events in canonical JSON.

A conversation's events form a dependency graph: turns are sequential, a result depends on its call, and a call depends
on the results its arguments reference. Turns are already ordered, so only the calls within a turn (across all its
messages) need a topological sort, and a join places each result next to its call. Conversations and turns are unbounded
in size, so no step collects one, and message text is joined back only once the events are final.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    posexplode,
    size,
    struct,
    substr,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from nextpick.llm import json_values
from nextpick.llm.dependencies import SLICE_EDGES, dependency_depths
from nextpick.llm.documents import join_one_to_one
from nextpick.operators.joins import lookup
from nextpick.operators.ordering import number_rows
from nextpick.runtime import checkpoint

MESSAGE_TYPES = {
    "conv_id": "long",
    "turn": "long",
    "role": "string",
    "text": "string",
    "tool_calls": "array<struct<id: string, name: string, arguments: string>>",
    "tool_call_id": "string",
}
_VALIDATED_CALLS_SCHEMA = "array<struct<call_id: string, name: string, arguments: string, problems: array<string>, needs: array<string>>>"

# Sentinel depths that sort a turn's messages before its calls, and its cyclic calls and unmatched results after them.
_LAST_TURN = _STRAY_DEPTH = (1 << 63) - 1
_MESSAGE_DEPTH = -1
_CYCLE_DEPTH = _STRAY_DEPTH - 1


def link_tool_calls(
    messages: DataFrame,
    tools: Mapping[str, Mapping[str, Any]],
    slice_edges: int = SLICE_EDGES,
) -> DataFrame:
    """Return one row per message, call and result, given input with the ``MESSAGE_TYPES`` columns.

    ``tools`` maps each tool name to the JSON Schema of its arguments. A message with role 'tool' is the result of the
    call ``tool_call_id``. An argument ``{"$result": id}`` references the result of another call.

    Output columns are ``conv_id``, ``turn``, ``step``, ``kind``, ``call_id``, ``source_turn``, ``problems``, ``valid``
    and ``json``. The first three form a unique key and define a topological order. Steps start at 0 in each turn:
    messages first, then calls by dependency depth, each followed by its result wherever that appeared in the log, and
    finally unmatched results. Invalid rows are flagged rather than dropped: ``problems`` lists schema violations and
    unknown_tool, malformed_arguments, missing_id, duplicate_id, missing_result, circular_reference,
    unresolved_reference, orphan_result, duplicate_result, result_before_call and missing_role.

    If calls or results share an id within a conversation, the earliest is linked, with ties broken by message hash.
    Identical rows are deduplicated. A null ``conv_id`` is treated as a regular conversation, a null turn sorts last,
    null arguments become an empty object, and null text becomes JSON null. Text is never truncated. Extra columns are
    ignored, and empty input produces empty output.
    """
    for schema in tools.values():
        json_values.validate_schema_keywords(schema)
    typed = messages.select(
        *(col(name).cast(dtype) for name, dtype in MESSAGE_TYPES.items())
    )
    hashed = typed.withColumn("message", xxhash64(to_json(struct("*"))))
    metadata = checkpoint(_extract_message_metadata(hashed, tools))

    is_result = col("role").eqNullSafe("tool")
    exploded = metadata.select(
        "conv_id", "turn", "message", posexplode("calls").alias("number", "call")
    )
    calls = _with_event_keys(
        exploded.select("conv_id", "turn", "message", "number", "call.*")
    )
    keyed = _with_event_keys(
        metadata.withColumns(
            {"number": lit(-1), "call_id": when(is_result, col("tool_call_id"))}
        )
    )
    links = checkpoint(_links(calls, keyed.where(is_result)))

    message_event = _build_event(
        "message",
        lit(_MESSAGE_DEPTH),
        _collect_problems(missing_role=col("role").isNull()),
        _source_row_key(),
    )
    unmatched = _unmatched_result_events(keyed.where(is_result), links)
    events = (
        keyed.where(~is_result)
        .select(message_event)
        .union(_call_events(calls, links, slice_edges))
        .union(unmatched)
    )
    return _format_output(
        _with_step_numbers(events.toDF("event").select("event.*")), hashed
    )


def _extract_message_metadata(
    messages: DataFrame, tools: Mapping[str, Mapping[str, Any]]
) -> DataFrame:
    """Drop the text, deduplicate messages, and add validated ``calls`` and a ``repeated`` flag for duplicates."""
    arrow_type = to_arrow_type(DataType.fromDDL(_VALIDATED_CALLS_SCHEMA))

    def validate(call_lists: pa.Array) -> pa.Array:
        validated = [
            [_validate_call(call or {}, tools) for call in calls or ()]
            for calls in call_lists.to_pylist()
        ]
        return pa.array(validated, arrow_type)

    metadata = messages.drop("text")
    deduped = metadata.groupBy(metadata.columns).agg((count("*") > 1).alias("repeated"))
    return deduped.withColumn(
        "calls", arrow_udf(validate, _VALIDATED_CALLS_SCHEMA)("tool_calls")
    ).drop("tool_calls")


def _validate_call(
    call: dict[str, str | None], tools: Mapping[str, Mapping[str, Any]]
) -> dict[str, Any]:
    """Validate a call and canonicalize its arguments. Malformed arguments are preserved as a JSON string."""
    name, problems = call.get("name"), []
    try:
        arguments = json_values.parse_strict_json(call.get("arguments") or "{}")
        problems += json_values.find_violations(arguments, tools.get(name, True))
    except ValueError:
        arguments = call["arguments"]
        problems.append("malformed_arguments")
    if name not in tools:
        problems.append("unknown_tool")
    return {
        "call_id": call.get("id"),
        "name": name,
        "arguments": json_values.to_canonical_json(arguments),
        "problems": problems,
        "needs": sorted(json_values.references(arguments)),
    }


def _call_join_key(call_id: Column) -> Column:
    """Build a call's join key. Using a struct makes the join null-safe on ``conv_id``."""
    return struct("conv_id", call_id.alias("call_id"))


def _with_event_keys(events: DataFrame) -> DataFrame:
    position = struct(
        coalesce("turn", lit(_LAST_TURN)).alias("turn"), "message", "number"
    )
    return events.withColumns(
        {"place": position, "identifier": _call_join_key(col("call_id"))}
    )


def _node_id(position_col: str) -> Column:
    """Hash a log position or a turn into an id scoped to the row's conversation."""
    return xxhash64("conv_id", col("conv_id").isNull(), position_col)


def _source_row_key() -> Column:
    """Build the lookup key for the source row that holds an event's text."""
    return struct("turn", "message", "repeated")


def _links(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return the ``first_call`` and ``first_result`` for each identifier. Either may be null.

    Both sides are aggregated first, so the hash join has unique keys no matter how often a log repeats an id.
    """
    calls_by_id, results_by_id = (
        df.where(col("call_id").isNotNull()).groupBy("identifier")
        for df in (calls, results)
    )
    calls_by_id = calls_by_id.agg(F.min(struct("place", "name")).alias("first_call"))
    results_by_id = results_by_id.agg(
        F.min(struct("place", _source_row_key().alias("source"))).alias("first_result")
    )
    return calls_by_id.join(results_by_id.hint("shuffle_hash"), "identifier", "full")


def _resolve_references(
    calls: DataFrame, links: DataFrame, slice_edges: int
) -> DataFrame:
    """Return the within-turn dependency ``depth`` and an ``unresolved`` flag for each call ``node`` with references."""
    refs = calls.select("conv_id", "place", explode("needs").alias("needed"))
    refs = refs.withColumn("identifier", _call_join_key(col("needed"))).join(
        links, "identifier", "left"
    )
    call_pos = col("place")
    ref_pos = col("first_call.place")
    edges = refs.select(
        _node_id("place.turn").alias("graph"),
        _node_id("place").alias("node"),
        when(ref_pos["turn"] == call_pos["turn"], _node_id("first_call.place")).alias(
            "needed"
        ),
        (
            ref_pos.isNull()
            | col("first_result").isNull()
            | (ref_pos["turn"] > call_pos["turn"])
        ).alias("lacking"),
        (ref_pos >= call_pos).alias("ahead"),
    )
    edges = checkpoint(edges)
    depths = dependency_depths(
        edges.select("graph", "node", "needed").dropna(), slice_edges
    )
    node_flags = edges.groupBy("node").agg(
        *(bool_or(name).alias(name) for name in ("lacking", "ahead"))
    )
    joined = node_flags.join(
        depths.withColumn("depth", coalesce("depth", lit(_CYCLE_DEPTH))), "node", "left"
    )
    # Calls that depend on a cycle stay in log order, so their forward references are unresolved.
    is_unresolved = col("lacking") | (col("ahead") & (col("depth") == _CYCLE_DEPTH))
    return joined.select("node", "depth", is_unresolved.alias("unresolved"))


def _call_events(calls: DataFrame, links: DataFrame, slice_edges: int) -> DataFrame:
    """Build an event for each call and for its linked result, if any."""
    resolved = lookup(
        calls.withColumn("node", _node_id("place")),
        _resolve_references(calls, links, slice_edges),
        "node",
    )
    is_first = col("first_call.place") == col("place")
    result = col("first_result")
    depth = col("depth")
    call_problems = _collect_problems(
        circular_reference=depth == _CYCLE_DEPTH,
        missing_id=col("call_id").isNull(),
        duplicate_id=~is_first,
        missing_result=is_first & result.isNull(),
        unresolved_reference=col("unresolved"),
    )
    result_problems = _collect_problems(
        result_before_call=result["place"]["turn"] < col("place.turn")
    )
    call_event = _build_event(
        "call",
        depth,
        concat("problems", call_problems),
        name=col("name"),
        arguments=col("arguments"),
    )
    result_event = when(
        is_first & result.isNotNull(),
        _build_event("result", depth, result_problems, result["source"], col("name")),
    )
    linked = resolved.fillna(0, "depth").join(links, "identifier", "left")
    return linked.select(explode(array_compact(array(call_event, result_event))))


def _unmatched_result_events(results: DataFrame, links: DataFrame) -> DataFrame:
    """Build events for orphan and duplicate results, which stay in their original turn."""
    is_orphan = col("first_call").isNull()
    is_duplicate = col("first_result.place") != col("place")
    problems = _collect_problems(
        orphan_result=is_orphan,
        duplicate_result=is_duplicate,
        result_before_call=col("place.turn") < col("first_call.place.turn"),
    )
    unmatched = results.join(links, "identifier", "left").where(
        is_orphan | is_duplicate
    )
    return unmatched.select(
        _build_event(
            "result",
            lit(_STRAY_DEPTH),
            problems,
            _source_row_key(),
            col("first_call.name"),
        )
    )


def _collect_problems(**conditions: Column) -> Column:
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def _build_event(
    kind: str,
    depth: Column,
    problems: Column,
    source: Column | None = None,
    name: Column | None = None,
    arguments: Column | None = None,
) -> Column:
    """Build an event struct assigned to the current row's turn."""
    fields = {
        "kind": kind,
        "problems": problems,
        "source": source,
        "name": name,
        "arguments": arguments,
    }
    sort_cols = depth.cast("long").alias("depth"), "place.message", "place.number"
    return struct(
        "conv_id",
        "turn",
        *sort_cols,
        "call_id",
        *(lit(value).alias(key) for key, value in fields.items()),
    )


def _with_step_numbers(events: DataFrame) -> DataFrame:
    """Add a zero-based ``step`` within each turn. Sorting by ``kind`` puts a call before its result."""
    sort_cols = ["conv_id", "turn", "depth", "message", "number", "kind"]
    numbered = number_rows(events, sort_cols, "position").withColumn(
        "at_turn", struct("conv_id", "turn")
    )
    turns = numbered.groupBy("at_turn").agg(
        F.min("position").alias("first"), count("*").alias("events")
    )
    step = coalesce(col("position") - col("first"), lit(0))
    with_steps = lookup(
        numbered, turns.where(col("events") > 1).drop("events"), "at_turn"
    ).withColumn("step", step)
    return with_steps.drop("at_turn", "position", "first", *sort_cols[2:-1])


def _format_output(events: DataFrame, messages: DataFrame) -> DataFrame:
    """Join in the text from ``messages`` and select the output columns. Call ``arguments`` are already JSON."""

    def to_json_object(**fields: str) -> Column:
        aliased = (
            col(column).alias(name)
            for name, column in sorted((fields | {"type": "kind"}).items())
        )
        return to_json(struct(*aliased), {"ignoreNullFields": "false"})

    kind = col("kind")
    join_cols = {
        "row": struct("conv_id", "source.message"),
        "repeated": col("source.repeated"),
    }
    texts = messages.select(struct("conv_id", "message").alias("row"), "role", "text")
    text_events = join_one_to_one(
        texts, events.where(kind != "call").withColumns(join_cols), "row"
    )
    call_json_suffix = substr(to_json_object(id="call_id", name="name"), lit(2))
    event_json = (
        when(
            kind == "call",
            concat(lit('{"arguments":'), "arguments", lit(","), call_json_suffix),
        )
        .when(
            kind == "result", to_json_object(content="text", id="call_id", name="name")
        )
        .otherwise(to_json_object(content="text", role="role"))
    )
    return text_events.unionByName(
        events.where(kind == "call"), allowMissingColumns=True
    ).select(
        "conv_id",
        "turn",
        "step",
        "kind",
        "call_id",
        when(kind == "call", col("turn"))
        .otherwise(col("source.turn"))
        .alias("source_turn"),
        "problems",
        (size("problems") == 0).alias("valid"),
        event_json.alias("json"),
    )
