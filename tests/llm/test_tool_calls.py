"""Tests for linking, ordering, validating and serializing tool calls. All chat messages are synthetic."""

from __future__ import annotations

import json
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import struct, to_json, xxhash64

from nextpick.llm import json_values
from nextpick.llm.tool_calls import MESSAGE_TYPES, link_tool_calls
from tests.helpers import to_multiset, make_df
from tests.llm.corpora import with_clashing_columns

MESSAGES_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in MESSAGE_TYPES.items()
)
TOOLS = {
    "add": {
        "type": "object",
        "properties": {"x": {"type": "integer"}},
        "required": ["x"],
    },
    "now": {},
}


def make_message(turn, *calls, conv_id=1, role="assistant", text="..."):
    return conv_id, turn, role, text, list(calls), None


def make_tool_response(turn, call_id, conv_id=1, text="done"):
    return conv_id, turn, "tool", text, None, call_id


def uses(call_id, dependency_id):
    return call_id, "add", json.dumps({"x": {"$result": dependency_id}})


def collect_linked_calls(spark, rows, **options):
    messages_df = with_clashing_columns(
        make_df(spark, rows, MESSAGES_SCHEMA)
    ).repartition(3)
    return (
        link_tool_calls(messages_df, TOOLS, **options)
        .orderBy("conv_id", "turn", "step")
        .collect()
    )


def test_orders_calls_after_dependencies_and_results_after_calls(either_spark):
    rows = [
        make_message(0, role="user", text='Say "é"\n'),
        make_message(
            1,
            uses("c", "b"),
            uses("b", "a"),
            ("a", "add", '{ "z": [1.50, "\\u00e9"],\n "x": 2.0 }'),
        ),
        make_tool_response(2, "c"),
        make_tool_response(3, "b"),
        make_message(4, uses("d", "c")),
        make_tool_response(5, "d"),
        make_tool_response(6, "a", text="late"),
    ]
    events = collect_linked_calls(either_spark, rows)
    expected_steps = [
        (1, 0, None),
        (1, 1, "a"),
        (1, 2, "a"),
        (1, 3, "b"),
        (1, 4, "b"),
        (1, 5, "c"),
        (1, 6, "c"),
    ]
    expected_steps = [
        (0, 0, None),
        *expected_steps,
        (4, 0, None),
        (4, 1, "d"),
        (4, 2, "d"),
    ]
    assert [
        (event.turn, event.step, event.call_id) for event in events
    ] == expected_steps
    assert all(event.valid for event in events) and events[3].source_turn == 6
    assert [events[i].json for i in (0, 2, 3)] == [
        '{"content":"Say \\"é\\"\\n","role":"user","type":"message"}',
        '{"arguments":{"x":2,"z":[1.5,"é"]},"id":"a","name":"add","type":"call"}',
        '{"content":"late","id":"a","name":"add","type":"result"}',
    ]


def reference_link_tool_calls(conv_id, messages):
    """Return the expected events for one conversation. The messages must already be sorted."""
    exploded_calls = (
        (row.turn, call) for row in messages for call in row.tool_calls or ()
    )
    calls = [
        (turn, call.id, json_values.references(json.loads(call.arguments)))
        for turn, call in exploded_calls
    ]
    results = [(row.turn, row.tool_call_id) for row in messages if row.role == "tool"]
    first_call, first_result = (
        {record[1]: i for i, record in reversed([*enumerate(records)])}
        for records in (calls, results)
    )

    depths = {}
    for _ in calls:
        for i, (turn, _, dependency_ids) in enumerate(calls):
            same_turn_deps = [
                first_call[dep]
                for dep in dependency_ids
                if dep in first_call and calls[first_call[dep]][0] == turn
            ]
            if all(dep in depths for dep in same_turn_deps):
                depths[i] = max((depths[dep] + 1 for dep in same_turn_deps), default=0)

    events_by_turn = defaultdict(list)
    completed_ids = set()
    for row in (row for row in messages if row.role != "tool"):
        events_by_turn[row.turn].append(("message", None, row.turn, True))
    for i in sorted(
        range(len(calls)), key=lambda i: (calls[i][0], depths.get(i, len(calls)))
    ):
        turn, call_id, dependency_ids = calls[i]
        has_result = first_call[call_id] == i and call_id in first_result
        events_by_turn[turn].append(
            (
                "call",
                call_id,
                turn,
                has_result and i in depths and dependency_ids <= completed_ids,
            )
        )
        if has_result:
            completed_ids.add(call_id)
            events_by_turn[turn].append(
                (
                    "result",
                    call_id,
                    source_turn := results[first_result[call_id]][0],
                    source_turn >= turn,
                )
            )
    for i, (turn, call_id) in enumerate(results):
        if call_id not in first_call or first_result[call_id] != i:
            events_by_turn[turn].append(("result", call_id, turn, False))
    return [
        (conv_id, turn, step, *event)
        for turn in sorted(events_by_turn)
        for step, event in enumerate(events_by_turn[turn])
    ]


def random_log(rng, conv_id, num_ids, num_turns):
    for _ in range(num_ids // 2):
        calls = []
        for call_index in rng.sample(range(num_ids), rng.randint(0, 3)):
            dependencies = [
                rng.randrange(max(call_index, 1) if rng.random() < 0.9 else num_ids)
                for _ in range(call_index % 3)
            ]
            calls.append(
                (
                    f"c{call_index}",
                    "now",
                    json.dumps(
                        {"of": [{"$result": f"c{dep}"} for dep in dependencies]}
                    ),
                )
            )
        yield make_message(
            rng.randrange(num_turns), *calls, conv_id=conv_id, text=str(rng.random())
        )
    for call_index in rng.choices(range(num_ids), k=3 * num_ids):
        yield make_tool_response(
            rng.randrange(num_turns + 2), f"c{call_index}", conv_id
        )


@pytest.mark.parametrize("slice_edges", [1000, 10])
def test_random_conversations_with_tied_turns_match_reference(
    spark, spark_without_broadcasts, slice_edges
):
    rng = random.Random(slice_edges)
    rows = [row for conv_id in range(60) for row in random_log(rng, conv_id, 10, 2)]
    rows += random_log(rng, 60, 200, 1)
    hashed_df = (
        make_df(spark, rows, MESSAGES_SCHEMA)
        .distinct()
        .withColumn("luck", xxhash64(to_json(struct("*"))))
    )
    conversations = defaultdict(list)
    for row in hashed_df.orderBy("conv_id", "turn", "luck").collect():
        conversations[row.conv_id].append(row)

    events = collect_linked_calls(
        spark if slice_edges > 10 else spark_without_broadcasts,
        rows,
        slice_edges=slice_edges,
    )
    expected = [
        event
        for conversation in conversations.items()
        for event in reference_link_tool_calls(*conversation)
    ]
    assert [(*event[:6], event.valid) for event in events] == expected
    seen_results = set()
    for event in events:
        dependencies = {
            (event.conv_id, call_id)
            for call_id in json_values.references(json.loads(event.json))
        }
        assert dependencies <= seen_results or not event.valid
        seen_results |= (
            {(event.conv_id, event.call_id)} if event.kind == "result" else set()
        )


def test_orders_calls_across_messages_in_same_turn(spark):
    def make_conversation(conv_id):
        messages = [
            make_message(1, call, conv_id=conv_id)
            for call in (uses("b", "a"), ("a", "now", "{}"))
        ]
        return [
            *messages,
            make_tool_response(2, "a", conv_id),
            make_tool_response(2, "b", conv_id),
        ]

    events = collect_linked_calls(
        spark, [row for conv_id in range(6) for row in make_conversation(conv_id)]
    )
    expected_order = [("message", None)] * 2 + [
        (kind, call_id) for call_id in "ab" for kind in ("call", "result")
    ]
    assert [(event.step, (event.kind, event.call_id)) for event in events] == list(
        enumerate(expected_order)
    ) * 6
    assert all(event.valid for event in events)


def test_reports_all_validation_errors_without_dropping_events(spark):
    calls = [
        ("type", "add", '{"x": true}'),
        ("torn", "add", '{"x'),
        ("other", "sub", "{}"),
        (None, "now", None),
    ]
    calls += [
        uses("hen", "egg"),
        uses("egg", "hen"),
        uses("ahead", "later"),
        uses("away", "elsewhere"),
    ]
    rows = [
        make_message(1, *calls),
        *(make_tool_response(2, call[0]) for call in calls),
        make_tool_response(3, "type", text="again"),
    ]
    rows += [
        make_tool_response(0, "later"),
        make_message(
            4, ("later", "now", ""), ("torn", "now", "{}"), ("lost", "now", "{}")
        ),
    ]
    rows += [
        make_message(0, ("elsewhere", "now", "{}"), conv_id=2),
        make_tool_response(1, "elsewhere", 2),
        make_tool_response(2, "lost", 2),
    ]
    events = collect_linked_calls(spark, rows)
    assert len(events) == len(rows) + 12
    assert to_multiset(
        [
            (event.kind, event.call_id, *event.problems)
            for event in events
            if not event.valid
        ]
    ) == to_multiset(
        [
            ("call", "type", "$.x: type"),
            ("call", "torn", "malformed_arguments"),
            ("call", "other", "unknown_tool"),
            ("call", None, "missing_id"),
            ("call", "hen", "circular_reference", "unresolved_reference"),
            ("call", "egg", "circular_reference"),
            ("call", "ahead", "unresolved_reference"),
            ("call", "away", "unresolved_reference"),
            ("call", "torn", "duplicate_id"),
            ("call", "lost", "missing_result"),
            ("result", None, "orphan_result"),
            ("result", "lost", "orphan_result"),
            ("result", "type", "duplicate_result"),
            ("result", "later", "result_before_call"),
        ]
    )


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    message = make_message(
        None, ("a", "now", None), None, conv_id=None, role=None, text=None
    )
    rows = [
        message,
        message,
        make_tool_response(None, "a", None, "x" * 500_000),
        make_tool_response(None, "a", None, ""),
        (None,) * 6,
    ]
    events = collect_linked_calls(spark, rows)
    assert sorted(map(repr, events)) == sorted(
        map(repr, collect_linked_calls(spark, rows[::-1]))
    )
    assert [(event.kind, event.step, *event.problems) for event in events] == [
        ("message", 0, "missing_role"),
        ("message", 1, "missing_role"),
        ("call", 2),
        ("result", 3),
        ("call", 4, "unknown_tool", "missing_id"),
        ("result", 5, "duplicate_result"),
    ]
    assert {json.loads(event.json).get("content") for event in events} == {
        None,
        "",
        "x" * 500_000,
    }


def test_empty_input_returns_no_events(spark):
    assert collect_linked_calls(spark, []) == []


def test_rejects_unsupported_schema_keyword(spark):
    with pytest.raises(ValueError, match="multipleOf"):
        link_tool_calls(
            make_df(spark, [], MESSAGES_SCHEMA),
            {"add": {"properties": {"x": {"multipleOf": 2}}}},
        )


@pytest.mark.parametrize(
    "source",
    [
        "NaN",
        "1e999",
        '{"a": 1, "a": 2}',
        '"\\ud800"',
        "[" * 70 + "]" * 70,
        "[" * 100_000,
        "{} x",
    ],
    ids=lambda source: source[:12],
)
def test_strict_parser_rejects_ambiguous_or_malicious_json(source):
    with pytest.raises(ValueError):
        json_values.parse_strict_json(source)


@pytest.mark.parametrize(
    ("schema", "good", "bad"),
    [
        ({"type": ["number", "null"]}, [1, 1.5, None], [True, "1"]),
        ({"enum": [1, "a"]}, [1, "a"], [True, "b"]),
        ({"minimum": 1, "maximum": 2}, [1, 2, "text"], [0, 2.5]),
        (
            {"minLength": 1, "maxLength": 2, "pattern": "^a"},
            ["a", "ab", 5],
            ["", "abc", "b"],
        ),
        (
            {"items": {"type": "string"}, "minItems": 1, "maxItems": 2},
            [["a"]],
            [[], [1], ["a"] * 3],
        ),
        (
            {"properties": {"a": {}}, "additionalProperties": False},
            [{}, {"a": 0}],
            [{"a": 0, "b": 0}],
        ),
        ({"required": ["a"]}, [{"a": None}], [{}]),
        (
            {"anyOf": [{"type": "string"}, {"type": "integer", "minimum": 5}]},
            ["a", 5],
            [4, None],
        ),
    ],
)
def test_enforces_schema_keywords(schema, good, bad):
    assert [
        value for value in good + bad if any(json_values.find_violations(value, schema))
    ] == bad
