"""Test linking, ordering and validation of tool calls. All chat turns and tools are synthetic test data."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwatch.llm import json_values
from shelfwatch.llm.tool_calls import (
    sort_calls_topologically,
    link_tool_calls,
    serialise_chats,
)
from tests.compare import rows
from tests.llm.corpora import get_executed_plan, with_clashing_columns

MESSAGE_SCHEMA = (
    "conv_id long, turn long, role string, text string, "
    "tool_calls array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>, "
    "tool_call_id string"
)
TOOLS = {
    "any": True,
    "stock": {
        "type": "object",
        "properties": {"isbn": {"type": "string"}},
        "required": ["isbn"],
    },
}


def call(call_id, *depends_on, tool="any", arguments="{}"):
    return call_id, tool, arguments, list(depends_on)


def tool_call_message(turn, *calls, chat=1):
    return chat, turn, "assistant", None, list(calls), None


def tool_result_message(turn, call_id, text="ok", chat=1):
    return chat, turn, "tool", text, None, call_id


def text_message(turn, text, chat=1, role="user"):
    return chat, turn, role, text, None, None


def link_messages(spark, messages):
    return link_tool_calls(
        with_clashing_columns(spark.createDataFrame(messages, MESSAGE_SCHEMA)), TOOLS
    )


def test_chat_is_ordered_and_serialised_as_canonical_json(spark):
    messages = [
        tool_result_message(5, "a", "3 left"),
        text_message(0, '¿Hay "stock"?\n'),
        tool_call_message(
            1,
            call("b", "a"),
            call("a", tool="stock", arguments=' {"n": 2.0, "isbn" : "\\u00e9"} '),
        ),
        tool_result_message(2, "b"),
        text_message(4, "Well?"),
    ]
    chats_df = serialise_chats(link_messages(spark, messages))
    assert rows(chats_df.drop("json")) == [(1, 0, 5, 2, [])]
    assert chats_df.first().json == (
        '{"messages":[{"content":"¿Hay \\"stock\\"?\\n","role":"user"},'
        '{"content":null,"role":"assistant","tool_calls":[{"arguments":{"isbn":"é","n":2},"id":"a","name":"stock"},'
        '{"arguments":{},"id":"b","name":"any"}]},{"content":"3 left","role":"tool","tool_call_id":"a"},'
        '{"content":"ok","role":"tool","tool_call_id":"b"},{"content":"Well?","role":"user"}]}'
    )
    assert "ShuffledHashJoin" in get_executed_plan(chats_df)


def test_reports_all_validation_errors_without_dropping_messages(spark):
    cases = [
        (tool_call_message(0, call("a", tool="nope")), ["unknown_tool:a"]),
        (tool_result_message(1, "a"), []),
        (tool_result_message(2, "a", "again"), ["duplicate_result:a"]),
        (tool_call_message(3, call("a")), ["duplicate_call:a"]),
        (
            tool_call_message(4, call("b", tool="stock")),
            ["invalid_arguments:b:$.isbn is missing", "unanswered_call:b"],
        ),
        (
            tool_call_message(5, call("c", "a", "d", arguments="{")),
            ["malformed_arguments:c", "unmet_dependency:d"],
        ),
        (tool_result_message(6, "c"), []),
        (
            tool_call_message(7, call("d", "d"), call(None, "z")),
            ["dependency_cycle:d", "missing_id:", "unmet_dependency:z"],
        ),
        (tool_result_message(8, "d"), []),
        (tool_result_message(9, "b", chat=2), ["orphan_result:b"]),
    ]
    linked_df = link_messages(spark, [message for message, _ in cases])
    assert rows(linked_df, "turn", "faults") == [
        (message[1], errors) for message, errors in cases
    ]


def test_handles_nulls_ties_duplicates_and_long_text(spark):
    messages = [
        *[text_message(0, "x" * 2_000_000, chat=None)] * 3,
        text_message(None, None, chat=None, role=None),
        tool_result_message(None, "a", chat=None),
        tool_call_message(1, None, ("a", None, None, None), chat=None),
        text_message(2, "", chat=None),
        text_message(2, "tied", chat=None),
    ]
    actual = rows(link_messages(spark, messages), "position", "turn", "role", "json")
    expected = [
        (0, "user"),
        (1, "assistant"),
        (None, "tool"),
        (2, "user"),
        (2, "user"),
        (None, None),
    ]
    assert [row[:3] for row in actual] == [
        (position, *rest) for position, rest in enumerate(expected)
    ]
    assert len(json.loads(actual[0][3])["content"]) == 2_000_000
    assert actual == rows(
        link_messages(spark, messages[::-1]), "position", "turn", "role", "json"
    )


def test_long_conversation_is_split_into_parts(spark):
    calls = [tool_call_message(10 * n, call(f"c{n}")) for n in range(3000)]
    results = [tool_result_message(40_000 - n, f"c{n}") for n in range(3000)]
    parts = rows(
        serialise_chats(link_messages(spark, calls + results), part_size=500),
        "part",
        "json",
    )
    output_messages = [
        message for _, line in parts for message in json.loads(line)["messages"]
    ]
    assert len(parts) == 12
    assert [
        m.get("tool_call_id") or m["tool_calls"][0]["id"] for m in output_messages
    ] == [f"c{n // 2}" for n in range(6000)]


def test_call_and_its_results_stay_in_same_part(spark):
    messages = [text_message(n, "Hello") for n in range(255)]
    messages += [
        tool_call_message(255, call("a"), call("b")),
        text_message(256, "Well?"),
        tool_result_message(257, "b"),
        tool_result_message(258, "a"),
    ]
    parts = rows(
        serialise_chats(
            link_messages(spark, [*messages, tool_result_message(259, "z")])
        ),
        "part",
        "n_messages",
        "faults",
        "json",
    )
    assert [part[:3] for part in parts] == [(0, 258, []), (1, 2, ["orphan_result:z"])]
    assert [
        m.get("tool_call_id") for m in json.loads(parts[0][3])["messages"][-3:]
    ] == [None, "a", "b"]


@settings(database=None)
@given(st.lists(st.sets(st.integers(0, 7), max_size=2), max_size=8))
def test_topological_sort_orders_call_iff_its_dependencies_precede_it(dependencies):
    ordered, blocked = sort_calls_topologically(
        [
            {"id": n, "depends_on": depends_on}
            for n, depends_on in enumerate(dependencies)
        ]
    )
    assert sorted(tool_call["id"] for tool_call in ordered + blocked) == list(
        range(len(dependencies))
    )
    for position, tool_call in enumerate(ordered):
        assert not tool_call["depends_on"] & {
            later["id"] for later in ordered[position:] + blocked
        }
    assert all(
        tool_call["depends_on"] & {other["id"] for other in blocked}
        for tool_call in blocked
    )


@pytest.mark.parametrize(
    ("value", "schema", "expected"),
    [
        ("true", {"type": "integer"}, ["$ breaks type"]),
        (
            "3.0",
            {"type": ["integer", "null"], "enum": [3.0], "exclusiveMaximum": 3},
            ["$ breaks exclusiveMaximum"],
        ),
        ("1", {"const": True, "minLength": 5}, ["$ breaks const"]),
        (
            '["a", "7"]',
            {"items": {"pattern": "^[0-9]"}, "maxItems": 1},
            ["$ breaks maxItems", "$[0] breaks pattern"],
        ),
        (
            '{"a": 1, "b": 2}',
            {"properties": {"a": {}}, "additionalProperties": False},
            ["$.b is not allowed"],
        ),
        ("null", {"anyOf": [{"type": "string"}, {"type": "null"}]}, []),
        ("1.5", {"anyOf": [{"type": "string"}, {"minimum": 2}]}, ["$ breaks anyOf"]),
    ],
)
def test_schema_violations(value, schema, expected):
    assert list(json_values.violations(json_values.parse(value), schema)) == expected


def test_rejects_json_without_canonical_form():
    for text in [
        "",
        "NaN",
        "1e999",
        '{"a":1,"a":2}',
        '"\\ud800"',
        "[" * 500 + "]" * 500,
        "[" * 10**5 + "]" * 10**5,
    ]:
        with pytest.raises(ValueError):
            json_values.parse(text)


def test_rejects_schema_with_unsupported_keyword():
    with pytest.raises(ValueError, match="oneOf"):
        json_values.require_supported_schema({"properties": {"a": {"oneOf": []}}})


def test_empty_input_returns_no_rows(spark):
    assert serialise_chats(link_messages(spark, [])).collect() == []
