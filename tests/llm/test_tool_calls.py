"""Tests for linking, ordering, validating and serialising tool calls. All conversations are synthetic."""

import json
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablewright.llm.json_values import canonical, check_schema, parse, iter_violations
from tablewright.llm.tool_calls import TOOL_CALLS_SCHEMA, link_tool_calls
from tests.llm.corpus import create_documents_df
from tests.support import assert_rows, rows_of

MESSAGE_SCHEMA = f"conv_id long, turn long, role string, text string, tool_calls {TOOL_CALLS_SCHEMA}, tool_call_id string"
TOOL_SCHEMAS = {
    "any": True,
    "add": {
        "type": "object",
        "properties": {"n": {"type": "integer"}},
        "required": ["n"],
    },
}

json_values = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(-1e15, 1e15) | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(max_size=3), children, max_size=3),
    max_leaves=8,
)


def make_tool_call(call_id, *dependencies):
    return (
        call_id,
        "any",
        json.dumps(
            {"inputs": [{"$result": dependency} for dependency in dependencies]}
        ),
    )


def make_assistant_message(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, list(calls), None


def result(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, None, call_id


def run_link_tool_calls(spark, messages, **options):
    return link_tool_calls(
        create_documents_df(spark, messages, MESSAGE_SCHEMA), TOOL_SCHEMAS, **options
    )


@given(json_values)
def test_canonical_json_round_trips_and_ignores_formatting(value):
    assert parse(canonical(value)) == value
    assert canonical(parse(json.dumps(value, indent=1, sort_keys=True))) == canonical(
        value
    )


def test_canonical_json_normalises_numbers_escapes_and_key_order():
    text = r'{"\uff3a": [1.0, -0.0, 1E2, 1e21, 1e20, 1e-6, 15e-8], "\ud83d\ude00": "\u00e9\u001f\/\ud800"}'
    expected = '{"\N{GRINNING FACE}":"é\\u001f/\\ud800","Ｚ":[1,0,100,1e+21,100000000000000000000,0.000001,1.5e-7]}'
    assert canonical(parse(text)) == expected


@pytest.mark.parametrize(
    "text",
    ["{", '{"a":1,"a":2}', "NaN", "1e999", "[" * 200 + "]" * 200, "[" * 100_000],
    ids=len,
)
def test_parse_rejects_invalid_json(text):
    with pytest.raises(ValueError):
        parse(text)


def test_schema_violations_report_path_and_keyword():
    item_schema = {
        "anyOf": [
            {"type": "integer", "exclusiveMinimum": 0},
            {"type": "string", "pattern": "^a"},
        ]
    }
    properties = {
        "list": {"items": item_schema, "maxItems": 4},
        "mode": {"enum": [1, "x"]},
    }
    schema = {
        "properties": properties,
        "required": ["list", "name"],
        "additionalProperties": False,
    }
    violations = iter_violations(
        {"list": [2.0, "ab", 0, True, "b"], "mode": True, "other": None}, schema
    )
    assert list(violations) == [
        "$.name: required",
        "$.list: maxItems",
        *(f"$.list[{index}]: anyOf" for index in (2, 3, 4)),
        "$.mode: enum",
        "$.other: unexpected",
    ]
    with pytest.raises(ValueError, match="oneOf"):
        check_schema({"properties": {"a": {"oneOf": []}}})


@pytest.mark.parametrize("chat_bytes", [0, 1_000_000])
def test_orders_events_by_dependency_and_reports_all_problems(spark, chat_bytes):
    user_message = (1, 0, "user", "x" * 300_000, None, None)
    messages = [
        result(1, 0, "b"),
        make_assistant_message(
            1,
            1,
            make_tool_call("c", "b"),
            make_tool_call("b", "a"),
            make_tool_call("a"),
        ),
        user_message,
        user_message,
        result(1, 9, "a", "early"),
        make_assistant_message(
            1,
            2,
            make_tool_call("x", "y"),
            make_tool_call("y", "x"),
            make_tool_call("a", "c"),
            make_tool_call("z", "later"),
            None,
        ),
        result(1, 10, "a", "late"),
        result(1, 11, "a", "surplus"),
        make_assistant_message(
            1, None, ("later", "add", '{"n": 1.5}'), (None, None, "{")
        ),
        result(None, None, None, None),
        result(2, 0, "c"),
    ]
    events_df = run_link_tool_calls(spark, messages, chat_bytes=chat_bytes)
    first_conv_events = [
        (0, "message", None, []),
        (1, "message", None, []),
        (1, "call", "a", []),
        (9, "result", "a", []),
        (1, "call", "b", []),
        (0, "result", "b", []),
        (1, "call", "c", ["unanswered"]),
        (2, "message", None, []),
        (2, "call", "a", []),
        (10, "result", "a", []),
        (2, "call", "z", ["unresolved_reference", "unanswered"]),
        (2, "call", "x", ["circular_reference", "unanswered"]),
        (2, "call", "y", ["circular_reference", "unanswered"]),
        (11, "result", "a", ["orphan"]),
        (None, "message", None, []),
        (None, "call", "later", ["$.n: type", "unanswered"]),
        (None, "call", None, ["unknown_tool", "malformed_arguments", "unanswered"]),
    ]
    other_events = [
        (None, 0, None, "result", None, ["orphan"]),
        (2, 0, 0, "result", "c", ["orphan"]),
    ]
    assert_rows(
        events_df.drop("json"),
        [
            *(
                (1, position, *event)
                for position, event in enumerate(first_conv_events)
            ),
            *other_events,
        ],
    )
    expected_json = (
        '{"arguments":{"n":1.5},"id":"later","name":"add","type":"tool_call"}'
    )
    assert_rows(events_df.where("call_id = 'later'").select("json"), [(expected_json,)])


def test_large_conversation_with_reused_call_id_is_ordered_across_slices(
    spark, as_if_large
):
    turns = [(0, turn) for turn in range(300)] + [
        (conv_id, 0) for conv_id in range(1, 50)
    ]
    messages = [
        make_assistant_message(*turn, make_tool_call("same")) for turn in turns
    ] + [result(*turn, "same") for turn in turns]
    random.Random(0).shuffle(messages)
    events = rows_of(
        run_link_tool_calls(spark, messages, chat_bytes=1000).select(
            "conv_id", "position", "turn", "kind", "problems"
        )
    )
    steps = list(enumerate(["message", "call", "result"]))
    expected = [
        (conv_id, 3 * turn + step, turn, kind, ())
        for conv_id, turn in turns
        for step, kind in steps
    ]
    assert sorted(events) == expected


def test_single_task_and_distributed_linking_agree_on_random_conversations(spark):
    rng = random.Random(1)
    call_ids = ["a", "b", "c", "d", None]

    def make_random_message():
        turn_key = rng.choice([None, *range(40)]), rng.choice([None, 0, 1, 2, 3])
        calls = [
            make_tool_call(rng.choice(call_ids), *rng.sample("abcde", rng.randrange(3)))
            for _ in range(rng.randrange(4))
        ]
        return rng.choice(
            [
                make_assistant_message(*turn_key, *calls),
                result(*turn_key, rng.choice(call_ids), rng.choice(["", "done", None])),
            ]
        )

    messages = [make_random_message() for _ in range(600)]
    messages += messages[:50]
    assert_rows(
        run_link_tool_calls(spark, messages),
        rows_of(run_link_tool_calls(spark, messages, chat_bytes=0)),
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(run_link_tool_calls(spark, []), [])
