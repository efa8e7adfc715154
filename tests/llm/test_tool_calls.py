import json

import pytest

from claimdock.llm.json_values import canonical_json, parse_json, iter_schema_violations
from claimdock.llm.tool_calls import format_conversations
from claimdock.operators import skew
from tests.llm.corpora import table

# All conversations and tools below are synthetic test data.
WEATHER = {
    "type": "object",
    "properties": {
        "city": {"type": "string", "minLength": 1},
        "days": {"type": "integer", "maximum": 7},
        "units": {"type": "array", "items": {"enum": ["C", 1]}},
    },
    "required": ["city"],
    "additionalProperties": False,
}
SCHEMAS = {"weather": WEATHER, "any": {}}


def run_formatting(spark, messages=(), calls=(), results=(), **options) -> list:
    call_schema = (
        "call_id string, name string, arguments string, depends_on array<string>"
    )
    formatted_df = format_conversations(
        table(spark, messages, "conv_id bigint, turn int, role string, text string"),
        table(spark, calls, f"conv_id bigint, turn int, {call_schema}"),
        table(spark, results, "conv_id bigint, call_id string, content string"),
        SCHEMAS,
        **options,
    )
    return formatted_df.orderBy("conv_id", "part").collect()


def test_orders_calls_by_dependency_and_results_after_their_calls(spark):
    messages = [(1, 2, "assistant", "Sunny."), (1, 0, "user", "Wetter in Köln?")]
    calls = [
        (1, 1, "a", "weather", '{ "days": 2.0, "city": "K\\u00f6ln" }', ["z"]),
        (1, 1, "z", "any", None, None),
        (2, 0, "a", "any", "{}", []),
    ]
    results = [(1, "a", "sun"), (1, "z", "here"), (2, "a", "other")]
    first, second = run_formatting(spark, messages, calls, results)
    assert first.chat_json == (
        '{"messages":[{"content":"Wetter in Köln?","role":"user"},'
        '{"role":"assistant","tool_calls":[{"arguments":{},"id":"z","name":"any"}]},'
        '{"content":"here","role":"tool","tool_call_id":"z"},'
        '{"role":"assistant","tool_calls":'
        '[{"arguments":{"city":"Köln","days":2},"id":"a","name":"weather"}]},'
        '{"content":"sun","role":"tool","tool_call_id":"a"},'
        '{"content":"Sunny.","role":"assistant"}]}'
    )
    assert (
        first[3:] == (6, 2, [], True)
        and second.is_valid
        and "other" in second.chat_json
    )


def test_reports_all_validation_errors_without_dropping_events(spark):
    long_text = "x" * 1_000_000
    messages = [
        (None, None, "user", long_text),
        (None, 0, None, None),
        (None, 0, None, None),
    ]
    calls = [
        (None, 1, "lost", "any", "{}", None),
        (None, 1, "twice", "any", "{}", None),
        (None, 1, None, "any", "{}", None),
        (None, 1, "tool", None, "{}", None),
        (None, 1, "json", "any", "{", None),
        (None, 1, "args", "weather", '{"days": 8}', ["later", "never"]),
        (None, 1, "hen", "any", "{}", ["egg"]),
        (None, 1, "egg", "any", "{}", ["hen"]),
        (None, 2, "later", "any", "{}", ["json"]),
    ]
    result_ids = [
        "twice",
        "twice",
        None,
        "tool",
        "json",
        "args",
        "hen",
        "egg",
        "later",
        "stray",
    ]
    (chat,) = run_formatting(
        spark, messages, calls, [(None, call_id, None) for call_id in result_ids]
    )
    assert chat.problems == [
        "dependency_cycle: egg",
        "dependency_cycle: hen",
        "invalid_arguments: args: $ required",
        "invalid_arguments: args: $.days maximum",
        "malformed_arguments: json",
        "missing_id",
        "missing_result: lost",
        "missing_role",
        "missing_turn",
        "orphan_result: stray",
        "repeated_id: twice",
        "unknown_tool: tool",
        "unmet_dependency: later",
        "unmet_dependency: never",
    ]
    roles = [message["role"] for message in json.loads(chat.chat_json)["messages"]]
    assert (chat.n_calls, roles.count("tool"), roles.count(None)) == (9, 10, 2)
    assert long_text in chat.chat_json and not chat.is_valid


def test_splits_large_conversation_or_turn_into_bounded_parts(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 50)
    messages = [(1, turn, "user", str(turn)) for turn in range(300)]
    calls = [(2, 0, "same", "any", f'{{"n": {n}}}', None) for n in range(300)]
    parts = run_formatting(
        spark, messages, calls, [(2, "same", "r")] * 300, events_per_part=20
    )
    contents = [
        m["content"] for p in parts[:15] for m in json.loads(p.chat_json)["messages"]
    ]
    assert contents == [str(turn) for turn in range(300)]
    assert sum(part.n_calls for part in parts) == 300
    assert sum(part.chat_json.count('"role":"tool"') for part in parts) == 300
    assert max(part.n_calls + part.n_messages for part in parts) <= 40


def test_split_turn_preserves_order_and_reports_cycles_across_parts(spark):
    # Synthetic calls: a chain whose IDs sort in reverse dependency order, and a dependency cycle.
    ids = [f"call{n:02}" for n in reversed(range(40))]
    calls = [(None, 1, ids[n], "any", "{}", ids[:n][-1:]) for n in range(40)]
    calls += [(2, 1, ids[n], "any", "{}", [ids[n - 1]]) for n in range(40)]
    results = [(conv_id, call_id, "done") for conv_id, _, call_id, *_ in calls]
    messages = [(None, turn, "user", str(turn)) for turn in range(3)]
    parts = run_formatting(spark, messages, calls, results, events_per_part=7)
    chain, cycle = (
        [part for part in parts if part.conv_id == conv_id] for conv_id in (None, 2)
    )

    formatted = [
        message for part in chain for message in json.loads(part.chat_json)["messages"]
    ]
    actual_order = [
        m.get("tool_call_id", m["content"]) for m in formatted if "content" in m
    ]
    assert actual_order == ["0", "1", *ids, "2"] and all(
        part.is_valid for part in chain
    )
    problems = {problem for part in cycle for problem in part.problems}
    assert problems == {f"dependency_cycle: {call_id}" for call_id in ids}
    assert max(part.n_calls for part in parts) == 7


def test_empty_input_returns_no_rows(spark):
    assert run_formatting(spark) == []


@pytest.mark.parametrize(
    "text",
    ["", "NaN", "1e999", '"\\ud800"', "[" * 200 + "]" * 200, "[" * 10**5],
    ids=len,
)
def test_parse_json_rejects_invalid_or_non_portable_input(text):
    with pytest.raises(ValueError):
        parse_json(text)


def test_equivalent_json_has_same_canonical_form():
    variants = ['{"b": [1.0, true], "a": "\\u00e9"}', '{"a":"é","b":[10e-1,true]}']
    assert {canonical_json(parse_json(text)) for text in variants} == {
        '{"a":"é","b":[1,true]}'
    }


def test_schema_violations_include_json_path():
    value = {"city": "", "days": True, "units": ["C", True], "more": None}
    expected = [
        "$.city minLength",
        "$.days type",
        "$.more not allowed",
        "$.units[1] enum",
    ]
    assert list(iter_schema_violations(value, WEATHER)) == expected
