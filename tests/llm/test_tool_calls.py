"""Tool calls linked with their results. All conversations here are made up for the test."""

from __future__ import annotations

import json

from quotelake.llm.tool_calls import argument_fault, format_tool_chats

SCHEMAS = {"find": {"properties": {"q": {"type": "string"}, "n": {"type": "integer"}}, "required": ["q"]}}


def test_calls_are_linked_ordered_and_checked(spark):
    messages = spark.createDataFrame([(1, 0, "user", "hé"), (1, 1, "assistant", None)],
                                     "conv_id long, turn long, role string, text string")
    calls = spark.createDataFrame([
        (1, 0, "b", "find", '{"q": "x", "n": 2}', "a"), (1, 0, "a", "find", '{"n": 2, "q": "y"}', None),
        (1, 0, "a", "find", '{"n": 2, "q": "y"}', None), (1, 1, "c", "find", '{"n": true, "q": ""}', None),
        (1, 1, "d", "find", "{", None), (1, 1, "e", "gone", "{}", None), (1, 1, "f", "find", '{"q": ""}', None),
        (2, 0, "g", "find", '{"q": ""}', "h"), (2, 0, "h", "find", '{"q": ""}', "g")],
        "conv_id long, turn long, call_id string, name string, arguments string, needs string")
    results = spark.createDataFrame([(1, x, "ok") for x in "abcdez"] + [(2, "g", None), (2, "h", "ok")],
                                    "conv_id long, call_id string, content string")
    rows = format_tool_chats(messages, calls, results, SCHEMAS).collect()
    made = {r.call_id: r for r in rows if r.role_order == 1}
    assert (made["a"].level, made["b"].level) == (0, 1)
    assert {k: r.fault for k, r in made.items()} == {
        "a": None, "b": None, "c": "n is not integer", "d": "not JSON", "e": "unknown tool", "f": "no result",
        "g": "circular", "h": "circular"}
    assert made["a"].json == '{"role":"assistant","tool_call":{"arguments":{"n":2,"q":"y"},"id":"a","name":"find"}}'
    assert [r.fault for r in rows if r.call_id == "z"] == ["no call"]
    assert {json.loads(r.json)["content"] for r in rows if r.role_order == 0} == {"hé", None}
    assert format_tool_chats(messages.limit(0), calls.limit(0), results.limit(0), SCHEMAS).count() == 0


def test_calls_without_an_id_all_stay(spark):
    calls = spark.createDataFrame([(1, 0, None, "find", '{"q": "x"}', None)] * 2 + [
        (1, 0, None, "find", '{"q": "y"}', None), (None, 0, "a", "find", '{"q": "z"}', None)],
        "conv_id long, turn long, call_id string, name string, arguments string, needs string")
    results = spark.createDataFrame([(1, None, "ok")] * 2, "conv_id long, call_id string, content string")
    messages = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    rows = format_tool_chats(messages, calls, results, SCHEMAS).collect()
    assert sorted(r.fault for r in rows) == ["no call"] * 2 + ["no id"] * 4


def test_a_call_follows_all_calls_that_it_needs(spark):
    needs = {"a": None, "b": ["a"], "c": ["b", "a"], "d": ["a", "c", "gone"], "e": ["f", "a"], "f": ["e"], "g": ["f"], "h": []}
    calls = spark.createDataFrame([(1, 0, k, "find", '{"q": ""}', v) for k, v in needs.items()],
                                  "conv_id long, turn long, call_id string, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, k, "ok") for k in needs], "conv_id long, call_id string, content string")
    messages = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    rows = [r for r in format_tool_chats(messages, calls, results, SCHEMAS).collect() if r.role_order == 1]
    assert {r.call_id: r.level for r in rows} == {
        "a": 0, "b": 1, "c": 2, "d": 3, "e": None, "f": None, "g": None, "h": 0}


def test_schemas_with_several_types_or_none():
    schema = {"properties": {"any": {}, "free": True, "none": {"type": "null"}, "some": {"type": ["integer", "null"]}}}
    assert argument_fault('{"any": [1], "free": 2, "none": null, "some": null}', schema) is None
    assert argument_fault('{"some": true}', schema) == "some is not integer or null"
    assert argument_fault('{"none": 0}', schema) == "none is not null"
