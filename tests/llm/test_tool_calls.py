"""Types and key order of tool arguments. All calls here are made up for the test."""

from __future__ import annotations

from attrition.llm import tool_calls


def test_json_types_are_checked_and_nested_keys_sorted(spark):
    arguments = {"good": '{"o": {"b": [1, {"d": 1, "c": "2"}], "a": null}, "n": 5, "s": "5"}', "quoted": '{"n": "5", "s": "x"}', "array": '{"n": 5, "s": [1]}', "number": '{"n": 5, "s": 7}', "part": '{"n": 5.5, "s": "x"}'}
    calls = spark.createDataFrame([(1, i, k, "f", v, None) for i, (k, v) in enumerate(arguments.items())], "conv_id long, turn long, call_id string, name string, arguments string, after string")
    results = spark.createDataFrame([], "conv_id long, turn long, call_id string, content string")
    tools = spark.createDataFrame([("f", [("n", "integer", True), ("s", "string", True), ("o", "object", False)])], "name string, parameters array<struct<name:string,type:string,required:boolean>>")
    rows = {r.call_id: r for r in tool_calls.link_tool_calls(calls, results, tools).collect()}
    assert {k: r.problems for k, r in rows.items()} == {"good": [], "quoted": ["wrong type of n"], "array": ["wrong type of s"], "number": ["wrong type of s"], "part": ["wrong type of n"]}
    assert rows["good"].record == '{"arguments":{"n":5,"o":{"a":null,"b":[1,{"c":"2","d":1}]},"s":"5"},"id":"good","name":"f","result":null}'
