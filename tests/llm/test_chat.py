import json

from tickerlake.llm.chat import link_tool_calls

# Made-up tool calls for the test.
CALLS = "conv_id long, turn long, call_id string, name string, arguments string, needs string, result string"
TOOLS = [("add", [("a", "integer", True), ("b", "number", True), ("note", "string", False)])]


def link(spark, calls, results=()):
    return {
        r.call_id: r
        for r in link_tool_calls(
            spark.createDataFrame([(*c, "x") for c in calls], CALLS),
            spark.createDataFrame(list(results), "call_id string, turn long, content string"),
            spark.createDataFrame(TOOLS, "name string, parameters array<struct<name: string, type: string, required: boolean>>"),
        ).collect()
    }


def test_results_join_and_json_is_canonical(spark):
    got = link(
        spark,
        [(1, 1, "c1", "add", '{ "b": 2.5, "a": 1 }', None), (1, 1, "c1", "add", '{ "b": 2.5, "a": 1 }', None), (1, 3, "c2", "add", '{"a":1,"b":2,"note":"é\\n"}', "c1"), (1, 4, None, "add", "{}", None)],
        [("c1", 2, "3.5"), ("c1", 9, "late"), ("none", 1, "x"), (None, 1, "y")],
    )
    assert set(got) == {"c1", "c2"} and got["c1"].valid and got["c2"].valid
    assert got["c1"].json == '{"arguments":{"a":1,"b":2.5},"id":"c1","name":"add","result":"3.5"}'
    assert json.loads(got["c2"].json)["arguments"]["note"] == "é\n" and json.loads(got["c2"].json)["result"] is None
    assert got["c1"].result_turn == 2


def test_errors(spark):
    got = link(
        spark,
        [
            (1, 1, "type", "add", '{"a":"1","b":2}', None), (1, 2, "missing", "add", '{"a":1}', None),
            (1, 3, "extra", "add", '{"a":1,"b":2,"z":0}', None), (1, 4, "tool", "sub", "{}", None),
            (1, 5, "broken", "add", '{"a":', None), (1, 6, "null", "add", None, None), (1, 7, "list", "add", "[1]", None),
        ],
    )
    assert {k: list(r.errors) for k, r in got.items()} == {
        "type": ["not integer: a"], "missing": ["missing b"], "extra": ["unknown z"], "tool": ["unknown tool"],
        "broken": ["not an object"], "null": ["not an object"], "list": ["not an object"],
    }


def test_order_follows_needs(spark):
    chain = [(1, 100 - i, f"k{i}", "add", '{"a":1,"b":1}', f"k{i - 1}" if i else None) for i in range(40)]
    circle = [(2, i, f"r{i}", "add", '{"a":1,"b":1}', f"r{(i + 1) % 3}") for i in range(3)]
    got = link(spark, chain + circle + [(2, 9, "behind", "add", '{"a":1,"b":1}', "r0"), (2, 9, "lost", "add", '{"a":1,"b":1}', "gone")])
    ordered = sorted((r for r in got.values() if r.conv_id == 1), key=lambda r: tuple(r.place))
    assert [r.call_id for r in ordered] == [f"k{i}" for i in range(40)]
    assert {k for k, r in got.items() if "circular" in r.errors} == {"r0", "r1", "r2", "behind"}
    assert link(spark, []) == {}
