from __future__ import annotations

import json

from batchgate.llm import tool_calls as tc

CALLS = "conv_id long, turn long, call_id string, name string, arguments string, after array<string>"
RESULTS = "conv_id long, turn long, call_id string, content string"
TOOLS = "name string, parameter string, type string, required boolean"


def test_links_steps_and_faults(spark):
    """Chat turns made up for the test."""
    calls = [
        (1, 1, "a", "search", '{"query": "x",  "limit": 3}', []),
        (1, 1, "a", "search", '{"query": "x",  "limit": 3}', []),
        (1, 3, "b", "search", '{"limit": "3", "more": 1}', ["a", "unknown"]),
        (1, 5, "c", "search", "{oops", ["a", "b"]),
        (1, 5, "d", "other", "{}", ["e"]),
        (1, 7, "e", "clock", "[1]", ["d"]),
        (2, 1, "a", "clock", "{}", None),
        (None, 1, "a", "clock", None, None),
        (3, 9, "z", None, None, None),
    ]
    results = [(1, 2, "a", "found"), (1, 1, "b", "early"), (2, 2, "q", None), (2, 2, None, "no id")]
    tools = [("search", "query", "STRING", True), ("search", "limit", "BIGINT", False), ("clock", None, None, False)]
    frames = (spark.createDataFrame(r, s) for r, s in ((calls, CALLS), (results, RESULTS), (tools, TOOLS)))
    got = {(r.conv_id, r.call_id): r for r in tc.format_tool_calls(*frames).collect()}
    assert {k: (r.link, r.step, r.errors) for k, r in got.items()} == {
        (1, "a"): ("linked", 0, []),
        (1, "b"): ("early result", 1, ["missing query", "unknown more", "wrong type of limit"]),
        (1, "c"): ("no result", 2, ["arguments are no JSON object"]),
        (1, "d"): ("no result", None, ["unknown tool"]),
        (1, "e"): ("no result", None, ["arguments are no JSON object"]),
        (2, "a"): ("no result", 0, []),
        (2, "q"): ("no call", None, []),
        (3, "z"): ("no result", 0, []),
    }
    message = json.loads(got[1, "a"].message)
    assert message == {"arguments": '{"limit":3,"query":"x"}', "id": "a", "name": "search", "result": "found"}


def test_empty_tables(spark):
    frames = (spark.createDataFrame([], s) for s in (CALLS, RESULTS, TOOLS))
    assert tc.format_tool_calls(*frames).count() == 0
