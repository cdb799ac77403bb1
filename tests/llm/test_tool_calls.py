"""All chats, tools and results here are made up for the tests."""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F

from daybook.llm.json_schema import violations
from daybook.llm.tool_calls import SORT_COLUMNS, format_chats
from tests.helpers import make_df, get_physical_plan, rows_of
from tests.llm.corpus import with_conflicting_columns

MESSAGES = {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"}
CALLS = {
    "conv_id": "bigint",
    "turn": "bigint",
    "call_id": "string",
    "tool": "string",
    "arguments": "string",
    "depends_on": "array<string>",
}
RESULTS = {"conv_id": "bigint", "call_id": "string", "content": "string"}
TOOLS = {"tool": "string", "parameters": "string"}

STOP_SCHEMA = {
    "type": "object",
    "properties": {"city": {"type": "string"}},
    "required": ["city"],
}
ROUTE_SCHEMA = {
    "type": "object",
    "properties": {
        "days": {"type": "integer", "minimum": 1, "maximum": 7},
        "mode": {"enum": ["rail", 2, None]},
        "note": {"type": ["string", "null"]},
        "stops": {"type": "array", "items": STOP_SCHEMA},
    },
    "required": ["days"],
    "additionalProperties": False,
}


def run_format_chats(spark, messages=(), calls=(), results=()):
    tools = [
        ("route", json.dumps(ROUTE_SCHEMA)),
        ("any", None),
        ("any", None),
        (None, "{}"),
    ]
    tables = zip(
        (MESSAGES, CALLS, RESULTS, TOOLS),
        (messages, calls, results, tools),
        strict=True,
    )
    return format_chats(
        *(
            with_conflicting_columns(make_df(spark, *table), "id", "step")
            for table in tables
        )
    )


def test_json_schema_keywords_are_validated_at_any_depth(spark):
    cases = {
        '{"days": 1, "mode": null, "note": null, "stops": []}': [],
        '{"days": 7.0, "mode": 2, "note": "x", "stops": [{"city": "a", "more": 1}]}': [],
        "{}": ["$.days: required"],
        "[1]": ["$: type"],
        '{"days": "9"}': ["$.days: type"],
        '{"days": true, "note": 1}': ["$.days: type", "$.note: type"],
        '{"days": 0.5}': ["$.days: minimum", "$.days: type"],
        '{"days": 8, "mode": "2"}': ["$.days: maximum", "$.mode: enum"],
        '{"days": 1, "a.b": {"c": 1}}': ["$.a.b: not allowed"],
        '{"days": 1, "stops": [{"city": 5}, {}, null]}': [
            "$.stops[0].city: type",
            "$.stops[1].city: required",
            "$.stops[2]: type",
        ],
    }
    df = make_df(spark, {"text": "string"}, [(text,) for text in cases])

    violations_col = violations(
        F.parse_json("text"), F.parse_json(F.lit(json.dumps(ROUTE_SCHEMA)))
    )

    assert dict(df.select("text", violations_col).collect()) == cases


def test_chat_is_serialized_as_canonical_json_in_dependency_order(spark):
    text = 'a "quote"\n\\ é 世 🙂' * 50_000
    arguments = '{ "z": [1.50, {"b": null, "a": "\\u00e9"}],\n "a": true }'
    chat_df = run_format_chats(
        spark,
        messages=[(1, 2, "user", text), (1, 1, "assistant", None)],
        calls=[
            (1, 1, "a", "any", None, ["b", "b", None]),
            (1, 1, "b", "any", arguments, []),
        ],
        results=[(1, "a", ""), (1, "b", "first")],
    )

    parsed_arguments = {"z": [1.5, {"b": None, "a": "é"}], "a": True}
    expected = [
        {"type": "message", "role": "assistant"},
        {"type": "tool_call", "id": "b", "name": "any", "arguments": parsed_arguments},
        {"type": "tool_result", "id": "b", "name": "any", "content": "first"},
        {
            "type": "tool_call",
            "id": "a",
            "name": "any",
            "arguments": {},
            "depends_on": ["b"],
        },
        {"type": "tool_result", "id": "a", "name": "any", "content": ""},
        {"type": "message", "role": "user", "content": text},
    ]
    json_options = {"sort_keys": True, "separators": (",", ":"), "ensure_ascii": False}
    assert [
        (row.record, row.problems) for row in chat_df.orderBy(*SORT_COLUMNS).collect()
    ] == [(json.dumps(record, **json_options), []) for record in expected]
    plan = get_physical_plan(chat_df)
    assert "ShuffledHashJoin" in plan and "Python" not in plan


def test_invalid_references_and_arguments_are_reported_without_dropping_rows(spark):
    calls = [
        (1, 1, "twice", "any", "{}", None),
        (1, 3, "twice", "any", "{}", None),
        (1, 1, "unanswered", "route", '{"days": 9}', None),
        (1, 1, "garbled", "missing", "{oops", ["nowhere", "late"]),
        (1, 3, "late", "any", "{}", ["garbled"]),
        (1, 3, "self", "any", "{}", ["self"]),
        (1, 3, "behind", "any", "{}", ["self", "late"]),
        (None, None, None, None, None, None),
    ]
    result_call_ids = ["twice", "twice", "garbled", "late", "self", "behind"]
    results = [
        *((1, call_id, "ok") for call_id in result_call_ids),
        (2, "late", "ok"),
        (None, None, None),
    ]

    chat_df = run_format_chats(spark, [(None, None, None, None)] * 2, calls, results)

    filtered_df = chat_df.filter("kind != 'result' OR size(problems) > 0")
    malformed_call_problems = [
        "unknown tool",
        "arguments are not JSON",
        "unknown dependency",
    ]
    assert rows_of(
        filtered_df.select("kind", "call_id", "turn", "step", "problems")
    ) == [
        ("call", "behind", 3, None, ["dependency cycle"]),
        (
            "call",
            "garbled",
            1,
            1,
            [*malformed_call_problems, "dependency on a later turn"],
        ),
        ("call", "late", 3, 1, []),
        ("call", "self", 3, None, ["dependency cycle"]),
        ("call", "twice", 1, 1, ["repeated id"]),
        ("call", "unanswered", 1, 1, ["no result", "$.days: maximum"]),
        ("call", None, None, 1, ["unknown tool"]),
        *[("message", None, None, 0, ["no role"])] * 2,
        ("result", "late", None, None, ["no call"]),
        ("result", "twice", 1, 2, ["repeated id"]),
    ]


def test_call_step_is_determined_by_longest_dependency_chain(spark):
    rng, calls, depths = random.Random(1), [], {}
    for conv_id in range(30):
        call_ids = rng.sample("abcdefg", 7)
        for index, call_id in enumerate(call_ids):
            dependencies = [dep_id for dep_id in call_ids[:index] if rng.random() < 0.4]
            depths[conv_id, call_id] = max(
                (depths[conv_id, dep_id] + 1 for dep_id in dependencies), default=0
            )
            calls.append((conv_id, 0, call_id, "any", "{}", dependencies))

    steps_df = run_format_chats(spark, calls=calls).select("conv_id", "call_id", "step")

    assert rows_of(steps_df) == sorted(
        (*call_key, 2 * depth + 1) for call_key, depth in depths.items()
    )


def test_duplicate_call_is_ordered_by_dependencies_of_retained_record(spark):
    calls = [
        (1, 1, "a", "any", '{"n": 1}', ["c"]),
        (1, 1, "a", "any", '{"n": 2}', ["b"]),
        (1, 1, "b", "any", None, None),
        (1, 1, "c", "any", None, ["b"]),
    ]

    (retained_row,) = (
        run_format_chats(spark, calls=calls).filter("call_id = 'a'").collect()
    )

    record = json.loads(retained_row.record)
    assert (retained_row.step, record["depends_on"], record["arguments"]) == (
        3,
        ["b"],
        {"n": 2},
    )


def test_calls_dependencies_and_results_are_shuffled_once_each(spark):
    ids_df = spark.range(3).selectExpr(
        "id AS conv_id", "0L AS turn", "string(id) AS call_id"
    )
    calls_df = ids_df.selectExpr(
        "*", "'any' AS tool", "'{}' AS arguments", "array('0') AS depends_on"
    )
    results_df = ids_df.withColumn("content", F.lit("ok"))

    chat_df = format_chats(
        make_df(spark, MESSAGES, []), calls_df, results_df, make_df(spark, TOOLS, [])
    )

    assert get_physical_plan(chat_df).count("Exchange hashpartitioning") == 3


def test_empty_tables_produce_no_records(spark):
    assert run_format_chats(spark).collect() == []
