"""Format chats with tool calls as ordered, validated, canonical JSON records.

Uses only built-in Spark functions. A conversation is never collected into one row or task: each
message, call and result is a separate row, and sorting by ``SORT_COLUMNS`` gives the chat order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.json_schema import canonical_json, violations
from daybook.sources.workspace import materialize

SORT_COLUMNS = ("conv_id", "turn", "step", "call_id", "record")


def format_chats(
    messages: DataFrame, calls: DataFrame, results: DataFrame, tools: DataFrame
) -> DataFrame:
    """Return one row per message, call and result, with ``kind``, JSON ``record`` and ``problems``.

    The inputs are messages (``conv_id``, ``turn``, ``role``, ``text``), calls (``conv_id``,
    ``turn``, ``call_id``, ``tool``, JSON ``arguments``, and the ids it ``depends_on``), results
    (``conv_id``, ``call_id``, ``content``) and tools (``tool``, JSON Schema of its ``parameters``).
    Other columns are ignored, and text is never truncated.

    Within a turn the message has ``step`` 0. Calls follow in waves (topological levels): each call
    comes after the results of its dependencies, and each wave is followed by its results. Calls in
    or downstream of a cycle have a null step, and an orphaned result also has a null turn.

    Messages are not deduplicated. Calls and results are deduplicated by id within a conversation
    and flagged with ``repeated id``, keeping the first call by turn, dependencies, tool and
    arguments, and the minimum result. Matching on ``conv_id``, ``turn`` and ``call_id`` is
    null-safe. Null fields are omitted from records, null arguments are treated as ``{}``, and
    empty inputs produce no rows.

    Dependencies are resolved on ids alone, so arguments and contents are shuffled only once.
    """
    graph = materialize(_deduplicate_calls(calls), "calls")
    # The join key is unique on every side, so there are no hot keys and hash tables are balanced.
    joined = (
        _deduplicate_calls(calls, "tool", "arguments")
        .join(_resolve_dependencies(graph).hint("shuffle_hash"), "id", "left")
        .join(_deduplicate_results(results).hint("shuffle_hash"), "id", "full")
    )
    joined = _validate_calls(joined, tools)

    has_call = F.isnotnull("n_calls")
    has_result = F.isnotnull("n_results")
    call_id = F.col("id.call_id")
    wave = F.when(
        F.expr("in_cycle IS NOT TRUE") & has_call, F.coalesce("wave", F.lit(0))
    )
    call = _event_struct(
        "call",
        2 * wave + 1,
        canonical_json(
            type=F.lit("tool_call"),
            id=call_id,
            name=F.col("tool"),
            arguments=F.coalesce("parsed", F.col("arguments").try_cast("variant")),
            depends_on=F.when(F.size("depends_on") > 0, F.col("depends_on")),
        ),
        {
            "repeated id": "n_calls > 1",
            "no result": "n_results IS NULL",
            "unknown tool": "schema IS NULL",
            "arguments are not JSON": "parsed IS NULL",
            "unknown dependency": "needs_unknown",
            "dependency on a later turn": "needs_later",
            "dependency cycle": "in_cycle",
        },
    )
    call = call.withField("problems", F.concat(call["problems"], "violations"))
    result = _event_struct(
        "result",
        2 * wave + 2,
        canonical_json(
            type=F.lit("tool_result"),
            id=call_id,
            name=F.col("tool"),
            content=F.col("content"),
        ),
        {"repeated id": "n_results > 1", "no call": "n_calls IS NULL"},
    )
    events = F.array_compact(
        F.array(F.when(has_call, call), F.when(has_result, result))
    )
    tool_rows = joined.select("id.conv_id", "turn", call_id, F.inline(events))

    role, text = (F.col(name).cast("string") for name in ("role", "text"))
    record = canonical_json(type=F.lit("message"), role=role, content=text)
    message = _event_struct(
        "message", F.lit(0), record, {"no role": "role IS NULL"}
    ).alias("event")
    null_id = F.lit(None).cast("string").alias("call_id")
    message_rows = messages.select("conv_id", "turn", message).select(
        "conv_id", "turn", null_id, "event.*"
    )
    return message_rows.union(tool_rows)


def _event_struct(
    kind: str, step: Column, record: Column, checks: dict[str, str]
) -> Column:
    problems = [F.when(F.expr(condition), name) for name, condition in checks.items()]
    return F.struct(
        F.lit(kind).alias("kind"),
        step.cast("bigint").alias("step"),
        record.alias("record"),
        F.array_compact(F.array(*problems)).alias("problems"),
    )


def _id(df: DataFrame, conv_col: str = "conv_id", call_col: str = "call_id") -> Column:
    """Build a null-safe composite join key; null struct fields compare equal in joins.

    The fields are nullable to match a materialized id, avoiding an extra cast and shuffle in joins.
    """
    ((_, conv_type),) = df.select(conv_col).dtypes
    return F.struct(conv_col, call_col).cast(
        f"struct<conv_id: {conv_type}, call_id: string>"
    )


def _deduplicate_calls(calls: DataFrame, *extra_cols: str) -> DataFrame:
    """Keep one call per id. ``extra_cols`` don't affect the chosen ``turn`` and ``depends_on``."""
    dependencies = F.array_distinct(
        F.array_compact(F.col("depends_on").cast("array<string>"))
    )
    call_struct = F.struct(
        "turn", F.array_sort(dependencies).alias("depends_on"), *extra_cols
    )
    deduplicated = calls.groupBy(_id(calls).alias("id")).agg(
        F.min(call_struct).alias("call"), F.count("*").alias("n_calls")
    )
    return deduplicated.select("id", "call.*", "n_calls")


def _deduplicate_results(results: DataFrame) -> DataFrame:
    return results.groupBy(_id(results).alias("id")).agg(
        F.min(F.col("content").cast("string")).alias("content"),
        F.count("*").alias("n_results"),
    )


def _validate_calls(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """Add the ``parsed`` arguments, the tool's ``schema`` and any schema ``violations``.

    The tool catalog is materialized so that Spark knows its size: it broadcasts a small catalog and
    otherwise handles frequently called tools with a skew join. If a tool has several schemas, the
    lexicographically smallest is used. A schema that is null or invalid JSON accepts everything.
    """
    schema_text = F.expr("coalesce(min(CAST(parameters AS string)), '') AS text")
    catalog = materialize(tools.groupBy("tool").agg(schema_text), "tools")
    schema = F.coalesce(F.try_parse_json("text"), F.parse_json(F.lit("{}")))
    parsed = calls.join(catalog, "tool", "left").withColumns(
        {
            "parsed": F.try_parse_json(F.coalesce("arguments", F.lit("{}"))),
            "schema": F.when(F.isnotnull("text"), schema),
        }
    )
    return parsed.withColumn("violations", violations(F.col("parsed"), F.col("schema")))


def _resolve_dependencies(calls: DataFrame) -> DataFrame:
    """Return the topological level (``wave``) and error flags for each call with dependencies.

    Calls in different turns are already ordered. Within turns, Kahn's algorithm runs on all
    conversations at once: each iteration drops the edges to resolved calls, so the iteration count
    is the length of the longest chain in a turn. Any remaining edges are blocked by a cycle.
    Edges are materialized so that Spark can use a skew join for calls with very many dependents.
    """
    dependencies = calls.select("id", "turn", F.explode("depends_on").alias("needed"))
    dependencies = dependencies.withColumn(
        "needed", _id(dependencies, "id.conv_id", "needed")
    )
    targets = calls.selectExpr("id AS needed", "turn AS needed_turn", "true AS exists")
    edges = materialize(dependencies.join(targets, "needed", "left"), "edges")

    pending = edges.filter("exists AND turn <=> needed_turn").select("id", "needed")
    iterations = [pending]
    n_previous = None
    n_pending = pending.count()
    while n_pending not in (0, n_previous):
        unresolved_calls = pending.select(F.col("id").alias("needed"))
        pending = pending.join(unresolved_calls, "needed", "left_semi").select(
            "id", "needed"
        )
        iterations.append(pending := materialize(pending, "waiting"))
        n_previous, n_pending = n_pending, pending.count()

    waves = (
        df.select("id", F.lit(n).alias("wave"))
        for n, df in enumerate(iterations, start=1)
    )
    combined = edges.unionByName(
        reduce(DataFrame.union, waves), allowMissingColumns=True
    )
    return combined.groupBy("id").agg(
        F.max("wave").alias("wave"),
        (F.max("wave") == len(iterations)).alias("in_cycle"),
        F.expr("bool_or(needed IS NOT NULL AND exists IS NULL) AS needs_unknown"),
        F.expr("bool_or(needed_turn > turn) AS needs_later"),
    )
