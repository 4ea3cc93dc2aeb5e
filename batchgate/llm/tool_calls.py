"""Formats chats with tool calls: links calls to results, orders and validates them.

Calls and results meet in a hash join on (conversation, call id). A call may use the
results of others, which it names in ``after``; calls get the step in which they can
run. Arguments are checked against the tools' parameters one by one, by a join, and are
written as canonical JSON: keys sorted, no white space. A message stays a row of its
own, so a very long conversation never meets in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.llm.tables import materialize

CALL = ["conv_id", "call_id"]


def link_calls(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Each call with its result, and a row without a call for each result that answers none.

    ``calls``: conv_id, turn, call_id, name, arguments (JSON text), after (ids of calls whose results it uses),
    and content if the calls come with text of their own;
    ``results``: conv_id, turn, call_id, content. Adds result, result_turn and link: 'linked', 'no result',
    'no call', or 'early result' for a result that stands before its call. Of repeated ids the first turn counts.
    """

    def first(df: DataFrame, columns: list[str]) -> DataFrame:
        row = F.min(F.struct("turn", *columns)).alias("row")
        return df.where("conv_id is not null and call_id is not null").groupBy(*CALL).agg(row).select(*CALL, "row.*")

    answers = first(results, ["content"]).select(*CALL, F.col("turn").alias("result_turn"), F.col("content").alias("result"), F.lit(True).alias("answered"))
    if "content" not in calls.columns:
        calls = calls.withColumn("content", F.lit(None).cast("string"))
    both = first(calls, ["name", "arguments", "after", "content"]).withColumn("called", F.lit(True)).join(answers, CALL, "full")
    link = (
        F.when(F.col("called").isNull(), "no call")
        .when(F.col("answered").isNull(), "no result")
        .when(F.col("result_turn") < F.col("turn"), "early result")
        .otherwise("linked")
    )
    return both.withColumn("link", link).drop("called", "answered")


def order_calls(calls: DataFrame) -> DataFrame:
    """conv_id, call_id and step: 0 for calls that use no other's result, else one more than the last call used.

    Calls in a circle, and those that wait for them, have no step. Names of unknown calls are ignored.
    """
    nodes = materialize(calls.where("conv_id is not null and call_id is not null").select(*CALL, "after").dropDuplicates(CALL), "calls")
    known = nodes.select("conv_id", F.col("call_id").alias("uses"))
    waits = materialize(nodes.select(*CALL, F.explode("after").alias("uses")).distinct().join(known, ["conv_id", "uses"]), "waits")
    done = nodes.join(waits, CALL, "left_anti").select(*CALL, F.lit(0).alias("step"))
    while not waits.isEmpty():  # one turn for each step of the longest chain
        done = materialize(done, "ordered")
        ready = done.select("conv_id", F.col("call_id").alias("uses"), "step")
        state = waits.join(ready, ["conv_id", "uses"], "left").groupBy(*CALL).agg(F.count_if(F.col("step").isNull()).alias("missing"), (F.max("step") + 1).alias("step"))
        new = materialize(state.where("missing = 0").select(*CALL, "step"), "ready")
        if new.isEmpty():
            break
        done, waits = done.union(new), materialize(waits.join(new, CALL, "left_anti"), "waits")
    return nodes.select(*CALL).join(done, CALL, "left")


def check_arguments(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """Adds arguments as canonical JSON and errors, the sorted faults of each call's arguments.

    ``tools``: name, parameter, type (as schema_of_variant names it, such as STRING or BIGINT), required;
    a tool without parameters has one row with a null parameter. Text that is no JSON object gives null arguments.
    """
    parsed = calls.withColumn("_v", F.try_parse_json("arguments"))
    parsed = materialize(parsed.withColumn("_v", F.when(F.schema_of_variant("_v").startswith("OBJECT"), F.to_json("_v"))), "parsed")
    given = parsed.sparkSession.sql(
        "select conv_id, call_id, name, a.key as parameter, schema_of_variant(a.value) as given "
        "from {parsed}, lateral variant_explode(parse_json(_v)) a where _v is not null",
        parsed=parsed,
    )
    wanted = parsed.where("_v is not null").select(*CALL, "name").join(tools, "name").where("parameter is not null")
    fault = (
        F.when(F.col("type").isNull(), F.concat(F.lit("unknown "), "parameter"))
        .when(F.col("given").isNull() & F.col("required"), F.concat(F.lit("missing "), "parameter"))
        .when(F.col("given") != F.col("type"), F.concat(F.lit("wrong type of "), "parameter"))
    )
    faults = wanted.join(given, [*CALL, "name", "parameter"], "full").select(*CALL, fault.alias("fault")).where("fault is not null")
    faults = faults.groupBy(*CALL).agg(F.sort_array(F.collect_set("fault")).alias("found"))
    names = tools.select("name").distinct().withColumn("_tool", F.lit(True))
    whole = F.when(F.col("name").isNull(), F.array().cast("array<string>")).when(F.col("_tool").isNull(), F.array(F.lit("unknown tool")))
    errors = whole.when(F.col("_v").isNull(), F.array(F.lit("arguments are no JSON object"))).otherwise(F.coalesce("found", F.array().cast("array<string>")))
    return parsed.join(names, "name", "left").join(faults, CALL, "left").withColumns({"arguments": F.col("_v"), "errors": errors}).drop("_v", "_tool", "found")


def format_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call (or result without one), with its link, step, errors and canonical JSON message.

    Rows without a conversation or call id cannot be linked and are left out.
    """
    linked = check_arguments(link_calls(calls, results), tools).join(order_calls(calls), CALL, "left")
    message = F.to_json(F.struct("arguments", "content", F.col("call_id").alias("id"), "name", "result"))
    return linked.select(*CALL, "turn", "name", "link", "step", "errors", message.alias("message"))
