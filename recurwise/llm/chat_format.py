"""Chat messages with linked tool calls, as canonical JSON.

Calls are joined with their results by identifier, checked against the tools'
schemas and put in an order in which every call follows those it depends on.
Each message, call and result becomes one JSON text with sorted keys and no
spare white space. Rows stay separate, so that a conversation of any length is
spread over the cluster; sorting by ``conv_id, turn, step, call_id, part``
reads it in order. All of it runs on Spark's built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recurwise.llm.tables import cut_lineage

#: For each schema type, what Spark calls the JSON values that fit.
JSON_TYPES = {
    "string": "STRING",
    "integer": "BIGINT",
    "number": "(BIGINT|DOUBLE|FLOAT|DECIMAL.*)",
    "boolean": "BOOLEAN",
    "array": "ARRAY<.*",
    "object": "OBJECT<.*",
}


def call_steps(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, step): 0 for calls that depend on no other, else one more than the latest they depend on.

    ``after`` lists the ids that a call depends on; ids without a call don't
    count. Calls in a circle, and those that wait for them, have no row.
    """
    ids = calls.select("conv_id", "call_id").distinct()
    waits = calls.select("conv_id", "call_id", F.explode("after").alias("before")).distinct()
    waits = cut_lineage(waits.join(ids.withColumnRenamed("call_id", "before"), ["conv_id", "before"]))
    done = cut_lineage(ids.join(waits, ["conv_id", "call_id"], "left_anti").withColumn("step", F.lit(0)))
    ready, step = done, 0
    while not waits.isEmpty() and not ready.isEmpty():
        step += 1
        waiting = waits.select("conv_id", "call_id").distinct()
        waits = cut_lineage(waits.join(ready.select("conv_id", F.col("call_id").alias("before")), ["conv_id", "before"], "left_anti"))
        ready = cut_lineage(waiting.join(waits, ["conv_id", "call_id"], "left_anti").withColumn("step", F.lit(step)))
        done = done.union(ready)
    return done


def argument_problem(arguments: Column, parameters: Column) -> Column:
    """The first thing wrong with a call's arguments (a variant), or null; ``parameters`` are the tool's, null for an unknown tool."""
    given = F.transform_values(arguments.cast("map<string,variant>"), lambda _, v: F.schema_of_variant(v))
    fits = lambda p: F.coalesce(*(F.when(p["type"] == name, given[p["parameter"]].rlike(f"^{kind}$")) for name, kind in JSON_TYPES.items()), F.lit(False))
    wrong = F.transform(
        parameters,
        lambda p: F.when(~F.map_contains_key(given, p["parameter"]), F.when(p["required"], F.concat(F.lit("missing argument: "), p["parameter"])))
        .when(~fits(p), F.concat(F.lit("wrong type: "), p["parameter"])),
    )
    known = F.transform(parameters, lambda p: p["parameter"])
    unknown = F.transform(F.array_sort(F.array_except(F.map_keys(given), known)), lambda k: F.concat(F.lit("unknown argument: "), k))
    return (
        F.when(parameters.isNull(), "unknown tool")
        .when(arguments.isNull() | ~F.schema_of_variant(arguments).startswith("OBJECT"), "arguments are no JSON object")
        .otherwise(F.get(F.filter(F.concat(wrong, unknown), lambda x: x.isNotNull()), 0))
    )


def format_chats(turns: DataFrame, calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row for each message, call and result: conv_id, turn, step, call_id, part, json and problem.

    ``turns`` has conv_id, turn, role and text; ``calls`` conv_id, turn,
    call_id, tool, arguments (JSON text) and after (ids); ``results`` conv_id,
    call_id and content; ``tools`` tool, parameter, type and required. A result
    stands in the turn of its call. ``problem`` says why a call is no good: an
    unknown tool, arguments that don't fit its schema, no result, or a circle
    of dependencies. Results without a call are left out, as are rows without
    a conv_id or call_id. Of several results of a call the smallest text
    counts. A null text is an empty content. Repeated rows are each returned.
    """
    calls = calls.where("conv_id is not null and call_id is not null")
    messages = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.lit(0).alias("step"), F.lit("").alias("call_id"), F.lit(0).alias("part"),
        F.to_json(F.struct(F.coalesce("text", F.lit("")).alias("content"), "role")).alias("json"), F.lit(None).cast("string").alias("problem"),
    )
    schemas = tools.groupBy("tool").agg(F.sort_array(F.collect_set(F.struct("parameter", "type", F.coalesce("required", F.lit(False)).alias("required")))).alias("parameters"))
    answers = results.groupBy("conv_id", "call_id").agg(F.min(F.coalesce("content", F.lit(""))).alias("content"))
    linked = calls.select("conv_id", "turn", "call_id", "tool", F.try_parse_json("arguments").alias("parsed"))
    linked = linked.join(schemas, "tool", "left").join(answers, ["conv_id", "call_id"], "left").join(call_steps(calls), ["conv_id", "call_id"], "left")
    problem = F.coalesce(argument_problem(F.col("parsed"), F.col("parameters")), F.when(F.col("content").isNull(), "no result"), F.when(F.col("step").isNull(), "circular dependency"))
    call = F.to_json(F.struct(F.col("parsed").alias("arguments"), F.col("call_id").alias("id"), F.col("tool").alias("name"), F.lit("tool_call").alias("role")))
    answer = F.to_json(F.struct("content", F.col("call_id").alias("id"), F.lit("tool").alias("role")))
    parts = F.array(F.struct(F.lit(1).alias("part"), call.alias("json")), F.struct(F.lit(2).alias("part"), F.when(F.col("content").isNotNull(), answer).alias("json")))
    linked = linked.select("conv_id", "turn", "step", "call_id", problem.alias("problem"), F.explode(parts).alias("p")).where("p.json is not null")
    return messages.union(linked.select("conv_id", "turn", "step", "call_id", "p.part", "p.json", "problem"))
