"""Linking of tool calls and results in conversations, as canonical JSON.

Calls and results are joined by their identifier. A call may use the result of
an earlier one; the number of calls before it in such a chain gives the order in
which to present them. Arguments are checked against the tool's declared
parameters and written with their JSON types and with keys sorted at every
level, so equal calls give equal text.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrition.llm.text import reliable

KEY = ["conv_id", "call_id"]


def quoted(value: Column) -> Column:
    """A string as a JSON string."""
    return F.regexp_replace(F.to_json(F.array(value)), r"^\[|\]$", "")


def chain_steps(calls: DataFrame) -> DataFrame:
    """For each call, how many calls its chain has before it; null if the chain never begins.

    Each round doubles the distance that the links span, so a chain of n calls
    takes about log2(n) joins.
    """
    known = calls.select("conv_id", F.col("call_id").alias("after"), F.lit(True).alias("_known"))
    state = reliable(calls.select(*KEY, "after").join(known, ["conv_id", "after"], "left")
                     .select(*KEY, F.when(F.col("_known"), F.col("after")).alias("up"), F.when(F.col("_known"), 1).otherwise(0).cast("long").alias("step")))
    open_links, span, total = state.where("up is not null").count(), 1, state.count()
    while open_links and span <= total:
        above = state.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("_up"), F.col("step").alias("_step"))
        state = reliable(state.join(above, ["conv_id", "up"], "left").select(*KEY, F.col("_up").alias("up"), (F.col("step") + F.coalesce("_step", F.lit(0))).alias("step")))
        open_links, span = state.where("up is not null").count(), 2 * span
    return state.select(*KEY, F.when(F.col("up").isNull(), F.col("step")).alias("step"))


#: What ``schema_of_variant`` says of values of each declared type.
KINDS = {"integer": r"^(BIGINT|DECIMAL\(\d+,0\))$", "number": "^(BIGINT|DECIMAL|DOUBLE)", "boolean": "^BOOLEAN$", "string": "^STRING$", "array": "^ARRAY", "object": "^OBJECT"}


def argument_problems(arguments: Column, parameters: Column) -> Column:
    """What is wrong with arguments (a map of variants), given the tool's parameters (name, type, required)."""
    value = lambda p: F.element_at(arguments, p["name"])
    given = lambda p: value(p).isNotNull() & ~F.is_variant_null(value(p))
    wrong_kind = lambda p: reduce(or_, [(p["type"] == name) & ~F.schema_of_variant(value(p)).rlike(kind) for name, kind in KINDS.items()])
    wrong = F.filter(parameters, lambda p: given(p) & wrong_kind(p))
    missing = F.filter(parameters, lambda p: p["required"] & ~given(p))
    extra = F.array_except(F.map_keys(arguments), F.transform(parameters, lambda p: p["name"]))
    return F.when(parameters.isNull(), F.array(F.lit("unknown tool"))).when(arguments.isNull(), F.array(F.lit("malformed arguments"))).otherwise(F.concat(
        F.transform(missing, lambda p: F.concat(F.lit("missing "), p["name"])),
        F.transform(wrong, lambda p: F.concat(F.lit("wrong type of "), p["name"])),
        F.transform(extra, lambda name: F.concat(F.lit("undeclared "), name))))


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row for each call, and for each result without one.

    ``calls`` has conv_id, turn, call_id, name, arguments (JSON) and after (a
    call whose result it uses, or null); ``results`` has conv_id, turn, call_id
    and content; ``tools`` has name and parameters. Returns conv_id, call_id,
    turn, step (place in its chain), status, problems and record (canonical
    JSON, null unless the arguments are valid). Status is linked, pending
    (no result), invalid, circular or orphan (a result without a call). Of
    repeated identifiers in a conversation the earliest counts. Rows without
    conversation or identifier are left out.
    """
    keyed = "conv_id is not null and call_id is not null"
    calls = reliable(calls.where(keyed).groupBy(*KEY).agg(F.min(F.struct("turn", "name", "arguments", "after")).alias("c")).select(*KEY, "c.*"))
    results = results.where(keyed).groupBy(*KEY).agg(F.min(F.struct("turn", "content")).alias("result"))
    tools = tools.groupBy("name").agg(F.first("parameters").alias("parameters"))
    parsed = F.try_parse_json("arguments")
    checked = calls.join(chain_steps(calls), KEY).join(tools, "name", "left").withColumn("parsed", parsed) \
        .withColumn("problems", argument_problems(F.try_variant_get("parsed", "$", "map<string,variant>"), F.col("parameters")))
    linked = checked.join(results, KEY, "full_outer")
    status = F.when(F.col("turn").isNull() & F.col("result").isNotNull() & F.col("problems").isNull(), "orphan").when(F.size("problems") > 0, "invalid") \
        .when(F.col("step").isNull(), "circular").when(F.col("result").isNull(), "pending").otherwise("linked")
    content = F.when(F.col("result").isNull() | F.col("result.content").isNull(), F.lit("null")).otherwise(quoted(F.col("result.content")))
    record = F.concat(F.lit('{"arguments":'), F.to_json("parsed"), F.lit(',"id":'), quoted(F.col("call_id")),
                      F.lit(',"name":'), quoted(F.col("name")), F.lit(',"result":'), content, F.lit("}"))
    return linked.select(*KEY, F.coalesce("turn", "result.turn").alias("turn"), "step", status.alias("status"),
                         F.coalesce("problems", F.array().cast("array<string>")).alias("problems"), F.when(F.size("problems") == 0, record).alias("record"))
