"""Tool calls in chats: linked to their results, ordered, validated, serialised.

Calls and results meet in a hash join on the call's identifier.  A call may name
another one whose result it needs; calls are ordered so that none comes before
the one it needs.  Arguments are checked against the tool's parameters, and
everything is written as canonical JSON: keys sorted, no white space.  All steps are
built-in functions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.operators.joins import join_small
from tickerlake.session import ensure_checkpoint_dir

# JSON types of a parameter, by the first word of the type that Spark finds in a value.
JSON_TYPES = {
    "STRING": "string", "BIGINT": "integer", "DECIMAL": "number", "DOUBLE": "number",
    "BOOLEAN": "boolean", "ARRAY": "array", "OBJECT": "object", "VOID": "null",
}


def dependency_depth(calls: DataFrame) -> DataFrame:
    """``call_id`` and ``depth``: how many calls must come before it, one after another.

    Every call looks to the one it needs; each step doubles how far it
    looks, so a chain of a million calls takes twenty steps.  Calls in a circle,
    or behind one, have no depth (null).
    """
    ensure_checkpoint_dir(calls.sparkSession)
    known = calls.select(F.col("call_id").alias("needs"), F.lit(True).alias("known"))
    links = (
        calls.join(known, "needs", "left")
        .select("call_id", F.when(F.col("known"), F.col("needs")).alias("needs"))
        .select("call_id", "needs", F.col("needs").isNotNull().cast("long").alias("depth"))
        .checkpoint()
    )
    steps = links.count().bit_length()
    for _ in range(steps):
        if links.where("needs IS NOT NULL").isEmpty():
            break
        ahead = links.select(F.col("call_id").alias("needs"), F.col("needs").alias("next"), F.col("depth").alias("more"))
        further = links.join(ahead, "needs").select(
            "call_id", F.col("next").alias("needs"), (F.col("depth") + F.col("more")).alias("depth")
        )
        links = further.union(links.where("needs IS NULL")).checkpoint()
    return links.select("call_id", F.when(F.col("needs").isNull(), F.col("depth")).alias("depth"))


def argument_errors(arguments: Column, parameters: Column) -> Column:
    """What is wrong with parsed arguments: parameters that are missing or of
    another type, and arguments that are no parameter.  Null if the tool is unknown."""
    given = F.try_variant_get(arguments, "$", "map<string, variant>")
    kind = lambda v: F.get(
        F.split(F.schema_of_variant(v), r"[<(]"), F.lit(0)
    )
    names = F.create_map(*[F.lit(x) for pair in JSON_TYPES.items() for x in pair])

    def fault(p: Column) -> Column:
        value = F.try_element_at(given, p["name"])
        found = F.try_element_at(names, kind(value))
        fits = (found == p["type"]) | ((found == "integer") & (p["type"] == "number"))
        return F.when(value.isNull(), F.when(p["required"], F.concat(F.lit("missing "), p["name"]))).when(
            ~F.coalesce(fits, F.lit(False)), F.concat(F.lit("not "), p["type"], F.lit(": "), p["name"])
        )

    extra = F.array_except(F.map_keys(given), F.transform(parameters, lambda p: p["name"]))
    wrong = F.filter(F.transform(parameters, fault), lambda e: e.isNotNull())
    return F.when(given.isNull(), F.array(F.lit("not an object"))).otherwise(
        F.concat(wrong, F.transform(F.array_sort(extra), lambda n: F.concat(F.lit("unknown "), n)))
    )


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per distinct call with its result, place, errors and canonical JSON.

    ``calls``: ``conv_id, turn, call_id, name, arguments`` (JSON text), ``needs``
    (identifier of a call that must come first, or null).  ``results``: ``call_id, turn,
    content``.  ``tools``: ``name, parameters`` (array of name, type, required).

    Of calls or results repeated under one identifier the earliest turn counts (ties: smallest
    text).  Calls without an identifier are left out, since nothing can refer to them; so are
    results without a call.  A call without a result has a null one.  ``place`` orders the calls of a
    conversation by dependency depth and turn, ``valid`` says that ``errors`` is empty; a tool
    that is not listed and a circle of calls are errors.  Other columns are ignored.
    """
    first = F.min(F.struct("turn", "conv_id", "name", "arguments", "needs")).alias("call")
    own = calls.where("call_id IS NOT NULL").groupBy("call_id").agg(first).select("call_id", "call.*")
    answers = (
        results.where("call_id IS NOT NULL")
        .groupBy("call_id")
        .agg(F.min(F.struct("turn", "content")).alias("answer"))
        .select("call_id", F.col("answer.turn").alias("result_turn"), F.col("answer.content").alias("result"))
    )
    listed = tools.groupBy("name").agg(F.min("parameters").alias("parameters"))
    linked = own.join(dependency_depth(own), "call_id").join(answers.hint("shuffle_hash"), "call_id", "left")
    parsed = join_small(linked, listed, "name", "left").withColumn("parsed", F.try_parse_json("arguments"))
    errors = F.concat(
        F.when(F.col("parameters").isNull(), F.array(F.lit("unknown tool"))).otherwise(
            argument_errors(F.col("parsed"), F.col("parameters"))
        ),
        F.when(F.col("depth").isNull(), F.array(F.lit("circular"))).otherwise(F.array().cast("array<string>")),
    )
    record = F.struct(
        F.col("parsed").alias("arguments"), F.col("call_id").alias("id"), "name", "result"
    )
    return parsed.withColumn("errors", errors).select(
        "conv_id",
        "call_id",
        "turn",
        "result_turn",
        F.struct(F.coalesce("depth", F.lit(2**62)).alias("depth"), "turn", "call_id").alias("place"),
        (F.size("errors") == 0).alias("valid"),
        "errors",
        F.to_json(record, {"ignoreNullFields": "false"}).alias("json"),
    )
