"""Link tool calls with their results, and write them as canonical training records.

Calls and results meet in a hash join on their identifier.  A call may need the results
of others; its level is one more than the highest level among those, so ordering a conversation
by level and position puts every call after what it needs.  Arguments are
checked against the tool's schema, one row per argument.  JSON is
written with sorted keys, without white space and with one form for equal numbers.  Everything runs as Spark SQL
expressions, and no conversation is gathered in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.tables import stored

#: JSON type of a schema -> pattern of the types that Spark reports for a value.
TYPES = {"string": "STRING", "integer": r"BIGINT|DECIMAL\(\d+,0\)", "number": r"BIGINT|DOUBLE|FLOAT|DECIMAL.*", "boolean": "BOOLEAN", "array": "ARRAY.*", "object": "OBJECT.*"}
KEY = ["conversation", "call_id"]


def levels(calls: DataFrame) -> DataFrame:
    """``(conversation, call_id, level)`` from ``(conversation, call_id, needs)``, an array of call ids.

    Needs that name no call of the conversation don't count here.  Calls in a
    cycle, and those that need them, have no row.  Rows with one id are one call with the needs of
    all.

    A call's level is the length of the longest path along needs that starts at it.  Joining the paths
    of 1, 2, 4, ... steps with themselves doubles their length, and the level is then read off bit by
    bit, so the rounds of joins grow with the logarithm of the longest chain.  Where calls
    need one other each, no table of paths has more rows than there are calls."""
    known = stored(calls.select(*KEY).distinct(), "calls")
    needed = known.withColumnRenamed("call_id", "needed")
    step = calls.select(*KEY, F.explode("needs").alias("needed")).distinct().join(needed, ["conversation", "needed"], "left_semi")
    paths = [stored(step.select(*KEY, "needed"), "needs")]
    longest = known.groupBy("conversation").count().agg(F.max("count")).first()[0] or 0
    while paths[-1].head(1) and 1 << len(paths) - 1 < longest:
        onward = paths[-1].select("conversation", F.col("call_id").alias("needed"), F.col("needed").alias("end"))
        paths.append(stored(paths[-1].join(onward, ["conversation", "needed"]).select(*KEY, F.col("end").alias("needed")).distinct(), "needs"))
    # A path with as many steps as there are calls passes one of them twice.
    endless = paths.pop().select(*KEY).distinct()
    ordered = stored(known.join(endless, KEY, "left_anti").withColumn("level", F.lit(0)).withColumn("at", F.col("call_id")), "levels")
    for k in reversed(range(len(paths))):
        longer = paths[k].select("conversation", F.col("call_id").alias("at"), F.col("needed").alias("end"))
        moved = ordered.join(longer, ["conversation", "at"], "left")
        moved = moved.select(*KEY, (F.col("level") + F.when(F.col("end").isNotNull(), 1 << k).otherwise(0)).alias("level"), F.coalesce("end", "at").alias("at"))
        farthest = moved.groupBy(*KEY).agg(F.max("level").alias("level"))
        ordered = stored(moved.join(farthest, [*KEY, "level"], "left_semi").select(*KEY, "level", "at").distinct(), "levels")
    return ordered.select(*KEY, "level").distinct()


def _plain_number(number: Column) -> Column:
    """One form for all JSON numbers of equal value: ``100`` for ``1e2``, ``100.0`` and ``100``.

    Digits are moved as text, so none is lost; outside of 1e-7 to 1e21 the form is ``15e-9``."""
    part = lambda k: F.regexp_extract(number, r"^-?([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?$", k)
    exponent = F.coalesce(F.nullif(part(3), F.lit("")).cast("int"), F.lit(0)) - F.length(part(2))
    all_digits = F.ltrim(F.concat(part(1), part(2)), F.lit("0"))
    digits = F.rtrim(all_digits, F.lit("0"))
    exponent = exponent + F.length(all_digits) - F.length(digits)
    point = F.length(digits) + exponent  # digits before the point
    size = (
        F.when((exponent >= 0) & (point <= 21), F.concat(digits, F.repeat(F.lit("0"), exponent)))
        .when((exponent < 0) & (point > 0), F.concat(F.substring(digits, F.lit(1), point), F.lit("."), F.substring(digits, point + 1, F.length(digits))))
        .when((exponent < 0) & (point > -7), F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .otherwise(F.concat(digits, F.lit("e"), exponent.cast("string")))
    )
    return F.when(digits == "", "0").otherwise(F.concat(F.when(number.startswith("-"), "-").otherwise(""), size))


def canonical_json(value: Column) -> Column:
    """JSON text of a variant with sorted keys, no white space and one form for equal numbers."""
    # JSON text holds no control characters, so two of them can stand for escaped backslashes and quotes.
    marked = F.replace(F.replace(F.to_json(value), F.lit("\\\\"), F.lit("\x01")), F.lit('\\"'), F.lit("\x02"))
    tokens = lambda part: F.regexp_extract_all(part, F.lit("[-0-9][-+.0-9eE]*|[^-0-9]+"), F.lit(0))
    plain = lambda part: F.array_join(F.transform(tokens(part), lambda t: F.when(t.rlike("^[-0-9]"), _plain_number(t)).otherwise(t)), "")
    # Between quotes, every second part is a string.
    parts = F.transform(F.split(marked, '"', -1), lambda part, i: F.when(i % 2 == 0, plain(part)).otherwise(part))
    return F.replace(F.replace(F.array_join(parts, '"'), F.lit("\x02"), F.lit('\\"')), F.lit("\x01"), F.lit("\\\\"))


def argument_errors(calls: DataFrame, schemas: DataFrame) -> DataFrame:
    """``(name, arguments, errors)`` for each distinct faulty pair of ``calls``.

    ``schemas(name, parameter, type, required)`` has one row per parameter.  Faults are unknown tools,
    arguments that are no JSON object, unknown or missing parameters, and
    values of another type; a JSON null passes for an optional parameter."""
    pair = ["name", "arguments"]
    parsed = calls.select(*pair).distinct().withColumn("parsed", F.try_parse_json("arguments"))
    tools = schemas.select("name").distinct()
    readable = F.coalesce(F.schema_of_variant("parsed").startswith("OBJECT"), F.lit(False))
    unknown = parsed.join(tools, "name", "left_anti").select(*pair, F.lit("unknown tool").alias("error"))
    checked = parsed.join(tools, "name", "left_semi")
    unreadable = checked.where(~readable).select(*pair, F.lit("arguments are no JSON object").alias("error"))
    objects = checked.where(readable)
    given = objects.lateralJoin(calls.sparkSession.tvf.variant_explode(F.col("parsed").outer())).select(*pair, F.col("key").alias("parameter"), F.schema_of_variant("value").alias("found"))
    expected = objects.select(*pair).join(schemas, "name")
    compared = expected.join(given, [*pair, "parameter"], "full_outer")
    fits = reduce(lambda rest, t: F.when(F.col("type") == t, F.col("found").rlike(f"^({TYPES[t]})$")).otherwise(rest), TYPES, F.lit(False))
    fault = (
        F.when(F.col("type").isNull(), F.concat(F.lit("unknown parameter "), "parameter"))
        .when(F.col("found").isNull() & F.col("required"), F.concat(F.lit("missing "), "parameter"))
        .when(F.col("found").isNull() | (F.col("found") == "VOID") & ~F.col("required"), None)
        .when(~fits, F.concat("parameter", F.lit(" is no "), "type"))
    )
    faults = compared.select(*pair, fault.alias("error")).where("error IS NOT NULL")
    return unknown.union(unreadable).union(faults).groupBy(*pair).agg(F.array_sort(F.collect_set("error")).alias("errors"))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call, and per result without a call: ``conversation, call_id, level, position, valid, errors, record``.

    ``calls`` has ``conversation, call_id, position, name, arguments`` (JSON text) and ``needs`` (ids of
    calls whose results it uses), ``results`` has ``conversation, call_id, output``.
    ``record`` is the call with its result as canonical JSON.  A call without a result, with several
    different ones, in a cycle of needs or with faulty arguments is kept and
    says so in ``errors``; of several results the smallest is linked.  Calls with NULL in their key
    have no level and no result.  A result whose key names no call has the error ``no call``, and
    neither level nor position."""
    outputs = results.groupBy(*KEY).agg(F.min("output").alias("output"), (F.min("output") != F.max("output")).alias("several"), F.lit(True).alias("answered"))
    faults = argument_errors(calls, schemas).select(F.col("name").alias("n"), F.col("arguments").alias("a"), "errors")
    linked = calls.join(outputs, KEY, "left").join(levels(calls), KEY, "left").join(faults, F.col("name").eqNullSafe(F.col("n")) & F.col("arguments").eqNullSafe(F.col("a")), "left")
    notes = F.array(F.when(F.col("answered").isNull(), "no result"), F.when(F.col("several"), "several results"), F.when(F.col("level").isNull(), "needs can't be ordered"))
    errors = F.concat(F.coalesce("errors", F.array().cast("array<string>")), F.filter(notes, lambda e: e.isNotNull()))
    arguments = F.coalesce(F.try_parse_json("arguments"), F.to_variant_object(F.struct("arguments")))
    # Keys are in alphabetical order, so the arguments come first.
    rest = lambda name: F.to_json(F.struct(F.col("call_id").alias("id"), name.alias("name"), F.col("output").alias("result")), {"ignoreNullFields": "false"})
    record = lambda arguments, name: F.concat(F.lit('{"arguments":'), F.coalesce(arguments, F.lit("null")), F.lit(","), F.substr(rest(name), F.lit(2)))
    answered = linked.select(*KEY, "level", "position", (F.size(errors) == 0).alias("valid"), errors.alias("errors"), record(canonical_json(arguments), F.col("name")).alias("record"))
    nothing = F.lit(None).cast("string")
    orphans = results.join(calls.select(*KEY), KEY, "left_anti").select(
        *KEY, F.lit(None).cast("int").alias("level"), F.lit(None).cast(dict(calls.dtypes)["position"]).alias("position"),
        F.lit(False).alias("valid"), F.array(F.lit("no call")).alias("errors"), record(nothing, nothing).alias("record"),
    )
    return answered.union(orphans)
