"""Linking of tool calls and their results in chat data.

Calls and results meet in a join on conversation and call id.  Chats may use an id again, so a result belongs to the last
turn before it that called with its id, and a reference to the last such call before it.  Calls that use other calls' results, written as
{"$ref": "<call id>"} in their arguments, come after them: each call gets a depth, and (depth, turn, place) is a
topological order of a conversation.  Arguments are checked against the tools' JSON schemas, and every linked call is
written as canonical JSON.
"""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from itertools import groupby
from operator import itemgetter
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plateau.llm.common import map_rows, small_or_shuffled
from plateau.session import checkpoint_dir

CALLS = "array<struct<id: string, function: struct<name: string, arguments: string>>>"
# References of one conversation that are sorted in one pass.
SORTED_AT_ONCE = 100_000
# Turns without a conversation get numbers from here down, each its own.
APART = -(1 << 62)
REFERENCE = r'"\$ref"\s*:\s*"([^"\\]+)"'
KINDS = {
    "object": lambda v: isinstance(v, dict),
    "array": lambda v: isinstance(v, list),
    "string": lambda v: isinstance(v, str),
    "boolean": lambda v: isinstance(v, bool),
    "null": lambda v: v is None,
    "number": lambda v: isinstance(v, (int, float)) and not isinstance(v, bool),
    "integer": lambda v: isinstance(v, int) and not isinstance(v, bool) or isinstance(v, float) and v.is_integer(),
}


# Keywords that say nothing about which values are right.
NOTES = frozenset("$schema $id $comment title description default examples deprecated readOnly writeOnly format".split())
LIMITS = {
    "minimum": lambda v, limit: v >= limit, "maximum": lambda v, limit: v <= limit,
    "exclusiveMinimum": lambda v, limit: v > limit, "exclusiveMaximum": lambda v, limit: v < limit,
}
SIZES = {"minLength": (str, 1), "maxLength": (str, -1), "minItems": (list, 1), "maxItems": (list, -1)}
CHECKED = frozenset("type enum const pattern required properties additionalProperties items anyOf allOf".split()) | LIMITS.keys() | SIZES.keys() | NOTES


class SchemaFault(ValueError):
    """A schema that can't be read, or that asks for more than is checked here."""


def readable(text: str) -> str:
    """Text with halves of character pairs, which no encoding holds, written as JSON escapes."""
    return re.sub("[\ud800-\udfff]", lambda half: f"\\u{ord(half[0]):04x}", text)


def canonical(value: Any) -> str:
    """JSON with sorted keys and no spare white space."""
    return readable(json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False))


def _no_number(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def schema_error(value: Any, schema: dict | bool, path: str = "$") -> str | None:
    """The first place where a value breaks its JSON schema.

    Checks the keywords in CHECKED; a schema with others, or with nonsense in these, raises SchemaFault instead of letting
    wrong values pass.  A reference to another call's result fits any schema.
    """
    if isinstance(schema, bool):
        return None if schema else f"{path}: not allowed"
    if not isinstance(schema, dict):
        raise SchemaFault(f"{path}: the schema is no object")
    if unknown := sorted(schema.keys() - CHECKED):
        raise SchemaFault(f"{path}: {unknown[0]} is not supported")
    if isinstance(value, dict) and value.keys() == {"$ref"}:
        return None
    kinds = schema.get("type", [])
    kinds = kinds if isinstance(kinds, list) else [kinds]
    if strange := [kind for kind in kinds if not isinstance(kind, str) or kind not in KINDS]:
        raise SchemaFault(f"{path}: unknown type {strange[0]}")
    if kinds and not any(KINDS[kind](value) for kind in kinds):
        return f"{path}: not {' or '.join(kinds)}"
    allowed = schema.get("enum", [schema["const"]] if "const" in schema else None)
    if allowed is not None and not any(canonical(value) == canonical(one) for one in allowed):
        return f"{path}: not one of the allowed values"
    for name, within in LIMITS.items():
        if name in schema and not KINDS["number"](schema[name]):
            raise SchemaFault(f"{path}: {name} is no number")
        if name in schema and KINDS["number"](value) and not within(value, schema[name]):
            return f"{path}: out of range"
    for name, (kind, sign) in SIZES.items():
        if name in schema and not KINDS["number"](schema[name]):
            raise SchemaFault(f"{path}: {name} is no number")
        if name in schema and isinstance(value, kind) and sign * len(value) < sign * schema[name]:
            return f"{path}: too {'short' if sign > 0 else 'long'}"
    if "pattern" in schema and isinstance(value, str):
        try:
            if not re.search(schema["pattern"], value):
                return f"{path}: doesn't match {schema['pattern']}"
        except (re.error, TypeError) as error:
            raise SchemaFault(f"{path}: unreadable pattern") from error
    for one in schema.get("allOf", []):
        if error := schema_error(value, one, path):
            return error
    if "anyOf" in schema and all([schema_error(value, one, path) for one in schema["anyOf"]]):
        return f"{path}: fits none of the alternatives"
    if isinstance(value, dict):
        known, others = schema.get("properties", {}), schema.get("additionalProperties", True)
        for name in schema.get("required", []):
            if name not in value:
                return f"{path}.{name}: missing"
        for name in sorted(value):
            if name not in known and others is False:
                return f"{path}.{name}: unknown"
            if error := schema_error(value[name], known.get(name, others), f"{path}.{name}"):
                return error
    if isinstance(value, list):
        for at, item in enumerate(value):
            if error := schema_error(item, schema.get("items", True), f"{path}[{at}]"):
                return error
    return None


def judge(arguments: str | None, schema: str | None) -> tuple[str | None, str | None, Any]:
    """Status of a call's arguments (None if they are right), what is wrong, and the value to write down.

    Arguments that are no JSON, or are nested too deeply to be read, are written down as the text they are.
    """
    try:
        value = json.loads(arguments or "{}", parse_constant=_no_number)
        canonical(value)
    except (ValueError, RecursionError):
        return "invalid", "$: not JSON", arguments
    if schema is None:
        return "unknown_tool", None, value
    try:
        error = schema_error(value, json.loads(schema))
    except (ValueError, TypeError, AttributeError, RecursionError) as fault:
        return "bad_schema", readable(str(fault)) if isinstance(fault, SchemaFault) else "$: unreadable schema", value
    return ("invalid", readable(error), value) if error else (None, None, value)


def _references(calls: DataFrame) -> DataFrame:
    """conv_id, call and the call it needs, each call being its id and its number among the calls with that id.

    A reference to an id means the last call with it before, or the first one when all come later.
    """
    call = F.struct("call_id", "n")
    asked = calls.select("conv_id", F.explode(F.array_distinct(F.regexp_extract_all("arguments", F.lit(REFERENCE), F.lit(1)))).alias("call_id"), "turn", "place", F.lit(0).alias("made"), call.alias("call"))
    both = asked.union(calls.select("conv_id", "call_id", "turn", "place", F.lit(1), call))
    same = Window.partitionBy("conv_id", "call_id")
    before = F.sum("made").over(same.orderBy("turn", "place", "made").rowsBetween(Window.unboundedPreceding, 0))
    numbered = both.select("*", before.alias("before"), F.max("made").over(same).alias("known")).filter("made = 0 and known = 1")
    return numbered.select("conv_id", "call", F.struct("call_id", F.greatest("before", F.lit(1)).alias("n")).alias("needs"))


def _sorted_calls(rows):
    """Depth of each call of a conversation, from its references; calls in or behind a circle are left out."""
    for conversation, references in groupby(rows, itemgetter(0)):
        open_, users = Counter(), defaultdict(list)
        for _, *call, needed, n in references:
            open_[tuple(call)] += 1
            users[needed, n].append(tuple(call))
        depth = {call: 0 for call in users if not open_[call]}
        ready = list(depth)
        for call in ready:
            yield conversation, *call, depth[call]
            for user in users.get(call, ()):
                depth[user] = max(depth.get(user, 0), depth[call] + 1)
                open_[user] -= 1
                if not open_[user]:
                    ready.append(user)


def _depths_by_rounds(needs: DataFrame) -> DataFrame:
    """The same for conversations of any size, in as many rounds of joins as calls are deep."""
    done = needs.select("conv_id", F.col("needs").alias("call")).distinct().join(needs, ["conv_id", "call"], "left_anti").withColumn("depth", F.lit(0)).checkpoint()
    newest = done
    while not newest.isEmpty():
        # A call is ready when all that it needs is done; only calls behind the newest ones can have become ready.
        touched = needs.join(newest.select("conv_id", F.col("call").alias("needs")), ["conv_id", "needs"], "left_semi").select("conv_id", "call").distinct()
        state = needs.join(touched, ["conv_id", "call"], "left_semi").join(done.withColumnRenamed("call", "needs"), ["conv_id", "needs"], "left")
        newest = state.groupBy("conv_id", "call").agg((F.max("depth") + 1).alias("depth"), F.count_if(F.col("depth").isNull()).alias("open")).filter("open = 0").drop("open").checkpoint()
        done = done.union(newest).checkpoint()
    return done


def call_depths(calls: DataFrame) -> DataFrame:
    """`calls` (conv_id, call_id, n, turn, place, arguments, ...) with their depth: one more than the deepest call they refer to.

    `n` numbers the calls with one id.  References to calls that don't exist don't count.  Calls in a circle, or behind
    one, have no depth.
    """
    needs = _references(calls).distinct().checkpoint()
    large = needs.groupBy("conv_id").count().filter(F.col("count") > SORTED_AT_ONCE).select("conv_id").checkpoint()
    flat = needs.join(large, "conv_id", "left_anti").select("conv_id", "call.*", F.col("needs.call_id").alias("needed_id"), F.col("needs.n").alias("needed_n"))
    done = map_rows(flat.repartition("conv_id").sortWithinPartitions("conv_id"), _sorted_calls, {"conv_id": "long", "call_id": "string", "n": "long", "depth": "int"}).select(
        "conv_id", F.struct("call_id", "n").alias("call"), "depth")
    if not large.isEmpty():
        done = done.union(_depths_by_rounds(needs.join(large, "conv_id", "left_semi").select(needs.columns).checkpoint()))
    known = needs.select("conv_id", "call").distinct().withColumn("refers", F.lit(True))
    return calls.withColumn("call", F.struct("call_id", "n")).join(done, ["conv_id", "call"], "left").join(known, ["conv_id", "call"], "left").withColumn(
        "depth", F.when(F.col("refers"), F.col("depth")).otherwise(0)).drop("refers", "call")


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """A row per tool call, and per result that is no call's.

    `messages` has conv_id, turn, role, text, tool_calls (JSON, on assistant turns) and tool_call_id (on tool turns);
    `tools` has name and parameters (a JSON schema).  When a turn calls several times with one id, the results
    with it answer the calls in their order.  A turn without a conv_id belongs to no chat and is linked to no other; unreadable tool_calls hold no calls.

    `status` is ok, unanswered, orphan (a result without a call), duplicate (a result whose calls have theirs),
    unknown_tool, invalid or bad_schema (see `error`) or circular.
    """
    checkpoint_dir(messages.sparkSession)
    rows = messages.select(F.coalesce("conv_id", F.lit(APART) - F.monotonically_increasing_id()).cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text", "tool_calls", "tool_call_id")
    made = rows.filter("role = 'assistant'").select("conv_id", "turn", F.posexplode(F.from_json("tool_calls", CALLS)).alias("place", "call"))
    call_id = F.coalesce("call.id", F.concat_ws(".", F.lit("#"), "turn", "place"))
    same = Window.partitionBy("conv_id", "call_id")
    calls = made.select("conv_id", call_id.alias("call_id"), F.coalesce("turn", F.lit(-1)).alias("turn"), "place", "call.function.name", "call.function.arguments")
    order = ["place", "name", "arguments"]
    calls = calls.select(
        "*", F.row_number().over(same.orderBy("turn", *order)).cast("long").alias("n"),
        F.col("turn").alias("asked"), F.row_number().over(Window.partitionBy("conv_id", "call_id", "turn").orderBy(*order)).alias("nth")).checkpoint()
    given = rows.filter("role = 'tool' and tool_call_id is not null").select(
        "conv_id", F.col("tool_call_id").alias("call_id"), F.coalesce("turn", F.lit(-1)).alias("turn"), "text", F.lit(None).cast("long").alias("asked"))
    both = given.withColumn("given", F.lit(True)).union(calls.select("conv_id", "call_id", "turn", F.lit(None), "asked", F.lit(False)).distinct())
    last = F.max("asked").over(same.orderBy("turn", "given").rowsBetween(Window.unboundedPreceding, 0))
    results = both.withColumn("asked", F.coalesce(last, F.min("asked").over(same))).filter("given").select(
        "conv_id", "call_id", "asked", F.row_number().over(Window.partitionBy("conv_id", "call_id", "asked").orderBy("turn", "text")).alias("nth"), F.struct("turn", "text").alias("r"))
    schemas = tools.filter("name is not null").groupBy("name").agg(F.min("parameters").alias("schema")).checkpoint()
    linked = call_depths(calls).join(results, ["conv_id", "call_id", "asked", "nth"], "full").join(small_or_shuffled(schemas, 10_000), "name", "left").select(
        "conv_id", "call_id", "depth", F.nullif(F.coalesce("turn", "r.turn"), F.lit(-1)).alias("turn"), "place", "name", "arguments", F.col("r").isNotNull(), "r.text", "schema", F.col("asked").isNotNull())

    def checked(rows):
        for conv, call, depth, turn, place, name, arguments, answered, result, schema, asked in rows:
            status, error, value = judge(arguments, schema)
            if place is None:
                status, error = "duplicate" if asked else "orphan", None
            elif status is None:
                status = "circular" if depth is None else "ok" if answered else "unanswered"
            message = canonical({"arguments": value, "id": call, "name": name, "result": result})
            yield None if conv <= APART else conv, depth, turn, place, call, name, status, error, message

    return map_rows(linked, checked, {"conv_id": "long", "depth": "int", "turn": "long", "place": "int", "call_id": "string", "name": "string", "status": "string", "error": "string", "message": "string"})
