"""Conversations with tool calls as canonical JSON messages.

Calls and their results arrive apart and in any order. They are joined by
identifier, ordered so that a call follows the calls it needs, and checked
against the schemas of the tools. Each message is one row, so a conversation of
any length stays spread over the cluster; sorting by ``turn``, ``level``,
``call_id`` and ``role_order`` gives its order.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from quotelake.llm.storage import stored

_TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool,
          "object": dict, "array": list, "null": type(None)}


def _has_type(value, kind: str) -> bool:
    # In Python a bool is an int, in JSON it is not a number.
    return isinstance(value, _TYPES.get(kind, object)) and (not isinstance(value, bool) or kind not in ("integer", "number"))


def argument_fault(text: str | None, schema: dict | None) -> str | None:
    """What is wrong with the JSON arguments of a call, or None."""
    if schema is None:
        return "unknown tool"
    try:
        values = json.loads(text or "")
    except ValueError:
        return "not JSON"
    if not isinstance(values, dict):
        return "not an object"
    known = schema.get("properties", {})
    for name in schema.get("required", []):
        if name not in values:
            return f"missing {name}"
    for name, value in sorted(values.items()):
        if name not in known:
            return f"unexpected {name}"
        # A property may allow one type, several or any.
        kinds = known[name].get("type") if isinstance(known[name], dict) else None
        kinds = [kinds] if isinstance(kinds, str) else kinds
        if kinds and not any(_has_type(value, kind) for kind in kinds):
            return f"{name} is not {' or '.join(kinds)}"
    return None


def canonical(value) -> str:
    """JSON with sorted keys and no spare white space."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def levels(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``level``: 0 for a call that needs no other
    call of its conversation, else one more than the highest level among the
    calls in its array ``needs``. Calls in a circle, or behind one, have no
    level. Takes as many steps as there are levels; each one drops the needs
    that are met, so the table shrinks."""
    key = ["conv_id", "call_id"]
    known = calls.select("conv_id", F.col("call_id").alias("needs"))
    unmet = stored(calls.select(*key, F.explode("needs").alias("needs")).distinct().join(
        known, ["conv_id", "needs"], "left_semi"), "unmet-needs")
    ready = stored(calls.select(*key).join(unmet, key, "left_anti").withColumn("level", F.lit(0)), "call-levels")
    done, level = ready, 0
    while not unmet.isEmpty() and not ready.isEmpty():
        level += 1
        left = stored(unmet.join(ready.select("conv_id", F.col("call_id").alias("needs")),
                                 ["conv_id", "needs"], "left_anti"), "unmet-needs")
        ready = stored(unmet.select(*key).distinct().join(left, key, "left_anti").withColumn(
            "level", F.lit(level)), "call-levels")
        done, unmet = done.unionByName(ready), left
    return done


def format_tool_chats(messages: DataFrame, calls: DataFrame, results: DataFrame,
                      schemas: dict[str, dict]) -> DataFrame:
    """Messages, calls and results of all conversations as JSON rows.

    ``messages``: conv_id, turn, role, text. ``calls``: conv_id, turn, call_id,
    name, arguments (JSON) and needs (a call_id, an array of them, or null). ``results``: conv_id,
    call_id, content. ``schemas`` has a JSON schema per tool name.

    Returns ``conv_id``, ``turn``, ``level``, ``call_id``, ``role_order``,
    ``json`` and ``fault``. Faults: wrong arguments, ``no result``, ``no call``
    (a result without a call; its turn is null), ``circular`` and ``no id`` (a
    call without call_id or conv_id). Faulty rows are kept. Nulls in texts become
    JSON nulls. Calls or results that repeat an id are taken once, of differing
    ones the smallest; those without an id match nothing and all stay.
    """
    @F.arrow_udf(StringType())
    def said(role: pa.Array, text: pa.Array) -> pa.Array:
        return pa.array([canonical({"role": r, "content": t})
                         for r, t in zip(role.to_pylist(), text.to_pylist())], pa.string())

    @F.arrow_udf(StringType())
    def called(call_id: pa.Array, name: pa.Array, arguments: pa.Array) -> pa.Array:
        out = []
        for i, n, a in zip(call_id.to_pylist(), name.to_pylist(), arguments.to_pylist()):
            try:
                a = json.loads(a or "")
            except ValueError:
                pass
            out.append(canonical({"role": "assistant", "tool_call": {"id": i, "name": n, "arguments": a}}))
        return pa.array(out, pa.string())

    @F.arrow_udf(StringType())
    def returned(call_id: pa.Array, content: pa.Array) -> pa.Array:
        return pa.array([canonical({"role": "tool", "tool_call_id": i, "content": c})
                         for i, c in zip(call_id.to_pylist(), content.to_pylist())], pa.string())

    @F.arrow_udf(StringType())
    def fault(name: pa.Array, arguments: pa.Array) -> pa.Array:
        return pa.array([argument_fault(a, schemas.get(n))
                         for n, a in zip(name.to_pylist(), arguments.to_pylist())], pa.string())

    key = ["conv_id", "call_id"]
    named = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    if not isinstance(calls.schema["needs"].dataType, ArrayType):
        calls = calls.withColumn("needs", F.array("needs"))
    one_call = calls.where(named).groupBy(key).agg(F.min(F.struct("turn", "name", "arguments", "needs")).alias("c")).select(
        *key, "c.*")
    one_result = results.where(named).groupBy(key).agg(F.min("content").alias("content"), F.lit(True).alias("answered"))
    linked = stored(one_call.withColumn("asked", F.lit(True)).join(one_result, key, "full").join(
        levels(one_call), key, "left"), "linked-calls")
    loose_calls = calls.where(~named).select(*key, "turn", "name", "arguments", F.lit(0).alias("level"),
                                             F.lit(True).alias("asked"))
    loose_results = results.where(~named).select(*key, "content", F.lit(True).alias("answered"))
    linked = linked.unionByName(loose_calls, allowMissingColumns=True).unionByName(
        loose_results, allowMissingColumns=True)
    none = F.lit(None).cast("string")
    plain = messages.select("conv_id", "turn", F.lit(-1).alias("level"), none.alias("call_id"),
                            F.lit(0).alias("role_order"), said("role", "text").alias("json"),
                            none.alias("fault"))
    asked = linked.where("asked").withColumn("wrong", fault("name", "arguments")).select(
        "conv_id", "turn", "level", "call_id", F.lit(1).alias("role_order"),
        called("call_id", "name", "arguments").alias("json"),
        F.coalesce(F.when(~named, "no id"), "wrong", F.when(F.col("level").isNull(), "circular"),
                   F.when(F.col("answered").isNull(), "no result")).alias("fault"))
    answered = linked.where("answered").select(
        "conv_id", "turn", "level", "call_id", F.lit(2).alias("role_order"),
        returned("call_id", "content").alias("json"),
        F.when(F.col("asked").isNull(), "no call").alias("fault"))
    return plain.unionByName(asked).unionByName(answered)
