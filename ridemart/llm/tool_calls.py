"""Chat records with tool calls, checked, put in order and written as canonical JSON.

Logs hold a conversation's messages, the tool calls made in it and the results that came back as separate
records, in any order, with gaps and repeats.  Calls and results are linked by their identifier in a hash
join.  A call may use the result of another by naming it (``{"$ref": "<call id>"}`` in its arguments), so the calls of a turn
are put in topological order.  Arguments are validated against the tool's schema.  What comes out is JSON with
sorted keys and no spare white space, so that equal messages are equal texts.
"""

from __future__ import annotations

import heapq
import json
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = {
    "string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None),
}


def canonical(value: Any) -> str:
    """JSON with sorted keys, no white space between tokens and text as it is."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def problems(value: Any, schema: dict, at: str = "$") -> list[str]:
    """Where ``value`` departs from ``schema``: the JSON Schema keywords type, enum, minimum, maximum,
    properties, required, additionalProperties and items.  A reference to another call's result fits any type."""
    if isinstance(value, dict) and set(value) == {"$ref"}:
        return []
    kinds = schema.get("type")
    kinds = [kinds] if isinstance(kinds, str) else kinds or []
    fits = lambda k: isinstance(value, KINDS[k]) and (k == "boolean" or not isinstance(value, bool))
    if kinds and not any(map(fits, kinds)):
        return [f"{at}: not {' or '.join(kinds)}"]
    found = []
    if "enum" in schema and value not in schema["enum"]:
        found.append(f"{at}: not among the allowed values")
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        if value < schema.get("minimum", value) or value > schema.get("maximum", value):
            found.append(f"{at}: out of range")
    if isinstance(value, dict):
        fields = schema.get("properties", {})
        found += [f"{at}.{k}: missing" for k in schema.get("required", []) if k not in value]
        for k in sorted(value):
            if k in fields:
                found += problems(value[k], fields[k], f"{at}.{k}")
            elif schema.get("additionalProperties") is False:
                found.append(f"{at}.{k}: unknown")
    if isinstance(value, list) and "items" in schema:
        for i, x in enumerate(value):
            found += problems(x, schema["items"], f"{at}[{i}]")
    return found


def references(value: Any) -> set[str]:
    """The identifiers of the calls whose results ``value`` uses."""
    if isinstance(value, dict):
        if set(value) == {"$ref"}:
            return {str(value["$ref"])}
        value = list(value.values())
    return set().union(*map(references, value)) if isinstance(value, list) else set()


def in_order(needs: dict[str, set[str]]) -> list[str] | None:
    """Identifiers so that each follows those it needs, the smallest first where there is a choice; null if
    they need each other in a circle.  Needed identifiers that are not keys are taken as done."""
    open_needs = {k: {n for n in v if n in needs} for k, v in needs.items()}
    users: dict[str, list[str]] = {}
    for k, v in open_needs.items():
        for n in v:
            users.setdefault(n, []).append(k)
    ready = [k for k, v in open_needs.items() if not v]
    heapq.heapify(ready)
    out = []
    while ready:
        out.append(k := heapq.heappop(ready))
        for u in users.get(k, []):
            open_needs[u].discard(k)
            if not open_needs[u]:
                heapq.heappush(ready, u)
    return out if len(out) == len(needs) else None


def _message(role: str | None, text: str | None, calls: list, schemas: dict[str, dict]) -> tuple[str, list[str]]:
    """One message as canonical JSON with the results of its calls behind it, and what is wrong with it."""
    wrong, parsed = [], {}
    for call in calls:
        name = call["call_id"]
        try:
            arguments = json.loads(call["arguments"] or "{}")
            canonical(arguments).encode()  # half a surrogate pair is no text
            references(arguments)
            departures = problems(arguments, schemas.get(call["tool"], {}))
        except ValueError:
            wrong.append(f"{name}: arguments are not JSON")
            continue
        except RecursionError:
            wrong.append(f"{name}: arguments are nested too deeply")
            continue
        if call["tool"] not in schemas:
            wrong.append(f"{name}: unknown tool")
        wrong += [f"{name}: {p}" for p in departures]
        if call["result"] is None:
            wrong.append(f"{name}: no result")
        parsed[name] = (call, arguments)
    order = in_order({k: references(a) for k, (_, a) in parsed.items()})
    if order is None:
        wrong.append("calls need each other in a circle")
        order = sorted(parsed)
    message: dict[str, Any] = {"role": role, "content": text}
    if order:
        message["tool_calls"] = [{"id": k, "name": parsed[k][0]["tool"], "arguments": parsed[k][1]} for k in order]
    results = [{"role": "tool", "tool_call_id": k, "content": parsed[k][0]["result"]} for k in order if parsed[k][0]["result"] is not None]
    return ",".join(map(canonical, [message, *results])), wrong


def link(turns: DataFrame, calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """Join the records of conversations to chat texts.

    ``turns`` holds (conv_id, turn, role, text), ``calls`` (conv_id, turn, call_id, tool, arguments) and
    ``results`` (call_id, result) and, if identifiers are used again in other conversations, conv_id; ``schemas`` gives
    each tool's schema of arguments.

    Returns a row per turn: (conv_id, turn, messages, n_calls, problems). ``messages`` is the turn's message and the
    results of its calls as canonical JSON, so that a conversation's texts, joined by commas in turn order,
    are a JSON array's content; ``problems`` lists what is wrong and is empty for a turn fit for training.
    Calls and results that repeat an identifier within a conversation count once, the smallest where they differ; calls without an identifier and
    calls of turns that do not exist are left out.  Turns that are repeated stay so.
    """
    calls = calls.where("call_id IS NOT NULL").groupBy("conv_id", "call_id").agg(F.min(F.struct("turn", "tool", "arguments")).alias("c"))
    keys = [k for k in ("conv_id", "call_id") if k in results.columns]
    results = results.where("call_id IS NOT NULL").groupBy(*keys).agg(F.min("result").alias("result"))
    linked = calls.join(results, keys, "left").select(
        F.col("conv_id").alias("__conv"), F.col("c.turn").alias("__turn"),
        F.struct("call_id", "c.tool", "c.arguments", "result").alias("call"),
    )
    by_turn = linked.groupBy("__conv", "__turn").agg(F.sort_array(F.collect_list("call")).alias("calls"))
    rows = turns.select("conv_id", "turn", "role", "text").join(
        by_turn, (F.col("conv_id") == F.col("__conv")) & F.col("turn").eqNullSafe(F.col("__turn")), "left"
    ).select("conv_id", "turn", "role", "text", "calls")

    @F.pandas_udf("messages string, problems array<string>")
    def write(role: pd.Series, text: pd.Series, calls: pd.Series) -> pd.DataFrame:
        found = [_message(r, t, [] if c is None else list(c), schemas) for r, t, c in zip(role, text, calls)]
        return pd.DataFrame(found, columns=["messages", "problems"])

    return rows.withColumn("__out", write("role", "text", "calls")).select(
        "conv_id", "turn", "__out.messages", F.greatest(F.size("calls"), F.lit(0)).alias("n_calls"), "__out.problems"
    )
