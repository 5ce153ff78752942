"""Format tool-use conversations: link results to their calls, order and validate both, and serialise to JSON.

The input has one row per message: `conv_id`, `turn`, `role`, `text`, `tool_calls` (an array of `id`, `name`,
`arguments` as JSON text and `depends_on`, the ids of the calls it depends on) and, for tool results,
`tool_call_id`. Logs record results in arrival order. Training data requires each call to follow its
dependencies, and results to directly follow the calling message, in call order.

No step collects a whole conversation: links are resolved by joins, and positions are running totals over blocks of turns.
"""

from collections.abc import Mapping
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    first,
    flatten,
    isnull,
    lit,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from shelfwatch.llm import json_values
from shelfwatch.llm.json_values import Schema
from shelfwatch.operators.ordered import with_running_total
from shelfwatch.operators.skew import prepare_for_skew_join
from shelfwatch.runtime import materialize_to_parquet

_STRING_LIST_TYPE = pa.list_(pa.string())
_VALIDATION_RESULT_TYPE = pa.struct(
    {
        "json": pa.string(),
        "call_ids": _STRING_LIST_TYPE,
        "needed_ids": _STRING_LIST_TYPE,
        "faults": _STRING_LIST_TYPE,
    }
)
_TURN_BITS_PER_BLOCK = 12


def link_tool_calls(
    messages: DataFrame, tool_schemas: Mapping[str, Schema]
) -> DataFrame:
    """Return every message with its zero-based `position`, canonical `json` and validation errors (`faults`).

    `tool_schemas` maps each tool to the JSON Schema of its arguments. Invalid messages are never dropped. Each error is a
    code and a call id: missing_id, duplicate_call, unknown_tool, malformed_arguments (the raw text is preserved),
    invalid_arguments, dependency_cycle, unmet_dependency (no matching call in this or an earlier turn),
    unanswered_call, orphan_result (the result stays at its own turn) and duplicate_result. If several
    calls or results share an id, the first takes precedence.

    Rows are deduplicated on all six input columns. Rows with a null `conv_id` form one conversation, null turns sort
    last, ties are broken by a hash of the JSON, and a null role or text is serialised as null. Other columns
    are ignored. The output also includes `conv_id`, `turn`, `role`, `n_calls` and `exchange_start`, which is the
    calling message's position for a linked result, and the message's own position otherwise.
    """
    validated_df = _validate_messages(messages, tool_schemas)
    message_key = ["chat", "here"]
    # Link and number messages without the JSON payload, so that it is shuffled only once, at the end.
    metadata_df = materialize_to_parquet(validated_df.drop("json").distinct())
    slot = coalesce("slot", struct(col("here").alias("after"), lit(-1).alias("rank")))
    linked_df = metadata_df.join(
        _resolve_call_links(metadata_df), message_key, "left"
    ).withColumn("slot", slot)

    turn_block = coalesce(
        shiftright("slot.after.turn", _TURN_BITS_PER_BLOCK), lit(2**63 - 1)
    )
    numbered_df = with_running_total(
        linked_df, ["chat"], struct("slot", "here"), turn_block, lit(1)
    )
    numbered_df = numbered_df.withColumn(
        "exchange_start", F.min("before").over(Window.partitionBy("chat", "slot.after"))
    )
    return numbered_df.join(
        validated_df.groupBy(message_key).agg(first("json").alias("json")), message_key
    ).select(
        "chat.conv_id",
        col("before").alias("position"),
        "exchange_start",
        "here.turn",
        "role",
        "json",
        size("call_ids").alias("n_calls"),
        sort_array(concat("faults", coalesce("link_faults", array()))).alias("faults"),
    )


def serialise_chats(linked_df: DataFrame, part_size: int = 256) -> DataFrame:
    """Serialise linked messages to one JSON line per conversation `part`, starting a new part every `part_size` messages.

    Results stay in the same part as their calling message. A part may therefore exceed `part_size`, and a part
    number is skipped if results from an earlier part occupy all of its positions.
    """
    sorted_messages = sort_array(collect_list(struct("position", "json", "faults")))
    return linked_df.groupBy(
        "conv_id", expr(f"exchange_start DIV {part_size}").alias("part")
    ).agg(
        count("*").alias("n_messages"),
        F.sum("n_calls").alias("n_calls"),
        flatten(sorted_messages["faults"]).alias("faults"),
        concat(
            lit('{"messages":['), array_join(sorted_messages["json"], ","), lit("]}")
        ).alias("json"),
    )


def sort_calls_topologically(calls: list[dict]) -> tuple[list[dict], list[dict]]:
    """Sort a message's calls with Kahn's algorithm, breaking ties by input order. Also return calls blocked by a cycle."""
    index_by_id = {
        call["id"]: index
        for index, call in reversed(list(enumerate(calls)))
        if call["id"] is not None
    }
    pending_deps = [
        {
            index_by_id[dep_id]
            for dep_id in call["depends_on"] or ()
            if dep_id in index_by_id
        }
        for call in calls
    ]
    dependants: list[list[int]] = [[] for _ in calls]
    for index, deps in enumerate(pending_deps):
        for dep_index in deps:
            dependants[dep_index].append(index)
    ready = [index for index, deps in enumerate(pending_deps) if not deps]
    sorted_calls = []
    while ready:
        current = heappop(ready)
        sorted_calls.append(calls[current])
        for index in dependants[current]:
            pending_deps[index].remove(current)
            if not pending_deps[index]:
                heappush(ready, index)
    return sorted_calls, [call for call, deps in zip(calls, pending_deps) if deps]


def _validate_messages(
    messages: DataFrame, tool_schemas: Mapping[str, Schema]
) -> DataFrame:
    """Validate and serialise each message independently.

    `chat` wraps `conv_id` in a struct for null-safe joins. `here` identifies and orders a message within its conversation.
    """
    for schema in tool_schemas.values():
        json_values.require_supported_schema(schema)

    def validate_batch(contents: pa.Array) -> pa.Array:
        return pa.array(
            [
                _validate_message(content, tool_schemas)
                for content in contents.to_pylist()
            ],
            _VALIDATION_RESULT_TYPE,
        )

    content = struct("role", "text", "tool_calls", "tool_call_id")
    validated_df = messages.select(
        struct("conv_id").alias("chat"),
        struct(
            isnull("turn").alias("is_last"),
            "turn",
            xxhash64(to_json(content)).alias("tie"),
        ).alias("here"),
        "role",
        "tool_call_id",
        arrow_udf(validate_batch, from_arrow_type(_VALIDATION_RESULT_TYPE))(
            content
        ).alias("checked"),
    )
    return materialize_to_parquet(validated_df.select("*", "checked.*").drop("checked"))


def _resolve_call_links(validated_df: DataFrame) -> DataFrame:
    """Join calls, results and dependencies on call id. Return each message's `link_faults` and each result's sort key (`slot`)."""

    def explode_references(kind: str, ids: Column) -> DataFrame:
        exploded_df = validated_df.select(
            "chat", "here", lit(kind).alias("kind"), posexplode(ids).alias("rank", "id")
        )
        return exploded_df.where("id IS NOT NULL").withColumn(
            "own", struct(col("here").alias("after"), "rank")
        )

    calls_df = explode_references("call", col("call_ids"))
    results_df = explode_references("result", array("tool_call_id"))
    first_calls_df = calls_df.groupBy("chat", "id").agg(F.min("own").alias("call"))
    first_results_df = results_df.groupBy("chat", "id").agg(
        F.min("own").alias("result")
    )
    pairs_df = first_calls_df.join(
        first_results_df.hint("shuffle_hash"), ["chat", "id"], "full"
    )

    kind, position, first_call, first_result = map(
        col, ("kind", "own", "call", "result")
    )
    error_code = (
        when((kind == "call") & (position != first_call), "duplicate_call")
        .when((kind == "call") & first_result.isNull(), "unanswered_call")
        .when((kind == "result") & first_call.isNull(), "orphan_result")
        .when((kind == "result") & (position != first_result), "duplicate_result")
        .when(
            (kind == "need") & (first_call.isNull() | (first_call > position)),
            "unmet_dependency",
        )
    )
    return (
        calls_df.union(results_df)
        .union(explode_references("need", col("needed_ids")))
        .join(prepare_for_skew_join(pairs_df), ["chat", "id"], "left")
        .groupBy("chat", "here")
        .agg(
            F.min(when(kind == "result", first_call)).alias("slot"),
            collect_list(concat(error_code, lit(":"), "id")).alias("link_faults"),
        )
    )


def _validate_message(message: dict, tool_schemas: Mapping[str, Schema]) -> dict:
    sorted_calls, blocked_calls = sort_calls_topologically(
        [call for call in message["tool_calls"] or () if call]
    )
    calls = sorted_calls + blocked_calls
    errors = [f"dependency_cycle:{call['id'] or ''}" for call in blocked_calls]
    payload = {"role": message["role"], "content": message["text"]}
    for call in calls:
        arguments, call_errors = _validate_arguments(call, tool_schemas)
        payload.setdefault("tool_calls", []).append(
            {"id": call["id"], "name": call["name"], "arguments": arguments}
        )
        errors += call_errors + ["missing_id:"] * (call["id"] is None)
    if message["tool_call_id"] is not None:
        payload["tool_call_id"] = message["tool_call_id"]
    call_ids = [call["id"] for call in calls]
    external_deps = {
        dep_id for call in calls for dep_id in call["depends_on"] or ()
    } - {None, *call_ids}
    return {
        "json": json_values.canonical(payload),
        "call_ids": call_ids,
        "needed_ids": sorted(external_deps),
        "faults": errors,
    }


def _validate_arguments(
    call: dict, tool_schemas: Mapping[str, Schema]
) -> tuple[object, list[str]]:
    call_id = call["id"] or ""
    errors = [] if call["name"] in tool_schemas else [f"unknown_tool:{call_id}"]
    try:
        arguments = json_values.parse(call["arguments"] or "")
    except ValueError:
        return call["arguments"], [*errors, f"malformed_arguments:{call_id}"]
    violations = json_values.violations(arguments, tool_schemas.get(call["name"], True))
    return arguments, errors + [
        f"invalid_arguments:{call_id}:{violation}" for violation in violations
    ]
