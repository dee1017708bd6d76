"""Format chats with tool use: link calls to their results, then order, validate and serialise them.

Chats are routed by size. Short chats are shuffled once, and their calls are hash-joined to results
within a task. Long chats are never held in a single task: messages are expanded into events without
grouping, Spark does the hash join, and positions come from sliced ordered scans. Both paths return the same rows.
"""

import heapq
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    explode,
    lit,
    octet_length,
    struct,
    to_json,
    when,
    xxhash64,
)

from tablewright.functions.ordering import asc_sort_key
from tablewright.llm import json_values
from tablewright.llm.json_values import Schema, canonical
from tablewright.llm.tasks import iter_tuples, map_to_tuples
from tablewright.operators.joins import semi_join, anti_join, skew_join
from tablewright.operators.ordered import Groups, RunningSum
from tablewright.runtime.scratch import leaving_only_result, materialize
from tablewright.runtime.sizes import (
    shuffle_partitions,
    repartition_for_parallelism,
    estimate_task_count,
)

TOOL_CALLS_SCHEMA = "array<struct<id: string, name: string, arguments: string>>"

# In arguments, {"$result": "<call id>"} references the result of another call.
RESULT_REFERENCE = "$result"

_INPUT_TYPES = {
    "conv_id": "long",
    "turn": "long",
    "role": "string",
    "text": "string",
    "tool_calls": TOOL_CALLS_SCHEMA,
    "tool_call_id": "string",
}
_EVENT_SCHEMA = """
    conv_id long, message long, step int, turn long, kind string, call_id string,
    needs array<string>, problems array<string>, json string"""
_LINKED_SCHEMA = "conv_id long, position long, turn long, kind string, call_id string, problems array<string>, json string"


class _Event(NamedTuple):
    """A message, call or result. ``needs`` lists referenced call ids that are not defined in the same message."""

    turn: int | None
    kind: str
    call_id: str | None
    needs: list[str]
    problems: list[str]
    json: str


def link_tool_calls(
    messages: DataFrame, tools: Mapping[str, Schema], chat_bytes: int = 1024 * 1024
) -> DataFrame:
    """Return one row per message, call and result, numbered in causal order within each chat.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``, ``tool_calls`` and ``tool_call_id``; a
    row with the role ``tool`` is a result. ``tools`` maps each tool name to the JSON Schema of its arguments.

    Returns ``conv_id``, a zero-based ``position``, the logged ``turn``, ``kind``, ``call_id``, ``problems``
    and the canonical ``json``. Messages are ordered by turn. Each message is followed by its calls,
    topologically sorted by their references, and each call is immediately followed by its result,
    wherever that was logged. The n-th result with a given id is matched to the n-th call with that id.

    Invalid rows are flagged, not dropped. ``problems`` lists ``malformed_arguments``, ``unknown_tool``,
    schema violations, ``circular_reference``, ``unresolved_reference``, ``unanswered`` and ``orphan``.
    Identical rows are deduplicated. Rows with a null ``conv_id`` form one chat, null turns sort last, and
    ties are broken by content hash. Null text stays null, and a null call id never matches.

    :param chat_bytes: maximum size of a chat held in memory by a single task. Does not affect the result.
    """
    for schema in tools.values():
        json_values.check_schema(schema)

    typed_df = messages.select(
        *(col(name).cast(dtype) for name, dtype in _INPUT_TYPES.items())
    )
    keyed_df = typed_df.withColumn("chat", xxhash64("conv_id"))
    chat_sizes = keyed_df.groupBy("chat").agg(
        F.sum(octet_length(_message_json())).alias("bytes")
    )
    long_chats = materialize(chat_sizes.where(col("bytes") > chat_bytes).select("chat"))
    if long_chats.isEmpty():
        return _link_short_chats(typed_df, tools)
    short_chat_events = _link_short_chats(
        anti_join(keyed_df, long_chats, "chat").drop("chat"), tools
    )
    return short_chat_events.union(
        _link_long_chats(semi_join(keyed_df, long_chats, "chat").drop("chat"), tools)
    )


def _message_json() -> Column:
    return to_json(struct(*_INPUT_TYPES))


def _link_short_chats(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Link calls to results by streaming sorted partitions, holding one chat in memory at a time."""

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        unique_messages = (message for message, _ in groupby(iter_tuples(batches)))
        for conv_id, chat in groupby(unique_messages, key=itemgetter(0)):
            events = [
                event
                for _, *message in chat
                for event in _message_to_events(*message, tools)
            ]
            for position, event in enumerate(_causal_order(events)):
                yield conv_id, position, event.turn, event.kind, event.call_id, event.problems, event.json

    partitioned_df = messages.repartition(
        estimate_task_count(messages, shuffle_partitions(messages.sparkSession)),
        "conv_id",
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        "conv_id", asc_nulls_last("turn"), xxhash64(_message_json())
    )
    return map_to_tuples(sorted_df, link_partition, _LINKED_SCHEMA)


def _causal_order(events: Sequence[_Event]) -> Iterator[_Event]:
    """Yield a chat's events with each result directly after its call, appending link errors to ``problems``."""
    result_queues = defaultdict(deque)
    call_to_result = {}
    for i, event in enumerate(events):
        if event.kind == "result" and event.call_id is not None:
            result_queues[event.call_id].append(i)
    for i, event in enumerate(events):
        if event.kind == "call" and result_queues[event.call_id]:
            call_to_result[i] = result_queues[event.call_id].popleft()

    matched_results = set(call_to_result.values())
    seen_call_ids = set()
    for i, event in enumerate(events):
        if not seen_call_ids.issuperset(event.needs):
            event.problems.append("unresolved_reference")
        if event.kind == "call":
            seen_call_ids.add(event.call_id)
        if i in call_to_result:
            yield from (event, events[call_to_result[i]])
        elif i not in matched_results:
            if event.call_id is not None:
                event.problems.append(
                    "unanswered" if event.kind == "call" else "orphan"
                )
            yield event


def _link_long_chats(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Link calls to results in chats of any length, processing one message at a time."""

    def explode_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, *fields, message_hash in iter_tuples(batches):
            for step, event in enumerate(_message_to_events(*fields, tools)):
                yield conv_id, message_hash, step, *event

    exploded_df = map_to_tuples(
        repartition_for_parallelism(messages).withColumn(
            "message", xxhash64(_message_json())
        ),
        explode_messages,
        _EVENT_SCHEMA,
    )
    event_key = struct(
        col("conv_id"), asc_sort_key(col("turn")).alias("turn"), "message", "step"
    )
    events = materialize(
        exploded_df.withColumn("place", event_key).drop("message", "step")
    )
    # Duplicate rows share an event key, so deduplication and the position join need only one shuffle of the text.
    positioned_df = events.dropDuplicates(["place"]).join(
        _assign_positions(events), "place"
    )
    problems = concat("problems", "link_problems").alias("problems")
    return positioned_df.select(
        "conv_id", "position", "turn", "kind", "call_id", problems, "json"
    )


@leaving_only_result
def _assign_positions(events: DataFrame) -> DataFrame:
    """Compute the chat ``position`` and ``link_problems`` for each event key (``place``) without shuffling text."""
    events = materialize(events.drop("turn", "problems", "json").distinct())
    linked_df = events.join(_match_calls_and_results(events), "place", "left").join(
        _find_unresolved_references(events), "place", "left"
    )
    sort_keys_df = linked_df.select(
        "conv_id",
        "place",
        "kind",
        coalesce("call_place", "place").alias("cause"),
        array_compact(array("reference_problem", "link_problem")).alias(
            "link_problems"
        ),
    )
    numbered = Groups.of(sort_keys_df, "conv_id", keys_like=events).scan(
        ["cause", "kind"], number=RunningSum(lit(1))
    )
    return numbered.rows().select(
        "place", (col("number") - 1).alias("position"), "link_problems"
    )


def _call_key(call_id_col: str) -> Column:
    return struct("conv_id", col(call_id_col).alias("call_id")).alias("key")


def _match_calls_and_results(events: DataFrame) -> DataFrame:
    """Join calls to results, returning ``call_place`` and ``link_problem`` for each result or unanswered call."""
    tool_events = events.where(col("call_id").isNotNull()).select(
        _call_key("call_id"), "kind", "place"
    )
    is_call = col("kind") == "call"
    running_counts = {
        "calls": RunningSum(is_call.cast("int")),
        "results": RunningSum((~is_call).cast("int")),
    }
    numbered_df = materialize(
        Groups.of(tool_events, "key").scan(["place"], **running_counts).rows()
    )
    calls = numbered_df.where(is_call).selectExpr(
        "key", "calls AS number", "place AS call_place"
    )
    results = numbered_df.where(~is_call).selectExpr(
        "key", "results AS number", "place AS result_place"
    )
    pairs = calls.join(results.hint("shuffle_hash"), ["key", "number"], "full")
    problem = when(col("result_place").isNull(), "unanswered").when(
        col("call_place").isNull(), "orphan"
    )
    event_key = coalesce("result_place", "call_place").alias("place")
    return pairs.select(event_key, "call_place", problem.alias("link_problem"))


def _find_unresolved_references(events: DataFrame) -> DataFrame:
    """Return the event keys of calls that reference a call id not defined in the same or an earlier message."""
    references = events.withColumn("needed", explode("needs")).select(
        _call_key("needed"), "place"
    )
    first_calls = (
        events.where(col("kind") == "call")
        .groupBy(_call_key("call_id"))
        .agg(F.min("place").alias("first"))
    )
    joined_df = skew_join(references, first_calls, on="key", how="left", unique=True)
    unresolved_df = joined_df.where(
        col("first").isNull() | (col("first") > col("place"))
    )
    return unresolved_df.select(
        "place", lit("unresolved_reference").alias("reference_problem")
    ).distinct()


def _message_to_events(
    turn: int | None,
    role: str | None,
    text: str | None,
    calls: list[dict] | None,
    tool_call_id: str | None,
    tools: Mapping[str, Schema],
) -> Iterator[_Event]:
    """Yield events for a message and then its calls, flagging problems detectable from that message alone."""
    if role == "tool":
        result = {"type": "tool_result", "call_id": tool_call_id, "content": text}
        yield _Event(
            turn,
            "result",
            tool_call_id,
            [],
            ["orphan"] if tool_call_id is None else [],
            canonical(result),
        )
    else:
        yield _Event(
            turn,
            "message",
            None,
            [],
            [],
            canonical({"type": "message", "role": role, "content": text}),
        )
    if not calls:
        return

    calls = [call for call in calls if call is not None]
    validated = [_validate_arguments(call, tools) for call in calls]
    references = [_extract_references(arguments) for arguments, _ in validated]
    local_call_ids = {call["id"] for call in calls}
    sorted_indices, cyclic_indices = _topological_order(
        [call["id"] for call in calls], references
    )
    for i in cyclic_indices:
        validated[i][1].append("circular_reference")
    for i in sorted_indices + cyclic_indices:
        call, (arguments, problems) = calls[i], validated[i]
        if call["id"] is None:
            problems.append("unanswered")
        call_json = canonical({**call, "type": "tool_call", "arguments": arguments})
        yield _Event(
            turn,
            "call",
            call["id"],
            sorted(references[i] - local_call_ids),
            problems,
            call_json,
        )


def _validate_arguments(
    call: dict, tools: Mapping[str, Schema]
) -> tuple[Any, list[str]]:
    """Return parsed arguments and their problems. Missing arguments become ``{}``; malformed ones stay as text."""
    problems = [] if call["name"] in tools else ["unknown_tool"]
    try:
        arguments = json_values.parse(call["arguments"] or "{}")
    except ValueError:
        return call["arguments"], [*problems, "malformed_arguments"]
    return arguments, [
        *problems,
        *json_values.iter_violations(arguments, tools.get(call["name"], True)),
    ]


def _extract_references(arguments: Any) -> set[str]:
    candidate_ids = (
        node.get(RESULT_REFERENCE)
        for _, node in json_values.walk(arguments)
        if isinstance(node, dict)
    )
    return {call_id for call_id in candidate_ids if isinstance(call_id, str)}


def _topological_order(
    call_ids: Sequence[str | None], references: Sequence[set[str]]
) -> tuple[list[int], list[int]]:
    """Return call indices in topological order (ties broken by input order), and the indices blocked by a cycle."""
    first_index = {call_id: i for i, call_id in reversed(list(enumerate(call_ids)))}
    dependants = defaultdict(list)
    in_degree = Counter()
    for i, dependencies in enumerate(references):
        for call_id in dependencies & first_index.keys():
            dependants[first_index[call_id]].append(i)
            in_degree[i] += 1
    ready = [i for i in range(len(call_ids)) if not in_degree[i]]
    sorted_indices = []
    while ready:
        sorted_indices.append(heapq.heappop(ready))
        for i in dependants[sorted_indices[-1]]:
            in_degree[i] -= 1
            if not in_degree[i]:
                heapq.heappush(ready, i)
    return sorted_indices, sorted(+in_degree)
