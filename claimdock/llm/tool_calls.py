"""Format tool-use conversations as canonical JSON and report validation problems.

Calls and results are hash-joined on their identifier. Only identifiers with exactly one call and
one result are joined, so duplicate ids cannot cause a join explosion. Messages, calls and unmatched
results are then unioned into one event stream, which is split into parts of bounded size. Each part
is serialised separately.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import suppress
from graphlib import CycleError, TopologicalSorter
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from claimdock.llm.batches import map_groups
from claimdock.llm.json_values import canonical_json, parse_json, iter_schema_violations
from claimdock.operators.ordered import (
    running_sum,
    assign_range_blocks,
    split_large_groups,
    with_running_aggregates,
)
from claimdock.operators.skew import SkewAwareLookup
from claimdock.sources.scratch import materialize

# Event kinds, in sort order within a turn.
_MESSAGE, _CALL, _UNMET_DEPENDENCY, _STRAY_RESULT = range(4)
# Sentinel wave for calls in or downstream of a dependency cycle, so that they sort last.
_CYCLE_WAVE = 2**31 - 1


class Event(NamedTuple):
    """A single event in a turn. For a call, ``content`` holds the content of its result.

    ``wave`` is precomputed only for calls in a turn that is split across parts.
    """

    turn: int | None
    kind: int
    call_id: str | None
    role: str | None
    name: str | None
    arguments: str | None
    content: str | None
    depends_on: list[str] | None
    link_problem: str | None
    wave: int | None


def format_conversations(
    messages: DataFrame,
    calls: DataFrame,
    results: DataFrame,
    schemas: Mapping[str, Mapping],
    events_per_part: int = 2_000,
) -> DataFrame:
    """Build one canonical JSON document ``{"messages": [...]}`` per conversation.

    Within a turn, messages come first, followed by calls in topologically ordered waves. Each wave
    is an assistant message with all calls whose dependencies have completed, then one tool message
    per result.

    No rows are dropped. Validation failures are listed in ``problems``: ``missing_result``,
    ``orphan_result``, ``repeated_id``, ``missing_id``, ``unknown_tool``, ``malformed_arguments``,
    ``invalid_arguments``, ``unmet_dependency`` (on a call that is missing or in a later turn),
    ``dependency_cycle``, ``missing_role`` and ``missing_turn``. Unmatched results and null turns
    sort last. Null text is treated as empty, null arguments as ``{}``, and null conversation ids as
    one conversation. Duplicate rows are preserved, and ties are broken by content. Text is never
    truncated, extra columns are ignored, and empty inputs produce no rows.

    Args:
        messages: ``conv_id``, ``turn``, ``role`` and ``text``.
        calls: ``conv_id``, ``turn``, ``call_id``, ``name``, ``arguments`` as a JSON string, and
            ``depends_on``, the ids of the calls that must come first.
        results: ``conv_id``, ``call_id`` and ``content``.
        schemas: The JSON Schema of each tool's arguments.
        events_per_part: Conversations with more messages and calls than this are split into
            multiple rows at turn boundaries. A single turn over the limit is sorted as a whole and
            then split as well.

    Returns:
        ``conv_id``, ``part`` (increasing from 0), ``chat_json``, ``n_messages``, ``n_calls``, the
        sorted ``problems`` and ``is_valid``.
    """
    conv_id = col("conv_id").cast("bigint")
    turn = col("turn").cast("bigint")
    message_events = messages.select(
        conv_id, turn, "role", col("text").alias("content")
    )
    tool_events = _tool_events(
        calls.select(conv_id, turn, "call_id", "name", "arguments", "depends_on"),
        results.select(conv_id, "call_id", "content"),
    )
    events = _with_kind(message_events, _MESSAGE).unionByName(
        tool_events, allowMissingColumns=True
    )

    def serialise_part(key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        builder = _ConversationBuilder(schemas)
        for (_, kind), group in groupby(
            map(Event._make, rows), lambda event: event[:2]
        ):
            builder.add(kind, list(group))
        document = canonical_json({"messages": builder.messages})
        problems = sorted(builder.problems)
        yield *key, document, len(
            builder.messages
        ), builder.calls, problems, not problems

    return map_groups(
        _assign_parts(events, events_per_part).select(
            "conv_id", "part", *Event._fields
        ),
        ["conv_id", "part"],
        serialise_part,
        """conv_id bigint, part bigint, chat_json string, n_messages int, n_calls int,
        problems array<string>, is_valid boolean""",
        order=[asc_nulls_last(name) for name in Event._fields],
        rows_per_batch=256,
    )


def _with_kind(df: DataFrame, kind: int) -> DataFrame:
    return df.withColumn("kind", lit(kind))


def _call_join_key() -> Column:
    """Build a null-safe composite join key from the conversation id and call id."""
    return struct("conv_id", "call_id")


def _tool_events(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Build events for calls joined to their results, unmatched results and unmet dependencies."""
    calls, results = (
        df.withColumn("identifier", _call_join_key()) for df in (calls, results)
    )
    id_occurrences = calls.select(
        "identifier", "turn", lit(True).alias("is_call")
    ).unionByName(results.select("identifier"), allowMissingColumns=True)
    n_calls = F.count("is_call")
    n_results = F.count("*") - F.count("is_call")
    link_problem = (
        when(isnull("identifier.call_id"), "missing_id")
        .when(greatest(n_calls, n_results) > 1, "repeated_id")
        .when(n_calls == 0, "orphan_result")
        .when(n_results == 0, "missing_result")
    )
    id_stats = materialize(
        id_occurrences.groupBy("identifier").agg(
            link_problem.alias("link_problem"),
            F.min("turn").alias("first_turn"),
            F.count("*").alias("uses"),
        )
    )
    is_invalid = isnotnull("link_problem")
    invalid_ids = SkewAwareLookup(
        id_stats.drop("first_turn"), ["identifier"], "uses", only=is_invalid
    )
    calls, results = invalid_ids.join(calls, "left"), invalid_ids.join(results, "left")
    valid_results = (
        results.filter(~is_invalid).select("identifier", "content").hint("shuffle_hash")
    )

    dependencies = calls.select(
        "conv_id", "turn", explode("depends_on").alias("call_id")
    ).distinct()
    is_met = (_call_join_key() == col("identifier")) & (
        col("first_turn") <= col("turn")
    )
    events = _with_kind(
        calls.filter(~is_invalid).join(valid_results, "identifier"), _CALL
    )
    for invalid_events in (
        _with_kind(calls.filter(is_invalid), _CALL),
        _with_kind(results.filter(is_invalid), _STRAY_RESULT),
        _with_kind(dependencies.join(id_stats, is_met, "left_anti"), _UNMET_DEPENDENCY),
    ):
        events = events.unionByName(invalid_events, allowMissingColumns=True)
    return events.drop("identifier", "uses")


def _assign_parts(events: DataFrame, part_size: int) -> DataFrame:
    """Add ``wave`` and ``part``, deriving ``part`` from the event count of preceding turns."""
    turn_counts = materialize(events.groupBy("conv_id", "turn").count())
    order = [asc_nulls_last("turn")]
    blocks = split_large_groups(turn_counts, ["conv_id"], order)
    turn_key = struct("conv_id", "turn").alias("place")
    cumulative = with_running_aggregates(
        blocks, ["conv_id"], order, until=running_sum("count")
    )
    overflow_turns = SkewAwareLookup(
        cumulative.select(turn_key, "count", "until"),
        ["place"],
        "count",
        only=col("until") > part_size,
    )
    joined = overflow_turns.join(events.select("*", turn_key), "left")
    offset = zeroifnull(col("until") - col("count"))
    is_oversized = zeroifnull("count") > part_size
    unsplit_events = joined.filter(~is_oversized).withColumns(
        {"part": floor(offset / part_size), "wave": lit(None).cast("int")}
    )
    if overflow_turns.values.filter(is_oversized).isEmpty():
        return unsplit_events
    oversized = joined.filter(is_oversized).groupBy(
        *events.columns, offset.alias("before")
    )
    split_events = _split_turns_into_parts(
        _with_waves(materialize(oversized.agg(F.count("*").alias("copies")))), part_size
    )
    return unsplit_events.unionByName(split_events, allowMissingColumns=True)


def _with_waves(events: DataFrame) -> DataFrame:
    """Add each call's ``wave`` within its full turn, loading only ids and their dependencies."""

    def assign_waves(key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        calls, id_counts = [], Counter()
        for call_id, depends_on, count in rows:
            calls.append((call_id, depends_on))
            id_counts[call_id] += count
        for call_id, wave in _compute_waves(calls).items():
            yield *key, call_id, wave, id_counts[call_id]

    is_call = col("kind") == _CALL
    call_key = struct("conv_id", "turn", "call_id").alias("call")
    waves = map_groups(
        events.filter(is_call)
        .groupBy("conv_id", "turn", "call_id", "depends_on")
        .count(),
        ["conv_id", "turn"],
        assign_waves,
        "conv_id bigint, turn bigint, call_id string, wave int, uses bigint",
    )
    wave_lookup = SkewAwareLookup(
        waves.select(call_key, "wave", "uses"), ["call"], "uses"
    )
    calls = wave_lookup.join(events.filter(is_call).select("*", call_key)).drop(
        "call", "uses"
    )
    return calls.unionByName(events.filter(~is_call), allowMissingColumns=True)


def _split_turns_into_parts(events: DataFrame, part_size: int) -> DataFrame:
    """Explode each distinct event into ``copies`` rows and assign ``part`` by row position."""
    turn_keys = ["conv_id", "turn"]
    order = [
        asc_nulls_last(name) for name in dict.fromkeys(["kind", "wave", *Event._fields])
    ]
    blocks = assign_range_blocks(events, *turn_keys, *order)
    cumulative = with_running_aggregates(
        blocks, turn_keys, order, until=running_sum("copies")
    )
    end = col("before") + col("until")
    part = col("part")
    start = end - col("copies")
    parts = sequence(floor(start / part_size), floor((end - 1) / part_size))
    positions = sequence(
        greatest(start, part * part_size), least(end, (part + 1) * part_size) - 1
    )
    partitioned = cumulative.withColumn("part", explode(parts)).repartition(
        "conv_id", "part"
    )
    return partitioned.withColumn("copy", explode(positions)).select(
        "conv_id", "part", *Event._fields
    )


class _ConversationBuilder:
    """Accumulates the messages and validation problems for one part of a conversation."""

    def __init__(self, schemas: Mapping[str, Mapping]) -> None:
        self._schemas = schemas
        self.messages: list[dict] = []
        self.problems: set[str] = set()
        self.calls = 0

    def add(self, kind: int, events: Sequence[Event]) -> None:
        """Add all events of one kind from a single turn."""
        for event in events:
            if event.link_problem:
                self._note(event.link_problem, event)
            if event.turn is None and kind != _STRAY_RESULT:
                self._note("missing_turn", event)
            if kind == _MESSAGE:
                self._add_message(event)
            elif kind == _STRAY_RESULT:
                self._add_result(event)
            elif kind == _UNMET_DEPENDENCY:
                self._note("unmet_dependency", event)
        if kind == _CALL:
            self._add_calls(events)

    def _note(self, problem: str, event: Event, *details: str) -> None:
        self.problems.add(": ".join(filter(None, [problem, event.call_id, *details])))

    def _add_message(self, event: Event) -> None:
        if event.role is None:
            self._note("missing_role", event)
        self.messages.append({"role": event.role, "content": event.content or ""})

    def _add_result(self, event: Event) -> None:
        content = event.content or ""
        self.messages.append(
            {"role": "tool", "tool_call_id": event.call_id, "content": content}
        )

    def _add_calls(self, calls: Sequence[Event]) -> None:
        self.calls += len(calls)
        if calls[0].wave is None:
            wave_by_id = _compute_waves(
                [(call.call_id, call.depends_on) for call in calls]
            )
        else:
            wave_by_id = {call.call_id: call.wave for call in calls}
        calls_by_wave = defaultdict(list)
        for call in calls:
            if wave_by_id[call.call_id] == _CYCLE_WAVE:
                self._note("dependency_cycle", call)
            calls_by_wave[wave_by_id[call.call_id]].append(call)
        for _, wave_calls in sorted(calls_by_wave.items()):
            tool_calls = [
                {
                    "id": call.call_id,
                    "name": call.name,
                    "arguments": self._arguments(call),
                }
                for call in wave_calls
            ]
            self.messages.append({"role": "assistant", "tool_calls": tool_calls})
            for call in wave_calls:
                if not call.link_problem:
                    self._add_result(call)

    def _arguments(self, call: Event) -> object:
        """Parse and validate a call's arguments. Malformed JSON is returned as the raw string."""
        if call.name not in self._schemas:
            self._note("unknown_tool", call)
        try:
            arguments = {} if call.arguments is None else parse_json(call.arguments)
        except ValueError:
            self._note("malformed_arguments", call)
            return call.arguments
        for violation in iter_schema_violations(
            arguments, self._schemas.get(call.name, True)
        ):
            self._note("invalid_arguments", call, violation)
        return arguments


def _compute_waves(
    calls: Sequence[tuple[str | None, list[str] | None]],
) -> dict[str | None, int]:
    """Map each call id to its earliest possible wave, or ``_CYCLE_WAVE`` if a cycle blocks it."""
    call_ids = {call_id for call_id, _ in calls}
    graph = TopologicalSorter()
    for call_id, depends_on in calls:
        graph.add(call_id, *call_ids.intersection(depends_on or ()))
    with suppress(CycleError):
        graph.prepare()
    wave_by_id = dict.fromkeys(call_ids, _CYCLE_WAVE)
    for wave, ready_ids in enumerate(iter(graph.get_ready, ())):
        wave_by_id.update(dict.fromkeys(ready_ids, wave))
        graph.done(*ready_ids)
    return wave_by_id
