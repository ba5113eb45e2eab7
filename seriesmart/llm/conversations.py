"""Repairing the structure of conversations with the fewest, cheapest edits.

A repaired conversation may open with a system message; then user and assistant take turns,
and the assistant has the last word. Messages can be kept (K), given the other role (R) or
deleted (D), and empty messages inserted (I). Of the cheapest edits those are taken whose
letters come first in the alphabet.

Messages pass twice, sorted by conversation, as a stream: backwards, to learn from every
point on what the rest costs, then forwards, to choose the edits and apply them. So a
conversation of any length takes little memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3   # what an edit costs, and a truncated text that stays
LETTERS = "DIKR"

# What a repaired conversation can have come to: nothing yet, the system's message, the
# user's, the assistant's. From each, the role that an inserted or changed message takes.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = np.array([USER, USER, ASSISTANT, USER])
_ROLES = {USER: "user", ASSISTANT: "assistant"}
_AT_END = (0, 2 * INSERT, INSERT, 0)             # inserts that complete the last turn
_FAR = 1 << 40

# Kinds of message: 3 times its role (0 other, then as above) plus 0 sound, 1 truncated, 2 to be deleted.
def _edits_of_kinds() -> tuple[np.ndarray, np.ndarray]:
    """Cost and outcome ``[kind, state, letter]`` of D, K and R; I doesn't depend on the message."""
    cost, outcome = np.full((12, 4, 4), _FAR), np.zeros((12, 4, 4), np.int64)
    for kind in range(12):
        role, fault = divmod(kind, 3)
        for state in range(4):
            cost[kind, state, 0], outcome[kind, state, 0] = DELETE, state
            if fault < 2:
                extra = TRUNCATED * fault
                if role and (role == _NEXT[state] or (role == SYSTEM and state == EMPTY)):
                    cost[kind, state, 2], outcome[kind, state, 2] = extra, role
                cost[kind, state, 3], outcome[kind, state, 3] = REROLE + extra, _NEXT[state]
    return cost, outcome


_COST, _OUTCOME = _edits_of_kinds()
_STEPS = [[[(int(_COST[k, s, x]), int(_OUTCOME[k, s, x])) for x in (0, 2, 3) if _COST[k, s, x] < _FAR]
           for s in range(4)] for k in range(12)]


def _cost_before(kind: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """What the rest costs from each state before a message, given that after it."""
    consumed = [min(cost + after[to] for cost, to in steps) for steps in _STEPS[kind]]
    one = [min(consumed[s], INSERT + consumed[_NEXT[s]]) for s in range(4)]
    return tuple(min(consumed[s], INSERT + one[_NEXT[s]]) for s in range(4))


def least_edits(kinds: np.ndarray, after: np.ndarray, state: int) -> tuple[np.ndarray, int]:
    """The letters (0 to 3) of the alphabetically first of the cheapest edits, and the state they lead to.

    ``after[i]`` holds what the rest costs from each state after message ``i``. A node is a
    message and a state before it; its arcs are the edits, each leading to another node.
    Every round ranks the arcs by the first 1, 2, 4, ... letters of the least way that begins
    with them, those off the cheapest ways last, and doubles how far they point. The least
    ranked arcs then make up the way.
    """
    size = len(kinds)
    before = np.array([_cost_before(int(kinds[0]), tuple(after[0].tolist())), *after[:-1].tolist()])
    here = np.arange(size)[:, None]
    cost, to = _COST[kinds], _OUTCOME[kinds]
    cost = cost + np.take_along_axis(after[:, None, :], to, axis=2)
    goal = 4 * (here[:, :, None] + 1) + to
    cost[:, :, 1], goal[:, :, 1] = INSERT + before[:, _NEXT], 4 * here + _NEXT
    rank = np.where(cost == before[:, :, None], np.arange(1, 5), 5).reshape(-1, 4)
    rank = np.append(rank, [[0, 5, 5, 5]] * 4, axis=0)   # the ends, where nothing follows
    goal = np.append(goal.reshape(-1, 4), np.repeat(4 * size + np.arange(4)[:, None], 4, axis=1), axis=0)
    goals = []
    while True:
        least = rank.argmin(axis=1)
        goals.append(goal)
        end = int(goal[state, least[state]])
        if end >= 4 * size:
            break
        longer = rank * (rank.max() + 1) + rank.min(axis=1)[goal]
        rank = np.unique(longer, return_inverse=True)[1].reshape(longer.shape)
        goal = goal[goal, least[goal]]
    way = np.array([state])
    for goal in reversed(goals):   # finds the nodes halfway between those known
        way = np.stack([way, goal[way, least[way]]], axis=1).ravel()
    return least[way[way < 4 * size]], end - 4 * size


def _marked(messages: DataFrame) -> DataFrame:
    """The messages with their ``place``, first ``fault`` (null if sound), ``illegal`` and ``kind``.

    ``new_turn`` marks the first message of each turn, ``last`` the conversation's last one.
    """
    rows = messages.select("conv_id", "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    initial = F.substring("role", 1, 1)
    placed = rows.select(
        "*", F.row_number().over(order).alias("place"), F.lead(F.lit(False), 1, True).over(order).alias("last"),
        (F.col("turn").isNotNull() & ~F.lag("turn").over(order).eqNullSafe(F.col("turn"))).alias("new_turn"),
        (~F.concat(F.lag(initial).over(order), initial).isin("su", "ua", "au")).alias("illegal"))
    seen = F.min("place").over(Window.partitionBy("conv_id", "role", "text")) < F.col("place")
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(seen, "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(EMPTY)
    costs = F.when(F.col("fault").isNull(), 0).when(F.col("fault") == "truncated", 1).otherwise(2)
    return placed.withColumn("fault", fault).withColumn("kind", 3 * role + costs)


def _with_costs(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds ``after``, what the rest costs after each message; conversations come last message first."""
    after = _AT_END
    for part in parts:
        costs = []
        for kind, last in zip(part["kind"].to_pylist(), part["last"].to_pylist()):
            after = _AT_END if last else after
            costs.append(after)
            after = _cost_before(kind, after)
        yield part.append_column("after", pa.array(costs, pa.list_(pa.int64())))


EDITS = T.StructType([T.StructField(name, kind) for name, kind in (
    ("step", T.LongType()), ("edit", T.StringType()), ("cost", T.LongType()), ("role", T.StringType()), ("text", T.StringType()))])


def _edited(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of each conversation; its messages come in order."""
    state, step = EMPTY, 0
    for part in parts:
        kinds, last = (part[name].to_numpy(zero_copy_only=False) for name in ("kind", "last"))
        after = part["after"].flatten().to_numpy().reshape(-1, 4)
        roles, texts = part["role"].to_pylist(), part["text"].to_pylist()
        ends = np.flatnonzero(last) + 1
        made, sources = [], []
        for begin, end in zip([0, *ends], [*ends, len(kinds)]):
            if begin == end:
                continue
            letters, exit_state = least_edits(kinds[begin:end], after[begin:end], state)
            at = begin
            for letter in [*letters.tolist(), *([1] * (_AT_END[exit_state] // INSERT) if last[end - 1] else [])]:
                source, cost = min(at, end - 1), INSERT
                role = text = None
                if letter == 1:
                    state = int(_NEXT[state])
                    role, text = _ROLES[state], ""
                else:
                    cost = int(_COST[kinds[at], state, letter])
                    state = int(_OUTCOME[kinds[at], state, letter])
                    if letter:
                        role, text = roles[at] if letter == 2 else _ROLES[state], texts[at]
                    at += 1
                made.append((step, LETTERS[letter], cost, role, text))
                sources.append(source)
                step += 1
            if last[end - 1]:
                state, step = EMPTY, 0
        if made:
            columns = [pa.array(c, t) for c, t in zip(zip(*made), (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string()))]
            yield pa.RecordBatch.from_arrays([part["conv_id"].take(pa.array(sources)), *columns], names=["conv_id", *EDITS.names])


def _edits(marked: DataFrame) -> DataFrame:
    rows = marked.select("conv_id", "place", "last", "kind", "role", "text").repartition("conv_id")
    costed = (rows.sortWithinPartitions("conv_id", F.desc("place"))
              .mapInArrow(_with_costs, T.StructType([*rows.schema, T.StructField("after", T.ArrayType(T.LongType()))])))
    # Conversations stay in their partition, so sorting there puts them in order.
    return costed.sortWithinPartitions("conv_id", "place").mapInArrow(_edited, T.StructType([rows.schema["conv_id"], *EDITS]))


def repair_conversations(messages: DataFrame) -> DataFrame:
    """The cheapest edits that give each conversation of ``messages(conv_id, turn, role, text)`` a sound structure.

    One row per edit, in the order of ``step``: ``edit`` is K for a kept message, R for one
    with its role changed to user or assistant, D for a deleted one and I for an inserted
    empty one, ``cost`` what it costs. ``role`` and ``text`` are the repaired message's, null
    if deleted. Blank messages, and those with the role and text of an earlier one, are
    always deleted. Messages are taken by turn, those without one first, then by role
    and text. A null role or text counts as empty; messages without ``conv_id`` are
    taken as one conversation. Other columns are left out.
    """
    return _edits(_marked(messages))


def _hashed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Letters and hash of each conversation's edits, which come in order and start with step 0."""
    names = ["conv_id", "cost", "audit", "repaired_sha256"]
    open_row: list | None = None

    def closed(rows: list) -> pa.RecordBatch:
        ids, costs, audits, hashes = zip(*rows)
        return pa.RecordBatch.from_arrays([pa.concat_arrays(ids), pa.array(costs, pa.int64()), pa.array([a.decode() for a in audits]),
                                           pa.array([h.hexdigest() for h in hashes])], names=names)

    for part in parts:
        done = []
        columns = [part[name].to_pylist() for name in ("step", "edit", "cost", "role", "text")]
        for at, (step, edit, cost, role, text) in enumerate(zip(*columns)):
            if step == 0:
                if open_row:
                    done.append(open_row)
                open_row, joint = [part["conv_id"][at:at + 1], 0, bytearray(), hashlib.sha256()], ""
            open_row[1] += cost
            open_row[2] += edit.encode()
            if role is not None:
                open_row[3].update(f"{joint}{role}:{text}".encode())
                joint = "\n"
        if done:
            yield closed(done)
    if open_row:
        yield closed([open_row])


def structure_report(messages: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation of ``messages(conv_id, turn, role, text)``.

    ``gaps`` counts the turns missing between the first and the last. ``blank``, ``duplicate``
    and ``truncated`` (no full stop, question or exclamation mark at the end) count messages by
    their first fault, ``illegal`` the neighbours whose roles can't follow each other. ``cost`` and
    ``audit`` (their letters) tell the edits of :func:`repair_conversations`, and
    ``repaired_sha256`` is the hash of the repaired messages, a line ``role:text`` each.
    """
    marked = _marked(messages)
    counts = marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")),
        F.count_if("illegal").alias("illegal"))
    edits = _edits(marked)
    schema = T.StructType([edits.schema["conv_id"], T.StructField("cost", T.LongType()),
                           T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())])
    repairs = (edits.repartition("conv_id").sortWithinPartitions("conv_id", "step").mapInArrow(_hashed, schema)
               .withColumnRenamed("conv_id", "id"))
    return counts.join(repairs, F.col("conv_id").eqNullSafe(F.col("id"))).drop("id")
