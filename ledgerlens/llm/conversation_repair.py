"""Repair of conversations whose turns are lost, repeated, cut off or given to the wrong side.

A sound conversation is an optional system turn, then user and assistant turns in exchange,
ending with the assistant. The cheapest edits that reach this form are found by dynamic
programming over the turns. Conversations are dealt to tasks whole and stream through them:

1. From the last turn to the first, a task carries the cost of finishing from each of four
   states and writes the best move of every state beside the turn, one byte in all.
2. Spark sorts the turns the other way round, spilling where memory is short, and a second
   pass follows the moves from the start.

A task holds one Arrow batch and the four costs, however long a conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
KEEP, REROLE, DELETE, INSERT = "KRDI"
#: Equally cheap edits are chosen by the least letter.
LETTERS = "DIKR"

START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after the turn that is due in each state, and that turn's role.
DUE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Costs of ending in each state: an open conversation gets the turns that are missing.
END_COSTS = (0, 2 * INSERT_COST, INSERT_COST, 0)

BLANKS = " \t\n\x0b\f\r"
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
#: A turn's kind is its role's first letter (index here, 3 for any other) plus 4 times its fault.
INITIALS, FAULTS = "sua", (None, TRUNCATED, BLANK, DUPLICATE)
_NEVER = 1 << 60


def _after_keeping(state: int, initial: int) -> int | None:
    """State after a turn stays as it is, or None where its role may not stand."""
    if initial == 0:
        return SYSTEM if state == START else None
    return DUE[state] if initial < 3 and ROLES[DUE[state]][0] == INITIALS[initial] else None


@lru_cache(maxsize=None)
def _step_back(costs: tuple[int, ...], kind: int) -> tuple[tuple[int, ...], int]:
    """Costs of finishing from just before a turn, given those after it, and the best moves.

    Costs are relative to the least one, so few different ones occur. The moves hold two bits a state.
    """
    initial, fault = kind % 4, kind // 4
    extra = TRUNCATED_COST if fault == 1 else 0
    ways = []
    for state in range(4):
        way = {DELETE: DELETE_COST + costs[state]}
        if fault < 2:
            way[REROLE] = REROLE_COST + extra + costs[DUE[state]]
            kept = _after_keeping(state, initial)
            if kept is not None:
                way[KEEP] = extra + costs[kept]
        ways.append(way)
    best = [min(way.values()) for way in ways]
    for _ in range(2):
        best = [min(best[s], INSERT_COST + best[DUE[s]]) for s in range(4)]
    moves = 0
    for state, way in enumerate(ways):
        way[INSERT] = INSERT_COST + best[DUE[state]]
        move = min(letter for letter in way if way[letter] == best[state])
        moves |= LETTERS.index(move) << 2 * state
    least = min(best)
    return tuple(c - least for c in best), moves


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each turn, last turns first, its place from the end and the best move of every state."""
    now, costs, place = object(), END_COSTS, 0
    for batch in batches:
        places, moves = [], []
        for conv_id, kind in zip(batch.column("conv_id").to_pylist(), batch.column("kind").to_pylist()):
            if conv_id != now:
                now, costs, place = conv_id, END_COSTS, 0
            costs, move = _step_back(costs, kind)
            place += 1
            places.append(place)
            moves.append(move)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places, pa.int64()), pa.array(moves, pa.int32())],
                                         [*batch.schema.names, "place", "moves"])


class _Edits:
    """Edits of one output batch."""

    def __init__(self) -> None:
        self.rows: list[tuple] = []
        self.turns: list[int | None] = []

    def add(self, conv_id, step: int, edit: str, role: str | None, cost: int, turn: int | None = None) -> None:
        self.rows.append((conv_id, step, edit, role, cost))
        self.turns.append(turn)

    def batch(self, source: pa.RecordBatch) -> pa.RecordBatch:
        conv_id, step, edit, role, cost = zip(*self.rows) if self.rows else ((),) * 5
        at = pa.array(self.turns, pa.int32())
        turn, was, text, kind = (source.column(c).take(at) for c in ("turn", "role", "text", "kind"))
        faults = [None if k is None else FAULTS[k // 4] for k in kind.to_pylist()]
        return pa.RecordBatch.from_arrays(
            [pa.array(conv_id, source.column("conv_id").type), pa.array(step, pa.int64()), pa.array(edit, pa.string()), turn, was, text,
             pa.array(role, pa.string()), pa.array(faults, pa.string()), pa.array(cost, pa.int32())],
            ["conv_id", "step", "edit", "turn", "role", "text", "repaired_role", "fault", "cost"])


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the best moves from each conversation's start."""
    now, state, step, batch = object(), START, 0, None

    def insert(edits: _Edits) -> None:
        nonlocal state, step
        state = DUE[state]
        edits.add(now, step, INSERT, ROLES[state], INSERT_COST)
        step += 1

    for batch in batches:
        edits = _Edits()
        columns = (batch.column(c).to_pylist() for c in ("conv_id", "role", "kind", "moves"))
        for i, (conv_id, role, kind, moves) in enumerate(zip(*columns)):
            if conv_id != now:
                while END_COSTS[state]:
                    insert(edits)
                now, state, step = conv_id, START, 0
            while (move := LETTERS[moves >> 2 * state & 3]) == INSERT:
                insert(edits)
            extra = TRUNCATED_COST if kind // 4 == 1 else 0
            if move == DELETE:
                edits.add(now, step, move, None, DELETE_COST, i)
            elif move == KEEP:
                state = _after_keeping(state, kind % 4)
                edits.add(now, step, move, role, extra, i)
            else:
                state = DUE[state]
                edits.add(now, step, move, ROLES[state], REROLE_COST + extra, i)
            step += 1
        yield edits.batch(batch)
    if END_COSTS[state]:
        edits = _Edits()
        while END_COSTS[state]:
            insert(edits)
        yield edits.batch(batch)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that turn each conversation of ``turns`` (``conv_id, turn, role, text``) into a sound one.

    One row per edit, conversation by conversation and in order (``step``): ``edit`` is ``K`` for
    a turn that stays, ``R`` for one whose role changes, ``D`` for one that is dropped and ``I``
    for an empty turn put in. ``turn, role, text`` are the turn's own values, ``repaired_role`` is
    its role afterwards (null if dropped), and ``fault`` its first fault: ``blank``, ``duplicate``
    (role and text occur earlier in the conversation) or ``truncated`` (no ``.``, ``!`` or ``?`` at
    the end). Blank and duplicate turns are always dropped.

    Turns without a number come first; turns with one number go by role and text. A null role or
    text counts as one space, so such a text is blank; null ids form one conversation; other
    columns are ignored; an empty table gives an empty result.
    """
    role, text = (F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))
    dealt = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role, text).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy("turn")
    said = F.rtrim("text", F.lit(BLANKS))
    initial = F.lit(3)
    for i, letter in enumerate(INITIALS):
        initial = F.when(F.startswith("role", F.lit(letter)), i).otherwise(initial)
    fault = F.when(said == "", 2).when(F.col("copy") > 1, 3).when(F.right(said, F.lit(1)).isin(".", "!", "?"), 0).otherwise(1)
    known = dealt.withColumn("copy", F.row_number().over(same)).withColumn("kind", (initial + 4 * fault).cast("int"))
    order = [F.desc("conv_id"), F.desc_nulls_last("turn"), F.desc("role"), F.desc("text"), F.desc("copy")]
    carried = known.sortWithinPartitions(*order).select("conv_id", "turn", "role", "text", "kind")
    chosen = carried.mapInArrow(_choose, T.StructType([*carried.schema]).add("place", "long").add("moves", "integer"))
    edits = T.StructType([carried.schema["conv_id"]]).add("step", "long").add("edit", "string").add("turn", "long").add("role", "string")
    edits = edits.add("text", "string").add("repaired_role", "string").add("fault", "string").add("cost", "integer")
    return chosen.sortWithinPartitions("conv_id", F.desc("place")).mapInArrow(_follow, edits)


class _Report:
    """Running figures of one conversation."""

    def __init__(self, conv_id):
        self.conv_id = conv_id
        self.low = self.high = self.before = None
        self.numbers = self.illegal = self.cost = 0
        self.faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
        self.audit = bytearray()
        self.digest, self.written = hashlib.sha256(), False

    def add(self, edit: str, turn: int | None, role: str | None, text: str | None, repaired: str | None, fault: str | None, cost: int) -> None:
        self.audit += edit.encode()
        self.cost += cost
        if edit != INSERT:
            if turn is not None and turn != self.high:
                self.low = turn if self.low is None else self.low
                self.high = turn
                self.numbers += 1
            if fault:
                self.faults[fault] += 1
            self.illegal += self.before is not None and self.before + role[:1] not in ("su", "ua", "au")
            self.before = role[:1]
        if edit != DELETE:
            self.digest.update(f"{chr(10) if self.written else ''}{repaired}:{text or ''}".encode())
            self.written = True

    def row(self) -> tuple:
        gaps = self.high - self.low + 1 - self.numbers if self.numbers else 0
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, self.audit.decode(), self.digest.hexdigest())


REPORT = ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")


def repair_reports(edits: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair_conversations`, read in the order that it gives.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring turns whose roles may not
    follow each other, ``audit`` joins the edits, and ``repaired_sha256`` is a digest of the
    repaired ``role:text`` lines.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, id_type, names = None, None, ("edit", "turn", "role", "text", "repaired_role", "fault", "cost")
        for batch in batches:
            done, id_type = [], batch.column("conv_id").type
            for conv_id, step, *edit in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "step", *names))):
                if step == 0:
                    done += [now.row()] if now else []
                    now = _Report(conv_id)
                now.add(*edit)
            yield rows(done, id_type)
        if now:
            yield rows([now.row()], id_type)

    def rows(done: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        types = [id_type, *[pa.int64()] * len(REPORT), pa.string(), pa.string()]
        columns = zip(*done) if done else ((),) * len(types)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["conv_id", *REPORT, "audit", "repaired_sha256"])

    schema = T.StructType([edits.schema["conv_id"]])
    for name in REPORT:
        schema = schema.add(name, "long")
    return edits.mapInArrow(report, schema.add("audit", "string").add("repaired_sha256", "string"))
