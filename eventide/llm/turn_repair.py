"""Repair of conversations whose turns are missing, empty, repeated or out of role.

A conversation may open with a system turn; then user and assistant turns alternate,
and the assistant speaks last. An LR automaton for this grammar reads each
conversation together with all cheap ways to edit it: a turn is kept, given the
role that fits, or deleted, and empty turns are inserted. The parse stacks share
their lower parts, and of stacks with equal tops only the one with the smallest
(cost, edits) goes on, since equal tops accept the same turns from there.

Each stack carries the digest of its repaired text so far, so a conversation is read
once, turn by turn, and takes memory for its edits only (one letter a turn).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The grammar by first letters of the roles: C -> nothing | P | s P, P -> u a | P u a.
SHIFT = {("start", "s"): "system", ("start", "u"): "user", ("system", "u"): "user", ("user", "a"): "pair",
         ("pairs", "u"): "next user", ("next user", "a"): "next pair"}
# Stack entries that a finished rule takes off. "pairs" takes their place.
REDUCE = {"pair": 2, "next pair": 3}
ACCEPT = ("start", "pairs")
ROLES = {"u": "user", "a": "assistant"}
COSTS = {"keep": 0, "rerole": 3, "delete": 4, "insert": 3, "truncated": 3}
WHITE = " \t\n\x0b\x0c\r"
# Edits that are joined to one text before they are linked to earlier ones.
EDITS_PER_LINK = 256

SCHEMA = """gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string,
            repaired_sha256 string"""


@lru_cache(maxsize=None)
def shift(stack: tuple, role: str) -> tuple | None:
    """The stack after a turn of ``role``, or None where the grammar has none. A stack is ``(top, rest)``."""
    state = SHIFT.get((stack[0], role))
    if state is None:
        return None
    stack = (state, stack)
    if state in REDUCE:
        for _ in range(REDUCE[state]):
            stack = stack[1]
        stack = ("pairs", stack)
    return stack


class Path(NamedTuple):
    """A parse stack with its cheapest edits.

    ``place`` orders the edits of all paths after the same turn, and ``new`` holds the
    edits since then. ``edits`` is linked text, and ``turns`` are repaired turns that
    ``digest`` does not cover yet.
    """

    cost: int
    place: int
    new: str
    stack: tuple
    edits: tuple
    digest: object
    turns: tuple


def _best(paths: Iterator[Path]) -> dict[str, Path]:
    """The smallest path of each stack top."""
    tops: dict[str, Path] = {}
    for path in paths:
        other = tops.get(path.stack[0])
        if other is None or path[:3] < other[:3]:
            tops[path.stack[0]] = path
    return tops


def _with_inserts(tops: dict[str, Path]) -> dict[str, Path]:
    """``tops`` with every stack that inserted turns reach more cheaply."""
    while True:
        more = [p._replace(cost=p.cost + COSTS["insert"], new=p.new + "I", stack=stack, turns=(*p.turns, f"{role}:"))
                for p in tops.values() for letter, role in ROLES.items() if (stack := shift(p.stack, letter))]
        wider = _best([*tops.values(), *more])
        if wider == tops:
            return tops
        tops = wider


def _after_turn(tops: dict[str, Path], role: str, text: str, must_go: bool, truncated: bool) -> dict[str, Path]:
    """The paths after one more turn."""
    extra = COSTS["truncated"] if truncated else 0
    found = []
    for p in _with_inserts(tops).values():
        found.append(p._replace(cost=p.cost + COSTS["delete"], new=p.new + "D"))
        if must_go:
            continue
        if stack := shift(p.stack, role[:1]):
            found.append(p._replace(cost=p.cost + COSTS["keep"] + extra, new=p.new + "K", stack=stack,
                                    turns=(*p.turns, f"{role}:{text}")))
        for letter, name in ROLES.items():
            if stack := shift(p.stack, letter):
                found.append(p._replace(cost=p.cost + COSTS["rerole"] + extra, new=p.new + "R", stack=stack,
                                        turns=(*p.turns, f"{name}:{text}")))
    kept = _best(found)
    places = {key: i for i, key in enumerate(sorted({(p.place, p.new) for p in kept.values()}))}
    return {top: _settled(p, places[p.place, p.new]) for top, p in kept.items()}


def _settled(path: Path, place: int) -> Path:
    """``path`` with its new edits and turns joined to the earlier ones."""
    link, last = path.edits
    last += path.new
    edits = ((link, last), "") if len(last) >= EDITS_PER_LINK else (link, last)
    digest = path.digest
    if path.turns:
        text = "\n".join(path.turns).encode()
        digest = digest.copy() if digest else hashlib.sha256()
        digest.update(b"\n" + text if path.digest else text)
    return path._replace(place=place, new="", edits=edits, digest=digest, turns=())


class Conversation:
    """One conversation, read turn by turn."""

    def __init__(self):
        self.tops = {"start": Path(0, 0, "", ("start", None), (None, ""), None, ())}
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.distinct = 0
        self.first = self.last = self.role = None

    def read(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        if turn is not None and turn != self.last:
            self.first, self.last = (turn if self.first is None else self.first), turn
            self.distinct += 1
        if self.role is not None and self.role[:1] + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.role = role
        if fault:
            self.faults[fault] += 1
        self.tops = _after_turn(self.tops, role, text, fault in ("blank", "duplicate"), fault == "truncated")

    def report(self) -> tuple:
        ends = _with_inserts(self.tops)
        best = _settled(min((ends[top] for top in ACCEPT if top in ends), key=lambda p: p[:3]), 0)
        link, last = best.edits
        audit = [last]
        while link:
            link, last = link
            audit.append(last)
        gaps = 0 if self.last is None else self.last - self.first + 1 - self.distinct
        return (gaps, *self.faults.values(), self.illegal, best.cost, "".join(reversed(audit)),
                (best.digest or hashlib.sha256()).hexdigest())


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation with its faults and its cheapest repair.

    ``turns`` has ``id_col``, ``turn``, ``role`` and ``text``; null roles and texts count
    as one space. Turns are read by ``turn``, nulls first, equal ones by role and text.

    Returns ``id_col``, ``gaps`` (turn numbers missing between the first and the last),
    ``blank``, ``duplicate`` and ``truncated`` (turns by their first fault: no text, role
    and text as an earlier turn, no sentence end), ``illegal`` (neighbours whose roles do
    not follow each other), ``cost``, ``audit`` (edits in order: Keep, Rerole, Delete,
    Insert; of equally cheap ones the smallest text) and ``repaired_sha256`` (digest of
    the repaired ``role:text`` lines). Keeping costs 0, another role 3, deleting 4,
    inserting 3, and a truncated turn that stays 3. Blank and repeated turns must go.
    Conversations that only ``conversations`` names have no turns, so nothing to repair.
    Turns without an id are one conversation. Other columns are left out.
    """
    rows = turns.select(F.col(id_col).alias("id"), F.col("turn").cast("long").alias("turn"),
                        *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")],
                        F.lit(False).alias("absent"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(
            F.col(id_col).alias("id"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
            F.lit("").alias("text"), F.lit(True).alias("absent")).distinct())
    # A turn repeats an earlier one unless it is the first of its role and text; the key spreads long conversations.
    same = F.sha2(F.concat("role", F.lit("\n"), "text"), 256)
    rows = rows.withColumn("same", same)
    order = F.struct(F.col("turn").isNotNull(), "turn")
    first = (rows.where("not absent").groupBy(F.col("id").alias("of"), F.col("same").alias("as"))
             .agg(F.min(order).alias("first"), F.count("*").alias("times")).where("times > 1"))
    rows = rows.join(first, rows["id"].eqNullSafe(first["of"]) & (rows["same"] == first["as"]), "left")
    again = F.coalesce(order > F.col("first"), F.lit(False))
    fault = (F.when(F.rtrim("text", F.lit(WHITE)) == "", "blank").when(again, "duplicate")
             .when(~F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1)).isin(".", "!", "?"), "truncated"))
    rows = rows.select("id", "turn", "role", "text", "absent", fault.alias("fault"))
    ordered = rows.repartition("id").sortWithinPartitions("id", F.desc("absent"), F.asc_nulls_first("turn"), "role", "text")
    found = ordered.mapInArrow(_read_all, f"id {rows.schema['id'].dataType.simpleString()}, {SCHEMA}")
    return found.withColumnRenamed("id", id_col)


def _read_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads ordered turns and gives out each conversation at its end."""
    current, state, before, done, kind = None, None, None, [], None
    for batch in batches:
        kind = kind or batch.schema.field("id").type
        for key, turn, role, text, absent, fault in zip(*(column.to_pylist() for column in batch.columns)):
            if state is None or key != current:
                if state:
                    done.append((current, *state.report()))
                current, state, before = key, Conversation(), None
            if not absent:
                # Equal turns stand next to each other; only the first is new.
                repeated = (turn, role, text) == before and fault != "blank"
                state.read(turn, role, text, "duplicate" if repeated else fault)
                before = (turn, role, text)
        if done:
            yield _report_batch(done, kind)
            done = []
    if state:
        yield _report_batch([(current, *state.report())], kind)


def _report_batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    types = [kind] + [pa.int64()] * 6 + [pa.string()] * 2
    names = ["id", *(part.split()[0] for part in SCHEMA.split(","))]
    return pa.RecordBatch.from_arrays([pa.array(column, t) for column, t in zip(zip(*rows), types)], names=names)
