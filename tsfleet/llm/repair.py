"""Repairs the structure of conversations with the cheapest edits.

A sound conversation may open with a system turn; then user and assistant take
turns, and the assistant has the last word. A Viterbi search reads the turns in
order and keeps the cheapest way to each state of that pattern. The edits of
these survivors form a tree. As soon as all of them share an edit, it is final
and leaves the tree, so memory holds only the turns whose edits are still open.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tsfleet.llm.workers import lean
from tsfleet.session import ship_package

#: What an edit costs, and a truncated turn that stays.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: States: nothing yet, after the system's, the user's and the assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state that follows an added or re-labelled turn.
_NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_ROLE = {USER: "user", ASSISTANT: "assistant"}
_BLANK, _ENDED = r"^[\x20\x09-\x0D]*\z", r"[.!?][\x20\x09-\x0D]*\z"


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None


class Edit:
    """A node of the tree: one edit, with those that build on it by their letters and the number of survivors that end here."""

    __slots__ = ("before", "letter", "role", "turn", "cost", "after", "held")

    def __init__(self, before: Edit | None, letter: str, role: str | None, turn: Turn | None, cost: int):
        self.before, self.letter, self.role, self.turn, self.cost = before, letter, role, turn, cost
        self.after: dict[str, Edit] = {}
        self.held = 0


class _Way(NamedTuple):
    """A survivor: its cost, its place among the others by all its letters, its last edit, and steps not yet in the tree.

    Ways of one ``rank`` have the same letters up to their ``tail``; a lower rank has the smaller string.
    """

    cost: int
    rank: int
    tail: str
    edit: Edit
    steps: tuple = ()

    def then(self, letter: str, role: str | None, turn: Turn | None, cost: int) -> _Way:
        return _Way(self.cost + cost, self.rank, self.tail + letter, self.edit, (*self.steps, (letter, role, turn, cost)))


def _better(ways: dict[int, _Way], state: int, way: _Way) -> None:
    """Keep the cheaper way to a state, of equally cheap ones that with the smaller letters.

    Two ways of equal cost never continue each other, as every further edit over the same turns costs something.
    """
    if state not in ways or way[:3] < ways[state][:3]:
        ways[state] = way


class Repair:
    """The cheapest edits of one conversation, found turn by turn."""

    def __init__(self):
        self.root = Edit(None, "", None, None, 0)
        self.root.held = 1
        self.ways = {START: _Way(0, 0, "", self.root)}
        self._survive(dict(self.ways))

    def _survive(self, ways: dict[int, _Way]) -> None:
        """Let ``ways`` and what inserts add to them take the place of the survivors so far."""
        # Two inserts reach every state that inserts can reach.
        for _ in range(2):
            for state, way in list(ways.items()):
                to = _NEXT[state]
                _better(ways, to, way.then("I", _ROLE[to], None, INSERT))
        # What can follow these two states can follow the assistant's turn too; only a system turn would cost its deletion.
        for state, more in ((START, DELETE), (SYSTEM, 0)):
            if state in ways and ways[state].cost > ways[ASSISTANT].cost + more:
                del ways[state]
        kept, rank, base = {}, -1, None
        for state, way in sorted(ways.items(), key=lambda x: x[1][1:3]):
            if base is None or way.rank != base[0] or not way.tail.startswith(base[1]):
                rank, base = rank + 1, (way.rank, way.tail)
            edit = way.edit
            for letter, *step in way.steps:
                if letter not in edit.after:
                    edit.after[letter] = Edit(edit, letter, *step)
                edit = edit.after[letter]
            edit.held += 1
            kept[state] = _Way(way.cost, rank, way.tail[len(base[1]) :], edit)
        for way in self.ways.values():
            edit = way.edit
            edit.held -= 1
            while not edit.held and not edit.after and edit.before:
                del edit.before.after[edit.letter]
                edit = edit.before
        self.ways = kept

    def add(self, turn: Turn) -> None:
        stays, initial = TRUNCATED if turn.fault == "truncated" else 0, turn.role[:1]
        ways: dict[int, _Way] = {}
        for state, way in self.ways.items():
            _better(ways, state, way.then("D", None, turn, DELETE))
            if turn.fault in ("blank", "duplicate"):
                continue
            to = _NEXT[state]
            _better(ways, to, way.then("R", _ROLE[to], turn, REROLE + stays))
            if initial == _ROLE[to][0]:
                _better(ways, to, way.then("K", turn.role, turn, stays))
            elif initial == "s" and state == START:
                _better(ways, SYSTEM, way.then("K", turn.role, turn, stays))
        self._survive(ways)

    def settled(self) -> Iterator[Edit]:
        """The edits that all survivors have come to share."""
        while not self.root.held and len(self.root.after) == 1:
            (self.root,) = self.root.after.values()
            self.root.before = None
            yield self.root

    def finish(self) -> list[Edit]:
        """The open edits of the cheapest sound conversation."""
        edit = min((self.ways[s] for s in (START, ASSISTANT) if s in self.ways), key=lambda w: w[:3]).edit
        line = []
        while edit is not self.root:
            line.append(edit)
            edit = edit.before
        return line[::-1]


EDITS = {"K": "Keep", "R": "Rerole", "D": "Delete", "I": "Insert"}
_EDIT_COLUMNS = ["conv_id", "place", "edit", "cost", "turn", "old_role", "role", "text", "fault"]


def with_faults(conversations: DataFrame) -> DataFrame:
    """Turns with the first ``fault`` that holds: blank, duplicate (of an earlier role and text) or truncated; else null.

    Null roles and texts become a space. ``copy`` counts equal turns of a conversation in order.
    """
    filled = conversations.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    # Equal turns meet, not whole conversations, so a very long conversation spreads over many tasks here.
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    numbered = filled.withColumn("copy", F.row_number().over(same))
    fault = F.when(F.col("text").rlike(_BLANK), "blank").when(F.col("copy") > 1, "duplicate").when(~F.col("text").rlike(_ENDED), "truncated")
    return numbered.withColumn("fault", fault)


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """The edits that give every conversation a sound structure at the lowest cost, one row per edit.

    Turns are read by ``turn``, nulls first, then by role and text. Columns:
    ``conv_id``; ``place`` from 0; ``edit``, Keep, Rerole, Delete or Insert;
    ``cost``; ``turn``, ``old_role``, ``text`` and ``fault`` of the turn, null,
    null, empty and null for an insert; and ``role``, the new one, null for a
    deleted turn. Of equally cheap repairs the one whose initials come first in
    ASCII order is taken. Rows of a null ``conv_id`` are one conversation, other
    columns are left out, and an empty table gives no rows. Each task streams its
    conversations in order, one after the other.
    """
    ship_package(conversations.sparkSession)

    def rows(conv: str | None, place: int, edits: Iterator[Edit] | list[Edit]) -> list[tuple]:
        out = []
        for e in edits:
            turn = e.turn or Turn(None, None, "", None)
            out.append((conv, place + len(out), EDITS[e.letter], e.cost, turn.turn, turn.role, e.role, turn.text, turn.fault))
        return out

    @lean
    def repair(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, place, work = None, 0, None
        for frame in frames:
            out = []
            for conv, *turn in zip(*(frame[c] for c in ("conv_id", "turn", "role", "text", "fault")), strict=True):
                if work is None or conv != now:
                    out += rows(now, place, work.finish()) if work else []
                    now, place, work = conv, 0, Repair()
                work.add(Turn(*turn))
                final = rows(conv, place, work.settled())
                place += len(final)
                out += final
            yield pd.DataFrame(out, columns=_EDIT_COLUMNS)
        if work:
            yield pd.DataFrame(rows(now, place, work.finish()), columns=_EDIT_COLUMNS)

    # As text, numbers keep all their digits also in batches that hold a null.
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text"), F.col("copy")]
    ordered = with_faults(conversations).repartition("conv_id").sortWithinPartitions(*order)
    texts = ordered.select(F.col("conv_id").cast("string").alias("conv_id"), F.col("turn").cast("string").alias("turn"), "role", "text", "fault")
    edits = texts.mapInPandas(repair, "conv_id string, place long, edit string, cost long, turn string, old_role string, role string, text string, fault string")
    return edits.withColumns({c: F.col(c).cast(conversations.schema[c].dataType) for c in ("conv_id", "turn")})


def repair_reports(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its faults, what the repair costs, its edits, and a digest of the repaired turns.

    ``gaps`` are turn numbers that are absent between the first and last one;
    ``blank``, ``duplicate`` and ``truncated`` count turns by their first fault;
    ``illegal`` counts neighbours whose roles can't follow each other; ``audit``
    has the initials of the edits; ``repaired_sha256`` is that of the lines
    ``role:text``. A conversation of any length is read as a stream.
    """
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]

    class Report:
        def __init__(self, conv: str | None):
            self.conv, self.turns, self.first, self.last = conv, 0, None, None
            self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
            self.illegal, self.cost, self.audit, self.role, self.digest, self.lines = 0, 0, [], None, hashlib.sha256(), 0

        def add(self, edit: str, cost: int, turn: str | None, old_role: str | None, role: str | None, text: str, fault: str | None) -> None:
            self.cost += cost
            self.audit.append(edit[0])
            if role is not None:
                self.digest.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode())
                self.lines += 1
            if edit == "Insert":
                return
            if fault:
                self.faults[fault] += 1
            self.illegal += self.role is not None and self.role[:1] + old_role[:1] not in ("su", "ua", "au")
            self.role = old_role
            if turn is not None and turn != self.last:
                self.first, self.last, self.turns = self.first or turn, turn, self.turns + 1

        def row(self) -> tuple:
            gaps = int(self.last) - int(self.first) + 1 - self.turns if self.turns else 0
            return (self.conv, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())

    @lean
    def report(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now = None
        for frame in frames:
            out = []
            for conv, place, *edit in zip(*(frame[c] for c in ("conv_id", "place", "edit", "cost", "turn", "old_role", "role", "text", "fault")), strict=True):
                if not place:
                    out += [now.row()] if now else []
                    now = Report(conv)
                now.add(*edit)
            yield pd.DataFrame(out, columns=names)
        if now:
            yield pd.DataFrame([now.row()], columns=names)

    # The edits of a conversation leave their task in order, and this step follows in the same task.
    edits = repaired_turns(conversations).withColumns({c: F.col(c).cast("string") for c in ("conv_id", "turn")})
    found = edits.mapInPandas(report, "conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
    return found.withColumn("conv_id", F.col("conv_id").cast(conversations.schema["conv_id"].dataType))
