"""Repairing the structure of conversations with the cheapest edits.

A repaired conversation may open with a system turn, and then user and
assistant take turns, the assistant last. Each row is kept, given the role that
fits, or deleted, and empty turns may be inserted. The cheapest edits are found
by depth-first branch and bound: an explicit stack of partial edits, a lower
bound on what the remaining rows cost, the best whole answer so far, and for
each place and last role the best way there, which rules out all worse ones.

Conversations stream through the tasks in order. A long one is searched piece by
piece: after each piece the best way to every last role goes on, with the digest
of its repaired text, so no task holds more than ``PIECE_ROWS`` texts of it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonicat.llm.words import text_slices
from sonicat.session import ship_package

PIECE_ROWS = 1024
KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

BLANK, DUPLICATE, TRUNCATED, SOUND = range(4)
OPENING = ""
FOLLOWERS = {OPENING: "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": b"user", "a": b"assistant"}
#: What it costs to end a conversation after each last role, with the turns that must still be inserted.
END_COSTS = {OPENING: 0, "a": 0, "u": INSERT_COST, "s": 2 * INSERT_COST}

_PLANS = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")
_TURNS = "conv_id long, position long, role string, text string"
#: The edits of one row: what is inserted before it, its own letter, and what follows the last row.
_ROW_STEPS = re.compile(f"{INSERT}*[{KEEP}{REROLE}{DELETE}](?:{INSERT}+$)?")


class Turn(NamedTuple):
    fault: int
    role: bytes
    text: bytes

    @property
    def initial(self) -> str:
        return self.role[:1].decode("latin-1")


def row_edits(turn: Turn, last: str) -> Iterator[tuple[int, str, str]]:
    """Cost, letter and new last role of every edit that uses up ``turn``."""
    yield DELETE_COST, DELETE, last
    if turn.fault in (BLANK, DUPLICATE):
        return
    extra = TRUNCATED_COST * (turn.fault == TRUNCATED)
    for role in FOLLOWERS[last]:
        if role == turn.initial:
            yield extra, KEEP, role
        elif role in ROLES:
            yield REROLE_COST + extra, REROLE, role


def least_costs(turns: list[Turn], closing: dict[str, int]) -> list[dict[str, float]]:
    """What edits from each row on cost at least, for each last role before it.

    ``closing`` has the cost of ending with a role; one that it lacks can't end.
    """
    rest = [{last: closing.get(last, float("inf")) for last in FOLLOWERS}]
    for turn in reversed(turns):
        costs = {last: min(price + rest[-1][role] for price, _, role in row_edits(turn, last)) for last in FOLLOWERS}
        for last in ("a", "u", "a", "s", OPENING):
            costs[last] = min(costs[last], INSERT_COST + costs["a" if last == "u" else "u"])
        rest.append(costs)
    return rest[::-1]


def cheapest_edits(turns: list[Turn], starts: dict[str, tuple[int, str]],
                   closing: dict[str, int]) -> tuple[int, str, str] | None:
    """Cost, letters and last role of the best edits of ``turns``; of equally cheap ones the least letters.

    ``starts`` has the cost and letters so far for each last role before
    ``turns``. Turns may be inserted after the last row if ``closing`` allows
    every role, as the end of a conversation does.
    """
    rest = least_costs(turns, closing)
    best = {(0, last): way for last, way in starts.items()}
    stack = [(*way, 0, last) for last, way in starts.items()]
    stack.sort(key=lambda way: (way[0] + rest[0][way[3]], way[1]), reverse=True)
    found: tuple[float, str, str] = (float("inf"), "", "")
    while stack:
        cost, letters, at, last = stack.pop()
        if best[at, last] != (cost, letters) or (cost + rest[at][last], letters) >= found[:2]:
            continue
        if at == len(turns) and closing.get(last) == 0:
            found = cost, letters, last
            continue
        steps = [] if at == len(turns) else [
            (price + rest[at + 1][role], letter, price, role, at + 1) for price, letter, role in row_edits(turns[at], last)]
        steps += [(INSERT_COST + rest[at][role], INSERT, INSERT_COST, role, at) for role in FOLLOWERS[last] if role in ROLES]
        for _, letter, price, role, then in sorted(steps, reverse=True):
            way = cost + price, letters + letter
            if (then, role) not in best or way < best[then, role]:
                best[then, role] = way
                stack.append((*way, then, role))
    return found if found[1] else None


def edited(turns: Iterable[Turn], letters: str, last: str) -> Iterator[tuple[bytes, bytes]]:
    """Role and text of the turns that ``letters`` make of ``turns``, after a turn of role ``last``."""
    rows = iter(turns)
    for letter in letters:
        turn = Turn(BLANK, b"", b"") if letter == INSERT else next(rows)
        if letter == DELETE:
            continue
        if letter == KEEP:
            last, role = turn.initial, turn.role
        else:
            last = next(r for r in FOLLOWERS[last] if r in ROLES)
            role = ROLES[last]
        yield role, turn.text


class Way(NamedTuple):
    """The best edits so far that end with some role: their cost, their letters by piece, and what they give."""

    cost: int
    pieces: tuple
    digest: "hashlib._Hash"
    started: bool


@dataclass
class Conversation:
    """One conversation as its rows arrive: figures, the rows of the current piece, and the ways that remain."""

    faults: list[int] = field(default_factory=lambda: [0] * 4)
    illegal: int = 0
    previous: str | None = None
    first_turn: int | None = None
    last_turn: int | None = None
    n_turns: int = 0
    seen: set[bytes] = field(default_factory=set)
    turns: list[Turn] = field(default_factory=list)
    ways: dict[str, Way] = field(default_factory=lambda: {OPENING: Way(0, (), hashlib.sha256(), False)})

    def add(self, number: int | None, role: bytes, text: bytes) -> None:
        if len(self.turns) == PIECE_ROWS:
            self.search(final=False)
        key, shown = xxhash.xxh3_128_digest(b"%d:%b%b" % (len(role), role, text)), text.rstrip()
        fault = (BLANK if not shown else DUPLICATE if key in self.seen
                 else SOUND if shown[-1:] in b".!?" else TRUNCATED)
        self.seen.add(key)
        turn = Turn(fault, role, text)
        self.faults[fault] += 1
        self.illegal += self.previous is not None and self.previous + turn.initial not in ("su", "ua", "au")
        self.previous = turn.initial
        if number is not None and number != self.last_turn:
            self.first_turn = number if self.first_turn is None else self.first_turn
            self.last_turn, self.n_turns = number, self.n_turns + 1
        self.turns.append(turn)

    def search(self, final: bool) -> None:
        """Replace the ways by those through the current piece.

        Each way's letters so far stand as one digit, in their order. Insertions
        come before a row or after the last one, so no way begins another.
        """
        order = sorted(self.ways, key=lambda last: "".join(self.ways[last].pieces))
        starts = {last: (self.ways[last].cost, str(k)) for k, last in enumerate(order)}
        found = {}
        for closing in [END_COSTS] if final else [{last: 0} for last in FOLLOWERS]:
            best = cheapest_edits(self.turns, starts, closing)
            if best is None:
                continue
            cost, letters, last = best
            before = order[int(letters[0])]
            way = self.ways[before]
            digest, started = way.digest.copy(), way.started
            for role, text in edited(self.turns, letters[1:], before):
                digest.update(b"\n" * started + role + b":" + text)
                started = True
            found[last] = Way(cost, (*way.pieces, letters[1:]), digest, started)
        self.ways, self.turns = found, []

    def plan(self) -> tuple:
        self.search(final=True)
        way, = self.ways.values()
        gaps = 0 if self.first_turn is None else self.last_turn - self.first_turn + 1 - self.n_turns
        return gaps, *self.faults[:SOUND], self.illegal, way.cost, "".join(way.pieces), way.digest.hexdigest()


def _plan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in _PLANS.split(", ")]
    kinds = [pa.int64()] * 7 + [pa.string()] * 2
    conv_id, current = None, None
    for batch in text_slices(batches):
        done = []
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if current is None or row[0] != conv_id:
                if current is not None:
                    done.append((conv_id, *current.plan()))
                conv_id, current = row[0], Conversation()
            if row[1]:
                current.add(*row[2:])
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names)
    if current is not None:
        yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip((conv_id, *current.plan()), kinds)], names)


def _ordered(conversations: DataFrame, heads: DataFrame | None) -> DataFrame:
    """Rows by conversation and turn, with the row of ``heads`` (conv_id, text) before those of its conversation."""
    rows = conversations.select(
        F.col("conv_id").cast("long"), F.lit(True).alias("is_turn"), F.col("turn").cast("long"),
        F.coalesce("role", F.lit(" ")).cast("binary").alias("role"),
        F.coalesce("text", F.lit(" ")).cast("binary").alias("text"))
    if heads is not None:
        heads = heads.select(F.col("conv_id").cast("long"), F.lit(False).alias("is_turn"), F.col("text").cast("binary"))
        rows = rows.unionByName(heads, allowMissingColumns=True)
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", "turn", "role", "text")


def plan_repairs(conversations: DataFrame, conversation_ids: DataFrame | None = None) -> DataFrame:
    """The cheapest repair of each conversation of ``conversations`` (conv_id, turn, role, text).

    Returns conv_id; gaps (missing turn numbers); blank, duplicate and truncated
    (rows by their first fault: no visible character; role and text seen
    earlier; no ``.``, ``!`` or ``?`` at the end); illegal (neighbours whose
    roles don't follow each other); cost; audit (a letter per edit: keep, rerole,
    delete, insert; the least letters of equally cheap edits); repaired_sha256
    (digest of the repaired ``role:text`` lines). Blank and repeated rows are
    always deleted, truncated ones may stay at a cost.

    Rows are taken by turn, missing numbers first, equal ones by role and text.
    A missing role or text is one space; a role but system, user and assistant (or of
    another initial) fits nowhere. Rows without a conv_id form a
    conversation of their own. ``conversation_ids`` (conv_id) names
    conversations to report even if no row is left of them. Other columns play
    no part. Besides a piece of texts, a task holds a 16-byte digest of every
    different row of its current conversation.
    """
    ship_package(conversations.sparkSession)
    heads = conversation_ids and conversation_ids.select("conv_id").distinct().withColumn("text", F.lit(None))
    return _ordered(conversations, heads).mapInArrow(_plan, _PLANS)


def _apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string()]
    steps, last, position = iter(()), OPENING, 0
    for batch in text_slices(batches):
        done = []
        for conv_id, is_turn, _, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if not is_turn:
                steps, last, position = _ROW_STEPS.finditer(text.decode()), OPENING, 0
                continue
            for new_role, new_text in edited([Turn(SOUND, role, text)], next(steps)[0], last):
                done.append((conv_id, position, new_role.decode(), new_text.decode()))
                last, position = new_role[:1].decode("latin-1"), position + 1
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)],
                                             [c.split()[0] for c in _TURNS.split(", ")])


def apply_repairs(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns (conv_id, position from 0, role, text) that ``plans`` make of ``conversations``.

    ``plans`` (conv_id, audit) are those of the same rows. Each one travels ahead
    of its conversation, so turns are written as they pass.
    """
    ship_package(conversations.sparkSession)
    heads = plans.select("conv_id", F.col("audit").cast("binary").alias("text"))
    return _ordered(conversations, heads).mapInArrow(_apply, _TURNS)
