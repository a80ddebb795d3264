"""Repairs the turns of conversations with the fewest changes.

A repaired conversation is empty, or it has one system turn at most and then pairs of a user's
and an assistant's turn.  Turns may be kept, given another role, deleted or inserted, and every
edit has its cost.  One pass over the turns finds the cheapest edits for each place in that
pattern.  The edits so far are linked nodes that share their beginnings.  A node knows its ancestors 1, 2, 4, ... edits
back and a rolling hash of all edits up to it, so that two histories of any length are compared
by a search for the end of what they share; where hashes alone agree, the edits decide.

A conversation is never held as a whole: what all histories agree on is written out and forgotten.
Its turns are read in order by one task, since each decision depends on those before it.

Roles and texts that are NULL count as one space, turns without a number come first, turns of
one number are ordered by role and text, a NULL conversation is one like any other, and an
empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3  # of leaving a truncated turn in place
SPACE = " \t\n\x0b\x0c\r"
NAMES = {"u": "user", "a": "assistant"}
# Places in a repaired conversation: nothing yet, after the system turn, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
SETTLE = 64  # turns between two looks at what is certain

TURN = "conv_id long, turn long, role string, text string, fault string, edit string, new_role string, cost long"
AUDIT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
         "repaired_sha256 string")


class Edits:
    """A history of edits: its last one, and its ancestors at distances 1, 2, 4, ..."""

    __slots__ = ("edit", "role", "depth", "hash", "up")

    def __init__(self, up: Edits | None, edit: str = "", role: str | None = None, modulus: int = (1 << 61) - 1):
        self.edit, self.role = edit, role
        if up is None:
            self.depth, self.hash, self.up = 0, 0, ()
            return
        self.depth, self.hash = up.depth + 1, (up.hash * 1_000_003 + ord(edit)) % modulus
        ancestors = [up]
        for step in range(len(up.up)):
            if step >= len(ancestors[-1].up):
                break
            ancestors.append(ancestors[-1].up[step])
        self.up = tuple(ancestors)

    def at(self, depth: int) -> Edits:
        node = self
        while node.depth > depth:
            node = node.up[(node.depth - depth).bit_length() - 1]
        return node

    def since(self, depth: int) -> list[Edits]:
        """The edits after the first ``depth``, in order."""
        out, node = [], self
        while node.depth > depth:
            out.append(node)
            node = node.up[0]
        return out[::-1]


def text(node: Edits) -> str:
    return "".join(e.edit for e in node.since(0))


def before(a: Edits, b: Edits) -> bool:
    """Whether the letters of ``a``'s edits sort before those of ``b``."""
    depth = min(a.depth, b.depth)
    x, y = a.at(depth), b.at(depth)
    if x is y:
        return a.depth < b.depth
    if x.hash != y.hash:
        for step in reversed(range(len(x.up))):
            if step < len(x.up) and x.up[step].hash != y.up[step].hash:
                x, y = x.up[step], y.up[step]
        if x.up[0] is y.up[0]:
            return x.edit < y.edit
    return text(a) < text(b)  # equal hashes of different edits


class Repair:
    """The cheapest histories of one conversation, one for each place: (cost, edits)."""

    def __init__(self):
        self.ends = self._inserted([(0, Edits(None)), None, None, None])
        self.waiting: list[tuple] = []  # turns read, of which not all edits are certain

    @staticmethod
    def _offer(ends: list, place: int, cost: int, up: Edits, edit: str, role: str | None) -> None:
        old = ends[place]
        if old is None or cost <= old[0]:
            new = Edits(up, edit, role)
            if old is None or cost < old[0] or before(new, old[1]):
                ends[place] = (cost, new)

    def _inserted(self, ends: list) -> list:
        for place in (START, SYSTEM, ASSISTANT, USER):
            if ends[place]:
                role = "a" if place == USER else "u"
                self._offer(ends, NEXT[place, role], ends[place][0] + COST[INSERT], ends[place][1], INSERT, NAMES[role])
        return ends

    def add(self, turn: tuple) -> None:
        """``turn``: number, role, text and fault."""
        _, role, _, fault = turn
        ends: list = [None] * 4
        extra = TRUNCATED_COST if fault == "truncated" else 0
        for place, end in enumerate(self.ends):
            if end is None:
                continue
            cost, edits = end
            self._offer(ends, place, cost + COST[DELETE], edits, DELETE, None)
            if fault in ("blank", "duplicate"):
                continue
            if (place, role[:1]) in NEXT:
                self._offer(ends, NEXT[place, role[:1]], cost + extra + COST[KEEP], edits, KEEP, role)
            for letter, name in NAMES.items():
                if (place, letter) in NEXT:
                    self._offer(ends, NEXT[place, letter], cost + extra + COST[REROLE], edits, REROLE, name)
        ends = self._inserted(ends)
        # After an assistant's turn everything may follow that may after the system turn, and with one
        # more deletion at most all that may follow at the start.
        for place, more in ((START, COST[DELETE]), (SYSTEM, 0)):
            if ends[place] and ends[ASSISTANT][0] + more < ends[place][0]:
                ends[place] = None
        self.ends = ends
        self.waiting.append(turn)

    def settled(self) -> Iterator[tuple]:
        """Writes out what all histories begin with, and lets them go on from there."""
        ends = [e for e in self.ends if e]
        depth = min(e[1].depth for e in ends)
        shared = [e[1].at(depth) for e in ends]
        while any(e is not shared[0] for e in shared):
            low = 0
            for step in reversed(range(len(shared[0].up))):
                if any(e.up[step] is not shared[0].up[step] for e in shared):
                    low = step
                    break
            shared = [e.up[low] for e in shared]
        yield from self._written(shared[0])
        moved = {shared[0]: Edits(None)}
        for _, end in ends:
            for e in end.since(shared[0].depth):
                if e not in moved:
                    moved[e] = Edits(moved[e.up[0]], e.edit, e.role)
        self.ends = [e and (e[0], moved[e[1]]) for e in self.ends]

    def finished(self) -> Iterator[tuple]:
        best, other = self.ends[ASSISTANT], self.ends[START]
        if other and (other[0] < best[0] or other[0] == best[0] and before(other[1], best[1])):
            best = other
        yield from self._written(best[1])

    def _written(self, end: Edits) -> Iterator[tuple]:
        read = iter(self.waiting)
        edits = end.since(0)
        for e in edits:
            number, role, words, fault = (None, None, "", None) if e.edit == INSERT else next(read)
            extra = TRUNCATED_COST if fault == "truncated" and e.edit != DELETE else 0
            yield number, role, words, fault, e.edit, e.role, COST[e.edit] + extra
        self.waiting = list(read)


def _fault(words: str, copy: int) -> str | None:
    words = words.strip(SPACE)
    if not words:
        return "blank"
    if copy > 1:
        return "duplicate"
    return None if words[-1] in ".!?" else "truncated"


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _schema(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in ddl.split(", "))])


def _repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema, out, conversation, repair, size = _schema(TURN), [], None, None, 0

    def write(edits: Iterator[tuple]) -> None:
        nonlocal size
        for e in edits:
            out.append((*conversation, *e))
            size += len(e[2])

    for batch in batches:
        for i, (conv_id, *turn, copy) in enumerate(zip(*[c.to_pylist() for c in batch.columns])):
            if repair is None or conversation != (conv_id,):
                if repair:
                    write(repair.finished())
                conversation, repair = (conv_id,), Repair()
            repair.add((*turn, _fault(turn[2], copy)))
            if len(repair.waiting) % SETTLE == 0:
                write(repair.settled())
            if size > 1 << 22 or len(out) > 10_000:
                yield _table(out, schema)
                out, size = [], 0
    if repair:
        write(repair.finished())
    if out:
        yield _table(out, schema)


def repair_turns(turns: DataFrame) -> DataFrame:
    """Every turn of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) and every inserted one, each
    conversation's together and in order, with its ``fault`` (blank, duplicate, truncated), its
    ``edit`` (K, R, D or I), its ``new_role`` (NULL where deleted) and the edit's ``cost``.

    Among the cheapest repairs, the one whose edits read first in the alphabet is taken."""
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    return (rows.repartition("conv_id").withColumn("copy", F.row_number().over(same))
            .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "copy")
            .mapInArrow(_repair, TURN))


class _Audit:
    """Sums up one conversation while its turns pass."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.faults, self.edits = conv_id, Counter(), []
        self.first = self.last = self.role = None
        self.numbers = self.illegal = self.cost = 0
        self.digest, self.lines = hashlib.sha256(), 0

    def add(self, number, role, words, fault, edit, new_role, cost) -> None:
        self.cost += cost
        self.edits.append(edit)
        if edit != INSERT:
            self.faults[fault] += 1
            if self.role is not None:
                self.illegal += self.role[:1] + role[:1] not in ("su", "ua", "au")
            self.role = role
            if number is not None and number != self.last:
                self.first = number if self.first is None else self.first
                self.last, self.numbers = number, self.numbers + 1
        if edit != DELETE:
            self.digest.update(f"{chr(10) if self.lines else ''}{new_role}:{words}".encode())
            self.lines += 1

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return (self.conv_id, gaps, self.faults["blank"], self.faults["duplicate"], self.faults["truncated"], self.illegal,
                self.cost, "".join(self.edits), self.digest.hexdigest())


def _audits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema, audit = _schema(AUDIT), None
    for batch in batches:
        done = []
        for conv_id, *turn in zip(*[c.to_pylist() for c in batch.columns]):
            if audit is None or audit.conv_id != conv_id:
                if audit:
                    done.append(audit.row())
                audit = _Audit(conv_id)
            audit.add(*turn)
        if done:
            yield _table(done, schema)
    if audit:
        yield _table([audit.row()], schema)


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation: the ``gaps`` in its turn numbers, its faults, the neighbours whose roles
    don't follow each other (``illegal``), what the repair costs, its edits' letters (``audit``) and
    the SHA-256 of the repaired ``role:text`` lines."""
    return repair_turns(turns).mapInArrow(_audits, AUDIT)
