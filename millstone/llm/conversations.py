"""Repair of conversations: the cheapest edits that make the turns alternate, listed as an audit trail.

A repaired conversation is empty, or an optional system turn followed by
pairs of user and assistant.  Reading the turns in order, a dynamic program
keeps the cheapest edits that lead to each role the repaired turns may end on.
Their trails are persistent lists: each edit is a node linked to the one before,
so trails share what they have in common.  A node also links to its ancestors
1, 2, 4, ... edits back and carries a rolling hash of its whole trail.  Of two
equally cheap trails the first in the alphabet wins; the search for their longest
common prefix jumps along these links, and a match of hashes is verified.

One task reads a conversation in order, as its digest demands, but as a stream:
Spark sorts the turns, and no more than the current turn is held.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millstone.llm.common import text_slices

PRIME, FACTOR = (1 << 61) - 1, 1_000_003
#: Turns after which edits that all trails share are written out, which bounds the links held.
SETTLE = 1024
#: The roles that may follow each role, by initials; the empty one is the start.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": b"user", "a": b"assistant"}


@dataclass(frozen=True)
class Costs:
    """What each edit costs (an insertion more than nothing), and what a truncated turn costs that stays in."""
    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class Trail:
    """An edit, linked to the ones before it."""

    __slots__ = ("edit", "length", "hash", "back")

    def __init__(self, edit: str = "", before: Trail | None = None):
        self.edit, self.length, self.hash, self.back = edit, 0, 0, []
        if before is not None:
            self.length = before.length + 1
            self.hash = (before.hash * FACTOR + ord(edit)) % PRIME
            self.back.append(before)
            while len(self.back[-1].back) >= len(self.back):
                self.back.append(self.back[-1].back[len(self.back) - 1])

    def at(self, length: int) -> Trail:
        """The trail as it was after its first ``length`` edits."""
        node = self
        while node.length > length:
            node = node.back[(node.length - length).bit_length() - 1]
        return node

    def text(self) -> str:
        """The initials of all edits."""
        out, node = [], self
        while node.length:
            out.append(node.edit)
            node = node.back[0]
        return "".join(reversed(out))


def equal(a: Trail, b: Trail) -> bool:
    """Whether two trails of one length are the same; equal hashes are verified up to the node they share."""
    if a.hash != b.hash:
        return False
    while a is not b and a.edit == b.edit and a.length:
        a, b = a.back[0], b.back[0]
    return a is b or not a.length


def comes_before(a: Trail, b: Trail) -> bool:
    """Whether the initials of ``a`` come before those of ``b`` in the alphabet."""
    short = min(a.length, b.length)
    x, y = a.at(short), b.at(short)
    if equal(x, y):
        return a.length < b.length
    # Jump back while the trails still differ; what is left is their first difference.
    for step in reversed(range(len(x.back))):
        if step < len(x.back) and x.back[step].hash != y.back[step].hash:
            x, y = x.back[step], y.back[step]
    if x.edit != y.edit and equal(x.back[0], y.back[0]):
        return x.edit < y.edit
    return a.text() < b.text()  # different trails with one hash


class Digest:
    """SHA-256 of ``role:text`` lines; adding a line gives a new digest and leaves this one."""

    __slots__ = ("sha", "wrote")

    def __init__(self):
        self.sha, self.wrote = hashlib.sha256(), False

    def line(self, role: bytes, text: bytes) -> Digest:
        longer = Digest.__new__(Digest)
        longer.sha, longer.wrote = self.sha.copy(), True
        longer.sha.update((b"\n" if self.wrote else b"") + role + b":")
        longer.sha.update(text)
        return longer


class Repair:
    """The cheapest repairs of the turns read so far, one for each role they may end on: (cost, trail, digest)."""

    def __init__(self, costs: Costs = Costs()):
        self.costs, self.settled, self.turns = costs, [], 0
        self.best = {"": (0, Trail(), Digest())}
        self._insert()

    def _insert(self) -> None:
        for before, role in (("", "u"), ("s", "u"), ("a", "u"), ("u", "a")):
            if before in self.best:
                cost, trail, digest = self.best[before]
                cost += self.costs.insert
                if role not in self.best or cost <= self.best[role][0]:
                    longer = Trail("I", trail)
                    if role not in self.best or cost < self.best[role][0] or comes_before(longer, self.best[role][1]):
                        self.best[role] = cost, longer, digest.line(NAMES[role], b"")

    def add(self, role: bytes, text: bytes, unusable: bool, truncated: bool) -> None:
        """Read one more turn; an unusable one has to go."""
        own, keep = role[:1].decode("latin-1"), self.costs.truncated * truncated
        choices: dict[str, list] = {}
        for last, (cost, trail, digest) in self.best.items():
            choices.setdefault(last, []).append((cost + self.costs.delete, "D", trail, digest, None))
            if not unusable:
                for now in FOLLOWS[last]:
                    if now == own:
                        choices.setdefault(now, []).append((cost + keep, "K", trail, digest, role))
                    elif now in NAMES:
                        choices.setdefault(now, []).append((cost + keep + self.costs.rerole, "R", trail, digest, NAMES[now]))
        self.best = {}
        for now, ways in choices.items():
            least = min(w[0] for w in ways)
            first = None
            for cost, edit, trail, digest, name in ways:
                if cost == least:
                    longer = Trail(edit, trail)
                    if first is None or comes_before(longer, first[0]):
                        first = longer, digest, name
            trail, digest, name = first
            self.best[now] = least, trail, digest if name is None else digest.line(name, text)
        self._insert()
        self.turns += 1
        if self.turns % SETTLE == 0:
            texts = {role: trail.text() for role, (_, trail, _) in self.best.items()}
            shared = os.path.commonprefix(list(texts.values()))
            self.settled.append(shared)
            for role, (cost, _, digest) in self.best.items():
                trail = Trail()
                for edit in texts[role][len(shared):]:
                    trail = Trail(edit, trail)
                self.best[role] = cost, trail, digest

    def result(self) -> tuple[int, str, str]:
        """Cost, audit and digest of the cheapest repair."""
        ends = [self.best[r] for r in ("", "a") if r in self.best]
        cost, trail, digest = ends[0]
        for other in ends[1:]:
            if other[0] < cost or other[0] == cost and comes_before(other[1], trail):
                cost, trail, digest = other
        return cost, "".join(self.settled) + trail.text(), digest.sha.hexdigest()


class Audit:
    """Faults and repair of one conversation, its turns read in order."""

    def __init__(self, costs: Costs):
        self.repair, self.last, self.turn, self.first, self.distinct = Repair(costs), None, None, None, 0
        self.blank = self.duplicate = self.truncated = self.illegal = 0

    def add(self, turn: int | None, role: bytes, text: bytes, again: bool) -> None:
        end = text.rstrip()[-1:]  # of bytes, this strips the six ASCII blanks only
        blank, duplicate = not end, bool(end) and again
        truncated = not blank and not duplicate and end not in b".!?"
        self.blank += blank
        self.duplicate += duplicate
        self.truncated += truncated
        self.illegal += self.last is not None and self.last + role[:1] not in (b"su", b"ua", b"au")
        self.last = role[:1]
        if turn is not None and turn != self.turn:
            self.first = turn if self.first is None else self.first
            self.turn, self.distinct = turn, self.distinct + 1
        self.repair.add(role, text, blank or duplicate, truncated)

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.turn - self.first + 1 - self.distinct
        return (gaps, self.blank, self.duplicate, self.truncated, self.illegal, *self.repair.result())


def _in_order(turns: DataFrame, heads: DataFrame) -> DataFrame:
    """All turns by conversation and turn, each conversation after its row of ``heads`` (conv_id, text)."""
    rows = turns.select("conv_id", F.lit(False).alias("head"), F.col("turn").cast("long").alias("turn"),
                        *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")))
    head = heads.select("conv_id", F.lit(True).alias("head"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), "text")
    same = Window.partitionBy("conv_id", "head", "role", "text").orderBy("turn")
    # The window needs no shuffle of its own: equal turns already lie in their conversation's partition.
    dealt = rows.unionByName(head).repartition("conv_id").withColumn("again", F.row_number().over(same) > 1)
    return dealt.sortWithinPartitions("conv_id", F.desc("head"), "turn", "role", "text", "again")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in text_slices(batches):
        binary = (batch.column(c).cast(pa.binary()).to_pylist() for c in ("role", "text"))
        yield from zip(*(batch.column(c).to_pylist() for c in ("conv_id", "head", "turn", "again")), *binary)


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 500) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def audit_conversations(turns: DataFrame, expected: DataFrame | None = None, costs: Costs = Costs()) -> DataFrame:
    """Per conversation of ``turns`` (conv_id, turn, role, text): its faults, and the cheapest repair.

    gaps counts missing turn numbers, illegal the neighbours whose roles may
    not follow each other.  A turn is blank, or else duplicate (role and text
    were there before), or else truncated (it ends without ``.``, ``!`` or ``?``).
    audit lists the edits by their initials: Keep, Rerole, Delete, Insert.
    repaired_sha256 is the digest of the repaired ``role:text`` lines.

    Conversations of ``expected`` (conv_id) without a turn get a row of zeros.
    A null role or text counts as one space; turns without a number come
    first, and turns with one number in the order of role and text.  An empty
    role fits nowhere.  Turns whose conv_id is null form one conversation.
    """
    every = turns.select("conv_id") if expected is None else turns.select("conv_id").union(expected.select("conv_id"))
    ordered = _in_order(turns, every.distinct().withColumn("text", F.lit("")))
    kind = ordered.schema["conv_id"].dataType.simpleString()
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

    def audit(batches):
        def rows():
            conversation = None
            for conv_id, head, turn, again, role, text in _rows(batches):
                if head:
                    if conversation:
                        yield conversation[0], *conversation[1].row()
                    conversation = conv_id, Audit(costs)
                else:
                    conversation[1].add(turn, role, text, again)
            if conversation:
                yield conversation[0], *conversation[1].row()
        yield from _batches(rows(), pa.schema([("conv_id", ids), *((c, pa.int64()) for c in counts), ("audit", pa.string()), ("repaired_sha256", pa.string())]))

    ids = pa.string() if kind == "string" else pa.int64()
    return ordered.mapInArrow(audit, f"conv_id {kind}, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string")


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns after the edits in ``audits`` (conv_id, audit): conv_id, turn (from 0, without gaps), role, text."""
    ordered = _in_order(turns, audits.select("conv_id", F.col("audit").alias("text")))
    kind = ordered.schema["conv_id"].dataType.simpleString()
    ids = pa.string() if kind == "string" else pa.int64()

    def apply(batches):
        def rows():
            edits, at, last, place, own = b"", 0, "", 0, None

            def inserted():
                nonlocal at, last, place
                while edits[at:at + 1] == b"I":
                    last = FOLLOWS[last][-1]
                    yield own, place, NAMES[last].decode(), ""
                    at, place = at + 1, place + 1

            for conv_id, head, _, _, role, text in _rows(batches):
                if head:
                    yield from inserted()
                    edits, at, last, place, own = text, 0, "", 0, conv_id
                    continue
                yield from inserted()
                edit, at = edits[at:at + 1], at + 1
                if edit != b"D":
                    last = role[:1].decode() if edit == b"K" else FOLLOWS[last][-1]
                    yield own, place, (role if edit == b"K" else NAMES[last]).decode(), text.decode()
                    place += 1
            yield from inserted()
        yield from _batches(rows(), pa.schema([("conv_id", ids), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())]))

    return ordered.mapInArrow(apply, f"conv_id {kind}, turn long, role string, text string")
