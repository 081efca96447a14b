"""Repairs the structure of conversations with the fewest and lightest edits.

A sound conversation may open with a system turn; then user and assistant
alternate, and the assistant has the last word.  Turns can be kept, given
another role or deleted, and empty ones can be inserted.  The cheapest edits
are found turn by turn, for each state that the conversation can be in.  Of
equally cheap ones those count whose initials come first in the alphabet.

Only what matters for the edits goes into that search, one character per turn.
Long conversations are cut into blocks that are searched side by side, from
every state; what they found is then joined block by block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicspark.llm.common import SPACE, in_order, slices, stored
from civicspark.session import ship_package

KEEP, REROLE, DELETE, INSERT = 0, 3, 4, 3
#: A truncated turn that stays costs this much more.
TRUNCATED = 3
#: Turns that are searched in one go: two to this power.
BLOCK_BITS = 11

#: States: nothing yet, after a system, a user and an assistant turn.  The first and the last may end a conversation.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Where a turn of each role leads to.
_NEXT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}, "-": {}}
#: One character per turn: its role (system, user, assistant, other) and its fault.
ROLES, FAULTS = "sua-", ("fine", "blank", "duplicate", "truncated")
CODES = {chr(65 + 4 * r + f): (role, fault) for r, role in enumerate(ROLES) for f, fault in enumerate(FAULTS)}


class Edits:
    """Strings of edit initials that share their beginnings.

    A string is a node: its last character and the node of the string before.
    Nodes are found by a rolling hash and compared on a hit, so equal strings
    are always the same node.  Each node knows its ancestors 1, 2, 4, ... steps
    back, which finds the longest common beginning of two strings in a few steps.
    """

    def __init__(self) -> None:
        self.last, self.size, self.hash, self.back = [""], [0], [1], [[]]
        self.nodes: dict[int, int] = {}

    def add(self, before: int, initial: str) -> int:
        rolled = (self.hash[before] * 1_000_003 + ord(initial)) % ((1 << 61) - 1)
        key = rolled
        while (node := self.nodes.get(key)) is not None:
            if self.back[node][0] == before and self.last[node] == initial:
                return node
            key += 1  # another string with this hash
        node = self.nodes[key] = len(self.last)
        back = [before]
        while len(back) <= len(self.back[back[-1]]):
            back.append(self.back[back[-1]][len(back) - 1])
        self.last.append(initial)
        self.size.append(self.size[before] + 1)
        self.hash.append(rolled)
        self.back.append(back)
        return node

    def _cut(self, node: int, size: int) -> int:
        """The first ``size`` characters of a string."""
        while (extra := self.size[node] - size) > 0:
            node = self.back[node][extra.bit_length() - 1]
        return node

    def less(self, a: int, b: int) -> bool:
        """Whether string ``a`` comes before ``b``."""
        size = min(self.size[a], self.size[b])
        x, y = self._cut(a, size), self._cut(b, size)
        if x == y:
            return self.size[a] < self.size[b]
        for step in range(size.bit_length() - 1, -1, -1):
            if step < len(self.back[x]) and self.back[x][step] != self.back[y][step]:
                x, y = self.back[x][step], self.back[y][step]
        return self.last[x] < self.last[y]

    def text(self, node: int) -> str:
        found = []
        while node:
            found.append(self.last[node])
            node = self.back[node][0]
        return "".join(reversed(found))


@lru_cache(10_000)
def search(codes: str, start: int) -> dict[int, tuple[int, str]]:
    """Cost and initials of the best edits that lead from ``start`` over all turns to each state."""
    edits = Edits()
    best: dict[int, tuple[int, int]] = {start: (0, 0)}

    def offer(states: dict[int, tuple[int, int]], state: int, cost: int, before: int, initial: str) -> bool:
        old = states.get(state)
        if old and old[0] < cost:
            return False
        node = edits.add(before, initial)
        # Of two equally cheap strings none begins with the other, so their order holds whatever follows.
        if old and old[0] == cost and not edits.less(node, old[1]):
            return False
        states[state] = cost, node
        return True

    def insert(states: dict[int, tuple[int, int]]) -> None:
        waiting = list(states)
        while waiting:
            state = waiting.pop()
            cost, node = states[state]
            for role in "ua":
                after = _NEXT[role].get(state)
                if after is not None and offer(states, after, cost + INSERT, node, "I"):
                    waiting.append(after)

    insert(best)
    for code in codes:
        role, fault = CODES[code]
        extra = TRUNCATED if fault == "truncated" else 0
        found: dict[int, tuple[int, int]] = {}
        for state, (cost, node) in best.items():
            offer(found, state, cost + DELETE, node, "D")
            if fault in ("blank", "duplicate"):
                continue
            if state in _NEXT[role]:
                offer(found, _NEXT[role][state], cost + KEEP + extra, node, "K")
            for new in "ua":
                if state in _NEXT[new]:
                    offer(found, _NEXT[new][state], cost + REROLE + extra, node, "R")
        insert(found)
        best = found
    return {state: (cost, edits.text(node)) for state, (cost, node) in best.items()}


#: Per first state and last state, the cost and initials of the best edits.
Found = dict[int, dict[int, tuple[int, str]]]


def then(a: Found, b: Found) -> Found:
    """The best edits of two neighbouring blocks together."""
    both: Found = {}
    for start, ways in a.items():
        both[start] = {}
        for between, (cost, text) in ways.items():
            for end, (more, rest) in b[between].items():
                old = both[start].get(end)
                if not old or cost + more <= old[0]:
                    new = cost + more, text + rest
                    both[start][end] = min(old or new, new)
    return both


def best_edits(blocks: list[Found]) -> tuple[int, str]:
    """Cost and initials of the best edits of a whole conversation."""
    while len(blocks) > 1:
        pairs = [then(a, b) for a, b in zip(blocks[::2], blocks[1::2])]
        blocks = pairs + blocks[len(pairs) * 2:]
    return min(way for end, way in blocks[0][START].items() if end in (START, ASSISTANT))


class Repaired:
    """The digest of a conversation after its edits, fed turn by turn."""

    def __init__(self, edits: str):
        self.edits, self.state, self.digest, self.begun = iter(edits), START, hashlib.sha256(), False

    def _write(self, edit: str, role: str, text: str) -> None:
        if edit == "K":
            self.state = _NEXT[role[0]][self.state]
        else:
            self.state = ASSISTANT if self.state == USER else USER
            role = "assistant" if self.state == ASSISTANT else "user"
        self.digest.update(f"{chr(10) * self.begun}{role}:{text}".encode())
        self.begun = True

    def add(self, role: str, text: str) -> None:
        """The next turn, after what is inserted before it."""
        for edit in self.edits:
            if edit != "I":
                if edit != "D":
                    self._write(edit, role, text)
                return
            self._write(edit, "", "")

    def end(self) -> str:
        for edit in self.edits:
            self._write(edit, "", "")
        return self.digest.hexdigest()


def _coded(turns: DataFrame) -> DataFrame:
    """One short row per turn, in order, with the character that stands for its role and fault."""
    trimmed = F.btrim("text", F.lit(SPACE))
    slim = stored(turns.select("conv_id", "turn", "role", "digest", (trimmed == "").alias("blank"),
                               (~F.substring(trimmed, -1, 1).isin(".", "!", "?")).alias("truncated")), "short-turns")
    rows = in_order(slim, ["conv_id", "turn", "role", "digest"], "turns")
    same = ["conv_id", "role", "digest"]
    repeated = stored(rows.groupBy(*same).agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
                      .select(*[F.col(c).alias(f"same_{c}") for c in same], "first"), "repeated-turns")
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    fault = F.when(F.col("blank"), 1).when(F.col("place") > F.col("first"), 2).when(F.col("truncated"), 3).otherwise(0)
    return rows.join(repeated, [F.col(c).eqNullSafe(F.col(f"same_{c}")) for c in same], "left").select(
        "conv_id", "turn", "place", F.char(65 + 4 * role + fault).alias("code"))


_WAYS = "array<struct<start: int, end: int, cost: long, edits: string>>"
_COUNTS = "blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _searched(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]))
    for part in rows:
        ways = [[{"start": start, "end": end, "cost": cost, "edits": edits}
                 for start in range(4) for end, (cost, edits) in search(codes, start).items()] for codes in part.column("codes").to_pylist()]
        yield pa.RecordBatch.from_arrays([*part.columns, pa.array(ways, kind)], [*part.schema.names, "ways"])


def _judged(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in rows:
        cells = []
        for blocks in part.column("blocks").to_pylist():
            codes, found = "".join(b["codes"] for b in blocks), []
            for block in blocks:
                found.append({})
                for way in block["ways"]:
                    found[-1].setdefault(way["start"], {})[way["end"]] = way["cost"], way["edits"]
            roles = codes.translate({ord(code): role for code, (role, _) in CODES.items()})
            # No legal pair begins with the turn that another one begins with.
            legal = roles.count("su") + roles.count("ua") + roles.count("au")
            faults = [sum(codes.count(code) for code, (_, x) in CODES.items() if x == fault) for fault in FAULTS[1:]]
            cells.append((*faults, max(0, len(codes) - 1) - legal, *best_edits(found)))
        names = [x.split()[0] for x in _COUNTS.split(", ")]
        yield pa.RecordBatch.from_arrays([part.column("conv_id"), *map(pa.array, zip(*cells))], ["conv_id", *names])


def _hashed(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each conversation: a row with its edits comes first, its turns follow."""
    current, repaired = None, None
    for part in slices(rows, "text"):
        ended = []
        for conv_id, edits, role, text in zip(*(part.column(c).to_pylist() for c in ("conv_id", "edits", "role", "text"))):
            if edits is None:
                repaired.add(role, text)
                continue
            if repaired:
                ended.append((current, repaired.end()))
            current, repaired = conv_id, Repaired(edits)
        if ended:
            yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in ended], pa.int64()), pa.array([x for _, x in ended])], ["conv_id", "sha256"])
    if repaired:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([repaired.end()])], ["conv_id", "sha256"])


def repair(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """The cheapest repair of every conversation in ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns go by their number, nulls first; those with one number go by role and
    a digest of the text.  A turn without a word is ``blank``; one whose role
    and text came before is a ``duplicate``; both have to go.  One that does not
    end in ``.``, ``!`` or ``?`` is ``truncated``.  Each turn has one fault at
    most, in this order.  A null text counts as blank, a null role as unknown.

    Returns per conversation ``gaps`` (numbers missing between the first and
    the last turn), the number of turns with each fault, the ``illegal``
    neighbours, the ``cost`` of all edits, their initials as ``audit`` (keep,
    rerole, delete, insert), and ``repaired_sha256``, the digest of the repaired
    turns as ``role:text`` lines.  Those in ``ids`` without any turn get zeros
    and an empty audit.  Rows without an id are one conversation.  An empty
    table gives no rows.

    A conversation may be longer than any task's memory but for its audit,
    which holds one character per edit.
    """
    ship_package(conversations.sparkSession)
    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", F.unhex(F.md5("text")))
    coded = stored(_coded(turns), "coded-turns")
    block = F.shiftright("place", BLOCK_BITS).alias("block")
    codes = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "code"))), lambda x: x["code"]), "")
    judged = (coded.groupBy("conv_id", block).agg(codes.alias("codes"))
              .mapInArrow(_searched, f"conv_id long, block long, codes string, ways {_WAYS}")
              .groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("block", "codes", "ways"))).alias("blocks"))
              .mapInArrow(_judged, f"conv_id long, {_COUNTS}"))
    numbers = coded.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    found = judged.join(numbers.withColumnRenamed("conv_id", "of"), F.col("conv_id").eqNullSafe(F.col("of"))).drop("of")
    if ids is not None:
        wanted = ids.select(F.col("conv_id").cast("long").alias("of")).distinct()
        found = wanted.join(found, F.col("conv_id").eqNullSafe(F.col("of")), "left").drop("conv_id").withColumnRenamed("of", "conv_id")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    found = stored(found.select("conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
                                F.coalesce("audit", F.lit("")).alias("audit")), "audits")
    # The edits of a conversation travel as a row ahead of its turns, so no turn has to wait for them in memory.
    order = ["conv_id", "follows", "turn", "role", "digest"]
    first = found.select("conv_id", F.lit(False).alias("follows"), F.col("audit").alias("edits"))
    rows = first.unionByName(turns.withColumn("follows", F.lit(True)), allowMissingColumns=True)
    hashed = (rows.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "edits", "role", "text")
              .mapInArrow(_hashed, "conv_id long, sha256 string"))
    return found.join(hashed.withColumnRenamed("conv_id", "of"), F.col("conv_id").eqNullSafe(F.col("of"))).select(
        "conv_id", *counts, "audit", F.col("sha256").alias("repaired_sha256"))
