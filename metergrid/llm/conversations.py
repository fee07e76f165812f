"""Repairs the structure of conversations at the least cost.

In a sound conversation user and assistant take turns and the assistant has the
last word; a system turn may come first.  A turn can be kept, given another
role or deleted, and empty turns can be inserted.

The cheapest repair is the shortest path through a graph that has, after every
turn, one node per speaker heard last.  A path's length is a single integer.
Its high digits hold the cost, its low digits the edits by position, with zeros
after the last one.  So the least integer is the cheapest repair and, of equally
cheap ones, the first in the alphabet.  (Equally cheap paths to one node never
continue each other, as a longer one has paid for its insertions.)

Turns stream through in order.  Edits on which all open paths agree are settled
as soon as the low digits run full, so a very long conversation needs little memory.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

BLANKS = " \t\n\v\f\r"
#: Edits as octal digits 1 to 4, in alphabetical order.
EDITS = {"D": 1, "I": 2, "K": 3, "R": 4}
LETTERS = str.maketrans("1234", "DIKR")
DELETION, INSERTION, NEW_ROLE, UNFINISHED = 3, 2, 2, 1
#: Who spoke last: nobody, system, user or assistant.
NOBODY, SYSTEM, USER, ASSISTANT = range(4)
#: Who may speak next, by initial.
NEXT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
#: The role that an inserted turn, or one with a new role, takes.
EXPECTED = ("user", "user", "assistant", "user")
#: No open path can catch up with one that is cheaper by more than this: an insertion and a deletion bring any node in line.
CATCH_UP = INSERTION + DELETION
#: Edits that the low digits hold at first.
ROOM = 256


class Repair:
    """The cheapest repair of one conversation, turn by turn.  `tell` gets every settled edit, role and text."""

    def __init__(self, tell: Callable[[str, str, str], None]) -> None:
        self.tell, self.room, self.waiting, self.last = tell, ROOM, deque(), NOBODY
        self.paths = {NOBODY: (0, 0)}
        self.insert()

    def offer(self, paths: dict, node: int, path: tuple[int, int], edit: str, cost: int) -> None:
        """Extends a path, given as length and number of edits, and keeps it if it is the shortest to its node."""
        length, edits = path
        length += (cost << 3 * self.room) + (EDITS[edit] << 3 * (self.room - 1 - edits))
        if node not in paths or length < paths[node][0]:
            paths[node] = (length, edits + 1)

    def insert(self) -> None:
        for node in (NOBODY, SYSTEM, ASSISTANT, USER):
            if node in self.paths:
                self.offer(self.paths, ASSISTANT if node == USER else USER, self.paths[node], "I", INSERTION)

    def add(self, role: str, text: str, fault: str | None) -> None:
        if max(edits for _, edits in self.paths.values()) + 3 > self.room:
            self.settle()
        self.waiting.append((role, text))
        paths: dict[int, tuple[int, int]] = {}
        extra = UNFINISHED if fault == "truncated" else 0
        for node, path in self.paths.items():
            self.offer(paths, node, path, "D", DELETION)
            if fault not in ("blank", "duplicate"):
                self.offer(paths, ASSISTANT if node == USER else USER, path, "R", NEW_ROLE + extra)
                if role[:1] in NEXT[node]:
                    self.offer(paths, NEXT[node][role[:1]], path, "K", extra)
        self.paths = paths
        self.insert()

    def settle(self) -> None:
        """Applies the edits that all open paths have in common, and makes room for more."""
        bits = 3 * self.room
        least = min(length for length, _ in self.paths.values()) >> bits
        self.paths = {n: p for n, p in self.paths.items() if p[0] >> bits <= least + CATCH_UP}
        some = next(iter(self.paths.values()))[0]
        apart = 0
        for length, _ in self.paths.values():
            apart |= (length ^ some) & ((1 << bits) - 1)
        common = min(self.room - -(-apart.bit_length() // 3), *(edits for _, edits in self.paths.values()))
        self.apply(some, common)
        more = self.room if common < self.room // 2 else 0
        move = lambda x: ((x >> bits) << bits | (x << 3 * common) & ((1 << bits) - 1)) << 3 * more
        self.paths = {n: (move(length), edits - common) for n, (length, edits) in self.paths.items()}
        self.room += more

    def apply(self, length: int, edits: int) -> None:
        low = length & ((1 << 3 * self.room) - 1)
        for edit in f"{low:0{self.room}o}"[:edits].translate(LETTERS):
            role, text = ("", "") if edit == "I" else self.waiting.popleft()
            if edit in "IR":
                role = EXPECTED[self.last]
            if edit != "D":
                self.last = NEXT[self.last][role[:1]]
            self.tell(edit, role, text)

    def finish(self) -> int:
        """Settles the rest and returns the cost."""
        length, edits = min(self.paths[n] for n in (NOBODY, ASSISTANT) if n in self.paths)
        self.apply(length, edits)
        return length >> 3 * self.room


class Report:
    """What is wrong with one conversation, and a record of its repair."""

    def __init__(self) -> None:
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.turns = 0
        self.first = self.latest = self.before = None
        self.audit: list[str] = []
        self.digest, self.begun = sha256(), False
        self.repair = Repair(self.edit)

    def edit(self, edit: str, role: str, text: str) -> None:
        self.audit.append(edit)
        if edit != "D":
            self.digest.update(f"{'\n' if self.begun else ''}{role}:{text}".encode())
            self.begun = True

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        if fault:
            self.faults[fault] += 1
        if self.before is not None:
            self.illegal += self.before + role[:1] not in ("su", "ua", "au")
        if turn is not None and turn != self.latest:
            self.first, self.latest, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
        self.before = role[:1]
        self.repair.add(role, text, fault)

    def rows(self) -> list[tuple]:
        cost = self.repair.finish()
        gaps = 0 if self.latest is None else self.latest - self.first + 1 - self.turns
        return [(gaps, *self.faults.values(), self.illegal, cost, "".join(self.audit), self.digest.hexdigest())]


class Turns:
    """The turns of one repaired conversation."""

    def __init__(self) -> None:
        self.done: list[tuple] = []
        self.place = 0
        self.repair = Repair(self.edit)

    def edit(self, edit: str, role: str, text: str) -> None:
        if edit != "D":
            self.done.append((self.place, role, text, edit))
            self.place += 1

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        self.repair.add(role, text, fault)

    def rows(self) -> list[tuple]:
        self.repair.finish()
        return self.done


def checked(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id, turn, role, text and fault, the first of blank, duplicate and truncated that holds.

    A turn is blank without other characters than blanks, a duplicate if an earlier
    turn has its role and text, and truncated if it ends in none of `.!?`.  Every id of
    `conversations` adds a row with the fault "silent", which is no turn.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), text("role").alias("role"), text("text").alias("text"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    # One exchange serves the search for duplicates and the repair: both sort within their partitions.
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    bare = F.rtrim("text", F.lit(BLANKS))
    fault = F.when(F.col("text").isNull(), "silent").when(bare == "", "blank").when(F.row_number().over(same) > 1, "duplicate").when(~F.substring(bare, -1, 1).isin(*".!?"), "truncated")
    return rows.repartition("conv_id").withColumn("fault", fault)


def each(turns: DataFrame, work: Callable[[], Report | Turns], columns: str) -> DataFrame:
    """What `work` finds in every conversation, whose turns it is given in order."""
    out = T.StructType([turns.schema["conv_id"], *T.StructType.fromDDL(columns)])
    schema = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, open_one, done = None, None, []
        for batch in batches:
            for conv, turn, role, text, fault in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if open_one is None or conv != now:
                    done += [(now, *row) for row in open_one.rows()] if open_one else []
                    now, open_one = conv, work()
                if fault != "silent":
                    open_one.add(turn, role, text, fault)
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in done], schema)
            done = []
        if open_one:
            done = [(now, *row) for row in open_one.rows()]
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in done], schema)

    return turns.sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(run, out)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation of `turns` (conv_id, turn, role, text).

    gaps: turn numbers missing between the first and the last; blank, duplicate, truncated: turns by
    their first fault; illegal: neighbours whose roles may not follow each other; cost and audit: the
    cheapest repair, a letter for every turn kept (K), given a new role (R), deleted (D) or inserted (I);
    repaired_sha256: of the repaired turns as `role:text` lines.

    Blank and repeated turns are always deleted.  Null roles and texts count as empty.  Turns are
    taken by number, nulls first, then by role and text; rows without conv_id form one conversation.
    Ids of `conversations` (conv_id) that have no turns give a row of zeros.
    """
    return each(checked(turns, conversations), Report, "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of all repaired conversations: conv_id, place (from 0), role, text and the edit that led to each (K, R or I)."""
    return each(checked(turns), Turns, "place long, role string, text string, edit string")
