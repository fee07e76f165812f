"""Repaired conversations against all repairs that are possible."""

import itertools
import random
import re
from hashlib import sha256

import pytest

from metergrid.llm import conversations
from metergrid.llm.conversations import Repair, repair_report, repaired_turns

FAULTS = (None, None, None, "truncated", "blank", "duplicate")


def all_repairs(turns):
    """The cheapest of all repairs with up to two turns inserted in a row, as cost, audit and lines."""
    inserted = [c for n in range(3) for c in itertools.product((("I", 2, "user", ""), ("I", 2, "assistant", "")), repeat=n)]
    ways = [inserted]
    for role, text, fault in turns:
        extra = fault == "truncated"
        edits = [(("D", 3, None, None),)]
        if fault not in ("blank", "duplicate"):
            edits += [(("K", extra, role, text),), (("R", 2 + extra, "user", text),), (("R", 2 + extra, "assistant", text),)]
        ways += [edits, inserted]
    found = []
    for way in itertools.product(*ways):
        edits = [e for part in way for e in part]
        kept = [(r, t) for _, _, r, t in edits if r is not None]
        if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in kept)):
            found.append((sum(e[1] for e in edits), "".join(e[0] for e in edits), [f"{r}:{t}" for r, t in kept]))
    return min(found)


def repaired(turns):
    told = []
    repair = Repair(lambda *edit: told.append(edit))
    for turn in turns:
        repair.add(*turn)
    cost = repair.finish()
    return cost, "".join(e for e, _, _ in told), [f"{r}:{t}" for e, r, t in told if e != "D"]


@pytest.mark.parametrize("room", [8, 256])
def test_cheapest_repair_of_all(monkeypatch, room):
    monkeypatch.setattr(conversations, "ROOM", room)
    # Made-up turns.
    rng = random.Random(3)
    for _ in range(150):
        turns = [(rng.choice(["system", "user", "assistant", "user", "assistant", "tool", ""]), str(i), rng.choice(FAULTS)) for i in range(rng.randint(0, 3))]
        assert repaired(turns) == all_repairs(turns), turns


def test_long_conversations_settle_early(monkeypatch):
    # Made-up turns.
    rng = random.Random(4)
    turns = [(rng.choice(["system", "user", "assistant"]), str(i), rng.choice(FAULTS)) for i in range(3000)]
    monkeypatch.setattr(conversations, "ROOM", 32)
    early = repaired(turns)
    monkeypatch.setattr(conversations, "ROOM", 20_000)
    assert early == repaired(turns)


def test_reports_of_odd_conversations(spark):
    # Made-up conversations.
    long = "word " * 300_000 + "end."
    rows = [
        (1, 0, "user", "Hi.", "x"), (1, 1, "assistant", "Hello.", "x"), (1, 4, "user", "So", "x"),
        (2, None, "user", " \t", "x"), (2, 3, None, "A.", "x"), (2, 3, None, "A.", "x"),
        (3, None, None, None, None), (None, 1, "user", long, "x"), (None, 2, "assistant", long + " \n", "x"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string")
    ids = spark.createDataFrame([(1,), (1,), (9,), (None,)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in repair_report(turns, ids).collect()}
    lines = lambda *x: sha256("\n".join(x).encode()).hexdigest()
    assert found == {
        1: (2, 0, 0, 1, 0, 3, "KKD", lines("user:Hi.", "assistant:Hello.")),
        2: (0, 1, 1, 0, 2, 9, "DDD", lines()),
        3: (0, 1, 0, 0, 0, 3, "D", lines()),
        9: (0, 0, 0, 0, 0, 0, "", lines()),
        None: (0, 0, 0, 0, 0, 0, "KK", lines(f"user:{long}", f"assistant:{long} \n")),
    }
    turns_out = repaired_turns(turns).where("conv_id = 1").orderBy("place").collect()
    assert [(r.place, r.role, r.text, r.edit) for r in turns_out] == [(0, "user", "Hi.", "K"), (1, "assistant", "Hello.", "K")]
    assert repair_report(turns.limit(0)).count() == repaired_turns(turns.limit(0)).count() == 0
