"""Repairs against a search of all lists of edits. The chat turns are made up for the tests."""

import random
import re
from itertools import product

import pytest

from participa.llm.structure_repair import cheapest_edits, repair, repair_conversations


def plain_cheapest(initials: list[str], faults: list[str]) -> tuple[int, str]:
    """All ways to edit, with up to one inserted turn before each turn and two at the end."""
    best = None
    for inserts in product(*[range(2)] * len(initials), range(3)):
        for edits in product("DKR", repeat=len(initials)):
            if any(e != "D" and f in ("blank", "duplicate") for e, f in zip(edits, faults)):
                continue
            cost = sum({"D": 3, "K": 0, "R": 2}[e] + (e != "D" and f == "truncated") for e, f in zip(edits, faults)) + 2 * sum(inserts)
            letters = "".join("I" * n + e for n, e in zip(inserts, [*edits, ""]))
            slots = "".join("?" * n + {"D": "", "K": i, "R": "?"}[e] for n, e, i in zip(inserts, [*edits, "D"], [*initials, ""]))
            fits = any(re.fullmatch("(s?(ua)+)?", filled) for filled in fillings(slots))
            if fits and (best is None or (cost, letters) < best):
                best = cost, letters
    return best


def fillings(slots: str) -> list[str]:
    ways = [("ua" if c == "?" else c) for c in slots]
    return ["".join(w) for w in product(*ways)]


def test_edits_are_the_cheapest_and_first_in_the_alphabet():
    rng = random.Random(1)
    for _ in range(250):
        n = rng.randrange(5)
        initials = [rng.choice("suuaax") for _ in range(n)]
        faults = [rng.choice(["", "", "", "blank", "duplicate", "truncated"]) for _ in range(n)]
        assert cheapest_edits(initials, faults) == plain_cheapest(initials, faults)


@pytest.mark.parametrize("window", [1, 2, 3, 7])
def test_windows_do_not_change_the_edits(monkeypatch, window):
    rng = random.Random(2)
    cases = [([rng.choice("suuaax") for _ in range(40)], [rng.choice(["", "", "truncated", "blank"]) for _ in range(40)]) for _ in range(60)]
    whole = [cheapest_edits(*case) for case in cases]
    monkeypatch.setattr("participa.llm.structure_repair.WINDOW", window)
    assert [cheapest_edits(*case) for case in cases] == whole


def test_report_of_a_damaged_conversation():
    turns = [(0, "system", "Be kind."), (1, "user", "Hello?"), (1, "user", "Hello?"), (2, "assistant", "Hi there"), (5, "user", " \n"), (6, "user", "Bye!")]
    got = repair([dict(zip(("turn", "role", "text"), t)) for t in turns])
    said = got.pop("repaired")
    assert got == {"gaps": 2, "blank": 1, "duplicate": 1, "truncated": 1, "illegal": 2, "cost": 9, "audit": "KKDKDKI"}
    assert [(t["role"], t["text"]) for t in said] == [
        ("system", "Be kind."), ("user", "Hello?"), ("assistant", "Hi there"), ("user", "Bye!"), ("assistant", "")
    ]


def test_missing_values_and_turnless_conversations(spark):
    rows = [(1, None, "user", "A?", "x"), (1, 0, "assistant", "B.", "x"), (2, None, None, None, None), (None, 3, "user", "C.", "x"), (4, 1, "user", "D. " * 100000, "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, id string")
    ids = spark.createDataFrame([(1,), (7,)], "conv_id long")
    got = {r["conv_id"]: (r["gaps"], r["blank"], r["cost"], r["audit"], len(r["repaired"])) for r in repair_conversations(turns, ids).collect()}
    assert got == {1: (0, 0, 0, "KK", 2), 2: (0, 1, 3, "D", 0), None: (0, 0, 2, "KI", 2), 4: (0, 0, 2, "KI", 2), 7: (0, 0, 0, "", 0)}
    assert repair_conversations(turns.where("false")).count() == 0
