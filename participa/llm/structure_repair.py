"""Cheapest repair of damaged conversations.

A repaired conversation is empty, or begins with a system turn or not and goes on with pairs of a user
and an assistant turn. A turn can be kept, given another role or deleted, and empty turns can be inserted.
The cheapest way there is a shortest path whose weights are single integers: the high digits hold the
cost, and each edit's letter stands in the low digits at its place in the list of edits, with
zeros after the last one. The smallest integer is thus the cheapest repair and, among equally cheap ones,
the first in the alphabet, and its digits are the list of edits.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from participa.llm.conversations import ordered_turns
from participa.llm.corpus import given_id, text_of

SPACE = " \t\n\x0b\x0c\r"
DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
_DIGIT = {letter: i + 1 for i, letter in enumerate("DIKR")}
_WIDTH = 3
# What a repaired conversation holds so far: nothing, its system turn, or an open or a complete last pair.
EMPTY, SYSTEM, OPEN, COMPLETE = range(4)
# Turns decided by integers of one length; longer conversations go on with the next ones.
WINDOW = 256

_REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired array<struct<role: string, text: string>>"


def repair_conversations(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Faults of each conversation and its cheapest repair.

    Turns are taken in order of turn (missing ones first), role and text; a missing role or text counts
    as empty. `conversations` can name conversations without turns. Returns a row per conversation:
    gaps in the turn numbers; blank, duplicate (role and text stood earlier) and truncated turns (no
    closing mark at the end), each counted by its first fault; illegal, the neighbours whose roles don't
    follow each other; cost and audit of the repair (D delete, I insert, K keep, R change the role);
    and repaired, its turns. Blank and duplicate turns are always deleted.
    """
    values = [text_of(role_column).alias("role"), text_of(text_column).alias("text")]
    rows = ordered_turns(turns, values, conversations, id_column, turn_column)
    return rows.mapInArrow(_repair, f"id long, {_REPORT}").select(given_id("id", id_column), *[F.col(c.split()[0]) for c in _REPORT.split(", ", 7)])


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    turn_type = pa.struct([("role", pa.string()), ("text", pa.string())])
    schema = pa.schema(
        [("id", pa.int64())]
        + [(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
        + [("audit", pa.string()), ("repaired", pa.list_(turn_type))]
    )
    for batch in batches:
        for lo in range(0, batch.num_rows, 256):
            part = batch.slice(lo, 256)
            reports = [repair(turns) for turns in part.column("turns").to_pylist()]
            for report, id_ in zip(reports, part.column("id").to_pylist()):
                report["id"] = id_
            yield pa.RecordBatch.from_pylist(reports, schema)


def repair(turns: Sequence[dict]) -> dict:
    """The report of one conversation, given as turns in order."""
    faults = _faults(turns)
    initials = [t["role"][:1] for t in turns]
    cost, audit = cheapest_edits(initials, faults)
    numbers = {t["turn"] for t in turns} - {None}
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": audit,
        "repaired": _apply(turns, audit),
    }


def _faults(turns: Sequence[dict]) -> list[str]:
    """The first fault of each turn, or an empty string."""
    seen, faults = set(), []
    for t in turns:
        said = t["text"].rstrip(SPACE)
        key = blake2b(f"{len(t['role'])}:{t['role']}{t['text']}".encode(), digest_size=16).digest()
        faults.append("blank" if not said else "duplicate" if key in seen else "truncated" if said[-1] not in ".!?" else "")
        seen.add(key)
    return faults


def cheapest_edits(initials: Sequence[str], faults: Sequence[str]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits, the first in the alphabet among equals.

    After a window of turns, at most one list of edits per state is left. The next window's integers begin with
    its rank among them instead of its letters.
    """
    reached = {EMPTY: (0, 0)}
    windows: list[dict[int, tuple[str, int]]] = []
    for lo in range(0, max(len(initials), 1), WINDOW):
        hi = min(lo + WINDOW, len(initials))
        places = 3 * (hi - lo) + 2
        cost_at = _WIDTH * (places + 1)
        labels = {state: ((cost << cost_at) + (rank << _WIDTH * places), 0, state) for state, (cost, rank) in reached.items()}

        def longer(label: tuple[int, int, int], letter: str, extra: int = 0) -> tuple[int, int, int]:
            """One more edit: its cost in the high digits, its letter at the next free place."""
            weight, place, origin = label
            return weight + (COST[letter] + extra << cost_at) + (_DIGIT[letter] << _WIDTH * (places - 1 - place)), place + 1, origin

        for initial, fault in zip(initials[lo:hi], faults[lo:hi]):
            labels = _step(_inserted(labels, longer), initial, fault, longer)
        if hi == len(initials):
            labels = {state: label for state, label in _inserted(labels, longer).items() if state in (EMPTY, COMPLETE)}
        ranked = sorted(labels, key=lambda state: labels[state][0] & (1 << cost_at) - 1)
        reached = {state: (labels[state][0] >> cost_at, rank) for rank, state in enumerate(ranked)}
        windows.append({state: (_letters(weight, place, places), origin) for state, (weight, place, origin) in labels.items()})
    state = min(reached, key=reached.get)
    cost, parts = reached[state][0], []
    for window in reversed(windows):
        letters, state = window[state]
        parts.append(letters)
    return cost, "".join(reversed(parts))


def _least(labels: dict, state: int, label: tuple[int, int, int]) -> None:
    if state not in labels or label < labels[state]:
        labels[state] = label


def _answer(state: int) -> int:
    """The state after a turn of the role that must follow."""
    return COMPLETE if state == OPEN else OPEN


def _inserted(labels: dict, longer) -> dict:
    """Also the states reached by inserting turns; a third one in a row would only add to the cost."""
    out = dict(labels)
    for _ in range(2):
        for state, label in list(out.items()):
            _least(out, _answer(state), longer(label, INSERT))
    return out


def _step(labels: dict, initial: str, fault: str, longer) -> dict:
    """The states reached by each edit of one turn."""
    out: dict = {}
    for state, label in labels.items():
        _least(out, state, longer(label, DELETE))
        if fault in ("blank", "duplicate"):
            continue
        extra = int(fault == "truncated")
        _least(out, _answer(state), longer(label, REROLE, extra))
        if initial == "s" and state == EMPTY:
            _least(out, SYSTEM, longer(label, KEEP, extra))
        elif initial == ("a" if state == OPEN else "u"):
            _least(out, _answer(state), longer(label, KEEP, extra))
    return out


def _letters(weight: int, length: int, places: int) -> str:
    return "".join(" DIKR"[weight >> _WIDTH * (places - 1 - i) & (1 << _WIDTH) - 1] for i in range(length))


def _apply(turns: Sequence[dict], audit: str) -> list[dict]:
    """The turns left after the edits."""
    repaired: list[dict] = []
    source, follows = iter(turns), "user"
    for letter in audit:
        turn = {"role": "", "text": ""} if letter == INSERT else next(source)
        if letter == DELETE:
            continue
        role = turn["role"] if letter == KEEP else follows
        repaired.append({"role": role, "text": turn["text"]})
        follows = "assistant" if role[0] == "u" else "user"
    return repaired
