"""Repairing the structure of conversations with the fewest edits.

A sound conversation is empty, or has an optional system turn followed by pairs
of a user's and an assistant's turn.  Its role initials form one of the strings
``(s?(ua)+)?``.  The turns are aligned to the string of every feasible length by
the Wagner-Fischer algorithm:

* Keep costs 0, Rerole (to user or assistant) 3, Delete 4, Insert (an empty turn
  of user or assistant) 3.  Blank and duplicate turns must be deleted; a
  truncated turn that stays adds 3.
* All strings end alike, so the costs of a target's last characters are shared:
  one table of suffixes holds every length.
* A quick repair gives a first cost.  No better alignment strays further from
  the diagonal than that cost allows (Ukkonen's band), and only the band is filled.
* The edits of every length that reaches the least cost are traced back and
  compared; the first in ASCII order is the audit.

Turns are taken by turn number, nulls first, then by role and text.  A null role
or text counts as one space.  Rows that share a turn number all count.  A
conversation is handled by one task, which holds one conversation at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RETYPE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
SPACES = " \t\n\x0b\x0c\r"
LEGAL = frozenset(("su", "ua", "au"))
_NEVER = 1 << 40


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of every (role, text): ``blank``, ``duplicate``, ``truncated`` or none."""
    seen, found = set(), []
    for turn in turns:
        content = turn[1].rstrip(SPACES)
        fault = "blank" if not content else "duplicate" if turn in seen else "" if content[-1] in ".!?" else "truncated"
        found.append(fault)
        seen.add(turn)
    return found


def quick_cost(initials: list[str], must_go: list[bool], extra: list[int]) -> int:
    """The cost of a simple repair: insert what is missing before a turn, and rerole what fits nowhere."""
    cost, expected, started = 0, "u", False
    for initial, gone, more in zip(initials, must_go, extra):
        if gone:
            cost += DELETE
            continue
        cost += more
        if initial == "s" and not started:
            started = True
            continue
        if initial not in ("u", "a"):
            cost, initial = cost + RETYPE, expected
        elif initial != expected:
            cost += INSERT
        started, expected = True, "a" if initial == "u" else "u"
    closing = INSERT if expected == "a" else 0
    only_system = started and cost + closing < DELETE * len(initials)  # a lone system turn needs a pair after it
    return min(DELETE * len(initials), cost + closing + (2 * INSERT if only_system else 0))


def suffix_costs(initials: list[str], must_go: list[bool], extra: list[int], limit: int) -> list[tuple[int, np.ndarray]]:
    """For each turn the costs of aligning it and all after it with the last r characters of ``...uaua``.

    Each entry holds the least r in the band and an array over r.  Alignments that cost more than ``limit`` may lack.
    """
    n = len(initials)
    spare = limit - DELETE * sum(must_go) - sum(extra)
    table = [(0, np.arange(spare // INSERT + 1) * INSERT)] * (n + 1)
    usable = cut = 0
    for i in range(n - 1, -1, -1):
        usable += not must_go[i]
        cut += extra[i] > 0
        cheap = min(spare, cut)  # deleting a truncated turn costs 1 more than keeping it
        low, high = max(0, usable - cheap - (spare - cheap) // DELETE), usable + spare // INSERT
        after_low, after = table[i + 1]
        padded = np.full(high - low + 2, _NEVER)  # costs after this turn, for r from low - 1
        a, b = max(after_low, low - 1), min(after_low + len(after), high + 1)
        padded[a - low + 1 : b - low + 1] = after[a - after_low : b - after_low]
        costs = padded[1:] + DELETE
        if not must_go[i]:
            fits = np.full(len(costs), RETYPE + extra[i])
            if initials[i] in ("u", "a"):
                fits[(low + (initials[i] == "a")) % 2 :: 2] = extra[i]  # odd r begins with a, even r with u
            costs = np.minimum(costs, padded[:-1] + fits)
        steps = np.arange(len(costs)) * INSERT
        table[i] = (low, np.minimum.accumulate(costs - steps) + steps)
    return table


def least_edits(initials: list[str], must_go: list[bool], extra: list[int]) -> tuple[int, str]:
    """The least cost and the edits' initials, the first in ASCII order among the cheapest.

    ``extra`` is what a turn costs if it stays.
    """
    n = len(initials)
    table = suffix_costs(initials, must_go, extra, quick_cost(initials, must_go, extra))

    def cost(i: int, r: int) -> int:
        low, costs = table[i]
        return int(costs[r - low]) if 0 <= r - low < len(costs) else _NEVER

    # A target begins with the first turn, or with a system turn once all before it are deleted.
    starts = [("", 0, 0, 0)]
    starts += [("D" * i + "K", i + 1, DELETE * i + extra[i], 2) for i in range(n) if initials[i] == "s" and not must_go[i]]
    ends = []
    for edits, i, spent, shortest in starts:
        low, costs = table[i]
        first = max(low + low % 2, shortest)
        ends += [(spent + int(c), edits, i, first + 2 * k) for k, c in enumerate(costs[first - low :: 2])]
    least = min(ends)[0]

    def trace(edits: str, i: int, r: int) -> str:
        steps = [edits]
        while i < n or r:
            here = cost(i, r)
            if i < n and here == DELETE + cost(i + 1, r):
                steps.append("D")
                i += 1
            elif r and here == INSERT + cost(i, r - 1):
                steps.append("I")
                r -= 1
            else:
                steps.append("K" if initials[i] == ("a" if r % 2 else "u") else "R")
                i, r = i + 1, r - 1
        return "".join(steps)

    return least, min(trace(edits, i, r) for total, edits, i, r in ends if total == least)


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The repaired turns."""
    repaired, at, expected = [], 0, "user"
    for edit in audit:
        role, text = turns[at] if edit != "I" else (expected, "")
        at += edit != "I"
        if edit == "D":
            continue
        repaired.append((role if edit == "K" else expected, text))
        if edit != "K" or role[:1] != "s":
            expected = "assistant" if expected == "user" else "user"
    return repaired


def repair(numbers: list[int | None], turns: list[tuple[str, str]]) -> dict[str, object]:
    """One conversation's figures, edits and repaired turns."""
    found = faults(turns)
    initials = [role[:1] for role, _ in turns]
    cost, audit = least_edits(initials, [f in ("blank", "duplicate") for f in found], [TRUNCATED * (f == "truncated") for f in found])
    known = {n for n in numbers if n is not None}
    return {
        "gaps": max(known) - min(known) + 1 - len(known) if known else 0,
        "blank": found.count("blank"),
        "duplicate": found.count("duplicate"),
        "truncated": found.count("truncated"),
        "illegal": sum(a + b not in LEGAL for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": audit,
        "turns": [{"role": role, "text": text} for role, text in apply_edits(turns, audit)],
    }


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, list, list]]:
    """Each conversation's id, turn numbers and (role, text), from rows in order."""
    current, numbers, turns = None, [], []
    for batch in batches:
        for conversation, number, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if turns and conversation != current:
                yield current, numbers, turns
                numbers, turns = [], []
            current = conversation
            numbers.append(number)
            turns.append((role, text))
    if turns:
        yield current, numbers, turns


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """One row for each ``conv_id``, from rows with ``conv_id``, ``turn``, ``role`` and ``text``.

    * ``gaps``: missing turn numbers between the first and the last
    * ``blank``, ``duplicate``, ``truncated``: turns whose first fault this is
    * ``illegal``: neighbouring turns whose roles do not follow each other
    * ``cost``, ``audit``: the cheapest repair, as the initials of its edits
    * ``turns``: the repaired conversation, an array of role and text
    """
    space = lambda c: F.coalesce(F.col(c), F.lit(" ")).alias(c)
    rows = conversations.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), space("role"), space("text"))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    names = ["conv_id", *counts, "audit", "turns"]
    kinds = [pa.int64()] * 7 + [pa.string(), pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))]

    def run(batches):
        held: list[list] = []
        size = 0
        for conversation, numbers, turns in _conversations(batches):
            fixed = repair(numbers, turns)
            held.append([conversation, *(fixed[c] for c in names[1:])])
            size += len(turns)
            if size >= 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*held), kinds)], names=names)
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*held), kinds)], names=names)

    schema = ", ".join(["conv_id bigint", *(f"{c} bigint" for c in counts), "audit string", "turns array<struct<role: string, text: string>>"])
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(run, schema)
