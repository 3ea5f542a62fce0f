"""Conversation repair against a search over all edits.  All turns are made up for the tests."""

from __future__ import annotations

import random
import re
from functools import lru_cache

from rescon.llm.conversations import apply_edits, least_edits, repair_conversations

FOLLOWS = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}


def search(initials, must_go, extra):
    """The least (cost, edits) over every sequence of edits with at most three inserts in a row."""

    @lru_cache(None)
    def best(at, last, inserted):
        found = [(0, "")] if at == len(initials) and last in ("", "a") else []

        def add(cost, edit, rest):
            if rest:
                found.append((cost + rest[0], edit + rest[1]))

        for role in ("u", "a"):
            if role in FOLLOWS[last] and inserted < 3:
                add(3, "I", best(at, role, inserted + 1))
            if role in FOLLOWS[last] and at < len(initials) and not must_go[at]:
                add(3 + extra[at], "R", best(at + 1, role, 0))
        if at < len(initials):
            add(4, "D", best(at + 1, last, 0))
            if initials[at] in FOLLOWS[last] and not must_go[at]:
                add(extra[at], "K", best(at + 1, initials[at], 0))
        return min(found, default=None)

    return best(0, "", 0)


def test_edits_are_the_cheapest_and_first_in_order():
    chance = random.Random(3)
    for _ in range(3000):
        initials = [chance.choice("uuaasx") for _ in range(chance.randrange(8))]
        must_go = [chance.random() < 0.2 for _ in initials]
        extra = [3 * (not gone and chance.random() < 0.3) for gone in must_go]
        assert least_edits(initials, must_go, extra) == search(tuple(initials), must_go, extra)


def test_long_conversations_come_out_sound():
    chance = random.Random(4)
    initials = [chance.choice("uuuaaasx") for _ in range(3000)]
    cost, audit = least_edits(initials, [False] * 3000, [0] * 3000)
    turns = [(i, "text") for i in initials]
    assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in apply_edits(turns, audit)))
    assert cost == sum({"K": 0, "R": 3, "D": 4, "I": 3}[e] for e in audit)


def test_figures_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 3, "assistant", "Hi."), (1, 3, "assistant", "Hi."),
        (1, 7, "user", "cut off"), (1, None, "user", " \t"),
        (2, 5, None, "No role."), (2, 6, "user", None),
        (None, 1, "user", "One?"), (None, 2, "assistant", "Two."),
    ]
    frame = spark.createDataFrame([(*r, "more") for r in rows], "conv_id bigint, turn bigint, role string, text string, cost string")
    got = {r.conv_id: r for r in repair_conversations(frame).collect()}
    first = got[1]
    assert (first.gaps, first.blank, first.duplicate, first.truncated, first.illegal) == (4, 1, 1, 1, 2)
    assert (first.cost, first.audit) == (12, "DKKKDD")
    assert [tuple(t) for t in first.turns] == [("system", "Be kind."), ("user", "Hello?"), ("assistant", "Hi.")]
    assert (got[2].gaps, got[2].blank, got[2].cost, got[2].audit) == (0, 1, 8, "DD")
    assert (got[None].cost, got[None].audit) == (0, "KK")
    assert repair_conversations(frame.limit(0)).collect() == []
