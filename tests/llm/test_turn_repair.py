"""Conversation repair against exhaustive search.  All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from cardmart.llm import turn_repair
from cardmart.llm.turn_repair import ANSWERED, COMPLETE, FOLLOWERS, audit_turns

TURNS = "conv_id long, turn long, role string, text string"


def every_repair(turns, last="", cost=0, audit="", inserted=0):
    """The (cost, audit) of every legal repair with at most two insertions in a row."""
    if not turns and last in COMPLETE:
        yield cost, audit
    if inserted < 2:
        yield from every_repair(turns, ANSWERED[last], cost + 5, audit + "I", inserted + 1)
    if turns:
        (initial, fault), *rest = turns
        yield from every_repair(rest, last, cost + 2, audit + "D")
        if fault in (turn_repair.SOUND, turn_repair.TRUNCATED):
            extra = 5 if fault else 0
            yield from every_repair(rest, ANSWERED[last], cost + extra + 1, audit + "R")
            if initial in FOLLOWERS[last]:
                yield from every_repair(rest, initial, cost + extra, audit + "K")


@pytest.mark.parametrize("block", [1, 3, 256])
def test_audits_are_the_cheapest_and_first_in_the_alphabet(monkeypatch, block):
    monkeypatch.setattr(turn_repair, "BLOCK", block)
    rng = random.Random(block)
    for _ in range(250):
        turns = [(rng.choice("suuaax"), rng.choice([0, 0, 0, 1, 2, 3])) for _ in range(rng.randint(0, 5))]
        assert audit_turns(turns) == min(every_repair(turns)), turns


def test_long_conversations_are_settled_in_blocks():
    assert audit_turns([("u", 0), ("a", 0)] * 20_000) == (0, "K" * 40_000)
    assert audit_turns([("x", 0)] * 5000) == (5000, "R" * 5000)


def digest(*lines: str) -> str:
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_summary_of_odd_conversations(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 4, "assistant", "Hello."),
            (2, 0, "user", "What?"), (2, 0, "user", "What?"), (2, 1, "assistant", " \n"), (2, 2, "assistant", "This."),
            (3, None, "user", "No number."), (3, None, "user", "Two."),
            (4, 0, None, None), (5, 0, "user", "Cut off"), (5, 1, "assistant", "Ends well. ")]
    turns = spark.createDataFrame(rows, TURNS)
    expected = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 6, 6)], "conv_id long")
    found = {r["conv_id"]: tuple(r)[1:] for r in turn_repair.repair_summary(turns, expected).collect()}
    assert found == {
        1: (2, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hi!", "assistant:Hello.")),
        2: (0, 1, 1, 0, 2, 4, "KDDK", digest("user:What?", "assistant:This.")),
        3: (0, 0, 0, 0, 1, 1, "KR", found[3][-1]),
        4: (0, 1, 0, 0, 0, 2, "D", digest()),
        5: (0, 0, 0, 1, 0, 4, "DD", digest()),
        6: (0, 0, 0, 0, 0, 0, "", digest())}
    assert found[3][-1] in (digest("user:No number.", "assistant:Two."), digest("user:Two.", "assistant:No number."))


def test_repaired_turns(spark):
    rows = [("c", 0, "assistant", "Hi."), ("c", 1, "assistant", "Hello."), ("c", 2, "user", "Bye."), ("c", 3, "user", " ")]
    turns = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string")
    repairs = turn_repair.conversation_repairs(turns).cache()
    assert repairs.head()["audit"] == "RKDD"
    fixed = turn_repair.repaired_turns(turns, repairs).orderBy("position").collect()
    assert [tuple(r) for r in fixed] == [("c", 0, "user", "Hi.", "R"), ("c", 1, "assistant", "Hello.", "K")]
    assert turn_repair.conversation_repairs(turns.limit(0)).isEmpty()
