"""The repair of conversations against a search over all edits. All turns are made up for the tests."""

import hashlib
import heapq
import random

import numpy as np
import pytest

from chainlens.llm import conversations
from chainlens.llm.conversations import Repair

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(turns):
    """The least ``(cost, letters)`` over all edits of ``turns``, pairs of a role's initial and a fault."""
    waiting, seen = [(0, "", 0, "")], {}
    while waiting:
        cost, edits, at, last = heapq.heappop(waiting)
        if (at, last) in seen:
            continue
        seen[at, last] = cost, edits
        heapq.heappush(waiting, (cost + 5, edits + "I", at, NEXT[last]))
        if at < len(turns):
            role, fault = turns[at]
            heapq.heappush(waiting, (cost + 2, edits + "D", at + 1, last))
            if fault not in (conversations.BLANK, conversations.DUPLICATE):
                extra = 5 * (fault == conversations.TRUNCATED)
                heapq.heappush(waiting, (cost + 1 + extra, edits + "R", at + 1, NEXT[last]))
                if role == NEXT[last] or (role, last) == ("s", ""):
                    heapq.heappush(waiting, (cost + extra, edits + "K", at + 1, role))
        if len(seen) == 4 * len(turns) + 4 or not waiting:
            break
    return min(seen[len(turns), last] for last in ("", "a") if (len(turns), last) in seen)


def test_block_tables_find_the_cheapest_and_least_edits():
    chance = random.Random(3)
    for _ in range(1500):
        turns = [(chance.choice("suao"), chance.choice([0, 0, 0, 1, 3])) for _ in range(chance.randrange(12))]
        symbols = np.array([0 if fault == 1 else "suao".index(role) + 1 + 4 * (fault == 3) for role, fault in turns], np.int64)
        assert conversations.block_tables().repair(symbols) == cheapest(turns), turns


def test_repaired_turns(spark):
    rows = [(1, 0, "system", "Be brief.", "x"), (1, 1, "user", "Hello?", "x"), (1, 2, "assistant", "Hi.", "x"),
            (1, 2, "assistant", "Hi.", "x"), (1, 5, "assistant", "And then", "x"), (2, None, None, None, None),
            (3, 1, "assistant", "Yes.", None), (3, 0, "assistant", "Sure.", None), (None, 0, "user", "Who?", "x")]
    repair = Repair(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, audit string"))
    told = {row.conv_id: tuple(row)[1:] for row in repair.reports().collect()}
    assert told == {1: (2, 0, 1, 1, 2, 4, "KKKDD"), 2: (0, 1, 0, 0, 0, 2, "D"), 3: (0, 0, 0, 0, 1, 1, "RK"),
                    None: (0, 0, 0, 0, 0, 2, "D")}
    turns = sorted(map(tuple, repair.turns().collect()))
    assert turns == [(1, 1, "system", "Be brief."), (1, 2, "user", "Hello?"), (1, 3, "assistant", "Hi."),
                     (3, 1, "user", "Sure."), (3, 2, "assistant", "Yes.")]
    digests = {row.conv_id: row.repaired_sha256 for row in repair.digests().collect()}
    assert digests[3] == hashlib.sha256(b"user:Sure.\nassistant:Yes.").hexdigest()
    assert digests[2] == digests[None] == hashlib.sha256(b"").hexdigest()


@pytest.mark.parametrize("count", [0, 20_000])
def test_empty_table_and_one_long_conversation(spark, count):
    turns = spark.range(count).selectExpr("1L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role",
                                          "concat('Turn ', id, '.') AS text")
    repair = Repair(turns)
    assert [tuple(row) for row in repair.reports().collect()] == ([(1, 0, 0, 0, 0, 0, 0, "K" * count)] if count else [])
    assert repair.turns().count() == count
