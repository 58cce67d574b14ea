"""Conversation repair against a search over all edit scripts; all turns are made up for the tests."""

import hashlib
import heapq
import itertools
import random

import pytest

from skyfold.llm.turn_repair import BLANK, TRUNCATED, cheapest_edits, repair_conversations, repair_reports

KINDS = [(role, fault) for role in ("s", "u", "a", "") for fault in (None, BLANK, TRUNCATED)]


def best_script(turns):
    """Best-first search by cost, then by the edits in ASCII order."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, edits, n, last = heapq.heappop(heap)
        if (n, last) in done:
            continue
        done.add((n, last))
        if n == len(turns) and last in ("", "a"):
            return cost, edits
        due = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 2, edits + "I", n, due))
        if n < len(turns):
            role, fault = turns[n]
            heapq.heappush(heap, (cost + 3, edits + "D", n + 1, last))
            if fault != BLANK:
                cut = int(fault == TRUNCATED)
                heapq.heappush(heap, (cost + 2 + cut, edits + "R", n + 1, due))
                if role == due or role == "s" and not last:
                    heapq.heappush(heap, (cost + cut, edits + "K", n + 1, role))


def found(turns):
    cost, edits = cheapest_edits(turns)
    assert len(edits) == len(turns) + 1
    return cost, "".join(edits)


@pytest.mark.parametrize("length", range(4))
def test_every_short_conversation(length):
    for turns in itertools.product(KINDS, repeat=length):
        assert found(list(turns)) == best_script(turns), turns


def test_longer_conversations():
    rng = random.Random(5)
    for _ in range(400):
        turns = [rng.choice(KINDS) for _ in range(rng.randint(5, 50))]
        assert found(turns) == best_script(turns), turns


CHATS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "Because."),
    (2, 0, "user", "Hi!"), (2, 0, "user", "Hi!"), (2, 3, "assistant", "And then"), (2, 4, "user", " \t\n"),
    (3, None, None, None), (3, 5, "tool", "7."), (None, 1, "assistant", "Yes."), (4, 2, "assistant", "é!\n"),
]


def sha(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_reports(spark):
    frame = spark.createDataFrame(CHATS, "conv_id long, turn long, role string, text string")
    # Extra columns, one with the name of a result, change nothing.
    rows = repair_reports(frame.selectExpr("*", "1 AS step", "'x' AS edit").repartition(3)).collect()
    assert {r["conv_id"]: tuple(r)[1:] for r in rows} == {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be brief.", "user:Why?", "assistant:Because.")),
        2: (2, 1, 1, 1, 1, 7, "KDKD", sha("user:Hi!", "assistant:And then")),
        3: (0, 1, 0, 0, 1, 6, "DD", sha()),
        4: (0, 0, 0, 0, 0, 2, "IK", sha("user:", "assistant:é!\n")),
        None: (0, 0, 0, 0, 0, 2, "IK", sha("user:", "assistant:Yes."))}


def test_script_of_a_long_conversation_keeps_every_turn(spark):
    roles = ["user", "assistant", "assistant", "system"]
    rows = [(7, n, roles[n % 4], f"{n}. " + "word " * (n % 50) + ".") for n in range(5000)]
    script = repair_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    edits = sorted(script.collect(), key=lambda r: r["step"])
    assert [r["step"] for r in edits] == list(range(len(edits)))
    assert [(7, r["turn"], r["role"], r["text"]) for r in edits if r["edit"] != "I"] == rows
    repaired = "".join(r["new_role"][0] for r in edits if r["new_role"])
    assert repaired == "ua" * (len(repaired) // 2)


def test_no_conversations(spark):
    assert repair_reports(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
