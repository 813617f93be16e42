"""Conversation repair against a search through all edits.  All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import re
from random import Random

from turnstile.llm import conversation_repair

SCHEMA = "conv_id long, turn long, role string, text string, letters string"


def faults(turns):
    seen, out = set(), []
    for role, text in turns:
        bare = text.rstrip(" \t\n\x0b\f\r")
        out.append("blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def plain_repair(turns):
    """Cheapest edits by trying them in order of cost and name (Dijkstra's way)."""
    marks = faults(turns)
    heap, done = [(0, "", 0, "", "")], set()
    while heap:
        cost, edits, at, roles, lines = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits, hashlib.sha256("\n".join(lines.split("\x00")[1:]).encode()).hexdigest()
        if (at, lines) in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add((at, lines))
        ways = [(3, "I", at, "user", ""), (3, "I", at, "assistant", "")]
        if at < len(turns):
            role, text = turns[at]
            ways.append((4, "D", at + 1, None, None))
            if marks[at] in ("", "truncated"):
                more = 3 if marks[at] else 0
                ways += [(more, "K", at + 1, role, text), (3 + more, "R", at + 1, "user", text), (3 + more, "R", at + 1, "assistant", text)]
        for price, edit, then, role, text in ways:
            new = (roles, lines) if role is None else (roles + (role[:1] or "?"), f"{lines}\x00{role}:{text}")
            heapq.heappush(heap, (cost + price, edits + edit, then, *new))


def check(spark, conversations):
    rows = [(i, at, role, text, "x") for i, turns in conversations.items() for at, (role, text) in enumerate(turns)]
    found = conversation_repair.repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert len(found) == len(conversations)
    for r in found:
        turns = [(role or " ", text if text is not None else " ") for role, text in conversations[r.conv_id]]
        assert (r.cost, r.audit, r.repaired_sha256) == plain_repair(turns), (turns, r)
        marks = faults(turns)
        assert (r.gaps, r.blank, r.duplicate, r.truncated) == (0, *(marks.count(m) for m in ("blank", "duplicate", "truncated")))
        roles = "".join(role[0] for role, _ in turns)
        assert r.illegal == sum(roles[i : i + 2] not in ("su", "ua", "au") for i in range(len(roles) - 1))


def test_edits_equal_a_full_search(spark):
    r = Random(5)
    texts = ["Yes.", "No!", "Well", "", " \n", "Why?  ", None]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    check(spark, {i: [(r.choice(roles), r.choice(texts) if r.random() < 0.5 else f"Line {r.random()}.") for _ in range(r.randint(1, 4))] for i in range(150)})


def test_turn_numbers_and_missing_conversations(spark):
    rows = [(1, 2, "user", "A.", ""), (1, 5, "assistant", "B.", ""), (1, 5, "assistant", "B.", ""), (1, None, "system", "C.", ""), (2, None, "user", "D.", "")]
    turns = spark.createDataFrame(rows, SCHEMA)
    found = {r.conv_id: r for r in conversation_repair.repair_conversations(turns, spark.createDataFrame([(1,), (3,), (3,)], "conv_id long")).collect()}
    assert {i: (r.gaps, r.duplicate, r.cost, r.audit) for i, r in found.items()} == {1: (2, 1, 4, "KKKD"), 2: (0, 0, 3, "KI"), 3: (0, 0, 0, "")}
    assert found[1].repaired_sha256 == hashlib.sha256(b"system:C.\nuser:A.\nassistant:B.").hexdigest()
    assert found[3].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert conversation_repair.repair_conversations(turns.limit(0)).collect() == []


def test_long_conversations_share_rules():
    turns = "EIEIEIFIEJ" * 3000
    found = conversation_repair.cheapest_edits([turns, turns[:7], ""])
    cost, edits = found[turns]
    assert (cost, edits) == (3 * 6000, "K" * len(turns)) and found[""] == (0, "")
    short, rules = conversation_repair.shared_rules([turns])
    assert len(short[0]) < 50 and len(rules) < 50
