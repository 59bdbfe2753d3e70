"""Conversation repair against an exhaustive search, on invented chat turns."""

import hashlib
import heapq
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from payscope.llm.conversation_repair import cheapest_edits, conversation_digests, repair_conversations

SCHEMA = "conv_id bigint, turn int, role string, text string, piece string, fault int"
FULL = {"u": "user", "a": "assistant"}
FOLLOWING = {"": "u", "s": "u", "u": "a", "a": "u"}


def searched(turns, faults):
    """(cost, letters, repaired turns): the first to arrive when all edits are tried by cost, then letters."""
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, letters, i, last, out = heapq.heappop(queue)
        if i == len(turns) and last in ("", "a"):
            return cost, letters, out
        if (i, last) in done:
            continue
        done.add((i, last))
        role = FOLLOWING[last]
        heapq.heappush(queue, (cost + 2, letters + "I", i, role, (*out, f"{FULL[role]}:")))
        if i == len(turns):
            continue
        own, text = turns[i]
        heapq.heappush(queue, (cost + 3, letters + "D", i + 1, last, out))
        if faults[i] in ".t":
            more = faults[i] == "t"
            heapq.heappush(queue, (cost + 2 + more, letters + "R", i + 1, role, (*out, f"{FULL[role]}:{text}")))
            if own[:1] == role or (own[:1] == "s" and not last):
                heapq.heappush(queue, (cost + more, letters + "K", i + 1, own[:1], (*out, f"{own}:{text}")))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("sua-"), st.sampled_from(".tbd")), max_size=14))
def test_cheapest_edits_equal_exhaustive_search(turns):
    roles, faults = "".join(r for r, _ in turns), "".join(f for _, f in turns)
    cost, edits = cheapest_edits(roles, faults)
    want = searched([(r, "x") for r in roles], faults)
    assert (cost, "".join(letters for letters, _ in edits)) == want[:2]


# Invented chat turns, some broken on purpose: (conv_id, turn, role, text).
TURNS = [
    (1, 1, "system", "Be brief."), (1, 2, "user", "Hello?"), (1, 3, "assistant", "Good day."),
    (2, 1, "user", "One."), (2, 2, "user", "Two"), (2, 2, "user", "Two"), (2, 7, "assistant", " \n"),
    (3, None, None, None), (3, 4, "tool", "Result!"), (3, 4, "Assistant", "Odd role."),
    (4, 1, "system", "Alone."),
    (5, 1, "user", "Same."), (5, 2, "assistant", "Same."), (5, 3, "user", "Same."), (5, 3, "user", "Same."),
    (None, 1, "assistant", "No conversation."), (None, None, "user", "Ends in spaces.  "),
]


def test_repairs_faults_and_digests(spark):
    long = [(9, i, "user" if i % 3 else "assistant", f"Turn {i}.") for i in range(500)]
    turns = spark.createDataFrame([(*t, "clash", 0) for t in TURNS + long], SCHEMA).repartition(5)
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, 7)
    try:
        repairs = repair_conversations(turns)
        summary = {r["conv_id"]: r for r in repairs.summary.collect()}
        digests = {r["conv_id"]: r["sha256"] for r in conversation_digests(repairs.pieces).collect()}
    finally:
        spark.conf.set(batch, before)
    conversations = defaultdict(list)
    for conv_id, turn, role, text in TURNS + long:
        conversations[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    assert summary.keys() == conversations.keys()
    for conv_id, rows in conversations.items():
        rows.sort()
        faults, seen = "", set()
        for *_, role, text in rows:
            end = text.rstrip(" \t\n\v\f\r")
            faults += "b" if not end else "d" if (role, text) in seen else "." if end[-1] in ".!?" else "t"
            seen.add((role, text))
        cost, letters, out = searched([row[2:] for row in rows], faults)
        got = summary[conv_id]
        assert (got["cost"], got["audit"]) == (cost, letters)
        assert [got[c] for c in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in "bdt"]
        expected = hashlib.sha256("\n".join(out).encode()).hexdigest() if out else None
        assert digests.get(conv_id) == expected
    assert [summary[i]["gaps"] for i in (1, 2, 3, 9)] == [0, 4, 0, 0]
    assert [summary[i]["illegal"] for i in (1, 2, 4)] == [0, 2, 0]


@pytest.mark.parametrize("rows", [[], [(7, 1, "user", " ", "", 0)]])
def test_nothing_left_of_a_conversation(spark, rows):
    repairs = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    assert [r["audit"] for r in repairs.summary.collect()] == ["D"] * len(rows)
    assert conversation_digests(repairs.pieces).count() == 0
