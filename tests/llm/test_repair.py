"""Repair of conversations against an exhaustive search. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from wattline.llm import repair

SCHEMA = "conv_id long, turn long, role string, text string, part string, digest int"


def least_edits(rows):
    """Cheapest cost and first initials, by trying edits in the order of cost; rows are (role's initial, fault)."""
    heap, found = [(0, "", 0, "")], None
    while heap:
        cost, audit, row, roles = heapq.heappop(heap)
        if found and cost > found[0]:
            return found
        if row == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            found = min(found or (cost, audit), (cost, audit))
        steps = [(2, "I", row, r) for r in "ua"] if not audit.endswith("III") else []
        if row < len(rows):
            initial, fault = rows[row]
            steps.append((3, "D", row + 1, ""))
            if fault in " t":
                steps += [((fault == "t") + 2 * (letter == "R"), letter, row + 1, r) for letter, r in (("K", initial), ("R", "u"), ("R", "a"))]
        for more, letter, to, role in steps:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(heap, (cost + more, audit + letter, to, roles + role))
    return found


def test_edits_are_the_cheapest_and_first_wherever_chunks_are_cut():
    rng = random.Random(3)
    for _ in range(200):
        rows = [(rng.choice("ssuuaa x"), rng.choice("   tbd")) for _ in range(rng.randint(1, 5))]
        cuts = [0, *sorted(rng.sample(range(1, len(rows)), rng.randint(0, len(rows) - 1))), len(rows)]
        chunks = []
        for low, high in zip(cuts[:-1], cuts[1:]):
            costs, audits = repair.solve([r[0] for r in rows[low:high]], "".join(r[1] for r in rows[low:high]))
            chunks.append({"costs": costs, "audits": audits, "ranks": [sorted(set(audits)).index(a) for a in audits]})
        cost, path = repair.join_chunks(chunks)
        audit = "".join(c["audits"][4 * s + e] for c, (s, e) in zip(chunks, path)) + repair.CLOSING[path[-1][1]]
        assert (cost, audit) == least_edits(rows), rows


@pytest.fixture(scope="module")
def long_conversation():
    rng = random.Random(4)
    texts = ["Well.", "Yes!", "no end", " ", "", None, "漢字。", *[f"Answer {i}." for i in range(300)]]
    return [(7, None if i % 50 == 0 else i // 2 * 2, rng.choice(["user", "assistant", "system", None]), rng.choice(texts), "x", 1) for i in range(400)]


def test_a_long_conversation_equals_one_solved_in_one_piece(spark, long_conversation):
    rows = sorted(long_conversation, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or " ", hashlib.md5((" " if r[3] is None else r[3]).encode()).hexdigest()))
    seen, faults = set(), ""
    for _, _, role, text, _, _ in rows:
        own = (role or " ", " " if text is None else text)
        faults += repair.fault(own[1], own in seen)
        seen.add(own)
    costs, audits = repair.solve([(r[2] or " ")[0] for r in rows], faults)
    cost, audit = min((costs[s] + 2 * len(repair.CLOSING[s]), audits[s] + repair.CLOSING[s]) for s in repair.STATES if costs[s] is not None)
    frame = spark.createDataFrame(long_conversation + [(8, 1, "user", "Hello.", "x", 1)], SCHEMA).repartition(5)
    got = {r["conv_id"]: r for r in repair.repair_report(frame, frame).collect()}
    assert (got[7]["cost"], got[7]["audit"]) == (cost, audit)
    assert [got[7][c] for c in ("blank", "duplicate", "truncated")] == [faults.count(x) for x in "bdt"]
    turns = {r[1] for r in rows} - {None}
    assert got[7]["gaps"] == max(turns) - min(turns) + 1 - len(turns)
    assert (got[8]["audit"], got[8]["cost"]) == ("KI", 2) and got[8]["repaired_sha256"] == hashlib.sha256(b"user:Hello.\nassistant:").hexdigest()


def test_conversations_without_rows(spark):
    rows, every = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1,), (1,), (None,)], "conv_id long")
    got = repair.repair_report(rows, every).collect()
    assert len(got) == 2 and all(r["audit"] == "" and r["cost"] == 0 and r["repaired_sha256"] == hashlib.sha256().hexdigest() for r in got)
