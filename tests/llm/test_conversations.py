"""Repaired conversations against a search over all repairs. All turns are made
up for the tests, many of them broken on purpose."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import numpy as np
import pytest

from fleetlens.llm import conversations

SOLID = "[^\x20\x09-\x0d]"
FOLLOWS = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
SPEAKER = {0: "user", 1: "user", 2: "assistant", 3: "user"}
SCHEMA = "conv_id string, turn long, role string, text string, place int, said string"


def expected(rows: list[tuple]) -> tuple:
    rows = sorted(((t, r or " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    turns = {t for t, *_ in rows if t is not None}
    seen, faults = set(), []
    for _, role, text in rows:
        solid = re.findall(SOLID, text)
        faults.append("blank" if not solid else "duplicate" if (role, text) in seen else "" if solid[-1] in ".!?" else "truncated")
        seen.add((role, text))
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    done, waiting = {}, [(0, "", 0, 0, ())]
    while waiting:
        cost, audit, n, state, lines = heapq.heappop(waiting)
        if (n, state) in done:
            continue
        done[n, state] = cost, audit, lines
        speaker = SPEAKER[state]
        then = FOLLOWS[state][speaker[0]]
        heapq.heappush(waiting, (cost + 5, audit + "I", n, then, (*lines, f"{speaker}:")))
        if n < len(rows):
            _, role, text = rows[n]
            heapq.heappush(waiting, (cost + 2, audit + "D", n + 1, state, lines))
            if faults[n] in ("", "truncated"):
                fine = cost + 5 * bool(faults[n])
                heapq.heappush(waiting, (fine + 1, audit + "R", n + 1, then, (*lines, f"{speaker}:{text}")))
                if role[:1] in FOLLOWS[state]:
                    heapq.heappush(waiting, (fine, audit + "K", n + 1, FOLLOWS[state][role[:1]], (*lines, f"{role}:{text}")))
    cost, audit, lines = min(done[len(rows), state] for state in (0, 3) if (len(rows), state) in done)
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None


def made_up(seed: int) -> dict:
    pick, found = random.Random(seed), {}
    for n in range(60):
        roles = pick.choice([["user", "assistant"], ["user"], ["tool", "user"], ["user", "assistant", "system", "", None]])
        texts = ["Yes.", "No!", "and then", "", " \t", None, "é…"] + [f"Point {k}." for k in range(40)]
        found[None if n == 7 else f"c{n}"] = [(pick.choice([k, k, k, 3, None]), roles[k % len(roles)] if pick.random() < 0.8 else pick.choice(roles), pick.choice(texts)) for k in range(pick.choice([1, 2, 5, 9, 70]))]
    found["alone"] = [(k, "user", f"Line {k}.") for k in range(200)]  # no turn tells what follows
    found["copies"] = [(1, "user", "Hello.")] * 90
    found["long"] = [(1, "user", "a" * 300_000 + "."), (2, "assistant", "b. " * 90_000)]
    return found


@pytest.mark.parametrize("batch", [10_000, 7])  # 7: most conversations are cut
def test_repairs_equal_a_full_search(spark, batch):
    given = made_up(batch)
    turns = spark.createDataFrame([(c, *row, 1, "x") for c, rows in given.items() for row in rows], SCHEMA).repartition(4)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
    try:
        repaired, report = conversations.repair_conversations(turns)
        digests = dict(map(tuple, conversations.transcript_digests(repaired).collect()))
        found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, digests.get(r.conv_id)) for r in report.collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert found == {c: expected(rows) for c, rows in given.items()}


def test_vectors_of_long_chains():
    """Chunks that forget nothing pass the last vector on to the first one."""
    swap = np.array([[0, 9, 9, 9], [9, 0, 9, 9], [9, 9, 5, 0], [9, 9, 0, 5]])
    found = conversations.converged_vectors(np.tile(swap, (50, 1, 1)))
    right = [np.array(conversations.END)]
    for _ in range(49):
        before = (swap + right[-1]).min(1)
        right.append(before - before.min())
    assert (found == right[::-1]).all()


def test_no_conversations(spark):
    repaired, report = conversations.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert repaired.count() == report.count() == conversations.transcript_digests(repaired).count() == 0
