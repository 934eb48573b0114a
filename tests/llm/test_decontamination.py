"""Benchmark passages in texts against brute force, on rows made up for the tests."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from fleetlens.llm import decontamination

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
PICK = random.Random(3)
PLAIN = "wind stone lamp quiet bridge Paper north Garden öl 中文 é7".split()


def prose(words: int) -> str:
    return "".join(PICK.choice(PLAIN) + PICK.choice([" ", ", ", ".\n", " - "]) for _ in range(words))


ITEMS = [(n, prose(size)) for n, size in enumerate([30, 12, 10, 3, 1, 25])] + [(6, None), (7, " .\n"), (None, prose(11)), (1, prose(14)), (8, "")]
LONG = prose(20_000)
TEXTS = [
    f"{prose(40)}{ITEMS[0][1]}{prose(20)}", ITEMS[1][1].upper(), f"Ünder {ITEMS[2][1]}é", f"{ITEMS[0][1]} {ITEMS[0][1]}", f"é {ITEMS[8][1]}!",
    " ".join(ITEMS[5][1].split()[:11]), None, "", "...", "x" * 5000, LONG + ITEMS[9][1] + LONG, "wind",
]


def expected(text: str | None) -> tuple:
    def words(t):
        return [(m.start(), m.end(), m[0]) for m in WORD.finditer(re.sub("[A-Z]", lambda c: c[0].lower(), t or ""))]

    own, hit, found = words(text), set(), set()
    plain = [w for *_, w in own]
    for name, item in ITEMS:
        item = [w for *_, w in words(item)]
        size = min(10, len(item))
        runs = {tuple(item[k : k + size]) for k in range(len(item) - size + 1)} if size else set()
        for k in range(len(plain) - size + 1):
            if tuple(plain[k : k + size]) in runs:
                hit.update(range(k, k + size))
                found.add("" if name is None else str(name))
    spans = []
    for k in sorted(hit):
        if k - 1 in hit:
            spans[-1][1] = own[k][1]
        else:
            spans.append([own[k][0], own[k][1]])
    return len(own), len(hit), sorted(found), [tuple(s) for s in spans]


@pytest.fixture(scope="module")
def tables(spark):
    # The added columns have the names of the result and of its fields.
    docs = spark.createDataFrame([(n, t, "x", 5) for n, t in enumerate([*TEXTS, TEXTS[0]])], "doc_id long, text string, found string, n_hit int")
    return docs.repartition(3), spark.createDataFrame(ITEMS, "item_id long, text string")


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 200])
def test_hits_equal_brute_force(tables, block_bytes):
    docs, benchmark = tables
    rows = decontamination.find_benchmark(docs, benchmark, block_bytes=block_bytes).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        n_words, n_hit, items, spans = expected(r.text)
        assert (r.found.n_words, r.found.n_hit, r.found["items"]) == (n_words, n_hit, items)
        if block_bytes > 200:  # several blocks may report touching spans apart
            assert [tuple(s) for s in r.found.spans] == spans


def test_removal(tables):
    docs, benchmark = tables
    cut = {r.doc_id: r for r in decontamination.remove_benchmark(docs, benchmark).collect()}
    assert len(cut) == len(TEXTS) + 1 and cut[0].found == "x"
    for n, text in enumerate(TEXTS):
        left, at = [], 0
        for start, stop in expected(text)[3]:
            left.append(text[at:start])
            at = stop
        assert cut[n].text == (None if text is None else "".join(left) + text[at:])
    clean = decontamination.remove_benchmark(docs, benchmark, whole_documents=True)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {n for n, t in enumerate(TEXTS) if not expected(t)[1]}


def test_empty_tables(tables):
    docs, benchmark = tables
    assert decontamination.find_benchmark(docs.limit(0), benchmark).count() == 0
    assert decontamination.find_benchmark(docs, benchmark.limit(0)).where(F.col("found.n_hit") > 0).count() == 0
