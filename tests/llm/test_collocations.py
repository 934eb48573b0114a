"""Mined phrases against brute force, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from fleetlens.llm import collocations


def expected(rows: list[tuple], min_count: int, top: int) -> list[tuple]:
    uses, totals, found = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            uses[lang].update(tuple(words[k : k + size]) for size in (1, 2, 3) for k in range(len(words) - size + 1))
    for lang, f in uses.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        covered = {part for p, a in often.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * a >= 50 * f[part]}
        scored = []
        for p in often.keys() - covered:
            a = f[p]
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, n, p.decode(), -a, left, right, totals[lang], -score) for n, (score, a, p, left, right) in enumerate(sorted(scored)[:top], start=1)]
    return sorted(found)


@pytest.fixture(scope="module")
def docs(spark):
    pick = random.Random(8)
    words = "new York city of light é ß 中 the a b-c x\x00y".split(" ")

    def text(size: int) -> str:
        return "".join(pick.choice([*words, "New York City"]) + pick.choice(["", "", "", "", ",", ".\n", ";"]) + pick.choice([" ", "\t", "  "]) for _ in range(size))

    rows = [(pick.choice(["en", "fr", None]), text(pick.randint(0, 200)), "p") for _ in range(60)]
    rows += [("en", None, "p"), ("en", "", "p"), ("de", "ein", "p"), ("und", text(30_000), "p"), ("fr", " ".join(["go"] * 5000), None), *rows[:3]]
    return spark.createDataFrame(rows, "lang string, text string, phrase string").repartition(4)


@pytest.mark.parametrize(("range_bytes", "min_count", "top"), [(collocations.RANGE_BYTES, 10, 2000), (3_000, 10, 2000), (9_000, 3, 7)])
def test_phrases_equal_brute_force(docs, range_bytes, min_count, top):
    found = collocations.mine_phrases(docs, top=top, min_count=min_count, range_bytes=range_bytes)
    assert sorted(map(tuple, found.collect())) == expected([(r.lang, r.text) for r in docs.collect()], min_count, top)


def test_many_distinct_words_share_one_key(monkeypatch):
    """Three word numbers that do not fit into 64 bits keep their order."""
    pick = random.Random(1)
    rows = sorted(tuple(pick.choice([0, 1, 5, 2_999_999]) for _ in range(3)) for _ in range(500))
    keys = collocations._keys(collocations.np.array(rows, "u8").T, 3_000_000).tolist()
    assert keys == sorted(keys) and len(set(keys)) == len(set(rows))


def test_no_texts(docs):
    assert collocations.mine_phrases(docs.limit(0)).count() == 0
