"""Corpus operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import random
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import boilerplate, bpe, language, mixing, passages, piecewise, repeats, simhash, token_files, vectors

SCHEMA = "doc_id long, text string, source string, lang string"
WORDS = "wind river stone lamp quiet morning bridge paper north garden copper signal".split()


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "s", "ed", "ing"]) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    long, shared = prose(1, 400), prose(2, 60)
    rows = [
        (1, long, "a", "en"),
        (2, long, "b", "en"),  # a copy
        (3, long[:900] + " changed " + long[900:], None, "en"),
        (4, f"{prose(4, 80)}. {shared}. {prose(5, 40)}", "a", None),
        (5, f"{prose(6, 30)}. {shared}. é ü {prose(7, 20)}", "c", "en"),
        (6, "", "a", "en"),
        (7, None, "b", None),
        (8, "a", "c", "en"),
        (8, "a", "c", "en"),  # a repeated row
        (None, prose(9, 50), "c", "en"),
        (9, "\t\n ", "a", "en"),
        (10, "x" * 300, "b", "en"),
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_covering_masks_miss_no_pair():
    masks, pick = simhash.covering_masks(4, list(range(64))), random.Random(3)
    for _ in range(2_000):
        changed = sum(1 << bit for bit in pick.sample(range(64), pick.randint(0, 4)))
        assert any(not changed & mask for mask in masks)


@pytest.mark.parametrize("largest", [simhash.MAX_BUCKET, 2])
def test_fingerprint_links_equal_brute_force(spark, monkeypatch, largest):
    monkeypatch.setattr(simhash, "MAX_BUCKET", largest)  # 2: nearly every bucket is split
    pick = random.Random(4)
    centres = [pick.getrandbits(64) for _ in range(5)]
    prints = sorted({c ^ sum(1 << b for b in pick.sample(range(64), pick.randint(0, 5))) for c in centres for _ in range(8)})
    rows = spark.createDataFrame([(p - 2**64 if p >= 2**63 else p,) for p in prints], "print long")
    edges = {(r.a % 2**64, r.b % 2**64) for r in simhash.link_fingerprints(rows).collect()}

    def groups(pairs):
        root = {p: p for p in prints}
        for a, b in pairs:
            a, b = root[a], root[b]
            root = {k: a if v == b else v for k, v in root.items()}
        return {frozenset(k for k in root if root[k] == r) for r in set(root.values())}

    near = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 4]
    assert groups(edges) == groups(near)


def test_near_duplicate_documents(docs, empty):
    found = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    assert found[2].component_id == 1 and found[2].fingerprint == found[1].fingerprint
    assert found[6].fingerprint == "0" * 16 and found[7].component_id == found[9].component_id == 6
    assert simhash.near_duplicate_groups(empty).count() == 0


def test_one_row_of_each_near_duplicate_group_stays(spark, empty):
    a, b, c = prose(1, 200), prose(2, 200), prose(3, 200)
    # Id 2 has a copy of document 1 and a text of its own; document 3 is repeated.
    rows = [(1, a, "a", "en"), (2, a, "a", "en"), (2, b, "a", "en"), (3, c, "a", "en"), (3, c, "a", "en"), (None, c, "a", "en")]
    found = simhash.keep_one_of_each_group(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id, r.text) for r in found) == [(1, a), (2, b), (3, c)]
    assert simhash.keep_one_of_each_group(empty).count() == 0


def test_mixture_meets_targets(spark, docs, empty):
    sources = spark.createDataFrame([("a", 100, 1), ("b", 10, 2), (None, 90, 3)], "source string, source_size long, weight int")
    targets = {r.source: r.target for r in mixing.source_targets(sources).collect()}
    assert targets == {"a": pytest.approx(42.5), "b": pytest.approx(30), None: pytest.approx(127.5)}
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mixing.mix_documents(docs).collect()))
    assert mixing.mix_documents(empty).count() == 0


def test_every_source_comes_near_its_target(spark, medium_folder):
    plan = mixing.mixing_plan(spark, medium_folder)
    rows = plan.collect()
    assert all(r.taken <= 3 * r.size for r in rows) and sum(r.size for r in rows) == pytest.approx(sum({r.source: r.target for r in rows}.values()))
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.1), source
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mixing_plan(spark, medium_folder).collect()))


def test_repeated_bytes_equal_brute_force(docs, empty):
    found = {(r.doc_id, len(r.kept)): r for r in repeats.remove_repeats(docs, block_bytes=1_500).collect()}
    seen: dict[bytes, int] = {}
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    rank = {None: 10**9}
    for doc, text in rows:
        for n in range(len(text) - 49):
            seen[text[n : n + 50]] = min(seen.get(text[n : n + 50], 10**9), rank.get(doc, doc))
    for doc, text in rows:
        gone = {m for n in range(len(text) - 49) if seen[text[n : n + 50]] < rank.get(doc, doc) for m in range(n, n + 50)}
        kept = bytes(b for n, b in enumerate(text) if n not in gone)
        assert found[doc, len(kept)].kept == kept
        assert sum(r.stop - r.start for r in found[doc, len(kept)].removed) == len(gone)
    assert repeats.remove_repeats(empty).count() == 0


def test_repeated_passages_keep_the_first(docs, empty):
    found = passages.repeated_units(docs).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert {2, 5} <= {r.doc_id for r in found} and not {1, 4, None} & {r.doc_id for r in found}
    for r in found:
        size = r.stop - r.start
        assert texts[r.doc_id][r.start : r.stop].split() == texts[r.first_doc][r.first_start : r.first_start + size].split()
    assert passages.repeated_units(empty).count() == 0


def test_repeated_passages_of_short_sentences(spark):
    line = "The lamp is out. Bring another one. Mind the step. Thanks."
    rows = [(1, f"{prose(1, 20)}\n{line}\n{prose(2, 20)}", "a", "en"), (2, f"{prose(3, 20)}\n{line}\n{prose(4, 20)}", "a", "en")]
    rows += [(3, f"{prose(5, 20)}\nMind the step. {prose(6, 20)}", "a", "en"), (4, "Go on. " * 6, "a", "en")]
    found = passages.repeated_units(spark.createDataFrame(rows, SCHEMA)).collect()
    start = rows[1][1].index(line)
    assert {r.doc_id for r in found} == {2}  # one short sentence is no passage, and a passage does not repeat itself by overlapping
    assert {n for r in found for n in range(r.start, r.stop)} == set(range(start, start + len(line)))


def test_repeated_passages_are_removed(spark, docs, empty):
    found = passages.remove_repeats(docs)
    assert found.columns == [*docs.columns, "removed"] and found.count() == docs.count()
    texts, left = ({r.doc_id: r for r in df.collect()} for df in (docs, found))
    for n, row in left.items():
        kept, at = "", 0
        for start, stop in row.removed:
            assert at <= start < stop
            kept, at = kept + texts[n].text[at:start], stop
        assert row.text == (None if texts[n].text is None else kept + texts[n].text[at:])
    assert left[2].text == "" and left[1].text == texts[1].text and left[4].text == texts[4].text
    assert prose(2, 60) not in left[5].text and prose(6, 30) in left[5].text and prose(7, 20) in left[5].text
    assert passages.remove_repeats(empty).count() == 0
    # Different texts under one id are told apart.
    twice = spark.createDataFrame([(1, prose(1, 20), "a", "en"), (1, f"{prose(1, 20)}\n{prose(2, 20)}", "a", "en")], SCHEMA)
    assert sum(r.text.count(prose(1, 20)) for r in passages.remove_repeats(twice).collect()) == 1


def test_common_and_rare_passages_are_found_alike(spark, monkeypatch):
    rows = [(n, f"{prose(1, 20)}\n{prose(n // 2 + 10, 20)}", "a", "en") for n in range(40)]
    table = spark.createDataFrame(rows, SCHEMA)
    monkeypatch.setattr(passages, "MOST_COMMON", 10)  # the shared line alone is common
    found = {(r.doc_id, r.start): r.first_doc for r in passages.repeated_units(table).collect()}
    second = len(prose(1, 20)) + 1
    assert found == {(n, 0): 0 for n in range(1, 40)} | {(n, second): n - 1 for n in range(1, 40, 2)}


def test_boilerplate_lines_stay_in_their_first_document(spark, empty):
    rows = [(n, f"Own line {n}\nAll  rights reserved", f"site{n % 12}", "en") for n in range(24)] + [(None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: r.text for r in boilerplate.remove_boilerplate(docs).collect()}
    assert found == {n: text if n in (0, None) else f"Own line {n}" for n, text, *_ in rows}
    assert boilerplate.remove_boilerplate(docs, min_sites=13).subtract(docs).count() == 0
    assert boilerplate.remove_boilerplate(empty).count() == 0


def test_tokens_equal_the_library(docs, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(bpe.read_vocabulary())
    # Blocks of 1,000 bytes share words; the added columns have the names of the helper columns.
    docs = docs.withColumn("block", F.lit("b")).withColumn("word", F.array(F.lit(None).cast("string")))
    found = bpe.encode_documents(docs, decoded_col="decoded", block_bytes=1000)
    assert found.columns == [*docs.columns, "token_ids", "decoded"] and found.select(docs.columns).exceptAll(docs).isEmpty()
    rows = found.withColumn("again", bpe.decode(F.col("token_ids"), bpe.read_vocabulary())).collect()
    assert len(rows) == docs.count()
    for r in rows:
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.token_ids, "<u4").tolist() == ids
        assert r.decoded == r.again == tokenizer.decode(ids, skip_special_tokens=False)
    assert bpe.encode_documents(empty).count() == 0


def test_long_texts_are_encoded_in_parts(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(bpe, "CHARS_AT_ONCE", 100)
    texts = [prose(1, 5), prose(2, 90), None, "x" * 250, prose(3, 40), ""]
    tokenizer = Tokenizer.from_str(bpe.read_vocabulary())
    found = bpe.WordTable(bpe.read_vocabulary()).encode(pa.array(texts))
    assert [i.tolist() for i in found] == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_token_files_round_trip(docs, empty, tmp_path):
    from tokenizers import Tokenizer

    files = token_files.write_token_files(docs, str(tmp_path / "ids"))
    tokenizer = Tokenizer.from_str(bpe.read_vocabulary())
    ids = sorted([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2] for r in docs.collect())
    assert sorted(np.frombuffer(r.token_ids, "<u4").tolist() for r in token_files.read_token_files(files).collect()) == ids
    found = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [None, 1, 2, 3, 4, 5, 6, 7, 8, 8, 9, 10]
    assert [r.start for r in found] == [sum(len(x.token_ids) // 4 for x in found[:n]) for n in range(len(found))]
    assert found[6].token_ids == found[7].token_ids == (2).to_bytes(4, "little")
    assert token_files.read_token_files(token_files.write_token_files(empty, str(tmp_path / "none"))).count() == 0


def test_piecewise_likeness():
    a, b = prose(11, 500), prose(12, 500)
    own = piecewise.fingerprint(a)
    assert piecewise.likeness_of(own, piecewise.fingerprint(a)) == 1
    assert piecewise.likeness_of(own, piecewise.fingerprint(a[: len(a) // 2] + b[len(b) // 2 :])) > 0.3
    assert piecewise.likeness_of(own, piecewise.fingerprint(b)) < 0.3
    assert piecewise.fingerprint(None) == piecewise.fingerprint("")


def test_piecewise_likeness_covers_repetitive_texts(monkeypatch):
    repetitive = f"{prose(16, 12)} " * 100
    size = len(repetitive)
    texts = [repetitive + prose(seed, size)[:size] for seed in (100, 101)]  # the second half differs
    assert 0.3 < piecewise.likeness_of(*map(piecewise.fingerprint, texts)) < 0.8
    monkeypatch.setattr(piecewise, "LONGEST", 16)
    assert 0.2 < piecewise.likeness_of(*map(piecewise.fingerprint, texts)) < 0.8
    assert all(len(signature) <= 16 for signature in piecewise.fingerprint(texts[0]).split(":")[1:])


def test_languages_of_held_out_texts(spark, empty):
    other = "fluss stein lampe morgen brücke papier norden garten kupfer zeichen".split()
    rows = [(n, prose(n, 40), "a", "en") for n in range(60)]
    rows += [(100 + n, " ".join(random.Random(n).choices(other, k=40)), "b", "de") for n in range(60)]
    labelled = spark.createDataFrame(rows, SCHEMA)
    model = language.fit_trigrams(labelled.where("doc_id % 2 = 0"), "text", "lang")
    held_out = labelled.where("doc_id % 2 = 1").unionByName(spark.createDataFrame([(999, None, None, None)], SCHEMA))
    found = language.identify(held_out, model, held_out["text"], host=held_out["source"]).collect()
    assert all(r.language == r.lang for r in found if r.text) and len(found) == 61
    assert language.keep_identified(empty).count() == 0


def test_rare_languages_are_in_the_model(spark):
    rows = [(n, prose(n, 20), "a", "en") for n in range(400)] + [(400, "fluss stein lampe morgen", "b", "de")]
    rows += [(401 + n, "pont papier jardin cuivre", "b", "fr") for n in range(30)]  # copies share one hash
    model = language.fit_trigrams(spark.createDataFrame(rows, SCHEMA), "text", "lang", rows=4)
    assert list(model) == ["de", "en", "fr"]


def test_vector_links_equal_brute_force(spark):
    pick = np.random.default_rng(5)
    base = pick.normal(size=(40, 16))
    rows = np.concatenate([base, base[:10], base[:20] + pick.normal(size=(20, 16)) * 0.05])
    table = [(n, row.tolist(), n % 2) for n, row in enumerate(rows)]
    odd = [(100, None, 0), (101, [0.0] * 16, 0), (102, [float("nan")] * 16, 0), (103, rows[0].tolist(), None), (104, [None] * 16, 1)]
    found = {r.vec_id: r for r in vectors.near_duplicate_vectors(spark.createDataFrame(table + odd, "vec_id long, embedding array<double>, label int")).collect()}
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    for n in range(len(rows)):
        near = [m for m in range(len(rows)) if m != n and m % 2 == n % 2 and units[n] @ units[m] >= 0.98]
        assert found[n].n_links == len(near)
    assert all(found[n].n_links == 0 and found[n].kept for n, *_ in odd)


def brute_force_links(rows: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Links of each row and the smallest row that they reach."""
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = units @ units.T >= vectors.MIN_COSINE
    reached = np.arange(len(rows))
    for _ in rows:
        reached = np.where(linked, reached[None, :], len(rows)).min(1)
    return linked.sum(1) - 1, reached.tolist()


@pytest.mark.parametrize("target", [0.97, 2.0])
def test_vectors_of_a_large_label(spark, monkeypatch, target):
    """Districts that are split, some again, one that cannot be, and, where no
    recall is enough, the comparison of all."""
    monkeypatch.setattr(vectors, "DISTRICT_ROWS", 60)
    monkeypatch.setattr(vectors, "CENTRES", 40)
    monkeypatch.setattr(vectors, "SLICE_ROWS", 100)
    monkeypatch.setattr(vectors, "TARGET_RECALL", target)
    pick = np.random.default_rng(6)
    base = pick.normal(size=(300, 16))
    alike = base[0] + pick.normal(size=(150, 16)) * 0.06  # one large group
    rows = np.concatenate([base, base[100:160] + pick.normal(size=(60, 16)) * 0.04, alike])
    table = spark.createDataFrame([(n, row.tolist(), 1) for n, row in enumerate(rows)], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in vectors.near_duplicate_vectors(table.repartition(4)).collect()}
    links, reached = brute_force_links(rows)
    right = np.mean([found[n].n_links == links[n] for n in range(len(rows))])
    assert right == 1 if target > 1 else right >= 0.97
    assert all(found[n].n_links <= links[n] for n in range(len(rows)))
    assert np.mean([found[n].component_id == reached[n] for n in range(len(rows))]) >= (1 if target > 1 else 0.97)


def test_audit_counts_vectors_not_links(spark):
    """Twelve vectors alike, whose links are all found, do not hide six lost pairs."""
    pick = np.random.default_rng(8)
    base = pick.normal(size=(7, 16))
    rows = np.concatenate([np.repeat(base[:1], 12, 0), base[1:], base[1:]]) + pick.normal(size=(24, 16)) * 0.01
    table = spark.createDataFrame([(n, row.tolist(), 1) for n, row in enumerate(rows)], "vec_id long, embedding array<double>, label int")
    units = vectors.distinct_vectors(table, "vec_id", "embedding", "label")
    links = vectors.find_links(units, 0.98, None)
    assert vectors.audit_recall(units, links, 0.98) == 1
    assert vectors.audit_recall(units, links.where("links > 1"), 0.98) == pytest.approx(0.5)


def test_vectors_without_rows_or_ids(spark):
    schema = "vec_id long, embedding array<double>, label int, units string"
    assert vectors.near_duplicate_vectors(spark.createDataFrame([], schema)).count() == 0
    found = vectors.near_duplicate_vectors(spark.createDataFrame([(None, [1.0, 0.0], 1, "a"), (3, [1.0, 0.0], 1, "a"), (3, [1.0, 0.01], 1, None)], schema)).collect()
    assert [(r.n_links, r.component_id) for r in found] == [(2, 3)] * 3


def test_punctuation_behind_every_letter():
    """Some letters are normalised to a letter and a mark, which joins the punctuation."""
    from tokenizers import Tokenizer

    letters = [c for c in map(chr, range(0x30000)) if c.isalnum()]
    words = [w for c in letters for w in (f"{c},", f"wind{c}.)", f"{c}'s!")]
    tokenizer = Tokenizer.from_str(bpe.read_vocabulary())
    found = bpe.WordTable(bpe.read_vocabulary()).encode(pa.array(words))
    assert [w for w, ids, e in zip(words, found, tokenizer.encode_batch_fast(words, add_special_tokens=False), strict=True) if ids.tolist() != e.ids] == []


def test_words_in_use_stay_in_a_full_table(monkeypatch):
    monkeypatch.setattr(bpe, "WORDS_KEPT", 20)
    monkeypatch.setattr(bpe, "CHARS_AT_ONCE", 300)
    texts = [prose(n, 30) + f" Own{n}, {'<|endoftext|>' * (n % 2)}." for n in range(40)]
    table = bpe.WordTable(bpe.read_vocabulary())
    expected = table.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    assert [ids.tolist() for ids in table.encode(pa.array(texts))] == [e.ids for e in expected]
    assert len(table.words) < 150


def test_look_ups_take_no_longer_in_a_large_table():
    table = bpe.WordTable(bpe.read_vocabulary())
    expected = table.tokenizer.encode("Wind, wind. WIND! wind;", add_special_tokens=False).ids

    def seconds(table):
        start = time.process_time()
        for _ in range(100):
            assert next(table.encode(pa.array(["Wind, wind. WIND! wind;"]))).tolist() == expected
        return time.process_time() - start

    small = seconds(table)
    assert len(table.words) == 5  # the word once, and four marks
    assert seconds(table.with_words({f"w{n}": b"\0\0\0\0" for n in range(500_000)})) < 10 * small + 0.1
