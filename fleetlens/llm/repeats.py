"""Exact substring dedup by prefix-free parsing.

A rolling hash over ``ANCHOR`` bytes picks, in every string of ``length``
bytes, one position: the one with the least hash. Neighbouring strings with the
same position form a phrase, so where a text is cut depends on a few bytes
around, and a repeated passage is parsed into the same phrases wherever it
stands. The phrases of all texts make up a dictionary in which each is held
once. Its suffixes, sorted, bring equal strings together in corpus order.
Every phrase includes the bytes that its last string needs, so this order never
depends on the phrases that follow, and the sequence of phrases needs no suffix
array of its own.

Three questions are put to the corpus, each only about what the one before left
open: which anchors occur in several places, which of their phrases occur in an
earlier document, and, where an anchor has different phrases, which strings of
them do. Documents are dealt to blocks once. Questions and answers travel as
packed arrays, one row for each block and range of hashes, and each is asked
once for a block, however many copies it holds.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.catalog import read_table

LENGTH = 50
ANCHOR = 20
BLOCK_BYTES = 8 << 20
BYTES_AT_ONCE = 1 << 20
UNNAMED = np.iinfo("i8").max
BASE = 0xD6E8FEB86659FD93
BYTE_HASH = np.random.default_rng(1).integers(0, 2**64, 256, "u8", endpoint=False)
PHRASE = np.dtype([("anchor", "<u8"), ("content", "<u8"), ("doc", "<i8")])
MESSAGE = "block long, bucket long, asked binary, known binary"


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(29)


def _join(a: np.ndarray, size_a: int, b: np.ndarray, size_b: int) -> np.ndarray:
    """Hashes of strings of both sizes together."""
    count = len(b) - size_a
    return a[:count] * np.uint64(pow(BASE, size_b, 2**64)) + b[size_a:]


def _string_hashes(data: np.ndarray, *sizes: int) -> list[np.ndarray]:
    """For each size, the hash of the string of so many bytes at each position."""
    doubled = [BYTE_HASH[data]]
    while 2 ** len(doubled) <= max(sizes):
        doubled.append(_join(doubled[-1], 2 ** (len(doubled) - 1), doubled[-1], 2 ** (len(doubled) - 1)))
    found = []
    for size in sizes:
        whole, done = None, 0
        for bit in range(size.bit_length()):
            if size >> bit & 1:
                whole = doubled[bit] if whole is None else _join(whole, done, doubled[bit], 2**bit)
                done += 2**bit
        found.append(whole)
    return found


def _least(hashes: np.ndarray, window: int) -> np.ndarray:
    """Where the least hash of each window stands, the first one of equals.
    Hash and position share a number, so that one minimum finds both."""
    place_bits = np.uint64(len(hashes).bit_length())
    least, size = hashes >> place_bits << place_bits | np.arange(len(hashes), dtype="u8"), 1
    while size < window:
        step = min(size, window - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    return (least & (np.uint64(1) << place_bits) - np.uint64(1)).astype("i8")


def _phrase_order(phrases: np.ndarray) -> np.ndarray:
    """Sorts by anchor, content and document. Most anchors occur once, so only
    the others are compared by more than the anchor."""
    order = np.argsort(phrases["anchor"])
    group = _groups(phrases["anchor"][order])
    again = np.flatnonzero((np.bincount(group) > 1)[group]) if len(group) else group
    rest = phrases[order[again]]
    order[again] = order[again][np.lexsort((rest["doc"], rest["content"], rest["anchor"]))]
    return order


class Block:
    """The texts of a block end to end, and their phrases."""

    def __init__(self, docs: pa.Table, length: int):
        # Rows arrive in any order, but every step must parse the same string of bytes.
        docs = docs.sort_by([("doc", "ascending"), ("text", "ascending")])
        self.docs = docs.column("doc")
        ids = self.docs.fill_null(UNNAMED).to_numpy()
        texts = docs.column("text").cast(pa.large_binary()).to_pylist()
        texts = [t or b"" for t in texts]
        self.length, self.sizes = length, np.fromiter(map(len, texts), "i8", len(texts))
        self.ends = np.cumsum(self.sizes)
        self.data = np.frombuffer(b"".join(texts), "u1")
        starts, counts, anchors, contents = [], [], [], []
        inside = np.zeros(len(self.data) + 1, "i1")  # 1 where a string begins that ends in the same text
        long_enough = self.sizes >= length
        np.add.at(inside, (self.ends - self.sizes)[long_enough], 1)
        np.add.at(inside, (self.ends - length + 1)[long_enough], -1)
        inside = np.cumsum(inside, dtype="i1")[:-1].astype(bool)
        for at in range(0, max(0, len(self.data) - length + 1), BYTES_AT_ONCE):
            part = self.data[at : at + BYTES_AT_ONCE + length - 1]
            begins = np.flatnonzero(inside[at : at + len(part) - length + 1])
            if not len(begins):
                continue
            anchor, whole = _string_hashes(part, ANCHOR, length)
            anchor = _mix(anchor)
            place = _least(anchor, length - ANCHOR + 1)[begins]
            first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
            count = np.diff(np.append(first, len(begins)))
            head, tail = whole[begins[first]], whole[begins[first] + count - 1]
            starts.append(begins[first] + at)
            counts.append(count)
            anchors.append(_mix(anchor[place[first]]))  # the least hashes are small; mixed again they spread evenly
            contents.append(_mix(head + _mix(tail + count.astype("u8"))))
        empty = [np.empty(0, "i8")]
        self.start, self.count = (np.concatenate(x + empty).astype("i8") for x in (starts, counts))
        doc = ids[np.searchsorted(self.ends, self.start, "right")] if len(self.start) else np.empty(0, "i8")
        phrases = np.empty(len(self.start), PHRASE)
        phrases["anchor"], phrases["content"] = (np.concatenate(x + [np.empty(0, "u8")]) for x in (anchors, contents))
        phrases["doc"] = doc
        order = _phrase_order(phrases)
        self.start, self.count, self.phrases = self.start[order], self.count[order], phrases[order]
        self.anchor_group = _groups(self.phrases["anchor"])

    def distinct_anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Each anchor once, and whether it stands in several places of the block."""
        first = np.flatnonzero(np.diff(self.anchor_group, prepend=-1))
        return self.phrases["anchor"][first], np.diff(np.append(first, len(self.anchor_group))) > 1

    def asked_phrases(self, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The phrases of common anchors, by position, and the distinct one of each."""
        at = np.flatnonzero(common[self.anchor_group]) if len(common) else np.empty(0, int)
        chosen = self.phrases[at]
        return at, _groups(chosen["anchor"], chosen["content"])


def _groups(*keys: np.ndarray) -> np.ndarray:
    """A running number for rows that are equal in all (sorted) keys."""
    if not len(keys[0]):
        return np.empty(0, int)
    return np.cumsum(np.concatenate([[False], np.logical_or.reduce([k[1:] != k[:-1] for k in keys])]))


def _by_bucket(anchors: np.ndarray, buckets: int) -> list[slice]:
    """Equal ranges of hashes as slices of a sorted array."""
    bounds = np.array([n * 2**64 // buckets for n in range(1, buckets)], "u8")
    cuts = [0, *np.searchsorted(anchors, bounds).tolist(), len(anchors)]
    return [slice(a, b) for a, b in zip(cuts, cuts[1:], strict=False)]


def _pack(bits: np.ndarray) -> bytes:
    return np.packbits(bits).tobytes()


def _unpack(data: bytes, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(data, "u1"), count=count).astype(bool)


def _messages(block: int, rows: list[tuple[int, bytes, bytes]]) -> pa.Table:
    columns = list(zip(*rows, strict=True)) or [(), (), ()]
    return pa.table({"block": pa.array([block] * len(rows), pa.int64()), "bucket": pa.array(columns[0], pa.int64()), "asked": pa.array(columns[1], pa.binary()), "known": pa.array(columns[2], pa.binary())})


class Parser:
    """What the tasks of a block do in each step. ``known`` collects the answers
    of a bucket, so each step needs the messages of the last one alone."""

    def __init__(self, length: int, buckets: int):
        self.length, self.buckets = length, buckets

    def ask_anchors(self, docs: pa.Table) -> pa.Table:
        anchors, _ = Block(docs, self.length).distinct_anchors()
        rows = [(n, anchors[s].tobytes(), b"") for n, s in enumerate(_by_bucket(anchors, self.buckets)) if s.stop > s.start]
        return _messages(docs.column("block")[0].as_py(), rows)

    def _common(self, block: Block, answers: dict[int, bytes]) -> tuple[np.ndarray, list[slice], dict[int, bytes]]:
        """Anchors that stand in several places; the rest of the answers."""
        anchors, several = block.distinct_anchors()
        slices, rest = _by_bucket(anchors, self.buckets), {}
        for n, known in answers.items():
            size = slices[n].stop - slices[n].start
            several[slices[n]] |= _unpack(known[: -(-size // 8)], size)
            rest[n] = known[-(-size // 8) :]
        return several, slices, rest

    def ask_phrases(self, docs: pa.Table, replies: pa.Table) -> pa.Table:
        if not len(docs) or not len(replies):
            return _messages(0, [])
        block, answers = Block(docs, self.length), _answers(replies)
        common, _, _ = self._common(block, answers)
        at, group = block.asked_phrases(common)
        distinct = block.phrases[at[np.flatnonzero(np.diff(group, prepend=-1))]]
        slices = _by_bucket(distinct["anchor"], self.buckets)
        return _messages(docs.column("block")[0].as_py(), [(n, distinct[slices[n]].tobytes(), known) for n, known in answers.items()])

    def _open(self, block: Block, answers: dict[int, bytes]) -> tuple:
        """Phrases of common anchors, whether each stands in an earlier
        document, and the distinct ones whose strings have to be compared."""
        common, _, rest = self._common(block, answers)
        at, group = block.asked_phrases(common)
        first = at[np.flatnonzero(np.diff(group, prepend=-1))]
        slices = _by_bucket(block.phrases["anchor"][first], self.buckets)
        earlier, compare = np.zeros(len(first), bool), np.zeros(len(first), bool)
        for n, known in rest.items():
            size = slices[n].stop - slices[n].start
            bits = _unpack(known[: -(-2 * size // 8)], 2 * size)
            earlier[slices[n]], compare[slices[n]] = bits[:size], bits[size:]
            rest[n] = known[-(-2 * size // 8) :]
        gone = earlier[group] | (block.phrases["doc"][at] > block.phrases["doc"][first][group]) if len(at) else np.empty(0, bool)
        asked = np.flatnonzero(compare & ~earlier)
        return at, group, first, gone, asked, _by_bucket(block.phrases["anchor"][first[asked]], self.buckets), rest

    def ask_strings(self, docs: pa.Table, replies: pa.Table) -> pa.Table:
        if not len(docs) or not len(replies):
            return _messages(0, [])
        block, answers = Block(docs, self.length), _answers(replies)
        _, _, first, _, asked, slices, _ = self._open(block, answers)
        rows = []
        for n, known in answers.items():
            chosen = first[asked[slices[n]]]
            texts = [block.data[s : s + c + self.length - 1].tobytes() for s, c in zip(block.start[chosen].tolist(), block.count[chosen].tolist(), strict=True)]
            head = np.array([len(chosen)], "<i8").tobytes() + block.phrases["doc"][chosen].tobytes() + block.count[chosen].astype("<i8").tobytes()
            rows.append((n, head + b"".join(texts), known))
        return _messages(docs.column("block")[0].as_py(), rows)

    def remove(self, docs: pa.Table, replies: pa.Table) -> pa.Table:
        """The bytes that stay of each text, and the ranges removed."""
        if not len(docs):
            return _kept([], [], [])
        block = Block(docs, self.length)
        covered = np.zeros(len(block.data) + 1, "i4")
        if len(replies):
            at, group, first, gone, asked, slices, rest = self._open(block, _answers(replies))
            whole = at[gone]
            np.add.at(covered, block.start[whole], 1)
            np.add.at(covered, block.start[whole] + block.count[whole] + self.length - 1, -1)
            masks = np.zeros(len(first), "u8")
            for n, known in rest.items():
                masks[asked[slices[n]]] = np.frombuffer(known, "<u8")
            partly = at[~gone & (masks[group] > 0)] if len(at) else at
            mask = masks[group[~gone & (masks[group] > 0)]] if len(at) else masks
            for bit in range(self.length - ANCHOR + 1):
                hit = block.start[partly[(mask >> np.uint64(bit) & np.uint64(1)).astype(bool)]] + bit
                np.add.at(covered, hit, 1)
                np.add.at(covered, hit + self.length, -1)
        stays = np.cumsum(covered)[:-1] == 0
        kept, spans = [], []
        for end, size in zip(block.ends.tolist(), block.sizes.tolist(), strict=True):
            mine = stays[end - size : end]
            if mine.all():
                kept.append(block.data[end - size : end].tobytes())
                spans.append([])
            else:
                kept.append(block.data[end - size : end][mine].tobytes())
                edges = np.flatnonzero(np.diff(mine, prepend=True, append=True)).reshape(-1, 2)
                spans.append([{"start": int(a), "stop": int(b)} for a, b in edges])
        return _kept(block.docs, kept, spans)


def _kept(docs: list | pa.ChunkedArray, kept: list, spans: list) -> pa.Table:
    ranges = pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))
    return pa.table({"doc": docs if isinstance(docs, pa.ChunkedArray) else pa.array(docs, pa.int64()), "kept": pa.array(kept, pa.binary()), "removed": ranges})


def _answers(replies: pa.Table) -> dict[int, bytes]:
    return dict(sorted(zip(replies.column("bucket").to_pylist(), replies.column("known").to_pylist(), strict=True)))


def _reply(questions: pa.Table, answers: list[bytes]) -> pa.Table:
    known = [k + a for k, a in zip(questions.column("known").to_pylist(), answers, strict=True)]
    return pa.table({"block": questions.column("block"), "bucket": questions.column("bucket"), "known": pa.array(known, pa.binary())})


def answer_anchors(questions: pa.Table) -> pa.Table:
    """Which anchors other blocks have too."""
    asked = [np.frombuffer(a, "<u8") for a in questions.column("asked").to_pylist()]
    every = np.sort(np.concatenate(asked))
    common = np.unique(every[1:][every[1:] == every[:-1]])
    return _reply(questions, [_pack(np.isin(a, common, assume_unique=True)) for a in asked])


def answer_phrases(questions: pa.Table) -> pa.Table:
    """Which phrases an earlier document has, and whose anchors have others."""
    asked = [np.frombuffer(a, PHRASE) for a in questions.column("asked").to_pylist()]
    every = np.concatenate(asked)
    order = _phrase_order(every)
    ranked = every[order]
    group, anchor = _groups(ranked["anchor"], ranked["content"]), _groups(ranked["anchor"])
    earlier, several = np.empty(len(every), bool), np.empty(len(every), bool)
    first = np.flatnonzero(np.diff(group, prepend=-1))
    earlier[order] = ranked["doc"] > ranked["doc"][first][group]
    several[order] = (np.bincount(anchor[first]) > 1)[anchor] if len(every) else False
    cuts = np.cumsum([len(a) for a in asked])[:-1]
    return _reply(questions, [_pack(np.concatenate(x)) for x in zip(np.split(earlier, cuts), np.split(several, cuts), strict=True)])


def answer_strings(length: int) -> Callable[[pa.Table], pa.Table]:
    def answer(questions: pa.Table) -> pa.Table:
        """For each phrase a mask of its strings that an earlier document has."""
        docs, counts, texts, sizes = [], [], [], []
        for asked in questions.column("asked").to_pylist():
            size = int(np.frombuffer(asked, "<i8", 1)[0])
            numbers = np.frombuffer(asked, "<i8", 2 * size, 8)
            sizes.append(size)
            docs.append(numbers[:size])
            counts.append(numbers[size:])
            texts.append(asked[8 + 16 * size :])
        doc, count, data = np.concatenate(docs), np.concatenate(counts), np.frombuffer(b"".join(texts), "u1")
        masks = np.zeros(len(doc), "<u8")
        if len(doc):
            spans = count + length - 1
            phrase = np.repeat(np.arange(len(doc)), count)
            offset = np.arange(len(phrase)) - np.repeat(np.cumsum(count) - count, count)
            suffixes = np.lib.stride_tricks.sliding_window_view(data, length)[(np.cumsum(spans) - spans)[phrase] + offset]
            strings = np.ascontiguousarray(suffixes).view(f"S{length}").ravel()
            order = np.argsort(strings, kind="stable")  # the dictionary's suffix array, on its first bytes
            group = _groups(strings[order])
            least = np.full(group[-1] + 1, UNNAMED)
            np.minimum.at(least, group, doc[phrase[order]])
            earlier = np.empty(len(phrase), bool)
            earlier[order] = least[group] < doc[phrase[order]]
            np.bitwise_or.at(masks, phrase[earlier], np.uint64(1) << offset[earlier].astype("u8"))
        return _reply(questions, [m.tobytes() for m in np.split(masks, np.cumsum(sizes)[:-1])])

    return answer


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row for each document: its id, ``kept`` (the UTF-8 bytes that stay)
    and ``removed`` (``start`` and ``stop`` of each removed range of bytes).

    Removed is every byte covered by a string of ``length`` bytes (``ANCHOR``
    to 83) that also occurs in a document with a smaller id. Null texts count as
    empty ones. Null ids rank last; documents of equal ids, or of null ids, take
    nothing from each other. An empty table gives an empty result."""
    if not ANCHOR < length < ANCHOR + 64:
        raise ValueError(f"length must be from {ANCHOR + 1} to {ANCHOR + 63}")
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks = size // block_bytes + 1
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), blocks // 8)
    parser, answer, reply = Parser(length, buckets), answer_strings(length), "block long, bucket long, known binary"
    # Every step groups this frame by block, so Spark moves the texts once and reuses that exchange.
    dealt = docs.select(F.pmod(F.xxhash64(id_col, text_col), F.lit(blocks)).alias("block"), F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    texts = dealt.groupBy("block")
    anchors = texts.applyInArrow(lambda docs: parser.ask_anchors(docs), MESSAGE).groupBy("bucket").applyInArrow(answer_anchors, reply)
    phrases = texts.cogroup(anchors.groupBy("block")).applyInArrow(lambda docs, replies: parser.ask_phrases(docs, replies), MESSAGE).groupBy("bucket").applyInArrow(answer_phrases, reply)
    strings = texts.cogroup(phrases.groupBy("block")).applyInArrow(lambda docs, replies: parser.ask_strings(docs, replies), MESSAGE).groupBy("bucket").applyInArrow(answer, reply)
    found = texts.cogroup(strings.groupBy("block")).applyInArrow(lambda docs, replies: parser.remove(docs, replies), "doc long, kept binary, removed array<struct<start: long, stop: long>>")
    return found.withColumnRenamed("doc", id_col)


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """For every row of ``documents``: its size, the bytes and ranges removed
    because an earlier document has them, and a digest of what stays."""
    found = remove_repeats(read_table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["stop"] - r["start"])
    return found.select(
        "doc_id",
        (F.octet_length("kept") + removed).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
