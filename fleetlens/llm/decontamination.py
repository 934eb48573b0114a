"""Benchmark passages in training texts.

Every run of ten words of a benchmark item is a window; an item of fewer words
is one window. All windows form a hash set that goes to every task. There the
windows of the training texts are looked up by rolling hash, and each hit is
verified word by word. What a window covers can then be cut from the texts, or
the documents that hold any can be left out.

The set's size is checked: a benchmark of more than ``BLOCK_BYTES`` is handled
in blocks, each in a pass of its own over the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.catalog import read_table
from fleetlens.llm.storage import free_name, stored
from fleetlens.llm.words import WordCutter, Words, in_slices

WINDOW = 10
# Benchmark text in one hash set; a task holds some thirty bytes for each byte.
BLOCK_BYTES = 8 << 20
# All ASCII but digits and letters separates words.
SEPARATORS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
FOUND = "struct<n_words: bigint, n_hit: bigint, items: array<string>, spans: array<struct<start: bigint, stop: bigint>>>"

BASE = 0x9E3779B97F4A7C15 | 1
FILTER_BITS = 22


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE to the powers 0, 1, ... and 0, -1, ..., modulo 2**64."""
    bases = np.full((2, size), [[BASE], [pow(BASE, -1, 2**64)]], "u8")
    bases[:, 0] = 1
    return tuple(np.multiply.accumulate(bases, axis=1))


def _window_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The first word and the hash of every run of ``length`` words within a text."""
    first = np.flatnonzero(words.text[: len(words.text) - length + 1] == words.text[length - 1 :])
    up, down = _powers(1 << int(len(words.data)).bit_length())
    sums = np.concatenate([np.zeros(1, "u8"), np.cumsum((words.data + np.uint64(1)) * up[: len(words.data)], dtype="u8")])
    starts, stops = words.at[first], words.at[first + length]
    mixed = (sums[stops] - sums[starts]) * down[starts]
    return first, mixed ^ (mixed >> np.uint64(29))


class WindowSet:
    """The windows of benchmark items, to be found in other texts."""

    _shared: dict[int, WindowSet] = {}

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.names = [name for name, _ in items]
        self.cutter = WordCutter(SEPARATORS)
        self.words = self.cutter.cut([text.encode() for _, text in items])
        counts = np.bincount(self.words.text, minlength=len(items))
        self.by_length = {}
        for length in sorted({min(int(n), window) for n in counts if n}):
            first, hashes = _window_hashes(self.words, length)
            whole = (counts[self.words.text[first]] == length) | (length == window)
            first, hashes = first[whole], hashes[whole]
            order = np.argsort(hashes, kind="stable")
            filled = np.zeros(1 << FILTER_BITS, bool)
            filled[hashes >> np.uint64(64 - FILTER_BITS)] = True
            self.by_length[length] = first[order], hashes[order], filled

    @classmethod
    def of(cls, items: list[tuple[str, str]], window: int, key: int) -> WindowSet:
        """The set of this worker process, which outlives a task."""
        if key not in cls._shared:
            cls._shared = {key: cls(items, window)}
        return cls._shared[key]

    def _text(self, words: Words, first: int, length: int) -> bytes:
        return words.data[words.at[first] : words.at[first + length]].tobytes()

    def find(self, texts: list[bytes]) -> Iterator[dict]:
        """For each text its number of words, how many of them a window covers,
        the items with windows in it, and the covered ranges of characters."""
        words = self.cutter.cut(texts)
        hit, items = np.zeros(len(words.text) + 1, "i4"), [set() for _ in texts]
        for length, (known_first, known, filled) in self.by_length.items():
            if len(words.text) < length:
                continue
            first, hashes = _window_hashes(words, length)
            likely = np.flatnonzero(filled[hashes >> np.uint64(64 - FILTER_BITS)])
            low, high = (np.searchsorted(known, hashes[likely], side) for side in ("left", "right"))
            for n, start, stop in zip(*(a[low < high].tolist() for a in (first[likely], low, high)), strict=True):
                text = self._text(words, n, length)
                same = [k for k in known_first[start:stop].tolist() if self._text(self.words, k, length) == text]
                if same:
                    hit[n] += 1
                    hit[n + length] -= 1
                    items[words.text[n]].update(self.names[self.words.text[k]] for k in same)
        covered = np.cumsum(hit[:-1]) > 0
        counts = np.bincount(words.text, minlength=len(texts))
        ends = np.cumsum(counts)
        for n, text in enumerate(texts):
            found = {"n_words": int(counts[n]), "n_hit": 0, "items": sorted(items[n], key=str.encode), "spans": []}
            if items[n]:
                part = slice(ends[n] - counts[n], ends[n])
                edges = np.flatnonzero(np.diff(covered[part], prepend=False, append=False))
                found["n_hit"] = int(covered[part].sum())
                found["spans"] = list(_characters(text, words.starts[part][edges[::2]], words.stops[part][edges[1::2] - 1]))
            yield found


def _characters(text: bytes, starts: np.ndarray, stops: np.ndarray) -> Iterator[dict]:
    """Ranges of bytes as ranges of characters."""
    before, at = 0, 0
    for start, stop in zip(starts.tolist(), stops.tolist(), strict=True):
        before += len(text[at:start].decode())
        size = len(text[start:stop].decode())
        yield {"start": before, "stop": before + size}
        before, at = before + size, stop


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, block_bytes: int) -> Iterator[list[tuple[str, str]]]:
    """The items with their texts, in lists of limited size. They reach the
    driver one partition at a time."""
    held, size = [], 0
    for name, text in benchmark.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")), text_col).where(F.col(text_col) != "").toLocalIterator():
        if held and size + len(text) > block_bytes:
            yield held
            held, size = [], 0
        held.append((name, text))
        size += len(text)
    yield held


def _found_in(text: Column, items: list[tuple[str, str]], window: int) -> Column:
    key = hash(tuple(items))

    @F.arrow_udf(FOUND)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        windows, kind = WindowSet.of(items, window, key), None
        for batch in batches:
            kind = kind or _found_type()
            parts = [pa.array(list(windows.find(texts)), kind) for texts in in_slices(batch)]
            yield pa.concat_arrays(parts) if parts else pa.array([], kind)

    return find(text)


def _found_type() -> pa.DataType:
    span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
    return pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("spans", pa.list_(span))])


def find_benchmark(docs: DataFrame, benchmark: DataFrame, found_col: str = "found", text_col: str = "text", item_col: str = "item_id",
                   item_text_col: str = "text", window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with one more column, a struct: ``n_words`` of the text,
    ``n_hit``, the words that a window of the benchmark covers, ``items``, the
    ids of items with windows in the text, as strings in order, and ``spans``,
    the covered ranges of characters.

    Null and empty texts have no words. Rows stay as they are, repeated ones
    too. Items without words are in no text, items of equal id count as one,
    and null is the id ''. A column named ``found_col`` is replaced."""
    kept = docs.drop(found_col) if found_col != text_col else docs
    columns: list[str] = []
    for items in _blocks(benchmark, item_col, item_text_col, block_bytes):
        if columns:
            kept = stored(kept, "benchmark-hits")  # the next block's set takes the place of this one's
        columns.append(free_name(kept, found_col))
        kept = kept.withColumn(columns[-1], _found_in(F.col(text_col), items, window))
    if len(columns) > 1:
        kept = kept.withColumn(columns[0], _merged(columns, kept[text_col])).drop(*columns[1:])
    return kept.withColumnRenamed(columns[0], found_col)


def _merged(columns: list[str], text: Column) -> Column:
    """What several blocks found, as one. Their spans are united by character,
    and the words in them counted again."""
    spans = F.array_sort(reduce(F.concat, (F.col(f"`{c}`.spans") for c in columns)))
    empty = F.expr("cast(array() as array<struct<start: bigint, stop: bigint>>)")

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["stop"], span["stop"]).alias("stop"))
        return F.when((F.size(done) > 0) & (F.get(done, F.size(done) - 1)["stop"] >= span["start"]), F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(span)))

    united = F.aggregate(spans, empty, add)
    words = F.aggregate(united, F.lit(0).cast("bigint"), lambda n, s: n + F.regexp_count(F.substring(text, s["start"].cast("int") + 1, (s["stop"] - s["start"]).cast("int")), F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")))
    items = F.array_sort(F.array_distinct(reduce(F.concat, (F.col(f"`{c}`.items") for c in columns))))
    return F.struct(F.col(f"`{columns[0]}`.n_words").alias("n_words"), words.alias("n_hit"), items.alias("items"), united.alias("spans"))


def remove_benchmark(docs: DataFrame, benchmark: DataFrame, whole_documents: bool = False, text_col: str = "text", **names) -> DataFrame:
    """``docs`` without the benchmark's passages: either without the words that
    its windows cover, or without the documents that hold any."""
    found = free_name(docs, "found")
    marked = find_benchmark(docs, benchmark, found_col=found, text_col=text_col, **names)
    if whole_documents:
        return marked.where(F.col(f"{found}.n_hit") == 0).drop(found)
    starts = F.concat(F.array(F.lit(0).cast("bigint")), F.col(f"{found}.spans.stop"))
    stops = F.concat(F.col(f"{found}.spans.start"), F.array(F.length(text_col).cast("bigint")))
    kept = F.transform(F.arrays_zip(starts.alias("a"), stops.alias("b")), lambda s: F.substring(F.col(text_col), s["a"].cast("int") + 1, (s["b"] - s["a"]).cast("int")))
    return marked.withColumn(text_col, F.when(F.size(f"{found}.spans") > 0, F.array_join(kept, "")).otherwise(F.col(text_col))).drop(found)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """For every row of ``documents``: its words, those that passages of
    ``benchmark`` cover, and a digest of the ids of these items."""
    found = find_benchmark(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
    )
