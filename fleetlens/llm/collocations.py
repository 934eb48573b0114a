"""Phrases whose words stand together more often than their parts suggest.

All runs of up to three words are counted with weighted acyclic automata. A
state stands for a run of words and its weight is the run's count; a run's
first words are the states on the way to it. Each slice of text builds one from
its sorted runs, and cuts it at the bounds of shared ranges of prefixes. For
each range the parts of all slices are united by summing the weights of equal
states. A phrase is then scored by looking up the counts of its parts.

States travel in order, each with its depth and last word only: the words
before it are those of the states above.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.catalog import read_table
from fleetlens.llm.storage import stored
from fleetlens.llm.words import WordCutter, in_slices

LONGEST = 3
MIN_COUNT = 10
# A phrase gives way to a longer one that makes up this share of its uses.
COVERED_PERCENT = 50
UNKNOWN = "und"
SPACES, BREAKS = " \t", ".,;:!?\n\v\f\r"
# Text behind one range of prefixes; its task takes some twenty times as much.
# The driver keeps one phrase for each range, and a sample of SAMPLED for each.
RANGE_BYTES = 8 << 20
SAMPLED = 20
PART = "bucket long, lang string, depths binary, words binary, weights binary"

Bounds = list[tuple[str, list[bytes]]]


def _keys(ids: np.ndarray, size: int) -> np.ndarray:
    """One number for each row of three word numbers, in the same order."""
    if size**3 < 2**64:
        return (ids[0] * np.uint64(size) + ids[1]) * np.uint64(size) + ids[2]
    pairs = np.unique(ids[0] * np.uint64(size) + ids[1], return_inverse=True)[1]
    return pairs.astype("u8") * np.uint64(size) + ids[2]


class Automaton:
    """States in order: the three word numbers of each (0: none), its weight,
    and the words in ascending order, each with a space behind it."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray, words: pa.Array):
        keys = _keys(ids, len(words) + 1)
        order = np.argsort(keys, kind="stable")
        new = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
        self.ids, self.words = ids[:, order[new]], words
        self.weights = np.add.reduceat(weights[order], new) if len(new) else weights

    @classmethod
    def of_texts(cls, texts: list[bytes], cutter: WordCutter) -> Automaton:
        """All runs of up to three words within the pieces of the texts."""
        found = cutter.cut(texts)
        words, ids = _sorted_dictionary(found.data, found.at)
        runs = [np.stack([ids, np.zeros_like(ids), np.zeros_like(ids)])]
        for size in range(2, LONGEST + 1):
            first = np.flatnonzero(found.piece[: len(ids) - size + 1] == found.piece[size - 1 :]) if len(ids) >= size else np.zeros(0, "i8")
            runs.append(np.stack([ids[first + k] if k < size else np.zeros(len(first), "u8") for k in range(LONGEST)]))
        ids = np.concatenate(runs, axis=1)
        return cls(ids, np.ones(ids.shape[1], "i8"), words)

    @classmethod
    def union(cls, parts: list[tuple[bytes, bytes, bytes]]) -> Automaton:
        """The automaton in which every state has the sum of its weights in the parts."""
        unpack = zstandard.ZstdDecompressor().decompress
        depths, data, weights = (np.frombuffer(b"".join(map(unpack, column)), kind) for column, kind in zip(zip(*parts, strict=True), ("u1", "u1", "<u4"), strict=True))
        words, labels = _sorted_dictionary(data, np.concatenate([[0], np.flatnonzero(data == 0x20) + 1]))
        ids, places = np.zeros((LONGEST, len(depths)), "u8"), np.arange(len(depths))
        for level in range(LONGEST):
            last = np.maximum.accumulate(np.where(depths == level + 1, places, 0))
            ids[level] = np.where(depths > level, labels[last], 0)
        return cls(ids, weights.astype("i8"), words)

    @property
    def depths(self) -> np.ndarray:
        return (self.ids > 0).sum(0)

    def phrases(self, states: np.ndarray) -> pa.Array:
        """The words of the states, with single spaces between them."""
        words = pa.concat_arrays([pa.array([b""], pa.binary()), self.words])
        return pc.binary_slice(pc.binary_join_element_wise(*(words.take(pa.array(row[states])) for row in self.ids), b""), 0, -1).cast(pa.string())

    def cut(self, bounds: list[list[bytes]]) -> Iterator[tuple[int, bytes, bytes, bytes]]:
        """The part of each range that has any states, with the range's number.
        States above the first one are repeated, without weight."""
        size = len(self.words) + 1
        corners = np.array([self._corner(bound) for bound in bounds], "u8").reshape(-1, LONGEST).T
        both = _keys(np.concatenate([self.ids, corners], axis=1), size)
        keys, corners = both[: len(self.weights)], both[len(self.weights) :]
        edges = [0, *np.searchsorted(keys, corners).tolist(), len(keys)]
        depths, pack = self.depths, zstandard.ZstdCompressor(level=1).compress
        labels = np.take_along_axis(self.ids, depths[None] - 1, 0)[0] - 1
        for n, (start, stop) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
            if start < stop:
                above = depths[start] - 1
                words = self.words.take(pa.array(np.concatenate([self.ids[:above, start] - 1, labels[start:stop]])))
                yield (
                    n,
                    pack(np.concatenate([np.arange(1, above + 1), depths[start:stop]]).astype("u1").tobytes()),
                    pack(_data(words)),
                    pack(np.concatenate([np.zeros(above, "i8"), self.weights[start:stop]]).astype("<u4").tobytes()),
                )

    def _corner(self, bound: list[bytes]) -> list[int]:
        """The word numbers of the first state that is not before the bound."""
        ids = []
        for word in bound:
            at = bisect_left(range(len(self.words)), word, key=lambda n: self.words[n].as_py())
            ids.append(at + 1)
            if at == len(self.words) or self.words[at].as_py() != word:
                break
        return ids + [0] * (LONGEST - len(ids))


def _data(words: pa.Array) -> bytes:
    start, stop = (np.frombuffer(words.buffers()[1], "<i4")[words.offset + n] for n in (0, len(words)))
    return words.buffers()[2][start:stop].to_pybytes() if stop > start else b""


def _sorted_dictionary(data: np.ndarray, at: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The distinct words in order, and the number of each word among them, from 1."""
    if len(at) == 1:
        return pa.array([], pa.binary()), np.zeros(0, "u8")
    words = pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer(at.astype("<i4")), pa.py_buffer(data)]).dictionary_encode()
    order = pc.sort_indices(words.dictionary)
    rank = np.empty(len(order), "u8")
    rank[order.to_numpy()] = np.arange(1, len(order) + 1)
    return words.dictionary.take(order), rank[words.indices.to_numpy()]


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, list[bytes]]]:
    for lang in batch.column(0).unique().to_pylist():
        for texts in in_slices(batch.column(1).filter(pc.equal(batch.column(0), lang))):
            yield lang, texts


def _range_bounds(docs: DataFrame, ranges: int, size: int, rows: int) -> Bounds:
    """Phrases that cut the sorted runs of all texts into ranges of about equal
    size. They are drawn from a sample and decide nothing but the size of tasks."""
    share = min(1.0, SAMPLED * (ranges + 100) / rows)
    stride = int(size * share / (SAMPLED * ranges)) + 1  # about one run for each so many bytes

    def some_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter = WordCutter(SPACES, BREAKS)
        for batch in batches:
            for lang, texts in _by_language(batch):
                states = Automaton.of_texts(texts, cutter)
                drawn = np.arange(stride // 2, len(states.weights), stride)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(drawn), pa.string()), states.phrases(drawn)], ["lang", "phrase"])

    sample = docs.sample(share, seed=1).mapInArrow(some_runs, "lang string, phrase string")
    drawn = sorted((lang.encode(), [word + b" " for word in phrase.encode().split(b" ")]) for lang, phrase in sample.collect())
    chosen = [drawn[len(drawn) * n // ranges] for n in range(1, ranges)] if drawn else []
    return [(lang.decode(), words) for lang, words in chosen]


def count_runs(docs: DataFrame, min_count: int = MIN_COUNT, lang_col: str = "lang", text_col: str = "text", range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``(lang, phrase, size, uses)`` for every run of one to three words that
    a language has ``min_count`` times or more. A row of size 0 for each range
    and language adds up to the number of all its words.

    Null texts have no words; null languages count as ``und``."""
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit(UNKNOWN)).alias("lang"), F.col(text_col).alias("text"))
    total, rows = texts.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    ranges = (total or 0) // range_bytes + 1
    bounds = _range_bounds(texts, ranges, total, rows) if ranges > 1 else []

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter, own = WordCutter(SPACES, BREAKS), defaultdict(list)
        for lang, words in bounds:
            own[lang].append(words)
        for batch in batches:
            for lang, group in _by_language(batch):
                before = sum(other.encode() < lang.encode() for other, _ in bounds)
                parts = [(before + n, lang, *part) for n, *part in Automaton.of_texts(group, cutter).cut(own[lang])]
                if parts:
                    yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*parts, strict=True)], ["bucket", "lang", "depths", "words", "weights"])

    def unite(parts: pa.Table) -> pa.Table:
        found = []
        for lang in parts.column("lang").unique().to_pylist():
            own = parts.filter(pc.equal(parts.column("lang"), lang)).select(["depths", "words", "weights"])
            states = Automaton.union(list(zip(*(c.to_pylist() for c in own.columns), strict=True)))
            often, depths = np.flatnonzero(states.weights >= min_count), states.depths
            words = int(states.weights[depths == 1].sum())
            found.append(pa.table({
                "lang": pa.array([lang] * (len(often) + 1)),
                "phrase": pa.concat_arrays([pa.nulls(1, pa.string()), states.phrases(often)]),
                "size": pa.array(np.append(0, depths[often]), pa.int32()),
                "uses": pa.array(np.append(words, states.weights[often]), pa.int64()),
            }))
        return pa.concat_tables(found)

    return texts.mapInArrow(build, PART).groupBy("bucket").applyInArrow(unite, "lang string, phrase string, size int, uses long")


def mine_phrases(docs: DataFrame, top: int = 2000, min_count: int = MIN_COUNT, **names) -> DataFrame:
    """The ``top`` phrases of two or three words for each language: ``rank``,
    ``phrase``, its count ``a``, the counts ``l`` and ``r`` of its parts at the
    weakest cut, the language's words ``n``, and ``score``, a*a / (l*r) in
    millionths. A phrase that mostly stands inside a longer one is left out.

    Equal scores are ordered by count, then phrase. No words, no rows."""
    runs = stored(count_runs(docs, min_count, **names), "runs")
    counts = runs.where("size > 0")
    words = F.split("phrase", " ")
    cuts = counts.where("size > 1").select("lang", "phrase", F.col("uses").alias("a"), "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumn("first", F.array_join(F.slice(words, 1, F.col("k")), " ")).withColumn("rest", F.array_join(F.slice(words, F.col("k") + 1, F.col("size")), " "))
    for part, uses in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("uses").alias(uses)), ["lang", part])
    wide = [F.col(c).cast("decimal(15,0)") for c in ("a", "a", "l", "r")]
    cuts = stored(cuts.withColumn("above", F.lit(1_000_000).cast("decimal(7,0)") * wide[0] * wide[1]).withColumn("below", wide[2] * wide[3]).withColumn("score", F.expr("above div below")), "phrase-cuts")

    covered = [cuts.where((F.col("size") > 2) & (100 * F.col("a") >= COVERED_PERCENT * F.col(uses))).select("lang", F.col(part).alias("phrase")) for part, uses in (("first", "l"), ("rest", "r"))]
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    left = weakest.join(reduce(DataFrame.unionByName, covered).distinct(), ["lang", "phrase"], "left_anti")

    order = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = left.withColumn("share", F.pmod(F.hash("phrase"), F.lit(tasks)))  # a language's best are among the best of each share
    best = dealt.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    totals = runs.where("size = 0").groupBy("lang").agg(F.sum("uses").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def corpus_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of ``documents``, by language."""
    return mine_phrases(read_table(spark, folder, "documents"))
