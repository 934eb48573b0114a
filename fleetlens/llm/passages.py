"""Substring dedup by hashing units of text.

Texts are cut at line ends and sentence ends. A unit is a sentence with enough
words, or the shortest run of adjacent sentences that has enough together. Each
unit is normalised and hashed, the digests are grouped over the whole corpus,
and only the earliest occurrence of a repeated unit stays. The others are
reported, or removed, by their offsets in the original text.

Every sentence gives the shortest run that starts with it and the shortest one
that ends with it. Together these cover each repeated line, and each repeated
passage of whole sentences, to its last sentence. A repeated part of a sentence
is not found.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.catalog import read_table
from fleetlens.llm.storage import stored

# Shorter passages recur in unrelated texts and are left alone.
MIN_WORDS = 8
SENTENCE = re.compile(r"[^.!?\n]+[.!?]*")
# Units sent to Spark at a time.
ROWS = 50_000
DIGEST = ["unit_a", "unit_b"]
# Units with more than this part of all repeats are common: fewer than so many.
MOST_COMMON = 1_000
# Groups that the copies of a common unit are dealt to.
SHARES = 64


def shortest_runs(text: str, min_words: int = MIN_WORDS) -> list[tuple[int, int]]:
    """Start and stop of each run of sentences that has ``min_words`` words, but
    not without its first sentence or not without its last one."""
    starts, stops, before, opened = [], [], [0], []
    for unit in SENTENCE.finditer(text):
        words, start = len(unit[0].split()), unit.start()
        if words:
            # The rest of a word that was cut, as in 3.14, is no further word.
            rest = start > 0 and not text[start - 1].isspace() and not text[start].isspace()
            starts.append(start)
            stops.append(unit.end())
            opened.append(before[-1] - rest)
            before.append(before[-1] + words - rest)
    runs = set()
    for n in range(len(starts)):
        last = bisect_left(before, opened[n] + min_words, n + 1) - 1
        if last < len(starts):
            runs.add((starts[n], stops[last]))
        first = bisect_right(opened, before[n + 1] - min_words, 0, n + 1) - 1
        if first >= 0:
            runs.add((starts[first], stops[n]))
    return sorted(runs)


def text_units(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """One row for each unit of at least ``min_words`` words: document id, text
    hash, ``start`` and ``stop`` in code points, and a digest of 128 bits that
    ignores case and white space."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[], [], [], [], [], []]
            for doc, text_hash, value in zip(batch[0].to_pylist(), batch[1].to_pylist(), batch[2], strict=True):
                text = value.as_py() or ""
                for start, stop in shortest_runs(text, min_words):
                    words = " ".join(text[start:stop].lower().split())
                    high, low = divmod(xxhash.xxh3_128_intdigest(words.encode("utf-8", "surrogatepass")), 2**64)
                    for column, item in zip(columns, (doc, text_hash, start, stop, high - 2**63, low - 2**63), strict=True):
                        column.append(item)
                if len(columns[0]) >= ROWS:
                    yield table(columns)
                    columns = [[], [], [], [], [], []]
            yield table(columns)

    def table(columns: list[list]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc", "text_hash", "start", "stop", *DIGEST])

    texts = docs.select(F.col(id_col).cast("long"), F.xxhash64(text_col), text_col)
    return texts.mapInArrow(cut, "doc long, text_hash long, start long, stop long, unit_a long, unit_b long")


def later_occurrences(units: DataFrame) -> DataFrame:
    """The units that repeat an earlier one, which is in the column ``first``.

    Occurrences rank by document id, null last, then by text hash and offset.
    One that overlaps the first is none of its own."""
    rank = F.struct(F.col("doc").isNull().alias("unnamed"), "doc", "text_hash", "start", "stop")
    first = stored(units.groupBy(*DIGEST).agg(F.min(rank).alias("first"), F.count("*").alias("times")).where("times > 1"), "repeated-units")
    # All copies of a common unit would meet in one task. They are dealt to
    # shares, and each share gets the first occurrence for itself.
    is_common = F.col("times") > (first.agg(F.sum("times")).first()[0] or 0) / MOST_COMMON
    common = first.where(is_common).select(*DIGEST, F.lit(True).alias("common"))
    share = F.when(F.col("common"), F.pmod(F.xxhash64("doc", "text_hash", "start"), F.lit(SHARES))).otherwise(F.lit(0).cast("long"))
    shares = F.when(is_common, F.sequence(F.lit(0).cast("long"), F.lit(SHARES - 1).cast("long"))).otherwise(F.array(F.lit(0).cast("long")))
    dealt = units.join(F.broadcast(common), DIGEST, "left").withColumn("share", share).drop("common")
    same_text = F.col("doc").eqNullSafe(F.col("first.doc")) & (F.col("text_hash") == F.col("first.text_hash"))
    again = dealt.join(first.select(*DIGEST, "first", F.explode(shares).alias("share")), [*DIGEST, "share"]).drop("share")
    return again.where(~same_text | (F.col("start") >= F.col("first.stop")))


def repeated_units(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """One row for each unit that repeats an earlier one: document id, ``start``
    and ``stop`` in code points, and ``first_doc`` and ``first_start`` of the
    occurrence that stays.

    Units can overlap. Null and empty texts have no units. Rows equal in id and
    text tie: their units at the same offset all stay. An empty table gives an
    empty result."""
    again = later_occurrences(text_units(docs, id_col, text_col, min_words))
    return again.select(
        F.col("doc").alias(id_col), "start", "stop", F.col("first.doc").alias("first_doc"), F.col("first.start").alias("first_start")
    )


def without_ranges(text: Column, starts: Column, stops: Column) -> Column:
    """``text`` without the given ranges, which come sorted, and ``start`` and
    ``stop`` of what was cut, with ranges joined that touch or overlap."""

    @F.pandas_udf("text string, start array<long>, stop array<long>")
    def cut_out(columns: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, *bounds in columns:
            rows = []
            for text, *ranges in zip(texts, *bounds, strict=True):
                if text is None:
                    rows.append((None, None, None))
                    continue
                cut: list[list[int]] = []
                for start, stop in zip(*(r.tolist() for r in ranges), strict=True):
                    if cut and start <= cut[-1][1]:
                        cut[-1][1] = max(cut[-1][1], stop)
                    else:
                        cut.append([start, stop])
                begins, ends = [c[0] for c in cut], [c[1] for c in cut]
                left = "".join(text[i:j] for i, j in zip([0, *ends], [*begins, len(text)], strict=True))
                rows.append((left, begins, ends))
            yield pd.DataFrame(rows, columns=["text", "start", "stop"])

    return cut_out(text, starts, stops)


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS, removed_col: str = "removed"
) -> DataFrame:
    """The documents without the passages that repeat an earlier one.

    ``removed_col`` is added, or replaced: ``start`` and ``stop`` in code points
    of the original text for each range that was cut out, in order. All else of
    the text stays, line ends too, so a text that is a copy can end up empty.
    No row is dropped. Null texts stay null. Rows equal in id and text are
    treated alike."""
    again = later_occurrences(text_units(docs, id_col, text_col, min_words))
    by_text = again.groupBy("doc", "text_hash").agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("cuts"))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[id_col].cast("long").alias("row_doc"), F.xxhash64(docs[text_col]).alias("row_hash"))
    joined = rows.join(by_text, rows["row_doc"].eqNullSafe(by_text["doc"]) & (rows["row_hash"] == by_text["text_hash"]), "left")
    text = F.col("row")[text_col]
    # Texts that stay whole are not sent to Python.
    found = joined.select("row", "cuts", without_ranges(F.when(F.col("cuts").isNotNull(), text), F.col("cuts.start"), F.col("cuts.stop")).alias("found"))
    ranges = F.coalesce(F.arrays_zip("found.start", "found.stop"), F.array()).cast("array<struct<start:bigint,stop:bigint>>")
    left = F.when(F.col("cuts").isNull(), text).otherwise(F.col("found.text"))
    kept = [left.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns if c.lower() != removed_col.lower()]
    return found.select(*kept, ranges.alias(removed_col))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of ``documents`` with its text after the removal of passages
    that repeat an earlier one, and the ranges removed."""
    return remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
