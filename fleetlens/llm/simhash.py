"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's fingerprint is the bitwise majority over the hashes of its word
shingles. Two documents are linked if their fingerprints differ in a few bits.

Candidates come from a covering family of bit masks. Each fingerprint bit is
given a vector of ``radius + 1`` binary digits, and each non-zero vector ``v``
gives one mask: the bits whose vector has an odd inner product with ``v``. The
vectors of ``radius`` differing bits never span the whole space, so some ``v``
is orthogonal to all of them, and under its mask the two fingerprints are
equal. Hence every pair within the radius meets in some table, with no chance
of a miss.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.catalog import read_table
from fleetlens.llm.components import connected_components
from fleetlens.llm.storage import free_name, stored

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
# Shingles whose bits are counted at a time, so that a very long text needs no
# more memory than a short one.
SHINGLES_AT_ONCE = 65_536
# A bucket with more fingerprints than this is split by a second set of masks.
MAX_BUCKET = 20_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text as an unsigned 64-bit number.

    A-Z are lower-cased and words are separated by ASCII white space. A text
    with fewer words than a shingle has one shingle, and a text with no word
    (or null) has fingerprint zero. A bit is set if more than half of the
    shingles' hashes have it, repeated shingles counted each time."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    starts, ends = starts[: len(words) - last].tolist(), ends[last:].tolist()
    counts = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        spans = zip(starts[at : at + SHINGLES_AT_ONCE], ends[at : at + SHINGLES_AT_ONCE], strict=True)
        hashes = np.array([digest(joined[i:j], HASH_SEED) for i, j in spans], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(starts), bitorder="little").view("<u8")[0])


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column, as the signed long with the same bits."""

    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(np.array([fingerprint(t, shingle_words) for t in batch], "u8").view("i8"))

    return of(text)


def covering_masks(radius: int, bits: list[int]) -> list[int]:
    """Masks over the given bit positions such that any two numbers that
    differ in at most ``radius`` of them are equal under at least one mask."""
    size = 2 ** (radius + 1)
    return [sum(1 << bit for n, bit in enumerate(bits) if (n % size & v).bit_count() % 2) for v in range(1, size)]


def _signed(value: int) -> int:
    return value - 2**BITS if value >= 2 ** (BITS - 1) else value


def _buckets(prints: DataFrame, masks: list[int], *keep: str) -> DataFrame:
    """One row for each fingerprint and mask: the mask's number and the masked bits."""
    tables = F.array(*[F.struct(F.lit(n).alias("mask"), F.col("print").bitwiseAND(F.lit(_signed(m))).alias("masked")) for n, m in enumerate(masks)])
    return prints.select("print", *keep, F.explode(tables).alias("t")).select("print", *keep, "t.mask", "t.masked")


def _linked_in_bucket(prints: np.ndarray, radius: int) -> tuple[list, list]:
    """Edges that join each fingerprint of a bucket to the first one of its
    component there. Each fingerprint is compared once with those not reached
    yet, so a dense group takes few comparisons and yields no pairs."""
    left, a, b = prints, [], []
    while len(left) > 1:
        root, front, left = left[0], [left[0]], left[1:]
        while front and len(left):
            near = np.bitwise_count(left ^ front.pop()) <= radius
            if near.any():
                found = left[near]
                left = left[~near]
                front.extend(found)
                a.extend([root] * len(found))
                b.extend(found)
    return a, b


def _links(buckets: DataFrame, keys: list[str], radius: int) -> DataFrame:
    """Edges between the fingerprints that share a bucket and lie within the radius."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype("i8") for c in [*keys, "print"]])
            rest = table if rest is None else np.concatenate([rest, table], axis=1)
            cut = np.flatnonzero((rest[:-1, 1:] != rest[:-1, :-1]).any(0)) + 1
            if len(cut):  # the last bucket may go on in the next batch
                yield edges(rest[:, : cut[-1]])
                rest = rest[:, cut[-1] :]
        if rest is not None:
            yield edges(rest)

    def edges(table: np.ndarray) -> pa.RecordBatch:
        starts = np.concatenate([[0], np.flatnonzero((table[:-1, 1:] != table[:-1, :-1]).any(0)) + 1, [table.shape[1]]])
        several = np.flatnonzero(np.diff(starts) > 1)
        a, b = [], []
        for n in several:
            x, y = _linked_in_bucket(table[-1, starts[n] : starts[n + 1]].view("u8"), radius)
            a += x
            b += y
        return pa.RecordBatch.from_arrays([pa.array(np.array(x, "u8").view("i8")) for x in (a, b)], ["a", "b"])

    return buckets.repartition(*keys).sortWithinPartitions(*keys).select(*keys, "print").mapInArrow(compare, "a long, b long")


def link_fingerprints(prints: DataFrame, radius: int = MAX_DISTANCE) -> DataFrame:
    """Edges ``(a, b)`` that connect the distinct fingerprints in column
    ``print`` exactly as the links of at most ``radius`` bits do. A bucket
    yields a spanning forest of its links, never all pairs.

    Buckets above ``MAX_BUCKET`` are split by covering masks over the bits that
    their first mask leaves open. With both masks fixed about 16 bits are open,
    so a bucket has a fixed largest size however many documents there are."""
    masks = covering_masks(radius, list(range(BITS)))
    buckets = _buckets(prints, masks)
    keys = ["mask", "masked"]
    hot = stored(buckets.groupBy(*keys).count().where(F.col("count") > MAX_BUCKET).select(*keys), "full-buckets")
    found = hot.select("mask").distinct().collect()
    if not found:
        return _links(buckets, keys, radius)
    edges = _links(buckets.join(hot, keys, "left_anti"), keys, radius)
    for (n,) in found:  # at most one pass for each mask
        open_bits = [bit for bit in range(BITS) if not masks[n] >> bit & 1]
        members = buckets.where(F.col("mask") == n).join(hot, keys, "left_semi").select("print", F.col("masked").alias("outer"))
        split = _buckets(members, covering_masks(radius, open_bits), "outer")
        edges = edges.unionByName(_links(split, ["outer", "mask", "masked"], radius))
    return edges


def _grouped(prints: DataFrame, radius: int) -> DataFrame:
    """``prints`` (``id``, ``print`` and others) with ``component``, a number of
    the row's group, and ``component_id``, the group's smallest id."""
    nodes = prints.groupBy("print").agg(F.min("id").alias("first_id"))
    parts = connected_components(link_fingerprints(nodes.select("print"), radius), "a", "b")
    classes = nodes.join(parts, nodes["print"] == parts["node"], "left").select(
        nodes["print"], "first_id", F.coalesce("component", nodes["print"]).alias("component")
    )
    least = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(classes.join(least, "component").select("print", "component", "component_id"), "print")


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_DISTANCE,
) -> DataFrame:
    """One row for each document: its id, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest id that links reach from it.

    Null and empty texts have fingerprint zero and are linked like any others.
    Repeated rows stay repeated. A null id is never the smallest one; a group
    of nothing but null ids has a null component. An empty table gives an
    empty result."""
    prints = stored(docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col), shingle_words).alias("print")), "fingerprints")
    return _grouped(prints, radius).select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest id.

    All columns stay. A row is told by its id and its text, so rows that share
    an id but not a group are decided apart. A null id comes last in its group,
    and exact repeats of a kept row are reduced to one."""
    id_hash, text_hash = free_name(docs, "id_hash"), free_name(docs, "text_hash")
    keys = {id_hash: F.xxhash64(docs[id_col]), text_hash: F.xxhash64(docs[text_col])}
    prints = docs.select(docs[id_col].alias("id"), simhash(docs[text_col]).alias("print"), *[key.alias(f"key_{n}") for n, key in enumerate(keys.values())])
    order = F.struct(F.col("id").isNull().alias("unnamed"), "id", "key_0", "key_1")
    first = _grouped(stored(prints, "fingerprints"), MAX_DISTANCE).groupBy("component").agg(F.min(order).alias("first"))
    kept = first.select(F.col("first.key_0").alias(id_hash), F.col("first.key_1").alias(text_hash))
    return docs.withColumns(keys).join(kept, [*keys], "left_semi").dropDuplicates([*keys]).select(*docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every row of ``documents``."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
