"""Mixing sources to target weights by repeating documents.

The words of every source are added up, and each source gets a target size
from its weight. The ratio of target to size is the source's repetition rate:
each of its documents is taken ``floor(rate)`` times, and once more with the
rate's fraction as probability. That last draw is a hash of the document, so a
rerun takes the same documents and no state is shared between tasks. A few large
documents can put one draw far off, so each source uses the seed, out of some
dozens, whose draw comes nearest to its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.catalog import read_table
from fleetlens.llm.storage import free_name, stored
from fleetlens.operators.broadcast import checked_broadcast

MAX_REPEATS = 3.0
SEED = 20_260
SEEDS = 64  # tried for each source


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to a table with one row for each source and its
    ``source_size`` and ``weight``.

    The sum of all sizes is shared by weight. A target stops at ``max_repeats``
    times its source's size, and the excess is shared among the others by
    weight until none is above its limit. Sources are taken in the order in
    which they reach their limits, so running sums give that end state at
    once. The windows hold one row for each source, never documents."""
    limit = F.col("source_size") * F.lit(float(max_repeats))
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    # What one unit of weight gets if exactly the sources before this one are at their limits.
    share = (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    ranked = sources.withColumns({"_limit": limit, "_share": share, "_place": F.row_number().over(order)})
    free = F.when(F.col("_limit") > F.col("_share") * F.col("weight"), F.struct("_place", "_share"))
    level = F.min(free).over(everything)["_share"]
    return ranked.withColumn("target", F.coalesce(F.least("_limit", level * F.col("weight")), F.col("_limit"))).drop("_limit", "_share", "_place")


def _copies(seed: Column, id_col: str, source_col: str, size_col: str) -> Column:
    """How often a document is taken, by its source's ``source_size`` and ``target``."""
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = F.shiftrightunsigned(F.xxhash64(seed, id_col, source_col, size_col), 11) * F.lit(2.0**-53)
    return F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")


def _with_source(docs: DataFrame, sources: DataFrame, source_col: str) -> DataFrame:
    named = checked_broadcast(sources.withColumnRenamed("source", "_mix_source"))
    return docs.join(named, docs[source_col].eqNullSafe(named["_mix_source"])).drop("_mix_source")


def with_seeds(targets: DataFrame, docs: DataFrame, id_col: str, source_col: str, size_col: str, seeds: int = SEEDS) -> DataFrame:
    """``source, source_size, target`` and the ``seed`` whose draw takes nearest
    to the target. Documents are reduced to one sum for each source and seed."""
    tried = _with_source(docs.select(id_col, source_col, size_col), targets.select("source", "source_size", "target"), source_col)
    tried = tried.withColumn("_seed", F.explode(F.sequence(F.lit(SEED), F.lit(SEED + seeds - 1))))
    taken = F.sum(F.col(size_col) * _copies(F.col("_seed"), id_col, source_col, size_col))
    sums = tried.groupBy(F.col(source_col).alias("source"), "source_size", "target", "_seed").agg(taken.alias("_taken"))
    nearest = F.min_by("_seed", F.struct(F.abs(F.col("_taken") - F.col("target")), "_seed"))
    return stored(sums.groupBy("source", "source_size", "target").agg(nearest.alias("seed")), "source-seeds")


def with_copies(docs: DataFrame, targets: DataFrame, id_col: str, source_col: str, size_col: str, copies_col: str) -> DataFrame:
    """Add ``source_size``, ``target`` and the number of copies to take of each document."""
    placed = _with_source(docs, targets.select("source", "source_size", "target", F.col("seed").alias("_mix_seed")), source_col)
    return placed.withColumn(copies_col, _copies(F.col("_mix_seed"), id_col, source_col, size_col)).drop("_mix_seed")


def rotating_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Weigh the sources by ``weights`` in turn, by code point, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def _sizes_by_source(docs: DataFrame, source_col: str, size_col: str) -> DataFrame:
    return stored(docs.groupBy(F.col(source_col).alias("source")).agg(F.sum(size_col).alias("source_size")), "source-sizes")


def mix_documents(docs: DataFrame, weights: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed corpus: the columns of ``docs``, each document as often as the
    mix takes it.

    ``weights`` has columns ``source`` and ``weight``; a source without a
    weight is left out. Without ``weights`` the sources weigh 1, 2, 3 in turn.
    Null is a source like any other, null and empty texts have size 0 and are
    taken like others of their source, unless the whole source has size 0: then
    nothing is taken of it. Rows that are equal in id, source and size are
    drawn alike. An empty table gives an empty mix."""
    size, copies = free_name(docs, "mix_size"), free_name(docs, "mix_copies")
    sized = docs.withColumn(size, word_count(F.col(text_col)))
    known = stored(sized.select(F.col(id_col).alias("_id"), F.col(source_col).alias("_source"), F.col(size).alias("_size")), "document-sizes")
    sources = _sizes_by_source(known, "_source", "_size")
    if weights is None:
        weighted = rotating_weights(sources)
    else:
        named = weights.select(F.col("source").alias("_weighted"), "weight")
        weighted = sources.join(named, sources["source"].eqNullSafe(named["_weighted"])).drop("_weighted")
    taken = with_copies(sized.select(F.struct(*[sized[c] for c in docs.columns]).alias("_row"), F.col(id_col).alias("_id"), F.col(source_col).alias("_source"), F.col(size).alias("_size")), with_seeds(source_targets(weighted), known, "_id", "_source", "_size"), "_id", "_source", "_size", copies)
    repeated = taken.select("_row", F.explode(F.array_repeat(F.lit(0), F.col(copies).cast("int"))))
    return repeated.select("_row.*")


def mixing_plan(spark: SparkSession, folder: str) -> DataFrame:
    """For every row of ``documents``: its size in words, its source's size and
    target, and the words that the mix takes of it, copies counted."""
    docs = read_table(spark, folder, "documents")
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    targets = with_seeds(source_targets(rotating_weights(_sizes_by_source(sized, "source", "size"))), sized, "doc_id", "source", "size")
    mixed = with_copies(sized, targets, "doc_id", "source", "size", "copies")
    return mixed.select("doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
