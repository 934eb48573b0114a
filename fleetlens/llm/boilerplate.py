"""Line dedup across sites: lines that many sites share are boilerplate.

Each line is hashed, and a HyperLogLog sketch for each hash estimates on how
many distinct sites the line stands. Sketches merge by aggregation, so a line
that stands in a third of all documents still costs one small sketch for each
task. Lines whose estimate is near the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.catalog import read_table
from fleetlens.llm.storage import free_name, stored

MIN_SITES = 10
# Estimates within this share of the threshold are replaced by exact counts.
# It is over ten standard errors of a sketch with 2**12 registers.
NEAR = 0.2
DIGEST = ["line_a", "line_b"]


def _normal(line: Column) -> Column:
    """Case and white space do not tell two lines apart."""
    return F.lower(F.trim(F.regexp_replace(line, r"\s+", " ")))


def document_lines(docs: DataFrame, id_col: str, text_col: str, site_col: str) -> DataFrame:
    """One row for each line that is not blank: the document's id and text
    hash, its site, the line's number and a digest of 128 bits."""
    lines = docs.select(
        F.col(id_col).alias("doc"),
        F.xxhash64(text_col).alias("text_hash"),
        F.col(site_col).alias("site"),
        F.posexplode(F.split(text_col, "\n", -1)).alias("line_no", "line"),
    ).withColumn("line", _normal(F.col("line")))
    digests = {"line_a": F.xxhash64("line"), "line_b": F.xxhash64(F.lit(1), "line")}
    return lines.where("line != ''").withColumns(digests).drop("line")


def boilerplate_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Digests of the lines that stand on at least ``min_sites`` distinct
    sites, with the smallest document id that has them. Null is no site."""
    spread = stored(
        lines.groupBy(*DIGEST)
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site")).alias("sites"), F.min("doc").alias("first_doc"))
        .where(F.col("sites") >= min_sites * (1 - NEAR)),
        "line-spread",
    )
    near = spread.where(F.col("sites") < min_sites * (1 + NEAR))
    exact = lines.join(near.select(*DIGEST), DIGEST, "left_semi").groupBy(*DIGEST).agg(F.count_distinct("site").alias("exact_sites"))
    wide = spread.where(F.col("sites") >= min_sites * (1 + NEAR))
    return wide.drop("sites").unionByName(near.join(exact.where(F.col("exact_sites") >= min_sites), DIGEST).select(*DIGEST, "first_doc"))


def remove_boilerplate(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
    min_sites: int = MIN_SITES,
    removed_col: str | None = None,
) -> DataFrame:
    """The documents without the lines that at least ``min_sites`` sites share.

    The document with the smallest id that has such a line keeps it, so no
    text vanishes from the corpus, and the first of many copies stays whole.
    A document that loses lines keeps the others in order; one that loses all
    has an empty text. Null and empty texts, blank lines and texts without a
    shared line stay as they are. Rows that are equal in id and text are
    treated alike. ``removed_col`` names a column to add with the number of
    lines removed."""
    lines = document_lines(docs, id_col, text_col, site_col)
    shared = stored(boilerplate_lines(lines, min_sites), "shared-lines")
    cut = lines.join(shared, DIGEST).where(~F.col("doc").eqNullSafe(F.col("first_doc")))
    by_doc = cut.groupBy("doc", "text_hash").agg(F.collect_set("line_no").alias("cut_lines"))

    row, number = F.struct(*[docs[c] for c in docs.columns]), free_name(docs, "removed_lines")
    rows = docs.select(row.alias("row"), docs[id_col].alias("row_doc"), F.xxhash64(docs[text_col]).alias("row_hash"))
    joined = rows.join(by_doc, rows["row_doc"].eqNullSafe(by_doc["doc"]) & (rows["row_hash"] == by_doc["text_hash"]), "left")
    text = F.col("row")[text_col]
    kept = F.filter(F.split(text, "\n", -1), lambda _, n: ~F.array_contains("cut_lines", n))
    new_text = F.when(F.col("cut_lines").isNull(), text).otherwise(F.array_join(kept, "\n"))
    columns = [new_text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns]
    out = joined.select(*columns, F.coalesce(F.size("cut_lines"), F.lit(0)).alias(number))
    return out.withColumnRenamed(number, removed_col) if removed_col else out.drop(number)


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of ``documents`` with its text after the removal of lines
    shared by many sources, and the number of lines removed."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return remove_boilerplate(docs, removed_col="removed_lines")
