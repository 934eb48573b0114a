"""Language identification by fusing evidence with Bayes' rule.

The text's likelihood under a byte-trigram model of each language is combined
with what else is known of a document: the language that its markup declares,
its address suffix and its host. How far these can be trusted is learned from
the corpus: a grouped aggregation counts, for each host and declaration, the
languages that the texts alone suggest. A host's counts are smoothed towards
those of its suffix, and a suffix's towards those of the corpus, so a host with
few documents borrows from its surroundings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.catalog import read_table
from fleetlens.llm.storage import free_name, give_back_memory, stored
from fleetlens.operators.broadcast import checked_broadcast

# Labelled documents of each language that the trigram model is fitted on, about.
SAMPLE_ROWS = 4_000
GRAM_BITS = 15
# Neighbouring trigrams share bytes, so each counts as less than a full piece of evidence.
TEXT_WEIGHT = 0.3
# Strength of the smoothing, in documents.
SMOOTHING = 20.0
# The least posterior probability with which a document is accepted.
MIN_CONFIDENCE = 0.6
BYTES_AT_ONCE = 1 << 21


def _grams(data: np.ndarray) -> np.ndarray:
    """A bucket for each byte trigram."""
    wide = data.astype("u4")
    mixed = (wide[:-2] << np.uint32(16) | wide[1:-1] << np.uint32(8) | wide[2:]) * np.uint32(2654435761)
    return mixed >> np.uint32(32 - GRAM_BITS)


def fit_trigrams(labelled: DataFrame, text_col: str, language_col: str, rows: int = SAMPLE_ROWS) -> dict[str, np.ndarray]:
    """Log probabilities of the trigram buckets for each language, from about
    ``rows`` labelled documents of each, or all if it has fewer. They are chosen
    by a hash of their text, the least one always, so no language is left out."""
    known = labelled.where(F.col(language_col).isNotNull() & (F.length(text_col) > 0)).select(F.col(language_col).alias("language"), F.col(text_col).alias("text"))
    draw = F.shiftrightunsigned(F.xxhash64("text"), 11) * F.lit(2.0**-53)
    found = known.groupBy("language").agg(F.count("*").alias("documents"), F.min(draw).alias("least")).collect()  # one row a language
    if not found:
        return {}
    shares = F.create_map(*[F.lit(x) for r in found for x in (r.language, max(r.least, rows / r.documents))])
    sample = known.where(draw <= shares[F.col("language")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data = np.frombuffer(text.lower().encode("utf-8", "surrogatepass"), "u1")
                for at in range(0, max(0, len(data) - 2), BYTES_AT_ONCE):
                    found = np.bincount(_grams(data[at : at + BYTES_AT_ONCE + 2]), minlength=1 << GRAM_BITS)
                    counts[language] = counts.get(language, 0) + found
        if counts:
            yield pa.RecordBatch.from_pydict({"language": list(counts), "counts": [c.astype("<i8").tobytes() for c in counts.values()]})

    totals: dict[str, np.ndarray] = {}
    for language, counts in sample.repartition(4).mapInArrow(count, "language string, counts binary").collect():  # four rows a language
        totals[language] = totals.get(language, 0) + np.frombuffer(counts, "<i8")
    return {k: np.log((totals[k] + 0.1) / (totals[k] + 0.1).sum()).astype("f4") for k in sorted(totals)}


def text_evidence(text: Column, model: dict[str, np.ndarray]) -> Column:
    """Log likelihood of a text under each language, in the model's order,
    shifted so that the probabilities add up to 1. Null and texts of fewer than
    three bytes speak for no language."""

    @F.pandas_udf("array<double>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tables = list(model.values())
        for texts in batches:
            sums = np.zeros((len(texts), len(tables)))
            for n, text in enumerate(texts):
                data = np.frombuffer((text or "").lower().encode("utf-8", "surrogatepass"), "u1")
                for at in range(0, max(0, len(data) - 2), BYTES_AT_ONCE):
                    grams = _grams(data[at : at + BYTES_AT_ONCE + 2])
                    sums[n] += [table[grams].sum(dtype="f8") for table in tables]
            sums = (sums - sums.max(1, keepdims=True)) * TEXT_WEIGHT
            yield pd.Series(list(sums - np.log(np.exp(sums).sum(1, keepdims=True))))
        give_back_memory()

    return score(text)


def _group_evidence(scored: DataFrame, languages: int) -> DataFrame:
    """One row for each declaration, suffix and host, with the evidence that
    they give for each language, as an array of log probabilities."""
    counted = [F.sum(F.exp(F.col("text_evidence")[n])).alias(f"n{n}") for n in range(languages)]
    groups = stored(scored.groupBy("declared", "suffix", "host").agg(*counted), "language-groups")

    def smoothed(counts: DataFrame, prior: str, name: str) -> DataFrame:
        total = sum(F.col(f"n{n}") for n in range(languages))
        probabilities = [(F.col(f"n{n}") + SMOOTHING * F.col(prior)[n]) / (total + SMOOTHING) for n in range(languages)]
        return counts.withColumn(name, F.array(*probabilities)).drop(*(f"n{n}" for n in range(languages)))

    def totals(*keys: str) -> DataFrame:
        return groups.groupBy(*keys).agg(*[F.sum(f"n{n}").alias(f"n{n}") for n in range(languages)])

    even = F.array(*[F.lit(1.0 / languages)] * languages)
    corpus = smoothed(totals().withColumn("even", even), "even", "by_corpus").drop("even")
    suffixes = smoothed(totals("suffix").crossJoin(F.broadcast(corpus)), "by_corpus", "by_suffix")  # one row of the corpus
    named = suffixes.select(F.col("suffix").alias("_suffix"), "by_suffix")
    hosts = totals("suffix", "host")
    hosts = smoothed(hosts.join(named, F.col("suffix").eqNullSafe(F.col("_suffix"))).drop("_suffix"), "by_suffix", "by_host")
    declared = smoothed(totals("declared").crossJoin(F.broadcast(corpus)), "by_corpus", "by_declared").select(F.col("declared").alias("_declared"), "by_declared", "by_corpus")
    hosts = hosts.select(F.col("suffix").alias("_suffix"), F.col("host").alias("_host"), "by_host")
    joined = (
        groups.select("declared", "suffix", "host")
        .join(hosts, F.col("suffix").eqNullSafe(F.col("_suffix")) & F.col("host").eqNullSafe(F.col("_host")))
        .join(declared, F.col("declared").eqNullSafe(F.col("_declared")))
    )
    # A declaration counts by how much it changes the odds; its absence changes nothing.
    declares = F.when(F.col("declared").isNull(), 0.0)
    evidence = [F.log(F.col("by_host")[n]) + declares.otherwise(F.log(F.col("by_declared")[n] / F.col("by_corpus")[n])) for n in range(languages)]
    return joined.select("declared", "suffix", "host", F.array(*evidence).alias("group_evidence"))


def identify(
    docs: DataFrame,
    model: dict[str, np.ndarray],
    text: Column,
    declared: Column | None = None,
    suffix: Column | None = None,
    host: Column | None = None,
    language_col: str = "language",
    confidence_col: str = "confidence",
) -> DataFrame:
    """Add each document's most probable language and its posterior probability.

    Evidence that is missing (null, or not given) leaves the rest to decide; a
    document without text is judged by its host and declaration. Ties go to the
    language that comes first by name. With a model of no language both columns
    are null. No row is dropped, and an empty table stays empty."""
    if not model:
        return docs.withColumns({language_col: F.lit(None).cast("string"), confidence_col: F.lit(None).cast("double")})
    nothing = F.lit(None).cast("string")
    scored = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"),
        *[(nothing if c is None else c).alias(n) for c, n in ((declared, "declared"), (suffix, "suffix"), (host, "host"))],
        text_evidence(text, model).alias("text_evidence"),
    )
    languages = list(model)
    groups = checked_broadcast(stored(_group_evidence(scored, len(languages)), "language-evidence"))
    keys = ("declared", "suffix", "host")
    named = groups.select(*[F.col(k).alias(f"_{k}") for k in keys], "group_evidence")
    match = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    joint = F.zip_with("text_evidence", "group_evidence", lambda a, b: a + b)
    fused = scored.join(named, match).select("row", joint.alias("joint")).withColumn("best", F.array_max("joint"))
    total = F.aggregate("joint", F.lit(0.0), lambda sum_, x: sum_ + F.exp(x - F.col("best")))
    best = F.element_at(F.array(*map(F.lit, languages)), F.array_position("joint", F.col("best")).cast("int"))
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in (language_col.lower(), confidence_col.lower())]
    return fused.select(*kept, best.alias(language_col), (1 / total).alias(confidence_col))


def keep_identified(docs: DataFrame, text_col: str = "text", language_col: str = "lang", host_col: str = "source") -> DataFrame:
    """The documents whose language is certain enough, with ``language_col``
    set to it. The labels in that column train the model. Documents that have
    no text, or whose language stays in doubt, are dropped; without any label
    nothing can be told, and all are."""
    confidence = free_name(docs, "confidence")
    model = fit_trigrams(docs, text_col, language_col)
    named = identify(docs, model, docs[text_col], host=docs[host_col], language_col=language_col, confidence_col=confidence)
    has_text = F.length(F.trim(text_col)) > 0
    return named.where(has_text & (F.col(confidence) >= MIN_CONFIDENCE)).select(*docs.columns)


def page_text(html: Column) -> Column:
    """The text of a web page without markup, scripts and styles."""
    bare = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;", " ")
    return F.trim(F.regexp_replace(bare, r"\s+", " "))


def corpus_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every row of ``documents`` and ``pages``.

    Documents have their source as host; pages add the declared language and
    the address suffix. ``accepted`` tells whether the language is certain."""
    docs, pages = read_table(spark, folder, "documents"), read_table(spark, folder, "pages")
    model = fit_trigrams(docs, "text", "lang")
    address = F.lower(F.try_parse_url("url", F.lit("HOST")))
    declared = F.lower(F.regexp_extract("html", r"(?i)<html[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})", 1))
    nothing, number = F.lit(None).cast("string"), F.lit(None).cast("long")
    corpus = docs.select("doc_id", number.alias("page_id"), "text", nothing.alias("declared"), nothing.alias("suffix"), F.col("source").alias("host")).unionByName(
        pages.select(number.alias("doc_id"), "page_id", page_text(F.col("html")).alias("text"), F.when(declared != "", declared).alias("declared"), F.substring_index(address, ".", -1).alias("suffix"), address.alias("host"))
    )
    named = identify(corpus, model, corpus["text"], corpus["declared"], corpus["suffix"], corpus["host"])
    accepted = (F.length(F.trim("text")) > 0) & (F.col("confidence") >= MIN_CONFIDENCE)
    return named.select("doc_id", "page_id", "language", "confidence", F.coalesce(accepted, F.lit(False)).alias("accepted"))
