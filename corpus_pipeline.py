"""From raw documents to token ids, in five stages.

Each stage takes all documents that the stage before it kept. Its result is
written to the shared folder and read again, so a stage never repeats the work
of an earlier one, whatever executors are lost.

Every stage takes nulls in any column, empty tables and columns of any other
name, which it passes on. Repeated rows stay repeated until near duplicates are
removed, where one row of each group stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.catalog import read_table
from fleetlens.llm import boilerplate, bpe, language, mixing, simhash
from fleetlens.llm.storage import free_name, stored


def identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is certain, with ``lang`` set to it."""
    return language.keep_identified(docs)


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many sources share. A document that
    consists of such lines alone is dropped; ``n_chars`` follows the text."""
    removed = free_name(docs, "removed_lines")
    cut = boilerplate.remove_boilerplate(docs, removed_col=removed)
    left = cut.where((F.col(removed) == 0) | (F.length(F.trim(F.regexp_replace("text", r"\s+", " "))) > 0))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each_group(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mix_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids, and the number of them."""
    encoded = bpe.encode_documents(docs).withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))
    return encoded.select("doc_id", "lang", "source", "n_tokens", "token_ids")


STAGES = [
    ("language", identified_languages),
    ("boilerplate", without_boilerplate),
    ("near-duplicates", without_near_duplicates),
    ("mix", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
