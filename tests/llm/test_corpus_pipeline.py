"""Every stage of the corpus pipeline with odd rows, which are made up here."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, removed_lines string, row int, block long, copies string, seed int"
WORDS = "wind river stone lamp quiet morning bridge paper north garden copper signal the of and to".split()


@pytest.fixture(scope="module")
def docs(spark):
    pick = random.Random(5)
    texts = [" ".join(pick.choices(WORDS, k=pick.randint(20, 90))) + f".\nAll rights reserved {n % 2}" for n in range(60)]
    rows = [(n, text, "en", f"site{n % 15}", len(text)) for n, text in enumerate(texts)]
    rows += [rows[3], rows[3], (100, texts[4], "en", None, None), (101, None, None, None, None), (None, texts[5], None, "site1", 5), (102, "", "en", "a", 0), (103, " \n\n", "en", "a", 3)]
    rows += [(104, " ".join(pick.choices(WORDS, k=60_000)), "en", "site2", 1)]
    return spark.createDataFrame([(*r, "x", 1, 2, None, 3) for r in rows], SCHEMA).repartition(3)


def test_stages_keep_the_columns_and_take_odd_rows(spark, docs):
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, kept, "")
        assert found.columns == docs.columns, name
        assert 0 < found.count() <= 3 * kept.count(), name
        assert found.where(F.col("removed_lines") != "x").isEmpty(), name
        assert stage(spark, docs.limit(0), "").count() == 0, name
        kept = spark.createDataFrame(found.collect(), docs.schema)
    tokens = corpus_pipeline.STAGES[-1][1](spark, kept, "")
    assert tokens.count() == kept.count() and tokens.where("n_tokens > 0").count() > 0


def test_near_duplicates_lose_all_rows_but_one(spark, docs):
    stage = dict(corpus_pipeline.STAGES)["near-duplicates"]
    found = [r.doc_id for r in stage(spark, docs, "").collect()]
    assert found.count(3) == 1 and not {100, None} & set(found) and {4, 5} <= set(found)
