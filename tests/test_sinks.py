"""Snapshots, slices, idempotent appends and versioned state."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fleetlens.sources import sinks

RUN = dt.datetime(2027, 1, 8, 1, 0)


def _folder() -> str:
    return tempfile.mkdtemp(prefix="fleetlens-sink-")


def test_publishing_twice_leaves_one_snapshot(spark):
    target = os.path.join(_folder(), "report")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "n int, s string")
    sinks.publish_snapshot(df, target, RUN, "D1")
    sinks.publish_snapshot(df, target, RUN, "D1")
    out = sinks.read_published(spark, target)
    assert out.columns == ["id", "create_time", "n", "s", "depart_id"]
    assert out.count() == 2
    assert out.select("id").distinct().count() == 2
    assert {r["create_time"] for r in out.collect()} == {RUN}


def test_empty_result_clears_the_snapshot(spark):
    target = os.path.join(_folder(), "report")
    sinks.publish_snapshot(spark.createDataFrame([(1,)], "n int"), target, RUN, "D1")
    sinks.publish_snapshot(spark.createDataFrame([], "n int"), target, RUN, "D1")
    assert sinks.read_published(spark, target).count() == 0


def test_replace_slice_keeps_other_slices(spark):
    root = os.path.join(_folder(), "totals")
    sinks.replace_slice(spark.createDataFrame([(5, 1)], "n long, type int"), root, "type", 1)
    sinks.replace_slice(spark.createDataFrame([(7, 2)], "n long, type int"), root, "type", 2)
    sinks.replace_slice(spark.createDataFrame([(9, 2)], "n long, type int"), root, "type", 2)
    rows = sorted((r["type"], r["n"]) for r in sinks.read_slices(spark, root).collect())
    assert rows == [(1, 5), (2, 9)]
    sinks.replace_slice(spark.createDataFrame([], "n long, type int"), root, "type", 2)
    rows = sorted((r["type"], r["n"]) for r in sinks.read_slices(spark, root).collect())
    assert rows == [(1, 5)]


def test_append_batch_is_idempotent(spark):
    root = os.path.join(_folder(), "log")
    df = spark.createDataFrame([(1,), (1,)], "n int")
    sinks.append_batch(df, root, 0)
    sinks.append_batch(df, root, 0)
    sinks.append_batch(df, root, 1)
    assert sinks.read_sliced(spark, root).count() == 4


def test_state_versions(spark):
    root = os.path.join(_folder(), "state")
    assert sinks.read_state(spark, root) is None
    sinks.write_state(spark.createDataFrame([(1,)], "n int"), root, 1)
    sinks.write_state(spark.createDataFrame([(2,)], "n int"), root, 2)
    assert sinks.state_versions(spark, root) == [1, 2]
    assert sinks.read_state(spark, root).first()["n"] == 2
    assert sinks.read_state(spark, root, before=2).first()["n"] == 1


def test_valid_and_rejects(spark):
    base = _folder()
    screened = spark.createDataFrame(
        [(1, [], True), (2, ["plate"], False)], "n int, reasons array<string>, valid boolean"
    )
    sinks.write_valid_and_rejects(screened, f"{base}/valid", f"{base}/rejects")
    assert sinks.read_published(spark, f"{base}/valid").columns == ["n"]
    rejects = sinks.read_published(spark, f"{base}/rejects").collect()
    assert [(r["n"], r["reasons"]) for r in rejects] == [(2, ["plate"])]



def test_a_failed_publication_leaves_the_old_table(spark):
    target = os.path.join(_folder(), "report")
    sinks.publish_snapshot(spark.createDataFrame([(1,)], "n int"), target, RUN, "D1")
    broken = spark.range(0, 100, 1, 4).select(F.when(F.col("id") == 99, F.raise_error(F.lit("made to fail"))).otherwise("x").alias("s"))
    for write in (lambda: sinks.publish_snapshot(broken, target, RUN, "D1"), lambda: sinks.replace_table(broken, target)):
        with pytest.raises(Exception, match="made to fail"):
            write()
        assert [r.n for r in sinks.read_published(spark, target).collect()] == [1]
    sinks.publish_snapshot(spark.createDataFrame([(2,)], "n int"), target, RUN, "D1")
    assert [r.n for r in sinks.read_published(spark, target).collect()] == [2]


def test_a_failed_slice_leaves_the_old_slice(spark):
    root = os.path.join(_folder(), "totals")
    for value in (1, 2):
        sinks.replace_slice(spark.createDataFrame([(value,)], "n long"), root, "type", value)
    with pytest.raises(Exception, match="made to fail"):
        sinks.replace_slice(spark.range(5).select(F.raise_error(F.lit("made to fail")).cast("long").alias("n")), root, "type", 2)
    assert sorted((r["type"], r["n"]) for r in sinks.read_slices(spark, root).collect()) == [(1, 1), (2, 2)]
