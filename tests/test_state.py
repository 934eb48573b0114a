"""States that are merged export by export equal a full recomputation."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from conftest import assert_same_as_sql, duck_over, rows_of
from fleetlens.catalog import SALE, Tables
from fleetlens.plans import audits, exports
from fleetlens.sources import sinks
from fleetlens.sources.state import BucketedState


@pytest.mark.parametrize("name", ["production", "sale"])
def test_merging_twice_changes_nothing(spark, odd_folder, name):
    job, sql = getattr(exports, f"{name}_state_merge"), getattr(exports, f"{name.upper()}_STATE_MERGE_SQL")
    con = duck_over(odd_folder)
    for _ in range(2):
        assert_same_as_sql(job(spark, odd_folder), con, sql)


def test_the_newest_version_decides_ties_field_by_field(spark):
    layout = ["note", "day", "updated_at", "report_status", "reported_at"]
    # Made up for the test: valid, damaged and missing timestamps.
    rows = [
        ("a", None, "2024-01-01 00:00:00", "0", "x"), ("z", None, "2023-01-01 00:00:00", "9", "z"),
        ("z", "d1", "2024-13-01 00:00:00", "0", None), ("a", "d1", None, "1", None), ("b", "d1", None, "1", None),
        ("c", "d2", "soon", "1", "x"), ("c", "d2", "sooner", "1", "x"), (None, "d2", "zzz", "1", "x"), (None, "d2", "zzz", None, "y"),
        (None, "d3", None, None, None), (None, "d3", None, None, None),
    ]
    found = exports.newest_version(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in layout)), ["day"], layout, layout)
    assert {tuple(r[c] for c in layout) for r in found.collect()} == {rows[0], rows[4], rows[6], rows[9]}
    assert found.count() == 4
    # Every field travels once to the task that compares it.
    assert found._jdf.queryExecution().analyzed().toString().count("note, note#") == 1


def test_a_merge_rewrites_only_touched_buckets(spark, tmp_path):
    def newest(rows):
        return rows.groupBy("k").agg(F.max("v").alias("v"))

    def rows(pairs):
        return spark.createDataFrame(list(pairs), "k long, v long")

    state = BucketedState(spark, str(tmp_path), ["k"], newest, buckets=8)
    assert state.read() is None
    state.merge(rows((k, 1) for k in range(100)))
    first = state.versions()
    assert len(first) == 8
    state.merge(rows([(5, 7), (5, 3), (6, 0)]))
    changed = {b for b, version in state.versions().items() if version != first[b]}
    assert 1 <= len(changed) <= 2
    state.merge(rows([]))
    state.merge(rows([(1000, 2)]))
    assert rows_of(state.read().select("k", "v")) == rows_of(rows([*((k, 7 if k == 5 else 1) for k in range(100)), (1000, 2)]))


def test_a_merge_moves_old_rows_once(spark, odd_folder, tmp_path, monkeypatch):
    plans, write = [], DataFrameWriter.parquet

    def noted(writer, path, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    state = exports.merged_state(spark, odd_folder, SALE, "veh_sale", ["vin_key", "sale_date"], root=str(tmp_path))
    assert "key_bucket" not in state.columns
    [merge] = [plan for plan in plans if "Union" in plan]
    assert merge.split("Union")[0].count("Exchange") == 1
    # New rows are sorted by their keys alone before they are moved.
    assert "Aggregate(key=[vin_key" in merge.split("Union")[1] and "Aggregate(key=[key_bucket" not in merge.split("Union")[1]
    # One file for each bucket that a merge writes.
    files = [os.path.dirname(name) for name in state.inputFiles()]
    assert len(files) == len(set(files)) > 1


def test_a_merge_keeps_one_row_for_missing_and_repeated_keys(spark, tmp_path):
    def newest(rows):
        return rows.groupBy(*[c for c in rows.columns if c != "v"]).agg(F.max("v").alias("v"))

    def rows(values):
        return spark.createDataFrame(values, "k string, day string, v long")

    state = BucketedState(spark, str(tmp_path), ["k", "day"], newest, buckets=4)
    state.merge(rows([("a", None, 1), ("a", None, 1), ("a", "d", None), (None, None, 3), ("", "", 1)]))
    state.merge(rows([("a", None, 2), ("a", None, 2), (None, None, 1), ("a", "d", None), ("", None, None)]))
    assert rows_of(state.read().select("k", "day", "v")) == rows_of(rows([("a", None, 2), ("a", "d", None), (None, None, 3), ("", "", 1), ("", None, None)]))


def test_a_failed_merge_leaves_the_state(spark, tmp_path):
    state = BucketedState(spark, str(tmp_path), ["k"], lambda rows: rows.groupBy("k").agg(F.max("v").alias("v")), buckets=4)
    state.merge(spark.createDataFrame([(1, 1), (2, 1)], "k long, v long"))
    broken = BucketedState(spark, str(tmp_path), ["k"], lambda rows: rows.withColumn("v", F.raise_error(F.lit("made to fail")).cast("long")), buckets=4)
    with pytest.raises(Exception, match="made to fail"):
        broken.merge(spark.createDataFrame([(1, 5)], "k long, v long"))
    assert {r.k: r.v for r in state.read().collect()} == {1: 1, 2: 1}


def test_screened_records_are_written_apart(spark, small_folder, tmp_path):
    found = audits.write_screened(spark, small_folder, str(tmp_path))
    tables = Tables(spark, small_folder)
    for name, whole, screened in (("sale", tables.sale, audits.sale_screening), ("production", tables.production, audits.production_screening)):
        valid, rejects = (sinks.read_published(spark, found[f"{name}_{part}"]) for part in ("valid", "rejects"))
        assert valid.count() == screened(spark, small_folder).where("valid").count()
        assert valid.count() + rejects.count() == whole.count()
        assert "reasons" not in valid.columns and rejects.where(F.size("reasons") == 0).count() == 0
