"""Ordered neighbours within a group, with one group holding most rows.

The rows are made up for the test: one hot vehicle with hundreds of entries
(several owners on some dates, some owners missing) and a few small ones.
The result must equal a brute-force ordering, whatever the number of range
pieces the hot group is cut into."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_as_sql, duck_over
from fleetlens.operators.sequences import with_neighbours
from fleetlens.plans import fleet


def _rows():
    rng = random.Random(7)
    base = dt.date(2015, 1, 1)
    rows = set()
    for i in range(600):
        owner = None if i % 37 == 0 else f"o{rng.randrange(50)}"
        rows.add(("HOT", base + dt.timedelta(days=rng.randrange(400)), owner))
    for v in range(5):
        for i in range(v + 1):
            rows.add((f"V{v}", base + dt.timedelta(days=3 * i), f"p{i}"))
    rows.add(("V9", base, None))
    # A group with no key is a group of its own.
    rows.add((None, base, "n1"))
    rows.add((None, base + dt.timedelta(days=1), None))
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1], (r[2] is not None, r[2] or "")))


def _expected(rows):
    out = []
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for key, group in by_key.items():
        for i, (k, d, o) in enumerate(group):
            prev = group[i - 1][2] if i > 0 else None
            nxt = group[i + 1][1] if i + 1 < len(group) else None
            out.append((k, d, o, i + 1, prev, nxt))
    return sorted(out, key=lambda r: (r[0] is not None, r[0] or "", r[3]))


@pytest.mark.parametrize("pieces", [1, 3, 16, 64])
def test_matches_brute_force(spark, pieces):
    rows = _rows()
    df = spark.createDataFrame(rows, "vin_key string, sale_date date, owner_id string")
    got = with_neighbours(df, "vin_key", ["sale_date", "owner_id"], "owner_id", "sale_date", pieces)
    result = sorted(
        (tuple(r) for r in got.select(
            "vin_key", "sale_date", "owner_id", "seq", "previous_owner_id", "next_sale_date"
        ).collect()),
        key=lambda r: (r[0] is not None, r[0] or "", r[3]),
    )
    assert result == _expected(rows)


def _neighbours(spark, rows, pieces):
    df = spark.createDataFrame(rows, "vin_key string, sale_date date, owner_id string")
    found = with_neighbours(df, "vin_key", ["sale_date", "owner_id"], "owner_id", "sale_date", pieces)
    return found.select("vin_key", "sale_date", "owner_id", "seq", "previous_owner_id", "next_sale_date")


def test_only_groups_cut_by_a_piece_are_joined(spark):
    """Numbered rows stay where they are, however large the table."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = _neighbours(spark, _rows(), 16)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
        assert {tuple(r) for r in found.collect()} == set(_expected(_rows()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("key", [None, "", "V"])
def test_one_group_over_all_pieces(spark, key):
    base = dt.date(2020, 1, 1)
    rows = [(key, base + dt.timedelta(days=i // 2), f"o{i}" if i % 2 else None) for i in range(80)]
    assert {tuple(r) for r in _neighbours(spark, rows, 8).collect()} == set(_expected(rows))


def test_no_rows(spark):
    assert _neighbours(spark, [], 8).collect() == []


def test_hot_group_is_split(spark):
    df = spark.createDataFrame(_rows(), "vin_key string, sale_date date, owner_id string")
    pieces = (
        df.repartitionByRange(16, F.col("vin_key"), F.col("sale_date"), F.col("owner_id").asc_nulls_first())
        .where(F.col("vin_key") == "HOT")
        .select(F.spark_partition_id().alias("p"))
        .distinct()
        .count()
    )
    assert pieces > 4


@pytest.mark.parametrize("pieces", [2, 9])
def test_history_job_with_many_pieces(spark, odd_folder, pieces):
    assert_same_as_sql(
        fleet.vin_ownership_history(spark, odd_folder, pieces=pieces),
        duck_over(odd_folder),
        fleet.VIN_OWNERSHIP_HISTORY_SQL,
    )
