"""The month spine, share of year and the four growth cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetlens.operators.timeseries import month_label, monthly_trend
from fleetlens.plans.trends import series_trend


def test_golden_trend(spark):
    produced = [dt.date(2019, 1, 5)] * 2 + [dt.date(2019, 2, 1)] + [dt.date(2020, 1, 9)] * 3 + [dt.date(2020, 3, 3)]
    sold = [dt.date(2020, 1, 20), dt.date(2022, 5, 1)]
    p = spark.createDataFrame([(d,) for d in produced], "d date")
    s = spark.createDataFrame([(d,) for d in sold] + [(None,)], "d date")
    rows = {r["month"]: r for r in series_trend([("produce", p), ("sale", s)], dt.date(2020, 6, 1)).collect()}
    assert len(rows) == 24
    assert tuple(rows["2019-01"])[1:] == (2, 66.67, None, 0, 0.0, 0.0)
    assert tuple(rows["2019-02"])[1:] == (1, 33.33, None, 0, 0.0, 0.0)
    assert tuple(rows["2020-01"])[1:] == (3, 75.0, 50.0, 1, 100.0, None)
    assert tuple(rows["2020-02"])[1:] == (0, 0.0, -100.0, 0, 0.0, 0.0)
    assert tuple(rows["2020-03"])[1:] == (1, 25.0, None, 0, 0.0, 0.0)
    assert tuple(rows["2020-12"])[1:] == (0, 0.0, 0.0, 0, 0.0, 0.0)


def test_no_data_gives_no_rows(spark):
    empty = spark.createDataFrame([], "d date")
    assert series_trend([("a", empty), ("b", empty)], dt.date(2020, 6, 1)).count() == 0


def test_data_after_the_as_of_year_only(spark):
    late = spark.createDataFrame([(dt.date(2023, 1, 1),)], "d date")
    assert series_trend([("a", late)], dt.date(2020, 6, 1)).count() == 0


def test_keyed_spine_is_shared_and_null_is_a_key(spark):
    counts = spark.createDataFrame(
        [("x", dt.date(2019, 3, 1), 4), (None, dt.date(2020, 3, 1), 2)], "k string, month date, n long"
    )
    out = monthly_trend(counts, dt.date(2020, 1, 1), [("n", "share", "growth")], keys=["k"])
    per_key = {r["k"]: r["c"] for r in out.groupBy("k").agg(F.count("*").alias("c")).collect()}
    assert per_key == {"x": 24, None: 24}
    row = out.where(F.col("k").isNull() & (month_label() == "2020-03")).first()
    assert (row["n"], row["share"], row["growth"]) == (2, 100.0, None)
