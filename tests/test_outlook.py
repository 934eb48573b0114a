"""Fleet balance and forecasts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_as_sql, duck_over
from fleetlens.plans import outlook


@pytest.mark.parametrize("folder", ["small_folder", "medium_folder", "odd_folder"])
def test_balance_equals_a_count_at_every_month_end(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_same_as_sql(outlook.province_fleet_balance(spark, folder), duck_over(folder), outlook.PROVINCE_FLEET_BALANCE_SQL)


def test_moves_of_single_vehicles(spark):
    # Vehicles made up for the test: one moves away and back, one leaves the known provinces, one is scrapped in the month it is sold.
    places = spark.createDataFrame(
        [("A", dt.date(2020, m, 1), p) for m, p in ((1, "x"), (3, "y"), (4, "y"), (6, "x"))]
        + [("B", dt.date(2020, 1, 1), "x"), ("B", dt.date(2020, 5, 1), None), ("B", dt.date(2020, 9, 1), "y"), ("C", dt.date(2020, 2, 1), "x")],
        "vin_key string, month date, province string",
    )
    scrapped = spark.createDataFrame([("B", dt.date(2020, 7, 1)), ("C", dt.date(2020, 2, 1)), ("D", dt.date(2020, 2, 1))], "vin_key string, gone date")
    found = {(r.province, r.month.month): (r.arrived, r.moved_away, r.scrapped) for r in outlook.fleet_moves(places, scrapped).collect()}
    assert found == {
        ("x", 1): (2, 0, 0), ("x", 3): (0, 1, 0), ("y", 3): (1, 0, 0), ("x", 5): (0, 1, 0), (None, 5): (1, 0, 0),
        ("y", 6): (0, 1, 0), ("x", 6): (1, 0, 0), (None, 7): (0, 0, 1),
    }


@pytest.mark.parametrize("as_of", [dt.date(2027, 1, 8), dt.date(2025, 7, 1), dt.date(2023, 3, 31)])
def test_forecast_is_no_worse_than_the_year_before(spark, medium_folder, as_of):
    rows = outlook.production_sales_forecast(spark, medium_folder, as_of).collect()
    assert len({(r.series, r.month) for r in rows}) == len(rows) == 48
    con = duck_over(medium_folder)
    this_month = as_of.replace(day=1)
    for series, table, day in (("production", "production_record", "substr(produced_at, 1, 10)"), ("sale", "sale_record", "sale_date")):
        sql = f"SELECT strftime(try_cast({day} AS DATE), '%Y-%m'), count(*) FROM {table} WHERE length({day}) = 10 AND {day} LIKE '____-__-__' GROUP BY 1"
        counts = dict(con.execute(sql).fetchall())
        own = {r.month: r for r in rows if r.series == series}
        past = [m for m in own if m < this_month]
        assert len(past) == 12 and all(own[m].actual is None for m in own if m >= this_month)
        year_before = sum(abs(counts.get(f"{m.year - 1}-{m.month:02}", 0) - own[m].actual) for m in past)
        assert sum(abs(own[m].forecast - own[m].actual) for m in past) <= 1.1 * year_before
        assert all(r.forecast >= 0 for r in own.values())


def test_forecast_carries_seasons_and_growth_on(spark):
    months = [(dt.date(2020 + y, m, 1), 100 * m * 2**y) for y in range(4) for m in range(1, 13)]
    counts = spark.createDataFrame([("s", month, n) for month, n in months], "series string, month date, n long")
    found = {r.month: r.forecast for r in outlook.seasonal_forecast(counts, dt.date(2023, 1, 1)).collect()}
    assert found == {month: pytest.approx(n) for month, n in months if month.year == 2023}
    assert outlook.seasonal_forecast(counts.where(F.lit(False)), dt.date(2023, 1, 1)).count() == 0
