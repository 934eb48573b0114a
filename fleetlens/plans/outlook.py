"""Where the fleet is and where volumes are heading.

``province_fleet_balance`` turns each vehicle's history into arrivals and
departures and adds them up over time. ``production_sales_forecast`` projects
monthly volumes a year ahead and tests the method on the past year.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.catalog import Tables
from fleetlens.functions import duckdb_rules as q
from fleetlens.functions import rules
from fleetlens.operators.enrich import with_plate_region
from fleetlens.operators.screening import tagged_union
from fleetlens.operators.timeseries import monthly_counts
from fleetlens.sources.lookups import plate_region_lookup

AS_OF = dt.date(2027, 1, 8)
SCRAPPED = "整车报废"
MOVES = ("arrived", "moved_away", "scrapped")


def fleet_moves(places: DataFrame, scrapped: DataFrame) -> DataFrame:
    """``province, month`` and how many vehicles arrived, moved away or were
    scrapped there. ``places`` has a vehicle's province at the end of each month
    in which it was sold, ``scrapped`` the month in which it was scrapped.

    A vehicle has at most one row for each month, so its history is short
    however many records it has."""
    history = Window.partitionBy("vin_key").orderBy("month")
    gone = F.col("gone").isNotNull()
    placed = places.join(scrapped, "vin_key", "left").where(~gone | (F.col("month") < F.col("gone")))
    placed = placed.withColumns({
        "known": F.lag(F.lit(True)).over(history).isNotNull(),
        "before": F.lag("province").over(history),
        "last": F.lead("month").over(history).isNull(),
    })

    def move(kind: str, province: str, month: str, happened: Column) -> Column:
        return F.when(happened, F.struct(F.lit(kind).alias("kind"), F.col(province).alias("province"), F.col(month).alias("month")))

    moved = F.col("known") & ~F.col("before").eqNullSafe(F.col("province"))
    moves = F.array_compact(F.array(
        move("arrived", "province", "month", ~F.col("known") | moved),
        move("moved_away", "before", "month", moved),
        move("scrapped", "province", "gone", F.col("last") & gone),
    ))
    events = placed.select(F.explode(moves).alias("m")).select("m.*")
    return events.groupBy("province", "month").agg(*(F.count_if(F.col("kind") == kind).alias(kind) for kind in MOVES))


def province_fleet_balance(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Vehicles in service per province and month, for the months with a
    change: a vehicle is where it was last sold, until it is scrapped."""
    tables = Tables(spark, folder)
    sales = tables.sale.select(rules.vin_key("vin").alias("vin_key"), rules.typed_date("sale_date").alias("day"), "plate")
    sales = sales.where(F.col("vin_key").isNotNull() & (F.col("day") <= F.lit(as_of)))
    last = sales.groupBy("vin_key", F.trunc("day", "month").alias("month")).agg(F.max(F.struct("day", "plate")).alias("last"))
    places = with_plate_region(last.select("vin_key", "month", "last.plate"), plate_region_lookup(tables.plate_province))
    retired = tables.retirement.where(F.col("reason") == SCRAPPED).select(rules.vin_key("vin").alias("vin_key"), rules.typed_date("retire_date").alias("day"))
    retired = retired.where(F.col("vin_key").isNotNull() & (F.col("day") <= F.lit(as_of)))
    scrapped = retired.groupBy("vin_key").agg(F.trunc(F.min("day"), "month").alias("gone"))
    balance = F.sum(F.col("arrived") - F.col("moved_away") - F.col("scrapped"))
    so_far = Window.partitionBy("province").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return fleet_moves(places, scrapped).select("province", "month", *MOVES, balance.over(so_far).alias("in_service"))


# How much of the past year's growth a forecast carries on, whichever share
# would have done best a year earlier.
GROWTH_SHARES = (0.0, 0.5, 1.0)


def seasonal_forecast(counts: DataFrame, start: dt.date) -> DataFrame:
    """``series, month, forecast`` for the twelve months from ``start``, from
    ``series, month, n`` before it: the same month of the year before, with part
    of that year's growth. Months without a row count as none."""
    place = F.months_between(F.lit(start), "month").cast("int") - 1  # 0 is the month before the start
    years = [F.coalesce(F.sum(F.when(F.floor(place / 12) == k, F.col("n"))), F.lit(0)).alias(f"y{k}") for k in range(3)]
    months = counts.select("series").distinct().withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(11))))
    seasons = counts.where(F.col("month") < F.lit(start)).groupBy("series", (11 - F.pmod(place, F.lit(12))).alias("ahead")).agg(*years)
    seasons = months.join(seasons, ["series", "ahead"], "left").na.fill(0)
    series = Window.partitionBy("series")  # twelve rows each

    def projected(year: int, share: float) -> Column:
        total, before = (F.sum(f"y{k}").over(series) for k in (year, year + 1))
        growth = F.when(before > 0, F.least(total / before, F.lit(2.0)) - 1).otherwise(0.0)
        return F.col(f"y{year}") * (1 + share * growth)

    tried = seasons.withColumns({f"p{n}": projected(1, share) for n, share in enumerate(GROWTH_SHARES)} | {f"f{n}": projected(0, share) for n, share in enumerate(GROWTH_SHARES)})
    errors = [F.struct(F.sum(F.abs(F.col(f"p{n}") - F.col("y0"))).over(series).alias("error"), F.lit(n).alias("n")) for n in range(len(GROWTH_SHARES))]
    chosen = tried.withColumn("best", F.array_min(F.array(*errors))["n"])
    forecast = F.element_at(F.array(*(F.col(f"f{n}") for n in range(len(GROWTH_SHARES)))), F.col("best") + 1)
    return chosen.select("series", F.add_months(F.lit(start), F.col("ahead")).alias("month"), F.greatest(forecast, F.lit(0.0)).cast("double").alias("forecast"))


def production_sales_forecast(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Monthly production and sales: the last twelve complete months with what
    would have been forecast for them, and a forecast for the next twelve."""
    tables = Tables(spark, folder)
    this_month = as_of.replace(day=1)
    test_start = this_month.replace(year=this_month.year - 1)
    days = [("production", tables.production.select(rules.timestamp_date("produced_at").alias("d"))), ("sale", tables.sale.select(rules.typed_date("sale_date").alias("d")))]
    found = monthly_counts(tagged_union(days, "series").where(F.col("d") < F.lit(this_month)), "d", ["series"])
    every = spark.createDataFrame([(name, this_month, 0) for name, _ in days], found.schema)  # a series without rows is forecast too
    counts = found.unionByName(every)
    forecasts = seasonal_forecast(counts, test_start).unionByName(seasonal_forecast(counts, this_month))
    actual = F.when(F.col("month") < F.lit(this_month), F.coalesce("n", F.lit(0)))
    return forecasts.join(counts, ["series", "month"], "left").select("series", "month", actual.alias("actual"), "forecast")


# -- the same balance in DuckDB SQL, as an independent check ----------------

# Every vehicle's place is looked up at the end of every month with a record,
# and compared with its place at the end of the month before.
PROVINCE_FLEET_BALANCE_SQL = f"""
WITH pl AS (SELECT license_initial, max(province_name) AS province FROM plate_province WHERE city_level = 1 GROUP BY 1),
s AS (SELECT {q.vin_key('vin')} AS v, {q.typed_date('sale_date')} AS d, plate FROM sale_record),
sold AS (SELECT v, d, plate FROM s WHERE v IS NOT NULL AND d <= DATE '{AS_OF}'),
r AS (SELECT {q.vin_key('vin')} AS v, {q.typed_date('retire_date')} AS d FROM battery_retirement WHERE reason = '{SCRAPPED}'),
scrap AS (SELECT v, min(d) AS d FROM r WHERE v IS NOT NULL AND d <= DATE '{AS_OF}' GROUP BY 1),
m AS (SELECT month, row_number() OVER (ORDER BY month) AS k FROM (SELECT date_trunc('month', d) AS month FROM sold UNION SELECT date_trunc('month', d) FROM scrap)),
at_end AS (SELECT k, v, province FROM (SELECT m.k, sold.v, pl.province, scrap.d AS gone, m.month, row_number() OVER (
  PARTITION BY m.k, sold.v ORDER BY sold.d DESC, sold.plate DESC NULLS LAST) AS rn FROM m JOIN sold ON date_trunc('month', sold.d) <= m.month
  LEFT JOIN pl ON pl.license_initial = substr(sold.plate, 1, 1) AND length(sold.plate) >= 1 LEFT JOIN scrap ON scrap.v = sold.v)
  WHERE rn = 1 AND (gone IS NULL OR date_trunc('month', gone) > month)),
c AS (SELECT coalesce(b.k, a.k + 1) AS k, coalesce(b.v, a.v) AS v, a.v IS NOT NULL AS was, b.v IS NOT NULL AS is_now, a.province AS p0, b.province AS p1
  FROM at_end a FULL JOIN at_end b ON a.v = b.v AND b.k = a.k + 1),
e AS (SELECT k, p1 AS province, 1 AS arrived, 0 AS moved, 0 AS scrapped FROM c WHERE is_now AND (NOT was OR p0 IS DISTINCT FROM p1)
  UNION ALL SELECT k, p0, 0, 1, 0 FROM c WHERE was AND is_now AND p0 IS DISTINCT FROM p1
  UNION ALL SELECT k, p0, 0, 0, 1 FROM c WHERE was AND NOT is_now AND k <= (SELECT max(k) FROM m)),
g AS (SELECT province, k, sum(arrived) AS arrived, sum(moved) AS moved_away, sum(scrapped) AS scrapped FROM e GROUP BY ALL)
SELECT g.province, CAST(m.month AS DATE) AS month, CAST(arrived AS BIGINT) AS arrived, CAST(moved_away AS BIGINT) AS moved_away,
  CAST(scrapped AS BIGINT) AS scrapped, (SELECT count(*) FROM at_end WHERE at_end.k = g.k AND at_end.province IS NOT DISTINCT FROM g.province) AS in_service
FROM g JOIN m ON m.k = g.k
"""
