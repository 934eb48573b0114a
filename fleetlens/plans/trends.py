"""Monthly volumes with share of year and year-on-year growth.

Each trend scans its fact tables once, counts rows per month (partial
aggregation, one small shuffle), then builds one month spine shared by every
series from January of the earliest year with data to December of the
as-of year. Share and growth are windows over that small monthly table,
never over fact rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.catalog import Tables
from fleetlens.functions import duckdb_rules as q
from fleetlens.functions import rules
from fleetlens.operators.screening import tagged_union
from fleetlens.operators.timeseries import month_label, monthly_counts, monthly_trend

AS_OF = dt.date(2027, 1, 8)


def series_trend(
    series: Sequence[tuple[str, DataFrame]], as_of: dt.date
) -> DataFrame:
    """Wide trend over several event-date series that share one spine:
    ``month`` (yyyy-MM), then ``<name>_num, <name>_share, <name>_growth`` per
    series. Each frame in ``series`` has one column ``d`` (event date, NULL
    when invalid). The series are counted in one aggregation, as conditional
    counts over their union, so the per-month table is born wide."""
    events = tagged_union([(name, df) for name, df in series], "series").where(
        F.col("d").isNotNull()
    )
    counts = events.groupBy(F.trunc("d", "month").alias("month")).agg(
        *[F.count_if(F.col("series") == name).alias(f"{name}_num") for name, _ in series]
    )
    specs = [(f"{n}_num", f"{n}_share", f"{n}_growth") for n, _ in series]
    trend = monthly_trend(counts, as_of, specs)
    return trend.select(
        month_label("month").alias("month"), *[c for spec in specs for c in spec]
    )


def _dates(df: DataFrame, expr: Column) -> DataFrame:
    return df.select(expr.alias("d"))


def production_sales_trend(
    spark: SparkSession, folder: str, as_of: dt.date = AS_OF, tables: Tables | None = None
) -> DataFrame:
    """Monthly produced and sold counts (report status ignored), each with
    its share of the year and growth against the same month a year earlier."""
    tables = tables or Tables(spark, folder)
    return series_trend(
        [
            ("produce", _dates(tables.production, rules.timestamp_date("produced_at"))),
            ("sale", _dates(tables.sale, rules.typed_date("sale_date"))),
        ],
        as_of,
    )


def repair_retirement_trend(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Monthly repair and battery-retirement counts with share and growth."""
    tables = Tables(spark, folder)
    return series_trend(
        [
            ("repair", _dates(tables.repair, rules.typed_date("repair_date"))),
            ("retire", _dates(tables.retirement, rules.typed_date("retire_date"))),
        ],
        as_of,
    )


def vehicle_type_sales_trend(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Monthly sales per vehicle type (NULL is a type) with share and growth,
    on one month spine shared by all types."""
    sale = Tables(spark, folder).sale
    dated = sale.select("vehicle_type", rules.typed_date("sale_date").alias("d"))
    counts = monthly_counts(dated, "d", keys=["vehicle_type"], out_col="num")
    trend = monthly_trend(counts, as_of, [("num", "share", "growth")], keys=["vehicle_type"])
    return trend.select(
        "vehicle_type", month_label("month").alias("month"), "num", "share", "growth"
    )


def monthly_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each fact table per calendar month of their event, report
    status ignored: ``source, month, n``."""
    tables = Tables(spark, folder)
    events = tagged_union(
        [
            ("production", _dates(tables.production, rules.timestamp_date("produced_at"))),
            ("sale", _dates(tables.sale, rules.typed_date("sale_date"))),
            ("repair", _dates(tables.repair, rules.typed_date("repair_date"))),
            ("retirement", _dates(tables.retirement, rules.typed_date("retire_date"))),
        ],
        "source",
    )
    return monthly_counts(events, "d", keys=["source"]).select("source", "month", "n")


# -- the same results in DuckDB SQL, as an independent check ----------------
# Growth is found here with a self-join on the previous year's month rather
# than a lag over a dense spine.

def _trend_sql(series: Sequence[tuple[str, str, str]], as_of: dt.date, keyed: str | None = None) -> str:
    """``series`` lists (name, table, event date SQL). With ``keyed``, one
    series is split by that column of its table (NULL being a key)."""
    parts = " UNION ALL ".join(
        f"SELECT '{name}' AS s, {keyed or 'NULL'} AS k, {expr} AS d FROM {table}"
        for name, table, expr in series
    )
    year_end = as_of.year
    nums = ", ".join(f"count_if(s = '{n}') AS {n}_num" for n, _, _ in series)
    sel = []
    for n, _, _ in series:
        sel += [
            f"coalesce(c.{n}_num, 0) AS {n}_num",
            f"{q.share(f'coalesce(c.{n}_num, 0)', f'sum(coalesce(c.{n}_num, 0)) OVER (PARTITION BY sp.k, year(sp.m))')} AS {n}_share",
            f"{q.growth(f'coalesce(c.{n}_num, 0)', f'coalesce(p.{n}_num, 0)')} AS {n}_growth",
        ]
    return (
        f"WITH ev AS (SELECT * FROM ({parts}) WHERE d IS NOT NULL), "
        f"c AS (SELECT k, CAST(date_trunc('month', d) AS DATE) AS m, {nums} FROM ev GROUP BY ALL), "
        f"keys AS (SELECT DISTINCT k FROM c), "
        f"y0 AS (SELECT min(year(m)) AS y FROM c), "
        f"sp AS (SELECT keys.k, CAST(unnest(generate_series(make_date(y0.y, 1, 1), "
        f"DATE '{year_end}-12-01', INTERVAL 1 MONTH)) AS DATE) AS m FROM keys, y0 "
        f"WHERE y0.y <= {year_end}) "
        f"SELECT {'sp.k AS ' + keyed + ', ' if keyed else ''}strftime(sp.m, '%Y-%m') AS month, "
        f"{', '.join(sel)} FROM sp "
        f"LEFT JOIN c ON c.k IS NOT DISTINCT FROM sp.k AND c.m = sp.m "
        f"LEFT JOIN c p ON p.k IS NOT DISTINCT FROM sp.k AND p.m = CAST(sp.m - INTERVAL 1 YEAR AS DATE)"
    )


PRODUCTION_SALES_TREND_SQL = _trend_sql(
    [
        ("produce", "production_record", q.ts_date("produced_at")),
        ("sale", "sale_record", q.typed_date("sale_date")),
    ],
    AS_OF,
)

REPAIR_RETIREMENT_TREND_SQL = _trend_sql(
    [
        ("repair", "repair_record", q.typed_date("repair_date")),
        ("retire", "battery_retirement", q.typed_date("retire_date")),
    ],
    AS_OF,
)

VEHICLE_TYPE_SALES_TREND_SQL = (
    "SELECT vehicle_type, month, sale_num AS num, sale_share AS share, sale_growth AS growth FROM ("
    + _trend_sql([("sale", "sale_record", q.typed_date("sale_date"))], AS_OF, keyed="vehicle_type")
    + ")"
)

MONTHLY_EVENT_COUNTS_SQL = (
    f"SELECT source, CAST(date_trunc('month', d) AS DATE) AS month, count(*) AS n FROM ("
    f"SELECT 'production' AS source, {q.ts_date('produced_at')} AS d FROM production_record "
    f"UNION ALL SELECT 'sale', {q.typed_date('sale_date')} FROM sale_record "
    f"UNION ALL SELECT 'repair', {q.typed_date('repair_date')} FROM repair_record "
    f"UNION ALL SELECT 'retirement', {q.typed_date('retire_date')} FROM battery_retirement) "
    f"WHERE d IS NOT NULL GROUP BY ALL"
)
