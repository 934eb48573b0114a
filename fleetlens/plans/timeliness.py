"""How many working days pass between an event and its report.

The four timeliness reports count reported records per event date in five
lag bands. The plan for each is: scan with the status filter pushed into
Parquet, screen, two broadcast lookups into the holiday correction spine,
a partial aggregate, one shuffle and the final aggregate. The other jobs in
this module reuse the same lag computation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.catalog import PRODUCTION, REPAIR, RETIREMENT, SALE, Tables
from fleetlens.functions import duckdb_rules as q
from fleetlens.functions.numbers import percent
from fleetlens.operators.enrich import with_plate_region
from fleetlens.operators.screening import (
    PRODUCTION_EVENTS,
    REPAIR_EVENTS,
    RETIREMENT_EVENTS,
    SALE_EVENTS,
    EventLayout,
    reported_events,
    tagged_union,
)
from fleetlens.operators.summaries import band_counts, on_time_split
from fleetlens.operators.workdays import WorkCalendar
from fleetlens.sources.lookups import plate_region_lookup

# Upper bounds (inclusive, in working days) of the first four lag bands; the
# fifth band is everything above. Production is expected faster than the
# other records.
PRODUCTION_BANDS = (15, 30, 45, 60)
EVENT_BANDS = (30, 60, 90, 120)

LAYOUTS = {
    "production": PRODUCTION_EVENTS,
    "sale": SALE_EVENTS,
    "repair": REPAIR_EVENTS,
    "retirement": RETIREMENT_EVENTS,
}
BANDS = {
    "production": PRODUCTION_BANDS,
    "sale": EVENT_BANDS,
    "repair": EVENT_BANDS,
    "retirement": EVENT_BANDS,
}


def timeliness_report(
    events: DataFrame, calendar: WorkCalendar, bounds: Sequence[int], keys: Sequence[str] = ("event_date",),
    weight: str | None = None,
) -> DataFrame:
    """``keys, on_time, late, band_1 .. band_5`` over ``event_date,
    report_date`` rows: the lag is the working days in [event, report). A row
    stands for one record, or for as many as ``weight`` says."""
    lags = calendar.with_working_days(events, "event_date", "report_date", "lag")
    banded = band_counts(lags, keys, "lag", bounds, weight=weight)
    return on_time_split(banded, len(bounds) + 1, keys)


# The fact table behind each source name.
SOURCE_TABLES = {"production": PRODUCTION, "sale": SALE, "repair": REPAIR, "retirement": RETIREMENT}


def fact_table(tables: Tables, source: str) -> DataFrame:
    """The fact table of one source; only that table is opened."""
    return tables[SOURCE_TABLES[source]]


def _report(spark: SparkSession, folder: str, source: str, tables: Tables | None = None) -> DataFrame:
    tables = tables or Tables(spark, folder)
    calendar = WorkCalendar.from_table(spark, tables.calendar)
    events = reported_events(fact_table(tables, source), LAYOUTS[source])
    return timeliness_report(events, calendar, BANDS[source])


def production_timeliness(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """Per production date: reported production records by working-day lag,
    bands <=15, 16-30, 31-45, 46-60 and >60."""
    return _report(spark, folder, "production", tables)


def sale_timeliness(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """Per sale date: reported sales by working-day lag, bands <=30, 31-60,
    61-90, 91-120 and >120. Plate and owner are not screened here."""
    return _report(spark, folder, "sale", tables)


def repair_timeliness(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """Per repair date: reported after-sale repairs by working-day lag."""
    return _report(spark, folder, "repair", tables)


def retirement_timeliness(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """Per battery retirement date: reported retirements by working-day lag."""
    return _report(spark, folder, "retirement", tables)


def all_reported_events(tables: Tables, extra: dict[str, Sequence[str]] | None = None) -> DataFrame:
    """Reported events of the four fact tables, tagged with ``source``."""
    frames = [
        (source, reported_events(fact_table(tables, source), layout))
        for source, layout in LAYOUTS.items()
    ]
    return tagged_union(frames, "source")


def reported_event_lags(spark: SparkSession, folder: str) -> DataFrame:
    """Every reported record of the four fact tables with its event date,
    report date and working-day lag."""
    tables = Tables(spark, folder)
    calendar = WorkCalendar.from_table(spark, tables.calendar)
    lags = calendar.with_working_days(
        all_reported_events(tables), "event_date", "report_date", "lag_days"
    )
    return lags.select("source", "record_id", "event_date", "report_date", "lag_days")


def reporting_lag_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Exact count of reported records per source and working-day lag."""
    return (
        reported_event_lags(spark, folder)
        .groupBy("source", "lag_days")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def approx_lag_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile working-day lag per source and event
    year, from Spark's mergeable quantile summaries (rank error at most
    ``1 / accuracy`` of the group's rows)."""
    lags = reported_event_lags(spark, folder)
    quantiles = F.percentile_approx("lag_days", [0.5, 0.9, 0.99], accuracy)
    return (
        lags.groupBy("source", F.year("event_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("rows"), quantiles.alias("_q"))
        .select(
            "source",
            "year",
            "rows",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
            F.col("_q")[2].cast("int").alias("p99"),
        )
    )


def _production_lags(spark: SparkSession, tables: Tables) -> DataFrame:
    calendar = WorkCalendar.from_table(spark, tables.calendar)
    events = reported_events(tables.production, PRODUCTION_EVENTS, extra=["enterprise_code"])
    return calendar.with_working_days(events, "event_date", "report_date", "lag")


def timeliness_by_enterprise_month(spark: SparkSession, folder: str) -> DataFrame:
    """On-time rate (lag <= 15 working days) of reported production records
    per enterprise and production month."""
    on_time_limit = PRODUCTION_BANDS[0]
    lags = _production_lags(spark, Tables(spark, folder))
    return (
        lags.groupBy("enterprise_code", F.trunc("event_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("lag") <= on_time_limit).alias("on_time"),
        )
        .withColumn("late", F.col("rows") - F.col("on_time"))
        .withColumn("on_time_rate", percent("on_time", "rows"))
    )


def late_reporter_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Enterprises ranked within each production year by their share of
    production records reported late (lag > 15 working days); ties share a
    rank."""
    on_time_limit = PRODUCTION_BANDS[0]
    lags = _production_lags(spark, Tables(spark, folder))
    per_enterprise = (
        lags.groupBy(F.year("event_date").alias("year"), "enterprise_code")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("lag") > on_time_limit).alias("late"),
        )
        .withColumn("late_share", percent("late", "rows"))
    )
    # One row per enterprise and year here, so the window is small.
    by_share = Window.partitionBy("year").orderBy(F.col("late_share").desc())
    return per_enterprise.withColumn("rank", F.rank().over(by_share).cast("int"))


def sale_timeliness_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Reported sales per plate province and sale year: rows, on time
    (lag <= 30 working days) and late."""
    tables = Tables(spark, folder)
    calendar = WorkCalendar.from_table(spark, tables.calendar)
    events = reported_events(tables.sale, SALE_EVENTS, extra=["plate"])
    with_province = with_plate_region(events, plate_region_lookup(tables.plate_province))
    lags = calendar.with_working_days(with_province, "event_date", "report_date", "lag")
    on_time_limit = EVENT_BANDS[0]
    return lags.groupBy("province", F.year("event_date").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lag") <= on_time_limit).alias("on_time"),
        F.count_if(F.col("lag") > on_time_limit).alias("late"),
    )


def department_reporting_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per reporting department, fact table and event month: reported
    records, how many came within the table's on-time band (the first lag
    band) and the on-time rate. Reports are published per department, so
    this is the figure a department is measured by.

    The four tables are unioned before the lag lookups, so one broadcast of
    the holiday spine and one shuffle serve all of them."""
    tables = Tables(spark, folder)
    calendar = WorkCalendar.from_table(spark, tables.calendar)
    frames = [
        (source, reported_events(fact_table(tables, source), layout, extra=["depart_code"]))
        for source, layout in LAYOUTS.items()
    ]
    lags = calendar.with_working_days(tagged_union(frames, "source"), "event_date", "report_date", "lag")
    limit = None
    for source, bounds in BANDS.items():
        cond = F.col("source") == source
        limit = F.when(cond, bounds[0]) if limit is None else limit.when(cond, bounds[0])
    return (
        lags.groupBy("depart_code", "source", F.trunc("event_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("lag") <= limit).alias("on_time"),
        )
        .withColumn("late", F.col("rows") - F.col("on_time"))
        .withColumn("on_time_rate", percent("on_time", "rows"))
    )


def dealer_reporting_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Per dealer and sale month: reported sales, how many came within the
    sale on-time band (30 working days), how many later, the on-time rate
    and the longest delay. Sales are reported by the selling dealer, so this
    is where a late sale report can be chased."""
    tables = Tables(spark, folder)
    calendar = WorkCalendar.from_table(spark, tables.calendar)
    events = reported_events(tables.sale, SALE_EVENTS, extra=["dealer_code"])
    lags = calendar.with_working_days(events, "event_date", "report_date", "lag")
    on_time_limit = EVENT_BANDS[0]
    return (
        lags.groupBy("dealer_code", F.trunc("event_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("lag") <= on_time_limit).alias("on_time"),
            F.count_if(F.col("lag") > on_time_limit).alias("late"),
            F.max("lag").alias("max_lag"),
        )
        .withColumn("on_time_rate", percent("on_time", "rows"))
    )


# -- the same results in DuckDB SQL, as an independent check ----------------

_RECORD_SQL = {"production": "vin", "sale": "vin", "repair": "record_key", "retirement": "record_key"}
_EVENT_SQL = {
    "production": ("production_record", q.ts_date("produced_at")),
    "sale": ("sale_record", q.typed_date("sale_date")),
    "repair": ("repair_record", q.typed_date("repair_date")),
    "retirement": ("battery_retirement", q.typed_date("retire_date")),
}


def lags_sql(sources: Sequence[str], extra: str = "", joins: str = "") -> str:
    """DuckDB CTEs ending in ``lags(source, record_id, a, b, [extra], lag)``:
    reported rows with event date ``a``, report date ``b`` and the working
    days in ``[a, b)`` counted over a generated calendar."""
    parts = []
    for source in sources:
        table, event = _EVENT_SQL[source]
        parts.append(
            f"SELECT '{source}' AS source, {_RECORD_SQL[source]} AS record_id, {event} AS a, "
            f"{q.ts_date('reported_at')} AS b{extra} FROM {table} {joins} "
            f"WHERE report_status = '1' AND {event} IS NOT NULL AND {q.valid_ts('reported_at')}"
        )
    union = " UNION ALL ".join(parts)
    cal = q.calendar_cte("SELECT min(least(a, b)) FROM ev", "SELECT max(greatest(a, b)) FROM ev")
    return (
        f"WITH {q.holidays_cte()}, ev AS ({union}), {cal}, "
        f"lags AS (SELECT ev.*, {q.working_days('ev.a', 'ev.b')} AS lag FROM ev)"
    )


def _band_sql(bounds: Sequence[int]) -> list[str]:
    return (
        [f"lag <= {bounds[0]}"]
        + [f"lag BETWEEN {lo + 1} AND {hi}" for lo, hi in zip(bounds, bounds[1:])]
        + [f"lag > {bounds[-1]}"]
    )


def _timeliness_sql(source: str) -> str:
    conds = _band_sql(BANDS[source])
    bands = ", ".join(f"count_if({c}) AS band_{i}" for i, c in enumerate(conds, start=1))
    return (
        f"{lags_sql([source])} SELECT a AS event_date, count_if({conds[0]}) AS on_time, "
        f"count_if(NOT ({conds[0]})) AS late, {bands} FROM lags GROUP BY a"
    )


PRODUCTION_TIMELINESS_SQL = _timeliness_sql("production")
SALE_TIMELINESS_SQL = _timeliness_sql("sale")
REPAIR_TIMELINESS_SQL = _timeliness_sql("repair")
RETIREMENT_TIMELINESS_SQL = _timeliness_sql("retirement")

REPORTED_EVENT_LAGS_SQL = (
    f"{lags_sql(list(LAYOUTS))} SELECT source, record_id, a AS event_date, b AS report_date, "
    f"CAST(lag AS INTEGER) AS lag_days FROM lags"
)

REPORTING_LAG_HISTOGRAM_SQL = (
    f"{lags_sql(list(LAYOUTS))} SELECT source, CAST(lag AS INTEGER) AS lag_days, count(*) AS n "
    f"FROM lags GROUP BY ALL"
)

TIMELINESS_BY_ENTERPRISE_MONTH_SQL = (
    f"{lags_sql(['production'], extra=', enterprise_code')} SELECT enterprise_code, "
    f"CAST(date_trunc('month', a) AS DATE) AS month, count(*) AS rows, "
    f"count_if(lag <= 15) AS on_time, count_if(lag > 15) AS late, "
    f"{q.percent('count_if(lag <= 15)', 'count(*)')} AS on_time_rate FROM lags GROUP BY ALL"
)

LATE_REPORTER_RANKING_SQL = (
    f"{lags_sql(['production'], extra=', enterprise_code')}, "
    f"per AS (SELECT year(a) AS year, enterprise_code, count(*) AS rows, "
    f"count_if(lag > 15) AS late FROM lags GROUP BY ALL) "
    f"SELECT CAST(year AS INTEGER) AS year, enterprise_code, rows, late, "
    f"{q.percent('late', 'rows')} AS late_share, CAST(1 + (SELECT count(*) FROM per p2 "
    f"WHERE p2.year = per.year AND {q.percent('p2.late', 'p2.rows')} > "
    f"{q.percent('per.late', 'per.rows')}) AS INTEGER) AS rank FROM per"
)

SALE_TIMELINESS_BY_PROVINCE_SQL = (
    f"{lags_sql(['sale'], extra=', plate')}, "
    f"pl AS (SELECT license_initial, max(province_name) AS province FROM plate_province "
    f"WHERE city_level = 1 GROUP BY 1) "
    f"SELECT pl.province, CAST(year(a) AS INTEGER) AS year, count(*) AS rows, "
    f"count_if(lag <= 30) AS on_time, count_if(lag > 30) AS late FROM lags "
    f"LEFT JOIN pl ON pl.license_initial = substr(lags.plate, 1, 1) GROUP BY ALL"
)

_ON_TIME_LIMIT_SQL = "CASE source " + " ".join(
    f"WHEN '{source}' THEN {bounds[0]}" for source, bounds in BANDS.items()
) + " END"

DEPARTMENT_REPORTING_SCORECARD_SQL = (
    f"{lags_sql(list(LAYOUTS), extra=', depart_code')} SELECT depart_code, source, "
    f"CAST(date_trunc('month', a) AS DATE) AS month, count(*) AS rows, "
    f"count_if(lag <= {_ON_TIME_LIMIT_SQL}) AS on_time, count_if(lag > {_ON_TIME_LIMIT_SQL}) AS late, "
    f"{q.percent(f'count_if(lag <= {_ON_TIME_LIMIT_SQL})', 'count(*)')} AS on_time_rate "
    f"FROM lags GROUP BY ALL"
)

DEALER_REPORTING_DELAY_SQL = (
    f"{lags_sql(['sale'], extra=', dealer_code')} SELECT dealer_code, "
    f"CAST(date_trunc('month', a) AS DATE) AS month, count(*) AS rows, "
    f"count_if(lag <= {EVENT_BANDS[0]}) AS on_time, count_if(lag > {EVENT_BANDS[0]}) AS late, "
    f"CAST(max(lag) AS INTEGER) AS max_lag, "
    f"{q.percent(f'count_if(lag <= {EVENT_BANDS[0]})', 'count(*)')} AS on_time_rate FROM lags GROUP BY ALL"
)
