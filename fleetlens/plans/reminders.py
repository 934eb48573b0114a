"""Pending reports: who is overdue, since when, and how many records exist.

Overdue is "more than ``threshold`` working days in [start, as_of)". Because
working-day ordinals never decrease, that is the same as "start before one
cutoff date", so the overdue list and the backlog bands are plain date
filters on the fact scan, with no join and no shuffle. Only the jobs that
report a per-row age or due date look each row up in the calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.catalog import Tables
from fleetlens.functions import duckdb_rules as q
from fleetlens.operators.screening import pending_events, pending_starts, tagged_union
from fleetlens.operators.workdays import WorkCalendar
from fleetlens.plans.timeliness import LAYOUTS, _EVENT_SQL, _RECORD_SQL, fact_table
from fleetlens.sources.lookups import reminder_days, reminder_threshold as threshold_of

AS_OF = dt.date(2027, 1, 8)

PRODUCTION_TYPE = 1
SALE_TYPE = 2
# Sales age from the record's creation time; production from the event.
PRODUCTION_START = "produced_at"
SALE_START = "created_at"

# Upper bounds (inclusive, in working days) of the first three backlog bands.
BACKLOG_BANDS = (5, 15, 60)


def pending_candidates(production: DataFrame, sale: DataFrame) -> DataFrame:
    """Pending production and sale rows with a valid start date:
    ``vin, start_date, data_type``."""
    return tagged_union(
        [
            (PRODUCTION_TYPE, pending_starts(production, PRODUCTION_START)),
            (SALE_TYPE, pending_starts(sale, SALE_START)),
        ],
        "data_type",
    ).withColumn("data_type", F.col("data_type").cast("int"))


def overdue(candidates: DataFrame, calendar: WorkCalendar, as_of: dt.date, threshold: int) -> DataFrame:
    """Candidates with more than ``threshold`` working days in [start, as_of)."""
    cutoff = calendar.overdue_cutoff(as_of, threshold)
    return candidates.where(F.col("start_date") < F.lit(cutoff))


def overdue_vehicles(
    spark: SparkSession, folder: str, as_of: dt.date = AS_OF, tables: Tables | None = None
) -> DataFrame:
    """Pending production and sale records older than the reminder threshold
    in working days, one row per record (repeats stay): ``vin, data_type``."""
    tables = tables or Tables(spark, folder)
    calendar = WorkCalendar.from_table(spark, tables.calendar)
    threshold = reminder_days(tables.reminder)
    candidates = pending_candidates(tables.production, tables.sale)
    return overdue(candidates, calendar, as_of, threshold).select("vin", "data_type")


def reminder_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """The current reminder threshold in working days, as one row."""
    return threshold_of(Tables(spark, folder).reminder)


def record_totals(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """Raw row counts of the production and sale tables before any screening,
    as one row with ``type`` 2."""
    tables = tables or Tables(spark, folder)
    tagged = tagged_union(
        [(PRODUCTION_TYPE, tables.production.select()), (SALE_TYPE, tables.sale.select())], "t"
    )
    return tagged.agg(
        F.count_if(F.col("t") == PRODUCTION_TYPE).alias("production_total"),
        F.count_if(F.col("t") == SALE_TYPE).alias("sale_total"),
    ).withColumn("type", F.lit(SALE_TYPE).cast("int"))


def pending_event_ages(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Every pending record of the four fact tables with its working-day age
    at ``as_of``."""
    tables = Tables(spark, folder)
    calendar = WorkCalendar.from_table(spark, tables.calendar)
    events = tagged_union(
        [(source, pending_events(fact_table(tables, source), layout)) for source, layout in LAYOUTS.items()],
        "source",
    )
    aged = calendar.with_working_days_until(events, "event_date", as_of, "age_days")
    return aged.select("source", "record_id", "event_date", "age_days")


def reminder_due_dates(spark: SparkSession, folder: str) -> DataFrame:
    """For each pending production or sale record, the first date on which it
    counts as overdue."""
    tables = Tables(spark, folder)
    calendar = WorkCalendar.from_table(spark, tables.calendar)
    threshold = reminder_days(tables.reminder)
    candidates = pending_candidates(tables.production, tables.sale)
    due = calendar.with_due_date(candidates, "start_date", threshold, "due_date")
    return due.select("vin", "data_type", "start_date", "due_date")


def backlog_counts(rows: DataFrame, cutoffs: dict[int, dt.date]) -> DataFrame:
    """Pending rows (``enterprise_code, start_date``) per enterprise in the
    backlog bands, given the cut-off date of each band edge (a start before
    ``cutoffs[b]`` has more than ``b`` working days of age)."""
    older_than = {b: F.lit(c) for b, c in cutoffs.items()}
    start = F.col("start_date")
    b1, b2, b3 = BACKLOG_BANDS
    return rows.groupBy("enterprise_code").agg(
        F.count(F.lit(1)).alias("pending"),
        F.count_if(start >= older_than[b1]).alias("band_1"),
        F.count_if((start < older_than[b1]) & (start >= older_than[b2])).alias("band_2"),
        F.count_if((start < older_than[b2]) & (start >= older_than[b3])).alias("band_3"),
        F.count_if(start < older_than[b3]).alias("band_4"),
    )


def pending_backlog_by_enterprise(
    spark: SparkSession, folder: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Pending production reports per enterprise by working days waiting:
    bands <=5, 6-15, 16-60 and >60. Each band edge is a cutoff date, so the
    banding is a date comparison on the scan."""
    tables = Tables(spark, folder)
    calendar = WorkCalendar.from_table(spark, tables.calendar)
    cutoffs = calendar.overdue_cutoffs(as_of, list(BACKLOG_BANDS))
    rows = pending_starts(tables.production, PRODUCTION_START, extra=["enterprise_code"])
    return backlog_counts(rows, cutoffs)


# -- the same results in DuckDB SQL, as an independent check ----------------

def _threshold_sql() -> str:
    return (
        "coalesce((SELECT reminder_time FROM reminder_config WHERE reminder_time IS NOT NULL "
        "ORDER BY updated_at DESC, reminder_time DESC LIMIT 1), 5)"
    )


def _candidates_sql() -> str:
    prod = q.typed_date("substr(produced_at, 1, 10)")
    sale = q.typed_date("substr(created_at, 1, 10)")
    return (
        f"cand AS (SELECT vin, 1 AS data_type, {prod} AS s FROM production_record "
        f"WHERE report_status = '0' AND {prod} IS NOT NULL UNION ALL "
        f"SELECT vin, 2 AS data_type, {sale} AS s FROM sale_record "
        f"WHERE report_status = '0' AND {sale} IS NOT NULL)"
    )


def _aged_sql(as_of: dt.date) -> str:
    cal = q.calendar_cte("SELECT min(s) FROM cand", f"DATE '{as_of}'")
    return (
        f"WITH {q.holidays_cte()}, {_candidates_sql()}, {cal}, "
        f"aged AS (SELECT cand.*, {q.working_days('cand.s', f'DATE {chr(39)}{as_of}{chr(39)}')} AS age "
        f"FROM cand)"
    )


OVERDUE_VEHICLES_SQL = (
    f"{_aged_sql(AS_OF)} SELECT vin, CAST(data_type AS INTEGER) AS data_type FROM aged "
    f"WHERE age > {_threshold_sql()}"
)

REMINDER_THRESHOLD_SQL = f"SELECT CAST({_threshold_sql()} AS INTEGER) AS threshold"

RECORD_TOTALS_SQL = (
    "SELECT (SELECT count(*) FROM production_record) AS production_total, "
    "(SELECT count(*) FROM sale_record) AS sale_total, CAST(2 AS INTEGER) AS type"
)

PENDING_BACKLOG_BY_ENTERPRISE_SQL = (
    f"WITH {q.holidays_cte()}, cand AS (SELECT enterprise_code, "
    f"{q.typed_date('substr(produced_at, 1, 10)')} AS s FROM production_record "
    f"WHERE report_status = '0' AND {q.typed_date('substr(produced_at, 1, 10)')} IS NOT NULL), "
    f"{q.calendar_cte('SELECT min(s) FROM cand', repr(str(AS_OF)))}, "
    f"aged AS (SELECT cand.*, {q.working_days('cand.s', repr(str(AS_OF)) + '::DATE')} AS age FROM cand) "
    f"SELECT enterprise_code, count(*) AS pending, count_if(age <= 5) AS band_1, "
    f"count_if(age BETWEEN 6 AND 15) AS band_2, count_if(age BETWEEN 16 AND 60) AS band_3, "
    f"count_if(age > 60) AS band_4 FROM aged GROUP BY 1"
)


def _pending_sql() -> str:
    parts = []
    for source in LAYOUTS:
        table, event = _EVENT_SQL[source]
        parts.append(
            f"SELECT '{source}' AS source, {_RECORD_SQL[source]} AS record_id, {event} AS s "
            f"FROM {table} WHERE report_status = '0' AND {event} IS NOT NULL"
        )
    return " UNION ALL ".join(parts)


PENDING_EVENT_AGES_SQL = (
    f"WITH {q.holidays_cte()}, cand AS ({_pending_sql()}), "
    f"{q.calendar_cte('SELECT min(s) FROM cand', repr(str(AS_OF)))} "
    f"SELECT source, record_id, s AS event_date, "
    f"CAST({q.working_days('cand.s', repr(str(AS_OF)) + '::DATE')} AS INTEGER) AS age_days FROM cand"
)

# The due date is found from the other side: the (t+1)-th working day on or
# after the start, plus one day, read from a running count of working days.
REMINDER_DUE_DATES_SQL = (
    f"WITH {q.holidays_cte()}, {_candidates_sql()}, "
    f"{q.calendar_cte('SELECT min(s) FROM cand', f'SELECT max(s) + INTERVAL 400 DAY + INTERVAL ({_threshold_sql()} * 2) DAY FROM cand')}, "
    f"run AS (SELECT d, w, sum(CAST(w AS INTEGER)) OVER (ORDER BY d) AS upto FROM cal), "
    f"th AS (SELECT {_threshold_sql()} AS t) "
    f"SELECT cand.vin, CAST(cand.data_type AS INTEGER) AS data_type, cand.s AS start_date, "
    f"CAST(r2.d + INTERVAL 1 DAY AS DATE) AS due_date FROM cand JOIN run r1 ON r1.d = cand.s "
    f"JOIN run r2 ON r2.w AND r2.upto = r1.upto - CAST(r1.w AS INTEGER) + (SELECT t FROM th) + 1"
)
