"""The working-day calendar and the holiday feed it can be rebuilt from."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.catalog import Tables
from fleetlens.functions import duckdb_rules as q
from fleetlens.operators.workdays import WorkCalendar, latest_calendar
from fleetlens.sources import holiday_feed as feed

CALENDAR_START = dt.date(2014, 1, 1)
CALENDAR_END = dt.date(2027, 12, 31)


def working_day_calendar(
    spark: SparkSession, folder: str, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """One row per date in [start, end] with its working-day flag and the
    number of working days from ``start`` up to it."""
    calendar = WorkCalendar.from_table(spark, Tables(spark, folder).calendar)
    return calendar.calendar(start, end)


def holiday_feed_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Every listed entry of every fetched holiday document."""
    return feed.holiday_feed_entries(Tables(spark, folder).holiday_feed)


def rebuilt_holidays(holiday_feed: DataFrame) -> DataFrame:
    return feed.normalize_holidays(feed.dated_entries(holiday_feed))


def holiday_calendar_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The holiday table rebuilt from the newest fetch of each year's
    document (publish it with ``sinks.replace_table``)."""
    return rebuilt_holidays(Tables(spark, folder).holiday_feed)


def holiday_feed_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Dates listed more than once in the newest documents, with every
    status in document order and the one that wins."""
    return feed.conflicting_entries(feed.dated_entries(Tables(spark, folder).holiday_feed))


def calendar_feed_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Dates whose stored holiday type differs from the rebuilt calendar, or
    that only one side lists."""
    tables = Tables(spark, folder)
    stored = latest_calendar(tables.calendar).select(
        F.col("holiday").alias("date"), F.col("type").alias("stored_type")
    )
    rebuilt = rebuilt_holidays(tables.holiday_feed).select(
        F.col("holiday").alias("date"), F.col("type").alias("feed_type")
    )
    both = stored.join(rebuilt, "date", "full_outer")
    return both.where(~F.col("stored_type").eqNullSafe(F.col("feed_type"))).select(
        "date", "stored_type", "feed_type"
    )


# -- the same results in DuckDB SQL, as an independent check ----------------

_ENTRIES = (
    "en AS (SELECT f.year, f.fetched_at, CAST(g.gp - 1 AS INTEGER) AS group_pos, "
    "CAST(e.ep - 1 AS INTEGER) AS entry_pos, json_extract_string(e.item, '$.date') AS date_text, "
    "json_extract_string(e.item, '$.status') AS status FROM {source} f, "
    "LATERAL (SELECT unnest(range(1, CAST(json_array_length(json_extract(try_cast(f.body AS JSON), "
    "'$.data[0].holiday')) AS BIGINT) + 1)) AS gp) g, "
    "LATERAL (SELECT unnest(range(1, CAST(json_array_length(json_extract(try_cast(f.body AS JSON), "
    "'$.data[0].holiday[' || (g.gp - 1) || '].list')) AS BIGINT) + 1)) AS ep, json_extract(try_cast(f.body AS JSON), "
    "'$.data[0].holiday[' || (g.gp - 1) || '].list[' || (ep - 1) || ']') AS item) e)"
)

_NEWEST = (
    "nf AS (SELECT year, fetched_at, body FROM (SELECT *, row_number() OVER (PARTITION BY year "
    "ORDER BY fetched_at DESC, body DESC) AS rn FROM holiday_feed) WHERE rn = 1)"
)


def _loose_date_sql(c: str) -> str:
    parts = (
        f"regexp_extract({c}, '^([0-9]{{4}})-([0-9]{{1,2}})-([0-9]{{1,2}})$', 1) || '-' || "
        f"lpad(regexp_extract({c}, '^([0-9]{{4}})-([0-9]{{1,2}})-([0-9]{{1,2}})$', 2), 2, '0') || '-' || "
        f"lpad(regexp_extract({c}, '^([0-9]{{4}})-([0-9]{{1,2}})-([0-9]{{1,2}})$', 3), 2, '0')"
    )
    return (
        f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"THEN {q.typed_date(f'({parts})')} END)"
    )


_DATED = (
    f"de AS (SELECT {_loose_date_sql('date_text')} AS date, year, group_pos, entry_pos, status "
    f"FROM en WHERE {_loose_date_sql('date_text')} IS NOT NULL)"
)
_REBUILT = (
    "rb AS (SELECT date AS holiday, CAST(status AS INTEGER) AS type FROM (SELECT date, status, "
    "row_number() OVER (PARTITION BY date ORDER BY year DESC, group_pos DESC, entry_pos DESC) AS rn "
    "FROM de) WHERE rn = 1 AND ((status = '1' AND isodow(date) <= 5) OR status = '2'))"
)

HOLIDAY_FEED_ENTRIES_SQL = (
    f"WITH {_ENTRIES.format(source='holiday_feed')} SELECT CAST(year AS INTEGER) AS year, fetched_at, "
    f"group_pos, entry_pos, date_text, status FROM en"
)

HOLIDAY_CALENDAR_REFRESH_SQL = (
    f"WITH {_NEWEST}, {_ENTRIES.format(source='nf')}, {_DATED}, {_REBUILT} SELECT holiday, type FROM rb"
)

HOLIDAY_FEED_CONFLICTS_SQL = (
    f"WITH {_NEWEST}, {_ENTRIES.format(source='nf')}, {_DATED} SELECT date, CAST(count(*) AS INTEGER) "
    f"AS entries, list(status ORDER BY year, group_pos, entry_pos) AS statuses, "
    f"arg_max(status, year * 1000000 + group_pos * 1000 + entry_pos) AS winner FROM de GROUP BY date "
    f"HAVING count(*) > 1"
)

CALENDAR_FEED_DIFF_SQL = (
    f"WITH {q.holidays_cte()}, {_NEWEST}, {_ENTRIES.format(source='nf')}, {_DATED}, {_REBUILT} "
    f"SELECT coalesce(hol.holiday, rb.holiday) AS date, CAST(hol.type AS INTEGER) AS stored_type, "
    f"rb.type AS feed_type FROM hol FULL OUTER JOIN rb ON hol.holiday = rb.holiday "
    f"WHERE hol.type IS DISTINCT FROM rb.type"
)

WORKING_DAY_CALENDAR_SQL = (
    f"WITH {q.holidays_cte()}, {q.calendar_cte(repr(str(CALENDAR_START)), repr(str(CALENDAR_END)))} "
    f"SELECT d AS date, w AS is_working, CAST(coalesce(sum(CAST(w AS INTEGER)) OVER (ORDER BY d ROWS "
    f"BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER) AS ordinal FROM cal"
)
