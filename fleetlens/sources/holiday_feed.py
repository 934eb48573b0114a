"""The holiday service's yearly JSON documents and the calendar built from them.

Each document lists holiday groups, each with a list of ``{date, status}``
entries (status 1 a day off, 2 a make-up working day). Dates are often not
zero-padded. A year can be fetched more than once; only the newest fetch of
a year counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.rules import typed_date
from fleetlens.operators.workdays import DAY_OFF, MAKE_UP_DAY, is_weekend

FEED_SCHEMA = (
    "struct<data: array<struct<holiday: array<struct<list: array<struct<"
    "date: string, status: string>>>>>>>"
)
LOOSE_DATE = r"\A([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"


def holiday_feed_entries(feed: DataFrame) -> DataFrame:
    """One row per listed entry of every document: ``year, fetched_at,
    group_pos, entry_pos, date_text, status``. A body that is not JSON or
    lacks the path gives no rows."""
    doc = F.from_json("body", FEED_SCHEMA)
    groups = feed.select(
        "year", "fetched_at", F.posexplode(F.get(doc["data"], 0)["holiday"]).alias("group_pos", "g")
    )
    entries = groups.select(
        "year", "fetched_at", "group_pos", F.posexplode("g.list").alias("entry_pos", "e")
    )
    return entries.select(
        F.col("year").cast("int").alias("year"),
        "fetched_at",
        F.col("group_pos").cast("int").alias("group_pos"),
        F.col("entry_pos").cast("int").alias("entry_pos"),
        F.col("e.date").alias("date_text"),
        F.col("e.status").alias("status"),
    )


def newest_fetches(feed: DataFrame) -> DataFrame:
    """The newest fetch of each year (the greater body on an exact tie)."""
    latest = F.max(F.struct("fetched_at", "body"))
    return feed.groupBy("year").agg(latest.alias("_f")).select(
        "year", F.col("_f.fetched_at").alias("fetched_at"), F.col("_f.body").alias("body")
    )


def loose_date(c: str) -> Column:
    """A ``year-month-day`` text with 1 or 2 digit month and day as a date;
    NULL when unreadable."""
    padded = F.concat_ws(
        "-",
        F.regexp_extract(c, LOOSE_DATE, 1),
        F.lpad(F.regexp_extract(c, LOOSE_DATE, 2), 2, "0"),
        F.lpad(F.regexp_extract(c, LOOSE_DATE, 3), 2, "0"),
    )
    return F.when(F.col(c).rlike(LOOSE_DATE), typed_date(padded))


def dated_entries(feed: DataFrame) -> DataFrame:
    """Entries of the newest fetch per year with a readable date:
    ``date, year, group_pos, entry_pos, status``."""
    entries = holiday_feed_entries(newest_fetches(feed))
    return entries.select(
        loose_date("date_text").alias("date"), "year", "group_pos", "entry_pos", "status"
    ).where(F.col("date").isNotNull())


def document_order() -> Column:
    """Later year, then later group, then later entry wins."""
    return F.struct("year", "group_pos", "entry_pos")


def normalize_holidays(entries: DataFrame) -> DataFrame:
    """The holiday table from dated entries: the last entry per date wins;
    status '1' is kept only on Monday-Friday and '2' on any day; any other
    status is dropped. ``holiday, type``."""
    last = entries.groupBy("date").agg(F.max_by("status", document_order()).alias("status"))
    kept = last.where(
        ((F.col("status") == str(DAY_OFF)) & ~is_weekend("date"))
        | (F.col("status") == str(MAKE_UP_DAY))
    )
    return kept.select(F.col("date").alias("holiday"), F.col("status").cast("int").alias("type"))


def conflicting_entries(entries: DataFrame) -> DataFrame:
    """Dates listed more than once: ``date, entries, statuses`` (in document
    order) and ``winner``, the last entry's status. A date appears in a
    handful of entries at most, so its list is small."""
    ordered = F.sort_array(F.collect_list(F.struct(document_order().alias("o"), "status")))
    grouped = entries.groupBy("date").agg(
        F.count(F.lit(1)).cast("int").alias("entries"), ordered.alias("_s")
    )
    return grouped.where(F.col("entries") > 1).select(
        "date",
        "entries",
        F.transform("_s", lambda x: x["status"]).alias("statuses"),
        F.element_at("_s", -1)["status"].alias("winner"),
    )
