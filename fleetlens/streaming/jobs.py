"""Streaming versions of the reports, kept current as records land.

Each job processes what has landed and returns its published result. The
aggregations keep their state in the checkpoint, so late rows update the
dates they belong to; the sinks are written per batch id and read back as
the current result.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fleetlens.catalog import CALENDAR, EXPORT_LINES, PRODUCTION, REPAIR, RETIREMENT, SALE, Tables
from fleetlens.functions import duckdb_rules as q
from fleetlens.functions import rules
from fleetlens.operators.enrich import with_plate_region
from fleetlens.operators.screening import pending_starts, reported_events, tagged_union
from fleetlens.operators.summaries import band_conditions
from fleetlens.operators.workdays import WorkCalendar
from fleetlens.plans.exports import EXPORT_KINDS, parsed_export
from fleetlens.plans.reminders import (
    AS_OF,
    BACKLOG_BANDS,
    PRODUCTION_START,
    backlog_counts,
    pending_candidates,
)
from fleetlens.plans.reminders import OVERDUE_VEHICLES_SQL, PENDING_BACKLOG_BY_ENTERPRISE_SQL, RECORD_TOTALS_SQL
from fleetlens.plans.timeliness import BANDS, LAYOUTS, lags_sql
from fleetlens.sources import sinks
from fleetlens.sources.change_log import ChangeLog
from fleetlens.sources.dumps import export_kind, export_source_db
from fleetlens.sources.lookups import plate_region_lookup, reminder_days
from fleetlens.streaming.streams import read_table_stream, run_available, stream_folder

FACT_STREAMS = {"production": PRODUCTION, "sale": SALE, "repair": REPAIR, "retirement": RETIREMENT}
BAND_COUNT = 5


def _band_index(source: str) -> F.Column:
    """1-5: the lag band of a row under its source's bounds."""
    index = None
    for i, cond in enumerate(band_conditions("lag", BANDS[source]), start=1):
        index = F.when(cond, i) if index is None else index.when(cond, i)
    return index


def _timeliness_counts(events: DataFrame, keys: list) -> DataFrame:
    band = None
    for source in LAYOUTS:
        cond = F.col("source") == source
        band = F.when(cond, _band_index(source)) if band is None else band.when(cond, _band_index(source))
    banded = events.withColumn("_band", band)
    counts = [F.count_if(F.col("_band") == i).alias(f"band_{i}") for i in range(1, BAND_COUNT + 1)]
    return banded.groupBy(*keys).agg(*counts)


def _with_split(df: DataFrame, keys: list) -> DataFrame:
    late = sum((F.col(f"band_{i}") for i in range(2, BAND_COUNT + 1)), F.lit(0).cast("long"))
    return df.select(
        *keys, F.col("band_1").alias("on_time"), late.alias("late"),
        *[f"band_{i}" for i in range(1, BAND_COUNT + 1)],
    )


def stream_timeliness(spark: SparkSession, folder: str) -> DataFrame:
    """The four timeliness reports, updated as fact files land: one row per
    source and event date. The published table is replaced by each batch's
    complete result (the key space is sources times days)."""
    base = stream_folder(spark, "timeliness", folder)
    calendar = WorkCalendar.from_table(spark, Tables(spark, folder)[CALENDAR])
    frames = [
        (source, reported_events(read_table_stream(spark, folder, table), LAYOUTS[source]))
        for source, table in FACT_STREAMS.items()
    ]
    events = calendar.with_working_days(
        tagged_union(frames, "source"), "event_date", "report_date", "lag"
    )
    counts = _timeliness_counts(events, ["source", "event_date"])
    published = os.path.join(base, "published")

    def publish(batch: DataFrame, batch_id: int) -> None:
        sinks.replace_table(batch, published)

    run_available(
        counts.writeStream.outputMode("complete").foreachBatch(publish), os.path.join(base, "checkpoint")
    )
    return _with_split(sinks.read_published(spark, published), ["source", "event_date"])


def stream_overdue_alerts(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """One alert per pending production or sale row that is overdue at
    ``as_of`` (``vin, data_type, start_date``).

    Pending rows are kept as they land. A run raises an alert for the new ones
    that are overdue, and for the older ones that have become overdue since the
    last run, so a row is alerted on its day whether or not anything lands then,
    and only once. What is overdue are the rows that started before one cut-off
    date, so a run reads the pending rows between two dates and joins nothing."""
    base = stream_folder(spark, "overdue_alerts", folder)
    pending, raised, runs = (os.path.join(base, name) for name in ("pending", "alerts", "runs"))
    candidates = pending_candidates(read_table_stream(spark, folder, PRODUCTION), read_table_stream(spark, folder, SALE))

    def keep(batch: DataFrame, batch_id: int) -> None:
        sinks.append_batch(batch, pending, batch_id)

    run_available(candidates.writeStream.foreachBatch(keep), os.path.join(base, "checkpoint"))

    tables = Tables(spark, folder)
    cutoff = WorkCalendar.from_table(spark, tables.calendar).overdue_cutoff(as_of, reminder_days(tables.reminder))
    past = sinks.state_versions(spark, runs)
    seen, alerted = sinks.read_state(spark, runs).first() if past else (-1, cutoff)
    batches = sinks.state_versions(spark, pending, "batch")
    if batches and (batches[-1] > seen or cutoff > alerted):
        rows = sinks.read_sliced(spark, pending)
        fresh = (F.col("batch") > seen) & (F.col("start_date") < F.greatest(F.lit(cutoff), F.lit(alerted)))
        due = (F.col("batch") <= seen) & (F.col("start_date") >= F.lit(alerted)) & (F.col("start_date") < F.lit(cutoff))
        run = len(past) + 1
        sinks.append_batch(rows.where(fresh | due).select("vin", "data_type", "start_date"), raised, run, batch_col="run")
        # Until this is written, the run counts as not done and writes the same alerts again.
        sinks.write_state(spark.createDataFrame([(batches[-1], max(cutoff, alerted))], "seen long, alerted date"), runs, run)
    alerts = _read_batches(spark, raised, candidates.schema)
    return alerts.where(F.col("start_date") < F.lit(cutoff)).select("vin", "data_type", "start_date")


def _read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """All batches written under ``root``; empty when no batch had rows."""
    try:
        return sinks.read_sliced(spark, root)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def stream_export_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines ingested as their files land: each batch appends its
    lines to the fact tables and records line counts per export file; the
    result sums those counts per file."""
    base = stream_folder(spark, "export_ingest", folder)
    tables = Tables(spark, folder)
    fact_columns = {table: tables[table].columns for table, _ in EXPORT_KINDS.values()}
    lines = read_table_stream(spark, folder, EXPORT_LINES)
    facts_root = os.path.join(base, "facts")
    counts_root = os.path.join(base, "file_counts")

    def ingest(batch: DataFrame, batch_id: int) -> None:
        for kind in EXPORT_KINDS:
            table = EXPORT_KINDS[kind][0]
            sinks.append_batch(
                parsed_export(batch, kind, fact_columns[table]), f"{facts_root}/{table}", batch_id
            )
        per_file = batch.groupBy("export_file").agg(
            F.count(F.lit(1)).alias("lines"), F.count_if(F.length("line") == 0).alias("empty_lines")
        )
        sinks.append_batch(per_file, counts_root, batch_id)

    run_available(lines.writeStream.foreachBatch(ingest), os.path.join(base, "checkpoint"))
    counts = sinks.read_sliced(spark, counts_root)
    return counts.groupBy("export_file").agg(
        F.sum("lines").alias("lines"), F.sum("empty_lines").alias("empty_lines")
    ).select(
        "export_file",
        export_kind().alias("kind"),
        export_source_db().alias("source_db"),
        "lines",
        "empty_lines",
    )


def stream_record_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running raw row counts of the production and sale streams; each update
    replaces only the ``type`` 2 slice of the totals table."""
    base = stream_folder(spark, "record_totals", folder)
    tagged = tagged_union(
        [
            (1, read_table_stream(spark, folder, PRODUCTION).select()),
            (2, read_table_stream(spark, folder, SALE).select()),
        ],
        "t",
    )
    totals = tagged.agg(
        F.count_if(F.col("t") == 1).alias("production_total"),
        F.count_if(F.col("t") == 2).alias("sale_total"),
    )
    root = os.path.join(base, "totals")

    def publish(batch: DataFrame, batch_id: int) -> None:
        sinks.replace_slice(batch, root, "type", 2)

    run_available(
        totals.writeStream.outputMode("complete").foreachBatch(publish), os.path.join(base, "checkpoint")
    )
    return sinks.read_slices(spark, root).where(F.col("type") == 2).select(
        "production_total", "sale_total", F.col("type").cast("int").alias("type")
    )


def stream_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sales per plate province, updated as (possibly late) sale files
    land. Each batch writes only the days it changed, to a log that is folded
    into snapshots; the current count of a day is its latest one."""
    base = stream_folder(spark, "daily_sales", folder)
    tables = Tables(spark, folder)
    sales = read_table_stream(spark, folder, SALE).select(
        "plate", rules.typed_date("sale_date").alias("sale_date")
    ).where(F.col("sale_date").isNotNull())
    located = with_plate_region(sales, plate_region_lookup(tables.plate_province))
    daily = located.groupBy("sale_date", "province").agg(F.count(F.lit(1)).alias("n"))
    log = ChangeLog(spark, os.path.join(base, "daily"), latest_counts)

    def record(batch: DataFrame, batch_id: int) -> None:
        log.append(batch.withColumn("changed_in", F.lit(batch_id).cast("long")), batch_id)

    run_available(
        daily.writeStream.outputMode("update").foreachBatch(record), os.path.join(base, "checkpoint")
    )
    current = log.read()
    return spark.createDataFrame([], daily.schema) if current is None else current.drop("changed_in")


def latest_counts(changes: DataFrame) -> DataFrame:
    """The latest count of each day and province."""
    return changes.groupBy("sale_date", "province").agg(
        F.max_by("n", "changed_in").alias("n"), F.max("changed_in").alias("changed_in")
    )


def stream_pending_backlog(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Pending production reports per enterprise and waiting band at
    ``as_of``, kept current as production files land. The band edges are
    cut-off dates read once from the calendar, so each batch is a filter and
    a partial aggregate with no calendar lookup per row; the published table
    is replaced by each batch's complete result (one row per enterprise)."""
    base = stream_folder(spark, "pending_backlog", f"{folder}|{as_of}")
    calendar = WorkCalendar.from_table(spark, Tables(spark, folder)[CALENDAR])
    cutoffs = calendar.overdue_cutoffs(as_of, list(BACKLOG_BANDS))
    rows = pending_starts(
        read_table_stream(spark, folder, PRODUCTION), PRODUCTION_START, extra=["enterprise_code"]
    )
    counts = backlog_counts(rows, cutoffs)
    published = os.path.join(base, "published")

    def publish(batch: DataFrame, batch_id: int) -> None:
        sinks.replace_table(batch, published)

    run_available(
        counts.writeStream.outputMode("complete").foreachBatch(publish), os.path.join(base, "checkpoint")
    )
    return sinks.read_published(spark, published)


# Late-data policy of the watermarked timeliness counts: a day's window
# closes this long after the newest event time seen.
WATERMARK_DELAY = "30 days"


def _future_events_root(spark: SparkSession, folder: str) -> str:
    return os.path.join(stream_folder(spark, "timeliness_watermarked", folder), "future_events")


def future_dated_events(spark: SparkSession, folder: str) -> DataFrame:
    """The events that ``stream_timeliness_watermarked`` set aside because they
    were dated after the day of its run: ``source, event_date, report_date``."""
    schema = "source string, event_date date, report_date date"
    return _read_batches(spark, _future_events_root(spark, folder), schema).select("source", "event_date", "report_date")


def stream_timeliness_watermarked(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Production and sale timeliness per event day in event-time windows
    closed by a watermark; rows arriving after their day's window closed are
    dropped, and each closed day is emitted once. Events dated after ``as_of``,
    the day of the run, would close every window before them, so they are set
    aside instead (``future_dated_events``)."""
    base = stream_folder(spark, "timeliness_watermarked", folder)
    calendar = WorkCalendar.from_table(spark, Tables(spark, folder)[CALENDAR])
    frames = [
        (source, reported_events(read_table_stream(spark, folder, FACT_STREAMS[source]), LAYOUTS[source]))
        for source in ("production", "sale")
    ]
    dated = tagged_union(frames, "source")
    set_aside = _future_events_root(spark, folder)

    def reject(batch: DataFrame, batch_id: int) -> None:
        sinks.append_batch(batch, set_aside, batch_id)

    future = dated.where(F.col("event_date") > F.lit(as_of)).select("source", "event_date", "report_date")
    run_available(future.writeStream.foreachBatch(reject), os.path.join(base, "future_checkpoint"))
    events = calendar.with_working_days(
        dated.where(F.col("event_date") <= F.lit(as_of)), "event_date", "report_date", "lag"
    ).withColumn("event_time", F.col("event_date").cast("timestamp"))
    windowed = events.withWatermark("event_time", WATERMARK_DELAY).withColumn(
        "day", F.window("event_time", "1 day")
    )
    counts = _timeliness_counts(windowed, ["source", "day"]).select(
        "source", F.to_date(F.col("day.start")).alias("event_date"),
        *[f"band_{i}" for i in range(1, BAND_COUNT + 1)],
    )
    closed = os.path.join(base, "closed_days")

    def append(batch: DataFrame, batch_id: int) -> None:
        sinks.append_batch(batch, closed, batch_id)

    run_available(counts.writeStream.outputMode("append").foreachBatch(append), os.path.join(base, "checkpoint"))
    return _with_split(_read_batches(spark, closed, counts.schema), ["source", "event_date"])


# -- the final results in DuckDB SQL, as an independent check ---------------

def _stream_timeliness_sql() -> str:
    def bands(source: str) -> list[str]:
        b = BANDS[source]
        return [f"lag <= {b[0]}"] + [f"lag BETWEEN {lo + 1} AND {hi}" for lo, hi in zip(b, b[1:])] + [f"lag > {b[-1]}"]

    cols = []
    for i in range(BAND_COUNT):
        cases = " ".join(f"WHEN '{src}' THEN {bands(src)[i]}" for src in LAYOUTS)
        cols.append(f"count_if(CASE source {cases} END) AS band_{i + 1}")
    first = " ".join(f"WHEN '{src}' THEN {bands(src)[0]}" for src in LAYOUTS)
    return (
        f"{lags_sql(list(LAYOUTS))} SELECT source, a AS event_date, count_if(CASE source {first} END) AS on_time, "
        f"count_if(NOT (CASE source {first} END)) AS late, {', '.join(cols)} FROM lags GROUP BY ALL"
    )


STREAM_TIMELINESS_SQL = _stream_timeliness_sql()

STREAM_OVERDUE_ALERTS_SQL = OVERDUE_VEHICLES_SQL.replace(
    "SELECT vin, CAST(data_type AS INTEGER) AS data_type FROM aged",
    "SELECT vin, CAST(data_type AS INTEGER) AS data_type, s AS start_date FROM aged",
)

STREAM_EXPORT_INGEST_SQL = (
    "SELECT export_file, split_part(export_file, '.', 1) AS kind, split_part(export_file, '.', 2) "
    "AS source_db, count(*) AS lines, count_if(length(line) = 0) AS empty_lines FROM export_lines GROUP BY 1"
)

STREAM_RECORD_TOTALS_SQL = RECORD_TOTALS_SQL

STREAM_DAILY_SALES_SQL = (
    "WITH pl AS (SELECT license_initial, max(province_name) AS province FROM plate_province "
    "WHERE city_level = 1 GROUP BY 1) SELECT "
    f"{q.typed_date('s.sale_date')} AS sale_date, pl.province, count(*) AS n FROM sale_record s "
    "LEFT JOIN pl ON pl.license_initial = (CASE WHEN length(s.plate) >= 1 THEN substr(s.plate, 1, 1) END) "
    f"WHERE {q.valid_date('s.sale_date')} GROUP BY ALL"
)

STREAM_PENDING_BACKLOG_SQL = PENDING_BACKLOG_BY_ENTERPRISE_SQL
