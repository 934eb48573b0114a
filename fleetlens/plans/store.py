"""The store of all hourly exports, and what is counted from it.

Each batch of new export files is stored under a number of its own, in steps:
first its raw lines, in one write; then the fact rows and counts made from
them; last the names of its files. Only batches with names are read. A run that
was stopped leaves a batch without names, and the next run finishes it from its
own lines before it looks for new files. So each file is stored once, whatever
arrives in between.

The counts are additive: records by export hour, event day, report day and
status. Reports built from them never read a record of an earlier hour again,
and a corrected holiday calendar changes them without a recount.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.catalog import FACT_TABLES, Tables, file_versions
from fleetlens.functions import duckdb_rules as q
from fleetlens.functions import rules
from fleetlens.operators.workdays import WorkCalendar
from fleetlens.plans.timeliness import BANDS, LAYOUTS, SOURCE_TABLES, timeliness_report
from fleetlens.session import state_root
from fleetlens.sources import sinks
from fleetlens.sources.dumps import EXPORT_KINDS, as_fact_rows, export_kind, lines_of_kind, parse_lines

HOUR = "yyyy-MM-dd'T'HH"
TABLE_SOURCES = {table: source for source, table in SOURCE_TABLES.items()}
COUNT_KEYS = ["source", "event_date", "report_date", "status"]


def export_hour() -> Column:
    """The hour that an export file's name gives, NULL for files named
    otherwise than ``<kind>.<database>.<day>T<hour>.<rest>``."""
    text = F.regexp_extract("export_file", r"(?s)\A[^.]*\.[^.]*\.(\d{4}-\d{2}-\d{2}T\d{2})\..*", 1)
    return F.when(export_kind().isin(*EXPORT_KINDS), F.try_to_timestamp(text, F.lit(HOUR)).cast("timestamp_ntz"))


def event_counts(rows: DataFrame, source: str, keys: list[str]) -> DataFrame:
    """Records by ``keys``, source, event day, report day and report status
    ('1', '0' or NULL). Days are NULL where they are not valid."""
    status = F.when(F.col("report_status").isin("1", "0"), F.col("report_status"))
    return rows.groupBy(
        *keys, F.lit(source).alias("source"), LAYOUTS[source].event_date().alias("event_date"),
        F.when(status == "1", rules.timestamp_date("reported_at")).alias("report_date"), status.alias("status"),
    ).agg(F.count("*").alias("n"))


class ExportStore:
    """The exports stored under ``root``, on top of the fact tables in ``tables``."""

    def __init__(self, spark: SparkSession, tables: Tables, root: str):
        self.spark, self.tables, self.root = spark, tables, root

    def _path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    def batches(self) -> list[int]:
        """The numbers of the stored batches."""
        return sinks.state_versions(self.spark, self._path("files"), "batch")

    def _read(self, name: str, batches: list[int], schema=None) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(*(self._path(name, f"batch={n}") for n in batches))

    def files(self) -> DataFrame:
        """The names of all stored export files."""
        batches = self.batches()
        return self._read("files", batches) if batches else self.spark.createDataFrame([], "export_file string")

    def add(self, lines: DataFrame) -> None:
        """Store the lines of every export file that is not stored yet. Lines
        are kept as they are, short, empty and repeated ones too. Files named
        otherwise than exports are kept aside: their lines are stored, but
        belong to no fact table and are not counted."""
        self._finish()
        new = lines.select("export_file").distinct().join(self.files(), "export_file", "left_anti")
        if not new.isEmpty():
            number = max(sinks.numbered_folders(self.spark, self._path("lines"), "batch"), default=0) + 1
            added = lines.join(new, "export_file", "left_semi").withColumn("export_hour", export_hour())
            added.write.parquet(self._path("lines", f"batch={number}"))
            self._finish()

    def _finish(self) -> None:
        """Complete the batches whose lines are stored and whose names are not."""
        done = self.batches()
        for number in sinks.state_versions(self.spark, self._path("lines"), "batch"):
            if number in done:
                continue
            lines = self._read("lines", [number])
            hourly = lines.where(F.col("export_hour").isNotNull())
            counts = []
            for kind, (table, layout) in EXPORT_KINDS.items():
                parsed = parse_lines(lines_of_kind(hourly, kind), layout, keep=["export_hour"])
                rows = as_fact_rows(parsed, ["export_hour", *self.tables[table].columns])
                sinks.append_batch(rows, self._path("facts", table), number)
                stored = self._read(f"facts/{table}", [number], rows.schema)
                counts.append(event_counts(stored, TABLE_SOURCES[table], ["export_hour"]))
            hours = hourly.select("export_hour").distinct().withColumns({"source": F.lit(None).cast("string"), "n": F.lit(0).cast("long")})
            united = counts[0]
            for frame in [*counts[1:], hours]:
                united = united.unionByName(frame, allowMissingColumns=True)
            sinks.append_batch(united, self._path("counts"), number)
            sinks.append_batch(lines.select("export_file").distinct(), self._path("files"), number)

    def facts(self, table: str) -> DataFrame:
        """A fact table with the rows of all stored exports."""
        start, batches = self.tables[table], self.batches()
        if not batches:
            return start
        return start.unionByName(self._read(f"facts/{table}", batches, start.schema))

    def with_exports(self, **overrides: DataFrame) -> Tables:
        """The folder's tables, with all stored exports in the fact tables."""
        facts = {table: self.facts(table) for table in FACT_TABLES}
        return Tables(self.spark, self.tables.folder, {**self.tables.overrides, **facts, **overrides})

    def starting_counts(self) -> DataFrame:
        """The counts of the fact tables without any export. They are made once
        for each state of these tables' files."""
        versions = repr([file_versions(self.tables[table]) for table in FACT_TABLES])
        path = self._path("start", hashlib.sha1(versions.encode()).hexdigest()[:16])
        if not sinks.state_versions(self.spark, path):
            parts = [event_counts(self.tables[table], source, []) for source, table in SOURCE_TABLES.items()]
            united = parts[0]
            for frame in parts[1:]:
                united = united.unionByName(frame)
            sinks.replace_table(united, path)
        return sinks.read_published(self.spark, path)

    def counts(self) -> DataFrame:
        """``export_hour`` (NULL for the starting rows), source, event day,
        report day, status and number of records. An hour without records has
        one row without a source."""
        start, batches = self.starting_counts().withColumn("export_hour", F.lit(None).cast("timestamp_ntz")), self.batches()
        return start.unionByName(self._read("counts", batches)) if batches else start

    def timeliness(self, source: str, calendar: WorkCalendar) -> DataFrame:
        """One of the timeliness reports, from the counts alone."""
        pairs = self.counts().where((F.col("source") == source) & (F.col("status") == "1") & F.col("event_date").isNotNull() & F.col("report_date").isNotNull())
        pairs = pairs.groupBy("event_date", "report_date").agg(F.sum("n").alias("n"))
        return timeliness_report(pairs, calendar, BANDS[source], weight="n")

    def record_totals(self) -> DataFrame:
        """Production and sale records in the store, as one row with ``type`` 2."""
        def of(source: str) -> Column:
            return F.coalesce(F.sum(F.when(F.col("source") == source, F.col("n"))), F.lit(0))

        return self.counts().agg(of("production").alias("production_total"), of("sale").alias("sale_total")).withColumn("type", F.lit(2))

    def growth(self) -> DataFrame:
        """For each export hour and source, the lines added and the rows the
        store then held, in all and by report status."""
        counts = self.counts()
        measures = {"added": F.lit(True), "reported": F.col("status") == "1", "pending": F.col("status") == "0"}
        sums = [F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).alias(name) for name, cond in measures.items()]
        by_hour = counts.groupBy("export_hour", "source").agg(*sums)
        hours = counts.where("export_hour is not null").select("export_hour").distinct()
        every = hours.unionByName(self.spark.createDataFrame([(None,)], hours.schema))
        every = every.withColumn("source", F.explode(F.array(*map(F.lit, SOURCE_TABLES))))
        filled = every.join(
            by_hour.withColumnsRenamed({"export_hour": "hour", "source": "of"}),
            F.col("export_hour").eqNullSafe(F.col("hour")) & (F.col("source") == F.col("of")), "left",
        )
        so_far = Window.partitionBy("source").orderBy(F.asc_nulls_first("export_hour")).rowsBetween(Window.unboundedPreceding, 0)
        total = {name: F.coalesce(F.sum(column).over(so_far), F.lit(0)) for name, column in (("total", "added"), ("reported", "reported"), ("pending", "pending"))}
        shown = filled.select("export_hour", "source", F.coalesce("added", F.lit(0)).alias("added"), *(c.alias(name) for name, c in total.items()))
        return shown.where("export_hour is not null")

    def timeliness_revisions(self, calendar: WorkCalendar) -> DataFrame:
        """For each export hour, source and event day with new reported records:
        how many were on time and late, and the day's figures from then on."""
        pairs = self.counts().where("status = '1' and event_date is not null and report_date is not null")
        lags = calendar.with_working_days(pairs, "event_date", "report_date", "lag")
        limit = F.when(F.col("source") == "production", BANDS["production"][0]).otherwise(BANDS["sale"][0])
        days = lags.groupBy("export_hour", "source", "event_date").agg(
            F.sum(F.when(F.col("lag") <= limit, F.col("n")).otherwise(0)).alias("added_on_time"),
            F.sum(F.when(F.col("lag") > limit, F.col("n")).otherwise(0)).alias("added_late"),
        )
        so_far = Window.partitionBy("source", "event_date").orderBy(F.asc_nulls_first("export_hour")).rowsBetween(Window.unboundedPreceding, 0)
        totals = {"on_time": F.sum("added_on_time").over(so_far), "late": F.sum("added_late").over(so_far)}
        return days.withColumns(totals).where("export_hour is not null")


def store_of(spark: SparkSession, folder: str) -> ExportStore:
    """The store that belongs to a folder of tables, under the shared state folder."""
    name = hashlib.sha1(folder.encode()).hexdigest()[:16]
    return ExportStore(spark, Tables(spark, folder), os.path.join(state_root(spark), "reload", name, "store"))


def hourly_timeliness_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Store the newest export and show, for each hour, which event days' figures
    in the four timeliness reports it changed, and to what."""
    store = store_of(spark, folder)
    store.add(store.tables.export_lines)
    return store.timeliness_revisions(WorkCalendar.from_table(spark, store.tables.calendar))


# -- the same results in DuckDB SQL, as an independent check ----------------

def _records_sql() -> str:
    """``x``: every record of the tables and the export, with its hour, source,
    event text, status and report time."""
    positions = {"veh_produce": (4, 12, 13), "veh_sale": (4, 11, 12), "repair_record": (3, 10, 11), "battery_retire": (4, 12, 13)}
    parts = []
    for kind, places in positions.items():
        table = EXPORT_KINDS[kind][0]
        source = TABLE_SOURCES[table]
        fields = ", ".join(f"f[{n + 1}] AS {name}" for n, name in zip(places, ("event", "status", "reported_at"), strict=True))
        parts.append(f"SELECT NULL AS hour, '{source}' AS source, {LAYOUTS[source].event_col} AS event, report_status AS status, reported_at FROM {table}")
        parts.append(
            f"SELECT try_strptime(split_part(export_file, '.', 3), '%Y-%m-%dT%H') AS hour, '{source}' AS source, {fields} FROM "
            f"(SELECT *, string_split(replace(line, '\"', ''), chr(9)) AS f FROM export_lines WHERE split_part(export_file, '.', 1) = '{kind}')"
        )
    return f"x AS ({' UNION ALL '.join(parts)})"


EXPORT_STORE_GROWTH_SQL = (
    f"WITH {_records_sql()}, h AS (SELECT DISTINCT hour FROM x WHERE hour IS NOT NULL), s AS (SELECT DISTINCT source FROM x) "
    "SELECT h.hour AS export_hour, s.source, count_if(coalesce(x.hour = h.hour, false)) AS added, count(*) AS total, "
    "count_if(status = '1') AS reported, count_if(status = '0') AS pending FROM h CROSS JOIN s "
    "JOIN x ON x.source = s.source AND (x.hour IS NULL OR x.hour <= h.hour) GROUP BY ALL"
)


def _revisions_sql() -> str:
    event = f"CASE source WHEN 'production' THEN {q.ts_date('event')} ELSE {q.typed_date('event')} END"
    calendar = q.calendar_cte("SELECT min(least(a, b)) FROM ev", "SELECT max(greatest(a, b)) FROM ev")
    on_time = f"lag <= CASE source WHEN 'production' THEN {BANDS['production'][0]} ELSE {BANDS['sale'][0]} END"
    return (
        f"WITH {q.holidays_cte()}, {_records_sql()}, ev AS (SELECT hour, source, {event} AS a, {q.ts_date('reported_at')} AS b, count(*) AS n "
        f"FROM x WHERE status = '1' AND {event} IS NOT NULL AND {q.valid_ts('reported_at')} GROUP BY ALL), {calendar}, "
        f"lags AS (SELECT *, {on_time} AS good FROM (SELECT ev.*, {q.working_days('ev.a', 'ev.b')} AS lag FROM ev)), "
        "d AS (SELECT hour, source, a, CAST(coalesce(sum(n) FILTER (good), 0) AS BIGINT) AS g, CAST(coalesce(sum(n) FILTER (NOT good), 0) AS BIGINT) AS l FROM lags GROUP BY ALL) "
        "SELECT d.hour AS export_hour, d.source, d.a AS event_date, d.g AS added_on_time, d.l AS added_late, "
        "CAST(sum(e.g) AS BIGINT) AS on_time, CAST(sum(e.l) AS BIGINT) AS late FROM d JOIN d e ON e.source = d.source AND e.a = d.a "
        "AND (e.hour IS NULL OR e.hour <= d.hour) WHERE d.hour IS NOT NULL GROUP BY ALL"
    )


HOURLY_TIMELINESS_REVISIONS_SQL = _revisions_sql()
