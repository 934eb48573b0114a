"""The hourly reload: store the newest export, refresh the holiday calendar,
run the nine reports and publish them.

The reports cover every export stored so far. Those on timeliness and the
totals come from the store's counts; the others read the records. Each step
publishes one table and then leaves a marker, so a reload that was stopped
resumes after the last marker, and until a table's new version is complete its
readers see the old one. Written tables also cut the lineage between steps, so
a lost executor recomputes at most the step it was running.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.catalog import (
    FACT_TABLES,
    HOLIDAY_FEED,
    ID_AREA,
    MODEL,
    PLATE_PROVINCE,
    REGISTRY,
    REMINDER,
    Tables,
    file_versions,
)
from fleetlens.operators.workdays import WorkCalendar
from fleetlens.plans import fleet, reminders, trends
from fleetlens.plans.calendar import rebuilt_holidays
from fleetlens.plans.exports import line_counts
from fleetlens.plans.store import ExportStore, store_of
from fleetlens.session import state_root
from fleetlens.sources import sinks

AS_OF = dt.date(2027, 1, 8)
DEPARTMENT = "D0100"

# The published reports: those made from the store's counts, by their source,
# those made from the records, by their job, and the totals.
COUNTED_REPORTS = {
    "production_timeliness": "production",
    "sale_timeliness": "sale",
    "repair_timeliness": "repair",
    "retirement_timeliness": "retirement",
}
REPORTS: dict[str, Callable[..., DataFrame]] = {
    "production_sales_trend": trends.production_sales_trend,
    "overdue_vehicles": reminders.overdue_vehicles,
    "fleet_age_distribution": fleet.fleet_age_distribution,
    "owner_portrait": fleet.owner_portrait,
}
TOTALS = "record_totals"


def _exists(spark: SparkSession, path: str) -> bool:
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def hourly_reload(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: dt.date = AS_OF,
    depart_id: str = DEPARTMENT,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Run the reload over the tables in ``folder`` and return one row per
    published table: ``step, target, rows``. ``sinks.read_published`` reads a
    target; the totals are a slice of their table.

    ``output`` is the reload's folder (by default one per input folder under
    the shared state folder). It holds the store of all exports and the
    published tables, always at the same address. Progress is kept by what the
    reports are made from: a rerun over the same exports and tables resumes
    where it stopped, and any change starts a new run over everything stored."""
    tables = Tables(spark, folder)
    base = output or os.path.join(
        state_root(spark), "reload", hashlib.sha1(folder.encode()).hexdigest()[:16]
    )
    run_ts = run_ts or dt.datetime.now(dt.UTC).replace(tzinfo=None)
    done: list[tuple[str, str]] = []

    # 1. Consolidate: store the files that are new.
    store = ExportStore(spark, tables, os.path.join(base, "store"))
    store.add(tables.export_lines)
    read = (*FACT_TABLES, HOLIDAY_FEED, PLATE_PROVINCE, ID_AREA, REMINDER, REGISTRY, MODEL)
    inputs = [file_versions(tables[name]) for name in read]
    run = hashlib.sha1(repr((store.batches(), inputs)).encode()).hexdigest()[:16]
    progress = os.path.join(base, "progress", f"{as_of}-{run}")

    def step(name: str, target: str, write: Callable[[], None]) -> None:
        marker = os.path.join(progress, name.replace(" ", "-"))
        if not _exists(spark, f"{marker}/_SUCCESS"):
            write()
            spark.range(1).write.mode("overwrite").parquet(marker)
        done.append((name, target))

    counts_path = os.path.join(base, "export_counts")
    step("export counts", counts_path, lambda: sinks.replace_table(line_counts(tables.export_lines), counts_path))

    # 2. Refresh the holiday calendar from the feed (replaced whole, no stamps).
    holidays_path = os.path.join(base, "holidays")
    step("holidays", holidays_path,
         lambda: sinks.replace_table(rebuilt_holidays(tables.holiday_feed), holidays_path))

    listing = os.path.join(base, "vehicle_models")
    step("vehicle models", listing, lambda: sinks.replace_table(fleet.vehicle_model_lookup(spark, folder), listing))

    # 3. The reports over all stored records and the refreshed calendar.
    refreshed = sinks.read_published(spark, holidays_path).select(
        "holiday", "type", F.lit(run_ts).cast("timestamp_ntz").alias("updated_at")
    )
    current = store.with_exports(work_calendar=refreshed)
    calendar = WorkCalendar.from_table(spark, refreshed)
    jobs: dict[str, Callable[[], DataFrame]] = {
        name: lambda source=source: store.timeliness(source, calendar) for name, source in COUNTED_REPORTS.items()
    } | {name: lambda job=job: job(spark, folder, tables=current) for name, job in REPORTS.items()}
    reports = os.path.join(base, "reports")
    for name, job in jobs.items():
        target = os.path.join(reports, name)
        step(name, target, lambda job=job, target=target: sinks.publish_snapshot(job(), target, run_ts, depart_id))
    totals_root = os.path.join(reports, TOTALS)
    step(TOTALS, f"{totals_root}/type=2", lambda: sinks.replace_slice(
        sinks.stamp(store.record_totals(), run_ts), totals_root, "type", 2
    ))

    counts = [
        sinks.read_published(spark, target).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("step"), F.lit(target).alias("target"), "rows"
        )
        for name, target in done
    ]
    out = counts[0]
    for frame in counts[1:]:
        out = out.unionByName(frame)
    return out


def export_store_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Store the newest export, publish all reports over the whole store, and
    return how each fact table grew hour by hour."""
    store = store_of(spark, folder)
    hourly_reload(spark, folder, output=os.path.dirname(store.root))
    return store.growth()
