"""Streams over files that land over time, and the restartable reload.

The fact rows here are made up for the tests: a handful of production and
sale records with only the columns the streams read. Each test writes its
tables into its own temporary folder and adds files between runs."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from conftest import duck_over
from fleetlens.catalog import CALENDAR, PRODUCTION, SALE
from fleetlens.plans.reload import hourly_reload
from fleetlens.sources import sinks
from fleetlens.sources.change_log import ChangeLog
from fleetlens.streaming import jobs

FACT_SCHEMA = "vin string, produced_at string, sale_date string, report_status string, reported_at string"


def _land(spark, folder, table, rows):
    """Write ``rows`` as one more file of ``table`` (a folder of files)."""
    spark.createDataFrame(rows, FACT_SCHEMA).coalesce(1).write.mode("append").parquet(
        os.path.join(folder, f"{table}.parquet")
    )


def _copy_calendar(spark, source_folder, folder):
    spark.read.parquet(os.path.join(source_folder, f"{CALENDAR}.parquet")).write.parquet(
        os.path.join(folder, f"{CALENDAR}.parquet")
    )


def _production(day: dt.date, vin: str):
    stamp = f"{day.isoformat()} 10:00:00"
    reported = f"{(day + dt.timedelta(days=1)).isoformat()} 10:00:00"
    return (vin, stamp, None, "1", reported)


def _sale(day: dt.date, vin: str):
    reported = f"{(day + dt.timedelta(days=2)).isoformat()} 09:00:00"
    return (vin, None, day.isoformat(), "1", reported)


def test_totals_follow_new_files_without_double_counting(spark, tmp_path):
    folder = str(tmp_path)
    day = dt.date(2024, 5, 6)
    _land(spark, folder, PRODUCTION, [_production(day, f"P{i}") for i in range(3)])
    _land(spark, folder, SALE, [_sale(day, "S0")])
    first = jobs.stream_record_totals(spark, folder).collect()
    assert [(r.production_total, r.sale_total) for r in first] == [(3, 1)]

    _land(spark, folder, PRODUCTION, [_production(day, "P9")])
    _land(spark, folder, SALE, [_sale(day, "S1"), _sale(day, "S1")])
    second = jobs.stream_record_totals(spark, folder).collect()
    assert [(r.production_total, r.sale_total) for r in second] == [(4, 3)]

    # Nothing new: the checkpoint holds the files already read.
    third = jobs.stream_record_totals(spark, folder).collect()
    assert [(r.production_total, r.sale_total) for r in third] == [(4, 3)]


def test_watermark_closes_days_and_drops_late_rows(spark, tmp_path, small_folder):
    folder = str(tmp_path)
    _copy_calendar(spark, small_folder, folder)
    start = dt.date(2024, 1, 1)
    days = [start + dt.timedelta(days=i) for i in range(91)]  # 2024-01-01 .. 2024-03-31
    _land(spark, folder, PRODUCTION, [_production(d, f"P{i}") for i, d in enumerate(days)])
    _land(spark, folder, SALE, [_sale(days[-1], "S0")])

    closed = jobs.stream_timeliness_watermarked(spark, folder)
    rows = {(r.source, r.event_date): r for r in closed.collect()}
    # The newest event is 2024-03-31, so days ending on or before 2024-03-01
    # are closed; later days stay open.
    production_days = sorted(d for s, d in rows if s == "production")
    assert production_days[0] == start
    assert production_days[-1] == dt.date(2024, 2, 29)

    # A row for a closed day arrives late and is dropped; a newer event
    # moves the watermark on and closes more days.
    late_and_new = [_production(dt.date(2024, 1, 15), "LATE"), _production(dt.date(2024, 5, 15), "NEW")]
    _land(spark, folder, PRODUCTION, late_and_new)
    closed = jobs.stream_timeliness_watermarked(spark, folder)
    rows = {(r.source, r.event_date): r for r in closed.collect()}
    jan15 = rows[("production", dt.date(2024, 1, 15))]
    assert jan15.on_time + jan15.late == 1
    assert max(d for s, d in rows if s == "production") == dt.date(2024, 3, 31)
    assert ("sale", days[-1]) in rows
    production = closed.where(F.col("source") == "production")
    every_day = production.agg(F.sum(F.col("on_time") + F.col("late"))).first()[0]
    assert every_day == len(days)


def test_an_event_of_the_far_future_closes_no_window(spark, tmp_path, small_folder):
    folder = str(tmp_path)
    _copy_calendar(spark, small_folder, folder)
    _land(spark, folder, PRODUCTION, [_production(dt.date(2024, 3, 4), "P0")])
    _land(spark, folder, SALE, [("S0", None, "2204-03-05", "1", "2024-03-07 09:00:00")])
    assert jobs.stream_timeliness_watermarked(spark, folder).count() == 0
    _land(spark, folder, PRODUCTION, [_production(dt.date(2024, 3, 6), "P1"), _production(dt.date(2024, 6, 3), "P2")])
    jobs.stream_timeliness_watermarked(spark, folder)
    _land(spark, folder, PRODUCTION, [_production(dt.date(2024, 6, 4), "P3")])
    closed = jobs.stream_timeliness_watermarked(spark, folder).collect()
    assert {r.event_date for r in closed} == {dt.date(2024, 3, 4), dt.date(2024, 3, 6)}
    aside = jobs.future_dated_events(spark, folder).collect()
    assert [(r.source, r.event_date) for r in aside] == [("sale", dt.date(2204, 3, 5))]


def test_reload_resumes_without_redoing_steps(spark, tmp_path, small_folder):
    output = str(tmp_path / "reload")
    first = sorted(tuple(r) for r in hourly_reload(spark, small_folder, output=output).collect())
    markers = {
        root: os.path.getmtime(os.path.join(root, "_SUCCESS"))
        for root, _, files in os.walk(output)
        if "_SUCCESS" in files
    }
    assert markers
    second = sorted(tuple(r) for r in hourly_reload(spark, small_folder, output=output).collect())
    assert first == second
    for root, mtime in markers.items():
        assert os.path.getmtime(os.path.join(root, "_SUCCESS")) == mtime, root

    # The published totals count the stored rows plus the appended export
    # lines of each kind, counted here by DuckDB.
    con = duck_over(small_folder)

    def expected(table, kind):
        stored = con.execute(f"SELECT count(*) FROM {table}").fetchall()[0][0]
        lines = con.execute(
            f"SELECT count(*) FROM export_lines WHERE split_part(export_file, '.', 1) = '{kind}'"
        ).fetchall()[0][0]
        return stored + lines

    targets = {step: target for step, target, _ in first}
    totals = sinks.read_published(spark, targets["record_totals"]).collect()
    assert [(r.production_total, r.sale_total) for r in totals] == [
        (expected(PRODUCTION, "veh_produce"), expected(SALE, "veh_sale"))
    ]
    report = sinks.read_published(spark, targets["production_timeliness"])
    assert report.columns[:2] == ["id", "create_time"] and report.columns[-1] == "depart_id"
    assert report.select("id").distinct().count() == report.count()


def test_reload_of_a_newer_export_recomputes(spark, tmp_path, small_folder):
    folder = str(tmp_path / "tables")
    for name in os.listdir(small_folder):
        if name.endswith(".parquet"):
            spark.read.parquet(os.path.join(small_folder, name)).write.parquet(os.path.join(folder, name))
    output = str(tmp_path / "reload")
    first = {step: target for step, target, _ in hourly_reload(spark, folder, output=output).collect()}

    def totals(targets):
        return tuple(sinks.read_published(spark, targets["record_totals"]).select("production_total", "sale_total").first())

    before = totals(first)

    # The next export: the same lines, stamped with a later hour (made up for
    # the test), replace the export table.
    lines = spark.read.parquet(os.path.join(folder, "export_lines.parquet"))
    added = [lines.where(F.col("export_file").startswith(kind)).count() for kind in ("veh_produce", "veh_sale")]
    later = lines.withColumn(
        "export_file",
        F.regexp_replace("export_file", r"\.[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}\.", ".2099-01-01T00."),
    )
    later.write.parquet(os.path.join(folder, "export_lines_next.parquet"))
    spark.read.parquet(os.path.join(folder, "export_lines_next.parquet")).write.mode("overwrite").parquet(
        os.path.join(folder, "export_lines.parquet")
    )
    second = {step: target for step, target, _ in hourly_reload(spark, folder, output=output).collect()}
    assert second == first  # published tables keep their addresses
    assert totals(second) == tuple(old + new for old, new in zip(before, added, strict=True))

    # A late file of the same hour is added once, and a rerun changes nothing.
    # Its one empty line is made up for the test.
    late = spark.createDataFrame([("veh_sale.db01.2099-01-01T00.b9.tsv", 1, "")], lines.schema)
    late.write.mode("append").parquet(os.path.join(folder, "export_lines.parquet"))
    for _ in range(2):
        third = {step: target for step, target, _ in hourly_reload(spark, folder, output=output).collect()}
        assert totals(third) == (before[0] + added[0], before[1] + added[1] + 1)


def test_daily_sales_update_a_day_when_late_sales_land(spark, tmp_path, small_folder):
    folder = str(tmp_path)
    spark.read.parquet(os.path.join(small_folder, "plate_province.parquet")).write.parquet(
        os.path.join(folder, "plate_province.parquet")
    )
    initial = spark.read.parquet(os.path.join(small_folder, "plate_province.parquet")).where(
        "city_level = 1"
    ).select("license_initial").first()[0]
    schema = "vin string, plate string, sale_date string"
    sale_path = os.path.join(folder, f"{SALE}.parquet")
    # Plates and dates are made up for the test.
    plate = f"{initial}A12345"
    first_file = [("V1", plate, "2024-03-01"), ("V2", plate, "2024-03-02")]
    spark.createDataFrame(first_file, schema).coalesce(1).write.parquet(sale_path)
    first = {(r.sale_date.isoformat(), r.n) for r in jobs.stream_daily_sales(spark, folder).collect()}
    assert first == {("2024-03-01", 1), ("2024-03-02", 1)}

    # A late file adds two sales to the first day and a bad date that is skipped.
    spark.createDataFrame(
        [("V3", plate, "2024-03-01"), ("V4", plate, "2024-03-01"), ("V5", plate, "2024-3-1")], schema
    ).coalesce(1).write.mode("append").parquet(sale_path)
    second = {(r.sale_date.isoformat(), r.n) for r in jobs.stream_daily_sales(spark, folder).collect()}
    assert second == {("2024-03-01", 3), ("2024-03-02", 1)}


def test_a_record_is_alerted_once_on_the_day_it_becomes_overdue(spark, tmp_path, small_folder):
    folder = str(tmp_path)
    _copy_calendar(spark, small_folder, folder)
    spark.createDataFrame([(1, 5, dt.datetime(2024, 1, 1))], "id long, reminder_time int, updated_at timestamp").write.parquet(os.path.join(folder, "reminder_config.parquet"))
    schema = "vin string, produced_at string, created_at string, report_status string"

    def land(table, *rows):
        spark.createDataFrame([(vin, f"{day} 10:00:00", f"{day} 10:00:00", "0") for vin, day in rows], schema).coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{table}.parquet"))

    def alerts(day):
        return sorted(r.vin for r in jobs.stream_overdue_alerts(spark, folder, dt.date(2024, 3, day)).collect())

    def raised():
        base = jobs.stream_folder(spark, "overdue_alerts", folder)
        return sorted((r.run, r.vin) for r in spark.read.parquet(os.path.join(base, "alerts")).collect())

    # Working days only: Monday 4 March is overdue after more than five of them, on Tuesday 12 March.
    land(PRODUCTION, ("P1", "2024-03-04"), ("P2", "2024-03-05"), ("P2", "2024-03-05"))
    land(SALE, ("S1", "2024-03-01"))
    assert alerts(11) == ["S1"]
    assert alerts(12) == ["P1", "S1"]  # nothing landed since
    land(SALE, ("S2", "2024-02-01"), ("S3", "2024-03-12"))
    assert alerts(12) == ["P1", "S1", "S2"] == alerts(12)
    assert alerts(13) == ["P1", "P2", "P2", "S1", "S2"]
    assert alerts(12) == ["P1", "S1", "S2"]  # an earlier day shows what was due then
    assert raised() == [(1, "S1"), (2, "P1"), (3, "S2"), (4, "P2"), (4, "P2")]


def test_a_change_log_is_folded_into_snapshots(spark, tmp_path):
    log = ChangeLog(spark, str(tmp_path), jobs.latest_counts, batches=3)
    assert log.read() is None
    expected = {}
    for batch in range(11):
        days = {dt.date(2024, 1, 1 + batch): batch, dt.date(2024, 2, 1): 10 * batch}
        expected |= days
        changes = spark.createDataFrame([(day, None, n, batch) for day, n in days.items()], "sale_date date, province string, n long, changed_in long")
        for _ in range(2):  # a batch may be written again
            log.append(changes, batch)
        assert {r.sale_date: r.n for r in log.read().collect()} == expected
        assert len(log._parts()[1]) <= 3
