"""Plan checks: no Python evaluation and no nested-loop or cartesian join on
fact data, filters pushed into the scan, one broadcast of the calendar."""

from __future__ import annotations

import contextlib
import io

import pytest

from fleetlens.operators.broadcast import checked_broadcast
from fleetlens.plans import audits, exports, fleet, lifecycle, reminders, timeliness, trends

JOBS = [
    timeliness.production_timeliness, timeliness.sale_timeliness, timeliness.reported_event_lags,
    trends.production_sales_trend, trends.vehicle_type_sales_trend, reminders.overdue_vehicles,
    reminders.pending_event_ages, reminders.reminder_due_dates, reminders.record_totals,
    fleet.fleet_age_distribution, fleet.owner_portrait, fleet.model_mix_by_province,
    fleet.vehicle_type_sales_rollup, fleet.vin_ownership_history, lifecycle.vehicle_lifecycle,
    lifecycle.sales_without_production, audits.rejection_summary, audits.duplicate_record_audit,
    exports.production_state_merge, exports.export_consolidate,
]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_no_nested_loops(spark, small_folder, job):
    plan = _plan(job(spark, small_folder))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan, bad


def test_status_filter_reaches_the_scan(spark, small_folder):
    plan = _plan(timeliness.production_timeliness(spark, small_folder))
    assert "PushedFilters: [IsNotNull(report_status), EqualTo(report_status,1)]" in plan
    assert "ReadSchema: struct<produced_at:string,report_status:string,reported_at:string>" in plan


def test_overdue_needs_no_join(spark, small_folder):
    plan = _plan(reminders.overdue_vehicles(spark, small_folder))
    assert "Join" not in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    ("job", "tables"),
    [(trends.production_sales_trend, 2), (trends.repair_retirement_trend, 2), (trends.vehicle_type_sales_trend, 1)],
    ids=lambda x: getattr(x, "__name__", str(x)),
)
def test_trends_scan_each_table_once(spark, small_folder, job, tables):
    plan = job(spark, small_folder)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == tables


def test_broadcast_check_counts_again_when_files_change(spark, tmp_path):
    path = str(tmp_path / "lookup")
    spark.range(5).write.parquet(path)
    small = checked_broadcast(spark.read.parquet(path), max_rows=10)
    assert "ResolvedHint" in small._jdf.queryExecution().analyzed().toString()
    spark.range(50).write.mode("overwrite").parquet(path)
    grown = checked_broadcast(spark.read.parquet(path), max_rows=10)
    assert "ResolvedHint" not in grown._jdf.queryExecution().analyzed().toString()
