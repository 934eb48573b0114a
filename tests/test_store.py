"""The store of hourly exports: stops, late files and reruns leave each line
stored once, and reports from its counts equal a full recomputation. The export
lines are those of the sample folder, dealt to hours in the order of the test."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_as_sql, duck_over, rows_of
from fleetlens.catalog import Tables
from fleetlens.operators.workdays import WorkCalendar
from fleetlens.plans import reload, store, timeliness
from fleetlens.sources import sinks


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, small_folder, odd_folder):
    return small_folder if request.param == "sf0.001" else odd_folder


@pytest.fixture(scope="module")
def tables(spark, folder):
    return Tables(spark, folder)


@pytest.fixture(scope="module")
def shuffled(spark, tables, tmp_path_factory):
    """A store that met the files in random batches, some of them twice."""
    made = store.ExportStore(spark, tables, str(tmp_path_factory.mktemp("store")))
    files = [r.export_file for r in tables.export_lines.select("export_file").distinct().collect()]
    random.Random(4).shuffle(files)
    for part in (files[:9], files[5:40], files[:40], files):
        made.add(tables.export_lines.where(F.col("export_file").isin(part)))
    return made


def test_growth_equals_sql(folder, shuffled):
    assert len(shuffled.batches()) == 3
    assert_same_as_sql(shuffled.growth(), duck_over(folder), store.EXPORT_STORE_GROWTH_SQL)


def test_revisions_equal_sql(spark, folder, tables, shuffled):
    found = shuffled.timeliness_revisions(WorkCalendar.from_table(spark, tables.calendar))
    assert_same_as_sql(found, duck_over(folder), store.HOURLY_TIMELINESS_REVISIONS_SQL)


def test_counted_reports_equal_a_full_recomputation(spark, folder, tables, shuffled):
    calendar, current = WorkCalendar.from_table(spark, tables.calendar), shuffled.with_exports()
    for name, source in reload.COUNTED_REPORTS.items():
        whole = getattr(timeliness, name)(spark, folder, tables=current)
        assert rows_of(shuffled.timeliness(source, calendar)) == rows_of(whole)
    totals = shuffled.record_totals().first()
    assert (totals.production_total, totals.sale_total) == (current.production.count(), current.sale.count())


@pytest.mark.parametrize("stopped_after", ["facts/sale_record", "counts", "lines"])
def test_a_stopped_batch_is_finished_once(spark, small_folder, tmp_path, monkeypatch, stopped_after):
    tables = Tables(spark, small_folder)
    made = store.ExportStore(spark, tables, str(tmp_path))
    lines = tables.export_lines.where(F.col("export_file").startswith("veh_sale.")).cache()
    files = sorted(r.export_file for r in lines.select("export_file").distinct().collect())
    append = sinks.append_batch

    def stop(df, root, *args, **kwargs):
        if stopped_after == "lines":
            raise KeyboardInterrupt
        append(df, root, *args, **kwargs)
        if root.endswith(stopped_after):
            raise KeyboardInterrupt

    monkeypatch.setattr(sinks, "append_batch", stop)
    with pytest.raises(KeyboardInterrupt):
        made.add(lines.where(F.col("export_file").isin(files[:3])))
    assert made.facts("sale_record").count() == tables.sale.count()  # nothing half stored is read
    monkeypatch.setattr(sinks, "append_batch", append)
    # The next export no longer has the first file, and brings others.
    made.add(lines.where(F.col("export_file").isin(files[1:6])))
    stored = lines.where(F.col("export_file").isin(files[:6])).count()
    assert made.facts("sale_record").count() == tables.sale.count() + stored
    assert sorted(r.export_file for r in made.files().collect()) == files[:6]


def test_files_named_otherwise_are_kept_aside(spark, small_folder, tmp_path):
    tables = Tables(spark, small_folder)
    made = store.ExportStore(spark, tables, str(tmp_path))
    # Names and lines made up for the test.
    names = ["veh_sale.db01.2027-01-08T10.b1.tsv", "veh_sale.db01.2027-01-08T25.b1.tsv", "veh_sale.db01.tsv", "other.db01.2027-01-08T10.b1.tsv"]
    made.add(spark.createDataFrame([(name, 1, "") for name in names], "export_file string, line_no long, line string"))
    assert made.facts("sale_record").count() == tables.sale.count() + 1
    grown = {r.source: r.added for r in made.growth().collect()}
    assert grown == {"production": 0, "sale": 1, "repair": 0, "retirement": 0}
    assert made.files().count() == 4


def test_reload_publishes_over_the_store(spark, small_folder):
    first = rows_of(reload.export_store_reload(spark, small_folder))
    assert first == rows_of(reload.export_store_reload(spark, small_folder))
    kept = store.store_of(spark, small_folder)
    published = sinks.read_published(spark, os.path.join(os.path.dirname(kept.root), "reports", "sale_timeliness"))
    assert published.count() > 0
