"""Holiday documents: flattening, newest fetch, last entry wins, status rules."""

from __future__ import annotations

import datetime as dt
import json

from fleetlens.sources import holiday_feed as feed


def _doc(year, groups):
    return json.dumps({"status": 0, "data": [{"year": str(year), "holiday": [
        {"festival": "f", "list": [{"date": d, "status": s} for d, s in g]} for g in groups]}]})


def _feed(spark, rows):
    return spark.createDataFrame(rows, "year int, fetched_at timestamp_ntz, body string")


def test_entries_and_bad_bodies(spark):
    rows = [
        (2020, dt.datetime(2019, 12, 1), _doc(2020, [[("2020-10-1", "1"), ("2020-10-3", "1")], [("2020-10-10", "2")]])),
        (2021, dt.datetime(2020, 12, 1), "not json"),
        (2022, dt.datetime(2021, 12, 1), json.dumps({"status": 0})),
    ]
    got = [(r["year"], r["group_pos"], r["entry_pos"], r["date_text"], r["status"])
           for r in feed.holiday_feed_entries(_feed(spark, rows)).orderBy("group_pos", "entry_pos").collect()]
    assert got == [(2020, 0, 0, "2020-10-1", "1"), (2020, 0, 1, "2020-10-3", "1"), (2020, 1, 0, "2020-10-10", "2")]


def test_normalized_calendar(spark):
    rows = [
        (2020, dt.datetime(2019, 12, 1), _doc(2020, [[("2020-10-1", "2")]])),
        (2020, dt.datetime(2019, 12, 5), _doc(2020, [
            [("2020-10-1", "2"), ("2020-10-3", "1"), ("2020-10-10", "2"), ("2020-10-12", "3")],
            [("2020-10-1", "1"), ("2020-13-1", "1"), ("2020-10-05", "1")],
        ])),
    ]
    got = {r["holiday"]: r["type"] for r in feed.normalize_holidays(feed.dated_entries(_feed(spark, rows))).collect()}
    # 1 October: the last entry (status 1, a Thursday) wins; Saturday 3 October
    # with status 1 goes; 10 October with status 2 stays; status 3 goes; an
    # impossible date is dropped.
    assert got == {dt.date(2020, 10, 1): 1, dt.date(2020, 10, 10): 2, dt.date(2020, 10, 5): 1}


def test_conflicts(spark):
    rows = [(2020, dt.datetime(2019, 12, 1), _doc(2020, [[("2020-10-1", "2")], [("2020-10-01", "1")]]))]
    got = feed.conflicting_entries(feed.dated_entries(_feed(spark, rows))).collect()
    assert [(r["date"], r["entries"], r["statuses"], r["winner"]) for r in got] == [
        (dt.date(2020, 10, 1), 2, ["2", "1"], "1")
    ]
