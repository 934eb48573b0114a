"""Working-day arithmetic: golden ranges and a brute-force day walk."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from fleetlens.operators.workdays import WorkCalendar, latest_calendar

D = dt.date

# Days off 1, 2 and 5-8 October 2020; make-up days 27 September (Sunday) and
# 10 October (Saturday) 2020. Also an ignored type and a corrected date.
HOLIDAYS = [
    (D(2020, 10, 1), 1, dt.datetime(2020, 1, 1)),
    (D(2020, 10, 2), 1, dt.datetime(2020, 1, 1)),
    (D(2020, 10, 5), 1, dt.datetime(2020, 1, 1)),
    (D(2020, 10, 6), 1, dt.datetime(2020, 1, 1)),
    (D(2020, 10, 7), 1, dt.datetime(2020, 1, 1)),
    (D(2020, 10, 8), 2, dt.datetime(2020, 1, 1)),
    (D(2020, 10, 8), 1, dt.datetime(2020, 2, 1)),
    (D(2020, 9, 27), 2, dt.datetime(2020, 1, 1)),
    (D(2020, 10, 10), 2, dt.datetime(2020, 1, 1)),
    (D(2020, 10, 3), 1, dt.datetime(2020, 1, 1)),
    (D(2020, 7, 1), 3, dt.datetime(2020, 1, 1)),
]

GOLDEN = [
    (D(2020, 6, 1), D(2020, 6, 1), 0),
    (D(2020, 6, 8), D(2020, 6, 1), 0),
    (D(2020, 6, 5), D(2020, 6, 8), 1),
    (D(2020, 6, 6), D(2020, 6, 8), 0),
    (D(2020, 9, 25), D(2020, 9, 28), 2),
    (D(2020, 9, 30), D(2020, 10, 12), 3),
    (D(2020, 6, 1), D(2020, 6, 22), 15),
    (D(2020, 6, 1), D(2020, 6, 23), 16),
    (D(2020, 6, 1), D(2020, 8, 24), 60),
    (D(2020, 6, 1), D(2020, 8, 25), 61),
    (D(2020, 6, 1), D(2020, 6, 8), 5),
    (D(2020, 5, 29), D(2020, 6, 8), 6),
    (D(1969, 12, 26), D(1970, 1, 6), 7),
    (D(2030, 1, 1), D(2030, 1, 8), 5),
]


@pytest.fixture(scope="module")
def calendar(spark):
    table = spark.createDataFrame(HOLIDAYS, "holiday date, type int, updated_at timestamp_ntz")
    return WorkCalendar.from_table(spark, table)


def brute(a: dt.date, b: dt.date) -> int:
    off = {h for h, t, _ in HOLIDAYS if t == 1 and h.weekday() < 5 and h != D(2020, 10, 8)} | {D(2020, 10, 8)}
    on = {h for h, t, _ in HOLIDAYS if t == 2 and h.weekday() >= 5}
    n, d = 0, a
    while d < b:
        if (d.weekday() < 5 and d not in off) or d in on:
            n += 1
        d += dt.timedelta(days=1)
    return n


def test_latest_row_per_date_wins(spark):
    table = spark.createDataFrame(HOLIDAYS, "holiday date, type int, updated_at timestamp_ntz")
    rows = {r["holiday"]: r["type"] for r in latest_calendar(table).collect()}
    assert rows[D(2020, 10, 8)] == 1 and len(rows) == len({h for h, _, _ in HOLIDAYS})


def test_golden_ranges(spark, calendar):
    df = spark.createDataFrame([(a, b) for a, b, _ in GOLDEN], "a date, b date")
    got = {(r["a"], r["b"]): r["n"] for r in calendar.with_working_days(df, "a", "b", "n").collect()}
    for a, b, n in GOLDEN:
        assert got[(a, b)] == n, (a, b)
        assert brute(a, b) == n


def test_null_dates_have_no_count(spark, calendar):
    df = spark.createDataFrame([(None, D(2020, 1, 1)), (D(2020, 1, 1), None)], "a date, b date")
    assert [r["n"] for r in calendar.with_working_days(df, "a", "b", "n").collect()] == [None, None]


def test_random_ranges_match_a_day_walk(spark, calendar):
    rng = random.Random(7)
    start = D(2019, 6, 1)
    pairs = [
        (start + dt.timedelta(days=rng.randrange(800)), start + dt.timedelta(days=rng.randrange(800)))
        for _ in range(300)
    ]
    df = spark.createDataFrame(pairs, "a date, b date")
    for r in calendar.with_working_days(df, "a", "b", "n").collect():
        assert r["n"] == brute(r["a"], r["b"])


def test_ranges_add_up(spark, calendar):
    a, m, b = D(2020, 9, 1), D(2020, 10, 4), D(2020, 11, 1)
    df = spark.createDataFrame([(a, m), (m, b), (a, b)], "a date, b date")
    n = [r["n"] for r in calendar.with_working_days(df, "a", "b", "n").orderBy("a", "b").collect()]
    assert n[0] + n[2] == n[1] or n[0] + n[1] == n[2]
    assert brute(a, m) + brute(m, b) == brute(a, b)


def test_calendar_table(spark, calendar):
    rows = calendar.calendar(D(2020, 9, 26), D(2020, 10, 12)).orderBy("date").collect()
    for r in rows:
        assert r["ordinal"] == brute(D(2020, 9, 26), r["date"])
        assert r["is_working"] == (brute(r["date"], r["date"] + dt.timedelta(days=1)) == 1)


@pytest.mark.parametrize("threshold", [0, 1, 5, 15, 60])
def test_due_dates_and_cutoffs(spark, calendar, threshold):
    starts = [D(2020, 9, 20) + dt.timedelta(days=i) for i in range(30)] + [D(2013, 5, 1), D(2031, 2, 2)]
    df = spark.createDataFrame([(s,) for s in starts], "s date")
    for r in calendar.with_due_date(df, "s", threshold, "due").collect():
        due = r["due"]
        assert brute(r["s"], due) > threshold
        assert brute(r["s"], due - dt.timedelta(days=1)) <= threshold
    as_of = D(2020, 10, 20)
    cutoff = calendar.overdue_cutoff(as_of, threshold)
    for s in starts:
        assert (s < cutoff) == (brute(s, as_of) > threshold), s


def test_empty_holiday_table(spark):
    empty = spark.createDataFrame([], "holiday date, type int, updated_at timestamp_ntz")
    cal = WorkCalendar.from_table(spark, empty)
    df = spark.createDataFrame([(D(2020, 10, 1), D(2020, 10, 12))], "a date, b date")
    assert cal.with_working_days(df, "a", "b", "n").first()["n"] == 7
    # From Monday 12 October, a start on Saturday the 3rd has exactly five
    # working days; Friday the 2nd is the latest overdue start.
    assert cal.overdue_cutoff(D(2020, 10, 12), 5) == D(2020, 10, 3)


def test_calendars_are_shared_until_the_files_change(spark, tmp_path, small_folder):
    path = str(tmp_path / "work_calendar.parquet")
    spark.read.parquet(f"{small_folder}/work_calendar.parquet").write.parquet(path)
    first = WorkCalendar.from_table(spark, spark.read.parquet(path))
    assert WorkCalendar.from_table(spark, spark.read.parquet(path)) is first
    spark.read.parquet(f"{small_folder}/work_calendar.parquet").limit(3).write.mode("overwrite").parquet(path)
    again = WorkCalendar.from_table(spark, spark.read.parquet(path))
    assert again is not first
