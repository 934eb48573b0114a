"""Working-day arithmetic against a holiday table.

A date is a working day when it is Monday-Friday and not listed as a day off
(type 1), or Saturday-Sunday and listed as a make-up working day (type 2).
The number of working days in ``[a, b)`` is ``ordinal(b) - ordinal(a)``
(0 when ``b <= a``), where ``ordinal(x)`` counts working days before ``x``
from a fixed origin.

``ordinal`` is split in two parts so that no per-row day walk and no
calendar as wide as the fact data's date span is needed:

* the weekdays before ``x``, in closed form from the day number, and
* a holiday correction: -1 for each listed weekday off and +1 for each
  listed weekend working day before ``x``.

The correction is constant before the first listed holiday and after the
last, so it is looked up in a spine that covers only the holiday table's own
span, with ``x`` clamped into it. That spine has one row per day of the span
(a few thousand rows for a decade of holidays), which is checked before it
is broadcast; every lookup is then a broadcast hash join on a date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.catalog import file_versions
from fleetlens.functions.rules import ColumnLike, col

# A Monday; ordinals count from here. Any Monday gives the same differences.
ORIGIN = dt.date(1970, 1, 5)

# Largest holiday span, in days, whose correction spine is broadcast
# (about 1,100 years). A wider span is joined without the hint.
MAX_BROADCAST_SPAN_DAYS = 400_000

DAY_OFF = 1
MAKE_UP_DAY = 2


def is_weekend(d: ColumnLike) -> Column:
    return F.weekday(col(d)) >= 5


def weekdays_before(d: ColumnLike) -> Column:
    """Monday-Friday dates in ``[ORIGIN, d)``; negative before the origin."""
    days = F.datediff(col(d), F.lit(ORIGIN))
    rem = F.pmod(days, F.lit(7))
    weeks = ((days - rem) / 7).cast("long")
    return weeks * 5 + F.least(rem, F.lit(5)).cast("long")


def nth_weekday(n: ColumnLike) -> Column:
    """The Monday-Friday date with exactly ``n`` weekdays in ``[ORIGIN, date)``
    (the inverse of ``weekdays_before`` on weekdays)."""
    n = col(n).cast("long")
    rem = F.pmod(n, F.lit(5))
    weeks = ((n - rem) / 5).cast("long")
    return F.date_add(F.lit(ORIGIN), (weeks * 7 + rem).cast("int"))


def latest_calendar(work_calendar: DataFrame) -> DataFrame:
    """One row per listed date, keeping the row with the latest
    ``updated_at`` (the greater type on an exact tie): ``holiday, type``."""
    return (
        work_calendar.where(F.col("holiday").isNotNull())
        .groupBy("holiday")
        .agg(F.max(F.struct("updated_at", "type")).alias("_latest"))
        .select("holiday", F.col("_latest.type").cast("int").alias("type"))
    )


_CALENDARS: dict[tuple, "WorkCalendar"] = {}


class WorkCalendar:
    """Working-day lookups for one holiday table (one row per date, columns
    ``holiday`` date and ``type`` int; see ``latest_calendar``)."""

    def __init__(self, spark: SparkSession, holidays: DataFrame, listed: DataFrame | None = None):
        """``listed`` is any frame with the same set of ``holiday`` dates
        (for example the raw table before deduplication); its bounds are
        read with one global min/max instead of a grouped pass."""
        self.spark = spark
        self.holidays = holidays
        bounds = (listed if listed is not None else holidays).agg(
            F.min("holiday").alias("lo"), F.max("holiday").alias("hi")
        ).first()
        if bounds is None or bounds["lo"] is None:
            # No holidays: only weekdays work. A one-day spine keeps the code
            # path the same; its correction is 0.
            self.lo = self.hi = ORIGIN
            self._total_correction: int | None = 0
        else:
            self.lo, self.hi = bounds["lo"], bounds["hi"]
            self._total_correction = None
        # Spine covers [lo, hi + 1]: at hi + 1 the correction is the total.
        self.span_days = (self.hi - self.lo).days + 2
        self._spine: DataFrame | None = None

    @classmethod
    def from_table(cls, spark: SparkSession, work_calendar: DataFrame) -> "WorkCalendar":
        """The calendar of a holiday table. Jobs in one application that read
        the same table (same plan and same files) share one calendar, so its
        bounds and cut-off lookups run once, not once per report; a table
        whose files were rewritten gets a new one."""
        key = (
            spark.sparkContext.applicationId,
            work_calendar.semanticHash(),
            file_versions(work_calendar),
        )
        known = _CALENDARS.get(key)
        if known is None:
            listed = work_calendar.where(F.col("holiday").isNotNull()).select("holiday")
            known = _CALENDARS[key] = cls(spark, latest_calendar(work_calendar), listed)
        return known

    @property
    def total_correction(self) -> int:
        """The holiday correction after the last listed day (read from the
        spine on first use; the per-row lookups do not need it)."""
        if self._total_correction is None:
            after = self.hi + dt.timedelta(days=1)
            self._total_correction = self._corrections([after])[after]
        return self._total_correction

    def _corrections(self, dates: list[dt.date]) -> dict[dt.date, int]:
        """The spine's correction at each of a few dates inside its span,
        read with one small job for all dates not seen before."""
        cache = self.__dict__.setdefault("_correction_cache", {})
        missing = sorted({d for d in dates if d not in cache})
        if missing:
            rows = (
                self.spine()
                .where(F.col("date").isin([F.lit(d) for d in missing]))
                .select("date", "correction")
                .collect()
            )
            for row in rows:
                cache[row["date"]] = int(row["correction"])
        return {d: cache[d] for d in dates}

    # -- the correction spine -------------------------------------------------
    def spine(self) -> DataFrame:
        """``date, is_working, correction, ordinal`` for every day in
        ``[lo, hi + 1]``; ``correction`` is the holiday correction before the
        date and ``ordinal`` the full working-day ordinal."""
        if self._spine is None:
            days = self.spark.range(0, self.span_days, numPartitions=1).select(
                F.date_add(F.lit(self.lo), F.col("id").cast("int")).alias("date")
            )
            weekend = is_weekend("date")
            listed = days.join(
                self.holidays.select(F.col("holiday").alias("date"), "type"), "date", "left"
            )
            delta = (
                F.when(~weekend & (F.col("type") == DAY_OFF), -1)
                .when(weekend & (F.col("type") == MAKE_UP_DAY), 1)
                .otherwise(0)
            )
            # One row per day of the holiday span, so one ordered partition
            # is bounded by the span, not by the fact data.
            running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
            spine = listed.select(
                "date",
                ((~weekend & ~(F.coalesce(F.col("type"), F.lit(0)) == DAY_OFF))
                 | (weekend & (F.coalesce(F.col("type"), F.lit(0)) == MAKE_UP_DAY))).alias(
                    "is_working"
                ),
                F.coalesce(F.sum(delta).over(running), F.lit(0)).cast("long").alias("correction"),
            ).withColumn("ordinal", weekdays_before("date") + F.col("correction"))
            self._spine = spine
        return self._spine

    def _lookup(self, frame: DataFrame) -> DataFrame:
        if self.span_days <= MAX_BROADCAST_SPAN_DAYS:
            return F.broadcast(frame)
        return frame

    def _clamped(self, d: Column) -> Column:
        return F.least(F.greatest(d, F.lit(self.lo)), F.lit(self.hi + dt.timedelta(days=1)))

    # -- per-row operators ------------------------------------------------------
    def with_ordinal(self, df: DataFrame, date_col: str, out_col: str) -> DataFrame:
        """Add the working-day ordinal of ``date_col`` (NULL for a NULL date)."""
        key = f"__{out_col}_key"
        corr = f"__{out_col}_corr"
        lookup = self._lookup(
            self.spine().select(F.col("date").alias(key), F.col("correction").alias(corr))
        )
        joined = df.withColumn(key, self._clamped(F.col(date_col))).join(lookup, key, "left")
        return joined.withColumn(
            out_col,
            F.when(F.col(date_col).isNotNull(), weekdays_before(date_col) + F.col(corr)),
        ).drop(key, corr)

    def with_working_days(
        self, df: DataFrame, start_col: str, end_col: str, out_col: str
    ) -> DataFrame:
        """Add the working days in ``[start, end)``: 0 when ``end <= start``,
        NULL when either date is NULL."""
        a, b = f"__{out_col}_a", f"__{out_col}_b"
        with_a = self.with_ordinal(df, start_col, a)
        with_b = self.with_ordinal(with_a, end_col, b)
        # greatest() skips NULL, so guard it: a missing date has no count.
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        return with_b.withColumn(
            out_col, F.when(both, F.greatest(F.col(b) - F.col(a), F.lit(0))).cast("int")
        ).drop(a, b)

    def with_working_days_until(
        self, df: DataFrame, start_col: str, end: dt.date, out_col: str
    ) -> DataFrame:
        """Working days in ``[start, end)`` for a fixed end date (one join)."""
        end_ordinal = self.ordinal_of(end)
        a = f"__{out_col}_a"
        return (
            self.with_ordinal(df, start_col, a)
            .withColumn(
                out_col,
                F.when(
                    F.col(a).isNotNull(), F.greatest(F.lit(end_ordinal) - F.col(a), F.lit(0))
                ).cast("int"),
            )
            .drop(a)
        )

    def with_due_date(self, df: DataFrame, start_col: str, threshold: int, out_col: str) -> DataFrame:
        """Add the earliest date ``D`` with more than ``threshold`` working days
        in ``[start, D)``: the day after the working day whose ordinal is
        ``ordinal(start) + threshold``."""
        a = f"__{out_col}_a"
        target = f"__{out_col}_target"
        inside = f"__{out_col}_inside"
        with_a = self.with_ordinal(df, start_col, a).withColumn(
            target, F.col(a) + F.lit(threshold)
        )
        first, after = self._edges()
        total_correction = self.total_correction
        working = self._lookup(
            self.spine()
            .where(F.col("is_working") & (F.col("date") <= F.lit(self.hi)))
            .select(F.col("ordinal").alias(target), F.col("date").alias(inside))
        )
        joined = with_a.join(working, target, "left")
        nth = (
            F.when(F.col(target) < first, nth_weekday(F.col(target)))
            .when(F.col(target) >= after, nth_weekday(F.col(target) - F.lit(total_correction)))
            .otherwise(F.col(inside))
        )
        return joined.withColumn(
            out_col, F.when(F.col(a).isNotNull(), F.date_add(nth, 1))
        ).drop(a, target, inside)

    # -- scalar helpers (one tiny lookup each) ----------------------------------
    @staticmethod
    def _weekdays_before_py(d: dt.date) -> int:
        days = (d - ORIGIN).days
        weeks, rem = divmod(days, 7)
        return weeks * 5 + min(rem, 5)

    def _edges(self) -> tuple[int, int]:
        """Ordinals of the first listed day and of the day after the last."""
        first = self._weekdays_before_py(self.lo)
        after = self._weekdays_before_py(self.hi + dt.timedelta(days=1)) + self.total_correction
        return first, after

    def ordinal_of(self, d: dt.date) -> int:
        """The ordinal of one date; a spine lookup only inside the span."""
        if d <= self.lo:
            return self._weekdays_before_py(d)
        if d > self.hi:
            return self._weekdays_before_py(d) + self.total_correction
        return self._weekdays_before_py(d) + self._corrections([d])[d]

    def overdue_cutoff(self, as_of: dt.date, threshold: int) -> dt.date:
        """The date ``C`` such that a start date has more than ``threshold``
        working days in ``[start, as_of)`` exactly when ``start < C``.

        Ordinals never decrease, so the overdue starts form a prefix of the
        calendar; ``C`` is the earliest date whose ordinal reaches
        ``ordinal(as_of) - threshold``. A fact filter on ``start < C`` then
        needs no join at all.
        """
        return self.overdue_cutoffs(as_of, [threshold])[threshold]

    def overdue_cutoffs(self, as_of: dt.date, thresholds: list[int]) -> dict[int, dt.date]:
        """``overdue_cutoff`` for several thresholds: the corrections they
        need are read in one small job and the working days inside the
        holiday span in one more."""
        after_last = self.hi + dt.timedelta(days=1)
        self._corrections([as_of, after_last] if self.lo < as_of <= self.hi else [after_last])
        base = self.ordinal_of(as_of)
        first, after = self._edges()
        # Earliest D with ordinal(D) >= base - t = the day after the working
        # day with ordinal base - t - 1.
        targets = {t: base - t - 1 for t in thresholds}
        inside = {n for n in targets.values() if first <= n < after}
        found: dict[int, dt.date] = {}
        if inside:
            rows = (
                self.spine()
                .where(F.col("is_working") & F.col("ordinal").isin([F.lit(n) for n in sorted(inside)]))
                .select("ordinal", "date")
                .collect()
            )
            found = {int(r["ordinal"]): r["date"] for r in rows}
        out = {}
        for t, n in targets.items():
            if n in found:
                nth = found[n]
            else:
                shift = 0 if n < first else self.total_correction
                weeks, rem = divmod(n - shift, 5)
                nth = ORIGIN + dt.timedelta(days=weeks * 7 + rem)
            out[t] = nth + dt.timedelta(days=1)
        return out

    # -- the calendar as a table ------------------------------------------------
    def calendar(self, start: dt.date, end: dt.date) -> DataFrame:
        """One row per date in ``[start, end]``: ``date, is_working, ordinal``,
        with ``ordinal`` the working days in ``[start, date)``."""
        span = (end - start).days + 1
        days = self.spark.range(0, max(span, 0)).select(
            F.date_add(F.lit(start), F.col("id").cast("int")).alias("date")
        )
        base = self.ordinal_of(start)
        with_ord = self.with_ordinal(days, "date", "_ord")
        nxt = self.with_ordinal(
            with_ord.withColumn("_next", F.date_add("date", 1)), "_next", "_ord_next"
        )
        return nxt.select(
            "date",
            (F.col("_ord_next") > F.col("_ord")).alias("is_working"),
            (F.col("_ord") - F.lit(base)).cast("int").alias("ordinal"),
        )
