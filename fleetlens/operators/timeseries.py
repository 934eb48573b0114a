"""Monthly series: counts, a dense month spine, share of year and growth.

The fact data is reduced to one row per (key, month) first; everything after
that works on that small table, whose size is bounded by the time span times
the number of keys, not by the fact volume. The spine is generated per key
with ``sequence``, so no cross join is needed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.numbers import growth_percent, share_percent


def monthly_counts(
    df: DataFrame, date_col: str, keys: Sequence[str] = (), out_col: str = "n"
) -> DataFrame:
    """Row count per key and calendar month (``month`` is the month's first
    day); rows with a NULL date are not counted."""
    return (
        df.where(F.col(date_col).isNotNull())
        .groupBy(*keys, F.trunc(date_col, "month").alias("month"))
        .agg(F.count(F.lit(1)).alias(out_col))
    )


def fill_months(
    counts: DataFrame,
    as_of: dt.date,
    values: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Dense months per key from January of the earliest year in ``counts``
    (over all keys) to December of ``as_of``'s year; later months are dropped
    and missing months are 0 in every value column. No data, or data only
    after ``as_of``'s year, gives no rows."""
    # One row per key that carries its own months, so ``counts`` (and the fact
    # scan behind it) is used once.
    by_month = F.map_from_entries(F.collect_list(F.struct("month", F.struct(*values))))
    series = counts.groupBy(*keys).agg(F.min(F.year("month")).alias("_y0"), by_month.alias("_counts"))
    if keys:
        # The earliest year over every key: an unpartitioned window over one row per key.
        series = series.withColumn("_y0", F.min("_y0").over(Window.partitionBy()))
    last = dt.date(as_of.year, 12, 1)
    year0 = F.make_date(F.col("_y0"), F.lit(1), F.lit(1))
    months = F.when(
        year0 <= F.lit(last), F.sequence(year0, F.lit(last), F.expr("interval 1 month"))
    )
    spine = series.select(*keys, "_counts", F.explode(months).alias("month"))
    found = F.col("_counts")[F.col("month")]
    return spine.select(
        *keys, "month", *[F.coalesce(found[v], F.lit(0)).cast("long").alias(v) for v in values]
    )


def with_share_of_year(
    df: DataFrame, value: str, out_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``100 * value / (the key's total for that calendar year)``, 0 when
    the year total is 0."""
    year_total = F.sum(value).over(Window.partitionBy(*keys, F.year("month")))
    return df.withColumn(out_col, share_percent(value, year_total))


def with_yoy_growth(
    df: DataFrame, value: str, out_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add growth against the same month a year earlier. Needs a dense spine
    (``fill_months``): there the value twelve rows back is that month, and
    before the spine it is 0."""
    previous = F.lag(value, 12, 0).over(Window.partitionBy(*keys).orderBy("month"))
    return df.withColumn(out_col, growth_percent(value, previous))


def month_label(c: str = "month"):
    """``yyyy-MM`` text of a month's first day."""
    return F.date_format(c, "yyyy-MM")


def monthly_trend(
    counts: DataFrame,
    as_of: dt.date,
    series: Sequence[tuple[str, str, str]],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Dense trend with share and growth for several count columns that share
    one month spine. ``series`` lists ``(count_col, share_col, growth_col)``;
    ``counts`` has ``keys, month`` and every count column."""
    values = [s[0] for s in series]
    out = fill_months(counts, as_of, values, keys)
    for value, share_col, growth_col in series:
        out = with_share_of_year(out, value, share_col, keys)
        out = with_yoy_growth(out, value, growth_col, keys)
    return out
