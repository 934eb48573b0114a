"""Grouped histograms and cross-tabs.

Both are one ``groupBy`` with conditional counts, so Spark aggregates
partially on the map side and shuffles one small row per key and partition,
whatever the skew of the keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.rules import ColumnLike, col


def band_conditions(value: ColumnLike, upper_bounds: Sequence[int]) -> list[Column]:
    """Conditions for inclusive bands ``<= b1``, ``b1+1 .. b2``, ...,
    ``> bn``: one more band than bounds."""
    v = col(value)
    conds = []
    lower = None
    for bound in upper_bounds:
        conds.append(v <= bound if lower is None else v.between(lower + 1, bound))
        lower = bound
    conds.append(v > lower)
    return conds


def band_counts(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    upper_bounds: Sequence[int],
    prefix: str = "band_",
    weight: str | None = None,
) -> DataFrame:
    """One row per key with rows: ``keys, band_1 .. band_n`` (bands as in
    ``band_conditions``). Each row counts once, or as often as ``weight`` says."""
    counts = [
        (F.count_if(cond) if weight is None else F.sum(F.when(cond, F.col(weight)).otherwise(0))).alias(f"{prefix}{i}")
        for i, cond in enumerate(band_conditions(value, upper_bounds), start=1)
    ]
    return df.groupBy(*keys).agg(*counts)


def on_time_split(banded: DataFrame, bands: int, keys: Sequence[str], prefix: str = "band_") -> DataFrame:
    """``keys, on_time, late, band_1 .. band_n`` where on time is the first
    band and late the rest."""
    names = [f"{prefix}{i}" for i in range(1, bands + 1)]
    late = sum((F.col(n) for n in names[1:]), F.lit(0).cast("long"))
    return banded.select(
        *keys, F.col(names[0]).alias("on_time"), late.alias("late"), *names
    )


def crosstab_with_totals(
    df: DataFrame,
    row_key: str,
    group_col: str,
    groups: Sequence[tuple[str, str]],
    band_col: str,
    bands: Sequence[str],
) -> DataFrame:
    """Two-level cross-tab: per ``row_key``, a count for every (group, band)
    cell named ``<group>_<band>``, a ``<group>_total`` per group, and
    ``total`` over the listed groups. Empty cells are 0.

    ``groups`` pairs the value of ``group_col`` with its column prefix.
    """
    cells = []
    totals = []
    for value, name in groups:
        in_group = F.col(group_col) == value
        cells += [
            F.count_if(in_group & (F.col(band_col) == band)).alias(f"{name}_{band}")
            for band in bands
        ]
        cells.append(F.count_if(in_group).alias(f"{name}_total"))
        totals.append(f"{name}_total")
    out = df.groupBy(row_key).agg(*cells)
    total = sum((F.col(t) for t in totals[1:]), F.col(totals[0]))
    return out.withColumn("total", total)
