"""Dimension lookups, each reduced to one value per key.

A lookup key can repeat in its source table; joining the raw table would
multiply fact rows. Every lookup here is therefore grouped by its key first,
with an explicit rule for which value wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.catalog import file_versions

# Reminder threshold, in working days, when the settings table has no row.
DEFAULT_REMINDER_DAYS = 5


def plate_region_lookup(plate_province: DataFrame) -> DataFrame:
    """``license_initial, province_name``: city-level-1 rows only, the
    greatest name per initial (text compared exactly)."""
    return (
        plate_province.where(F.col("city_level") == 1)
        .groupBy("license_initial")
        .agg(F.max("province_name").alias("province_name"))
    )


def id_region_lookup(id_area: DataFrame) -> DataFrame:
    """``prefix, region_name``: type-1 codes keyed by their first two
    characters, the greatest name per prefix."""
    return (
        id_area.where((F.col("type") == 1) & (F.length("code") >= 2))
        .groupBy(F.substring("code", 1, 2).alias("prefix"))
        .agg(F.max("region_name").alias("region_name"))
    )


def reminder_threshold(reminder_config: DataFrame) -> DataFrame:
    """One row, ``threshold``: the reminder time of the latest-updated
    setting (the greater value on a tie), or the default when none is set."""
    latest = F.max(F.struct("updated_at", "reminder_time"))
    return (
        reminder_config.where(F.col("reminder_time").isNotNull())
        .agg(latest.alias("_latest"))
        .select(
            F.coalesce(F.col("_latest.reminder_time"), F.lit(DEFAULT_REMINDER_DAYS))
            .cast("int")
            .alias("threshold")
        )
    )


_THRESHOLDS: dict[tuple, int] = {}


def reminder_days(reminder_config: DataFrame) -> int:
    """The threshold as a number, for use as a literal in a fact filter.
    Read once per application and set of settings files, so that the jobs
    of one reload share the lookup; rewritten settings are read again."""
    spark = reminder_config.sparkSession
    key = (
        spark.sparkContext.applicationId,
        reminder_config.semanticHash(),
        file_versions(reminder_config),
    )
    if key not in _THRESHOLDS:
        _THRESHOLDS[key] = int(reminder_threshold(reminder_config).first()["threshold"])
    return _THRESHOLDS[key]
