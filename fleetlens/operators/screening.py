"""Screening of raw fact rows and projection to events.

Screening is per report: a row rejected by one report's rules can count in
another. ``screen`` keeps every row and lists the rules it fails, so that
valid rows and rejects (with their reasons) come from one pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import rules

REPORTED = "1"
PENDING = "0"


def screen(df: DataFrame, checks: Sequence[tuple[str, Column]], keep: Sequence[Column]) -> DataFrame:
    """Project ``keep`` and add ``reasons`` (names of the failed checks, in
    order) and ``valid`` (no failure). Each check is ``(name, fails)``."""
    flagged = F.array(*[F.when(fails, F.lit(name)) for name, fails in checks])
    reasons = F.array_compact(flagged)
    return df.select(*keep, reasons.alias("reasons")).withColumn(
        "valid", F.size("reasons") == 0
    )


def sale_checks() -> list[tuple[str, Column]]:
    """The sale rules, in reporting order."""
    return [
        ("sale_date", ~rules.valid_date("sale_date")),
        ("created_at", ~rules.valid_timestamp("created_at")),
        ("plate_blank", rules.is_blank("plate")),
        ("plate", ~rules.is_blank("plate") & ~rules.valid_plate("plate")),
        ("owner_id_blank", rules.is_blank("owner_id")),
        ("owner_id", ~rules.is_blank("owner_id") & ~rules.valid_id("owner_id")),
    ]


def production_checks() -> list[tuple[str, Column]]:
    """The production rules, in reporting order."""
    return [
        ("vin_blank", rules.is_blank("vin")),
        ("produced_at", ~rules.valid_timestamp("produced_at")),
        (
            "reported_at",
            F.coalesce(rules.status_is("report_status", REPORTED), F.lit(False))
            & ~rules.valid_timestamp("reported_at"),
        ),
    ]


def screen_sales(sale: DataFrame) -> DataFrame:
    """``vin, sale_date, created_at, plate, owner_id, reasons, valid``."""
    return screen(
        sale,
        sale_checks(),
        [
            F.col("vin"),
            rules.typed_date("sale_date").alias("sale_date"),
            rules.typed_timestamp("created_at").alias("created_at"),
            F.col("plate"),
            F.col("owner_id"),
        ],
    )


def screen_production(production: DataFrame) -> DataFrame:
    """``vin, report_status, produced_at, reported_at, reasons, valid``."""
    return screen(
        production,
        production_checks(),
        [
            F.col("vin"),
            F.col("report_status"),
            rules.typed_timestamp("produced_at").alias("produced_at"),
            rules.typed_timestamp("reported_at").alias("reported_at"),
        ],
    )


@dataclass(frozen=True)
class EventLayout:
    """Where a fact table keeps its record id, event and report time."""

    source: str
    record_col: str
    event_col: str
    event_is_timestamp: bool

    def event_date(self) -> Column:
        if self.event_is_timestamp:
            return rules.timestamp_date(self.event_col)
        return rules.typed_date(self.event_col)


PRODUCTION_EVENTS = EventLayout("production", "vin", "produced_at", True)
SALE_EVENTS = EventLayout("sale", "vin", "sale_date", False)
REPAIR_EVENTS = EventLayout("repair", "record_key", "repair_date", False)
RETIREMENT_EVENTS = EventLayout("retirement", "record_key", "retire_date", False)


def reported_events(df: DataFrame, layout: EventLayout, extra: Sequence[str] = ()) -> DataFrame:
    """Rows reported (status exactly '1') with a valid event and a valid
    report timestamp: ``record_id, event_date, report_date, *extra``."""
    event_date = layout.event_date()
    report_date = rules.timestamp_date("reported_at")
    return df.where(
        rules.status_is("report_status", REPORTED)
        & event_date.isNotNull()
        & report_date.isNotNull()
    ).select(
        F.col(layout.record_col).alias("record_id"),
        event_date.alias("event_date"),
        report_date.alias("report_date"),
        *extra,
    )


def pending_events(df: DataFrame, layout: EventLayout, extra: Sequence[str] = ()) -> DataFrame:
    """Rows pending (status exactly '0') with a valid event:
    ``record_id, event_date, *extra``."""
    event_date = layout.event_date()
    return df.where(rules.status_is("report_status", PENDING) & event_date.isNotNull()).select(
        F.col(layout.record_col).alias("record_id"), event_date.alias("event_date"), *extra
    )


def pending_starts(df: DataFrame, start_col: str, extra: Sequence[str] = ()) -> DataFrame:
    """Rows pending (status exactly '0') whose first ten characters of
    ``start_col`` are a valid date: ``vin, start_date, *extra``."""
    start = rules.date_prefix(start_col)
    return df.where(rules.status_is("report_status", PENDING) & start.isNotNull()).select(
        "vin", start.alias("start_date"), *extra
    )


def tagged_union(frames: Sequence[tuple[object, DataFrame]], tag_col: str) -> DataFrame:
    """UNION ALL of like-shaped frames, each tagged with its origin."""
    tagged = [df.withColumn(tag_col, F.lit(tag)) for tag, df in frames]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out
