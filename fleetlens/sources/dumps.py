"""Reading tab-separated database dumps by field position.

The export writes one headerless line per row: fields separated by tabs,
some wrapped in double quotes, NULL written as the text ``\\N``. A line is
read by deleting every double quote, splitting on tabs and taking field k
from position k. Short lines give NULL for the missing positions, empty
fields stay empty text, and extra fields are ignored. Nothing is trimmed or
validated here; typing belongs to the jobs.

The CSV reader is not used on purpose: it would keep inner quotes and honour
quoted tabs, which the export format does not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.catalog import PRODUCTION, REPAIR, RETIREMENT, SALE

NULL_TEXT = "\\N"

# Field order of each fact table in the export (the dump's column order).
PRODUCTION_FIELDS = (
    "vin", "enterprise_code", "model_key", "batch_no", "produced_at", "factory_name",
    "battery_pack_code", "motor_code", "controller_code", "color", "created_at", "updated_at",
    "report_status", "reported_at", "remark", "depart_code",
)
SALE_FIELDS = (
    "vin", "created_at", "plate", "vehicle_type", "sale_date", "dealer_code", "owner_id",
    "owner_type", "price", "invoice_no", "sale_channel", "report_status", "reported_at",
    "updated_at", "depart_code",
)
REPAIR_FIELDS = (
    "id", "vin", "record_key", "repair_date", "station_code", "fault_code", "mileage_km",
    "parts_replaced", "fee", "description", "report_status", "reported_at", "created_at",
    "depart_code",
)
RETIREMENT_FIELDS = (
    "id", "vin", "record_key", "battery_pack_code", "retire_date", "recycler_code",
    "capacity_kwh", "soh_pct", "weight_kg", "chemistry", "reason", "disposal", "report_status",
    "reported_at", "created_at", "depart_code",
)

# Export file kind (the file name up to its first dot) -> fact table, layout.
EXPORT_KINDS = {
    "veh_produce": (PRODUCTION, PRODUCTION_FIELDS),
    "veh_sale": (SALE, SALE_FIELDS),
    "repair_record": (REPAIR, REPAIR_FIELDS),
    "battery_retire": (RETIREMENT, RETIREMENT_FIELDS),
}

# Columns that the fact tables store as numbers rather than text.
NUMERIC_COLUMNS = {"id": "bigint"}


def split_fields(line: Column) -> Column:
    """The fields of a line, quotes deleted, trailing empty fields kept."""
    return F.split(F.translate(line, '"', ""), "\t", -1)


def field_count(line: Column) -> Column:
    """Number of tab-separated pieces of a line (1 for an empty line)."""
    return F.size(F.split(line, "\t", -1))


def field_at(fields: Column, position: int) -> Column:
    """Field ``position`` (0-based); NULL when absent or ``\\N``."""
    value = F.get(fields, position)
    return F.when(value != NULL_TEXT, value)


def parse_lines(df: DataFrame, layout: Sequence[str], line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns, then one text column per layout field."""
    fields = split_fields(F.col(line_col))
    return df.select(*keep, *[field_at(fields, i).alias(name) for i, name in enumerate(layout)])


def read_dump(spark: SparkSession, path: str, layout: Sequence[str]) -> DataFrame:
    """Read a folder of dump files with one layout into named text columns."""
    return parse_lines(spark.read.text(path), layout, line_col="value")


def export_kind(file_col: str = "export_file") -> Column:
    """The export file's kind: its name up to the first dot."""
    return F.substring_index(F.col(file_col), ".", 1)


def export_source_db(file_col: str = "export_file") -> Column:
    """The source database: the name between the first and second dots."""
    return F.substring_index(F.substring_index(F.col(file_col), ".", 2), ".", -1)


def export_day(file_col: str = "export_file") -> Column:
    """The export day: the ten characters after the second dot, as text."""
    return F.regexp_extract(F.col(file_col), r"\A[^.]*\.[^.]*\.(.{10})", 1)


def layout_size(kind: Column) -> Column:
    """Field count of the layout of an export kind; NULL for an unknown kind."""
    expr = None
    for name, (_, layout) in EXPORT_KINDS.items():
        cond = kind == name
        expr = F.when(cond, len(layout)) if expr is None else expr.when(cond, len(layout))
    return expr


def lines_of_kind(export_lines: DataFrame, kind: str) -> DataFrame:
    """Export lines whose file is of one kind; the prefix test is pushed into
    the Parquet scan."""
    return export_lines.where(F.col("export_file").startswith(f"{kind}."))


def as_fact_rows(parsed: DataFrame, table_columns: Sequence[str]) -> DataFrame:
    """Parsed text fields cast to the fact table's stored types."""
    return parsed.select(
        *[
            F.col(c).try_cast(NUMERIC_COLUMNS[c]).alias(c) if c in NUMERIC_COLUMNS else F.col(c)
            for c in table_columns
        ]
    )
