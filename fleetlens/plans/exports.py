"""The hourly export: parsing, consolidation, lateness and state merges.

An export is a set of tab-separated files, one per table, source database,
hour and batch (``<kind>.<db>.<day>T<hour>.b<batch>.tsv``). Here the lines
arrive as rows ``export_file, line_no, line``. Consolidation appends every
line to its fact table, keeping duplicates; the state merges keep one
current row per vehicle (or per vehicle and sale date).
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.catalog import PRODUCTION, SALE, Tables, file_versions
from fleetlens.functions import duckdb_rules as q
from fleetlens.functions import rules
from fleetlens.plans.store import store_of
from fleetlens.session import state_root
from fleetlens.sources.dumps import (
    EXPORT_KINDS,
    PRODUCTION_FIELDS,
    SALE_FIELDS,
    as_fact_rows,
    export_day,
    export_kind,
    export_source_db,
    field_count,
    layout_size,
    lines_of_kind,
    parse_lines,
    split_fields,
)
from fleetlens.sources.state import BUCKET, BucketedState

# Lines whose event is more than this many days before the export day are
# late.
LATE_AFTER_DAYS = 30
# Position of the event field in each export layout; for production only the
# first ten characters (the day of the timestamp) are used.
EVENT_FIELD = {"veh_produce": 4, "veh_sale": 4, "battery_retire": 4, "repair_record": 3}


def export_sale_parse(spark: SparkSession, folder: str) -> DataFrame:
    """The sale files of the export as named text fields, one row per line."""
    lines = lines_of_kind(Tables(spark, folder).export_lines, "veh_sale")
    return parse_lines(lines, SALE_FIELDS, keep=["export_file", "line_no"])


def line_counts(export_lines: DataFrame) -> DataFrame:
    """Lines per kind and source database, with those shorter and longer
    than their layout."""
    kind = export_kind()
    pieces = field_count(F.col("line"))
    expected = layout_size(kind)
    return export_lines.groupBy(kind.alias("kind"), export_source_db().alias("source_db")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(pieces < expected).alias("short_lines"),
        F.count_if(pieces > expected).alias("long_lines"),
    )


def export_consolidate(spark: SparkSession, folder: str) -> DataFrame:
    """Add the lines of every new export file to the store of their fact tables,
    and count the export's lines per kind and source database."""
    store = store_of(spark, folder)
    store.add(store.tables.export_lines)
    return line_counts(store.tables.export_lines)


def parsed_export(export_lines: DataFrame, kind: str, table_columns: Sequence[str]) -> DataFrame:
    """The export lines of one kind as rows of its fact table."""
    _, layout = EXPORT_KINDS[kind]
    return as_fact_rows(parse_lines(lines_of_kind(export_lines, kind), layout), table_columns)


def export_late_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with a valid event date per kind and source database, and those
    whose event is more than 30 days before the export day."""
    lines = Tables(spark, folder).export_lines
    kind = export_kind()
    fields = split_fields(F.col("line"))

    def event(position: int, prefix: bool) -> Column:
        value = F.get(fields, position)
        value = F.when(value != "\\N", value)
        return rules.date_prefix(value) if prefix else rules.typed_date(value)

    event_date = None
    for name, pos in EVENT_FIELD.items():
        expr = event(pos, prefix=(name == "veh_produce"))
        event_date = F.when(kind == name, expr) if event_date is None else event_date.when(kind == name, expr)
    day = rules.typed_date(export_day())
    dated = lines.select(
        kind.alias("kind"), export_source_db().alias("source_db"), event_date.alias("e"), day.alias("x")
    )
    return dated.groupBy("kind", "source_db").agg(
        F.count_if(F.col("e").isNotNull()).alias("lines"),
        F.count_if(F.datediff("x", "e") > LATE_AFTER_DAYS).alias("late"),
    )


# -- current state per vehicle ----------------------------------------------

def newest_version(candidates: DataFrame, keys: Sequence[str], layout: Sequence[str], out: Sequence[str]) -> DataFrame:
    """One row per key: the candidate with the greatest valid ``updated_at``
    (valid beats invalid), then the greatest ``report_status``, then
    ``reported_at``, then the greatest row comparing all fields as text.

    A single ``max`` over a struct: it aggregates partially on the map side,
    so even a key holding a large share of the rows is reduced before the
    shuffle, and no row list is ever collected. The struct holds each field
    once: fields that are equal within a key, or compared earlier, cannot
    decide a later tie."""
    valid = rules.valid_timestamp("updated_at")
    first = ["report_status", "reported_at"]
    rest = [c for c in layout if c not in first and c not in keys]
    best = F.max(F.struct(valid.alias("_valid"), F.when(valid, F.col("updated_at")).alias("_updated"), *first, *rest))
    picked = candidates.groupBy(*keys).agg(best.alias("_b"))
    return picked.select(*keys, *[F.col(f"_b.{c}").alias(c) for c in out if c not in keys])


def merged_state(
    spark: SparkSession, folder: str, table: str, kind: str, keys: Sequence[str], root: str | None = None
) -> DataFrame:
    """The current state of a fact table, one full row per key, after merging
    the newest export into it.

    The state is kept under ``root``, by default in the shared state folder. It
    starts from the fact table, once for each version of that table's files;
    from then on only exports are merged, and one that is merged again changes
    nothing."""
    tables, (_, layout) = Tables(spark, folder), EXPORT_KINDS[kind]
    start = hashlib.sha1(repr(file_versions(tables[table])).encode()).hexdigest()[:16]
    full = list(dict.fromkeys([*keys, *layout]))

    def newest(rows: DataFrame) -> DataFrame:
        placed = [BUCKET] if BUCKET in rows.columns else []
        return newest_version(rows, [*placed, *keys], layout, [*placed, *full])

    state = BucketedState(
        spark, os.path.join(root or os.path.join(state_root(spark), "current-state", table), start), keys, newest
    )

    def keyed(rows: DataFrame) -> DataFrame:
        return rows.withColumn("vin_key", rules.vin_key("vin")).where(F.col("vin_key").isNotNull()).select(*full)

    if not state.versions():
        state.merge(keyed(tables[table].select(*layout)))
    state.merge(keyed(parse_lines(lines_of_kind(tables.export_lines, kind), layout)))
    current = state.read()
    return keyed(tables[table].select(*layout)) if current is None else current


PRODUCTION_STATE_COLUMNS = ("vin_key", "updated_at", "report_status", "reported_at", "produced_at", "enterprise_code")
SALE_STATE_COLUMNS = ("vin_key", "sale_date", "updated_at", "report_status", "reported_at", "owner_id", "plate")


def production_state_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the newest export into the production state and return it: one row
    per vehicle."""
    return merged_state(spark, folder, PRODUCTION, "veh_produce", ["vin_key"]).select(*PRODUCTION_STATE_COLUMNS)


def sale_state_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the newest export into the sale state and return it: one row per
    vehicle and sale date."""
    return merged_state(spark, folder, SALE, "veh_sale", ["vin_key", "sale_date"]).select(*SALE_STATE_COLUMNS)


# -- the same results in DuckDB SQL, as an independent check ----------------

def _split_sql(kind: str, layout: Sequence[str], keep: str = "") -> str:
    parts = "string_split(replace(line, '\"', ''), chr(9))"
    cols = ", ".join(
        f"CASE WHEN f[{i + 1}] = '\\N' THEN NULL ELSE f[{i + 1}] END AS {name}"
        for i, name in enumerate(layout)
    )
    return (
        f"SELECT {keep}{cols} FROM (SELECT *, {parts} AS f FROM export_lines "
        f"WHERE starts_with(export_file, '{kind}.'))"
    )


EXPORT_SALE_PARSE_SQL = _split_sql("veh_sale", SALE_FIELDS, keep="export_file, line_no, ")

EXPORT_CONSOLIDATE_SQL = (
    "SELECT kind, source_db, count(*) AS lines, count_if(n < size) AS short_lines, "
    "count_if(n > size) AS long_lines FROM (SELECT split_part(export_file, '.', 1) AS kind, "
    "split_part(export_file, '.', 2) AS source_db, len(string_split(line, chr(9))) AS n, "
    "CASE split_part(export_file, '.', 1) "
    + " ".join(f"WHEN '{k}' THEN {len(layout)}" for k, (_, layout) in EXPORT_KINDS.items())
    + " END AS size FROM export_lines) GROUP BY ALL"
)


def _late_sql() -> str:
    f = "string_split(replace(line, '\"', ''), chr(9))"
    cases = []
    for kind, pos in EVENT_FIELD.items():
        raw = f"nullif(f[{pos + 1}], '\\N')"
        text = f"substr({raw}, 1, 10)" if kind == "veh_produce" else raw
        cases.append(f"WHEN '{kind}' THEN {q.typed_date(text)}")
    event = f"CASE kind {' '.join(cases)} END"
    day = q.typed_date("substr(export_file, length(split_part(export_file, '.', 1)) + length(split_part(export_file, '.', 2)) + 3, 10)")
    return (
        f"SELECT kind, source_db, count_if(e IS NOT NULL) AS lines, count_if(coalesce(x - e > 30, false)) AS late FROM ("
        f"SELECT kind, source_db, {event} AS e, {day} AS x FROM (SELECT *, {f} AS f, "
        f"split_part(export_file, '.', 1) AS kind, split_part(export_file, '.', 2) AS source_db "
        f"FROM export_lines)) GROUP BY ALL"
    )


EXPORT_LATE_LINES_SQL = _late_sql()


def _state_sql(table: str, kind: str, layout: Sequence[str], keys: Sequence[str], out: Sequence[str]) -> str:
    exported = _split_sql(kind, layout)
    valid = q.valid_ts("updated_at")
    order = ", ".join(
        [f"{valid} DESC", f"CASE WHEN {valid} THEN updated_at END DESC NULLS LAST",
         "report_status DESC NULLS LAST", "reported_at DESC NULLS LAST"]
        + [f"{c} DESC NULLS LAST" for c in layout]
    )
    part = ", ".join(keys)
    cols = ", ".join(out)
    return (
        f"WITH c AS (SELECT *, {q.vin_key('vin')} AS vin_key FROM (SELECT {', '.join(layout)} FROM {table} "
        f"UNION ALL {exported}) WHERE {q.vin_key('vin')} IS NOT NULL) "
        f"SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY {order}) AS rn "
        f"FROM c) WHERE rn = 1"
    )


PRODUCTION_STATE_MERGE_SQL = _state_sql(
    "production_record", "veh_produce", PRODUCTION_FIELDS, ["vin_key"], PRODUCTION_STATE_COLUMNS
)
SALE_STATE_MERGE_SQL = _state_sql(
    "sale_record", "veh_sale", SALE_FIELDS, ["vin_key", "sale_date"], SALE_STATE_COLUMNS
)
