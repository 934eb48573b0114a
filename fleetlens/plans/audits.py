"""Data-quality audits and the screening jobs.

Screening keeps every row and lists the rules it fails, so that valid rows
and rejects come from one pass. The audits are single aggregations over the
raw tables; those that look at several tables union them first so that one
shuffle serves all of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.catalog import PRODUCTION, REGISTRY, REPAIR, RETIREMENT, SALE, Tables
from fleetlens.functions import duckdb_rules as q
from fleetlens.functions import identity, rules
from fleetlens.functions.numbers import percent
from fleetlens.operators.broadcast import checked_broadcast
from fleetlens.operators.screening import (
    production_checks,
    sale_checks,
    screen_production,
    screen_sales,
    tagged_union,
)
from fleetlens.plans.timeliness import _EVENT_SQL
from fleetlens.sources import sinks

AS_OF = dt.date(2027, 1, 8)


def write_screened(spark: SparkSession, folder: str, output: str) -> dict[str, str]:
    """Screen the sale and production records and publish the valid rows and the
    rejected ones, each with the rules it fails, as tables of their own under
    ``output``. Returns the tables' addresses by name."""
    tables, found = Tables(spark, folder), {}
    for name, screened in (("sale", screen_sales(tables.sale)), ("production", screen_production(tables.production))):
        found |= {f"{name}_{part}": f"{output.rstrip('/')}/{name}_{part}" for part in ("valid", "rejects")}
        sinks.write_valid_and_rejects(screened, found[f"{name}_valid"], found[f"{name}_rejects"])
    return found


def sale_screening(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale row with typed dates, the rules it fails and a valid flag."""
    return screen_sales(Tables(spark, folder).sale)


def production_screening(spark: SparkSession, folder: str) -> DataFrame:
    """Every production row with typed times, the rules it fails and a valid
    flag."""
    return screen_production(Tables(spark, folder).production)


def _failures(df: DataFrame, table_name: str, checks) -> DataFrame:
    """One global aggregate of every rule's failures, unpivoted to rows."""
    counted = df.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(fails).alias(f"_f{i}") for i, (_, fails) in enumerate(checks)],
    )
    pairs = F.array(
        *[
            F.struct(F.lit(name).alias("reason"), F.col(f"_f{i}").alias("rows"))
            for i, (name, _) in enumerate(checks)
        ]
    )
    return (
        counted.select("_total", F.explode(pairs).alias("_p"))
        .select(F.lit(table_name).alias("table_name"), "_p.reason", "_p.rows", "_total")
        .where(F.col("rows") > 0)
        .select("table_name", "reason", "rows", percent("rows", "_total").alias("share"))
    )


def rejection_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Screening failures per table and rule, with their share of the table."""
    tables = Tables(spark, folder)
    return _failures(tables.sale, SALE, sale_checks()).unionByName(
        _failures(tables.production, PRODUCTION, production_checks())
    )


def _repeats(df: DataFrame, table_name: str) -> DataFrame:
    """Rows and distinct rows of a table. Only a hash of each row is shuffled;
    whole rows are compared where a hash occurs more than once."""
    hashed = df.withColumns({"_a": F.xxhash64(*df.columns), "_b": F.xxhash64(F.lit(table_name), *df.columns)})
    sized = hashed.groupBy("_a", "_b").agg(F.count(F.lit(1)).alias("_n"))
    shared = checked_broadcast(sized.where("_n > 1").select("_a", "_b"))
    compared = hashed.join(shared, ["_a", "_b"], "left_semi").select(*df.columns).distinct()
    single = F.when(F.col("_n") == 1, 1).otherwise(0)
    parts = sized.agg(F.sum("_n").alias("rows"), F.sum(single).alias("different")).unionByName(
        compared.agg(F.lit(0).cast("long").alias("rows"), F.count(F.lit(1)).alias("different"))
    )
    rows, different = (F.coalesce(F.sum(c), F.lit(0)).cast("long") for c in ("rows", "different"))
    return parts.agg(
        F.lit(table_name).alias("table_name"), rows.alias("rows"), different.alias("distinct_rows"), (rows - different).alias("repeated_rows")
    )


def duplicate_record_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeated rows in each fact table and the vehicle registry."""
    tables = Tables(spark, folder)
    out = None
    for name in (PRODUCTION, SALE, REPAIR, RETIREMENT, REGISTRY):
        part = _repeats(tables[name], name)
        out = part if out is None else out.unionByName(part)
    return out


VIN_TABLES = ((PRODUCTION, "vin"), (SALE, "vin"), (REPAIR, "vin"), (RETIREMENT, "vin"), (REGISTRY, "vehicle_id"))


def vin_class(c: str):
    """'blank', 'ok', 'fixable' (ok once trimmed and upper-cased) or
    'malformed'."""
    v = F.col(c)
    return (
        F.when(rules.is_blank(v), "blank")
        .when(v.rlike(rules.VIN_RULE), "ok")
        .when(F.upper(F.trim(v)).rlike(rules.VIN_RULE), "fixable")
        .otherwise("malformed")
    )


def vin_format_audit(spark: SparkSession, folder: str) -> DataFrame:
    """VINs per table by class: blank, ok, fixable or malformed."""
    tables = Tables(spark, folder)
    classes = tagged_union(
        [(name, tables[name].select(vin_class(c).alias("class"))) for name, c in VIN_TABLES],
        "table_name",
    )
    return classes.groupBy("table_name", "class").agg(F.count(F.lit(1)).alias("rows"))


def report_status_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw report status value per fact table, with how many of those
    rows carry a report time."""
    tables = Tables(spark, folder)
    statuses = tagged_union(
        [
            (name, tables[name].select("report_status", F.col("reported_at").isNotNull().alias("_r")))
            for name in (PRODUCTION, SALE, REPAIR, RETIREMENT)
        ],
        "table_name",
    )
    return statuses.groupBy("table_name", "report_status").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("_r").alias("with_reported_at")
    )


def event_date_range_audit(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per fact table over rows with a valid event: the event date range,
    future events and reports dated before their event."""
    tables = Tables(spark, folder)
    events = {
        "production": (tables.production, rules.timestamp_date("produced_at")),
        "sale": (tables.sale, rules.typed_date("sale_date")),
        "repair": (tables.repair, rules.typed_date("repair_date")),
        "retirement": (tables.retirement, rules.typed_date("retire_date")),
    }
    union = tagged_union(
        [
            (source, df.select(d.alias("d"), rules.timestamp_date("reported_at").alias("r")))
            for source, (df, d) in events.items()
        ],
        "source",
    ).where(F.col("d").isNotNull())
    return union.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("d").alias("first_event"),
        F.max("d").alias("last_event"),
        F.count_if(F.col("d") > F.lit(as_of)).alias("after_as_of"),
        F.count_if(F.col("r") < F.col("d")).alias("report_before_event"),
    )


def plate_validity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Valid and invalid plates per plate initial (NULL for no plate)."""
    sale = Tables(spark, folder).sale
    return (
        sale.select(rules.first_chars("plate", 1).alias("initial"), rules.valid_plate("plate").alias("_v"))
        .groupBy("initial")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if("_v").alias("valid"))
        .withColumn("invalid", F.col("rows") - F.col("valid"))
    )


def id_document_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Owner identity documents by form: rows and distinct documents."""
    sale = Tables(spark, folder).sale
    return (
        sale.select(identity.document_form("owner_id").alias("form"), "owner_id")
        .groupBy("form")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("owner_id").alias("owners"))
    )


def model_coverage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per enterprise: registered vehicles, those whose model key is not in
    the catalogue, and those whose key has several catalogue versions."""
    tables = Tables(spark, folder)
    registered = tables.registry.select("vehicle_id", "enterprise_code", "model_key").distinct()
    versions = checked_broadcast(
        tables.model.groupBy("model_key").agg(F.count(F.lit(1)).alias("_versions"))
    )
    linked = registered.join(versions, "model_key", "left")
    return linked.groupBy("enterprise_code").agg(
        F.count_distinct("vehicle_id").alias("vehicles"),
        F.count_distinct(F.when(F.col("_versions").isNull(), F.col("vehicle_id"))).alias("unmatched"),
        F.count_distinct(F.when(F.col("_versions") > 1, F.col("vehicle_id"))).alias("multi_version"),
    )


# -- the same results in DuckDB SQL, as an independent check ----------------

def _reasons_sql(table: str) -> list[tuple[str, str]]:
    if table == SALE:
        return [
            ("sale_date", f"NOT {q.valid_date('sale_date')}"),
            ("created_at", f"NOT {q.valid_ts('created_at')}"),
            ("plate_blank", q.blank("plate")),
            ("plate", f"NOT {q.blank('plate')} AND NOT {q.valid_plate('plate')}"),
            ("owner_id_blank", q.blank("owner_id")),
            ("owner_id", f"NOT {q.blank('owner_id')} AND NOT {q.valid_id('owner_id')}"),
        ]
    return [
        ("vin_blank", q.blank("vin")),
        ("produced_at", f"NOT {q.valid_ts('produced_at')}"),
        ("reported_at", f"coalesce(report_status = '1', false) AND NOT {q.valid_ts('reported_at')}"),
    ]


def _reasons_list(table: str) -> str:
    items = ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in _reasons_sql(table))
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


SALE_SCREENING_SQL = (
    f"SELECT vin, {q.typed_date('sale_date')} AS sale_date, {q.typed_ts('created_at')} AS created_at, "
    f"plate, owner_id, {_reasons_list(SALE)} AS reasons, len({_reasons_list(SALE)}) = 0 AS valid "
    f"FROM sale_record"
)

PRODUCTION_SCREENING_SQL = (
    f"SELECT vin, report_status, {q.typed_ts('produced_at')} AS produced_at, "
    f"{q.typed_ts('reported_at')} AS reported_at, {_reasons_list(PRODUCTION)} AS reasons, "
    f"len({_reasons_list(PRODUCTION)}) = 0 AS valid FROM production_record"
)

REJECTION_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{name}' AS reason, count(*) AS rows, "
    f"{q.percent('count(*)', f'(SELECT count(*) FROM {table})')} AS share FROM {table} "
    f"WHERE {cond} HAVING count(*) > 0"
    for table in (SALE, PRODUCTION)
    for name, cond in _reasons_sql(table)
)

DUPLICATE_RECORD_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows"
    for t in (PRODUCTION, SALE, REPAIR, RETIREMENT, REGISTRY)
)

_VIN_OK = "'[A-HJ-NPR-Z0-9]{17}'"

VIN_FORMAT_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CASE WHEN {q.blank(c)} THEN 'blank' "
    f"WHEN regexp_full_match({c}, {_VIN_OK}) THEN 'ok' "
    f"WHEN regexp_full_match(upper(trim({c})), {_VIN_OK}) THEN 'fixable' ELSE 'malformed' END AS class, "
    f"count(*) AS rows FROM {t} GROUP BY ALL"
    for t, c in VIN_TABLES
)

REPORT_STATUS_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, report_status, count(*) AS rows, count(reported_at) AS with_reported_at "
    f"FROM {t} GROUP BY ALL"
    for t in (PRODUCTION, SALE, REPAIR, RETIREMENT)
)

EVENT_DATE_RANGE_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{source}' AS source, count(*) AS rows, min(d) AS first_event, max(d) AS last_event, "
    f"count_if(d > DATE '{AS_OF}') AS after_as_of, count_if(coalesce(r < d, false)) AS report_before_event FROM "
    f"(SELECT {expr} AS d, {q.ts_date('reported_at')} AS r FROM {table}) WHERE d IS NOT NULL"
    for source, (table, expr) in _EVENT_SQL.items()
)

PLATE_VALIDITY_PROFILE_SQL = (
    f"SELECT CASE WHEN length(plate) >= 1 THEN substr(plate, 1, 1) END AS initial, count(*) AS rows, "
    f"count_if({q.valid_plate('plate')}) AS valid, count(*) - count_if({q.valid_plate('plate')}) AS invalid "
    f"FROM sale_record GROUP BY 1"
)

ID_DOCUMENT_FORMS_SQL = (
    "SELECT form, count(*) AS rows, count(DISTINCT owner_id) AS owners FROM (SELECT owner_id, "
    f"CASE WHEN owner_id IS NULL THEN 'null' WHEN {q.blank('owner_id')} THEN 'blank' "
    + " ".join(f"WHEN regexp_full_match(owner_id, {p}) THEN '{n}'" for n, p in q.ID_FORMS)
    + " ELSE 'invalid' END AS form FROM sale_record) GROUP BY 1"
)

MODEL_COVERAGE_AUDIT_SQL = (
    "WITH r AS (SELECT DISTINCT vehicle_id, enterprise_code, model_key FROM vehicle_registry), "
    "v AS (SELECT model_key, count(*) AS n FROM vehicle_model GROUP BY 1) "
    "SELECT r.enterprise_code, count(DISTINCT r.vehicle_id) AS vehicles, "
    "count(DISTINCT CASE WHEN v.n IS NULL THEN r.vehicle_id END) AS unmatched, "
    "count(DISTINCT CASE WHEN v.n > 1 THEN r.vehicle_id END) AS multi_version "
    "FROM r LEFT JOIN v USING (model_key) GROUP BY 1"
)
