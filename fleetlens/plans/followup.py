"""What makers and departments have to follow up: contradicting records,
batches with unusual faults, open reports, and how long batteries last.

Vehicles are matched by the trimmed, upper-cased VIN. Each table is reduced to
distinct keys by a partial aggregate before it is joined, so repeated records
change nothing and one vehicle with many records makes no hot key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.catalog import Tables
from fleetlens.functions import duckdb_rules as q
from fleetlens.functions import rules
from fleetlens.functions.identity import completed_years
from fleetlens.operators.broadcast import checked_broadcast
from fleetlens.operators.screening import tagged_union
from fleetlens.plans.fleet import latest_models
from fleetlens.sources.dumps import field_at, lines_of_kind, split_fields

AS_OF = dt.date(2027, 1, 8)

# The retirement reason of a battery whose whole vehicle was scrapped.
SCRAPPED = "整车报废"

# Positions of an export line's fields: sale date, report status, department.
PRODUCTION_FIELDS = (None, 12, 15)
SALE_FIELDS = (4, 11, 14)


def _keyed(df: DataFrame, *cols: Column | str, vin: str = "vin") -> DataFrame:
    return df.select(rules.vin_key(vin).alias("vin_key"), *cols).where(F.col("vin_key").isNotNull())


def lifecycle_contradictions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per vehicle and problem: events before its production or after
    its scrapping, with both dates, and produced vehicles that nobody
    registered. All five tables meet in one grouped aggregate."""
    tables = Tables(spark, folder)
    scrapped = F.col("reason").eqNullSafe(SCRAPPED)
    no = F.lit(False).alias("scrapped")
    records = tagged_union(
        [
            ("production", _keyed(tables.production, rules.timestamp_date("produced_at").alias("d"), no)),
            ("registry", _keyed(tables.registry, F.lit(None).cast("date").alias("d"), no, vin="vehicle_id")),
            ("sale", _keyed(tables.sale, rules.typed_date("sale_date").alias("d"), no)),
            ("repair", _keyed(tables.repair, rules.typed_date("repair_date").alias("d"), no)),
            ("retirement", _keyed(tables.retirement, rules.typed_date("retire_date").alias("d"), scrapped.alias("scrapped"))),
        ],
        "source",
    )

    def of(source: str) -> Column:
        return F.when(F.col("source") == source, F.col("d"))

    vehicles = records.groupBy("vin_key").agg(
        F.min(of("production")).alias("produced"),
        F.min(F.when(F.col("scrapped"), F.col("d"))).alias("scrapped"),
        F.bool_or(F.col("source") == "production").alias("made"),
        F.bool_or(F.col("source") == "registry").alias("registered"),
        *[F.min(of(s)).alias(f"first_{s}") for s in ("sale", "repair", "retirement")],
        *[F.max(of(s)).alias(f"last_{s}") for s in ("sale", "repair")],
    )

    def problem(name: str, found: Column, event: Column, limit: Column) -> Column:
        return F.when(found, F.struct(F.lit(name).alias("problem"), event.alias("event_date"), limit.alias("limit_date")))

    none = F.lit(None).cast("date")
    first, last = (lambda s: F.col(f"first_{s}")), (lambda s: F.col(f"last_{s}"))
    made, gone = F.col("produced"), F.col("scrapped")
    problems = F.array(
        *[problem(f"{s}_before_production", first(s) < made, first(s), made) for s in ("sale", "repair", "retirement")],
        *[problem(f"{s}_after_scrapping", last(s) > gone, last(s), gone) for s in ("sale", "repair")],
        problem("unregistered", F.col("made") & ~F.col("registered"), none, none),
    )
    return vehicles.select("vin_key", F.inline(F.array_compact(problems)))


def batch_fault_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Per production batch and fault code, the vehicles affected against the
    number expected from the maker's vehicles of that year. A ratio well above
    one points to a recall candidate."""
    tables = Tables(spark, folder)
    made = (
        _keyed(tables.production, "enterprise_code", F.year(rules.timestamp_date("produced_at")).alias("year"), "batch_no")
        .where(F.col("year").isNotNull())
        .distinct()
    )
    faulty = made.join(_keyed(tables.repair, "fault_code").distinct(), "vin_key")
    batch, maker = ["enterprise_code", "year", "batch_no"], ["enterprise_code", "year"]
    vehicles = made.groupBy(*batch).agg(F.count("*").alias("vehicles"))
    maker_vehicles = made.groupBy(*maker).agg(F.count_distinct("vin_key").alias("maker_vehicles"))
    maker_affected = faulty.groupBy(*maker, "fault_code").agg(F.count_distinct("vin_key").alias("maker_affected"))
    affected = faulty.groupBy(*batch, "fault_code").agg(F.count("*").alias("affected"))
    joined = affected.join(vehicles, batch).join(maker_affected, [*maker, "fault_code"]).join(maker_vehicles, maker)
    expected = F.col("vehicles") * (F.col("maker_affected") / F.col("maker_vehicles"))
    return joined.select(
        *batch, "fault_code", "vehicles", "affected", expected.alias("expected"), (F.col("affected") / expected).alias("ratio")
    )


def pending_report_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """Per kind of report (1 production, 2 sale) and department, the reports
    that were pending, those filed since, in any department, and those still
    open. Stored records and export lines count alike."""
    tables = Tables(spark, folder)

    def lines(kind: str, places: tuple) -> DataFrame:
        fields = split_fields(F.col("line"))
        day, status, depart = (F.lit(None).cast("string") if p is None else field_at(fields, p) for p in places)
        return lines_of_kind(tables.export_lines, kind).select(
            field_at(fields, 0).alias("vin"), day.alias("sale_date"), status.alias("report_status"), depart.alias("depart_code")
        )

    no_day = F.lit(None).cast("string").alias("sale_date")
    production = tables.production.select("vin", no_day, "report_status", "depart_code")
    sale = tables.sale.select("vin", "sale_date", "report_status", "depart_code")
    rows = tagged_union(
        [
            (1, production.unionByName(lines("veh_produce", PRODUCTION_FIELDS))),
            (2, sale.unionByName(lines("veh_sale", SALE_FIELDS))),
        ],
        "data_type",
    )
    report = ["data_type", "vin_key", "sale_date"]
    # One row per report and department, so the window holds a report's few departments.
    per_department = _keyed(rows, "data_type", "sale_date", "depart_code", "report_status").groupBy(*report, "depart_code").agg(
        F.bool_or(rules.status_is("report_status", "0")).alias("pending"),
        F.bool_or(rules.status_is("report_status", "1")).alias("filed"),
    )
    settled = per_department.withColumn("settled", F.bool_or("filed").over(Window.partitionBy(*report)))
    return settled.where("pending").groupBy(F.col("data_type").cast("int").alias("data_type"), "depart_code").agg(
        F.count("*").alias("pending"), F.count_if("settled").alias("settled"), F.count_if(~F.col("settled")).alias("open")
    )


def battery_survival_table(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per model category and year of service, the batteries at risk, those
    retired in that year and the share that survives it. Service starts with
    the first sale; vehicles younger than a year of service don't count in it."""
    tables = Tables(spark, folder)
    day = F.lit(as_of)
    starts = _keyed(tables.sale, rules.typed_date("sale_date").alias("d")).where(F.col("d") <= day).groupBy("vin_key").agg(F.min("d").alias("start"))
    ends = _keyed(tables.retirement, rules.typed_date("retire_date").alias("d")).where(F.col("d") <= day).distinct()
    models = _keyed(tables.registry, "model_key", vin="vehicle_id").groupBy("vin_key").agg(F.max("model_key").alias("model_key"))
    served = starts.join(ends, "vin_key", "left").groupBy("vin_key", "start").agg(
        F.min(F.when(F.col("d") >= F.col("start"), F.col("d"))).alias("end")
    )
    categories = checked_broadcast(latest_models(tables.model, ties=["id"]).select("model_key", "category"))
    aged = served.join(models, "vin_key", "left").join(categories, "model_key", "left").select(
        "category", (completed_years("start", day) - 1).alias("seen"), completed_years("start", "end").alias("ended")
    )
    # Vehicles by the last year of service in which they were at risk.
    by_last = aged.where(F.col("seen") >= 0).groupBy("category", F.least("seen", "ended").alias("last")).agg(
        F.count("*").alias("n"), F.count_if(F.col("ended") <= F.col("seen")).alias("retired")
    )
    by_age = by_last.withColumn("age", F.explode(F.sequence(F.lit(0), "last"))).groupBy("category", "age").agg(
        F.sum("n").alias("at_risk"), F.sum(F.when(F.col("age") == F.col("last"), F.col("retired")).otherwise(0)).alias("retired")
    )
    so_far = Window.partitionBy("category").orderBy("age").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return by_age.withColumn("survival", F.product(1 - F.col("retired") / F.col("at_risk")).over(so_far))


# -- the same results in DuckDB SQL, as an independent check ----------------

_VIN = q.vin_key("vin")

LIFECYCLE_CONTRADICTIONS_SQL = f"""
WITH p AS (SELECT {_VIN} AS k, min({q.ts_date('produced_at')}) AS d FROM production_record GROUP BY 1),
x AS (SELECT {_VIN} AS k, min({q.typed_date('retire_date')}) AS d FROM battery_retirement WHERE reason = '{SCRAPPED}' GROUP BY 1),
e AS (SELECT 'sale' AS s, {_VIN} AS k, {q.typed_date('sale_date')} AS d FROM sale_record
 UNION ALL SELECT 'repair', {_VIN}, {q.typed_date('repair_date')} FROM repair_record
 UNION ALL SELECT 'retirement', {_VIN}, {q.typed_date('retire_date')} FROM battery_retirement)
SELECT k AS vin_key, s || '_before_production' AS problem, min(e.d) AS event_date, p.d AS limit_date
FROM e JOIN p USING (k) WHERE e.d < p.d GROUP BY k, s, p.d
UNION ALL SELECT k, s || '_after_scrapping', max(e.d), x.d FROM e JOIN x USING (k) WHERE e.d > x.d AND s <> 'retirement' GROUP BY k, s, x.d
UNION ALL SELECT k, 'unregistered', NULL, NULL FROM p WHERE k IS NOT NULL
AND NOT EXISTS (SELECT 1 FROM vehicle_registry r WHERE {q.vin_key('r.vehicle_id')} = p.k)
"""

BATCH_FAULT_CLUSTERS_SQL = f"""
WITH m AS (SELECT {_VIN} AS k, enterprise_code, CAST(year({q.ts_date('produced_at')}) AS INTEGER) AS year, batch_no
 FROM production_record WHERE {_VIN} IS NOT NULL AND {q.valid_ts('produced_at')}),
f AS (SELECT {_VIN} AS k, fault_code FROM repair_record),
v AS (SELECT enterprise_code, year, batch_no, count(DISTINCT k) AS vehicles FROM m GROUP BY ALL),
a AS (SELECT enterprise_code, year, batch_no, fault_code, count(DISTINCT k) AS affected FROM m JOIN f USING (k) GROUP BY ALL),
mv AS (SELECT enterprise_code, year, count(DISTINCT k) AS n FROM m GROUP BY ALL),
ma AS (SELECT enterprise_code, year, fault_code, count(DISTINCT k) AS hit FROM m JOIN f USING (k) GROUP BY ALL)
SELECT enterprise_code, year, batch_no, fault_code, vehicles, affected, vehicles * (hit / n) AS expected,
affected / (vehicles * (hit / n)) AS ratio
FROM a JOIN v USING (enterprise_code, year, batch_no) JOIN mv USING (enterprise_code, year) JOIN ma USING (enterprise_code, year, fault_code)
"""


def _line_field(position: int) -> str:
    return f"nullif(string_split(replace(line, '\"', ''), chr(9))[{position + 1}], '\\N')"


PENDING_REPORT_SETTLEMENT_SQL = f"""
WITH r AS (SELECT 1 AS t, vin, NULL AS day, report_status AS st, depart_code AS dep FROM production_record
 UNION ALL SELECT 2, vin, sale_date, report_status, depart_code FROM sale_record
 UNION ALL SELECT 1, {_line_field(0)}, NULL, {_line_field(12)}, {_line_field(15)} FROM export_lines WHERE export_file LIKE 'veh!_produce.%' ESCAPE '!'
 UNION ALL SELECT 2, {_line_field(0)}, {_line_field(4)}, {_line_field(11)}, {_line_field(14)} FROM export_lines WHERE export_file LIKE 'veh!_sale.%' ESCAPE '!'),
k AS (SELECT t, {_VIN} AS k, coalesce('=' || day, '') AS day, st, dep FROM r WHERE {_VIN} IS NOT NULL),
p AS (SELECT DISTINCT t, k, day, dep FROM k WHERE st = '0'),
s AS (SELECT DISTINCT t, k, day, true AS filed FROM k WHERE st = '1')
SELECT t AS data_type, dep AS depart_code, count(*) AS pending, count(filed) AS settled, count(*) - count(filed) AS open
FROM p LEFT JOIN s USING (t, k, day) GROUP BY ALL
"""

BATTERY_SURVIVAL_TABLE_SQL = f"""
WITH s AS (SELECT {_VIN} AS k, min({q.typed_date('sale_date')}) AS a FROM sale_record
 WHERE {_VIN} IS NOT NULL AND {q.typed_date('sale_date')} <= DATE '{AS_OF}' GROUP BY 1),
e AS (SELECT s.k, min({q.typed_date('retire_date')}) AS b FROM s JOIN battery_retirement r ON {q.vin_key('r.vin')} = s.k
 WHERE {q.typed_date('retire_date')} BETWEEN s.a AND DATE '{AS_OF}' GROUP BY 1),
g AS (SELECT {q.vin_key('vehicle_id')} AS k, max(model_key) AS model_key FROM vehicle_registry GROUP BY 1),
c AS (SELECT model_key, category FROM vehicle_model QUALIFY row_number() OVER (PARTITION BY model_key ORDER BY version DESC, id DESC) = 1),
v AS (SELECT category, (year(DATE '{AS_OF}') * 10000 + {AS_OF:%m%d} - year(a) * 10000 - month(a) * 100 - day(a)) // 10000 AS full_years,
 (year(b) * 10000 + month(b) * 100 + day(b) - year(a) * 10000 - month(a) * 100 - day(a)) // 10000 AS ended
 FROM s LEFT JOIN e USING (k) LEFT JOIN g USING (k) LEFT JOIN c USING (model_key)),
n AS (SELECT category, CAST(age AS INTEGER) AS age, count(*) AS at_risk, count_if(coalesce(ended = age, false)) AS retired
 FROM v JOIN range(3000) t(age) ON full_years >= age + 1 AND coalesce(ended >= age, true) GROUP BY 1, 2)
SELECT category, age, at_risk, retired, product(1 - retired / at_risk) OVER (PARTITION BY category ORDER BY age) AS survival FROM n
"""
