"""A vehicle's path from production through sale and repair to battery
retirement, matched across tables by the trimmed, upper-cased VIN.

Every per-vehicle job reduces each table to one row per vehicle key with a
partial aggregate before joining, so the joins see one row per key on each
side (no skew from a vehicle with many records) and all of them shuffle on
the same key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.catalog import Tables
from fleetlens.functions import duckdb_rules as q
from fleetlens.functions import identity, rules
from fleetlens.operators.summaries import band_conditions
from fleetlens.operators.workdays import WorkCalendar

AS_OF = dt.date(2027, 1, 8)

# Working-day bands of the production-to-first-sale lead (inclusive upper
# bounds); the last band is everything above.
LEAD_BANDS = (10, 30, 90)
# Calendar-day bands of unsold stock age.
STOCK_AGE_BANDS = (("0-90", 0, 90), ("91-365", 91, 365))
STOCK_AGE_OLDEST = ">365"

# Repairs from which a vehicle counts as repeatedly repaired.
REPEAT_REPAIRS = 3

# A fee is a decimal number with at most two decimals.
FEE_SHAPE = r"\A-?[0-9]+(\.[0-9]{1,2})?\z"


def _keyed(df: DataFrame, *cols) -> DataFrame:
    return df.select(rules.vin_key("vin").alias("vin_key"), *cols).where(
        F.col("vin_key").isNotNull()
    )


def produced(production: DataFrame) -> DataFrame:
    """``vin_key, produced_date, enterprise_code``: the earliest valid
    production date and the greatest enterprise code per vehicle."""
    return (
        _keyed(production, rules.timestamp_date("produced_at").alias("d"), "enterprise_code")
        .groupBy("vin_key")
        .agg(F.min("d").alias("produced_date"), F.max("enterprise_code").alias("enterprise_code"))
    )


def first_sales(sale: DataFrame) -> DataFrame:
    """``vin_key, first_sale_date, sales``: earliest valid sale date and the
    number of distinct valid sale dates per vehicle."""
    return (
        _keyed(sale, rules.typed_date("sale_date").alias("d"))
        .groupBy("vin_key")
        .agg(F.min("d").alias("first_sale_date"), F.count_distinct("d").alias("sales"))
    )


def vehicle_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """One row per produced vehicle: production date, first sale, number of
    sales, repairs (distinct repair ids), first repair and retirement date."""
    tables = Tables(spark, folder)
    repairs = (
        _keyed(tables.repair, "id", rules.typed_date("repair_date").alias("d"))
        .groupBy("vin_key")
        .agg(F.count_distinct("id").alias("repairs"), F.min("d").alias("first_repair_date"))
    )
    retirements = (
        _keyed(tables.retirement, rules.typed_date("retire_date").alias("d"))
        .groupBy("vin_key")
        .agg(F.min("d").alias("retire_date"))
    )
    out = (
        produced(tables.production)
        .join(first_sales(tables.sale), "vin_key", "left")
        .join(repairs, "vin_key", "left")
        .join(retirements, "vin_key", "left")
    )
    return out.select(
        "vin_key",
        "produced_date",
        "first_sale_date",
        F.coalesce("sales", F.lit(0)).alias("sales"),
        F.coalesce("repairs", F.lit(0)).alias("repairs"),
        "first_repair_date",
        "retire_date",
    )


def production_to_sale_lead(spark: SparkSession, folder: str) -> DataFrame:
    """Working days from production to first sale per vehicle, banded
    (<=10, 11-30, 31-90, >90), per month of first sale."""
    tables = Tables(spark, folder)
    calendar = WorkCalendar.from_table(spark, tables.calendar)
    both = (
        produced(tables.production)
        .join(first_sales(tables.sale), "vin_key")
        .where(F.col("produced_date").isNotNull() & F.col("first_sale_date").isNotNull())
    )
    leads = calendar.with_working_days(both, "produced_date", "first_sale_date", "lead")
    bands = [
        F.count_if(cond).alias(f"band_{i}")
        for i, cond in enumerate(band_conditions("lead", LEAD_BANDS), start=1)
    ]
    return leads.groupBy(F.trunc("first_sale_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("vehicles"), *bands
    )


def unsold_inventory(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Produced vehicles with no valid sale on or before ``as_of``, by
    enterprise and calendar days since production."""
    tables = Tables(spark, folder)
    stock = produced(tables.production).where(F.col("produced_date") <= F.lit(as_of))
    # Distinct keys: a vehicle with many sale rows is one row in the join.
    sold = _keyed(tables.sale, rules.typed_date("sale_date").alias("d")).where(
        F.col("d") <= F.lit(as_of)
    ).select("vin_key").distinct()
    unsold = stock.join(sold, "vin_key", "left_anti")
    age = F.datediff(F.lit(as_of), F.col("produced_date"))
    band = F.when(age.between(*STOCK_AGE_BANDS[0][1:]), STOCK_AGE_BANDS[0][0])
    for label, lo, hi in STOCK_AGE_BANDS[1:]:
        band = band.when(age.between(lo, hi), label)
    band = band.otherwise(STOCK_AGE_OLDEST)
    return unsold.groupBy("enterprise_code", band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("vehicles")
    )


def sales_without_production(spark: SparkSession, folder: str) -> DataFrame:
    """Sale rows of vehicles that have no production record, by
    manufacturer code (first three VIN characters) and sale year."""
    tables = Tables(spark, folder)
    # One row per vehicle and year with its row count, before the anti join:
    # a vehicle with many sale rows is one row in the shuffle.
    sales = (
        _keyed(tables.sale, F.year(rules.typed_date("sale_date")).alias("year"))
        .groupBy("vin_key", "year")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    made = _keyed(tables.production).select("vin_key").distinct()
    orphans = sales.join(made, "vin_key", "left_anti")
    return orphans.groupBy(F.substring("vin_key", 1, 3).alias("wmi"), "year").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("vehicles")
    )


def repeat_repair_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles with three or more distinct repair records, with their first
    and last repair dates and number of distinct fault codes. Exact copies
    share an id, so counting distinct ids needs no separate de-duplication."""
    repair = Tables(spark, folder).repair
    per_vehicle = (
        _keyed(repair, "id", "fault_code", rules.typed_date("repair_date").alias("d"))
        .groupBy("vin_key")
        .agg(
            F.count_distinct("id").alias("repairs"),
            F.min("d").alias("first_repair"),
            F.max("d").alias("last_repair"),
            F.count_distinct("fault_code").alias("faults"),
        )
    )
    return per_vehicle.where(F.col("repairs") >= REPEAT_REPAIRS)


def parse_fee(c: str):
    """The fee as ``decimal(20,2)`` when it is a decimal number with at most
    two decimals, else NULL."""
    return F.when(F.col(c).rlike(FEE_SHAPE), F.col(c).try_cast("decimal(20,2)"))


def station_monthly_load(spark: SparkSession, folder: str) -> DataFrame:
    """Repairs and fee totals per service station and month, each repair id
    counted once."""
    repair = Tables(spark, folder).repair
    dated = repair.select(
        "id",
        "station_code",
        F.trunc(rules.typed_date("repair_date"), "month").alias("month"),
        parse_fee("fee").alias("fee"),
    ).where(F.col("month").isNotNull())
    # Copies agree on every column, so grouping by id and the report keys
    # keeps one row per repair.
    once = dated.groupBy("station_code", "month", "id").agg(F.max("fee").alias("fee"))
    return once.groupBy("station_code", "month").agg(
        F.count(F.lit(1)).alias("repairs"),
        F.coalesce(F.sum("fee"), F.lit(0)).cast("decimal(20,2)").alias("fee_total"),
    )


def retirement_age_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Battery age in completed years at retirement, counted from the
    vehicle's first sale, by battery chemistry."""
    tables = Tables(spark, folder)
    retired = (
        tables.retirement.select(
            "id",
            rules.vin_key("vin").alias("vin_key"),
            "chemistry",
            rules.typed_date("retire_date").alias("retire_date"),
        )
        .where(F.col("retire_date").isNotNull())
        .dropDuplicates(["id"])
    )
    first_sale = first_sales(tables.sale).select("vin_key", "first_sale_date")
    aged = retired.join(first_sale, "vin_key", "left").withColumn(
        "years", identity.completed_years("first_sale_date", "retire_date")
    )
    return aged.groupBy("chemistry", "years").agg(F.count(F.lit(1)).alias("n"))


# A measured quantity (kWh, kg, percent): a decimal number with at most three
# decimals; anything else is unknown.
QUANTITY_SHAPE = r"\A-?[0-9]+(\.[0-9]{1,3})?\z"

# State-of-health bands at retirement, in percent: (label, lower bound
# inclusive, upper bound exclusive); packs with no readable value are
# "unknown".
HEALTH_BANDS = (("<50", None, 50), ("50-59", 50, 60), ("60-69", 60, 70), ("70-79", 70, 80), (">=80", 80, None))
HEALTH_UNKNOWN = "unknown"


def parse_quantity(c: str) -> F.Column:
    return F.when(F.col(c).rlike(QUANTITY_SHAPE), F.col(c).cast("decimal(18,3)"))


def recycler_monthly_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Battery retirements per recycler and month of retirement, with the
    capacity (kWh) and weight (kg) handed over: what each recycler has to
    take in. Copies of a retirement (same id) count once; values that are
    not numbers are left out of the totals."""
    dated = Tables(spark, folder).retirement.select(
        "recycler_code",
        F.trunc(rules.typed_date("retire_date"), "month").alias("month"),
        "id",
        parse_quantity("capacity_kwh").alias("capacity"),
        parse_quantity("weight_kg").alias("weight"),
    ).where(F.col("month").isNotNull())
    # Copies agree on every column; the partial aggregate folds them
    # map-side, however many there are.
    once = dated.groupBy("recycler_code", "month", "id").agg(
        F.max("capacity").alias("capacity"), F.max("weight").alias("weight")
    )
    return once.groupBy("recycler_code", "month").agg(
        F.count(F.lit(1)).alias("retirements"),
        F.coalesce(F.sum("capacity"), F.lit(0)).cast("decimal(24,3)").alias("capacity_kwh"),
        F.coalesce(F.sum("weight"), F.lit(0)).cast("decimal(24,3)").alias("weight_kg"),
    )


def retirement_health_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Retired battery packs by chemistry and state of health at retirement
    (percent of original capacity), with the capacity they still carry:
    packs retired in good health are candidates for second use. Copies of a
    retirement count once."""
    soh = parse_quantity("soh_pct")
    band = None
    for label, lo, hi in HEALTH_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("soh") >= lo)
        if hi is not None:
            cond = cond & (F.col("soh") < hi)
        band = F.when(cond, label) if band is None else band.when(cond, label)
    retired = Tables(spark, folder).retirement.select(
        "chemistry", "id", soh.alias("soh"), parse_quantity("capacity_kwh").alias("capacity")
    )
    once = retired.groupBy("chemistry", "id").agg(
        F.max("soh").alias("soh"), F.max("capacity").alias("capacity")
    )
    return once.groupBy("chemistry", band.otherwise(HEALTH_UNKNOWN).alias("soh_band")).agg(
        F.count(F.lit(1)).alias("retirements"),
        F.coalesce(F.sum("capacity"), F.lit(0)).cast("decimal(24,3)").alias("capacity_kwh"),
    )


# -- the same results in DuckDB SQL, as an independent check ----------------

def _vk(t: str = "") -> str:
    return q.vin_key(f"{t}vin")


_PRODUCED = (
    f"pr AS (SELECT {_vk()} AS vin_key, min({q.ts_date('produced_at')}) AS produced_date, "
    f"max(enterprise_code) AS enterprise_code FROM production_record WHERE {_vk()} IS NOT NULL GROUP BY 1)"
)
_SOLD = (
    f"sa AS (SELECT {_vk()} AS vin_key, min({q.typed_date('sale_date')}) AS first_sale_date, "
    f"count(DISTINCT {q.typed_date('sale_date')}) AS sales FROM sale_record WHERE {_vk()} IS NOT NULL GROUP BY 1)"
)

VEHICLE_LIFECYCLE_SQL = (
    f"WITH {_PRODUCED}, {_SOLD}, "
    f"re AS (SELECT {_vk()} AS vin_key, count(DISTINCT id) AS repairs, "
    f"min({q.typed_date('repair_date')}) AS first_repair_date FROM repair_record "
    f"WHERE {_vk()} IS NOT NULL GROUP BY 1), "
    f"rt AS (SELECT {_vk()} AS vin_key, min({q.typed_date('retire_date')}) AS retire_date "
    f"FROM battery_retirement WHERE {_vk()} IS NOT NULL GROUP BY 1) "
    f"SELECT pr.vin_key, pr.produced_date, sa.first_sale_date, coalesce(sa.sales, 0) AS sales, "
    f"coalesce(re.repairs, 0) AS repairs, re.first_repair_date, rt.retire_date FROM pr "
    f"LEFT JOIN sa USING (vin_key) LEFT JOIN re USING (vin_key) LEFT JOIN rt USING (vin_key)"
)

PRODUCTION_TO_SALE_LEAD_SQL = (
    f"WITH {q.holidays_cte()}, {_PRODUCED}, {_SOLD}, "
    f"v AS (SELECT pr.produced_date AS a, sa.first_sale_date AS b FROM pr JOIN sa USING (vin_key) "
    f"WHERE pr.produced_date IS NOT NULL AND sa.first_sale_date IS NOT NULL), "
    f"{q.calendar_cte('SELECT min(least(a, b)) FROM v', 'SELECT max(greatest(a, b)) FROM v')}, "
    f"l AS (SELECT b, {q.working_days('v.a', 'v.b')} AS lead FROM v) "
    f"SELECT CAST(date_trunc('month', b) AS DATE) AS month, count(*) AS vehicles, "
    f"count_if(lead <= 10) AS band_1, count_if(lead BETWEEN 11 AND 30) AS band_2, "
    f"count_if(lead BETWEEN 31 AND 90) AS band_3, count_if(lead > 90) AS band_4 FROM l GROUP BY 1"
)

UNSOLD_INVENTORY_SQL = (
    f"WITH {_PRODUCED}, sold AS (SELECT DISTINCT {_vk()} AS vin_key FROM sale_record "
    f"WHERE {_vk()} IS NOT NULL AND {q.typed_date('sale_date')} <= DATE '{AS_OF}'), "
    f"u AS (SELECT enterprise_code, DATE '{AS_OF}' - produced_date AS age FROM pr "
    f"WHERE produced_date <= DATE '{AS_OF}' AND vin_key NOT IN (SELECT vin_key FROM sold)) "
    f"SELECT enterprise_code, CASE WHEN age BETWEEN 0 AND 90 THEN '0-90' WHEN age BETWEEN 91 AND 365 "
    f"THEN '91-365' ELSE '>365' END AS age_band, count(*) AS vehicles FROM u GROUP BY ALL"
)

SALES_WITHOUT_PRODUCTION_SQL = (
    f"WITH made AS (SELECT DISTINCT {_vk()} AS vin_key FROM production_record WHERE {_vk()} IS NOT NULL) "
    f"SELECT substr({_vk()}, 1, 3) AS wmi, CAST(year({q.typed_date('sale_date')}) AS INTEGER) AS year, "
    f"count(*) AS rows, count(DISTINCT {_vk()}) AS vehicles FROM sale_record "
    f"WHERE {_vk()} IS NOT NULL AND {_vk()} NOT IN (SELECT vin_key FROM made) GROUP BY ALL"
)

REPEAT_REPAIR_VEHICLES_SQL = (
    f"WITH one AS (SELECT DISTINCT ON (id) * FROM repair_record) "
    f"SELECT {_vk()} AS vin_key, count(*) AS repairs, min({q.typed_date('repair_date')}) AS first_repair, "
    f"max({q.typed_date('repair_date')}) AS last_repair, count(DISTINCT fault_code) AS faults FROM one "
    f"WHERE {_vk()} IS NOT NULL GROUP BY 1 HAVING count(*) >= 3"
)

STATION_MONTHLY_LOAD_SQL = (
    "WITH one AS (SELECT DISTINCT ON (id) * FROM repair_record) "
    f"SELECT station_code, CAST(date_trunc('month', {q.typed_date('repair_date')}) AS DATE) AS month, "
    "count(*) AS repairs, CAST(coalesce(sum(CASE WHEN regexp_full_match(fee, '-?[0-9]+([.][0-9]{1,2})?') "
    "THEN CAST(fee AS DECIMAL(20,2)) END), 0) AS DECIMAL(20,2)) AS fee_total FROM one "
    f"WHERE {q.valid_date('repair_date')} GROUP BY ALL"
)

RETIREMENT_AGE_PROFILE_SQL = (
    f"WITH {_SOLD}, one AS (SELECT DISTINCT ON (id) * FROM battery_retirement "
    f"WHERE {q.valid_date('retire_date')}), "
    f"a AS (SELECT one.chemistry, sa.first_sale_date AS f, {q.typed_date('one.retire_date')} AS r "
    f"FROM one LEFT JOIN sa ON sa.vin_key = {q.vin_key('one.vin')}) "
    f"SELECT chemistry, CASE WHEN f <= r THEN CAST(year(r) - year(f) - (CASE WHEN (month(r), day(r)) < "
    f"(month(f), day(f)) THEN 1 ELSE 0 END) AS INTEGER) END AS years, count(*) AS n FROM a GROUP BY ALL"
)

_QUANTITY_SQL = "(CASE WHEN regexp_full_match({c}, '-?[0-9]+([.][0-9]{{1,3}})?') THEN CAST({c} AS DECIMAL(18,3)) END)"

RECYCLER_MONTHLY_INTAKE_SQL = (
    f"WITH one AS (SELECT DISTINCT ON (id) * FROM battery_retirement WHERE {q.valid_date('retire_date')}) "
    f"SELECT recycler_code, CAST(date_trunc('month', {q.typed_date('retire_date')}) AS DATE) AS month, "
    f"count(*) AS retirements, "
    f"CAST(coalesce(sum({_QUANTITY_SQL.format(c='capacity_kwh')}), 0) AS DECIMAL(24,3)) AS capacity_kwh, "
    f"CAST(coalesce(sum({_QUANTITY_SQL.format(c='weight_kg')}), 0) AS DECIMAL(24,3)) AS weight_kg "
    f"FROM one GROUP BY ALL"
)

RETIREMENT_HEALTH_PROFILE_SQL = (
    f"WITH one AS (SELECT DISTINCT ON (id) chemistry, {_QUANTITY_SQL.format(c='soh_pct')} AS soh, "
    f"{_QUANTITY_SQL.format(c='capacity_kwh')} AS capacity FROM battery_retirement) "
    "SELECT chemistry, CASE WHEN soh < 50 THEN '<50' WHEN soh < 60 THEN '50-59' WHEN soh < 70 THEN '60-69' "
    "WHEN soh < 80 THEN '70-79' WHEN soh >= 80 THEN '>=80' ELSE 'unknown' END AS soh_band, "
    "count(*) AS retirements, CAST(coalesce(sum(capacity), 0) AS DECIMAL(24,3)) AS capacity_kwh "
    "FROM one GROUP BY ALL"
)
