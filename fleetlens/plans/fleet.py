"""Who owns the fleet, where it is registered and how old it is.

Sales are the largest table. Every job here aggregates sales before any join
that is not a broadcast lookup, so that a hot key (one fleet operator holds
about a tenth of all sale rows) is collapsed map-side before it can skew a
shuffle, and lookups are reduced to one row per key and size-checked before
they are broadcast.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.catalog import Tables
from fleetlens.functions import duckdb_rules as q
from fleetlens.functions import identity, rules
from fleetlens.operators.broadcast import checked_broadcast
from fleetlens.operators.sequences import with_neighbours
from fleetlens.operators.enrich import (
    vehicle_models,
    with_id_region,
    with_owner_demographics,
    with_plate_region,
)
from fleetlens.operators.summaries import crosstab_with_totals
from fleetlens.sources.lookups import id_region_lookup as id_regions
from fleetlens.sources.lookups import plate_region_lookup as plate_regions

AS_OF = dt.date(2027, 1, 8)

# Vehicle ages are reported in whole years, merged below 1 and above 8.
MIN_AGE_YEARS = 1
MAX_AGE_YEARS = 8

# Owner age bands (inclusive years); any other age, or an unknown one, is
# 'other'.
OWNER_AGE_BANDS = (("18_30", 18, 30), ("31_40", 31, 40), ("41_50", 41, 50), ("51_60", 51, 60))
SEX_GROUPS = ((identity.MALE, "male"), (identity.FEMALE, "female"))

# Share of all sale rows from which an owner counts as a top owner.
TOP_OWNER_SHARE = 0.01
# Size of the distinct-count sketches (log2 of the HLL register count). 14
# gives about 0.8% relative standard error once a sketch leaves its exact
# coupon-list mode, so a 5% error bound holds with a wide margin; small
# groups are counted exactly.
DISTINCT_LG_K = 14


def approx_distinct(c: str):
    """Distinct-count estimate from a mergeable DataSketches HLL sketch,
    which, unlike a dense register array, stays exact for small groups."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, DISTINCT_LG_K))


def fleet_age_distribution(
    spark: SparkSession, folder: str, as_of: dt.date = AS_OF, tables: Tables | None = None
) -> DataFrame:
    """Sales with a valid plate and sale date, counted by plate province,
    vehicle type and age in years (as-of year minus sale year, clamped to
    1-8)."""
    tables = tables or Tables(spark, folder)
    sales = tables.sale.where(rules.valid_plate("plate") & rules.valid_date("sale_date"))
    with_province = with_plate_region(
        sales.select("plate", "vehicle_type", "sale_date"), plate_regions(tables.plate_province)
    )
    age = F.lit(as_of.year) - F.year(rules.typed_date("sale_date"))
    clamped = F.least(F.greatest(age, F.lit(MIN_AGE_YEARS)), F.lit(MAX_AGE_YEARS)).cast("int")
    return with_province.groupBy("province", "vehicle_type", clamped.alias("age_years")).agg(
        F.count(F.lit(1)).alias("n")
    )


def owner_portrait(
    spark: SparkSession, folder: str, as_of: dt.date = AS_OF, tables: Tables | None = None
) -> DataFrame:
    """Per identity-document region: sale rows by owner sex and age band,
    with a total per sex and overall. Rows are counted, not owners."""
    tables = tables or Tables(spark, folder)
    owners = tables.sale.select("owner_id").where(identity.decodable("owner_id"))
    located = with_id_region(owners, id_regions(tables.id_area))
    decoded = with_owner_demographics(located, "owner_id", as_of).withColumn(
        "band", identity.age_band("age", OWNER_AGE_BANDS)
    )
    return crosstab_with_totals(
        decoded,
        "province",
        "sex",
        SEX_GROUPS,
        "band",
        [b[0] for b in OWNER_AGE_BANDS] + ["other"],
    )


def owner_demographics(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Sex, birth date and age decoded from each distinct owner document."""
    owners = Tables(spark, folder).sale.select("owner_id").where(F.col("owner_id").isNotNull())
    return with_owner_demographics(owners.distinct(), "owner_id", as_of).select(
        "owner_id", "sex", "birth_date", "age"
    )


def sale_plate_province(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale row with the province of its plate's first character (NULL
    when unknown)."""
    tables = Tables(spark, folder)
    return with_plate_region(
        tables.sale.select("vin", "plate"), plate_regions(tables.plate_province)
    ).select("vin", "plate", "province")


def owner_id_province(spark: SparkSession, folder: str) -> DataFrame:
    """Sale rows whose owner document starts with a known region prefix, with
    that region."""
    tables = Tables(spark, folder)
    return with_id_region(
        tables.sale.select("vin", "owner_id"), id_regions(tables.id_area)
    ).select("vin", "owner_id", "province")


def plate_region_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The plate-initial to province lookup, one province per initial."""
    return plate_regions(Tables(spark, folder).plate_province)


def id_region_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The document-prefix to region lookup, one region per prefix."""
    return id_regions(Tables(spark, folder).id_area)


def vehicle_model_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every registered vehicle with the attributes of its model key (one row
    per matching catalogue version; NULL when none matches)."""
    tables = Tables(spark, folder)
    return vehicle_models(tables.registry, tables.model).select(
        "model_key", "vehicle_id", "model_attr"
    )


def latest_models(model: DataFrame, ties: Sequence[str] = ("updated_at", "id")) -> DataFrame:
    """One catalogue row per model key: the highest version, then the greatest
    ``ties``, by default the latest update and then the greatest id. Adds
    ``versions``, the key's row count."""
    order = F.struct("version", *ties)
    latest = F.max_by(F.struct("id", "version", "category", "model_attr"), order)
    return (
        model.groupBy("model_key")
        .agg(latest.alias("_m"), F.count(F.lit(1)).alias("versions"))
        .select(
            "model_key",
            F.col("_m.id").alias("id"),
            F.col("_m.version").alias("version"),
            "versions",
            F.col("_m.category").alias("category"),
            F.col("_m.model_attr").alias("model_attr"),
        )
    )


def model_latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """The current catalogue row of every model key."""
    return latest_models(Tables(spark, folder).model)


def model_mix_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by plate province, model category and sale year, the category
    coming from the vehicle's registered model key and that key's latest
    catalogue version."""
    tables = Tables(spark, folder)
    dated = tables.sale.select(
        "vin", "plate", F.year(rules.typed_date("sale_date")).alias("year")
    ).where(F.col("year").isNotNull())
    with_province = with_plate_region(dated, plate_regions(tables.plate_province))
    # Collapse sales to one row per vehicle, province and year before the
    # registry join, so a vehicle sold many times is one row, not many.
    per_vehicle = with_province.groupBy("vin", "province", "year").agg(
        F.count(F.lit(1)).alias("n")
    )
    registry = tables.registry.groupBy("vehicle_id").agg(F.max("model_key").alias("model_key"))
    categories = checked_broadcast(latest_models(tables.model).select("model_key", "category"))
    linked = (
        per_vehicle.join(registry, per_vehicle["vin"] == registry["vehicle_id"], "left")
        .join(categories, "model_key", "left")
    )
    return linked.groupBy("province", "category", "year").agg(F.sum("n").alias("n"))


def vehicle_type_sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by province, vehicle type and year with subtotals per
    province-year (level 1), per year (level 2) and overall (level 3)."""
    tables = Tables(spark, folder)
    dated = tables.sale.select(
        "plate", "vehicle_type", F.year(rules.typed_date("sale_date")).alias("year")
    ).where(F.col("year").isNotNull())
    with_province = with_plate_region(dated, plate_regions(tables.plate_province))
    # Count the finest level first; the subtotals then add up that small
    # table instead of expanding every sale row four times.
    finest = with_province.groupBy("province", "vehicle_type", "year").agg(
        F.count(F.lit(1)).alias("n")
    )
    sets = [
        [F.col("province"), F.col("vehicle_type"), F.col("year")],
        [F.col("province"), F.col("year")],
        [F.col("year")],
        [],
    ]
    rolled = finest.groupingSets(sets, "province", "vehicle_type", "year").agg(
        F.sum("n").alias("n"), F.grouping_id().alias("_gid")
    )
    # grouping_id bits: province 4, vehicle_type 2, year 1 (set = rolled up).
    level = (
        F.when(F.col("_gid") == 0, 0)
        .when(F.col("_gid") == 2, 1)
        .when(F.col("_gid") == 6, 2)
        .otherwise(3)
        .cast("int")
    )
    return rolled.select(
        level.alias("level"), "province", "vehicle_type", F.col("year").cast("int"), "n"
    )


def approx_distinct_vehicles_sold(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct vehicles sold per plate province and sale year
    (HLL sketches built per partition and merged)."""
    tables = Tables(spark, folder)
    sales = tables.sale.select(
        rules.vin_key("vin").alias("vin_key"),
        "plate",
        F.year(rules.typed_date("sale_date")).alias("year"),
    ).where(F.col("vin_key").isNotNull() & F.col("year").isNotNull())
    with_province = with_plate_region(sales, plate_regions(tables.plate_province))
    return with_province.groupBy("province", "year").agg(
        approx_distinct("vin_key").alias("vehicles")
    )


def approx_distinct_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct owners per identity-document region and sale year."""
    tables = Tables(spark, folder)
    sales = tables.sale.select(
        "owner_id", F.year(rules.typed_date("sale_date")).alias("year")
    ).where(F.col("year").isNotNull())
    located = with_id_region(sales, id_regions(tables.id_area))
    return located.groupBy("province", "year").agg(
        approx_distinct("owner_id").alias("owners")
    )


def approx_top_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Owners holding at least one percent of all sale rows that name an
    owner, with their row counts. The counts are exact: each owner's rows are
    summed map-side, so the shuffle carries one row per owner and partition
    even for the largest fleet operator."""
    owners = Tables(spark, folder).sale.select("owner_id").where(F.col("owner_id").isNotNull())
    # The threshold is a scalar subquery of the same plan, not a count run
    # on the driver while the plan is built.
    threshold = owners.agg(F.count(F.lit(1)) * F.lit(TOP_OWNER_SHARE)).scalar()
    counts = owners.groupBy("owner_id").agg(F.count(F.lit(1)).alias("sale_rows"))
    return counts.where(F.col("sale_rows") >= threshold)


def owner_fleet_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Per owner: sale rows, distinct vehicles, first and last sale date."""
    sale = Tables(spark, folder).sale
    owned = sale.where(~rules.is_blank("owner_id")).select(
        "owner_id",
        rules.vin_key("vin").alias("vin_key"),
        rules.typed_date("sale_date").alias("sale_date"),
    )
    return owned.groupBy("owner_id").agg(
        F.count(F.lit(1)).alias("sale_rows"),
        F.count_distinct("vin_key").alias("vehicles"),
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
    )


def vin_ownership_history(spark: SparkSession, folder: str, pieces: int | None = None) -> DataFrame:
    """Owner history per vehicle in sale order, with the previous owner and
    the days each owner held the vehicle.

    Repeated entries collapse in a partial aggregate first. The ordering
    itself is range-partitioned (``with_neighbours``), so a vehicle with a
    very long history is spread over many tasks rather than one."""
    sale = Tables(spark, folder).sale
    entries = (
        sale.select(
            rules.vin_key("vin").alias("vin_key"),
            rules.typed_date("sale_date").alias("sale_date"),
            "owner_id",
        )
        .where(F.col("vin_key").isNotNull() & F.col("sale_date").isNotNull())
        .distinct()
    )
    ordered = with_neighbours(entries, "vin_key", ["sale_date", "owner_id"], "owner_id", "sale_date", pieces)
    return ordered.select(
        "vin_key",
        "seq",
        "sale_date",
        "owner_id",
        F.col("previous_owner_id").alias("previous_owner"),
        F.datediff(F.col("next_sale_date"), F.col("sale_date")).alias("held_days"),
    )


# -- the same results in DuckDB SQL, as an independent check ----------------

_PLATES = (
    "pl AS (SELECT license_initial, max(province_name) AS province FROM plate_province "
    "WHERE city_level = 1 GROUP BY 1)"
)
_REGIONS = (
    "rg AS (SELECT substr(code, 1, 2) AS prefix, max(region_name) AS province FROM id_area_code "
    "WHERE type = 1 AND length(code) >= 2 GROUP BY 1)"
)


def _first(c: str, n: int) -> str:
    return f"(CASE WHEN length({c}) >= {n} THEN substr({c}, 1, {n}) END)"


FLEET_AGE_DISTRIBUTION_SQL = (
    f"WITH {_PLATES} SELECT pl.province, s.vehicle_type, CAST(least(greatest({AS_OF.year} - "
    f"year({q.typed_date('s.sale_date')}), 1), 8) AS INTEGER) AS age_years, count(*) AS n "
    f"FROM sale_record s LEFT JOIN pl ON pl.license_initial = {_first('s.plate', 1)} "
    f"WHERE {q.valid_plate('s.plate')} AND {q.valid_date('s.sale_date')} GROUP BY ALL"
)


def _birth_sql(c: str) -> str:
    digits = (
        f"(CASE WHEN regexp_full_match({c}, '[0-9]{{17}}[0-9Xx]') THEN substr({c}, 7, 8) "
        f"WHEN regexp_full_match({c}, '[0-9]{{15}}') THEN '19' || substr({c}, 7, 6) END)"
    )
    text = f"(substr({digits}, 1, 4) || '-' || substr({digits}, 5, 2) || '-' || substr({digits}, 7, 2))"
    return q.typed_date(text)


def _sex_sql(c: str) -> str:
    digit = (
        f"(CASE WHEN regexp_full_match({c}, '[0-9]{{17}}[0-9Xx]') THEN CAST(substr({c}, 17, 1) AS INTEGER) "
        f"WHEN regexp_full_match({c}, '[0-9]{{15}}') THEN CAST(substr({c}, 15, 1) AS INTEGER) END)"
    )
    return f"(CASE WHEN {digit} % 2 = 1 THEN 'M' WHEN {digit} % 2 = 0 THEN 'F' END)"


def _age_sql(birth: str, as_of: dt.date) -> str:
    return (
        f"(CASE WHEN {birth} <= DATE '{as_of}' THEN CAST({as_of.year} - year({birth}) - "
        f"(CASE WHEN ({as_of.month}, {as_of.day}) < (month({birth}), day({birth})) THEN 1 ELSE 0 END)"
        f" AS INTEGER) END)"
    )


def _portrait_sql() -> str:
    bands = "CASE " + " ".join(
        f"WHEN age BETWEEN {lo} AND {hi} THEN '{name}'" for name, lo, hi in OWNER_AGE_BANDS
    ) + " ELSE 'other' END"
    cells = []
    for value, name in SEX_GROUPS:
        for band in [b[0] for b in OWNER_AGE_BANDS] + ["other"]:
            cells.append(f"count_if(sex = '{value}' AND band = '{band}') AS {name}_{band}")
        cells.append(f"count_if(sex = '{value}') AS {name}_total")
    return (
        f"WITH {_REGIONS}, d AS (SELECT rg.province, {_sex_sql('s.owner_id')} AS sex, "
        f"{_age_sql(_birth_sql('s.owner_id'), AS_OF)} AS age FROM sale_record s JOIN rg "
        f"ON rg.prefix = {_first('s.owner_id', 2)} WHERE regexp_full_match(s.owner_id, "
        f"'[0-9]{{17}}[0-9Xx]|[0-9]{{15}}')), b AS (SELECT *, {bands} AS band FROM d) "
        f"SELECT province, {', '.join(cells)}, count_if(sex = 'M') + count_if(sex = 'F') AS total "
        f"FROM b GROUP BY province"
    )


OWNER_PORTRAIT_SQL = _portrait_sql()

OWNER_DEMOGRAPHICS_SQL = (
    f"SELECT owner_id, {_sex_sql('owner_id')} AS sex, {_birth_sql('owner_id')} AS birth_date, "
    f"{_age_sql(_birth_sql('owner_id'), AS_OF)} AS age FROM (SELECT DISTINCT owner_id FROM sale_record "
    f"WHERE owner_id IS NOT NULL)"
)

SALE_PLATE_PROVINCE_SQL = (
    f"WITH {_PLATES} SELECT s.vin, s.plate, pl.province FROM sale_record s "
    f"LEFT JOIN pl ON pl.license_initial = {_first('s.plate', 1)}"
)

OWNER_ID_PROVINCE_SQL = (
    f"WITH {_REGIONS} SELECT s.vin, s.owner_id, rg.province FROM sale_record s "
    f"JOIN rg ON rg.prefix = {_first('s.owner_id', 2)}"
)

PLATE_REGION_LOOKUP_SQL = (
    "SELECT license_initial, max(province_name) AS province_name FROM plate_province "
    "WHERE city_level = 1 GROUP BY 1"
)

ID_REGION_LOOKUP_SQL = (
    "SELECT substr(code, 1, 2) AS prefix, max(region_name) AS region_name FROM id_area_code "
    "WHERE type = 1 AND length(code) >= 2 GROUP BY 1"
)

VEHICLE_MODEL_LOOKUP_SQL = (
    "SELECT r.model_key, r.vehicle_id, m.model_attr FROM vehicle_registry r "
    "LEFT JOIN vehicle_model m ON m.model_key = r.model_key"
)

_LATEST_MODEL = (
    "lm AS (SELECT model_key, id, version, category, model_attr, versions FROM (SELECT *, "
    "row_number() OVER (PARTITION BY model_key ORDER BY version DESC, updated_at DESC, id DESC) AS rn, "
    "count(*) OVER (PARTITION BY model_key) AS versions FROM vehicle_model) WHERE rn = 1)"
)

MODEL_LATEST_VERSION_SQL = (
    f"WITH {_LATEST_MODEL} SELECT model_key, id, version, versions, category, model_attr FROM lm"
)

MODEL_MIX_BY_PROVINCE_SQL = (
    f"WITH {_PLATES}, {_LATEST_MODEL}, reg AS (SELECT vehicle_id, max(model_key) AS model_key "
    f"FROM vehicle_registry GROUP BY 1) SELECT pl.province, lm.category, "
    f"CAST(year({q.typed_date('s.sale_date')}) AS INTEGER) AS year, count(*) AS n FROM sale_record s "
    f"LEFT JOIN pl ON pl.license_initial = {_first('s.plate', 1)} "
    f"LEFT JOIN reg ON reg.vehicle_id = s.vin LEFT JOIN lm ON lm.model_key = reg.model_key "
    f"WHERE {q.valid_date('s.sale_date')} GROUP BY ALL"
)

VEHICLE_TYPE_SALES_ROLLUP_SQL = (
    f"WITH {_PLATES}, b AS (SELECT pl.province, s.vehicle_type, "
    f"CAST(year({q.typed_date('s.sale_date')}) AS INTEGER) AS year FROM sale_record s "
    f"LEFT JOIN pl ON pl.license_initial = {_first('s.plate', 1)} WHERE {q.valid_date('s.sale_date')}) "
    f"SELECT 0 AS level, province, vehicle_type, year, count(*) AS n FROM b GROUP BY ALL "
    f"UNION ALL SELECT 1, province, NULL, year, count(*) FROM b GROUP BY province, year "
    f"UNION ALL SELECT 2, NULL, NULL, year, count(*) FROM b GROUP BY year "
    f"UNION ALL SELECT 3, NULL, NULL, NULL, count(*) FROM b"
)

OWNER_FLEET_SIZES_SQL = (
    f"SELECT owner_id, count(*) AS sale_rows, count(DISTINCT {q.vin_key('vin')}) AS vehicles, "
    f"min({q.typed_date('sale_date')}) AS first_sale, max({q.typed_date('sale_date')}) AS last_sale "
    f"FROM sale_record WHERE NOT {q.blank('owner_id')} GROUP BY owner_id"
)

VIN_OWNERSHIP_HISTORY_SQL = (
    f"WITH e AS (SELECT DISTINCT {q.vin_key('vin')} AS vin_key, {q.typed_date('sale_date')} AS sale_date, "
    f"owner_id FROM sale_record WHERE {q.vin_key('vin')} IS NOT NULL AND {q.valid_date('sale_date')}) "
    f"SELECT vin_key, CAST(row_number() OVER w AS INTEGER) AS seq, sale_date, owner_id, "
    f"lag(owner_id) OVER w AS previous_owner, CAST(lead(sale_date) OVER w - sale_date AS INTEGER) "
    f"AS held_days FROM e WINDOW w AS (PARTITION BY vin_key ORDER BY sale_date, owner_id NULLS FIRST)"
)

# Exact counts: the approximate jobs are checked against these within their
# stated error.
APPROX_DISTINCT_VEHICLES_SOLD_SQL = (
    f"WITH {_PLATES} SELECT pl.province, CAST(year({q.typed_date('s.sale_date')}) AS INTEGER) AS year, "
    f"count(DISTINCT {q.vin_key('s.vin')}) AS vehicles FROM sale_record s "
    f"LEFT JOIN pl ON pl.license_initial = {_first('s.plate', 1)} "
    f"WHERE {q.vin_key('s.vin')} IS NOT NULL AND {q.valid_date('s.sale_date')} GROUP BY ALL"
)

APPROX_DISTINCT_OWNERS_SQL = (
    f"WITH {_REGIONS} SELECT rg.province, CAST(year({q.typed_date('s.sale_date')}) AS INTEGER) AS year, "
    f"count(DISTINCT s.owner_id) AS owners FROM sale_record s "
    f"JOIN rg ON rg.prefix = {_first('s.owner_id', 2)} WHERE {q.valid_date('s.sale_date')} GROUP BY ALL"
)

APPROX_TOP_OWNERS_SQL = (
    "SELECT owner_id, count(*) AS sale_rows FROM sale_record WHERE owner_id IS NOT NULL "
    "GROUP BY 1 HAVING count(*) >= 0.01 * (SELECT count(*) FROM sale_record WHERE owner_id IS NOT NULL)"
)
