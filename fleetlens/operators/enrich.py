"""Lookups attached to fact rows, and owner demographics.

Every lookup is reduced to one row per key before the join (see
``fleetlens.sources.lookups``), so a join never multiplies fact rows, and is
broadcast only after its size has been checked.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import identity
from fleetlens.functions.rules import first_chars
from fleetlens.operators.broadcast import checked_broadcast


def with_plate_region(
    df: DataFrame, plate_lookup: DataFrame, plate_col: str = "plate", out_col: str = "province"
) -> DataFrame:
    """Left lookup of the province by the plate's first character; rows with a
    NULL, empty or unknown plate keep a NULL province."""
    key = "__plate_initial"
    lookup = checked_broadcast(
        plate_lookup.select(
            F.col("license_initial").alias(key), F.col("province_name").alias(out_col)
        )
    )
    return (
        df.withColumn(key, first_chars(plate_col, 1))
        .join(lookup, key, "left")
        .drop(key)
    )


def with_id_region(
    df: DataFrame, id_lookup: DataFrame, id_col: str = "owner_id", out_col: str = "province"
) -> DataFrame:
    """Inner lookup of the region by the first two characters of an identity
    document; rows with a shorter or unknown document are left out."""
    key = "__id_prefix"
    lookup = checked_broadcast(
        id_lookup.select(F.col("prefix").alias(key), F.col("region_name").alias(out_col))
    )
    return df.withColumn(key, first_chars(id_col, 2)).join(lookup, key, "inner").drop(key)


def with_owner_demographics(df: DataFrame, id_col: str, as_of: dt.date) -> DataFrame:
    """Add ``sex`` ('M'/'F'), ``birth_date`` and ``age`` (completed years at
    ``as_of``; NULL for an unknown or future birth date).

    Each step is its own column: the document is matched once and the birth
    date parsed once, and the later steps read those columns instead of
    repeating the expressions they come from."""
    digits = f"__{id_col}_digits"
    staged = df.withColumn(digits, identity.document_digits(id_col))
    staged = staged.withColumns(
        {"sex": identity.sex_of_digits(digits), "birth_date": identity.birth_of_digits(digits)}
    )
    return staged.withColumn(
        "age", identity.completed_years("birth_date", F.lit(as_of))
    ).drop(digits)


def vehicle_models(registry: DataFrame, model: DataFrame) -> DataFrame:
    """Each registry row with the attributes of every catalogue row of its
    model key (several versions give several rows; none gives NULL).

    The catalogue is the small side: it is broadcast once its size is
    checked, so the registry is never shuffled."""
    catalogue = checked_broadcast(model.select("model_key", "model_attr"))
    return registry.select("model_key", "vehicle_id").join(catalogue, "model_key", "left")
