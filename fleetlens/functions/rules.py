"""Field rules as Spark column expressions.

Every rule is a built-in expression, so it runs inside whole-stage codegen
and never leaves the JVM. Rules test the text exactly as stored: nothing is
trimmed first, and a NULL never passes. Each ``valid_*`` returns a non-NULL
boolean so that it can be negated safely.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strict(cond: Column) -> Column:
    """NULL counts as failure."""
    return F.coalesce(cond, F.lit(False))


# Shapes are anchored with \A and \z: Java's `$` would also accept a
# trailing newline.
DATE_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Timestamps are accepted only in these years (inclusive).
TIMESTAMP_FIRST_YEAR = 2000
TIMESTAMP_LAST_YEAR = 2039

# Plate rule: one of the 31 province characters, then 5-7 capitals or digits;
# or six digits. Either form ends in one capital or digit.
PROVINCE_CHARACTERS = "京津沪渝冀豫云辽黑湘皖鲁新苏浙赣鄂桂甘晋蒙陕吉闽贵粤青藏川宁琼"
PLATE_RULE = rf"\A(?:[{PROVINCE_CHARACTERS}][A-Z0-9]{{5,7}}|[0-9]{{6}})[A-Z0-9]\z"

# Identity-document forms, in the order a document is classified.
ID_FORMS = (
    ("id18", r"\A[0-9]{17}[0-9Xx]\z"),
    ("id15", r"\A[0-9]{15}\z"),
    ("hk", r"\A[A-Z][0-9]{6}\([0-9A]\)\z"),
    ("mo", r"\A[157][0-9]{6}\([0-9]\)\z"),
    ("tw", r"\A[A-Z][0-9]{9}\z"),
    ("other_valid", r"\A[a-zA-Z0-9]{5,17}\z"),
)
# The identity-document rule accepts any of the forms above.
ID_RULE = "|".join(f"(?:{pattern})" for _, pattern in ID_FORMS)
# Forms whose sex and birth date can be decoded.
DECODABLE_ID = r"\A(?:[0-9]{17}[0-9Xx]|[0-9]{15})\z"

# A vehicle identification number: 17 of A-Z and 0-9 without I, O and Q.
VIN_RULE = r"\A[A-HJ-NPR-Z0-9]{17}\z"


def valid_date(c: ColumnLike) -> Column:
    """Exactly ``yyyy-MM-dd``, a real calendar date, year 1 or later."""
    c = col(c)
    return _strict(
        c.rlike(DATE_SHAPE) & c.try_cast("date").isNotNull() & (F.substring(c, 1, 4) != "0000")
    )


def typed_date(c: ColumnLike) -> Column:
    """The date when ``valid_date``, else NULL."""
    c = col(c)
    return F.when(valid_date(c), c.try_cast("date"))


def valid_timestamp(c: ColumnLike) -> Column:
    """Exactly ``yyyy-MM-dd HH:mm:ss``, a real date and time of day, in the
    accepted years."""
    c = col(c)
    year = F.substring(c, 1, 4)
    return _strict(
        c.rlike(TIMESTAMP_SHAPE)
        & year.between(str(TIMESTAMP_FIRST_YEAR), str(TIMESTAMP_LAST_YEAR))
        & c.try_cast("timestamp_ntz").isNotNull()
    )


def typed_timestamp(c: ColumnLike) -> Column:
    """The zone-less timestamp when ``valid_timestamp``, else NULL."""
    c = col(c)
    return F.when(valid_timestamp(c), c.try_cast("timestamp_ntz"))


def timestamp_date(c: ColumnLike) -> Column:
    """The calendar date of a valid timestamp, else NULL."""
    return F.to_date(typed_timestamp(c))


def date_prefix(c: ColumnLike) -> Column:
    """The date in the first ten characters of a text, when they are a valid
    date (used where only the day of a timestamp matters)."""
    return typed_date(F.substring(col(c), 1, 10))


def is_blank(c: ColumnLike) -> Column:
    """NULL, or nothing but spaces."""
    c = col(c)
    return _strict(c.isNull() | (F.trim(c) == ""))


def valid_plate(c: ColumnLike) -> Column:
    c = col(c)
    return _strict(~is_blank(c) & c.rlike(PLATE_RULE))


def valid_id(c: ColumnLike) -> Column:
    c = col(c)
    return _strict(~is_blank(c) & c.rlike(ID_RULE))


def vin_key(c: ColumnLike) -> Column:
    """The vehicle key used to match records across tables: trimmed and
    upper-cased, NULL when blank."""
    c = col(c)
    key = F.upper(F.trim(c))
    return F.when(key != "", key)


def first_chars(c: ColumnLike, n: int) -> Column:
    """The first ``n`` characters, NULL when the text is shorter."""
    c = col(c)
    return F.when(F.length(c) >= n, F.substring(c, 1, n))


def status_is(c: ColumnLike, value: str) -> Column:
    """Report status exactly equal to ``value``; padded codes do not count.

    Left as a plain comparison (NULL for a NULL status) so that the filter
    is pushed into the Parquet scan; do not negate it."""
    return col(c) == value
