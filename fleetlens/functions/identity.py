"""Decoding of owner identity documents.

Only the two numeric forms carry sex and birth date: the 18-character form
(17 digits then a digit, X or x; birth date in characters 7-14 as yyyyMMdd,
sex in the second-last digit) and the old 15-digit form (birth date 19 +
characters 7-12, sex in the last digit). An odd sex digit is male.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.functions.rules import DECODABLE_ID, ID_FORMS, ColumnLike, col, is_blank, typed_date

MALE = "M"
FEMALE = "F"


def _is_18(c: Column) -> Column:
    return c.rlike(r"\A[0-9]{17}[0-9Xx]\z")


def _is_15(c: Column) -> Column:
    return c.rlike(r"\A[0-9]{15}\z")


def decodable(c: ColumnLike) -> Column:
    c = col(c)
    return F.coalesce(c.rlike(DECODABLE_ID), F.lit(False))


def document_digits(c: ColumnLike) -> Column:
    """The sex digit followed by the eight birth-date digits ``yyyyMMdd``
    of a decodable document, else NULL. Both forms are tested once here, so
    callers that need sex and birth date read this one column."""
    c = col(c)
    return F.when(_is_18(c), F.concat(F.substring(c, 17, 1), F.substring(c, 7, 8))).when(
        _is_15(c), F.concat(F.substring(c, 15, 1), F.lit("19"), F.substring(c, 7, 6))
    )


def sex_of_digits(digits: ColumnLike) -> Column:
    """'M' or 'F' from ``document_digits``; NULL when there are none."""
    digit = F.substring(col(digits), 1, 1).cast("int")
    return F.when(digit % 2 == 1, F.lit(MALE)).when(digit % 2 == 0, F.lit(FEMALE))


def birth_of_digits(digits: ColumnLike) -> Column:
    """The birth date from ``document_digits``; NULL when the digits are not
    a real date."""
    d = col(digits)
    as_text = F.concat_ws(
        "-", F.substring(d, 2, 4), F.substring(d, 6, 2), F.substring(d, 8, 2)
    )
    return F.when(d.isNotNull(), typed_date(as_text))


def sex(c: ColumnLike) -> Column:
    """'M' or 'F' for a decodable document, else NULL."""
    return sex_of_digits(document_digits(c))


def birth_date(c: ColumnLike) -> Column:
    """The encoded birth date, NULL when the form is not decodable or the
    digits are not a real date."""
    return birth_of_digits(document_digits(c))


def completed_years(start: ColumnLike, end: ColumnLike) -> Column:
    """Whole years from ``start`` to ``end``; NULL when either is NULL or
    ``start`` is after ``end``. A 29 February anniversary falls on 1 March in
    other years, so the month and day are compared rather than day counts."""
    s = col(start)
    e = col(end)
    before_anniversary = (F.month(e) < F.month(s)) | (
        (F.month(e) == F.month(s)) & (F.dayofmonth(e) < F.dayofmonth(s))
    )
    years = F.year(e) - F.year(s) - F.when(before_anniversary, 1).otherwise(0)
    return F.when(s <= e, years.cast("int"))


def document_form(c: ColumnLike) -> Column:
    """The first matching form name: 'null', 'blank', one of the identity
    forms, or 'invalid'."""
    c = col(c)
    expr = F.when(c.isNull(), F.lit("null")).when(is_blank(c), F.lit("blank"))
    for name, pattern in ID_FORMS:
        expr = expr.when(c.rlike(pattern), F.lit(name))
    return expr.otherwise(F.lit("invalid"))


def age_band(age: ColumnLike, bands: tuple[tuple[str, int, int], ...]) -> Column:
    """Label of the inclusive band holding ``age``, 'other' when none does."""
    a = col(age)
    expr = None
    for label, lo, hi in bands:
        cond = a.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit("other"))
