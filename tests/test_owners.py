"""Owner identity documents: sex, birth date and completed years."""

from __future__ import annotations

import datetime as dt

from fleetlens.operators.enrich import with_owner_demographics

AS_OF = dt.date(2021, 8, 2)

# Identity documents below are made up for the test; none is a real person's.
CASES = [
    ("01000019900315001X", "M", dt.date(1990, 3, 15), 31),
    ("01000019901115002X", "F", dt.date(1990, 11, 15), 30),
    ("01000019900802001X", "M", dt.date(1990, 8, 2), 31),
    ("01000019900803001X", "M", dt.date(1990, 8, 3), 30),
    ("010000900315001", "M", dt.date(1990, 3, 15), 31),
    ("01000019920229002x", "F", dt.date(1992, 2, 29), 29),
    ("01000020300101001X", "M", dt.date(2030, 1, 1), None),
    ("01000019901301001X", "M", None, None),
    ("01234", None, None, None),
    (None, None, None, None),
]


def test_decoding(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "owner_id string")
    got = {r["owner_id"]: (r["sex"], r["birth_date"], r["age"])
           for r in with_owner_demographics(df, "owner_id", AS_OF).collect()}
    for owner, sex, birth, age in CASES:
        assert got[owner] == (sex, birth, age), owner


def test_leap_day_birthday_counts_on_first_of_march(spark):
    df = spark.createDataFrame([("01000019920229002x",)], "owner_id string")
    feb28 = with_owner_demographics(df, "owner_id", dt.date(2021, 2, 28)).first()["age"]
    mar1 = with_owner_demographics(df, "owner_id", dt.date(2021, 3, 1)).first()["age"]
    assert (feb28, mar1) == (28, 29)
