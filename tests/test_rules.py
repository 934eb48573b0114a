"""Golden cases for the field rules, on rows built here (odd ones included)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetlens.functions import identity, rules
from fleetlens.functions.numbers import growth_percent, percent


def _eval(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


DATE_PASS = ["2020-02-29", "2021-12-31", "0001-01-01"]
DATE_FAIL = ["2019-02-29", "2020-1-1", "2020-01-01 10:00:00", "0000-01-01", "\\N", " 2020-01-01",
             "2020/01/01", "2020-01-01\n", "", None, "２０２０-01-01"]


def test_valid_date(spark):
    assert _eval(spark, DATE_PASS, rules.valid_date) == [True] * len(DATE_PASS)
    assert _eval(spark, DATE_FAIL, rules.valid_date) == [False] * len(DATE_FAIL)


TS_PASS = ["2020-06-01 23:59:59", "2000-01-01 00:00:00", "2039-12-31 23:59:59"]
TS_FAIL = ["1999-12-31 00:00:00", "2040-01-01 00:00:00", "2020-01-01 24:00:00",
           "2020-01-01 10:00:00.0", "2020-02-30 00:00:00", "2020-01-01 10:60:00",
           "0000-00-00 00:00:00", "2020/01/01 10:00", "2020-01-01", " 2020-01-01 10:00:00", None]


def test_valid_timestamp(spark):
    assert _eval(spark, TS_PASS, rules.valid_timestamp) == [True] * len(TS_PASS)
    assert _eval(spark, TS_FAIL, rules.valid_timestamp) == [False] * len(TS_FAIL)


def test_typed_values(spark):
    got = _eval(spark, ["2020-06-01 23:59:59", "2020-02-30 00:00:00"], rules.typed_timestamp)
    assert str(got[0]) == "2020-06-01 23:59:59" and got[1] is None
    assert str(_eval(spark, ["2020-02-29"], rules.typed_date)[0]) == "2020-02-29"


PLATE_PASS = ["京A00001", "粤BD00001", "000001A", "川A1234567"]
PLATE_FAIL = ["京a00001", "京A001", "", "   ", None, "无牌", "京·A00001", "京A00001 ", "Ｘ京A00001"]


def test_plate_rule(spark):
    assert _eval(spark, PLATE_PASS, rules.valid_plate) == [True] * len(PLATE_PASS)
    assert _eval(spark, PLATE_FAIL, rules.valid_plate) == [False] * len(PLATE_FAIL)


# Identity documents below are made up for the test; none is a real person's.
ID_PASS = ["01000019900315001X", "010000900315001", "A000000(0)", "1234567(8)", "A123456789", "abcde"]
ID_FAIL = ["?", "1234", "0100001990031500123", "", None, "01000019900315001X "]


def test_id_rule(spark):
    assert _eval(spark, ID_PASS, rules.valid_id) == [True] * len(ID_PASS)
    assert _eval(spark, ID_FAIL, rules.valid_id) == [False] * len(ID_FAIL)


def test_document_forms(spark):
    values = [None, " ", "01000019900315001x", "010000900315001", "A123456(A)", "5123456(7)",
              "E123456789", "ABCDE", "?"]
    assert _eval(spark, values, identity.document_form) == [
        "null", "blank", "id18", "id15", "hk", "mo", "tw", "other_valid", "invalid"
    ]


def test_vin_key(spark):
    assert _eval(spark, [" abc ", "", "   ", None, "AbC"], rules.vin_key) == ["ABC", None, None, None, "ABC"]


@pytest.mark.parametrize(
    "n,d,expected",
    [(23, 160, 14.38), (201, 20000, 1.01), (1, 3, 33.33), (2, 3, 66.67), (-1, 8, -12.5),
     (-23, 160, -14.38), (0, 5, 0.0), (5, 0, None), (1, 200000, 0.0), (1, 20000, 0.01)],
)
def test_percent_rounds_half_away_from_zero(spark, n, d, expected):
    df = spark.createDataFrame([(n, d)], "n long, d long")
    assert df.select(percent("n", "d")).first()[0] == expected


def test_growth_cases(spark):
    df = spark.createDataFrame([(3, 2), (0, 1), (1, 0), (0, 0)], "c long, p long")
    got = [r[0] for r in df.select(growth_percent("c", "p")).collect()]
    assert got == [50.0, -100.0, None, 0.0]
