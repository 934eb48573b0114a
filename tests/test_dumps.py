"""Reading raw dump lines by position, on lines built here."""

from __future__ import annotations

import os
import tempfile

from fleetlens.sources import dumps

LAYOUT = ("a", "b", "c", "d")


def test_positions_nulls_quotes_and_short_lines(spark):
    lines = [
        ("x\ty\tz\tw",),
        ('"x"\t"y"\t\\N\t"w"',),
        ("x\t\t",),
        ("x",),
        ("",),
        ('in"ner\ty\tz\tw\textra',),
    ]
    df = spark.createDataFrame(lines, "line string")
    got = [tuple(r) for r in dumps.parse_lines(df, LAYOUT).collect()]
    assert got == [
        ("x", "y", "z", "w"),
        ("x", "y", None, "w"),
        ("x", "", "", None),
        ("x", None, None, None),
        ("", None, None, None),
        ("inner", "y", "z", "w"),
    ]


def test_field_counts(spark):
    df = spark.createDataFrame([("a\tb",), ("",), ("a\tb\tc\t",)], "line string")
    from pyspark.sql import functions as F

    assert [r[0] for r in df.select(dumps.field_count(F.col("line"))).collect()] == [2, 1, 4]


def test_read_dump_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="fleetlens-dump-")
    with open(os.path.join(folder, "part.tsv"), "w", encoding="utf-8") as out:
        out.write('v1\t"2020-01-01"\t\\N\tz\nv2\t\t\n')
    got = [tuple(r) for r in dumps.read_dump(spark, folder, LAYOUT).orderBy("a").collect()]
    assert got == [("v1", "2020-01-01", None, "z"), ("v2", "", "", None)]


def test_export_file_names(spark):
    df = spark.createDataFrame([("veh_sale.db07.2027-01-08T03.b0001.tsv",)], "export_file string")
    row = df.select(dumps.export_kind(), dumps.export_source_db(), dumps.export_day()).first()
    assert tuple(row) == ("veh_sale", "db07", "2027-01-08")
