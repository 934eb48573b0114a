"""Relational databases through Spark's JDBC source: sharded reads, lookups
and report publishing.

Operational records live in many enterprise databases that hold the same
tables. Reading them is Spark's job: each shard is read with a partitioned
JDBC scan (one range of a numeric or date column per task), the shards are
unioned with their name as a column, and the result goes on as a DataFrame.
Nothing is fetched to the driver.

Writing reports back follows the same rule as the file sinks: a report
table is replaced as a whole in one Spark job (``truncate`` keeps the
table's definition and grants). Replacing one slice of a shared table cannot
be done atomically by Spark's JDBC writer, so ``replace_slice`` has Spark
write the rows to a staging table and then swaps the slice in one database
transaction (a delete and an ``INSERT ... SELECT`` run by the database; the
rows never pass through the driver).

A JDBC driver for the target database must be on the Spark classpath.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources.sinks import stamp

# Rows per insert batch when writing.
WRITE_BATCH_ROWS = 10_000

_NAME = re.compile(r"\A[A-Za-z_][A-Za-z0-9_.]*\Z")


@dataclass(frozen=True)
class Shard:
    """One source database: a name (kept as ``source_db``) and its URL."""

    name: str
    url: str


@dataclass(frozen=True)
class Split:
    """How to cut one table into parallel reads: ``column`` between
    ``lower`` and ``upper`` in ``partitions`` ranges (values outside the
    bounds still go to the first or last range)."""

    column: str
    lower: object
    upper: object
    partitions: int


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    split: Split | None = None,
    where: str | None = None,
    fetch_rows: int = WRITE_BATCH_ROWS,
) -> DataFrame:
    """One database table as a DataFrame.

    With ``split`` the read runs as ``split.partitions`` tasks, each with its
    own range query. ``where`` is a filter the database evaluates (later
    DataFrame filters on simple columns are pushed down as well)."""
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", str(fetch_rows))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if where:
        _check_name(table)
        reader = reader.option("dbtable", f"(SELECT * FROM {table} WHERE {where}) filtered")
    else:
        reader = reader.option("dbtable", table)
    if split:
        reader = (
            reader.option("partitionColumn", split.column)
            .option("lowerBound", str(split.lower))
            .option("upperBound", str(split.upper))
            .option("numPartitions", str(split.partitions))
        )
    return reader.load()


def consolidate_shards(
    spark: SparkSession,
    shards: Sequence[Shard],
    table: str,
    columns: Sequence[str],
    properties: Mapping[str, str] | None = None,
    split: Split | None = None,
) -> DataFrame:
    """The same table from every shard as one DataFrame, repeats kept, with
    the shard name in ``source_db``. Every shard is read in parallel with
    the others and within itself (``split``)."""
    if not shards:
        raise ValueError("no shards given")
    frames = [
        read_table(spark, shard.url, table, properties, split)
        .select(*[F.col(c).cast("string").alias(c) for c in columns])
        .withColumn("source_db", F.lit(shard.name))
        for shard in shards
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def publish_snapshot(
    df: DataFrame,
    url: str,
    table: str,
    run_ts: dt.datetime,
    depart_id: str,
    properties: Mapping[str, str] | None = None,
    writers: int | None = None,
) -> None:
    """Replace the rows of a report table with ``df``, stamped with an id,
    the run time and the department. The table is truncated, not dropped, so
    its definition stays. ``writers`` caps concurrent connections (a
    one shuffle to them)."""
    out = stamp(df, run_ts, depart_id)
    _write(out, url, table, properties, writers, mode="overwrite", truncate=True)


def replace_slice(
    spark: SparkSession,
    df: DataFrame,
    url: str,
    table: str,
    column: str,
    value: int | str,
    properties: Mapping[str, str] | None = None,
    writers: int | None = None,
) -> None:
    """Replace the rows of ``table`` whose ``column`` equals ``value`` with
    ``df`` and keep all other rows; an empty ``df`` empties the slice.

    Spark writes ``df`` to the staging table ``<table>_staging`` (replaced
    each time); then one transaction deletes the slice and copies the
    staging rows in."""
    _check_name(table)
    _check_name(column)
    staging = f"{table}_staging"
    rows = df if column in df.columns else df.withColumn(column, F.lit(value))
    _write(rows.where(F.col(column) == F.lit(value)), url, staging, properties, writers,
           mode="overwrite", truncate=True)
    names = ", ".join(rows.columns)
    run_in_transaction(
        spark,
        url,
        properties,
        [
            (f"DELETE FROM {table} WHERE {column} = ?", [value]),
            (f"INSERT INTO {table} ({names}) SELECT {names} FROM {staging}", []),
        ],
    )


def run_in_transaction(
    spark: SparkSession,
    url: str,
    properties: Mapping[str, str] | None,
    statements: Sequence[tuple[str, Sequence[object]]],
) -> None:
    """Run parameterised statements in one database transaction from the
    driver (statements only; no rows are read)."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, val in (properties or {}).items():
        if key in ("user", "password"):
            props.setProperty(key, val)
    driver = (properties or {}).get("driver")
    if driver:
        jvm.java.lang.Class.forName(driver)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        for sql, params in statements:
            stmt = conn.prepareStatement(sql)
            try:
                for i, param in enumerate(params, start=1):
                    if isinstance(param, int):
                        stmt.setLong(i, param)
                    else:
                        stmt.setString(i, str(param))
                stmt.executeUpdate()
            finally:
                stmt.close()
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def _write(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None,
    writers: int | None,
    mode: str,
    truncate: bool,
) -> None:
    # A shuffle to the writers leaves the scan below them as parallel as it was.
    out = df.repartition(writers) if writers else df
    writer = (
        out.write.format("jdbc")
        .mode(mode)
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(WRITE_BATCH_ROWS))
        .option("truncate", "true" if truncate else "false")
    )
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def _check_name(name: str) -> None:
    """Table and column names go into SQL text, so only plain identifiers
    are accepted."""
    if not _NAME.match(name):
        raise ValueError(f"not a plain table or column name: {name!r}")
