"""Writing results: snapshots, slices, idempotent appends and state tables.

A published table is a folder of versions. Each publication writes a new one,
and Spark marks it as complete in the last moment of the job. Readers resolve
the newest complete version, so they see the old table until the new one is
whole, and keep it when a job fails on the way. Old versions stay until the
folder's retention rule removes them.

* ``publish_snapshot`` replaces a whole report table, stamping each row with
  a fresh id, one run time and the department id.
* ``replace_slice`` replaces one value of a partition column and keeps the
  others (an empty result clears its slice).
* ``read_published`` and ``read_slices`` read what these have written.
* ``append_batch`` adds the rows of one batch under that batch's id, so that
  writing the same batch twice leaves one copy.
* ``write_state``/``read_state`` keep numbered versions of a keyed state table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def stamp(df: DataFrame, run_ts: dt.datetime, depart_id: str | None = None) -> DataFrame:
    """``id`` (a random UUID), ``create_time``, the payload, then
    ``depart_id`` when given."""
    cols = [F.expr("uuid()").alias("id"), F.lit(run_ts).cast("timestamp_ntz").alias("create_time")]
    cols += [F.col(c) for c in df.columns]
    if depart_id is not None:
        cols.append(F.lit(depart_id).alias("depart_id"))
    return df.select(*cols)


def publish_snapshot(df: DataFrame, target: str, run_ts: dt.datetime, depart_id: str) -> None:
    """Replace the report table at ``target`` with ``df``, stamped. Adaptive
    execution sizes the output of a report that aggregates; a plain filter
    writes as many files as it scans, in as many tasks."""
    replace_table(stamp(df, run_ts, depart_id), target)


def replace_table(df: DataFrame, target: str) -> None:
    """Replace a table with ``df`` as it is, without stamps. A version that a
    failed job left unfinished keeps its number and is never read."""
    number = max(numbered_folders(df.sparkSession, target), default=0) + 1
    df.write.parquet(f"{target.rstrip('/')}/version={number}")


def read_published(spark: SparkSession, target: str) -> DataFrame:
    """The table last published at ``target``."""
    return spark.read.parquet(f"{target.rstrip('/')}/version={state_versions(spark, target)[-1]}")


def replace_slice(df: DataFrame, root: str, column: str, value: object) -> None:
    """Replace the rows whose ``column`` equals ``value`` in the table at
    ``root`` (laid out as ``root/column=value``) and keep all other values.
    An empty ``df`` leaves the slice empty rather than untouched."""
    payload = df.drop(column) if column in df.columns else df
    replace_table(payload, f"{root.rstrip('/')}/{column}={value}")


def read_slices(spark: SparkSession, root: str) -> DataFrame:
    """A table written by ``replace_slice``; the slice column comes back from
    the folder names."""
    slices = [status.getPath().toString() for status in _listed(spark, root) if "=" in status.getPath().getName()]
    newest = [(path, state_versions(spark, path)) for path in slices]
    paths = [f"{path}/version={versions[-1]}" for path, versions in newest if versions]
    return spark.read.option("basePath", root).parquet(*paths).drop("version")


def read_sliced(spark: SparkSession, root: str) -> DataFrame:
    """All batches written by ``append_batch``, with their ids."""
    return spark.read.option("basePath", root).parquet(root)


def append_batch(df: DataFrame, root: str, batch_id: str | int, batch_col: str = "batch") -> None:
    """Append ``df`` as batch ``batch_id``; rewriting the same batch replaces
    it, so a rerun never appends twice."""
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{batch_col}={batch_id}")


def write_valid_and_rejects(screened: DataFrame, valid_target: str, rejects_target: str) -> None:
    """Write screened rows in two tables: valid rows with typed columns, and
    rejects with their reasons. The screening is cached for the two writes
    only when its result is reused, so each write is a single scan."""
    replace_table(screened.where(F.col("valid")).drop("reasons", "valid"), valid_target)
    replace_table(screened.where(~F.col("valid")).drop("valid"), rejects_target)


def _listed(spark: SparkSession, root: str) -> list:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return list(fs.listStatus(path)) if fs.exists(path) else []


def numbered_folders(spark: SparkSession, root: str, column: str = "version") -> dict[int, bool]:
    """The numbers of the folders ``column=N`` under ``root``, and whether each
    is complete: the job commit leaves a marker as its last step."""
    found = {}
    for status in _listed(spark, root):
        name, _, number = status.getPath().getName().partition("=")
        if name == column:
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            found[int(number)] = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)
    return found


def state_versions(spark: SparkSession, root: str, column: str = "version") -> list[int]:
    """The complete versions of a table, oldest first."""
    return sorted(number for number, complete in numbered_folders(spark, root, column).items() if complete)


def read_state(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The newest committed version of a state table (older than ``before``
    when given), or None when there is none."""
    versions = [v for v in state_versions(spark, root) if before is None or v < before]
    if not versions:
        return None
    try:
        return spark.read.parquet(f"{root.rstrip('/')}/version={versions[-1]}")
    except AnalysisException:
        return None


def write_state(df: DataFrame, root: str, version: int) -> None:
    """Write ``df`` as version ``version`` of the state table."""
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/version={version}")
