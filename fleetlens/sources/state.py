"""A table with one current row per key, kept in buckets.

Keys are dealt to buckets by hash. A merge reads and rewrites only the buckets
that have new rows; a small manifest then names the newest version of each
bucket. It is written last, so readers see all of a merge or nothing of it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources import sinks

BUCKETS = 64
BUCKET = "key_bucket"


class BucketedState:
    """The state under ``root``. ``newest`` reduces rows to one per key and
    keeps their columns. Where the rows have a column ``BUCKET``, they are in the
    task of their bucket, and stay there if ``newest`` groups by it as well.
    ``buckets`` must stay the same for one root; a bucket should fit into a few
    tasks."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], newest: Callable[[DataFrame], DataFrame], buckets: int = BUCKETS):
        self.spark, self.root, self.keys, self.newest, self.buckets = spark, root.rstrip("/"), list(keys), newest, buckets

    def versions(self) -> dict[int, int]:
        """The newest version of each bucket that has rows."""
        if not sinks.state_versions(self.spark, f"{self.root}/manifest"):
            return {}
        return {r.bucket: r.version for r in sinks.read_published(self.spark, f"{self.root}/manifest").collect()}

    def _read(self, versions: dict[int, int]) -> DataFrame | None:
        paths = [f"{self.root}/data/version={version}/{BUCKET}={bucket}" for bucket, version in sorted(versions.items())]
        return self.spark.read.parquet(*paths) if paths else None

    def read(self) -> DataFrame | None:
        """The current rows, or None before the first merge."""
        return self._read(self.versions())

    def _dealt(self, rows: DataFrame) -> DataFrame:
        """The rows with their bucket."""
        if BUCKET in rows.columns:
            return rows
        return rows.withColumn(BUCKET, F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int"))

    def merge(self, rows: DataFrame) -> None:
        """Insert rows with new keys and replace older rows of known ones."""
        touched = {r[0] for r in self._dealt(rows).select(BUCKET).distinct().collect()}  # at most one for each bucket
        if not touched:
            return
        versions = self.versions()
        before = self._read({bucket: version for bucket, version in versions.items() if bucket in touched})
        # The new rows come down to one per key first. With the old row that makes
        # two at most, so whole buckets can be compared where they are written.
        merged = self.newest(rows)
        if before is not None:
            both = before.unionByName(merged.select(*before.columns))
            merged = self.newest(self._dealt(both).repartition(BUCKET))
        number = max(sinks.numbered_folders(self.spark, f"{self.root}/data"), default=0) + 1
        self._dealt(merged).repartition(BUCKET).write.partitionBy(BUCKET).parquet(f"{self.root}/data/version={number}")
        now = versions | dict.fromkeys(touched, number)
        sinks.replace_table(self.spark.createDataFrame(sorted(now.items()), "bucket int, version int"), f"{self.root}/manifest")
