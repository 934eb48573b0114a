"""A table of changes by batch, folded into snapshots.

Each batch of a stream appends what it changed. From time to time everything so
far is folded into a snapshot, so a reader takes the newest snapshot and the few
batches after it, however long the stream has run. The fold must give the same
result for a snapshot with later changes as for all changes at once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetlens.sources import sinks

# Batches after which a new snapshot is written.
BATCHES_PER_SNAPSHOT = 20


class ChangeLog:
    """The log under ``root``. ``fold`` reduces changes to one row per key and
    keeps their columns."""

    def __init__(self, spark: SparkSession, root: str, fold: Callable[[DataFrame], DataFrame], batches: int = BATCHES_PER_SNAPSHOT):
        self.spark, self.root, self.fold, self.batches = spark, root.rstrip("/"), fold, batches

    def _parts(self) -> tuple[list[str], list[int]]:
        """The newest snapshot, if any, and the batches after it."""
        snapshots = sinks.state_versions(self.spark, f"{self.root}/snapshots")
        last = snapshots[-1] if snapshots else -1
        later = [n for n in sinks.state_versions(self.spark, f"{self.root}/changes", "batch") if n > last]
        return [f"{self.root}/snapshots/version={last}"] if snapshots else [], later

    def append(self, changes: DataFrame, batch_id: int) -> None:
        """Add the changes of a batch. A batch that is written again replaces
        itself, and is ignored if a snapshot has it already."""
        sinks.append_batch(changes, f"{self.root}/changes", batch_id)
        later = self._parts()[1]
        if len(later) > self.batches:
            sinks.write_state(self.read(), f"{self.root}/snapshots", later[-1])

    def read(self) -> DataFrame | None:
        """The current rows, or None before the first batch."""
        snapshot, later = self._parts()
        paths = snapshot + [f"{self.root}/changes/batch={n}" for n in later]
        return self.fold(self.spark.read.parquet(*paths)) if paths else None
