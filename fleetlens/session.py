"""Spark session defaults and the shared folder for job state.

The reports are small aggregates over very large fact tables, so the session
is tuned for that shape: adaptive execution on (coalesces the many small
post-aggregation partitions and splits skewed join partitions), the session
clock pinned to UTC so that timestamp text parses the same on every executor,
and no web UI.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Target size of one shuffle partition: large enough that per-task overhead
# is small, small enough to sort and aggregate without heavy spilling in a
# few GB of executor memory.
PARTITION_BYTES = 256 * 1024 * 1024
MIN_SHUFFLE_PARTITIONS = 200
# Every map task writes one block per reduce partition, so the count is
# capped: past this, more partitions cost more in shuffle bookkeeping than
# they save in spilling.
MAX_SHUFFLE_PARTITIONS = 50_000


def shuffle_partitions_for(shuffle_bytes: int, partition_bytes: int = PARTITION_BYTES) -> int:
    """A shuffle partition count for jobs whose largest shuffle moves about
    ``shuffle_bytes``: one partition per ``partition_bytes``, within bounds.

    Size it from what crosses the network, not from the input: the reports
    aggregate map-side and shuffle a small fraction of what they scan, while
    whole-row jobs (state merges, the duplicate audit, ordered histories)
    shuffle roughly the scanned columns. Adaptive execution merges partitions
    of the small shuffles, so erring high within the bounds costs little."""
    wanted = -(-shuffle_bytes // partition_bytes)
    return min(MAX_SHUFFLE_PARTITIONS, max(MIN_SHUFFLE_PARTITIONS, wanted))


def build_session(
    master: str | None = None,
    app_name: str = "fleetlens",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    ``master`` is only set when given, so that ``spark-submit`` decides on a
    cluster. ``shuffle_partitions`` should be sized so that one partition of
    the largest shuffle fits comfortably in executor memory
    (``shuffle_partitions_for``); AQE then merges the small ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def state_root(spark: SparkSession) -> str:
    """The shared folder where jobs keep checkpoints, progress and state.

    It is the cluster's ``spark.checkpoint.dir``. Only a local-mode session
    without one gets a fresh private folder, because there every task runs in
    this process and a local folder is shared by construction. On a cluster
    an unset checkpoint folder is an error: a machine-local folder would not
    survive the loss of an executor.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="fleetlens-state-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def job_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder under the state root for one job; a new one per run unless a
    run id is given (a restart passes the id of the run it resumes)."""
    run = run_id or uuid.uuid4().hex[:12]
    return os.path.join(state_root(spark), job, run)
