"""Structured Streaming plumbing shared by the streaming jobs.

Fact tables are read as file streams: every new file that lands in a table's
folder is a new input. Each job keeps its checkpoint (the files already read
and its aggregation state) in the shared state folder, so a job stopped at
any point resumes from its last committed batch. Sinks write through
``foreachBatch`` keyed by the batch id, which makes a replayed batch
overwrite its own output instead of adding to it.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from fleetlens.catalog import table_path
from fleetlens.session import state_root


def read_table_stream(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A table as a file stream with the table's own schema.

    The glob on the table's name matches it whether it is one Parquet file
    or a folder of them; the parent folder is the base path."""
    schema = spark.read.parquet(table_path(folder, name)).schema
    reader = spark.readStream.schema(schema).option("basePath", folder)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def stream_folder(spark: SparkSession, job: str, inputs: str) -> str:
    """The job's state folder for one set of inputs: stable across restarts,
    so a rerun resumes instead of starting over."""
    digest = hashlib.sha1(inputs.encode()).hexdigest()[:16]
    return os.path.join(state_root(spark), "streams", job, digest)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything that has landed, then stop (an hourly catch-up
    run). A long-running deployment uses a processing-time trigger with the
    same checkpoint instead."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
