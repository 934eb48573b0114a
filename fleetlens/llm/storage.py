"""Intermediate tables in the cluster's shared folder.

An intermediate result that several steps read is written once, so that every
step sees the same rows and a lost executor recomputes nothing before it.
"""

from __future__ import annotations

import ctypes

import pyarrow as pa
from pyspark.sql import DataFrame

from fleetlens.session import job_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared state folder and return
    the written table."""
    folder = job_folder(df.sparkSession, f"corpus-{name}")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def free_name(df: DataFrame, wanted: str) -> str:
    """A helper column's name that no column of ``df`` has, in any case."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted


def give_back_memory() -> None:
    """Return memory that is no longer used to the system. Python workers live
    on between tasks, and what they hold is missing to the tasks beside them."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)
