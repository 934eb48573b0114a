"""Broadcast only what is proven small.

Lookup tables are reduced to one row per key before a join. Their size is
checked with a count before the broadcast hint is applied; a lookup that has
grown past the limit is joined by shuffle instead (and adaptive execution may
still broadcast it at run time). Counts are remembered per plan and per set
of input files, so repeated jobs over the same lookup pay for one count, and
a lookup whose files were replaced (Spark writes new file names) is counted
again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.catalog import file_versions

# Row limit for a broadcast lookup. A lookup row is a few short strings, so
# this stays far below executor memory.
MAX_BROADCAST_ROWS = 1_000_000

_known_counts: dict[tuple[int, tuple], int] = {}


def checked_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``."""
    key = (df.semanticHash(), file_versions(df))
    rows = _known_counts.get(key)
    if rows is None:
        rows = df.count()
        _known_counts[key] = rows
    return F.broadcast(df) if rows <= max_rows else df
