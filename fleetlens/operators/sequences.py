"""Position, previous and next row within an ordered group, safe for a group
that holds a large share of all rows.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task, so
one vehicle with millions of entries would be one straggler. Here the rows
are range-partitioned on the full sort key instead: Spark samples that key,
so a hot group is cut into contiguous pieces spread over many tasks. Each
piece is numbered on its own. Only the first and the last group of a piece can
go on in another piece, so a small table with at most two rows per piece (the
group's row count there and its first and last row) stitches the pieces
together: the offset of a piece is the row count of the pieces before it,
and the first and last rows of a piece take their neighbours from the pieces
on either side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.session import job_folder

PIECE = "__piece"


def with_neighbours(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    previous_of: str,
    next_of: str,
    pieces: int | None = None,
) -> DataFrame:
    """Add ``seq`` (1-based position within ``key`` in ``order``),
    ``previous_<previous_of>`` (that column on the row before, NULL on the
    first row) and ``next_<next_of>`` (that column on the row after, NULL on
    the last row).

    ``order`` lists ascending sort columns, NULL first, and must order the
    rows of a key totally (the rows are distinct on ``key`` and ``order``).
    ``pieces`` fixes the number of range partitions; by default the session's
    shuffle partition count is used and adaptive execution merges small ones.
    """
    sort_cols = [F.col(key).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in order]
    ranged = (
        df.repartitionByRange(pieces, *sort_cols) if pieces else df.repartitionByRange(*sort_cols)
    ).withColumn(PIECE, F.spark_partition_id())

    in_piece = Window.partitionBy(key, PIECE).orderBy(*sort_cols[1:])
    local_seq, local_prev, local_next = "__local_seq", "__local_prev", "__local_next"
    numbered = ranged.select(
        "*",
        F.row_number().over(in_piece).alias(local_seq),
        F.lag(previous_of).over(in_piece).alias(local_prev),
        F.lead(next_of).over(in_piece).alias(local_next),
        F.lead(F.lit(True)).over(in_piece).alias("__has_next"),
    )
    # The piece of a row comes from the task that holds it, so two plans over
    # ``ranged`` could cut the pieces differently. The numbered rows are
    # written once to the shared state folder, and the piece table and the
    # final join both read that one result; a lost executor then recomputes
    # nothing before this point.
    spark = df.sparkSession
    folder = job_folder(spark, "ordered-pieces")
    numbered.write.parquet(folder)
    local = spark.read.parquet(folder)

    # The groups at the ends of each piece, at most two for each shuffle
    # partition whatever the number of rows, so this table and those made from
    # it are broadcast. Structs compare field by field with NULL lowest, the
    # same order as ``sort_cols``.
    ends = local.groupBy(PIECE).agg(
        F.min(F.struct(F.col(key).alias("k"))).alias("__lowest"), F.max(F.struct(F.col(key).alias("k"))).alias("__highest")
    )
    at_ends = local.join(F.broadcast(ends), PIECE).where(
        F.col(key).eqNullSafe(F.col("__lowest.k")) | F.col(key).eqNullSafe(F.col("__highest.k"))
    )
    position = F.struct(*[F.col(c) for c in order])
    first = F.min(F.struct(position.alias("p"), F.col(next_of).alias("v")))
    last = F.max(F.struct(position.alias("p"), F.col(previous_of).alias("v")))
    piece_stats = at_ends.groupBy(key, PIECE).agg(
        F.count(F.lit(1)).alias("__n"), first.alias("__first"), last.alias("__last")
    )
    across = Window.partitionBy(key).orderBy(PIECE)
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    stitched = piece_stats.select(
        F.col(key).alias("__s_key"),
        F.col(PIECE).alias("__s_piece"),
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"),
        F.lag("__last.v").over(across).alias("__prev_piece_last"),
        F.lead("__first.v").over(across).alias("__next_piece_first"),
    )

    # NULL is a group of its own, so the key is matched null-safely.
    joined = local.join(
        F.broadcast(stitched),
        F.col(key).eqNullSafe(F.col("__s_key")) & (F.col(PIECE) == F.col("__s_piece")),
        "left",
    )
    previous: Column = F.when(F.col(local_seq) == 1, F.col("__prev_piece_last")).otherwise(
        F.col(local_prev)
    )
    following: Column = F.when(F.col("__has_next").isNull(), F.col("__next_piece_first")).otherwise(
        F.col(local_next)
    )
    return joined.select(
        *df.columns,
        (F.coalesce("__offset", F.lit(0)) + F.col(local_seq)).cast("int").alias("seq"),
        previous.alias(f"previous_{previous_of}"),
        following.alias(f"next_{next_of}"),
    )
