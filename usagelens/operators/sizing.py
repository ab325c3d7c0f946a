"""Broadcast only what has a checked size."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.session import ensure_checkpointing

# Largest number of rows a join side may have to be broadcast. Sides here are
# narrow (a file path and a time, or an id and a name), so this stays in the
# low hundreds of megabytes.
BROADCAST_MAX_ROWS = 1_000_000
# Rows of a whole report table that one task sorts or groups in memory: about 100 MB.
ROWS_PER_TASK = 100_000


def task_count(df: DataFrame, least: int = 1) -> int:
    """How many tasks ``df`` needs, by its counted rows, for each to hold a bounded share of it.

    Adaptive execution sizes partitions by their compressed bytes, which may be a small part of
    what the rows take in memory. It leaves a number given to ``repartition`` alone.
    """
    return max(least, -(-df.count() // ROWS_PER_TASK))


def bounded_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                 materialize: bool = False) -> DataFrame:
    """Return ``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The row count is measured, not estimated. Larger sides are returned unmarked so
    that Spark plans a shuffle join (with adaptive skew splitting). With
    ``materialize`` the side is computed once and written to the shared checkpoint
    folder (``spark.checkpoint.dir``); the count and the later join both read that
    copy, so nothing stays cached and a lost executor loses nothing.
    """
    if materialize:
        ensure_checkpointing(df.sparkSession)
        cached = df.persist(StorageLevel.MEMORY_AND_DISK)
        df = cached.checkpoint(eager=True)
        cached.unpersist()
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df
