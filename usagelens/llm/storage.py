"""Intermediate tables below the shared checkpoint folder."""

from __future__ import annotations

from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.session import scratch_folder


def stored(df: DataFrame, name: str, *partitioned: str) -> DataFrame:
    """Write ``df`` once as Parquet on shared storage and return a reader of that copy.

    Later steps then neither repeat the work before it nor depend on any executor.
    """
    folder = scratch_folder(df.sparkSession, name)
    df.write.partitionBy(*partitioned).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def as_text(name: str) -> Column:
    """An id column as text. pandas turns numbers beside a null into floats, which lose digits."""
    return F.col(name).cast("string").alias(name)


def with_long_ids(rows: DataFrame, *names: str) -> DataFrame:
    """Undo :func:`as_text`."""
    return rows.withColumns({name: F.col(name).cast("long") for name in names})


def numbered(rows: DataFrame) -> DataFrame:
    """Store ``rows`` with a unique number for each, ``_row``.

    Ids may be null or shared by several rows; the number tells rows apart. It is read from the
    stored copy, as numbers made anew by every scan could differ.
    """
    return stored(rows.withColumn("_row", F.monotonically_increasing_id()), "numbered-rows")


def shared_mount(spark: SparkSession, name: str) -> str:
    """A new folder path on shared storage that tasks open as ordinary files.

    Memory-mapped files need a mounted file system, so a checkpoint folder in an object
    store is refused.
    """
    folder = urlparse(scratch_folder(spark, name))
    if folder.scheme not in ("", "file"):
        raise ValueError(f"spark.checkpoint.dir must be a mounted folder, not {folder.scheme}:")
    return unquote(folder.path)
