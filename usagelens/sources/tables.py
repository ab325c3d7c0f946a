"""The stored report tables, one Parquet dataset per name below a folder."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from usagelens.operators.versions import live_rows

ACTIVITY_ROWS = "activity_rows"
CREDIT_ROWS = "credit_rows"
FEED_FILES = "feed_files"
DIRECTORY_USERS = "directory_users"
SAVED_MAPPING = "saved_mapping"

# What reading a missing or broken table raises. Damage that only a task finds, such as a bad
# Parquet footer, comes as a plain Java error.
UNREADABLE = (PySparkException, Py4JJavaError)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def live_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Live activity rows: the latest delivered version of every file, repeats kept."""
    return live_rows(read_table(spark, folder, ACTIVITY_ROWS))


def live_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Live credit rows: the latest delivered version of every file, repeats kept."""
    return live_rows(read_table(spark, folder, CREDIT_ROWS))


def saved_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """The id-to-name mapping saved by an earlier run."""
    return read_table(spark, folder, SAVED_MAPPING)


def local_rows(spark: SparkSession, schema: pa.Schema, rows: Sequence[tuple]) -> DataFrame:
    """A few rows of the driver as a table. Sent through Arrow, they need no Python worker."""
    columns = list(zip(*rows)) or [()] * len(schema)
    arrays = [pa.array(values, field.type) for values, field in zip(columns, schema)]
    return spark.createDataFrame(pa.Table.from_arrays(arrays, schema=schema))
