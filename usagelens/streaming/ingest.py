"""Feed tables: full ingest, folder-day reloads, and incremental runs that resume from saved progress.

A feed table is Parquet partitioned by ``report_date`` and then by ``folder_date``
(the dated folder the file sat in). Late catch-up files put rows of an old report date
into a newer folder, so the second level lets a reload replace exactly one folder's
rows without touching rows of the same report date that came from other folders.

Rows are rebalanced by partition before writing: adaptive execution gathers each
partition's rows into files of the advisory size, splitting a large day into several
files, so small report files do not turn into many small Parquet files.

Every write is an overwrite of whole partitions through the registered table, so repeating
any step gives the same table and Spark registers new partitions itself. The write also
reports which partitions it filled: others of a reloaded folder are emptied, so removed rows
do not linger. Headers that no one declared become text columns of the table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelens.session import COMPILED_METHODS, session_settings
from usagelens.sources.catalog import quoted, same_place, table_location
from usagelens.sources.csv_feeds import feed_schema, ingest_columns, list_feed_files, open_feed
from usagelens.sources.tables import local_rows

PARTITION_COLUMNS = ["report_date", "folder_date"]
NO_DATE = "__HIVE_DEFAULT_PARTITION__"

# Writes to a table take the overwrite mode from the session, not from an option.
OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"
# Adaptive execution would drop a write without rows together with the partitions it observed.
WRITE_SETTINGS = {"spark.sql.adaptive.optimizer.excludedRules":
                  "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation",
                  # Opening a report file takes about as long as parsing this much of it. By default a
                  # task gets some thirty files, and starting it takes longer than reading them.
                  "spark.sql.files.openCostInBytes": "256KB"} | COMPILED_METHODS

Columns = Sequence[tuple[str, T.DataType]]


def read_feed_table(spark: SparkSession, table_path: str, feed: str) -> DataFrame:
    """An ingested feed table, in the feed's declared column order."""
    return spark.read.schema(feed_schema(feed)).parquet(table_path).select(*ingest_columns(feed))


def _registered(spark: SparkSession, name: str, path: str) -> bool:
    return (spark.catalog.tableExists(name)
            and same_place(table_location(spark, name) or "", path))


def _ensure_table(spark: SparkSession, name: str, path: str, schema: T.StructType,
                  registered: bool) -> list[str]:
    """Register the table over ``path`` with at least the columns of ``schema``; return all columns.

    A table of this name at another place is re-created here; its files stay.
    """
    if not registered:
        if "." in name:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(name.split('.')[0])}")
        spark.sql(f"DROP TABLE IF EXISTS {quoted(name)}")
        columns = ", ".join(f"{quoted(f.name)} {f.dataType.simpleString()}" for f in schema)
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE {quoted(name)} ({columns}) USING PARQUET "
                  f"PARTITIONED BY ({', '.join(PARTITION_COLUMNS)}) LOCATION '{location}'")
    columns = spark.table(name).columns
    gained = [f for f in schema if f.name not in columns]
    if gained:
        added = ", ".join(f"{quoted(f.name)} {f.dataType.simpleString()}" for f in gained)
        spark.sql(f"ALTER TABLE {quoted(name)} ADD COLUMNS ({added})")
        columns = spark.table(name).columns
    return columns


def _load(spark: SparkSession, feed: str, folders: Sequence[str], table_path: str, table_name: str,
          declared: Columns | None, registered: bool, whole: bool) -> set[tuple[str | None, str | None]]:
    """Overwrite the partitions that the folders' files fill, or the whole table; name those filled."""
    stored = spark.table(table_name).columns if registered else []
    with session_settings(spark, WRITE_SETTINGS):
        opened = open_feed(spark, folders, feed, declared, stored)
    try:
        columns = _ensure_table(spark, table_name, table_path, opened.rows.schema, registered)
        filled = Observation()
        rows = opened.rows.observe(filled, F.collect_set(F.struct(*PARTITION_COLUMNS)).alias("partitions"))
        present = set(rows.columns)
        rows = rows.selectExpr(*[quoted(c) if c in present else f"NULL AS {quoted(c)}" for c in columns])
        with session_settings(spark, WRITE_SETTINGS | {OVERWRITE_MODE: "static" if whole else "dynamic"}):
            rows.hint("rebalance", *PARTITION_COLUMNS).write.insertInto(table_name, overwrite=True)
    finally:
        opened.release()
    return {tuple(day and str(day) for day in part) for part in filled.get["partitions"] or []}


def ingest_feed(spark: SparkSession, feed: str, roots: Sequence[str], table_path: str,
                table_name: str, declared: Columns | None = None) -> DataFrame:
    """Read every CSV file of ``feed`` below ``roots``, replace the table, register it, return it.

    The result has the feed's own columns; ``spark.table(table_name)`` also has those that the
    files added. ``declared`` replaces the feed's list of typed columns.
    """
    _load(spark, feed, roots, table_path, table_name, declared,
          _registered(spark, table_name, table_path), whole=True)
    return read_feed_table(spark, table_path, feed)


def _folders(listing: DataFrame) -> DataFrame:
    """One row per folder that holds files: how many, and a checksum of their names and times."""
    return (listing.groupBy(F.regexp_replace("path", r"/[^/]*$", "").alias("folder"), "folder_date")
            .agg(F.count("*").alias("files"),
                 F.sum(F.xxhash64("path", "modified_at").cast("decimal(38,0)")).alias("checksum")))


def reload_days(spark: SparkSession, feed: str, roots: Sequence[str], table_path: str,
                table_name: str, days: Sequence[dt.date], declared: Columns | None = None) -> None:
    """Replace the rows of the given folder days with what their files hold now.

    Only partitions of those folders are rewritten; every other partition's files stay
    as they are.
    """
    days = sorted(set(days))
    listing = list_feed_files(spark, roots, feed).where(F.col("folder_date").isin(days))
    folders = [row.folder for row in _folders(listing).collect()] if days else []
    _reload(spark, feed, folders, table_path, table_name, days, declared)


def _reload(spark: SparkSession, feed: str, folders: Sequence[str], table_path: str, table_name: str,
            days: Sequence[dt.date], declared: Columns | None) -> None:
    """Reload the given days, whose files now lie in ``folders``."""
    old = set()
    registered = _registered(spark, table_name, table_path)
    if registered:
        for day in days:
            parts = spark.sql(f"SHOW PARTITIONS {quoted(table_name)} PARTITION (folder_date = DATE'{day}')")
            old |= {tuple(value.split("=")[1] for value in row.partition.split("/"))
                    for row in parts.collect()}
    filled = _load(spark, feed, folders, table_path, table_name, declared, registered,
                   whole=False) if folders else set()
    stale = old - {tuple(value or NO_DATE for value in part) for part in filled}
    if not stale:
        return
    stored = [f for f in spark.table(table_name).schema if f.name not in PARTITION_COLUMNS]
    spark.createDataFrame([], T.StructType(stored)).createOrReplaceTempView("usagelens_no_rows")
    for report_date, folder_date in sorted(stale):
        report = "NULL" if report_date == NO_DATE else f"DATE'{report_date}'"
        spark.sql(f"INSERT OVERWRITE TABLE {quoted(table_name)} PARTITION (report_date = {report}, "
                  f"folder_date = DATE'{folder_date}') SELECT * FROM usagelens_no_rows")


PROGRESS_SCHEMA = pa.schema({"run": pa.int32(), "folder": pa.string(), "folder_date": pa.date32(),
                             "files": pa.int64(), "checksum": pa.decimal128(38, 0)})


def _progress(spark: SparkSession, path: str) -> tuple[int, dict[str, tuple]]:
    """The last finished run, and each folder's state after it."""
    try:
        saved = spark.read.schema(local_rows(spark, PROGRESS_SCHEMA, []).schema).parquet(path)
    except AnalysisException:
        return 0, {}
    rows = (saved.groupBy("folder")
            .agg(F.max(F.struct("run", "folder_date", "files", "checksum")).alias("last"))
            .select("folder", "last.*").collect())
    return (max((row.run for row in rows), default=0),
            {row.folder: (row.folder_date, row.files, row.checksum) for row in rows if row.files})


def ingest_new_files(spark: SparkSession, feed: str, roots: Sequence[str], table_path: str,
                     table_name: str, checkpoint: str, declared: Columns | None = None) -> list[dt.date]:
    """One incremental run: take every file added, replaced or removed since the last run.

    Progress below ``checkpoint`` is a row for each folder that changed in a run: how many files
    it held and a checksum of their names and modification times. A folder that differs from its
    last row, whatever the age of its files, has its day reloaded. The driver compares
    folders, of which there are few for each day, not files.

    The run's rows are written in one file after its data. A run that stops early is therefore
    redone in full by the next, and since reloads overwrite whole partitions nothing is lost or
    taken twice. Returns the folder days reloaded.
    """
    state = f"{checkpoint.rstrip('/')}/folders"
    now = {row.folder: (row.folder_date, row.files, row.checksum)
           for row in _folders(list_feed_files(spark, roots, feed)).collect()}
    run, seen = _progress(spark, state)
    changed = sorted(f for f in now.keys() | seen.keys() if now.get(f) != seen.get(f))
    if not changed:
        return []
    days = sorted({(now.get(f) or seen[f])[0] for f in changed})
    _reload(spark, feed, sorted(f for f, (day, *_) in now.items() if day in days), table_path, table_name,
            days, declared)
    rows = [(run + 1, f, *now.get(f, (seen.get(f, (None,))[0], 0, None))) for f in changed]
    local_rows(spark, PROGRESS_SCHEMA, rows).coalesce(1).write.mode("append").parquet(state)
    return days
