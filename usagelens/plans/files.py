"""Delivered files: where they sit, which columns they carry, which version is current,
how late they came, and which rows cannot be placed.

File paths have the form ``feed/region/yyyy/MM/dd/00/<CLIENT>_<kind>_<yyyymmdd>_<shard>.csv``.
Everything derived from a path comes from the path alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.functions import activity_date, clean_id, credit_date
from usagelens.operators.sizing import task_count
from usagelens.plans.views import LIVE_ACTIVITY_SQL, LIVE_CREDITS_SQL
from usagelens.schemas import ACTIVITY_FEED, CREDIT_FEED
from usagelens.session import scratch_folder
from usagelens.sources.tables import (
    ACTIVITY_ROWS,
    CREDIT_ROWS,
    FEED_FILES,
    live_activity,
    live_credits,
    read_table,
)


def path_segment(path: Column, index: int) -> Column:
    """The ``index``-th (0-based) ``/``-separated segment of a path; NULL past the end."""
    return F.get(F.split(path, "/"), index)


def file_client_type(path: Column) -> Column:
    """The client type at the start of the file name, up to its first underscore."""
    return F.substring_index(F.substring_index(path, "/", -1), "_", 1)


def path_partitions(files: DataFrame) -> DataFrame:
    """Feed, region, folder year/month/day, client type and catch-up flag of each distinct path."""
    path = F.col("file_path")
    return files.select("file_path").distinct().select(
        "file_path",
        path_segment(path, 0).alias("feed"),
        path_segment(path, 1).alias("region"),
        path_segment(path, 2).try_cast("int").alias("year"),
        path_segment(path, 3).try_cast("int").alias("month"),
        path_segment(path, 4).try_cast("int").alias("day"),
        file_client_type(path).alias("client_type"),
        path.endswith("-late.csv").alias("catch_up"),
    )


def header_key(name: Column) -> Column:
    """Header names match after lower-casing and dropping underscores and outer white space."""
    return F.regexp_replace(F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", "")), "_", "")


def schema_merge(files: DataFrame) -> DataFrame:
    """Per feed and column: how many file versions carry it, first and last delivery, positions taken.

    Headers are split into ``(position, name)`` pairs; the reported name is the
    lower-case underscore spelling where the feed has one.
    """
    names = files.select("feed", "file_path", "delivered_at",
                         F.posexplode(F.split("header", ",")).alias("pos", "raw_name"))
    names = names.select(
        "feed", "file_path", "delivered_at", (F.col("pos") + 1).alias("position"),
        header_key(F.col("raw_name")).alias("key"),
        F.lower(F.regexp_replace("raw_name", r"(?U)^\s+|\s+$", "")).alias("lower_name"))
    return names.groupBy("feed", "key").agg(
        F.coalesce(F.min(F.when(F.col("lower_name").contains("_"), F.col("lower_name"))),
                   F.min("lower_name")).alias("column_name"),
        F.count_distinct("file_path", "delivered_at").alias("files"),
        F.min("delivered_at").alias("first_delivered"),
        F.max("delivered_at").alias("last_delivered"),
        F.count_distinct("position").alias("positions"),
    ).drop("key")


def latest_file_versions(files: DataFrame, activity: DataFrame, credits: DataFrame) -> DataFrame:
    """Per listed path: versions, latest delivery, and its rows split into live and superseded.

    Rows are first counted per (path, version), so only one small row per file
    version meets the listing in the join.
    """
    listing = files.groupBy("file_path").agg(
        F.max("feed").alias("feed"), F.count("*").alias("versions"),
        F.max("delivered_at").alias("latest_delivered_at"))
    per_version = (
        activity.groupBy("file_path", "delivered_at").agg(F.count("*").alias("n"))
        .withColumn("feed", F.lit(ACTIVITY_FEED))
        .unionByName(credits.groupBy("file_path", "delivered_at").agg(F.count("*").alias("n"))
                     .withColumn("feed", F.lit(CREDIT_FEED))))
    joined = listing.join(per_version, ["file_path", "feed"], "left")
    is_live = F.col("delivered_at") == F.col("latest_delivered_at")
    is_old = F.col("delivered_at") < F.col("latest_delivered_at")
    return joined.groupBy("file_path", "feed", "versions", "latest_delivered_at").agg(
        F.coalesce(F.sum(F.when(is_live, F.col("n"))), F.lit(0)).alias("live_rows"),
        F.coalesce(F.sum(F.when(is_old, F.col("n"))), F.lit(0)).alias("superseded_rows"),
    )


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def _tagged(activity: DataFrame, credits: DataFrame, *cols: str) -> DataFrame:
    """Both feeds stacked with a ``feed`` tag and a parsed ``report_date``."""
    return (activity.select(F.lit(ACTIVITY_FEED).alias("feed"), *cols,
                            activity_date("date").alias("report_date"))
            .unionByName(credits.select(F.lit(CREDIT_FEED).alias("feed"), *cols,
                                        credit_date("date").alias("report_date"))))


def delivery_lag(activity: DataFrame, credits: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per feed and report date: rows, files, the largest delivery lag in days and late rows."""
    rows = _tagged(activity, credits, "file_path", "delivered_at").where(F.col("report_date").isNotNull())
    lag = F.datediff(utc_date(F.col("delivered_at")), F.col("report_date"))
    return rows.groupBy("feed", "report_date").agg(
        F.count("*").alias("rows"),
        F.count_distinct("file_path").alias("files"),
        F.max(lag).alias("max_lag_days"),
        F.count(F.when(lag > late_after_days, 1)).alias("late_rows"),
    )


def invalid_reason() -> Column:
    """``bad_date`` for a missing or malformed date, else ``bad_userid`` for an id that cleans to nothing."""
    return (F.when(F.col("report_date").isNull(), "bad_date")
            .when(F.col("userid").isNull() | (clean_id("userid") == ""), "bad_userid"))


def invalid_rows(activity: DataFrame, credits: DataFrame) -> DataFrame:
    """Every live row that cannot be placed, with its feed, file, delivery, date, id and reason."""
    rows = _tagged(activity, credits, "file_path", "delivered_at", "date", "userid")
    return (rows.select("feed", "file_path", "delivered_at", "date", "userid",
                        invalid_reason().alias("reason"))
            .where(F.col("reason").isNotNull()))


def quarantine(feed: DataFrame, date: Column, path: str) -> None:
    """Write the rows of one feed that cannot be placed, with their ``reason``, to a table of their own.

    Earlier contents of ``path`` are replaced. Good rows are not copied.
    """
    tagged = feed.withColumn("report_date", date).withColumn("reason", invalid_reason())
    tagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(path)


def quarantined(spark: SparkSession, path: str) -> DataFrame:
    """The quarantined rows written by :func:`quarantine`."""
    return spark.read.parquet(path)


def region_usage(activity: DataFrame, credits: DataFrame) -> DataFrame:
    """Per feed and region (second path segment): rows, distinct users and distinct files.

    Two distinct counts copy every row they read, so rows are first reduced to one per file and user.
    """
    rows = (activity.select(F.lit(ACTIVITY_FEED).alias("feed"), "userid", "file_path")
            .unionByName(credits.select(F.lit(CREDIT_FEED).alias("feed"), "userid", "file_path")))
    per_user = rows.groupBy("feed", "file_path", "userid").agg(F.count("*").alias("user_rows"))
    return per_user.groupBy("feed", path_segment(F.col("file_path"), 1).alias("region")).agg(
        F.sum("user_rows").alias("rows"), F.count_distinct("userid").alias("users"),
        F.count_distinct("file_path").alias("files"))


_SEG = "split_part(file_path, '/', {i})"

PATH_PARTITIONS_SQL = f"""
SELECT file_path, {_SEG.format(i=1)} AS feed, {_SEG.format(i=2)} AS region,
  TRY_CAST({_SEG.format(i=3)} AS INTEGER) AS year, TRY_CAST({_SEG.format(i=4)} AS INTEGER) AS month,
  TRY_CAST({_SEG.format(i=5)} AS INTEGER) AS day,
  split_part(regexp_extract(file_path, '[^/]*$'), '_', 1) AS client_type,
  ends_with(file_path, '-late.csv') AS catch_up
FROM (SELECT DISTINCT file_path FROM feed_files)
"""

SCHEMA_MERGE_SQL = """
WITH n AS (
  SELECT feed, file_path, delivered_at, pos AS position, lower(trim(name)) AS lower_name,
    replace(lower(trim(name)), '_', '') AS key
  FROM (SELECT feed, file_path, delivered_at, unnest(string_split(header, ',')) AS name,
          generate_subscripts(string_split(header, ','), 1) AS pos FROM feed_files))
SELECT feed, coalesce(min(CASE WHEN contains(lower_name, '_') THEN lower_name END), min(lower_name))
    AS column_name,
  count(DISTINCT (file_path, delivered_at)) AS files, min(delivered_at) AS first_delivered,
  max(delivered_at) AS last_delivered, count(DISTINCT position) AS positions
FROM n GROUP BY feed, key
"""

LATEST_FILE_VERSIONS_SQL = """
WITH l AS (SELECT file_path, max(feed) AS feed, count(*) AS versions,
             max(delivered_at) AS latest_delivered_at FROM feed_files GROUP BY file_path),
     r AS (SELECT 'by_user_analytic' AS feed, file_path, delivered_at FROM activity_rows
           UNION ALL SELECT 'user_report', file_path, delivered_at FROM credit_rows)
SELECT l.file_path, l.feed, l.versions, l.latest_delivered_at,
  count(CASE WHEN r.delivered_at = l.latest_delivered_at THEN 1 END) AS live_rows,
  count(CASE WHEN r.delivered_at < l.latest_delivered_at THEN 1 END) AS superseded_rows
FROM l LEFT JOIN r ON r.file_path = l.file_path AND r.feed = l.feed
GROUP BY l.file_path, l.feed, l.versions, l.latest_delivered_at
"""

_TAGGED_SQL = f"""
  SELECT 'by_user_analytic' AS feed, file_path, delivered_at, date, userid,
    CAST(try_strptime(date, '%m-%d-%Y') AS DATE) AS report_date FROM ({LIVE_ACTIVITY_SQL})
  UNION ALL
  SELECT 'user_report', file_path, delivered_at, date, userid,
    CAST(try_strptime(date, '%Y-%m-%d') AS DATE) FROM ({LIVE_CREDITS_SQL})
"""

DELIVERY_LAG_SQL = f"""
WITH t AS (SELECT *, CAST(CAST(delivered_at AT TIME ZONE 'UTC' AS DATE) - report_date AS INTEGER) AS lag
           FROM ({_TAGGED_SQL}) WHERE report_date IS NOT NULL)
SELECT feed, report_date, count(*) AS rows, count(DISTINCT file_path) AS files,
  max(lag) AS max_lag_days, count(CASE WHEN lag > 2 THEN 1 END) AS late_rows
FROM t GROUP BY feed, report_date
"""

INVALID_ROWS_SQL = f"""
SELECT feed, file_path, delivered_at, date, userid,
  CASE WHEN report_date IS NULL THEN 'bad_date' ELSE 'bad_userid' END AS reason
FROM ({_TAGGED_SQL})
WHERE report_date IS NULL OR userid IS NULL
  OR regexp_replace(regexp_replace(userid, '^"+|"+$', '', 'g'), '^\\s+|\\s+$', '', 'g') = ''
"""

REGION_USAGE_SQL = f"""
SELECT feed, split_part(file_path, '/', 2) AS region, count(*) AS rows,
  count(DISTINCT userid) AS users, count(DISTINCT file_path) AS files
FROM ({_TAGGED_SQL}) GROUP BY feed, region
"""


def repeated_rows(activity: DataFrame, credits: DataFrame) -> DataFrame:
    """Files with exactly repeated lines, and what the repeats add to the totals.

    A line that occurs three times adds two. The report removes nothing, as repeats may be genuine.
    Equal lines are brought together before they are counted: nearly all lines differ, so counting
    them first where they are read would only hold a whole input split in memory.
    """
    def repeats(rows: DataFrame, feed: str, **measures: str) -> DataFrame:
        again = F.col("times") - 1
        extra = [F.sum(F.coalesce(F.col(name), F.lit(0)) * again) if name in rows.columns else F.max(F.lit(None))
                 for name in measures]
        together = rows.repartition(task_count(rows), *rows.columns)
        return (together.groupBy(*rows.columns).agg(F.count("*").alias("times"))
                .groupBy(F.lit(feed).alias("feed"), "file_path")
                .agg(F.sum("times").alias("rows"), F.sum(again).alias("extra_rows"),
                     *[column.cast(kind).alias(f"extra_{name}") for column, (name, kind) in zip(extra, measures.items())])
                .where("extra_rows > 0"))

    measures = {"chat_aicodelines": "long", "inline_aicodelines": "long", "credits_used": "double"}
    return repeats(activity, ACTIVITY_FEED, **measures).unionByName(
        repeats(credits, CREDIT_FEED, **measures))


def run_repeated_rows(spark: SparkSession, folder: str) -> DataFrame:
    return repeated_rows(live_activity(spark, folder), live_credits(spark, folder))


def run_path_partitions(spark: SparkSession, folder: str) -> DataFrame:
    return path_partitions(read_table(spark, folder, FEED_FILES))


def run_schema_merge(spark: SparkSession, folder: str) -> DataFrame:
    return schema_merge(read_table(spark, folder, FEED_FILES))


def run_latest_file_versions(spark: SparkSession, folder: str) -> DataFrame:
    return latest_file_versions(read_table(spark, folder, FEED_FILES),
                                read_table(spark, folder, ACTIVITY_ROWS),
                                read_table(spark, folder, CREDIT_ROWS))


def run_delivery_lag(spark: SparkSession, folder: str) -> DataFrame:
    return delivery_lag(live_activity(spark, folder), live_credits(spark, folder))


def run_invalid_rows(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Quarantine each feed's unplaceable rows below ``output`` (a new folder by default); read them back."""
    output = output or scratch_folder(spark, "quarantine")
    quarantine(live_activity(spark, folder), activity_date("date"), f"{output}/{ACTIVITY_FEED}")
    quarantine(live_credits(spark, folder), credit_date("date"), f"{output}/{CREDIT_FEED}")
    cols = ["file_path", "delivered_at", "date", "userid", "reason"]
    return (quarantined(spark, f"{output}/{ACTIVITY_FEED}")
            .select(F.lit(ACTIVITY_FEED).alias("feed"), *cols)
            .unionByName(quarantined(spark, f"{output}/{CREDIT_FEED}")
                         .select(F.lit(CREDIT_FEED).alias("feed"), *cols)))


def run_region_usage(spark: SparkSession, folder: str) -> DataFrame:
    return region_usage(live_activity(spark, folder), live_credits(spark, folder))

REPEATED_ROWS_SQL = f"""
WITH a AS (FROM ({LIVE_ACTIVITY_SQL})), c AS (FROM ({LIVE_CREDITS_SQL})),
every AS (
  SELECT 'by_user_analytic' AS feed, file_path, 1 AS sign, chat_aicodelines AS chat, inline_aicodelines AS inl, NULL AS used
  FROM a
  UNION ALL SELECT 'by_user_analytic', file_path, -1, chat_aicodelines, inline_aicodelines, NULL FROM (SELECT DISTINCT * FROM a)
  UNION ALL SELECT 'user_report', file_path, 1, NULL, NULL, credits_used FROM c
  UNION ALL SELECT 'user_report', file_path, -1, NULL, NULL, credits_used FROM (SELECT DISTINCT * FROM c))
SELECT feed, file_path, count(*) FILTER (sign = 1) AS rows, sum(sign)::BIGINT AS extra_rows,
  CASE feed WHEN 'by_user_analytic' THEN coalesce(sum(sign * chat), 0)::BIGINT END AS extra_chat_aicodelines,
  CASE feed WHEN 'by_user_analytic' THEN coalesce(sum(sign * inl), 0)::BIGINT END AS extra_inline_aicodelines,
  CASE feed WHEN 'user_report' THEN coalesce(sum(sign * used), 0)::DOUBLE END AS extra_credits_used
FROM every GROUP BY feed, file_path HAVING sum(sign) > 0
"""
