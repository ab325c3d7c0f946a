"""Notice feed columns whose values silently change their meaning from one week to the next."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagelens import schemas
from usagelens.functions import activity_date, credit_date
from usagelens.plans.views import LIVE_ACTIVITY_SQL, LIVE_CREDITS_SQL
from usagelens.session import ensure_checkpointing
from usagelens.sources.tables import live_activity, live_credits

CREDIT_VALUES = ("total_messages", "chat_conversations", "credits_used", "overage_cap", "overage_credits_used")
KEYS = ["feed", "column_name", "week_start"]
# Holds every counter and every amount of money exactly.
VALUE = "decimal(26,6)"


def _counted(rows: DataFrame, day: Column, feed: str, columns: Sequence[str]) -> DataFrame:
    """How often each value of each column occurs in a week, NULL included.

    Values are counted in their own type, one pass for each type, and only the counts take the
    common one: its wide decimals are slow to group by.
    """
    kinds: dict[str, list[str]] = {}
    for name in columns:
        kinds.setdefault(rows.schema[name].dataType.simpleString(), []).append(name)
    counts = [rows.select(F.trunc(day, "week").alias("week_start"), *names)
              .where("week_start IS NOT NULL")
              .unpivot(["week_start"], names, "column_name", "value")
              .groupBy("column_name", "week_start", "value").agg(F.count("*").alias("n"))
              .select(F.lit(feed).alias("feed"), "column_name", "week_start", F.col("value").cast(VALUE).alias("value"), "n")
              for names in kinds.values()]
    return reduce(DataFrame.unionByName, counts)


def column_drift(activity: DataFrame, credits: DataFrame) -> DataFrame:
    """Rows, share of NULLs and shift of every numeric column and week of both feeds.

    ``shift`` is the largest gap between the cumulative shares of this week's values and those of
    the calendar week before: 0 for equal distributions, 1 where all values of one week lie above
    the other's, NULL where a week has no values.
    """
    counted = _counted(activity, activity_date("date"), schemas.ACTIVITY_FEED, schemas.ACTIVITY_COUNTERS).unionByName(
        _counted(credits, credit_date("date"), schemas.CREDIT_FEED, CREDIT_VALUES))
    # The counts are read several times below. They are stored once, so the feeds are read once.
    ensure_checkpointing(counted.sparkSession)
    counted = counted.checkpoint()
    in_week = F.sum(F.when(F.col("value").isNotNull(), F.col("n")))
    # One row per column and week.
    weeks = counted.groupBy(*KEYS).agg(F.sum("n").alias("rows"), in_week.alias("valued"))
    shares = counted.where("value IS NOT NULL").join(F.broadcast(weeks.select(*KEYS, "valued")), KEYS).select(
        *KEYS, "value", (F.col("n") / F.col("valued")).alias("share"))
    next_week = shares.withColumns({"week_start": F.date_add("week_start", 7), "share": -F.col("share")})
    gaps = shares.unionByName(next_week).groupBy(*KEYS, "value", F.floor("value").alias("unit")).agg(
        F.sum("share").alias("gap"))
    # Sum up within each whole number first, then over the whole numbers, so that no task has to
    # sort all amounts of a week.
    within = Window.partitionBy(*KEYS, "unit").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    units = gaps.withColumn("so_far", F.sum("gap").over(within)).groupBy(*KEYS, "unit").agg(
        F.sum("gap").alias("gap"), F.min("so_far").alias("low"), F.max("so_far").alias("high"))
    below = F.coalesce(F.sum("gap").over(Window.partitionBy(*KEYS).orderBy("unit").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0.0))
    shifts = units.withColumn("below", below).groupBy(*KEYS).agg(
        F.max(F.greatest(F.abs(F.col("below") + F.col("low")), F.abs(F.col("below") + F.col("high")))).alias("shift"))
    before = weeks.select("feed", "column_name", F.date_add("week_start", 7).alias("week_start"),
                          F.col("valued").alias("valued_before"))
    return weeks.join(before, KEYS, "left").join(shifts, KEYS, "left").select(
        "feed", "column_name", "week_start", "rows",
        (1 - F.coalesce("valued", F.lit(0)) / F.col("rows")).alias("null_share"),
        F.when(F.col("valued").isNotNull() & F.col("valued_before").isNotNull(), F.col("shift")).alias("shift"))


def run_column_drift(spark: SparkSession, folder: str) -> DataFrame:
    return column_drift(live_activity(spark, folder), live_credits(spark, folder))


# DuckDB statement of the same result: it compares the two weeks at every value.
COLUMN_DRIFT_SQL = f"""
WITH a AS (SELECT date_trunc('week', try_strptime(date, '%m-%d-%Y'))::DATE AS week_start,
    {', '.join(f'{name}::DECIMAL(26,6) AS {name}' for name in schemas.ACTIVITY_COUNTERS)} FROM ({LIVE_ACTIVITY_SQL})),
c AS (SELECT date_trunc('week', try_strptime(date, '%Y-%m-%d'))::DATE AS week_start,
    {', '.join(f'{name}::DECIMAL(26,6) AS {name}' for name in CREDIT_VALUES)} FROM ({LIVE_CREDITS_SQL})),
long AS (
  SELECT 'by_user_analytic' AS feed, * FROM a UNPIVOT INCLUDE NULLS (v FOR column_name IN ({', '.join(schemas.ACTIVITY_COUNTERS)}))
  UNION ALL BY NAME
  SELECT 'user_report' AS feed, * FROM c UNPIVOT INCLUDE NULLS (v FOR column_name IN ({', '.join(CREDIT_VALUES)}))),
weeks AS (SELECT feed, column_name, week_start, count(*) AS rows, count(v) AS n FROM long
  WHERE week_start IS NOT NULL GROUP BY ALL),
both_weeks AS (
  SELECT feed, column_name, week_start, v, 1 AS here, 0 AS earlier FROM long WHERE v IS NOT NULL
  UNION ALL SELECT feed, column_name, week_start + 7, v, 0, 1 FROM long WHERE v IS NOT NULL),
sums AS (SELECT feed, column_name, week_start, sum(here) OVER up_to AS here, sum(earlier) OVER up_to AS earlier,
    sum(here) OVER every AS all_here, sum(earlier) OVER every AS all_earlier FROM both_weeks
  WINDOW up_to AS (PARTITION BY feed, column_name, week_start ORDER BY v),
    every AS (PARTITION BY feed, column_name, week_start)),
shifts AS (SELECT feed, column_name, week_start, max(abs(here / all_here - earlier / all_earlier)) AS shift FROM sums
  WHERE all_here > 0 AND all_earlier > 0 GROUP BY ALL)
SELECT feed, column_name, week_start, rows, 1 - n / rows AS null_share, shift
FROM weeks LEFT JOIN shifts USING (feed, column_name, week_start)
"""
