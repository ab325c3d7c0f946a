"""Credit bills and what to expect of them: closed months and later corrections, unusual rows, and
a forecast of daily use.

People are told apart by ``functions.bare_id``: an id without its outer quotes and white space.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagelens import schemas
from usagelens.functions import bare_id, credit_date, year_month
from usagelens.operators.sizing import bounded_side
from usagelens.plans.people import BARE_ID_SQL
from usagelens.plans.views import LIVE_CREDITS_SQL
from usagelens.session import scratch_folder
from usagelens.sources.tables import CREDIT_ROWS, live_credits, read_table

# Reports come one to two days late, so a bill closes at midnight UTC before this day of the next month.
CLOSING_DAY = 3
# A row is unusual above this many times its user's median day.
UNUSUAL_TIMES = 10
FORECAST_FROM = dt.date(2026, 3, 17)
FORECAST_DAYS = 14
# The forecast learns from this many weeks; each counts this much of the one after it.
FORECAST_WEEKS, WEEK_WEIGHT = 8, 0.8
# Daily sums beyond this many times the usual one for their weekday count as the usual one.
SPIKE_TIMES = 3

_AMOUNTS = ("credits_used", "overage_credits_used")


def versioned(rows: DataFrame) -> DataFrame:
    """Add ``replaced_at``: when the next version of the row's file was delivered, null for the latest.

    There is one row per file version, broadcast when their counted number allows.
    """
    later = F.lead("delivered_at").over(Window.partitionBy("file_path").orderBy("delivered_at"))
    versions = (rows.select("file_path", "delivered_at").distinct()
                .select(F.col("file_path").alias("_path"), F.col("delivered_at").alias("_at"),
                        later.alias("replaced_at")))
    versions = bounded_side(versions, materialize=True)
    return rows.join(versions, rows["file_path"].eqNullSafe(versions["_path"])
                     & rows["delivered_at"].eqNullSafe(versions["_at"])).drop("_path", "_at")


def _bill(rows: DataFrame) -> DataFrame:
    """Summed amounts of each month and user; ids that leave nothing form one null user."""
    return rows.groupBy("year_month", bare_id("userid").alias("userid")).agg(
        *[F.sum(F.coalesce(name, F.lit(0).cast(schemas.MONEY))).alias(name) for name in _AMOUNTS])


def _dated(credits: DataFrame) -> DataFrame:
    day = credit_date("date")
    return credits.where(day.isNotNull()).withColumn("month", F.trunc(day, "month")).withColumn(
        "year_month", year_month(day))


def closed_bills(credits: DataFrame, closing_day: int = CLOSING_DAY) -> DataFrame:
    """Each month's bill as it stood at its close: ``year_month, userid`` and both amounts.

    ``credits`` holds the rows of every delivered version. A row counts if its version was
    there before the close and no later version of its file was.
    """
    closes = F.date_add(F.add_months("month", 1), closing_day - 1).cast("timestamp")
    rows = _dated(versioned(credits)).where(
        (F.col("delivered_at") < closes) & (F.col("replaced_at").isNull() | (F.col("replaced_at") >= closes)))
    return _bill(rows)


def bill_corrections(closed: DataFrame, live: DataFrame) -> DataFrame:
    """Users and months whose amounts differ between the closed bills and the live rows."""
    sides = [(closed, 0), (_bill(_dated(live)), 1)]
    both = None
    for bill, place in sides:
        part = bill.select("year_month", "userid", *[
            (F.col(name) if side == place else F.lit(0).cast("decimal(38,6)")).cast("decimal(38,6)").alias(f"{name}_{side}")
            for name in _AMOUNTS for side in (0, 1)])
        both = part if both is None else both.unionByName(part)
    # Grouping keeps the null user, which a join would lose.
    sums = both.groupBy("year_month", "userid").agg(
        *[F.sum(f"{name}_{side}").alias(f"{name}_{side}") for name in _AMOUNTS for side in (0, 1)])
    changed = sums.where(" OR ".join(f"{name}_0 <> {name}_1" for name in _AMOUNTS))
    cost = (F.col("overage_credits_used_1") - F.col("overage_credits_used_0")) * F.lit(Decimal(schemas.OVERAGE_RATE_USD))
    return changed.select(
        "year_month", "userid", F.col("credits_used_0").cast("double").alias("closed_credits"),
        F.col("credits_used_1").cast("double").alias("current_credits"),
        F.col("overage_credits_used_0").cast("double").alias("closed_overage"),
        F.col("overage_credits_used_1").cast("double").alias("current_overage"),
        cost.cast("double").alias("cost_change_usd"))


def credit_outliers(credits: DataFrame, times: float = UNUSUAL_TIMES) -> DataFrame:
    """Rows whose credits exceed ``times`` the median day of their user, with that median.

    The median is exact and taken over daily sums above 0, so an account with very many rows
    still has one value per date.
    """
    rows = credits.withColumn("_user", bare_id("userid")).where(F.col("_user").isNotNull())
    daily = (rows.groupBy("_user", credit_date("date").alias("day")).agg(F.sum("credits_used").alias("used"))
             .where(F.col("day").isNotNull() & (F.col("used") > 0)))
    usual = bounded_side(daily.groupBy("_user").agg(F.median("used").alias("median_daily_credits")))
    used = F.col("credits_used").cast("double")
    return (rows.join(usual, "_user").where(used > times * F.col("median_daily_credits"))
            .select("date", "userid", "client_type", "subscription_tier", "credits_used", "file_path",
                    "median_daily_credits", (used / F.col("median_daily_credits")).alias("times_usual")))


def _weekly_pattern(daily: DataFrame, as_of: Column) -> DataFrame:
    """The expected sum for each weekday: recent weeks count more, and spikes as a usual day."""
    first = F.greatest(F.min("day"), F.date_sub(as_of, 7 * FORECAST_WEEKS - 1))
    calendar = daily.agg(first.alias("first")).select(F.explode(F.sequence("first", as_of)).alias("day"))
    days = (calendar.join(F.broadcast(daily), "day", "left")
            .select(F.dayofweek("day").alias("weekday"), F.floor(F.datediff(as_of, "day") / 7).alias("age"),
                    F.coalesce("used", F.lit(0.0)).alias("used")))
    usual = days.withColumn("usual", F.median("used").over(Window.partitionBy("weekday")))
    value = F.when(F.col("used") > SPIKE_TIMES * F.col("usual"), F.col("usual")).otherwise(F.col("used"))
    weight = F.pow(F.lit(WEEK_WEIGHT), F.col("age"))
    return usual.groupBy("weekday").agg((F.sum(value * weight) / F.sum(weight)).alias("expected"))


def credit_forecast(credits: DataFrame, as_of: dt.date = FORECAST_FROM, horizon: int = FORECAST_DAYS) -> DataFrame:
    """The team's expected credits for each of the ``horizon`` dates after ``as_of``, beside the true sums.

    Use follows the week. The forecast smooths each weekday's sums over the last weeks
    exponentially and learns only from rows dated up to ``as_of``. Without any it is 0.
    """
    today = F.lit(as_of)
    daily = (credits.groupBy(credit_date("date").alias("day")).agg(F.sum("credits_used").cast("double").alias("used"))
             .where(F.col("day").isNotNull()))
    pattern = _weekly_pattern(daily.where(F.col("day") <= today), today)
    ahead = (credits.sparkSession.range(1, horizon + 1)
             .select(F.date_add(today, F.col("id").cast("int")).alias("day")))
    return (ahead.join(daily, "day", "left").withColumn("weekday", F.dayofweek("day"))
            .join(F.broadcast(pattern), "weekday", "left")
            .select(F.col("day").alias("report_date"),
                    F.greatest(F.coalesce("expected", F.lit(0.0)), F.lit(0.0)).alias("forecast_credits"),
                    F.coalesce("used", F.lit(0.0)).alias("actual_credits")))


def run_bill_corrections(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Save the closed bills below ``output`` (new by default), then compare them with the live rows."""
    output = output or scratch_folder(spark, "closed-bills")
    closed_bills(read_table(spark, folder, CREDIT_ROWS)).write.partitionBy("year_month").parquet(output)
    return bill_corrections(spark.read.parquet(output), live_credits(spark, folder))


def run_credit_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return credit_outliers(live_credits(spark, folder))


def run_credit_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return credit_forecast(live_credits(spark, folder))


# DuckDB statements of the same results.
_MONTH_SQL = "date_trunc('month', try_strptime(date, '%Y-%m-%d'))"

BILL_CORRECTIONS_SQL = f"""
WITH closed AS (
  SELECT r.* EXCLUDE closes
  FROM (SELECT *, ({_MONTH_SQL} + INTERVAL 1 MONTH + INTERVAL 2 DAY)::TIMESTAMPTZ AS closes FROM credit_rows) r
  WHERE delivered_at = (SELECT max(v.delivered_at) FROM credit_rows v
    WHERE v.file_path = r.file_path AND v.delivered_at < r.closes)),
bills AS (
  SELECT *, 0 AS side FROM closed UNION ALL SELECT *, 1 FROM ({LIVE_CREDITS_SQL})),
sums AS (
  SELECT strftime({_MONTH_SQL}, '%Y-%m') AS year_month, {BARE_ID_SQL} AS person,
    coalesce(sum(credits_used) FILTER (side = 0), 0) AS c0, coalesce(sum(credits_used) FILTER (side = 1), 0) AS c1,
    coalesce(sum(overage_credits_used) FILTER (side = 0), 0) AS o0,
    coalesce(sum(overage_credits_used) FILTER (side = 1), 0) AS o1
  FROM bills WHERE {_MONTH_SQL} IS NOT NULL GROUP BY ALL)
SELECT year_month, person AS userid, c0::DOUBLE AS closed_credits, c1::DOUBLE AS current_credits,
  o0::DOUBLE AS closed_overage, o1::DOUBLE AS current_overage, ((o1 - o0) * 0.04)::DOUBLE AS cost_change_usd
FROM sums WHERE c0 <> c1 OR o0 <> o1
"""

CREDIT_OUTLIERS_SQL = f"""
WITH rows AS (SELECT *, {BARE_ID_SQL} AS person FROM ({LIVE_CREDITS_SQL})),
daily AS (SELECT person, try_strptime(date, '%Y-%m-%d') AS day, sum(credits_used) AS used FROM rows
  WHERE person IS NOT NULL GROUP BY ALL HAVING day IS NOT NULL AND used > 0),
usual AS (SELECT person, median(used::DOUBLE) AS usual FROM daily GROUP BY person)
SELECT date, userid, client_type, subscription_tier, credits_used, file_path, usual AS median_daily_credits,
  credits_used::DOUBLE / usual AS times_usual
FROM rows JOIN usual USING (person) WHERE credits_used::DOUBLE > 10 * usual
"""
