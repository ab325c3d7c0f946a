"""Seats, tiers and caps: who no longer uses the assistant, what each subscription tier does with
it, what other caps would cost, and where the feeds and the user directory disagree.

A user is an id without its outer quotes and white space (``functions.bare_id``). Rows without
one, or without a valid date where dates matter, are left out. Every report first reduces the
rows to one per user and day, month or feed, so an account with very many rows is no burden.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagelens import schemas
from usagelens.functions import (activity_date, bare_id, credit_date, first_non_empty, overage_cost, total_ai_lines,
                                 year_month)
from usagelens.plans.files import file_client_type
from usagelens.plans.people import BARE_ID_SQL, CREDITS_SINCE
from usagelens.plans.reports import LAST_STORED_DAY
from usagelens.plans.views import LIVE_ACTIVITY_SQL, LIVE_CREDITS_SQL
from usagelens.sources.tables import DIRECTORY_USERS, live_activity, live_credits, read_table

IDLE_DAYS = 28
CAPS = (0, 50, 100, 200, 400, 800)


def _dated(rows: DataFrame, day: Column) -> DataFrame:
    """Rows with a user and a valid date, ``report_date``."""
    return rows.withColumns({"userid": bare_id("userid"), "report_date": day}).dropna(
        subset=["userid", "report_date"])


def idle_seats(activity: DataFrame, credits: DataFrame, directory: DataFrame, as_of: Column | None = None,
               idle_days: int = IDLE_DAYS) -> DataFrame:
    """Directory users with a tier who were last seen more than ``idle_days`` before ``as_of``.

    Any row of either feed counts as seen. The tier is that of the latest date with one.
    ``as_of`` defaults to the clock's date; later rows don't count.
    """
    tiers = F.when(F.col("subscription_tier").isNotNull(), F.struct("report_date", "subscription_tier"))
    seen = _dated(activity, activity_date("date")).select("userid", "report_date", F.lit(None).alias("tier")).unionByName(
        _dated(credits, credit_date("date")).select("userid", "report_date", tiers.alias("tier")))
    as_of = F.current_date() if as_of is None else as_of
    users = seen.where(F.col("report_date") <= as_of).groupBy("userid").agg(
        F.max("report_date").alias("last_seen"), F.max("tier").alias("tier"))
    idle = users.where(F.col("tier").isNotNull()).withColumn("idle_days", F.datediff(as_of, "last_seen")).where(
        F.col("idle_days") > idle_days)
    return idle.join(directory, "userid").select(
        "userid", first_non_empty("display_name", "user_name", "userid").alias("username"),
        F.col("tier.subscription_tier").alias("subscription_tier"), "last_seen", "idle_days")


def activity_by_tier(activity: DataFrame, credits: DataFrame) -> DataFrame:
    """Users, active days, messages and AI lines per month and subscription tier.

    An activity row has the tier of its user's latest credit row up to that date, NULL without one.
    """
    days = _dated(activity, activity_date("date")).groupBy("userid", "report_date").agg(
        F.sum("chat_messagessent").alias("messages"), F.sum(total_ai_lines()).alias("lines"), F.lit(True).alias("active"))
    tiers = _dated(credits, credit_date("date")).groupBy("userid", "report_date").agg(
        F.max("subscription_tier").alias("tier"))
    so_far = Window.partitionBy("userid").orderBy("report_date").rowsBetween(Window.unboundedPreceding, 0)
    return (days.join(tiers, ["userid", "report_date"], "full_outer")
            .withColumn("subscription_tier", F.last("tier", ignorenulls=True).over(so_far)).where("active")
            .groupBy(year_month(F.col("report_date")).alias("year_month"), "subscription_tier", "userid")
            .agg(F.count("*").alias("days"), F.sum("messages").alias("messages"), F.sum("lines").alias("lines"))
            .groupBy("year_month", "subscription_tier")
            .agg(F.count("*").alias("users"), F.sum("days").alias("user_days"),
                 F.sum("messages").alias("chat_messagessent"), F.sum("lines").alias("total_ai_codelines")))


def cap_scenarios(credits: DataFrame, caps: tuple[int, ...] = CAPS) -> DataFrame:
    """For each month and possible cap on a user's monthly overage: users stopped, cost and saving."""
    overage = F.col("overage")
    monthly = _dated(credits, credit_date("date")).groupBy(
        year_month(F.col("report_date")).alias("year_month"), "userid").agg(
        F.coalesce(F.sum("overage_credits_used"), F.lit(Decimal(0))).alias("overage"))
    # All caps in one pass over the users; only the few monthly results are spread into rows.
    scenarios = [F.struct(F.lit(cap).alias("cap"), F.count_if(overage > cap).alias("users_stopped"),
                          F.sum(F.least(overage, F.lit(cap).cast("decimal(38,6)"))).alias("capped")) for cap in caps]
    return (monthly.groupBy("year_month")
            .agg(F.count("*").alias("users"), F.sum("overage").alias("total"), F.array(*scenarios).alias("scenarios"))
            .select("year_month", "users", "total", F.inline("scenarios"))
            .select("year_month", "cap", "users", "users_stopped",
                    overage_cost("capped").cast("double").alias("overage_cost_usd"),
                    overage_cost(F.col("total") - F.col("capped")).cast("double").alias("saved_usd")))


def feed_reconciliation(activity: DataFrame, credits: DataFrame, since: dt.date = CREDITS_SINCE) -> DataFrame:
    """Users, dates and client types that only one feed reports, with the rows and messages there."""
    def side(rows: DataFrame, day: Column, feed: str, messages: str) -> DataFrame:
        return _dated(rows, day).where(F.col("report_date") >= F.lit(since)).select(
            "report_date", file_client_type(F.col("file_path")).alias("client_type"), "userid",
            F.lit(feed).alias("feed"), F.col(messages).alias("messages"))

    both = side(activity, activity_date("date"), schemas.ACTIVITY_FEED, "chat_messagessent").unionByName(
        side(credits, credit_date("date"), schemas.CREDIT_FEED, "total_messages"))
    found = both.groupBy("report_date", "client_type", "userid").agg(
        F.min("feed").alias("feed"), F.max("feed").alias("other"), F.count("*").alias("rows"),
        F.sum("messages").alias("messages"))
    missing = F.when(F.col("feed") == schemas.ACTIVITY_FEED, schemas.CREDIT_FEED).otherwise(schemas.ACTIVITY_FEED)
    return found.where("feed = other").select("report_date", "client_type", "userid", missing.alias("missing_feed"),
                                              "rows", "messages")


def directory_gaps(activity: DataFrame, credits: DataFrame, directory: DataFrame) -> DataFrame:
    """Directory ids that no row of either feed has, and feed users without a directory entry."""
    rows = activity.select("userid", F.lit(1).alias("a"), F.lit(0).alias("c")).union(
        credits.select("userid", F.lit(0), F.lit(1)))
    users = rows.groupBy(bare_id("userid").alias("userid")).agg(
        F.sum("a").alias("activity_rows"), F.sum("c").alias("credit_rows")).where("userid IS NOT NULL")
    known = directory.select("userid", F.lit(True).alias("known"))
    return (users.join(known, "userid", "full_outer").where("known IS NULL OR activity_rows IS NULL")
            .select("userid", F.when(F.col("known"), "never_seen").otherwise("not_in_directory").alias("gap"),
                    F.coalesce("activity_rows", F.lit(0)).alias("activity_rows"),
                    F.coalesce("credit_rows", F.lit(0)).alias("credit_rows")))


def run_idle_seats(spark: SparkSession, folder: str, as_of: str = LAST_STORED_DAY) -> DataFrame:
    """Idle seats on ``as_of``, by default the last day of the stored reports."""
    return idle_seats(live_activity(spark, folder), live_credits(spark, folder),
                      read_table(spark, folder, DIRECTORY_USERS), F.lit(as_of).cast("date"))


def run_activity_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    return activity_by_tier(live_activity(spark, folder), live_credits(spark, folder))


def run_cap_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    return cap_scenarios(live_credits(spark, folder))


def run_feed_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return feed_reconciliation(live_activity(spark, folder), live_credits(spark, folder))


def run_directory_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return directory_gaps(live_activity(spark, folder), live_credits(spark, folder),
                          read_table(spark, folder, DIRECTORY_USERS))


# DuckDB statements of the same results.
_ROWS_SQL = f"""
a AS (SELECT * EXCLUDE (userid), {BARE_ID_SQL} AS person, CAST(try_strptime(date, '%m-%d-%Y') AS DATE) AS day
      FROM ({LIVE_ACTIVITY_SQL}) WHERE {BARE_ID_SQL} IS NOT NULL),
c AS (SELECT * EXCLUDE (userid), {BARE_ID_SQL} AS person, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS day
      FROM ({LIVE_CREDITS_SQL}) WHERE {BARE_ID_SQL} IS NOT NULL)
"""

IDLE_SEATS_SQL = f"""
WITH {_ROWS_SQL}, seen AS (FROM (SELECT person, day FROM a UNION ALL SELECT person, day FROM c)
  WHERE day <= DATE '{LAST_STORED_DAY}'),
tiers AS (SELECT person, subscription_tier FROM c WHERE day <= DATE '{LAST_STORED_DAY}' AND subscription_tier IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY person ORDER BY day DESC, subscription_tier DESC) = 1)
SELECT userid, coalesce(nullif(display_name, ''), nullif(user_name, ''), userid) AS username, subscription_tier,
  max(day) AS last_seen, DATE '{LAST_STORED_DAY}' - max(day) AS idle_days
FROM seen JOIN tiers USING (person) JOIN directory_users ON userid = person
GROUP BY ALL HAVING idle_days > 28
"""

ACTIVITY_BY_TIER_SQL = f"""
WITH {_ROWS_SQL}, tiers AS (SELECT person, day, max(subscription_tier) AS tier FROM c
  WHERE day IS NOT NULL AND subscription_tier IS NOT NULL GROUP BY ALL)
SELECT strftime(a.day, '%Y-%m') AS year_month, tier AS subscription_tier, count(DISTINCT a.person) AS users,
  count(DISTINCT (a.person, a.day)) AS user_days, sum(chat_messagessent)::BIGINT AS chat_messagessent,
  sum(chat_aicodelines + inline_aicodelines)::BIGINT AS total_ai_codelines
FROM (FROM a WHERE day IS NOT NULL) a ASOF LEFT JOIN tiers t ON a.person = t.person AND a.day >= t.day GROUP BY 1, 2
"""

CAP_SCENARIOS_SQL = f"""
WITH {_ROWS_SQL}, monthly AS (SELECT strftime(day, '%Y-%m') AS year_month, person,
  coalesce(sum(overage_credits_used), 0) AS overage FROM c WHERE day IS NOT NULL GROUP BY ALL)
SELECT year_month, cap, count(*) AS users, count(*) FILTER (overage > cap) AS users_stopped,
  (sum(least(overage, cap)) * 0.04)::DOUBLE AS overage_cost_usd,
  (sum(greatest(overage - cap, 0)) * 0.04)::DOUBLE AS saved_usd
FROM monthly, (SELECT unnest([0, 50, 100, 200, 400, 800]) AS cap) GROUP BY ALL
"""

FEED_RECONCILIATION_SQL = f"""
WITH {_ROWS_SQL}, keyed AS (
  SELECT 'user_report' AS missing_feed, day, file_path, person, chat_messagessent AS sent FROM a
  UNION ALL SELECT 'by_user_analytic', day, file_path, person, total_messages FROM c),
counted AS (SELECT day AS report_date, split_part(regexp_extract(file_path, '[^/]*$'), '_', 1) AS client_type,
  person AS userid, missing_feed, count(*) AS rows, sum(sent)::BIGINT AS messages
  FROM keyed WHERE day >= DATE '2026-02-10' GROUP BY ALL)
FROM counted QUALIFY count(*) OVER (PARTITION BY report_date, client_type, userid) = 1
"""

DIRECTORY_GAPS_SQL = f"""
WITH {_ROWS_SQL}
SELECT userid, 'never_seen' AS gap, 0 AS activity_rows, 0 AS credit_rows FROM directory_users
WHERE userid NOT IN (SELECT person FROM a UNION SELECT person FROM c)
UNION ALL
SELECT person, 'not_in_directory', count(*) FILTER (feed = 'a'), count(*) FILTER (feed = 'c')
FROM (SELECT person, 'a' AS feed FROM a UNION ALL SELECT person, 'c' FROM c)
WHERE person NOT IN (SELECT userid FROM directory_users) GROUP BY person
"""
