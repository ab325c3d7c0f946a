"""Further usage and billing reports over the live feed rows.

All are grouped aggregates expressed with Spark's built-in functions. Distinct
counts per user and period are planned by Spark as a two-level aggregate whose
first level is keyed by (group, user), so even an id holding a large share of the
rows is reduced map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagelens import schemas
from usagelens.functions import (
    activity_date,
    credit_date,
    day_of_week,
    money_sum,
    overage_cost,
    pct,
    total_ai_lines,
    usage_status,
    user_segment,
    year_month,
)
from usagelens.operators.joins import with_usernames
from usagelens.plans.files import file_client_type
from usagelens.plans.views import LIVE_ACTIVITY_SQL, LIVE_CREDITS_SQL, tier_summary, top_users
from usagelens.sources.tables import live_activity, live_credits, saved_mapping


def over_limit_days(credits: DataFrame) -> DataFrame:
    """Per raw id with any row above its cap: such rows, their distinct dates, their largest use."""
    over = credits.where(F.col("credits_used") > F.col("overage_cap"))
    return over.groupBy("userid").agg(
        F.count("*").alias("over_limit_rows"),
        F.count_distinct("date").alias("over_limit_days"),
        F.max("credits_used").alias("max_credits_used"))


def activity_by_client(activity: DataFrame) -> DataFrame:
    """Per date string and client type (from the file name): rows, users, chat and inline lines."""
    return activity.groupBy("date", file_client_type(F.col("file_path")).alias("client_type")).agg(
        F.count("*").alias("rows"), F.count_distinct("userid").alias("users"),
        F.sum("chat_aicodelines").alias("chat_aicodelines"),
        F.sum("inline_aicodelines").alias("inline_aicodelines"))


def user_activity_monthly(activity: DataFrame) -> DataFrame:
    """Per raw id and month: active days, chat and inline lines, messages sent."""
    month = year_month(activity_date("date")).alias("year_month")
    return activity.groupBy("userid", month).agg(
        F.count_distinct("date").alias("active_days"),
        F.sum("chat_aicodelines").alias("chat_aicodelines"),
        F.sum("inline_aicodelines").alias("inline_aicodelines"),
        F.sum("chat_messagessent").alias("chat_messagessent"))


def profile_summary(credits: DataFrame) -> DataFrame:
    """Per account profile: rows, users, credits, overage and the span of valid dates."""
    day = credit_date("date")
    return credits.groupBy("profileid").agg(
        F.count("*").alias("rows"), F.count_distinct("userid").alias("users"),
        money_sum("credits_used").alias("credits_used"),
        money_sum("overage_credits_used").alias("overage_credits_used"),
        F.min(day).alias("first_date"), F.max(day).alias("last_date"))


def monthly_tier_summary(credits: DataFrame) -> DataFrame:
    """The tier summary for each month and tier."""
    monthly = credits.withColumn("year_month", year_month(credit_date("date")))
    return tier_summary(monthly, by=("year_month", "subscription_tier"))


def monthly_user_credits(credits: DataFrame) -> DataFrame:
    """Monthly bill per raw id: credits, overage, its dollar cost and active days."""
    month = year_month(credit_date("date")).alias("year_month")
    overage = F.sum("overage_credits_used")
    return credits.groupBy("userid", month).agg(
        F.sum("credits_used").cast("double").alias("credits_used"),
        overage.cast("double").alias("overage_credits_used"),
        overage_cost(overage).cast("double").alias("overage_cost_usd"),
        F.count_distinct("date").alias("active_days"))


def segment_daily_counts(activity: DataFrame) -> DataFrame:
    """Rows and users per date string and per-row usage segment."""
    return activity.groupBy("date", user_segment().alias("user_segment")).agg(
        F.count("*").alias("rows"), F.count_distinct("userid").alias("users"))


def usage_status_daily(credits: DataFrame) -> DataFrame:
    """Rows and users per date string and per-row usage status."""
    return credits.groupBy("date", usage_status().alias("usage_status")).agg(
        F.count("*").alias("rows"), F.count_distinct("userid").alias("users"))


def weekday_activity(activity: DataFrame) -> DataFrame:
    """Rows, users and AI code lines per weekday name (NULL for unreadable dates)."""
    return activity.groupBy(day_of_week(activity_date("date")).alias("day_of_week")).agg(
        F.count("*").alias("rows"), F.count_distinct("userid").alias("active_users"),
        F.sum(total_ai_lines()).alias("total_ai_codelines"))


def user_acceptance_rate(activity: DataFrame) -> DataFrame:
    """Per raw id: inline suggestions accepted and shown over the period, and the uncapped rate."""
    totals = activity.groupBy("userid").agg(
        F.sum("inline_acceptancecount").alias("accepted"),
        F.sum("inline_suggestionscount").alias("suggested"))
    return totals.withColumn("acceptance_rate_pct", pct("accepted", "suggested"))


def named_top_users(activity: DataFrame, mapping: DataFrame, n: int = 100) -> DataFrame:
    """The code leaderboard with each id's saved name; only the ``n`` leaders meet the mapping."""
    leaders = top_users(activity, n)
    return with_usernames(leaders, mapping).select(
        "userid", "username", "total_ai_codelines", "total_messages", "active_days")


def credits_by_client_type(credits: DataFrame) -> DataFrame:
    """Per date string and client type: users, credits, messages and conversations."""
    return credits.groupBy("date", "client_type").agg(
        F.count_distinct("userid").alias("users"),
        money_sum("credits_used").alias("credits_used"),
        F.sum("total_messages").alias("total_messages"),
        F.sum("chat_conversations").alias("chat_conversations"))


def tier_changes(credits: DataFrame) -> DataFrame:
    """Ids seen under two or more tiers, with the first and last date and rows in each.

    Rows are reduced to one per (id, tier) first; the window then sees at most a
    few rows per id.
    """
    day = credit_date("date")
    valid = credits.where(F.col("userid").isNotNull() & F.col("subscription_tier").isNotNull()
                          & day.isNotNull())
    spans = valid.groupBy("userid", "subscription_tier").agg(
        F.min(day).alias("first_date"), F.max(day).alias("last_date"), F.count("*").alias("rows"))
    tiers = F.count("*").over(Window.partitionBy("userid"))
    return spans.withColumn("tiers", tiers).where(F.col("tiers") >= 2).drop("tiers")


def _family_columns(family: str) -> list[str]:
    return [c for c in schemas.ACTIVITY_COUNTERS if c.split("_", 1)[0] == family]


def feature_adoption(activity: DataFrame) -> DataFrame:
    """Per month and feature family: ids with a positive counter of that family in some row.

    Rows first collapse to one per (month, id) with a flag per family, so each family's
    count is a plain count. Every month with valid dates gets all nine families.
    """
    month = year_month(activity_date("date"))
    flags = {f: F.greatest(*[F.col(c) for c in _family_columns(f)]) > 0
             if len(_family_columns(f)) > 1 else F.col(_family_columns(f)[0]) > 0
             for f in schemas.FEATURE_FAMILIES}
    per_user = (activity.where(month.isNotNull())
                .groupBy(month.alias("year_month"), "userid")
                .agg(*[F.max(flag).alias(f) for f, flag in flags.items()]))
    per_month = per_user.groupBy("year_month").agg(*[
        F.count(F.when(F.col(f) & F.col("userid").isNotNull(), 1)).alias(f)
        for f in schemas.FEATURE_FAMILIES])
    return per_month.unpivot("year_month", schemas.FEATURE_FAMILIES, "family", "users")


# The stored report tables end with this day.
LAST_STORED_DAY = "2026-03-31"

_ACT = f"WITH live AS ({LIVE_ACTIVITY_SQL})\n"
_CRED = f"WITH live AS ({LIVE_CREDITS_SQL})\n"
_A_DATE = "try_strptime(date, '%m-%d-%Y')"
_C_DATE = "try_strptime(date, '%Y-%m-%d')"

OVER_LIMIT_DAYS_SQL = _CRED + """
SELECT userid, count(*) AS over_limit_rows, count(DISTINCT date) AS over_limit_days,
  max(credits_used) AS max_credits_used
FROM live WHERE credits_used > overage_cap GROUP BY userid
"""

ACTIVITY_BY_CLIENT_SQL = _ACT + """
SELECT date, split_part(regexp_extract(file_path, '[^/]*$'), '_', 1) AS client_type,
  count(*) AS rows, count(DISTINCT userid) AS users,
  CAST(sum(chat_aicodelines) AS BIGINT) AS chat_aicodelines,
  CAST(sum(inline_aicodelines) AS BIGINT) AS inline_aicodelines
FROM live GROUP BY 1, 2
"""

USER_ACTIVITY_MONTHLY_SQL = _ACT + f"""
SELECT userid, strftime({_A_DATE}, '%Y-%m') AS year_month, count(DISTINCT date) AS active_days,
  CAST(sum(chat_aicodelines) AS BIGINT) AS chat_aicodelines,
  CAST(sum(inline_aicodelines) AS BIGINT) AS inline_aicodelines,
  CAST(sum(chat_messagessent) AS BIGINT) AS chat_messagessent
FROM live GROUP BY 1, 2
"""

PROFILE_SUMMARY_SQL = _CRED + f"""
SELECT profileid, count(*) AS rows, count(DISTINCT userid) AS users,
  CAST(sum(credits_used) AS DOUBLE) AS credits_used,
  CAST(sum(overage_credits_used) AS DOUBLE) AS overage_credits_used,
  CAST(min({_C_DATE}) AS DATE) AS first_date, CAST(max({_C_DATE}) AS DATE) AS last_date
FROM live GROUP BY profileid
"""


MONTHLY_USER_CREDITS_SQL = _CRED + f"""
SELECT userid, strftime({_C_DATE}, '%Y-%m') AS year_month,
  CAST(sum(credits_used) AS DOUBLE) AS credits_used,
  CAST(sum(overage_credits_used) AS DOUBLE) AS overage_credits_used,
  CAST(sum(overage_credits_used) * 0.04 AS DOUBLE) AS overage_cost_usd,
  count(DISTINCT date) AS active_days
FROM live GROUP BY 1, 2
"""



WEEKDAY_ACTIVITY_SQL = _ACT + f"""
SELECT strftime({_A_DATE}, '%A') AS day_of_week, count(*) AS rows,
  count(DISTINCT userid) AS active_users,
  CAST(sum(chat_aicodelines + inline_aicodelines) AS BIGINT) AS total_ai_codelines
FROM live GROUP BY 1
"""

USER_ACCEPTANCE_RATE_SQL = _ACT + """
SELECT userid, CAST(sum(inline_acceptancecount) AS BIGINT) AS accepted,
  CAST(sum(inline_suggestionscount) AS BIGINT) AS suggested,
  CAST(sum(inline_acceptancecount) AS DOUBLE)
    / NULLIF(CAST(sum(inline_suggestionscount) AS DOUBLE), 0) * 100 AS acceptance_rate_pct
FROM live GROUP BY userid
"""

NAMED_TOP_USERS_SQL = _ACT + """
, t AS (SELECT userid, CAST(sum(chat_aicodelines + inline_aicodelines) AS BIGINT) AS total_ai_codelines,
          CAST(sum(chat_messagessent) AS BIGINT) AS total_messages,
          count(DISTINCT date) AS active_days
        FROM live GROUP BY userid
        ORDER BY total_ai_codelines DESC NULLS LAST, userid ASC NULLS LAST LIMIT 100)
SELECT t.userid, m.username, t.total_ai_codelines, t.total_messages, t.active_days
FROM t LEFT JOIN saved_mapping m ON m.userid = t.userid
"""

CREDITS_BY_CLIENT_TYPE_SQL = _CRED + """
SELECT date, client_type, count(DISTINCT userid) AS users,
  CAST(sum(credits_used) AS DOUBLE) AS credits_used,
  CAST(sum(total_messages) AS BIGINT) AS total_messages,
  CAST(sum(chat_conversations) AS BIGINT) AS chat_conversations
FROM live GROUP BY 1, 2
"""

TIER_CHANGES_SQL = _CRED + f"""
, v AS (SELECT userid, subscription_tier, CAST({_C_DATE} AS DATE) AS d FROM live
        WHERE userid IS NOT NULL AND subscription_tier IS NOT NULL AND {_C_DATE} IS NOT NULL)
SELECT userid, subscription_tier, min(d) AS first_date, max(d) AS last_date, count(*) AS rows
FROM v WHERE userid IN (SELECT userid FROM v GROUP BY userid HAVING count(DISTINCT subscription_tier) >= 2)
GROUP BY 1, 2
"""


def _family_sql(family: str) -> str:
    return "(" + " OR ".join(f"{c} > 0" for c in _family_columns(family)) + ")"


FEATURE_ADOPTION_SQL = _ACT + f"""
, m AS (SELECT DISTINCT strftime({_A_DATE}, '%Y-%m') AS year_month FROM live
        WHERE {_A_DATE} IS NOT NULL),
  fam AS (SELECT unnest({schemas.FEATURE_FAMILIES!r}) AS family),
  used AS (
    {" UNION ALL ".join(
        f"SELECT strftime({_A_DATE}, '%Y-%m') AS year_month, '{f}' AS family, userid FROM live "
        f"WHERE {_A_DATE} IS NOT NULL AND userid IS NOT NULL AND {_family_sql(f)}"
        for f in schemas.FEATURE_FAMILIES)})
SELECT m.year_month, fam.family, count(DISTINCT used.userid) AS users
FROM m CROSS JOIN fam LEFT JOIN used ON used.year_month = m.year_month AND used.family = fam.family
GROUP BY 1, 2
"""


def _runner(report, feed):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return report(feed(spark, folder))
    run.__name__ = f"run_{report.__name__}"
    run.__doc__ = report.__doc__
    return run


run_over_limit_days = _runner(over_limit_days, live_credits)
run_activity_by_client = _runner(activity_by_client, live_activity)
run_user_activity_monthly = _runner(user_activity_monthly, live_activity)
run_profile_summary = _runner(profile_summary, live_credits)
run_monthly_tier_summary = _runner(monthly_tier_summary, live_credits)
run_monthly_user_credits = _runner(monthly_user_credits, live_credits)
run_segment_daily_counts = _runner(segment_daily_counts, live_activity)
run_usage_status_daily = _runner(usage_status_daily, live_credits)
run_weekday_activity = _runner(weekday_activity, live_activity)
run_user_acceptance_rate = _runner(user_acceptance_rate, live_activity)
run_credits_by_client_type = _runner(credits_by_client_type, live_credits)
run_tier_changes = _runner(tier_changes, live_credits)
run_feature_adoption = _runner(feature_adoption, live_activity)


def run_named_top_users(spark: SparkSession, folder: str) -> DataFrame:
    return named_top_users(live_activity(spark, folder), saved_mapping(spark, folder))


def recent_credits(credits: DataFrame, days: int = 7, as_of: Column | None = None) -> DataFrame:
    """Credit rows dated on or after ``as_of`` minus ``days`` (no upper bound), newest first.

    ``as_of`` defaults to the clock's date. Rows with unreadable dates are dropped.
    """
    as_of = F.current_date() if as_of is None else as_of
    day = credit_date("date")
    return (credits.where(day >= F.date_sub(as_of, days))
            .orderBy(day.desc())
            .select("date", "userid", "client_type", "credits_used"))


def code_per_user(activity: DataFrame) -> DataFrame:
    """Per raw id: chat and inline AI code lines, each summed on its own."""
    return activity.groupBy("userid").agg(F.sum("chat_aicodelines").alias("chat_code"),
                                          F.sum("inline_aicodelines").alias("inline_code"))


RECENT_CREDITS_SQL = _CRED + f"""
SELECT date, userid, client_type, credits_used FROM live
WHERE CAST({_C_DATE} AS DATE) >= DATE '{LAST_STORED_DAY}' - INTERVAL 7 DAY
"""

CODE_PER_USER_SQL = _ACT + """
SELECT userid, CAST(sum(chat_aicodelines) AS BIGINT) AS chat_code,
  CAST(sum(inline_aicodelines) AS BIGINT) AS inline_code
FROM live GROUP BY userid
"""


def run_recent_credits(spark: SparkSession, folder: str, as_of: str = LAST_STORED_DAY,
                       days: int = 7) -> DataFrame:
    """Recent credit rows up to ``as_of``, by default the last day of the stored reports."""
    return recent_credits(live_credits(spark, folder), days, F.lit(as_of).cast("date"))


run_code_per_user = _runner(code_per_user, live_activity)
