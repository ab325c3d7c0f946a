"""How many people use the assistant, how long they stay, and what their credits bought.

A person is an id without its outer quotes and white space (``functions.bare_id``). Rows are
reduced to one per person and day or month before anything else, so repeats, several written
forms of an id and accounts with very many rows cost nothing later on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagelens.functions import activity_date, bare_id, credit_date, overage_cost, ratio, total_ai_lines, year_month
from usagelens.plans.views import LIVE_ACTIVITY_SQL, LIVE_CREDITS_SQL
from usagelens.sources.tables import live_activity, live_credits

# Dates that end on a report date and count as its day, week and month.
ACTIVE_WINDOWS = {"daily_users": 1, "weekly_users": 7, "monthly_users": 28}
CREDITS_SINCE = dt.date(2026, 2, 10)


def active_days(activity: DataFrame) -> DataFrame:
    """Each person and date with at least one activity row: ``userid, report_date``."""
    return (activity.select(bare_id("userid").alias("userid"), activity_date("date").alias("report_date"))
            .dropna().distinct())


def active_user_trend(activity: DataFrame, windows: dict[str, int] = ACTIVE_WINDOWS) -> DataFrame:
    """Exact distinct people over windows of days that end on each date with activity.

    A person is counted from an active date until the window has passed it or the next active
    date takes over. So each active date adds one at its start and takes one off at its end, and
    running totals of these changes give the counts; no row is copied for each day of a window.
    """
    per_person = Window.partitionBy("userid").orderBy("report_date")
    days = active_days(activity).withColumn("next_date", F.lead("report_date").over(per_person))
    start = F.struct(F.col("report_date").alias("day"), F.lit(1).alias("active"),
                     *[F.lit(1).alias(name) for name in windows])
    ends = [F.struct(F.least(F.date_add("report_date", width), "next_date").alias("day"), F.lit(0).alias("active"),
                     *[F.lit(-1 if name == other else 0).alias(other) for other in windows])
            for name, width in windows.items()]
    changes = (days.select(F.explode(F.array(start, *ends)).alias("change")).select("change.*")
               .groupBy("day").agg(*[F.sum(name).alias(name) for name in ("active", *windows)]))
    # One row per date is left, so a single ordered window is cheap.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = changes.select("day", "active", *[F.sum(name).over(so_far).alias(name) for name in windows])
    return totals.where("active > 0").select(F.col("day").alias("report_date"), *windows)


def user_retention(activity: DataFrame) -> DataFrame:
    """For the people who began in a month, how many are active in each month up to the latest.

    Months without activity appear with 0.
    """
    month = F.trunc("report_date", "month")
    months = active_days(activity).select("userid", month.alias("month")).distinct()
    began = months.groupBy("userid").agg(F.min("month").alias("cohort"))
    active = months.join(began, "userid").groupBy("cohort", "month").agg(F.count("*").alias("active_users"))
    # One row per pair of months is left from here on.
    last = active.agg(F.max("month").alias("last"))
    calendar = (active.where(F.col("cohort") == F.col("month"))
                .select("cohort", F.col("active_users").alias("cohort_users"))
                .join(F.broadcast(last), F.col("cohort") <= F.col("last"))
                .withColumn("month", F.explode(F.sequence("cohort", "last", F.expr("INTERVAL 1 MONTH")))))
    found = F.coalesce("active_users", F.lit(0))
    return calendar.join(active, ["cohort", "month"], "left").select(
        year_month(F.col("cohort")).alias("cohort_month"), year_month(F.col("month")).alias("year_month"),
        "cohort_users", found.alias("active_users"), (found / F.col("cohort_users")).alias("retention"))


def credits_per_code_line(activity: DataFrame, credits: DataFrame, since: dt.date = CREDITS_SINCE) -> DataFrame:
    """Each person's monthly credits and overage cost beside their AI code lines and messages.

    Each feed is summed by month and person before the two meet, so no row counts twice. Only
    dates from ``since`` on, the first day of the credit feed, are compared.
    """
    def monthly(rows: DataFrame, day, *sums) -> DataFrame:
        return (rows.withColumn("day", day).where(F.col("day") >= F.lit(since))
                .withColumn("userid", bare_id("userid")).where(F.col("userid").isNotNull())
                .groupBy(year_month(F.col("day")).alias("year_month"), "userid").agg(*sums))

    spent = monthly(credits, credit_date("date"), F.sum("credits_used").cast("double").alias("credits_used"),
                    F.sum(overage_cost()).cast("double").alias("overage_cost_usd"))
    made = monthly(activity, activity_date("date"), F.sum("chat_messagessent").alias("chat_messagessent"),
                   F.sum(total_ai_lines()).alias("total_ai_codelines"))
    return spent.join(made, ["year_month", "userid"], "full_outer").select(
        "year_month", "userid", "credits_used", "overage_cost_usd", "chat_messagessent", "total_ai_codelines",
        ratio("credits_used", "total_ai_codelines").alias("credits_per_line"))


def account_share(activity: DataFrame, credits: DataFrame) -> DataFrame:
    """Each person's share of all rows and credits of a date, to spot accounts that dominate them.

    Rows without an id count in the totals of their date only.
    """
    rows = activity.select(activity_date("date").alias("report_date"), "userid",
                           F.lit(None).cast("decimal(18,6)").alias("credits_used")).unionByName(
        credits.select(credit_date("date").alias("report_date"), "userid", "credits_used"))
    people = rows.where("report_date IS NOT NULL").groupBy("report_date", bare_id("userid").alias("userid")).agg(
        F.count("*").alias("rows"), F.sum("credits_used").alias("credits_used"))
    # One row per date, so few that they can be sent to every task.
    totals = people.groupBy("report_date").agg(F.sum("rows").alias("all_rows"), F.sum("credits_used").alias("all_credits"))
    return people.where("userid IS NOT NULL").join(F.broadcast(totals), "report_date").select(
        "report_date", "userid", "rows", (F.col("rows") / F.col("all_rows")).alias("row_share"),
        F.col("credits_used").cast("double").alias("credits_used"),
        ratio("credits_used", "all_credits").alias("credit_share"))


def run_account_share(spark: SparkSession, folder: str) -> DataFrame:
    return account_share(live_activity(spark, folder), live_credits(spark, folder))


def run_active_user_trend(spark: SparkSession, folder: str) -> DataFrame:
    return active_user_trend(live_activity(spark, folder))


def run_user_retention(spark: SparkSession, folder: str) -> DataFrame:
    return user_retention(live_activity(spark, folder))


def run_credits_per_code_line(spark: SparkSession, folder: str) -> DataFrame:
    return credits_per_code_line(live_activity(spark, folder), live_credits(spark, folder))


# DuckDB statements of the same results.
BARE_ID_SQL = r"""nullif(regexp_replace(userid, '^[\s\x0B\x{85}\p{Z}"]+|[\s\x0B\x{85}\p{Z}"]+$', '', 'g'), '')"""
_ACTIVE_SQL = f"""
SELECT DISTINCT {BARE_ID_SQL} AS userid, CAST(try_strptime(date, '%m-%d-%Y') AS DATE) AS day
FROM ({LIVE_ACTIVITY_SQL}) WHERE {BARE_ID_SQL} IS NOT NULL AND try_strptime(date, '%m-%d-%Y') IS NOT NULL
"""

ACTIVE_USER_TREND_SQL = f"""
WITH active AS ({_ACTIVE_SQL}), days AS (SELECT DISTINCT day AS report_date FROM active)
SELECT report_date, count(DISTINCT userid) FILTER (day = report_date) AS daily_users,
  count(DISTINCT userid) FILTER (day > report_date - 7) AS weekly_users, count(DISTINCT userid) AS monthly_users
FROM days JOIN active ON day <= report_date AND day > report_date - 28 GROUP BY report_date
"""

USER_RETENTION_SQL = f"""
WITH active AS (SELECT DISTINCT userid, date_trunc('month', day) AS month FROM ({_ACTIVE_SQL})),
began AS (SELECT userid, min(month) AS cohort FROM active GROUP BY userid),
months AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM active)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, strftime(m.month, '%Y-%m') AS year_month,
  count(DISTINCT b.userid) AS cohort_users, count(DISTINCT a.userid) AS active_users,
  count(DISTINCT a.userid) / count(DISTINCT b.userid) AS retention
FROM began b JOIN months m ON m.month >= cohort LEFT JOIN active a ON a.userid = b.userid AND a.month = m.month
GROUP BY cohort, m.month
"""

CREDITS_PER_CODE_LINE_SQL = f"""
WITH spent AS (
  SELECT strftime(try_strptime(date, '%Y-%m-%d'), '%Y-%m') AS year_month, {BARE_ID_SQL} AS person,
    sum(credits_used)::DOUBLE AS credits_used, sum(overage_credits_used * 0.04)::DOUBLE AS overage_cost_usd
  FROM ({LIVE_CREDITS_SQL}) WHERE try_strptime(date, '%Y-%m-%d') >= DATE '2026-02-10' GROUP BY ALL),
made AS (
  SELECT strftime(try_strptime(date, '%m-%d-%Y'), '%Y-%m') AS year_month, {BARE_ID_SQL} AS person,
    sum(chat_messagessent)::BIGINT AS chat_messagessent,
    sum(chat_aicodelines + inline_aicodelines)::BIGINT AS total_ai_codelines
  FROM ({LIVE_ACTIVITY_SQL}) WHERE try_strptime(date, '%m-%d-%Y') >= DATE '2026-02-10' GROUP BY ALL)
SELECT year_month, person AS userid, credits_used, overage_cost_usd, chat_messagessent, total_ai_codelines,
  credits_used / nullif(total_ai_codelines, 0) AS credits_per_line
FROM (SELECT * FROM spent WHERE person IS NOT NULL) s
FULL JOIN (SELECT * FROM made WHERE person IS NOT NULL) m USING (year_month, person)
"""

ACCOUNT_SHARE_SQL = f"""
WITH rows AS (
  SELECT CAST(try_strptime(date, '%m-%d-%Y') AS DATE) AS report_date, {BARE_ID_SQL} AS person, NULL AS used
  FROM ({LIVE_ACTIVITY_SQL})
  UNION ALL SELECT CAST(try_strptime(date, '%Y-%m-%d') AS DATE), {BARE_ID_SQL}, credits_used FROM ({LIVE_CREDITS_SQL})),
totals AS (SELECT report_date, count(*) AS n, sum(used) AS used FROM rows GROUP BY report_date)
SELECT r.report_date, person AS userid, count(*) AS rows, count(*) / any_value(n) AS row_share,
  sum(r.used)::DOUBLE AS credits_used, sum(r.used)::DOUBLE / nullif(any_value(t.used)::DOUBLE, 0) AS credit_share
FROM rows r JOIN totals t USING (report_date) WHERE person IS NOT NULL GROUP BY r.report_date, person
"""
