"""The analytic views stored in the catalog, for people who query in SQL after the job has ended.

A stored view is SQL text over the registered feed tables. It holds no rows, so changes of the
tables show at once. Each statement gives what the function of the same name in ``plans.views``
gives.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens import schemas
from usagelens.plans.views import VIEW_NAMES
from usagelens.sources.catalog import quoted, register_table
from usagelens.sources.tables import ACTIVITY_ROWS, CREDIT_ROWS

# The latest version of each file; repeated rows stay. Only files that came more than once are
# looked up. They are few, so they are broadcast and the rows of the feed need no shuffle.
LIVE_ROWS = """
SELECT /*+ BROADCAST(version) */ feed.* FROM {table} feed LEFT ANTI JOIN (
  SELECT file_path AS path, max(delivered_at) AS latest FROM {table} GROUP BY file_path
  HAVING min(delivered_at) < max(delivered_at)
) version ON feed.file_path = version.path AND feed.delivered_at < version.latest
WHERE feed.file_path IS NOT NULL AND feed.delivered_at IS NOT NULL
"""

_LINES = "chat_aicodelines + inline_aicodelines"
_ACTIVITY_DAY = "try_to_date(date, 'MM-dd-yyyy')"

VIEW_STATEMENTS = {
    "user_activity_enhanced": f"""
SELECT date, userid, {", ".join(schemas.VIEW_COUNTERS)},
  CASE WHEN {_LINES} > {schemas.HEAVY_LINES} THEN 'Heavy' WHEN {_LINES} > {schemas.MEDIUM_LINES} THEN 'Medium'
    ELSE 'Light' END AS user_segment,
  try_divide(inline_acceptancecount, inline_suggestionscount) * 100 AS inline_acceptance_rate_pct,
  try_divide(chat_messagessent, chat_messagesinteracted) AS messages_per_interaction,
  {_LINES} AS total_ai_codelines,
  date_format({_ACTIVITY_DAY}, 'yyyy-MM') AS year_month, date_format({_ACTIVITY_DAY}, 'EEEE') AS day_of_week
FROM ({{activity}})""",
    "daily_summary": f"""
SELECT date, count(DISTINCT userid) AS active_users, sum(chat_messagessent) AS total_messages,
  sum(chat_aicodelines) AS total_chat_codelines, sum(inline_aicodelines) AS total_inline_codelines,
  sum({_LINES}) AS total_ai_codelines, sum(inline_acceptancecount) AS total_inline_accepted,
  sum(inline_suggestionscount) AS total_inline_suggestions, sum(testgeneration_eventcount) AS total_test_events,
  sum(codereview_findingscount) AS total_review_findings
FROM ({{activity}}) GROUP BY date ORDER BY {_ACTIVITY_DAY} DESC NULLS LAST, date NULLS LAST""",
    "top_users": f"""
SELECT userid, sum({_LINES}) AS total_ai_codelines, sum(chat_messagessent) AS total_messages,
  sum(inline_acceptancecount) AS total_inline_accepted, sum(inline_suggestionscount) AS total_inline_suggestions,
  sum(testgeneration_eventcount) AS total_test_events, count(DISTINCT date) AS active_days
FROM ({{activity}}) GROUP BY userid ORDER BY total_ai_codelines DESC NULLS LAST, userid NULLS LAST LIMIT 100""",
    "user_credits_enhanced": f"""
SELECT {", ".join(schemas.CREDIT_NAMES)},
  try_divide(double(credits_used), double(overage_cap)) * 100 AS credit_utilization_pct,
  CASE WHEN credits_used > overage_cap THEN 'Over Limit'
    WHEN try_divide(double(credits_used), double(overage_cap)) > {schemas.WARNING_SHARE} THEN 'Warning'
    ELSE 'Normal' END AS usage_status,
  try_divide(double(credits_used), double(total_messages)) AS credits_per_message,
  double(overage_credits_used * {schemas.OVERAGE_RATE_USD}) AS overage_cost_usd,
  date_format(try_to_date(date, 'yyyy-MM-dd'), 'yyyy-MM') AS year_month
FROM ({{credits}})""",
    # One row per tier and user first, which keeps an account with very many rows small.
    "tier_summary": f"""
SELECT subscription_tier, count(userid) AS user_count, double(sum(used)) AS total_credits,
  try_divide(double(sum(used)), double(sum(used_rows))) AS avg_credits, double(sum(overage)) AS total_overage,
  double(sum(overage * {schemas.OVERAGE_RATE_USD})) AS total_overage_cost_usd,
  count(CASE WHEN most_overage > 0 THEN userid END) AS users_with_overage
FROM (SELECT subscription_tier, userid, sum(credits_used) AS used, count(credits_used) AS used_rows,
    sum(overage_credits_used) AS overage, max(overage_credits_used) AS most_overage
  FROM ({{credits}}) GROUP BY subscription_tier, userid)
GROUP BY subscription_tier""",
}


def store_views(spark: SparkSession, activity_table: str, credit_table: str, database: str = "default") -> list[str]:
    """Create or replace the five views in ``database`` over two registered feed tables; name them."""
    live = {"activity": LIVE_ROWS.format(table=quoted(activity_table)),
            "credits": LIVE_ROWS.format(table=quoted(credit_table))}
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
    names = [f"{database}.{name}" for name in VIEW_NAMES]
    for name in VIEW_NAMES:
        spark.sql(f"CREATE OR REPLACE VIEW {quoted(f'{database}.{name}')} AS "
                  f"{VIEW_STATEMENTS[name].format(**live)}")
    return names


def view_columns(spark: SparkSession, views: list[str]) -> DataFrame:
    """Rows and filled rows of every column of the named views, each view read once in SQL."""
    counts = []
    for view in views:
        columns = spark.table(view).columns
        filled = ", ".join(f"count({quoted(c)}) AS {quoted(c)}" for c in columns)
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(quoted(c)).alias("filled_rows"))
                                    for c in columns])).alias("pair")
        counts.append(spark.sql(f"SELECT count(*) AS _rows, {filled} FROM {quoted(view)}")
                      .select(F.lit(view.split(".")[-1]).alias("view_name"), F.col("_rows").alias("rows"), pairs)
                      .select("view_name", "pair.column_name", "rows", "pair.filled_rows"))
    return reduce(DataFrame.unionByName, counts)


def run_catalog_views(spark: SparkSession, folder: str, database: str = "usage_analytics") -> DataFrame:
    """Register the stored feeds and define the views, then describe them from another session."""
    tables = []
    for name in (ACTIVITY_ROWS, CREDIT_ROWS):
        tables.append(f"{database}.{name}")
        register_table(spark, tables[-1], f"{folder.rstrip('/')}/{name}.parquet")
    return view_columns(spark.newSession(), store_views(spark, *tables, database))
