"""The streaming reports: daily credit totals, daily code-line totals, tier totals and
over-limit rows, each kept current as report rows arrive.

Each takes a streaming DataFrame of feed rows that carry ``file_path`` and
``delivered_at``, writes below ``output`` and keeps its progress in ``checkpoint``.
Exact distinct counts are not kept on streams; these reports need only sums and counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from usagelens.schemas import OVERAGE_RATE_USD
from usagelens.plans.views import LIVE_ACTIVITY_SQL, LIVE_CREDITS_SQL
from usagelens.streaming.live_totals import (
    Measure,
    read_row_feed,
    read_running_totals,
    start_row_feed,
    start_running_totals,
)

DAILY_CREDITS = (["date"], [Measure("credits_used", "credits_used", "double"),
                            Measure("overage_credits_used", "overage_credits_used", "double")])
DAILY_CODE_LINES = (["date"], [Measure("chat_aicodelines", "chat_aicodelines"),
                               Measure("inline_aicodelines", "inline_aicodelines"),
                               Measure("rows")])
TIER_TOTALS = (["subscription_tier"], [
    Measure("rows"),
    Measure("total_credits", "credits_used", "double"),
    Measure("total_overage", "overage_credits_used", "double"),
    Measure("total_overage_cost_usd", "overage_credits_used", "double", OVERAGE_RATE_USD),
])
OVER_LIMIT_COLUMNS = ["date", "userid", "client_type", "credits_used", "overage_cap", "file_path",
                      "delivered_at"]


def _columns(spec) -> list[str]:
    keys, measures = spec
    return [*keys, *[m.name for m in measures]]


def start_daily_credits(rows: DataFrame, output: str, checkpoint: str, **kw) -> StreamingQuery:
    return start_running_totals(rows, *DAILY_CREDITS, output, checkpoint, **kw)


def start_daily_code_lines(rows: DataFrame, output: str, checkpoint: str, **kw) -> StreamingQuery:
    return start_running_totals(rows, *DAILY_CODE_LINES, output, checkpoint, **kw)


def start_tier_totals(rows: DataFrame, output: str, checkpoint: str, **kw) -> StreamingQuery:
    return start_running_totals(rows, *TIER_TOTALS, output, checkpoint, **kw)


def start_over_limit_rows(rows: DataFrame, output: str, checkpoint: str, **kw) -> StreamingQuery:
    over = F.col("credits_used") > F.col("overage_cap")
    return start_row_feed(rows, over, OVER_LIMIT_COLUMNS, output, checkpoint, **kw)


def read_daily_credits(spark: SparkSession, output: str) -> DataFrame:
    return read_running_totals(spark, output, _columns(DAILY_CREDITS))


def read_daily_code_lines(spark: SparkSession, output: str) -> DataFrame:
    return read_running_totals(spark, output, _columns(DAILY_CODE_LINES))


def read_tier_totals(spark: SparkSession, output: str) -> DataFrame:
    return read_running_totals(spark, output, _columns(TIER_TOTALS))


def read_over_limit_rows(spark: SparkSession, output: str) -> DataFrame:
    return read_row_feed(spark, output, OVER_LIMIT_COLUMNS)


STREAMING_DAILY_CREDITS_SQL = f"""
SELECT date, CAST(sum(credits_used) AS DOUBLE) AS credits_used,
  CAST(sum(overage_credits_used) AS DOUBLE) AS overage_credits_used
FROM ({LIVE_CREDITS_SQL}) GROUP BY date
"""

STREAMING_DAILY_CODE_LINES_SQL = f"""
SELECT date, CAST(sum(chat_aicodelines) AS BIGINT) AS chat_aicodelines,
  CAST(sum(inline_aicodelines) AS BIGINT) AS inline_aicodelines, count(*) AS rows
FROM ({LIVE_ACTIVITY_SQL}) GROUP BY date
"""

STREAMING_TIER_TOTALS_SQL = f"""
SELECT subscription_tier, count(*) AS rows, CAST(sum(credits_used) AS DOUBLE) AS total_credits,
  CAST(sum(overage_credits_used) AS DOUBLE) AS total_overage,
  CAST(sum(overage_credits_used * 0.04) AS DOUBLE) AS total_overage_cost_usd
FROM ({LIVE_CREDITS_SQL}) GROUP BY subscription_tier
"""

STREAMING_OVER_LIMIT_ROWS_SQL = f"""
SELECT date, userid, client_type, credits_used, overage_cap, file_path, delivered_at
FROM ({LIVE_CREDITS_SQL}) WHERE credits_used > overage_cap
"""
