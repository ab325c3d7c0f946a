"""The sixteen dashboard visuals on three sheets, and the whole dashboard in long form.

Visuals read the datasets' rows. Headlines and per-date or per-tier charts need no
names, so they skip the name join (the mapping has one row per id, so the join never
changes row counts or sums). Charts grouped by name first reduce the rows to one per
id, join the names to that much smaller result, then merge namesakes; a hot id
therefore never forms a skewed join partition.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.functions import activity_date, credit_date, exact_avg, money_sum
from usagelens.operators.joins import with_usernames
from usagelens.operators.measures import kpi, long_form, top_k, trend
from usagelens.plans.views import LIVE_ACTIVITY_SQL, LIVE_CREDITS_SQL
from usagelens.session import scratch_folder
from usagelens.sources.tables import live_activity, live_credits, saved_mapping

TOP_NAMES = 10


# Overview sheet, over the credit rows.

def kpi_active_users(credits: DataFrame) -> DataFrame:
    return kpi(credits, F.count_distinct("userid").alias("active_users"))


def kpi_credits(credits: DataFrame) -> DataFrame:
    return kpi(credits, money_sum("credits_used").alias("total_credits"))


def kpi_overage(credits: DataFrame) -> DataFrame:
    return kpi(credits, money_sum("overage_credits_used").alias("total_overage"))


def kpi_messages(credits: DataFrame) -> DataFrame:
    return kpi(credits, F.sum("total_messages").alias("total_messages"))


def daily_credits(credits: DataFrame) -> DataFrame:
    return trend(credits, "date", [money_sum("credits_used").alias("credits_used"),
                                   money_sum("overage_credits_used").alias("overage_credits_used")],
                 credit_date("date"))


def top_credit_users(credits: DataFrame, mapping: DataFrame, n: int = TOP_NAMES) -> DataFrame:
    per_id = credits.groupBy("userid").agg(F.sum("credits_used").alias("credits_used"))
    per_name = (with_usernames(per_id, mapping).groupBy("username")
                .agg(money_sum("credits_used").alias("credits_used")))
    return top_k(per_name, "credits_used", "username", n)


def users_per_tier(credits: DataFrame) -> DataFrame:
    return credits.groupBy("subscription_tier").agg(F.count_distinct("userid").alias("users"))


# Behaviour sheet, over the activity rows.

def kpi_chat_lines(activity: DataFrame) -> DataFrame:
    return kpi(activity, F.sum("chat_aicodelines").alias("chat_aicodelines"))


def kpi_inline_lines(activity: DataFrame) -> DataFrame:
    return kpi(activity, F.sum("inline_aicodelines").alias("inline_aicodelines"))


def kpi_chat_messages(activity: DataFrame) -> DataFrame:
    return kpi(activity, F.sum("chat_messagessent").alias("chat_messagessent"))


def daily_code_lines(activity: DataFrame) -> DataFrame:
    return trend(activity, "date", [F.sum("chat_aicodelines").alias("chat_aicodelines"),
                                    F.sum("inline_aicodelines").alias("inline_aicodelines")],
                 activity_date("date"))


def daily_inline_acceptance(activity: DataFrame) -> DataFrame:
    return trend(activity, "date",
                 [F.sum("inline_acceptancecount").alias("inline_acceptancecount"),
                  F.sum("inline_suggestionscount").alias("inline_suggestionscount")],
                 activity_date("date"))


def top_code_users(activity: DataFrame, mapping: DataFrame, n: int = TOP_NAMES) -> DataFrame:
    per_id = activity.groupBy("userid").agg(
        F.sum("chat_aicodelines").alias("chat_aicodelines"),
        F.sum("inline_aicodelines").alias("inline_aicodelines"))
    per_name = with_usernames(per_id, mapping).groupBy("username").agg(
        F.sum("chat_aicodelines").alias("chat_aicodelines"),
        F.sum("inline_aicodelines").alias("inline_aicodelines"))
    return top_k(per_name, "chat_aicodelines", "username", n)


# Cost sheet, over the credit rows.

def daily_overage(credits: DataFrame) -> DataFrame:
    return trend(credits, "date", [money_sum("overage_credits_used").alias("overage_credits_used")],
                 credit_date("date"))


def tier_average_credits(credits: DataFrame) -> DataFrame:
    return credits.groupBy("subscription_tier").agg(
        exact_avg("credits_used").alias("avg_credits_used"),
        exact_avg("overage_cap").alias("avg_overage_cap"))


def credit_detail(credits: DataFrame, mapping: DataFrame) -> DataFrame:
    keys = ["subscription_tier", "client_type"]
    per_id = credits.groupBy("userid", *keys).agg(
        F.sum("credits_used").alias("credits_used"),
        F.sum("overage_credits_used").alias("overage_credits_used"),
        F.max("overage_cap").alias("max_overage_cap"),
        F.sum("total_messages").alias("total_messages"))
    return with_usernames(per_id, mapping).groupBy("username", *keys).agg(
        money_sum("credits_used").alias("credits_used"),
        money_sum("overage_credits_used").alias("overage_credits_used"),
        F.max("max_overage_cap").alias("max_overage_cap"),
        F.sum("total_messages").alias("total_messages"))


@dataclass(frozen=True)
class Visual:
    sheet: str
    name: str
    build: Callable[[DataFrame, DataFrame, DataFrame], DataFrame]
    groups: tuple[str, ...]
    measures: tuple[str, ...]


# The dashboard, sheet by sheet; `build` takes (activity, credits, mapping).
VISUALS = [
    Visual("overview", "kpi_active_users", lambda a, c, m: kpi_active_users(c), (), ("active_users",)),
    Visual("overview", "kpi_credits", lambda a, c, m: kpi_credits(c), (), ("total_credits",)),
    Visual("overview", "kpi_overage", lambda a, c, m: kpi_overage(c), (), ("total_overage",)),
    Visual("overview", "kpi_messages", lambda a, c, m: kpi_messages(c), (), ("total_messages",)),
    Visual("overview", "daily_credits", lambda a, c, m: daily_credits(c), ("date",),
           ("credits_used", "overage_credits_used")),
    Visual("overview", "top_credit_users", lambda a, c, m: top_credit_users(c, m), ("username",),
           ("credits_used",)),
    Visual("overview", "users_per_tier", lambda a, c, m: users_per_tier(c), ("subscription_tier",),
           ("users",)),
    Visual("behaviour", "kpi_chat_lines", lambda a, c, m: kpi_chat_lines(a), (), ("chat_aicodelines",)),
    Visual("behaviour", "kpi_inline_lines", lambda a, c, m: kpi_inline_lines(a), (),
           ("inline_aicodelines",)),
    Visual("behaviour", "kpi_chat_messages", lambda a, c, m: kpi_chat_messages(a), (),
           ("chat_messagessent",)),
    Visual("behaviour", "daily_code_lines", lambda a, c, m: daily_code_lines(a), ("date",),
           ("chat_aicodelines", "inline_aicodelines")),
    Visual("behaviour", "daily_inline_acceptance", lambda a, c, m: daily_inline_acceptance(a),
           ("date",), ("inline_acceptancecount", "inline_suggestionscount")),
    Visual("behaviour", "top_code_users", lambda a, c, m: top_code_users(a, m), ("username",),
           ("chat_aicodelines", "inline_aicodelines")),
    Visual("cost", "daily_overage", lambda a, c, m: daily_overage(c), ("date",),
           ("overage_credits_used",)),
    Visual("cost", "tier_average_credits", lambda a, c, m: tier_average_credits(c),
           ("subscription_tier",), ("avg_credits_used", "avg_overage_cap")),
    Visual("cost", "credit_detail", lambda a, c, m: credit_detail(c, m),
           ("username", "subscription_tier", "client_type"),
           ("credits_used", "overage_credits_used", "max_overage_cap", "total_messages")),
]


def _stored_rollup(feed: DataFrame, name: str, keys: list[str], sums: list[str],
                   *others: Column) -> DataFrame:
    """Sums per key under the names of their columns, written once and read back."""
    folder = scratch_folder(feed.sparkSession, name)
    feed.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums], *others).write.parquet(folder)
    return feed.sparkSession.read.parquet(folder)


def dashboard(activity: DataFrame, credits: DataFrame, mapping: DataFrame) -> DataFrame:
    """Every visual in long form: ``(sheet, visual, group_values, measure, value)``.

    Sums, maxima and distinct users are the same over a rollup as over its rows, so each feed is
    read once for them. Only averages per row read the credit rows themselves.
    """
    daily_activity = _stored_rollup(
        activity, "activity-rollup", ["date", "userid"],
        ["chat_aicodelines", "inline_aicodelines", "chat_messagessent", "inline_acceptancecount",
         "inline_suggestionscount"])
    credit_rollup = _stored_rollup(
        credits, "credit-rollup", ["date", "userid", "subscription_tier", "client_type"],
        ["credits_used", "overage_credits_used", "total_messages"],
        F.max("overage_cap").alias("overage_cap"))
    parts = [long_form(v.build(daily_activity, credits if v.name == "tier_average_credits" else
                               credit_rollup, mapping), v.sheet, v.name, v.groups, v.measures)
             for v in VISUALS]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def save_dashboard(board: DataFrame, folder: str) -> None:
    """Write the long-form rows below ``folder``, one subfolder per sheet, replacing earlier ones."""
    board.write.mode("overwrite").partitionBy("sheet").parquet(folder)


def read_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(folder).select("sheet", "visual", "group_values", "measure", "value")


def _credit_sql(body: str) -> str:
    return f"WITH live AS ({LIVE_CREDITS_SQL})\n{body}"


def _activity_sql(body: str) -> str:
    return f"WITH live AS ({LIVE_ACTIVITY_SQL})\n{body}"


KPI_ACTIVE_USERS_SQL = _credit_sql("SELECT count(DISTINCT userid) AS active_users FROM live")
KPI_CREDITS_SQL = _credit_sql("SELECT CAST(sum(credits_used) AS DOUBLE) AS total_credits FROM live")
KPI_OVERAGE_SQL = _credit_sql(
    "SELECT CAST(sum(overage_credits_used) AS DOUBLE) AS total_overage FROM live")
KPI_MESSAGES_SQL = _credit_sql(
    "SELECT CAST(sum(total_messages) AS BIGINT) AS total_messages FROM live")
DAILY_CREDITS_SQL = _credit_sql(
    "SELECT date, CAST(sum(credits_used) AS DOUBLE) AS credits_used, "
    "CAST(sum(overage_credits_used) AS DOUBLE) AS overage_credits_used FROM live GROUP BY date")
TOP_CREDIT_USERS_SQL = _credit_sql(
    "SELECT m.username, CAST(sum(l.credits_used) AS DOUBLE) AS credits_used "
    "FROM live l LEFT JOIN saved_mapping m ON l.userid = m.userid GROUP BY m.username "
    "ORDER BY credits_used DESC NULLS LAST, m.username ASC NULLS LAST LIMIT 10")
USERS_PER_TIER_SQL = _credit_sql(
    "SELECT subscription_tier, count(DISTINCT userid) AS users FROM live GROUP BY subscription_tier")
KPI_CHAT_LINES_SQL = _activity_sql(
    "SELECT CAST(sum(chat_aicodelines) AS BIGINT) AS chat_aicodelines FROM live")
KPI_INLINE_LINES_SQL = _activity_sql(
    "SELECT CAST(sum(inline_aicodelines) AS BIGINT) AS inline_aicodelines FROM live")
KPI_CHAT_MESSAGES_SQL = _activity_sql(
    "SELECT CAST(sum(chat_messagessent) AS BIGINT) AS chat_messagessent FROM live")
DAILY_CODE_LINES_SQL = _activity_sql(
    "SELECT date, CAST(sum(chat_aicodelines) AS BIGINT) AS chat_aicodelines, "
    "CAST(sum(inline_aicodelines) AS BIGINT) AS inline_aicodelines FROM live GROUP BY date")
DAILY_INLINE_ACCEPTANCE_SQL = _activity_sql(
    "SELECT date, CAST(sum(inline_acceptancecount) AS BIGINT) AS inline_acceptancecount, "
    "CAST(sum(inline_suggestionscount) AS BIGINT) AS inline_suggestionscount "
    "FROM live GROUP BY date")
TOP_CODE_USERS_SQL = _activity_sql(
    "SELECT m.username, CAST(sum(l.chat_aicodelines) AS BIGINT) AS chat_aicodelines, "
    "CAST(sum(l.inline_aicodelines) AS BIGINT) AS inline_aicodelines "
    "FROM live l LEFT JOIN saved_mapping m ON l.userid = m.userid GROUP BY m.username "
    "ORDER BY chat_aicodelines DESC NULLS LAST, m.username ASC NULLS LAST LIMIT 10")
DAILY_OVERAGE_SQL = _credit_sql(
    "SELECT date, CAST(sum(overage_credits_used) AS DOUBLE) AS overage_credits_used "
    "FROM live GROUP BY date")
TIER_AVERAGE_CREDITS_SQL = _credit_sql(
    "SELECT subscription_tier, "
    "CAST(sum(credits_used) AS DOUBLE) / NULLIF(count(credits_used), 0) AS avg_credits_used, "
    "CAST(sum(overage_cap) AS DOUBLE) / NULLIF(count(overage_cap), 0) AS avg_overage_cap "
    "FROM live GROUP BY subscription_tier")
CREDIT_DETAIL_SQL = _credit_sql(
    "SELECT m.username, l.subscription_tier, l.client_type, "
    "CAST(sum(l.credits_used) AS DOUBLE) AS credits_used, "
    "CAST(sum(l.overage_credits_used) AS DOUBLE) AS overage_credits_used, "
    "max(l.overage_cap) AS max_overage_cap, CAST(sum(l.total_messages) AS BIGINT) AS total_messages "
    "FROM live l LEFT JOIN saved_mapping m ON l.userid = m.userid "
    "GROUP BY m.username, l.subscription_tier, l.client_type")


def _credit_runner(visual):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return visual(live_credits(spark, folder))
    return run


def _activity_runner(visual):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return visual(live_activity(spark, folder))
    return run


run_kpi_active_users = _credit_runner(kpi_active_users)
run_kpi_credits = _credit_runner(kpi_credits)
run_kpi_overage = _credit_runner(kpi_overage)
run_kpi_messages = _credit_runner(kpi_messages)
run_daily_credits = _credit_runner(daily_credits)
run_users_per_tier = _credit_runner(users_per_tier)
run_daily_overage = _credit_runner(daily_overage)
run_tier_average_credits = _credit_runner(tier_average_credits)
run_kpi_chat_lines = _activity_runner(kpi_chat_lines)
run_kpi_inline_lines = _activity_runner(kpi_inline_lines)
run_kpi_chat_messages = _activity_runner(kpi_chat_messages)
run_daily_code_lines = _activity_runner(daily_code_lines)
run_daily_inline_acceptance = _activity_runner(daily_inline_acceptance)


def run_top_credit_users(spark: SparkSession, folder: str) -> DataFrame:
    return top_credit_users(live_credits(spark, folder), saved_mapping(spark, folder))


def run_top_code_users(spark: SparkSession, folder: str) -> DataFrame:
    return top_code_users(live_activity(spark, folder), saved_mapping(spark, folder))


def run_credit_detail(spark: SparkSession, folder: str) -> DataFrame:
    return credit_detail(live_credits(spark, folder), saved_mapping(spark, folder))


def run_dashboard(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Build all visuals, save them per sheet below ``output`` (a new folder by default), read back."""
    output = output or scratch_folder(spark, "dashboard")
    board = dashboard(live_activity(spark, folder), live_credits(spark, folder),
                      saved_mapping(spark, folder))
    save_dashboard(board, output)
    return read_dashboard(spark, output)


VISUAL_SQL = {
    "kpi_active_users": KPI_ACTIVE_USERS_SQL, "kpi_credits": KPI_CREDITS_SQL,
    "kpi_overage": KPI_OVERAGE_SQL, "kpi_messages": KPI_MESSAGES_SQL,
    "daily_credits": DAILY_CREDITS_SQL, "top_credit_users": TOP_CREDIT_USERS_SQL,
    "users_per_tier": USERS_PER_TIER_SQL, "kpi_chat_lines": KPI_CHAT_LINES_SQL,
    "kpi_inline_lines": KPI_INLINE_LINES_SQL, "kpi_chat_messages": KPI_CHAT_MESSAGES_SQL,
    "daily_code_lines": DAILY_CODE_LINES_SQL, "daily_inline_acceptance": DAILY_INLINE_ACCEPTANCE_SQL,
    "top_code_users": TOP_CODE_USERS_SQL, "daily_overage": DAILY_OVERAGE_SQL,
    "tier_average_credits": TIER_AVERAGE_CREDITS_SQL, "credit_detail": CREDIT_DETAIL_SQL,
}


def _long_form_sql(visual: Visual) -> str:
    groups = "[" + ", ".join(f"CAST({g} AS VARCHAR)" for g in visual.groups) + "]::VARCHAR[]"
    return " UNION ALL ".join(
        f"SELECT '{visual.sheet}' AS sheet, '{visual.name}' AS visual, {groups} AS group_values, "
        f"'{m}' AS measure, CAST({m} AS DOUBLE) AS value FROM ({VISUAL_SQL[visual.name]}) v"
        for m in visual.measures)


DASHBOARD_SQL = "\nUNION ALL\n".join(_long_form_sql(v) for v in VISUALS)
