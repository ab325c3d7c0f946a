"""Seats, tiers, caps and feed gaps on a few rows worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from usagelens.plans import people, seats

ACTIVITY = "date string, userid string, chat_messagessent long, chat_aicodelines long, inline_aicodelines long, file_path string"
CREDITS = ("date string, userid string, subscription_tier string, credits_used decimal(18,6), "
           "overage_credits_used decimal(18,6), total_messages long, file_path string")


@pytest.fixture(scope="module")
def feeds(spark):
    # Made-up report rows: one id in two written forms, an unreadable date and a missing id.
    activity = [("02-10-2026", '"ann"', 1, 5, None, "x/IDE_a.csv"), ("03-20-2026", " ann ", 2, 5, 1, "x/IDE_a.csv"),
                ("02-12-2026", "bob", None, 1, 1, "x/CLI_a.csv"), ("2026-03-30", "bob", 9, 9, 9, "x/CLI_a.csv"),
                ("02-12-2026", None, 9, 9, 9, "x/CLI_a.csv")]
    credits = [("2026-02-10", "ann", "PRO", Decimal(3), Decimal(60), 4, "y/IDE_c.csv"),
               ("2026-03-01", "ann", "PRO_PLUS", Decimal(1), None, 4, "y/IDE_c.csv"),
               ("2026-02-11", "bob", "PRO", None, Decimal(10), 4, "y/CLI_c.csv")]
    return spark.createDataFrame(activity, ACTIVITY), spark.createDataFrame(credits, CREDITS)


def rows(df):
    return sorted((tuple(row) for row in df.collect()), key=str)


def test_idle_seats(spark, feeds):
    directory = spark.createDataFrame([("ann", "Ann", "a"), ("bob", "", "bobby")],
                                      "userid string, display_name string, user_name string")
    day = F.lit("2026-03-31").cast("date")
    assert rows(seats.idle_seats(*feeds, directory, day)) == [("bob", "bobby", "PRO", dt.date(2026, 2, 12), 47)]
    assert rows(seats.idle_seats(*feeds, directory, day, idle_days=47)) == []


def test_activity_takes_the_tier_of_its_day(feeds):
    assert rows(seats.activity_by_tier(*feeds)) == [
        ("2026-02", "PRO", 2, 2, 1, 2), ("2026-03", "PRO_PLUS", 1, 1, 2, 6)]


def test_cap_scenarios(feeds):
    found = rows(seats.cap_scenarios(feeds[1], caps=(0, 50)))
    assert found == [("2026-02", 0, 2, 2, 0.0, 2.8), ("2026-02", 50, 2, 1, 2.4, 0.4),
                     ("2026-03", 0, 1, 0, 0.0, 0.0), ("2026-03", 50, 1, 0, 0.0, 0.0)]


def test_feed_gaps(spark, feeds):
    assert rows(seats.feed_reconciliation(*feeds)) == [
        (dt.date(2026, 2, 11), "CLI", "bob", "by_user_analytic", 1, 4),
        (dt.date(2026, 2, 12), "CLI", "bob", "user_report", 1, None),
        (dt.date(2026, 3, 1), "IDE", "ann", "by_user_analytic", 1, 4),
        (dt.date(2026, 3, 20), "IDE", "ann", "user_report", 1, 2)]
    directory = spark.createDataFrame([("ann",), ("eve",)], "userid string")
    assert rows(seats.directory_gaps(*feeds, directory)) == [
        ("bob", "not_in_directory", 2, 1), ("eve", "never_seen", 0, 0)]


def test_account_share_counts_rows_without_id_in_totals_only(feeds):
    found = {(str(row.report_date), row.userid): row for row in people.account_share(*feeds).collect()}
    assert found["2026-02-12", "bob"].row_share == 0.5
    assert (found["2026-02-10", "ann"].rows, found["2026-02-10", "ann"].credit_share) == (2, 1.0)
    assert found["2026-02-11", "bob"].credit_share is None
