"""People, billing and chart reports on small rows made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from tests.conftest import data_folder
from usagelens.functions import bare_id
from usagelens.operators.visuals import Measure, Visual, compute_visuals
from usagelens.plans.billing import bill_corrections, closed_bills, credit_forecast, credit_outliers
from usagelens.plans.people import active_user_trend, user_retention
from usagelens.sources.tables import live_credits

CREDITS = ("date string, userid string, client_type string, subscription_tier string, credits_used decimal(18,6), "
           "overage_credits_used decimal(18,6), file_path string, delivered_at timestamp")


def _credit(date, userid, used, over="0", path="f", when=dt.datetime(2026, 2, 12)):
    return (date, userid, "IDE", "PRO", None if used is None else Decimal(used), Decimal(over), path, when)


def test_bare_ids(spark):
    ids = ['"a"', ' "a" ', '" a\t"', "A", 'a"b', ' "" ', "", None]
    rows = spark.createDataFrame([(i,) for i in ids], "userid string").select(bare_id("userid")).collect()
    assert [r[0] for r in rows] == ["a", "a", "a", "A", 'a"b', None, None, None]


def test_active_windows(spark):
    rows = [("01-01-2026", "a"), ("01-01-2026", '"a"'), ("01-03-2026", "a"), ("01-03-2026", "b"),
            ("01-10-2026", "b"), ("02-15-2026", "c"), ("bad", "d"), ("01-01-2026", None)]
    found = active_user_trend(spark.createDataFrame(rows, "date string, userid string"))
    assert sorted((str(r.report_date), r[1], r[2], r[3]) for r in found.collect()) == [
        ("2026-01-01", 1, 1, 1), ("2026-01-03", 2, 2, 2), ("2026-01-10", 1, 1, 2), ("2026-02-15", 1, 1, 1)]


def test_months_without_activity_appear(spark):
    rows = [("12-31-2025", "a"), ("02-01-2026", "a"), ("12-01-2025", "b"), ("02-02-2026", "c")]
    found = user_retention(spark.createDataFrame(rows, "date string, userid string"))
    assert sorted(map(tuple, found.collect())) == [
        ("2025-12", "2025-12", 2, 2, 1.0), ("2025-12", "2026-01", 2, 0, 0.0), ("2025-12", "2026-02", 2, 1, 0.5),
        ("2026-02", "2026-02", 1, 1, 1.0)]


def test_bills_change_after_their_close(spark):
    late, closed = dt.datetime(2026, 3, 3), dt.datetime(2026, 3, 2, 23, 59)
    rows = [_credit("2026-02-10", "a", "10", "5", "f1"), _credit("2026-02-10", "a", "7", "0", "f1", late),
            _credit("2026-02-11", "b", "3", path="f2"), _credit("2026-02-11", "b", "4", path="f2", when=closed),
            _credit("2026-02-28", "", None, "2", "f3", late), _credit("2026-03-01", "a", "1", path="f3", when=late)]
    rows = spark.createDataFrame(rows, CREDITS)
    live = rows.where("file_path = 'f3' OR (file_path = 'f1' AND credits_used = 7) OR credits_used = 4")
    found = bill_corrections(closed_bills(rows), live)
    assert sorted(map(tuple, found.collect()), key=str) == [
        ("2026-02", "a", 10.0, 7.0, 5.0, 0.0, -0.2), ("2026-02", None, 0.0, 0.0, 0.0, 2.0, 0.08)]


@pytest.mark.parametrize("days, median", [([4, 8, 100], 8.0), ([4, 8], 6.0)])
def test_medians_of_odd_and_even_numbers_of_days(spark, days, median):
    rows = [_credit(f"2026-02-1{i}", "a", str(used)) for i, used in enumerate(days)]
    rows += [_credit(None, '"a"', "81"), _credit("2026-02-20", "a", "0"), _credit("2026-02-21", "b", "0")]
    found = credit_outliers(spark.createDataFrame(rows, CREDITS)).collect()
    assert {(r.credits_used, r.median_daily_credits) for r in found} == {
        (Decimal(used), median) for used in [*days, 81] if used > 10 * median}


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_the_flat_average_and_sees_no_later_row(spark, size):
    credits = live_credits(spark, data_folder(size))
    found = credit_forecast(credits).orderBy("report_date").toPandas()
    assert len(found) == 14 and str(found.report_date[0]) == "2026-03-18"
    early = credits.where("date <= '2026-03-17'")
    assert list(credit_forecast(early).orderBy("report_date").toPandas().forecast_credits) == pytest.approx(
        list(found.forecast_credits))
    flat = early.where("date > '2026-02-17'").agg({"credits_used": "sum"}).first()[0] / 28
    assert (found.forecast_credits - found.actual_credits).abs().mean() < (float(flat) - found.actual_credits).abs().mean()


def test_forecast_without_rows_is_zero(spark):
    found = credit_forecast(spark.createDataFrame([], CREDITS)).collect()
    assert len(found) == 14 and {r.forecast_credits for r in found} == {0.0}


def test_visuals_of_any_kind(spark):
    data = spark.createDataFrame([("x", 1, "u"), ("x", None, "v"), (None, 5, "u"), ("y", None, None)],
                                 "g string, n int, userid string")
    visuals = [Visual("all", (), (Measure("average", "n"), Measure("distinct", "userid"))),
               Visual("by_g", ("g",), (Measure("max", "n"), Measure("distinct", "userid")), limit=2),
               Visual("by_two", ("userid", "g"), (Measure("sum", "n"),))]
    found = {(r.visual, tuple(r.group_values), r.column_name, r.aggregate): r.value
             for r in compute_visuals(data, visuals).collect()}
    assert found == {
        ("all", (), "n", "average"): 3.0, ("all", (), "userid", "distinct"): 2.0,
        ("by_g", (None,), "n", "max"): 5.0, ("by_g", (None,), "userid", "distinct"): 1.0,
        ("by_g", ("x",), "n", "max"): 1.0, ("by_g", ("x",), "userid", "distinct"): 2.0,
        ("by_two", ("u", "x"), "n", "sum"): 1.0, ("by_two", ("v", "x"), "n", "sum"): None,
        ("by_two", ("u", None), "n", "sum"): 5.0, ("by_two", (None, "y"), "n", "sum"): None}
    empty = compute_visuals(data.limit(0), visuals).collect()
    assert {(r.visual, r.aggregate, r.value) for r in empty} == {("all", "average", None), ("all", "distinct", 0.0)}
    with pytest.raises(ValueError):
        compute_visuals(data, [Visual("bad", (), (Measure("median", "n"),))])
