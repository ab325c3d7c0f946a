"""Column drift on a few rows worked out by hand."""

from usagelens import schemas
from usagelens.plans.drift import column_drift


def test_shift_between_weeks(spark):
    # Made-up credit rows: equal weeks first, then a week of far larger values, then one after a gap.
    days = [("2026-02-09", [1, 2]), ("2026-02-16", [2, 1]), ("2026-02-23", [100, 2, None]), ("2026-03-09", [1])]
    credits = spark.createDataFrame(
        [(day, value, None, None, None, None) for day, values in days for value in values],
        "date string, total_messages long, chat_conversations long, credits_used decimal(18,6), "
        "overage_cap decimal(18,6), overage_credits_used decimal(18,6)")
    activity = spark.createDataFrame(
        [], "date string, " + ", ".join(f"{name} long" for name in schemas.ACTIVITY_COUNTERS))
    found = {str(r.week_start): r for r in column_drift(activity, credits).collect()
             if r.column_name == "total_messages"}
    assert [found[day].rows for day, _ in days] == [2, 2, 3, 1]
    assert [found[day].shift for day, _ in days] == [None, 0.0, 0.5, None]
    assert abs(found["2026-02-23"].null_share - 1 / 3) < 1e-12
