"""Streaming totals and row feeds: redelivered files supersede earlier rows across restarts."""

import datetime as dt
from decimal import Decimal

from usagelens.plans import streams

SCHEMA = ("date string, userid string, client_type string, subscription_tier string, "
          "credits_used decimal(18,6), overage_cap decimal(18,6), overage_credits_used decimal(18,6), "
          "file_path string, delivered_at timestamp")
T1, T2, T3 = dt.datetime(2026, 2, 11), dt.datetime(2026, 2, 12), dt.datetime(2026, 2, 20)


def _row(date, uid, used, cap, over, path, when, tier="PRO"):
    return (date, uid, "IDE", tier, Decimal(used), Decimal(cap), Decimal(over), path, when)


def _deliver(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _run(spark, source, output, progress, start):
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
    start(stream, output, progress).awaitTermination()


def test_totals_and_rows_follow_the_latest_delivery(spark, tmp_path):
    source, progress = str(tmp_path / "in"), str(tmp_path / "progress")
    rows_progress, totals, feed = str(tmp_path / "p2"), str(tmp_path / "totals"), str(tmp_path / "rows")
    _deliver(spark, source, [_row("2026-02-10", "a", "150", "100", "50", "f1", T1),
                             _row("2026-02-10", "b", "10", "100", "0", "f2", T1)])
    _deliver(spark, source, [_row("2026-02-10", "a", "90", "100", "0", "f1", T2)])
    _run(spark, source, totals, progress, streams.start_daily_credits)
    _run(spark, source, feed, rows_progress, streams.start_over_limit_rows)
    assert [tuple(r) for r in streams.read_daily_credits(spark, totals).collect()] == [
        ("2026-02-10", 100.0, 0.0)]
    assert streams.read_over_limit_rows(spark, feed).count() == 0

    _deliver(spark, source, [_row("2026-02-11", "c", "300", "200", "100", "f3", T3, "PRO_PLUS")])
    _run(spark, source, totals, progress, streams.start_daily_credits)
    _run(spark, source, feed, rows_progress, streams.start_over_limit_rows)
    _run(spark, source, totals, progress, streams.start_daily_credits)
    got = sorted(tuple(r) for r in streams.read_daily_credits(spark, totals).collect())
    assert got == [("2026-02-10", 100.0, 0.0), ("2026-02-11", 300.0, 100.0)]
    assert [r.userid for r in streams.read_over_limit_rows(spark, feed).collect()] == ["c"]
