"""CSV feeds: drifting headers, quoting, late and replaced files, reloads and incremental runs."""

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from usagelens.schemas import ACTIVITY_FEED, CREDIT_FEED
from usagelens.streaming.ingest import ingest_feed, ingest_new_files, read_feed_table, reload_days

OLD = "date,userid,chat_aicodelines,inline_aicodelines"
NEW = "UserId,Date,InlineAICodeLines,ChatAICodeLines,TransformationEventcount"


def _put(root, rel, lines, when=None, crlf=False):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write(("\r\n" if crlf else "\n").join(lines) + "\n")
    if when is not None:
        stamp = when.replace(tzinfo=dt.timezone.utc).timestamp()
        os.utime(path, (stamp, stamp))
    return path


def _activity_files(root):
    # Made-up report files; ids carry the quotes and spaces real exports show.
    _put(root, "by_user_analytic/us-east-1/2026/01/14/00/IDE_activity_20260114_000-00.csv",
         [OLD, '01-14-2026,"""u1""",5,', "01-14-2026, u2 ,7,3"], crlf=True)
    _put(root, "by_user_analytic/us-east-1/2026/02/02/00/CLI_activity_20260202_000-00.csv",
         [NEW, "u1,02-02-2026,4,10,1", "u3,2026-02-02,,2,"])
    _put(root, "by_user_analytic/eu-central-1/2026/02/09/00/IDE_activity_20260202_000-late.csv",
         [OLD, "02-02-2026,u4,1,1"])
    _put(root, "by_user_analytic/eu-central-1/2026/02/10/00/IDE_activity_20260210_000-00.csv", [OLD])
    _put(root, "user_report/us-east-1/2026/02/10/00/IDE_credits_20260210_000-00.csv",
         ["Date,Userid,CreditsUsed,OverageCap", '2026-02-10,u1,"1,5",100'])


def _key(r):
    return (r.userid, r.date, r.chat_aicodelines, r.inline_aicodelines)


def test_reload_replaces_only_the_chosen_folder(spark, tmp_path):
    root, table = str(tmp_path / "root"), str(tmp_path / "table")
    _activity_files(root)
    ingest_feed(spark, ACTIVITY_FEED, [root], table, "reload_test")
    _put(root, "by_user_analytic/us-east-1/2026/02/02/00/CLI_activity_20260202_000-00.csv",
         [NEW, "u9,02-03-2026,1,1,0"])
    reload_days(spark, ACTIVITY_FEED, [root], table, "reload_test", [dt.date(2026, 2, 2)])
    again = read_feed_table(spark, table, ACTIVITY_FEED)
    assert sorted(r.userid for r in again.collect()) == sorted(['"u1"', " u2 ", "u4", "u9"])
    reload_days(spark, ACTIVITY_FEED, [root], table, "reload_test", [dt.date(2026, 2, 2)])
    assert read_feed_table(spark, table, ACTIVITY_FEED).count() == 4
    assert spark.table("reload_test").where(F.col("report_date") == "2026-02-02").count() == 1


def test_incremental_runs_end_like_a_full_ingest(spark, tmp_path):
    root, table, progress = str(tmp_path / "root"), str(tmp_path / "table"), str(tmp_path / "progress")
    os.makedirs(root)
    assert ingest_new_files(spark, ACTIVITY_FEED, [root], table, "incr_test", progress) == []
    _activity_files(root)
    first = ingest_new_files(spark, ACTIVITY_FEED, [root], table, "incr_test", progress)
    assert len(first) == 4
    assert ingest_new_files(spark, ACTIVITY_FEED, [root], table, "incr_test", progress) == []
    _put(root, "by_user_analytic/us-east-1/2026/01/20/00/IDE_activity_20260120_000-00.csv",
         [OLD, "01-20-2026,u5,2,2"], when=dt.datetime(2020, 1, 1))
    _put(root, "by_user_analytic/us-east-1/2026/01/14/00/IDE_activity_20260114_000-00.csv",
         [OLD, "01-14-2026,u6,8,8"])
    days = ingest_new_files(spark, ACTIVITY_FEED, [root], table, "incr_test", progress)
    assert days == [dt.date(2026, 1, 14), dt.date(2026, 1, 20)]
    full = str(tmp_path / "full")
    ingest_feed(spark, ACTIVITY_FEED, [root], full, "incr_full")
    got = sorted(map(_key, read_feed_table(spark, table, ACTIVITY_FEED).collect()))
    want = sorted(map(_key, read_feed_table(spark, full, ACTIVITY_FEED).collect()))
    assert got == want and len(got) == 5


def test_unreachable_root_leaves_the_table_as_it_was(spark, tmp_path):
    root, table, progress = str(tmp_path / "root"), str(tmp_path / "table"), str(tmp_path / "progress")
    _activity_files(root)
    ingest_new_files(spark, ACTIVITY_FEED, [root], table, "away_test", progress)
    before = read_feed_table(spark, table, ACTIVITY_FEED).count()
    roots = [root, str(tmp_path / "absent")]
    with pytest.raises(AnalysisException):
        ingest_new_files(spark, ACTIVITY_FEED, roots, table, "away_test", progress)
    with pytest.raises(AnalysisException):
        ingest_feed(spark, ACTIVITY_FEED, roots, table, "away_test")
    with pytest.raises(AnalysisException):
        reload_days(spark, ACTIVITY_FEED, roots, table, "away_test", [dt.date(2026, 1, 14)])
    assert before and read_feed_table(spark, table, ACTIVITY_FEED).count() == before


def test_run_stopped_before_commit_is_redone_without_repeats(spark, tmp_path):
    root, table, progress = str(tmp_path / "root"), str(tmp_path / "table"), str(tmp_path / "progress")
    _activity_files(root)
    ingest_new_files(spark, ACTIVITY_FEED, [root], table, "stop_test", progress)
    _put(root, "by_user_analytic/us-east-1/2026/01/21/00/CLI_activity_20260121_000-00.csv",
         [OLD, "01-21-2026,u7,3,3", "01-21-2026,u7,3,3"])
    # A run that wrote the new day but stopped before recording its progress.
    reload_days(spark, ACTIVITY_FEED, [root], table, "stop_test", [dt.date(2026, 1, 21)])
    assert ingest_new_files(spark, ACTIVITY_FEED, [root], table, "stop_test", progress) == [
        dt.date(2026, 1, 21)]
    rows = read_feed_table(spark, table, ACTIVITY_FEED)
    assert rows.where(F.col("userid") == "u7").count() == 2
    assert rows.count() == 7


def test_reload_of_empty_days_before_any_table_is_a_no_op(spark, tmp_path):
    root, table = str(tmp_path / "root"), str(tmp_path / "table")
    os.makedirs(root)
    reload_days(spark, ACTIVITY_FEED, [root], table, "empty_reload", [dt.date(2026, 1, 1)])
    assert not spark.catalog.tableExists("empty_reload")
    assert not os.path.exists(table)
