"""A stored table takes up columns that no one declared."""

import datetime as dt
import os

from usagelens.schemas import ACTIVITY_FEED
from usagelens.streaming.ingest import ingest_feed, ingest_new_files, reload_days

FOLDER = "by_user_analytic/us-east-1/2026/01/14/00"


def _put(root, name, *lines, folder=FOLDER):
    os.makedirs(f"{root}/{folder}", exist_ok=True)
    with open(f"{root}/{folder}/{name}", "w", encoding="utf-8") as out:
        out.write("\n".join(lines) + "\n")


def _rows(spark, table, *columns):
    return sorted(tuple(row) for row in spark.table(table).select("userid", *columns).collect())


def test_undeclared_columns_are_stored_as_text(spark, tmp_path):
    # Made-up report files: new columns, one named twice, one without a name, one named like a
    # column that the table fills itself.
    root, table = str(tmp_path / "root"), str(tmp_path / "table")
    _put(root, "IDE_activity_1.csv", "New_Count,date,userid,tag,Tag,,Region", '7,01-14-2026,u1,"a,b",c,d,e')
    _put(root, "IDE_activity_2.csv", "date,userid,NewCount", "01-14-2026,u2,", "01-14-2026,u3,x")
    _put(root, "IDE_activity_3.csv", "date,userid", "01-14-2026,u4")
    rows = ingest_feed(spark, ACTIVITY_FEED, [root], table, "undeclared_test")
    assert "new_count" not in rows.columns and rows.count() == 4
    assert _rows(spark, "undeclared_test", "new_count", "tag", "tag_repeat_5", "column_6",
                 "reported_region", "region") == [
        ("u1", "7", "a,b", "c", "d", "e", "us-east-1"), ("u2", *[None] * 5, "us-east-1"),
        ("u3", "x", *[None] * 4, "us-east-1"), ("u4", *[None] * 5, "us-east-1")]
    _put(root, "IDE_activity_3.csv", "date,userid,later", "01-14-2026,u4,1")
    reload_days(spark, ACTIVITY_FEED, [root], table, "undeclared_test", [dt.date(2026, 1, 14)])
    assert _rows(spark, "undeclared_test", "later", "new_count") == [
        ("u1", None, "7"), ("u2", None, None), ("u3", None, "x"), ("u4", "1", None)]


def test_a_column_once_stored_stays(spark, tmp_path):
    root, place = str(tmp_path / "root"), (str(tmp_path / "table"), "gained_test", str(tmp_path / "progress"))
    _put(root, "IDE_activity_1.csv", "date,userid,new_count", "01-14-2026,u1,5")
    ingest_new_files(spark, ACTIVITY_FEED, [root], *place)
    _put(root, "IDE_activity_2.csv", "date,userid", "01-15-2026,u2", folder=FOLDER.replace("14", "15"))
    _put(root, "IDE_activity_3.csv", "date,userid,NEWCOUNT", "01-16-2026,u3,6", folder=FOLDER.replace("14", "16"))
    assert ingest_new_files(spark, ACTIVITY_FEED, [root], *place) == [dt.date(2026, 1, 15), dt.date(2026, 1, 16)]
    assert _rows(spark, "gained_test", "new_count") == [("u1", "5"), ("u2", None), ("u3", "6")]
    assert "newcount" not in spark.table("gained_test").columns
