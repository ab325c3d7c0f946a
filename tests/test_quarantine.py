"""The quarantine holds the rows that can't be placed and no others."""

from pyspark.sql import functions as F

from usagelens.plans.files import quarantine, quarantined


def test_only_invalid_rows_are_written(spark, tmp_path):
    rows = spark.createDataFrame(
        [("2026-01-02", "u1"), ("soon", "u2"), (None, "u3"), ("2026-01-03", '" "'), ("2026-01-03", None)],
        "date string, userid string")
    path = str(tmp_path / "invalid")
    quarantine(rows, F.try_to_date("date", "yyyy-MM-dd"), path)
    found = sorted((r.userid or "", r.reason) for r in quarantined(spark, path).collect())
    assert found == [("", "bad_userid"), ('" "', "bad_userid"), ("u2", "bad_date"), ("u3", "bad_date")]
