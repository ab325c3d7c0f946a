"""Live file versions, name joins and the mapping, on small hand-made rows."""

import datetime as dt
from usagelens.operators.versions import live_rows

T1, T2 = dt.datetime(2026, 1, 2, 3), dt.datetime(2026, 1, 5, 3)


def test_live_rows_keep_latest_version_and_repeats(spark):
    rows = spark.createDataFrame([
        ("f1", T1, "old"), ("f1", T2, "new"), ("f1", T2, "new"), ("f2", T1, "only"),
    ], "file_path string, delivered_at timestamp, v string")
    assert sorted(r.v for r in live_rows(rows).collect()) == ["new", "new", "only"]


# Made-up ids and names for the test.
FEED_IDS = ["a", '"a"', '" c "', "d", '"e"', ' "b" ', '""', "", None]
DIRECTORY = [("a", "Ada", "ada1"), ("c", "", "cy"), ("d", "", ""), ("b", "Bo", "bo1")]
