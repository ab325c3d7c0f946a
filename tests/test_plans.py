"""Plan shape: built-in expressions only, pruned scans, broadcast of checked sides, top-k."""

import pytest
from usagelens.plans import files

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_repeated_lines_meet_before_they_are_counted(spark):
    # Counting lines where they are read would hold a whole input split in memory.
    rows = spark.createDataFrame([("a", None, 1), ("a", None, 1), ("b", "x", 2)],
                                 "file_path string, userid string, chat_aicodelines long")
    found = files.repeated_rows(rows, rows.drop("chat_aicodelines"))
    steps = [line for line in _plan(found).splitlines() if "Aggregate" in line or "Exchange" in line]
    assert "REPARTITION_BY_NUM" in steps[-1]
    assert sorted(r.extra_rows for r in found.collect()) == [1, 1]
