"""Every table query against an independent DuckDB statement of the same result."""

import pytest

from tests.conftest import data_folder
from tests.oracle import assert_same_rows, duck
from usagelens.plans import ( files,
                             reports)


def test_recent_credits_takes_an_explicit_day(spark):
    where = data_folder("sf0.001")
    rows = reports.run_recent_credits(spark, where, as_of="2026-03-31").toPandas()
    expected = duck(where, reports.RECENT_CREDITS_SQL)
    assert_same_rows(rows, expected)
    assert list(rows["date"]) == sorted(rows["date"], reverse=True)
