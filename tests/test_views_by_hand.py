"""The analytic views over a few rows whose results are worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from usagelens import schemas
from usagelens.plans import reports

# date, id, chat lines, inline lines, accepted, suggested, sent, interacted
ACTIVITY = [
    ("02-10-2026", "a", 400, 101, 1, 4, 6, 3),
    ("02-10-2026", "a", 400, 100, 0, 0, 5, 0),
    ("02-11-2026", "b", 50, 1, 1, 3, 1, 2),
    ("12-31-2025", "b", 50, 0, 0, 5, 0, 1),
    ("01-01-2026", "c", 900, None, None, 2, 1, 1),
]
ACTIVITY_COLUMNS = ["date", "userid", "chat_aicodelines", "inline_aicodelines",
                    "inline_acceptancecount", "inline_suggestionscount", "chat_messagessent",
                    "chat_messagesinteracted"]
# credits used, cap, overage, messages
CREDITS = [("80", "100", "0", 8), ("81", "100", "0", 0), ("125", "100", "25", 5), ("5", "0", "0", 1),
           ("0", "0", "0", 0), ("5", None, None, 2)]


@pytest.fixture(scope="module")
def activity(spark):
    types = dict(schemas.FEED_COLUMNS[schemas.ACTIVITY_FEED])
    rows = [dict(zip(ACTIVITY_COLUMNS, row)) for row in ACTIVITY]
    ddl = ", ".join(f"{name} {kind.simpleString()}" for name, kind in types.items())
    return spark.createDataFrame([tuple(row.get(name) for name in types) for row in rows], ddl)


@pytest.fixture(scope="module")
def credits(spark):
    types = dict(schemas.FEED_COLUMNS[schemas.CREDIT_FEED])
    rows = []
    for number, (used, cap, overage, messages) in enumerate(CREDITS):
        row = {"date": "2026-03-01", "userid": f"u{number}", "subscription_tier": "PRO",
               "credits_used": Decimal(used), "overage_cap": cap and Decimal(cap),
               "overage_credits_used": overage and Decimal(overage), "total_messages": messages}
        rows.append(tuple(row.get(name) for name in types))
    ddl = ", ".join(f"{name} {kind.simpleString()}" for name, kind in types.items())
    return spark.createDataFrame(rows, ddl)


def test_recent_credits_counts_back_from_the_given_day(spark, credits):
    day = reports.F.lit(dt.date(2026, 3, 8))
    assert reports.recent_credits(credits, 7, day).count() == len(CREDITS)
    assert reports.recent_credits(credits, 6, day).count() == 0
