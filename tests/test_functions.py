"""Column rules on small hand-made rows, including the awkward ones."""

from decimal import Decimal

from pyspark.sql import functions as F

from usagelens.functions import clean_id, first_non_empty
from usagelens.schemas import ACTIVITY_COUNTERS, CREDIT_COLUMNS

ACTIVITY_DDL = "date string, userid string, " + ", ".join(f"{c} bigint" for c in ACTIVITY_COUNTERS)


def _activity(spark, rows):
    """Rows of (date, userid, chat lines, inline lines, accepted, suggested, sent, interacted)."""
    full = []
    for date, uid, chat, inline, acc, sug, sent, inter in rows:
        values = dict.fromkeys(ACTIVITY_COUNTERS)
        values.update(chat_aicodelines=chat, inline_aicodelines=inline, inline_acceptancecount=acc,
                      inline_suggestionscount=sug, chat_messagessent=sent,
                      chat_messagesinteracted=inter)
        full.append((date, uid, *[values[c] for c in ACTIVITY_COUNTERS]))
    return spark.createDataFrame(full, ACTIVITY_DDL)


EDGE_ACTIVITY = [
    ("02-10-2026", "a", 400, 101, 1, 4, 6, 3),
    ("02-10-2026", "a", 400, 100, 0, 0, 5, 0),
    ("02-11-2026", "b", 50, 1, 1, 3, 1, 2),
    ("12-31-2025", "b", 50, 0, 0, 5, 0, 1),
    ("01-01-2026", "c", 900, None, None, 2, 1, 1),
]


def _credits(spark, rows):
    schema = ", ".join(f"{n} {t.simpleString()}" for n, t in CREDIT_COLUMNS)
    full = [("2026-02-10", "u", "IDE", "PRO", "p", msgs, 1, Decimal(used), "true",
             None if cap is None else Decimal(cap), None if over is None else Decimal(over))
            for used, cap, over, msgs in rows]
    return spark.createDataFrame(full, schema)


def test_clean_id_and_name_fallback(spark):
    ids = spark.createDataFrame(
        [("a",), ('"a"',), ('" c "',), ('\t"d"\t',), (' "x"',), ('""',), ("",), (None,)], "raw string")
    out = ids.select(clean_id("raw").alias("c")).collect()
    assert [r.c for r in out] == ["a", "a", "c", '"d"', '"x', "", "", None]
    names = spark.createDataFrame([("  ", "x", "i"), ("", "", "i"), (None, "login", "i")],
                                  "d string, l string, i string")
    got = names.select(first_non_empty("d", "l", "i").alias("n")).collect()
    assert [r.n for r in got] == ["  ", "i", "login"]


def test_global_headlines_return_one_row_on_empty_input(spark):
    from usagelens.plans.dashboard import kpi_active_users, kpi_chat_lines, kpi_credits
    empty_credits = _credits(spark, []).where(F.lit(False))
    empty_activity = _activity(spark, []).where(F.lit(False))
    assert [tuple(r) for r in kpi_credits(empty_credits).collect()] == [(None,)]
    assert [tuple(r) for r in kpi_active_users(empty_credits).collect()] == [(0,)]
    assert [tuple(r) for r in kpi_chat_lines(empty_activity).collect()] == [(None,)]
