"""Signatures follow repeats, order and scripts without spaces."""

import pytest
from pyspark.sql import functions as F

from usagelens.llm.order_minhash import likeness, with_signature

PASSAGE = " ".join(f"w{i}" for i in range(300))
SENTENCES = [" ".join(f"s{i}w{j}" for j in range(6)) for i in range(60)]
# Made-up text of 400 different characters, without spaces.
HAN = "".join(chr(0x4E00 + 7 * i) for i in range(400))


def alike(spark, left: str, right: str) -> float:
    row = spark.createDataFrame([(left, right)], "a string, b string")
    row = with_signature(with_signature(row, "a", "left"), "b", "right")
    return row.select(likeness(F.col("left"), F.col("right"))).first()[0]


def test_every_occurrence_counts(spark):
    assert alike(spark, " ".join([PASSAGE] * 2), " ".join([PASSAGE] * 50)) < 0.2
    doubled, moved = [s for s in SENTENCES for _ in "ab"], SENTENCES[::-1] * 2
    assert alike(spark, " ".join(doubled), " ".join(moved)) < 0.7


@pytest.mark.parametrize("left, right, least", [
    (HAN, "x" + HAN, 0.8), (HAN[:20], "x" + HAN[:20], 0.5),
    (HAN, HAN[:200] + " " + " ".join(f"w{i}" for i in range(200)), 0.1)])
def test_texts_without_spaces(spark, left, right, least):
    assert alike(spark, left, right) >= least
