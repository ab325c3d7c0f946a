"""The id cleaning expression against a plain Python statement of the rule, on generated ids."""

from hypothesis import given, settings
from hypothesis import strategies as st

from usagelens.functions import clean_id

# Quotes, ASCII and Unicode spaces, and a few id characters, in any mix.
ALPHABET = ['"', " ", "\t", "\u00a0", "\u3000", "\u2003", "a", "b", "-", "1", "\u00e9"]
SPACES = " \t\u00a0\u3000\u2003"


def expected(raw: str) -> str:
    return raw.strip('"').strip(SPACES)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=8), min_size=1, max_size=40))
def test_clean_id_matches_the_rule(spark, ids):
    frame = spark.createDataFrame([(i,) for i in ids], "raw string")
    got = [r.c for r in frame.select(clean_id("raw").alias("c")).collect()]
    assert got == [expected(i) for i in ids]
