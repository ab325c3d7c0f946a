"""Every row and every digit of its id comes back, whatever stands beside it."""

import pytest
from pyspark.sql import functions as F

from usagelens.llm.chat_format import conversation_digest
from usagelens.llm.exact_dedup import exact_duplicates
from usagelens.llm.mixing import mixed_documents
from usagelens.llm.ngram_lm import language_scores
from usagelens.llm.order_minhash import edit_sensitivity
from usagelens.llm.packing import pack
from usagelens.llm.quality import quality
from usagelens.llm.secrets import RULES, Scanner, secret_digest

BIG = 2 ** 53 + 1
# Made-up texts.
DOCS = [(BIG, "one two three"), (None, "four five"), (BIG + 1, ""), (3, None)]
LABELS = "doc_id long, quality int, toxic int"


def rows(spark, docs=DOCS):
    return spark.createDataFrame([(i, text, "s") for i, text in docs], "doc_id long, text string, source string"
                                 ).coalesce(1)


@pytest.mark.parametrize("run", [
    pack, secret_digest, language_scores, lambda docs: quality(docs, docs.sparkSession.createDataFrame([], LABELS))])
def test_large_ids_beside_a_null_stay_exact(spark, run):
    assert {r.doc_id for r in run(rows(spark)).collect()} == {i for i, _ in DOCS}


def test_large_conversation_ids_stay_apart(spark):
    turns = spark.createDataFrame([(i, 0, "user", "a") for i in (BIG, BIG - 1, None)],
                                  "conv_id long, turn long, role string, text string").coalesce(1)
    assert {r.conv_id: r.n_turns for r in conversation_digest(turns).collect()} == {BIG: 1, BIG - 1: 1, None: 1}


def test_quality_of_empty_tables_and_few_labels(spark):
    labels = spark.createDataFrame([(3, 1, 0)], LABELS)
    assert quality(rows(spark).limit(0), labels).count() == 0
    assert {r.score for r in quality(rows(spark), labels.limit(0)).collect()} == {0.5}


def test_repeated_rows_are_fingerprinted_each(spark):
    found = edit_sensitivity(rows(spark, [(1, "a b c d"), (1, "a b c d"), (1, "a b c d"), (2, "x y"), (None, "q")]))
    assert sorted((r.doc_id or 0) for r in found.collect()) == [0, 1, 1, 1, 2]
    assert len({r.fingerprint for r in found.where("doc_id = 1").collect()}) == 1


def test_mixing_keeps_columns_of_any_name(spark):
    docs = rows(spark, [(i, f"word {i}") for i in range(40)])
    named = docs.select("*", *[F.concat(F.lit(name), "doc_id").alias(name) for name in
                               ("tag", "copies", "target", "draw", "document", "epochs")])
    mixed = mixed_documents(named)
    assert mixed.columns == named.columns and mixed.count() > 0
    assert all(r.tag == f"tag{r.doc_id}" and r.copies == f"copies{r.doc_id}" and r.target == f"target{r.doc_id}"
               for r in mixed.collect())


def test_many_finds_in_one_text():
    # Made-up credentials.
    text = b"token=abcdef12 " * 20_000
    assert len(Scanner(RULES).spans(text)) == 20_000


@pytest.mark.parametrize("key_bits", [64, 2])
def test_copies_are_found_by_their_bytes(spark, key_bits):
    docs = rows(spark, [(i, f"text {i % 7}") for i in range(20)] + [(50, ""), (51, None), (None, "alone")])
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs, key_bits).collect()}
    for i in range(20):
        group = [j for j in range(20) if j % 7 == i % 7]
        assert found[i] == (max(group), len(group), i == max(group))
    assert (found[50], found[51], found[None]) == ((51, 2, False), (51, 2, True), (None, 1, True))
