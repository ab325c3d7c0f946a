"""The pipeline's stages against copies leave one row of each text, whatever the ids."""

import pytest

import corpus_pipeline


@pytest.mark.parametrize("stage", [corpus_pipeline.exact_dedup, corpus_pipeline.near_dedup])
def test_rows_stored_twice_or_without_ids(spark, stage):
    # Made-up rows: a row stored twice, copies without ids, and an id shared by a copy and another text.
    rows = [(1, "one row twice"), (1, "one row twice"), (None, "no id"), (None, "no id"),
            (2, "shared text"), (2, "a text of its own"), (3, "shared text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.text for r in stage(spark, docs, "").collect()) == sorted({t for _, t in rows})
