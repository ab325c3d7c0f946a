"""Classifiers learn from every labelled document outside the held-out fold."""

import zlib

from usagelens.llm.labelled import labelled_ids


def test_no_labelled_document_is_left_out(spark):
    # Made-up labels: 50,000 ids of two classes, some with no label.
    labels = spark.range(50_000).selectExpr("id AS doc_id", "CASE WHEN id % 50 > 0 THEN CAST(id % 2 AS INT) END AS toxic")
    found = {row.labelled_id: row.label for row in labelled_ids(labels, "toxic", 5, 0).collect()}
    assert found == {i: i % 2 for i in range(50_000) if i % 50 and zlib.crc32(str(i).encode()) % 5}
