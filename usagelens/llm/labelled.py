"""Labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.operators.sizing import bounded_side


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: the CRC of its id's text, modulo ``folds``."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds, F.lit(-1)).cast("int")


def labelled_ids(labels: DataFrame, label: str, folds: int, held_out: int) -> DataFrame:
    """All labelled ids outside the held-out fold: ``labelled_id, label``, broadcast while few enough."""
    usable = labels.select(F.col("doc_id").alias("labelled_id"), F.col(label).cast("int").alias("label")
                           ).filter((fold(F.col("labelled_id"), folds) != held_out)
                                    & F.col("label").isin(0, 1))
    return bounded_side(usable.groupBy("labelled_id").agg(F.min("label").alias("label")))
