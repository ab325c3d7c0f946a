"""Saving query results under an output folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def export(df: DataFrame, folder: str, formats: tuple[str, ...] = ("parquet", "csv")) -> dict[str, str]:
    """Write ``df`` once per format below ``folder/<format>``, replacing what was there.

    CSV copies carry a header and write NULL as an empty field. Returns the folder of
    each copy.
    """
    written = {}
    for fmt in formats:
        path = f"{folder.rstrip('/')}/{fmt}"
        writer = df.write.mode("overwrite").format(fmt)
        if fmt == "csv":
            writer = writer.options(header="true", quote='"', escape='"',
                                    ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
        writer.save(path)
        written[fmt] = path
    return written


def read_export(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    path = f"{folder.rstrip('/')}/{fmt}"
    if fmt == "csv":
        return spark.read.options(header="true", quote='"', escape='"').csv(path)
    return spark.read.format(fmt).load(path)
