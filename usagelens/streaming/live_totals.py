"""Running totals and row feeds over a stream of report rows in which a later delivery of a
file path supersedes every earlier row of that path.

Structured Streaming reads the rows; each micro-batch is merged in ``foreachBatch``
into small versioned tables below an output folder:

- *contributions*: per (file path, delivery, key) partial sums, keeping only the
  latest delivery of each path. Its size follows the number of files, not rows.
- *result*: the totals per key, recomputed from the contributions; one row per key,
  replaced as a whole in each batch, so a key's row is updated in place.

Every table version is written under the micro-batch id and only then recorded in
a commit log. A replayed batch overwrites its own version, and readers only see
committed versions, so a stop and restart neither loses nor counts twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

VERSION_KEYS = ["file_path", "delivered_at"]


@dataclass(frozen=True)
class Measure:
    """A total: the exact sum of column ``source`` times ``factor`` (a decimal string), or a
    row count when ``source`` is None; cast to ``output_type`` on output."""
    name: str
    source: str | None = None
    output_type: str = "bigint"
    factor: str | None = None

    def partial(self) -> Column:
        if self.source is None:
            return F.count(F.lit(1)).alias(self.name)
        value = F.col(self.source)
        if self.factor is not None:
            value = value * F.lit(Decimal(self.factor))
        return F.sum(value).alias(self.name)


def _committed(spark: SparkSession, output: str, before: int | None = None) -> int | None:
    try:
        commits = spark.read.parquet(f"{output}/commits")
    except AnalysisException:
        return None
    if before is not None:
        commits = commits.where(F.col("batch") < before)
    return commits.agg(F.max("batch")).first()[0]


def _commit(spark: SparkSession, output: str, batch_id: int) -> None:
    spark.createDataFrame([(batch_id,)], "batch long").write.mode("append").parquet(f"{output}/commits")


def _latest_only(df: DataFrame) -> DataFrame:
    """Rows of the latest delivery of each path; the window sees one small row per (path, key)."""
    newest = F.max("delivered_at").over(Window.partitionBy("file_path"))
    return df.withColumn("_newest", newest).where(F.col("delivered_at") == F.col("_newest")).drop("_newest")


def merge_totals_batch(batch: DataFrame, batch_id: int, output: str, keys: Sequence[str],
                       measures: Sequence[Measure]) -> None:
    """Fold one micro-batch of rows into the contributions and rewrite the per-key totals."""
    spark = batch.sparkSession
    partial = batch.groupBy(*VERSION_KEYS, *keys).agg(*[m.partial() for m in measures])
    previous = _committed(spark, output, before=batch_id)
    if previous is not None:
        old = spark.read.parquet(f"{output}/contributions/batch={previous}")
        partial = old.unionByName(partial).groupBy(*VERSION_KEYS, *keys).agg(
            *[F.sum(m.name).alias(m.name) for m in measures])
    contributions = _latest_only(partial)
    contributions.write.mode("overwrite").parquet(f"{output}/contributions/batch={batch_id}")
    stored = spark.read.parquet(f"{output}/contributions/batch={batch_id}")
    totals = stored.groupBy(*keys).agg(
        *[F.sum(m.name).cast(m.output_type).alias(m.name) for m in measures])
    totals.write.mode("overwrite").parquet(f"{output}/result/batch={batch_id}")
    _commit(spark, output, batch_id)


def start_running_totals(rows: DataFrame, keys: Sequence[str], measures: Sequence[Measure],
                         output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start keeping ``measures`` per ``keys`` current over the streaming ``rows``."""
    writer = (rows.writeStream
              .foreachBatch(lambda df, bid: merge_totals_batch(df, bid, output, keys, measures))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_running_totals(spark: SparkSession, output: str, columns: Sequence[str]) -> DataFrame:
    """The totals as of the last committed micro-batch."""
    last = _committed(spark, output)
    if last is None:
        raise ValueError(f"no committed totals below {output}")
    return spark.read.parquet(f"{output}/result/batch={last}").select(*columns)


def merge_rows_batch(batch: DataFrame, batch_id: int, output: str, condition: Column,
                     columns: Sequence[str]) -> None:
    """Keep one micro-batch's matching rows and advance the latest-delivery index."""
    spark = batch.sparkSession
    batch.where(condition).select(*columns).write.mode("overwrite").parquet(
        f"{output}/rows/batch={batch_id}")
    versions = batch.groupBy("file_path").agg(F.max("delivered_at").alias("delivered_at"))
    previous = _committed(spark, output, before=batch_id)
    if previous is not None:
        old = spark.read.parquet(f"{output}/versions/batch={previous}")
        versions = old.unionByName(versions).groupBy("file_path").agg(
            F.max("delivered_at").alias("delivered_at"))
    versions.write.mode("overwrite").parquet(f"{output}/versions/batch={batch_id}")
    _commit(spark, output, batch_id)


def start_row_feed(rows: DataFrame, condition: Column, columns: Sequence[str], output: str,
                   checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start emitting the rows that satisfy ``condition``; superseded versions drop out on read."""
    writer = (rows.writeStream
              .foreachBatch(lambda df, bid: merge_rows_batch(df, bid, output, condition, columns))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_row_feed(spark: SparkSession, output: str, columns: Sequence[str]) -> DataFrame:
    """Matching rows of committed batches whose file version is still the latest one."""
    last = _committed(spark, output)
    if last is None:
        raise ValueError(f"no committed rows below {output}")
    committed = spark.read.parquet(f"{output}/commits").select("batch")
    rows = spark.read.parquet(f"{output}/rows").join(committed, "batch", "left_semi")
    latest = spark.read.parquet(f"{output}/versions/batch={last}")
    return rows.join(latest, VERSION_KEYS, "left_semi").select(*columns)
