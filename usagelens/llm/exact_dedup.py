"""Exact duplicates through an extendible-hash index on shared files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.storage import numbered, stored
from usagelens.operators.sizing import bounded_side

# Distinct texts that one bucket of the index may hold before it is split.
BUCKET_CAPACITY = 100_000


def _address(depth: int):
    """Bucket address of a key: its first ``depth`` bits behind a marker bit, so that
    addresses of different depths never meet."""
    bits = F.shiftrightunsigned("key", 64 - depth) if depth else F.lit(0).cast("long")
    return bits.bitwiseOR(F.lit(1 << depth).cast("long"))


def with_buckets(entries: DataFrame, capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """Give each entry its ``bucket``. The directory starts at the size that the number of
    entries needs; it then doubles, and overfull buckets alone take one more bit of the key,
    until no bucket holds more than ``capacity`` distinct keys."""
    keys = entries.select("key").distinct()
    depth = max(0, (keys.count() // max(1, capacity // 2)).bit_length())
    placed = keys.withColumn("bucket", _address(depth))
    splits = []
    while depth < 62:
        overfull = (placed.groupBy("bucket").count().filter(F.col("count") > capacity)
                    .select("bucket", F.lit(True).alias("overfull")))
        if overfull.isEmpty():
            break
        depth += 1
        splits.append((overfull, depth))
        placed = _split(placed, overfull, depth)
    entries = entries.withColumn("bucket", _address(depth - len(splits)))
    for overfull, deeper in splits:
        entries = _split(entries, overfull, deeper)
    return entries


def _split(rows: DataFrame, overfull: DataFrame, depth: int) -> DataFrame:
    return (rows.join(overfull, "bucket", "left")
            .withColumn("bucket", F.when(F.col("overfull"), _address(depth))
                        .otherwise(F.col("bucket"))).drop("overfull"))


def exact_duplicates(docs: DataFrame, key_bits: int = 64,
                     capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """Say for every document which row of its group of equal texts stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. Texts are equal when their
    bytes are; null counts as empty. The largest ``doc_id`` of a group stays. A null id is
    below all others. Rows that repeat both id and text all carry the same result. Other
    columns of ``docs`` are ignored.

    The index is built from keys alone: 64-bit hashes, of which those with several rows are
    candidates. Only their texts are shuffled, merged beforehand inside each task, so that a text
    which fills a third of the table costs one row per task. Grouping by key and text compares
    bytes, and texts whose keys collide stay apart as a chain of entries under one key.
    Each owner task writes the buckets of its key range, and the copies are read from there.
    ``key_bits`` shortens the keys, which tests use to force collisions.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = docs.select("doc_id", text.alias("text")).withColumn(
        "key", F.xxhash64("text").bitwiseAND(F.lit(-1 << (64 - key_bits)).cast("long")))
    keys = stored(keyed.groupBy("key").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")),
                  "text-keys")
    single = F.col("group_size") == 1
    candidates = bounded_side(keys.filter(~single).select("key"))
    chains = (keyed.join(candidates, "key", "left_semi").groupBy("key", "text")
              .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .select("key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    # A key of one row has nothing to be compared with, so its entry needs no text.
    entries = stored(keys.filter(single).withColumn("text_sha256", F.lit(None).cast("string"))
                     .unionByName(chains), "text-entries")
    index = stored(with_buckets(entries, capacity).repartition("bucket").sortWithinPartitions("bucket", "key"),
                   "text-index", "bucket")
    copies = (index.filter(F.col("group_size") > 1)
              .select("key", "text_sha256", "keep_id", "group_size"))
    return (keyed.select("doc_id", "key", F.sha2("text", 256).alias("text_sha256"))
            .join(copies, ["key", "text_sha256"], "left")
            .withColumn("keep_id", F.when(F.col("group_size").isNull(), F.col("doc_id"))
                        .otherwise(F.col("keep_id")))
            .select("doc_id", "keep_id",
                    F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each distinct text: that with the largest ``doc_id``.

    Rows that share this id as well are told apart by a number of their own.
    """
    rows = numbered(docs)
    dropped = (exact_duplicates(rows.select(F.struct("doc_id", "_row").alias("doc_id"), "text"))
               .filter(~F.col("kept")).select("doc_id._row"))
    return rows.join(dropped, "_row", "left_anti").drop("_row")


def run_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
