"""Find and remove passages of benchmarks in training texts.

Every run of ten words of a benchmark item is a window. The distinct windows are broadcast by
hash; all word positions of all texts are looked up there, and each hit is verified word by word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagelens.llm.storage import numbered, stored

WINDOW_WORDS = 10
# Distinct windows broadcast at a time, about 150 bytes each. More are looked up in further scans.
BROADCAST_WINDOWS = 500_000
# Words are runs of ASCII digits and letters and of everything beyond ASCII.
_OTHER = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """The words of a text with A-Z in lower case; none for null."""
    lower = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.regexp_extract_all(lower, F.lit(f"[^{_OTHER}]+"), F.lit(0))


def _windows(benchmark: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct windows (``window_id, width, window, key``) and the items that hold them."""
    items = stored(benchmark.select("item_id", words_of(F.col("text")).alias("words")), "item-words")
    size = F.size("words")
    width = F.least(size, F.lit(WINDOW_WORDS))
    held = items.filter(size > 0).select("item_id", F.explode(F.transform(
        F.sequence(F.lit(1), F.greatest(size - width + 1, F.lit(1))), lambda i: F.slice("words", i, width))).alias("window"))
    windows = stored(held.select("window").distinct().select(
        F.monotonically_increasing_id().alias("window_id"), F.size("window").alias("width"), "window",
        F.xxhash64("window").alias("key")), "benchmark-windows")
    owners = held.join(windows, "window").select("window_id", "item_id").distinct()
    return windows, stored(owners, "window-items")


def _hits(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Every occurrence of a window in the ``words`` of a row: ``_row, start, width, window_id``."""
    widths = [row.width for row in windows.select("width").distinct().orderBy("width").collect()]
    if not widths:
        return texts.select("_row", F.lit(0).alias("start"), F.lit(0).alias("width"),
                            F.lit(0).cast("long").alias("window_id")).limit(0)

    def keys_of(width: int) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest("n_words", F.lit(1))),
                           lambda i: F.xxhash64(F.slice("words", i, width)))

    # One key for each position and width: those of the first width, then those of the next.
    keys = F.flatten(F.array(*map(keys_of, widths)))
    places = (texts.filter(F.col("n_words") > 0).select("_row", "n_words", "words", keys.alias("keys"))
              # The outer form, as Spark would otherwise compute all keys twice, to skip empty arrays.
              .select("_row", "n_words", "words", F.posexplode_outer("keys").alias("place", "key")))
    start = F.col("place") % F.col("n_words")
    blocks = -(-windows.count() // BROADCAST_WINDOWS)
    found = []
    for block in range(blocks):
        part = windows.filter(F.pmod("window_id", F.lit(blocks)) == block) if blocks > 1 else windows
        same = F.slice("words", start + 1, F.col("width")) == F.col("window")
        right_width = F.get(F.array(*map(F.lit, widths)),
                            F.floor(F.col("place") / F.col("n_words")).cast("int")) == F.col("width")
        found.append(places.join(F.broadcast(part), "key").filter(right_width & same)
                     .select("_row", start.alias("start"), "width", "window_id"))
    return reduce(DataFrame.union, found)


def _spans(hits: DataFrame) -> DataFrame:
    """Merge the hits of each row: ``_row, n_hit, spans`` with first word and word after the last."""
    end = F.col("start") + F.col("width")
    hits = hits.groupBy("_row", "start").agg(F.max(end).alias("end"))
    so_far = Window.partitionBy("_row").orderBy("start")
    before = F.max("end").over(so_far.rowsBetween(Window.unboundedPreceding, -1))
    opened = F.coalesce(F.col("start") > before, F.lit(True)).cast("int")
    islands = hits.withColumn("opened", opened).withColumn("island", F.sum("opened").over(so_far))
    spans = islands.groupBy("_row", "island").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return spans.groupBy("_row").agg(
        F.sum(F.col("end") - F.col("start")).alias("n_hit"),
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))


def _searched(rows: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``_row, n_words, n_hit, spans, items`` of each row with ``_row`` and ``words``."""
    windows, owners = _windows(benchmark)
    hits = stored(_hits(rows, windows), "benchmark-hits")
    items = (hits.select("_row", "window_id").distinct().join(owners, "window_id")
             .filter(F.col("item_id").isNotNull()).groupBy("_row")
             .agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    return (rows.select("_row", "n_words").join(_spans(hits), "_row", "left").join(items, "_row", "left")
            .withColumn("n_hit", F.coalesce("n_hit", F.lit(0)).cast("long"))
            .withColumn("items", F.coalesce("items", F.array().cast("array<string>"))))


def _numbered_words(docs: DataFrame) -> DataFrame:
    words = numbered(docs.select("doc_id", words_of(F.col("text")).alias("words")))
    return words.withColumn("n_words", F.size("words"))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each text stands in a benchmark.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``; further columns are
    ignored. Returns ``doc_id, n_words, n_hit`` (words inside a window), ``n_items, items_sha256,
    contaminated, spans`` (ranges of word numbers) for every row of ``docs``.

    An item of fewer than ten words is one window. A null or empty text has no words. Items
    without an id mark words but aren't listed; those that share an id count as one. Repeated
    rows each have their result. Empty tables are allowed.
    """
    rows = _numbered_words(docs)
    return _searched(rows, benchmark).join(rows.select("_row", "doc_id"), "_row").select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "spans")


def without_benchmarks(docs: DataFrame, benchmark: DataFrame, most: float = 0.0) -> DataFrame:
    """Remove benchmark passages: cut them out of a text, or drop the row.

    A row goes if more than the share ``most`` of its words is hit; otherwise the hit words are
    cut out. With 0 every row with a hit goes. All columns of ``docs`` are kept as they are,
    but for ``text``.
    """
    rows = numbered(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")))
    words = stored(rows.select("_row", words_of(F.col("doc.text")).alias("words")), "document-words")
    hit = (_searched(words.withColumn("n_words", F.size("words")), benchmark)
           .filter(F.col("n_hit") > 0).select("_row", "spans", (F.col("n_hit") / F.col("n_words")).alias("share")))
    rows = rows.join(hit, "_row", "left").filter(F.coalesce("share", F.lit(0.0)) <= most)
    text = F.col("doc.text")
    rows = rows.withColumn("_pieces", F.when(F.col("spans").isNotNull(), F.regexp_extract_all(
        text, F.lit(f"[^{_OTHER}]+[{_OTHER}]*"), F.lit(0))))
    starts = F.concat(F.array(F.lit(0)), F.col("spans.end"))
    ends = F.concat(F.col("spans.start"), F.array(F.size("_pieces")))
    kept = F.zip_with(starts, ends, lambda a, b: F.array_join(F.slice("_pieces", a + 1, b - a), ""))
    cut = F.concat(F.regexp_extract(text, f"^[{_OTHER}]*", 0), F.array_join(kept, ""))
    return rows.select(*[
        (F.when(F.col("spans").isNull(), text).otherwise(cut) if c == "text" else F.col(f"doc.`{c}`"))
        .alias(c) for c in docs.columns])


def run_contamination(spark: SparkSession, folder: str) -> DataFrame:
    return contamination(spark.read.parquet(f"{folder}/documents.parquet"),
                         spark.read.parquet(f"{folder}/benchmark.parquet"))
