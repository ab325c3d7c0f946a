"""Near duplicates by MinHash with banding, verified links and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.components import connected_components
from usagelens.llm.storage import numbered, stored
from usagelens.llm.words import mixed, shingle_set, text_bytes
from usagelens.operators.sizing import bounded_side

SHINGLE_WORDS = 5
LIKENESS_PERCENT = 80
# At a likeness of 0.8 a pair shares none of these bands once in 16,000 times.
BANDS, BAND_ROWS = 32, 6
# Pairs whose signatures agree less than this are no link: at a likeness of 0.8 that happens once
# in 50,000 times.
LEAST_AGREEMENT = 0.68
# Members of a bucket that still holds several components are paired by a join up to this many;
# larger buckets are compared inside tasks, in blocks of so many members.
JOINED_MEMBERS, BLOCK_MEMBERS = 24, 1_000
NO_ID = -(1 << 63)

_draws = np.random.default_rng(7)
_FACTORS = _draws.integers(0, 1 << 31, BANDS * BAND_ROWS, np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _draws.integers(0, 1 << 32, BANDS * BAND_ROWS, np.uint32)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each universal hash function over a set of shingles."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    for start in range(0, len(values), 2048):
        block = _FACTORS[:, None] * values[start:start + 2048]
        block += _SHIFTS[:, None]
        np.minimum(least, block.min(axis=1), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of minima; the number of the band is part of it."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in least.reshape(BANDS, BAND_ROWS).T:
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + row)
    return keys


def _signatures(shingle_words: int):
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, doc_id, text in zip(batch["key"], batch["id"], batch["text"]):
                shingles = shingle_set(text, shingle_words)
                if not len(shingles):
                    rows.append((key, doc_id, 0, None, None, None, None))
                    continue
                least = minima(shingles)
                # Two independent sums over the set name it: equal sets, equal names.
                name = (int(mixed(shingles).sum(dtype=np.uint64).view(np.int64)),
                        int(mixed(~shingles).sum(dtype=np.uint64).view(np.int64)))
                rows.append((key, doc_id, len(shingles), *name, band_keys(least).view(np.int64),
                             (least & np.uint32(255)).astype(np.uint8).tobytes()))
            yield pd.DataFrame(rows, columns=["key", "id", "n_shingles", "set_a", "set_b",
                                              "bands", "signature"])
    return sign


def _agreeing(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs whose signatures agree often enough to be worth a look at the texts."""
    for batch in batches:
        if len(batch):
            sides = [np.frombuffer(b"".join(batch[c]), np.uint8).reshape(len(batch), -1)
                     for c in ("u_signature", "v_signature")]
            batch = batch[(sides[0] == sides[1]).mean(axis=1) >= LEAST_AGREEMENT]
        yield batch[["u", "v"]]


def _shingle_blobs(shingle_words: int):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"key": batch["key"], "shingles": [
                shingle_set(text, shingle_words).tobytes() for text in batch["text"]]})
    return cut


def alike(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    """Whether two sets share at least ``percent`` of their union."""
    if 100 * min(len(left), len(right)) < percent * max(len(left), len(right)):
        return False
    both = np.sort(np.concatenate([left, right]))
    common = np.count_nonzero(both[1:] == both[:-1])
    return 100 * common >= percent * (len(both) - common)


def _confirmed(percent: int):
    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = [alike(np.frombuffer(u, np.uint64), np.frombuffer(v, np.uint64), percent)
                    for u, v in zip(batch["u_shingles"], batch["v_shingles"])]
            yield batch.loc[np.array(keep, bool), ["u", "v"]]
    return confirm


def _links_in_block(percent: int):
    """Compare the members of one pair of blocks; return only links that join components."""
    def link(block: pd.DataFrame) -> pd.DataFrame:
        signatures = np.frombuffer(b"".join(block["signature"]), np.uint8).reshape(len(block), -1)
        sets = [np.frombuffer(s, np.uint64) for s in block["shingles"]]
        component, keys, links = block["component"].to_numpy().copy(), block["key"].to_numpy(), []
        for i in range(1, len(block)):
            near = (signatures[:i] == signatures[i]).mean(axis=1) >= LEAST_AGREEMENT
            for j in np.flatnonzero(near):
                if component[i] != component[j] and alike(sets[i], sets[j], percent):
                    links.append((keys[i], keys[j]))
                    component[component == component[i]] = component[j]
        return pd.DataFrame(links, columns=["u", "v"])
    return link


class _Corpus:
    """Texts, and the signature of one document for each distinct set of shingles."""

    def __init__(self, texts: DataFrame, sets: DataFrame, shingle_words: int, percent: int):
        self.texts, self.sets = texts, sets
        self.shingle_words, self.percent = shingle_words, percent

    def _with_sides(self, pairs: DataFrame, facts: DataFrame, fact: str) -> DataFrame:
        for side in ("u", "v"):
            pairs = pairs.join(facts.select(F.col("key").alias(side),
                                            F.col(fact).alias(f"{side}_{fact}")), side)
        return pairs

    def _shingles(self, keys: DataFrame) -> DataFrame:
        texts = self.texts.select("key", "text").join(
            bounded_side(keys.distinct()), "key", "left_semi")
        return stored(texts.mapInPandas(
            _shingle_blobs(self.shingle_words), "key long, shingles binary"), "shingles")

    def links(self, pairs: DataFrame) -> DataFrame:
        """Those of the candidate ``pairs`` (``u``, ``v``) whose full sets are alike enough."""
        pairs = stored(self._with_sides(pairs, self.sets, "signature")
                       .mapInPandas(_agreeing, "u long, v long"), "agreeing-pairs")
        shingles = self._shingles(pairs.select(F.col("u").alias("key")).union(pairs.select("v")))
        return stored(self._with_sides(pairs, shingles, "shingles")
                      .mapInPandas(_confirmed(self.percent), "u long, v long"), "confirmed-links")

    def links_between_components(self, buckets: DataFrame, labels: DataFrame) -> DataFrame:
        """Further links inside the buckets that still hold more than one component.

        Small buckets list their pairs. In a large one pairs would grow with the square of its
        members, so its blocks of members are compared inside tasks, pair by pair of blocks.
        """
        members = buckets.select("bucket", "key").join(
            labels, F.col("key") == F.col("node"), "left").select(
            "bucket", "key", F.coalesce("component", "key").alias("component"))
        several = (members.groupBy("bucket").agg(
            F.min("component").alias("low"), F.max("component").alias("high"),
            F.count(F.lit(1)).alias("n_members")).filter("low < high").select("bucket", "n_members"))
        members = stored(members.join(several, "bucket"), "open-buckets")
        small = members.filter(F.col("n_members") <= JOINED_MEMBERS)
        others = small.select("bucket", F.col("key").alias("v"), F.col("component").alias("of"))
        pairs = (small.join(others, "bucket").filter(F.col("component") > F.col("of"))
                 .select(F.greatest("key", "v").alias("u"), F.least("key", "v").alias("v")))
        large = members.filter(F.col("n_members") > JOINED_MEMBERS)
        blocks = F.ceil(F.col("n_members") / BLOCK_MEMBERS).cast("int")
        large = (large.withColumn("own", F.pmod(F.xxhash64("key"), blocks).cast("int"))
                 .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
                 .withColumn("low", F.least("own", "other"))
                 .withColumn("high", F.greatest("own", "other")))
        within = (large.join(self._shingles(large.select("key")), "key")
                  .join(self.sets.select("key", "signature"), "key")
                  .select("bucket", "low", "high", "key", "component", "signature", "shingles")
                  .groupBy("bucket", "low", "high")
                  .applyInPandas(_links_in_block(self.percent), "u long, v long"))
        return self.links(pairs.distinct()).union(stored(within, "links-in-blocks"))


def _star_pairs(buckets: DataFrame) -> DataFrame:
    """Each member of a bucket with the least one: no more pairs than members."""
    first = (buckets.groupBy("bucket").agg(F.min("key").alias("v"), F.max("key").alias("last"))
             .filter(F.col("v") < F.col("last")).select("bucket", "v"))
    return (buckets.join(first, "bucket").filter(F.col("key") != F.col("v"))
            .select(F.col("key").alias("u"), "v").distinct())


def _grouped(rows: DataFrame, shingle_words: int = SHINGLE_WORDS,
             percent: int = LIKENESS_PERCENT) -> DataFrame:
    """:func:`near_duplicates` of numbered rows, with their ``_row``."""
    texts = rows.select(F.col("_row").alias("key"), F.coalesce("doc_id", F.lit(NO_ID)).alias("id"),
                        text_bytes())
    signed = stored(texts.mapInPandas(
        _signatures(shingle_words), "key long, id long, n_shingles long, set_a long, set_b long, "
        "bands array<long>, signature binary"), "signatures")
    name, row = ["set_a", "set_b"], F.struct("id", "key")
    sets = stored(signed.filter("n_shingles > 0").groupBy(*name).agg(
        F.min(row).alias("first"), F.first("bands").alias("bands"),
        F.first("signature").alias("signature")).select(*name, "first.*", "bands", "signature"),
        "shingle-sets")
    corpus = _Corpus(texts, sets, shingle_words, percent)
    buckets = sets.select("key", F.explode("bands").alias("bucket"))
    links = corpus.links(_star_pairs(buckets))
    more = corpus.links_between_components(buckets, connected_components(links))
    labels = stored(connected_components(links.union(more)), "components")
    # Components are named by row numbers; the row with the smallest id stands for each.
    firsts = stored(labels.join(sets.select("key", "id"), F.col("node") == F.col("key"))
                    .groupBy("component").agg(F.min(row).alias("first")), "first-rows")
    labels = labels.join(bounded_side(firsts), "component").select("node", "first")
    named = (sets.join(labels, sets["key"] == labels["node"], "left")
             .select(*name, F.coalesce("first", row).alias("first")))
    return (signed.select("key", "id", "n_shingles", *name).join(named, name, "left")
            .withColumn("first", F.coalesce("first", row))
            .select(F.col("key").alias("_row"), F.nullif("id", F.lit(NO_ID)).alias("doc_id"),
                    "n_shingles", F.nullif("first.id", F.lit(NO_ID)).alias("component_id"),
                    (F.col("key") == F.col("first.key")).alias("kept")))


def near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Group documents that are linked by near-equal sets of word shingles.

    Returns ``doc_id, n_shingles, component_id, kept`` for each row. Two documents are linked when
    their sets of ``shingle_words`` words share at least ``percent`` of their union.
    ``component_id`` is the smallest id that a document reaches over links, and one row with that
    id is kept. Texts shorter than a shingle count as one; null or blank texts have no shingles
    and no links. A null id is below all others. Rows are told apart by a number of their own, so
    ids may be null or repeated.

    Documents with equal sets are merged first, so thousands of copies are one entry. Candidate
    pairs come from equal bands of minima, and full sets confirm every link. At first members of
    a bucket meet only its least one, which joins large groups of near copies. What stayed
    outside of them is then compared with all of the bucket, so no link is lost.
    """
    return _grouped(numbered(docs.select("doc_id", "text")), **options).drop("_row")


def without_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """The rows of ``docs`` that are kept by :func:`near_duplicates`."""
    rows = numbered(docs)
    dropped = stored(_grouped(rows, **options).filter(~F.col("kept")).select("_row"), "near-copies")
    return rows.join(bounded_side(dropped), "_row", "left_anti").drop("_row")


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates of the stored documents on shingles of four words."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=4)
