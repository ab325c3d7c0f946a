"""Quality scores: random Fourier features over document statistics, ridge regression and
isotonic calibration."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.labelled import fold, labelled_ids
from usagelens.llm.storage import as_text, stored, with_long_ids
from usagelens.llm.words import text_bytes

FOLDS, HELD_OUT, GOOD_SCORE = 4, 2, 0.7
# One labelled text in so many is kept for calibration, which counts values of so many steps to 1.
CALIBRATION_FOLDS, STEPS = 4, 10_000
# The score of every text where there is no labelled one to learn from.
NO_MODEL_SCORE = 0.5
FEATURES, KERNEL_WIDTH, RIDGE = 400, 4.0, 1.0
# Partitions that sum their part of the normal equations.
SUMMING_PARTITIONS = 8

_KINDS = np.zeros(256, np.int64)
for _kind, _bytes in enumerate((b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b".,;:!?", b"\n",
                                b"|", b"#$%&*+/<=>@\\^_`{}~"), start=1):
    _KINDS[list(_bytes)] = _kind
_KINDS[128:] = 7


def statistics(text: bytes) -> list[float]:
    """What describes the form of a whole text, on logarithmic scales and as shares."""
    words = text.split()
    n_words, n_bytes = max(1, len(words)), max(1, len(text))
    kinds = np.bincount(_KINDS[np.frombuffer(text, np.uint8)], minlength=8)
    counts = Counter(words)
    repeats = sum(map(bytes.__eq__, words, words[1:]))
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeated_lines = len(lines) - len(set(lines))
    most = counts.most_common(1)[0][1] if counts else 0
    # Words that end in three equal characters, or are a single sign.
    tails = sum(word[-3:-2] == word[-2:-1] == word[-1:] for word in words if len(word) > 2)
    longest = max(map(len, counts), default=0)
    return [np.log1p(len(words)), np.log1p(n_bytes / n_words), len(counts) / n_words,
            *(np.log1p(1000 * kinds[1:] / n_bytes)), np.log1p(1000 * repeats / n_words),
            np.log1p(repeats), np.log1p(1000 * repeated_lines / max(1, len(lines))),
            np.log1p(repeated_lines), np.log1p(1000 * most / n_words),
            np.log1p(1000 * tails / n_words), np.log1p(tails), np.log1p(kinds[5]),
            np.log1p(kinds[6]), np.log1p(longest), np.log1p(n_words / max(1, len(lines)))]


def _described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"doc_id": batch["doc_id"],
                            "statistics": [statistics(text) for text in batch["text"]]})


def partition_sums(rows: DataFrame, part: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum ``part(statistics, labels)`` over batches inside each partition, then over partitions."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                one = part(np.stack(batch["statistics"]), batch["label"].to_numpy(float))
                total = one if total is None else total + one
        if total is not None:
            yield pd.DataFrame({"sums": [total.astype(float).tobytes()], "width": [total.shape[1]]})
    sums = rows.mapInPandas(add, "sums binary, width int").collect()
    return sum(np.frombuffer(row.sums).reshape(-1, row.width) for row in sums)


@dataclass
class QualityModel:
    """Scaling of the statistics, random frequencies, weights, and the calibration's steps."""

    centre: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray | None = None
    levels: np.ndarray | None = None
    chances: np.ndarray | None = None

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Cosines whose products approach a Gaussian kernel, the statistics, and a constant."""
        scaled = np.clip((statistics - self.centre) / self.spread, -8, 8)
        waves = np.cos(scaled @ self.frequencies + self.phases) * np.sqrt(2 / FEATURES)
        return np.hstack([waves * 10, scaled, np.ones((len(scaled), 1))])

    def chance(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.features(statistics) @ self.weights, self.levels, self.chances)


def isotonic(values: np.ndarray, good: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least-squares fit that never falls: neighbouring blocks merge while they are out of order.

    Each value stands for ``counts`` texts, of which ``good`` have label 1.

    Each block's mean is drawn a little towards the overall rate, so no score is quite certain.
    """
    blocks: list[list[float]] = []
    for value, total, n in zip(*(x[np.argsort(values, kind="stable")] for x in (values, good, counts))):
        blocks.append([total, n, value, value])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, n, _, high = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, blocks[-1][2], high]
    rate = good.sum() / counts.sum() if len(counts) else 0.5
    chances = [(total + rate) / (n + 1) for total, n, _, _ in blocks for _ in range(2)]
    levels = [edge for _, _, low, high in blocks for edge in (low, high)]
    return np.array(levels or [0.0]), np.maximum.accumulate(chances or [rate])


def fit_quality(described: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Solve summed normal equations on most of the labelled texts and calibrate on the rest.

    None without labelled texts to learn from.
    """
    known = labelled_ids(labels, "quality", FOLDS, HELD_OUT)
    rows = stored(described.join(known, F.col("doc_id") == F.col("labelled_id"))
                  .withColumn("aside", F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(CALIBRATION_FOLDS)) == 0)
                  .select("statistics", "label", "aside").repartition(SUMMING_PARTITIONS), "labelled")
    fitted = rows.filter(~F.col("aside"))
    if fitted.isEmpty():
        return None
    moments = partition_sums(fitted, lambda x, _: np.stack(
        [np.full(x.shape[1], len(x)), x.sum(axis=0), (x * x).sum(axis=0)]))
    centre = moments[1] / moments[0]
    spread = np.sqrt(np.maximum(moments[2] / moments[0] - centre ** 2, 1e-4))
    draws = np.random.default_rng(5)
    model = QualityModel(centre, spread, draws.normal(0, 1 / KERNEL_WIDTH, (len(centre), FEATURES)),
                         draws.uniform(0, 2 * np.pi, FEATURES))

    def equations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        features = model.features(x)
        return np.hstack([features.T @ features, features.T @ y[:, None]])

    sums = partition_sums(fitted, equations)
    model.weights = np.linalg.solve(sums[:, :-1] + RIDGE * np.eye(len(sums)), sums[:, -1])

    def valued(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                values = model.features(np.stack(batch["statistics"])) @ model.weights
                yield pd.DataFrame({"value": np.rint(np.clip(values, -2, 3) * STEPS), "label": batch["label"]})

    aside = (rows.filter("aside").select("statistics", "label").mapInPandas(valued, "value int, label int")
             .groupBy("value").agg(F.sum("label").alias("good"), F.count("*").alias("texts")).toPandas())
    model.levels, model.chances = isotonic(*(aside[name].to_numpy(float) for name in ("value", "good", "texts")))
    model.levels = model.levels / STEPS
    return model


def quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text: ``doc_id, held_out, score, predicted``.

    ``score`` is the calibrated chance that a text is good, from its form alone. Null text counts
    as empty. Repeated rows and rows without id are scored like all others. Without labelled texts
    every score is 0.5; an empty table gives an empty result.
    """
    described = stored(with_long_ids(docs.select(as_text("doc_id"), text_bytes()).mapInPandas(
        _described, "doc_id string, statistics array<double>"), "doc_id"), "statistics")
    model = fit_quality(described, labels)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            chance = ([] if not len(batch) else model.chance(np.stack(batch["statistics"])) if model
                      else np.full(len(batch), NO_MODEL_SCORE))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": chance})

    scored = described.select(as_text("doc_id"), "statistics").mapInPandas(score, "doc_id string, score double")
    return with_long_ids(scored, "doc_id").select(
        "doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def run_quality(spark: SparkSession, folder: str) -> DataFrame:
    return quality(spark.read.parquet(f"{folder}/documents.parquet"),
                   spark.read.parquet(f"{folder}/labels.parquet"))
