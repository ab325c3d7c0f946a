"""Toxicity scores from a convolutional text classifier.

It learns from every labelled text. Spark counts the words of both classes and deals the texts
out to shares; each share trains a copy of the classifier, and the changes are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.labelled import fold, labelled_ids
from usagelens.llm.storage import stored
from usagelens.llm.words import hashed, text_bytes, words_of

FOLDS, HELD_OUT, TOXIC_SCORE = 5, 0, 0.5
TABLE_BITS, DIMENSIONS, FILTERS, WIDTHS = 17, 6, 4, (1, 2, 3)
# A word is its own hash and that of its first bytes, which inflected forms share.
STEM_BYTES = 5
# Shares with few texts pass over them more often, up to so many steps. Copies of the classifier
# are averaged after each round of passes.
PASSES, ROUNDS, LEAST_STEPS, RATE = 4, 2, 8_000, 0.05
# Packed words that a share holds on average, and one text in so many that is set aside for the thresholds.
SHARE_BYTES, CALIBRATION_FOLDS = 4_000_000, 4
# The log odds of words in so few documents count half.
RARE_WORD = 4
# Responses below this are no signal. Random words reach it by chance in few texts.
FLOOR = 2.0
# Frequent words that tell the language of a text for its threshold.
FUNCTION_WORDS = {
    "en": "the of and to in is was for that with", "de": "der die und den von zu das mit sich ein",
    "fr": "le les des et du une est dans pour que", "es": "el los las del y en por con una para"}
OTHER = "other"

_LANGUAGES = [*FUNCTION_WORDS, OTHER]


def _language_words() -> np.ndarray:
    """Hash and language number of each function word that only one language has."""
    owners: dict[int, int] = {}
    for number, words in enumerate(FUNCTION_WORDS.values()):
        for value in hashed(words.encode().split()):
            owners[int(value)] = -1 if int(value) in owners else number
    return np.array(sorted((v, n) for v, n in owners.items() if n >= 0), np.uint64)


def read(text: bytes, marks: np.ndarray) -> tuple[np.ndarray, int]:
    """Table rows of each word (its own, its stem's) and the language of a whole text."""
    words = words_of(text)
    own = hashed(words)
    at = np.searchsorted(marks[:, 0], own) % len(marks)
    votes = np.bincount(marks[at, 1][marks[at, 0] == own].astype(int), minlength=len(FUNCTION_WORDS))
    language = int(votes.argmax()) if votes.any() else len(FUNCTION_WORDS)
    stems = hashed([word[:STEM_BYTES] for word in words])
    shift = np.uint64(64 - TABLE_BITS)
    half = np.uint64(1 << (TABLE_BITS - 1))
    return np.stack([own >> shift >> np.uint64(1),
                     (stems >> shift >> np.uint64(1)) + half]).astype(np.int32), language


@dataclass
class TextClassifier:
    """Hashed word embeddings, filters of several widths, the largest response of each, and a
    logistic output. ``thresholds`` has one value for each language."""

    table: np.ndarray
    filters: list[np.ndarray]
    output: np.ndarray
    bias: float = 0.0
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(len(_LANGUAGES)))

    def respond(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest response of every filter over a text, and where it is. Shorter texts than a
        filter are padded with nothing."""
        words = self.table[rows].sum(axis=0)
        best, places = [], []
        for weights in self.filters:
            width = len(weights)
            padded = words if len(words) >= width else np.concatenate(
                [words, np.zeros((width - len(words), DIMENSIONS), np.float32)])
            n = len(padded) - width + 1
            response = padded[:n] @ weights[0]
            for i in range(1, width):
                response += padded[i:n + i] @ weights[i]
            places.append(response.argmax(axis=0))
            best.append(response.max(axis=0))
        return np.maximum(np.concatenate(best) - FLOOR, 0), np.concatenate(places)

    def parameters(self) -> np.ndarray:
        """All that is learnt by steps, in one array."""
        return np.concatenate([self.table.ravel(), *(weights.ravel() for weights in self.filters),
                               self.output, [self.bias]]).astype(np.float32)

    def changed(self, parameters: np.ndarray) -> TextClassifier:
        """A copy with other :meth:`parameters`."""
        sizes = [self.table.size, *(weights.size for weights in self.filters), self.output.size]
        table, *filters, output, bias = np.split(parameters, np.cumsum(sizes))
        return TextClassifier(table.reshape(self.table.shape).copy(),
                              [new.reshape(old.shape).copy() for new, old in zip(filters, self.filters)],
                              output.copy(), float(bias[0]), self.thresholds.copy())

    def logit(self, rows: np.ndarray) -> float:
        return float(self.respond(rows)[0] @ self.output + self.bias)

    def learn(self, rows: np.ndarray, label: int) -> None:
        """One gradient step; only the windows with the largest responses take part."""
        pooled, places = self.respond(rows)
        error = 1 / (1 + np.exp(-np.clip(pooled @ self.output + self.bias, -30, 30))) - label
        back = np.where(pooled > 0, error * self.output, 0)
        self.output -= RATE * error * pooled / (1 + pooled @ pooled) ** 0.5
        self.bias -= RATE * error
        for number, weights in enumerate(self.filters):
            for one in range(FILTERS):
                slope, start = back[number * FILTERS + one], places[number * FILTERS + one]
                for i in range(min(len(weights), rows.shape[1] - start)) if slope else ():
                    at = rows[:, start + i]
                    step = RATE * slope * weights[i, :, one]
                    weights[i, :, one] -= RATE * slope * self.table[at].sum(axis=0) / 10
                    self.table[at] -= step


def packed(rows: np.ndarray) -> bytes:
    """Word rows in two bytes each: words and stems each have half of the table's 2^17 rows."""
    return rows.astype(np.uint16).tobytes()


def unpacked(rows: bytes) -> np.ndarray:
    words = np.frombuffer(rows, np.uint16).reshape(2, -1).astype(np.int32)
    words[1] += 1 << (TABLE_BITS - 1)
    return words


def _read_labelled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    marks = _language_words()
    for batch in batches:
        read_texts = [read(text, marks) for text in batch["text"]]
        yield batch.drop(columns="text").assign(language=[x[1] for x in read_texts],
                                                rows=[packed(x[0]) for x in read_texts])


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many texts of each class a partition has each word."""
    seen = np.zeros((2, 1 << TABLE_BITS), np.int64)
    for batch in batches:
        for rows, label in zip(batch["rows"], batch["label"]):
            seen[label, np.unique(unpacked(rows))] += 1
    at = np.flatnonzero(seen.any(axis=0))
    yield pd.DataFrame({"word": at, "clean": seen[0, at], "toxic": seen[1, at]})


def _untrained(fitted: DataFrame, n_texts: np.ndarray) -> TextClassifier:
    """A classifier whose embeddings start from the log odds of documents with the word.

    Under max pooling only few words of a text are ever corrected, so training goes on from there.
    """
    draws = np.random.default_rng(3)
    counts = fitted.select("rows", "label").mapInPandas(_count_words, "word int, clean long, toxic long").groupBy(
        "word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toPandas()
    seen = np.zeros((2, 1 << TABLE_BITS))
    seen[:, counts["word"].to_numpy(int)] = counts[["clean", "toxic"]].to_numpy(float).T
    shares = (n_texts + 1) / (n_texts.sum() + 2)
    odds = np.log(seen[1] / shares[1] + 1) - np.log(seen[0] / shares[0] + 1)
    support = seen.sum(axis=0)
    table = draws.normal(0, 0.01, (1 << TABLE_BITS, DIMENSIONS)).astype(np.float32)
    table[:, 0] = odds * support / (support + RARE_WORD)
    filters = [draws.normal(0, 0.05, (width, DIMENSIONS, FILTERS)).astype(np.float32)
               for width in WIDTHS]
    for weights in filters:
        weights[:, 0] += 1 / len(weights)
    n_outputs = FILTERS * len(WIDTHS)
    return TextClassifier(table, filters, np.full(n_outputs, 1 / n_outputs, np.float32), -3.0)


def _train_share(start: Broadcast, turn: int):
    """Pass over the texts of one share; return what that changes in the classifier."""
    def learn(share: pd.DataFrame) -> pd.DataFrame:
        before = start.value.parameters()
        model = start.value.changed(before)
        share = share.sort_values(["rows", "label"])
        texts, labels = [unpacked(rows) for rows in share["rows"]], share["label"].to_numpy(int)
        draws = np.random.default_rng([turn, int(share["share"].iloc[0])])
        for _ in range(max(PASSES, LEAST_STEPS // len(texts)) // ROUNDS):
            for i in draws.permutation(len(texts)):
                model.learn(texts[i], labels[i])
        change = model.parameters() - before
        at = np.flatnonzero(change)
        return pd.DataFrame({"place": at, "change": change[at]})
    return learn


def _calibrate(model: TextClassifier, aside: DataFrame) -> None:
    """Set a threshold for each language from the texts set aside, counted by logits of two digits."""
    shared = aside.sparkSession.sparkContext.broadcast(model)

    def logits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shared.value.logit(unpacked(rows)) for rows in batch["rows"]]
            yield pd.DataFrame({"language": batch["language"], "label": batch["label"],
                                "logit": np.rint(np.clip(found, -100, 100) * 100)})

    found = (aside.select("language", "label", "rows").mapInPandas(logits, "language int, label int, logit int")
             .groupBy("language", "logit").agg(F.sum(1 - F.col("label")).alias("clean"),
                                               F.sum("label").alias("toxic")).toPandas())
    common = _threshold(found, 0.0, 5)
    for language in range(len(_LANGUAGES)):
        model.thresholds[language] = _threshold(found[found["language"] == language], common, 20)


def _threshold(found: pd.DataFrame, otherwise: float, least: int) -> float:
    """The middle of the gap between logits that gives the fewest errors; ``otherwise`` with fewer
    than ``least`` texts of a class."""
    counts = found.groupby("logit")[["clean", "toxic"]].sum()
    if counts.sum().min() < least:
        return otherwise
    logits, clean, toxic = counts.index.to_numpy(float) / 100, counts["clean"], counts["toxic"]
    errors = np.concatenate([[0], np.cumsum(toxic)]) + np.concatenate([np.cumsum(clean[::-1])[::-1], [0]])
    best = np.flatnonzero(errors == errors.min())
    edges = np.concatenate([[logits[0] - 1], logits, [logits[-1] + 1]])
    widest = best[np.argmax(edges[best + 1] - edges[best])]
    return float((edges[widest] + edges[widest + 1]) / 2)


def _scorer(spark: SparkSession, model: TextClassifier):
    """A column function from text bytes to score and language of the text."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("score double, text_language string")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        marks, model = _language_words(), shared.value
        for texts in batches:
            scores, languages = [], []
            for text in texts:
                rows, language = read(text, marks)
                above = model.logit(rows) - model.thresholds[language]
                scores.append(1 / (1 + np.exp(-np.clip(above, -30, 30))))
                languages.append(_LANGUAGES[language])
            yield pd.DataFrame({"score": scores, "text_language": languages})

    return score


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> TextClassifier:
    """Learn from the whole texts of all labelled documents outside the held-out fold."""
    known = labelled_ids(labels, "toxic", FOLDS, HELD_OUT)
    texts = docs.select("doc_id", text_bytes()).join(known, F.col("doc_id") == F.col("labelled_id")).select(
        "text", "label", F.xxhash64("doc_id", F.lit(1)).alias("draw"),
        (F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(CALIBRATION_FOLDS)) == 0).alias("aside"))
    found = stored(texts.mapInPandas(
        _read_labelled, "label int, draw long, aside boolean, language int, rows binary"), "labelled-texts")
    fitted = found.filter(~F.col("aside"))
    toxic, n_texts, n_bytes = fitted.agg(F.sum("label"), F.count("*"), F.sum(F.octet_length("rows"))).first()
    model = _untrained(fitted, np.array([n_texts - (toxic or 0), toxic or 0]))
    shares = fitted.select("rows", "label", F.pmod("draw", F.lit(1 + (n_bytes or 0) // SHARE_BYTES)).alias("share"))
    for turn in range(ROUNDS):
        start = docs.sparkSession.sparkContext.broadcast(model)
        changes = (shares.groupBy("share").applyInPandas(_train_share(start, turn), "place int, change double")
                   .groupBy("place").agg(F.avg("change").alias("change")).toPandas())
        parameters = model.parameters()
        parameters[changes["place"].to_numpy(int)] += changes["change"].to_numpy(np.float32)
        model = model.changed(parameters)
    _calibrate(model, found.filter("aside"))
    return model


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text: ``doc_id, held_out, score, predicted, text_language``.

    A score of 0.5 is the threshold of the text's language, which is told from its words alone.
    Null and empty texts get the score of a text without any signal. Repeated rows and rows
    without id are scored like all others.
    """
    score = _scorer(docs.sparkSession, fit_toxicity(docs, labels))
    scored = docs.select("doc_id", score(text_bytes()).alias("scored"))
    return scored.select("doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"),
                         "scored.score",
                         (F.col("scored.score") >= TOXIC_SCORE).cast("int").alias("predicted"),
                         "scored.text_language")


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text scores below the threshold of its language."""
    score = _scorer(docs.sparkSession, fit_toxicity(docs, labels))
    return (docs.select("*", score(text_bytes()).alias("_scored"))
            .filter(F.col("_scored.score") < TOXIC_SCORE).drop("_scored"))


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    return toxicity(spark.read.parquet(f"{folder}/documents.parquet"),
                    spark.read.parquet(f"{folder}/labels.parquet"))
