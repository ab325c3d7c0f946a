"""Score texts with an n-gram trie in memory-mapped files on shared storage."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.labelled import fold
from usagelens.llm.ngram_trie import TriePart, firsts, save
from usagelens.llm.storage import as_text, shared_mount, with_long_ids
from usagelens.llm.words import hashed, mixed, text_bytes, words_of

FOLDS, HELD_OUT, ADDED = 10, 0, 0.1
# A context of one or two words counts as if so many more words had followed it, spread as the
# shorter context foretells. Chosen for the best scores of texts outside the training set.
AFTER_ONE, AFTER_TWO = 300.0, 3.0
# Text that one part of the trie covers, so that parts stay small however large the corpus is.
PART_BYTES = 24_000_000
# Of so many parts, the words after one first word may take one more: no part holds all that
# follows a very frequent word.
PARTS_PER_SPREAD = 16
# Tokens that a task gathers before it counts or scores them.
GATHERED_TOKENS = 4_000_000
END = mixed(np.array([0x0E4D], np.uint64))[0]
_32 = np.uint64(32)
COUNTED = "part int, words binary, word_counts binary, pairs binary, fans binary, thirds binary, counts binary"


def tokens_of(text: bytes) -> np.ndarray:
    """Hashes of the words of a text and of its end."""
    return np.append(mixed(hashed(words_of(text))), END)


def triples_of(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token but the last: its code and the next one's in one number, and the code of
    the one after that. Nothing follows an end, which has the code 0."""
    codes = np.maximum(tokens >> _32, np.uint64(1))
    thirds = np.append(codes[2:], np.uint64(0)).astype(np.uint32)[:len(tokens) - 1]
    thirds[tokens[1:] == END] = 0
    return (codes[:-1] << _32) | codes[1:], thirds


def part_of_pair(first: np.ndarray, second: np.ndarray, n_parts: int) -> np.ndarray:
    spread = np.uint64(1 + n_parts // PARTS_PER_SPREAD)
    return ((first % np.uint64(n_parts) + second % spread) % np.uint64(n_parts)).astype(np.int32)


def by_part(part: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each part that occurs, and the places where it does, in order."""
    order = np.argsort(part, kind="stable")
    edges = np.append(firsts(part[order]), len(part))
    for start, end in zip(edges, edges[1:]):
        yield int(part[order[start]]), order[start:end]


def distinct_triples(pairs: np.ndarray, thirds: np.ndarray, counts: np.ndarray
                     ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct triples and the sums of their counts."""
    order = np.lexsort((thirds, pairs))
    pairs, thirds, counts = pairs[order], thirds[order], counts[order]
    del order
    new = np.ones(len(pairs), bool)
    new[1:] = (pairs[1:] != pairs[:-1]) | (thirds[1:] != thirds[:-1])
    at = np.flatnonzero(new)
    return pairs[at], thirds[at], (
        np.add.reduceat(counts, at, dtype=np.int64) if len(at) else counts.astype(np.int64))


def gathered_texts(texts: Iterator[bytes]) -> Iterator[list[np.ndarray]]:
    """Tokens of whole texts, in lists of about ``GATHERED_TOKENS``."""
    gathered: list[np.ndarray] = []
    n_tokens = 0
    for text in texts:
        gathered.append(tokens_of(text))
        n_tokens += len(gathered[-1])
        if n_tokens >= GATHERED_TOKENS:
            yield gathered
            gathered, n_tokens = [], 0
    if gathered:
        yield gathered


def _count(n_parts: int):
    """Count the words and triples of a partition; one row for each part of the trie they touch."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for texts in gathered_texts(text for batch in batches for text in batch["text"]):
            tokens = np.concatenate(texts)
            texts.clear()
            rows: dict[int, dict[str, bytes]] = {}
            words, word_counts = np.unique(tokens, return_counts=True)
            for part, at in by_part((words % np.uint64(n_parts)).astype(np.int32)):
                rows[part] = {"words": words[at].tobytes(), "word_counts": word_counts[at].tobytes()}
            within = tokens[:-1] != END
            part = part_of_pair(tokens[:-1][within], tokens[1:][within], n_parts)
            pairs, thirds = (codes[within] for codes in triples_of(tokens))
            for number, at in by_part(part):
                found, third, n = distinct_triples(pairs[at], thirds[at], np.ones(len(at), np.uint32))
                starts = firsts(found)
                rows.setdefault(number, {}).update(
                    pairs=found[starts].tobytes(), thirds=third.tobytes(), counts=n.astype(np.uint32).tobytes(),
                    fans=np.diff(np.append(starts, len(found))).astype(np.uint32).tobytes())
            del tokens, words, word_counts, within, part, pairs, thirds
            while rows:
                number, row = rows.popitem()
                columns = {name.split()[0]: [row.get(name.split()[0], b"")] for name in COUNTED.split(", ")[1:]}
                yield pd.DataFrame({"part": [number]} | columns)
    return count


def _write_part(folder: str, n_bytes: int):
    """Merge the counts of one part, and write its words and its trie."""
    def write(rows: pa.Table) -> pa.Table:
        def column(name: str, kind: type) -> np.ndarray:
            """The numbers of all rows, read in place and copied once."""
            return np.concatenate([np.frombuffer(value.as_buffer(), kind) for value in rows[name] if len(value.as_buffer())]
                                  or [np.empty(0, kind)])

        part = rows["part"][0].as_py()
        words, place = np.unique(column("words", np.uint64), return_inverse=True)
        counts = np.zeros(len(words), np.int64)
        np.add.at(counts, place, column("word_counts", np.int64))
        save(f"{folder}/words-{part}", {"words": words, "counts": counts})
        totals = pa.table({"n_words": [len(words)], "n_tokens": [int(counts.sum())]})
        del words, place, counts
        triples = distinct_triples(np.repeat(column("pairs", np.uint64), column("fans", np.uint32)),
                                   column("thirds", np.uint32), column("counts", np.uint32))
        TriePart.of(*triples, n_bytes, AFTER_TWO).save(f"{folder}/trie-{part}")
        return totals
    return write


@dataclass
class LanguageModel:
    """Where the parts of the trie lie, and the totals of the corpus.

    A word's probability is its share among the words after the two before it, smoothed by its
    probability after the last one alone, and that by its frequency in the corpus.
    """

    folder: str
    n_parts: int
    n_bytes: int
    n_tokens: int
    n_words: int

    def _word_counts(self, tokens: np.ndarray) -> np.ndarray:
        words, place = np.unique(tokens, return_inverse=True)
        counts = np.zeros(len(words), np.int64)
        for part, at in by_part((words % np.uint64(self.n_parts)).astype(np.int32)):
            if os.path.isdir(f"{self.folder}/words-{part}"):
                known, n = (np.load(f"{self.folder}/words-{part}/{name}.npy", mmap_mode="r")
                            for name in ("words", "counts"))
                if len(known):
                    near = np.minimum(np.searchsorted(known, words[at]), len(known) - 1)
                    counts[at] = np.where(known[near] == words[at], n[near], 0)
        return counts[place]

    def _shares(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each token: how often it follows the one before it, and its share after the two
        before it; 0 across texts."""
        pair_counts, shares = np.zeros(len(tokens)), np.zeros(len(tokens) + 1)
        within = np.flatnonzero(tokens[:-1] != END)
        pairs, thirds = triples_of(tokens)
        part = part_of_pair(tokens[within], tokens[within + 1], self.n_parts)
        for number, places in by_part(part):
            if os.path.isdir(f"{self.folder}/trie-{number}"):
                at = within[places]
                # In the order of the trie, neighbouring searches touch the same pages.
                at = at[np.argsort(pairs[at])]
                pair, triple = TriePart.map(f"{self.folder}/trie-{number}").find(pairs[at], thirds[at])
                pair_counts[at + 1] = pair * self.n_bytes
                shares[at + 2] = np.where(thirds[at] > 0, triple, 0)
        return pair_counts, shares[:-1]

    def score(self, texts: list[np.ndarray]) -> pd.DataFrame:
        """Token counts and log probabilities of texts given as token hashes."""
        tokens, starts = np.concatenate(texts), np.cumsum([0, *map(len, texts[:-1])])

        def before(values: np.ndarray) -> np.ndarray:
            shifted = np.roll(values, 1)
            shifted[starts] = 0
            return shifted

        counts = self._word_counts(tokens)
        pair_counts, shares = self._shares(tokens)
        alone = (counts + ADDED) / (self.n_tokens + ADDED * (self.n_words + 1))
        after_one = (pair_counts + AFTER_ONE * alone) / (before(counts) + AFTER_ONE)
        after_two = shares + after_one * AFTER_TWO / (before(pair_counts) + AFTER_TWO)
        return pd.DataFrame({"n_tokens": [len(text) for text in texts],
                             "n_known": np.add.reduceat((counts > 0).astype(np.int64), starts),
                             "base_score": np.add.reduceat(np.log10(alone), starts),
                             "score": np.add.reduceat(np.log10(np.minimum(after_two, 1)), starts)})


def train(docs: DataFrame) -> LanguageModel:
    """Count all words, pairs and triples of the whole texts of ``docs`` and write the trie."""
    texts = docs.select(text_bytes())
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_parts = 1 + n_bytes // PART_BYTES
    folder = shared_mount(docs.sparkSession, "ngrams")
    parts = texts.mapInPandas(_count(n_parts), COUNTED).groupBy("part").applyInArrow(
        _write_part(folder, n_bytes), "n_words long, n_tokens long")
    n_words, n_tokens = parts.agg(F.sum("n_words"), F.sum("n_tokens")).first()
    return LanguageModel(folder, n_parts, n_bytes, n_tokens or 0, n_words or 0)


def language_scores(docs: DataFrame) -> DataFrame:
    """Log probabilities of every whole text under a model of the documents outside one fold.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``. Tokens are
    words in lower case and one end per text. ``base_score`` uses the frequencies of single
    words alone, with ``ADDED`` for each; ``score`` also knows the two words before. Null text is
    empty and has only its end. Repeated rows, and rows without id, count each time. An empty
    table gives no rows; very long texts are scored whole.
    """
    held_out = fold(F.col("doc_id"), FOLDS) == HELD_OUT
    model = train(docs.filter(~held_out))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            start = 0
            for texts in gathered_texts(batch["text"]):
                ids = batch["doc_id"].iloc[start:start + len(texts)]
                yield model.score(texts).assign(doc_id=ids.to_numpy())
                start += len(texts)

    scored = with_long_ids(docs.select(as_text("doc_id"), text_bytes()).mapInPandas(
        score, "doc_id string, n_tokens long, n_known long, base_score double, score double"), "doc_id")
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score",
                         "score")


def run_language_scores(spark: SparkSession, folder: str) -> DataFrame:
    return language_scores(spark.read.parquet(f"{folder}/documents.parquet"))
