"""The n-gram trie against plain dictionaries, and the model against its formula."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from usagelens.llm import ngram_lm
from usagelens.llm.ngram_trie import EliasFano, TriePart, quantised, restored


@pytest.mark.parametrize("steps", [[0], [0, 0, 0], [1] * 300, [0, 5_000, 0, 70_000, 1], [3, 0, 200] * 99])
def test_monotone_sequences_keep_their_values(steps):
    values = np.cumsum(steps)
    assert (EliasFano.of(values)[np.arange(len(values))] == values).all()


def test_shares_survive_one_byte():
    shares = np.array([1.0, 0.3, 1e-3, 1e-9])
    assert np.allclose(restored(quantised(shares, np.uint8)), shares, rtol=0.08)
    assert np.allclose(restored(quantised(shares, np.uint16)), shares, rtol=0.001)


def test_trie_finds_exactly_what_it_holds(tmp_path):
    random = np.random.default_rng(5)
    words = random.integers(1, 40, (3000, 3)).astype(np.uint64)
    triples = Counter(map(tuple, words.tolist()))
    pairs = Counter((a, b) for a, b, _ in words.tolist())
    made = ngram_lm.distinct_triples((words[:, 0] << np.uint64(32)) | words[:, 1],
                                     words[:, 2].astype(np.uint32), np.ones(len(words), np.int64))
    TriePart.of(*made, 10_000, 2.0).save(str(tmp_path / "part"))
    asked = random.integers(1, 44, (5000, 3)).astype(np.uint64)
    found = TriePart.map(str(tmp_path / "part")).find((asked[:, 0] << np.uint64(32)) | asked[:, 1],
                                                     asked[:, 2].astype(np.uint32))
    for (a, b, c), pair, triple in zip(asked.tolist(), *found):
        assert math.isclose(pair * 10_000, pairs[a, b], rel_tol=0.001)
        assert math.isclose(triple, triples[a, b, c] / (pairs[a, b] + 2), rel_tol=0.08)


@pytest.mark.parametrize("part_bytes", [24_000_000, 3_000])
def test_scores_follow_from_counts_of_triples(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(ngram_lm, "PART_BYTES", part_bytes)
    texts = {i: " ".join(f"w{(i * j * j) % 23}" for j in range(i % 50)) for i in range(400)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    tokens = {i: text.split() + ["</s>"] for i, text in texts.items()}
    trained = [ws for i, ws in tokens.items() if zlib.crc32(str(i).encode()) % 10]
    counts = [Counter(tuple(ws[i:i + n]) for ws in trained for i in range(len(ws) - n + 1))
              for n in (1, 2, 3)]
    total, distinct = sum(counts[0].values()), len(counts[0])

    def probability(words: tuple[str, ...]) -> float:
        seen = counts[len(words) - 1][words]
        if len(words) == 1:
            return (seen + 0.1) / (total + 0.1 * (distinct + 1))
        prior = ngram_lm.AFTER_ONE if len(words) == 2 else ngram_lm.AFTER_TWO
        return (seen + prior * probability(words[1:])) / (counts[len(words) - 2][words[:-1]] + prior)

    rows = ngram_lm.language_scores(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ws = tokens[row.doc_id]
        expected = sum(math.log10(probability(tuple(ws[max(i - 2, 0):i + 1]))) for i in range(len(ws)))
        assert abs(row.score - expected) <= 0.035 * len(ws)


def test_counts_of_a_part_are_merged_from_several_rows(tmp_path):
    # Made-up counts of one part, as two tasks would send them; the second has no triples.
    def numbers(kind, *values):
        return np.array(values, kind).tobytes()

    rows = pa.table({
        "part": pa.array([3, 3], pa.int32()), "words": [numbers(np.uint64, 5, 9), numbers(np.uint64, 9)],
        "word_counts": [numbers(np.int64, 1, 2), numbers(np.int64, 4)], "pairs": [numbers(np.uint64, 7 << 32 | 8), b""],
        "fans": [numbers(np.uint32, 2), b""], "thirds": [numbers(np.uint32, 1, 2), b""],
        "counts": [numbers(np.uint32, 3, 1), b""]})
    assert ngram_lm._write_part(str(tmp_path), 100)(rows).to_pylist() == [{"n_words": 2, "n_tokens": 7}]
    assert np.load(tmp_path / "words-3" / "counts.npy").tolist() == [1, 6]
    assert np.load(tmp_path / "trie-3" / "thirds.npy").tolist() == [1, 2]
