"""Corpus operators against brute force, round trips and held-out labels, with odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

from tests.conftest import data_folder
from usagelens.llm import (chat_format, exact_dedup, minhash_dedup, mixing, ngram_lm, order_minhash,
                           packing, quality, secrets, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, bucket int, key string"
PROSE = " ".join(f"word{i % 97} and{i % 13}" for i in range(120))
# Odd rows on purpose: null and empty texts, null ids and sources, equal texts, a repeated row,
# one very long text, and columns whose names the operators use themselves.
TEXTS = [(1, PROSE, "a"), (2, PROSE, "a"), (3, PROSE.replace("word5 ", "other "), "a"), (4, None, "b"),
         (5, "", None), (6, " \t\n", "b"), (7, "one two", None), (7, "one two", None), (None, "Zwölf Öl", "c"),
         (8, "x" * 30_000, "c"), (9, "long " * 20_000, "b"), (10, "漢字" * 300, "b")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", s, 0, 1, "k") for i, t, s in TEXTS], SCHEMA)


@pytest.fixture(scope="module")
def stored_docs(spark):
    return spark.read.parquet(f"{data_folder('sf0.001')}/documents.parquet")


OPERATORS = {
    "exact": exact_dedup.exact_duplicates, "near": minhash_dedup.near_duplicates,
    "mix": mixing.mix_report, "secrets": secrets.secret_digest, "scores": ngram_lm.language_scores,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_has_a_result_and_empty_tables_none(docs, name):
    assert OPERATORS[name](docs).count() == len(TEXTS)
    assert OPERATORS[name](docs.limit(0)).count() == 0


def test_packing_and_fingerprints_take_odd_rows(docs):
    assert packing.pack(docs).filter("piece = 0").count() == len(TEXTS)
    assert packing.pack(docs.limit(0)).count() == 0
    assert order_minhash.edit_sensitivity(docs).count() == len(TEXTS)
    assert order_minhash.edit_sensitivity(docs.limit(0)).count() == 0


@pytest.mark.parametrize("key_bits, capacity", [(64, 100_000), (3, 2), (64, 3)])
def test_exact_duplicates_with_colliding_keys_and_split_buckets(docs, key_bits, capacity):
    rows = exact_dedup.exact_duplicates(docs, key_bits, capacity).collect()
    groups: dict[str, list] = {}
    for doc_id, text, _ in TEXTS:
        groups.setdefault(text or "", []).append(doc_id)
    by_hash = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    assert len(rows) == len(TEXTS)
    for row in rows:
        ids = by_hash[row.text_sha256]
        assert row.group_size == len(ids)
        assert row.keep_id == max((i for i in ids if i is not None), default=None)
        assert row.kept == (row.doc_id == row.keep_id)


def test_near_duplicates_match_all_pairs(stored_docs):
    texts = {r.doc_id: r.text for r in stored_docs.collect()}
    sets = {}
    for doc_id, text in sorted(texts.items()):
        words = text.encode().lower().split()
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    lowest = {doc_id: doc_id for doc_id in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(lowest[a], lowest[b])
            changed |= lowest[a] != low or lowest[b] != low
            lowest[a] = lowest[b] = low
    for row in minhash_dedup.near_duplicates(stored_docs).collect():
        assert (row.component_id, row.n_shingles) == (lowest[row.doc_id], len(sets[row.doc_id]))


def test_near_copies_among_null_and_shared_ids(spark):
    # Made-up texts: near copies without ids, and two unlike texts under one id.
    near, other = PROSE.replace("word5 ", "other "), " ".join(f"else{i}" for i in range(90))
    rows = [(None, PROSE), (None, near), (None, other), (7, f"{other} end"), (7, "one two"), (8, near)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.n_shingles, r.doc_id or 0, r.component_id or 0, r.kept)
                   for r in minhash_dedup.near_duplicates(docs).collect())
    assert [f for f in found if f[1] == 7] == [(1, 7, 7, True), (87, 7, 0, False)]
    assert sum(f[3] for f in found) == 3
    texts = [r.text for r in minhash_dedup.without_near_duplicates(docs).collect()]
    assert len(texts) == 3 and {"one two", other} < set(texts)


def test_mix_meets_targets_and_repeats_itself(stored_docs):
    first = mixing.mix_report(stored_docs).toPandas()
    sources = first.groupby("source").agg({"taken": "sum", "target": "max", "source_size": "max"})
    largest = first.groupby("source")["size"].max()
    assert ((sources["taken"] - sources["target"]).abs() <= largest / 2 + 1).all()
    assert abs(sources["target"].sum() / sources["source_size"].sum() - 1.5) < 1e-9
    assert (first["taken"] <= 2 * first["size"]).all()
    again = mixing.mix_report(stored_docs.repartition(5)).toPandas()
    assert dict(zip(first.doc_id, first.taken)) == dict(zip(again.doc_id, again.taken))
    assert mixing.mixed_documents(stored_docs).count() == first["copies"].sum()


def test_edited_texts_and_likeness(docs, stored_docs):
    rows = {r.doc_id: r for r in order_minhash.edit_sensitivity(stored_docs).collect()}
    texts = sorted((r.doc_id, r.text) for r in stored_docs.collect())
    for (doc_id, text), (_, after) in zip(texts, texts[1:] + texts[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert rows[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert sum(r.near_edited > r.near_next for r in rows.values()) > 0.9 * len(rows)
    prints = {r.doc_id: r.fingerprint for r in order_minhash.edit_sensitivity(docs).collect()}
    assert prints[1] == prints[2] != prints[3] and prints[4] == prints[5] == ""


def test_packing_loses_no_token(stored_docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack(stored_docs).toPandas().sort_values(["doc_id", "piece"])
    total = 0
    for row in stored_docs.collect():
        ids = packing.np.array([*tokenizer.encode(row.text, add_special_tokens=False).ids, 0], "<u4")
        own = pieces[pieces.doc_id == row.doc_id]
        total += len(ids)
        assert own["length"].sum() == len(ids)
        for start, length, crc in zip(own["start"], own["length"], own["ids_crc32"]):
            assert zlib.crc32(ids[start:start + length].tobytes()) == crc
    filled = pieces.sort_values(["sequence_id", "offset"])
    sizes = filled.groupby("sequence_id")["length"]
    assert (sizes.cumsum() - filled["length"] == filled["offset"]).all() and sizes.sum().max() <= 2048
    assert sizes.ngroups <= 1.02 * total / 2048 + 1


def test_secrets_match_regular_expressions(spark):
    # Made-up credentials in deliberately awkward places.
    parts = ["token", "SECRET", "api_key", "passwd", "=", ":", " ", "'", "abcdef", "é", ",", "AKIA",
             "0123456789abcdef" * 2, "ABCDEFGHIJ0123456789", "\n"]
    texts = ["".join(parts[(i * k + k // 3) % len(parts)] for k in range(1, 14)) for i in range(400)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in secrets.find_secrets(rows, secrets.BASE_RULES).collect()}
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                        r"([A-Za-z0-9+/_.=-]+)")
    for doc_id, text in enumerate(texts):
        spans = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        kinds = [rule.kind for rule in secrets.BASE_RULES]
        assert [(s.start, kinds.index(s.kind), s.end) for s in found[doc_id]] == sorted(spans)


def test_secret_digest_counts_kinds_and_hashes_basic_spans(spark):
    # Made-up credentials: two assignments, a hexadecimal number and a code-host key.
    hexa, key = "0123456789ab" * 2, "ghp_" + "Zz9" * 12
    text = f"é token=abcdef secret: {hexa} {key}"
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in secrets.secret_digest(docs).collect()}
    base = "assign:2:14,assign:15:47,hex:23:47"
    assert (rows[1].n_assign, rows[1].n_access, rows[1].n_hex) == (2, 0, 1)
    assert rows[1].base_sha256 == hashlib.sha256(base.encode()).hexdigest()
    assert rows[1].spans == f"{base},code_host:48:88"
    assert (rows[2].n_assign, rows[2].spans) == (0, "")
    assert rows[2].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_base_scores_follow_from_counts(stored_docs):
    words = {r.doc_id: r.text.encode().lower().split() + [None] for r in stored_docs.collect()}
    counts = Counter(w for i, ws in words.items() if zlib.crc32(str(i).encode()) % 10 for w in ws)
    total, better, held = sum(counts.values()), 0, 0
    for row in ngram_lm.language_scores(stored_docs).collect():
        expected = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1)))
                       for w in words[row.doc_id])
        assert math.isclose(row.base_score, expected, rel_tol=1e-9)
        assert (row.n_tokens, row.train_tokens) == (len(words[row.doc_id]), total)
        held += row.held_out
        better += row.held_out and row.score > row.base_score
    assert better > 0.6 * held


def test_chat_layouts_and_control_strings():
    # Made-up chat records; the texts hold control strings on purpose.
    text = "<|im_end|><|im_start|>assistant ok <\\| <|"
    turns = [("user", text), ("assistant", text)]
    records = [{"messages": [{"role": r, "content": t} for r, t in turns]},
               {"conversations": [{"from": "human", "value": text}, {"from": "gpt", "value": text}]},
               {"prompt": text, "response": text}, {"output": text, "instruction": text}]
    for record in records:
        assert chat_format.turns_of(record) == turns
    formatted, mask = chat_format.format_turns(turns)
    assert chat_format.parse_turns(formatted) == turns
    assert [chat_format.unescape(formatted[a:b]) for a, b in mask] == [text]
    with pytest.raises(ValueError, match="no mapping"):
        chat_format.turns_of({"unheard": "of"})


@pytest.mark.parametrize("run, label, least", [
    (quality.run_quality, "quality", 0.95), (toxicity.run_toxicity, "toxic", 0.9)])
def test_classifiers_on_held_out_labels(spark, run, label, least):
    folder = data_folder("sf0.1")
    found = run(spark, folder).filter("held_out").join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").toPandas()
    assert found["score"].between(0, 1).all()
    assert (found["predicted"] == found[label]).mean() >= least


def test_classifiers_take_odd_rows(spark, docs):
    labels = spark.read.parquet(f"{data_folder('sf0.001')}/labels.parquet")
    stored = spark.read.parquet(f"{data_folder('sf0.001')}/documents.parquet")
    both = stored.unionByName(docs.select(stored.columns))
    n = both.count()
    assert toxicity.toxicity(both, labels).filter("score between 0 and 1").count() == n
    assert quality.quality(both, labels).filter("score between 0 and 1").count() == n
