"""Benchmark passages against a search word by word."""

import hashlib
import random
import re

from usagelens.llm import decontaminate
from usagelens.llm.decontaminate import contamination, without_benchmarks

DOCS = "text string, doc_id long, spans string, _row int"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, benchmark):
    result = []
    for _, text, in docs:
        words, hit, items = words_of(text), set(), set()
        for item_id, item in benchmark:
            item = words_of(item)
            for i in range(max(1, len(item) - 9) if item else 0):
                window = item[i:i + 10]
                for j in range(len(words) - len(window) + 1):
                    if words[j:j + len(window)] == window:
                        hit |= set(range(j, j + len(window)))
                        items |= {str(item_id)} - {"None"}
        result.append((len(words), len(hit), len(items),
                       hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit)))
    return result


def made_up(seed):
    # Made-up texts over few words, so that windows overlap and repeat.
    rng = random.Random(seed)

    def text(n):
        return "".join(rng.choice(["a", "B", "ç9", "Été", "x1"]) + rng.choice([" ", "-", "\n", "_!"])
                       for _ in range(n))
    benchmark = [(i, text(n)) for i, n in enumerate([30, 12, 10, 9, 4, 25, 10])]
    benchmark += [(None, benchmark[0][1][:60]), (5, "zebra Q"), (8, None), (9, "...")]
    docs = [(i, text(rng.randint(0, 80))) for i in range(40)]
    docs += [(90, text(20) + benchmark[0][1] + text(20)), (2 ** 53 + 1, "  " + benchmark[5][1].upper()),
             (None, "Zebra, q!"), (None, None), (91, ""), (91, ""), (92, "word " * 30_000 + benchmark[1][1])]
    return docs, benchmark


def frames(spark, docs, benchmark):
    return (spark.createDataFrame([(text, doc_id, "mine", 7) for doc_id, text in docs], DOCS),
            spark.createDataFrame(benchmark, "item_id long, text string"))


def test_hits_equal_a_plain_search(spark, monkeypatch):
    docs, benchmark = made_up(1)
    expected = sorted((str(d[0]), *row) for d, row in zip(docs, brute_force(docs, benchmark)))
    for most in (decontaminate.BROADCAST_WINDOWS, 7):
        monkeypatch.setattr(decontaminate, "BROADCAST_WINDOWS", most)
        found = contamination(*frames(spark, docs, benchmark)).collect()
        assert sorted((str(r.doc_id), *r[1:6]) for r in found) == expected


def test_passages_are_cut_out_and_other_columns_kept(spark):
    # Made-up texts.
    item = "one two three four five six seven eight nine ten eleven"
    docs = [(1, f"(Before, {item}; after."), (2, "nothing here"), (3, None), (4, item), (5, f"{item}! {item}")]
    rows, benchmark = frames(spark, docs, [(1, item)])
    cut = without_benchmarks(rows, benchmark, most=1.0)
    assert cut.columns == rows.columns
    assert sorted(map(tuple, cut.collect()), key=lambda r: r[1]) == [
        ("(Before, after.", 1, "mine", 7), ("nothing here", 2, "mine", 7), (None, 3, "mine", 7),
        ("", 4, "mine", 7), ("", 5, "mine", 7)]
    assert sorted(r.doc_id for r in without_benchmarks(rows, benchmark).collect()) == [2, 3]


def test_empty_tables(spark):
    docs, benchmark = frames(spark, [(1, "a b")], [(1, "a")])
    assert contamination(docs.limit(0), benchmark).count() == 0
    assert [r.n_hit for r in contamination(docs, benchmark.limit(0)).collect()] == [0]
