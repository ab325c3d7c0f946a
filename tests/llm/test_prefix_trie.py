"""The conversation trie against a version that writes out every rebuilt conversation."""

import hashlib
import random

import pytest

from usagelens.llm import prefix_trie as trie_module
from usagelens.llm.prefix_trie import BASES, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, base_id long"


def brute_force(turns, forks):
    stored = {}
    for conv, turn, role, text in turns:
        stored.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    stored = {conv: [row[2:] for row in sorted(rows)] for conv, rows in stored.items()}
    rebuilt = {}
    for conv, own in stored.items():
        base, head = forks.get(conv, (conv, 0))
        rebuilt[conv] = tuple(stored.get(base, [])[:head] + own[head:])
    nodes = {}
    for conv, rows in rebuilt.items():
        for depth in range(len(rows) + 1):
            nodes.setdefault(rows[:depth], []).append(conv)
    result = set()
    for node, members in nodes.items():
        below = [n for n in nodes if n[:len(node)] == node]
        ends = ",".join(str(c) for c in sorted(members) if rebuilt[c] == node)
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in nodes if m)]
        result.add((min(members), len(node), min(nodes[node[:-1]]) if node else None, len(members),
                    len(children), len(leaves),
                    sum((len(nodes[n]) - 1) * len(n[-1][1]) for n in below if n),
                    hashlib.sha256(ends.encode()).hexdigest()))
    return result


def made_up(seed, longest=7):
    # Made-up chats over few texts, so that many of them begin alike.
    rng = random.Random(seed)
    turns, forks = [], {}
    for conv in range(60):
        conv = conv + 2 ** 53 if conv > 40 else conv
        for turn in range(rng.randint(1, longest)):
            place = None if rng.random() < 0.1 else turn
            turns.append((conv, place, rng.choice(["user", "assistant", None]),
                          rng.choice(["", "a", "bb", "naïve ☃", None])))
        if rng.random() < 0.8:
            forks[conv] = (rng.choice([0, 7, 9, 999, conv]), rng.randint(0, 5))
    return turns + turns[:3] + [(3, 1, "user", "x" * 70_000)], forks


def answer(spark, turns, forks, **options):
    rows = spark.createDataFrame([(*row, 1) for row in turns], SCHEMA)
    links = spark.createDataFrame([(c, b, h) for c, (b, h) in forks.items()],
                                  "conv_id long, base_id long, head int") if forks else None
    found = [tuple(row) for row in prefix_trie(rows, links, **options).collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_forks_equal_written_out_conversations(spark):
    turns, forks = made_up(1)
    assert answer(spark, turns, forks) == brute_force(turns, forks)


def test_long_conversations_and_many_children_are_split(spark, monkeypatch):
    monkeypatch.setattr(trie_module, "SECTION", 2)
    monkeypatch.setattr(trie_module, "MANY_CHILDREN", 1)
    monkeypatch.setattr(trie_module, "PIECE", 2)
    turns, forks = made_up(2)
    turns += [(5, turn, "user", "a") for turn in range(10, 60)]
    assert answer(spark, turns, forks) == brute_force(turns, forks)


def test_colliding_fingerprints_are_found(spark):
    # With 1 as base the order of turns doesn't count, so these two collide.
    turns = [(1, 0, "user", "a"), (1, 1, "user", "b"), (2, 0, "user", "b"), (2, 1, "user", "a")]
    assert answer(spark, turns, {}, bases=(1, BASES[0])) == brute_force(turns, {})
    with pytest.raises(ArithmeticError):
        answer(spark, turns, {}, bases=(1,))


def test_empty_table_and_rows_without_id(spark):
    assert answer(spark, [], {}) == set()
    assert answer(spark, [(None, 0, "user", "a")], {}) == set()
