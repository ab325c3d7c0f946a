"""Find secrets in texts with one automaton for all rules."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.automaton import compiled
from usagelens.llm.storage import as_text, with_long_ids
from usagelens.llm.words import text_bytes


@dataclass(frozen=True)
class Rule:
    """A kind of secret: ``pattern`` as it is matched, greedily and leftmost first, and how long
    the match or its last ``value`` must be to count."""

    kind: str
    lead: str
    value: str
    least: int

    @property
    def pattern(self) -> str:
        return f"{self.lead}{self.value}+"

    @property
    def sign(self) -> str:
        """What the scan looks for: a lead with one character of a value, or without a lead the
        least value. Long counts behind leads would multiply the states of the automaton."""
        return f"{self.lead}{self.value}" if self.lead else f"{self.value}{{{self.least}}}"


def _any_case(word: str) -> str:
    return "".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in word)


_NAMES = "|".join(map(_any_case, ("password", "passwd", "secret", "token", "api_?key")))
BASE_RULES = (
    Rule("assign", f"""({_NAMES})["']?\\x20*[:=]\\x20*["']?""", "[A-Za-z0-9+/_.=-]", 6),
    Rule("access", "AKIA", "[A-Z0-9]", 16),
    Rule("hex", "", "[0-9a-f]", 24),
)
# Keys of well-known services have prefixes of their own, whatever stands before them.
MORE_RULES = (
    Rule("code_host", "gh[opsur]_", "[A-Za-z0-9]", 36),
    Rule("chat_bot", "xox[abprs]-", "[A-Za-z0-9-]", 20),
    Rule("maps", "AIza", "[A-Za-z0-9_-]", 35),
)
RULES = BASE_RULES + MORE_RULES


class Scanner:
    """One pass over the bytes of a text finds where some rule may match. Exact spans are then
    read around these places with the automaton of the rule alone."""

    def __init__(self, rules: Sequence[Rule]):
        rows, found = compiled([rule.sign for rule in rules], anywhere=True)
        # After these bytes no match that began before can go on: each state moves to the start.
        self.breaks = bytes(b for b in range(256) if all(row[b] == 0 for row in rows))
        self.is_break = [b in self.breaks for b in range(256)]
        # Rows refer to each other directly, and those that accept a rule are None: the scan
        # stops there.
        self.start: list = []
        linked = [self.start if i == 0 else None if accepted else []
                  for i, accepted in enumerate(found)]
        for row, target in zip(rows, linked):
            if target is not None:
                target.extend(linked[to] for to in row)
        self.rules = [(rule, *compiled([rule.pattern], anywhere=False)) for rule in rules]

    def stretches(self, text: bytes) -> Iterator[tuple[int, int]]:
        """Parts of the text between breaks that hold a match of some rule."""
        position = 0
        while position < len(text):
            # A view goes on behind a find without copying the rest of the text.
            row, rest = self.start, memoryview(text)[position:] if position else text
            for at, byte in enumerate(rest, position):
                row = row[byte]
                if row is None:
                    break
            else:
                return
            start, end = at, at
            while start and not self.is_break[text[start - 1]]:
                start -= 1
            while end < len(text) and not self.is_break[text[end]]:
                end += 1
            yield start, end
            position = end

    def spans(self, text: bytes) -> list[tuple[int, int, str]]:
        """Start, number of rule and end of every match that is long enough, in bytes."""
        found = []
        for first, last in self.stretches(text):
            for number, (rule, rows, accepted) in enumerate(self.rules):
                start = first
                while start < last:
                    state, end, at = 0, -1, start
                    while at < last and state >= 0:
                        state = rows[state][text[at]]
                        at += 1
                        if state >= 0 and accepted[state]:
                            end = at
                    if end < 0:
                        start += 1
                        continue
                    if self._value_length(rule, text[start:end]) >= rule.least:
                        found.append((start, number, end))
                    start = end
        return sorted(found)

    @staticmethod
    def _value_length(rule: Rule, match: bytes) -> int:
        return len(match) - _lead_length(rule, match)


@cache
def _lead(rule: Rule) -> tuple[list[list[int]], list[frozenset[int]]]:
    return compiled([rule.lead], anywhere=False)


def _lead_length(rule: Rule, match: bytes) -> int:
    """How much of a match stands before its value: the longest lead that leaves a value."""
    if not rule.lead:
        return 0
    rows, accepted = _lead(rule)
    state, length = 0, 0
    for at, byte in enumerate(match[:-1], 1):
        state = rows[state][byte]
        if state < 0:
            break
        if accepted[state]:
            length = at
    return length


@cache
def _scanner(rules: tuple[Rule, ...]) -> Scanner:
    return Scanner(rules)


def _scanned(rules: tuple[Rule, ...]):
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = _scanner(rules)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                spans, place, n_before = [], 0, 0
                ends = {}
                found = scanner.spans(text)
                for edge in sorted({e for start, _, end in found for e in (start, end)}):
                    n_before += len(text[place:edge].decode("utf-8", "replace"))
                    place, ends[edge] = edge, n_before
                for start, number, end in found:
                    spans.append({"kind": rules[number].kind, "start": ends[start], "end": ends[end]})
                rows.append((doc_id, spans))
            yield pd.DataFrame(rows, columns=["doc_id", "spans"])
    return scan


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Spans of secrets in every whole text: ``doc_id, spans`` with kind, start and end in code
    points, in the order of start and rule.

    Matches of one kind don't overlap; those of different kinds may. Null text is empty and has
    none. Every row gives one row, whatever its id.
    """
    return with_long_ids(docs.select(as_text("doc_id"), text_bytes()).mapInPandas(
        _scanned(rules), "doc_id string, spans array<struct<kind string, start long, end long>>"), "doc_id")


def secret_digest(docs: DataFrame) -> DataFrame:
    """Counts and a digest of the basic kinds, and all spans as text."""
    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"], s["end"])), ",")
    def of_kinds(*kinds: str):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))
    base_kinds = [rule.kind for rule in BASE_RULES]
    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in base_kinds]
    return find_secrets(docs).select(
        "doc_id", *counts, F.sha2(joined(of_kinds(*base_kinds)), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"))


def run_secret_digest(spark: SparkSession, folder: str) -> DataFrame:
    return secret_digest(spark.read.parquet(f"{folder}/documents.parquet"))
