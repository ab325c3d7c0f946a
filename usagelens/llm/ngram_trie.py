"""One part of an n-gram trie: memory-mapped levels with monotone pointers between them."""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

import numpy as np

# Smallest share that is told apart, as a power of e; codes divide the range evenly.
SPAN = 36
# For each byte, the places of its ones, least significant first.
_ONES = np.argsort(np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little") == 0,
                   axis=1, kind="stable")
# A one in each byte.
_EVERY = np.uint64(0x0101010101010101)


def quantised(shares: np.ndarray, kind: type) -> np.ndarray:
    """Shares of 1 on a logarithmic scale, as unsigned integers; 0 stays free for what is absent."""
    steps = np.iinfo(kind).max - 1
    return (1 + np.clip(np.rint(-np.log(shares) * (steps / SPAN)), 0, steps)).astype(kind)


def restored(codes: np.ndarray) -> np.ndarray:
    """Shares of :func:`quantised` codes, 0 for code 0."""
    steps = np.iinfo(codes.dtype).max - 1
    return np.where(codes > 0, np.exp((1 - codes.astype(np.float64)) * (SPAN / steps)), 0)


def firsts(keys: np.ndarray) -> np.ndarray:
    """Where each distinct key of a sorted array begins."""
    return np.flatnonzero(np.concatenate([np.ones(min(len(keys), 1), bool), keys[1:] != keys[:-1]]))


def save(folder: str, arrays: dict[str, np.ndarray]) -> None:
    """Write arrays as a folder that appears complete or not at all, so a task may be repeated."""
    made = f"{folder}-{uuid.uuid4().hex}"
    os.makedirs(made)
    for name, array in arrays.items():
        np.save(f"{made}/{name}.npy", array)
    try:
        os.rename(made, folder)
    except OSError:
        if not os.path.isdir(folder):
            raise


@dataclass
class EliasFano:
    """A monotone sequence in about two bits a value, plus eight where its steps are wide.

    The high part of value ``i`` is the number of zeros before the ``i``-th one in ``bits``.
    ``ones`` counts the ones before each word of ``bits``.
    """

    bits: np.ndarray
    ones: np.ndarray
    low: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        wide = len(values) > 0 and values[-1] > 16 * len(values)
        places = (values >> 8 if wide else values) + np.arange(len(values))
        flags = np.zeros(64 * (1 + int(places[-1] if len(places) else 0) // 64), bool)
        flags[places] = True
        bits = np.packbits(flags, bitorder="little").view(np.uint64)
        ones = np.cumsum(np.bitwise_count(bits), dtype=np.int64)
        return cls(bits, np.concatenate([[0], ones[:-1]]).astype(np.uint32),
                   values.astype(np.uint8) if wide else np.empty(0, np.uint8))

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.ones, at.astype(np.uint32), side="right") - 1
        bits, rest = self.bits[word], (at - self.ones[word]).astype(np.uint64)
        # The ones up to each byte of a word, in the bytes of one number.
        through = bits - ((bits >> np.uint64(1)) & _EVERY * np.uint64(0x55))
        through = (through & _EVERY * np.uint64(0x33)) + ((through >> np.uint64(2)) & _EVERY * np.uint64(0x33))
        through = ((through + (through >> np.uint64(4))) & _EVERY * np.uint64(0x0F)) * _EVERY
        # How many bytes end before the wanted one, by comparing all eight at once.
        passed = np.bitwise_count(((rest * _EVERY | _EVERY << np.uint64(7)) - through) & _EVERY << np.uint64(7))
        shift = passed.astype(np.uint64) * np.uint64(8)
        rest -= (through << np.uint64(8)) >> shift & np.uint64(255)
        high = 64 * word + shift.astype(np.int64) + _ONES[(bits >> shift) & np.uint64(255), rest] - at
        return (high << 8) + self.low[at] if len(self.low) else high


def successor(codes: np.ndarray, first: np.ndarray, end: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Place of each wanted code in its own sorted range of ``codes``, -1 where it is absent."""
    place = first.copy()
    searched = np.flatnonzero(first < end)
    first, last, sought = first[searched], end[searched], wanted[searched]
    while len(searched):
        middle = (first + last) // 2
        below = codes[middle] < sought
        first, last = np.where(below, middle + 1, first), np.where(below, last, middle)
        place[searched] = first
        going = np.flatnonzero(first < last)
        searched, first, last, sought = searched[going], first[going], last[going], sought[going]
    found = place < end
    found[found] = codes[place[found]] == wanted[found]
    return np.where(found, place, -1)


@dataclass
class TriePart:
    """Three levels: words, the words that follow them, and the words that follow those.

    A node's followers lie together in the next level, sorted by code, and its pointer tells
    where they begin. ``pair_shares`` tell how often a pair occurs per byte of the corpus,
    ``triple_shares`` the smoothed share of a word among all that follow a pair.
    """

    words: np.ndarray
    word_pointers: EliasFano
    seconds: np.ndarray
    pair_shares: np.ndarray
    pair_pointers: EliasFano
    thirds: np.ndarray
    triple_shares: np.ndarray

    @classmethod
    def of(cls, pairs: np.ndarray, thirds: np.ndarray, counts: np.ndarray, n_bytes: int,
           prior: float) -> TriePart:
        """Build from sorted distinct triples: both first codes in one number, the third, a count."""
        pair_at = firsts(pairs)
        pair_counts = np.add.reduceat(counts, pair_at) if len(counts) else counts
        context = np.repeat(pair_counts, np.diff(np.append(pair_at, len(pairs))))
        first_words = pairs[pair_at] >> np.uint64(32)
        word_at = firsts(first_words)
        return cls(first_words[word_at].astype(np.uint32), EliasFano.of(np.append(word_at, len(pair_at))),
                   pairs[pair_at].astype(np.uint32), quantised(pair_counts / max(n_bytes, 1), np.uint16),
                   EliasFano.of(np.append(pair_at, len(pairs))), thirds,
                   quantised(counts / (context + prior), np.uint8))

    def save(self, folder: str) -> None:
        arrays = {}
        for name, value in vars(self).items():
            parts = vars(value) if isinstance(value, EliasFano) else {"": value}
            arrays |= {f"{name}{part}": array for part, array in parts.items()}
        save(folder, arrays)

    @classmethod
    def map(cls, folder: str) -> TriePart:
        def level(name: str) -> np.ndarray:
            return np.load(f"{folder}/{name}.npy", mmap_mode="r").view(np.ndarray)

        return cls(**{name: EliasFano(*(level(name + part) for part in ("bits", "ones", "low")))
                      if name.endswith("pointers") else level(name) for name in cls.__dataclass_fields__})

    def find(self, pairs: np.ndarray, thirds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Shares of the pairs, and of the third words after them; 0 for what is absent."""
        pair_share, triple_share = np.zeros(len(pairs)), np.zeros(len(pairs))
        if not len(self.words):
            return pair_share, triple_share
        words = (pairs >> np.uint64(32)).astype(np.uint32)
        node = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        at = np.flatnonzero(self.words[node] == words)
        node = successor(self.seconds, self.word_pointers[node[at]], self.word_pointers[node[at] + 1],
                         pairs[at].astype(np.uint32))
        at, node = at[node >= 0], node[node >= 0]
        pair_share[at] = restored(self.pair_shares[node])
        node = successor(self.thirds, self.pair_pointers[node], self.pair_pointers[node + 1], thirds[at])
        at, node = at[node >= 0], node[node >= 0]
        triple_share[at] = restored(self.triple_shares[node])
        return pair_share, triple_share
