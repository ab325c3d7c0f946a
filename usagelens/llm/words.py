"""Words of whole texts as 64-bit hashes, for numpy code inside tasks."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def text_bytes(name: str = "text") -> Column:
    """The UTF-8 bytes of a text column; null counts as empty."""
    return F.coalesce(F.col(name), F.lit("")).cast("binary").alias(name)


def words_of(text: bytes) -> list[bytes]:
    """Runs of anything but space and ``\\t\\n\\v\\f\\r``, with A-Z in lower case.

    On bytes, Python's own methods keep to exactly these ASCII characters.
    """
    return text.lower().split()


def hashed(words: list[bytes]) -> np.ndarray:
    """Hashes that agree between all tasks of a job.

    PySpark gives its workers a fixed hash seed for this purpose.
    """
    if os.environ.get("PYTHONHASHSEED", "random") == "random":
        raise RuntimeError("PYTHONHASHSEED must be the same number in all Python workers")
    return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread all bits of 64-bit values over each other."""
    values = (values ^ (values >> np.uint64(31))) * _ODD[0]
    values = (values ^ (values >> np.uint64(29))) * _ODD[1]
    return values ^ (values >> np.uint64(32))


def shingle_set(text: bytes, k: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``k`` words; all words as one run if they are
    fewer; none without words."""
    words = hashed(words_of(text))
    if not len(words):
        return words
    width = min(k, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        runs = mixed(runs * _ODD[2] + words[i:len(words) - width + 1 + i])
    return np.unique(runs)
