"""Pack tokenised documents into fixed-length sequences by bulk-synchronous best fit."""

from __future__ import annotations

import base64
import math
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagelens.llm.storage import as_text, stored, with_long_ids
from usagelens.operators.sizing import bounded_side

SEQUENCE_TOKENS = 2048
RANKS_FILE = "byte_bpe_50k.tiktoken"
END_ID = 0
END_OF_TEXT = "<|endoftext|>"
# How this vocabulary splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


_encodings: dict[str, tiktoken.Encoding] = {}


def encoding_of(ranks_file: str) -> tiktoken.Encoding:
    """The byte-level BPE of a file of ranks, read once per worker."""
    if ranks_file not in _encodings:
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        _encodings[ranks_file] = tiktoken.Encoding(
            os.path.basename(ranks_file), pat_str=SPLIT, mergeable_ranks=ranks,
            special_tokens={END_OF_TEXT: len(ranks)})
    return _encodings[ranks_file]


def token_ids(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Token ids of a text. The end marker inside a text gives its own id."""
    allowed = {END_OF_TEXT} if END_OF_TEXT in text else set()
    return encoding.encode_to_numpy(text, allowed_special=allowed, disallowed_special=())


def _pieces_of(path: str, capacity: int):
    """Cut each document's ids into pieces: a shorter first one, then full sequences."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding, end = encoding_of(path), np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = token_ids(encoding, text).astype("<u4").tobytes() + end
                start, total = 0, len(ids) // 4
                length, piece = total % capacity or capacity, 0
                while start < total:
                    rows.append((doc_id, piece, start, length,
                                 zlib.crc32(memoryview(ids)[4 * start:4 * (start + length)])))
                    start, length, piece = start + length, capacity, piece + 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
    return cut


def best_fit(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Place ``counts`` pieces of each length, longest first, into the least gap that holds them.

    Pieces of one length are alike, and so are sequences with the same filling. Both are kept in
    the order of their sizes as runs: of pieces by rank, of sequences by number. In each round
    the pieces of one length look for their successor among the gaps. The piece of rank r takes
    the r-th sequence of that run, so no two claim the same one. The filled sequences form a run
    with a smaller gap, and the rest of the pieces go to the next gap, or open sequences, as many
    to each as fit. There are no more lengths than ``capacity``, whatever the number of pieces.

    Returns runs: pieces ``first_rank ..`` of ``length`` go to sequences ``first_sequence ..`` at
    ``offset``.
    """
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    runs, n_sequences = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        gap = length
        while left:
            while gap <= capacity and not gaps[gap]:
                gap += 1
            if gap > capacity:
                opened = -(-left // (capacity // length))
                gaps[capacity].append((n_sequences, opened))
                n_sequences += opened
                gap = length
                continue
            first, n = gaps[gap].pop()
            taken = min(n, left)
            runs.append((length, rank, first, capacity - gap))
            if taken < n:
                gaps[gap].append((first + taken, n - taken))
            gaps[gap - length].append((first, taken))
            rank, left = rank + taken, left - taken
            # What is left of this gap may now be the least that fits another such piece.
            gap = max(length, gap - length)
    return pd.DataFrame(runs, columns=["length", "first_rank", "first_sequence", "offset"])


def _placed(runs: pd.DataFrame):
    """Look up each piece's run by length and rank."""
    runs = runs.sort_values(["length", "first_rank"])
    starts = (runs["length"].to_numpy(np.int64) << 44) + runs["first_rank"].to_numpy(np.int64)
    first_rank, first_sequence, offset = (runs[c].to_numpy(np.int64) for c in
                                          ("first_rank", "first_sequence", "offset"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = np.searchsorted(starts, (batch["length"].to_numpy() << 44) + batch["rank"],
                                 side="right") - 1
            yield batch.drop(columns="rank").assign(
                sequence_id=first_sequence[at] + batch["rank"] - first_rank[at], offset=offset[at])
    return place


def pack(docs: DataFrame, ranks_file: str | None = None,
         capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Put every token of every document into sequences of at most ``capacity`` tokens.

    A document is its token ids and then an end id; null text is empty and has only that. Longer
    ones are cut into full pieces behind a shorter first one. Returns per piece ``doc_id, piece,
    start, length, ids_crc32, sequence_id, offset``. Pieces lie in a sequence without gaps.
    Rows with equal or null ids are packed one by one. ``ranks_file`` is the vocabulary, by
    default the byte-level BPE of 50,000 tokens in the folder that ``TOKENIZER_DIR`` names.
    """
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    texts = docs.select(as_text("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    pieces = stored(with_long_ids(texts.mapInPandas(
        _pieces_of(path, capacity),
        "doc_id string, piece int, start long, length long, ids_crc32 long"), "doc_id"), "pieces")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    # Pieces of one length are ranked in shares, about as many as each share has pieces. So a length
    # which most pieces have is no burden for one task, and the table of shares stays small.
    n_shares = F.get(F.lit([math.isqrt(counts.get(length, 0)) + 1 for length in range(capacity + 1)]),
                     F.col("length").cast("int"))
    pieces = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), n_shares))
    shares = pieces.groupBy("length", "share").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("share")) - F.col("n")
    shares = stored(shares.withColumn("before", before), "piece-lengths")
    in_share = Window.partitionBy("length", "share").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (pieces.withColumn("in_share", F.row_number().over(in_share) - 1)
              .join(bounded_side(shares.drop("n")), ["length", "share"])
              .withColumn("rank", F.col("before") + F.col("in_share")))
    placed = ranked.select(as_text("doc_id"), "piece", "start", "length", "ids_crc32", "rank").mapInPandas(
        _placed(best_fit(counts, capacity)), "doc_id string, piece int, start long, length long, "
        "ids_crc32 long, sequence_id long, offset long")
    return with_long_ids(placed, "doc_id")


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    return pack(spark.read.parquet(f"{folder}/documents.parquet"))
