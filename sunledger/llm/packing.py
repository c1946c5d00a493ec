"""Packing documents into sequences of a fixed number of tokens with best-two-fit.

Only the number of pieces of each length matters for the packing, and there are
at most as many lengths as tokens in a sequence.  A sequence is filled greedily
with the longest pieces that fit; then its smallest piece is replaced with the
two unpacked pieces that fill the widened gap best.  The same filling is
repeated for as long as pieces last, which gives a short list of fillings, and
every piece finds its place from its length and its rank among equal lengths.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.llm.common import documents, rank_within, slices, stored

#: How the byte-level vocabulary splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: Runs of characters that the fast encoder can't take: it fails on much white space, and long words slow it down.
_LONG_RUN = re.compile(r"(?<!\s)\s{5000}|(?<!\S)\S{5000}")


def _encoder(tokenizer: str):
    """A function from a text to its ids, for the byte-level vocabulary of a ``tokenizers`` JSON file.

    ``tiktoken`` gives the same ids several times as fast; only texts with very
    long runs go to ``tokenizers``.
    """
    import tiktoken
    from tokenizers import Tokenizer

    # The file spells bytes as letters: printable ones as themselves, the others from U+0100 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spelled = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    found = json.loads(tokenizer)
    special = {t["content"]: t["id"] for t in found["added_tokens"]}
    ranks = {bytes(spelled[c] for c in token): i for token, i in found["model"]["vocab"].items() if token not in special}
    fast = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
    careful = Tokenizer.from_str(tokenizer)

    def encode(text: str) -> list[int]:
        if len(text) >= 5000 and _LONG_RUN.search(text):
            return careful.encode(text, add_special_tokens=False).ids
        return fast.encode(text, allowed_special="all")

    return encode


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Cut (id, text) into pieces of at most ``capacity`` tokens: id, piece, start, length, ids_crc32.

    ``tokenizer`` is the content of a ``tokenizers`` JSON file.  A text's ids
    are followed by ``end_id``; null is an empty text.  Only longer texts are
    cut, and then every piece but the first is full.
    """

    def pieces(parts):
        encode = _encoder(tokenizer)
        for part in slices(parts, "text"):
            rows = ([], [], [], [], [])
            for doc, text in zip(part["id"].to_pylist(), part["text"].to_pylist()):
                ids = np.array([*encode(text or ""), end_id], "<u4")
                n = len(ids)
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
                for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if n > capacity else [(0, (0, n))]:
                    for column, value in zip(rows, (doc, i, a, b - a, zlib.crc32(ids[a:b]))):
                        column.append(value)
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(rows, kinds)], names)

    names = ["id", "piece", "start", "length", "ids_crc32"]
    return docs.select(F.col("id").cast("long"), "text").mapInArrow(pieces, "id long, piece int, start long, length long, ids_crc32 long")


def _longest(left: np.ndarray, gap: int) -> int:
    fits = np.flatnonzero(left[: gap + 1])
    return int(fits[-1]) if len(fits) else 0


def _fill(left: np.ndarray, gap: int, held: Counter) -> int:
    """Add the longest pieces that fit; returns the gap that stays."""
    while length := _longest(left, gap):
        n = int(min(left[length], gap // length))
        held[length] += n
        left[length] -= n
        gap -= n * length
    return gap


def _best_two(left: np.ndarray, gap: int) -> tuple[int, int]:
    """The two lengths left that together fill ``gap`` best."""
    have = np.flatnonzero(left[: gap + 1])
    below = np.maximum.accumulate(np.where(left[: gap + 1] > 0, np.arange(gap + 1), 0))
    other = below[gap - have]
    twice = (other == have) & (left[have] < 2)
    other = np.where(twice, below[np.maximum(have - 1, 0)], other)
    both = np.where(other > 0, have + other, 0)
    best = int(np.argmax(both)) if len(both) else 0
    return (int(have[best]), int(other[best])) if len(both) and both[best] else (0, 0)


def best_two_fit(counts: np.ndarray, capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Fillings as (how many sequences, {length: pieces in each}); ``counts[length]`` pieces are packed."""
    left, plan = counts.astype(np.int64).copy(), []
    while left.any():
        before, held = left.copy(), Counter()
        gap = _fill(left, capacity, held)
        while gap:
            least = min(held)
            a, b = _best_two(left, gap + least)
            if a + b <= least:
                break
            held[least] -= 1
            left[least] += 1
            held += Counter()
            for length in (a, b):
                held[length] += 1
                left[length] -= 1
            gap = _fill(left, gap + least - a - b, held)
        times = min(int(before[length]) // n for length, n in held.items())
        left = before
        for length, n in held.items():
            left[length] -= n * times
        plan.append((times, dict(sorted(held.items(), reverse=True))))
    return plan


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (id, piece, length, ...) of at most ``capacity`` tokens.

    Every sequence is filled without gaps from offset 0.  Equal pieces may
    repeat; an empty table gives an empty one.  The pieces must be stored, as
    they are read more than once.
    """
    found = pieces.groupBy("length").count().collect()  # at most ``capacity`` rows
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in found:
        counts[length] = n
    # For each length, the ranks from ``low`` on lie ``each`` to a sequence from ``sequence`` on, the first at ``offset``.
    table, sequence, done = [], 0, Counter()
    for times, held in best_two_fit(counts, capacity):
        offset = 0
        for length, each in held.items():
            table.append((length, done[length], each, sequence, offset))
            done[length] += times * each
            offset += length * each
        sequence += times
    table = np.array(sorted(table), np.int64).reshape(-1, 5)

    def place(parts):
        keys = table[:, 0] << 48 | table[:, 1]
        for part in parts:
            length, rank = part["length"].to_numpy(), part["_rank"].to_numpy()
            _, low, each, first, offset = table[np.searchsorted(keys, length << 48 | rank, "right") - 1].T
            nth = rank - low
            out = part.drop_columns(["_rank"])
            columns = [*out.columns, pa.array(first + nth // each), pa.array(offset + nth % each * length)]
            yield pa.RecordBatch.from_arrays(columns, [*out.schema.names, "sequence_id", "offset"])

    ranked = rank_within(pieces, ["length"], ["id", "piece"], "_rank").withColumn("_rank", F.col("_rank").cast("long"))
    return ranked.mapInArrow(place, pieces.schema.add("sequence_id", "long").add("offset", "long"))


def packed_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048) -> DataFrame:
    """Where each piece of each document lies in as few sequences of ``capacity`` tokens as can be.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file, by default
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        vocabulary = file.read()
    pieces = stored(token_pieces(docs.select(F.col("doc_id").alias("id"), "text"), vocabulary, capacity), "pieces")
    return pack(pieces, capacity).withColumnRenamed("id", "doc_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row per piece."""
    return packed_documents(documents(spark, data_dir))
