"""Grouping spelling variants with pivotal grams.

Two words are near when one inserted, deleted or replaced character turns one
into the other.  That change spoils at most one of two disjoint bigrams, so the
other stands in both words.  Bigrams are ranked from rare to common over the
vocabulary.  A word's prefix is its three rarest bigrams, and its pivots are
the two disjoint ones among them that are rarest together, found by dynamic
programming.  Of two near words, the one whose prefix ends earlier in the
ranking has a pivot in the other's prefix, at a place that the lengths allow.
The words also agree before that bigram or after it, as the change lies on one
side.  So pivots are looked up in prefixes together with all letters on one
side, and the pairs found are verified.
"""

from __future__ import annotations

import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from sunledger.llm.common import documents, slices, stored

#: Runs of a-z and of the letters from U+00C0 to U+00FF, in UTF-8.
_RUN = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])++")
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def count_words(docs: DataFrame, least_length: int = 5, least_count: int = 3, mistype: int = 97) -> DataFrame:
    """(word, n) for the words of (id, text) with ``least_length`` characters and ``least_count`` occurrences.

    Words are runs of letters with A-Z lowered.  One in ``mistype`` words of a
    document, picked by its checksum, lacks a character, so that the table holds
    variants; null is an empty text.
    """

    def count(parts):
        seen = Counter()

        def flush():
            batch = pa.RecordBatch.from_arrays([pa.array([w.decode() for w in seen], pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])
            seen.clear()
            return batch

        for part in slices(parts, "text"):
            for name, text in zip(part["id"].to_pylist(), part["text"].to_pylist()):
                words = Counter(_RUN.findall((text or "").encode().translate(_LOWER)))
                start = crc32(b"%d:" % name if name is not None else b":")
                for word in [w for w in words if crc32(w, start) % mistype == 0]:
                    letters = word.decode()
                    at = crc32(word, start) % len(letters)
                    n = words.pop(word)
                    seen[(letters[:at] + letters[at + 1 :]).encode()] += n
                seen.update(words)
                if len(seen) > 200_000:
                    yield flush()
        yield flush()

    found = docs.select("id", "text").mapInArrow(count, "word string, n long").filter(F.char_length("word") >= least_length)
    return found.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def pivots(grams: list[tuple[int, int]], count: int = 2, width: int = 2) -> list[tuple[int, int]]:
    """The ``count`` grams (rank, place) that don't overlap and have the smallest sum of ranks."""
    grams = sorted(grams, key=lambda g: g[1])
    best: list[list] = [[(0, [])] * (len(grams) + 1)] + [[(np.inf, [])] * (len(grams) + 1) for _ in range(count)]
    for k in range(1, count + 1):
        for i, (rank, place) in enumerate(grams, 1):
            free = sum(p + width <= place for _, p in grams[: i - 1])
            cost, chosen = best[k - 1][free]
            best[k][i] = min(best[k][i - 1], (cost + rank, [*chosen, grams[i - 1]]), key=lambda b: b[0])
    return best[count][-1][1]


def _signature(word: str, rank: dict[str, int]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """The pivots and the prefix of a word; all places of the prefix's most common gram belong to it."""
    grams = sorted((rank[word[i : i + 2]], i) for i in range(len(word) - 1))
    return pivots(grams[:3]), [g for g in grams if g[0] <= grams[2][0]]


def _sides(word: str, place: int, size: int) -> tuple[int, int]:
    """Hashes of a word up to the bigram at ``place`` and from it on, for looking up words of ``size`` characters."""
    parts = (word[: place + 2], word[place:])
    return tuple(xxh3_64_intdigest(part, 2 * size + i) - (1 << 63) for i, part in enumerate(parts))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, other, other_n): both directions of every pair of near words of (word, n) with 5 characters or more."""
    at = F.explode(F.sequence(F.lit(1), F.char_length("word") - 1))
    common = words.select("word", at.alias("at")).groupBy(F.substring("word", F.col("at"), F.lit(2)).alias("gram")).count()
    # One row per pair of letters: 90 letters at most.
    ranks = {row["gram"]: i for i, row in enumerate(sorted(common.collect(), key=lambda r: (r["count"], r["gram"])))}

    def sign(parts):
        for part in filter(len, parts):
            rows = []
            for word, n in zip(part["word"].to_pylist(), part["n"].to_pylist()):
                chosen, prefix = _signature(word, ranks)
                last, size = prefix[-1][0], len(word)
                rows += [(word, n, last, False, key) for _, place in prefix for key in _sides(word, place, size)]
                rows += [(word, n, last, True, key) for _, place in chosen for other in (size - 1, size, size + 1) for key in _sides(word, place, other)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names, types = ["word", "n", "last", "pivot", "key"], [pa.string(), pa.int64(), pa.int32(), pa.bool_(), pa.int64()]
    signed = stored(words.select("word", "n").mapInArrow(sign, "word string, n long, last int, pivot boolean, key long"), "grams")
    index = signed.filter("not pivot").select("key", F.col("word").alias("other"), F.col("n").alias("other_n"), F.col("last").alias("other_last"))
    found = signed.filter("pivot").join(index, "key").filter("last <= other_last and word != other")
    pairs = found.filter(F.levenshtein("word", "other", 1) == 1)
    ways = F.array(F.struct("word", "n", "other", "other_n"), F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    return pairs.select(F.explode(ways).alias("way")).select("way.*").distinct()


def group_variants(words: DataFrame, ratio: float = 2.0) -> DataFrame:
    """Add form, root, n_near and form_n to (word, n).

    A word's form is its most frequent near word (ties: the first in code point
    order), if that is ``ratio`` times as frequent; the root is the last word
    reached by going from form to form.  Counts grow with every step, so chains
    are short; each round doubles the steps taken.
    """
    words = stored(words, "words")
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("other_n"), "other")).alias("_best"))
    found = words.join(near, "word", "left").withColumn("_form_n", -F.col("_best.col1"))
    better = F.col("_form_n") >= ratio * F.col("n")
    found = stored(found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(better, F.col("_best.other")).alias("form"), F.when(better, F.col("_form_n")).alias("form_n"),
    ), "forms")
    steps = found.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = steps.select(F.col("word").alias("_word"), F.col("root").alias("_root"))
        further = steps.join(onward, F.col("root") == F.col("_word"), "left")
        steps = stored(further.select("word", F.coalesce("_root", "root").alias("root"), F.col("_root").isNotNull().alias("moved")), "roots")
        if steps.filter("moved").isEmpty():
            break
    return found.join(steps.select("word", "root"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spelling variants among all words of the documents."""
    return group_variants(count_words(documents(spark, data_dir).select(F.col("doc_id").alias("id"), "text")))
