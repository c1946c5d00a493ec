"""Helpers shared by the corpus operators.

Texts cross into Python as Arrow batches and are handled there as byte arrays
of a few megabytes, so memory follows the slice and not the batch.  A word is
a maximal run of characters other than the six ASCII white-space characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from sunledger.session import new_work_dir

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STEP = np.uint64(0x9E3779B97F4A7C15)
_UNSTEP = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_LETTER = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


_written: list[str] = []
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _remove(spark: SparkSession, path: str) -> None:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def stored(df: DataFrame, purpose: str, replace: int = 0) -> DataFrame:
    """Write ``df`` once to the shared work folder as Parquet and read it back.

    ``replace`` then removes the table that was stored so many tables before this
    one, when ``df`` is its successor and nothing else reads it any more.  Spark drops
    the shuffle files of the write when it is done, as the table takes their place.
    """
    path = new_work_dir(df.sparkSession, purpose)
    _written.append(path)
    conf = df.sparkSession.conf
    usual = conf.get(_DROP_SHUFFLES, "false")
    conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(_DROP_SHUFFLES, usual)
    if replace:
        _remove(df.sparkSession, _written.pop(-1 - replace))
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def result_only(spark: SparkSession) -> Iterator[None]:
    """Remove at the end what :func:`stored` wrote within the block, but for its last table."""
    before = len(_written)
    yield
    for path in _written[before:-1]:
        _remove(spark, path)
    del _written[before:-1]


def mix(key: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly over all bits."""
    key = (key ^ (key >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    key = (key ^ (key >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return key ^ (key >> np.uint64(32))


def _power(n: int) -> list[np.ndarray]:
    """Powers of the hash step and of its inverse, for positions below ``n`` at least."""
    if len(_powers[0]) < n:
        for i, step in enumerate((_STEP, _UNSTEP)):
            powers = np.full(n, step, np.uint64)
            powers[0] = 1
            _powers[i] = np.cumprod(powers)
    return _powers


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``limit`` bytes of text, or one row."""
    for batch in batches:
        texts = batch.column(column)
        sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(batch):
            done = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, done + limit, "right")))
            yield batch.slice(start, end - start)
            start = end


@dataclass
class Words:
    """The words of some texts: text ``i`` has the words ``first[i]`` to ``first[i + 1]``."""

    key: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray
    text_start: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words_of(texts: pa.Array, lower: bool = True) -> Words:
    """Hash every word of every text (null: empty); ``lower`` folds A-Z first."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[at[0] : at[-1]]
    at = at - at[0]
    n = len(data)
    solid = np.zeros(n + 2, bool)
    solid[1:-1] = ~_SPACE[data]
    edge = np.zeros(n + 1, bool)
    edge[at] = True
    start = np.flatnonzero(solid[1:] & (~solid[:-1] | edge))
    end = np.flatnonzero(solid[:-1] & (~solid[1:] | edge))
    if lower:
        data = _LOWER[data]
    forth, back = _power(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_LETTER[data] * forth[:n], out=total[1:])
    return Words(mix((total[end] - total[start]) * back[start]), np.searchsorted(start, at), start, end, data, at)


def shingles(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` words in a row and their text; a shorter text is one shingle."""
    key, n = np.concatenate([words.key, np.zeros(size, np.uint64)]), len(words.key)
    text = words.text_of
    left = words.first[1:][text] - np.arange(n)  # words from here to the text's end
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * _STEP + np.where(left > i, key[i : i + n], np.uint64(0))
    keep = (left >= size) | (np.arange(n) == words.first[:-1][text])
    return mix(total[keep]), np.flatnonzero(keep)


def rank_within(df: DataFrame, keys: list[str], order: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 0 without bringing a group together.

    Rows are dealt by a hash of ``order`` over as many parts as there are
    shuffle partitions; a part is numbered on its own, and the counts of the
    parts before it are added.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = (
        dealt.groupBy(*keys, "_part").agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .drop("_n")
    )
    counts = counts.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("_part").alias("_p"), "_before")
    same = F.col("_part") == F.col("_p")
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_k{i}"))
    within = Window.partitionBy(*keys, "_part").orderBy(*order)
    return (
        dealt.withColumn("_row", F.row_number().over(within) - 1)
        .join(counts, same)
        .withColumn(name, F.col("_row") + F.col("_before"))
        .drop("_part", "_p", "_row", "_before", *[f"_k{i}" for i in range(len(keys))])
    )


def remainder_of_id(column: str, divisor: int) -> Column:
    """crc32 of the id written as text, modulo ``divisor``: the fixed split of training and held-out rows."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor
