"""Finding long passages that repeat, with sparse suffix arrays.

A suffix array of all words would sort every position.  Here only the positions
chosen by the content are kept: the smallest hash of ``seed`` words among all
that start within a passage of ``least`` words, so equal passages keep equal
positions.  Positions whose seed stands nowhere else are dropped; the others
are sorted by the words that follow (and once more by those before), and each
is compared with its neighbour: the match is extended to the right and to the
left, and counts if it has ``least`` words.

The text that shares most words on both sides together need not be a neighbour
in either order.  But neighbours share the most on the side they are sorted by.
Where these two lengths allow a longer match than was found, all passages of
``least`` words around the position are grouped by their hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from sunledger.llm.common import Words, documents, mix, shingles, slices, stored, words_of


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The smallest or largest of each ``width`` neighbours, by doubling the span that is covered."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = pick(values[:-step], values[step:])
        span += step
    return values


def _anchors(words: Words, seed: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and word positions of the smallest seed in each passage of ``least`` words."""
    key, at = shingles(words, seed)
    text, window = words.text_of[at], least - seed + 1
    if len(key) < window:
        return key[:0], at[:0]
    low = _sliding(np.minimum, key, window)
    low[text[: len(low)] != text[window - 1 :]] = 0
    edge = np.zeros(window - 1, np.uint64)
    chosen = _sliding(np.maximum, np.concatenate([edge, low, edge]), window) == key
    return key[chosen], at[chosen]


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading words two rows share; 0 stands for no word."""
    return np.cumprod((a == b) & (a != 0), axis=1).sum(axis=1)


_FIELDS = ["id", "start", "end", "place", "at", "after", "before", "near"]
_SCHEMA = "id long, start long, end long, place long, at long, after binary, before binary, near long"


def _batch(**columns) -> pa.RecordBatch:
    n, kinds = len(columns["id"]), {"after": pa.binary(), "before": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(columns[c], kinds.get(c, pa.int64())) if c in columns else pa.nulls(n, kinds.get(c, pa.int64())) for c in _FIELDS], _FIELDS)


def _compare(parts, least: int, side: str, borders: bool):
    """Matches between neighbouring rows, and how many words each row shares with a neighbour on one side (``near``).

    With ``borders``, also the first and last row of the partition.
    """
    last, first, partition = None, None, TaskContext.get().partitionId()
    for part in parts:
        if not len(part):
            continue
        ids, at = part["id"].to_numpy(), part["at"].to_numpy()
        after, before = (np.frombuffer(b"".join(part[c].to_pylist()), ">u4").reshape(len(part), -1) for c in ("after", "before"))
        if last is None:
            first = last = [x[:1] for x in (ids, at, after, before)]
            joined = [ids, at, after, before]
        else:
            joined = [np.concatenate(x) for x in zip(last, (ids, at, after, before))]
        last = [x[-1:] for x in joined]
        ids, at, after, before = joined
        right, left = _common(after[1:], after[:-1]), _common(before[1:], before[:-1])
        hit = np.flatnonzero((right > 0) & (right + left >= least))
        both = [np.concatenate([x[hit], x[hit + 1]]) for x in (ids, at)]
        yield _batch(id=both[0], start=both[1] - np.tile(left[hit], 2), end=both[1] + np.tile(right[hit], 2))
        shared = right if side == "after" else np.where(right > 0, left, 0)
        near = np.maximum(np.append(shared, 0), np.append(0, shared))
        yield _batch(id=ids, at=at, near=near)
    if borders and last is not None:
        ends = [np.concatenate(x) for x in zip(first, last)]
        after, before = ([x.tobytes() for x in e] for e in ends[2:])
        yield _batch(id=ends[0], place=[2 * partition, 2 * partition + 1], at=ends[1], after=after, before=before)


def _matches(suffixes: DataFrame, side: str, order: list[str], least: int) -> tuple[DataFrame, DataFrame]:
    """Of neighbours in the order given, across partitions too: matches (id, start, end), and the most words shared on ``side`` (id, at, side)."""
    ordered = suffixes.select("id", "at", "seed", "after", "before").repartitionByRange(*order).sortWithinPartitions(*order)
    found = stored(ordered.mapInArrow(lambda parts: _compare(parts, least, side, True), _SCHEMA), "matches")
    borders = found.filter(F.col("place").isNotNull()).coalesce(1).sortWithinPartitions("place")  # two rows of each partition
    across = borders.mapInArrow(lambda parts: _compare(parts, least, side, False), _SCHEMA)
    found = found.filter(F.col("place").isNull()).unionByName(across)
    near = found.filter(F.col("near").isNotNull()).groupBy("id", "at").agg(F.max("near").alias(f"most_{side}"))
    return found.filter(F.col("start").isNotNull()).select("id", "start", "end"), near


def _grouped(suffixes: DataFrame, spans: DataFrame, reach: DataFrame, least: int, seed: int) -> DataFrame:
    """(id, start, end) of passages of ``least`` words that repeat around positions whose longest match is not among ``spans``."""
    reach = stored(reach.filter(F.col("most_after") + F.col("most_before") >= least), "reach")
    whole = reach.select("id", "at", (F.col("at") - F.col("most_before")).alias("start"), (F.col("at") + F.col("most_after")).alias("end"))
    missed = stored(whole.join(spans, ["id", "start", "end"], "left_anti").select("id", "at"), "missed")
    seeds = stored(suffixes.select("id", "at", "seed").join(missed, ["id", "at"]).select("seed").distinct(), "seeds")
    # The other places of a passage have the same seed.
    around = suffixes.join(seeds, "seed", "left_semi").join(reach, ["id", "at"])
    power = np.cumprod(np.full(least, 0x9E3779B97F4A7C15, np.uint64))

    def passages(parts):
        for batch in parts:
            for part in [batch.slice(i, 2048) for i in range(0, len(batch), 2048)]:
                after, before = (np.frombuffer(b"".join(part[c].to_pylist()), ">u4").reshape(len(part), -1) for c in ("after", "before"))
                words = mix(np.concatenate([before[:, ::-1], after], axis=1).astype(np.uint64))
                left, right = part["most_before"].to_numpy(), part["most_after"].to_numpy()
                for back in range(least - seed + 1):
                    row = np.flatnonzero((left >= back) & (right >= least - back))
                    key = mix(words[row, least - back : 2 * least - back] @ power).view(np.int64)
                    own = [part[c].take(pa.array(row)) for c in ("id", "of")]
                    yield pa.RecordBatch.from_arrays([pa.array(key), *own, pa.array(part["at"].to_numpy()[row] - back)], ["key", "id", "of", "start"])

    columns = around.select("id", "of", "at", "after", "before", "most_after", "most_before")
    found = stored(columns.mapInArrow(passages, "key long, id long, of long, start long").distinct(), "passages")
    repeated = found.groupBy("key").count().filter("count > 1")
    return found.join(repeated, "key", "left_semi").select("id", "start", (F.col("start") + least).alias("end"))


def repeated_passages(docs: DataFrame, least: int = 50, seed: int = 8) -> DataFrame:
    """Passages of (id, text) with ``least`` words or more that stand elsewhere too: id, start, end.

    Positions count a text's words from 0 and ``end`` is exclusive; passages of
    a document that overlap or touch are joined.  Words are compared with A-Z
    lowered.  Null, empty and shorter texts have none, nor have rows without an
    id; rows that repeat an id and its text count as one.
    """
    docs = docs.filter(F.col("id").isNotNull()).select(F.col("id").cast("long"), "text", F.xxhash64("text").alias("of"))

    def anchors(parts):
        for part in slices(parts, "text"):
            words = words_of(part["text"])
            key, at = _anchors(words, seed, least)
            text = words.text_of[at]
            arrays = [part["id"].take(pa.array(text)), part["of"].take(pa.array(text)), pa.array(key.view(np.int64)), pa.array(at - words.first[text])]
            yield pa.RecordBatch.from_arrays(arrays, ["id", "of", "seed", "at"])

    def contexts(parts):
        for part in slices(parts, "text"):
            words = words_of(part["text"])
            key = (mix(words.key) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
            wide = np.concatenate([np.zeros(least, np.uint32), key, np.zeros(least, np.uint32)])
            text = np.repeat(np.arange(len(part)), pc.list_value_length(part["ats"]).to_numpy())
            at = part["ats"].flatten().to_numpy()
            here, step = at + words.first[text], np.arange(least)
            after = np.where(here[:, None] + step < words.first[text + 1][:, None], wide[here[:, None] + step + least], 0)
            before = np.where(here[:, None] - step > words.first[text][:, None], wide[here[:, None] - step - 1 + least], 0)
            packed = [pa.array([row.tobytes() for row in x.astype(">u4")], pa.binary()) for x in (after, before)]
            seeds = pa.array(after[:, :seed].astype(np.uint64) @ np.arange(1, 2 * seed, 2, dtype=np.uint64)).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([*(part[c].take(pa.array(text)) for c in ("id", "of")), pa.array(at), seeds, *packed], names)

    chosen = stored(docs.mapInArrow(anchors, "id long, of long, seed long, at long").distinct(), "anchors")
    shared = chosen.groupBy("seed").count().filter("count > 1").select("seed")
    kept = chosen.join(shared, "seed", "left_semi").groupBy("id", "of").agg(F.collect_list("at").alias("ats"))
    texts = docs.dropDuplicates(["id", "of"]).join(kept, ["id", "of"]).select("id", "of", "text", "ats")
    names = ["id", "of", "at", "seed", "after", "before"]
    suffixes = stored(texts.mapInArrow(contexts, "id long, of long, at long, seed long, after binary, before binary"), "suffixes")
    right, most_after = _matches(suffixes, "after", ["after", "before", "id"], least)
    left, most_before = _matches(suffixes, "before", ["seed", "before", "after", "id"], least)
    spans = right.unionByName(left).distinct()
    spans = spans.unionByName(_grouped(suffixes, spans, most_after.join(most_before, ["id", "at"]), least, seed))
    inside = Window.partitionBy("id").orderBy("start", "end")
    reached = F.max("end").over(inside.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.distinct()
        .withColumn("new", (F.col("start") > F.coalesce(reached, F.lit(-1))).cast("int"))
        .withColumn("run", F.sum("new").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("id", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The passages of 50 words or more in each document that another place in the corpus repeats."""
    docs = documents(spark, data_dir).select(F.col("doc_id").alias("id"), "text")
    return repeated_passages(docs).select(F.col("id").alias("doc_id"), F.col("start").alias("start_word"), F.col("end").alias("end_word"))
