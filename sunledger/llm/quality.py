"""A text quality classifier: logistic regression over hashed word n-grams.

Features are single words, word pairs and the same for word shapes (what a
word begins and ends with), hashed into ``2**bits`` places and divided by the
text's length.  Weights are learned with follow-the-regularised-leader
updates, in a few shards whose weights are averaged; a text's score is one
sparse dot product.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.llm.common import documents, mix, remainder_of_id, slices, words_of

_KIND = np.arange(256, dtype=np.uint64)
_KIND[65:91], _KIND[97:123], _KIND[48:58], _KIND[128:] = 65, 97, 48, 97
_PAIR = np.uint64(0x9E3779B97F4A7C15)


def features(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed places of all features, one row for each kind, and the text of each column."""
    words = words_of(texts, lower=False)
    shape = mix(_KIND[words.data[words.start]] * np.uint64(256) + _KIND[words.data[words.end - 1]] + np.uint64(1))
    text = words.text_of
    last = np.append(text[1:] != text[:-1], True)[: len(text)]
    keys = []
    for key in (words.key, shape):
        following = np.where(last, np.uint64(0), np.append(key[1:], np.uint64(0))[: len(key)])
        keys += [key, mix(key * _PAIR + following)]
    return (np.array(keys) >> np.uint64(64 - bits)).astype(np.int64), text


def _trainer(bits: int, epochs: int, scale: float, alpha: float, beta: float, l1: float, l2: float):
    def train(rows: pd.DataFrame) -> pd.DataFrame:
        """Follow-the-regularised-leader over one shard; the last place is the bias."""
        rows = rows.sort_values("order")
        z, n = np.zeros((1 << bits) + 1), np.zeros((1 << bits) + 1)
        examples = []
        for text, label in zip(rows["text"], rows["label"]):
            places, _ = features(pa.array([text], pa.string()), bits)
            where, times = np.unique(places, return_counts=True)
            examples.append((np.append(where, 1 << bits), np.append(times * (scale / max(1, places.size)), 1.0), label))

        def weights(at):
            return np.where(np.abs(z[at]) <= l1, 0.0, (np.sign(z[at]) * l1 - z[at]) / ((beta + np.sqrt(n[at])) / alpha + l2))

        for _ in range(epochs):
            for at, x, label in examples:
                w = weights(at)
                g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
                z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
                n[at] += g * g
        w = weights(slice(None))
        at = np.flatnonzero(w)
        return pd.DataFrame({"place": at, "weight": w[at]})

    return train


def learn_quality(
    labelled: DataFrame, train_rows: int = 12_000, shards: int = 4, bits: int = 18, epochs: int = 3,
    scale: float = 40.0, alpha: float = 0.5, beta: float = 1.0, l1: float = 1e-3, l2: float = 1e-3,
) -> np.ndarray:
    """Weights learned from (id, text, label) with label 0 or 1; rows without label are skipped.

    At most about ``train_rows`` rows are used, those with the lowest hash of
    their id, so the sample does not grow with the corpus.  Without any labelled
    row every weight is 0 and every score one half.
    """
    order = F.xxhash64("id")
    usable = labelled.filter(F.col("label").isNotNull())
    part = min(1.0, train_rows / max(1, usable.count()))
    sample = usable.filter(F.pmod(order, F.lit(1 << 30)) < int(part * (1 << 30)))
    found = (
        sample.select(order.alias("order"), "text", F.col("label").cast("double").alias("label"))
        .groupBy(F.pmod(F.hash("order"), F.lit(shards)).alias("shard"))
        .applyInPandas(_trainer(bits, epochs, scale, alpha, beta, l1, l2), "place long, weight double")
        .groupBy("place").agg((F.sum("weight") / shards).alias("weight"))
    ).toPandas()  # at most 2**bits + 1 rows
    weights = np.zeros((1 << bits) + 1)
    weights[found["place"]] = found["weight"]
    return np.append(weights, scale)


def score_quality(docs: DataFrame, model: np.ndarray, keep: list[str], into: str = "score", least: float = 0.0) -> DataFrame:
    """The columns ``keep`` of each document and its score from 0 to 1, without those that score below ``least``.

    Whole texts are scored; null and empty ones get the score of the bias alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size
    bits = int(np.log2(len(model) - 2))

    def score(parts):
        weights, scale = shared.value[:-1], shared.value[-1]
        for part in slices(parts, "text"):
            places, text = features(part["text"], bits)
            n = np.bincount(text, minlength=len(part)) * len(places)
            total = np.bincount(text, weights[places].sum(axis=0), minlength=len(part))
            value = 1 / (1 + np.exp(-(weights[-1] + scale * total / np.maximum(n, 1))))
            out = part.select(keep)
            out = pa.RecordBatch.from_arrays([*out.columns, pa.array(value)], [*keep, into])
            yield out.filter(pa.array(value >= least))

    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(score, docs.select(*keep).schema.add(into, "double"))


def labelled_documents(spark: SparkSession, data_dir: str, docs: DataFrame) -> DataFrame:
    """(id, text, label) of the documents that quality may be learned from: those of id remainder 2 of 4 are held out."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select(F.col("doc_id").alias("_id"), F.col("quality").alias("label"))
    labels = labels.filter(remainder_of_id("_id", 4) != 2)
    return docs.select("doc_id", "text").join(labels, F.col("doc_id") == F.col("_id")).select(F.col("_id").alias("id"), "text", "label")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document: held_out, score, and 1 where the score is 0.7 or more."""
    docs = documents(spark, data_dir)
    model = learn_quality(labelled_documents(spark, data_dir, docs))
    return score_quality(docs, model, ["doc_id"]).select(
        "doc_id", (remainder_of_id("doc_id", 4) == 2).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the classifier does not reject, with their columns."""
    model = learn_quality(labelled_documents(spark, data_dir, docs))
    into = "score"
    while into in docs.columns:
        into += "_"
    return score_quality(docs, model, docs.columns, into, least=0.7).drop(into)
