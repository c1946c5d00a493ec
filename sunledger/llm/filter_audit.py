"""What each document filter removes, for every order in which the filters can run.

A document passes or fails each of five filters, so it falls into one of 32
cells.  Spark counts the documents of every cell for each part of the corpus.
A part's counts, as a tensor with one axis per filter, then answer every
question about an order of filters by a contraction: along each axis it takes
those that pass, those that fail, or all.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sunledger.llm.common import documents, slices, words_of

FILTERS = "ABCDE"
_PASS, _FAIL, _ALL = np.array([[1, 0], [0, 1], [1, 1]])
_SIGNS = np.zeros(256, bool)
_SIGNS[list(b"#$%&*|")] = True
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def text_flags(docs: DataFrame, least_words: int = 200) -> DataFrame:
    """(id, part, digest, flags) for each row of (id, part, text); null is an empty text.

    Bits of ``flags``, from the lowest: under ``least_words`` words; fewer than
    half of the words distinct; more than 2 % capital letters A-Z; any sign of
    ``#$%&*|``.
    """

    def flag(parts):
        for part in slices(parts, "text"):
            words = words_of(part["text"], lower=False)
            n = np.diff(words.first)
            keys = pd.DataFrame({"text": words.text_of, "key": words.key}).drop_duplicates()
            distinct = np.bincount(keys["text"], minlength=len(part))
            upto = lambda hit: np.diff(np.append(0, np.cumsum(hit))[words.text_start])
            data = words.data
            capitals, points = upto((data >= 65) & (data <= 90)), upto(data & 0xC0 != 0x80)
            failed = [n < least_words, 100 * distinct < 50 * n, 100 * capitals > 2 * points, upto(_SIGNS[data]) > 0]
            flags = sum(f.astype(np.int32) << i for i, f in enumerate(failed))
            digest = [xxhash.xxh3_128_digest(t or "") for t in part["text"].to_pylist()]
            columns = [part["id"], part["part"], pa.array(digest, pa.binary()), pa.array(flags, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "part", "digest", "flags"])

    return docs.select(F.col("id").cast("long"), F.col("part").cast("string"), "text").mapInArrow(flag, "id long, part string, digest binary, flags int")


def cell_counts(flagged: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, cell, n, good, toxic): documents by the filters they fail, the last being a copy of a smaller id's text.

    ``labels`` has (id, good, toxic).  Copies are counted per text before they
    are compared, so a text that fills a third of the corpus is a few rows by
    then.  Ids are unique; a row without an id is no copy.
    """
    marks = labels.groupBy(F.col("id").alias("_id")).agg(F.max("good").alias("good"), F.max("toxic").alias("toxic"))
    marked = flagged.join(marks, F.col("id") == F.col("_id"), "left").withColumns({
        "good": F.coalesce("good", F.lit(False)), "toxic": F.coalesce("toxic", F.lit(False)), "part": F.coalesce("part", F.lit(""))
    })
    alike = marked.groupBy("digest", "part", "flags", "good", "toxic").agg(
        F.count(F.lit(1)).alias("n"), F.count("id").alias("numbered"), F.min("id").alias("least")
    )
    is_first = F.col("least") == F.min("least").over(Window.partitionBy("digest"))
    split = alike.withColumn("copies", F.col("numbered") - F.coalesce(is_first.cast("int"), F.lit(0)))
    bit = 1 << (len(FILTERS) - 1)
    cells = F.array(
        F.struct(F.col("flags").alias("cell"), (F.col("n") - F.col("copies")).alias("n")),
        F.struct((F.col("flags") + bit).alias("cell"), F.col("copies").alias("n")),
    )
    each = split.select("part", "good", "toxic", F.explode(cells).alias("c")).select("part", "good", "toxic", "c.*")
    return each.groupBy("part", "cell").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic"),
    )


def audit_orders(n: np.ndarray, good: np.ndarray, toxic: np.ndarray) -> pd.DataFrame:
    """Every order of the filters and step, from tensors of counts with one axis per filter (0: passes, 1: fails)."""

    def take(tensor: np.ndarray, choice: dict[str, np.ndarray]) -> int:
        axes = [choice.get(f, _ALL) for f in FILTERS]
        return int(np.einsum("abcde,a,b,c,d,e->", tensor, *axes))

    rows = []
    for order in permutations(FILTERS):
        for step, name in enumerate(order):
            passed = dict.fromkeys(order[:step], _PASS)
            here = {**passed, name: _FAIL}
            removed = take(n, here)
            alone = {**dict.fromkeys(FILTERS, _PASS), name: _FAIL}
            rows.append((
                "".join(order), step + 1, take(n, {**passed, name: _PASS}), removed, take(n, {name: _FAIL}) - removed,
                take(n, alone), take(good, here), take(toxic, here), name,
            ))
    table = pd.DataFrame(rows, columns=["filter_order", "step", *COUNTS[:-1], "name"])
    table["shapley"] = table.groupby("name")["removed"].transform("sum")
    return table.drop(columns="name")


def _audit_part(cells: pd.DataFrame) -> pd.DataFrame:
    tensors = []
    for column in ("n", "good", "toxic"):
        flat = np.zeros(1 << len(FILTERS), np.int64)
        flat[cells["cell"]] = cells[column]
        # The first filter is the lowest bit, so it is the last axis until the axes are reversed.
        tensors.append(flat.reshape((2,) * len(FILTERS)).transpose())
    return audit_orders(*tensors).assign(part=cells["part"].iloc[0])


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of filters and step, for (id, part, text) and labels (id, good, toxic).

    ``kept`` documents remain after the step and ``removed`` ones go there;
    ``redundant`` ones fail its filter but went before; ``unique_fails`` fail
    no other filter.  ``shapley`` sums what the filter removes over all orders.
    An empty table gives no rows.
    """
    counts = cell_counts(text_flags(docs), labels)
    kind = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS)
    return counts.groupBy("part").applyInPandas(lambda cells: _audit_part(cells)[["part", "filter_order", "step", *COUNTS]], kind)


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of the five filters over all documents, by source."""
    docs = documents(spark, data_dir).select(F.col("doc_id").alias("id"), F.col("source").alias("part"), "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    is_one = lambda c: F.coalesce(F.col(c) == 1, F.lit(False))
    return audit_filters(docs, labels.select(F.col("doc_id").alias("id"), is_one("quality").alias("good"), is_one("toxic").alias("toxic")))
