"""Mixing sources to target sizes by entropy balancing.

Of all document rates between 0 and the most copies allowed that give each
source its target number of words, the balanced ones stay closest to 1 (least
relative entropy).  They are tilted exponentially by document size, with one
dual variable per source.  Newton's method finds it on the convex dual, whose
gradient and curvature need no more than the number of documents of each size:
Spark counts those, and all sources are solved in parallel.  Where a source has
to grow, its long documents are repeated first; where it has to shrink, they go
first.  Rates then become whole copies: going through a source from its longest
documents to its shortest, each size takes as many copies as bring the running
total back to the target, so only a fraction of the shortest documents' length
is left over.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from sunledger.llm.common import documents, rank_within, stored

WORD = r"[^\x20\x09-\x0D]+"


def share_by_weight(sources: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Add ``target`` to a table of (source, source_size).

    Sources in code point order (null last) take ``weights`` in turn and divide
    ``share`` of all sizes.  None gets more than ``most`` times its size; what
    that leaves is divided among the others by weight.  The table has one row
    per source, so it is small enough for one ordered pass.
    """
    everything = Window.partitionBy()
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    full = Window.orderBy("_full_at", F.asc_nulls_last("source"))
    upto = full.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Raising one common level fills the sources in the order of _full_at; _level is what the rest can still reach.
    ranked = (
        sources.withColumn("_weight", F.array(*[F.lit(float(w)) for w in weights])[turn])
        .withColumn("_cap", F.col("source_size") * float(most))
        .withColumn("_full_at", F.col("_cap") / F.col("_weight"))
        .withColumn("_left", F.sum("source_size").over(everything) * float(share) - F.sum("_cap").over(upto) + F.col("_cap"))
        .withColumn("_open", F.sum("_weight").over(everything) - F.sum("_weight").over(upto) + F.col("_weight"))
        .withColumn("_level", F.col("_left") / F.col("_open"))
    )
    level = F.min(F.when(F.col("_level") <= F.col("_full_at"), F.struct("_full_at", "_level"))).over(everything)["_level"]
    return (
        ranked.withColumn("_common", level)
        .withColumn("target", F.coalesce(F.least("_cap", F.col("_weight") * F.col("_common")), F.col("_cap")))
        .select("source", "source_size", "target")
    )


def balanced_rates(size: np.ndarray, n: np.ndarray, target: float, most: float, steps: int = 200) -> np.ndarray:
    """The rate of each document size at which ``n`` documents of each ``size`` add up to ``target``.

    A rate is ``most * e / (most - 1 + e)`` with e = exp(dual * size): 1 where the
    dual is 0, and never outside 0 to ``most``.
    """
    total = float(size @ n)
    if total <= 0:
        return np.ones(len(size))
    if not 0 < target < most * total:
        return np.full(len(size), float(most) if target > 0 else 0.0)
    scaled = size * n.sum() / total
    low, high, dual = -np.inf, np.inf, 0.0
    for _ in range(steps):
        rate = most / (1 + (most - 1) * np.exp(np.clip(-dual * scaled, -700, 700)))
        gradient = float(rate * size @ n) - target
        if abs(gradient) <= 1e-9 * total:
            break
        low, high = (low, dual) if gradient > 0 else (dual, high)
        curvature = float(rate * (1 - rate / most) * size * scaled @ n)
        step = dual - gradient / curvature if curvature > 0 else np.inf
        # Where a Newton step leaves the bracket, halve or double instead.
        if not low < step < high:
            step = (low + high) / 2 if np.isfinite(low + high) else 2 * dual + np.sign(-gradient)
        dual = step
    return rate


def _whole_copies(most: int):
    def copies(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values("size", ascending=False)
        rates = balanced_rates(cells["size"].to_numpy(float), cells["n"].to_numpy(float), cells["target"].iloc[0], most)
        taken, wanted, found = 0, 0.0, []
        for size, n, rate in zip(cells["size"], cells["n"], rates):
            wanted += rate * size * n
            found.append(int(min(most * n, max(0, round((wanted - taken) / size if size else rate * n)))))
            taken += found[-1] * size
        return cells.assign(copies=found)[["source", "size", "n", "copies"]]

    return copies


def mix_to_targets(sized: DataFrame, targets: DataFrame, most: int = 2) -> DataFrame:
    """Add ``copies`` (0 to ``most``), ``source_size`` and ``target`` to rows of (source, size, id, ...).

    ``targets`` has (source, source_size, target) with target at most ``most``
    times source_size.  Within one source and size the rows with the lowest
    hash of ``id`` get the extra copies, so reruns agree.  Null is a source of
    its own; empty documents are taken once and add nothing; an empty table
    gives an empty one.
    """
    renamed = targets.select(F.col("source").alias("_source"), "source_size", "target")
    cells = sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"))
    cells = cells.join(renamed, F.col("source").eqNullSafe(F.col("_source")))
    whole = cells.groupBy("source").applyInPandas(_whole_copies(most), "source string, size long, n long, copies long")
    whole = whole.select(F.col("source").alias("_s"), F.col("size").alias("_z"), "n", F.col("copies").alias("_c"))
    ranked = rank_within(sized.withColumn("_hash", F.xxhash64("id")), ["source", "size"], ["_hash", "id"], "_rank")
    return (
        ranked.join(whole, F.col("source").eqNullSafe(F.col("_s")) & (F.col("size") == F.col("_z")))
        .withColumn("copies", F.floor(F.col("_c") / F.col("n")) + (F.col("_rank") < F.col("_c") % F.col("n")).cast("int"))
        .join(renamed, F.col("source").eqNullSafe(F.col("_source")))
        .drop("_s", "_z", "n", "_c", "_rank", "_hash", "_source")
    )


def _sizes(docs: DataFrame) -> DataFrame:
    return stored(docs.select(F.col("doc_id").alias("id"), "source", words_in("text").alias("size")), "sizes")


def _mix(sized: DataFrame) -> DataFrame:
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return mix_to_targets(sized, share_by_weight(sources, weights=(5, 2, 1), share=1.5, most=2))


def words_in(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mixed_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, beside its source's size and target."""
    return _mix(_sizes(documents(spark, data_dir))).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of that mix: each row as often as the mix takes it, with its columns unchanged.

    Ids and sizes alone are ranked; the texts join their number of copies at the
    end.  Rows that share an id are taken as often as the one taken most.
    """
    copies = _mix(_sizes(docs)).groupBy(F.col("id").alias("_id")).agg(F.max("copies").cast("int").alias("_copies")).filter("_copies > 0")
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("_key"))
    taken = rows.join(copies, F.col("_key").eqNullSafe(F.col("_id")))
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("_copies")))).select("row.*")
