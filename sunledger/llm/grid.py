"""Searching all vectors for a set of queries, shard by shard and block by block."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as the rows of a matrix of doubles."""
    flat = pc.list_flatten(column)
    return flat.to_numpy().astype(np.float64).reshape(len(column), -1)


def finite(vector: str) -> F.Column:
    """Whether a vector is there and all its components are finite numbers."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & (F.size(vector) > 0) & ~F.coalesce(odd, F.lit(True))


def search_grid(
    vectors: DataFrame,
    queries: DataFrame,
    search: Search,
    k: int,
    score_type: str,
    shard_rows: int = 16_384,
    block_rows: int = 2_048,
) -> DataFrame:
    """The ``k`` best rows of ``vectors`` for each row of ``queries``; both have ``id`` and ``vector``.

    Vectors are hashed into shards and queries into blocks, both of about the
    given size, and ``search`` meets each shard with each block in a task of
    its own: it gets (ids, vectors, query ids, query vectors) and returns
    (query id, id, score) of at least the ``k`` best rows that it finds for a
    query.  Only vectors of equal length meet.  Ties go to the smaller id.
    """
    shards = max(1, math.ceil(vectors.count() / shard_rows))
    blocks = max(1, math.ceil(queries.count() / block_rows))

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return df.select(
            "id", "vector", F.size("vector").alias("width"),
            F.pmod(F.xxhash64("id"), F.lit(n)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long"))).alias(other),
        ).groupBy("shard", "block", "width")

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        found = ([], [], [])
        if len(left) and len(right):
            found = search(left["id"].to_numpy(), matrix(left["vector"]), right["id"].to_numpy(), matrix(right["vector"]))
        kind = pa.float64() if score_type == "double" else pa.int64()
        return pa.table({"query_id": pa.array(found[0], pa.int64()), "vec_id": pa.array(found[1], pa.int64()), "score": pa.array(found[2], kind)})

    found = (
        dealt(vectors, "shard", shards, "block", blocks)
        .cogroup(dealt(queries, "block", blocks, "shard", shards))
        .applyInArrow(meet, f"query_id long, vec_id long, score {score_type}")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def best_of(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))[:k]]
