"""Approximate nearest neighbours by counting hash collisions.

Each of ``projections`` random directions orders a shard's vectors in one
sorted array.  A query opens a window around its own place in every array; the
windows widen by virtual rehashing (no second index is built), and a vector
inside more than ``share`` of them is verified with its exact cosine.  A query
is finished when its k-th best verified vector lies within the radius that the
windows stand for, or when the windows hold everything.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.llm.common import embeddings
from sunledger.llm.grid import best_of, finite, search_grid


def _scaled(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows divided by a power of two (which changes no digit), so that squares neither overflow nor vanish; their norms."""
    exponent = np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1]
    rows = np.ldexp(rows, -exponent)
    return rows, np.sqrt((rows * rows).sum(axis=1))


def collision_search(k: int, projections: int = 48, share: float = 0.76, width: float = 2.72, growth: float = 1.7, first_radius: float = 0.4, seed: int = 1):
    """The search of one shard, for :func:`sunledger.llm.grid.search_grid`; up to 255 projections."""

    def search(ids, vectors, query_ids, queries):
        vectors, norms = _scaled(vectors)
        queries, query_norms = _scaled(queries)
        n = len(ids)
        lines = np.random.default_rng(seed).standard_normal((vectors.shape[1], projections))
        units = vectors / norms[:, None]
        places, rough = units @ lines, units.astype(np.float32)
        # A vector's rank in each sorted array; a window is then a range of ranks.
        rank = np.argsort(np.argsort(places, axis=0), axis=0).astype(np.min_scalar_type(n)).T.copy()
        places = np.sort(places, axis=0).T.copy()
        query_units = queries / query_norms[:, None]
        own = (query_units @ lines).T
        scores: list = [np.full(n, -np.inf, np.float32) for _ in query_ids]
        found, open_queries, radius = ([], [], []), range(len(query_ids)), first_radius
        while open_queries:
            reach = width * radius / 2
            low = np.array([np.searchsorted(p, q - reach) for p, q in zip(places, own)]).astype(rank.dtype)
            high = np.array([np.searchsorted(p, q + reach, "right") for p, q in zip(places, own)]).astype(rank.dtype)
            left = []
            for i in open_queries:
                hits = (rank - low[:, i, None] < (high - low)[:, i, None]).view(np.uint8).sum(axis=0, dtype=np.uint8)
                fresh = np.flatnonzero((hits >= share * projections) & (scores[i] == -np.inf))
                scores[i][fresh] = rough[fresh] @ query_units[i].astype(np.float32)
                seen = np.flatnonzero((scores[i] > -np.inf) & (ids != query_ids[i]))
                # The first sums are rounded to single precision; whatever may be among the best is measured exactly.
                if len(seen) > k:
                    least = np.partition(scores[i][seen], len(seen) - k)[len(seen) - k]
                    seen = seen[scores[i][seen] >= least - 1e-4]
                exact = (vectors[seen] * queries[i]).sum(axis=1) / (norms[seen] * query_norms[i])
                top = best_of(ids[seen], exact, k)
                best, score = seen[top], exact[top]
                near = len(best) == k and np.sqrt(max(0.0, 2 - 2 * score[-1])) <= radius
                if near or radius > 2 * growth and hits.min() >= share * projections:
                    for column, values in zip(found, ([query_ids[i]] * len(best), ids[best], score)):
                        column.extend(values)
                    scores[i] = None
                else:
                    left.append(i)
            open_queries, radius = left, radius * growth
        return found

    return search


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, **search) -> DataFrame:
    """The ``k`` vectors nearest to each query by cosine: query_id, rank, vec_id, score.

    Both tables have ``id`` and ``vector``; a query's own id is no candidate.
    Vectors that are null, empty, all zero or hold a null or non-finite
    component take no part.  Repeated vectors tie and rank by id; fewer than
    ``k`` candidates give fewer rows; an empty table gives none.
    """
    usable = finite("vector") & F.exists("vector", lambda x: x != 0)
    pick = lambda df: df.select(F.col("id").cast("long"), "vector").filter(usable & F.col("id").isNotNull())
    return search_grid(pick(vectors), pick(queries), collision_search(k, **search), k, "double")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, out of the whole table."""
    vectors = embeddings(spark, data_dir).select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest(vectors, vectors.filter(F.col("id") % 50 == 0))
