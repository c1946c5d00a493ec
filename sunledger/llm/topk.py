"""Exact top-k search by inner product with MaxScore pruning.

Each component is a query term, and its postings are the vectors that add to
the score there (components of the query's own sign).  The largest addition of
a term bounds what it can give.  Terms whose bounds together cannot reach the
current k-th score are not essential: only the postings of the others are
traversed, and the rest are probed, largest bound first, for as long as a
vector can still compete.  Shards are searched apart and merged.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.llm.common import embeddings
from sunledger.llm.grid import best_of, finite, search_grid


def maxscore_search(k: int, chunk: int = 2_048):
    """The search of one shard, for :func:`sunledger.llm.grid.search_grid`."""

    def search(ids, vectors, query_ids, queries):
        terms, queries = vectors.astype(np.int64).T.copy(), queries.astype(np.int64)
        chunks = [slice(i, i + chunk) for i in range(0, len(ids), chunk)]
        highest = [terms[:, c].max(axis=1) for c in chunks]
        lowest = [terms[:, c].min(axis=1) for c in chunks]
        postings = [(terms[:, c] > 0, terms[:, c] < 0) for c in chunks]
        found = ([], [], [])
        for query_id, query in zip(query_ids, queries):
            best_ids, best = np.empty(0, np.int64), np.empty(0, np.int64)
            for c, high, low, (above, below) in zip(chunks, highest, lowest, postings):
                # A vector in none of the traversed postings scores at most what the others' bounds add up to.
                bound = np.maximum(np.maximum(query * high, query * low), 0)
                order = np.argsort(-bound, kind="stable")
                rest = bound.sum() - np.cumsum(bound[order])
                least = best[-1] if len(best) == k else None
                essential = len(order) if least is None else int(np.searchsorted(-rest, -least, "right")) + 1
                live, score = np.arange(len(above[0])), None
                if least is not None and essential < len(order):
                    lists = [(above if query[t] > 0 else below)[t] for t in order[:essential] if query[t]]
                    live = np.flatnonzero(np.logical_or.reduce(lists)) if lists else live[:0]
                block = terms[:, c]
                score = query[order[:essential]] @ block[order[:essential]][:, live]
                for i in range(essential, len(order)):
                    fit = score + rest[i - 1] >= least
                    if not fit.all():
                        live, score = live[fit], score[fit]
                    if not len(live):
                        break
                    score = score + query[order[i]] * block[order[i], live]
                own = ids[c][live]
                other = own != query_id
                best_ids, best = np.concatenate([best_ids, own[other]]), np.concatenate([best, score[other]])
                top = best_of(best_ids, best, k)
                best_ids, best = best_ids[top], best[top]
            for column, values in zip(found, ([query_id] * len(best), best_ids, best)):
                column.extend(values)
        return found

    return search


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query: query_id, rank, vec_id, score.

    Both tables have ``id`` and ``vector``, whose components are whole numbers
    below 2**53 held as doubles; products and sums are exact within 64 bits.  A
    query's own id is no candidate.  Vectors that are null, empty or hold a
    null or non-finite component take no part.  Ties rank by id; fewer than
    ``k`` candidates give fewer rows; an empty table gives none.
    """
    pick = lambda df: df.select(F.col("id").cast("long"), "vector").filter(finite("vector") & F.col("id").isNotNull())
    return search_grid(pick(vectors), pick(queries), maxscore_search(k), k, "long")


def top_embedding_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest products of every hundredth embedding, in steps of 1/1024, out of the whole table."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("double"))
    table = embeddings(spark, data_dir).filter(finite("embedding"))
    vectors = table.select(F.col("vec_id").alias("id"), steps.alias("vector"))
    return top_products(vectors, vectors.filter(F.col("id") % 100 == 0))
