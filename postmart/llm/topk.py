"""Exact best matches by inner product with the threshold algorithm.

A block keeps its vectors sorted by each dimension.  For a query, all lists are
read in parallel from the end that suits the query's sign; each vector met is
scored in full.  Reading stops when even a vector with the values last read in
every list could not reach the worst of the best scores so far, or when all
vectors were met.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmart.llm.vectors import best_of, search_blocks, usable

#: Entries of each list that are read before the first test; doubled after every test.
FIRST_DEPTH = 16


def _exact_floats(vectors: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Integer arrays as the smallest floats that hold all their inner products exactly, else unchanged.

    Products of float arrays take a fraction of the time of those of integers.
    """
    largest = np.abs(vectors.astype(float)).max() * np.abs(queries.astype(float)).sum(1).max()
    for kind, limit in ((np.float32, 2**24), (np.float64, 2**53)):
        if largest < limit:
            return vectors.astype(kind), queries.astype(kind)
    return vectors, queries


def threshold_search(top: int):
    """Search function for integer vectors that returns each query's exact ``top`` scores."""

    def search(ids, vectors, query_ids, queries):
        vectors, queries = _exact_floats(vectors, queries)
        # One list of rows per dimension, by rising value.
        lists, n, found = np.argsort(np.ascontiguousarray(vectors.T), axis=1, kind="stable"), len(ids), []
        for q, query in enumerate(queries):
            up, down, others = np.flatnonzero(query > 0), np.flatnonzero(query < 0), ids != query_ids[q]
            met, scores, read, depth = np.zeros(n, bool), np.zeros(n, vectors.dtype), 0, min(FIRST_DEPTH, n)
            while True:
                before = met.copy()
                met[lists[up, n - depth:n - read]] = True
                met[lists[down, read:depth]] = True
                if depth == n:
                    met[:] = True
                new = np.flatnonzero(met & ~before)
                scores[new] = vectors[new] @ query
                bound = vectors[lists[up, n - depth], up] @ query[up] + vectors[lists[down, depth - 1], down] @ query[down]
                # An equal score could still belong to a smaller id.
                if met.all() or np.count_nonzero(met & others & (scores > bound)) >= top:
                    break
                read, depth = depth, min(2 * depth, n)
            rows = np.flatnonzero(met & others)
            found += [(q, ids[k], scores[k]) for k in rows[best_of(ids[rows], scores[rows], top)]]
        row, vec_id, score = zip(*found) if found else ((), (), ())
        return np.array(row, int), np.array(vec_id, int), np.array(score, int)

    return search


def highest(vectors: DataFrame, queries: DataFrame, top: int = 5, scale: int = 256) -> DataFrame:
    """Each query's ``top`` other vectors by inner product: query_id, rank, vec_id, score.

    Both tables have vec_id and vector; components x become floor(scale * x).
    NULL and empty vectors and those with NULL or non-finite components take no part.
    """
    def whole(df: DataFrame) -> DataFrame:
        return df.where(usable(F.col("vector"))).select(
            "vec_id", F.transform("vector", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))

    return search_blocks(whole(vectors), whole(queries), threshold_search(top), top, "long")
