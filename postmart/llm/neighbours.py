"""Approximate nearest neighbours by cosine with a forest of sorted hash strings.

Each tree hashes vectors to strings of symbols: the nearest of the axes, with
sign, after a random rotation.  A tree is the sorted array of its strings.  A
query goes down every tree to its longest matching prefix, then up through all
trees at the same time, one symbol at a step, until enough vectors share a
prefix with it.  These are compared exactly.  Strings are only as long as some
query needs: further symbols are costly and would not change what is found.
"""

from __future__ import annotations

import copy

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmart.llm.vectors import best_of, search_blocks, usable

TREES = 80
SYMBOLS = 6
#: Candidates that a query needs in a block before it stops going up.
ENOUGH = 2000


def _symbols(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """The next symbol of each vector's hash string, a number below twice the dimensions."""
    turned = vectors @ rotation
    axis = np.abs(turned).argmax(1)
    positive = turned[np.arange(len(turned)), axis] > 0
    return (2 * axis + positive).astype(np.uint64)


def _sharing(trees: list[np.ndarray], level: list[tuple[np.ndarray, np.ndarray]], q: int) -> np.ndarray:
    """Which vectors share query ``q``'s prefix of this level's length in any tree."""
    near = np.zeros(len(trees[0]), bool)
    for rows, (first, last) in zip(trees, level):
        near[rows[first[q]:last[q]]] = True
    return near


def _forest(vectors: np.ndarray, queries: np.ndarray) -> tuple[list[np.ndarray], list[list[tuple[np.ndarray, np.ndarray]]]]:
    """Each tree's rows in the order of their hash strings, and levels: where the rows with each query's prefix lie in each tree.

    Levels go from the longest prefix at which some query finds ``ENOUGH`` vectors
    to the empty one.  Strings are integers in base twice the dimensions.
    """
    dims = vectors.shape[1]
    symbols = max(1, min(SYMBOLS, int(63 / np.log2(2 * dims))))
    random, sources = np.random.default_rng(dims), []
    for _ in range(TREES):
        sources.append(copy.deepcopy(random))
        random.standard_normal((symbols, dims, dims))  # the next tree's numbers come after all that this one may need
    strings, asked = np.zeros((TREES, len(vectors)), np.uint64), np.zeros((TREES, len(queries)), np.uint64)
    levels = [[(np.zeros(len(queries), int), np.full(len(queries), len(vectors)))] * TREES]
    for _ in range(symbols):
        trees, level = [], []
        for k, source in enumerate(sources):
            rotation = np.linalg.qr(source.standard_normal((dims, dims)))[0]
            strings[k] = strings[k] * np.uint64(2 * dims) + _symbols(vectors, rotation)
            asked[k] = asked[k] * np.uint64(2 * dims) + _symbols(queries, rotation)
            trees.append(np.argsort(strings[k], kind="stable"))
            ordered = strings[k][trees[k]]
            level.append((np.searchsorted(ordered, asked[k]), np.searchsorted(ordered, asked[k], "right")))
        # Vectors can share a prefix in several trees, so only queries with a high sum are looked at closely.
        likely = np.flatnonzero(sum(last - first for first, last in level) >= ENOUGH)
        if not any(_sharing(trees, level, q).sum() >= ENOUGH for q in likely):
            break
        levels.insert(0, level)
    return trees, levels


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(1))


def forest_search(top: int):
    """Search function that builds a block's forest and asks it for each query's ``top`` nearest."""

    def search(ids, vectors, query_ids, queries):
        # Of equal vectors only the first top + 1 ids can ever be among the nearest.
        _, same = np.unique(vectors, axis=0, return_inverse=True)
        order = np.argsort(same.ravel(), kind="stable")
        sizes = np.bincount(same.ravel())
        place = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        kept = np.sort(order[place <= top])
        ids, vectors, queries = ids[kept], vectors[kept].astype(float), queries.astype(float)

        trees, levels = _forest(vectors, queries)
        lengths, asked_lengths = _lengths(vectors), _lengths(queries)
        found = []
        for q, query in enumerate(queries):
            for level in levels:
                near = _sharing(trees, level, q)
                if near.sum() >= ENOUGH:
                    break
            near = np.flatnonzero(near & (ids != query_ids[q]))
            scores = (vectors[near] * query).sum(1) / (lengths[near] * asked_lengths[q])
            found += [(q, ids[near[k]], scores[k]) for k in best_of(ids[near], scores, top)]
        row, vec_id, score = zip(*found) if found else ((), (), ())
        return np.array(row, int), np.array(vec_id, int), np.array(score, float)

    return search


def nearest(vectors: DataFrame, queries: DataFrame, top: int = 5) -> DataFrame:
    """Each query's ``top`` nearest other vectors by cosine: query_id, rank, vec_id, score.

    Both tables have vec_id and vector (an array of numbers).  NULL, empty and
    zero vectors and those with NULL or non-finite components take no part.
    """
    def clean(df: DataFrame) -> DataFrame:
        return df.where(usable(F.col("vector")) & F.exists("vector", lambda x: x != 0)).select(
            "vec_id", F.col("vector").cast("array<double>").alias("vector"))

    return search_blocks(clean(vectors), clean(queries), forest_search(top), top, "double")
