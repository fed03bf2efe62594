"""Search of many query vectors in all stored vectors, block by block.

Stored vectors are dealt over blocks by a hash of their id, and queries over
batches; every pair of a block and a batch is one group, which returns only the
best few of each query.  Groups have a bounded size whatever the data, and hot
values spread over all blocks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 16_384
BATCH_ROWS = 16_384

#: (ids, vectors, query ids, query vectors) -> (row of the query, id, score) of each query's best.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable(vector: Column) -> Column:
    """Whether a vector is not NULL or empty and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def search_blocks(vectors: DataFrame, queries: DataFrame, search: Search, top: int, score_type: str) -> DataFrame:
    """The ``top`` best (query_id, rank, vec_id, score) of each query, ties to the smaller vec_id.

    Both tables have vec_id and vector.  Only vectors of the same length are compared.
    """
    blocks = vectors.count() // BLOCK_ROWS + 1
    batches = queries.count() // BATCH_ROWS + 1

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return df.select("vec_id", "vector", F.size("vector").alias("dims"),
                         F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other))

    def run(stored: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if stored.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        stored, ids = stored.sort_values("vec_id"), asked["vec_id"].to_numpy()
        row, found, score = search(stored["vec_id"].to_numpy(), np.stack(stored["vector"]), ids, np.stack(asked["vector"]))
        return pd.DataFrame({"query_id": ids[row], "vec_id": found, "score": score})

    keys = ["dims", "block", "batch"]
    found = (dealt(vectors, "block", blocks, "batch", batches).groupBy(*keys)
             .cogroup(dealt(queries, "batch", batches, "block", blocks).groupBy(*keys))
             .applyInPandas(run, f"query_id long, vec_id long, score {score_type}"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "query_id", "rank", "vec_id", "score")


def best_of(ids: np.ndarray, scores: np.ndarray, top: int) -> np.ndarray:
    """Places of the ``top`` highest scores, ties to the smaller id."""
    if len(scores) > top:
        places = np.flatnonzero(scores >= np.partition(scores, -top)[-top])
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))[:top]]
