"""Steps that several corpus operators share: saved intermediate tables, ranks in large groups, linked groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postmart.session import new_output_root, reliable_checkpoint

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet to the shared folder and return the stored table."""
    path = new_output_root(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, keys: list[str], order: list[str], rows: int, name: str = "rank",
             bucket_rows: int = 10_000) -> DataFrame:
    """Number the rows of each key from 0 without gathering a key's rows in one task.

    ``rows`` is the row count of ``df``.  Rows are dealt over buckets by a hash
    of ``order``, numbered inside their bucket, and moved up by the sizes of the
    key's earlier buckets.  Keys must not be NULL.
    """
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(rows // bucket_rows + 1)))
    where = [*keys, "_bucket"]
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(*where).count().select(
        *where, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy(*where).orderBy(*order))
    return (dealt.withColumn("_inside", inside).join(starts, where)
            .withColumn(name, F.col("_start") + F.col("_inside") - 1)
            .drop("_bucket", "_inside", "_start"))


def likely_rows(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """All rows of ``df`` whose ``key`` is in ``keys``, and few others, so that a join after it shuffles less.

    The keys set bits in 2^20 words, a table small enough to broadcast however many there are.
    """
    def word(frame: DataFrame, name: str) -> DataFrame:
        number = F.xxhash64(key)
        return frame.withColumns({"_word": F.shiftright(number, 6).bitwiseAND((1 << 20) - 1), name: F.expr(f"shiftleft(1L, int(xxhash64(`{key}`) & 63))")})

    bits = word(keys.select(key), "_set").groupBy("_word").agg(F.bit_or("_set").alias("_set"))
    return word(df, "_bit").join(F.broadcast(bits), "_word").where("_set & _bit != 0").select(df.columns)


def linked_groups(links: DataFrame) -> DataFrame:
    """Connected groups of the undirected ``links`` (a, b): one row (node, root) per linked node.

    ``root`` is the smallest node of the group.  Every round points the larger
    neighbours of each node at its smallest neighbour, then does the same for the
    smaller ones; the number of links never grows, and a few rounds suffice even
    for long chains.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = reliable_checkpoint(links.where("a != b").select(larger, smaller).distinct())
    state = _digest(edges)
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        up = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = up.groupBy("a").agg(F.min("b").alias("low"))
        down = up.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = reliable_checkpoint(down.union(low).distinct())
        before, state = state, _digest(edges)
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
