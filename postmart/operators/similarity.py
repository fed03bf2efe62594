"""Near-duplicate posts: MinHash banding to find candidates, exact Jaccard to confirm.

Posts with identical shingle sets are grouped first; banding runs over the
distinct sets only, and every candidate pair of sets is verified with the
exact Jaccard similarity, so reported pairs and similarities are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postmart.functions.text import shingles, words
from postmart.operators.versions import latest_versions
from postmart.session import reliable_checkpoint

DEFAULT_THRESHOLD = 0.8


def num(c: str) -> F.Column:
    """A post id as an exact integer."""
    return F.col(c).try_cast("decimal(38,0)")

BANDS, ROWS_PER_BAND = 20, 5


def minhash_bands(sets: DataFrame, bands: int, rows: int) -> DataFrame:
    """(set_key, n, bucket): one bucket hash per band of a set's MinHash signature; ``n`` is the set's size.

    These are by far the most rows of the job, so they hold numbers only.

    Shingles are exploded and hashed once; the ``bands * rows`` hash functions
    are seeded re-hashes of that value and each signature entry is a plain
    ``min`` aggregate, so the whole signature is built by generated code with
    map-side partial aggregation.
    """
    base = sets.select("set_key", "set_id", "n", F.explode("sh").alias("s")).select("set_key", "set_id", "n", F.xxhash64("s").alias("h"))
    n = bands * rows
    mins = [F.min(F.xxhash64(F.col("h"), F.lit(i))).alias(f"m{i}") for i in range(n)]
    sig = base.groupBy("set_key", "set_id", "n").agg(*mins)
    buckets = F.array(*[F.xxhash64(F.lit(b), *[F.col(f"m{b * rows + j}") for j in range(rows)]) for b in range(bands)])
    return sig.select("set_key", "n", F.explode(buckets).alias("bucket"))


def set_key() -> F.Column:
    """A short key of a shingle set, for candidates only: they are verified on the sets themselves."""
    return F.xxhash64("set_id").alias("set_key")


def near_duplicate_posts(fetched: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                         bands: int = BANDS, rows: int = ROWS_PER_BAND) -> DataFrame:
    """Pairs of distinct posts (id_a < id_b as integers) whose 3-word shingle sets have Jaccard >= threshold."""
    lv = latest_versions(fetched, ["text"]).where(F.col("text").isNotNull())
    docs = (lv.select("id", words("text").alias("w"))
            .select("id", F.array_sort(shingles("w")).alias("sh")))
    docs = docs.withColumn("set_id", F.sha2(F.array_join("sh", "\u0001"), 256)).cache()
    # Distinct shingle sets feed the banding and both sides of the verification.
    # They are kept by the key that joins them to the candidates, so that they are shuffled once.
    parts = int(fetched.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sets = (docs.select(set_key(), "set_id", "sh", F.size("sh").alias("n")).repartition(parts, "set_key")
            .dropDuplicates(["set_key", "set_id"]).persist())
    # Most buckets hold one set.  Only the others are kept for the join, so the buckets are shuffled once.
    banded = reliable_checkpoint(minhash_bands(sets, bands, rows).withColumn("sets", F.count("*").over(Window.partitionBy("bucket")))
                                 .where("sets > 1").drop("sets"))
    # Sets whose sizes differ too much cannot reach the threshold, so they never form a pair.
    cand = (banded.alias("x").join(banded.alias("y"), "bucket")
            .where(F.col("x.set_key") < F.col("y.set_key"))
            .where(F.least("x.n", "y.n") >= F.lit(threshold) * F.greatest("x.n", "y.n"))
            .select(F.col("x.set_key").alias("k1"), F.col("y.set_key").alias("k2")).distinct())
    left = sets.select(F.col("set_key").alias("k1"), F.col("set_id").alias("s1"), F.col("sh").alias("sh1"))
    right = sets.select(F.col("set_key").alias("k2"), F.col("set_id").alias("s2"), F.col("sh").alias("sh2"))
    pairs = (cand.join(left, "k1").join(right, "k2")
             .withColumn("similarity", F.size(F.array_intersect("sh1", "sh2")) /
                         F.size(F.array_union("sh1", "sh2")))
             .where(F.col("similarity") >= threshold)
             .select("s1", "s2", "similarity"))
    ids = docs.select("set_id", "id")
    across = (pairs.join(ids.withColumnRenamed("set_id", "s1").withColumnRenamed("id", "i1"), "s1")
              .join(ids.withColumnRenamed("set_id", "s2").withColumnRenamed("id", "i2"), "s2")
              .where(num("i1") != num("i2")))
    first = num("i1") < num("i2")
    across = across.select(F.when(first, F.col("i1")).otherwise(F.col("i2")).alias("id_a"),
                           F.when(first, F.col("i2")).otherwise(F.col("i1")).alias("id_b"), "similarity")
    # Posts with identical shingle sets are similar by definition; this join is the answer itself.
    within = (ids.alias("x").join(ids.alias("y"), "set_id")
              .where(num("x.id") < num("y.id"))
              .select(F.col("x.id").alias("id_a"), F.col("y.id").alias("id_b"), F.lit(1.0).alias("similarity")))
    # Ids are distinct and each pair of sets comes once, so no pair is built twice.
    return across.unionByName(within)
