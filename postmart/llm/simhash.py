"""Near-duplicate documents by SimHash fingerprints that differ in at most two bits.

To find such pairs without comparing all fingerprints, the 64 bits are cut into
so few segments that one of them differs by at most one bit.  Every fingerprint
is indexed under each segment with each single bit left out; fingerprints that
meet under a key are compared in full.
"""

from __future__ import annotations

from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postmart.llm.shared import linked_groups, saved

BITS = 64
SEED = 42
#: Shingles hashed at a time, so that a very long text needs little memory.
CHUNK = 1 << 16


def text_fingerprint(text: str | None, words: int) -> int:
    """SimHash of a text's word shingles as a signed 64-bit integer.

    A-Z count as a-z.  A text shorter than a shingle is one shingle; NULL, empty
    and blank texts give 0.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    size = min(words, len(parts))
    shingles = map(b" ".join, zip(*(islice(parts, k, None) for k in range(size))))
    ones, total, digest = np.zeros(BITS, np.int64), 0, xxhash.xxh64_intdigest
    while chunk := [digest(s, SEED) for s in islice(shingles, CHUNK)]:
        hashes = np.array(chunk, "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
        total += len(chunk)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, words: int = 3) -> Column:
    """The SimHash of ``text`` over shingles of ``words`` words, repeats included."""

    @F.pandas_udf(T.LongType())
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, words) for t in texts], dtype="int64")

    return of(text)


def near_links(prints: DataFrame, max_bits: int = 2, crowd: int = 16) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all at most ``max_bits`` (0 to 2) bits apart.

    Keys with up to ``crowd`` fingerprints have all their pairs compared.  The
    members of larger ones are linked through shared neighbours instead: two
    fingerprints are within two bits exactly if flipping at most one bit of each
    can make them equal.  That takes 65 rows a fingerprint however large the crowd.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    segments = max_bits // 2 + 1
    width = BITS // segments
    masks = [((1 << width) - 1 << s * width) & ~(1 << s * width + bit) for s in range(segments) for bit in range(width)]
    signed = [m - (1 << BITS) if m >> BITS - 1 else m for m in masks]
    keys = F.posexplode(F.array(*map(F.lit, signed))).alias("part", "mask")
    variants = (prints.select("fingerprint", keys)
                .select("part", F.col("mask").bitwiseAND(F.col("fingerprint")).alias("value"), "fingerprint")
                .repartition("part", "value"))
    sizes = variants.groupBy("part", "value").agg(F.count("*").alias("n")).where("n > 1")
    met = saved(variants.join(sizes, ["part", "value"]), "simhash-keys")
    few = (met.where(F.col("n") <= crowd).groupBy("part", "value")
           .agg(F.sort_array(F.collect_list("fingerprint")).alias("f")))
    pairs = (few.select(F.posexplode("f").alias("k", "a"), "f")
             .select("a", F.explode(F.filter(F.expr("slice(f, k + 2, size(f))"), lambda b: F.bit_count(
                 b.bitwiseXOR(F.col("a"))) <= max_bits)).alias("b")))
    crowded = met.where(F.col("n") > crowd).select("fingerprint").distinct()
    flips = F.array(F.lit(0), *(F.lit(1 << b if b < BITS - 1 else -(1 << b)) for b in range(BITS)))
    balls = crowded.select("fingerprint", F.explode(flips).alias("flip")).select(
        F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("centre"), F.col("fingerprint").alias("a"))
    lowest = balls.groupBy("centre").agg(F.min("a").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    return pairs.union(balls.join(lowest, "centre").where("a != b").select("a", "b")).distinct()


def near_groups(docs: DataFrame, max_bits: int = 2) -> DataFrame:
    """Add ``component_id``: the smallest doc_id reachable over near fingerprints.

    ``docs`` has doc_id and fingerprint.  Rows that repeat a doc_id are one
    document.  Exact copies share a fingerprint and are linked as one node.
    """
    prints = docs.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = linked_groups(near_links(prints.select("fingerprint"), max_bits))
    known = prints.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    roots = known.where("root is not null").groupBy("root").agg(F.min("first_id").alias("group_id"))
    ids = known.join(roots, "root", "left").select("fingerprint", F.coalesce("group_id", "first_id").alias("component_id"))
    return docs.join(ids, "fingerprint")


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """Each document's fingerprint and near-duplicate group: doc_id, fingerprint, component_id."""
    prints = saved(docs.select("doc_id", fingerprint(F.col("text"), words).alias("fingerprint")), "fingerprints")
    return near_groups(prints, max_bits).select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """Keep exactly one row of each near-duplicate group: that with the smallest doc_id.

    Rows without a doc_id are documents like any other, but stay only if their
    whole group has none.  Rows with the same doc_id and different texts are
    different documents; of rows that repeat both, any one may stay.
    """
    text_key = F.xxhash64("text")
    prints = saved(docs.select("doc_id", text_key.alias("text_key"), fingerprint(F.col("text"), words).alias("fingerprint")),
                   "fingerprints")
    links = linked_groups(near_links(prints.select("fingerprint").distinct(), max_bits)).withColumnRenamed("node", "fingerprint")
    rows = prints.groupBy("fingerprint", "doc_id", "text_key").agg(F.count("*").alias("n"))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", "n")
    firsts = saved(rows.join(links, "fingerprint", "left").groupBy(F.coalesce("root", "fingerprint").alias("group"))
                   .agg(F.min(order).alias("first")).select("first.*"), "first-documents")

    def matching(chosen: DataFrame) -> DataFrame:
        same = docs["doc_id"].eqNullSafe(chosen["doc_id"]) & (F.xxhash64(docs["text"]) == chosen["text_key"])
        return docs.join(chosen, same, "left_semi")

    single, repeated = matching(firsts.where("n = 1")), firsts.where("n > 1")
    if repeated.isEmpty():
        return single
    key = max(docs.columns, key=len) + "_"  # longer than all other names, so a new one
    return single.union(matching(repeated).withColumn(key, text_key).dropDuplicates(["doc_id", key]).drop(key))
