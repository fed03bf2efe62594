"""Joins on keys of which a few hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys that hold at least this share of the rows are spread.
HEAVY_SHARE = 0.005
#: How many parts the rows of a heavy key are dealt over.
PARTS = 64


def heavy_keys(df: DataFrame, key: str, share: float = HEAVY_SHARE) -> list:
    """The keys that hold at least ``share`` of the non-NULL rows, found with a frequency sketch in one pass.

    At most 1 / ``share`` keys can; the sketch tracks many more, so none of them is missed.
    """
    most = int(1 / share)
    found = df.where(F.col(key).isNotNull()).agg(
        F.count("*").alias("rows"), F.expr(f"approx_top_k(`{key}`, {most}, {50 * most})").alias("top")).first()
    return [k["item"] for k in found["top"] or [] if k["count"] >= share * found["rows"]]


def spread_join(facts: DataFrame, dimension: DataFrame, key: str, share: float = HEAVY_SHARE, parts: int = PARTS) -> DataFrame:
    """Inner join of ``facts`` with ``dimension`` on ``key`` in which no heavy key of ``facts`` stays in one task.

    Rows of heavy keys are dealt over ``parts`` by a hash of the whole row, and only
    those keys' dimension rows are repeated for each part.
    """
    heavy = F.col(key).isin(heavy_keys(facts, key, share))
    dealt = facts.withColumn("_part", F.when(heavy, F.pmod(F.xxhash64(*facts.columns), F.lit(parts))).otherwise(0).cast("int"))
    repeated = dimension.withColumn("_part", F.explode(F.when(heavy, F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0)))))
    return dealt.join(repeated, [key, "_part"]).drop("_part")
