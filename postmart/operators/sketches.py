"""Approximate reports with small, mergeable summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmart.functions.anchors import anchor_label
from postmart.functions.dates import utc_date
from postmart.operators.text_stats import post_tags
from postmart.operators.versions import latest_versions

HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000


def approx_daily_authors(fetched: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Distinct active handles per creation day, estimated with HyperLogLog sketches.

    Each day keeps one sketch of 2^lg_k registers; sketches of days, runs or
    partitions merge with ``hll_union_agg``.  Small days stay in the sketch's
    exact list mode, so their estimates are exact.  A fixed prefix makes the
    sketch count an empty handle too.
    """
    lv = latest_versions(fetched, ["created_at", "user.screen_name"])
    days = (lv.select(utc_date("created_at").alias("created_date"),
                      F.col("user.screen_name").alias("screen_name"))
            .where(F.col("created_date").isNotNull()))
    return (days.groupBy("created_date")
            .agg(F.hll_sketch_agg(F.concat(F.lit("@"), "screen_name"), lg_k).alias("sketch"))
            .select("created_date", F.hll_sketch_estimate("sketch").cast("double").alias("authors_estimate")))


def approx_follower_quantiles(fetched: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact post counts and approximate follower-count percentiles (50, 90, 99) per client label.

    The percentiles come from a bounded quantile summary whose rank error is
    at most n / ``accuracy``; every reported value occurs in its group.
    """
    lv = latest_versions(fetched, ["source", "user.followers_count"])
    rows = (lv.select(anchor_label("source").alias("label"),
                      F.col("user.followers_count").alias("followers"))
            .where(F.col("followers").isNotNull()))
    q = F.percentile_approx("followers", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("label").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("label", "n", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99")))


def approx_top_hashtags(fetched: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most used hashtags with their post counts.

    Counting is a combinable aggregation (map-side partial counts, spilling
    when large) and the top-k keeps ``k`` rows per partition, so memory per
    task is bounded; the counts it reports are exact.
    """
    counts = post_tags(fetched).groupBy("tag").agg(F.count(F.lit(1)).cast("double").alias("posts_estimate"))
    return counts.orderBy(F.col("posts_estimate").desc(), F.col("tag")).limit(k)
