"""How far posts spread: each repost is linked to the post whose text it repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postmart.functions.dates import utc_date
from postmart.operators.versions import latest_versions

_REPOST = r"(?s)^RT @([^:]+): (.*)\z"
# Reposts of one text are dealt over so many tasks.
SALTS = 16


def repost_spread(fetched: DataFrame) -> DataFrame:
    """One row per reposted post: id, screen_name, reposts, reposters, last_repost_date.

    A repost quotes a handle's text, perhaps cut short and ended by '…'.  Its
    original is that handle's last earlier post (by id) that begins with the quoted
    text.  Instead of comparing all pairs, posts are cut to the lengths that
    reposts of their author quote, so that equal texts meet.
    """
    posts = latest_versions(fetched, ["text", "created_at", "user.screen_name"]).select(
        "id", F.col("id").try_cast("decimal(38,0)").alias("number"), F.col("user.screen_name").alias("screen_name"), "text",
        utc_date("created_at").alias("created_date")).where("number is not null")
    reposts = posts.select(
        F.regexp_extract("text", _REPOST, 1).alias("handle"), F.regexp_replace(F.regexp_extract("text", _REPOST, 2), r"…\z", "").alias("quoted"),
        "number", "screen_name", "created_date").where("quoted != ''")
    lengths = reposts.select("handle", F.length("quoted").alias("size")).distinct()
    begins = posts.join(lengths, (F.col("screen_name") == F.col("handle")) & (F.length("text") >= F.col("size"))).select(
        "handle", F.left("text", F.col("size")).alias("quoted"), "number", "id")
    originals = begins.join(reposts.select("handle", "quoted").distinct(), ["handle", "quoted"], "left_semi")
    salted = originals.select("*", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    both = reposts.withColumn("salt", F.pmod(F.hash("number"), F.lit(SALTS))).unionByName(salted, allowMissingColumns=True)
    # A post never counts as its own original: of equal numbers, the repost (without id) comes first.
    earlier = Window.partitionBy("handle", "quoted", "salt").orderBy("number", F.col("id").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    linked = both.withColumn("original", F.last("id", ignorenulls=True).over(earlier)).where("id is null and original is not null")
    return linked.groupBy(F.col("original").alias("id"), F.col("handle").alias("screen_name")).agg(
        F.count("*").alias("reposts"), F.count_distinct("screen_name").alias("reposters"), F.max("created_date").alias("last_repost_date"))
