"""Joins in which one handle holds half of all posts (posts are made up)."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from postmart import jobs
from postmart.operators import heavy


@pytest.fixture
def tables(spark):
    handle = F.when(F.col("id") % 2 == 0, "busy").when(F.col("id") % 101 == 0, None).otherwise(F.concat(F.lit("h"), F.col("id") % 3000))
    posts = spark.range(40_000).withColumn("screen_name", handle)
    authors = posts.select("screen_name").distinct().withColumn("name", F.upper("screen_name"))
    return posts, authors.union(spark.createDataFrame([("busy", "second name"), ("nobody", "x")], authors.schema))


def test_join_is_whole_and_even(spark, tables):
    posts, authors = tables
    assert heavy.heavy_keys(posts, "screen_name") == ["busy"]
    joined = heavy.spread_join(posts, authors, "screen_name").select("id", "screen_name", "name")
    plain = posts.join(authors, "screen_name").select("id", "screen_name", "name")
    assert joined.count() == plain.count() and joined.exceptAll(plain).isEmpty()
    # Dealt as the join's shuffle deals them, the largest part is near the median.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        rows = sorted(r[0] for r in heavy.spread_join(posts, authors, "screen_name").groupBy(F.spark_partition_id()).count().select("count").collect())
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert rows[-1] < 3 * rows[len(rows) // 2]


def test_no_rows_and_only_null_keys(tables):
    posts, authors = tables
    for few in (posts.limit(0), posts.where("screen_name is null")):
        assert heavy.spread_join(few, authors, "screen_name").isEmpty()


def test_job_equals_the_plain_join(spark, data_dir):
    plain, spread = (Counter(map(tuple, job(spark, f"{data_dir}/sf0.01").collect())) for job in (jobs.posts_with_author, jobs.posts_with_busy_authors))
    assert plain == spread
