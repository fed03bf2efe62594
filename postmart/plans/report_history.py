"""Keeping the published reports current over many search runs, with a list of what each run changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmart.operators import dimensions, filters, history, reports
from postmart.operators.bronze import to_bronze
from postmart.plans.daily import Curated, Databases, switch_tables
from postmart.sources.tables import write_new, write_versions


def update_reports(spark: SparkSession, fetched: DataFrame, prior: Curated, out_root: str,
                   dbs: Databases | None = None, tag: str = filters.DEFAULT_TAG) -> DataFrame:
    """Fold all runs of ``fetched`` into ``prior`` and publish the three reports as they stand after the last.

    Returns the changes of the daily report: fetched_at, date, name, tweets_before,
    tweets_after.  An ambiguous match fails the job before anything is published.
    """
    dbs, run = dbs or Databases(), ("run",)
    bronze, bad = to_bronze(filters.search_batch(fetched.withColumn("run", F.unix_micros("fetched_at")), tag), keep=run)
    write_new(bad, f"{out_root}/quarantine/bronze")
    posts = history.validity(prior.posts, dimensions.post_fact_rows(bronze, run), "id")
    authors = history.validity(prior.authors, dimensions.author_rows(bronze, run), "screen_name")
    calendar = history.validity(prior.calendar, dimensions.calendar_rows(bronze, run), "id_periodo")
    changes = spark.read.parquet(write_new(history.daily_report_changes(posts, authors, calendar), f"{out_root}/changes"))
    last = posts.where("end is null").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    built = write_versions({
        "fat_source": reports.posts_by_client(last),
        "fat_tweets_by_screen_name": reports.totals_by_author(last),
        "fat_tweets_by_date": changes.groupBy("date", "name").agg(F.sum(F.col("tweets_after") - F.col("tweets_before")).alias("tweets")).where("tweets != 0"),
    }, f"{out_root}/gold")
    switch_tables(spark, {dbs.gold: built}, out_root)
    return changes.where("at > 0").select(F.timestamp_micros("at").alias("fetched_at"), "date", "name", "tweets_before", "tweets_after")
