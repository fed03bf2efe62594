"""Learned and scored reports: held-out accuracy and basic laws."""

import pytest
from pyspark.sql import functions as F

from postmart import jobs
from postmart.operators.versions import latest_versions


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_language_classifier_held_out_accuracy(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    pred = jobs.language_classifier(spark, root)
    texts = latest_versions(jobs.fetched_posts(spark, root), ["text"]).select("id", "text")
    held = (pred.join(texts, "id")
            .where(F.col("label").isin("pt", "en", "es") & ~F.col("text").startswith("RT @")
                   & (F.col("id").try_cast("decimal(38,0)") % 5 == 0)))
    total = held.count()
    right = held.where(F.col("label") == F.col("predicted")).count()
    assert total > 0 and right / total >= 0.9
    assert pred.where(~F.col("predicted").isin("pt", "en", "es")).count() == 0
    n_text = texts.where(F.col("text").isNotNull()).count()
    assert pred.count() == n_text == pred.select("id").distinct().count()


def test_topic_clusters_cover_every_post(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    topics = jobs.topic_clusters(spark, root)
    texts = latest_versions(jobs.fetched_posts(spark, root), ["text"]).where(F.col("text").isNotNull())
    assert topics.count() == texts.count() == topics.select("id").distinct().count()
    assert topics.select("topic").distinct().count() <= 8


def test_busiest_automated_handle_scores_highest(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    scores = jobs.bot_account_scores(spark, root)
    top = scores.orderBy(F.col("score").desc()).first()
    busiest = scores.orderBy(F.col("posts").desc()).first()
    assert top.screen_name == busiest.screen_name
    assert scores.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0


def test_forecast_has_one_next_day(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    rows = jobs.daily_volume_forecast(spark, root).collect()
    future = [r for r in rows if r.is_forecast]
    assert len(future) == 1 and future[0].date > max(r.date for r in rows if not r.is_forecast)
    assert all(r.lower <= r.fitted <= r.upper for r in rows)
