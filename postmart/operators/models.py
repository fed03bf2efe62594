"""Learned and scored reports with Spark ML: language labels, topics, automation scores, forecasts."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (IDF, HashingTF, Normalizer, RegexTokenizer,
                                StopWordsRemover, VectorAssembler)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postmart.functions.dates import creation_instant, utc_date, utc_date_of
from postmart.functions.json_fields import language_code
from postmart.functions.text import has_hashtag, is_repost
from postmart.operators.filters import DEFAULT_TAG
from postmart.operators.versions import latest_versions

LANGUAGES = ["en", "es", "pt"]
HOLDOUT_MODULUS = 5


def language_classifier(fetched: DataFrame, holdout_modulus: int = HOLDOUT_MODULUS) -> DataFrame:
    """Predict pt, en or es from post text with multinomial naive Bayes over hashed words.

    Training uses posts labelled with one of the three codes whose numeric
    id is not divisible by ``holdout_modulus``; the rest are held out.  Every
    post with text gets a prediction.
    """
    lv = latest_versions(fetched, ["text", "metadata"]).where(F.col("text").isNotNull())
    posts = lv.select("id", "text", language_code("metadata").alias("label"))
    idx = F.array_position(F.array(*[F.lit(x) for x in LANGUAGES]), F.col("label")) - 1
    posts = posts.withColumn("y", F.when(idx >= 0, idx.cast("double")))
    held_out = (F.col("id").try_cast("decimal(38,0)") % holdout_modulus) == 0
    train = posts.where(F.col("y").isNotNull() & ~F.coalesce(held_out, F.lit(True)))
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}]+", toLowercase=True),
        HashingTF(inputCol="words", outputCol="features", numFeatures=1 << 18),
        NaiveBayes(featuresCol="features", labelCol="y", modelType="multinomial", smoothing=1.0),
    ])
    model = pipeline.fit(train)
    names = F.array(*[F.lit(x) for x in LANGUAGES])
    return (model.transform(posts)
            .select("id", "label", F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted")))


def topic_clusters(fetched: DataFrame, k: int = 8, top_terms: int = 6, seed: int = 7) -> DataFrame:
    """Cluster posts into ``k`` topics by TF-IDF wording (k-means on unit vectors).

    Reposts count with their own text minus the repost prefix.  Words are hashed,
    so rare ones count too.  Each post gets its topic and the words that occur in
    clearly more of the topic's posts than elsewhere.
    """
    lv = latest_versions(fetched, ["text"]).where(F.col("text").isNotNull())
    body = F.regexp_replace("text", r"^RT @[A-Za-z0-9_]+: ", "")
    posts = lv.select("id", body.alias("body"))
    stop = (StopWordsRemover.loadDefaultStopWords("english") + StopWordsRemover.loadDefaultStopWords("portuguese")
            + StopWordsRemover.loadDefaultStopWords("spanish") + ["rt", "https", "http"])
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="body", outputCol="tokens", pattern=r"[^\p{L}#]+", toLowercase=True,
                       minTokenLength=3),
        StopWordsRemover(inputCol="tokens", outputCol="words", stopWords=stop),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 16),
        IDF(inputCol="tf", outputCol="tfidf"),
        Normalizer(inputCol="tfidf", outputCol="features"),
        KMeans(featuresCol="features", predictionCol="topic", k=k, seed=seed, maxIter=30),
    ])
    placed = pipeline.fit(posts).transform(posts).select("id", F.col("topic").cast("int").alias("topic"), "words")
    held = placed.select("topic", F.explode(F.array_distinct("words")).alias("word")).groupBy("topic", "word").count()
    overall = held.groupBy("word").agg(F.sum("count").alias("everywhere"))
    # A word's weight is its posts in the topic, times the share of its posts that lie there.
    weight = F.col("count") * F.col("count") / F.col("everywhere")
    order = Window.partitionBy("topic").orderBy(F.desc("weight"), "word")
    best = (held.join(overall, "word").withColumn("weight", weight)
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= top_terms))
    # At most ``k`` rows.
    terms = best.groupBy("topic").agg(F.sort_array(F.collect_list(F.struct("place", "word")))["word"].alias("topic_terms"))
    return placed.join(F.broadcast(terms), "topic", "left").select("id", "topic", "topic_terms")


def bot_account_scores(fetched: DataFrame) -> DataFrame:
    """Score how automated each handle's posting looks, from 0 (human-like) to 1.

    Three behaviour signals, each in [0, 1], are averaged: templated text (share
    of posts repeating an earlier text once digits are masked), round-the-clock
    posting (entropy of the UTC posting hour over its maximum) and volume
    (posts per active day, saturating at 24).  All are combinable aggregates
    per handle, so a very active handle is reduced map-side.
    """
    lv = latest_versions(fetched, ["created_at", "text", "user.screen_name"])
    posts = (lv.select(F.col("user.screen_name").alias("screen_name"),
                       creation_instant("created_at").alias("ts"), "text")
             .where(F.col("screen_name").isNotNull()))
    posts = posts.withColumn("template", F.regexp_replace(F.lower(F.coalesce("text", F.lit(""))), r"\d+", "0"))
    per_handle = posts.groupBy("screen_name").agg(
        F.count(F.lit(1)).alias("posts"),
        F.countDistinct("template").alias("templates"),
        F.countDistinct(utc_date_of("ts")).alias("active_days"),
        F.sum(is_repost("text").cast("int")).alias("reposts"))
    hours = (posts.where(F.col("ts").isNotNull())
             .groupBy("screen_name", F.pmod(F.floor(F.unix_micros("ts") / 3_600_000_000), F.lit(24)).alias("h"))
             .agg(F.count(F.lit(1)).alias("n")))
    total = F.sum("n").over(Window.partitionBy("screen_name"))
    entropy = (hours.withColumn("p", F.col("n") / total)
               .groupBy("screen_name").agg((-F.sum(F.col("p") * F.log2("p"))).alias("hour_entropy")))
    scored = per_handle.join(entropy, "screen_name", "left").fillna(0.0, subset=["hour_entropy"])
    posts_per_day = F.col("posts") / F.greatest(F.col("active_days"), F.lit(1))
    template_share = 1 - F.col("templates") / F.col("posts")
    clock = F.col("hour_entropy") / F.log2(F.lit(24.0))
    volume = F.least(posts_per_day / 24.0, F.lit(1.0))
    return scored.select(
        "screen_name", "posts", "active_days", posts_per_day.alias("posts_per_day"),
        template_share.alias("template_share"), "hour_entropy",
        (F.col("reposts") / F.col("posts")).alias("repost_share"),
        ((template_share + clock + volume) / 3).alias("score"))


def like_count_forecast(fetched: DataFrame) -> DataFrame:
    """Expected likes of each post at its second fetch, from its first: id, first_likes, next_likes, predicted.

    Likes grow by a factor that depends on the post's age at the first fetch.
    For every doubling of the age the typical factor is the median over posts,
    weighted by likes, which keeps the absolute error small; posts without likes
    take the median of what such posts had next.  Posts whose id is divisible by
    5 teach nothing, so that the forecast can be measured on them.  Ages that no
    such post had take the medians over all ages.
    """
    seen = (fetched.where("id is not null and favorite_count is not null").groupBy("id", "fetched_at")
            .agg(F.max(F.struct("favorite_count", "created_at")).alias("post")))
    runs = Window.partitionBy("id").orderBy("fetched_at")
    hours = (F.unix_micros("fetched_at") - F.unix_micros(creation_instant("created_at"))) / 3_600_000_000
    first = (seen.select("id", "fetched_at", "post.*", F.lead("post.favorite_count").over(runs).alias("next_likes"),
                         F.row_number().over(runs).alias("place")).where("place = 1")
             .select("id", F.col("favorite_count").alias("first_likes"), "next_likes",
                     F.coalesce(F.floor(F.log2(F.greatest(hours, F.lit(1.0)))), F.lit(-1)).alias("age")))
    teaching = first.where(F.col("next_likes").isNotNull() & (F.col("id").try_cast("decimal(38,0)") % 5 != 0))
    likes = F.col("first_likes")
    # Rounded, so that the median has few different values to keep.
    factor = F.when(likes > 0, F.round(F.col("next_likes") / likes, 2))
    typical = [F.percentile(factor, 0.5, F.greatest(likes, F.lit(0))).alias("factor"),
               F.percentile(F.when(likes <= 0, F.col("next_likes")), 0.5).alias("from_none")]
    by_age, overall = teaching.groupBy("age").agg(*typical), teaching.agg(*typical)
    grown = likes * F.coalesce("factor", overall.select("factor").scalar(), F.lit(1.0))
    begun = F.coalesce("from_none", overall.select("from_none").scalar(), F.lit(0.0))
    # One row for each doubling of the age.
    return first.join(F.broadcast(by_age), "age", "left").select(
        "id", "first_likes", "next_likes", F.when(likes > 0, grown).otherwise(F.greatest(begun, F.lit(0.0))).alias("predicted"))


def daily_tag_volume(fetched: DataFrame, tag: str = DEFAULT_TAG) -> DataFrame:
    """Original posts carrying the tag per UTC creation day, over latest versions."""
    lv = latest_versions(fetched, ["created_at", "text"])
    return (lv.where(has_hashtag("text", tag) & ~is_repost("text"))
            .select(utc_date("created_at").alias("date")).where(F.col("date").isNotNull())
            .groupBy("date").agg(F.count(F.lit(1)).alias("posts")))


def daily_volume_forecast(fetched: DataFrame, tag: str = DEFAULT_TAG) -> DataFrame:
    """Tagged-post count of the day after the last complete one, from a linear trend plus day-of-week effects.

    A day is complete if the searches had begun before it ended and one ran
    after it: earlier days hold leftovers only, and the last day is cut short by
    its search.  The model is fitted on all complete days (one row per day).
    Rows: every complete day with its actual and fitted count, then the forecast
    day with NULL actual and a 95% band from the residual spread.
    """
    first, last = fetched.select(utc_date_of(F.min("fetched_at")), utc_date_of(F.max("fetched_at"))).first()
    daily = daily_tag_volume(fetched, tag)
    complete = daily.where((F.col("date") >= F.lit(first)) & (F.col("date") < F.lit(last)))
    future = fetched.sparkSession.range(1).select(F.lit(last).alias("date"), F.lit(None).cast("long").alias("posts"))
    both = complete.unionByName(future).withColumn("t", F.datediff("date", F.lit(last)).cast("double"))
    for d in range(1, 7):
        both = both.withColumn(f"dow{d}", (F.dayofweek("date") == d).cast("double"))
    both = VectorAssembler(inputCols=["t"] + [f"dow{d}" for d in range(1, 7)], outputCol="x").transform(both)
    model = LinearRegression(featuresCol="x", labelCol="posts", regParam=1.0).fit(both.where(F.col("posts").isNotNull()))
    sd = model.summary.rootMeanSquaredError
    pred = model.transform(both)
    return pred.select(
        "date", "posts", F.greatest(F.col("prediction"), F.lit(0.0)).alias("fitted"),
        F.col("posts").isNull().alias("is_forecast"),
        F.greatest(F.col("prediction") - 1.96 * sd, F.lit(0.0)).alias("lower"),
        (F.col("prediction") + 1.96 * sd).alias("upper")).orderBy("date")
