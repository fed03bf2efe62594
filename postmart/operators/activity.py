"""Activity reports over the fetch history: volumes, shares, rankings, lateness, quality, sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postmart.functions.anchors import anchor_label
from postmart.functions.dates import creation_instant, duckdb_utc_date, hour_start, utc_date, utc_date_of
from postmart.functions.json_fields import language_code
from postmart.operators.versions import latest_versions
from postmart.schemas import RAW_COLUMNS

SESSION_GAP_MICROS = 30 * 60 * 1_000_000
LATE_DAYS = 3


def hourly_post_volume(fetched: DataFrame) -> DataFrame:
    """Posts and distinct authors per UTC hour of creation, over latest versions."""
    lv = latest_versions(fetched, ["created_at", "user.screen_name"])
    hours = (lv.select(hour_start(creation_instant("created_at")).alias("hour_start"),
                       F.col("user.screen_name").alias("screen_name"))
             .where(F.col("hour_start").isNotNull()))
    return hours.groupBy("hour_start").agg(F.count(F.lit(1)).alias("posts"),
                                           F.countDistinct("screen_name").alias("authors"))


def top_authors_per_day(fetched: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` handles with most posts per creation day (ties by handle); ranks have no gaps.

    The ``rank <= k`` filter over ``row_number`` lets Spark cut each partition
    to ``k`` rows per day before the window's shuffle.
    """
    lv = latest_versions(fetched, ["created_at", "user.screen_name"])
    counts = (lv.select(utc_date("created_at").alias("created_date"),
                        F.col("user.screen_name").alias("screen_name"))
              .where(F.col("created_date").isNotNull() & F.col("screen_name").isNotNull())
              .groupBy("created_date", "screen_name").agg(F.count(F.lit(1)).alias("posts")))
    w = Window.partitionBy("created_date").orderBy(F.col("posts").desc(), F.col("screen_name").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("created_date", "rank", "screen_name", "posts"))


def client_share_daily(fetched: DataFrame) -> DataFrame:
    """Each client label's posts and share of the day's posts, per creation day."""
    lv = latest_versions(fetched, ["created_at", "source"])
    counts = (lv.select(utc_date("created_at").alias("created_date"), anchor_label("source").alias("label"))
              .where(F.col("created_date").isNotNull())
              .groupBy("created_date", "label").agg(F.count(F.lit(1)).alias("posts")))
    day_total = F.sum("posts").over(Window.partitionBy("created_date"))
    return counts.withColumn("share", F.col("posts") / day_total)


def language_daily_counts(fetched: DataFrame) -> DataFrame:
    """Posts per creation day and declared language code (NULL a group)."""
    lv = latest_versions(fetched, ["created_at", "metadata"])
    return (lv.select(utc_date("created_at").alias("created_date"), language_code("metadata").alias("language"))
            .where(F.col("created_date").isNotNull())
            .groupBy("created_date", "language").agg(F.count(F.lit(1)).alias("posts")))


def late_arrivals_by_run(fetched: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """Per search run: distinct posts, posts created ``late_days`` or more before the run, unparsed ones."""
    rows = fetched.select("fetched_at", "id", utc_date("created_at").alias("created_date"))
    rows = rows.withColumn("lag", F.datediff(utc_date_of("fetched_at"), F.col("created_date")))
    per_post = rows.groupBy("fetched_at", "id").agg(
        F.max("lag").alias("lag"),
        F.max(F.col("created_date").isNull().cast("int")).alias("unparsed"))
    has_id = F.col("id").isNotNull()
    return per_post.groupBy("fetched_at").agg(
        F.count("id").alias("posts"),
        F.count(F.when(has_id & (F.col("lag") >= late_days), 1)).alias("late_posts"),
        F.count(F.when(has_id & (F.col("unparsed") == 1), 1)).alias("unparsed_posts"),
        F.max("lag").cast("int").alias("max_lag_days"))


LATE_ARRIVALS_SQL = (
    "WITH r AS (SELECT fetched_at, id, " + duckdb_utc_date("created_at") + " AS d FROM fetched_posts), "
    "p AS (SELECT fetched_at, id, max(datediff('day', d, CAST(timezone('UTC', fetched_at) AS DATE))) AS lag, "
    "max(CASE WHEN d IS NULL THEN 1 ELSE 0 END) AS unparsed FROM r GROUP BY fetched_at, id) "
    "SELECT fetched_at, count(id) AS posts, "
    "count(CASE WHEN id IS NOT NULL AND lag >= 3 THEN 1 END) AS late_posts, "
    "count(CASE WHEN id IS NOT NULL AND unparsed = 1 THEN 1 END) AS unparsed_posts, "
    "CAST(max(lag) AS INTEGER) AS max_lag_days FROM p GROUP BY fetched_at")

_DUCKDB_NO_ANCHOR = ("(source IS NULL OR NOT regexp_matches(source, '(?s)^<a(\\s[^>]*)?>.*?</a>') "
                     "OR regexp_extract(source, '(?s)^<a(?:\\s[^>]*)?>(.*?)</a>', 1) = '')")

FETCH_QUALITY_SQL = (
    "WITH g AS (SELECT *, count(*) AS n FROM fetched_posts GROUP BY ALL) "
    "SELECT fetched_at, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n) - count(*) AS BIGINT) AS repeat_rows, "
    "CAST(sum(CASE WHEN id IS NULL THEN n ELSE 0 END) AS BIGINT) AS null_id_rows, "
    "CAST(sum(CASE WHEN " + duckdb_utc_date("created_at") + " IS NULL THEN n ELSE 0 END) AS BIGINT) "
    "AS bad_created_rows, "
    "CAST(sum(CASE WHEN " + _DUCKDB_NO_ANCHOR + " THEN n ELSE 0 END) AS BIGINT) AS no_anchor_rows, "
    "CAST(sum(CASE WHEN \"user\" IS NULL THEN n ELSE 0 END) AS BIGINT) AS null_user_rows, "
    "CAST(sum(CASE WHEN in_reply_to_status_id IN ('NaN', '') THEN n ELSE 0 END) AS BIGINT) AS reply_marker_rows "
    "FROM g GROUP BY fetched_at")


def fetch_quality_report(fetched: DataFrame) -> DataFrame:
    """Per search run, counts of rows, exact repeats and other data-quality problems.

    Row-level counts are one combinable aggregation per run.  Exact repeats
    are found without shuffling every full row: rows are hashed, only rows
    whose (run, hash) occurs twice are grouped by their full content, and the
    exact groups decide, so a hash collision cannot miscount.
    """
    cols = RAW_COLUMNS + ["fetched_at"]
    label = anchor_label("source")
    counts = fetched.groupBy("fetched_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("id").isNull(), 1)).alias("null_id_rows"),
        F.count(F.when(utc_date("created_at").isNull(), 1)).alias("bad_created_rows"),
        F.count(F.when(label.isNull() | (label == ""), 1)).alias("no_anchor_rows"),
        F.count(F.when(F.col("user").isNull(), 1)).alias("null_user_rows"),
        F.count(F.when(F.col("in_reply_to_status_id").isin("NaN", ""), 1)).alias("reply_marker_rows"))
    hashed = fetched.withColumn("_h", F.xxhash64(*cols))
    twice = (hashed.groupBy("fetched_at", "_h").agg(F.count(F.lit(1)).alias("_c"))
             .where(F.col("_c") >= 2).select("fetched_at", "_h"))
    candidates = hashed.join(twice, ["fetched_at", "_h"], "left_semi")
    repeats = (candidates.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
               .groupBy("fetched_at").agg(F.sum(F.col("_n") - 1).alias("repeat_rows")))
    out = counts.join(repeats, "fetched_at", "left").fillna(0, subset=["repeat_rows"])
    return out.select("fetched_at", *[F.col(c).cast("bigint") for c in
                                      ["rows", "repeat_rows", "null_id_rows", "bad_created_rows",
                                       "no_anchor_rows", "null_user_rows", "reply_marker_rows"]])


def author_activity_sessions(fetched: DataFrame, gap_micros: int = SESSION_GAP_MICROS) -> DataFrame:
    """Split each handle's posts into sessions separated by gaps longer than ``gap_micros``.

    Posts are windowed per (handle, UTC hour) rather than per handle, so one
    very active handle is spread over many tasks.  A small per-(handle, hour)
    summary, windowed per handle, carries the previous post time and the
    current session start across hour boundaries.
    """
    lv = latest_versions(fetched, ["created_at", "user.screen_name"])
    posts = (lv.select(F.col("user.screen_name").alias("screen_name"),
                       creation_instant("created_at").alias("ts"))
             .where(F.col("screen_name").isNotNull() & F.col("ts").isNotNull())
             .withColumn("us", F.unix_micros("ts"))
             .withColumn("hour", F.floor(F.col("us") / 3_600_000_000)))
    in_hour = Window.partitionBy("screen_name", "hour").orderBy("us")
    posts = posts.withColumn("prev_us", F.lag("us").over(in_hour))
    hours = posts.groupBy("screen_name", "hour").agg(F.max("us").alias("last_us"))
    by_handle = Window.partitionBy("screen_name").orderBy("hour")
    hours = hours.withColumn("before_us", F.lag("last_us").over(by_handle))
    posts = posts.join(hours.select("screen_name", "hour", "before_us"), ["screen_name", "hour"])
    prev = F.coalesce(F.col("prev_us"), F.col("before_us"))
    posts = posts.withColumn("is_start", prev.isNull() | (F.col("us") - prev > gap_micros))
    posts = posts.withColumn("start_us", F.when(F.col("is_start"), F.col("us")))
    # Latest session start at or before each post, first within its hour...
    upto = in_hour.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    posts = posts.withColumn("local_start", F.max("start_us").over(upto))
    # ...then, for posts before the hour's first start, the latest start of earlier hours.
    starts = posts.groupBy("screen_name", "hour").agg(F.max("start_us").alias("hour_start_us"))
    earlier = by_handle.rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.withColumn("carry_us", F.max("hour_start_us").over(earlier))
    posts = posts.join(starts.select("screen_name", "hour", "carry_us"), ["screen_name", "hour"])
    posts = posts.withColumn("session_us", F.coalesce(F.col("local_start"), F.col("carry_us")))
    return (posts.groupBy("screen_name", "session_us")
            .agg(F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
                 F.count(F.lit(1)).alias("posts"))
            .select("screen_name", "session_start", "session_end", "posts"))


def client_share_by_run(fetched: DataFrame) -> DataFrame:
    """Each client label's distinct posts and share of the run's distinct posts, per search run."""
    per_post = (fetched.where(F.col("id").isNotNull())
                .groupBy("fetched_at", "id").agg(F.max(F.struct("retweet_count", "favorite_count", "source")).alias("v")))
    counts = (per_post.select("fetched_at", anchor_label(F.col("v.source")).alias("label"))
              .groupBy("fetched_at", "label").agg(F.count(F.lit(1)).alias("posts")))
    run_total = F.sum("posts").over(Window.partitionBy("fetched_at"))
    return counts.withColumn("share", F.col("posts") / run_total)


def reply_latency(fetched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """How fast each author's posts get their first reply, over latest versions.

    Replies are first reduced to (parent id, first reply instant, replies), so
    a post with very many replies becomes one row before the join with the
    parent posts.  Latency is in seconds from the parent's creation to its
    first reply's creation; the median is an approximate percentile with rank
    error at most n / ``accuracy``.
    """
    lv = latest_versions(fetched, ["created_at", "in_reply_to_status_id", "user.screen_name"])
    posts = lv.select("id", creation_instant("created_at").alias("ts"),
                      F.col("in_reply_to_status_id").alias("parent"),
                      F.col("user.screen_name").alias("screen_name")).where(F.col("ts").isNotNull())
    first = (posts.where(F.col("parent").isNotNull() & ~F.col("parent").isin("", "NaN"))
             .groupBy(F.col("parent").alias("id")).agg(F.min("ts").alias("first_reply"),
                                                       F.count(F.lit(1)).alias("replies")))
    latency = (F.unix_micros("first_reply") - F.unix_micros("ts")) / 1_000_000
    joined = (posts.where(F.col("screen_name").isNotNull())
              .join(first, "id").select("screen_name", "replies", latency.alias("s")))
    return joined.groupBy("screen_name").agg(
        F.count(F.lit(1)).alias("posts_replied"), F.sum("replies").alias("replies"),
        F.min("s").alias("min_latency_s"), F.avg("s").alias("mean_latency_s"),
        F.percentile_approx("s", 0.5, accuracy).alias("median_latency_s"))


def missing_parent_posts(fetched: DataFrame, stored: DataFrame) -> DataFrame:
    """Posts that were replied to but occur neither in the fetch history nor in the ``stored`` posts.

    One row per missing id: distinct replies, distinct authors replying, and the
    last run that returned such a reply.
    """
    parent = F.col("in_reply_to_status_id")
    replies = fetched.where(F.col("id").isNotNull() & parent.isNotNull() & ~parent.isin("", "NaN")).select(
        parent.alias("parent_id"), "id", F.col("user.screen_name").alias("author"), "fetched_at")
    # Counted before the known ids are taken out, so that those meet one row per parent.
    parents = replies.groupBy("parent_id").agg(
        F.countDistinct("id").alias("replies"), F.countDistinct("author").alias("authors"),
        F.max("fetched_at").alias("last_seen"))
    known = fetched.select("id").unionByName(stored.select("id")).where(F.col("id").isNotNull())
    return parents.join(known, parents["parent_id"] == known["id"], "left_anti")


def author_weekly_retention(fetched: DataFrame) -> DataFrame:
    """Authors of each cohort week (Monday) who post again 0, 1, 2, ... weeks later, and their share."""
    posts = latest_versions(fetched, ["created_at", "user.screen_name"]).select(
        F.col("user.screen_name").alias("author"), F.trunc(utc_date("created_at"), "week").alias("week"))
    active = posts.where("author is not null and week is not null").distinct()
    joined = active.groupBy("author").agg(F.min("week").alias("cohort_week"))
    sizes = joined.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    later = (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_after")
    weeks = active.join(joined, "author").groupBy("cohort_week", later).agg(F.count(F.lit(1)).alias("authors"))
    return weeks.join(sizes, "cohort_week").select(
        "cohort_week", "weeks_after", "authors", "cohort_size", (F.col("authors") / F.col("cohort_size")).alias("retention"))


MISSING_PARENTS_SQL = """
SELECT in_reply_to_status_id AS parent_id, count(DISTINCT id) AS replies,
       count(DISTINCT "user".screen_name) AS authors, max(fetched_at) AS last_seen
FROM fetched_posts
WHERE id IS NOT NULL AND in_reply_to_status_id NOT IN ('', 'NaN')
  AND in_reply_to_status_id NOT IN (SELECT id FROM fetched_posts WHERE id IS NOT NULL)
  AND in_reply_to_status_id NOT IN (SELECT id FROM post_facts WHERE id IS NOT NULL)
GROUP BY 1
"""
