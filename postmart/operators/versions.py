"""Fetch history: one version per post and run, and the latest version per post.

A post is returned by many daily search runs with new counters.  Within one
run, distinct rows of an id are ranked by retweet_count, then favorite_count
(NULL lowest), then the remaining carried columns, so the choice is
deterministic.  All reductions are ``max``/``min`` aggregations over a struct
(sort-based and spilling), so no group is ever held in memory; where a second
reduction per id follows, the rows are hash-partitioned by id once and both
reductions run in that partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postmart.functions.anchors import anchor_label
from postmart.functions.dates import creation_instant, date_key, utc_date, utc_date_of
from postmart.schemas import RAW_COLUMNS

RANK_COLUMNS = ["retweet_count", "favorite_count"]


def _carried(columns: Sequence[str] | None) -> list[tuple[str, Column]]:
    """(name, expression) of the raw columns carried along, in stored order.

    An entry such as ``user.screen_name`` carries a struct named ``user`` with
    only the listed fields (all NULL when the author is NULL), so the scan
    reads just those leaves.
    """
    wanted = RAW_COLUMNS if columns is None else list(columns)
    leaves: dict[str, list[str] | None] = {}
    for c in wanted:
        root, _, leaf = c.partition(".")
        if not leaf:
            leaves[root] = None
        elif leaves.get(root, []) is not None:
            leaves.setdefault(root, []).append(leaf)
    out = []
    for c in RAW_COLUMNS:
        if c not in leaves or c in ("id", *RANK_COLUMNS):
            continue
        fields = leaves[c]
        if fields is None:
            out.append((c, F.col(c)))
        else:
            out.append((c, F.struct(*[F.col(f"{c}.{f}").alias(f) for f in fields])))
    return out


def run_versions(fetched: DataFrame, columns: Sequence[str] | None = None,
                 by_id: bool = False) -> DataFrame:
    """One row per (id, fetched_at): the top-ranked distinct row of that run.

    NULL ids are left out.  ``columns`` limits the raw columns carried along so
    the scan reads only what the caller needs.  ``by_id`` hash-partitions the
    rows by id first, for callers that reduce further per id.
    """
    rest = _carried(columns)
    best = F.max(F.struct(*RANK_COLUMNS, *[e.alias(n) for n, e in rest])).alias("v")
    rows = fetched.where(F.col("id").isNotNull())
    if by_id:
        rows = rows.repartition("id")
    return (rows.groupBy("id", "fetched_at").agg(best)
            .select("id", "fetched_at", *[F.col(f"v.{c}").alias(c) for c in RANK_COLUMNS + [n for n, _ in rest]]))


def latest_versions(fetched: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per non-NULL id: its latest version plus ``fetch_count``.

    The latest version has the greatest fetched_at, then the run ranking above.
    ``fetch_count`` is the number of distinct runs that returned the id.  The
    input is hash-partitioned once by id and both reductions run in that
    partitioning, so the history is shuffled a single time.
    """
    runs = run_versions(fetched, columns, by_id=True)
    names = [c for c in runs.columns if c not in ("id", "fetched_at")]
    latest = F.max(F.struct("fetched_at", F.struct(*names).alias("v"))).alias("w")
    return (runs.groupBy("id").agg(F.count(F.lit(1)).alias("fetch_count"), latest)
            .select("id", F.col("w.fetched_at").alias("fetched_at"), "fetch_count",
                    *[F.col(f"w.v.{c}").alias(c) for c in names]))


def latest_post_versions(fetched: DataFrame) -> DataFrame:
    """Latest version per post with run count, UTC creation date, client label and handle."""
    lv = latest_versions(fetched, ["created_at", "source", "user.screen_name"])
    return lv.select(
        "id", "fetched_at", "fetch_count",
        utc_date("created_at").alias("created_date"),
        anchor_label("source").alias("label"),
        F.col("user.screen_name").alias("screen_name"),
        "retweet_count", "favorite_count")


def post_snapshots(fetched: DataFrame) -> DataFrame:
    """Every observation of a post's counters and author profile, one row per (id, run)."""
    rv = run_versions(fetched, ["created_at", "user.screen_name", "user.followers_count", "user.friends_count"])
    return rv.select(
        "id", "fetched_at",
        date_key(utc_date("created_at")).alias("id_periodo"),
        F.col("user.screen_name").alias("screen_name"),
        "retweet_count", "favorite_count",
        F.col("user.followers_count").alias("followers_count"),
        F.col("user.friends_count").alias("friends_count"))


def engagement_growth(fetched: DataFrame) -> DataFrame:
    """Counter change between the first and last run of posts returned by two or more runs."""
    rv = run_versions(fetched, [], by_id=True)
    snap = F.struct("fetched_at", "retweet_count", "favorite_count")
    agg = (rv.groupBy("id")
           .agg(F.count(F.lit(1)).alias("runs"), F.min(snap).alias("first"), F.max(snap).alias("last"))
           .where(F.col("runs") >= 2))
    return agg.select(
        "id",
        F.col("first.fetched_at").alias("first_fetched_at"),
        F.col("last.fetched_at").alias("last_fetched_at"),
        (F.col("last.retweet_count").cast("bigint") - F.col("first.retweet_count")).alias("retweet_delta"),
        (F.col("last.favorite_count").cast("bigint") - F.col("first.favorite_count")).alias("favorite_delta"))


def follower_latest(fetched: DataFrame) -> DataFrame:
    """Each handle's latest observed follower and friend counts."""
    obs = fetched.select(
        F.col("user.screen_name").alias("screen_name"),
        F.struct("fetched_at", F.col("user.followers_count").alias("followers_count"),
                 F.col("user.friends_count").alias("friends_count")).alias("o"))
    return (obs.where(F.col("screen_name").isNotNull())
            .groupBy("screen_name").agg(F.max("o").alias("o"))
            .select("screen_name", F.col("o.fetched_at").alias("as_of"),
                    F.col("o.followers_count").alias("followers_count"),
                    F.col("o.friends_count").alias("friends_count")))


def author_name_history(fetched: DataFrame) -> DataFrame:
    """Validity intervals of each handle's display name over the search runs.

    Observations are first reduced to distinct (handle, run, name), so a
    handle's window holds at most one row per run and name, however many
    posts the handle has.
    """
    obs = (fetched.select(F.col("user.screen_name").alias("screen_name"), "fetched_at",
                          F.col("user.name").alias("name"))
           .where(F.col("screen_name").isNotNull()).distinct())
    w = Window.partitionBy("screen_name").orderBy(F.col("fetched_at"), F.col("name").asc_nulls_first())
    starts = (obs.withColumn("prev", F.lag(F.struct("name"), 1).over(w))
              .where(F.col("prev").isNull() | ~F.col("prev.name").eqNullSafe(F.col("name"))))
    w2 = Window.partitionBy("screen_name").orderBy(F.col("fetched_at"), F.col("name").asc_nulls_first())
    return starts.select("screen_name", "name", F.col("fetched_at").alias("valid_from"),
                         F.lead("fetched_at", 1).over(w2).alias("valid_to"))


def with_creation(df: DataFrame) -> DataFrame:
    """Add ``created_ts`` (UTC instant) and ``created_date`` from ``created_at``."""
    return (df.withColumn("created_ts", creation_instant("created_at"))
            .withColumn("created_date", utc_date_of("created_ts")))


PROFILE_FIELDS = ["name", "location", "description", "url", "followers_count", "friends_count"]


def author_profile_changes(fetched: DataFrame) -> DataFrame:
    """Per handle and run, the profile fields that differ from the handle's previous run.

    Each (handle, run) keeps one profile (greatest followers, then friends, then
    the other fields); a handle's window then holds one row per run it appeared
    in, however many posts it has.  The first run of a handle is not a change.
    """
    prof = F.struct(*[F.col(f"user.{f}").alias(f) for f in
                      ["followers_count", "friends_count", "name", "location", "description", "url"]])
    per_run = (fetched.where(F.col("user.screen_name").isNotNull())
               .groupBy(F.col("user.screen_name").alias("screen_name"), "fetched_at")
               .agg(F.max(prof).alias("p")))
    w = Window.partitionBy("screen_name").orderBy("fetched_at")
    paired = per_run.select("screen_name", "fetched_at", "p",
                            F.lag("fetched_at").over(w).alias("previous_fetched_at"),
                            F.lag("p").over(w).alias("q"))
    changed = F.filter(F.array(*[F.when(~F.col(f"p.{f}").eqNullSafe(F.col(f"q.{f}")), F.lit(f))
                                 for f in PROFILE_FIELDS]), lambda x: x.isNotNull())
    return (paired.where(F.col("previous_fetched_at").isNotNull())
            .select("screen_name", "fetched_at", "previous_fetched_at", changed.alias("changed_fields"),
                    F.col("p.followers_count").alias("followers_count"),
                    (F.col("p.followers_count") - F.col("q.followers_count")).alias("followers_delta"),
                    (F.col("p.friends_count") - F.col("q.friends_count")).alias("friends_delta"))
            .where(F.size("changed_fields") > 0))


# Reference SQL (DuckDB) for each handle's latest observed counts.
FOLLOWER_LATEST_SQL = """
SELECT screen_name, as_of, followers_count, friends_count FROM (
  SELECT "user".screen_name AS screen_name, fetched_at AS as_of,
         "user".followers_count AS followers_count, "user".friends_count AS friends_count,
         row_number() OVER (PARTITION BY "user".screen_name
                            ORDER BY fetched_at DESC, "user".followers_count DESC NULLS LAST,
                                     "user".friends_count DESC NULLS LAST) AS rn
  FROM fetched_posts WHERE "user".screen_name IS NOT NULL)
WHERE rn = 1
"""
