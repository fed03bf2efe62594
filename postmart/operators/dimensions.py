"""Curated dimension and fact rows derived from bronze or from the fetch history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmart.functions.anchors import anchor_label, anchor_url
from postmart.functions.dates import date_key, utc_date
from postmart.schemas import POST_FACT_COLUMNS


def calendar_of(dates: DataFrame, date_col: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Calendar rows (id_periodo, date, year, month, day, plus ``keep``) for distinct non-NULL dates."""
    d = dates.select(F.col(date_col).alias("date"), *keep).where(F.col("date").isNotNull()).distinct()
    return d.select(date_key("date").alias("id_periodo"), "date",
                    F.year("date").alias("year"), F.month("date").alias("month"),
                    F.dayofmonth("date").alias("day"), *keep)


def client_rows(bronze: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Distinct (label, url) client pairs of a bronze batch, named source and url (plus ``keep``)."""
    return client_pairs(bronze, keep)


def calendar_rows(bronze: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Distinct creation days of a bronze batch as calendar rows (plus ``keep``)."""
    return calendar_of(bronze, "created_at", keep)


def author_rows(bronze: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Distinct (handle, display name) pairs of a bronze batch (plus ``keep``)."""
    return (bronze.select(F.col("u_screen_name").alias("screen_name"), F.col("u_name").alias("name"), *keep)
            .distinct())


def post_fact_rows(bronze: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 12 curated post columns of a bronze batch (plus ``keep``), exact repeats counted once."""
    return bronze.select(*keep,
        date_key("created_at").alias("id_periodo"), "id", "text",
        anchor_label("source").alias("source"),
        F.col("u_screen_name").alias("screen_name"), F.col("u_location").alias("location"),
        F.col("u_description").alias("description"), F.col("u_url").alias("url"),
        F.col("u_followers_count").alias("followers_count"),
        F.col("u_friends_count").alias("friends_count"),
        "retweet_count", "favorite_count").distinct().select(*POST_FACT_COLUMNS, *keep)


def client_anchor_parts(fetched: DataFrame) -> DataFrame:
    """Each distinct source value with its label and link.

    Distinct values are found first, so the regular expressions run once per
    value rather than once per row.
    """
    return (fetched.select("source").distinct()
            .select("source", anchor_label("source").alias("label"), anchor_url("source").alias("url")))


def client_pairs(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Distinct (label, url) pairs of the source column, named source and url (plus ``keep``)."""
    return (df.select("source", *keep).distinct()
            .select(anchor_label("source").alias("source"), anchor_url("source").alias("url"), *keep)
            .distinct())


def author_pairs(fetched: DataFrame) -> DataFrame:
    """Distinct (handle, display name) pairs over raw rows; a NULL author gives (NULL, NULL)."""
    return (fetched.select(F.col("user.screen_name").alias("screen_name"),
                           F.col("user.name").alias("name")).distinct())


def calendar_from_fetches(fetched: DataFrame) -> DataFrame:
    """Calendar rows for every observed UTC creation day in raw rows."""
    return calendar_of(fetched.select(utc_date("created_at").alias("d")), "d")


# Reference SQL (DuckDB) for the distinct pairs and anchor parts over the fetch history.
AUTHOR_PAIRS_SQL = """
SELECT DISTINCT "user".screen_name AS screen_name, "user".name AS name FROM fetched_posts
"""

CLIENT_ANCHOR_PARTS_SQL = r"""
SELECT source,
       CASE WHEN source IS NULL THEN NULL
            WHEN regexp_matches(source, '(?s)^<a(\s[^>]*)?>.*?</a>')
            THEN regexp_extract(source, '(?s)^<a(?:\s[^>]*)?>(.*?)</a>', 1) ELSE '' END AS label,
       CASE WHEN source IS NULL THEN NULL
            WHEN regexp_matches(source, '(?s)^<a(\s[^>]*)?>.*?</a>')
            THEN regexp_extract(source, '^<a\s[^>]*?href="([^"]*)"', 1) ELSE '' END AS url
FROM (SELECT DISTINCT source FROM fetched_posts)
"""

CLIENT_PAIRS_SQL = "SELECT DISTINCT label AS source, url FROM (" + CLIENT_ANCHOR_PARTS_SQL + ")"
