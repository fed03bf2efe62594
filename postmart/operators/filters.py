"""Row filters that stand in for the search service: tag match, repost exclusion, batch cap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmart.functions.text import has_hashtag, is_repost

# The hashtag the daily search follows, and the most posts one search returns.
DEFAULT_TAG = "covid19"
DEFAULT_CAP = 900


def with_hashtag(df: DataFrame, tag: str = DEFAULT_TAG) -> DataFrame:
    """Rows whose text carries ``#tag`` as a whole tag, ignoring case."""
    return df.where(has_hashtag("text", tag))


def without_reposts(df: DataFrame) -> DataFrame:
    """Rows whose text does not begin with 'RT @' (NULL text is kept)."""
    return df.where(~is_repost("text"))


def search_batch(df: DataFrame, tag: str = DEFAULT_TAG) -> DataFrame:
    """Original posts carrying the tag, as the daily search returns them."""
    return without_reposts(with_hashtag(df, tag))


def latest_run(fetched: DataFrame) -> DataFrame:
    """Rows of the most recent search run (greatest fetched_at)."""
    newest = fetched.select(F.max("fetched_at"))
    return fetched.where(F.col("fetched_at") == newest.scalar())


def latest_posts(raw: DataFrame, n: int = DEFAULT_CAP) -> DataFrame:
    """The ``n`` rows with the highest numeric id; rows sharing the id at the cut all stay.

    Exact repeats count once and NULL ids are left out.  Ids are compared as
    exact decimals.  Only the cut value is found with a bounded top-n; the
    rows are then kept by a plain filter, so nothing is gathered in one task.
    """
    rows = raw.where(F.col("id").isNotNull()).distinct()
    key = F.col("id").try_cast("decimal(38,0)")
    keyed = rows.withColumn("_id_num", key).where(F.col("_id_num").isNotNull())
    cut = keyed.select("_id_num").orderBy(F.col("_id_num").desc()).limit(n).select(F.min("_id_num"))
    return keyed.where(F.col("_id_num") >= cut.scalar()).drop("_id_num")


# Reference SQL (DuckDB) for the two row filters over the fetch history.
HASHTAG_MATCH_SQL = r"""
SELECT id, fetched_at, text FROM fetched_posts
WHERE regexp_matches(text, '(?i)(^|[^\p{L}\p{N}_])#covid19([^\p{L}\p{N}_]|$)')
"""

REPOST_EXCLUSION_SQL = """
SELECT id, fetched_at, text FROM fetched_posts
WHERE NOT starts_with(coalesce(text, ''), 'RT @')
"""
