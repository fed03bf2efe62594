"""Reports over the curated star schema, plus checks of its keys and joins.

The calendar has one row per observed day, so its size is bounded by the
number of days and it is broadcast.  Author and post tables grow with the
data and are left to adaptive execution, which broadcasts them only when the
measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postmart.schemas import POST_FACT_COLUMNS


def posts_by_client(posts: DataFrame) -> DataFrame:
    """Stored post rows per client label; NULL and '' are separate groups."""
    return posts.groupBy("source").agg(F.count(F.lit(1)).alias("registers"))


POSTS_BY_CLIENT_SQL = """
SELECT source, count(*) AS registers FROM post_facts GROUP BY source
"""


def totals_by_author(posts: DataFrame) -> DataFrame:
    """Per handle, sums of the four counters over all its stored rows (all-NULL gives NULL)."""
    return posts.groupBy("screen_name").agg(
        F.sum("followers_count").alias("followers"),
        F.sum("friends_count").alias("friends"),
        F.sum("retweet_count").alias("retweet"),
        F.sum("favorite_count").alias("favorite_count"))


TOTALS_BY_AUTHOR_SQL = """
SELECT screen_name,
       CAST(sum(followers_count) AS BIGINT) AS followers,
       CAST(sum(friends_count) AS BIGINT) AS friends,
       CAST(sum(retweet_count) AS BIGINT) AS retweet,
       CAST(sum(favorite_count) AS BIGINT) AS favorite_count
FROM post_facts GROUP BY screen_name
"""


def daily_posts_by_name(posts: DataFrame, calendar: DataFrame, authors: DataFrame) -> DataFrame:
    """Posts per creation day and author display name over the star-schema joins.

    Posts are first counted per (day key, handle), so the joins see one row
    per pair instead of one per post, and a prolific handle cannot skew them.
    Each join is inner: a handle with two author rows counts its posts twice.
    """
    per_key = posts.groupBy("id_periodo", "screen_name").agg(F.count(F.lit(1)).alias("n"))
    days = F.broadcast(calendar.select("id_periodo", "date"))
    joined = (per_key.join(days, "id_periodo")
              .join(authors.select("screen_name", "name"), "screen_name"))
    return joined.groupBy("date", "name").agg(F.sum("n").alias("tweets"))


DAILY_POSTS_BY_NAME_SQL = """
SELECT d.date, a.name, count(*) AS tweets
FROM post_facts p
JOIN day_dim d ON p.id_periodo = d.id_periodo
JOIN author_dim a ON p.screen_name = a.screen_name
GROUP BY d.date, a.name
"""


def posts_with_calendar(posts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each stored post joined to its calendar row (inner join on the day key)."""
    days = F.broadcast(calendar.select("id_periodo", "date", "year", "month", "day"))
    return posts.join(days, "id_periodo").select(*POST_FACT_COLUMNS, "date", "year", "month", "day")


POSTS_WITH_CALENDAR_SQL = """
SELECT p.*, d.date, d.year, d.month, d.day
FROM post_facts p JOIN day_dim d ON p.id_periodo = d.id_periodo
"""


def posts_with_author(posts: DataFrame, authors: DataFrame) -> DataFrame:
    """Each stored post joined to its author rows' display name (inner join on the handle)."""
    return (posts.join(authors.select("screen_name", "name"), "screen_name")
            .select(*POST_FACT_COLUMNS, "name"))


POSTS_WITH_AUTHOR_SQL = """
SELECT p.*, a.name FROM post_facts p JOIN author_dim a ON p.screen_name = a.screen_name
"""


def _numbered(calendar: DataFrame, *order: str) -> DataFrame:
    # The calendar holds one row per observed day, so a single ordered
    # partition stays small at any data size.
    w = Window.orderBy(*[F.col(c).asc() for c in order])
    return (calendar.select("id_periodo", "date", "year", "month", "day")
            .withColumn("position", F.row_number().over(w).cast("bigint")))


def calendar_by_day(calendar: DataFrame) -> DataFrame:
    """The calendar ordered by day of month, then day key; months interleave."""
    return _numbered(calendar, "day", "id_periodo").orderBy("position")


CALENDAR_BY_DAY_SQL = """
SELECT id_periodo, date, year, month, day,
       row_number() OVER (ORDER BY day, id_periodo) AS position
FROM day_dim
"""


def calendar_by_date(calendar: DataFrame) -> DataFrame:
    """The calendar in date order (year, month, day, then day key)."""
    return _numbered(calendar, "year", "month", "day", "id_periodo").orderBy("position")


CALENDAR_BY_DATE_SQL = """
SELECT id_periodo, date, year, month, day,
       row_number() OVER (ORDER BY year, month, day, id_periodo) AS position
FROM day_dim
"""


def orphan_facts(posts: DataFrame, calendar: DataFrame, authors: DataFrame) -> DataFrame:
    """Stored posts that the star-schema inner joins would drop, with the missing side flagged."""
    days = F.broadcast(calendar.select("id_periodo").distinct().withColumn("_day", F.lit(True)))
    known = authors.select("screen_name").distinct().withColumn("_author", F.lit(True))
    flagged = (posts.select("id", "id_periodo", "screen_name")
               .join(days, "id_periodo", "left").join(known, "screen_name", "left"))
    return (flagged.select("id", "id_periodo", "screen_name",
                           F.col("_day").isNull().alias("missing_day"),
                           F.col("_author").isNull().alias("missing_author"))
            .where(F.col("missing_day") | F.col("missing_author")))


ORPHAN_FACTS_SQL = """
SELECT p.id, p.id_periodo, p.screen_name,
       d.id_periodo IS NULL AS missing_day, a.screen_name IS NULL AS missing_author
FROM post_facts p
LEFT JOIN (SELECT DISTINCT id_periodo FROM day_dim) d ON p.id_periodo = d.id_periodo
LEFT JOIN (SELECT DISTINCT screen_name FROM author_dim) a ON p.screen_name = a.screen_name
WHERE d.id_periodo IS NULL OR a.screen_name IS NULL
"""


def duplicate_keys(table: DataFrame, table_name: str, key: str) -> DataFrame:
    """Key values held by two or more rows, with row and distinct-row counts.

    Repeated keys are found from the key column alone (a combinable count);
    only rows holding such a key are then grouped by their full content, so
    the table is not shuffled whole.  NULL keys form one group.
    """
    repeated = (table.groupBy(key).agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") >= 2)
                .select(F.col(key).alias("_key")))
    held = table.join(repeated, table[key].eqNullSafe(repeated["_key"]), "left_semi")
    rows = held.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (rows.groupBy(key).agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("rows") >= 2)
            .select(F.lit(table_name).alias("table_name"), F.col(key).cast("string").alias("key_value"),
                    "rows", "distinct_rows"))


def duplicate_key_audit(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """:func:`duplicate_keys` over several (table, key) pairs, in one result."""
    parts = [duplicate_keys(df, name, key) for name, (df, key) in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DUPLICATE_KEY_AUDIT_SQL = """
WITH r AS (
  SELECT 'post_facts' AS table_name, id AS key_value, count(*) AS n FROM post_facts
  GROUP BY id_periodo, id, text, source, screen_name, location, description, url,
           followers_count, friends_count, retweet_count, favorite_count
  UNION ALL SELECT 'author_dim', screen_name, count(*) FROM author_dim GROUP BY screen_name, name
  UNION ALL SELECT 'client_dim', source, count(*) FROM client_dim GROUP BY source, url
  UNION ALL SELECT 'day_dim', id_periodo, count(*) FROM day_dim GROUP BY id_periodo, date, year, month, day
)
SELECT table_name, key_value, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM r GROUP BY table_name, key_value HAVING sum(n) >= 2
"""
