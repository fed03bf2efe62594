"""Reports over curated tables that change run by run, computed from the changes.

A row of a curated table is valid from the run that brought it to the next run with
its key.  What it adds to a report is added at its first run and taken off at its
last.  So the changes of all runs come from a few joins over the rows' validity, and
no run needs the tables as they stood then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postmart.operators.merge import AmbiguousMergeError
from postmart.session import reliable_checkpoint


def validity(stored: DataFrame, batches: DataFrame, key: str) -> DataFrame:
    """Every version of the rows of ``stored`` as the runs of ``batches`` are upserted on ``key``.

    ``batches`` has a number ``run`` above 0 besides the columns of ``stored``, and no exact
    repeats within a run.  Added columns: ``start`` (0 for stored rows) and ``end`` (NULL
    for the last version) are runs, ``copies`` counts the table's equal rows.  Rows
    with a NULL key are added by every run and never replaced.  A run that meets a
    present key with two rows fails.
    """
    rows = stored.withColumn("run", F.lit(0).cast("long")).unionByName(batches.select(*stored.columns, F.col("run").cast("long")))
    same, later = Window.partitionBy(key), Window.partitionBy(key).orderBy("run").rangeBetween(1, Window.unboundedFollowing)
    placed = rows.where(F.col(key).isNotNull()).select(
        *stored.columns, F.col("run").alias("start"), F.min("run").over(later).alias("end"), F.min("run").over(same).alias("_first"),
        F.count("*").over(Window.partitionBy(key, "run")).alias("_rows"))
    at_first = F.col("start") == F.col("_first")
    counted = reliable_checkpoint(placed.withColumn("copies", F.when(at_first, 1).otherwise(
        F.sum(at_first.cast("int")).over(same)).cast("long")))
    clash = counted.where(~at_first & (F.col("_rows") > 1)).select(key).distinct().limit(5).collect()
    if clash:
        raise AmbiguousMergeError(f"{key} values matched by several batch rows: {', '.join(repr(r[0]) for r in clash)}")
    unkeyed = rows.where(F.col(key).isNull()).select(
        *stored.columns, F.col("run").alias("start"), F.lit(None).cast("long").alias("end"), F.lit(1).cast("long").alias("copies"))
    return counted.drop("_first", "_rows").unionByName(unkeyed)


def _changes(versions: DataFrame, keys: list[str]) -> DataFrame:
    """How many rows with equal ``keys`` each run adds or takes off: keys, at, change."""
    begun = versions.select(*keys, F.col("start").alias("at"), F.col("copies").alias("change"))
    ended = versions.where("end is not null").select(*keys, F.col("end").alias("at"), (-F.col("copies")).alias("change"))
    return begun.union(ended).groupBy(*keys, "at").agg(F.sum("change").alias("change")).where("change != 0")


def _joined(changes: DataFrame, versions: DataFrame, key: str, keys: list[str]) -> DataFrame:
    """Changes of the join with ``versions`` on ``key``, by ``keys``.

    A change counts from when both sides are valid until the version ends.
    """
    both = changes.join(versions, key).where("end is null or at < end")
    begun = both.select(*keys, F.greatest("at", "start").alias("at"), (F.col("change") * F.col("copies")).alias("change"))
    ended = both.where("end is not null").select(*keys, F.col("end").alias("at"), (-F.col("change") * F.col("copies")).alias("change"))
    return begun.union(ended).groupBy(*keys, "at").agg(F.sum("change").alias("change")).where("change != 0")


def daily_report_changes(posts: DataFrame, authors: DataFrame, calendar: DataFrame) -> DataFrame:
    """What each run changes in the posts per day and display name: at, date, name, tweets_before, tweets_after.

    The arguments are the tables' :func:`validity`.  Rows with ``at`` 0 are the report over
    the stored tables.  Posts are counted per day and handle before the joins, so a
    prolific handle takes one row per day and run.
    """
    per_handle = _changes(posts, ["id_periodo", "screen_name"])
    per_name = _joined(per_handle, authors, "screen_name", ["id_periodo", "name"])
    # One row per day and change of its calendar entry.
    per_date = _joined(per_name, F.broadcast(calendar), "id_periodo", ["date", "name"])
    so_far = F.sum("change").over(Window.partitionBy("date", "name").orderBy("at"))
    return per_date.select("at", "date", "name", (so_far - F.col("change")).alias("tweets_before"), so_far.alias("tweets_after"))
