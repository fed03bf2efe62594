"""The post table kept by creation day, so that an upsert writes only the days it changes.

A version of the table is a small stored list: each day, the folder that holds its
rows, and their number.  An upsert finds the days of the stored posts it touches,
writes those whose rows change to new folders, and writes a new list; all other days
stay in the files they have.  Pointing the catalog at the new list switches the
whole table in one step, and the old list with its folders stays readable.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postmart.operators.merge import check_unambiguous
from postmart.schemas import POST_FACT_COLUMNS, POST_FACT_SCHEMA, empty_frame
from postmart.session import reliable_checkpoint
from postmart.sources.tables import ensure_database, register, write_new

DAYS_SCHEMA = "id_periodo string, folder string, row_count bigint"
DAYS_TABLE = "tweets_by_day"
ROWS_PER_FILE = 1_000_000


def _folder_name(day: Column) -> Column:
    """A day key as part of a path; texts other than digits are written in hexadecimal."""
    return F.when(day.rlike(r"^[0-9]+\z"), day).when(day.isNull(), "none").otherwise(F.concat(F.lit("x"), F.hex(day)))


def _among(days: list[str | None]) -> Column:
    day = F.col("id_periodo")
    return day.isin([d for d in days if d is not None]) | (day.isNull() if None in days else F.lit(False))


def write_days(posts: DataFrame, root: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Write ``posts`` below ``root`` with one folder for each day; return the list of days.

    A large day is spread over as many files as its rows need.
    """
    path = f"{root.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    # One row per day: small enough to broadcast whatever the data size.
    files = posts.groupBy("id_periodo").agg(F.ceil(F.count("*") / rows_per_file).alias("files")).withColumnRenamed("id_periodo", "of_day")
    dealt = posts.join(F.broadcast(files), F.col("id_periodo").eqNullSafe(F.col("of_day"))).withColumn("day", _folder_name(F.col("id_periodo")))
    laid_out = dealt.repartition("day", F.pmod(F.xxhash64("id", "text"), F.col("files"))).select(*POST_FACT_COLUMNS, "day")
    write_new(laid_out, path, partition_by=["day"])
    written = posts.sparkSession.read.schema(POST_FACT_SCHEMA).parquet(path)
    return written.groupBy("id_periodo").agg(F.count("*").alias("row_count")).select(
        "id_periodo", F.concat(F.lit(f"{path}/day="), _folder_name(F.col("id_periodo"))).alias("folder"), "row_count")


def read_days(days: DataFrame, wanted: list[str | None] | None = None) -> DataFrame:
    """The posts of a list of days, or of the ``wanted`` ones; the folders of other days are not opened."""
    folders = [r["folder"] for r in (days if wanted is None else days.where(_among(wanted))).collect()]  # one per day
    if not folders:
        return empty_frame(days.sparkSession, POST_FACT_SCHEMA)
    return days.sparkSession.read.schema(POST_FACT_SCHEMA).parquet(*folders)


def store_by_day(posts: DataFrame, root: str) -> str:
    """Write the first version of the table; return the path of its list of days."""
    return write_new(write_days(posts, f"{root}/days").coalesce(1), f"{root}/lists/{uuid.uuid4().hex}")


def upsert_days(spark: SparkSession, stored: str, batch: DataFrame, root: str) -> tuple[str, DataFrame]:
    """Merge ``batch`` into the version listed at ``stored`` by the rules of :func:`postmart.operators.merge.upsert`.

    Returns the path of the next version's list, and one row per day found before or
    after: id_periodo, rows_before, rows_after, changed.  A day counts as changed if its
    rows differ, repeats counted; the others keep their files, even if a post was
    fetched again with the same values.  Nothing of the old version is touched.
    """
    days = spark.read.schema(DAYS_SCHEMA).parquet(stored)
    batch = reliable_checkpoint(batch.select(*POST_FACT_COLUMNS))
    keys = batch.select("id").where("id is not null").distinct()
    # Only the keys of all days are read to find the stored rows to replace.
    hit = read_days(days).select("id_periodo", "id").join(keys, "id", "left_semi").select("id_periodo").distinct()
    removed = reliable_checkpoint(read_days(days, [r[0] for r in hit.collect()]).join(keys, "id", "left_semi").select(*POST_FACT_COLUMNS))
    check_unambiguous(removed, batch, "id")
    inserted = batch.join(removed.select("id").distinct(), "id", "left_anti")
    added = reliable_checkpoint(removed.select("id").join(batch, "id").unionByName(inserted).select(*POST_FACT_COLUMNS))
    both = removed.withColumn("n", F.lit(-1)).union(added.withColumn("n", F.lit(1)))
    changed = [r[0] for r in both.groupBy(*POST_FACT_COLUMNS).agg(F.sum("n").alias("n")).where("n != 0").select("id_periodo").distinct().collect()]
    kept = read_days(days, changed).join(keys, "id", "left_anti").select(*POST_FACT_COLUMNS)
    written = write_days(kept.union(added.where(_among(changed))), f"{root}/days")
    path = write_new(days.where(~_among(changed)).union(written).coalesce(1), f"{root}/lists/{uuid.uuid4().hex}")
    before = days.select("id_periodo", F.col("row_count").alias("before"), F.lit(0).alias("after"))
    after = spark.read.schema(DAYS_SCHEMA).parquet(path).select("id_periodo", F.lit(0), "row_count")
    report = before.union(after).groupBy("id_periodo").agg(F.sum("before").alias("rows_before"), F.sum("after").alias("rows_after"))
    return path, report.withColumn("changed", _among(changed))


def publish_days(spark: SparkSession, listed: str, db: str, location: str) -> DataFrame:
    """Make the version listed at ``listed`` the current one in the catalog, in one step; return its posts."""
    ensure_database(spark, db, location)
    return read_days(register(spark, db, DAYS_TABLE, listed))
