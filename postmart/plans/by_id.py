"""The post table kept in buckets by post id, for upserts with large batches.

A batch too large to broadcast must meet the stored posts by id.  Stored posts lie in
buckets by id, sorted, so only the batch is shuffled: every task joins one stored
bucket with its part of the batch and writes that bucket of the next version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmart.operators.merge import check_unambiguous
from postmart.schemas import POST_FACT_COLUMNS
from postmart.sources.tables import read_fresh

BUCKETED_TABLE = "tweets_by_id"
ROWS_PER_BUCKET = 1_000_000


def _publish(posts: DataFrame, db: str, root: str, buckets: int) -> DataFrame:
    """Write a version to a new folder, then make it the current one in one step; the old folder stays."""
    spark, version = posts.sparkSession, f"{BUCKETED_TABLE}_{uuid.uuid4().hex[:12]}"
    path = f"{root.rstrip('/')}/{version}"
    posts.write.format("parquet").bucketBy(buckets, "id").sortBy("id").option("path", path).saveAsTable(f"{db}.{version}")
    if spark.catalog.tableExists(f"{db}.{BUCKETED_TABLE}"):
        spark.sql(f"ALTER TABLE `{db}`.`{BUCKETED_TABLE}` SET LOCATION '{path}'")
        spark.sql(f"DROP TABLE `{db}`.`{version}`")  # only the name: the files belong to the path
    else:
        spark.sql(f"ALTER TABLE `{db}`.`{version}` RENAME TO `{db}`.`{BUCKETED_TABLE}`")
    return read_fresh(spark, db, BUCKETED_TABLE)


def _buckets(spark: SparkSession, db: str) -> int:
    described = spark.sql(f"DESCRIBE TABLE EXTENDED `{db}`.`{BUCKETED_TABLE}`")
    return int(described.where("col_name = 'Num Buckets'").first()["data_type"])


def store_by_id(posts: DataFrame, db: str, root: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Start the bucketed table anew with ``posts``; the bucket count follows from their number.

    A table that has the name already is kept under another one.
    """
    spark, buckets = posts.sparkSession, posts.count() // rows_per_bucket + 1
    # A table's bucket count is fixed, so a new start needs a new entry in the catalog.
    if spark.catalog.tableExists(f"{db}.{BUCKETED_TABLE}"):
        spark.sql(f"ALTER TABLE `{db}`.`{BUCKETED_TABLE}` RENAME TO `{db}`.`{BUCKETED_TABLE}_before_{uuid.uuid4().hex[:12]}`")
    return _publish(posts.select(*POST_FACT_COLUMNS).repartition(buckets, "id"), db, root, buckets)


def merged(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The rows of :func:`postmart.operators.merge.upsert` on ``id``, from one join that leaves stored buckets in place.

    NULL ids match nothing, so those rows of both sides stay.
    """
    new = batch.select(*[F.col(c).alias(f"_b_{c}") for c in POST_FACT_COLUMNS], F.lit(True).alias("_in_b"))
    both = stored.join(new, F.col("id") == F.col("_b_id"), "full_outer")
    return both.select(*[F.when(F.col("_in_b"), F.col(f"_b_{c}")).otherwise(F.col(c)).alias(c) for c in POST_FACT_COLUMNS])


def upsert_by_id(spark: SparkSession, batch: DataFrame, db: str, root: str) -> DataFrame:
    """Merge ``batch`` into the bucketed table and publish the next version; return its posts.

    An id that is stored and has two rows in the batch fails the job before anything is written.
    """
    stored = read_fresh(spark, db, BUCKETED_TABLE)
    check_unambiguous(stored, batch, "id")
    return _publish(merged(stored, batch), db, root, _buckets(spark, db))
