"""Streaming jobs over search runs, one micro-batch per run.

A run's rows may lie in any number of files.  Once they are all written, one
small marker that names their folder is added; the stream consists of markers,
and each micro-batch reads its run's folder in parallel.

Micro-batch jobs use ``foreachBatch``: each batch writes its output under a
folder named by its batch id with overwrite, so a batch that Spark replays
after a failure replaces its own partial output and nothing is written twice.
The streaming checkpoint records which files and batches are done, so a
restarted query continues where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from postmart.functions.anchors import anchor_label
from postmart.functions.dates import creation_instant, hour_start, utc_date, utc_date_of
from postmart.operators import dimensions, filters
from postmart.operators.bronze import to_bronze
from postmart.operators.merge import fold_runs
from postmart.schemas import POST_FACT_COLUMNS, POST_FACT_SCHEMA, RAW_COLUMNS, RAW_POST_SCHEMA
from postmart.session import reliable_checkpoint
from postmart.sources.tables import read_or_empty

FETCHED_SCHEMA = T.StructType(RAW_POST_SCHEMA.fields + [T.StructField("fetched_at", T.TimestampType())])
MARKER_SCHEMA = "path string"
LATE_AFTER_DAYS = 7
WATERMARK_DELAY_MICROS = 48 * 3_600_000_000


def announce_run(spark: SparkSession, markers: str, path: str) -> None:
    """Add the marker of a run whose rows (Parquet with the fetched-post schema) are all below ``path``."""
    spark.createDataFrame([(path,)], MARKER_SCHEMA).coalesce(1).write.mode("append").parquet(markers)


def read_runs(spark: SparkSession, markers: str) -> DataFrame:
    """Stream the run markers in ``markers``, one per micro-batch, in the order they were added."""
    return spark.readStream.schema(MARKER_SCHEMA).option("maxFilesPerTrigger", 1).parquet(markers)


def _start(source: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool) -> StreamingQuery:
    """Call ``sink`` with the rows of each announced run."""

    def process(batch: DataFrame, batch_id: int) -> None:
        paths = [r["path"] for r in batch.collect()]  # one marker
        if paths:
            sink(batch.sparkSession.read.schema(FETCHED_SCHEMA).option("recursiveFileLookup", True).parquet(*paths), batch_id)

    writer = source.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _batch_path(root: str, name: str, batch_id: int) -> str:
    return f"{root}/{name}/batch_id={batch_id}"


def _read_before(spark: SparkSession, root: str, name: str, batch_id: int,
                 schema: T.StructType) -> DataFrame:
    """Rows written by earlier batches under ``name`` (none before the first batch)."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    return read_or_empty(spark, f"{root}/{name}", full).where(F.col("batch_id") < batch_id)


def _latest_state(spark: SparkSession, root: str, name: str, batch_id: int,
                  schema: T.StructType, start: DataFrame) -> DataFrame:
    """The state written by batch ``batch_id - 1``, or ``start`` for the first batch."""
    if batch_id == 0:
        return start
    return spark.read.schema(schema).parquet(_batch_path(root, name, batch_id - 1))


def _overwrite(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def first_arrivals(batch: DataFrame, seen_ids: DataFrame) -> DataFrame:
    """Posts of ``batch`` whose id was not seen before, one row each.

    Among the batch's rows of an id, the earliest run wins, then the greatest
    retweet_count, then favorite_count (NULL lowest).
    """
    rest = [c for c in RAW_COLUMNS if c not in ("id", "retweet_count", "favorite_count")]
    ranked = (batch.where(F.col("id").isNotNull())
              .withColumn("_late", -F.unix_micros("fetched_at"))
              .groupBy("id")
              .agg(F.max(F.struct("_late", "retweet_count", "favorite_count", *rest, "fetched_at")).alias("v"))
              .select("id", "v.*").drop("_late"))
    fresh = ranked.join(seen_ids.select("id"), "id", "left_anti")
    return fresh.select(*RAW_COLUMNS, "fetched_at")


class FirstArrivalSink:
    """foreachBatch sink emitting each post once, at its first arrival."""

    def __init__(self, out_root: str, on_new: Callable[[DataFrame, int], None] | None = None):
        self.out_root = out_root
        self.on_new = on_new

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = _read_before(spark, self.out_root, "posts", batch_id, FETCHED_SCHEMA)
        path = _batch_path(self.out_root, "posts", batch_id)
        _overwrite(first_arrivals(batch, seen), path)
        if self.on_new is not None:
            self.on_new(spark.read.schema(FETCHED_SCHEMA).parquet(path), batch_id)


def start_dedup(source: DataFrame, out_root: str, checkpoint: str, available_now: bool = True,
                on_new: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Start the first-arrival query; ``on_new`` also receives each batch's new posts."""
    return _start(source, FirstArrivalSink(out_root, on_new), checkpoint, available_now)


def read_first_arrivals(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.schema(FETCHED_SCHEMA).parquet(f"{out_root}/posts").select(*RAW_COLUMNS, "fetched_at")


COUNT_SCHEMA = T.StructType([T.StructField("label", T.StringType()), T.StructField("posts", T.LongType())])


class ClientCounts:
    """Running distinct-post counts per client label, one version per batch."""

    def __init__(self, out_root: str):
        self.out_root = out_root

    def __call__(self, new_posts: DataFrame, batch_id: int) -> None:
        spark = new_posts.sparkSession
        prev = _latest_state(spark, self.out_root, "counts", batch_id, COUNT_SCHEMA,
                             spark.createDataFrame([], COUNT_SCHEMA))
        delta = (new_posts.select(anchor_label("source").alias("label"))
                 .groupBy("label").agg(F.count(F.lit(1)).alias("posts")))
        merged = (prev.unionByName(delta).groupBy("label").agg(F.sum("posts").cast("long").alias("posts")))
        _overwrite(merged.coalesce(1), _batch_path(self.out_root, "counts", batch_id))


WINDOW_SCHEMA = T.StructType([T.StructField("window_start", T.TimestampType()),
                              T.StructField("posts", T.LongType())])
MARK_SCHEMA = T.StructType([T.StructField("max_event_us", T.LongType())])


class HourlyTagWindows:
    """Hourly creation-time windows of tagged original posts with an event-time watermark.

    The watermark used for batch k is the greatest creation instant seen in
    batches before k minus the allowed lateness; a post whose hour window
    ends at or before it is dropped.  Spark's built-in windowed aggregation
    only drops late rows best-effort, so the rule is applied here exactly.
    """

    def __init__(self, out_root: str, tag: str = filters.DEFAULT_TAG,
                 delay_micros: int = WATERMARK_DELAY_MICROS):
        self.out_root, self.tag, self.delay = out_root, tag, delay_micros

    def __call__(self, new_posts: DataFrame, batch_id: int) -> None:
        spark = new_posts.sparkSession
        empty_mark = spark.createDataFrame([], MARK_SCHEMA)
        mark = _latest_state(spark, self.out_root, "watermark", batch_id, MARK_SCHEMA, empty_mark)
        windows = _latest_state(spark, self.out_root, "windows", batch_id, WINDOW_SCHEMA,
                                spark.createDataFrame([], WINDOW_SCHEMA))
        posts = (filters.search_batch(new_posts, self.tag)
                 .select(creation_instant("created_at").alias("ts")).where(F.col("ts").isNotNull())
                 .withColumn("window_start", hour_start("ts")).cache())
        limit = mark.select(F.max("max_event_us") - self.delay).scalar()
        window_end_us = F.unix_micros("window_start") + 3_600_000_000
        on_time = posts.where(limit.isNull() | (window_end_us > limit))
        delta = on_time.groupBy("window_start").agg(F.count(F.lit(1)).alias("posts"))
        merged = windows.unionByName(delta).groupBy("window_start").agg(F.sum("posts").cast("long").alias("posts"))
        _overwrite(merged.coalesce(1), _batch_path(self.out_root, "windows", batch_id))
        seen = mark.unionByName(posts.select(F.unix_micros("ts").alias("max_event_us")))
        _overwrite(seen.agg(F.max("max_event_us").alias("max_event_us")),
                   _batch_path(self.out_root, "watermark", batch_id))
        posts.unpersist()


def latest_version(spark: SparkSession, out_root: str, name: str, schema: T.StructType) -> DataFrame:
    """The version written by the last batch under ``name``."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    every = spark.read.schema(full).parquet(f"{out_root}/{name}")
    last = every.select(F.max("batch_id")).scalar()
    return every.where(F.col("batch_id") == last).drop("batch_id")


class PostTableUpsert:
    """Fold each streamed run into the stored post table, one new table version per batch."""

    def __init__(self, out_root: str, start: DataFrame, tag: str = filters.DEFAULT_TAG):
        self.out_root, self.start, self.tag = out_root, start, tag

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = _latest_state(spark, self.out_root, "state", batch_id, POST_FACT_SCHEMA, self.start)
        bronze, _ = to_bronze(filters.search_batch(batch, self.tag), keep=("fetched_at",))
        # The fold reads the run's rows several times; they are filtered, typed and made distinct once.
        rows = reliable_checkpoint(dimensions.post_fact_rows(bronze, keep=("fetched_at",)))
        nxt = fold_runs(state.select(*POST_FACT_COLUMNS), rows, "id", "fetched_at")
        _overwrite(nxt, _batch_path(self.out_root, "state", batch_id))


def start_upsert(source: DataFrame, start: DataFrame, out_root: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Start folding each announced run into the post table ``start``."""
    return _start(source, PostTableUpsert(out_root, start), checkpoint, available_now)


ALERT_SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("fetched_at", T.TimestampType()),
                             T.StructField("created_date", T.DateType()), T.StructField("lag_days", T.IntegerType())])


def late_alerts(run: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Posts of a run returned more than ``late_after_days`` after their UTC creation day, repeats once.

    A repeat has the same run time, so no state is kept between runs, and runs may arrive in any order.
    """
    lag = F.datediff(utc_date_of("fetched_at"), F.col("created_date"))
    return (run.select("id", "fetched_at", "created_at", utc_date("created_at").alias("created_date"))
            .withColumn("lag_days", lag).where(F.col("lag_days") > late_after_days)
            .dropDuplicates(["id", "fetched_at", "created_at"]).select(ALERT_SCHEMA.names))


def start_late_alerts(source: DataFrame, out_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write each announced run's late alerts to a folder of its own."""
    return _start(source, lambda run, batch_id: _overwrite(late_alerts(run), _batch_path(out_root, "alerts", batch_id)),
                  checkpoint, available_now)


def read_late_alerts(spark: SparkSession, out_root: str) -> DataFrame:
    return read_or_empty(spark, f"{out_root}/alerts", ALERT_SCHEMA).select(ALERT_SCHEMA.names)
