"""Taking back a faulty search run with everything it changed in curated tables and reports.

The replay keeps the curated rows of every run, so the tables without a run are folded
anew from the stored start and the other runs.  Only posts that the run returned can
differ between both states; they alone are also folded with the run, to tell what
its withdrawal changes.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmart.functions.dates import utc_date_of
from postmart.operators import dimensions, filters
from postmart.operators.bronze import to_bronze
from postmart.operators.merge import fold_runs
from postmart.plans import replay
from postmart.plans.daily import Curated, Databases, publish_state
from postmart.schemas import POST_FACT_COLUMNS, POST_FACT_SCHEMA
from postmart.session import reliable_checkpoint
from postmart.sources.tables import write_new

#: What the author, client and calendar tables take from a run.
DIMENSION_INPUTS = ("created_at", "source", "u_screen_name", "u_name", "fetched_at")


def withdraw_runs(spark: SparkSession, fetched: DataFrame, start: Curated, run_date: dt.date, state_root: str,
                  dbs: Databases | None = None, tag: str = filters.DEFAULT_TAG) -> DataFrame:
    """Publish the curated tables and reports as if the runs fetched on ``run_date`` (UTC) had never been loaded.

    ``start`` holds the tables before the first run, ``state_root`` the replay's log;
    runs that it lacks are loaded first.  Returns the post rows that differ, with
    ``change``: ``taken_out`` for rows only in the table with the runs, ``put_back`` for
    those only in the corrected one, repeats counted.  An ambiguous match in either
    table fails the job before anything is published.  The runs are marked as
    withdrawn at the very end, so a job that failed can be started again, and later
    replays leave them out.
    """
    out_root, run = f"{state_root}/withdrawals/{uuid.uuid4().hex}", ("fetched_at",)
    faulty = utc_date_of("fetched_at") == F.lit(run_date)
    rows = replay.load_runs(spark, fetched, state_root, tag=tag)
    touched = reliable_checkpoint(rows.where(faulty).select("id").distinct())
    before = reliable_checkpoint(fold_runs(start.posts.join(touched, "id", "left_semi").select(*POST_FACT_COLUMNS),
                                           rows.join(touched, "id", "left_semi"), "id", "fetched_at"))

    present = replay.without_withdrawn(fetched, state_root)
    bronze, _ = to_bronze(filters.search_batch(present.where(~faulty), tag), keep=run)
    inputs = spark.read.parquet(write_new(bronze.select(*DIMENSION_INPUTS).distinct(), f"{out_root}/inputs"))
    corrected = Curated(
        posts=fold_runs(start.posts.select(*POST_FACT_COLUMNS), rows.where(~faulty), "id", "fetched_at"),
        calendar=fold_runs(start.calendar, dimensions.calendar_rows(inputs, run), "id_periodo", "fetched_at"),
        authors=fold_runs(start.authors, dimensions.author_rows(inputs, run), "screen_name", "fetched_at"),
        clients=fold_runs(start.clients, dimensions.client_rows(inputs, run), "source", "fetched_at"))
    paths = publish_state(spark, corrected, out_root, dbs or Databases())

    after = spark.read.schema(POST_FACT_SCHEMA).parquet(paths["post_facts"]).join(touched, "id", "left_semi")
    # Posts without an id are added by every run and never replaced.
    unkeyed = rows.where(faulty & F.col("id").isNull())
    sides = [df.select(*POST_FACT_COLUMNS, F.lit(n).alias("n")) for df, n in ((before, 1), (unkeyed, 1), (after, -1))]
    differing = sides[0].union(sides[1]).union(sides[2]).groupBy(*POST_FACT_COLUMNS).agg(F.sum("n").alias("n")).where("n != 0")
    changes = differing.select(F.when(F.col("n") > 0, "taken_out").otherwise("put_back").alias("change"), *POST_FACT_COLUMNS,
                               F.explode(F.sequence(F.lit(1), F.abs("n"))).alias("copy")).drop("copy")
    written = write_new(changes, f"{out_root}/changes")
    withdrawn = replay.without_withdrawn(replay.completed_runs(spark, state_root).where(faulty), state_root)
    withdrawn.select("fetched_at").coalesce(1).write.mode("append").parquet(f"{state_root}/{replay.WITHDRAWN_LOG}")
    return spark.read.parquet(written)
