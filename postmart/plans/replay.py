"""Replaying the search history into the curated post table, with a run log for resuming.

The curated rows of many runs are written by one job to a folder of their own, and
the runs are then added to the run log together.  A job stopped at any point leaves
at most one folder that no log entry names; started again, it continues after the
last logged run.  At the end all logged runs are folded into the start table in one
pass with the upsert rules, so the post table is written once.  Runs that were
withdrawn (:mod:`postmart.plans.withdrawal`) are neither loaded nor folded.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postmart.operators import dimensions, filters
from postmart.operators.bronze import to_bronze
from postmart.operators.merge import fold_runs
from postmart.schemas import POST_FACT_COLUMNS, POST_FACT_SCHEMA, empty_frame
from postmart.sources.tables import read_or_empty, write_new

RUN_LOG = "_runs"
LOG_SCHEMA = "fetched_at timestamp, path string"
WITHDRAWN_LOG = "_withdrawn"
WITHDRAWN_SCHEMA = "fetched_at timestamp"
#: Runs that are written together: what a stopped job has to do again at most.
RUNS_PER_JOB = 64
ROW_SCHEMA = T.StructType([*POST_FACT_SCHEMA.fields, T.StructField("fetched_at", T.TimestampType())])


def run_batches(fetched: DataFrame, tag: str = filters.DEFAULT_TAG) -> DataFrame:
    """Curated post rows of every run (filtered, typed, projected), exact repeats once per run."""
    bronze, _ = to_bronze(filters.search_batch(fetched, tag), keep=("fetched_at",))
    return dimensions.post_fact_rows(bronze, keep=("fetched_at",))


def completed_runs(spark: SparkSession, state_root: str) -> DataFrame:
    """The run log (fetched_at, path of the run's rows); empty before the first run."""
    return read_or_empty(spark, f"{state_root}/{RUN_LOG}", T.StructType.fromDDL(LOG_SCHEMA))


def without_withdrawn(rows: DataFrame, state_root: str) -> DataFrame:
    """Rows of the runs that were not withdrawn from the state under ``state_root``."""
    withdrawn = read_or_empty(rows.sparkSession, f"{state_root}/{WITHDRAWN_LOG}", T.StructType.fromDDL(WITHDRAWN_SCHEMA))
    # At most one value per search run.
    return rows.join(F.broadcast(withdrawn), "fetched_at", "left_anti").select(rows.columns)


def load_runs(spark: SparkSession, fetched: DataFrame, state_root: str,
              max_runs: int | None = None, tag: str = filters.DEFAULT_TAG) -> DataFrame:
    """Write the curated rows of all runs that the log under ``state_root`` lacks; return those of all logged runs."""
    # One value per search run: the lists of runs are small and ordered on the driver.
    log = {r["fetched_at"]: r["path"] for r in completed_runs(spark, state_root).collect()}
    present = without_withdrawn(fetched.select("fetched_at").distinct(), state_root)
    runs = [r[0] for r in present.orderBy("fetched_at").collect() if r[0] not in log]
    runs = runs[:max_runs]
    for group in (runs[k:k + RUNS_PER_JOB] for k in range(0, len(runs), RUNS_PER_JOB)):
        rows = run_batches(fetched.where(F.col("fetched_at").isin(group)), tag)
        log |= dict.fromkeys(group, write_new(rows, f"{state_root}/runs/{uuid.uuid4().hex}"))
        logged = spark.createDataFrame([(run, log[run]) for run in group], LOG_SCHEMA)
        logged.coalesce(1).write.mode("append").parquet(f"{state_root}/{RUN_LOG}")
    if not log:
        return empty_frame(spark, ROW_SCHEMA)
    return without_withdrawn(spark.read.schema(ROW_SCHEMA).parquet(*set(log.values())), state_root)


def replay_runs(spark: SparkSession, fetched: DataFrame, start: DataFrame, state_root: str,
                max_runs: int | None = None, tag: str = filters.DEFAULT_TAG) -> DataFrame:
    """Fold every run of ``fetched`` into ``start``, resuming from the log under ``state_root``.

    ``max_runs`` stops early; calling again resumes.  Returns the post table
    after the last completed run.
    """
    runs = load_runs(spark, fetched, state_root, max_runs, tag)
    state = fold_runs(start.select(*POST_FACT_COLUMNS), runs, "id", "fetched_at")
    return spark.read.schema(POST_FACT_SCHEMA).parquet(write_new(state, f"{state_root}/state/{uuid.uuid4().hex}"))
