"""Bringing landed raw search files into the curated tables after an outage of the daily job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postmart.operators import dimensions, filters
from postmart.operators.bronze import to_bronze
from postmart.operators.merge import fold_runs
from postmart.plans.daily import Curated, Databases, publish_state, read_curated
from postmart.sources.landing import landing_day, write_typed_landing
from postmart.sources.tables import write_new


def catch_up(spark: SparkSession, lines: DataFrame, prior_paths: dict[str, str], out_root: str,
             dbs: Databases | None = None, tag: str = filters.DEFAULT_TAG) -> dict[str, str]:
    """Fold all runs of landed ``lines`` (file_name, line_no, value) into the curated tables.

    A run is the day in the file name, however many files it has; runs count in
    ascending order.  Each line is typed once, and every curated table is folded
    over all runs in one pass.  Invalid lines and rows without a readable
    creation date are quarantined.  The catalog is switched at the end, so a
    failed job leaves the last good state.  Returns the new curated folders.
    """
    write_typed_landing(lines, f"{out_root}/typed", f"{out_root}/quarantine/lines")
    typed = spark.read.parquet(f"{out_root}/typed").withColumn("run", landing_day("file_name"))
    good, bad = to_bronze(filters.search_batch(typed, tag), keep=("run",))
    write_new(bad, f"{out_root}/quarantine/bronze")
    bronze = spark.read.parquet(write_new(good, f"{out_root}/runs"))
    prior, run = read_curated(spark, prior_paths), ("run",)
    state = Curated(
        clients=fold_runs(prior.clients, dimensions.client_rows(bronze, run), "source", "run"),
        calendar=fold_runs(prior.calendar, dimensions.calendar_rows(bronze, run), "id_periodo", "run"),
        authors=fold_runs(prior.authors, dimensions.author_rows(bronze, run), "screen_name", "run"),
        posts=fold_runs(prior.posts, dimensions.post_fact_rows(bronze, run), "id", "run"))
    return publish_state(spark, state, out_root, dbs or Databases())
