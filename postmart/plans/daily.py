"""The daily cycle: latest search run to bronze, curated upserts, star schema and reports.

State lives in Parquet folders.  A run reads the previous state, writes every
new table under a fresh output root and only then switches catalog tables to
the new folders, so a failed run leaves the last good state readable.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from postmart.operators import dimensions, filters, reports
from postmart.operators.bronze import to_bronze
from postmart.operators.merge import upsert
from postmart.schemas import (AUTHOR_SCHEMA, BRONZE_SCHEMA, CALENDAR_SCHEMA, CLIENT_SCHEMA, CURATED_TABLES,
                              POST_FACT_SCHEMA, empty_frame)
from postmart.sources.tables import (ensure_database, publish, read_fresh, read_or_empty, record_versions,
                                     register, table_folder, write_new, write_versions)

# Catalog names of the stored tables: bronze, curated (by curated table), and the star schema.
BRONZE_TABLE = "posts_recent"
SILVER_TABLES = {"client_dim": "source", "day_dim": "periodo", "author_dim": "screens", "post_facts": "tweets"}
STAR_TABLES = {"post_facts": "fat_tweets", "day_dim": "dim_periodo", "author_dim": "dim_screen",
               "client_dim": "dim_source"}


@dataclass
class Curated:
    """The four curated tables."""
    posts: DataFrame
    calendar: DataFrame
    authors: DataFrame
    clients: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {"post_facts": self.posts, "day_dim": self.calendar,
                "author_dim": self.authors, "client_dim": self.clients}


@dataclass
class Databases:
    """Catalog databases for the bronze, curated and reporting tables."""
    bronze: str = "postmart_bronze"
    silver: str = "postmart_silver"
    gold: str = "postmart_gold"


def read_curated(spark: SparkSession, paths: dict[str, str]) -> Curated:
    """Read the curated state; a missing table starts empty with its types."""
    return Curated(
        posts=read_or_empty(spark, paths["post_facts"], POST_FACT_SCHEMA),
        calendar=read_or_empty(spark, paths["day_dim"], CALENDAR_SCHEMA),
        authors=read_or_empty(spark, paths["author_dim"], AUTHOR_SCHEMA),
        clients=read_or_empty(spark, paths["client_dim"], CLIENT_SCHEMA))


def bronze_batch(fetched: DataFrame, tag: str = filters.DEFAULT_TAG) -> tuple[DataFrame, DataFrame]:
    """(bronze rows, quarantine) of the latest run's original posts with the tag."""
    return to_bronze(filters.search_batch(filters.latest_run(fetched), tag))


def refresh_bronze(spark: SparkSession, fetched: DataFrame, out_root: str, dbs: Databases,
                   tag: str = filters.DEFAULT_TAG) -> DataFrame:
    """Replace the bronze table with the latest run's batch; quarantine unparsable rows.

    Returns the new bronze rows, read back from their new folder.
    """
    run = filters.search_batch(filters.latest_run(fetched), tag).persist()
    try:
        bronze, bad = to_bronze(run)
        write_new(bad, f"{out_root}/quarantine/bronze")
        ensure_database(spark, dbs.bronze, f"{out_root}/{dbs.bronze}.db")
        return publish(spark, bronze, dbs.bronze, BRONZE_TABLE, f"{out_root}/bronze")
    finally:
        run.unpersist()


def next_curated(prior: Curated, bronze: DataFrame) -> Curated:
    """Fold one bronze batch into the curated tables (four keyed upserts)."""
    return Curated(
        clients=upsert(prior.clients, dimensions.client_rows(bronze), "source"),
        calendar=upsert(prior.calendar, dimensions.calendar_rows(bronze), "id_periodo"),
        authors=upsert(prior.authors, dimensions.author_rows(bronze), "screen_name"),
        posts=upsert(prior.posts, dimensions.post_fact_rows(bronze), "id"))


def publish_star(spark: SparkSession, state: Curated, out_root: str, dbs: Databases,
                 version_log: str | None = None) -> DataFrame:
    """Publish unchanged copies of the curated tables as the star schema.

    All copies are written before the first table is switched, so a failed
    write leaves every old copy in place.  The new folders are then added to the
    ``version_log``, if there is one.  Returns one row per table with the number
    of rows written.
    """
    paths = write_versions({STAR_TABLES[name]: df for name, df in state.as_dict().items()}, f"{out_root}/gold")
    switch_tables(spark, {dbs.gold: paths}, out_root)
    if version_log:
        record_versions(spark, paths, version_log)
    counts = [(name, read_fresh(spark, dbs.gold, name).count()) for name in paths]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def switch_tables(spark: SparkSession, tables: dict[str, dict[str, str]], out_root: str) -> None:
    """Point catalog tables (database -> table -> folder) at folders written before.

    If one of them cannot be switched, those switched before it go back to the
    folders they had, and new ones leave the catalog; then the error is raised.
    """
    before: dict[tuple[str, str], str | None] = {}
    try:
        for db, paths in tables.items():
            ensure_database(spark, db, f"{out_root}/{db}.db")
            for name, path in paths.items():
                before[db, name] = table_folder(spark, db, name)
                register(spark, db, name, path)
    except Exception:
        for (db, name), folder in before.items():
            if folder:
                register(spark, db, name, folder)
            else:  # the table's folder stays
                spark.sql(f"DROP TABLE IF EXISTS `{db}`.`{name}`")
        raise


def star_reports(state: Curated) -> dict[str, DataFrame]:
    """The three reports over the star schema, by table name."""
    return {
        "fat_source": reports.posts_by_client(state.posts),
        "fat_tweets_by_screen_name": reports.totals_by_author(state.posts),
        "fat_tweets_by_date": reports.daily_posts_by_name(state.posts, state.calendar, state.authors),
    }


def publish_reports(spark: SparkSession, state_paths: dict[str, str], out_root: str, dbs: Databases) -> DataFrame:
    """Recompute the three reports, publish them with the star schema they describe, and read them back fresh.

    The star schema shares the curated folders, which are never changed.
    Returns one row per report with its row count.
    """
    built = write_versions(star_reports(read_curated(spark, state_paths)), f"{out_root}/gold")
    switch_tables(spark, {dbs.gold: {STAR_TABLES[name]: path for name, path in state_paths.items()} | built}, out_root)
    counts = [(name, read_fresh(spark, dbs.gold, name).count()) for name in built]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def set_up_tables(spark: SparkSession, paths: dict[str, str], out_root: str, dbs: Databases) -> dict[str, str]:
    """Make the bronze and the four curated tables ready to query; return their folders.

    A table whose folder is missing (or not in ``paths``) is created empty with
    its types; existing ones stay as they are.  One that exists but cannot be
    read fails the job.
    """
    schemas = {"bronze": BRONZE_SCHEMA, **{name: schema for name, (schema, _) in CURATED_TABLES.items()}}
    ready = {}
    for name, schema in schemas.items():
        ready[name] = paths.get(name, f"{out_root}/missing/{name}")
        try:
            spark.read.parquet(ready[name]).schema
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            ready[name] = write_new(empty_frame(spark, schema), f"{out_root}/empty/{name}")
    curated = {SILVER_TABLES[name]: path for name, path in ready.items() if name != "bronze"}
    switch_tables(spark, {dbs.bronze: {BRONZE_TABLE: ready["bronze"]}, dbs.silver: curated}, out_root)
    return ready


def publish_state(spark: SparkSession, state: Curated, out_root: str, dbs: Databases,
                  bronze_path: str | None = None) -> dict[str, str]:
    """Write the curated tables and the reports, then switch the catalog to them; return the curated folders.

    The bronze table is switched at the same time if its new folder is given.
    """
    written = write_versions({SILVER_TABLES[name]: df for name, df in state.as_dict().items()}, f"{out_root}/silver")
    paths = {name: written[table] for name, table in SILVER_TABLES.items()}
    built = write_versions(star_reports(read_curated(spark, paths)), f"{out_root}/gold")
    star = {STAR_TABLES[name]: path for name, path in paths.items()}
    bronze = {dbs.bronze: {BRONZE_TABLE: bronze_path}} if bronze_path else {}
    switch_tables(spark, bronze | {dbs.silver: written, dbs.gold: star | built}, out_root)
    return paths


def run_daily_batch(spark: SparkSession, fetched: DataFrame, prior_paths: dict[str, str],
                    out_root: str, dbs: Databases | None = None,
                    tag: str = filters.DEFAULT_TAG) -> tuple[DataFrame, dict[str, str]]:
    """One daily cycle.  Returns (daily report, paths of the curated state to use next).

    The quarantine is written in any case.  An empty batch changes no existing
    table; missing ones are created empty.  Otherwise every new table is written
    first and the catalog is switched at the end, so a failed run leaves the
    last good state in place.
    """
    dbs = dbs or Databases()
    # The latest run is read once; bronze and the quarantine are both cut from it.
    run = filters.search_batch(filters.latest_run(fetched), tag).persist()
    try:
        bronze, bad = to_bronze(run)
        write_new(bad, f"{out_root}/quarantine/bronze")
        bronze_path = write_new(bronze, f"{out_root}/bronze/{BRONZE_TABLE}")
    finally:
        run.unpersist()
    bronze = spark.read.schema(BRONZE_SCHEMA).parquet(bronze_path)
    if bronze.isEmpty():
        folder = table_folder(spark, dbs.bronze, BRONZE_TABLE)
        ready = set_up_tables(spark, prior_paths | ({"bronze": folder} if folder else {}), out_root, dbs)
        paths = {name: ready[name] for name in prior_paths}
        return star_reports(read_curated(spark, paths))["fat_tweets_by_date"], paths
    state = next_curated(read_curated(spark, prior_paths), bronze)
    paths = publish_state(spark, state, out_root, dbs, bronze_path)
    return read_fresh(spark, dbs.gold, "fat_tweets_by_date"), paths
