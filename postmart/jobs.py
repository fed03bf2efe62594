"""Batch jobs over a folder of input tables.

Each job takes a session and the folder holding the input Parquet tables
(``<root>/<table>.parquet``) and returns a DataFrame.  Jobs that write tables
write under a fresh folder below the session's shared folder and return the
rows they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmart.functions.dates import duckdb_utc_date, register_to_datetime, utc_date
from postmart.operators import (activity, dimensions, erasure, filters, graphs, heavy, maintenance, models, reports,
                                similarity, sketches, spread, text_stats, versions)
from postmart.operators.merge import change_counts, upsert
from postmart.plans import (backfill, by_day, by_id, catchup, daily, reconciled, replay, report_history, upkeep,
                            withdrawal)
from postmart.schemas import (AUTHOR_SCHEMA, CALENDAR_SCHEMA, CLIENT_SCHEMA, CURATED_TABLES,
                              POST_FACT_SCHEMA, RAW_COLUMNS, empty_frame)
from postmart.session import new_output_root
from postmart.sources import run_store
from postmart.sources.landing import key_types, write_typed_landing
from postmart.sources.tables import ensure_database, file_inventory, read_table, register_views, table_versions, write_new

CURATED = list(CURATED_TABLES)
# Handles whose data the erasure job removes when the caller names none.
DEFAULT_ERASED = ("cronica_sanitaria_bot",)
# UTC date whose search runs are taken back when the caller gives none.
DEFAULT_WITHDRAWN = dt.date(2026, 3, 20)
# Instant the expired-file report measures from when the caller gives none.
DEFAULT_AS_OF = dt.datetime(2026, 4, 8, tzinfo=dt.timezone.utc)


def fetched_posts(spark: SparkSession, root: str) -> DataFrame:
    """The fetch history: one row per post per search run."""
    return read_table(spark, root, "fetched_posts")


def post_facts(spark: SparkSession, root: str) -> DataFrame:
    """The stored curated post table."""
    return read_table(spark, root, "post_facts", POST_FACT_SCHEMA)


def day_dim(spark: SparkSession, root: str) -> DataFrame:
    """The stored calendar."""
    return read_table(spark, root, "day_dim", CALENDAR_SCHEMA)


def author_dim(spark: SparkSession, root: str) -> DataFrame:
    """The stored author table."""
    return read_table(spark, root, "author_dim", AUTHOR_SCHEMA)


def client_dim(spark: SparkSession, root: str) -> DataFrame:
    """The stored client-app table."""
    return read_table(spark, root, "client_dim", CLIENT_SCHEMA)


# Star-schema reports over the curated tables.

def posts_by_client(spark: SparkSession, root: str) -> DataFrame:
    """Stored posts per client label."""
    return reports.posts_by_client(post_facts(spark, root))


def totals_by_author(spark: SparkSession, root: str) -> DataFrame:
    """Sums of follower, friend, repost and like counts per handle over stored posts."""
    return reports.totals_by_author(post_facts(spark, root))


def daily_posts_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Stored posts per creation day and display name."""
    return reports.daily_posts_by_name(post_facts(spark, root), day_dim(spark, root), author_dim(spark, root))


def posts_with_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Stored posts with their calendar attributes."""
    return reports.posts_with_calendar(post_facts(spark, root), day_dim(spark, root))


def posts_with_author(spark: SparkSession, root: str) -> DataFrame:
    """Stored posts with their author's display name."""
    return reports.posts_with_author(post_facts(spark, root), author_dim(spark, root))


def posts_with_busy_authors(spark: SparkSession, root: str) -> DataFrame:
    """As posts_with_author, for tables in which a few handles wrote a large part of all posts."""
    authors = author_dim(spark, root).select("screen_name", "name")
    return heavy.spread_join(post_facts(spark, root), authors, "screen_name").select(*POST_FACT_SCHEMA.names, "name")


def calendar_by_day(spark: SparkSession, root: str) -> DataFrame:
    """The stored calendar ordered by day of month."""
    return reports.calendar_by_day(day_dim(spark, root))


def calendar_by_date(spark: SparkSession, root: str) -> DataFrame:
    """The stored calendar in date order."""
    return reports.calendar_by_date(day_dim(spark, root))


def orphan_facts_report(spark: SparkSession, root: str) -> DataFrame:
    """Stored posts that the star-schema joins would drop."""
    return reports.orphan_facts(post_facts(spark, root), day_dim(spark, root), author_dim(spark, root))


def duplicate_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Keys held by several rows in the four curated tables."""
    return reports.duplicate_key_audit({
        "post_facts": (post_facts(spark, root), "id"),
        "author_dim": (author_dim(spark, root), "screen_name"),
        "client_dim": (client_dim(spark, root), "source"),
        "day_dim": (day_dim(spark, root), "id_periodo"),
    })


# Fetch history.

def latest_post_versions(spark: SparkSession, root: str) -> DataFrame:
    """One current version per post, with how many runs returned it."""
    return versions.latest_post_versions(fetched_posts(spark, root))


def post_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Counters and author profile of every post at every run."""
    return versions.post_snapshots(fetched_posts(spark, root))


def engagement_growth(spark: SparkSession, root: str) -> DataFrame:
    """Counter changes between the first and last run of re-fetched posts."""
    return versions.engagement_growth(fetched_posts(spark, root))


def follower_latest(spark: SparkSession, root: str) -> DataFrame:
    """Latest observed follower and friend counts per handle."""
    return versions.follower_latest(fetched_posts(spark, root))


def author_name_history(spark: SparkSession, root: str) -> DataFrame:
    """Display-name versions per handle with validity intervals."""
    return versions.author_name_history(fetched_posts(spark, root))


def author_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (handle, display name) pairs over the fetch history."""
    return dimensions.author_pairs(fetched_posts(spark, root))


def client_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (client label, link) pairs over the fetch history."""
    return dimensions.client_pairs(fetched_posts(spark, root))


def client_anchor_parts(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct client anchor split into label and link."""
    return dimensions.client_anchor_parts(fetched_posts(spark, root))


def calendar_from_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Calendar rows for every observed UTC creation day."""
    return dimensions.calendar_from_fetches(fetched_posts(spark, root))


def utc_creation_dates(spark: SparkSession, root: str) -> DataFrame:
    """UTC creation dates of each post and its author."""
    fp = fetched_posts(spark, root)
    return fp.select("id", "fetched_at", utc_date("created_at").alias("created_date"),
                     utc_date(F.col("user.created_at")).alias("user_created_date"))


UTC_CREATION_DATES_SQL = (
    "SELECT id, fetched_at, " + duckdb_utc_date("created_at") + " AS created_date, "
    + duckdb_utc_date('"user".created_at') + " AS user_created_date FROM fetched_posts")

SQL_DATE_FUNCTION_SQL = (
    "SELECT id, fetched_at, " + duckdb_utc_date("created_at") + " AS created_date FROM fetched_posts")

CALENDAR_FROM_FETCHES_SQL = (
    "SELECT DISTINCT strftime(d, '%Y%m%d') AS id_periodo, d AS date, CAST(year(d) AS INTEGER) AS year, "
    "CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day "
    "FROM (SELECT " + duckdb_utc_date("created_at") + " AS d FROM fetched_posts) WHERE d IS NOT NULL")


def sql_date_function(spark: SparkSession, root: str) -> DataFrame:
    """The date conversion called as the SQL function ``to_datetime`` over the fetch history."""
    register_to_datetime(spark)
    register_views({"fetched_posts": fetched_posts(spark, root)})
    return spark.sql("SELECT id, fetched_at, to_datetime(created_at) AS created_date FROM fetched_posts")


def hashtag_match(spark: SparkSession, root: str, tag: str = filters.DEFAULT_TAG) -> DataFrame:
    """Fetched rows whose text carries the tag as a whole tag."""
    return filters.with_hashtag(fetched_posts(spark, root), tag).select("id", "fetched_at", "text")


def repost_exclusion(spark: SparkSession, root: str) -> DataFrame:
    """Fetched rows that are not reposts."""
    return filters.without_reposts(fetched_posts(spark, root)).select("id", "fetched_at", "text")


def latest_posts_cap(spark: SparkSession, root: str, n: int = filters.DEFAULT_CAP) -> DataFrame:
    """The newest ``n`` original tagged posts of the latest run."""
    run = filters.search_batch(filters.latest_run(fetched_posts(spark, root)))
    return filters.latest_posts(run, n).select(*RAW_COLUMNS, "fetched_at")


def late_arrivals_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Per run, how many posts were created days before it."""
    return activity.late_arrivals_by_run(fetched_posts(spark, root))


def fetch_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Data-quality counts per run, written as a report table and read back."""
    report = activity.fetch_quality_report(fetched_posts(spark, root))
    path = write_new(report, f"{new_output_root(spark, 'fetch_quality_report')}/report")
    return spark.read.parquet(path)


def hourly_post_volume(spark: SparkSession, root: str) -> DataFrame:
    """Posts and authors per UTC creation hour."""
    return activity.hourly_post_volume(fetched_posts(spark, root))


def top_authors_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Ten most active handles per creation day."""
    return activity.top_authors_per_day(fetched_posts(spark, root))


def client_share_daily(spark: SparkSession, root: str) -> DataFrame:
    """Client apps' shares of posts per creation day."""
    return activity.client_share_daily(fetched_posts(spark, root))


def language_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Posts per creation day and declared language."""
    return activity.language_daily_counts(fetched_posts(spark, root))


def author_activity_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Activity sessions per handle, split at quiet gaps over thirty minutes."""
    return activity.author_activity_sessions(fetched_posts(spark, root))


def hashtag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Posts per hashtag over the fetch history."""
    return text_stats.hashtag_counts(fetched_posts(spark, root))


def hashtag_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Posts per pair of co-occurring hashtags."""
    return text_stats.hashtag_pairs(fetched_posts(spark, root))


def mention_edges(spark: SparkSession, root: str) -> DataFrame:
    """Weighted author-to-mentioned-handle edges."""
    return text_stats.mention_edges(fetched_posts(spark, root))


def reply_edges(spark: SparkSession, root: str) -> DataFrame:
    """Weighted author-to-replied-handle edges."""
    return text_stats.reply_edges(fetched_posts(spark, root))


def repost_origins(spark: SparkSession, root: str) -> DataFrame:
    """How often and by how many handles each handle is reposted."""
    return text_stats.repost_origins(fetched_posts(spark, root))


def repost_spread(spark: SparkSession, root: str) -> DataFrame:
    """Reposts, reposting authors and last repost of each post that others repeated."""
    return spread.repost_spread(fetched_posts(spark, root))


def copy_text_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Identical (normalised) texts posted by several handles."""
    return text_stats.copy_text_clusters(fetched_posts(spark, root))


# Loading, curating and publishing.

def _curated_paths(root: str) -> dict[str, str]:
    return {name: f"{root.rstrip('/')}/{name}.parquet" for name in CURATED}


def landing_typed_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Raw landing JSON lines typed into the 21 search fields; invalid lines quarantined."""
    out = new_output_root(spark, "landing_typed_ingest")
    write_typed_landing(read_table(spark, root, "landing_lines"), f"{out}/typed", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/typed")


def bronze_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The bronze table replaced by the latest run's original tagged posts."""
    out = new_output_root(spark, "bronze_refresh")
    return daily.refresh_bronze(spark, fetched_posts(spark, root), out, daily.Databases())


def bronze_refresh_by_run(spark: SparkSession, root: str) -> DataFrame:
    """The bronze table as in bronze_refresh, from a fetch history stored by run: only the latest run's files are read."""
    out = new_output_root(spark, "bronze_refresh_by_run")
    run_store.add_runs(fetched_posts(spark, root), f"{out}/history")
    return daily.refresh_bronze(spark, run_store.newest_run(spark, f"{out}/history"), out, daily.Databases())


def bronze_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows of every run, partitioned by run."""
    out = new_output_root(spark, "bronze_backfill")
    return backfill.backfill_bronze(spark, fetched_posts(spark, root), out)


def _silver_upsert(spark: SparkSession, root: str, name: str, target: DataFrame, rows, key: str) -> DataFrame:
    bronze, _ = daily.bronze_batch(fetched_posts(spark, root))
    out = new_output_root(spark, name)
    return spark.read.parquet(write_new(upsert(target, rows(bronze), key), f"{out}/next"))


def silver_clients_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The client table after folding in the latest batch's client apps."""
    return _silver_upsert(spark, root, "silver_clients_upsert", client_dim(spark, root),
                          dimensions.client_rows, "source")


def silver_calendar_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The calendar after folding in the latest batch's creation days."""
    return _silver_upsert(spark, root, "silver_calendar_upsert", day_dim(spark, root),
                          dimensions.calendar_rows, "id_periodo")


def silver_authors_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The author table after folding in the latest batch's authors."""
    return _silver_upsert(spark, root, "silver_authors_upsert", author_dim(spark, root),
                          dimensions.author_rows, "screen_name")


def silver_posts_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The post table after folding in the latest batch's posts."""
    return _silver_upsert(spark, root, "silver_posts_upsert", post_facts(spark, root),
                          dimensions.post_fact_rows, "id")


def posts_upsert_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Rows per day before and after the latest batch, in a post table that keeps the files of unchanged days."""
    out, dbs = new_output_root(spark, "posts_upsert_by_day"), daily.Databases()
    bronze, _ = daily.bronze_batch(fetched_posts(spark, root))
    stored = by_day.store_by_day(post_facts(spark, root), out)
    listed, report = by_day.upsert_days(spark, stored, dimensions.post_fact_rows(bronze), out)
    by_day.publish_days(spark, listed, dbs.silver, f"{out}/{dbs.silver}.db")
    return report


def posts_upsert_by_id(spark: SparkSession, root: str) -> DataFrame:
    """The post table after the latest batch, kept in buckets by id so that only the batch is shuffled."""
    out, dbs = new_output_root(spark, "posts_upsert_by_id"), daily.Databases()
    ensure_database(spark, dbs.silver, f"{out}/{dbs.silver}.db")
    bronze, _ = daily.bronze_batch(fetched_posts(spark, root))
    by_id.store_by_id(post_facts(spark, root), dbs.silver, out)
    return by_id.upsert_by_id(spark, dimensions.post_fact_rows(bronze), dbs.silver, out)


def upsert_change_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows the latest batch would keep, update and insert in the post table."""
    bronze, _ = daily.bronze_batch(fetched_posts(spark, root))
    return change_counts(post_facts(spark, root), dimensions.post_fact_rows(bronze), "id")


def gold_star_publish(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot copies of the curated tables published as the star schema."""
    out = new_output_root(spark, "gold_star_publish")
    state = daily.read_curated(spark, _curated_paths(root))
    return daily.publish_star(spark, state, out, daily.Databases())


def gold_reports_publish(spark: SparkSession, root: str) -> DataFrame:
    """The three reports recomputed over the star schema, published and read back."""
    out = new_output_root(spark, "gold_reports_publish")
    dbs = daily.Databases()
    return daily.publish_reports(spark, _curated_paths(root), out, dbs)


def report_changes_by_run(spark: SparkSession, root: str) -> DataFrame:
    """What each search run changed in the daily report, while all three reports are brought up to date."""
    out = new_output_root(spark, "report_changes_by_run")
    return report_history.update_reports(spark, fetched_posts(spark, root), daily.read_curated(spark, _curated_paths(root)), out)


def first_run_setup(spark: SparkSession, root: str) -> DataFrame:
    """Stored tables made ready before the first load: one row per table and column, with the table's rows."""
    out, dbs = new_output_root(spark, "first_run_setup"), daily.Databases()
    ready = daily.set_up_tables(spark, _curated_paths(root), out, dbs)
    names = {"bronze": "tweets_recentes", **daily.SILVER_TABLES}
    rows = []
    for name, path in ready.items():
        table = spark.read.parquet(path)
        count = table.count()
        rows += [(names[name], k, column, kind, count) for k, (column, kind) in enumerate(table.dtypes, 1)]
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, column_type string, row_count bigint")


def daily_batch_run(spark: SparkSession, root: str) -> DataFrame:
    """One daily cycle over the latest run; returns the new daily report."""
    out = new_output_root(spark, "daily_batch_run")
    report, _ = daily.run_daily_batch(spark, fetched_posts(spark, root), _curated_paths(root), out)
    return report


def daily_maintenance_run(spark: SparkSession, root: str) -> DataFrame:
    """One daily cycle with compaction: rows of each stored table, and its files past retention."""
    out = new_output_root(spark, "daily_maintenance_run")
    folders, files = upkeep.run_with_upkeep(spark, fetched_posts(spark, root), _curated_paths(root), read_table(spark, root, "data_files"), out)
    counts = [(upkeep.INVENTORY_NAMES[name], spark.read.parquet(path).count()) for name, path in folders.items()]
    expired = maintenance.expired_files(files, DEFAULT_AS_OF).groupBy("table_name").agg(
        F.count("*").alias("expired_files"), F.sum("size_bytes").alias("expired_bytes"))
    return spark.createDataFrame(counts, "table_name string, row_count bigint").join(expired, "table_name", "left").fillna(
        0, ["expired_files", "expired_bytes"])


def load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """What became of each day's landed lines in a load that only takes effect if all of them are accounted for."""
    return reconciled.load_landed(spark, read_table(spark, root, "landing_lines"), new_output_root(spark, "load_reconciliation"))


def landing_catchup_run(spark: SparkSession, root: str) -> DataFrame:
    """The post table after folding all landed raw files into the curated tables, day by day."""
    out = new_output_root(spark, "landing_catchup_run")
    paths = catchup.catch_up(spark, read_table(spark, root, "landing_lines"), _curated_paths(root), out)
    return spark.read.schema(POST_FACT_SCHEMA).parquet(paths["post_facts"])


def landing_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Keys and value types of the raw search results, per day."""
    return key_types(read_table(spark, root, "landing_lines"))


def author_erasure(spark: SparkSession, root: str, handles: tuple[str, ...] = DEFAULT_ERASED) -> DataFrame:
    """All tables written again without the data of ``handles``: rows before, erased and after per table."""
    out = new_output_root(spark, "author_erasure")
    tables = {name: read_table(spark, root, name) for name in ("fetched_posts", "landing_lines", "post_facts", "author_dim")}
    counts = []
    for name, kept in erasure.without_authors(tables, handles).items():
        before, after = tables[name].count(), spark.read.parquet(write_new(kept, f"{out}/{name}")).count()
        counts.append((name, before, before - after, after))
    return spark.createDataFrame(counts, "table_name string, rows_before bigint, rows_erased bigint, rows_after bigint")


def run_history_replay(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """The post table after folding every run, oldest first, into the stored one.

    Given the ``state_root`` of a stopped job, it continues after that job's last completed run.
    """
    out = state_root or new_output_root(spark, "run_history_replay")
    return replay.replay_runs(spark, fetched_posts(spark, root), post_facts(spark, root), out)


def search_run_withdrawal(spark: SparkSession, root: str, run_date: dt.date = DEFAULT_WITHDRAWN,
                          state_root: str | None = None) -> DataFrame:
    """Post rows taken out or put back as the runs of ``run_date`` are withdrawn from all tables and reports.

    ``state_root`` as in run_history_replay.
    """
    out = state_root or new_output_root(spark, "search_run_withdrawal")
    return withdrawal.withdraw_runs(spark, fetched_posts(spark, root), daily.read_curated(spark, _curated_paths(root)), run_date, out)


def curated_rebuild(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """The post table rebuilt from nothing by replaying every run; ``state_root`` as in run_history_replay."""
    out = state_root or new_output_root(spark, "curated_rebuild")
    return replay.replay_runs(spark, fetched_posts(spark, root), empty_frame(spark, POST_FACT_SCHEMA), out)


def table_compaction(spark: SparkSession, root: str, n_files: int = 8) -> DataFrame:
    """The fetch history rewritten into at most ``n_files`` files at a new path."""
    out = new_output_root(spark, "table_compaction")
    fp = fetched_posts(spark, root)
    path = write_new(maintenance.compacted(fp, n_files, ["fetched_at", "id"]), f"{out}/fetched_posts")
    return spark.read.parquet(path)


def post_table_clustering(spark: SparkSession, root: str, n_files: int = 16) -> DataFrame:
    """How many files a lookup of each day and author reads, after the post table is laid out by both in ``n_files`` files."""
    columns = ("id_periodo", "screen_name")
    laid_out = maintenance.with_cells(post_facts(spark, root), columns, n_files).repartition("cell").sortWithinPartitions("cell", *columns)
    path = write_new(laid_out, f"{new_output_root(spark, 'post_table_clustering')}/post_facts", partition_by=["cell"])
    return maintenance.files_to_read(spark.read.schema(POST_FACT_SCHEMA).parquet(path), columns)


def superseded_files_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Rows per version of the star schema after two publishes, from an inventory of all its data files.

    The inventory is stored in the form that the expired-file report reads.
    """
    out = new_output_root(spark, "superseded_files_inventory")
    state = daily.read_curated(spark, _curated_paths(root))
    for _ in range(2):
        daily.publish_star(spark, state, out, daily.Databases(), f"{out}/versions")
    versions = table_versions(spark, f"{out}/versions")
    files = spark.read.parquet(write_new(file_inventory(versions), f"{out}/data_files"))
    rows = files.groupBy("table_name", "added_at").agg(F.sum("row_count").alias("row_count"))
    return versions.join(rows, ["table_name", "added_at"], "left").select(
        "table_name", "version", F.col("removed_at").isNull().alias("live"), F.coalesce("row_count", F.lit(0)).alias("row_count"))


def expired_files_report(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                         hours: int = maintenance.RETENTION_HOURS) -> DataFrame:
    """Data files no longer live for more than the retention period."""
    return maintenance.expired_files(read_table(spark, root, "data_files"), as_of, hours)


# Graphs, sketches and similarity.

def reply_threads(spark: SparkSession, root: str) -> DataFrame:
    """Thread root and depth of every post."""
    return graphs.reply_threads(fetched_posts(spark, root))


def reply_components(spark: SparkSession, root: str) -> DataFrame:
    """Handle communities connected by replies."""
    return graphs.reply_components(fetched_posts(spark, root))


def author_rank(spark: SparkSession, root: str) -> DataFrame:
    """Influence ranks of handles in the reply graph."""
    return graphs.author_rank(fetched_posts(spark, root))


def approx_daily_authors(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct authors per creation day."""
    return sketches.approx_daily_authors(fetched_posts(spark, root))


def approx_follower_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate follower-count percentiles per client app."""
    return sketches.approx_follower_quantiles(fetched_posts(spark, root))


def approx_top_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most used hashtags."""
    return sketches.approx_top_hashtags(fetched_posts(spark, root))


def near_duplicate_posts(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of posts with nearly the same wording."""
    return similarity.near_duplicate_posts(fetched_posts(spark, root))


# Learned and scored reports.

def language_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every post, learned from declared language codes."""
    return models.language_classifier(fetched_posts(spark, root))


def topic_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Topic of every post by wording, with each topic's top terms."""
    return models.topic_clusters(fetched_posts(spark, root))


def bot_account_scores(spark: SparkSession, root: str) -> DataFrame:
    """Automation scores of author handles."""
    return models.bot_account_scores(fetched_posts(spark, root))


def like_count_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Likes expected at each post's second fetch."""
    return models.like_count_forecast(fetched_posts(spark, root))


def daily_volume_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Daily tagged-post counts with the next day's forecast."""
    return models.daily_volume_forecast(fetched_posts(spark, root))


# Further history reports.

def author_profile_changes(spark: SparkSession, root: str) -> DataFrame:
    """Profile fields each handle changed between consecutive runs it appeared in."""
    return versions.author_profile_changes(fetched_posts(spark, root))


def client_share_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Client apps' shares of the posts returned by each search run."""
    return activity.client_share_by_run(fetched_posts(spark, root))


def hashtag_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    """Posts per hashtag and creation day with the change from the previous day."""
    return text_stats.hashtag_daily_trend(fetched_posts(spark, root))


def reply_latency(spark: SparkSession, root: str) -> DataFrame:
    """Time from each author's posts to their first reply."""
    return activity.reply_latency(fetched_posts(spark, root))


def missing_parent_posts(spark: SparkSession, root: str) -> DataFrame:
    """Posts that were replied to but never found."""
    return activity.missing_parent_posts(fetched_posts(spark, root), post_facts(spark, root))


def author_weekly_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many authors of each week's newcomers still post in later weeks."""
    return activity.author_weekly_retention(fetched_posts(spark, root))
