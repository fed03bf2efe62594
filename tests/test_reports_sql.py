"""Star-schema reports against their DuckDB reference SQL on the sample tables."""

import datetime as dt
from collections import Counter

import duckdb
import pytest

from postmart import jobs
from postmart.operators import activity, dimensions, filters, maintenance, reports, versions

CASES = {
    "posts_by_client": (jobs.posts_by_client, reports.POSTS_BY_CLIENT_SQL),
    "totals_by_author": (jobs.totals_by_author, reports.TOTALS_BY_AUTHOR_SQL),
    "daily_posts_by_name": (jobs.daily_posts_by_name, reports.DAILY_POSTS_BY_NAME_SQL),
    "posts_with_calendar": (jobs.posts_with_calendar, reports.POSTS_WITH_CALENDAR_SQL),
    "posts_with_author": (jobs.posts_with_author, reports.POSTS_WITH_AUTHOR_SQL),
    "calendar_by_day": (jobs.calendar_by_day, reports.CALENDAR_BY_DAY_SQL),
    "calendar_by_date": (jobs.calendar_by_date, reports.CALENDAR_BY_DATE_SQL),
    "orphan_facts_report": (jobs.orphan_facts_report, reports.ORPHAN_FACTS_SQL),
    "duplicate_key_audit": (jobs.duplicate_key_audit, reports.DUPLICATE_KEY_AUDIT_SQL),
    "expired_files_report": (jobs.expired_files_report, maintenance.EXPIRED_FILES_SQL),
    "hashtag_match": (jobs.hashtag_match, filters.HASHTAG_MATCH_SQL),
    "repost_exclusion": (jobs.repost_exclusion, filters.REPOST_EXCLUSION_SQL),
    "author_pairs": (jobs.author_pairs, dimensions.AUTHOR_PAIRS_SQL),
    "client_anchor_parts": (jobs.client_anchor_parts, dimensions.CLIENT_ANCHOR_PARTS_SQL),
    "client_pairs": (jobs.client_pairs, dimensions.CLIENT_PAIRS_SQL),
    "follower_latest": (jobs.follower_latest, versions.FOLLOWER_LATEST_SQL),
    "utc_creation_dates": (jobs.utc_creation_dates, jobs.UTC_CREATION_DATES_SQL),
    "sql_date_function": (jobs.sql_date_function, jobs.SQL_DATE_FUNCTION_SQL),
    "calendar_from_fetches": (jobs.calendar_from_fetches, jobs.CALENDAR_FROM_FETCHES_SQL),
    "late_arrivals_by_run": (jobs.late_arrivals_by_run, activity.LATE_ARRIVALS_SQL),
    "fetch_quality_report": (jobs.fetch_quality_report, activity.FETCH_QUALITY_SQL),
}
TABLES = ["post_facts", "day_dim", "author_dim", "client_dim", "data_files", "fetched_posts"]


def duck(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con.execute(sql).fetchall()


def norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", list(CASES))
def test_matches_reference_sql(spark, data_dir, scale, name):
    job, sql = CASES[name]
    root = f"{data_dir}/{scale}"
    got = Counter(tuple(norm(v) for v in r) for r in job(spark, root).collect())
    want = Counter(tuple(norm(v) for v in r) for r in duck(root, sql))
    assert got == want


def test_calendar_orders(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    by_day = [r.day for r in jobs.calendar_by_day(spark, root).collect()]
    assert by_day == sorted(by_day)
    by_date = [r.date for r in jobs.calendar_by_date(spark, root).collect()]
    assert by_date == sorted(by_date)


def test_expired_files_boundary(spark):
    as_of = dt.datetime(2026, 4, 8, tzinfo=dt.timezone.utc)
    hour = dt.timedelta(hours=1)
    rows = [("a", "t", 1, 1, as_of - 200 * hour, as_of - 169 * hour),
            ("b", "t", 1, 1, as_of - 200 * hour, as_of - 168 * hour),
            ("c", "t", 1, 1, as_of - 200 * hour, as_of - 167 * hour),
            ("d", "t", None, 1, as_of - 200 * hour, as_of - 168 * hour - dt.timedelta(microseconds=1)),
            ("e", "t", 1, 1, as_of - 200 * hour, None),
            ("a", "t", 1, 1, as_of - 200 * hour, as_of - 169 * hour)]
    files = spark.createDataFrame(rows, "path string, table_name string, size_bytes bigint, "
                                        "row_count bigint, added_at timestamp, removed_at timestamp")
    got = {r.path: r.hours_expired for r in maintenance.expired_files(files, as_of).collect()}
    assert got == {"a": 169, "d": 168}
