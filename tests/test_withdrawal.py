"""Withdrawing search runs against replaying the history without them (small posts are made up)."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import types as T

from postmart import jobs
from postmart.operators.merge import AmbiguousMergeError
from postmart.plans import daily, replay, withdrawal
from postmart.schemas import (AUTHOR_SCHEMA, CALENDAR_SCHEMA, CLIENT_SCHEMA, POST_FACT_COLUMNS, POST_FACT_SCHEMA, RAW_POST_SCHEMA,
                              empty_frame)
from postmart.session import new_output_root
from tests import brute
from tests.test_replay_landing import sequential_replay

DAY = dt.date(2026, 3, 20)


def differences(fetched, start, day):
    current = Counter(sequential_replay(fetched, start))
    corrected = Counter(sequential_replay([r for r in fetched if r["fetched_at"].date() != day], start))
    return Counter({("taken_out", *row): n for row, n in (current - corrected).items()}) + Counter(
        {("put_back", *row): n for row, n in (corrected - current).items()}), corrected


def test_withdrawal_equals_replay_without_the_run(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    fetched = brute.rows(f"{root}/fetched_posts.parquet")
    start = [tuple(r[c] for c in POST_FACT_COLUMNS) for r in brute.rows(f"{root}/post_facts.parquet")]
    want, corrected = differences(fetched, start, DAY)
    state_root = new_output_root(spark, "withdrawal-test")
    got = jobs.search_run_withdrawal(spark, root, DAY, state_root)
    assert got.columns == ["change", *POST_FACT_COLUMNS]
    assert want and Counter(map(tuple, got.collect())) == want
    assert Counter(map(tuple, spark.table("postmart_gold.fat_tweets").collect())) == corrected
    assert Counter(map(tuple, jobs.run_history_replay(spark, root, state_root).collect())) == corrected


def fetched_rows(spark, rows):
    """Fetched posts from rows of (day of March, id, first word, display name of ana)."""
    def row(day, key, text, name):
        user = {"screen_name": "ana", "name": name}
        post = {"id": key, "text": f"{text} #covid19", "created_at": "Sun Mar 01 10:00:00 +0000 2026", "source": '<a href="u">app</a>', "user": user}
        return (*(post.get(c) for c in RAW_POST_SCHEMA.names), dt.datetime(2026, 3, day, 12, tzinfo=dt.timezone.utc))

    return spark.createDataFrame([row(*r) for r in rows], T.StructType([*RAW_POST_SCHEMA.fields, T.StructField("fetched_at", T.TimestampType())]))


ROWS = [(19, "1", "first", "Ana"), (19, None, "unkeyed", "Ana"), (20, "1", "bad", "Wrong"), (20, "2", "only", "Wrong"),
        (20, None, "unkeyed", "Wrong"), (21, "3", "later", None)]


@pytest.fixture
def withdraw(spark):
    start = daily.Curated(*(empty_frame(spark, s) for s in (POST_FACT_SCHEMA, CALENDAR_SCHEMA, AUTHOR_SCHEMA, CLIENT_SCHEMA)))
    state_root = new_output_root(spark, "withdrawal-test")

    def run(rows, day=DAY):
        found = withdrawal.withdraw_runs(spark, fetched_rows(spark, rows), start, day, state_root)
        return Counter((r["change"], r["id"], r["text"].split()[0]) for r in found.collect())

    run.state_root = state_root
    return run


def test_values_go_back_to_earlier_runs(spark, withdraw):
    assert withdraw(ROWS[:5]) == Counter([("taken_out", "1", "bad"), ("put_back", "1", "first"), ("taken_out", "2", "only"), ("taken_out", None, "unkeyed")])
    assert [tuple(r) for r in spark.table("postmart_gold.dim_screen").collect()] == [("ana", "Ana")]
    # The run stays away when later runs are loaded, and can't be withdrawn twice.
    assert replay.load_runs(spark, fetched_rows(spark, ROWS), withdraw.state_root).select("text").distinct().count() == 3
    assert not withdraw(ROWS)


def test_date_without_a_run_changes_nothing(withdraw):
    assert not withdraw(ROWS[:0])
    assert not withdraw(ROWS, dt.date(2026, 3, 1))


def test_ambiguous_run_fails_and_is_not_marked(spark, withdraw):
    with pytest.raises(AmbiguousMergeError):
        withdraw([*ROWS, (20, "1", "two", "Wrong")])
    assert replay.without_withdrawn(fetched_rows(spark, ROWS), withdraw.state_root).count() == len(ROWS)
