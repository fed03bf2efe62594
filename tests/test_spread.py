"""Reposts linked to their originals, against all pairs in plain Python (short posts are made up for the test)."""

import re
from collections import defaultdict

import pytest

from postmart import jobs
from postmart.operators.spread import repost_spread
from tests import brute


def linked(posts):
    """(id, created_at, screen_name, text) rows to the expected result."""
    by_author, found = defaultdict(list), defaultdict(list)
    for post in posts:
        by_author[post[2]].append(post)
    for number, when, name, text in posts:
        repost = re.fullmatch(r"(?s)RT @([^:]+): (.*)", text or "")
        quoted = repost and repost[2].removesuffix("…")
        if quoted:
            before = [int(p[0]) for p in by_author[repost[1]] if int(p[0]) < int(number) and (p[3] or "").startswith(quoted)]
            if before:
                found[str(max(before)), repost[1]].append((name, brute.utc_date(when)))
    return {(*key, len(rows), len({n for n, _ in rows} - {None}), max((d for _, d in rows if d), default=None)) for key, rows in found.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_spread_of_stored_posts(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    latest = brute.latest(brute.rows(f"{root}/fetched_posts.parquet"), ["created_at", "text", "user.screen_name"])
    posts = [(i, r["created_at"], (r["user"] or {}).get("screen_name"), r["text"]) for i, (r, _) in latest.items()]
    got = jobs.repost_spread(spark, root).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == linked(posts)


def test_choice_of_the_original(spark):
    when = "Tue Aug 23 10:00:00 +0000 2022"
    texts = [(9, "ana", "hello all"), (10, "ana", "hello world"), (11, "bo", "RT @ana: hello…"), (12, None, "RT @ana: hello w"),
             (13, "ana", "hello later"), (14, "ana", "RT @ana: hello later"), (15, "cy", "RT @ana: RT @ana: hello"), (16, "cy", "RT @ana: …"),
             (17, "cy", "RT @Ana: hello"), (100, "di", "RT @ana: hello a\nb"), (101, "ana", "RT @ana: RT @ana: RT"), (102, "di", "RT @bo: RT @ana: hello……")]
    posts = [(str(i), when, name, text) for i, name, text in texts]
    rows = [(i, when, text, (name,), 0, 0) for i, when, name, text in posts]
    fetched = spark.createDataFrame(rows, "id string, created_at string, text string, user struct<screen_name:string>, retweet_count int, favorite_count int")
    fetched = fetched.selectExpr("*", "timestamp'2022-09-01' AS fetched_at")
    got = {tuple(r) for r in repost_spread(fetched).collect()}
    assert got == linked(posts) and {r[0] for r in got} == {"10", "13", "14", "11"}
