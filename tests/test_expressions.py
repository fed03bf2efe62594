import datetime as dt

import pytest

from postmart.functions.anchors import anchor_label, anchor_url
from postmart.functions.dates import register_to_datetime, utc_date
from postmart.functions.text import has_hashtag, hashtags, is_repost, mentions, repost_origin, shingles, words

DATES = [
    ("Tue Aug 23 22:30:00 -0300 2022", dt.date(2022, 8, 24)),
    ("Sat Jan 01 01:00:00 +0530 2022", dt.date(2021, 12, 31)),
    ("Tue, 23 Aug 2022 22:30:00 -0300", dt.date(2022, 8, 24)),
    ("  Thu Feb 29 23:59:59 +0000 2024\n", dt.date(2024, 2, 29)),
    ("Mon Aug 23 10:00:00 +0000 2022", dt.date(2022, 8, 23)),
    ("Tue Mar 10 22:30:00 -0300 2026", dt.date(2026, 3, 11)),
    ("Wed Mar 11 01:00:00 +0530 2026", dt.date(2026, 3, 10)),
    ("Wed Feb 30 10:00:00 +0000 2022", None),
    ("2026-03-11T17:20:47Z", None),
    ("junk", None),
    ("", None),
    (None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Asia/Tokyo"])
def test_utc_date_ignores_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame(DATES, "s string, want date")
        got = df.select(utc_date("s").alias("d"), "want").collect()
        assert [r.d for r in got] == [r.want for r in got]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_sql_function_matches_column_expression(spark):
    register_to_datetime(spark)
    spark.createDataFrame(DATES, "s string, want date").createOrReplaceTempView("dates_probe")
    got = spark.sql("SELECT to_datetime(s) AS d, want FROM dates_probe").collect()
    assert [r.d for r in got] == [r.want for r in got]


ANCHORS = [
    ('<a href="https://a.example" rel="nofollow">Web App</a>', "Web App", "https://a.example"),
    ('<a href="https://barrel.example" rel="nofollow">Barrel</a>', "Barrel", "https://barrel.example"),
    ('<a href="https://a.example">Plain</a>', "Plain", "https://a.example"),
    ('<a href="https://t.example" rel="nofollow">Tom &amp; Co</a>', "Tom &amp; Co", "https://t.example"),
    ("web", "", ""),
    ("", "", ""),
    (None, None, None),
]


def test_anchor_parts(spark):
    df = spark.createDataFrame(ANCHORS, "s string, label string, url string")
    got = df.select(anchor_label("s").alias("l"), anchor_url("s").alias("u"), "label", "url").collect()
    assert [(r.l, r.u) for r in got] == [(r.label, r.url) for r in got]


TAGS = [
    ("x #covid19 y", True), ("#COVID19!", True), ("(#covid19)", True), ("#Covid19", True),
    ("#covid19br", False), ("#covid19_sp", False), ("a#covid19", False), ("é#covid19", False),
    ("#covid19é", False), ("", False), (None, False),
]


def test_hashtag_match(spark):
    df = spark.createDataFrame(TAGS, "t string, want boolean")
    got = df.select(has_hashtag("t", "covid19").alias("m"), has_hashtag("t", "COVID19").alias("m2"),
                    "want").collect()
    assert [r.m for r in got] == [r.want for r in got]
    assert [r.m2 for r in got] == [r.want for r in got]


def test_repost_and_origin(spark):
    df = spark.createDataFrame([("RT @ana: hi",), (" RT @ana: hi",), ("rt @ana: x",), (None,), ("RT @bo",)], "t string")
    got = df.select(is_repost("t").alias("r"), repost_origin("t").alias("o")).collect()
    assert [r.r for r in got] == [True, False, False, False, True]
    assert got[0].o == "ana" and got[4].o == "bo"


def test_hashtags_and_mentions(spark):
    df = spark.createDataFrame([("RT @Ana: hi @Bo and @bo #Tag #tag a#no #Ção2 @x_y", )], "t string")
    r = df.select(hashtags("t").alias("h"), mentions("t").alias("m")).first()
    assert sorted(r.h) == sorted(["ção2", "tag"])
    assert sorted(r.m) == ["bo", "x_y"]


def test_shingles(spark):
    df = spark.createDataFrame([("A b  c\nd",), ("one two",), ("   ",)], "t string")
    got = [sorted(r.s) for r in df.select(words("t").alias("w")).select(shingles("w").alias("s")).collect()]
    assert got == [["a b c", "b c d"], ["one two"], [""]]
