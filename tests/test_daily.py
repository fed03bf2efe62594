"""The daily cycle on two hand-written search batches (posts and names are made up for the test)."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from postmart.plans import daily
from postmart.session import new_output_root

WEB = '<a href=\\"https://web.example\\" rel=\\"nofollow\\">Web</a>'
PHONE = '<a href=\\"https://m.example\\" rel=\\"nofollow\\">Phone</a>'
PHONE2 = '<a href=\\"https://m2.example\\" rel=\\"nofollow\\">Phone</a>'
USER = '"created_at":"Wed Jan 01 00:00:00 +0000 2020"'

BATCH1 = [
    '{"id":1562000000000000001,"created_at":"Tue Aug 23 10:00:00 +0000 2022","text":"one #covid19","source":"%s","in_reply_to_status_id":null,"retweet_count":1,"favorite_count":2,"user":{"screen_name":"ana","name":"Ana","followers_count":100,"friends_count":10,%s}}' % (WEB, USER),
    '{"id":1562000000000000002,"created_at":"Tue Aug 23 22:30:00 -0300 2022","text":"two #COVID19!","source":"%s","in_reply_to_status_id":"NaN","retweet_count":0,"favorite_count":1,"user":{"screen_name":"ana","name":"Ana","followers_count":100,"friends_count":10,%s}}' % (PHONE, USER),
    '{"id":1562000000000000003,"created_at":"Wed Aug 24 09:00:00 +0000 2022","text":"three #covid19","source":"%s","in_reply_to_status_id":1562000000000000001,"retweet_count":3,"favorite_count":0,"user":{"screen_name":"ana2","name":"Ana","followers_count":5,"friends_count":1,%s}}' % (WEB, USER),
    '{"id":1562000000000000004,"created_at":"Wed Aug 31 23:59:59 +0000 2022","text":"no source key #covid19","retweet_count":0,"favorite_count":0,"user":{"screen_name":"bo","name":"Bo","followers_count":null,"friends_count":7,%s}}' % USER,
    '{"id":1562000000000000005,"text":"RT @ana: one #covid19"}',
    '{"id":1562000000000000006,"text":"another tag #covid19br"}',
]
BATCH2 = [
    '{"id":1562000000000000001,"created_at":"Tue Aug 23 10:00:00 +0000 2022","text":"one #covid19","source":"%s","retweet_count":9,"favorite_count":null,"user":{"screen_name":"ana","name":"Ana","followers_count":110,"friends_count":10,%s}}' % (WEB, USER),
    '{"id":1562000000000000007,"created_at":"Thu Sep 01 00:00:00 +0000 2022","text":"seven #covid19","source":"%s","retweet_count":2,"favorite_count":2,"user":{"screen_name":"bo","name":"Bo B","followers_count":null,"friends_count":8,%s}}' % (PHONE2, USER),
]


def rows(df, *order):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_failed_publish_keeps_every_old_copy(spark):
    root, dbs = new_output_root(spark, "publish-fail"), daily.Databases("f_bronze", "f_silver", "f_gold")
    one = daily.Curated(*(spark.createDataFrame([(1,)], "x int") for _ in range(4)))
    daily.publish_star(spark, one, root, dbs)
    broken = spark.range(3).select(F.raise_error(F.lit("stop")).cast("int").alias("x"))
    with pytest.raises(Exception):
        daily.publish_star(spark, daily.Curated(spark.range(5), spark.range(5), broken, spark.range(5)), root, dbs)
    assert [spark.table(f"f_gold.{t}").count() for t in daily.STAR_TABLES.values()] == [1, 1, 1, 1]


def test_unreadable_table_is_not_replaced(spark, tmp_path):
    (tmp_path / "post_facts").mkdir()
    (tmp_path / "post_facts" / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception):
        daily.set_up_tables(spark, {"post_facts": str(tmp_path / "post_facts")}, new_output_root(spark, "setup"), daily.Databases())
