"""Fixed schemas of the raw, bronze, curated (silver) and report tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()

USER_SCHEMA = T.StructType([
    T.StructField("id", S), T.StructField("id_str", S), T.StructField("name", S),
    T.StructField("screen_name", S), T.StructField("location", S),
    T.StructField("description", S), T.StructField("url", S),
    T.StructField("followers_count", I), T.StructField("friends_count", I),
    T.StructField("created_at", S),
])

# The 21 fields kept from each search result, in their stored order.
RAW_POST_SCHEMA = T.StructType([
    T.StructField("created_at", S), T.StructField("id", S), T.StructField("id_str", S),
    T.StructField("text", S), T.StructField("metadata", S), T.StructField("source", S),
    T.StructField("in_reply_to_status_id", S), T.StructField("in_reply_to_status_id_str", S),
    T.StructField("in_reply_to_user_id", S), T.StructField("in_reply_to_user_id_str", S),
    T.StructField("in_reply_to_screen_name", S), T.StructField("user", USER_SCHEMA),
    T.StructField("geo", S), T.StructField("coordinates", S), T.StructField("place", S),
    T.StructField("contributors", S), T.StructField("is_quote_status", S),
    T.StructField("retweet_count", I), T.StructField("favorite_count", I),
    T.StructField("favorited", S), T.StructField("retweeted", S),
])
RAW_COLUMNS = [f.name for f in RAW_POST_SCHEMA.fields]

REPLY_ID_COLUMNS = ["in_reply_to_status_id", "in_reply_to_status_id_str",
                    "in_reply_to_user_id", "in_reply_to_user_id_str"]

# Author profile fields flattened into bronze as u_<field>, in bronze order.
BRONZE_USER_FIELDS = ["id", "id_str", "name", "screen_name", "location", "description",
                      "url", "followers_count", "friends_count"]

BRONZE_SCHEMA = T.StructType([
    T.StructField("created_at", T.DateType()), T.StructField("id", S), T.StructField("id_str", S),
    T.StructField("text", S), T.StructField("metadata", S), T.StructField("source", S),
    T.StructField("in_reply_to_status_id", S), T.StructField("in_reply_to_status_id_str", S),
    T.StructField("in_reply_to_user_id", S), T.StructField("in_reply_to_user_id_str", S),
    T.StructField("in_reply_to_screen_name", S), T.StructField("u_created_at", T.DateType()),
    T.StructField("u_id", S), T.StructField("u_id_str", S), T.StructField("u_name", S),
    T.StructField("u_screen_name", S), T.StructField("u_location", S),
    T.StructField("u_description", S), T.StructField("u_url", S),
    T.StructField("u_followers_count", I), T.StructField("u_friends_count", I),
    T.StructField("geo", S), T.StructField("coordinates", S), T.StructField("place", S),
    T.StructField("contributors", S), T.StructField("is_quote_status", S),
    T.StructField("retweet_count", I), T.StructField("favorite_count", I),
    T.StructField("favorited", S), T.StructField("retweeted", S),
])
BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]

POST_FACT_SCHEMA = T.StructType([
    T.StructField("id_periodo", S), T.StructField("id", S), T.StructField("text", S),
    T.StructField("source", S), T.StructField("screen_name", S), T.StructField("location", S),
    T.StructField("description", S), T.StructField("url", S),
    T.StructField("followers_count", I), T.StructField("friends_count", I),
    T.StructField("retweet_count", I), T.StructField("favorite_count", I),
])
POST_FACT_COLUMNS = [f.name for f in POST_FACT_SCHEMA.fields]

AUTHOR_SCHEMA = T.StructType([T.StructField("screen_name", S), T.StructField("name", S)])
CLIENT_SCHEMA = T.StructType([T.StructField("source", S), T.StructField("url", S)])
CALENDAR_SCHEMA = T.StructType([
    T.StructField("id_periodo", S), T.StructField("date", T.DateType()),
    T.StructField("year", I), T.StructField("month", I), T.StructField("day", I),
])

# Curated tables: name -> (schema, merge key).
CURATED_TABLES = {
    "post_facts": (POST_FACT_SCHEMA, "id"),
    "author_dim": (AUTHOR_SCHEMA, "screen_name"),
    "client_dim": (CLIENT_SCHEMA, "source"),
    "day_dim": (CALENDAR_SCHEMA, "id_periodo"),
}


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty DataFrame with the given schema."""
    return spark.createDataFrame([], schema)
