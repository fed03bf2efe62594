"""The bucket rows from which similar posts are found."""

from pyspark.sql import functions as F

from postmart.operators.similarity import minhash_bands, set_key


def test_bucket_rows_hold_numbers_only(spark):
    sets = spark.createDataFrame([("a", ["x y z", "y z w"]), ("b", ["x y z", "y z w"]), ("c", ["q"])], "set_id string, sh array<string>")
    rows = minhash_bands(sets.select(set_key(), "set_id", "sh", F.size("sh").alias("n")), 4, 2)
    assert {kind for _, kind in rows.dtypes} <= {"int", "bigint"}
    buckets = {}
    for r in rows.collect():
        buckets.setdefault(r["set_key"], set()).add(r["bucket"])
    # Equal sets share all their buckets.
    assert sorted(map(len, buckets.values())) == [4, 4, 4] and len(set().union(*buckets.values())) == 8
