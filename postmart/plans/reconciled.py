"""Loading landed search lines with a full account of them: each line is loaded, quarantined or filtered, exactly once.

The lines are counted while they are read, and the rows while they are written.
Only if all counts agree does the bronze table move to the new rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from postmart.functions.dates import utc_date
from postmart.functions.text import has_hashtag, is_repost
from postmart.operators import filters
from postmart.operators.bronze import UNPARSED_CREATED_AT, bronze_projection
from postmart.plans.daily import BRONZE_TABLE, Databases, switch_tables
from postmart.sources.landing import classify_lines, landing_day
from postmart.sources.tables import write_new

# What can become of a line; the first kind that applies counts.
KINDS = ("invalid", "reposts", "untagged", "undated", "loaded")


class UnbalancedLoadError(RuntimeError):
    """The rows written are not those that the landed lines should give."""


def with_kind(classified: DataFrame, tag: str = filters.DEFAULT_TAG) -> DataFrame:
    """Add ``kind``, one of ``KINDS``, to typed lines."""
    return classified.withColumn("kind", F.when(F.col("reason").isNotNull(), "invalid").when(is_repost("text"), "reposts")
                                 .when(~has_hashtag("text", tag), "untagged")
                                 .when(utc_date("created_at").isNull(), "undated").otherwise("loaded"))


def _counted_write(rows: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Write ``rows`` and return how many went by during the write."""
    seen = Observation()
    write_new(rows.observe(seen, F.count(F.lit(1)).alias("rows")), path, partition_by)
    return seen.get["rows"]


def check_balance(days: DataFrame, lines: int, quarantined: int, bronze: DataFrame) -> None:
    """Fail unless the kinds of all ``days`` add up to the ``lines`` read and the rows written.

    ``bronze`` holds the stored rows with their ``fetch_date``.
    """
    total = days.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("lines", *KINDS))).first()
    if not lines == total["lines"] == sum(total[kind] for kind in KINDS):
        raise UnbalancedLoadError(f"{lines} lines were read, but {total['lines']} are accounted for")
    if quarantined != total["invalid"] + total["undated"]:
        raise UnbalancedLoadError(f"{quarantined} lines were quarantined instead of {total['invalid'] + total['undated']}")
    stored = bronze.groupBy("fetch_date").agg(F.lit(0).alias("loaded"), F.count("*").alias("stored"))
    both = days.select("fetch_date", "loaded", F.lit(0).alias("stored")).union(stored).groupBy("fetch_date").agg(
        F.sum("loaded").alias("loaded"), F.sum("stored").alias("stored"))
    wrong = both.where("loaded != stored").first()
    if wrong:
        raise UnbalancedLoadError(f"{wrong['stored']} rows were written for {wrong['fetch_date']} instead of {wrong['loaded']}")


def load_landed(spark: SparkSession, lines: DataFrame, out_root: str, dbs: Databases | None = None,
                tag: str = filters.DEFAULT_TAG) -> DataFrame:
    """Load landed ``lines`` (file_name, line_no, value) and return one row per day with what became of its lines.

    Columns: fetch_date (from the file name, NULL if it has none), lines, and a count
    for each of ``KINDS``.  Bronze rows are stored by day below ``out_root``, invalid
    and undated lines in its quarantine.  If a count differs, the job fails with
    :class:`UnbalancedLoadError`; otherwise the bronze table serves the newest day.
    """
    read = Observation()
    keep = ["fetch_date", "file_name", "line_no"]
    counted = lines.observe(read, F.count(F.lit(1)).alias("lines")).withColumn("fetch_date", landing_day("file_name"))
    # Stored, so that the parse runs once and all later steps see the same rows.
    typed = spark.read.parquet(write_new(with_kind(classify_lines(counted, keep), tag), f"{out_root}/typed"))
    kinds = [F.count_if(F.col("kind") == kind).alias(kind) for kind in KINDS]
    days = spark.read.parquet(write_new(typed.groupBy("fetch_date").agg(F.count("*").alias("lines"), *kinds), f"{out_root}/account"))

    reason = F.coalesce("reason", F.lit(UNPARSED_CREATED_AT)).alias("reason")
    quarantined = _counted_write(typed.where(F.col("kind").isin("invalid", "undated")).select(*keep, reason), f"{out_root}/quarantine")
    good = bronze_projection(typed.where("kind = 'loaded'"), ("fetch_date",))
    # Gathers each day in few files; adaptive execution splits very large days.
    path = write_new(good.hint("rebalance", "fetch_date"), f"{out_root}/bronze", ["fetch_date"])
    bronze = spark.read.schema(good.schema).parquet(path)
    check_balance(days, read.get["lines"], quarantined, bronze)
    newest = days.where("loaded > 0").agg(F.max("fetch_date")).first()[0]
    if newest:
        switch_tables(spark, {(dbs or Databases()).bronze: {BRONZE_TABLE: f"{path}/fetch_date={newest}"}}, out_root)
    return days
