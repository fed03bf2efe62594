"""The daily cycle with its housekeeping: compaction of the stored tables and an inventory of their files."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmart.operators import filters
from postmart.operators.maintenance import compacted
from postmart.plans.daily import (BRONZE_TABLE, SILVER_TABLES, STAR_TABLES, Databases, run_daily_batch,
                                  switch_tables)
from postmart.sources.tables import file_inventory, table_folder, write_new

# Stored tables by the names that the file inventory gives them.
INVENTORY_NAMES = {"bronze": f"bronze/{BRONZE_TABLE}", **{name: f"silver/{table}" for name, table in SILVER_TABLES.items()}}
FILE_BYTES = 256 * 1024 * 1024


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def compact_tables(spark: SparkSession, folders: dict[str, str], out_root: str, file_bytes: int = FILE_BYTES) -> dict[str, str]:
    """Rewrite each table that has more files than its size needs; return the new folders of those tables.

    The old folders stay as they are.  A table whose row count changed on the way fails the job.
    """
    new = {}
    for name, folder in folders.items():
        files, size = spark.read.format("binaryFile").load(folder).agg(
            F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
        needed = max(1, -(-size // file_bytes))
        if files <= needed:
            continue
        table = spark.read.parquet(folder)
        new[name] = write_new(compacted(table, needed), f"{out_root}/compacted/{name}/v-{uuid.uuid4().hex[:12]}")
        before, after = table.count(), spark.read.parquet(new[name]).count()
        if before != after:
            raise RuntimeError(f"compaction of {name} wrote {after} rows instead of {before}")
    return new


def updated_inventory(inventory: DataFrame, replaced: dict[str, dt.datetime],
                      written: list[tuple[str, str, dt.datetime, dt.datetime | None]]) -> DataFrame:
    """The file ``inventory`` after a job.

    Live files of the ``replaced`` tables (name -> time) get that time as
    ``removed_at``; the files of ``written`` folders (table, folder, time added,
    time removed) are appended.
    """
    spark, removed = inventory.sparkSession, F.col("removed_at")
    for name, time in replaced.items():
        removed = F.when(F.col("removed_at").isNull() & (F.col("table_name") == name), F.lit(time)).otherwise(removed)
    known = inventory.withColumn("removed_at", removed)
    if not written:
        return known
    versions = spark.createDataFrame(written, "table_name string, path string, added_at timestamp, removed_at timestamp")
    return known.unionByName(file_inventory(versions).select(inventory.columns))


def run_with_upkeep(spark: SparkSession, fetched: DataFrame, prior_paths: dict[str, str], inventory: DataFrame, out_root: str,
                    dbs: Databases | None = None, tag: str = filters.DEFAULT_TAG) -> tuple[dict[str, str], DataFrame]:
    """One daily cycle, then compaction of the bronze and curated tables.

    ``inventory`` lists the tables' files so far (path, table_name, size_bytes,
    row_count, added_at, removed_at).  Returns the folders of the five tables and the
    next inventory, which is stored below ``out_root``.  No file is deleted, and the
    catalog only moves to compacted tables once all of them are written.
    """
    dbs = dbs or Databases()
    before = {"bronze": table_folder(spark, dbs.bronze, BRONZE_TABLE), **prior_paths}
    _, curated = run_daily_batch(spark, fetched, prior_paths, out_root, dbs, tag)
    loaded = {"bronze": table_folder(spark, dbs.bronze, BRONZE_TABLE), **curated}
    load_time = _now()
    small = compact_tables(spark, loaded, out_root)
    silver = {SILVER_TABLES[name]: path for name, path in small.items() if name != "bronze"}
    star = {STAR_TABLES[name]: path for name, path in small.items() if name != "bronze"}
    bronze = {BRONZE_TABLE: small["bronze"]} if "bronze" in small else {}
    switch_tables(spark, {dbs.bronze: bronze, dbs.silver: silver, dbs.gold: star}, out_root)
    compaction_time = _now()

    replaced, written = {}, []
    for name, table in INVENTORY_NAMES.items():
        by_load = loaded[name] != before[name]
        if by_load or name in small:
            replaced[table] = load_time if by_load else compaction_time
        if by_load:
            written.append((table, loaded[name], load_time, compaction_time if name in small else None))
        if name in small:
            written.append((table, small[name], compaction_time, None))
    listed = write_new(updated_inventory(inventory, replaced, written), f"{out_root}/data_files")
    return loaded | small, spark.read.parquet(listed)
