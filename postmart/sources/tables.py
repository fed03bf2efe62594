"""Parquet tables: reading inputs, writing new versions, and publishing to the catalog.

Every write goes to a path that did not exist before, so a failed job never
damages the state it read; publishing a table then switches the catalog entry
to the new path in one metadata step.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postmart.schemas import empty_frame


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``root`` (``<root>/<name>.parquet``)."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table, or an empty typed frame if the path does not exist; other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty_frame(spark, schema)


def _refuse_own_inputs(df: DataFrame, path: str) -> None:
    target = path.rstrip("/") + "/"
    for f in df.inputFiles():
        plain = f.replace("file://", "").replace("file:", "")
        if f.startswith(target) or plain.startswith(target.replace("file://", "").replace("file:", "")):
            raise ValueError(f"refusing to write {path}: the job reads {f}")


def write_new(df: DataFrame, path: str, partition_by: list[str] | None = None,
              n_files: int | None = None) -> str:
    """Write ``df`` as Parquet to a path that must not exist yet; return the path."""
    _refuse_own_inputs(df, path)
    out = df.repartition(n_files) if n_files else df
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def ensure_database(spark: SparkSession, db: str, location: str) -> None:
    """Create the catalog database at ``location`` unless it exists."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{location}'")


def write_versions(frames: dict[str, DataFrame], root: str) -> dict[str, str]:
    """Write each table to a new version folder below ``root``; return the folders by table name."""
    return {name: write_new(df, f"{root.rstrip('/')}/{name}/v-{uuid.uuid4().hex[:12]}") for name, df in frames.items()}


def record_versions(spark: SparkSession, paths: dict[str, str], log: str) -> None:
    """Append to the version log ``log`` that each table is served from its folder from now on."""
    rows = spark.createDataFrame(list(paths.items()), "table_name string, path string").coalesce(1)
    rows.withColumn("live_from", F.current_timestamp()).write.mode("append").parquet(log)


def table_versions(spark: SparkSession, log: str) -> DataFrame:
    """Every logged version (table_name, version from 1, path, added_at, removed_at).

    A version is removed when the next one of its table becomes live; that of
    the live one is NULL.
    """
    order = Window.partitionBy("table_name").orderBy("live_from")
    return spark.read.parquet(log).select(
        "table_name", F.row_number().over(order).alias("version"), "path",
        F.col("live_from").alias("added_at"), F.lead("live_from").over(order).alias("removed_at"))


def file_inventory(versions: DataFrame) -> DataFrame:
    """One row per data file of the :func:`table_versions`, as the expired-file report reads them.

    Columns: path, table_name, size_bytes, row_count, added_at, removed_at.  Row
    counts come from the files' footers.  Files are matched to versions by the
    unique name of their folder.
    """
    spark = versions.sparkSession
    folders = [r["path"] for r in versions.select("path").collect()]  # one per stored version
    path = F.col("_metadata.file_path").alias("path")
    sizes = spark.read.format("binaryFile").load(folders).select(path, F.col("_metadata.file_size").alias("size_bytes"))
    counts = spark.read.schema("no_column string").parquet(*folders).select(path).groupBy("path").agg(
        F.count("*").alias("row_count"))
    named = versions.withColumn("folder", F.substring_index("path", "/", -1)).drop("path")
    files = sizes.join(counts, "path", "left").withColumn("folder", F.element_at(F.split("path", "/"), -2))
    return files.join(F.broadcast(named), "folder").select(
        "path", "table_name", "size_bytes", F.coalesce("row_count", F.lit(0)).alias("row_count"), "added_at", "removed_at")


def publish(spark: SparkSession, df: DataFrame, db: str, name: str, root: str) -> DataFrame:
    """Replace catalog table ``db.name`` with the rows of ``df``.

    The rows go to a new folder under ``root``; only then is the table pointed
    at it (created, or moved with ``ALTER TABLE ... SET LOCATION``), and its
    cached metadata refreshed.  Readers see the old or the new copy, never a
    partial one, and a failed write leaves the old copy in place.
    """
    path = f"{root.rstrip('/')}/{name}/v-{uuid.uuid4().hex[:12]}"
    write_new(df, path)
    return register(spark, db, name, path)


def register(spark: SparkSession, db: str, name: str, path: str) -> DataFrame:
    """Point catalog table ``db.name`` at the Parquet folder ``path`` in one metadata step."""
    qualified = f"`{db}`.`{name}`"
    if spark.catalog.tableExists(f"{db}.{name}"):
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
    else:
        spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{path}'")
    spark.catalog.refreshTable(f"{db}.{name}")
    return spark.table(qualified)


def table_folder(spark: SparkSession, db: str, name: str) -> str | None:
    """The folder that catalog table ``db.name`` is read from, or None if there is no such table."""
    if not spark.catalog.tableExists(f"{db}.{name}"):
        return None
    return spark.sql(f"DESCRIBE TABLE EXTENDED `{db}`.`{name}`").where("col_name = 'Location'").first()["data_type"]


def read_fresh(spark: SparkSession, db: str, name: str) -> DataFrame:
    """Read a catalog table after dropping any cached file listing of it."""
    spark.catalog.refreshTable(f"{db}.{name}")
    return spark.table(f"`{db}`.`{name}`")


def register_views(frames: dict[str, DataFrame]) -> None:
    """Expose derived relations to SQL as session temporary views under the given names."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
