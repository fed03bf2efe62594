"""Storage upkeep as table jobs: compaction into fewer files and the expired-file report."""

from __future__ import annotations

import datetime as dt
import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Hours a file that is no longer live is kept before it is reported as expired.
RETENTION_HOURS = 168
MICROS_PER_HOUR = 3_600_000_000


def compacted(df: DataFrame, n_files: int, sort_by: list[str] | None = None) -> DataFrame:
    """The same rows in at most ``n_files`` partitions, each sorted by ``sort_by``.

    Sorting within files keeps min/max statistics tight, so later scans that
    filter on those columns skip row groups.
    """
    out = df.repartition(n_files)
    return out.sortWithinPartitions(*sort_by) if sort_by else out


def with_cells(df: DataFrame, columns: tuple[str, str], n_files: int, sample_rows: int = 20_000) -> DataFrame:
    """Add ``cell``: the place of each row in a grid of at most ``n_files`` cells over the ranges of two text columns.

    One file for each cell lets a lookup by either column skip most files.  The
    ranges hold about equally many rows; their borders come from about
    ``sample_rows`` rows, chosen by a hash.  NULLs are in the first range.
    """
    rate = min(1.0, sample_rows / max(1, df.count()))
    sample = df.where(F.pmod(F.xxhash64(*df.columns), F.lit(1 << 20)) < rate * (1 << 20)).select(*columns).collect()
    rows, cell = math.isqrt(n_files), F.lit(0)
    for k, parts in enumerate((rows, n_files // rows)):
        values = sorted((r[k] for r in sample if r[k] is not None), key=str.encode)
        borders = sorted({values[len(values) * i // parts] for i in range(1, parts)}) if values else []
        past = sum(((F.col(columns[k]) >= border).cast("int") for border in borders), F.lit(0))
        cell = cell * parts + F.coalesce(past, F.lit(0))
    return df.withColumn("cell", cell)


def files_to_read(table: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """How many files of a stored ``table`` a lookup of each value opens: column_name, value, rows, files, files_total.

    A file has to be read if the value lies between the least and the greatest of its column there.
    """
    ends = [end(name).alias(f"{end.__name__}_{name}") for name in columns for end in (F.min, F.max)]
    ranges = table.groupBy(F.col("_metadata.file_path").alias("file")).agg(*ends)
    found = []
    for name in columns:
        values = table.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("value")).agg(F.count("*").alias("rows"))
        # One row per file of the table.
        held = values.join(F.broadcast(ranges), F.col("value").between(F.col(f"min_{name}"), F.col(f"max_{name}")))
        found.append(held.groupBy(F.lit(name).alias("column_name"), "value").agg(F.first("rows").alias("rows"), F.count("*").alias("files")))
    return reduce(DataFrame.union, found).withColumn("files_total", ranges.select(F.count("*")).scalar())


def expired_files(files: DataFrame, as_of: dt.datetime, hours: int = RETENTION_HOURS) -> DataFrame:
    """Files that stopped being live strictly more than ``hours`` before ``as_of``.

    Live files (``removed_at`` NULL) never appear and a path listed twice
    appears once.  Only the inventory is read; nothing is deleted.
    """
    as_of_us = int(as_of.replace(tzinfo=as_of.tzinfo or dt.timezone.utc).timestamp() * 1_000_000)
    age_us = F.lit(as_of_us) - F.unix_micros("removed_at")
    return (files.select("path", "table_name", "size_bytes", "removed_at")
            .where(F.col("removed_at").isNotNull() & (age_us > hours * MICROS_PER_HOUR))
            .distinct()
            .withColumn("hours_expired", F.floor(age_us / MICROS_PER_HOUR).cast("bigint")))


EXPIRED_FILES_SQL = """
SELECT DISTINCT path, table_name, size_bytes, removed_at,
       (epoch_us(TIMESTAMPTZ '2026-04-08 00:00:00+00') - epoch_us(removed_at)) // 3600000000 AS hours_expired
FROM data_files
WHERE removed_at IS NOT NULL
  AND epoch_us(TIMESTAMPTZ '2026-04-08 00:00:00+00') - epoch_us(removed_at) > 168 * 3600000000
"""
