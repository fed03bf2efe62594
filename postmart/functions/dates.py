"""Creation-time text to UTC instants and dates.

Search results carry times as text such as ``Tue Mar 10 22:30:00 -0300 2026``
or ``Tue, 10 Mar 2026 22:30:00 -0300``.  The weekday is dropped unchecked, the
rest is parsed with an explicit offset and the date is taken in UTC from epoch
arithmetic, so the session time zone never changes the result.  Anything
else (ISO text, impossible dates, '' or NULL) yields NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Accepted layouts after the weekday is removed (Spark datetime patterns).
CREATED_AT_PATTERNS = ["MMM d HH:mm:ss Z yyyy", "d MMM yyyy HH:mm:ss Z"]

_TRIM = r"^\s+|\s+$"
_WEEKDAY = r"(?i)^(mon|tue|wed|thu|fri|sat|sun),?\s+"
MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def creation_instant(text: Column | str) -> Column:
    """Parse a creation-time text into a timestamp (NULL when it does not parse)."""
    t = F.regexp_replace(F.regexp_replace(_col(text), _TRIM, ""), _WEEKDAY, "")
    return F.coalesce(*[F.try_to_timestamp(t, F.lit(p)) for p in CREATED_AT_PATTERNS])


def utc_date_of(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_date(text: Column | str) -> Column:
    """Creation-time text to its UTC calendar date."""
    return utc_date_of(creation_instant(text))


def hour_start(ts: Column | str) -> Column:
    """A timestamp truncated to its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def date_key(d: Column | str) -> Column:
    """The eight-character ``yyyyMMdd`` day key of a date."""
    return F.date_format(_col(d), "yyyyMMdd")


# Body of the SQL function; the same steps as utc_date, written in SQL.
TO_DATETIME_SQL = (
    "CREATE OR REPLACE TEMPORARY FUNCTION to_datetime(s STRING) RETURNS DATE RETURN "
    "date_from_unix_date(CAST(floor(unix_micros(coalesce("
    "try_to_timestamp(regexp_replace(regexp_replace(s, '^\\\\s+|\\\\s+$', ''), "
    "'(?i)^(mon|tue|wed|thu|fri|sat|sun),?\\\\s+', ''), 'MMM d HH:mm:ss Z yyyy'), "
    "try_to_timestamp(regexp_replace(regexp_replace(s, '^\\\\s+|\\\\s+$', ''), "
    "'(?i)^(mon|tue|wed|thu|fri|sat|sun),?\\\\s+', ''), 'd MMM yyyy HH:mm:ss Z'))) "
    "/ 86400000000) AS INT))"
)


def register_to_datetime(spark: SparkSession) -> None:
    """Register ``to_datetime(s STRING) RETURNS DATE`` as a session SQL function.

    It is a SQL function, not a Python one, so it stays inside generated code.
    """
    spark.sql(TO_DATETIME_SQL)


def duckdb_utc_date(column: str) -> str:
    """The same creation-text conversion written for DuckDB, for reference SQL in tests."""
    cleaned = (f"regexp_replace(regexp_replace({column}, '^\\s+|\\s+$', '', 'g'), "
               f"'(?i)^(mon|tue|wed|thu|fri|sat|sun),?\\s+', '')")
    return (f"CAST(timezone('UTC', coalesce(try_strptime({cleaned}, '%b %d %H:%M:%S %z %Y'), "
            f"try_strptime({cleaned}, '%d %b %Y %H:%M:%S %z'))) AS DATE)")
