"""Bronze: typed, flattened search rows in the 30 bronze columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmart.functions.dates import utc_date
from postmart.schemas import BRONZE_COLUMNS, BRONZE_USER_FIELDS, REPLY_ID_COLUMNS

UNPARSED_CREATED_AT = "created_at does not parse"


def clean_reply_id(c: str) -> F.Column:
    """NULL, '' and 'NaN' (exact case) become ''; other ids are kept."""
    col = F.col(c)
    return F.when(col.isNull() | (col == "") | (col == "NaN"), F.lit("")).otherwise(col)


def bronze_projection(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project raw rows to the bronze columns (plus ``keep``); rows are neither added nor dropped.

    Creation texts become UTC dates, reply ids are cleaned, and the ten author
    fields are flattened to ``u_*`` columns (NULL when the author is NULL).
    """
    exprs = {
        "created_at": utc_date("created_at"),
        "u_created_at": utc_date(F.col("user.created_at")),
    }
    for c in REPLY_ID_COLUMNS:
        exprs[c] = clean_reply_id(c)
    for f in BRONZE_USER_FIELDS:
        exprs[f"u_{f}"] = F.col(f"user.{f}")
    cols = [exprs.get(c, F.col(c)).alias(c) for c in BRONZE_COLUMNS]
    return raw.select(*cols, *keep)


def to_bronze(raw: DataFrame, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into (bronze rows, quarantined raw rows).

    A row whose created_at gives no date is quarantined with a reason instead
    of reaching bronze; exact repeats are kept.
    """
    flagged = raw.withColumn("_created", utc_date("created_at"))
    good = bronze_projection(flagged.where(F.col("_created").isNotNull()), keep)
    bad = (flagged.where(F.col("_created").isNull()).drop("_created")
           .withColumn("reason", F.lit(UNPARSED_CREATED_AT)))
    return good, bad
