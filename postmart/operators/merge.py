"""Keyed upserts of curated tables (update every column when matched, insert otherwise).

Keys compare with plain equality, so NULL keys never match: stored NULL-key
rows stay and batch NULL-key rows are inserted again.  A stored key matched by
two or more batch rows is ambiguous and fails the job before anything is
written.  Rows are never deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmart.session import reliable_checkpoint


class AmbiguousMergeError(ValueError):
    """A stored key met two or more different batch rows."""


def check_unambiguous(target: DataFrame, batch: DataFrame, key: str) -> None:
    """Fail when a stored key is matched by more than one batch row.

    Repeated batch keys are looked for in the batch alone first; only when
    there are some is the stored table's key column streamed past them (never
    shuffled) to see whether any of them is stored.
    """
    multi = (batch.where(F.col(key).isNotNull()).groupBy(key).count()
             .where(F.col("count") > 1).select(key))
    if multi.isEmpty():
        return
    clash = target.select(key).join(multi, key, "left_semi")
    sample = clash.limit(5).collect()
    if sample:
        keys = ", ".join(repr(r[0]) for r in sample)
        raise AmbiguousMergeError(f"{key} values matched by several batch rows: {keys}")


def _tagged(target: DataFrame, batch: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(stored rows left-joined to their batch row, batch rows whose key is not stored).

    The batch is the build side of both joins, so when it is small (adaptive
    execution measures it) the stored table is read once per join and never
    shuffled; a large batch falls back to sort-merge joins.
    """
    b = batch.select(*[F.col(c).alias(f"_b_{c}") for c in target.columns], F.lit(True).alias("_in_b"))
    joined = target.join(b, target[key] == b[f"_b_{key}"], "left")
    batch_keys = batch.select(key).where(F.col(key).isNotNull()).distinct()
    stored_keys = target.select(key).join(batch_keys, key, "left_semi").distinct()
    inserted = batch.join(stored_keys, key, "left_anti")
    return joined, inserted


def upsert(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Next state of ``target`` after merging ``batch`` on ``key``.

    Stored rows with a batch row take every batch column (a batch NULL
    overwrites); other stored rows stay; batch rows with no stored row are
    inserted.
    """
    check_unambiguous(target, batch, key)
    joined, inserted = _tagged(target, batch, key)
    updated = joined.select(*[F.when(F.col("_in_b"), F.col(f"_b_{c}")).otherwise(F.col(c)).alias(c)
                              for c in target.columns])
    return updated.unionByName(inserted.select(*target.columns))


def change_counts(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """One row: stored rows kept, stored rows updated, batch rows inserted, and the total."""
    check_unambiguous(target, batch, key)
    joined, inserted = _tagged(target, batch, key)
    stored = joined.agg(F.count(F.when(F.col("_in_b").isNull(), 1)).alias("kept"),
                        F.count(F.when(F.col("_in_b"), 1)).alias("updated"))
    new = inserted.agg(F.count(F.lit(1)).alias("inserted"))
    return (stored.select("kept", "updated", new.select("inserted").scalar().alias("inserted"))
            .withColumn("total", F.col("kept") + F.col("updated") + F.col("inserted")))


def fold_runs(target: DataFrame, batches: DataFrame, key: str, run_col: str) -> DataFrame:
    """State after upserting each run of ``batches`` in ascending ``run_col`` order, in one pass.

    ``batches`` holds the target's columns plus ``run_col`` and must have no
    exact repeats within a run.  The result equals applying :func:`upsert`
    run by run: for each key the last run's row wins, and the number of copies
    is the stored count, or for a new key the row count of its first run.
    A run that meets a stored key with two rows fails as :func:`upsert` would.
    """
    cols = target.columns
    keyed = batches.where(F.col(key).isNotNull())
    per_run = keyed.groupBy(key, run_col).agg(F.count(F.lit(1)).alias("_n"))
    stats = per_run.groupBy(key).agg(
        F.count(F.lit(1)).alias("_runs"),
        F.min(F.struct(F.col(run_col).alias("run"), F.col("_n").alias("n"))).alias("_first"),
        F.max(F.struct(F.col(run_col).alias("run"), F.col("_n").alias("n"))).alias("_last"),
        F.sum(F.when(F.col("_n") >= 2, 1).otherwise(0)).alias("_multi"))
    batch_keys = per_run.select(key).distinct()
    stored = (target.select(key).join(batch_keys, key, "left_semi")
              .groupBy(key).agg(F.count(F.lit(1)).alias("_m0")))
    # The per-key plan serves both the check below and the result, so it is
    # materialised once in the shared checkpoint folder.
    stats = reliable_checkpoint(stats.join(stored, key, "left").fillna(0, subset=["_m0"]))
    first_multi = (F.col("_first.n") >= 2).cast("int")
    bad = ((F.col("_m0") > 0) & (F.col("_multi") > 0)) | \
          ((F.col("_m0") == 0) & (F.col("_multi") - first_multi > 0))
    clash = stats.where(bad).select(key).limit(5).collect()
    if clash:
        keys = ", ".join(repr(r[0]) for r in clash)
        raise AmbiguousMergeError(f"{key} values matched by several batch rows: {keys}")
    copies = (F.when((F.col("_runs") == 1) & (F.col("_m0") == 0), 1)
              .when(F.col("_m0") > 0, F.col("_m0")).otherwise(F.col("_first.n")))
    plan = stats.select(key, F.col("_last.run").alias("_last_run"), copies.alias("_copies"))
    last_rows = keyed.join(plan, key).where(F.col(run_col) == F.col("_last_run"))
    replaced = (last_rows.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_copies").cast("int"))))
                .select(*cols))
    unchanged = target.join(plan.select(key), key, "left_anti").select(*cols)
    null_keyed = batches.where(F.col(key).isNull()).select(*cols)
    return unchanged.unionByName(replaced).unionByName(null_keyed)
