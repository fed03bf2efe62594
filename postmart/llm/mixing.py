"""Mixing of document sources to target shares by entropy balancing.

Every document gets a rate: how often it should occur in the mix.  Among all
rates that meet the sources' word targets, entropy balancing takes those closest
to the prior ones.  They are the priors times exp(multiplier of the source); the
multipliers solve a convex dual by Newton's method.  Rates become whole copies.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postmart.llm.shared import WORD, numbered, saved
from postmart.session import reliable_checkpoint

WEIGHTS = (3, 1, 2)
MOST_COPIES = 2


def source_targets(sizes: DataFrame, share: float, weights: tuple[int, ...] = WEIGHTS,
                   most_copies: int = MOST_COPIES) -> DataFrame:
    """Add ``source_no``, ``weight`` and ``target`` to one row per source (source, source_size).

    Sources in code point order, NULL last, take the ``weights`` in turn and share
    ``share`` times the size of all.  A target stops at ``most_copies`` times the
    source's size, and what is left goes to the others by weight.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*map(F.lit, weights)), F.pmod(number, F.lit(len(weights))))
    sources = reliable_checkpoint(sizes.withColumns({
        "source_no": number, "weight": weight, "most": F.col("source_size") * float(most_copies)}))
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    level, full = 0.0, -1
    while True:
        capped = F.col("most") <= F.col("weight") * level
        fixed, open_weight, count = sources.agg(
            F.sum(F.when(capped, F.col("most")).otherwise(0.0)), F.sum(F.when(capped, 0).otherwise(F.col("weight"))),
            F.count_if(capped)).first()
        if count == full or not open_weight:
            return sources.withColumn("target", F.least("most", F.col("weight") * level)).drop("most")
        level, full = (total - fixed) / open_weight, count


def balanced_rates(cells: DataFrame, most_copies: int = MOST_COPIES, tolerance: float = 1e-9) -> DataFrame:
    """Add ``rate`` to ``cells`` (source_no, size, prior, docs, target) so that each source meets its target.

    Newton's method runs for all sources at once, on the logarithm of the words
    reached; a round is one aggregation.  The rate is at most ``most_copies``.
    Each source starts where all its rates are that high.  A step that would leave
    the interval known to hold the solution goes to its middle instead.
    """
    raw = F.col("prior") * F.exp("multiplier")
    tilted = F.least(F.lit(float(most_copies)), raw)
    words = F.col("size") * F.col("docs")
    highest = F.max(F.when(F.col("prior") > 0, F.log(float(most_copies) / F.col("prior"))))
    unknown = F.lit(None).cast("double")
    state = cells.groupBy("source_no", "target").agg(F.coalesce(highest, F.lit(0.0)).alias("multiplier")).withColumns(
        {"low": unknown, "high": unknown})
    at, target, reached = F.col("multiplier"), F.col("target"), F.col("reached")
    while True:
        free = F.when(raw <= most_copies * (1 + 1e-12), words * tilted).otherwise(0.0)
        sums = cells.drop("target").join(state, "source_no").groupBy("source_no", *state.columns[1:]).agg(
            F.sum(words * tilted).alias("reached"), F.sum(free).alias("slope"))
        bounds = sums.withColumns({"low": F.when(reached < target, at).otherwise(F.col("low")),
                                   "high": F.when(reached < target, F.col("high")).otherwise(at)})
        newton = at + F.when((target > 0) & (F.col("slope") > 0), F.log(target / reached) * reached / F.col("slope")).otherwise(0.0)
        middle = F.when((newton < F.col("low")) | (newton > F.col("high")), (F.col("low") + F.col("high")) / 2)
        moved = reliable_checkpoint(bounds.withColumn("next", F.coalesce(middle, newton)))
        state = moved.select("source_no", "target", F.col("next").alias("multiplier"), "low", "high")
        if not moved.where(F.abs(F.col("next") - at) > tolerance).limit(1).count():
            return cells.join(state.select("source_no", "multiplier"), "source_no").withColumn("rate", tilted).drop("multiplier")


def rounded(cells: pd.DataFrame) -> pd.DataFrame:
    """Add ``extra``: how many documents of each cell of a source get one copy more than the whole part of their rate.

    Goes from long to short documents and carries the words missed so far, so
    that a source ends within about its shortest document of its target.  There
    is a cell for each document size, however many documents a source has.
    """
    cells = cells.sort_values(["size", "prior"], ascending=False)
    missed, extra = 0.0, []
    for size, docs, part in zip(cells["size"], cells["docs"], cells["rate"] % 1):
        wanted = missed + size * docs * part
        extra.append(min(docs, max(0, round(wanted / size))) if size and part else 0)
        missed = wanted - extra[-1] * size
    return cells.assign(extra=extra)


def mix(docs: DataFrame, share: float = 1.5, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """Copies of each document in the mix: doc_id, size, source_size, target, copies.

    ``size`` counts the words of ``text`` (NULL: 0).  ``docs`` may have a column
    ``prior``, a rate that the mix should stay close to; it is read to two
    decimals, and is 1 if missing or NULL.  Which documents get the extra copies
    depends on a hash of doc_id only, so a new run gives the same mix.
    """
    prior = F.round(F.coalesce("prior", F.lit(1.0)), 2) if "prior" in docs.columns else F.lit(1.0)
    sized = saved(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
                              .alias("size"), prior.alias("prior")), "document-sizes")
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), share, weights, most_copies)
    named = sized.join(sources, sized["source"].eqNullSafe(sources["source"])).select(
        "doc_id", "size", "prior", "source_no", "source_size", "target")
    cells = reliable_checkpoint(named.groupBy("source_no", "size", "prior", "target").agg(F.count("*").alias("docs")))
    rates = balanced_rates(cells, most_copies)
    schema = "source_no int, size long, prior double, target double, docs long, rate double, extra long"
    chosen = (rates.select("source_no", "size", "prior", "target", "docs", "rate").groupBy("source_no")
              .applyInPandas(rounded, schema))
    keys = ["source_no", "size", "prior"]
    ranked = numbered(named, keys, ["doc_id"], sized.count())
    copies = F.floor("rate") + (F.col("rank") < F.col("extra")).cast("long")
    return ranked.join(chosen.select(*keys, "rate", "extra"), keys).select(
        "doc_id", "size", "source_size", "target", copies.alias("copies"))


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as :func:`mix` says.

    Rows are told apart by doc_id, source and text, so those without a doc_id
    take part too.  Rows that repeat all three each occur as often as the least
    copied of them.
    """
    key = F.xxhash64(docs["doc_id"], docs["source"], docs["source"].isNull(), docs["text"])
    copies = mix(docs.withColumn("doc_id", key), **options).groupBy("doc_id").agg(F.min("copies").alias("copies")).where("copies > 0")
    repeats = copies.select(F.col("doc_id").alias("_row_key"), F.explode(F.expr("sequence(1L, copies)")))
    return docs.join(repeats, key == repeats["_row_key"]).select(*(docs[name] for name in docs.columns))
