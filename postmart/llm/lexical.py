"""Ranked search of documents by weighted terms, with sorted reads only.

Documents are read in blocks.  A block holds a list for each search term: its
documents by falling weight.  For an item, the lists of its terms are read from the
top.  What was read bounds every document's score from below, and the weights last
read bound what it may still gain.  Reading goes on until the best documents, their
order and their scores are certain (Fagin's NRA algorithm).
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postmart.llm.shared import saved
from postmart.llm.vectors import best_of

#: Characters of search items that are handled in one pass over the documents.
BATCH_CHARS = 1 << 24
#: Entries of each list that are read before the first test; doubled after every test.
FIRST_DEPTH = 64
#: A-Z become a-z; ASCII characters other than letters and digits become spaces.
TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a text: runs of ASCII letters, digits and all other non-ASCII characters, A-Z as a-z."""
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


def term_weight(documents: int, holding: int) -> int:
    """How much a term counts that ``holding`` of all ``documents`` contain."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def impacts(weights: np.ndarray, counts: np.ndarray, sizes: np.ndarray, documents: int, all_terms: int) -> np.ndarray:
    """What a term that occurs ``counts`` times adds to the score of a document of ``sizes`` terms."""
    length = 100 - 25 + 25 * sizes * documents // all_terms
    return weights * (1_000_000_000 * counts // (1000 * counts + 12 * length))


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], documents: int, top: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that may be among the ``top`` best with at least ``least`` points, and their exact scores.

    Each list has document numbers below ``documents`` and what they gain, highest first.
    """
    score = np.zeros(documents, np.int64)
    seen = np.zeros((len(lists), documents), bool)
    open_, read, depth = np.arange(documents), 0, FIRST_DEPTH
    while True:
        last = np.zeros(len(lists), np.int64)
        for k, (docs, gains) in enumerate(lists):
            part = docs[read:depth]
            score[part] += gains[read:depth]
            seen[k, part] = True
            if depth < len(docs):
                last[k] = gains[depth - 1]
        lower = score[open_]
        missing = last @ ~seen[:, open_]
        if len(open_) > top:
            least = max(least, int(np.partition(lower, -top)[-top]))
        possible = lower + missing >= max(least, 1)
        open_, missing = open_[possible], missing[possible]
        if not missing.any():
            return open_, score[open_]
        read, depth = depth, 2 * depth


def _search(wanted: list[dict[int, int]], weights: np.ndarray, documents: int, all_terms: int, top: int):
    """Function that searches blocks of counted documents for all ``wanted`` items (term number -> occurrences)."""

    def search(blocks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(wanted)
        for block in blocks:
            lengths = block["terms"].map(len).to_numpy()
            rows, term = np.repeat(np.arange(len(block)), lengths), np.concatenate(block["terms"].to_list())
            sizes = np.repeat(block["size"].to_numpy(), lengths)
            gains = impacts(weights[term], np.concatenate(block["counts"].to_list()).astype(np.int64), sizes, documents, all_terms)
            order = np.lexsort((-gains, term))
            rows, gains = rows[order], gains[order]
            ends = np.searchsorted(term[order], np.arange(len(weights) + 1))
            ids = block["doc_id"].to_numpy()
            for k, item in enumerate(wanted):
                lists = [(rows[ends[t]:ends[t + 1]], gains[ends[t]:ends[t + 1]] * n) for t, n in item.items() if ends[t] < ends[t + 1]]
                old_ids, old_scores = best[k]
                least = old_scores[-1] if len(old_scores) == top else 1
                found, scores = best_documents(lists, len(block), top, int(least))
                found, scores = np.concatenate([old_ids, ids[found]]), np.concatenate([old_scores, scores])
                kept = best_of(found, scores, top)
                best[k] = found[kept], scores[kept]
        for k, (found, scores) in enumerate(best):
            yield pd.DataFrame({"item": k, "doc_id": found, "score": scores})

    return search


def _ranked_batch(docs: DataFrame, items: DataFrame, top: int) -> DataFrame:
    spark, asked = docs.sparkSession, items.collect()
    texts = [Counter(terms(r["text"])) for r in asked]
    number = {term: k for k, term in enumerate(sorted(set().union(*texts)))}

    @F.pandas_udf("size long, terms array<int>, counts array<int>")
    def counted(column: pd.Series) -> pd.DataFrame:
        found = []
        for text in column:
            held = Counter(words := terms(text))
            common = held.keys() & number.keys()
            found.append((len(words), [number[t] for t in common], [held[t] for t in common]))
        return pd.DataFrame(found, columns=["size", "terms", "counts"])

    postings = saved(docs.select("doc_id", counted("text").alias("found")).select("doc_id", "found.*"), "search-terms")
    documents, all_terms = postings.where("size > 0").agg(F.count("*"), F.sum("size")).first()
    weights = np.full(len(number), 0, np.int64)
    # One row per search term.
    for term, holding in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = term_weight(documents, holding)
    wanted = [{number[t]: n for t, n in text.items()} for text in texts]
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = postings.where("doc_id is not null and size(terms) > 0").mapInPandas(
        _search(wanted, weights, documents, all_terms, top), f"item int, doc_id {kind}, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    names = spark.createDataFrame([(k, r["item_id"]) for k, r in enumerate(asked)], f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(
        F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def ranked(docs: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` best documents of every item: item_id, rank (from 1), doc_id, score.

    ``docs`` has an integer doc_id and text, ``items`` item_id and text.  Only scores
    above 0 count; equal ones rank by doc_id.  NULL texts have no terms.  Documents
    without a doc_id count for the terms' weights, but are not returned; rows that
    repeat one are ranked one by one.  Equal items are one, and texts that share an
    item_id are ranked one by one.
    """
    items = items.select("item_id", "text").distinct()
    batches = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BATCH_CHARS + 1
    parts = [items.where(F.pmod(F.xxhash64("text"), F.lit(batches)) == k) for k in range(batches)]
    return reduce(DataFrame.union, (_ranked_batch(docs, part, top) for part in parts))
