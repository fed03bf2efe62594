"""Merkle manifest and ranked search against plain Python versions, on small made-up rows."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from postmart.llm import lexical, merkle


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """Root, and per leaf the (left, right) hashes on its way up."""
    paths, nodes = [[] for _ in leaves], [(leaf, [k]) for k, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        runs = [nodes[k:k + merkle.WIDTH] for k in range(0, len(nodes), merkle.WIDTH)]
        for run in runs:
            digests = [digest for digest, _ in run]
            for place, (_, members) in enumerate(run):
                for k in members:
                    paths[k].append(("".join(digests[:place]), "".join(digests[place + 1:])))
        nodes = [(sha(*(d for d, _ in run)), [k for _, members in run for k in members]) for run in runs]
    return nodes[0][0], paths


@pytest.mark.parametrize("levels", [1, 3])
def test_proofs_equal_a_plain_tree(spark, levels):
    sizes = {None: 1, "": 9, "de": 65, "é": 8, "en": 590}
    rows = [(k, lang, f"t{k}", {"a": k}) for k, lang in enumerate(x for x, n in sizes.items() for _ in range(n))]
    table = spark.createDataFrame(rows, "id long, lang string, path string, digits map<string,int>")
    hashed = table.repartition(5).withColumn("leaf", merkle.row_hash(F.col("id"), F.col("lang"), F.lit(None)))
    got = {r["id"]: r for r in merkle.with_proofs(hashed, "leaf", "lang", ["id"], levels).withColumn(
        "back", merkle.folded(F.col("leaf"), F.col("path"))).collect()}
    groups = defaultdict(list)
    for k, lang, *_ in rows:
        told = "-" if lang is None else f"{len(lang.encode())}:{lang}"
        groups[lang].append((k, sha(f"{len(str(k))}:{k}", told, "-")))
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: plain_tree([leaf for _, leaf in groups[lang]]) for lang in order}
    root, above = plain_tree([trees[lang][0] for lang in order])
    assert len(got) == len(rows)
    for lang, upper in zip(order, above):
        for (k, leaf), path in zip(groups[lang], trees[lang][1]):
            row = got[k]
            assert (row["leaf"], row["subroot"], row["root"], row["back"]) == (leaf, trees[lang][0], root, root)
            assert [tuple(level) for level in row["path"]] == path + upper
            assert row["digits"] == {"a": k}


def test_proofs_of_odd_tables(spark):
    schema = "id long, lang string, leaf string"
    assert merkle.with_proofs(spark.createDataFrame([], schema), "leaf", "lang", ["id"]).count() == 0
    one = merkle.with_proofs(spark.createDataFrame([(1, None, "ab")], schema), "leaf", "lang", ["id"]).first()
    assert (one["subroot"], one["root"], one["path"]) == ("ab", "ab", [])
    rows = [(None, "x", "b"), (None, "x", "a"), (7, "x", "c"), (7, "x", "c")]
    found = merkle.with_proofs(spark.createDataFrame(rows, schema), "leaf", "lang", ["id"]).collect()
    assert {r["root"] for r in found} == {sha("a", "b", "c", "c")} and len(found) == 4


TEXTS = [None, "", " .,;", "Ab ab AB", "ab", "ab", "É é ab-cd", "cd " * 300 + "rare", "ab cd ef", "ab cd ef gh", *(f"word{k % 7} ab {'cd ' * (k % 5)}" for k in range(80))]


def plain_ranking(texts, query, top):
    found = [Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))) for t in [*texts, query]]
    asked = found.pop()
    documents, words = sum(map(bool, found)), sum(c.total() for c in found)
    scores = []
    for k, held in enumerate(found):
        length = 75 + 25 * held.total() * documents // words
        scores.append((-sum(n * math.floor(1000 * math.log((2 * documents + 2) / (2 * sum(t in c for c in found) + 1)))
                            * (10 ** 9 * held[t] // (1000 * held[t] + 12 * length)) for t, n in asked.items()), k))
    return [(rank, k, -score) for rank, (score, k) in enumerate(sorted(s for s in scores if s[0] < 0)[:top], 1)]


def test_ranking_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(lexical, "FIRST_DEPTH", 2)
    items = [(1, "ab"), (2, "AB cd cd word3"), (3, "rare É"), (4, "nothing here"), (5, None), (6, ""), (7, "ab cd ef gh"), (7, "ab cd ef gh")]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(TEXTS)], "doc_id long, text string, score string").repartition(3)
    got = defaultdict(list)
    for r in lexical.ranked(docs, spark.createDataFrame(items, "item_id long, text string"), 6).collect():
        got[r["item_id"]].append((r["rank"], r["doc_id"], r["score"]))
    for item, text in items:
        assert sorted(got[item]) == plain_ranking(TEXTS, text, 6)


def test_ranking_of_empty_tables_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "ab cd"), (3, "ab"), (3, "ab")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "ab"), (None, "ab")], "item_id long, text string")
    assert lexical.ranked(docs.limit(0), items).count() == 0
    assert lexical.ranked(docs, items.limit(0)).count() == 0
    rows = lexical.ranked(docs, items).collect()
    assert sorted((r["item_id"] or 0, r["rank"], r["doc_id"]) for r in rows) == [(0, 1, 3), (0, 2, 3), (1, 1, 3), (1, 2, 3)]
