"""Groups of similar shingle sets against a comparison of all pairs, on small made-up texts."""

import numpy as np
import pytest

from postmart.llm import jaccard


def variants(seed, length, copies, edits):
    """A text of made-up words and copies of it, each with some words changed or left out."""
    random = np.random.default_rng(seed)
    words = [f"w{seed}x{k}" for k in random.integers(0, 10 * length, length)]
    for k in range(copies):
        own = list(words)
        for place in random.integers(0, length, random.integers(0, edits + 1)):
            own[place] = random.choice(["", f"new{seed}x{k}x{place}"])
        yield " ".join(own)


def plain_groups(texts, percent=90):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        size = min(3, len(words))
        sets.append({tuple(words[k:k + size]) for k in range(len(words) - size + 1)} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if group[i] != group[j] and a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(k, len(s), g) for k, (s, g) in enumerate(zip(sets, group))]


@pytest.mark.parametrize("load", [jaccard.BLOCK_LOAD, 30_000])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, load):
    monkeypatch.setattr(jaccard, "BLOCK_LOAD", load)
    monkeypatch.setattr(jaccard, "ANCHORS", 4)
    texts = [None, "", " \n", "one", "One", "one two", "one two three", "a b c d e f g h i j k", "a b c d e f g h i j k l", "a b c d e f g h i j x l",
             "far " * 9000, "far " * 9001, " ".join(map(str, range(9000))), " ".join(map(str, range(8500)))]
    for seed, (length, copies, edits) in enumerate([(12, 8, 1), (60, 30, 4), (100, 130, 6), (300, 60, 18), (9, 6, 1), (2000, 4, 60)]):
        texts += variants(seed, length, copies, edits)
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, node string").repartition(3)
    found = sorted(tuple(r) for r in jaccard.similar_documents(docs).collect())
    assert found == plain_groups(texts)


def test_missing_and_repeated_ids(spark):
    text = " ".join(f"word{k}" for k in range(40))
    rows = [(5, text), (5, text + " end"), (None, text), (7, "other"), (7, None), (4, text + " more")]
    found = jaccard.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["n_shingles"], r["component_id"]) for r in found) == [
        (0, 38, 4), (4, 39, 4), (5, 38, 4), (5, 39, 4), (7, 0, 7), (7, 1, 7)]
    assert jaccard.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_similar_sets_share_a_key():
    random = np.random.default_rng(3)
    for size in [9, 10, 11, 15, 30, 200, 3000]:
        for _ in range(40):
            tokens = random.integers(0, 2 ** 63, 2 * size, dtype=np.uint64)
            # Sets a and b differ as much as a similarity of 90% allows.
            gone = random.integers(0, size // 10 + 1)
            new = max(0, (10 * (size - gone) - 9 * size) // 9)
            a, b = np.unique(tokens[:size]), np.unique(tokens[gone:size + new])
            assert 100 * (size - gone) >= 90 * (size + new)
            assert np.intersect1d(jaccard.part_keys(a, 90), jaccard.part_keys(b, 90)).size
