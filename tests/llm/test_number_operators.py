"""Packing, mixing and vector search against plain Python versions, on small made-up rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from postmart.llm import mixing, neighbours, packing, shared, topk, vectors as blocks


def test_fullest_matches_brute_force():
    random = np.random.default_rng(0)
    for _ in range(200):
        counts = np.zeros(31, int)
        for n in random.integers(1, 30, 5):
            counts[n] += 1
        room, sums = int(random.integers(0, 30)), {0}
        for n in np.repeat(np.arange(31), counts):
            sums |= {s + int(n) for s in sums if s + n <= room}
        chosen = packing.fullest(counts, room)
        assert sum(n * k for n, k in chosen.items()) == max(sums)
        assert all(k <= counts[n] for n, k in chosen.items())


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, packing.TOKENIZER_FILE)


TEXTS = [None, "", "Hello, World! it's 2024...", "A\u00a0b\u2003c\x1cd Éa\u0301 ΑΣ ΑΣ. 'tis <|endoftext|>x", "one two " * 3000, "word", "word", "ﬁ ½ 😀😀 a\u0301\n\n\tB"]


def test_word_memory_gives_the_tokenizers_ids(tokenizer, monkeypatch):
    from tokenizers import Tokenizer

    plain, own = Tokenizer.from_file(tokenizer), packing.WordTokenizer(tokenizer)
    monkeypatch.setattr(packing, "REMEMBERED", 5)
    for text in [*TEXTS, *TEXTS]:
        assert np.frombuffer(own.encode(text or ""), "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_sequences_are_gapless_and_full(spark, tokenizer):
    random = np.random.default_rng(1)
    texts = TEXTS + [" ".join(["one"] * int(n)) for n in random.integers(1, 300, 300)] + ["one two three"] * 100
    rows = [(k if k else 1, t, 0) for k, t in enumerate(texts)]  # document 1 occurs twice
    packed = packing.pack(spark.createDataFrame(rows, "doc_id long, text string, length int"), os.path.dirname(tokenizer), 512).toPandas()
    ids = packing.WordTokenizer(tokenizer)
    assert packed["length"].sum() == sum(len(ids.encode(t or "")) // 4 + 1 for t in texts)
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all() and sequence["length"].sum() <= 512
    assert packed["sequence_id"].nunique() <= -(-packed["length"].sum() // 512) + 1
    long = packed[packed["doc_id"] == 4].sort_values("piece")
    assert b"".join(long["tokens"]) == ids.encode(TEXTS[4]) + b"\1\0\0\0" and (long["length"].iloc[:-1] == 512).all()
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), os.path.dirname(tokenizer)).count() == 0


def test_mix_meets_the_targets(spark):
    random, rows = np.random.default_rng(2), []
    for source, docs in (("b", 400), ("a", 60), (None, 30), ("é", 5), ("z", 1)):
        rows += [(len(rows) + k, source, "w " * int(n)) for k, n in enumerate(random.integers(0, 200, docs))]
    rows += [(5000, "b", None), (5001, "empty", "")]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = mixing.mix(df).toPandas()
    source = {r[0]: r[1] for r in rows}
    got["source"] = got["doc_id"].map(source).fillna("\U0010ffff")
    assert len(got) == len(rows) and got["copies"].between(0, 2).all()
    weights, total, sums = [3, 1, 2], 1.5 * got["size"].sum(), {}
    for k, (name, part) in enumerate(sorted(got.groupby("source"))):
        sums[name] = [part["size"].sum(), weights[k % 3], part["target"].iloc[0], (part["copies"] * part["size"]).sum()]
    open_, target = dict(sums), {}
    while True:
        left = total - sum(target.values())
        level = left / sum(w for _, w, *_ in open_.values())
        over = [n for n, (size, w, *_) in open_.items() if w * level >= 2 * size]
        if not over:
            break
        target |= {n: 2 * open_.pop(n)[0] for n in over}
    target |= {n: w * level for n, (_, w, *_) in open_.items()}
    for name, (size, _, aimed, taken) in sums.items():
        assert aimed == pytest.approx(target[name]) and abs(taken - aimed) <= 200
    again = mixing.mix(df).toPandas()
    assert dict(zip(got["doc_id"], got["copies"])) == dict(zip(again["doc_id"], again["copies"]))
    clash = df.withColumn("copies", F.lit("own"))
    assert mixing.mixed(clash).where("copies = 'own'").count() == got["copies"].sum() and mixing.mixed(clash).columns == clash.columns
    assert mixing.mix(df.limit(0)).count() == 0


def test_documents_without_ids_take_part_in_the_mix(spark):
    rows = [(None, source, f"{k} " + "word " * 9) for k in range(40) for source in ("a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = mixing.mixed(docs, share=2.0, weights=(1,)).groupBy("source", "text").count().collect()
    assert len(got) == 80 and all(r["count"] == 2 for r in got)


def test_priors_tilt_the_rates(spark):
    rows = [(k, "ab"[k % 2], "w " * 50, 0.5 if k % 4 < 2 else 1.5) for k in range(400)]
    got = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, text string, prior double"), 1.0, (1,)).toPandas()
    got["prior"] = got["doc_id"].map({r[0]: r[3] for r in rows})
    mean = got.groupby("prior")["copies"].mean()
    assert got["copies"].sum() == 400 and mean[1.5] == pytest.approx(3 * mean[0.5], abs=0.05)


def test_rates_close_to_the_limit_are_found(spark):
    cells = [(0, 10, 1.0, 999, 19_995.0), (0, 10, 0.01, 1, 19_995.0), (1, 5, 3.0, 10, 100.0), (2, 5, 0.5, 8, 1.0), (2, 7, 4.0, 8, 1.0)]
    rates = mixing.balanced_rates(spark.createDataFrame(cells, "source_no int, size long, prior double, docs long, target double")).toPandas()
    reached = (rates["size"] * rates["docs"] * rates["rate"]).groupby(rates["source_no"]).sum()
    assert reached.tolist() == pytest.approx([19_995.0, 100.0, 1.0]) and rates["rate"].max() <= 2


def test_numbers_in_large_groups(spark):
    df = spark.range(1000).selectExpr("id", "id % 3 as key")
    got = shared.numbered(df, ["key"], ["id"], 1000, bucket_rows=20).toPandas()
    for _, part in got.groupby("key"):
        assert sorted(part["rank"]) == list(range(len(part)))


def test_linked_groups_of_a_long_chain(spark):
    links = [(k, k + 1) for k in range(0, 200)] + [(500, 500), (701, 700), (700, 702)] + [(900, k) for k in range(901, 1000)]
    got = {r["node"]: r["root"] for r in shared.linked_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{k: 0 for k in range(201)}, **{k: 700 for k in (700, 701, 702)}, **{k: 900 for k in range(900, 1000)}}


@pytest.fixture(params=[(16_384, 16_384), (60, 7)], ids=["one block", "many blocks"])
def block_sizes(request, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", request.param[0])
    monkeypatch.setattr(blocks, "BATCH_ROWS", request.param[1])


def vectors():
    random = np.random.default_rng(3)
    rows = [(k, random.standard_normal(16).round(2).tolist()) for k in range(600)]
    rows += [(k, rows[7][1]) for k in range(600, 640)]  # copies of one vector
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1.0, 2.0]]
    return rows + [(700 + k, v) for k, v in enumerate(odd)]


def test_exact_products(spark, block_sizes):
    df = spark.createDataFrame(vectors(), "vec_id long, vector array<double>")
    got = topk.highest(df, df.where("vec_id % 20 = 0")).toPandas()
    whole = {k: np.floor(256 * np.array(v)).astype(int) for k, v in vectors() if v and len(v) == 16 and None not in v and np.isfinite(v).all()}
    for q in (k for k in whole if k % 20 == 0):
        want = sorted((-int(whole[q] @ v), k) for k, v in whole.items() if k != q)[:5]
        mine = got[got["query_id"] == q].sort_values("rank")
        assert list(zip(-mine["score"], mine["vec_id"])) == want
    assert set(got["query_id"]) == {k for k in whole if k % 20 == 0}


@pytest.mark.parametrize("largest", [9, 10**5, 10**8], ids=["small", "large", "beyond exact floats"])
def test_threshold_search_picks_the_best_once(monkeypatch, largest):
    picked, best_of = [], topk.best_of
    monkeypatch.setattr(topk, "best_of", lambda *given: picked.append(1) or best_of(*given))
    random = np.random.default_rng(4)
    ids, stored = np.arange(300) // 2, random.integers(-largest, largest, (300, 8))  # each id occurs twice
    asked_ids, asked = np.array([3, 4, 999]), np.vstack([stored[6], np.zeros(8, int), stored[9]])
    found = list(zip(*topk.threshold_search(5)(ids, stored, asked_ids, asked)))
    want = []
    for q, query in enumerate(asked):
        want += [(q, k, -s) for s, k in sorted((-int(v @ query), int(k)) for k, v in zip(ids, stored) if k != asked_ids[q])[:5]]
    assert found == want and len(picked) == len(asked)


def test_nearest_vectors(spark, monkeypatch, block_sizes):
    monkeypatch.setattr(neighbours, "ENOUGH", 150)
    df = spark.createDataFrame(vectors(), "vec_id long, vector array<double>")
    got = neighbours.nearest(df, df.where("vec_id % 20 = 0")).toPandas()
    clean = {k: np.array(v) for k, v in vectors() if v and len(v) == 16 and None not in v and np.isfinite(v).all() and any(v)}
    cosine = lambda a, b: float(a @ b / np.linalg.norm(a) / np.linalg.norm(b))
    hits = total = 0
    for q in (k for k in clean if k % 20 == 0):
        want = sorted((-round(cosine(clean[q], v), 12), k) for k, v in clean.items() if k != q)[:5]
        mine = got[got["query_id"] == q].sort_values("rank")
        assert [cosine(clean[q], clean[k]) for k in mine["vec_id"]] == pytest.approx(list(mine["score"]))
        hits, total = hits + len({k for _, k in want} & set(mine["vec_id"])), total + 5
    assert hits >= 0.9 * total
    assert list(got[got["query_id"] == 620].sort_values("rank")["vec_id"]) == [7, 600, 601, 602, 603]
    assert neighbours.nearest(df.limit(0), df.limit(0)).count() == 0


@pytest.mark.parametrize("close, rotations", [(0, 2 * 6), (60, 6 * 6)], ids=["far apart", "close copies"])
def test_hash_strings_are_as_long_as_needed(monkeypatch, close, rotations):
    monkeypatch.setattr(neighbours, "TREES", 6)
    monkeypatch.setattr(neighbours, "ENOUGH", 40)
    made, qr = [], np.linalg.qr
    monkeypatch.setattr(np.linalg, "qr", lambda a: made.append(a.size // 64) or qr(a))
    random = np.random.default_rng(5)
    stored = np.vstack([random.standard_normal((300, 8)), np.arange(1, 9) + 1e-6 * random.standard_normal((close, 8))])
    ids, asked = np.arange(len(stored)), np.arange(0, len(stored), 7)
    found = list(zip(*neighbours.forest_search(5)(ids, stored, asked, stored[asked])))
    assert sum(made) == rotations

    # The same search with strings of full length.
    random, symbols = np.random.default_rng(8), []
    for _ in range(6):
        turned = stored @ qr(random.standard_normal((6, 8, 8)))[0]
        axis = np.abs(turned).argmax(2)
        symbols.append(2 * axis + (np.take_along_axis(turned, axis[..., None], 2)[..., 0] > 0))
    symbols, want = np.array(symbols), []
    for row, q in enumerate(asked):
        shares = (near for n in range(6, -1, -1) if (near := (symbols[:, :n] == symbols[:, :n, [q]]).all(1).any(0)).sum() >= 40)
        near = np.setdiff1d(np.flatnonzero(next(shares)), [q])
        cosines = stored[near] @ stored[q] / np.linalg.norm(stored[near], axis=1) / np.linalg.norm(stored[q])
        want += [(row, k) for k in near[np.argsort(-cosines)[:5]]]
    if close:  # cosines of close copies are equal but for rounding
        found, want = ([x[:2] for x in some if asked[x[0]] < 300] for some in (found, want))
    assert [x[:2] for x in found] == want
