"""Documents whose word shingles overlap almost entirely, found with signature trees.

Two sets with few different shingles agree in at least one of slightly more parts of
all possible shingles.  Sets that share such a part form a family, directly or
through others, and families are dealt over blocks of bounded size.

In each block the sets are the leaves of a tree.  A node holds the OR of its sets'
bitmaps and the range of their sizes, which bound how much any set below it can
overlap with any set below another node.  The tree is joined with itself from
the root; pairs of nodes that cannot reach the wanted overlap are left out, as are
those whose sets are all linked already.  What remains is compared exactly.
"""

from __future__ import annotations

from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postmart.llm.shared import likely_rows, linked_groups, saved

#: Children of a node.
FANOUT = 8
#: Node pairs that are compared at a time.
CHUNK = 1 << 14
#: Load of a block: its shingles, and so many more for each set.
BLOCK_LOAD, SET_LOAD = 1 << 21, 512
#: Sets of a split family that are in all of its blocks, on average.
ANCHORS = 64
#: Parts beyond the needed number, in case some stay empty.
SPARE_PARTS = 3


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of a text's different shingles of ``words`` words; A-Z count as a-z.

    A text with fewer words is one shingle, one without words has none.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    size = min(words, len(parts))
    shingles = map(b" ".join, zip(*(islice(parts, k, None) for k in range(size))))
    return np.unique(np.fromiter(map(xxhash.xxh64_intdigest, shingles), np.uint64))


def _mixed(x: np.ndarray) -> np.ndarray:
    """The numbers with all their bits spread (the final steps of SplitMix64)."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def set_hash(shingles: np.ndarray) -> int:
    """A hash of a set as a signed 64-bit integer."""
    return int(_mixed(shingles).sum().view(np.int64))


def size_classes(percent: int, largest: int) -> list[int]:
    """Greatest sizes of consecutive classes: similar sets are in one class or in two neighbouring ones."""
    ends = [0]
    while ends[-1] < largest:
        ends.append((ends[-1] + 1) * 100 // percent)
    return ends


def part_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two sets with a Jaccard similarity of ``percent`` or more share at least one.

    For each two neighbouring size classes, all possible shingles are cut into more
    parts than similar sets can have different shingles; a key is the hash of one part's shingles.
    """
    ends, keys, mixed = size_classes(percent, len(shingles)), [], _mixed(shingles)
    own = len(ends) - 1
    following = (ends[own] + 1) * 100 // percent
    for pair, largest in ((own - 1, ends[own]), (own, following)):
        different = 2 * largest * (100 - percent) // (100 + percent)
        parts = different + 1 + SPARE_PARTS
        part = (mixed >> np.uint64(20)) % np.uint64(parts)
        sums, filled = np.zeros(parts, np.uint64), np.zeros(parts, bool)
        np.add.at(sums, part, mixed)
        filled[part] = True
        named = _mixed(sums ^ _mixed(np.arange(parts, dtype=np.uint64) + np.uint64(pair << 40)))
        keys.append(named[filled])
        if filled.sum() <= different:  # equal parts could all be empty
            keys.append(_mixed(np.array([(pair << 40) + (1 << 39)], np.uint64)))
    return np.concatenate(keys)


def _described(text: Column, words: int, percent: int) -> Column:
    """Each text's number of shingles, a hash of its set, and its keys (none if only equal sets can be similar)."""

    @F.pandas_udf("n_shingles long, node long, keys array<long>")
    def of(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            found = shingle_set(t, words)
            node = set_hash(found) if len(found) else None
            # A set of n differs from one of n + 1 by one shingle at least.
            alone = (2 * len(found) + 1) * (100 - percent) < 100 + percent
            rows.append((len(found), node, None if alone else part_keys(found, percent).view(np.int64)))
        sizes, nodes, keys = zip(*rows)
        return pd.DataFrame({"n_shingles": sizes, "node": pd.array(nodes, "Int64"), "keys": pd.Series(keys, dtype=object)})

    return of(text)


def _levels(tokens: list[np.ndarray]) -> list[dict[str, np.ndarray]]:
    """The tree over the sets, from the leaves up to the root."""
    sizes = np.array([len(t) for t in tokens])
    words = 1 << max(4, int(np.median(sizes)).bit_length() - 2)  # 16 to 32 bits a shingle
    bits, joined = np.zeros((len(tokens), words), np.uint64), np.concatenate(tokens)
    place = np.repeat(np.arange(len(tokens)) * words, sizes) + (joined >> np.uint64(6)).astype(np.int64) % words
    np.bitwise_or.at(bits.reshape(-1), place, np.uint64(1) << (joined & np.uint64(63)))
    level = {"bits": bits, "least": sizes, "most": sizes, "hidden": sizes - np.bitwise_count(bits).sum(1, dtype=np.int64)}
    levels = [level]
    while len(level["least"]) > 1:
        starts = np.arange(0, len(level["least"]), FANOUT)
        level = {"bits": np.bitwise_or.reduceat(level["bits"], starts), "least": np.minimum.reduceat(level["least"], starts),
                 "most": np.maximum.reduceat(level["most"], starts), "hidden": np.maximum.reduceat(level["hidden"], starts)}
        levels.append(level)
    return levels


def _possible(level: dict[str, np.ndarray], i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
    """Whether some set below node i can be similar to one below node j."""
    least, most = level["least"], level["most"]
    fits = (100 * most[i] >= percent * least[j]) & (100 * most[j] >= percent * least[i])
    # Shingles beyond one for each bit are hidden; any of them may be shared.
    shared = np.bitwise_count(level["bits"][i] & level["bits"][j]).sum(1, dtype=np.int64) + np.minimum(level["hidden"][i], level["hidden"][j])
    return fits & (shared * (100 + percent) >= percent * (least[i] + least[j]))


def tree_links(tokens: list[np.ndarray], percent: int, label: np.ndarray, asked: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all similar sets of which one is ``asked``; sets of equal ``label`` count as linked.

    Sets that are next to each other should be alike.
    """
    levels, label, links = _levels(tokens), label.copy(), []
    values, codes = np.unique(np.concatenate(tokens), return_inverse=True)
    codes = np.split(codes, np.cumsum([len(t) for t in tokens])[:-1])
    marked, last = np.zeros(len(values), bool), None

    def compare(i: int, j: int) -> None:
        nonlocal last
        if label[i] == label[j]:
            return
        if last != i:
            if last is not None:
                marked[codes[last]] = False
            marked[codes[i]], last = True, i
        common = np.count_nonzero(marked[codes[j]])
        if 100 * common >= percent * (len(codes[i]) + len(codes[j]) - common):
            links.append((i, j))
            label[label == label[j]] = label[i]

    for i in range(len(tokens) - 1):
        if asked[i] or asked[i + 1]:
            compare(i, i + 1)
    for depth, level in enumerate(levels):
        starts = np.arange(0, len(label), FANOUT ** depth)
        level |= {"low": np.minimum.reduceat(label, starts), "high": np.maximum.reduceat(label, starts), "asked": np.logical_or.reduceat(asked, starts)}
    root = np.zeros(1, np.int64)
    todo = [(len(levels) - 1, root, root)]
    while todo:
        depth, i, j = todo.pop()
        level = levels[depth]
        one = (level["low"][i] == level["high"][i]) & (level["low"][j] == level["high"][j]) & (level["low"][i] == level["low"][j])
        open_ = ~one & (level["asked"][i] | level["asked"][j])
        i, j = i[open_], j[open_]
        met = (i == j) & (depth > 0) | _possible(level, i, j, percent)
        i, j = i[met], j[met]
        if depth == 0:
            new = label[i] != label[j]
            for a, b in zip(i[new].tolist(), j[new].tolist()):
                compare(a, b)
            continue
        below = len(levels[depth - 1]["least"])
        a, b = (x.reshape(-1, FANOUT, FANOUT) for x in np.broadcast_arrays(
            (i[:, None] * FANOUT + np.arange(FANOUT))[:, :, None], (j[:, None] * FANOUT + np.arange(FANOUT))[:, None, :]))
        real = (a < below) & (b < below) & ((i != j)[:, None, None] | (a <= b))
        a, b = a[real], b[real]
        todo += [(depth - 1, a[k:k + CHUNK], b[k:k + CHUNK]) for k in range(0, len(a), CHUNK)]
    return links


def _block_links(sets: DataFrame, keys: list[str], percent: int) -> DataFrame:
    """Links (a, b) inside each group of ``sets``: node, family, tokens, label, asked."""

    def run(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("asked", ascending=False).drop_duplicates("node")
        block = block.assign(first=block["tokens"].map(lambda t: t[0])).sort_values(["family", "first", "node"])
        tokens, nodes = [np.asarray(t).view(np.uint64) for t in block["tokens"]], block["node"].to_numpy()
        links = tree_links(tokens, percent, pd.factorize(block["label"])[0], block["asked"].to_numpy())
        a, b = np.array(links, int).reshape(-1, 2).T
        return pd.DataFrame({"a": nodes[a], "b": nodes[b]})

    return sets.groupBy(*keys).applyInPandas(run, "a long, b long")


def _families(described: DataFrame) -> DataFrame:
    """Nodes that share a key with another one, directly or through others: node, root."""
    keyed = described.where("keys is not null").select("node", F.explode("keys").alias("key")).repartition("key")
    shared = keyed.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first != last")
    return linked_groups(keyed.join(shared, "key").select(F.col("node").alias("a"), F.col("first").alias("b")))


def _dealt(count: Column, load: int) -> Column:
    return F.ceil(count / load).cast("int")


def similar_links(docs: DataFrame, described: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) between nodes that connect all similar sets."""
    spark, load = docs.sparkSession, F.col("n_shingles") + SET_LOAD
    one_each = described.where("keys is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"))
    known = saved(_families(described).join(one_each, "node").withColumnRenamed("root", "family"), "shingle-families")
    loads = known.groupBy("family").agg(_dealt(F.sum(load), BLOCK_LOAD).alias("parts"), F.count("*").alias("sets"))
    blocks = (known.agg(F.sum(load)).first()[0] or 0) // BLOCK_LOAD + 1
    # Small families share blocks.  Some sets of a split family are in all of its blocks and connect them.
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    anchor = F.pmod(F.hash("node"), F.col("sets")) < ANCHORS
    placed = known.join(loads, "family").select(
        "node", "doc_id", "family", "parts", own.alias("part"),
        F.when(F.col("parts") == 1, F.pmod(F.xxhash64("family"), F.lit(blocks))).otherwise(F.col("family")).alias("home"),
        F.when((F.col("parts") > 1) & anchor, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(own)).alias("visits"))

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def tokens(texts: pd.Series, nodes: pd.Series) -> pd.Series:
        found = (shingle_set(t, words) for t in texts)
        return pd.Series([t.view(np.int64) if len(t) and set_hash(t) == node else None for t, node in zip(found, nodes)], dtype=object)

    # Where rows repeat a doc_id, only the text that the node stands for counts.
    texts = likely_rows(docs.select("doc_id", "text"), placed.select("doc_id"), "doc_id").join(placed, "doc_id")
    sets = saved(texts.withColumn("tokens", tokens("text", "node")).drop("text", "doc_id").where("tokens is not null"), "shingle-sets")
    visiting = sets.withColumn("part", F.explode("visits")).withColumns({"label": F.col("node"), "asked": F.lit(True), "split": F.col("parts") > 1})
    links = saved(_block_links(visiting, ["split", "home", "part"], percent), "shingle-links")
    split = sets.where("parts > 1")
    if split.isEmpty():
        return links
    # In split families, sets outside the largest linked group are compared with the other blocks too.
    groups = linked_groups(links)
    named = saved(split.join(groups, "node", "left").withColumn("label", F.coalesce("root", "node")).drop("root"), "shingle-labels")
    counts = named.groupBy("family", "label").count().groupBy("family").agg(
        F.max_by("label", F.struct("count", "label")).alias("main"), (F.sum("count") - F.max("count")).alias("others"))
    spread = named.join(counts.where("others > 0"), "family").withColumn("batches", _dealt(F.col("others") * SET_LOAD * 4, BLOCK_LOAD))
    stored = spread.select("*", F.lit(False).alias("asked"), F.explode(F.sequence(F.lit(0), F.col("batches") - 1)).alias("batch"))
    asked = spread.where("label != main").withColumn("batch", F.pmod(F.xxhash64("node"), F.col("batches")).cast("int")).select(
        "*", F.lit(True).alias("asked"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("to"))
    columns = ["node", "family", "tokens", "label", "asked", "part", "batch"]
    both = stored.select(columns).union(asked.withColumn("part", F.col("to")).select(columns))
    return links.union(saved(_block_links(both, ["family", "part", "batch"], percent), "shingle-links"))


def similar_documents(docs: DataFrame, words: int = 3, percent: int = 90) -> DataFrame:
    """Groups of documents with similar shingle sets: doc_id, n_shingles, component_id.

    Two documents are linked if the shingles they share are at least ``percent``
    per cent of all shingles that either has.  ``component_id`` is the smallest
    doc_id reachable over links.  Texts that are NULL, empty or blank have no shingles
    and are linked with nothing.  Rows that repeat a doc_id all stay, each with the
    group of its text.  A row without a doc_id is only linked with equal sets.
    """
    docs = docs.select("doc_id", "text")
    described = saved(docs.select("doc_id", _described(F.col("text"), words, percent).alias("d")).select("doc_id", "d.*"), "shingle-keys")
    groups = linked_groups(similar_links(docs, described, words, percent))
    nodes = described.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first")).join(groups, "node", "left")
    firsts = nodes.select("node", F.coalesce("root", "node").alias("root"), "first")
    named = firsts.join(firsts.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("node", "component_id")
    return described.join(named, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
