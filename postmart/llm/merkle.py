"""Merkle trees over a dataset: one per group of rows, and one over the groups' roots.

Rows are ranked inside their group.  The last digits of the rank are grouped away
one after the other, so that the rows of a block end up as one row of nested
structs, with a hash for every node.  The blocks' hashes are the next tree's leaves.
Siblings are then handed down from the root: each block is opened again, digit
by digit, into the rows it was made of.  No row holds more than one block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postmart.llm.shared import saved

#: Nodes that are hashed together, and levels of a block.
WIDTH = 8
LEVELS = 3


def hashed(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the joined ``parts``."""
    return F.sha2(F.concat(*parts), 256)


def row_hash(*values: Column) -> Column:
    """Hash of a row: each value with its length in UTF-8 bytes before it, NULL as ``-``."""
    def told(value: Column) -> Column:
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return hashed(*(told(value.cast("string")) for value in values))


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's hash and the siblings on its ``path``."""
    return F.aggregate(path, leaf, lambda node, level: hashed(level["left"], node, level["right"]))


def siblings(path: Column) -> Column:
    """All hashes on a ``path`` as one text, from leaf to root and from left to right."""
    return F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), "")


def _ranked(nodes: DataFrame, order: list[Column]) -> DataFrame:
    """Add ``rank`` (from 0) and ``total`` inside each ``group``, however large it is.

    The stored rows are sorted over all files.  Ranks then follow from the first
    number and the row count of each group in each file.
    """
    number, file = F.monotonically_increasing_id(), F.spark_partition_id()
    ranged = nodes.repartitionByRange("group", *order).sortWithinPartitions("group", *order)
    rows = saved(ranged.select("*", number.alias("number"), file.alias("file")), "merkle-order")
    earlier = Window.partitionBy("group").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("group", "file").agg(F.min("number").alias("first"), F.count("*").alias("rows")).select(
        "group", "file", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("rows").over(Window.partitionBy("group")).alias("total"))
    return rows.join(starts, ["group", "file"]).select(
        "group", "total", (F.col("number") + F.col("shift")).alias("rank"), "digest", "row")


def _blocks(nodes: DataFrame, levels: int) -> DataFrame:
    """One row per block of nodes: its hash, its rank among the group's blocks, and the nested nodes.

    A group's single remaining node is not hashed again.
    """
    digits = [F.pmod(F.floor(F.col("rank") / WIDTH ** k), F.lit(WIDTH)).cast("int").alias(f"digit{k}") for k in range(levels)]
    tree = nodes.select("group", "total", F.floor(F.col("rank") / WIDTH ** levels).alias("block"), *digits, "digest", "row").repartition("group", "block")
    for k in range(levels):
        keys = ["group", "total", "block", *(f"digit{j}" for j in range(k + 1, levels))]
        run = F.collect_list(F.struct(F.col(f"digit{k}").alias("digit"), "digest", "row"))
        tree = tree.groupBy(*keys).agg(F.array_sort(run, lambda a, b: a["digit"] - b["digit"]).alias("row"))
        joined = F.array_join(F.transform("row", lambda node: node["digest"]), "")
        tree = tree.withColumn("digest", F.when(F.col("total") > WIDTH ** k, F.sha2(joined, 256)).otherwise(joined))
    return tree.select("group", F.col("total").alias("nodes"), F.ceil(F.col("total") / WIDTH ** levels).alias("total"),
                       F.col("block").alias("rank"), "digest", "row")


def _opened(blocks: DataFrame, levels: int) -> DataFrame:
    """The nodes of all blocks again, each with the siblings on its way up in front of its block's ``path``."""
    for k in reversed(range(levels)):
        def placed(node: Column, place: Column) -> Column:
            digests = F.transform("row", lambda other: other["digest"])
            level = F.struct(F.array_join(F.slice(digests, 1, place), "").alias("left"),
                             F.array_join(F.slice(digests, place + 2, WIDTH), "").alias("right"))
            path = F.when(F.col("nodes") > WIDTH ** k, F.concat(F.array(level), "path")).otherwise(F.col("path"))
            return F.struct(path.alias("path"), node["digest"].alias("digest"), node["row"].alias("row"))

        blocks = blocks.select("group", "nodes", "top", "root", F.inline(F.transform("row", placed)))
    return blocks


def _placed(nodes: DataFrame, levels: int, grouped: bool) -> DataFrame:
    """Add ``top`` (the group's root), ``root`` (of all groups) and ``path`` to ranked nodes."""
    blocks = saved(_blocks(nodes, levels), "merkle-blocks")
    if not blocks.where("total > 1").isEmpty():
        above = _placed(blocks.withColumn("row", F.struct("rank")), levels, grouped).select(
            "group", "row.rank", "top", "root", "path")
    elif grouped:
        tops = _ranked(blocks.select(F.lit("").alias("group"), "digest", F.struct("group").alias("row")), [F.col("row.group")])
        above = _placed(tops, levels, False).select(
            "row.group", F.lit(0).cast("long").alias("rank"), F.col("digest").alias("top"), "root", "path")
    else:
        none = F.array().cast("array<struct<left:string,right:string>>")
        return _opened(blocks.select("*", F.col("digest").alias("top"), F.col("digest").alias("root"), none.alias("path")), levels)
    # A block and what lies above it are two rows of one key.
    both = blocks.select("group", "rank", "nodes", "row").unionByName(above, allowMissingColumns=True)
    whole = both.groupBy("group", "rank").agg(*(F.first(name, ignorenulls=True).alias(name) for name in ("nodes", "row", "top", "root", "path")))
    return _opened(whole, levels)


def with_proofs(rows: DataFrame, digest: str, group: str, order: list[str], levels: int = LEVELS) -> DataFrame:
    """Add each row's place in the dataset's Merkle tree: ``subroot``, ``root`` and ``path``.

    ``digest`` names the column with the rows' own hashes.  The rows of each ``group``
    value (text; NULL is one, and the first) form a tree in ascending ``order``, NULLs
    first and equal rows by hash; ``subroot`` is its root.  The trees' roots, sorted
    by group, form the tree of ``root``.  In both, eight consecutive nodes have one
    parent; the last run may be shorter, and a single node is the root itself.
    ``path`` lists the hashes to the left and to the right of each node on the way
    from the row to ``root``, see :func:`folded`.  Columns of ``rows`` that have the
    names of the new ones are replaced.  An empty table gives no rows.
    """
    named = F.coalesce(F.concat(F.lit("="), group), F.lit(""))
    nodes = saved(rows.select(named.alias("group"), F.col(digest).alias("digest"), F.struct(*rows.columns).alias("row")), "merkle-leaves")
    placed = _placed(_ranked(nodes, [*(F.col(f"row.`{name}`") for name in order), F.col("digest")]), levels, True)
    kept = [F.col(f"row.`{name}`") for name in rows.columns if name not in ("subroot", "root", "path")]
    return placed.select(*kept, F.col("top").alias("subroot"), "root", "path")
