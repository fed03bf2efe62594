"""URL rules looked up in a sorted array of 64-bit digests.

The array, the rules' full strings and their verdicts are files that every
executor maps into memory, so that all its workers share one copy.  A URL's
possible rules are hashed and found by binary search; the stored strings then
rule out digest collisions.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable
from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SEPARATOR = "\0"


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to the path, query or fragment, A-Z lower-cased; empty if there is none."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """Text after the host up to the query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


class UrlRules:
    """Rules (host, path, verdict) in memory-mapped files.

    A rule fits its host and all subdomains if the URL's path starts with the
    rule's path.  The longest fitting rule wins; of equally long ones, that with
    the longer host.
    """

    def __init__(self, spark: SparkSession, rules: Iterable[tuple[str, str, str]]):
        by_key = {f"{host}{SEPARATOR}{path}": verdict for host, path, verdict in rules}
        keys = sorted(by_key, key=_digest)
        texts = [k.encode() for k in keys]
        self.path_sizes = sorted({len(k.split(SEPARATOR, 1)[1]) for k in keys})
        self.most_labels = max((k.split(SEPARATOR, 1)[0].count(".") + 1 for k in keys), default=1)
        self.verdicts = sorted(set(by_key.values()))
        arrays = {
            "digests": np.array([_digest(k) for k in keys], np.uint64),
            "ends": np.cumsum([0, *map(len, texts)], dtype=np.int64),
            "strings": np.frombuffer(b"".join(texts) or b"\0", np.uint8),
            "verdicts": np.array([self.verdicts.index(by_key[k]) for k in keys], np.int32),
        }
        # The driver's own folder holds the files only until Spark has handed them to the executors.
        folder, self.name = os.path.realpath(tempfile.mkdtemp(prefix="url-rules-")), uuid.uuid4().hex
        for part, array in arrays.items():
            np.save(file := f"{folder}/{self.name}-{part}.npy", array)
            spark.sparkContext.addFile(file)

    def find(self, hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        """The winning rule and its verdict for each URL; NULL where none fits."""
        digests, ends, strings, verdicts = _mapped(self.name)
        rows, keys = [], []
        for row, (host, path) in enumerate(zip(hosts, paths)):
            parts = host.rsplit(".", self.most_labels)[-self.most_labels:]  # no rule is for a longer name
            names = [".".join(parts[k:]) for k in range(len(parts))]
            found = [(name, path[:size]) for name in names for size in self.path_sizes if size <= len(path)]
            found.sort(key=lambda r: (len(r[0]) + len(r[1]), len(r[0])))
            rows += [row] * len(found)
            keys += [SEPARATOR.join(r) for r in found]
        probes = np.array([_digest(k) for k in keys], np.uint64)
        rule, verdict = [None] * len(hosts), [None] * len(hosts)
        first, last = np.searchsorted(digests, probes), np.searchsorted(digests, probes, "right")
        for k in np.flatnonzero(first < last):  # shortest rules first, so that the longest one stays
            for place in range(first[k], last[k]):
                if strings[ends[place]:ends[place + 1]].tobytes() == keys[k].encode():
                    rule[rows[k]] = keys[k].replace(SEPARATOR, "", 1)
                    verdict[rows[k]] = self.verdicts[verdicts[place]]
        return pd.DataFrame({"rule": rule, "verdict": verdict}, dtype=object)


def _digest(key: str) -> int:
    return xxhash.xxh64_intdigest(key.encode("utf-8", "surrogatepass"))


@cache
def _mapped(name: str) -> list[np.ndarray]:
    return [np.load(SparkFiles.get(f"{name}-{part}.npy"), mmap_mode="r") for part in ("digests", "ends", "strings", "verdicts")]


def judged(pages: DataFrame, rules: UrlRules, default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to rows with ``url``.

    URLs that no rule fits, NULL and malformed ones get the ``default`` verdict.
    Columns of these names are replaced.
    """
    @F.pandas_udf("rule string, verdict string")
    def find(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        return rules.find(hosts, paths)

    parts = pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    found = parts.withColumn("rule", find("host", "path"))
    return found.withColumns({"rule": F.col("rule.rule"), "verdict": F.coalesce("rule.verdict", F.lit(default))})
