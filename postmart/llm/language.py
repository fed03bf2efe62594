"""Language identification with one Bloom filter that holds a bit per language.

Every slot of the filter is a mask with one bit for each language, in as many words as needed.  An n-gram
sets its languages' bits in a few slots; combining those slots with AND gives
all languages that contain the n-gram at once.  A text's language is the one
that contains most of its n-grams, after subtracting the hits that the filter's
fill would give by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: Code points looked at together; bounds the memory that a very long text takes.
CHUNK = 1 << 20
#: The bits of each byte value.
_BITS = np.arange(256)[:, None] >> np.arange(8) & 1
_MULTIPLIERS = tuple(np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))


@cache
def _letters() -> np.ndarray:
    """Lower-case code point of each letter; 0 for anything else."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(char.lower()[0])
    return table


def grams(text: str, size: int) -> Iterator[np.ndarray]:
    """Codes of all n-grams of letters and word borders in ``text``, in bounded pieces.

    Every letter is in the middle of one n-gram, so even a text of one letter has
    one; n-grams without a letter there are left out.
    """
    before, after = " " * (size // 2), " " * (size - 1 - size // 2)
    for start in range(0, len(text), CHUNK):
        piece = before * (not start) + text[max(0, start - size + 1):start + CHUNK] + after * (start + CHUNK >= len(text))
        codes = _letters()[np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), "<u4")].astype(np.uint64)
        count = len(codes) - size + 1
        if count < 1:
            continue
        joined = codes[:count].copy()
        for k in range(1, size):
            joined = joined * np.uint64(0x110001) + codes[k:k + count]
        yield joined[codes[size // 2:size // 2 + count] > 0]


@dataclass(frozen=True)
class LanguageFilter:
    """A Bloom filter over n-grams whose slots are language masks."""

    languages: tuple[str, ...]
    size: int
    slots: np.ndarray
    chance: np.ndarray

    @classmethod
    def build(cls, contents: dict[str, np.ndarray], size: int) -> LanguageFilter:
        """``contents`` maps languages to the codes of their n-grams."""
        languages = tuple(sorted(contents))
        most = max((len(v) for v in contents.values()), default=0)
        slots = np.zeros((-(-len(languages) // 64), 1 << max(10, (8 * most).bit_length())), np.uint64)
        fill = np.zeros(len(languages))
        for k, language in enumerate(languages):
            word, bit = slots[k // 64], np.uint64(k % 64)
            for places in cls._places(np.asarray(contents[language], np.uint64), len(word)):
                word[places] |= np.uint64(1) << bit
            fill[k] = np.mean(word >> bit & np.uint64(1))
        return cls(languages, size, slots, fill ** len(_MULTIPLIERS))

    @staticmethod
    def _places(codes: np.ndarray, slots: int) -> Iterator[np.ndarray]:
        shift = np.uint64(64 - slots.bit_length() + 1)
        for multiplier in _MULTIPLIERS:
            yield (codes ^ codes >> np.uint64(29)) * multiplier >> shift

    def hits(self, text: str) -> tuple[np.ndarray, int]:
        """N-grams of ``text`` that each language's filter contains, and the number of all."""
        found, total = np.zeros((len(self.slots), 64), np.int64), 0
        used = [range(min(8, -(-(len(self.languages) - 64 * k) // 8))) for k in range(len(self.slots))]
        for codes in grams(text, self.size):
            places = list(self._places(codes, self.slots.shape[1]))
            for word, sums, octets in zip(self.slots, found, used):
                masks = reduce(np.bitwise_and, (word[p] for p in places))
                for octet in octets:
                    held = (masks >> np.uint64(8 * octet) & np.uint64(255)).astype(np.uint8)
                    sums[8 * octet:8 * octet + 8] += np.bincount(held, minlength=256) @ _BITS
            total += len(codes)
        return found.reshape(-1)[:len(self.languages)], total

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and score from 0 to 1; ``und`` and 0 for a text without letters.

        The score is the share of n-grams that the language holds beyond chance.
        """
        found, total = self.hits(text or "")
        if not total or not self.languages:
            return UNDETERMINED, 0.0
        real = (found / total - self.chance) / np.maximum(1 - self.chance, 1e-9)
        best = int(real.argmax())
        return self.languages[best], float(min(1.0, max(0.0, real[best])))


def learn(labelled: DataFrame, size: int = 4, sample_docs: int = 3000, min_share: float = 0.01) -> LanguageFilter:
    """Fit a filter to ``labelled`` rows (text, lang).

    About ``sample_docs`` different texts of each language, chosen by their hash,
    are read for it.  A language contains the n-grams that occur in at
    least ``min_share`` of its documents, which leaves out stray foreign lines
    and bounds the filter by the length of the sampled texts, not by their number.
    """
    labelled = labelled.where("text is not null and lang is not null")
    different = labelled.select("lang", F.xxhash64("text").alias("text")).distinct()
    docs = {r["lang"]: r["count"] for r in different.groupBy("lang").count().collect()}
    if not docs:
        return LanguageFilter.build({}, size)
    rates = F.create_map(*(F.lit(x) for lang, n in docs.items() for x in (lang, min(1.0, sample_docs / n))))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / float(1 << 20)
    sample = labelled.where(draw < rates[F.col("lang")]).select("lang", "text").distinct()

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, texts in frame.groupby("lang")["text"]:
                for start in range(0, len(texts), 200):
                    seen = [np.unique(np.concatenate([np.zeros(0, np.uint64), *map(np.unique, grams(text, size))]))
                            for text in texts.iloc[start:start + 200]]
                    codes, docs = np.unique(np.concatenate(seen), return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": codes.view(np.int64), "docs": docs})

    sizes = sample.groupBy("lang").agg(F.count("*").alias("docs"))
    counts = sample.mapInPandas(count, "lang string, gram long, docs long").groupBy("lang", "gram").agg(
        F.sum("docs").alias("holders"))
    common = counts.join(F.broadcast(sizes), "lang").where(F.col("holders") >= F.col("docs") * min_share)
    found = common.select("lang", "gram").toPandas()
    return LanguageFilter.build({lang: part["gram"].to_numpy().view(np.uint64) for lang, part in found.groupby("lang")}, size)


def predicted(text: Column, model: LanguageFilter, spark) -> Column:
    """Struct (lang, score) predicted for ``text`` alone."""
    shared = spark.sparkContext.broadcast(model)

    # Texts are taken from the Arrow batch one by one, which takes half the memory of a pandas column.
    @F.arrow_udf("lang string, score double")
    def of(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(text.as_py()) for text in texts]
        return pa.StructArray.from_arrays([pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())], ["lang", "score"])

    # Spark computes such a function once a row, however often the struct's fields are used.
    return of.asNondeterministic()(text)


def least_scores(scored: DataFrame) -> dict[str, float]:
    """The score below which a text is in none of the learned languages, for each language predicted.

    ``scored`` has lang and found, the :func:`predicted` struct.  The threshold is half
    of what 95% of the language's labelled rows reach, so neither unusual texts nor a
    few wrong labels decide it.
    """
    reached = scored.where("lang = found.lang").groupBy("lang").agg(F.percentile_approx("found.score", 0.05).alias("score"))
    return {r["lang"]: r["score"] / 2 for r in reached.collect()}
