"""Packing of tokenised documents into training sequences of fixed capacity.

Minimum bin slack: for each sequence, the longest remaining piece is joined by
the fullest combination of other lengths that still fits, found by subset sums
over a bit set.  Only the number of pieces of each length matters for that, so
one small histogram decides all sequences, and Spark deals the pieces out.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmart.llm.shared import numbered, saved

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_TEXT = 1
CAPACITY = 4096
#: Words whose tokens a worker remembers before it starts anew.
REMEMBERED = 400_000
#: Lower-case letters that are one code point in every normal form.
_LATIN = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_PLAIN_WORD = re.compile(rf"([{_LATIN}]+)([!-/:-@\[-`{{-~]*)")


class WordTokenizer(dict):
    """Token ids of words as bytes (little-endian unsigned 32-bit), remembered once computed.

    For tokenizers that ignore case, drop white space and split letters from
    punctuation.  Plain words go to the vocabulary's merges directly; any other
    word takes the tokenizer's full way.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {ord(c): as_bytes.pre_tokenize_str(c)[0][0] for c in _LATIN}

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        plain = _PLAIN_WORD.fullmatch(text.lower())
        if not plain:
            ids = self._packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        elif plain[1] == text:
            ids = self._packed([t.id for t in self.tokenizer.model.tokenize(text.translate(self.letters))])
        else:
            ids = self[plain[1].encode()] + (self[plain[2].encode()] if plain[2] else b"")
        self[word] = ids
        return ids

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """Ids of all tokens of ``text``."""
        if len(self) > REMEMBERED:
            self.clear()
        return b"".join(map(self.__getitem__, text.encode("utf-8", "replace").split()))


@cache
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def tokenised(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Cut every document's token ids, closed by an end token, into pieces of at most ``capacity``.

    One row per piece: piece_id (unique), doc_id, piece, start, length, tokens
    (little-endian unsigned 32-bit ids).  A NULL text counts as empty and gives
    the end token alone.
    """
    end = np.array([END_OF_TEXT], "<u4").tobytes()

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, next_id = _tokenizer(tokenizer_path), TaskContext.get().partitionId() << 33
        for frame in frames:
            for first in range(0, len(frame), 500):
                rows = []
                for doc_id, text in frame.iloc[first:first + 500].itertuples(index=False):
                    ids = tokenizer.encode(text or "") + end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        tokens = ids[at:at + 4 * capacity]
                        rows.append((next_id, doc_id, piece, at // 4, len(tokens) // 4, tokens))
                        next_id += 1
                yield pd.DataFrame(rows, columns=["piece_id", "doc_id", "piece", "start", "length", "tokens"])

    return docs.select("doc_id", "text").mapInPandas(
        cut, "piece_id long, doc_id long, piece int, start long, length long, tokens binary")


def fullest(counts: np.ndarray, room: int) -> dict[int, int]:
    """Lengths, with how often each, whose sum is the largest that fits ``room``.

    ``counts[n]`` pieces of length n are available.  Long lengths are tried first.
    """
    limit, sums, steps = (1 << room + 1) - 1, 1, []
    for length in np.flatnonzero(counts[:room + 1])[::-1].tolist():
        left, copies = min(int(counts[length]), room // length), 1
        while left:
            copies = min(copies, left)
            steps.append((length, copies, sums))
            sums |= sums << length * copies & limit
            left, copies = left - copies, copies * 2
        if sums >> room:
            break
    total, chosen = sums.bit_length() - 1, {}
    for length, copies, before in reversed(steps):
        if not before >> total & 1:
            total -= length * copies
            chosen[length] = chosen.get(length, 0) + copies
    return chosen


def sequence_plan(counts: np.ndarray, capacity: int) -> pd.DataFrame:
    """Places for all pieces: rows (length, rank, copies, sequence_id, offset).

    A row covers the pieces of ``length`` from ``rank`` on: ``copies`` of them
    side by side from ``offset`` in each sequence from ``sequence_id`` on.
    """
    counts, used, rows, sequence = counts.copy(), np.zeros_like(counts), [], 0
    while counts.any():
        longest = int(np.flatnonzero(counts)[-1])
        counts[longest] -= 1
        chosen = fullest(counts, capacity - longest)
        counts[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        repeats, offset = min(int(counts[n]) // k for n, k in chosen.items()), 0
        for length, copies in chosen.items():
            rows.append((length, int(used[length]), copies, sequence, offset))
            counts[length] -= copies * repeats
            used[length] += copies * repeats
            offset += copies * length
        sequence += repeats
    return pd.DataFrame(rows, columns=["length", "rank", "copies", "sequence_id", "offset"], dtype=np.int64)


def packed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored ``pieces`` (piece_id, length, ...)."""
    lengths = pieces.groupBy("length").count().collect()  # at most ``capacity`` rows
    counts = np.zeros(capacity + 1, np.int64)
    for row in lengths:
        counts[row["length"]] = row["count"]
    plan = sequence_plan(counts, capacity).sort_values(["length", "rank"]).to_numpy(np.int64)
    shared = pieces.sparkSession.sparkContext.broadcast(((plan[:, 0] << 48) + plan[:, 1], plan))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        keys, rows = shared.value
        row = rows[np.searchsorted(keys, (length.to_numpy() << 48) + rank.to_numpy(), "right") - 1]
        beyond = rank.to_numpy() - row[:, 1]
        return pd.DataFrame({"sequence_id": row[:, 3] + beyond // row[:, 2], "offset": row[:, 4] + beyond % row[:, 2] * row[:, 0]})

    ranked = numbered(pieces.select("length", "piece_id"), ["length"], ["piece_id"], int(counts.sum()))
    places = ranked.select("piece_id", place("length", "rank").alias("at")).select("piece_id", "at.*")
    return pieces.join(places, "piece_id")


def pack(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise and pack ``docs``: doc_id, piece, start, length, tokens, sequence_id, offset.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.  Rows
    that repeat a doc_id are packed as often as they occur.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return packed(saved(tokenised(docs, path, capacity), "token-pieces"), capacity).drop("piece_id")
