"""Post-text expressions: hashtags, reposts, mentions, words and shingles.

A tag or mention boundary is any character that is not a Unicode letter,
digit or underscore.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

WORD_CHAR = r"[\p{L}\p{N}_]"
REPOST_PREFIX = "RT @"
_HASHTAG = r"(?<![\p{L}\p{N}_])#([\p{L}\p{N}_]+)"
_MENTION = r"(?<![\p{L}\p{N}_])@([A-Za-z0-9_]+)"
_REPOST_LEAD = r"^RT @[A-Za-z0-9_]+: "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_hashtag(text: Column | str, tag: str) -> Column:
    """Whether the text carries ``#tag`` as a whole tag, ignoring case (NULL is false)."""
    quoted = r"\Q" + tag.replace(r"\E", r"\E\\E\Q") + r"\E"
    pattern = rf"(?iu)(?<!{WORD_CHAR})#{quoted}(?!{WORD_CHAR})"
    return F.coalesce(_col(text).rlike(pattern), F.lit(False))


def is_repost(text: Column | str) -> Column:
    """Whether the text begins exactly with the repost prefix; NULL counts as ''."""
    return F.coalesce(_col(text), F.lit("")).startswith(REPOST_PREFIX)


def repost_origin(text: Column | str) -> Column:
    """Handle after 'RT @' up to the first ':' (the whole rest when there is none)."""
    rest = F.substring(_col(text), len(REPOST_PREFIX) + 1, 1 << 30)
    return F.substring_index(rest, ":", 1)


def hashtags(text: Column | str) -> Column:
    """Distinct lower-case tags of a text, without '#'."""
    return F.array_distinct(F.transform(F.regexp_extract_all(_col(text), F.lit(_HASHTAG), 1),
                                        lambda t: F.lower(t)))


def mentions(text: Column | str) -> Column:
    """Distinct lower-case handles mentioned in a text, after any leading 'RT @handle: '."""
    body = F.regexp_replace(_col(text), _REPOST_LEAD, "")
    return F.array_distinct(F.transform(F.regexp_extract_all(body, F.lit(_MENTION), 1),
                                        lambda t: F.lower(t)))


def words(text: Column | str) -> Column:
    """Lower-case words of a text split on white space (no empty words)."""
    trimmed = F.regexp_replace(F.lower(_col(text)), r"(?U)^\s+|\s+$", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"(?U)\s+"))


def shingles(word_list: Column | str, size: int = 3) -> Column:
    """Distinct runs of ``size`` consecutive words, joined by a space.

    Takes an array of words (see :func:`words`); give it a column computed in
    an earlier projection so the split is not repeated for every run.  A list
    with fewer words gives one shingle made of all its words.
    """
    w = _col(word_list)
    n = F.size(w)
    runs = F.transform(F.sequence(F.lit(1), n - size + 1),
                       lambda i: F.array_join(F.slice(w, i, size), " "))
    return F.when(n < size, F.array(F.array_join(w, " "))).otherwise(F.array_distinct(runs))


@F.pandas_udf(StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode NFC form of each text (Spark SQL has no normaliser built in)."""
    return text.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else s)
