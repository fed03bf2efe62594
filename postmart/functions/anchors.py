"""Client-app anchors such as ``<a href="https://x.example" rel="nofollow">X</a>``.

The label is the text between the first '>' and the following '</a>', kept as
is; the URL is the whole ``href`` value, whether or not ``rel`` follows.  Text
that is not an anchor gives '' for both, and NULL gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ANCHOR = r"(?s)^<a(?:\s[^>]*)?>(.*?)</a>"
_HREF = r'^<a\s[^>]*?href="([^"]*)"'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_anchor(source: Column | str) -> Column:
    return _col(source).rlike(_ANCHOR)


def anchor_label(source: Column | str) -> Column:
    """Label of a client anchor; '' for other text, NULL for NULL."""
    return F.regexp_extract(_col(source), _ANCHOR, 1)


def anchor_url(source: Column | str) -> Column:
    """Full href of a client anchor; '' for other text, NULL for NULL."""
    c = _col(source)
    return F.when(c.isNull(), F.lit(None).cast("string")).when(
        is_anchor(c), F.regexp_extract(c, _HREF, 1)).otherwise(F.lit(""))
