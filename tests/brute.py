"""Plain-Python statements of what the jobs compute, used as references in tests.

They read the Parquet tables with pyarrow and loop over rows, so they share
no code with the Spark jobs under test.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pyarrow.parquet as pq
import regex

WORD = r"[\p{L}\p{N}_]"


def rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def utc_date(text):
    inst = creation_instant(text)
    return None if inst is None else inst.date()


def creation_instant(text):
    if text is None:
        return None
    t = text.strip()
    t = regex.sub(r"(?i)^(mon|tue|wed|thu|fri|sat|sun),?\s+", "", t)
    for fmt in ("%b %d %H:%M:%S %z %Y", "%d %b %Y %H:%M:%S %z"):
        try:
            return dt.datetime.strptime(t, fmt).astimezone(dt.timezone.utc)
        except ValueError:
            pass
    return None


def anchor(source):
    if source is None:
        return None, None
    m = regex.match(r"(?s)^<a(?:\s[^>]*)?>(.*?)</a>", source)
    if not m:
        return "", ""
    h = regex.match(r'^<a\s[^>]*?href="([^"]*)"', source)
    return m.group(1), (h.group(1) if h else "")


def has_tag(text, tag="covid19"):
    if text is None:
        return False
    return regex.search(rf"(?i)(?<!{WORD})#{regex.escape(tag)}(?!{WORD})", text) is not None


def is_repost(text):
    return (text or "").startswith("RT @")


def tags(text):
    return {t.lower() for t in regex.findall(rf"(?<!{WORD})#({WORD}+)", text or "")}


RAW_ORDER = ["created_at", "id_str", "text", "metadata", "source", "in_reply_to_status_id",
             "in_reply_to_status_id_str", "in_reply_to_user_id", "in_reply_to_user_id_str",
             "in_reply_to_screen_name", "user", "geo", "coordinates", "place", "contributors",
             "is_quote_status", "favorited", "retweeted"]
USER_ORDER = ["id", "id_str", "name", "screen_name", "location", "description", "url",
              "followers_count", "friends_count", "created_at"]


def _n(v):
    """Sort key with NULL lowest; structs compare field by field."""
    if v is None:
        return (0,)
    if isinstance(v, dict):
        return (1, tuple(_n(v.get(f)) for f in USER_ORDER))
    return (1, v)


def _rank(r):
    return (r["fetched_at"], _n(r["retweet_count"]), _n(r["favorite_count"]))


def latest(fetched, carried=None):
    """id -> (latest row, number of distinct runs).

    Ties on the ranking columns fall to the carried columns in stored order,
    NULL lowest, as the jobs break them; ``user.x`` carries only that field.
    """
    leaves = {}
    for c in (RAW_ORDER if carried is None else carried):
        root, _, leaf = c.partition(".")
        if not leaf:
            leaves[root] = None
        elif leaves.get(root, []) is not None:
            leaves.setdefault(root, []).append(leaf)
    rest = [c for c in RAW_ORDER if c in leaves]

    def part(r, c):
        if leaves[c] is None:
            return _n(r[c])
        return (1, tuple(_n((r[c] or {}).get(f)) for f in leaves[c]))

    def key(r):
        return _rank(r) + tuple(part(r, c) for c in rest)
    best, runs = {}, defaultdict(set)
    for r in fetched:
        if r["id"] is None:
            continue
        runs[r["id"]].add(r["fetched_at"])
        if r["id"] not in best or key(r) > key(best[r["id"]]):
            best[r["id"]] = r
    return {k: (v, len(runs[k])) for k, v in best.items()}
