"""Erasing authors' data from stored tables on request."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmart.functions.text import REPOST_PREFIX
from postmart.sources.landing import matches_post


def of_author(screen_name: Column, text: Column, handles: Sequence[str]) -> Column:
    """Whether a post is by one of the handles (exact case) or begins as a repost of one."""
    tests = [text.startswith(f"{REPOST_PREFIX}{h}: ") for h in handles]
    found = F.coalesce(screen_name.isin(*handles), F.lit(False))
    for test in tests:
        found = found | F.coalesce(test, F.lit(False))
    return found


def without_authors(tables: dict[str, DataFrame], handles: Sequence[str]) -> dict[str, DataFrame]:
    """``fetched_posts``, ``landing_lines``, ``post_facts`` and ``author_dim`` without the handles' rows.

    Reposts carry the author's words and go too; other authors' replies and
    mentions stay.  A raw line that is no valid post goes if it contains a
    handle anywhere.  All other rows stay as they are.
    """
    def in_text(value: Column) -> Column:
        found = F.lit(False)
        for handle in handles:
            found = found | value.contains(handle)
        return found

    erased = {
        "fetched_posts": of_author(F.col("user.screen_name"), F.col("text"), handles),
        "landing_lines": matches_post(
            F.col("value"), lambda post: of_author(post["user"]["screen_name"], post["text"], handles), in_text(F.col("value"))),
        "post_facts": of_author(F.col("screen_name"), F.col("text"), handles),
        "author_dim": F.coalesce(F.col("screen_name").isin(*handles), F.lit(False)),
    }
    return {name: tables[name].where(~rows) for name, rows in erased.items()}
