"""Column expressions used across jobs; all run inside the JVM except NFC folding."""

from postmart.functions.anchors import anchor_label, anchor_url, is_anchor
from postmart.functions.dates import (creation_instant, date_key, hour_start, register_to_datetime,
                                      utc_date, utc_date_of)
from postmart.functions.text import (has_hashtag, hashtags, is_repost, mentions, nfc,
                                     repost_origin, shingles, words)

__all__ = [
    "anchor_label", "anchor_url", "is_anchor", "creation_instant", "date_key", "hour_start",
    "register_to_datetime", "utc_date", "utc_date_of", "has_hashtag", "hashtags", "is_repost",
    "mentions", "nfc", "repost_origin", "shingles", "words",
]
