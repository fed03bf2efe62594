"""postmart: a Spark-native ELT and analytics library for hashtag-search posts.

Raw search results (typed rows or raw JSON lines) are filtered to original posts
carrying a hashtag, flattened into a bronze table, folded into curated (silver)
post, author, client-app and calendar tables by keyed upserts, and published as
a reporting star schema with aggregate reports.  Every job is a DataFrame plan;
I/O happens only at the edges.
"""

__version__ = "0.1.0"
