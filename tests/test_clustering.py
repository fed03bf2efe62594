"""Layout of the stored posts by day and author."""

from collections import Counter

from postmart import jobs


def test_lookups_skip_most_files(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    found = jobs.post_table_clustering(spark, root).collect()
    posts = jobs.post_facts(spark, root).select("id_periodo", "screen_name").collect()
    held = Counter((name, r[name]) for r in posts for name in ("id_periodo", "screen_name") if r[name] is not None)
    assert {(r["column_name"], r["value"]): r["rows"] for r in found} == held
    for column in ("id_periodo", "screen_name"):
        files = [r["files"] for r in found if r["column_name"] == column]
        assert sum(files) / len(files) <= found[0]["files_total"] / 2
    assert all(1 <= r["files"] <= r["files_total"] <= 16 for r in found)
