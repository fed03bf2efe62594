"""Loads that account for every landed line (short lines are made up for the test)."""

import json

import pytest
from postmart.operators.filters import search_batch
from postmart.plans import daily, reconciled
from postmart.session import new_output_root

WHEN = "Tue Aug 23 10:00:00 +0000 2022"


def landed(spark):
    def post(text, when=WHEN, **more):
        return json.dumps({"id": 1, "text": text, "created_at": when, **more})

    days = {
        "fetch_date=2024-05-01/": [post("a #covid19"), post("a #covid19"), post("RT @x: #covid19", "soon"), "", "{", post("b", "soon"),
                                   post("c #covid19", "soon"), post("d #COVID19!", retweet_count="2")],
        "fetch_date=2024-05-02/": [post("e #covid19")],
        "fetch_date=2024-05-03/": [post(None)],
        "": [post("f #covid19"), None],
    }
    rows = [(f"landing/{day}a.jsonl", k, line) for day, lines in days.items() for k, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "file_name string, line_no long, value string")


def test_every_line_counts_once(spark):
    out, dbs = new_output_root(spark, "reconciled-test"), daily.Databases("reconciled_a")
    got = {str(r[0]): tuple(r[1:]) for r in reconciled.load_landed(spark, landed(spark), out, dbs).collect()}
    assert got == {"2024-05-01": (8, 3, 1, 1, 1, 2), "2024-05-02": (1, 0, 0, 0, 0, 1), "2024-05-03": (1, 0, 0, 1, 0, 0), "None": (2, 1, 0, 0, 0, 1)}
    assert [r.text for r in spark.table("reconciled_a.posts_recent").collect()] == ["e #covid19"]
    assert spark.table("reconciled_a.posts_recent").columns == daily.BRONZE_SCHEMA.names
    assert spark.read.parquet(f"{out}/quarantine").where("reason is not null").count() == 5


@pytest.mark.parametrize("lost", ["bronze", "quarantine", "typed"])
def test_a_load_that_loses_a_row_replaces_nothing(spark, monkeypatch, lost):
    dbs = daily.Databases(f"reconciled_{lost}")
    reconciled.load_landed(spark, landed(spark).where("file_name like '%05-01%'"), new_output_root(spark, "reconciled-test"), dbs)
    write = reconciled.write_new

    def losing(rows, path, partition_by=None):
        return write(rows.limit(1) if path.endswith(lost) else rows, path, partition_by)

    def losing_count(rows, path, partition_by=None):
        return counted_write(rows.limit(1), path, partition_by)

    counted_write = reconciled._counted_write
    if lost == "quarantine":
        monkeypatch.setattr(reconciled, "_counted_write", losing_count)
    else:
        monkeypatch.setattr(reconciled, "write_new", losing)
    with pytest.raises(reconciled.UnbalancedLoadError):
        reconciled.load_landed(spark, landed(spark), new_output_root(spark, "reconciled-test"), dbs)
    assert [r.text for r in spark.table(f"reconciled_{lost}.posts_recent").collect()] == ["a #covid19"] * 2
