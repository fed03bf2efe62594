"""Folding a streamed search run into the post table (the posts are made up for the test)."""

import datetime as dt

from postmart.schemas import POST_FACT_SCHEMA
from postmart.streaming import runs

CREATED = "Mon Mar 30 10:00:00 +0000 2026"


def post(post_id, text, created=CREATED):
    row = dict.fromkeys(runs.FETCHED_SCHEMA.names)
    return row | {"id": post_id, "text": text, "created_at": created, "fetched_at": dt.datetime(2026, 4, 1, 6)}


def test_the_files_of_a_run_are_typed_once(spark, tmp_path, monkeypatch):
    tag = runs.filters.DEFAULT_TAG
    found = [post("1", f"new #{tag}"), post("1", f"new #{tag}"), post("2", f"first #{tag}"), post("3", "no tag"),
             post("4", f"no date #{tag}", None), post(None, f"no id #{tag}"), post(None, f"no id #{tag}"), post("5", None)]
    spark.createDataFrame(found, runs.FETCHED_SCHEMA).write.parquet(f"{tmp_path}/run")
    stored = [dict.fromkeys(POST_FACT_SCHEMA.names) | {"id": i, "text": "old"} for i in ("1", "1", "9", None)]
    given, fold = [], runs.fold_runs
    monkeypatch.setattr(runs, "fold_runs", lambda state, rows, *rest: given.append(rows) or fold(state, rows, *rest))
    batch = spark.read.schema(runs.FETCHED_SCHEMA).parquet(f"{tmp_path}/run")
    runs.PostTableUpsert(f"{tmp_path}/out", spark.createDataFrame(stored, POST_FACT_SCHEMA))(batch, 0)
    assert given[0].inputFiles() == []  # the fold gets finished rows, not a plan over the run's files
    got = runs.latest_version(spark, f"{tmp_path}/out", "state", POST_FACT_SCHEMA).select("id", "text").collect()
    want = [("1", f"new #{tag}")] * 2 + [("2", f"first #{tag}"), ("9", "old"), (None, "old"), (None, f"no id #{tag}")]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
