"""Report changes over several runs against upserting them one by one (rows are made up)."""

from collections import Counter

import pytest

from postmart.operators import history
from postmart.operators.merge import AmbiguousMergeError

STORED = {"posts": [("d1", "1", "ana"), ("d1", "2", "ana"), ("d2", "3", "bo"), ("d2", "3", "bo"), ("d1", None, "cy"), ("d9", "8", "bo")],
          "authors": [("ana", "Ana"), ("bo", "Bo"), ("bo", "B."), (None, None)], "days": [("d1", "2026-03-01")]}
RUNS = [
    {"posts": [("d1", "1", "ana"), ("d2", "4", "cy"), ("d2", "5", "ana"), ("d3", "5", "ana")], "authors": [("ana", "Ana"), ("cy", None)], "days": [("d2", "2026-03-02"), ("d3", "2026-03-03")]},
    {"posts": [("d2", "3", "ana"), ("d1", None, "cy")], "authors": [("ana", "Anna"), ("bo", "Bo")], "days": [("d2", "2026-03-02")]},
    {"posts": [("d3", "5", "di"), ("d1", "1", "ana")], "authors": [("ana", "Ana"), ("di", "Di")], "days": [("d1", "2026-03-01")]},
]
COLUMNS = {"posts": "id_periodo string, id string, screen_name string", "authors": "screen_name string, name string", "days": "id_periodo string, date string"}
KEYS = {"posts": ("id", 1), "authors": ("screen_name", 0), "days": ("id_periodo", 0)}


def plain_changes():
    def report():
        return Counter((date, name) for day, _, handle in state["posts"] for h, name in state["authors"] if handle == h and h
                       for d, date in state["days"] if d == day)

    state, changes = {name: list(rows) for name, rows in STORED.items()}, []
    for run, batch in enumerate(RUNS, 1):
        before = report()
        for name, (_, at) in KEYS.items():
            new, present = {r[at]: r for r in batch[name] if r[at]}, {r[at] for r in state[name]}
            state[name] = [new.get(r[at], r) if r[at] else r for r in state[name]] + [r for r in batch[name] if not r[at] or r[at] not in present]
        after = report()
        changes += [(run, *key, before[key], after[key]) for key in before | after if before[key] != after[key]]
    return sorted(changes, key=repr)


def versions(spark, name, runs):
    stored = spark.createDataFrame(STORED[name], COLUMNS[name])
    batches = spark.createDataFrame([(*row, run) for run, batch in enumerate(runs, 1) for row in batch[name]], COLUMNS[name] + ", run long")
    return history.validity(stored, batches, KEYS[name][0])


def test_changes_equal_upserting_run_by_run(spark):
    got = history.daily_report_changes(*(versions(spark, name, RUNS) for name in ("posts", "authors", "days"))).where("at > 0").collect()
    assert sorted((tuple(r) for r in got), key=repr) == plain_changes()


def test_two_rows_for_a_present_key_fail(spark):
    with pytest.raises(AmbiguousMergeError):
        versions(spark, "posts", [*RUNS, {"posts": [("d1", "4", "a"), ("d2", "4", "a")]}])
