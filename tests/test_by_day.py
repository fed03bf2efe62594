"""The post table kept by day, and switching published tables back after a failure (posts are made up)."""

from collections import Counter

import pytest

from postmart.operators.merge import AmbiguousMergeError, upsert
from postmart.plans import by_day, daily
from postmart.schemas import POST_FACT_SCHEMA
from postmart.session import new_output_root


def posts(spark, rows):
    """Rows of (day, id, text); the other columns are the same everywhere."""
    return spark.createDataFrame([(*r, "app", "ana", None, "", None, 1, 2, 3, 4) for r in rows], POST_FACT_SCHEMA)


STORED = [("20260301", "1", "a"), ("20260301", "2", "b"), ("20260302", "3", "c"), ("20260302", "3", "c"), ("20260303", None, "d"),
          ("20260304", "5", "e"), ("20260305", "6", "f"), ("", "7", "g"), ("2026/03", "8", "h")]
BATCH = [("20260301", "1", "a"),      # fetched again without a change
         ("20260302", "3", "new"),    # replaces two rows
         ("20260306", "5", "e"),      # moves to another day
         ("20260303", None, "d"), ("20260307", "9", "x"), ("20260307", "9", "y"), ("", "7", "G")]


def counted(df):
    return Counter(tuple(r) for r in df.collect())


def test_only_changed_days_are_written(spark):
    out = new_output_root(spark, "by-day-test")
    stored = by_day.store_by_day(posts(spark, STORED), out)
    old = spark.read.parquet(stored)
    assert counted(by_day.read_days(old)) == counted(posts(spark, STORED))
    path, report = by_day.upsert_days(spark, stored, posts(spark, BATCH), out)
    new = spark.read.parquet(path)
    assert counted(by_day.read_days(new)) == counted(upsert(posts(spark, STORED), posts(spark, BATCH), "id"))
    assert counted(by_day.read_days(old)) == counted(posts(spark, STORED))
    assert {tuple(r) for r in report.collect()} == {
        ("20260301", 2, 2, False), ("20260302", 2, 2, True), ("20260303", 1, 2, True), ("20260304", 1, 0, True), ("20260305", 1, 1, False),
        ("20260306", 0, 1, True), ("20260307", 0, 2, True), ("", 1, 1, True), ("2026/03", 1, 1, False)}
    before, after = ({r["id_periodo"]: r["folder"] for r in days.collect()} for days in (old, new))
    assert {day for day in before if before[day] == after.get(day)} == {"20260301", "20260305", "2026/03"}
    assert len(by_day.read_days(new, ["20260301"]).inputFiles()) == 1
    current = by_day.publish_days(spark, path, "t_by_day", f"{out}/t_by_day.db")
    assert current.count() == 12


def test_ambiguous_batch_leaves_the_table(spark):
    out = new_output_root(spark, "by-day-test")
    stored = by_day.store_by_day(posts(spark, STORED), out)
    with pytest.raises(AmbiguousMergeError):
        by_day.upsert_days(spark, stored, posts(spark, [("20260301", "1", "x"), ("20260301", "1", "y")]), out)
    assert by_day.read_days(spark.read.parquet(stored)).count() == len(STORED)


def test_failed_switch_restores_all_tables(spark, monkeypatch):
    out = new_output_root(spark, "switch-test")
    paths = {version: {name: f"{out}/{version}/{name}" for name in ("a", "b", "c", "d")} for version in ("old", "new")}
    for version, tables in paths.items():
        for path in tables.values():
            spark.createDataFrame([(version,)], "version string").write.parquet(path)
    old = {name: path for name, path in paths["old"].items() if name != "b"}
    daily.switch_tables(spark, {"t_switch": old}, out)
    register = daily.register

    def failing(session, db, name, path):
        if path == paths["new"]["c"]:
            raise OSError("no answer from the catalog")
        return register(session, db, name, path)

    monkeypatch.setattr(daily, "register", failing)
    with pytest.raises(OSError):
        daily.switch_tables(spark, {"t_switch": paths["new"]}, out)
    assert {name: spark.table(f"t_switch.{name}").first()[0] for name in old} == dict.fromkeys(old, "old")
    assert not spark.catalog.tableExists("t_switch.b")
