"""The daily cycle with housekeeping: compaction keeps all rows, and the inventory follows every file."""

import datetime as dt
from collections import Counter

from postmart import jobs
from postmart.operators import maintenance
from postmart.plans import daily, upkeep
from postmart.session import new_output_root


def counted(df):
    return Counter(map(str, df.collect()))


def test_upkeep_changes_no_row_and_lists_every_file(spark, data_dir):
    root, out = f"{data_dir}/odd", new_output_root(spark, "upkeep-test")
    prior, fetched = jobs._curated_paths(root), jobs.fetched_posts(spark, root)
    old = jobs.read_table(spark, root, "data_files")
    plain = daily.Databases("up_bronze_a", "up_silver_a", "up_gold_a")
    _, paths = daily.run_daily_batch(spark, fetched, prior, f"{out}/plain", plain)
    dbs = daily.Databases("up_bronze_b", "up_silver_b", "up_gold_b")
    folders, files = upkeep.run_with_upkeep(spark, fetched, prior, old, f"{out}/kept", dbs)
    for name, path in paths.items():
        assert counted(spark.read.parquet(folders[name])) == counted(spark.read.parquet(path))
        assert len(spark.read.parquet(folders[name]).inputFiles()) == 1
        assert spark.table(f"up_silver_b.{daily.SILVER_TABLES[name]}").inputFiles() == spark.read.parquet(folders[name]).inputFiles()
        assert spark.table(f"up_gold_b.{daily.STAR_TABLES[name]}").inputFiles() == spark.read.parquet(folders[name]).inputFiles()
    assert counted(spark.table("up_bronze_b.posts_recent")) == counted(spark.table("up_bronze_a.posts_recent"))
    # Exactly the files now in use are live, and all older ones are still listed.
    in_use = {f for path in folders.values() for f in spark.read.parquet(path).inputFiles()}
    live = files.where("removed_at is null")
    assert {r.path.split("/")[-1] for r in live.collect()} == {f.split("/")[-1] for f in in_use}
    assert files.join(old.select("path").distinct(), "path").count() == old.count()
    as_of = jobs.DEFAULT_AS_OF
    assert counted(maintenance.expired_files(files, as_of)) == counted(maintenance.expired_files(old, as_of))
    later = maintenance.expired_files(files, dt.datetime.now(dt.timezone.utc) + dt.timedelta(hours=200))
    assert later.count() == files.where("removed_at is not null").select("path").distinct().count()

    # A run without rows replaces nothing, so the inventory stays as it is.
    curated = {name: path for name, path in folders.items() if name != "bronze"}
    same, again = upkeep.run_with_upkeep(spark, fetched.where("false"), curated, files, f"{out}/empty", dbs)
    assert {n: p.removeprefix("file:") for n, p in same.items()} == {n: p.removeprefix("file:") for n, p in folders.items()}
    assert counted(again) == counted(files)


def test_maintenance_report(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {r.table_name: r for r in jobs.daily_maintenance_run(spark, root).collect()}
    assert set(got) == {"bronze/posts_recent", "silver/source", "silver/periodo", "silver/screens", "silver/tweets"}
    expired = jobs.expired_files_report(spark, root).collect()
    for name, row in got.items():
        mine = [r for r in expired if r.table_name == name]
        assert (row.expired_files, row.expired_bytes) == (len(mine), sum(r.size_bytes or 0 for r in mine))
    assert got["silver/tweets"].row_count == jobs.silver_posts_upsert(spark, root).count()
