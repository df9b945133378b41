"""Copies organised for lookups: found again, replaced whole, and read in part."""

import glob

import pyarrow.parquet as pq
import pytest

from tablekeeper.plans import layouts
from tablekeeper.sources import published


def keys_of(path):
    """The keys of each file."""
    return [set(pq.read_table(f, columns=["k"])["k"].to_pylist()) for f in glob.glob(f"{path}/*.parquet")]


def plan_of(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.fixture()
def items(spark):
    # Half of the rows have one key; some have none.
    return spark.range(4000).selectExpr("CASE WHEN id % 2 = 0 THEN 7 WHEN id % 101 = 0 THEN NULL ELSE id END AS k", "id AS v")


def test_covering_copy_is_made_once_for_each_state_of_its_source(spark, work_dir, capsys):
    source, store = f"{work_dir}/source", f"{work_dir}/store"
    spark.createDataFrame([(1, "a", "x"), (2, "b", "x"), (3, "a", None), (4, None, "y")], "id int, status string, name string").write.parquet(source)

    def keep():
        table = spark.read.parquet(source)
        kept = layouts.keep_covering(table, store, "by_status", "status", ["id"], layouts.state_of(table))
        return published.current(spark, store)["by_status"].path, layouts.lookup(kept, "status", ["a"])

    path, found = keep()
    assert sorted(r.id for r in found.collect()) == [1, 3]
    assert "PartitionFilters: [isnotnull(status" in plan_of(found, capsys)
    assert keep()[0] == path
    spark.createDataFrame([(5, "a", "z")], "id int, status string, name string").write.mode("append").parquet(source)
    newer, found = keep()
    assert newer != path and sorted(r.id for r in found.collect()) == [1, 3, 5]
    assert [r.path for r in published.replaced(spark, store).collect()] == [path]


def test_a_larger_table_makes_more_files(spark):
    assert layouts.files_for(spark.range(3_000_000)) == 3


def test_clustered_copy_is_replaced_whole_and_skips_files(spark, items, work_dir):
    layouts.keep_clustered(items.limit(10), work_dir, "by_key", "k")
    stored = layouts.keep_clustered(items, work_dir, "by_key", "k", rows=500)
    assert sorted(map(tuple, stored.collect()), key=str) == sorted(map(tuple, items.collect()), key=str)
    assert published.replaced(spark, work_dir).count() == 1
    files = keys_of(published.current(spark, work_dir)["by_key"].path)
    assert sum(1001 in f for f in files) == 1
    assert sum(7 in f for f in files) > 2
    wanted = items.where("v IN (1001, 3001)").select("k")
    assert sorted(r.v for r in layouts.lookup(stored, "k", [1001, 3001]).collect()) == [1001, 3001]
    assert sorted(r.v for r in layouts.lookup(stored, "k", wanted.union(wanted)).collect()) == [1001, 3001]


def test_bucketed_copy_reads_the_buckets_of_few_keys(spark, items, work_dir, capsys):
    for _ in range(2):
        stored = layouts.keep_bucketed(items, work_dir, "made_up_items_by_key", ["k", "v"], rows=500)
    assert stored.count() == 4000
    found = layouts.lookup(stored, "k", [1001])
    assert [r.v for r in found.collect()] == [1001]
    # Spark tells how many buckets it reads only where it keeps the scan in buckets.
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    assert "SelectedBucketsCount: 1 out of 8" in plan_of(layouts.lookup(stored, "k", [1001]), capsys)
    spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")
    assert [t.name for t in spark.catalog.listTables() if t.name.startswith("made_up_items")] == ["made_up_items_by_key"]


def test_one_file_takes_about_a_million_rows(spark):
    # One task sorts and writes a file, so a larger copy has more files rather than larger ones.
    assert [layouts.files_for(spark.range(n)) for n in (0, 1_000_000, 3_800_000)] == [1, 1, 4]
