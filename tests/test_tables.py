"""Versioned tables: versions, history, replays, schema checks, expiry, compaction, clustering."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from lakeworks.session import run_folder
from lakeworks.sources import fs
from lakeworks.tables import maintenance as mt
from lakeworks.tables import versioned as vt

SCHEMA = "id long, country string, v double"


def sorted_rows(df):
    return sorted(tuple(r) for r in df.select("id", "country", "v").collect())


def test_versions_history_and_time_travel(spark):
    root = run_folder(spark, "t_versions")
    a = spark.createDataFrame([(1, "DE", 1.0), (2, None, 2.0)], SCHEMA)
    b = spark.createDataFrame([(3, "FR", 3.0)], SCHEMA)
    assert vt.write_version(a, root, "overwrite", ["country"]) == 0
    assert vt.write_version(b, root, "append") == 1
    assert vt.write_version(b, root, "overwrite") == 2
    assert sorted_rows(vt.read_version(spark, root, 0)) == [(1, "DE", 1.0), (2, None, 2.0)]
    assert sorted_rows(vt.read_version(spark, root, 1)) == [(1, "DE", 1.0), (2, None, 2.0), (3, "FR", 3.0)]
    assert sorted_rows(vt.read_version(spark, root)) == [(3, "FR", 3.0)]
    h = vt.history(spark, root).orderBy("version").collect()
    assert [(r.version, r.operation, r.base_version, r.row_count) for r in h] == [
        (0, "WRITE", 0, 2), (1, "APPEND", 0, 3), (2, "WRITE", 2, 1)
    ]
    assert all(h[i].written_at <= h[i + 1].written_at for i in range(2))
    assert vt.read_version(spark, root).columns == ["id", "country", "v"]
    ts = h[1].written_at + dt.timedelta(microseconds=1)
    assert sorted_rows(vt.read_version(spark, root, timestamp=ts)) == sorted_rows(vt.read_version(spark, root, 1))


def test_replayed_batch_is_skipped(spark):
    root = run_folder(spark, "t_batches")
    df = spark.createDataFrame([(1, "DE", 1.0)], SCHEMA)
    assert vt.write_version(df, root, "append", batch_ids=["q#0"]) == 0
    assert vt.write_version(df, root, "append", batch_ids=["q#0"]) == 0
    assert vt.read_version(spark, root).count() == 1


def test_schema_is_enforced_or_evolved(spark):
    root = run_folder(spark, "t_schema")
    vt.write_version(spark.createDataFrame([(1, "DE", 1.0)], SCHEMA), root)
    wider = spark.createDataFrame([(2, "FR", 2.0, "web")], SCHEMA + ", channel string")
    with pytest.raises(vt.SchemaMismatch):
        vt.write_version(wider, root, "append")
    assert vt.read_version(spark, root).count() == 1
    vt.write_version(wider, root, "append", evolve=True)
    got = sorted(tuple(r) for r in vt.read_version(spark, root).collect())
    assert got == [(1, "DE", 1.0, None), (2, "FR", 2.0, "web")]
    wrong_type = spark.createDataFrame([(3, "FR", "x")], "id long, country string, v string")
    with pytest.raises(vt.SchemaMismatch):
        vt.write_version(wrong_type, root, "append", evolve=True)


def test_expire_keeps_what_retained_versions_need(spark):
    root = run_folder(spark, "t_expire")
    df = spark.createDataFrame([(1, "DE", 1.0)], SCHEMA)
    vt.write_version(df, root)
    vt.write_version(df, root, "append")
    vt.write_version(df, root)
    with pytest.raises(ValueError):
        mt.expire_versions(spark, root, retain_hours=1)
    assert mt.expire_versions(spark, root) == []
    later = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) + dt.timedelta(days=30)
    assert mt.expire_versions(spark, root, now=later) == [0, 1]
    assert vt.read_version(spark, root).count() == 1
    with pytest.raises(ValueError):
        vt.read_version(spark, root, 1)


def test_compaction_and_zorder_keep_rows(spark):
    root = run_folder(spark, "t_layout")
    df = spark.range(4000).select(
        F.col("id"), F.concat(F.lit("dev"), (F.col("id") % 13).cast("string")).alias("country"), (F.col("id") * 0.5).alias("v")
    )
    vt.write_version(df.repartition(40), root)
    before = fs.content_size(spark, vt.version_path(root, 0))[0]
    mt.compact(spark, root)
    after = fs.content_size(spark, vt.version_path(root, 1))[0]
    assert after < before
    assert sorted_rows(vt.read_version(spark, root)) == sorted_rows(df)
    assert sorted_rows(vt.read_version(spark, root, 0)) == sorted_rows(df)
    mt.zorder(spark, root, ["country", "v"], 4)
    assert sorted_rows(vt.read_version(spark, root)) == sorted_rows(df)
    report = mt.skipping_report(vt.read_version(spark, root), "v", 0.0, 100.0).collect()
    assert sum(r.rows for r in report) == 4000 and any(not r.must_read for r in report)
    hist = vt.history(spark, root).orderBy("version").select("operation").collect()
    assert [r.operation for r in hist] == ["WRITE", "OPTIMIZE", "ZORDER"]


def test_rewrites_are_shared_by_tasks(spark, monkeypatch):
    root = run_folder(spark, "t_tasks")
    df = spark.range(20000).select("id", F.lit("DE").alias("country"), F.rand(3).alias("v"))
    vt.write_version(df.repartition(40), root)
    monkeypatch.setattr(mt, "TASK_BYTES", 20_000)
    count = lambda v: vt.audit_rows(spark, root)[v]["files"]
    mt.compact(spark, root)
    assert 8 < count(1) <= count(0) // 2 + 1  # with the file that marks success
    mt.zorder(spark, root, ["v", "id"])
    assert count(2) > mt.MIN_CLUSTER_FILES + 1
    assert sorted_rows(vt.read_version(spark, root)) == sorted_rows(df)


def test_zorder_refuses_partition_columns(spark):
    root = run_folder(spark, "t_zparts")
    vt.write_version(spark.createDataFrame([(1, "DE", 1.0)], SCHEMA), root, partition_by=["country"])
    with pytest.raises(ValueError):
        mt.zorder(spark, root, ["country", "v"], 2)


def test_table_detail(spark):
    root = run_folder(spark, "t_detail")
    vt.write_version(spark.createDataFrame([(1, "DE", 1.0), (2, "FR", 1.0)], SCHEMA), root, partition_by=["country"])
    d = mt.table_detail(spark, root).first()
    assert d.partition_columns == ["country"] and d.num_files >= 2 and d.size_in_bytes > 0


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Tokyo"])
def test_expiry_counts_hours_in_any_time_zone(spark, monkeypatch, zone):
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        root = run_folder(spark, "t_expire_zone")
        df = spark.createDataFrame([(1, "DE", 1.0)], SCHEMA)
        vt.write_version(df, root)
        vt.write_version(df, root)
        assert mt.expire_versions(spark, root, retain_hours=1, force=True) == []
        later = dt.datetime.now(dt.timezone.utc) + dt.timedelta(hours=2)
        assert mt.expire_versions(spark, root, retain_hours=1, force=True, now=later) == [0]
    finally:
        monkeypatch.undo()
        time.tzset()


def test_erased_rows_are_in_no_version_and_no_file(spark):
    root = run_folder(spark, "t_erase")
    steps = [[(1, "DE", 1.0), (2, "DE", 2.0), (None, "DE", 3.0)], [(2, "FR", 4.0), (3, "FR", 5.0), (3, "FR", 5.0)]]
    for k, rows in enumerate(steps):
        vt.write_version(spark.createDataFrame(rows, SCHEMA), root, "append" if k else "overwrite", ["country"])
    ids = lambda *found: spark.createDataFrame([(k,) for k in found], "id long")
    assert mt.erase_rows(spark, root, ids(9)) == []
    assert mt.erase_rows(spark, root, ids(2, 9)) == [2, 3]
    left = lambda version=None: sorted(map(tuple, vt.read_version(spark, root, version).select("id", "country", "v").collect()), key=str)
    assert left(2) == sorted([steps[0][0], steps[0][2]], key=str)
    assert left() == sorted([steps[0][0], steps[0][2], *steps[1][1:]], key=str)
    assert spark.read.parquet(vt.data_path(root)).where("id = 2").isEmpty()
    for version in (0, 1):
        with pytest.raises(ValueError):
            vt.read_version(spark, root, version)
    assert mt.erase_rows(spark, root, ids(2)) == []


def test_orphan_folders_are_kept_and_never_read(spark):
    root = run_folder(spark, "t_orphan")
    vt.write_version(spark.createDataFrame([(1, "DE", 1.0)], SCHEMA), root)
    # A folder as a failed earlier attempt would leave it: data written, version never recorded.
    spark.createDataFrame([(99, "XX", 9.0)], SCHEMA).write.parquet(vt.version_path(root, 1))
    assert vt.write_version(spark.createDataFrame([(2, "FR", 2.0)], SCHEMA), root, "append") == 2
    assert sorted_rows(vt.read_version(spark, root)) == [(1, "DE", 1.0), (2, "FR", 2.0)]
    later = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) + dt.timedelta(days=30)
    vt.write_version(spark.createDataFrame([(3, "FR", 3.0)], SCHEMA), root)
    assert mt.expire_versions(spark, root, now=later) == [0, 2]
    assert fs.exists(spark, vt.version_path(root, 1))


def test_time_travel_reads_only_the_needed_folders(spark):
    root = run_folder(spark, "t_prune")
    df = spark.createDataFrame([(1, "DE", 1.0), (2, "FR", 2.0)], SCHEMA)
    vt.write_version(df, root, partition_by=["country"])
    vt.write_version(df, root, "append")
    vt.write_version(df, root)
    assert all("/_version=0/" in f for f in vt.read_version(spark, root, 0).inputFiles())
    assert {f.split("/_version=")[1].split("/")[0] for f in vt.read_version(spark, root, 1).inputFiles()} == {"0", "1"}
    assert all("/_version=2/" in f for f in vt.read_version(spark, root).inputFiles())
    one = vt.read_version(spark, root).filter(F.col("country") == "DE")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(country" in plan and "(country" in plan and "= DE)" in plan
