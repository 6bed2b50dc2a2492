"""Edge cases: empty input, a row moving partitions, window boundaries, literal underscores,
unseen categories."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lakeworks.operators import changes
from lakeworks.plans import activity, pages
from lakeworks.session import run_folder
from lakeworks.sources import files
from lakeworks.tables import versioned as vt


def test_empty_delimited_input_reads_no_rows(spark):
    base = run_folder(spark, "t_empty")
    spark.createDataFrame([("product_id,category",)], "value string").coalesce(1).write.text(base)
    df = files.read_delimited(spark, base, schema="product_id long, category string", null_value="NA")
    assert df.count() == 0 and df.columns == ["product_id", "category"]


def test_upsert_moves_row_to_other_partition(spark):
    root = run_folder(spark, "t_move")
    schema = "invoice_no long, stock_code string, country string, quantity int"
    vt.write_version(spark.createDataFrame([(1, "A", "DE", 1), (2, "B", "FR", 2)], schema), root, partition_by=["country"])
    source = spark.createDataFrame([(1, "A", "FR", 5)], schema)
    merged = changes.upsert(vt.read_version(spark, root), source, ["invoice_no", "stock_code"])
    vt.write_version(merged, root, operation="MERGE")
    latest = vt.read_version(spark, root)
    assert sorted(tuple(r) for r in latest.collect()) == [(1, "A", "FR", 5), (2, "B", "FR", 2)]
    assert latest.filter(F.col("country") == "DE").count() == 0
    assert vt.read_version(spark, root, 0).filter(F.col("country") == "DE").count() == 1


def test_event_on_window_boundary_belongs_to_the_later_window(spark):
    t = dt.datetime(2026, 3, 2, 10, 0, 0)
    ms = int(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    df = spark.createDataFrame([(ms, "sit")], "arrival_time long, gt string")
    got = {r.window_start for r in activity.sliding_counts(df).collect()}
    assert got == {t, t - dt.timedelta(minutes=15), t - dt.timedelta(minutes=30), t - dt.timedelta(minutes=45)}


def test_title_patterns_treat_underscore_literally(spark):
    df = spark.createDataFrame(
        [("en", "Ann_Smith", 3, 1), ("en", "AnnxSmith", 5, 1), ("en", "Ann_", 7, 1), ("de", "Ann_Smith", 11, 1)],
        "project string, article string, requests int, bytes_served long",
    )
    got = {r.kind: (r.rows, r.requests) for r in pages.name_traffic(df, "en", "_Smith", "Ann_").collect()}
    assert got == {"suffix": (1, 3), "prefix": (2, 10)}
