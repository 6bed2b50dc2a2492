"""Jobs compared with reference SQL run by DuckDB over the same tables, on the scaled tables and
on the odd tables (nulls, repeated rows and keys); plus laws for jobs without exact SQL."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lakeworks.plans import activity, orders, pages, people, posts, ratings, retail, sessions

from .compare import duck, same_rows


def _check(spark, folder, fn, sql):
    df = fn(spark, folder)
    cols, expected = duck(folder, sql)
    assert list(df.columns) == cols
    ok, why = same_rows(df.collect(), expected)
    assert ok, why


def test_people_dedupe_keeps_one_original_row_per_person(spark, sf):
    out = people.people_dedupe(spark, sf)
    src = spark.read.parquet(f"{sf}/people.parquet")
    _, expected = duck(sf, people.PEOPLE_DEDUPE_COUNT_SQL)
    assert out.count() == expected[0][0]
    assert out.exceptAll(src).count() == 0
    assert len(out.inputFiles()) == 8
    with pytest.raises(ValueError):
        people.people_dedupe(spark, sf, expected_rows=1)


def test_version_history_rows(spark, sf):
    h = retail.retail_version_history(spark, sf).orderBy("version").collect()
    base = duck(sf, f"SELECT COUNT(*) FROM ({retail.RETAIL_BASE_SQL})")[1][0][0]
    merged = duck(sf, f"SELECT COUNT(*) FROM ({retail.RETAIL_UPSERT_SQL})")[1][0][0]
    assert [(r.version, r.operation, r.row_count, r.base_version) for r in h] == [(0, "WRITE", base, 0), (1, "MERGE", merged, 1)]


def test_order_line_upsert_is_idempotent(spark, sf):
    from lakeworks.operators import changes

    first = orders.order_line_upsert_batch(spark, sf)
    source = orders.changed_lines(orders.decode_order_messages(spark.read.parquet(f"{sf}/order_capture.parquet"))).drop("sequence_number")
    again = changes.upsert(first, source, ["rowguid"])
    assert again.exceptAll(first).count() == 0 and first.exceptAll(again).count() == 0
    assert first.groupBy("rowguid").count().filter("count > 1").count() == 0


def test_live_upsert_applies_latest_applicable_message(spark, sf):
    out = orders.live_order_upsert(spark, sf)
    assert out.columns == [c for c, _ in orders.ENRICHED_CONTRACT]
    assert out.groupBy("rowguid").count().filter("count > 1").count() == 0
    decoded = orders.decode_order_messages(orders.distinct_envelopes(spark.read.parquet(f"{sf}/order_capture.parquet")))
    products = spark.read.parquet(f"{sf}/products.parquet")
    applicable = orders.live_enriched(decoded, products)
    latest = applicable.groupBy("rowguid").agg(F.max("_sequence_number").alias("_sequence_number"))
    winners = applicable.join(latest, ["rowguid", "_sequence_number"]).drop("_sequence_number")
    assert winners.exceptAll(out).count() == 0


def test_pseudonyms_are_consistent(spark, sf):
    from lakeworks.session import run_folder

    lines = spark.read.parquet(f"{sf}/invoice_lines.parquet")
    mapping = retail.pseudonym_map(lines, f"{run_folder(spark, 't_pseudo')}/map")
    out = retail.pseudonymise(lines, mapping)
    ids = lines.select("customer_id").filter("customer_id is not null").distinct().count()
    assert mapping.count() == ids
    assert mapping.select("customer_key").distinct().count() == ids
    assert mapping.filter(~F.col("customer_key").rlike("^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")).count() == 0
    expected = lines.join(mapping, "customer_id", "left").select(*out.columns)
    assert out.exceptAll(expected).count() == 0 and expected.exceptAll(out).count() == 0
    assert out.exceptAll(retail.pseudonymise(lines, mapping)).count() == 0


def test_load_expectation_check(spark, sf):
    got = {r.check: r for r in retail.load_expectation_check(spark, sf, {"row_count": 1}).collect()}
    assert set(got) == {"row_count", "total_quantity", "distinct_invoices", "null_customers"}
    assert got["row_count"].passed is False and got["null_customers"].passed is False


def test_lookup_pushes_device_filter_to_scan(spark, sf):
    import re

    plan = activity.device_readings_lookup(spark, sf)._jdf.queryExecution().executedPlan().toString()
    scans = [f for f in re.findall(r"PushedFilters: \[[^\]]*\]", plan) if "device" in f]
    assert len(scans) == 1 and "EqualTo(device,kestrel_hotrunner0)" in scans[0]


def test_no_python_udfs_or_cartesian_products(spark, sf):
    for fn in (orders.brand_category_amounts, pages.top_articles, ratings.ratings_by_genre, retail.invoice_line_shares,
               activity.activity_daily_from_hourly, posts.post_preparation):
        plan = fn(spark, sf)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "CartesianProduct" not in plan
