"""Relational operators on small hand-made tables: null keys, duplicate keys, ties."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from lakeworks.operators import changes
from lakeworks.operators.aggregates import box_stats, histogram, pivot_counts, quantile_pairs
from lakeworks.operators.checks import check_results, check_schema, partition_counts
from lakeworks.operators.relational import dedupe, join_group_stats, lookup, top_k

T_SCHEMA = "k string, v int, note string"


def rows(df, *cols):
    return sorted([tuple(r[c] for c in cols) for r in df.collect()], key=lambda t: tuple((x is None, x) for x in t))


def test_upsert_semantics(spark):
    target = spark.createDataFrame(
        [("a", 1, "old"), ("a", 1, "dup"), ("b", 2, "keep"), (None, 3, "null key")], T_SCHEMA
    )
    source = spark.createDataFrame([("a", 10, None), ("c", 30, "new"), (None, 40, "null src")], T_SCHEMA)
    merged = changes.upsert(target, source, ["k"])
    assert rows(merged, "k", "v", "note") == rows(
        spark.createDataFrame(
            [("a", 10, None), ("a", 10, None), ("b", 2, "keep"), ("c", 30, "new"), (None, 3, "null key"), (None, 40, "null src")],
            T_SCHEMA,
        ),
        "k", "v", "note",
    )
    again = changes.upsert(merged.filter(F.col("k").isNotNull() | (F.col("v") == 3)), source, ["k"])
    assert rows(again, "k", "v", "note") == rows(merged, "k", "v", "note")


def test_conditional_upsert_keeps_newer_rows(spark):
    target = spark.createDataFrame([("a", 5, "t")], T_SCHEMA)
    source = spark.createDataFrame([("a", 3, "older")], T_SCHEMA)
    merged = changes.upsert(target, source, ["k"], when_matched=F.col("s.v") > F.col("t.v"))
    assert rows(merged, "k", "v", "note") == [("a", 5, "t")]


def test_merge_additive_equals_recount_for_non_null_keys(spark):
    base = spark.createDataFrame([("x", "DE", 2), ("y", "FR", 1), (None, "DE", 4)], "c string, country string, n long")
    new = spark.createDataFrame([("x", "DE", 3), ("z", "FR", 1), (None, "DE", 1)], "c string, country string, n long")
    merged = changes.merge_additive(base, new, ["c", "country"], ["n"])
    assert rows(merged, "c", "country", "n") == [("x", "DE", 5), ("y", "FR", 1), ("z", "FR", 1), (None, "DE", 1), (None, "DE", 4)]


def test_update_where_reads_old_values(spark):
    df = spark.createDataFrame([(-2, 3.0), (4, 5.0), (None, 1.0)], "quantity int, unit_price double")
    out = changes.update_where(df, "quantity < 0", {"quantity": "-quantity", "unit_price": "unit_price * quantity"})
    assert rows(out, "quantity", "unit_price") == [(2, -6.0), (4, 5.0), (None, 1.0)]


def test_restore_matched(spark):
    cur = spark.createDataFrame([("a", 9, "changed"), ("a", 9, "changed"), ("n", 1, "new")], T_SCHEMA)
    old = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("gone", 0, "z")], T_SCHEMA)
    out = changes.restore_matched(cur, old, ["k"])
    assert rows(out, "k", "v", "note") == [("a", 1, "x"), ("a", 2, "y"), ("n", 1, "new")]


def test_latest_per_key_orders_nulls_lowest_and_breaks_ties(spark):
    df = spark.createDataFrame([("a", None, "p"), ("a", 2, "q"), ("a", 2, "r"), ("b", None, "s")], "k string, o int, x string")
    out = changes.latest_per_key(df, ["k"], [F.col("o")])
    assert rows(out, "k", "o", "x") == [("a", 2, "r"), ("b", None, "s")]


def test_dedupe_is_repeatable(spark):
    df = spark.createDataFrame([("a", 2), ("a", 1), ("b", 5)], "k string, v int")
    assert rows(dedupe(df, ["k"]), "k", "v") == [("a", 1), ("b", 5)]
    assert rows(dedupe(df.repartition(5), ["k"]), "k", "v") == [("a", 1), ("b", 5)]


def test_join_group_stats_keeps_null_group(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), (None, 5.0), (None, 1.0)], "k string, x double")
    out = join_group_stats(df, ["k"], [F.sum("x").alias("total")])
    assert rows(out, "k", "x", "total") == [("a", 1.0, 3.0), ("a", 2.0, 3.0), (None, 1.0, 6.0), (None, 5.0, 6.0)]


def test_lookup_keeps_unmatched_and_null_keys(spark):
    facts = spark.createDataFrame([(1, "DE"), (2, "XX"), (3, None)], "id int, country string")
    dim = spark.createDataFrame([("DE", "DEU")], "country string, code string")
    assert rows(lookup(facts, dim, "country"), "id", "code") == [(1, "DEU"), (2, None), (3, None)]


def test_top_k_breaks_ties_by_second_key(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 7), ("d", 1)], "article string, n int")
    out = top_k(df, [F.col("n").desc(), F.col("article")], 3).collect()
    assert [(r["rank"], r.article) for r in out] == [(1, "c"), (2, "a"), (3, "b")]


def test_histogram_bins(spark):
    df = spark.createDataFrame([(float(x),) for x in [0, 1, 2, 9, 10, 10]], "x double")
    out = {r.bin: (r.lo, r.hi, r["count"]) for r in histogram(df, "x", 5).collect()}
    assert [out[i][2] for i in range(5)] == [2, 1, 0, 0, 3]
    same = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    assert [r["count"] for r in histogram(same, "x", 3).orderBy("bin").collect()] == [2, 0, 0]


def test_box_stats_match_linear_interpolation(spark):
    vals = {"F": [1, 2, 2, 9, 40], "M": [5], None: [3, 4]}
    df = spark.createDataFrame([(g, v) for g, vs in vals.items() for v in vs], "gender string, salary int")
    got = {r.gender: r for r in box_stats(df, "salary", ["gender"]).collect()}
    for g, vs in vals.items():
        q1, med, q3 = np.percentile(vs, [25, 50, 75])
        r = got[g]
        assert (r.n, r["min"], r["max"]) == (len(vs), min(vs), max(vs))
        assert np.allclose([r.q1, r.median, r.q3], [q1, med, q3])


def test_quantile_pairs(spark):
    df = spark.createDataFrame([("F", v) for v in range(11)] + [("M", 100)], "gender string, salary int")
    out = quantile_pairs(df, "salary", "gender", "F", "M", [0.1, 0.5]).orderBy("p").collect()
    assert [(r.p, r.a_value, r.b_value) for r in out] == [(0.1, 1.0, 100.0), (0.5, 5.0, 100.0)]


def test_pivot_counts_total_includes_unlisted(spark):
    df = spark.createDataFrame([(1, "sit"), (1, "walk"), (1, None), (1, "Sit")], "d int, gt string")
    r = pivot_counts(df, [F.col("d")], "gt", ["sit", "walk", "bike"]).first()
    assert (r.sit, r.walk, r.bike, r.total) == (1, 1, 0, 4)


def test_check_schema_reports_each_column(spark):
    df = spark.createDataFrame([(1, "x")], "ID long, name string")
    out = {r.name: r for r in check_schema(df, [("id", "bigint"), ("name", "int"), ("gone", "string")]).collect()}
    assert out["id"].passed and out["id"].at_position
    assert not out["name"].passed and out["name"].actual_type == "string"
    assert out["gone"].actual_type is None and not out["gone"].passed
    assert out["*row_count*"].passed and out["*row_count*"].position == 0
    empty = check_schema(df.limit(0), [("id", "bigint")]).filter(F.col("name") == "*row_count*").first()
    assert empty.passed is False


def test_check_results_one_pass(spark):
    df = spark.createDataFrame([(1, None), (2, 5)], "q int, c int")
    out = {r.check: r for r in check_results(df, {"rows": F.count(F.lit(1)), "nulls": F.count_if(F.col("c").isNull())}, {"rows": 2}).collect()}
    assert out["rows"].passed and out["rows"].actual == 2
    assert not out["nulls"].passed and out["nulls"].expected is None


def test_partition_counts_include_empty(spark):
    df = spark.range(3).repartition(6)
    got = partition_counts(df).collect()
    assert len(got) == 6 and sum(r.rows for r in got) == 3


def test_lookup_broadcasts_only_under_the_size_limit(spark, sf):
    facts = spark.read.parquet(f"{sf}/activity.parquet").select(F.col("geolocation.country").alias("country"))
    dim = spark.read.parquet(f"{sf}/countries.parquet").select(F.col("country_name").alias("country"), "alpha3")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = lookup(facts, dim, "country")._jdf.queryExecution().executedPlan().toString()
        capped = lookup(facts, dim, "country", broadcast_limit=1)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "BroadcastHashJoin" in small
    assert "BroadcastHashJoin" not in capped and "SortMergeJoin" in capped
