"""Change feeds, the star of facts and dimensions, and column profiles."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pytest

from lakeworks.plans import profile, warehouse
from lakeworks.session import run_folder
from lakeworks.tables import versioned as vt

from .compare import duck, same_rows


def test_feed_brings_a_copy_up_to_date(spark, monkeypatch):
    monkeypatch.setattr(warehouse, "_COPIES", 7)
    schema = "a long, `b.c` string, d double"
    before = spark.createDataFrame([(1, "x", 0.0)] * 30 + [(1, None, math.nan), (2, "", None), (2, "", None)], schema)
    after = spark.createDataFrame([(1, "x", -0.0)] * 9 + [(1, None, math.nan), (2, " ", None), (2, "", None)] + [(3, "n", 1.0)] * 15, schema)
    feed = warehouse.change_feed(before, after)
    assert sorted((r.change, r.copies, r.a) for r in feed.collect()) == [("delete", 1, 2), ("delete", 21, 1), ("insert", 1, 2), ("insert", 15, 3)]
    plain = lambda rows: Counter(repr((r[0], r[1], r[2] if r[2] is None else r[2] + 0.0)) for r in rows.collect())
    assert plain(warehouse.apply_feed(before, feed)) == plain(after)
    assert plain(warehouse.apply_feed(after, warehouse.change_feed(after, before))) == plain(before)
    assert warehouse.change_feed(before, before).count() == 0
    with pytest.raises(Exception, match="does not have"):
        warehouse.apply_feed(before.limit(0), feed).collect()


def test_star_keeps_lines_and_keys(spark, sf):
    loaded = warehouse.retail_warehouse_load(spark, sf)
    _, expected = duck(sf, warehouse.RETAIL_STAR_LINES_SQL)
    ok, why = same_rows(loaded.drop("customer_key", "product_key").collect(), expected)
    assert ok, why


def test_later_loads_only_add_members(spark):
    home = run_folder(spark, "t_star")
    schema = "invoice_no long, stock_code string, description string, quantity int, invoice_date string, unit_price double, customer_id long, country string"
    line = lambda code, customer: (1, code, None, 2, "1/2/2026 3:04", 1.5, customer, "X")
    first = [line("b", 7), line("b", 7), line("B", None)]
    second = [line("a", 5), line("b", 7), line("b ", None)]
    keys = lambda name: {tuple(r) for r in vt.read_version(spark, f"{home}/{name}").collect()}
    warehouse.load_star(spark.createDataFrame(first, schema), home)
    before = keys("products"), keys("customers")
    facts = [sorted(map(repr, warehouse.load_star(spark.createDataFrame(second, schema), home).collect())) for _ in range(2)]
    assert facts[0] == facts[1] and len(facts[0]) == 3
    after = keys("products"), keys("customers")
    assert before[0] < after[0] and before[1] < after[1]
    assert [len({k for k, _ in a}) for a in after] == [4, 2] == [len(a) for a in after]
    assert {(r.stock_code, r.customer_id, r.date_key) for r in warehouse.star_lines(spark, home).collect()} == {("a", 5, 20260102), ("b", 7, 20260102), ("b ", None, 20260102)}


def test_profile_of_odd_values(spark):
    at = dt.datetime(2026, 1, 1, 0, 0, 0, 500_000, tzinfo=dt.timezone.utc)
    rows = [
        (0.0, " ", b"a", ["x", None], at, (1,)),
        (-0.0, "", b"a", ["x"], at, (None,)),
        (math.nan, "é" * 80, b"b", [], None, None),
        (math.nan, "é" * 81, None, ["x", None], at, (1,)),
        (-math.inf, None, b"", None, at, (2,)),
    ]
    table = spark.createDataFrame(rows, "d double, t string, b binary, l array<string>, at timestamp, s struct<`f.g`:int>")
    found = {r.column_name: tuple(r)[1:] for r in profile.column_profile(table).collect()}
    assert found == {
        "d": (5, 0, 3, None, -math.inf, 0.0),
        "t": (5, 1, 4, 2, None, None),
        "b": (5, 1, 3, None, None, None),
        "l": (5, 1, 3, None, None, None),
        "at": (5, 1, 1, None, at.timestamp(), at.timestamp()),
        "s.f.g": (5, 2, 2, None, 1.0, 2.0),
    }
    empty = profile.column_profile(table.limit(0)).collect()
    assert {(r.column_name, r.rows, r.nulls, r.distinct_values, r.blanks) for r in empty} == {(c, 0, 0, 0, 0 if c == "t" else None) for c in found}


def test_lake_profile_has_every_column(spark, sf):
    rows = {(r.table_name, r.column_name): r for r in profile.lake_column_profile(spark, sf).collect()}
    assert {t for t, _ in rows} == set(profile.TABLES) and ("activity", "geolocation.city") in rows
    for table, column in (("posts", "text"), ("order_capture", "body"), ("ratings", "rating"), ("invoice_lines", "customer_id")):
        (expected,) = duck(sf, f"SELECT COUNT(*), COUNT(*) - COUNT({column}), COUNT(DISTINCT {column}) FROM {table}", [table])[1]
        r = rows[table, column]
        assert (r.rows, r.nulls, r.distinct_values) == expected
