"""Column expressions on small hand-made rows, odd values included."""

from __future__ import annotations

import datetime as dt

import numpy as np

from pyspark.sql import functions as F

from lakeworks.functions.numbers import format_metric, line_amount, round_even, safe_ratio
from lakeworks.functions.text import bracket_year, letter_tokens, polarity, split_list
from lakeworks.functions.time import date_key, from_epoch, parse_post_time, parse_timestamp


def test_bracket_year_edge_cases(spark):
    titles = [
        ("Toy Story (1995)", 1995),
        ("Heat (1995) ", 1995),
        ("City (Ville) (2001)", 2001),
        ("Range (1965-1966)", None),
        ("No year", None),
        ("Reversed ) (", None),
        ("Spaces ( 2003 )", 2003),
        ("Inner (19)95)", None),
        (None, None),
    ]
    df = spark.createDataFrame(titles, "title string, expected int")
    got = df.select(bracket_year("title").alias("y"), "expected").collect()
    assert [r.y for r in got] == [r.expected for r in got]


def test_epoch_conversions_are_exact(spark):
    df = spark.createDataFrame([(1772409656295, 1772409655732164999)], "ms long, ns long")
    row = df.select(from_epoch("ms", "ms").alias("a"), from_epoch("ns", "ns").alias("b")).first()
    assert row.a == dt.datetime(2026, 3, 2, 0, 0, 56)
    assert row.b == dt.datetime(2026, 3, 2, 0, 0, 55, 732164)


def test_post_time_ignores_weekday_and_rejects_other_text(spark):
    df = spark.createDataFrame([("Thu Mar 05 12:00:03 +0000 2026",), ("Xyz Mar 05 12:00:03 +0000 2026",), ("garbage",)], "s string")
    got = [r.t for r in df.select(parse_post_time("s").alias("t")).collect()]
    assert got == [dt.datetime(2026, 3, 5, 12, 0, 3), dt.datetime(2026, 3, 5, 12, 0, 3), None]


def test_invoice_time_pattern_accepts_one_or_two_digits(spark):
    df = spark.createDataFrame([("3/1/2026 9:05",), ("12/11/2025 17:45",), ("2026-03-01",)], "s string")
    got = [r.t for r in df.select(parse_timestamp("s", "M/d/yyyy H:mm").alias("t")).collect()]
    assert got == [dt.datetime(2026, 3, 1, 9, 5), dt.datetime(2025, 12, 11, 17, 45), None]


def test_polarity_counts_every_occurrence_and_ignores_case(spark):
    df = spark.createDataFrame([("Best day, GOOD good! stupid",), ("nothing here",), ("",), (None,)], "t string")
    got = [r.p for r in df.select(polarity("t").alias("p")).collect()]
    assert got[0] == 0.5 and got[1] == 0.0 and got[2] == 0.0


def test_letter_tokens_are_ascii_runs(spark):
    df = spark.createDataFrame([("Café au-lait x2y",)], "t string")
    assert df.select(letter_tokens("t").alias("k")).first().k == ["caf", "au", "lait", "x", "y"]


def test_split_list_keeps_empty_pieces(spark):
    df = spark.createDataFrame([("a||b|",), ("(no genres listed)",)], "g string")
    got = [r.l for r in df.select(split_list("g", "|").alias("l")).collect()]
    assert got == [["a", "", "b", ""], ["(no genres listed)"]]


def test_line_amount_in_double_with_null_operands(spark):
    df = spark.createDataFrame([(2, 0.1, 10.0), (None, 0.1, 10.0), (3, None, 1.0)], "q int, d float, p double")
    got = [r.a for r in df.select(line_amount("q", "d", "p").alias("a")).collect()]
    d = float(np.float32(0.1))
    assert abs(got[0] - 2 * ((1 - d) * 10.0)) < 1e-12
    assert got[1] is None and got[2] is None


def test_number_formats(spark):
    df = spark.createDataFrame([(1234567, 0, 2.345, 2.355)], "n long, z long, a double, b double")
    row = df.select(
        format_metric("n", 0).alias("f"), safe_ratio("n", "z").alias("r"), round_even("a", 2).alias("x"),
        date_key(F.lit(2026), F.lit(3), F.lit(7)).alias("k"),
    ).first()
    assert row.f == "1,234,567" and row.r is None and row.k == 20260307
