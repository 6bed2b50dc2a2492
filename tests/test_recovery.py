"""Whole tables in streams, and no row lost or taken twice after an interrupted run."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakeworks.functions.messages import ORDER_MESSAGE_SCHEMA, parse_json, to_json_body
from lakeworks.plans import posts, retail
from lakeworks.session import load_table, run_folder
from lakeworks.tables import versioned as vt


def test_stream_reads_a_folder_of_part_files(spark, sf):
    table = load_table(spark, sf, "posts")
    folder = run_folder(spark, "part-files")
    table.repartition(3).write.parquet(f"{folder}/posts.parquet")
    one, many = (sorted(map(tuple, posts.hashtag_running_counts(spark, f).collect())) for f in (sf, folder))
    assert one and one == many


def test_a_batch_keeps_its_rows_next_to_an_unrecorded_folder(spark):
    root = run_folder(spark, "claims")
    frame = lambda *ids: spark.createDataFrame([(i,) for i in ids], "id long")
    vt.write_version(frame(1), root, "overwrite")
    frame(99).write.parquet(vt.version_path(root, 1))  # a backfill that ended before it was recorded
    vt.write_version(frame(2, 3), root, "append", batch_ids=["b1"], reuse_committed=True)
    assert sorted(r.id for r in vt.read_version(spark, root).collect()) == [1, 2, 3]


def test_files_that_only_one_table_has_taken(spark):
    base = run_folder(spark, "fold")
    lines, counts = f"{base}/lines", f"{base}/counts"
    rows = lambda *files: spark.createDataFrame([(1, "x", f) for f in files], "customer_id long, country string, source_file string")
    vt.write_version(rows("base"), lines, "overwrite")
    vt.write_version(retail.line_counts(rows("base")), counts, "overwrite")
    vt.write_version(rows("a"), lines, "append", batch_ids=["file:a"])  # interrupted before the counts
    for _ in range(2):
        retail.fold_increments(spark, lines, counts, rows("a", "b"))
        assert sorted(r.source_file for r in vt.read_version(spark, lines).collect()) == ["a", "b", "base"]
        assert [r.total_orders for r in vt.read_version(spark, counts).collect()] == [3]


def test_message_fields_keep_their_json_types(spark):
    good = '{"SalesOrderID": 1, "rowguid": "a", "OrderQty": 2, "UnitPriceDiscount": 0.5}'
    bad = ['{"rowguid": 123}', '{"rowguid": {"a": 1}}', '{"UnitPriceDiscount": "NaN"}', good + " junk", "[1]", "", None]  # malformed on purpose
    found = spark.createDataFrame([(x,) for x in [good, *bad]], "body string").select(parse_json("body", ORDER_MESSAGE_SCHEMA).alias("m")).select("m.*").collect()
    assert tuple(found[0]) == (1, None, "a", 2, 0.5, None)
    assert all(value is None for row in found[1:] for value in row)


def test_microseconds_survive_the_message(spark):
    row = spark.sql("SELECT timestamp'2026-03-01 10:00:00.123456' AS at")
    again = row.select(F.from_json(to_json_body(row), "at timestamp").alias("m")).select("m.at")
    assert again.collect() == row.collect()
