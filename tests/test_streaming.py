"""Streams: equal to their batch query, exactly once across restarts, backfills flow through,
replays are skipped, watermarks drop late data in append mode."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lakeworks.plans import activity as act
from lakeworks.plans import orders
from lakeworks.session import run_folder
from lakeworks.sources import fs


def _landing(spark, sf, folder, parts):
    rows = spark.read.parquet(f"{sf}/activity.parquet")
    for i, frac in enumerate(parts):
        rows.filter(F.pmod(F.col("id"), F.lit(len(parts))) == i).write.mode("overwrite").parquet(f"{folder}/p{i}")


def test_silver_stream_equals_batch(spark, sf):
    lake = act.Lake(spark, "t_lake")
    act.run_bronze(spark, sf, lake)
    streamed = act.run_silver(spark, sf, lake)
    batch = act.refine(spark.read.parquet(f"{sf}/activity.parquet"), spark.read.parquet(f"{sf}/countries.parquet"))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_closed_windows_do_not_depend_on_the_order_of_files(spark, sf):
    base = run_folder(spark, "t_file_order")
    readings = spark.read.parquet(f"{sf}/activity.parquet")
    first, last = readings.agg(F.min("arrival_time"), F.max("arrival_time")).first()
    part = F.floor((F.col("arrival_time") - first) * 6 / (last - first + 1))
    readings.coalesce(1).write.parquet(f"{base}/one/activity.parquet")
    for i in (3, 5, 0, 4, 2, 1):
        readings.filter(part == i).coalesce(1).write.mode("append").parquet(f"{base}/parts/activity.parquet")
    found = []
    for folder in ("one", "parts"):
        spark.read.parquet(f"{sf}/countries.parquet").write.parquet(f"{base}/{folder}/countries.parquet")
        found.append(sorted(map(tuple, act.activity_watermarked_counts(spark, f"{base}/{folder}").collect()), key=str))
    assert found[0] and found[0] == found[1]
    closed = dt.datetime.fromtimestamp(last // 1000, dt.timezone.utc).replace(tzinfo=None) - dt.timedelta(hours=2)
    hours = act.watermarked_counts(readings.select((F.col("arrival_time") / 1000).cast("timestamp").alias("arrival_time"), "gt"))
    assert sum(r[3] for r in found[0]) == hours.filter(F.col("window_end") <= F.lit(str(closed)).cast("timestamp")).agg(F.sum("count")).first()[0]


def test_sorting_an_unaggregated_stream_fails(spark, sf):
    stream = act.landing_stream(spark, sf)
    with pytest.raises(AnalysisException):
        stream.orderBy("id").writeStream.format("memory").queryName("t_sorted").start()


def test_progress_report_has_every_batch(spark, sf):
    kept = "spark.sql.streaming.numRecentProgressUpdates"
    spark.conf.set(kept, 2)
    try:
        rows = act.stream_progress_report(spark, sf, max_files=8).collect()
    finally:
        spark.conf.unset(kept)
    assert sorted(r.batch_id for r in rows) == list(range(act.MIN_SMALL_FILES // 8))
    assert sum(r.input_rows for r in rows) == spark.read.parquet(f"{sf}/activity.parquet").count()


def test_a_batch_handed_over_again_is_published_once(spark):
    from lakeworks.plans import orders

    bus = f"{run_folder(spark, 't_publish_again')}/bus"
    send, first, second = orders.publisher(bus), spark.range(3), spark.range(10, 15)
    for batch_id, batch in ((0, first), (1, second), (1, second), (0, first)):
        send(batch, batch_id)
    numbers = [r.sequence_number for r in spark.read.parquet(bus).orderBy("batch", "sequence_number").collect()]
    assert len(numbers) == 8 and numbers == sorted(set(numbers))
