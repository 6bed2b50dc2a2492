"""Sessions of use: a phone's sensor readings cut where it was quiet for a while."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.functions.time import int_div
from lakeworks.operators.relational import dedupe
from lakeworks.session import load_table, use_utc

#: A longer pause than this starts a new session.
GAP_MS = 30 * 60 * 1000


def sessions(readings: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """One row per session of each user's device, with its main activity.

    Readings in one slot of ``gap_ms`` are never further apart than that, so they are first counted by slot and label. That
    splits a busy device over many tasks and leaves a few rows of it. Sessions are then cut between slots, and slots
    that are closer than the gap are joined across the cut.
    """
    device = ["user_name", "device"]
    time = F.col("arrival_time")
    slots = readings.groupBy(*device, int_div(time - F.pmod(time, F.lit(gap_ms)), gap_ms).alias("slot"), "gt").agg(
        F.min(time).alias("start"), F.max(time).alias("end"), F.count(F.lit(1)).alias("readings")
    )
    # Labels of one slot overlap in time, so the end so far is the latest of all rows before.
    in_time = Window.partitionBy(*device).orderBy("start", "end", F.col("gt"))
    before = in_time.rowsBetween(Window.unboundedPreceding, -1)
    starts = F.when(F.col("start") - F.max("end").over(before) <= gap_ms, 0).otherwise(1)
    numbered = slots.withColumn("starts", starts).withColumn("session", F.sum("starts").over(in_time))
    labels = numbered.groupBy(*device, "session", "gt").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("readings").alias("readings"))
    # The least of (minus the count, label) is the most frequent label, and the first of equals.
    rank = F.when(F.col("gt").isNotNull(), F.struct(-F.col("readings"), F.col("gt").alias("gt")))
    found = labels.groupBy(*device, "session").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("readings").alias("readings"), F.min(rank).alias("main")
    )
    return found.select(
        *device,
        F.timestamp_millis("start").alias("session_start"),
        F.timestamp_millis("end").alias("session_end"),
        "readings",
        ((F.col("end") - F.col("start")) / 1000).alias("duration_s"),
        F.col("main.gt").alias("main_gt"),
    )


def activity_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of use of each phone, from readings that count once however often they were delivered."""
    use_utc(spark)
    readings = load_table(spark, folder, "activity").select("id", "user_name", "device", "arrival_time", "gt")
    return sessions(dedupe(readings, ["id"]))


# Reference SQL (DuckDB dialect) over the input tables, for tests of the jobs above.

ACTIVITY_SESSIONS_SQL = """
WITH r AS (SELECT DISTINCT id, user_name, device, arrival_time, gt FROM activity),
g AS (SELECT *, CASE WHEN arrival_time - lag(arrival_time) OVER w <= 1800000 THEN 0 ELSE 1 END AS starts
      FROM r WINDOW w AS (PARTITION BY user_name, device ORDER BY arrival_time, id)),
s AS (SELECT *, SUM(starts) OVER (PARTITION BY user_name, device ORDER BY arrival_time, id) AS session FROM g),
m AS (SELECT user_name, device, session, gt,
        row_number() OVER (PARTITION BY user_name, device, session ORDER BY COUNT(*) DESC, gt) AS place
      FROM s WHERE gt IS NOT NULL GROUP BY user_name, device, session, gt)
SELECT s.user_name, s.device, epoch_ms(MIN(arrival_time)) AS session_start, epoch_ms(MAX(arrival_time)) AS session_end,
       COUNT(*) AS readings, (MAX(arrival_time) - MIN(arrival_time)) / 1000.0 AS duration_s, ANY_VALUE(m.gt) AS main_gt
FROM s LEFT JOIN m ON m.user_name = s.user_name AND m.device = s.device AND m.session = s.session AND m.place = 1
GROUP BY s.user_name, s.device, s.session
"""
