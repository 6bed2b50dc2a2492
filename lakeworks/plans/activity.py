"""Phone sensor readings through bronze, silver and gold tables.

- Bronze: the raw readings, streamed from landing files exactly once into a versioned table that
  also accepts batch backfills.
- Silver: epoch times converted, location flattened, three-letter country code looked up.
- Gold: hourly counts per label and country, kept complete and replaced on every micro-batch.

Around them: running and watermarked counts, sliding windows, daily roll-ups, label pivots,
de-duplication of replayed readings, compaction, clustering and file-skipping reports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.functions.time import from_epoch
from lakeworks.operators.aggregates import pivot_counts
from lakeworks.operators.checks import file_stats
from lakeworks.operators.relational import lookup
from lakeworks.session import load_table, run_folder, use_utc
from lakeworks.streaming import sinks
from lakeworks.streaming.sources import TABLE_BATCHES, stream_files, stream_table, table_pattern
from lakeworks.tables import maintenance as mt
from lakeworks.tables import versioned as vt

ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("arrival_time", T.LongType()),
        T.StructField("creation_time", T.LongType()),
        T.StructField("device", T.StringType()),
        T.StructField("seq_index", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField(
            "geolocation",
            T.StructType([T.StructField("city", T.StringType()), T.StructField("country", T.StringType())]),
        ),
        T.StructField("gt", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("z", T.DoubleType()),
    ]
)

# Activity labels, in the column order of the daily pivot.
LABELS = ("stand", "sit", "walk", "bike", "stairsup", "stairsdown")

SILVER_COLUMNS = [
    "id", "arrival_time", "creation_time", "device", "seq_index", "model", "user_name", "gt",
    "x", "y", "z", "country", "city", "country_code3",
]


def country_codes(countries: DataFrame) -> DataFrame:
    """The lookup shaped for the silver join: country name to its three-letter code."""
    return countries.select(F.col("country_name").alias("country"), F.col("alpha3").alias("country_code3"))


def refine(readings: DataFrame, countries: DataFrame) -> DataFrame:
    """Silver rows from bronze rows (batch or stream): arrival time in whole seconds, creation time
    in whole microseconds, flattened location and the country code (exact name match, else null).

    The country table is small and fixed, so it is broadcast once its file size is checked."""
    flat = readings.select(
        "id",
        from_epoch("arrival_time", "ms").alias("arrival_time"),
        from_epoch("creation_time", "ns").alias("creation_time"),
        "device", "seq_index", "model", "user_name", "gt", "x", "y", "z",
        F.col("geolocation.country").alias("country"),
        F.col("geolocation.city").alias("city"),
    )
    return lookup(flat, country_codes(countries), "country").select(*SILVER_COLUMNS)


def hourly_counts(silver: DataFrame) -> DataFrame:
    """Readings per UTC hour window, label and country code (nulls are their own groups)."""
    w = F.window("arrival_time", "1 hour")
    return silver.groupBy(w.alias("w"), "gt", "country_code3").agg(F.count(F.lit(1)).alias("count")).select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "gt",
        "country_code3",
        F.hour("w.start").alias("hour"),
        "count",
    )


def landing_stream(spark: SparkSession, folder: str, batches: int = TABLE_BATCHES) -> DataFrame:
    """Raw readings in the landing folder as a stream with the declared schema."""
    return stream_files(spark, table_pattern(folder, "activity"), "parquet", ACTIVITY_SCHEMA, batches=batches)


def ingest_bronze(stream: DataFrame, bronze_root: str, checkpoint: str, trigger: str | None = None):
    """Append raw readings to the bronze table exactly once (see ``sinks.to_table``)."""
    return sinks.to_table(stream, bronze_root, checkpoint, trigger=trigger)


def backfill_bronze(rows: DataFrame, bronze_root: str) -> int:
    """Append a batch of readings to bronze; streams following bronze pick them up."""
    return vt.write_version(rows.select(*[f.name for f in ACTIVITY_SCHEMA.fields]), bronze_root, "append", operation="BACKFILL")


class Lake:
    """The folders of one bronze/silver/gold chain."""

    def __init__(self, spark: SparkSession, label: str = "activity"):
        base = run_folder(spark, label)
        self.base = base
        self.bronze = f"{base}/bronze"
        self.silver = f"{base}/silver"
        self.gold = f"{base}/gold"

    def checkpoint(self, name: str) -> str:
        return f"{self.base}/_checkpoints/{name}"


def run_bronze(spark: SparkSession, folder: str, lake: Lake) -> DataFrame:
    sinks.run(ingest_bronze(landing_stream(spark, folder), lake.bronze, lake.checkpoint("bronze")))
    return vt.read_version(spark, lake.bronze)


def run_silver(spark: SparkSession, folder: str, lake: Lake) -> DataFrame:
    countries = load_table(spark, folder, "countries")
    silver = refine(stream_table(spark, lake.bronze), countries)
    sinks.run(sinks.to_table(silver, lake.silver, lake.checkpoint("silver")))
    return vt.read_version(spark, lake.silver)


def activity_bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream raw readings from the landing folder into the bronze table, exactly once."""
    use_utc(spark)
    return run_bronze(spark, folder, Lake(spark))


def activity_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Refine bronze readings into silver by a stream with a static country lookup."""
    use_utc(spark)
    lake = Lake(spark)
    run_bronze(spark, folder, lake)
    return run_silver(spark, folder, lake)


def activity_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Gold: hourly counts per label and country code, maintained from the silver stream in
    complete mode and stored anew on every micro-batch."""
    use_utc(spark)
    lake = Lake(spark)
    run_bronze(spark, folder, lake)
    run_silver(spark, folder, lake)
    gold = hourly_counts(stream_table(spark, lake.silver))
    sinks.run(sinks.to_summary(gold, lake.gold, lake.checkpoint("gold")))
    return vt.read_version(spark, lake.gold)


def activity_running_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running counts per label and country code over the silver stream, as a named in-memory
    view (the result is one row per label and country, so it stays small)."""
    use_utc(spark)
    lake = Lake(spark)
    run_bronze(spark, folder, lake)
    run_silver(spark, folder, lake)
    name = f"activity_running_counts_{uuid.uuid4().hex[:8]}"
    counts = stream_table(spark, lake.silver).groupBy("gt", "country_code3").agg(F.count(F.lit(1)).alias("count"))
    q = sinks.to_view(counts, name, "complete", checkpoint=lake.checkpoint("running"))
    sinks.run(q)
    sinks.progress_table(spark, [q]).coalesce(1).write.mode("append").parquet(f"{lake.base}/progress")
    return spark.table(name).orderBy(F.col("count").desc(), F.col("gt").asc_nulls_first(), F.col("country_code3").asc_nulls_first())


def watermarked_counts(silver: DataFrame, delay: str = "2 hours", size: str = "1 hour") -> DataFrame:
    """Counts per label in event-time windows, with a watermark that bounds state: in append
    mode a window is emitted once the watermark passes its end, and later readings are dropped."""
    w = F.window("arrival_time", size)
    return (
        silver.withWatermark("arrival_time", delay)
        .groupBy(w.alias("w"), "gt")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "gt", "count")
    )


def activity_watermarked_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly counts per label with a two-hour watermark, closed windows only.

    What silver holds at the start is one micro-batch: its files are in no order of time, so in
    several batches the watermark would pass readings that were not late."""
    use_utc(spark)
    lake = Lake(spark)
    run_bronze(spark, folder, lake)
    run_silver(spark, folder, lake)
    out = f"{lake.base}/watermarked"
    q = sinks.to_files(watermarked_counts(stream_table(spark, lake.silver)), out, lake.checkpoint("watermarked"))
    sinks.run(q)
    return spark.read.schema("window_start timestamp, window_end timestamp, gt string, count long").parquet(out)


def sliding_counts(readings: DataFrame, size: str = "1 hour", slide: str = "15 minutes") -> DataFrame:
    """Counts per label in overlapping windows; a reading counts in every window containing it."""
    w = F.window(from_epoch("arrival_time", "ms"), size, slide)
    return readings.groupBy(w.alias("w"), "gt").agg(F.count(F.lit(1)).alias("count")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "gt", "count"
    )


def activity_sliding_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per label in one-hour windows starting every fifteen minutes."""
    use_utc(spark)
    return sliding_counts(load_table(spark, folder, "activity"))


def daily_from_hourly(hourly: DataFrame) -> DataFrame:
    """Hourly gold rows rolled up per UTC day and label; ``countries`` counts distinct codes with
    null as one more value."""
    return hourly.groupBy(F.to_date("window_start").alias("day"), "gt").agg(
        F.sum("count").cast("long").alias("count"),
        (F.count_distinct("country_code3") + F.max(F.when(F.col("country_code3").isNull(), 1).otherwise(0))).cast("long").alias("countries"),
    )


def activity_daily_from_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counts per label rolled up from the hourly gold counts."""
    use_utc(spark)
    silver = refine(load_table(spark, folder, "activity"), load_table(spark, folder, "countries"))
    return daily_from_hourly(hourly_counts(silver))


def activity_label_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counts with one column per activity label and a total."""
    use_utc(spark)
    readings = load_table(spark, folder, "activity")
    day = F.to_date(from_epoch("arrival_time", "ms")).alias("day")
    return pivot_counts(readings, [day], "gt", LABELS, total="total")


def activity_dedupe_readings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per reading id; replayed copies are identical, so any copy is the reading."""
    return load_table(spark, folder, "activity").dropDuplicates(["id"])


def device_lookup(silver: DataFrame, device: str) -> DataFrame:
    """All refined readings of one device (the filter reaches the scan of the raw table)."""
    return silver.filter(F.col("device") == F.lit(device))


def device_readings_lookup(spark: SparkSession, folder: str, device: str = "kestrel_hotrunner0") -> DataFrame:
    """Point lookup of all refined readings of one device."""
    use_utc(spark)
    silver = refine(load_table(spark, folder, "activity"), load_table(spark, folder, "countries"))
    return device_lookup(silver, device)


SMALL_FILE_BYTES = 8 * 1024 * 1024
MIN_SMALL_FILES = 64


def small_file_table(spark: SparkSession, folder: str, files: int | None = None) -> str:
    """The activity readings stored as a versioned table of many small files (about 8 MB each, at
    least 64), as a landing table fed by frequent small writes would be; returns its root."""
    import math

    from lakeworks.operators.relational import input_bytes

    readings = load_table(spark, folder, "activity")
    if files is None:
        files = max(MIN_SMALL_FILES, math.ceil((input_bytes(readings) or 0) / SMALL_FILE_BYTES))
    root = f"{run_folder(spark, 'activity_table')}"
    vt.write_version(readings.repartition(files), root, "overwrite", operation="WRITE")
    return root


def activity_compaction(spark: SparkSession, folder: str, target_bytes: int = mt.ONE_GB) -> DataFrame:
    """Rewrite the small files of the activity table as few large ones, as a new version."""
    root = small_file_table(spark, folder)
    mt.compact(spark, root, target_bytes)
    return vt.read_version(spark, root)


def activity_zorder(
    spark: SparkSession, folder: str, cols: tuple[str, ...] = ("device", "arrival_time"), files: int | None = None
) -> DataFrame:
    """Cluster the activity table on device and arrival time, as a new version (file count from
    the table size when not given)."""
    root = small_file_table(spark, folder)
    mt.zorder(spark, root, list(cols), files)
    return vt.read_version(spark, root)


def activity_skipping_report(
    spark: SparkSession, folder: str, col: str = "device", lo: str = "kestrel_hotrunner0", hi: str = "kestrel_hotrunner0"
) -> DataFrame:
    """Per stored file of the clustered activity table: the range of ``col`` and whether a filter
    ``lo <= col <= hi`` must read the file."""
    root = small_file_table(spark, folder)
    mt.zorder(spark, root, ["device", "arrival_time"])
    return mt.skipping_report(vt.read_version(spark, root), col, lo, hi)


def folder_file_stats(spark: SparkSession, folder: str) -> DataFrame:
    """File count and bytes of the landing table, with its small-file count."""
    root = small_file_table(spark, folder)
    return file_stats(spark, vt.data_path(root))


def stream_progress_report(spark: SparkSession, folder: str, max_files: int = 8) -> DataFrame:
    """Progress of a bronze ingest over a landing table of many files, one row per micro-batch:
    input rows, rates and durations."""
    use_utc(spark)
    root = small_file_table(spark, folder)
    lake = Lake(spark, "activity_progress")
    name = f"bronze_ingest_{uuid.uuid4().hex[:8]}"
    stream = stream_table(spark, root, max_files=max_files)
    log, checkpoint = sinks.ProgressLog(spark, name, f"{lake.base}/progress"), lake.checkpoint("bronze")
    q = sinks.to_callback(stream, log.around(vt.stream_appender(lake.bronze, checkpoint)), checkpoint, name=name)
    return log.finish(sinks.run(q))


# Reference SQL (DuckDB dialect) for tests of the jobs above.

_SILVER_FROM = """
SELECT a.id, to_timestamp(a.arrival_time // 1000) AS arrival_time,
       make_timestamp(a.creation_time // 1000) AS creation_time,
       a.device, a.seq_index, a.model, a.user_name, a.gt, a.x, a.y, a.z,
       a.geolocation.country AS country, a.geolocation.city AS city, c.alpha3 AS country_code3
FROM activity a LEFT JOIN countries c ON c.country_name = a.geolocation.country
"""

ACTIVITY_SILVER_SQL = f"""
SELECT id, CAST(arrival_time AS TIMESTAMP) AS arrival_time, creation_time, device, seq_index, model, user_name,
       gt, x, y, z, country, city, country_code3 FROM ({_SILVER_FROM})
"""

ACTIVITY_HOURLY_COUNTS_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, CAST(arrival_time AS TIMESTAMP)) AS window_start,
       time_bucket(INTERVAL 1 HOUR, CAST(arrival_time AS TIMESTAMP)) + INTERVAL 1 HOUR AS window_end,
       gt, country_code3, CAST(hour(time_bucket(INTERVAL 1 HOUR, CAST(arrival_time AS TIMESTAMP))) AS INTEGER) AS hour,
       COUNT(*) AS count
FROM ({ACTIVITY_SILVER_SQL}) GROUP BY ALL
"""

ACTIVITY_RUNNING_COUNTS_SQL = f"""
SELECT gt, country_code3, COUNT(*) AS count FROM ({_SILVER_FROM}) GROUP BY ALL
"""

ACTIVITY_SLIDING_COUNTS_SQL = """
WITH t AS (SELECT CAST(to_timestamp(arrival_time // 1000) AS TIMESTAMP) AS ts, gt FROM activity),
w AS (SELECT time_bucket(INTERVAL 15 MINUTE, ts) - INTERVAL (15 * k) MINUTE AS window_start, gt
      FROM t, range(4) r(k))
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, gt, COUNT(*) AS count FROM w GROUP BY ALL
"""

ACTIVITY_DAILY_FROM_HOURLY_SQL = f"""
SELECT CAST(window_start AS DATE) AS day, gt, SUM(count) AS count,
       COUNT(DISTINCT country_code3) + MAX(CASE WHEN country_code3 IS NULL THEN 1 ELSE 0 END) AS countries
FROM ({ACTIVITY_HOURLY_COUNTS_SQL}) GROUP BY ALL
"""

ACTIVITY_LABEL_PIVOT_SQL = """
SELECT CAST(to_timestamp(arrival_time // 1000) AS DATE) AS day,
  COUNT(*) FILTER (WHERE gt = 'stand') AS stand, COUNT(*) FILTER (WHERE gt = 'sit') AS sit,
  COUNT(*) FILTER (WHERE gt = 'walk') AS walk, COUNT(*) FILTER (WHERE gt = 'bike') AS bike,
  COUNT(*) FILTER (WHERE gt = 'stairsup') AS stairsup, COUNT(*) FILTER (WHERE gt = 'stairsdown') AS stairsdown,
  COUNT(*) AS total
FROM activity GROUP BY 1
"""

ACTIVITY_DEDUPE_READINGS_SQL = "SELECT DISTINCT * FROM activity"

DEVICE_READINGS_LOOKUP_SQL = f"SELECT * FROM ({ACTIVITY_SILVER_SQL}) WHERE device = 'kestrel_hotrunner0'"

ACTIVITY_ROWS_SQL = "SELECT * FROM activity"


def late_readings(readings: DataFrame, delay_seconds: int = 7200) -> DataFrame:
    """Per arrival day: readings, readings that arrived more than ``delay_seconds`` after they
    were recorded, and the largest arrival delay in seconds (to size a watermark)."""
    arrived = from_epoch("arrival_time", "ms")
    recorded = from_epoch("creation_time", "ns")
    lag = F.unix_seconds(arrived) - F.unix_seconds(recorded)
    return readings.select(F.to_date(arrived).alias("day"), lag.alias("lag")).groupBy("day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("lag") > F.lit(delay_seconds)).alias("late"),
        F.max("lag").alias("max_lag_seconds"),
    )


def activity_late_readings(spark: SparkSession, folder: str, delay_seconds: int = 7200) -> DataFrame:
    """Readings per day that arrived later than a watermark delay after they were recorded."""
    use_utc(spark)
    return late_readings(load_table(spark, folder, "activity"), delay_seconds)


ACTIVITY_LATE_READINGS_SQL = """
WITH t AS (SELECT CAST(to_timestamp(arrival_time // 1000) AS TIMESTAMP) AS arrived,
                  make_timestamp(creation_time // 1000) AS recorded FROM activity),
l AS (SELECT CAST(arrived AS DATE) AS day, epoch(arrived) - epoch(date_trunc('second', recorded)) AS lag FROM t)
SELECT day, COUNT(*) AS readings, COUNT(*) FILTER (WHERE lag > 7200) AS late, CAST(MAX(lag) AS BIGINT) AS max_lag_seconds
FROM l GROUP BY day
"""
