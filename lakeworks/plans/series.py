"""Regular time series from irregular records: hourly sensor means without gaps, and daily sales with a forecast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.functions.time import int_div, parse_timestamp
from lakeworks.operators.relational import dedupe
from lakeworks.plans import retail
from lakeworks.session import load_table, run_folder, use_utc

HOUR_MS = 3_600_000
#: Days after which a sale counts half as much for the forecast.
HALF_LIFE = 28.0
#: How many weeks of its own a weekday needs to weigh as much as the level of all days.
WEEKDAY_PRIOR = 4.0
WEEK = 7


def hourly_series(readings: DataFrame, values: Sequence[str] = ("x", "y", "z")) -> DataFrame:
    """One row per device and hour from its first reading to its last, with the mean of each value.

    NaN and infinite values are left out. An hour without a mean lies on the straight line between the nearest hours that have one,
    and is null where one side has none. Readings are reduced to hours before anything is ordered, so a device
    with very many readings is as small as any other.
    """
    time = F.col("arrival_time")
    hour = int_div(time - F.pmod(time, F.lit(HOUR_MS)), HOUR_MS)
    finite = lambda c: F.when(F.abs(c) < F.lit(float("inf")), F.col(c))
    hours = readings.groupBy("device", hour.alias("hour")).agg(F.count(F.lit(1)).alias("readings"), *[F.avg(finite(c)).alias(c) for c in values])

    # Each stored hour also stands for the empty ones up to the next.
    in_time = Window.partitionBy("device").orderBy("hour")
    until = F.coalesce(F.lead("hour").over(in_time) - 1, F.col("hour"))
    filled = hours.withColumn("until", until).withColumn("at", F.explode(F.sequence("hour", "until")))
    own = lambda c: F.when(F.col("at") == F.col("hour"), F.col(c))
    regular = filled.select("device", F.coalesce(own("readings"), F.lit(0)).alias("readings"), *[own(c).alias(c) for c in values], F.col("at").alias("hour"))

    # Looking ahead is looking back in the reversed order, which costs one pass instead of one for each row.
    known = lambda c: F.when(F.col(c).isNotNull(), F.struct(F.col("hour"), F.col(c).alias("value")))
    nearest = lambda c, order: F.last(known(c), ignorenulls=True).over(Window.partitionBy("device").orderBy(order).rowsBetween(Window.unboundedPreceding, 0))
    ends = regular.withColumns({f"_{c}_before": nearest(c, F.asc("hour")) for c in values}).withColumns({f"_{c}_after": nearest(c, F.desc("hour")) for c in values})

    def on_line(c: str) -> Column:
        a, b = F.col(f"_{c}_before"), F.col(f"_{c}_after")
        share = (F.col("hour") - a.hour) / F.nullif(b.hour - a.hour, F.lit(0))
        return F.coalesce(F.col(c), a.value * (1 - share) + b.value * share).alias(c)

    return ends.select("device", F.timestamp_seconds(F.col("hour") * 3600).alias("hour"), "readings", *map(on_line, values))


def activity_regular_series(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly mean acceleration of each phone, from readings that count once however often they were delivered."""
    use_utc(spark)
    readings = load_table(spark, folder, "activity").select("id", "device", "arrival_time", "x", "y", "z")
    return hourly_series(dedupe(readings, ["id"]))


def daily_sales(lines: DataFrame) -> DataFrame:
    """Pieces sold of each stock code on each day with a sale; ``day`` counts from 1970."""
    day = F.unix_date(F.to_date(parse_timestamp("invoice_date", retail.INVOICE_DATE_PATTERN)))
    sold = lines.where("quantity > 0").select("stock_code", day.alias("day"), "quantity").where("day IS NOT NULL")
    return sold.groupBy("stock_code", "day").agg(F.sum("quantity").alias("sold"))


def forecast_week(sales: DataFrame, last_day: int | None) -> DataFrame:
    """The seven days after ``last_day`` for every stock code sold up to then, from those sales alone.

    Each code has its own level, a mean of its daily sales since the first one in which older days weigh less, and
    its own seven weekdays, drawn towards the level while few weeks are known. Days without a sale count as 0. Their weights
    are a geometric sum, so they need no rows, and one aggregation fits all models.
    """
    age = F.lit(last_day).cast("int") - F.col("day")
    weight = lambda days: F.pow(F.lit(0.5), days / HALF_LIFE)
    # Days whose age leaves the same remainder share a weekday.
    sums = [F.coalesce(F.sum(F.when(age % WEEK == r, weight(age) * F.col("sold"))), F.lit(0.0)) for r in range(WEEK)]
    fitted = sales.where(age >= 0).groupBy("stock_code").agg(F.max(age).alias("oldest"), F.array(*sums).alias("sums"))
    q = 0.5 ** (WEEK / HALF_LIFE)
    weeks = lambda r: F.floor((F.col("oldest") - r) / WEEK) + 1
    weights = F.array(*[weight(F.lit(float(r))) * (1 - F.pow(F.lit(q), weeks(r))) / (1 - q) for r in range(WEEK)])
    total = lambda c: F.aggregate(c, F.lit(0.0), lambda a, b: a + b)
    level = fitted.withColumn("weights", weights).withColumn("level", total(F.col("sums")) / total(F.col("weights")))
    ahead = level.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(WEEK))))
    at = lambda c: F.element_at(c, WEEK + 1 - F.col("ahead"))
    forecast = (at(F.col("sums")) + WEEKDAY_PRIOR * F.col("level")) / (at(F.col("weights")) + WEEKDAY_PRIOR)
    return ahead.select("stock_code", (F.lit(last_day).cast("int") + F.col("ahead")).alias("day"), forecast.alias("forecast"))


def tested_forecast(sales: DataFrame, last_day: int | None) -> DataFrame:
    """Forecasts of the last seven days up to ``last_day`` beside what was sold then and a week earlier."""
    end = None if last_day is None else last_day - WEEK
    sold = lambda name, later: sales.select("stock_code", (F.col("day") + later).alias("day"), F.col("sold").alias(name))
    joined = forecast_week(sales, end).join(sold("actual", 0), ["stock_code", "day"], "left").join(sold("week_earlier", WEEK), ["stock_code", "day"], "left")
    known = lambda c: F.coalesce(F.col(c), F.lit(0)).alias(c)
    return joined.select("stock_code", F.date_from_unix_date("day").alias("day"), known("actual"), known("week_earlier"), "forecast")


def retail_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Test each article's forecast on the last seven days, and store the forecasts of the next seven as a table."""
    use_utc(spark)
    home = run_folder(spark, "demand")
    daily_sales(retail.retail_upsert(spark, folder)).write.parquet(f"{home}/daily_sales")
    sales = spark.read.parquet(f"{home}/daily_sales")
    last_day = sales.agg(F.max("day")).first()[0]
    forecast_week(sales, last_day).withColumn("day", F.date_from_unix_date("day")).write.parquet(f"{home}/next_week")
    return tested_forecast(sales, last_day)


# Reference SQL (DuckDB dialect) over the input tables, for tests of the jobs above.

ACTIVITY_REGULAR_SERIES_SQL = """
WITH r AS (SELECT DISTINCT ON (id) id, device, CAST(floor(arrival_time / 3600000.0) AS BIGINT) AS h, x, y, z FROM activity),
m AS (SELECT device, h, COUNT(*) AS n, AVG(x) FILTER (isfinite(x)) AS x, AVG(y) FILTER (isfinite(y)) AS y, AVG(z) FILTER (isfinite(z)) AS z FROM r GROUP BY device, h),
g AS (SELECT device, unnest(range(MIN(h), MAX(h) + 1)) AS h FROM m GROUP BY device),
j AS (SELECT g.device, g.h, COALESCE(n, 0) AS n, x, y, z FROM g LEFT JOIN m USING (device, h)),
line AS (SELECT device, h, n,
  CASE WHEN COUNT(x) OVER b * COUNT(x) OVER a > 0 THEN fill(x) OVER w END AS x, CASE WHEN COUNT(y) OVER b * COUNT(y) OVER a > 0 THEN fill(y) OVER w END AS y,
  CASE WHEN COUNT(z) OVER b * COUNT(z) OVER a > 0 THEN fill(z) OVER w END AS z FROM j
  WINDOW w AS (PARTITION BY device ORDER BY h), b AS (PARTITION BY device ORDER BY h ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         a AS (PARTITION BY device ORDER BY h ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT device, make_timestamp(h * 3600000000) AS hour, n AS readings, x, y, z FROM line
"""
