"""Transfers between flights at an airport, and how many of them delays break."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.functions.time import int_div
from lakeworks.session import load_table, use_utc

#: Minutes from a scheduled arrival to a departure that make a transfer. A late arrival needs the shorter one, too.
SHORTEST, LONGEST = 45, 240


def _minutes(time: str) -> Column:
    """Minutes since midnight of an hhmm number up to 2400; null for an impossible one."""
    t = F.col(time)
    return F.when(t.between(0, 2400) & (t % 100 < 60), int_div(t, 100) * 60 + t % 100)


def scheduled(flights: DataFrame) -> DataFrame:
    """Flights with a possible date and possible times, with ``departs`` and ``arrives`` in minutes since 1970, local time."""
    zero = F.lit(0)
    midnight = F.unix_date(F.to_date(F.try_make_timestamp("year", "month", "day_of_month", zero, zero, zero))).cast("long") * 1440
    timed = flights.select("origin", "dest", "arr_delay", "cancelled", "diverted", midnight.alias("midnight"), _minutes("crs_dep_time").alias("out"), _minutes("crs_arr_time").alias("in"))
    next_day = F.when(F.col("in") <= F.col("out"), 1440).otherwise(0)
    placed = timed.withColumns({"departs": F.col("midnight") + F.col("out"), "arrives": F.col("midnight") + F.col("in") + next_day})
    return placed.drop("midnight", "out", "in").dropna(subset=["origin", "dest", "departs", "arrives"])


def missed_connections(flights: DataFrame) -> DataFrame:
    """Per airport, its scheduled transfers and how many a late, cancelled or diverted inbound flight breaks.

    No pair of flights is formed. The transfers of an inbound flight are the departures up to the end of its window less those
    before it, so departures are counted up along each airport's minutes, and inbound flights add or take away the count
    at the ends of their windows. Departures back to where a flight came from are counted the same way and taken off.
    Flights are summed by minute first: a busy airport leaves at most a row for each minute of the calendar.
    """
    flights = scheduled(flights)
    arrives, gone = F.col("arrives"), (F.col("cancelled") == 1) | (F.col("diverted") == 1)
    broken_until = F.when(gone, arrives + LONGEST).otherwise(F.least(arrives + LONGEST, F.greatest(arrives, arrives + F.col("arr_delay")) + SHORTEST - 1))
    event = lambda at, departures, transfers, broken: F.struct(at.alias("minute"), F.lit(departures).alias("departures"), F.lit(transfers).alias("transfers"), F.lit(broken).alias("broken"))
    ends = F.array(event(arrives + LONGEST, 0, 1, 0), event(arrives + SHORTEST - 1, 0, -1, -1), event(broken_until, 0, 0, 1))
    inbound = flights.where(gone | F.col("arr_delay").isNotNull()).select(F.col("dest").alias("airport"), F.col("origin").alias("other"), F.inline(ends))
    outbound = flights.where("cancelled <> 1").select(F.col("origin").alias("airport"), F.col("dest").alias("other"), F.inline(F.array(event(F.col("departs"), 1, 0, 0))))

    sums = [F.sum(c).alias(c) for c in ("departures", "transfers", "broken")]
    by_route = inbound.unionByName(outbound).groupBy("airport", "other", "minute").agg(*sums)
    every = by_route.groupBy("airport", F.lit(None).cast("string").alias("other"), "minute").agg(*sums)
    so_far = F.sum("departures").over(Window.partitionBy("airport", "other").orderBy("minute"))
    # Counts up to a minute times flights of that minute can outgrow a long before they cancel out.
    times = lambda weight: F.col("so_far").cast("decimal(19,0)") * F.col(weight).cast("decimal(18,0)") * F.when(F.col("other").isNull(), 1).otherwise(-1)
    counted = every.unionByName(by_route).withColumn("so_far", so_far).groupBy("airport").agg(*[F.sum(times(c)).cast("long").alias(c) for c in ("transfers", "broken")])
    return counted.where("transfers > 0").withColumn("broken_share", F.col("broken") / F.col("transfers"))


def flight_missed_connections(spark: SparkSession, folder: str) -> DataFrame:
    """Scheduled transfers of each airport and the share that delays break, to show where passengers strand."""
    use_utc(spark)
    return missed_connections(load_table(spark, folder, "flights"))


# Reference SQL (DuckDB dialect) over the input tables, for tests of the job above.

FLIGHT_MISSED_CONNECTIONS_SQL = """
WITH t AS (
  SELECT *, TRY_CAST(printf('%04d-%02d-%02d', year, month, day_of_month) AS DATE) AS d,
         crs_dep_time // 100 * 60 + crs_dep_time % 100 AS o, crs_arr_time // 100 * 60 + crs_arr_time % 100 AS i
  FROM flights WHERE crs_dep_time BETWEEN 0 AND 2400 AND crs_arr_time BETWEEN 0 AND 2400 AND crs_dep_time % 100 < 60 AND crs_arr_time % 100 < 60),
f AS (SELECT *, date_diff('day', DATE '1970-01-01', d) * 1440 + o AS departs,
             date_diff('day', DATE '1970-01-01', d) * 1440 + i + CASE WHEN i <= o THEN 1440 ELSE 0 END AS arrives FROM t WHERE d IS NOT NULL),
p AS (SELECT a.dest AS airport, a.cancelled = 1 OR a.diverted = 1 OR b.departs - a.arrives - a.arr_delay < 45 AS broken
      FROM f a JOIN f b ON b.origin = a.dest AND b.dest <> a.origin AND b.departs BETWEEN a.arrives + 45 AND a.arrives + 240
      WHERE b.cancelled <> 1 AND (a.cancelled = 1 OR a.diverted = 1 OR a.arr_delay IS NOT NULL))
SELECT airport, COUNT(*) AS transfers, COUNT(*) FILTER (broken) AS broken, COUNT(*) FILTER (broken) / COUNT(*) AS broken_share FROM p GROUP BY airport
"""
