"""Figures over a global order, without one task that sees all rows.

Rows are stored by range of the order. Each part then works alone, and what the parts before it add is one row per part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.session import run_folder

_PART_BITS = 33


def _in_parts(rows: DataFrame, order: Sequence[Column]) -> DataFrame:
    """The rows with ``_part``, numbers that ascend with the order, and ``_row``, the row's number in its part.

    The rows are stored first, so that finding the ranges does not compute them again.
    """
    spark, folder = rows.sparkSession, run_folder(rows.sparkSession, "ordering")
    rows.write.parquet(f"{folder}/rows")
    ranged = spark.read.parquet(f"{folder}/rows").repartitionByRange(*order).sortWithinPartitions(*order)
    ranged.withColumn("_place", F.monotonically_increasing_id()).write.parquet(f"{folder}/ordered")
    place = F.col("_place")
    parts = {"_part": F.shiftright(place, _PART_BITS), "_row": place.bitwiseAND(F.lit((1 << _PART_BITS) - 1))}
    return spark.read.parquet(f"{folder}/ordered").withColumns(parts).drop("_place")


def _over_parts_before(figure: Column) -> Column:
    return figure.over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))


def numbered(rows: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """The rows with a column that counts them from 0 in the given order.

    Rows that are equal in all of ``order`` are numbered in any order. ``rows`` must not have the columns ``name``,
    ``_part`` or ``_row``.
    """
    stored = _in_parts(rows, order)
    sizes = stored.groupBy("_part").agg(F.count("*").alias("_rows"))
    starts = sizes.select("_part", F.coalesce(_over_parts_before(F.sum("_rows")), F.lit(0)).alias("_before"))
    return stored.join(starts, "_part").withColumn(name, F.col("_before") + F.col("_row")).drop("_part", "_row", "_before")


def with_maximum_before(rows: DataFrame, order: Sequence[Column], value: str, name: str) -> DataFrame:
    """The rows with the largest ``value`` of all rows before each; null for the first one."""
    stored = _in_parts(rows, order)
    largest = stored.groupBy("_part").agg(F.max(value).alias("_largest"))
    carried = largest.select("_part", _over_parts_before(F.max("_largest")).alias("_carried"))
    inside = F.max(value).over(Window.partitionBy("_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1))
    return stored.withColumn(name, inside).join(carried, "_part").withColumn(name, F.greatest(name, "_carried")).drop("_part", "_row", "_carried")
