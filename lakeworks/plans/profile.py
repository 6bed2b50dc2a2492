"""A profile of every column of the lake: gaps, blank texts, ranges and possible keys."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.operators.relational import q
from lakeworks.session import load_table, use_utc

TABLES = ["activity", "countries", "page_counts", "people", "products", "order_details", "order_capture", "invoice_lines", "ratings", "movies", "flights", "posts"]
#: Longer values are told apart by their SHA-256 digest, so that they are not shuffled.
LONGEST_VALUE = 64


def _leaves(schema: T.StructType, parent: Column | None = None, prefix: str = "") -> Iterator[tuple[str, Column, T.DataType]]:
    """Name, value and type of every column, with structs taken apart into their fields."""
    for field in schema.fields:
        value = q(field.name) if parent is None else parent.getField(field.name)
        if isinstance(field.dataType, T.StructType):
            yield from _leaves(field.dataType, value, f"{prefix}{field.name}.")
        else:
            yield prefix + field.name, value, field.dataType


def _figures(name: str, value: Column, kind: T.DataType) -> Column:
    """A column's value as text that is equal for equal values, as a number, and whether it is blank."""
    number = F.lit(None).cast("double")
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        value = value.cast("timestamp")
        number, same = value.cast("double"), F.unix_micros(value).cast("string")
    elif isinstance(kind, (T.FloatType, T.DoubleType)):
        number = value.cast("double") + F.lit(0.0)  # makes -0 a 0
        number, same = F.when(~F.isnan(number), number), number.cast("string")
    elif isinstance(kind, T.NumericType):
        number, same = value.cast("double"), value.cast("string")
    elif isinstance(kind, T.BinaryType):
        same = F.hex(value)
    elif isinstance(kind, T.ArrayType):
        same = F.when(value.isNotNull(), F.to_json(value))
    else:
        same = value.cast("string")
    blank = F.trim(value) == "" if isinstance(kind, T.StringType) else F.lit(None).cast("boolean")
    short = F.when(F.octet_length(same) > LONGEST_VALUE, F.sha2(same, 256)).otherwise(same)
    return F.struct(F.lit(name).alias("column_name"), short.alias("value"), number.alias("number"), blank.alias("blank"))


def column_profile(table: DataFrame) -> DataFrame:
    """One row per column: rows, nulls, exact number of different values, blank texts, and range of numbers and times.

    All columns are profiled in one pass. Equal values are counted before the shuffle, and each different value is then
    one row, so neither a frequent value nor a column with very many values meets in one task.
    """
    leaves = list(_leaves(table.schema))
    values = table.select(F.inline(F.array(*[_figures(*leaf) for leaf in leaves])))
    counted = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"), F.min("number").alias("number"), F.max("blank").alias("blank"))
    # A row without a count for each column keeps those of empty tables.
    names = table.sparkSession.createDataFrame([(name, 0, isinstance(kind, T.StringType)) for name, _, kind in leaves], "column_name string, n long, is_text boolean")
    zero = F.lit(0).cast("long")
    return counted.unionByName(names, allowMissingColumns=True).groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), zero).alias("nulls"),
        F.count("value").alias("distinct_values"),
        F.when(F.max("is_text"), F.coalesce(F.sum(F.when(F.col("blank"), F.col("n"))), zero)).alias("blanks"),
        F.min("number").alias("min_number"),
        F.max("number").alias("max_number"),
    )


def lake_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every column of the lake's tables before anyone builds on them."""
    use_utc(spark)
    return reduce(DataFrame.unionByName, [column_profile(load_table(spark, folder, name)).select(F.lit(name).alias("table_name"), "*") for name in TABLES])
