"""Data checks that report pass or fail as rows: schema contracts, expected figures, partition
balance and folder statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHECK_SCHEMA = "position int, name string, expected_type string, actual_type string, at_position boolean, passed boolean"


def check_schema(df: DataFrame, contract: Sequence[tuple[str, str]], row_check: bool = True) -> DataFrame:
    """Compare a table with a column contract: one row per contract column with its position,
    expected and actual type (names compare case-insensitively) and whether it sits at its position.

    With ``row_check``, one more row named ``*row_count*`` passes when the table has a row; it is
    computed by Spark from at most one row of the table."""
    spark = df.sparkSession
    fields = df.schema.fields
    lower_names = [f.name.lower() for f in fields]
    rows = []
    for i, (name, expected) in enumerate(contract, start=1):
        actual = None
        if name.lower() in lower_names:
            actual = fields[lower_names.index(name.lower())].dataType.simpleString()
        at_position = len(fields) >= i and fields[i - 1].name.lower() == name.lower()
        rows.append((i, name, expected, actual, at_position, bool(at_position and actual == expected)))
    result = spark.createDataFrame(rows, CHECK_SCHEMA)
    if row_check:
        present = df.limit(1).agg((F.count(F.lit(1)) > 0).alias("ok")).select(
            F.lit(0).alias("position"),
            F.lit("*row_count*").alias("name"),
            F.lit(None).cast("string").alias("expected_type"),
            F.lit(None).cast("string").alias("actual_type"),
            F.lit(None).cast("boolean").alias("at_position"),
            F.col("ok").alias("passed"),
        )
        result = result.unionByName(present)
    return result


def contract_of(schema: T.StructType) -> list[tuple[str, str]]:
    """(name, type) pairs of a schema, usable as a contract."""
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_results(df: DataFrame, measures: Mapping[str, Column], expected: Mapping[str, int | None]) -> DataFrame:
    """Compute every measure in one aggregate pass and compare it with its expected value.

    Returns ``check, expected, actual, passed``; a missing expected value fails."""
    names = list(measures)
    actual = df.agg(*[measures[n].cast("long").alias(f"m{i}") for i, n in enumerate(names)])
    stacked = actual.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("check"), F.col(f"m{i}").alias("actual")) for i, n in enumerate(names)])
        ).alias("r")
    ).select("r.check", "r.actual")
    spark = df.sparkSession
    exp = spark.createDataFrame([(n, expected.get(n)) for n in names], "check string, expected bigint")
    return (
        F.broadcast(exp)
        .join(stacked, "check", "left")
        .select(
            "check",
            "expected",
            "actual",
            F.coalesce(F.col("expected") == F.col("actual"), F.lit(False)).alias("passed"),
        )
    )


def partition_counts(df: DataFrame) -> DataFrame:
    """Rows per partition, empty partitions included as 0 (a skew check)."""
    spark = df.sparkSession
    n = df.rdd.getNumPartitions()
    counts = df.groupBy(F.spark_partition_id().alias("partition")).agg(F.count(F.lit(1)).alias("rows"))
    frame = spark.range(n).select(F.col("id").cast("int").alias("partition"))
    return frame.join(counts, "partition", "left").select(
        "partition", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )


def file_stats(spark: SparkSession, path: str, small_bytes: int = 32 * 1024 * 1024) -> DataFrame:
    """Recursive file count and bytes under a folder, with the count of files below ``small_bytes``.

    File contents are never read: the binary-file source prunes the content column when only the
    length is selected, so the job reads listing metadata only."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "length")
    )
    return files.agg(
        F.lit(path).alias("folder"),
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("length"), F.lit(0)).cast("long").alias("bytes"),
        F.count_if(F.col("length") < small_bytes).alias("small_files"),
        F.avg("length").alias("avg_file_bytes"),
    )
