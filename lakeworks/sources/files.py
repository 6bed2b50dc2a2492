"""File readers and writers: delimited text, JSON documents, Avro, Parquet and partitioned folders.

Readers take a declared schema wherever one is known, so no inference pass scans the data first,
and read malformed input permissively: a field that cannot be read becomes null, and the raw text
can be kept in a corrupt-record column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Spark ships Avro as a separate module: the class name works whenever the module is on the class
# path; the short name only when the module is registered, so it is the fallback.
AVRO_FORMATS = ("org.apache.spark.sql.avro.AvroFileFormat", "avro")


def read_csv(spark: SparkSession, path: str, header: bool = True, infer: bool = False) -> DataFrame:
    """CSV as positional strings (no header), with header names, or with inferred types."""
    return spark.read.csv(path, header=header, inferSchema=infer)


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    sep: str = ",",
    header: bool = True,
    quote: str = '"',
    escape: str = '"',
    null_value: str | None = None,
    multiline: bool = False,
    corrupt_column: str | None = None,
) -> DataFrame:
    """Delimited text with a separator, doubled-quote escapes and a null marker.

    With a schema there is no inference job; a field that cannot be read as its type becomes null
    and the row is kept (``PERMISSIVE``). Spaces inside fields are kept as they are.
    """
    reader = (
        spark.read.option("sep", sep)
        .option("header", header)
        .option("quote", quote)
        .option("escape", escape)
        .option("mode", "PERMISSIVE")
        .option("multiLine", multiline)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if corrupt_column:
        reader = reader.option("columnNameOfCorruptRecord", corrupt_column)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def write_delimited(
    df: DataFrame,
    path: str,
    sep: str = ",",
    null_value: str = "",
    codec: str | None = None,
    mode: str = "errorifexists",
) -> None:
    """Delimited text with a header; fields holding the separator, a quote or a line break are
    quoted and inner quotes doubled; spaces are kept."""
    writer = (
        df.write.mode(mode)
        .option("sep", sep)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", null_value)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if codec:
        writer = writer.option("compression", codec)
    writer.csv(path)


def read_typed(
    spark: SparkSession, path: str, fmt: str, schema: T.StructType, corrupt_column: str | None = None
) -> DataFrame:
    """Any text format with a declared schema; bad fields become null instead of failing the job."""
    reader = spark.read.format(fmt).schema(schema).option("mode", "PERMISSIVE")
    if corrupt_column:
        reader = reader.option("columnNameOfCorruptRecord", corrupt_column)
    return reader.load(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """JSON lines, declared or inferred; nested objects become structs."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def export_documents(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One JSON document per row, nested structs as objects, nulls left out of each document."""
    df.write.mode(mode).json(path)


def read_documents(
    spark: SparkSession, path: str, schema: T.StructType, corrupt_column: str = "corrupt_record"
) -> DataFrame:
    """Documents read back with a declared schema and no inference pass. A line that is not valid
    JSON gives one row with null data columns and its raw text in ``corrupt_column``."""
    full = T.StructType(list(schema.fields) + [T.StructField(corrupt_column, T.StringType())])
    return (
        spark.read.schema(full)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", corrupt_column)
        .json(path)
    )


def _avro_try(action):
    last = None
    for fmt in AVRO_FORMATS:
        try:
            return action(fmt)
        except Exception as err:  # the short name is unknown when Avro is not registered
            if "avro" not in str(err).lower() and "data source" not in str(err).lower():
                raise
            last = err
    raise last


def read_avro(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Avro files; ``path`` may be a glob over a deep folder tree."""

    def action(fmt):
        reader = spark.read.format(fmt)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(path)

    return _avro_try(action)


def write_avro(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> None:
    """Avro files, optionally one folder per partition value."""

    frame = df.hint("rebalance", *partition_by) if partition_by else df

    def action(fmt):
        writer = frame.write.mode(mode).format(fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)

    _avro_try(action)


def write_parquet(
    df: DataFrame, path: str, mode: str = "errorifexists", codec: str = "snappy", files: int | None = None
) -> None:
    """Parquet with a codec; ``files`` sets the exact file count by a round-robin shuffle."""
    if files is not None:
        df = df.repartition(files)
    df.write.mode(mode).option("compression", codec).parquet(path)


def write_partitioned(df: DataFrame, path: str, by: list[str], mode: str = "errorifexists", fmt: str = "parquet") -> None:
    """One folder per value of the ``by`` columns, so filters on them prune whole folders.

    A rebalance on the partition columns gathers each value's rows into few tasks (few files per
    folder), and adaptive execution splits a value that holds a large share of the rows across
    several tasks instead of sending it all to one."""
    df.hint("rebalance", *by).write.mode(mode).partitionBy(*by).format(fmt).save(path)
