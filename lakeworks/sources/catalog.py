"""Catalog work: databases, external tables over folders, temp views, named caches."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def safe_name(name: str) -> str:
    """A database or table name reduced to ``[A-Za-z0-9_]``."""
    return re.sub(r"[^A-Za-z0-9_]", "_", name)


def create_database(spark: SparkSession, name: str, use: bool = False, location: str | None = None) -> str:
    """Create a database if it is missing (optionally make it current); return its safe name.

    Managed tables of a new database are stored under ``location``, or in the warehouse folder when it is None."""
    db = safe_name(name)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`" + (f" LOCATION '{location}'" if location else ""))
    if use:
        spark.sql(f"USE `{db}`")
    return db


def drop_database(spark: SparkSession, name: str) -> None:
    """Drop a database whose tables are all external (their files stay); a database holding a
    managed table is refused, since dropping it would delete that table's files."""
    db = safe_name(name)
    if not spark.catalog.databaseExists(db):
        return
    tables = spark.catalog.listTables(db)
    managed = [t.name for t in tables if t.tableType == "MANAGED"]
    if managed:
        raise ValueError(f"database {db} holds managed tables {managed}; drop them explicitly")
    for t in tables:
        if not t.isTemporary:
            spark.sql(f"DROP TABLE IF EXISTS `{db}`.`{t.name}`")
    spark.sql(f"DROP DATABASE IF EXISTS `{db}`")


def register_table(
    spark: SparkSession, name: str, path: str, fmt: str = "parquet", partition_by: Sequence[str] | None = None,
    schema_ddl: str | None = None,
) -> str:
    """An external table over existing files; dropping it keeps them. Partition folders are
    recovered so filters on partition columns prune folders."""
    cols = f"({schema_ddl})" if schema_ddl else ""
    parts = f"PARTITIONED BY ({', '.join(f'`{p}`' for p in partition_by)})" if partition_by else ""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} {cols} USING {fmt} {parts} LOCATION '{path}'")
    if partition_by:
        spark.catalog.recoverPartitions(name)
    return name


def save_table(df: DataFrame, name: str, path: str | None = None, mode: str = "errorifexists") -> None:
    """A managed table, or an external one stored at ``path``."""
    writer = df.write.mode(mode)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def sql(spark: SparkSession, text: str, **views: DataFrame) -> DataFrame:
    """Register DataFrames as temp views under the given names and run SQL over them."""
    for view, frame in views.items():
        frame.createOrReplaceTempView(view)
    return spark.sql(text)


def cache_as(spark: SparkSession, df: DataFrame, name: str, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    """Cache a DataFrame under a view name, replacing any earlier cache of that name."""
    if spark.catalog.tableExists(name):
        try:
            spark.catalog.uncacheTable(name)
        except Exception:
            pass
    df.createOrReplaceTempView(name)
    spark.catalog.cacheTable(name, level)
    return spark.table(name)


def release_cache(spark: SparkSession, name: str) -> None:
    """Free what :func:`cache_as` keeps under a name; the view stays."""
    spark.catalog.uncacheTable(name)


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """Columns and types of a table, as rows."""
    return spark.sql(f"DESCRIBE TABLE {name}")


def list_tables(spark: SparkSession, database: str | None = None) -> DataFrame:
    """Tables of a database (the current one when None), as rows."""
    return spark.sql(f"SHOW TABLES IN `{safe_name(database)}`" if database else "SHOW TABLES")


def query_path(spark: SparkSession, fmt: str, path: str, select: str = "*", where: str | None = None) -> DataFrame:
    """SQL directly over a folder of files, without registering a table."""
    text = f"SELECT {select} FROM {fmt}.`{path}`"
    if where:
        text += f" WHERE {where}"
    return spark.sql(text)
