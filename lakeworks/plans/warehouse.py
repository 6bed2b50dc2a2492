"""The retail table for systems outside the lake: a feed of its changes, and a star of facts and dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators.ordering import numbered
from lakeworks.operators.relational import lookup, q
from lakeworks.plans import retail
from lakeworks.session import run_folder, use_utc
from lakeworks.tables import versioned as vt

#: Copies of one row that are written out together.
_COPIES = 10_000


def change_feed(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that occur more often in one table than in the other: ``change`` (delete or insert), ``copies`` and the row.

    Rows compare as a whole; nulls are equal, and so are NaNs. Equal rows are summed before the shuffle, so a row
    with very many copies costs one entry for each task.
    """
    signed = before.withColumn("_n", F.lit(-1)).unionByName(after.withColumn("_n", F.lit(1)))
    counted = signed.groupBy(*map(q, before.columns)).agg(F.sum("_n").alias("_n")).where("_n <> 0")
    change = F.when(F.col("_n") < 0, "delete").otherwise("insert")
    return counted.select(change.alias("change"), F.abs("_n").alias("copies"), *map(q, before.columns))


def apply_feed(rows: DataFrame, feed: DataFrame) -> DataFrame:
    """The rows brought up to date by a feed of :func:`change_feed`; fails if the feed deletes a row that is not there."""
    columns = [q(c) for c in rows.columns]
    signed = F.when(F.col("change") == "delete", -F.col("copies")).otherwise(F.col("copies"))
    counts = rows.select(*columns, F.lit(1).cast("long").alias("_n")).unionByName(feed.select(*columns, signed.alias("_n")))
    left = F.when(F.col("_n") < 0, F.raise_error(F.lit("the feed deletes a row that the copy does not have"))).otherwise(F.col("_n"))
    kept = counts.groupBy(*columns).agg(F.sum("_n").alias("_n")).withColumn("_n", left.cast("long")).where("_n > 0")
    # In two steps, so that a row with very many copies never becomes one long array.
    parts = kept.withColumn("_start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1, F.lit(_COPIES).cast("long"))))
    size = F.least(F.lit(_COPIES).cast("long"), F.col("_n") - F.col("_start"))
    return parts.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), size))).select(*columns)


def retail_change_feed(spark: SparkSession, folder: str, from_version: int = 0, to_version: int = 1) -> DataFrame:
    """What a write changed in the stored retail table, after a copy of the earlier version has followed by the feed alone."""
    root, _ = retail.build_retail(spark, folder)
    earlier, later = (vt.read_version(spark, root, version=v).select(*retail.RETAIL_COLUMNS) for v in (from_version, to_version))
    home = run_folder(spark, "retail_feed")
    change_feed(earlier, later).write.parquet(f"{home}/feed")
    feed = spark.read.parquet(f"{home}/feed")
    vt.write_version(earlier, f"{home}/copy")
    vt.write_version(apply_feed(vt.read_version(spark, f"{home}/copy"), feed), f"{home}/copy", operation="FEED")
    return feed


def add_members(members: DataFrame, dimension: str, column: str, key: str) -> DataFrame:
    """Give every new value of ``column`` the next free number as its ``key``, store them, and return the whole dimension.

    ``dimension`` is the folder of a versioned table, made on the first load. Stored members are never changed; null is no member.
    """
    spark = members.sparkSession
    new, first = members.select(column).dropna().distinct(), 0
    if vt.version_info(spark, dimension) is not None:
        stored = vt.read_version(spark, dimension)
        new = new.join(stored, column, "left_anti")
        first = (stored.agg(F.max(key)).first()[0] or 0) + 1
    keyed = numbered(new, [F.col(column)], "_position").select((F.col("_position") + first).cast("long").alias(key), column)
    vt.write_version(keyed, dimension, "append")
    return vt.read_version(spark, dimension)


def load_star(lines: DataFrame, home: str) -> DataFrame:
    """Load retail lines into the warehouse under ``home``: stage them, add new customers and products, replace the facts.

    Loading the same lines again changes no key and no fact. Returns the stored facts.
    """
    spark, staging = lines.sparkSession, f"{home}/staging"
    vt.write_version(retail.clean_invoices(lines).select("invoice_no", "date_key", "customer_id", "stock_code", "country", "quantity", "line_total"), staging)
    staged = vt.read_version(spark, staging)
    customers = add_members(staged, f"{home}/customers", "customer_id", "customer_key")
    products = add_members(staged, f"{home}/products", "stock_code", "product_key")
    keyed = lookup(lookup(staged, products, "stock_code"), customers, "customer_id")
    vt.write_version(keyed.select("invoice_no", "date_key", "customer_key", "product_key", "country", "quantity", "line_total"), f"{home}/facts")
    return vt.read_version(spark, f"{home}/facts")


def star_lines(spark: SparkSession, home: str) -> DataFrame:
    """The facts with the customer and product that their keys stand for."""
    facts, customers, products = (vt.read_version(spark, f"{home}/{name}") for name in ("facts", "customers", "products"))
    return lookup(lookup(facts, products, "product_key"), customers, "customer_key").select(
        "invoice_no", "date_key", "customer_key", "customer_id", "product_key", "stock_code", "country", "quantity", "line_total"
    )


def retail_warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the base lines and then the merged ones into a star, and read the lines back through its keys."""
    root, _ = retail.build_retail(spark, folder)
    home = run_folder(spark, "retail_star")
    for version in (0, 1):
        load_star(vt.read_version(spark, root, version=version), home)
    return star_lines(spark, home)


# Reference SQL (DuckDB dialect) over the input tables, for tests of the jobs above.

_COLUMNS = ", ".join(retail.RETAIL_COLUMNS)

RETAIL_CHANGE_FEED_SQL = f"""
WITH s AS (SELECT -1 AS n, {_COLUMNS} FROM ({retail.RETAIL_BASE_SQL}) UNION ALL SELECT 1, {_COLUMNS} FROM ({retail.RETAIL_UPSERT_SQL}))
SELECT CASE WHEN SUM(n) < 0 THEN 'delete' ELSE 'insert' END AS change, abs(SUM(n)) AS copies, {_COLUMNS}
FROM s GROUP BY {_COLUMNS} HAVING SUM(n) <> 0
"""

#: The star without its keys, whose values are free.
RETAIL_STAR_LINES_SQL = f"""
SELECT invoice_no, CAST(year(t) * 10000 + month(t) * 100 + day(t) AS INTEGER) AS date_key, customer_id, stock_code, country, quantity,
       CAST(quantity AS DOUBLE) * unit_price AS line_total
FROM (SELECT *, try_strptime(invoice_date, '%-m/%-d/%Y %-H:%M') AS t FROM ({retail.RETAIL_UPSERT_SQL}))
"""
