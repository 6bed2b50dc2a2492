"""Customers of the retail shop: a profile of each for others to query, returns traced to purchases, and erasure.

Profiles and returns work on the merged retail table, the base load with all corrections applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.functions.time import parse_timestamp
from lakeworks.plans import retail
from lakeworks.session import load_table, run_folder, use_utc
from lakeworks.sources import catalog
from lakeworks.tables import maintenance as mt
from lakeworks.tables import versioned as vt

DATABASE = "customer_mart"

PROFILE_QUERY = """
SELECT customer_id,
       COUNT(DISTINCT invoice_no) AS invoices,
       MIN(invoice_ts) AS first_invoice_ts,
       MAX(invoice_ts) AS last_invoice_ts,
       DATEDIFF((SELECT MAX(invoice_ts) FROM merged_lines), MAX(invoice_ts)) AS recency_days,
       COALESCE(SUM(CASE WHEN quantity > 0 THEN CAST(quantity AS DOUBLE) * unit_price END), 0D) AS bought_amount,
       COALESCE(SUM(CASE WHEN quantity < 0 THEN -CAST(quantity AS DOUBLE) * unit_price END), 0D) AS returned_amount
FROM merged_lines WHERE customer_id IS NOT NULL
GROUP BY customer_id
"""


def with_invoice_time(lines: DataFrame) -> DataFrame:
    return lines.withColumn("invoice_ts", parse_timestamp("invoice_date", retail.INVOICE_DATE_PATTERN))


def customer_profile(lines: DataFrame) -> DataFrame:
    """One row per customer of typed invoice lines: invoices, first and last one, days since, and amounts."""
    return catalog.sql(lines.sparkSession, PROFILE_QUERY, merged_lines=lines)


def retail_customer_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, number of invoices and amounts of every customer, saved as a managed and as an external table.

    The external table is dropped again, which keeps its files; the result is read from them."""
    use_utc(spark)
    home = run_folder(spark, "customer_mart")
    columns = ["invoice_no", "customer_id", "quantity", "unit_price", "invoice_date"]
    lines = catalog.cache_as(spark, with_invoice_time(retail.retail_upsert(spark, folder).select(*columns)), "merged_lines")
    database = catalog.create_database(spark, DATABASE, location=f"{home}/managed")
    catalog.save_table(customer_profile(lines), f"{database}.profile", mode="overwrite")
    catalog.release_cache(spark, "merged_lines")
    shared = f"{home}/shared"
    catalog.save_table(spark.table(f"{database}.profile"), f"{database}.shared_profile", path=shared, mode="overwrite")
    spark.sql(f"DROP TABLE {database}.shared_profile")
    return catalog.query_path(spark, "parquet", shared)


def trace_returns(lines: DataFrame) -> DataFrame:
    """Every returned line with the latest purchase of the same article by the same customer up to then.

    Purchases and returns are first reduced to one row for each time at which a customer bought or returned an article, so
    the search sees few rows however often a line repeats. A line without a customer or a time has no purchase.
    """
    key = ["customer_id", "stock_code", "invoice_ts"]
    bought = F.when(F.col("quantity") > 0, F.col("invoice_no"))
    times = lines.where("quantity <> 0").dropna(subset=key).groupBy(*key).agg(F.max(bought).alias("bought"), F.count_if(F.col("quantity") < 0).alias("returns"))
    up_to_then = Window.partitionBy("customer_id", "stock_code").orderBy("invoice_ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    purchase = F.struct(F.col("bought").alias("invoice_no"), F.col("invoice_ts").alias("ts"))
    latest = F.last(F.when(F.col("bought").isNotNull(), purchase), ignorenulls=True).over(up_to_then)
    found = times.withColumn("purchase", latest).where("returns > 0 AND purchase IS NOT NULL").select(*key, "purchase")
    return lines.where("quantity < 0").join(found, key, "left").select(
        "invoice_no",
        "stock_code",
        "customer_id",
        "quantity",
        "invoice_ts",
        (-F.col("quantity").cast("double") * F.col("unit_price")).alias("refund_amount"),
        F.col("purchase.invoice_no").alias("purchase_invoice_no"),
        F.col("purchase.ts").alias("purchase_ts"),
    )


def retail_returns_traced(spark: SparkSession, folder: str) -> DataFrame:
    """Each returned invoice line with the purchase that it undoes; refunds without a purchase stand out."""
    use_utc(spark)
    return trace_returns(with_invoice_time(retail.retail_upsert(spark, folder)))


def retail_customer_erasure(spark: SparkSession, folder: str, country: str = "Corvessa") -> DataFrame:
    """Erase every customer who ever bought from one country, with all their rows, from all versions of the invoice table."""
    root, lines = run_folder(spark, "erasure"), load_table(spark, folder, "invoice_lines")
    vt.write_version(retail.base_rows(lines), root)
    vt.write_version(retail.incremental_rows(lines), root, "append")
    leaving = lines.where((F.col("country") == country) & F.col("customer_id").isNotNull()).select("customer_id").distinct()
    mt.erase_rows(spark, root, leaving)
    return vt.read_version(spark, root)


# Reference SQL (DuckDB dialect) over the input tables, for tests of the jobs above.

_LINES = f"""
SELECT *, try_strptime(invoice_date, '%-m/%-d/%Y %-H:%M') AS invoice_ts FROM ({retail.RETAIL_UPSERT_SQL})
"""

RETAIL_CUSTOMER_PROFILE_SQL = f"""
WITH l AS ({_LINES})
SELECT customer_id, COUNT(DISTINCT invoice_no) AS invoices, MIN(invoice_ts) AS first_invoice_ts, MAX(invoice_ts) AS last_invoice_ts,
       CAST(date_diff('day', MAX(invoice_ts), (SELECT MAX(invoice_ts) FROM l)) AS INTEGER) AS recency_days,
       COALESCE(SUM(CAST(quantity AS DOUBLE) * unit_price) FILTER (quantity > 0), 0) AS bought_amount,
       COALESCE(SUM(-CAST(quantity AS DOUBLE) * unit_price) FILTER (quantity < 0), 0) AS returned_amount
FROM l WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

RETAIL_RETURNS_TRACED_SQL = f"""
WITH l AS ({_LINES}),
r AS (SELECT *, row_number() OVER () AS line FROM l WHERE quantity < 0),
m AS (SELECT r.line, p.invoice_no, p.invoice_ts,
        row_number() OVER (PARTITION BY r.line ORDER BY p.invoice_ts DESC, p.invoice_no DESC) AS place
      FROM r JOIN l p ON p.quantity > 0 AND p.customer_id = r.customer_id AND p.stock_code = r.stock_code AND p.invoice_ts <= r.invoice_ts)
SELECT r.invoice_no, r.stock_code, r.customer_id, r.quantity, r.invoice_ts, -CAST(r.quantity AS DOUBLE) * r.unit_price AS refund_amount,
       m.invoice_no AS purchase_invoice_no, m.invoice_ts AS purchase_ts
FROM r LEFT JOIN m ON m.line = r.line AND m.place = 1
"""

RETAIL_CUSTOMER_ERASURE_SQL = """
SELECT * FROM invoice_lines WHERE customer_id IS NULL
   OR customer_id NOT IN (SELECT customer_id FROM invoice_lines WHERE country = 'Corvessa' AND customer_id IS NOT NULL)
"""
