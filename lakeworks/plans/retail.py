"""Online-retail invoice lines: typing raw lines, invoice shares, active customers, pseudonyms,
load checks, and the retail table kept as a versioned Parquet table (upsert of incremental files,
history, time travel, restore, conditional update, schema evolution, expiry, partitioned table,
and additive per-customer counts).

The retail table is partitioned by country. Its base load is the rows of the base files; each
incremental file corrects or adds lines keyed by (invoice_no, stock_code)."""

from __future__ import annotations

import getpass
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.time import date_key, parse_timestamp
from lakeworks.operators import changes
from lakeworks.operators.checks import check_results
from lakeworks.operators.relational import join_group_stats, lookup, split_null_keys
from lakeworks.session import load_table, run_folder, use_utc
from lakeworks.sources import catalog
from lakeworks.tables import maintenance as mt
from lakeworks.tables import versioned as vt

BASE_PREFIX = "retail/base/"
INCREMENT_PREFIX = "retail/incremental/"
RETAIL_KEYS = ["invoice_no", "stock_code"]
RETAIL_COLUMNS = ["invoice_no", "stock_code", "description", "quantity", "invoice_date", "unit_price", "customer_id", "country"]
INVOICE_DATE_PATTERN = "M/d/yyyy H:mm"


def base_rows(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("source_file").startswith(BASE_PREFIX))


def incremental_rows(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("source_file").startswith(INCREMENT_PREFIX))


def clean_invoices(lines: DataFrame) -> DataFrame:
    """Typed invoice lines: parsed invoice time (UTC), date parts, a date key, the line total and
    the description without surrounding spaces."""
    ts = parse_timestamp("invoice_date", INVOICE_DATE_PATTERN)
    return lines.select(
        "invoice_no",
        "stock_code",
        F.trim("description").alias("description"),
        "quantity",
        "unit_price",
        "customer_id",
        "country",
        ts.alias("invoice_ts"),
    ).select(
        "*",
        F.year("invoice_ts").alias("year"),
        F.month("invoice_ts").alias("month"),
        F.hour("invoice_ts").alias("hour"),
        date_key(F.year("invoice_ts"), F.month("invoice_ts"), F.dayofmonth("invoice_ts")).cast("int").alias("date_key"),
        (F.col("quantity").cast("double") * F.col("unit_price")).alias("line_total"),
    )


def retail_invoice_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Type the raw invoice lines: invoice time, date parts, date key and line total."""
    use_utc(spark)
    return clean_invoices(load_table(spark, folder, "invoice_lines"))


def line_shares(lines: DataFrame) -> DataFrame:
    """Every line with its invoice's total value, line count and the line's share of the total."""
    with_total = lines.select(
        "invoice_no", "stock_code", "quantity", "unit_price",
        (F.col("quantity").cast("double") * F.col("unit_price")).alias("line_total"),
    )
    joined = join_group_stats(
        with_total, ["invoice_no"],
        [F.sum("line_total").alias("invoice_total"), F.count(F.lit(1)).alias("invoice_lines_n")],
    )
    return joined.select(
        "invoice_no", "stock_code", "quantity", "unit_price", "line_total", "invoice_total", "invoice_lines_n",
        F.when(F.col("invoice_total") != 0, F.col("line_total") / F.col("invoice_total")).alias("share"),
    )


def invoice_line_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Each invoice line with its invoice's total value and its share of it."""
    return line_shares(load_table(spark, folder, "invoice_lines"))


def active_customers(lines: DataFrame, min_invoices: int = 5) -> DataFrame:
    """Lines of customers with at least ``min_invoices`` distinct invoices, with that count.

    Distinct invoices are counted per customer by an aggregate; the qualifying customers are then
    joined back (rows without a customer never qualify and skip the join)."""
    keyed, _ = split_null_keys(lines, ["customer_id"])
    counts = (
        keyed.groupBy("customer_id")
        .agg(F.count_distinct("invoice_no").alias("invoices"))
        .filter(F.col("invoices") >= F.lit(min_invoices))
    )
    return keyed.join(counts, "customer_id", "inner").select(*lines.columns, "invoices")


def active_customer_lines(spark: SparkSession, folder: str, min_invoices: int = 5) -> DataFrame:
    """Invoice lines of customers who placed at least ``min_invoices`` distinct invoices."""
    return active_customers(load_table(spark, folder, "invoice_lines"), min_invoices)


def pseudonym_map(lines: DataFrame, path: str) -> DataFrame:
    """A random version-4 UUID per distinct non-null customer id, written once to ``path`` and
    read back, so every later use sees the same keys (``uuid()`` draws anew on every evaluation)."""
    ids = lines.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    ids.select("customer_id", F.expr("uuid()").alias("customer_key")).write.mode("errorifexists").parquet(path)
    return lines.sparkSession.read.parquet(path)


def pseudonymise(lines: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace customer ids by their keys; a null id gives a null key."""
    joined = lookup(lines, mapping, "customer_id", broadcast_limit=None)
    return joined.select(
        "invoice_no", "stock_code", "description", "quantity", "invoice_date", "unit_price",
        "customer_key", "country", "source_file",
    )


def customer_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice lines with customer ids replaced by random UUIDs, consistent within the run."""
    lines = load_table(spark, folder, "invoice_lines")
    mapping = pseudonym_map(lines, f"{run_folder(spark, 'pseudonyms')}/map")
    return pseudonymise(lines, mapping)


def load_measures() -> dict[str, Column]:
    """The figures a load check compares: rows, total quantity, distinct invoices, null customers."""
    return {
        "row_count": F.count(F.lit(1)),
        "total_quantity": F.sum("quantity"),
        "distinct_invoices": F.count_distinct("invoice_no"),
        "null_customers": F.count_if(F.col("customer_id").isNull()),
    }


def load_expectation_check(
    spark: SparkSession, folder: str, expected: Mapping[str, int | None] | None = None
) -> DataFrame:
    """Compare the loaded invoice lines' count, quantity total, distinct invoices and null
    customers with expected values in one pass; a missing expectation fails."""
    return check_results(load_table(spark, folder, "invoice_lines"), load_measures(), dict(expected or {}))


# The retail table as versions -------------------------------------------------------------------


def upsert_source(increments: DataFrame) -> DataFrame:
    """One winning incremental row per key: the latest file, then the greatest quantity, price,
    date, customer, country and description (nulls lowest)."""
    order = [F.col(c) for c in ("source_file", "quantity", "unit_price", "invoice_date", "customer_id", "country", "description")]
    return changes.latest_per_key(increments, RETAIL_KEYS, order).select(*RETAIL_COLUMNS)


def write_base(lines: DataFrame, root: str) -> int:
    """Version 0: the base rows, partitioned by country."""
    return vt.write_version(base_rows(lines).select(*RETAIL_COLUMNS), root, "overwrite", ["country"], "WRITE")


def apply_increments(lines: DataFrame, root: str) -> int:
    """Merge the incremental rows into the latest version as a new full version (a row may move to
    another country folder)."""
    spark = lines.sparkSession
    merged = changes.upsert(vt.read_version(spark, root), upsert_source(incremental_rows(lines)), RETAIL_KEYS)
    return vt.write_version(merged, root, "overwrite", ["country"], "MERGE")


def build_retail(spark: SparkSession, folder: str) -> tuple[str, DataFrame]:
    """A fresh retail table with version 0 (base load) and version 1 (merge of the increments)."""
    use_utc(spark)
    lines = load_table(spark, folder, "invoice_lines")
    root = run_folder(spark, "retail")
    write_base(lines, root)
    apply_increments(lines, root)
    return root, lines


def retail_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the incremental invoice files into the base table on (invoice_no, stock_code)."""
    root, _ = build_retail(spark, folder)
    return vt.read_version(spark, root)


def retail_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """One row per write of the retail table: version, operation, rows, base and time."""
    root, _ = build_retail(spark, folder)
    return vt.history(spark, root).select("version", "operation", "row_count", "base_version", "written_at")


def retail_time_travel(spark: SparkSession, folder: str, version: int | None = 0, timestamp=None) -> DataFrame:
    """The retail table as of an earlier version (default 0) or time."""
    root, _ = build_retail(spark, folder)
    if timestamp is not None:
        return vt.read_version(spark, root, timestamp=timestamp)
    return vt.read_version(spark, root, version=version)


def version_diff(spark: SparkSession, root: str, earlier: int) -> DataFrame:
    """Row counts of the latest and an earlier version, from the versions themselves."""
    latest = vt.read_version(spark, root).agg(F.count(F.lit(1)).alias("rows_latest"))
    before = vt.read_version(spark, root, version=earlier).agg(F.count(F.lit(1)).alias("rows_earlier"))
    return latest.crossJoin(before).select(
        "rows_latest", "rows_earlier", (F.col("rows_latest") - F.col("rows_earlier")).alias("added")
    )


def retail_version_diff(spark: SparkSession, folder: str, earlier: int = 0) -> DataFrame:
    """How many rows the latest retail version has compared with an earlier one."""
    root, _ = build_retail(spark, folder)
    return version_diff(spark, root, earlier)


def retail_restore_matched(spark: SparkSession, folder: str, earlier: int = 0) -> DataFrame:
    """Roll rows changed by the merge back to version ``earlier``, keeping rows inserted since;
    stored as a new version."""
    root, _ = build_retail(spark, folder)
    restored = changes.restore_matched(vt.read_version(spark, root), vt.read_version(spark, root, version=earlier), RETAIL_KEYS)
    vt.write_version(restored, root, "overwrite", ["country"], "RESTORE")
    return vt.read_version(spark, root)


def retail_expire_versions(spark: SparkSession, folder: str, retain_hours: float = 168, force: bool = False) -> DataFrame:
    """Delete data no retained version needs (refusing short retention unless forced) and return
    the latest version's rows."""
    root, _ = build_retail(spark, folder)
    mt.expire_versions(spark, root, retain_hours=retain_hours, force=force)
    return vt.read_version(spark, root)


DEFAULT_CONDITION = "quantity < 0"
DEFAULT_ASSIGNMENTS = {"quantity": "-quantity", "unit_price": "unit_price * quantity"}


def retail_conditional_update(
    spark: SparkSession, folder: str, condition: str = DEFAULT_CONDITION,
    assignments: Mapping[str, str] | None = None,
) -> DataFrame:
    """Update invoice lines matching a condition, every assignment computed from the old row,
    stored as a new version of a table of all invoice lines."""
    use_utc(spark)
    root = run_folder(spark, "invoice_lines")
    lines = load_table(spark, folder, "invoice_lines")
    vt.write_version(lines, root, "overwrite", operation="WRITE")
    updated = changes.update_where(vt.read_version(spark, root), condition, assignments or DEFAULT_ASSIGNMENTS)
    vt.write_version(updated, root, "overwrite", operation="UPDATE")
    return vt.read_version(spark, root)


def append_evolving(table_root: str, rows: DataFrame, evolve: bool) -> int:
    """Append rows that may carry new columns: refused unless ``evolve``; with it the table gains
    the columns (null for earlier rows) and the new schema is recorded in the history."""
    return vt.write_version(rows, table_root, "append", operation="APPEND", evolve=evolve)


def evolve_retail(spark: SparkSession, base: DataFrame, incoming: DataFrame, root: str, evolve: bool = True) -> DataFrame:
    """Store ``base`` as version 0, then append ``incoming`` with schema evolution on or off; the
    table's latest rows (unchanged when the append is refused)."""
    vt.write_version(base, root, "overwrite", operation="WRITE")
    try:
        append_evolving(root, incoming, evolve)
    except vt.SchemaMismatch:
        if evolve:
            raise
    return vt.read_version(spark, root)


def retail_partitioned_table(spark: SparkSession, folder: str, database: str = "lakeworks_retail") -> DataFrame:
    """Store invoice lines in one folder per country, register an external table over them in a
    named database, and select everything from it by name."""
    lines = load_table(spark, folder, "invoice_lines")
    path = f"{run_folder(spark, 'retail_by_country')}/invoice_lines"
    lines.hint("rebalance", "country").write.mode("errorifexists").partitionBy("country").parquet(path)
    db = catalog.create_database(spark, database)
    ddl = ", ".join(f"`{n}` {t}" for n, t in lines.dtypes)
    name = catalog.register_table(spark, f"`{db}`.`invoice_lines`", path, partition_by=["country"], schema_ddl=ddl)
    return spark.table(name).select(*lines.columns)


def retail_table_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Partition columns, file count and total size of the stored retail table."""
    root, _ = build_retail(spark, folder)
    return mt.table_detail(spark, root)


COUNT_KEYS = ["customer_id", "country"]


def line_counts(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*COUNT_KEYS).agg(F.count(F.lit(1)).alias("total_orders"))


def fold_increments(spark: SparkSession, lines_root: str, counts_root: str, increments: DataFrame) -> list[str]:
    """Append incremental files not yet applied to the stored invoice lines and add their line
    counts to the stored per-customer counts with one additive merge; return the files applied.

    The file names are recorded in the audit rows of both versions, so re-running with the same
    files changes nothing. All pending files fold in one merge (counts add, so one merge equals one
    per file) and the counts table is rewritten once."""
    lines, line_tags = _pending(spark, lines_root, increments)
    if line_tags:
        vt.write_version(lines, lines_root, "append", operation="APPEND", batch_ids=line_tags)
    counted, tags = _pending(spark, counts_root, increments)
    if tags:
        merged = changes.merge_additive(vt.read_version(spark, counts_root), line_counts(counted), COUNT_KEYS, ["total_orders"])
        vt.write_version(merged, counts_root, "overwrite", operation="MERGE", batch_ids=tags)
    return sorted({*line_tags, *tags})


def _pending(spark: SparkSession, root: str, increments: DataFrame) -> tuple[DataFrame, list[str]]:
    """Rows of the files that this table has not taken yet, and their tags; a run that stopped between
    two tables leaves them with different files to take."""
    applied = vt.history(spark, root).select(F.explode("batch_ids").alias("tag"))
    tagged = increments.withColumn("_tag", F.concat(F.lit("file:"), F.col("source_file")))
    pending = tagged.join(applied, tagged["_tag"] == applied["tag"], "left_anti").drop("_tag")
    return pending, sorted(f"file:{r['source_file']}" for r in pending.select("source_file").distinct().collect())


def customer_order_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-customer line counts of the base load, kept current by folding in each incremental
    file once with an additive merge."""
    lines = load_table(spark, folder, "invoice_lines")
    base = run_folder(spark, "customer_counts")
    lines_root, counts_root = f"{base}/invoice_lines", f"{base}/counts"
    vt.write_version(base_rows(lines), lines_root, "overwrite", operation="WRITE")
    vt.write_version(line_counts(base_rows(lines)), counts_root, "overwrite", operation="WRITE")
    fold_increments(spark, lines_root, counts_root, incremental_rows(lines))
    return vt.read_version(spark, counts_root)


AUDIT_SCHEMA = "run_at timestamp, ran_by string, job string, rows_processed long"


def log_run(df: DataFrame, path: str, job: str, ran_by: str | None = None) -> DataFrame:
    """Append one audit row (run time, caller, job, rows processed) to the audit table at
    ``path``; return the audit table."""
    who = ran_by or getpass.getuser()
    row = df.agg(
        F.current_timestamp().alias("run_at"),
        F.lit(who).alias("ran_by"),
        F.lit(job).alias("job"),
        F.count(F.lit(1)).alias("rows_processed"),
    )
    row.coalesce(1).write.mode("append").parquet(path)
    return df.sparkSession.read.schema(AUDIT_SCHEMA).parquet(path)


def run_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """Record a run of the invoice-line load in an audit table: time, caller, rows processed."""
    path = f"{run_folder(spark, 'audit')}/runs"
    return log_run(load_table(spark, folder, "invoice_lines"), path, "invoice_lines_load")


# Reference SQL (DuckDB dialect) for tests of the jobs above.

RETAIL_INVOICE_CLEAN_SQL = """
WITH t AS (SELECT *, try_strptime(invoice_date, '%-m/%-d/%Y %-H:%M') AS invoice_ts FROM invoice_lines)
SELECT invoice_no, stock_code, trim(description, ' ') AS description, quantity, unit_price, customer_id, country,
       invoice_ts, CAST(year(invoice_ts) AS INTEGER) AS year, CAST(month(invoice_ts) AS INTEGER) AS month,
       CAST(hour(invoice_ts) AS INTEGER) AS hour,
       CAST(year(invoice_ts) * 10000 + month(invoice_ts) * 100 + day(invoice_ts) AS INTEGER) AS date_key,
       CAST(quantity AS DOUBLE) * unit_price AS line_total
FROM t
"""

INVOICE_LINE_SHARES_SQL = """
WITH l AS (SELECT invoice_no, stock_code, quantity, unit_price, CAST(quantity AS DOUBLE) * unit_price AS line_total
           FROM invoice_lines)
SELECT invoice_no, stock_code, quantity, unit_price, line_total,
       SUM(line_total) OVER (PARTITION BY invoice_no) AS invoice_total,
       COUNT(*) OVER (PARTITION BY invoice_no) AS invoice_lines_n,
       CASE WHEN SUM(line_total) OVER (PARTITION BY invoice_no) <> 0
            THEN line_total / SUM(line_total) OVER (PARTITION BY invoice_no) END AS share
FROM l
"""

ACTIVE_CUSTOMER_LINES_SQL = """
WITH c AS (SELECT customer_id, COUNT(DISTINCT invoice_no) AS invoices FROM invoice_lines
           WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING COUNT(DISTINCT invoice_no) >= 5)
SELECT l.*, c.invoices FROM invoice_lines l JOIN c ON l.customer_id = c.customer_id
"""

RETAIL_UPSERT_SQL = """
WITH base AS (SELECT * FROM invoice_lines WHERE starts_with(source_file, 'retail/base/')),
inc AS (SELECT * FROM invoice_lines WHERE starts_with(source_file, 'retail/incremental/')),
win AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY invoice_no, stock_code
          ORDER BY source_file DESC NULLS LAST, quantity DESC NULLS LAST, unit_price DESC NULLS LAST,
                   invoice_date DESC NULLS LAST, customer_id DESC NULLS LAST, country DESC NULLS LAST,
                   description DESC NULLS LAST) AS rn FROM inc) WHERE rn = 1)
SELECT w.invoice_no, w.stock_code, w.description, w.quantity, w.invoice_date, w.unit_price, w.customer_id, w.country
FROM base b JOIN win w ON b.invoice_no = w.invoice_no AND b.stock_code = w.stock_code
UNION ALL
SELECT b.invoice_no, b.stock_code, b.description, b.quantity, b.invoice_date, b.unit_price, b.customer_id, b.country
FROM base b WHERE NOT EXISTS (SELECT 1 FROM win w WHERE w.invoice_no = b.invoice_no AND w.stock_code = b.stock_code)
UNION ALL
SELECT w.invoice_no, w.stock_code, w.description, w.quantity, w.invoice_date, w.unit_price, w.customer_id, w.country
FROM win w WHERE NOT EXISTS (SELECT 1 FROM base b WHERE w.invoice_no = b.invoice_no AND w.stock_code = b.stock_code)
"""

RETAIL_BASE_SQL = """
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country
FROM invoice_lines WHERE starts_with(source_file, 'retail/base/')
"""

RETAIL_VERSION_DIFF_SQL = f"""
SELECT (SELECT COUNT(*) FROM ({RETAIL_UPSERT_SQL})) AS rows_latest,
       (SELECT COUNT(*) FROM ({RETAIL_BASE_SQL})) AS rows_earlier,
       (SELECT COUNT(*) FROM ({RETAIL_UPSERT_SQL})) - (SELECT COUNT(*) FROM ({RETAIL_BASE_SQL})) AS added
"""

RETAIL_RESTORE_MATCHED_SQL = f"""
WITH cur AS ({RETAIL_UPSERT_SQL}), old AS ({RETAIL_BASE_SQL})
SELECT c.* FROM cur c WHERE NOT EXISTS (SELECT 1 FROM old o WHERE o.invoice_no = c.invoice_no AND o.stock_code = c.stock_code)
UNION ALL
SELECT o.* FROM old o WHERE EXISTS (SELECT 1 FROM cur c WHERE o.invoice_no = c.invoice_no AND o.stock_code = c.stock_code)
"""

RETAIL_CONDITIONAL_UPDATE_SQL = """
SELECT invoice_no, stock_code, description,
       CASE WHEN quantity < 0 THEN -quantity ELSE quantity END AS quantity, invoice_date,
       CASE WHEN quantity < 0 THEN unit_price * quantity ELSE unit_price END AS unit_price,
       customer_id, country, source_file
FROM invoice_lines
"""

CUSTOMER_ORDER_COUNTS_SQL = """
WITH b AS (SELECT customer_id, country, COUNT(*) AS n FROM invoice_lines
           WHERE starts_with(source_file, 'retail/base/') GROUP BY ALL),
i AS (SELECT customer_id, country, COUNT(*) AS n FROM invoice_lines
      WHERE starts_with(source_file, 'retail/incremental/') GROUP BY ALL)
SELECT b.customer_id, b.country, b.n + COALESCE(i.n, 0) AS total_orders
FROM b LEFT JOIN i ON b.customer_id = i.customer_id AND b.country = i.country
UNION ALL
SELECT i.customer_id, i.country, i.n FROM i
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.customer_id = i.customer_id AND b.country = i.country)
"""

INVOICE_LINES_SQL = "SELECT * FROM invoice_lines"


def country_daily_sales(lines: DataFrame) -> DataFrame:
    """Revenue, lines and distinct invoices per country and invoice day (UTC), from typed lines;
    lines whose date does not parse are left out."""
    typed = clean_invoices(lines).filter(F.col("invoice_ts").isNotNull())
    return typed.groupBy("country", F.to_date("invoice_ts").alias("day")).agg(
        F.sum("line_total").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("invoice_no").alias("invoices"),
    )


def retail_country_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue, lines and distinct invoices per country from all invoice lines."""
    use_utc(spark)
    return country_daily_sales(load_table(spark, folder, "invoice_lines"))


RETAIL_COUNTRY_DAILY_SALES_SQL = """
WITH t AS (SELECT *, try_strptime(invoice_date, '%-m/%-d/%Y %-H:%M') AS invoice_ts FROM invoice_lines)
SELECT country, CAST(invoice_ts AS DATE) AS day, SUM(CAST(quantity AS DOUBLE) * unit_price) AS revenue,
       COUNT(*) AS lines, COUNT(DISTINCT invoice_no) AS invoices
FROM t WHERE invoice_ts IS NOT NULL GROUP BY ALL
"""
