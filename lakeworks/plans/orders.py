"""Sales orders: enrichment with the product catalogue, message publishing and decoding, batch and
streaming upserts by line id, capture archiving and replay, and the warehouse staging copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.functions import messages as msg
from lakeworks.functions.numbers import line_amount
from lakeworks.functions.time import parse_timestamp
from lakeworks.operators import changes
from lakeworks.operators.checks import check_schema
from lakeworks.session import load_table, run_folder, use_utc
from lakeworks.sources import files, fs, jdbc
from lakeworks.streaming import sinks
from lakeworks.streaming.sources import TABLE_BATCHES, stream_capture, table_pattern
from lakeworks.tables import versioned as vt
from lakeworks.tables.merge import apply_changes

# Column contract of the enriched orders table, in order.
ENRICHED_CONTRACT = [
    ("rowguid", "string"),
    ("modified_date", "timestamp"),
    ("brand", "string"),
    ("category", "string"),
    ("model", "string"),
    ("price", "double"),
    ("order_qty", "int"),
    ("unit_price_discount", "float"),
    ("total_line_item_amt", "double"),
]

ORDER_LINE_SCHEMA = T.StructType(
    [
        T.StructField("sales_order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("rowguid", T.StringType()),
        T.StructField("order_qty", T.IntegerType()),
        T.StructField("unit_price_discount", T.FloatType()),
        T.StructField("modified_date", T.TimestampType()),
    ]
)

PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("processor", T.StringType()),
        T.StructField("size", T.StringType()),
        T.StructField("display", T.StringType()),
    ]
)

MESSAGE_DATE_PATTERN = "yyyy-MM-dd'T'HH:mm:ss"


def enrich_orders(details: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines joined to their product (inner: unknown products drop out), the nine enriched
    columns and the line amount ``order_qty * ((1 - discount) * price)`` in double.

    The catalogue is joined without a hint: the planner broadcasts it when its size allows and
    shuffles both sides otherwise."""
    joined = details.join(products.select("product_id", "brand", "category", "model", "price"), "product_id", "inner")
    return joined.select(
        "rowguid",
        "modified_date",
        "brand",
        "category",
        "model",
        "price",
        "order_qty",
        "unit_price_discount",
        line_amount("order_qty", "unit_price_discount", "price").alias("total_line_item_amt"),
    )


def store_enriched(df: DataFrame, root: str) -> DataFrame:
    """Write enriched orders as a versioned Parquet table, check the stored schema against the
    contract and refuse an empty result; return the stored rows."""
    vt.write_version(df, root, mode="overwrite", operation="WRITE")
    stored = vt.read_version(df.sparkSession, root)
    report = check_schema(stored, ENRICHED_CONTRACT, row_check=False)
    failed = report.filter(~F.col("passed")).select("name").collect()
    if failed or len(stored.columns) != len(ENRICHED_CONTRACT):
        raise ValueError(f"stored orders break the column contract: {[r['name'] for r in failed]}")
    if stored.limit(1).count() == 0:
        raise ValueError("the enriched orders table is empty")
    return stored


def order_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich order lines with product attributes and store them as the orders table."""
    use_utc(spark)
    df = enrich_orders(load_table(spark, folder, "order_details"), load_table(spark, folder, "products"))
    return store_enriched(df, run_folder(spark, "orders"))


def amounts_by_brand_category(enriched: DataFrame) -> DataFrame:
    """Lines, quantity and amount per (brand, category) as stored; null is its own group."""
    return enriched.groupBy("brand", "category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("order_qty").cast("long").alias("total_qty"),
        F.sum("total_line_item_amt").alias("total_amount"),
    )


def brand_category_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Total enriched amounts and quantities by brand and category."""
    use_utc(spark)
    enriched = enrich_orders(load_table(spark, folder, "order_details"), load_table(spark, folder, "products"))
    return amounts_by_brand_category(enriched)


def enriched_orders_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check the stored orders table against its column contract, one pass/fail row per column."""
    stored = order_enrichment(spark, folder)
    return check_schema(stored, ENRICHED_CONTRACT)


def decode_order_messages(capture: DataFrame) -> DataFrame:
    """Envelope bodies parsed into typed order-line columns (no de-duplication)."""
    decoded = capture.select(
        "sequence_number",
        "enqueued_time",
        msg.body_text("body").alias("body_text"),
        msg.sound_text("body").alias("sound_text"),
    ).withColumn("m", msg.parse_json("sound_text", msg.ORDER_MESSAGE_SCHEMA))
    return decoded.select(
        "sequence_number",
        "enqueued_time",
        "body_text",
        F.col("m.SalesOrderID").alias("sales_order_id"),
        F.col("m.ProductID").alias("product_id"),
        F.col("m.rowguid").alias("rowguid"),
        F.col("m.OrderQty").alias("order_qty"),
        F.col("m.UnitPriceDiscount").alias("unit_price_discount"),
        F.col("m.ModifiedDate").alias("modified_date_text"),
        parse_timestamp(F.col("m.ModifiedDate"), MESSAGE_DATE_PATTERN).alias("modified_date"),
    )


def distinct_envelopes(capture: DataFrame) -> DataFrame:
    """One envelope per sequence number (replays are exact copies)."""
    return capture.dropDuplicates(["sequence_number"])


def order_message_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Decode captured order messages into typed columns, one row per distinct message."""
    use_utc(spark)
    return decode_order_messages(distinct_envelopes(load_table(spark, folder, "order_capture")))


def changed_lines(decoded: DataFrame) -> DataFrame:
    """Decoded messages as order-line rows with the sequence number: non-null rowguid, latest
    message per rowguid."""
    rows = decoded.filter(F.col("rowguid").isNotNull()).select(
        F.col("sales_order_id").cast("long"),
        F.col("product_id").cast("long"),
        "rowguid",
        F.col("order_qty").cast("int"),
        F.col("unit_price_discount").cast("float"),
        "modified_date",
        "sequence_number",
    )
    latest = changes.latest_per_key(rows, ["rowguid"], [F.col("sequence_number")])
    return latest


def order_line_upsert_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the captured changes to order_details as an upsert keyed on rowguid, stored as a
    new table version with an audit row."""
    use_utc(spark)
    root = run_folder(spark, "order_details")
    details = load_table(spark, folder, "order_details")
    vt.write_version(details, root, mode="overwrite", operation="WRITE")
    source = changed_lines(decode_order_messages(load_table(spark, folder, "order_capture"))).drop("sequence_number")
    merged = changes.upsert(vt.read_version(spark, root), source, ["rowguid"])
    vt.write_version(merged, root, mode="overwrite", operation="MERGE")
    return vt.read_version(spark, root)


def _capture_stream(spark: SparkSession, folder: str, batches: int = TABLE_BATCHES) -> DataFrame:
    return stream_capture(spark, table_pattern(folder, "order_capture"), fmt="parquet", batches=batches)


def order_capture_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Land the raw capture stream in a bronze table of envelopes, exactly once."""
    use_utc(spark)
    base = run_folder(spark, "capture_bronze")
    q = sinks.to_files(_capture_stream(spark, folder), f"{base}/table", f"{base}/checkpoint")
    sinks.run(q)
    return spark.read.schema(msg.ENVELOPE_SCHEMA).parquet(f"{base}/table")


def replay_from(stream: DataFrame, start_sequence: int | None = None, start_time=None, inclusive: bool = True) -> DataFrame:
    """Envelopes at or after a sequence number or an enqueue time (after, when not inclusive).
    Late envelopes are judged by their own enqueue time."""
    out = stream
    if start_sequence is not None:
        c = F.col("sequence_number")
        out = out.filter(c >= F.lit(start_sequence) if inclusive else c > F.lit(start_sequence))
    if start_time is not None:
        c = F.col("enqueued_time")
        t = F.lit(start_time).cast("timestamp")
        out = out.filter(c >= t if inclusive else c > t)
    return out


def order_capture_replay(
    spark: SparkSession, folder: str, start_sequence: int | None = None, start_time=None, inclusive: bool = True
) -> DataFrame:
    """Consume the capture from a start position, as a consumer with a stored position would: the
    stream's checkpoint records what was consumed, and the consumed envelopes are read back once
    per sequence number."""
    use_utc(spark)
    base = run_folder(spark, "capture_replay")
    selected = replay_from(_capture_stream(spark, folder), start_sequence, start_time, inclusive)
    sinks.run(sinks.to_files(selected, f"{base}/consumed", f"{base}/checkpoint"))
    return distinct_envelopes(spark.read.schema(msg.ENVELOPE_SCHEMA).parquet(f"{base}/consumed"))


def to_envelopes(df: DataFrame, first_sequence: int = 0, partition_key: str | None = None) -> DataFrame:
    """Rows as message envelopes: a JSON body of all columns, increasing sequence numbers."""
    seq = F.monotonically_increasing_id() + F.lit(int(first_sequence))
    return df.select(
        seq.alias("sequence_number"),
        seq.cast("string").alias("offset"),
        F.current_timestamp().alias("enqueued_time"),
        (F.col(partition_key).cast("string") if partition_key else F.lit(None).cast("string")).alias("partition_key"),
        F.lit(None).cast("string").alias("properties"),
        F.encode(msg.to_json_body(df), "UTF-8").alias("body"),
    )


def publish(df: DataFrame, path: str, first_sequence: int = 0) -> None:
    """Append rows as envelope files (Parquet, binary body) to a bus folder."""
    to_envelopes(df, first_sequence).write.mode("append").parquet(path)


def publisher(path: str):
    """A ``foreachBatch`` function that publishes each micro-batch of a stream as envelopes, once.

    A batch has a folder of its own, so one that is handed over again after a failure is skipped. Sequence numbers continue
    after the largest of the batch before."""

    def send(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        finished = lambda k: fs.exists(spark, f"{path}/batch={k}/_SUCCESS")
        if finished(batch_id):
            return
        names = fs.list_names(spark, path)
        earlier = [k for k in (int(n[6:]) for n in names if n.startswith("batch=")) if k < batch_id and finished(k)]
        stored = [f"{path}/batch={k}" for k in earlier]
        top = spark.read.schema(msg.ENVELOPE_SCHEMA).parquet(*stored).agg(F.max("sequence_number")).first()[0] if stored else None
        publish(batch, f"{path}/batch={batch_id}", 0 if top is None else int(top) + 1)

    return send


def read_order_lines(spark: SparkSession, path: str) -> DataFrame:
    """Envelopes read back and decoded by the declared order-line schema."""
    env = spark.read.schema(msg.ENVELOPE_SCHEMA).parquet(path)
    parsed = env.select(F.from_json(msg.body_text("body"), ORDER_LINE_SCHEMA).alias("m"))
    return parsed.select(*[F.col(f"m.{f.name}").alias(f.name) for f in ORDER_LINE_SCHEMA.fields])


def order_message_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish order lines as envelopes with a JSON body and decode them back."""
    use_utc(spark)
    bus = f"{run_folder(spark, 'order_bus')}/messages"
    publish(load_table(spark, folder, "order_details"), bus)
    return read_order_lines(spark, bus)


def live_enriched(decoded: DataFrame, products: DataFrame) -> DataFrame:
    """Applicable messages (rowguid present, product known) as enriched order rows with their
    sequence number."""
    rows = decoded.filter(F.col("rowguid").isNotNull()).select(
        "rowguid",
        "modified_date",
        F.col("product_id"),
        F.col("order_qty").cast("int").alias("order_qty"),
        F.col("unit_price_discount").cast("float").alias("unit_price_discount"),
        F.col("sequence_number").alias("_sequence_number"),
    )
    joined = rows.join(products.select("product_id", "brand", "category", "model", "price"), "product_id", "inner")
    return joined.select(
        *[c for c, _ in ENRICHED_CONTRACT if c != "total_line_item_amt"],
        line_amount("order_qty", "unit_price_discount", "price").alias("total_line_item_amt"),
        "_sequence_number",
    ).select(*[c for c, _ in ENRICHED_CONTRACT], "_sequence_number")


def live_order_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stream captured order messages, decode and enrich them, and upsert them by rowguid into the
    enriched orders table. A message replaces a stored row only when it is newer (greater sequence
    number) than the message that wrote it, so replays and late batches cannot roll a row back.

    The stream appends its changes; one merge then brings them into the table."""
    use_utc(spark)
    base = run_folder(spark, "live_orders")
    root, gathered = f"{base}/orders", f"{base}/changes"
    products = load_table(spark, folder, "products")
    start = enrich_orders(load_table(spark, folder, "order_details"), products)
    vt.write_version(start.withColumn("_sequence_number", F.lit(None).cast("long")), root)
    stream = live_enriched(decode_order_messages(_capture_stream(spark, folder)), products)
    sinks.run(sinks.to_changes(stream, gathered, ["rowguid"], ["_sequence_number"], f"{base}/checkpoint"))
    newer = F.col("t._sequence_number").isNull() | (F.col("s._sequence_number") > F.col("t._sequence_number"))
    apply_changes(spark, root, gathered, ["rowguid"], ["_sequence_number"], when_matched=newer)
    return vt.read_version(spark, root).drop("_sequence_number")


def capture_folders(capture: DataFrame) -> DataFrame:
    """Envelopes with the dated folder columns of a capture tree (year, month, day, hour)."""
    t = F.col("enqueued_time")
    return capture.select(
        "*",
        F.date_format(t, "yyyy").alias("year"),
        F.date_format(t, "MM").alias("month"),
        F.date_format(t, "dd").alias("day"),
        F.date_format(t, "HH").alias("hour"),
    )


CAPTURE_GLOB = "year=*/month=*/day=*/hour=*/*.avro"


def write_capture_avro(capture: DataFrame, root: str) -> None:
    """Write envelopes as Avro files in a tree of folders per enqueue date and hour."""
    files.write_avro(capture_folders(capture), root, partition_by=["year", "month", "day", "hour"])


def capture_avro_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the capture as Avro in a dated tree, read it back through a glob in batch, then read
    it as a stream with the schema taken from the batch read; return the streamed rows."""
    use_utc(spark)
    base = run_folder(spark, "capture_avro")
    write_capture_avro(load_table(spark, folder, "order_capture"), f"{base}/capture")
    glob = f"{base}/capture/{CAPTURE_GLOB}"
    names = [f.name for f in msg.ENVELOPE_SCHEMA.fields]
    batch = files.read_avro(spark, glob).select(*names)
    from lakeworks.streaming.sources import stream_avro

    stream = stream_avro(spark, glob, batch.schema, max_files=64).select(*names)
    sinks.run(sinks.to_files(stream, f"{base}/streamed", f"{base}/checkpoint"))
    return spark.read.schema(batch.schema).parquet(f"{base}/streamed")


def staging_copy(products: DataFrame, url: str, table: str, driver: str | None = None, partitions: int = 4) -> DataFrame:
    """Overwrite a warehouse staging table with the catalogue and read it back in parallel
    ranges of product_id, with the catalogue's types."""
    jdbc.write_jdbc_staging(products, url, table, driver=driver, varchar_length=jdbc.DERBY_MAX_VARCHAR)
    lo, hi = jdbc.key_bounds(products, "product_id")
    back = jdbc.read_jdbc(
        products.sparkSession, url, table=table, partition_column="product_id", lower=lo, upper=hi,
        num_partitions=partitions, driver=driver,
    )
    return back.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in PRODUCT_SCHEMA.fields])


def staging_category(spark: SparkSession, url: str, table: str, category: str, driver: str | None = None) -> DataFrame:
    """One category read through a query pushed down to the database, then matched exactly (the
    database may pad text when comparing)."""
    text = category.replace("'", "''")
    back = jdbc.read_jdbc(spark, url, query=f"SELECT * FROM {table} WHERE \"category\" = '{text}'", driver=driver)
    typed = back.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in PRODUCT_SCHEMA.fields])
    return typed.filter(F.col("category") == F.lit(category))


def warehouse_staging_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the product catalogue into a staging table of an embedded database that only this
    process reaches, and read it back in parallel key ranges."""
    import uuid

    url = f"jdbc:derby:memory:lakeworks_{uuid.uuid4().hex[:8]};create=true"
    return staging_copy(load_table(spark, folder, "products"), url, "PRODUCTS_STAGING", driver=jdbc.DERBY_DRIVER)


def write_product_text(products: DataFrame, root: str) -> None:
    """Write the catalogue as delimited text with a header, NA for null: half of the rows (by a
    hash of the key) as plain files, the other half bzip2-compressed."""
    half = F.pmod(F.xxhash64("product_id"), F.lit(2)) == 0
    files.write_delimited(products.filter(half), f"{root}/plain", null_value="NA")
    files.write_delimited(products.filter(~half), f"{root}/bzip2", null_value="NA", codec="bzip2")


def read_product_text(spark: SparkSession, glob: str) -> DataFrame:
    """All catalogue files matching a glob, with the declared schema (no inference pass); a field
    that does not fit its type becomes null and the row stays."""
    return files.read_delimited(spark, glob, schema=PRODUCT_SCHEMA, null_value="NA", multiline=True)


def product_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """Export the catalogue as delimited text (plain and bzip2) and load it back by a glob."""
    base = run_folder(spark, "products_text")
    write_product_text(load_table(spark, folder, "products"), base)
    return read_product_text(spark, f"{base}/*/part-*")


# Reference SQL (DuckDB dialect) over the input tables, for tests of the jobs above.

ENRICHED_ORDERS_SQL = """
SELECT d.rowguid, d.modified_date, p.brand, p.category, p.model, p.price, d.order_qty,
       d.unit_price_discount,
       CAST(d.order_qty AS DOUBLE) * ((1 - CAST(d.unit_price_discount AS DOUBLE)) * p.price)
         AS total_line_item_amt
FROM order_details d JOIN products p ON d.product_id = p.product_id
"""

BRAND_CATEGORY_AMOUNTS_SQL = """
SELECT p.brand, p.category, COUNT(*) AS lines, SUM(d.order_qty) AS total_qty,
       SUM(CAST(d.order_qty AS DOUBLE) * ((1 - CAST(d.unit_price_discount AS DOUBLE)) * p.price))
         AS total_amount
FROM order_details d JOIN products p ON d.product_id = p.product_id
GROUP BY p.brand, p.category
"""

ORDER_ENVELOPES_SQL = """
SELECT DISTINCT sequence_number, "offset", enqueued_time, partition_key, properties, body
FROM order_capture
"""

ORDER_MESSAGE_DECODE_SQL = """
WITH e AS (
  SELECT DISTINCT sequence_number, enqueued_time, decode(body) AS body_text FROM order_capture
), j AS (
  SELECT *, CASE WHEN json_valid(body_text) AND json_type(body_text) = 'OBJECT'
                 THEN CAST(body_text AS JSON) END AS js
  FROM e
), f AS (
  SELECT *,
    json_type(js, '$.SalesOrderID') AS t1, json_type(js, '$.ProductID') AS t2,
    json_type(js, '$.rowguid') AS t3, json_type(js, '$.OrderQty') AS t4,
    json_type(js, '$.UnitPriceDiscount') AS t5, json_type(js, '$.ModifiedDate') AS t6
  FROM j
)
SELECT sequence_number, enqueued_time, body_text,
  CASE WHEN t1 IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(js, '$.SalesOrderID') AS BIGINT) END AS sales_order_id,
  CASE WHEN t2 IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(js, '$.ProductID') AS BIGINT) END AS product_id,
  CASE WHEN t3 = 'VARCHAR' THEN json_extract_string(js, '$.rowguid') END AS rowguid,
  CASE WHEN t4 IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(js, '$.OrderQty') AS INTEGER) END AS order_qty,
  CASE WHEN t5 IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract(js, '$.UnitPriceDiscount') AS DOUBLE) END AS unit_price_discount,
  CASE WHEN t6 = 'VARCHAR' THEN json_extract_string(js, '$.ModifiedDate') END AS modified_date_text,
  CASE WHEN t6 = 'VARCHAR' THEN try_strptime(json_extract_string(js, '$.ModifiedDate'), '%Y-%m-%dT%H:%M:%S') END AS modified_date
FROM f
"""

ORDER_DETAILS_SQL = "SELECT * FROM order_details"

PRODUCTS_SQL = "SELECT * FROM products"


LIVE_ORDER_UPSERT_SQL = f"""
WITH dec AS ({ORDER_MESSAGE_DECODE_SQL}),
app AS (SELECT d.*, p.brand, p.category, p.model, p.price FROM dec d JOIN products p ON d.product_id = p.product_id
        WHERE d.rowguid IS NOT NULL),
win AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rowguid ORDER BY sequence_number DESC) AS rn FROM app)
        WHERE rn = 1),
enr AS ({ENRICHED_ORDERS_SQL})
SELECT rowguid, modified_date, brand, category, model, price, CAST(order_qty AS INTEGER) AS order_qty,
       CAST(unit_price_discount AS FLOAT) AS unit_price_discount,
       CAST(order_qty AS DOUBLE) * ((1 - CAST(CAST(unit_price_discount AS FLOAT) AS DOUBLE)) * price) AS total_line_item_amt
FROM win
UNION ALL
SELECT rowguid, CAST(modified_date AS TIMESTAMP), brand, category, model, price, order_qty, unit_price_discount,
       total_line_item_amt
FROM enr WHERE NOT EXISTS (SELECT 1 FROM win WHERE win.rowguid = enr.rowguid)
"""

ORDER_LINE_UPSERT_BATCH_SQL = f"""
WITH dec AS ({ORDER_MESSAGE_DECODE_SQL}),
win AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rowguid ORDER BY sequence_number DESC) AS rn
        FROM dec WHERE rowguid IS NOT NULL) WHERE rn = 1)
SELECT sales_order_id, product_id, rowguid, CAST(order_qty AS INTEGER) AS order_qty,
       CAST(unit_price_discount AS FLOAT) AS unit_price_discount, modified_date
FROM win
UNION ALL
SELECT sales_order_id, product_id, rowguid, order_qty, unit_price_discount, CAST(modified_date AS TIMESTAMP)
FROM order_details d WHERE NOT EXISTS (SELECT 1 FROM win WHERE win.rowguid = d.rowguid)
"""
