"""The stream of order messages over time: live figures by category, every version of each order line, late
envelopes, and faulty messages set aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions import messages as msg
from lakeworks.functions.numbers import line_amount
from lakeworks.functions.time import parse_timestamp
from lakeworks.operators.ordering import numbered, with_maximum_before
from lakeworks.operators.relational import dedupe
from lakeworks.plans import orders
from lakeworks.session import load_table, run_folder, use_utc
from lakeworks.streaming import sinks
from lakeworks.streaming.sources import TABLE_BATCHES, stream_capture, stream_sql, table_pattern
from lakeworks.tables import versioned as vt

VOLUME_SCHEMA = "hour timestamp, category string, messages long, quantity long, amount double"

VOLUME_QUERY = """
SELECT DATE_TRUNC('HOUR', enqueued_time) AS hour, category, COUNT(*) AS messages,
       SUM(CAST(order_qty AS BIGINT)) AS quantity, SUM(amount) AS amount
FROM {view} GROUP BY 1, 2
"""


def priced_messages(capture: DataFrame, products: DataFrame) -> DataFrame:
    """Order messages of known products with category and amount, each sequence number once.

    On a stream, the numbers seen are kept as state, so a message that is delivered again much later still counts once."""
    decoded = orders.decode_order_messages(capture.dropDuplicates(["sequence_number"]))
    amount = line_amount("order_qty", "unit_price_discount", "price")
    return decoded.join(products.select("product_id", "category", "price"), "product_id").select("enqueued_time", "category", "order_qty", amount.alias("amount"))


def start_order_volume(capture: DataFrame, products: DataFrame, home: str, name: str, trigger: str | None = None):
    """Start, or resume, the hourly figures of a stream of captured messages, kept in ``<home>/volume``.

    While it runs, the stream of priced messages can be asked in SQL under ``name``."""
    figures = stream_sql(priced_messages(capture, products), name, VOLUME_QUERY.format(view=name))
    return sinks.to_summary(figures, f"{home}/volume", f"{home}/checkpoint", trigger=trigger, name=name)


def live_order_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly messages, quantity and amount per product category, followed live.

    The stream runs until its first figures are there, is found by name and stopped, and resumes where it stood."""
    use_utc(spark)
    home, products = run_folder(spark, "order_volume"), load_table(spark, folder, "products")
    name = f"order_volume_{home[-12:]}"
    capture = stream_capture(spark, table_pattern(folder, "order_capture"), batches=TABLE_BATCHES)
    sinks.await_batch(start_order_volume(capture, products, home, name, trigger="default"))
    sinks.stop_streams(spark, [name])
    sinks.run(start_order_volume(capture, products, home, name))
    if vt.version_info(spark, f"{home}/volume") is None:
        return spark.createDataFrame([], VOLUME_SCHEMA)
    return vt.read_version(spark, f"{home}/volume")


def line_versions(details: DataFrame, capture: DataFrame) -> DataFrame:
    """Every version of each order line: the stored line first, then one for each message about it.

    Versions are numbered over the order of all lines, so a line with very many messages needs no task of its own."""
    columns = [f.name for f in orders.ORDER_LINE_SCHEMA.fields]
    decoded = orders.decode_order_messages(orders.distinct_envelopes(capture)).where("rowguid IS NOT NULL")
    changes = decoded.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in orders.ORDER_LINE_SCHEMA.fields], F.col("sequence_number").alias("from_sequence"))
    stored = details.select(*columns, F.lit(None).cast("long").alias("from_sequence"))
    placed = numbered(stored.unionByName(changes), [F.col("rowguid"), F.asc_nulls_first("from_sequence")])
    first = placed.groupBy("rowguid").agg(F.min("position").alias("first"), F.max("position").alias("last"))
    following = placed.select((F.col("position") - 1).alias("position"), F.col("from_sequence").alias("next_sequence"))
    current = F.col("position") == F.col("last")
    return placed.join(first, "rowguid").join(following, "position", "left").select(
        "rowguid",
        (F.col("position") - F.col("first") + 1).cast("int").alias("version"),
        "from_sequence",
        F.when(~current, F.col("next_sequence")).alias("to_sequence"),
        current.alias("is_current"),
        *[c for c in columns if c != "rowguid"],
    )


def lines_as_of(history: DataFrame, sequence: int) -> DataFrame:
    """The order lines as they stood once the message with this sequence number was applied."""
    begun = F.col("from_sequence").isNull() | (F.col("from_sequence") <= sequence)
    open_ = F.col("is_current") | (F.col("to_sequence") > sequence)
    return history.where(begun & open_).select(*[f.name for f in orders.ORDER_LINE_SCHEMA.fields])


def order_line_history(spark: SparkSession, folder: str) -> DataFrame:
    """All versions of each order line, stored as a table that can be read at any position of the message stream."""
    use_utc(spark)
    root = run_folder(spark, "order_line_history")
    vt.write_version(line_versions(load_table(spark, folder, "order_details"), load_table(spark, folder, "order_capture")), root)
    return vt.read_version(spark, root)


def capture_lag(capture: DataFrame) -> DataFrame:
    """Per hour: envelopes, how many of them were enqueued before one with a smaller number, and by how much."""
    envelopes = dedupe(capture.select("sequence_number", "enqueued_time"), ["sequence_number"])
    ordered = with_maximum_before(envelopes, [F.col("sequence_number")], "enqueued_time", "latest")
    delay = (F.unix_micros("latest") - F.unix_micros("enqueued_time")) / 1e6
    late = ordered.withColumn("delay", F.when(F.col("latest") > F.col("enqueued_time"), delay))
    return late.groupBy(F.date_trunc("hour", "enqueued_time").alias("hour")).agg(
        F.count("*").alias("envelopes"),
        F.count("delay").alias("out_of_order"),
        F.max("delay").alias("max_delay_s"),
        F.avg("delay").alias("mean_delay_s"),
        F.min("sequence_number").alias("first_sequence_number"),
    )


def order_capture_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How many captured envelopes are out of sequence order in each hour, and how late, to check where consumers may start."""
    use_utc(spark)
    return capture_lag(load_table(spark, folder, "order_capture"))


#: The JSON kinds that each field of an order message takes.
_INTEGER, _NUMBER, _TEXT = "^BIGINT$", "^(BIGINT|DECIMAL|DOUBLE)", "^STRING$"
MESSAGE_FIELDS = {"SalesOrderID": _INTEGER, "ProductID": _INTEGER, "OrderQty": _INTEGER, "rowguid": _TEXT, "UnitPriceDiscount": _NUMBER, "ModifiedDate": _TEXT}
_END = 40961


def message_faults(body: Column) -> Column:
    """What is wrong with an order message: ``field`` and ``fault`` of each faulty field, nothing for a sound one.

    A body that is not one JSON object has the single fault ``not_json``. A field is ``missing``, of the wrong ``type``, or
    a time of another ``format``."""
    # The parser stops after the first value; in a list, the number after the body shows that nothing else stood there.
    parsed = F.try_parse_json(F.concat(F.lit("["), msg.sound_text(body), F.lit(f",{_END}]")))

    def of(listed: Column) -> Column:
        at = lambda path: F.try_variant_get(listed, path, "variant")
        alone = F.schema_of_variant(at("$[0]")).startswith("OBJECT") & F.try_variant_get(listed, "$[1]", "int").eqNullSafe(F.lit(_END))
        faults = []
        for name, kind in MESSAGE_FIELDS.items():
            value = at(f"$[0].{name}")
            fault = F.when(value.isNull() | F.is_variant_null(value), "missing").when(~F.schema_of_variant(value).rlike(kind), "type")
            if name == "OrderQty":
                fault = fault.when(F.try_variant_get(value, "$", "int").isNull(), "type")
            if name == "ModifiedDate":
                text = F.try_variant_get(value, "$", "string")
                exists = parse_timestamp(text, orders.MESSAGE_DATE_PATTERN).isNotNull()
                fault = fault.when(~(text.rlike(r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\z") & exists), "format")
            faults.append(F.when(fault.isNotNull(), F.struct(F.lit(name).alias("field"), fault.alias("fault"))))
        spoiled = F.array(F.struct(F.lit("body").alias("field"), F.lit("not_json").alias("fault")))
        return F.when(F.coalesce(alone, F.lit(False)), F.array_compact(F.array(*faults))).otherwise(spoiled)

    return F.element_at(F.transform(F.array(parsed), of), 1)


def split_messages(capture: DataFrame, home: str) -> tuple[DataFrame, DataFrame]:
    """Store sound and faulty messages as two tables under ``home``, in one pass, and return both.

    Raises if the two do not hold every distinct message once."""
    spark = capture.sparkSession
    checked = orders.distinct_envelopes(capture).withColumn("faults", message_faults(F.col("body")))
    checked.withColumn("faulty", F.size("faults") > 0).write.partitionBy("faulty").parquet(home)
    stored = spark.read.schema(checked.schema.add("faulty", "boolean")).parquet(home)
    if stored.count() != capture.select("sequence_number").distinct().count():
        raise AssertionError("sound and faulty messages together are not all messages")
    return stored.where("NOT faulty").drop("faults", "faulty"), stored.where("faulty").drop("faulty")


def order_message_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every fault of every faulty order message; sound messages are stored apart for the jobs that follow."""
    use_utc(spark)
    _, faulty = split_messages(load_table(spark, folder, "order_capture"), f"{run_folder(spark, 'order_messages')}/checked")
    return faulty.select("sequence_number", F.inline("faults"), "enqueued_time", "body")


# Reference SQL (DuckDB dialect) over the input tables, for tests of the jobs above.

LIVE_ORDER_VOLUME_SQL = f"""
WITH d AS ({orders.ORDER_MESSAGE_DECODE_SQL})
SELECT date_trunc('hour', enqueued_time) AS hour, category, COUNT(*) AS messages, CAST(SUM(order_qty) AS BIGINT) AS quantity,
       SUM(CAST(order_qty AS DOUBLE) * ((1 - unit_price_discount) * price)) AS amount
FROM d JOIN products p ON p.product_id = d.product_id GROUP BY 1, 2
"""

ORDER_LINE_HISTORY_SQL = f"""
WITH d AS ({orders.ORDER_MESSAGE_DECODE_SQL}),
v AS (
  SELECT rowguid, NULL AS seq, sales_order_id, product_id, order_qty, unit_price_discount, CAST(modified_date AS TIMESTAMP) AS modified_date FROM order_details
  UNION ALL
  SELECT rowguid, sequence_number, sales_order_id, product_id, order_qty, CAST(unit_price_discount AS FLOAT), modified_date FROM d WHERE rowguid IS NOT NULL)
SELECT rowguid, CAST(row_number() OVER w AS INTEGER) AS version, seq AS from_sequence, lead(seq) OVER w AS to_sequence,
       row_number() OVER w = COUNT(*) OVER (PARTITION BY rowguid) AS is_current,
       sales_order_id, product_id, order_qty, unit_price_discount, modified_date
FROM v WINDOW w AS (PARTITION BY rowguid ORDER BY seq NULLS FIRST)
"""

ORDER_CAPTURE_LAG_SQL = """
WITH e AS (SELECT DISTINCT sequence_number, enqueued_time FROM order_capture),
m AS (SELECT *, MAX(enqueued_time) OVER (ORDER BY sequence_number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM e),
l AS (SELECT *, CASE WHEN latest > enqueued_time THEN (epoch_us(latest) - epoch_us(enqueued_time)) / 1e6 END AS delay FROM m)
SELECT date_trunc('hour', enqueued_time) AS hour, COUNT(*) AS envelopes, COUNT(delay) AS out_of_order, MAX(delay) AS max_delay_s,
       AVG(delay) AS mean_delay_s, MIN(sequence_number) AS first_sequence_number
FROM l GROUP BY 1
"""

ORDER_MESSAGE_QUARANTINE_SQL = """
WITH e AS (SELECT DISTINCT sequence_number, enqueued_time, body FROM order_capture),
j AS (SELECT *, CASE WHEN json_valid(decode(body)) AND json_type(decode(body)) = 'OBJECT' THEN CAST(decode(body) AS JSON) END AS js FROM e),
k AS (SELECT j.*, field, kinds, json_type(js, '$.' || field) AS kind, json_extract_string(js, '$.' || field) AS value
      FROM j, (VALUES ('SalesOrderID', ['BIGINT', 'UBIGINT']), ('ProductID', ['BIGINT', 'UBIGINT']), ('OrderQty', ['BIGINT', 'UBIGINT']),
                      ('rowguid', ['VARCHAR']), ('UnitPriceDiscount', ['BIGINT', 'UBIGINT', 'DOUBLE']), ('ModifiedDate', ['VARCHAR'])) f(field, kinds)
      WHERE js IS NOT NULL),
c AS (SELECT *, CASE WHEN kind IS NULL OR kind = 'NULL' THEN 'missing' WHEN NOT list_contains(kinds, kind) THEN 'type'
        WHEN field = 'OrderQty' AND TRY_CAST(value AS INTEGER) IS NULL THEN 'type'
        WHEN field = 'ModifiedDate' AND (NOT regexp_full_match(value, '\\d{4}-\\d\\d-\\d\\dT\\d\\d:\\d\\d:\\d\\d')
             OR try_strptime(value, '%Y-%m-%dT%H:%M:%S') IS NULL) THEN 'format' END AS fault FROM k)
SELECT sequence_number, 'body' AS field, 'not_json' AS fault, enqueued_time, body FROM j WHERE js IS NULL
UNION ALL SELECT sequence_number, field, fault, enqueued_time, body FROM c WHERE fault IS NOT NULL
"""
