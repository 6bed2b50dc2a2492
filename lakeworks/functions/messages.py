"""Message bodies and envelopes: JSON text to typed columns and back.

An envelope is the row shape a message bus hands to a consumer: a sequence number, an offset, the
enqueue time, a partition key, optional properties and a binary body. Bodies here are UTF-8 JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("sequence_number", T.LongType()),
        T.StructField("offset", T.StringType()),
        T.StructField("enqueued_time", T.TimestampType()),
        T.StructField("partition_key", T.StringType()),
        T.StructField("properties", T.StringType()),
        T.StructField("body", T.BinaryType()),
    ]
)

# Order-line message body as published by the sales system.
ORDER_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("SalesOrderID", T.LongType()),
        T.StructField("ProductID", T.LongType()),
        T.StructField("rowguid", T.StringType()),
        T.StructField("OrderQty", T.IntegerType()),
        T.StructField("UnitPriceDiscount", T.DoubleType()),
        T.StructField("ModifiedDate", T.StringType()),
    ]
)


#: The JSON values that a field of a type takes.
_JSON_KINDS = {T.StringType: "^STRING", **dict.fromkeys((T.IntegerType, T.LongType, T.FloatType, T.DoubleType), "^(BIGINT|DECIMAL|DOUBLE)")}


def body_text(col: str | Column = "body") -> Column:
    """Binary body decoded as UTF-8 text; bytes that are none become the replacement character."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def sound_text(col: str | Column = "body") -> Column:
    """Binary body decoded as UTF-8 text, or null if any byte of it is none."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_validate_utf8(c.cast("string"))


def parse_json(col: str | Column, schema: T.StructType | str) -> Column:
    """JSON text to a struct. A field that is missing or of another type is null; text that is not
    a JSON object gives a struct of nulls. Extra fields are ignored."""
    c = F.col(col) if isinstance(col, str) else col
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    parsed, strict = F.from_json(c, schema, {"mode": "PERMISSIVE"}), F.try_parse_json(F.concat(F.lit("["), c, F.lit("]")))
    # The lenient parser also takes numbers as text and text as numbers, and skips what follows the object; in brackets
    # that makes the text invalid or a list of two.
    kind = lambda name: F.schema_of_variant(F.try_variant_get(strict, f"$[0]['{name}']", "variant"))
    alone = F.try_variant_get(strict, "$[1]", "variant").isNull()
    fits = lambda f: alone & kind(f.name).rlike(_JSON_KINDS.get(type(f.dataType), ""))
    return F.struct(*[F.when(fits(f), parsed[f.name]).alias(f.name) for f in schema.fields])


def to_json_body(df: DataFrame, cols: list[str] | None = None) -> Column:
    """Each row (or the listed columns) serialised as one JSON text; timestamps as ISO-8601."""
    names = cols or df.columns
    return F.to_json(F.struct(*[F.col(f"`{n}`") for n in names]), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})


def decode_messages(df: DataFrame, schema: T.StructType, prefix: str = "") -> DataFrame:
    """Add the parsed body fields of an envelope frame as top-level columns."""
    parsed = df.withColumn("_msg", parse_json(sound_text("body"), schema))
    return parsed.select(
        *[F.col(f"`{c}`") for c in df.columns],
        *[F.col("_msg").getField(f.name).alias(prefix + f.name) for f in schema.fields],
    )
