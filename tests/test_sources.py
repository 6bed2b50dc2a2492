"""Readers and writers: delimited text with quotes, NA and bad fields; JSON documents with broken
lines; Avro trees; an embedded JDBC database; external partitioned tables."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.plans import orders
from lakeworks.session import run_folder
from lakeworks.sources import catalog, files


def test_delimited_round_trip_keeps_spaces_quotes_and_nulls(spark):
    # Made-up catalogue rows with awkward text.
    rows = [
        (1, "Laptop ", 'He said "hi"', "a,b", None, "", "null", "x\ny"),
        (2, "", None, "plain", 9.5, "i7", "15", "ok"),
    ]
    df = spark.createDataFrame(rows, orders.PRODUCT_SCHEMA)
    base = run_folder(spark, "t_csv")
    orders.write_product_text(df, base)
    back = orders.read_product_text(spark, f"{base}/*/part-*")
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_delimited_bad_field_becomes_null_and_row_stays(spark):
    base = run_folder(spark, "t_csv_bad")
    text = 'product_id,category,brand,model,price,processor,size,display\n1,a,b,c,notanumber,p,s,d\nNA,a,b,c,NA,p,s,d\n'
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(base)
    got = files.read_delimited(spark, base, schema=orders.PRODUCT_SCHEMA, null_value="NA", multiline=True).collect()
    assert len(got) == 2 and got[0].price is None and got[0].model == "c" and got[1].product_id is None


def test_documents_keep_broken_lines(spark):
    base = run_folder(spark, "t_docs")
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("g", T.StructType([T.StructField("c", T.StringType())]))])
    files.export_documents(spark.createDataFrame([(1, ("x",)), (None, None)], schema), base)
    # Made-up broken line for the test.
    spark.createDataFrame([("{not json",)], "value string").write.mode("append").text(base)
    got = files.read_documents(spark, base, schema).collect()
    assert sorted([(r.a, r.g.c if r.g else None, r.corrupt_record) for r in got], key=str) == sorted(
        [(1, "x", None), (None, None, None), (None, None, "{not json")], key=str
    )


def test_avro_capture_tree_round_trip(spark, sf):
    base = run_folder(spark, "t_avro")
    capture = spark.read.parquet(f"{sf}/order_capture.parquet")
    orders.write_capture_avro(capture, base)
    back = files.read_avro(spark, f"{base}/{orders.CAPTURE_GLOB}").select(*capture.columns)
    assert back.exceptAll(capture).count() == 0 and capture.exceptAll(back).count() == 0


def test_external_partitioned_table_survives_drop(spark, sf):
    from lakeworks.plans import retail

    out = retail.retail_partitioned_table(spark, sf, database="t_retail_db")
    lines = spark.read.parquet(f"{sf}/invoice_lines.parquet")
    assert out.exceptAll(lines).count() == 0 and lines.exceptAll(out).count() == 0
    country = lines.first().country
    plan = spark.table("t_retail_db.invoice_lines").filter(F.col("country") == country)
    assert plan.count() == lines.filter(F.col("country") == country).count()
    assert "PartitionFilters: [isnotnull(country" in plan._jdf.queryExecution().executedPlan().toString()
    location = spark.sql("DESCRIBE TABLE EXTENDED t_retail_db.invoice_lines").filter("col_name = 'Location'").first().data_type
    catalog.drop_database(spark, "t_retail_db")
    assert spark.read.parquet(location).count() == lines.count()
