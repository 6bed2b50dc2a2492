"""Small helpers: prefixed selection, flattening, previews, pandas-style work, SQL on a path and
over a stream."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakeworks.operators.relational import flatten, pandas_transform, preview, select_prefixed
from lakeworks.session import run_folder
from lakeworks.sources.catalog import query_path


def test_select_prefixed_and_flatten(spark):
    df = spark.createDataFrame([(1, 2, ("x", ("y",)))], "l_a int, l_b int, g struct<c:string, d:struct<e:string>>")
    assert select_prefixed(df, "l_").columns == ["l_a", "l_b"]
    flat = flatten(df)
    assert flat.columns == ["l_a", "l_b", "g_c", "g_d_e"] and tuple(flat.first()) == (1, 2, "x", "y")
    assert preview(spark.range(100), 5).count() == 5


def test_pandas_transform_stays_distributed(spark):
    df = spark.createDataFrame([(1, 2.0), (2, 3.0)], "k int, v double")
    out = pandas_transform(df, lambda p: p.assign(w=p.v * 2))
    assert sorted(tuple(r) for r in out.collect()) == [(1, 2.0, 4.0), (2, 3.0, 6.0)]


def test_command_line_runner_writes_a_new_folder(spark, sf):
    import pytest

    from lakeworks.plans.__main__ import main

    out = f"{run_folder(spark, 't_runner')}/top"
    main(["pages.top_articles", sf, out, "--param", "project=de", "--param", "k=3"])
    assert [r["rank"] for r in spark.read.parquet(out).orderBy("rank").collect()] == [1, 2, 3]
    with pytest.raises(Exception):
        main(["pages.top_articles", sf, out])
