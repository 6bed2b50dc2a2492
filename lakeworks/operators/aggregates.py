"""Grouped statistics, histograms, quantiles and pivots.

Every aggregate is planned as a partial aggregate before the shuffle and a final one after it, so a
group that holds a large share of the rows is combined on many tasks before it reaches one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.operators.relational import q
from lakeworks.session import shared_root


def row_count(df: DataFrame) -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def group_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per key; a null key is its own group."""
    return df.groupBy(*[q(k) for k in keys]).count()


def group_sum(df: DataFrame, keys: Sequence[str], cols: Sequence[str] | None = None) -> DataFrame:
    """Sum of the named columns, or of every numeric non-key column."""
    if cols is None:
        numeric = ("int", "bigint", "smallint", "tinyint", "double", "float")
        cols = [n for n, t in df.dtypes if n not in keys and (t in numeric or t.startswith("decimal"))]
    return df.groupBy(*[q(k) for k in keys]).agg(*[F.sum(q(c)).alias(f"sum({c})") for c in cols])


def group_stats(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Non-null count, mean, minimum and maximum of ``col`` per group."""
    c = q(col)
    return df.groupBy(*[q(k) for k in keys]).agg(
        F.count(c).alias("count"), F.avg(c).alias("avg"), F.min(c).alias("min"), F.max(c).alias("max")
    )


def summarize(df: DataFrame, col: str) -> DataFrame:
    """Global sum, count, mean, minimum and maximum in one pass."""
    c = q(col)
    return df.agg(
        F.sum(c).alias("sum"), F.count(c).alias("count"), F.avg(c).alias("avg"), F.min(c).alias("min"), F.max(c).alias("max")
    )


def count_unique(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Exact distinct count of ``col`` per group, beside the row count."""
    return df.groupBy(*[q(k) for k in keys]).agg(
        F.count_distinct(q(col)).alias(f"distinct_{col}"), F.count(F.lit(1)).alias("rows")
    )


def group_having(df: DataFrame, keys: Sequence[Column], aggs: Sequence[Column], cond: Column) -> DataFrame:
    """Group by expressions and keep groups whose aggregates pass ``cond``."""
    return df.groupBy(*keys).agg(*aggs).filter(cond)


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Unique rows, or unique combinations of the listed columns."""
    return (df.select(*[q(c) for c in cols]) if cols else df).distinct()


def pivot_table(df: DataFrame, keys: Sequence[str], col: str, values: Sequence, agg: Column) -> DataFrame:
    """One column per listed value of ``col``; listing the values spares Spark a distinct job."""
    return df.groupBy(*[q(k) for k in keys]).pivot(col, list(values)).agg(agg)


def pivot_counts(
    df: DataFrame, keys: Sequence[Column], col: str, values: Sequence[str], total: str | None = "total"
) -> DataFrame:
    """Row counts per listed value of ``col`` as columns (0 when none), plus an optional total.

    Written as conditional counts in a single aggregate, which is what a pivot plans to, so the
    total needs no second pass."""
    c = q(col)
    aggs = [F.count_if(c == F.lit(v)).alias(str(v)) for v in values]
    if total:
        aggs.append(F.count(F.lit(1)).alias(total))
    return df.groupBy(*keys).agg(*aggs)


def histogram(df: DataFrame, col: str, bins: int) -> DataFrame:
    """Equal-width bins between the minimum and maximum; the maximum falls in the last bin.

    Columns ``bin``, ``lo``, ``hi``, ``count``; empty bins are present with count 0. Rows are first
    counted per distinct value (one scan, partial aggregation); bounds and bins are computed from
    that much smaller table, whose shuffle both branches reuse."""
    if bins < 1:
        raise ValueError("bins must be at least 1")
    x = q(col).cast("double")
    # Checkpointed (to the shared checkpoint folder): the input is read once, and the bounds and
    # the binning both read this much smaller table.
    shared_root(df.sparkSession)
    per_value = (
        df.select(x.alias("x")).filter(F.col("x").isNotNull()).groupBy("x").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    )
    bounds = per_value.agg(F.min("x").alias("lo0"), F.max("x").alias("hi0")).withColumn(
        "width", (F.col("hi0") - F.col("lo0")) / F.lit(float(bins))
    )
    vals = per_value.crossJoin(F.broadcast(bounds))
    guess = F.floor((F.col("x") - F.col("lo0")) / F.col("width"))
    lower = F.col("lo0") + guess * F.col("width")
    upper = F.col("lo0") + (guess + 1) * F.col("width")
    exact = (
        F.when(F.col("width") == 0, F.lit(0))
        .when(F.col("x") < lower, guess - 1)
        .when(F.col("x") >= upper, guess + 1)
        .otherwise(guess)
    )
    binned = vals.select(F.least(F.greatest(exact, F.lit(0)), F.lit(bins - 1)).cast("int").alias("bin"), "n")
    counts = binned.groupBy("bin").agg(F.sum("n").alias("count"))
    spark = df.sparkSession
    frame = spark.range(bins).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(bounds))
    return (
        frame.join(counts, "bin", "left")
        .select(
            "bin",
            (F.col("lo0") + F.col("bin") * F.col("width")).alias("lo"),
            (F.col("lo0") + (F.col("bin") + 1) * F.col("width")).alias("hi"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        )
    )


def exact_percentiles(df: DataFrame, col: str, by: Sequence[str], probs: Sequence[float], alias: str = "pcts") -> DataFrame:
    """Exact percentiles by linear interpolation at 0-based position ``p*(n-1)``, per group, with
    ``n`` (non-null values), ``min``, ``max`` and ``rows`` (all rows); a null group key is its own
    group.

    No group is ever held by one task: values are counted per (group, value), range-partitioned
    on (group, value) so a large group spans many partitions, prefix-summed inside each partition,
    and offset by the totals of the partitions before it (a table of at most one row per partition
    and group). Each wanted rank is then found by a join on (group, partition)."""
    from pyspark.sql import Window

    probs = [float(p) for p in probs]
    group = F.struct(*[q(b).alias(b) for b in by]) if by else F.struct(F.lit(0).alias("_all"))
    # Checkpointed (to the shared checkpoint folder): the input is read once; every later branch
    # reads the (group, value) frequencies instead.
    shared_root(df.sparkSession)
    every = df.groupBy(group.alias("_g"), q(col).alias("_v")).agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    rows = every.groupBy("_g").agg(F.sum("_n").alias("rows"))
    freq = every.filter(F.col("_v").isNotNull())
    ranged = freq.repartitionByRange("_g", "_v").withColumn("_pid", F.spark_partition_id())
    within = Window.partitionBy("_pid", "_g").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_cum_local", F.sum("_n").over(within))
    totals = local.groupBy("_pid", "_g").agg(F.sum("_n").alias("_t"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    before = Window.partitionBy("_g").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_t").over(before), F.lit(0)))
    cum = local.join(offsets.select("_pid", "_g", "_off"), ["_pid", "_g"]).select(
        "_g", "_pid", "_v", (F.col("_off") + F.col("_cum_local")).alias("_cum"), "_n"
    )
    groups = offsets.groupBy("_g").agg(
        F.sum("_t").alias("n"), F.min("_lo").cast(df.schema[col].dataType).alias("min"),
        F.max("_hi").cast(df.schema[col].dataType).alias("max"),
    )
    spark = df.sparkSession
    wanted = spark.createDataFrame([(i, p) for i, p in enumerate(probs)], "_i int, _p double")
    pos = F.col("_p") * (F.col("n") - 1)
    targets = groups.crossJoin(F.broadcast(wanted)).select(
        "_g", "_i", pos.alias("_h"), (F.floor(pos) + 1).cast("long").alias("_r_lo"), (F.ceil(pos) + 1).cast("long").alias("_r_hi")
    )

    def value_at(rank: str, out: str) -> DataFrame:
        t, o, c = targets.alias("t"), offsets.alias("o"), cum.alias("c")
        where = t.join(o, (F.col("t._g") == F.col("o._g")) & (F.col("o._off") < F.col(f"t.{rank}"))
                       & (F.col(f"t.{rank}") <= F.col("o._off") + F.col("o._t"))).select("t._g", "t._i", f"t.{rank}", "o._pid")
        w = where.alias("w")
        hit = w.join(c, (F.col("w._g") == F.col("c._g")) & (F.col("w._pid") == F.col("c._pid"))
                     & (F.col("c._cum") - F.col("c._n") < F.col(f"w.{rank}")) & (F.col(f"w.{rank}") <= F.col("c._cum")))
        return hit.select(F.col("w._g").alias("_g"), F.col("w._i").alias("_i"), F.col("c._v").cast("double").alias(out))

    lo, hi = value_at("_r_lo", "_v_lo"), value_at("_r_hi", "_v_hi")
    values = targets.join(lo, ["_g", "_i"]).join(hi, ["_g", "_i"]).select(
        "_g", "_i", (F.col("_v_lo") + (F.col("_h") - F.floor("_h")) * (F.col("_v_hi") - F.col("_v_lo"))).alias("_x")
    )
    packed = values.groupBy("_g").agg(F.sort_array(F.collect_list(F.struct("_i", "_x"))).alias("_xs"))
    out = rows.join(groups, "_g", "left").join(packed, "_g", "left").select(
        *[F.col("_g").getField(b).alias(b) for b in by],
        F.transform("_xs", lambda s: s["_x"]).alias(alias),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        "min",
        "max",
        F.col("rows").cast("long").alias("rows"),
    )
    return out


def box_stats(df: DataFrame, col: str, by: Sequence[str]) -> DataFrame:
    """Row count, extremes and quartiles per group; a null group key is its own group."""
    stats = exact_percentiles(df, col, by, [0.25, 0.5, 0.75])
    return stats.select(
        *[q(b) for b in by],
        F.col("rows").alias("n"),
        F.col("min"),
        F.col("pcts")[0].alias("q1"),
        F.col("pcts")[1].alias("median"),
        F.col("pcts")[2].alias("q3"),
        F.col("max"),
    )


def quantile_pairs(
    df: DataFrame, col: str, by: str, a, b, probs: Sequence[float]
) -> DataFrame:
    """The same quantiles of ``col`` for group ``a`` and group ``b`` side by side (a Q-Q table)."""
    probs = [float(p) for p in probs]
    pct = exact_percentiles(df.filter(q(by).isin(a, b)), col, [by], probs)
    spark = df.sparkSession
    frame = spark.createDataFrame([(i, p) for i, p in enumerate(probs)], "i int, p double")
    wide = pct.select(
        F.posexplode("pcts").alias("i", "v"), q(by).alias("g")
    ).groupBy("i").agg(
        F.max(F.when(F.col("g") == F.lit(a), F.col("v"))).alias("a_value"),
        F.max(F.when(F.col("g") == F.lit(b), F.col("v"))).alias("b_value"),
    )
    return frame.join(wide, "i", "left").select("p", "a_value", "b_value")
