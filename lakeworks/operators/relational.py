"""Joins, lookups, de-duplication, ordering and unions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.sources import fs

# Largest on-disk size of a lookup table that is sent whole to every task.
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024


def q(name: str) -> Column:
    """Column by exact name, quoted so names with spaces or dots resolve."""
    return F.col(f"`{name}`")


def input_bytes(df: DataFrame) -> int | None:
    """Total size of the files a DataFrame scans, or None when it is not file-backed."""
    files = df.inputFiles()
    if not files:
        return None
    spark = df.sparkSession
    total = 0
    for path in files:
        total += fs.content_size(spark, path)[1]
    return total


def broadcast_if_small(dim: DataFrame, limit_bytes: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Mark ``dim`` for broadcast only when the files it reads are proven to be under the limit.

    Otherwise the join is left to the planner and adaptive execution, which switch to a broadcast
    at run time when the shuffled side turns out small, and to a sort-merge join when it does not.
    """
    size = input_bytes(dim)
    if size is not None and size <= limit_bytes:
        return F.broadcast(dim)
    return dim


def split_null_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(rows with every key non-null, rows with some null key).

    A null key never matches an equality join, yet all null keys hash to one shuffle partition; a
    table where a fifth of the keys are null would send that fifth to a single task. Splitting them
    off keeps them out of the shuffle altogether."""
    has_null = F.lit(False)
    for k in keys:
        has_null = has_null | q(k).isNull()
    return df.filter(~has_null), df.filter(has_null)


def lookup(
    df: DataFrame,
    dim: DataFrame,
    keys: Sequence[str] | str,
    broadcast_limit: int | None = DEFAULT_BROADCAST_LIMIT,
) -> DataFrame:
    """Left enrichment: every row of ``df`` once per matching ``dim`` row, nulls where none match.

    One pass over ``df``. A dimension proven small is broadcast, so nothing of ``df`` moves. When
    both sides shuffle, rows with a null key (which match nothing) share one partition; adaptive
    execution's skew handling splits that partition over several tasks."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    if broadcast_limit is not None:
        dim = broadcast_if_small(dim, broadcast_limit)
    return df.join(dim, keys, "left")


def join_using(left: DataFrame, right: DataFrame, keys: Sequence[str] | str, how: str = "inner") -> DataFrame:
    """Equi-join that keeps one copy of each key column."""
    return left.join(right, keys, how)


def join_on(left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str = "inner") -> DataFrame:
    """Equi-join on differently named keys; both key columns are kept."""
    return left.join(right, left[left_key] == right[right_key], how)


def join_group_stats(df: DataFrame, by: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """Attach per-group aggregates to every row of its group; null keys form their own group.

    Aggregate first (partial aggregation spreads a hot group over many tasks), then join the
    per-group table back null-safely, instead of a window that would hold each whole group in one
    task. The per-group side has one row per key, so a hot key's partition is split by adaptive
    skew handling on the row side only."""
    by = list(by)
    stats = df.groupBy(*[q(c) for c in by]).agg(*aggs)
    r, g = df.alias("_r"), stats.alias("_g")
    cond = [F.col(f"_r.`{c}`").eqNullSafe(F.col(f"_g.`{c}`")) for c in by]
    extra = [c for c in stats.columns if c not in by]
    return r.join(g, cond, "inner").select(*[F.col(f"_r.`{c}`") for c in df.columns], *[F.col(f"_g.`{c}`") for c in extra])


def dedupe(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One whole row per key; the survivor is the least row in column order, so reruns agree."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*[q(c) for c in keys]).distinct()
    picked = df.groupBy(*[q(c) for c in keys]).agg(F.min(F.struct(*[q(c) for c in rest])).alias("_row"))
    return picked.select(*[q(c) for c in keys], *[F.col("_row").getField(c).alias(c) for c in rest]).select(
        *[q(c) for c in df.columns]
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = "rank") -> DataFrame:
    """The first ``k`` rows in a total order, planned as a top-k (no full sort); ``rank`` is 1..k.

    The ranking window sees only the ``k`` surviving rows."""
    head = df.orderBy(*order).limit(k)
    if rank_col is None:
        return head
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def sort_rows(df: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """Total order on several keys (ascending puts nulls first, descending last)."""
    return df.orderBy(*keys)


def union_rows(a: DataFrame, b: DataFrame, by_name: bool = False) -> DataFrame:
    """Union that keeps duplicates; positional by default, or by column name."""
    return a.unionByName(b) if by_name else a.union(b)


def select_prefixed(df: DataFrame, prefix: str) -> DataFrame:
    """Columns whose name starts with ``prefix``, in table order."""
    return df.select(*[q(c) for c in df.columns if c.startswith(prefix)])


def flatten(df: DataFrame, sep: str = "_") -> DataFrame:
    """Lift the fields of struct columns to the top level (``a.b`` becomes ``a_b``), recursively."""
    from pyspark.sql.types import StructType

    def walk(prefix: list[str], dtype) -> list[Column]:
        if isinstance(dtype, StructType):
            out = []
            for f in dtype.fields:
                out += walk(prefix + [f.name], f.dataType)
            return out
        path = ".".join(f"`{p}`" for p in prefix)
        return [F.col(path).alias(sep.join(prefix))]

    cols = []
    for f in df.schema.fields:
        cols += walk([f.name], f.dataType)
    return df.select(*cols)


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """At most ``n`` rows, for display; the scan stops once they are found."""
    return df.limit(n)


def pandas_transform(df: DataFrame, fn) -> DataFrame:
    """Apply pandas-style code to distributed data: ``fn`` receives a pandas-on-Spark frame and
    returns one; the result comes back as a Spark DataFrame. Work stays distributed."""
    return fn(df.pandas_api()).to_spark()
