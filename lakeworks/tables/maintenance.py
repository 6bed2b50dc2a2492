"""Maintenance jobs on versioned tables: compaction, multi-column clustering, file-skipping
reports, table details and expiry of data no retained version needs.

Rewrites are stored as new versions, so every earlier version still reads the same rows.
"""

from __future__ import annotations

import datetime as _dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators.relational import split_null_keys
from lakeworks.sources import fs
from lakeworks.tables import versioned as vt

ONE_GB = 1 << 30
#: Stored bytes that one task rewrites; in the shuffle they take several times that.
TASK_BYTES = 64 << 20
MIN_RETAIN_HOURS = 168


def _version_bytes(spark: SparkSession, root: str, info) -> tuple[int, int]:
    files = size = 0
    for v in range(int(info["base_version"]), int(info["version"]) + 1):
        f, s = fs.content_size(spark, vt.version_path(root, v))
        files, size = files + f, size + s
    return files, size


def compact(spark: SparkSession, root: str, target_bytes: int = ONE_GB) -> int:
    """Rewrite the latest version as files of at most about ``target_bytes`` each.

    The file count comes from the stored size; rows per file are capped from the average row size,
    so no file outgrows the target even where one partition value holds most rows. A partitioned
    table is rebalanced on its partition columns, which lets adaptive execution split a large value
    over several tasks. Otherwise a task writes one file of about ``TASK_BYTES``, and a larger one only where the table
    would not come down to half its files."""
    info = vt.version_info(spark, root)
    if info is None:
        raise ValueError(f"{root} is empty")
    files, size = _version_bytes(spark, root, info)
    rows = int(info["row_count"])
    n_files = max(1, math.ceil(size / float(target_bytes)), min(math.ceil(size / TASK_BYTES), files // 2))
    per_file = max(1, int(target_bytes // max(1.0, size / rows))) if size and rows else None
    df = vt.read_version(spark, root)
    parts = list(info["partition_by"] or [])
    laid = df.hint("rebalance", *parts) if parts else df.repartition(n_files)
    return vt.write_version(
        laid, root, mode="overwrite", partition_by=parts, operation="OPTIMIZE", max_records_per_file=per_file
    )


SAMPLE_TARGET = 20000


def sample_boundaries(df: DataFrame, cols: Sequence[str], n_buckets: int, rows: int | None = None, seed: int = 7) -> dict:
    """Per column, up to ``n_buckets - 1`` distinct increasing cut points from one bounded sample.

    Works for any orderable type (text included). One sampling pass serves every column, and the
    driver receives at most about ``SAMPLE_TARGET`` sampled rows, whatever the table size."""
    fraction = 1.0 if not rows else min(1.0, SAMPLE_TARGET / float(rows))
    sample = df.select(*[F.col(f"`{c}`").alias(f"_s{i}") for i, c in enumerate(cols)]).sample(fraction=fraction, seed=seed).collect()
    cuts = {}
    for i, c in enumerate(cols):
        values = sorted(r[i] for r in sample if r[i] is not None)
        picked = []
        for j in range(1, n_buckets):
            if not values:
                break
            v = values[min(len(values) - 1, (j * len(values)) // n_buckets)]
            if not picked or v > picked[-1]:
                picked.append(v)
        cuts[c] = picked
    return cuts


def bucket_of(col: Column, cuts: list) -> Column:
    """Index of the first cut greater than the value (0..len(cuts)), as a balanced tree of
    comparisons: about log2(len(cuts)) comparisons per row, all inside generated code."""

    def node(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(col < F.lit(cuts[mid]), node(lo, mid)).otherwise(node(mid + 1, hi))

    return node(0, len(cuts))


def zorder_key(df: DataFrame, cols: Sequence[str], bits: int | None = None, rows: int | None = None) -> DataFrame:
    """Add ``_zkey``: the bits of each column's quantile bucket interleaved into one long.

    Buckets are ranges between sampled cut points, so skewed and text columns interleave evenly;
    a column with few distinct values is spread over the whole bit range so it still steers the
    order. Nulls take bucket 0. The key stays within 63 bits."""
    cols = list(cols)
    bits = bits or max(1, min(8, 62 // len(cols)))
    n_buckets = 1 << bits
    buckets = []
    all_cuts = sample_boundaries(df, cols, n_buckets, rows)
    for col in cols:
        cuts = all_cuts[col]
        raw = bucket_of(F.col(f"`{col}`"), cuts) if cuts else F.lit(0)
        scaled = F.floor(raw.cast("double") * F.lit(n_buckets / float(len(cuts) + 1)))
        buckets.append(F.coalesce(F.least(scaled, F.lit(n_buckets - 1)).cast("long"), F.lit(0).cast("long")))
    z = F.lit(0).cast("long")
    for bit in range(bits):
        for j, b in enumerate(buckets):
            z = z.bitwiseOR(F.shiftleft(F.shiftright(b, bit).bitwiseAND(1), bit * len(cols) + j))
    return df.withColumn("_zkey", z)


MIN_CLUSTER_FILES = 8


def zorder(spark: SparkSession, root: str, cols: Sequence[str], files: int | None = None, target_bytes: int = ONE_GB) -> int:
    """Rewrite the latest version clustered on ``cols``: range-partition on the interleaved key
    into ``files`` files and sort inside each, so every file covers a narrow range of each column.
    One column is a plain range sort. Partition columns cannot be clustering columns. Without
    ``files``, the count follows the stored size (``target_bytes`` per file, or less if a task should not read so much; at least 8)."""
    info = vt.version_info(spark, root)
    if info is None:
        raise ValueError(f"{root} is empty")
    if files is None:
        _, size = _version_bytes(spark, root, info)
        files = max(MIN_CLUSTER_FILES, math.ceil(size / float(min(target_bytes, TASK_BYTES))))
    parts = list(info["partition_by"] or [])
    bad = [c for c in cols if c in parts]
    if bad:
        raise ValueError(f"partition columns cannot be clustering columns: {bad}")
    df = vt.read_version(spark, root)
    if len(cols) == 1:
        laid = df.repartitionByRange(files, F.col(f"`{cols[0]}`")).sortWithinPartitions(F.col(f"`{cols[0]}`"))
    else:
        keyed = zorder_key(df, cols, rows=int(info["row_count"]))
        laid = keyed.repartitionByRange(files, "_zkey").sortWithinPartitions("_zkey").drop("_zkey")
    return vt.write_version(laid, root, mode="overwrite", partition_by=parts, operation="ZORDER")


def skipping_report(df: DataFrame, col: str, lo=None, hi=None) -> DataFrame:
    """Per stored file: rows, minimum and maximum of ``col``, and whether a filter
    ``lo <= col <= hi`` must read it (a file whose range misses the filter is skipped)."""
    c = F.col(f"`{col}`")
    per_file = df.select(c.alias("v"), F.col("_metadata.file_path").alias("file_path")).groupBy("file_path").agg(
        F.count(F.lit(1)).alias("rows"), F.min("v").alias("min_value"), F.max("v").alias("max_value")
    )
    needed = F.lit(True)
    if lo is not None:
        needed = needed & (F.col("max_value") >= F.lit(lo))
    if hi is not None:
        needed = needed & (F.col("min_value") <= F.lit(hi))
    return per_file.withColumn("must_read", F.coalesce(needed, F.lit(False))).select(
        "file_path",
        "rows",
        F.col("min_value").cast("string").alias("min_value"),
        F.col("max_value").cast("string").alias("max_value"),
        "must_read",
    )


def table_detail(spark: SparkSession, root: str) -> DataFrame:
    """Location, partition columns, file count and size of the latest version, from the files it
    reads (an aggregate over file metadata, not over rows)."""
    info = vt.version_info(spark, root)
    if info is None:
        raise ValueError(f"{root} is empty")
    df = vt.read_version(spark, root)
    files = df.select(F.col("_metadata.file_path").alias("p"), F.col("_metadata.file_size").alias("s")).distinct()
    return files.agg(
        F.lit(root).alias("location"),
        F.lit(int(info["version"])).alias("version"),
        F.array(*[F.lit(p) for p in (info["partition_by"] or [])]).cast("array<string>").alias("partition_columns"),
        F.count(F.lit(1)).alias("num_files"),
        F.coalesce(F.sum("s"), F.lit(0)).cast("long").alias("size_in_bytes"),
    )


def expire_versions(
    spark: SparkSession, root: str, retain_hours: float = MIN_RETAIN_HOURS, force: bool = False, now=None
) -> list[int]:
    """Delete version folders that no retained version reads; return their numbers.

    Retained: the latest version and every version written within ``retain_hours``. Each keeps the
    folders from its base snapshot up to itself. A retention under 168 hours is refused unless
    ``force``. Only version folders of this table that this process itself wrote are deleted;
    anything else stays, even when no retained version needs it."""
    if retain_hours < MIN_RETAIN_HOURS and not force:
        raise ValueError(
            f"retention of {retain_hours} hours is under {MIN_RETAIN_HOURS}; pass force=True to expire anyway"
        )
    # With its zone: Spark takes a time without one as local.
    now = now or _dt.datetime.now(_dt.timezone.utc)
    cutoff = now - _dt.timedelta(hours=retain_hours)
    h = vt.history(spark, root)
    latest = h.agg(F.max("version").alias("v")).collect()[0]["v"]
    if latest is None:
        return []
    retained = h.filter((F.col("written_at") >= F.lit(cutoff)) | (F.col("version") == latest))
    needed = retained.select(F.explode(F.sequence("base_version", "version")).alias("v")).distinct()
    present = vt.existing_versions(spark, root) & vt.written_here(root)
    keep = {int(r["v"]) for r in needed.collect()}
    doomed = sorted(v for v in present if v not in keep)
    for v in doomed:
        fs.delete_tree(spark, vt.version_path(root, v))
    return doomed


def erase_rows(spark: SparkSession, root: str, keys: DataFrame) -> list[int]:
    """Remove all rows whose key is in ``keys`` (one column) from every version of a table; return the new versions.

    Each stored version is written again without these rows, as a new version in the same order, and then its old folder is
    deleted, so no file and no readable version holds an erased row. Rows without a key stay. Nothing is written if no row
    matches. Only folders that this process wrote may be deleted, so a table with others is refused before any change."""
    key = keys.columns[0]
    stored = [r for r in vt.audit_rows(spark, root) if r["version"] in vt.existing_versions(spark, root)]
    rows = {r["version"]: vt.read_folder(spark, root, r) for r in stored}
    if all(df.join(keys, key, "left_semi").isEmpty() for df in rows.values()):
        return []
    foreign = sorted(vt.existing_versions(spark, root) - vt.written_here(root))
    if foreign:
        raise ValueError(f"versions {foreign} of {root} were written by another process and cannot be deleted here")
    written = []
    for r in stored:
        keyed, rest = split_null_keys(rows[r["version"]], [key])
        mode = "overwrite" if r["base_version"] == r["version"] else "append"
        left = rest.unionByName(keyed.join(keys, key, "left_anti"))
        written.append(vt.write_version(left, root, mode, operation=f"ERASE FROM VERSION {r['version']}"))
    for version in vt.existing_versions(spark, root) - set(written):
        fs.delete_tree(spark, vt.version_path(root, version))
    return written
