"""Versioned tables on plain Parquet.

Layout of a table rooted at ``root``::

    root/data/_version=N/<partition folders>/part-*.parquet
    root/history/part-*.parquet      one audit row per committed version

- An append stores only its new rows; any other write stores a full snapshot and becomes the
  *base* of later appends. Version ``v`` reads the folders ``base(v) .. v``, so a read lists only
  the folders it needs and never scans data of other versions.
- A version is committed when its audit row is appended, after its data is written. Readers use
  recorded versions only. A data folder without an audit row is the remains of a failed attempt:
  it is left alone and the next write takes a new number, unless the caller asks to reuse a
  finished folder (a stream that may already have read it). Existing folders are never replaced.
- The audit row keeps the operation, row count, file count and size, the schema, the partition
  columns and the ids of the batches applied, which makes replayed batches detectable.
- There is one writer per table. Nothing here claims ACID commits or concurrent writers.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.sources import fs

VERSION_COL = "_version"

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("version", T.IntegerType()),
        T.StructField("operation", T.StringType()),
        T.StructField("base_version", T.IntegerType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("batch_ids", T.ArrayType(T.StringType())),
        T.StructField("schema_json", T.StringType()),
        T.StructField("partition_by", T.ArrayType(T.StringType())),
        T.StructField("files", T.LongType()),
        T.StructField("bytes", T.LongType()),
    ]
)

# Version folders written by this process, per table root; only these may ever be deleted.
_WRITTEN: dict[str, set[int]] = {}


def written_here(root: str) -> set[int]:
    """Versions of the table at ``root`` whose folders this process wrote."""
    return set(_WRITTEN.get(root.rstrip("/"), set()))


def existing_versions(spark: SparkSession, root: str) -> set[int]:
    """Version numbers that have a data folder (recorded or not)."""
    prefix = f"{VERSION_COL}="
    return {int(n[len(prefix):]) for n in fs.list_names(spark, data_path(root)) if n.startswith(prefix)}


class SchemaMismatch(ValueError):
    """Incoming rows do not fit the table's schema."""


def data_path(root: str) -> str:
    return f"{root.rstrip('/')}/data"


def history_path(root: str) -> str:
    return f"{root.rstrip('/')}/history"


def version_path(root: str, version: int) -> str:
    return f"{data_path(root)}/{VERSION_COL}={int(version)}"


def history(spark: SparkSession, root: str) -> DataFrame:
    """The audit table: one row per committed version (empty for a new table)."""
    if not fs.exists(spark, history_path(root)):
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return spark.read.schema(HISTORY_SCHEMA).parquet(history_path(root))


# Audit rows per table root, with the audit files they were read from. A cheap listing of the
# audit folder validates the entry on every use, so another writer's commit is always seen; this
# process's own commits update the entry in place.
_AUDIT: dict[str, tuple[frozenset, list[Row]]] = {}


def _audit_files(spark: SparkSession, root: str) -> frozenset:
    return frozenset(n for n in fs.list_names(spark, history_path(root)) if n.endswith(".parquet"))


def audit_rows(spark: SparkSession, root: str) -> list[Row]:
    """All audit rows of a table, oldest first (one small read when the audit folder changed)."""
    key = root.rstrip("/")
    files = _audit_files(spark, root)
    cached = _AUDIT.get(key)
    if cached is not None and cached[0] == files:
        return cached[1]
    rows = sorted(history(spark, root).collect(), key=lambda r: r["version"]) if files else []
    _AUDIT[key] = (files, rows)
    return rows


def _remember(spark: SparkSession, root: str, before: frozenset, rows: list[Row], added: Row) -> None:
    after = _audit_files(spark, root)
    if len(after - before) == 1 and before <= after:
        _AUDIT[root.rstrip("/")] = (after, rows + [added])
    else:
        _AUDIT.pop(root.rstrip("/"), None)


def version_info(spark: SparkSession, root: str, version: int | None = None) -> Row | None:
    """The audit row of ``version`` (latest when None); None for an empty table."""
    rows = audit_rows(spark, root)
    if not rows:
        return None
    if version is None:
        return rows[-1]
    return next((r for r in rows if r["version"] == int(version)), None)


def is_applied(spark: SparkSession, root: str, batch_ids: Sequence[str]) -> bool:
    """Whether any of ``batch_ids`` is recorded in the table's audit rows."""
    wanted = set(batch_ids)
    return any(wanted & set(r["batch_ids"] or []) for r in audit_rows(spark, root))


def version_at(spark: SparkSession, root: str, timestamp) -> int:
    """The latest version written at or before ``timestamp``."""
    rows = (
        history(spark, root)
        .filter(F.col("written_at") <= F.lit(timestamp).cast("timestamp"))
        .agg(F.max("version").alias("v"))
        .collect()
    )
    if not rows or rows[0]["v"] is None:
        raise ValueError(f"no version of {root} was written at or before {timestamp}")
    return int(rows[0]["v"])


def applied_batches(spark: SparkSession, root: str, batch_ids: Sequence[str]) -> DataFrame:
    """Audit rows that recorded any of ``batch_ids``."""
    ids = F.array(*[F.lit(b) for b in batch_ids])
    return history(spark, root).filter(F.arrays_overlap(F.col("batch_ids"), ids))


def _latest_and_applied(spark: SparkSession, root: str, batch_ids: Sequence[str]) -> tuple[Row | None, int | None]:
    """The latest audit row and the version that already recorded any of ``batch_ids``."""
    rows = audit_rows(spark, root)
    if not rows:
        return None, None
    wanted = set(batch_ids)
    done = next((int(r["version"]) for r in rows if wanted & set(r["batch_ids"] or [])), None)
    return rows[-1], done


def table_schema(info: Row) -> T.StructType:
    return T.StructType.fromJson(json.loads(info["schema_json"]))


def check_conforms(incoming: T.StructType, existing: T.StructType, evolve: bool) -> T.StructType:
    """The schema after writing ``incoming`` into a table of schema ``existing``.

    Every existing column must arrive with its type. New columns are refused unless ``evolve``,
    in which case they are added at the end (older rows read them as null)."""
    have = {f.name.lower(): f for f in incoming.fields}
    problems = []
    for f in existing.fields:
        got = have.get(f.name.lower())
        if got is None:
            problems.append(f"missing column {f.name}")
        elif got.dataType != f.dataType:
            problems.append(f"column {f.name} is {got.dataType.simpleString()}, table has {f.dataType.simpleString()}")
    known = {f.name.lower() for f in existing.fields}
    new = [f for f in incoming.fields if f.name.lower() not in known]
    if new and not evolve:
        problems.append("new columns " + ", ".join(f.name for f in new) + " (schema evolution is off)")
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return T.StructType(list(existing.fields) + [T.StructField(f.name, f.dataType, True) for f in new])


def write_version(
    df: DataFrame,
    root: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] | None = None,
    operation: str | None = None,
    batch_ids: Sequence[str] | None = None,
    evolve: bool = False,
    reuse_committed: bool = False,
    max_records_per_file: int | None = None,
) -> int:
    """Store ``df`` as the next version of the table at ``root`` and return its number.

    ``mode`` is ``overwrite`` (a full snapshot) or ``append`` (new rows only). When any of
    ``batch_ids`` is already recorded the write is skipped and the recorded version returned, so a
    replayed micro-batch or a re-run job applies once."""
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    spark = df.sparkSession
    latest, done = _latest_and_applied(spark, root, batch_ids or [])
    if done is not None:
        return done
    schema = df.schema
    if latest is not None and mode == "append":
        schema = check_conforms(df.schema, table_schema(latest), evolve)
        df = df.select(
            *[
                (F.col(f"`{f.name}`") if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in schema.fields
            ]
        )
    parts = list(partition_by) if partition_by is not None else (list(latest["partition_by"]) if latest else [])
    version = 0 if latest is None else int(latest["version"]) + 1
    folders = existing_versions(spark, root)
    reuse = False
    if version in folders:
        if reuse_committed and _claimed_by(spark, root, version, batch_ids or []) and fs.exists(spark, f"{version_path(root, version)}/_SUCCESS"):
            reuse = True
        else:
            # A folder left by an attempt that never recorded its version: keep it, write past it.
            version = max(folders) + 1
    base = version if (mode == "overwrite" or latest is None) else int(latest["base_version"])
    path = version_path(root, version)
    if reuse:
        written = _read_paths(spark, root, [path], schema, parts).count()
    else:
        if reuse_committed:
            claim = spark.createDataFrame([(list(batch_ids or []),)], "batch_ids array<string>")
            claim.coalesce(1).write.mode("append").parquet(_claim_path(root, version))
        # The row count is observed while writing, so no second pass over the data is needed.
        seen = Observation(f"rows_{uuid.uuid4().hex}")
        writer = df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        if max_records_per_file:
            writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(path)
        written = int(seen.get["rows"])
        _WRITTEN.setdefault(root.rstrip("/"), set()).add(version)
    previous = int(latest["row_count"]) if (latest is not None and mode == "append") else 0
    files, size = fs.content_size(spark, path)
    audit = Row(
        version=version,
        operation=operation or ("APPEND" if mode == "append" else "WRITE"),
        base_version=base,
        row_count=previous + written,
        written_at=_dt.datetime.now(),  # without a zone, Spark takes local time
        batch_ids=list(batch_ids or []),
        schema_json=schema.json(),
        partition_by=parts,
        files=files,
        bytes=size,
    )
    before = _audit_files(spark, root)
    known = audit_rows(spark, root)
    spark.createDataFrame([audit], HISTORY_SCHEMA).coalesce(1).write.mode("append").parquet(history_path(root))
    _remember(spark, root, before, known, audit)
    return version


def _claim_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/claims/{version}"


def _claimed_by(spark: SparkSession, root: str, version: int, batch_ids: Sequence[str]) -> bool:
    """Whether an unrecorded version folder was written for these very batches, and no others."""
    path = _claim_path(root, version)
    if not batch_ids or not fs.exists(spark, path):
        return False
    claims = spark.read.schema("batch_ids array<string>").parquet(path)
    return [list(r["batch_ids"]) for r in claims.limit(2).collect()] == [list(batch_ids)]


def _read_paths(
    spark: SparkSession, root: str, paths: list[str], schema: T.StructType, parts: Sequence[str]
) -> DataFrame:
    """Rows of the given version folders with the table schema; partition columns come from the
    folder names and keep their declared types."""
    read_schema = T.StructType(list(schema.fields) + [T.StructField(VERSION_COL, T.IntegerType())])
    df = spark.read.schema(read_schema).option("basePath", data_path(root)).parquet(*paths)
    return df.select(*[F.col(f"`{f.name}`") for f in schema.fields])


def read_folder(spark: SparkSession, root: str, info: Row) -> DataFrame:
    """The rows that one version stored itself, given its audit row: a snapshot, or what it appended."""
    return _read_paths(spark, root, [version_path(root, info["version"])], table_schema(info), info["partition_by"] or [])


def read_version(
    spark: SparkSession, root: str, version: int | None = None, timestamp=None
) -> DataFrame:
    """The table as of ``version`` or ``timestamp`` (the latest when both are None).

    Only the folders from the version's base snapshot up to it are listed and read."""
    if version is None and timestamp is not None:
        version = version_at(spark, root, timestamp)
    info = version_info(spark, root, version)
    if info is None:
        raise ValueError(f"{root} has no version {version if version is not None else '(empty table)'}")
    v, base = int(info["version"]), int(info["base_version"])
    parts = list(info["partition_by"] or [])
    recorded = [r for r in audit_rows(spark, root) if base <= int(r["version"]) <= v]
    versions = sorted(int(r["version"]) for r in recorded)
    present = existing_versions(spark, root)
    missing = [i for i in versions if i not in present]
    if missing:
        raise ValueError(f"version {v} of {root} needs expired data: version folder {missing[0]}")
    schema = table_schema(info)
    return _read_paths(spark, root, [version_path(root, i) for i in versions], schema, parts)


def read_appended(spark: SparkSession, root: str, after: int) -> DataFrame | None:
    """The rows appended since version ``after`` (-1 for all); None if there is no later version."""
    later = [r for r in audit_rows(spark, root) if r["version"] > after]
    if not later:
        return None
    paths = [version_path(root, r["version"]) for r in later]
    return _read_paths(spark, root, paths, table_schema(later[-1]), later[-1]["partition_by"] or [])


def stream_appender(root: str, writer_id: str, partition_by: Sequence[str] | None = None):
    """A ``foreachBatch`` function that appends each micro-batch as a version, exactly once.

    The batch id, qualified by ``writer_id`` (use the stream's checkpoint folder), is recorded in
    the audit row; a replayed batch is skipped, and a batch whose data was written but not yet
    recorded reuses its folder, so a file stream that follows this table never sees it twice."""

    def append(batch: DataFrame, batch_id: int) -> None:
        write_version(
            batch,
            root,
            mode="append",
            partition_by=partition_by,
            operation="STREAMING UPDATE",
            batch_ids=[f"{writer_id}#{batch_id}"],
            reuse_committed=True,
        )

    return append
