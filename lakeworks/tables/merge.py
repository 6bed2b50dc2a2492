"""Merges of changes that a stream has gathered into a versioned table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators import changes
from lakeworks.tables import versioned as vt


def apply_changes(
    spark: SparkSession, root: str, gathered: str, keys: Sequence[str], order: Sequence[str], when_matched: Column | None = None
) -> int:
    """Upsert what the versioned table ``gathered`` took in since the last merge; return the version of ``root``.

    Of several changes of a key the latest by ``order`` wins. However many batches brought the changes, the table is read
    and written once. The new version records how far it has read, so a repeated merge changes nothing."""
    current = vt.version_info(spark, root)
    if current is None:
        raise ValueError(f"{root} is empty")
    mark = f"{gathered}#"
    merged = [int(b[len(mark) :]) for r in vt.audit_rows(spark, root) for b in r["batch_ids"] or [] if b.startswith(mark)]
    new = vt.read_appended(spark, gathered, max(merged, default=-1))
    if new is None:
        return int(current["version"])
    latest = changes.latest_per_key(new, keys, [F.col(f"`{o}`") for o in order])
    table = changes.upsert(vt.read_version(spark, root), latest, keys, when_matched=when_matched)
    return vt.write_version(table, root, operation="MERGE", batch_ids=[f"{mark}{vt.version_info(spark, gathered)['version']}"])
