"""Row-level changes as DataFrame operators: upserts, additive merges, conditional updates and
restores. Each returns the new table content; ``lakeworks.tables`` stores it as a version.

Keys compare with ``=``, so a null key never matches: such target rows stay as they are and such
source rows are inserted. Rows with a null key are kept out of the join shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.operators.relational import q, split_null_keys


def conform_to(df: DataFrame, like: DataFrame) -> DataFrame:
    """Select and cast ``df``'s columns by name into ``like``'s column order and types."""
    return df.select(*[q(f.name).cast(f.dataType).alias(f.name) for f in like.schema.fields])


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the greatest by ``order`` (then by all other columns, so ties resolve the
    same way on every run). Nulls order lowest. Planned as a partial plus final ``max`` aggregate,
    so a key with many rows is reduced on many tasks first."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    ordered = F.struct(
        *[o.alias(f"_o{i}") for i, o in enumerate(order)], *[q(c).alias(f"_c{i}") for i, c in enumerate(rest)]
    )
    picked = df.groupBy(*[q(k) for k in keys]).agg(F.max(ordered).alias("_w"))
    return picked.select(
        *[q(k) for k in keys], *[F.col("_w").getField(f"_c{i}").alias(c) for i, c in enumerate(rest)]
    ).select(*[q(c) for c in df.columns])


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    when_matched: Column | None = None,
) -> DataFrame:
    """Matched target rows take all source values (a source null overwrites); unmatched source rows
    are inserted; other target rows are unchanged. Duplicate target keys are all updated.

    The source must hold at most one row per key (see ``latest_per_key``). ``when_matched`` may
    restrict updates with a condition over columns ``t.<name>`` and ``s.<name>``; a matched row
    failing it keeps its target values. Applying the same source twice gives the same table.
    """
    keys = list(keys)
    source = conform_to(source, target)
    t_keyed, t_null = split_null_keys(target, keys)
    s_keyed, s_null = split_null_keys(source, keys)
    t, s = t_keyed.alias("t"), s_keyed.alias("s")
    cond = [F.col(f"t.`{k}`") == F.col(f"s.`{k}`") for k in keys]
    changed = F.col(f"s.`{keys[0]}`").isNotNull()
    if when_matched is not None:
        changed = changed & when_matched
    updated = t.join(s, cond, "left").select(
        *[F.when(changed, F.col(f"s.`{c}`")).otherwise(F.col(f"t.`{c}`")).alias(c) for c in target.columns]
    )
    inserted = s_keyed.join(t_keyed.select(*[q(k) for k in keys]), keys, "left_anti")
    cols = [q(c) for c in target.columns]
    return (
        updated.select(*cols)
        .unionByName(inserted.select(*cols))
        .unionByName(t_null.select(*cols))
        .unionByName(s_null.select(*cols))
    )


def merge_additive(target: DataFrame, source: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Add source measures to matched target rows and insert the other source rows.

    With unique non-null keys on both sides the result equals a recount over both inputs."""
    keys = list(keys)
    source = conform_to(source, target)
    t_keyed, t_null = split_null_keys(target, keys)
    s_keyed, s_null = split_null_keys(source, keys)
    t, s = t_keyed.alias("t"), s_keyed.alias("s")
    cond = [F.col(f"t.`{k}`") == F.col(f"s.`{k}`") for k in keys]
    matched, out = F.col(f"s.`{keys[0]}`").isNotNull(), []
    for c in target.columns:
        if c in measures:
            total = (F.col(f"t.`{c}`") + F.col(f"s.`{c}`")).cast(target.schema[c].dataType)
            out.append(F.when(matched, total).otherwise(F.col(f"t.`{c}`")).alias(c))
        else:
            out.append(F.col(f"t.`{c}`").alias(c))
    updated = t.join(s, cond, "left").select(*out)
    inserted = s_keyed.join(t_keyed.select(*[q(k) for k in keys]), keys, "left_anti")
    cols = [q(c) for c in target.columns]
    return (
        updated.select(*cols)
        .unionByName(inserted.select(*cols))
        .unionByName(t_null.select(*cols))
        .unionByName(s_null.select(*cols))
    )


def update_where(df: DataFrame, cond: Column | str, assignments: Mapping[str, Column | str]) -> DataFrame:
    """Conditional update in one projection: every assignment reads the row before the update.
    Rows where ``cond`` is false or null are unchanged."""
    c = F.expr(cond) if isinstance(cond, str) else cond
    exprs = {k: (F.expr(v) if isinstance(v, str) else v) for k, v in assignments.items()}
    unknown = set(exprs) - set(df.columns)
    if unknown:
        raise ValueError(f"cannot assign unknown columns {sorted(unknown)}")
    return df.select(
        *[
            (F.when(F.coalesce(c, F.lit(False)), exprs[n]).otherwise(q(n))).cast(df.schema[n].dataType).alias(n)
            if n in exprs
            else q(n)
            for n in df.columns
        ]
    )


def restore_matched(current: DataFrame, earlier: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll rows back: current rows whose key exists in ``earlier`` are replaced by all of
    ``earlier``'s rows of that key; rows added since are kept."""
    keys = list(keys)
    earlier = conform_to(earlier, current)
    added = current.join(earlier.select(*[q(k) for k in keys]), keys, "left_anti")
    restored = earlier.join(current.select(*[q(k) for k in keys]), keys, "left_semi")
    cols = [q(c) for c in current.columns]
    return added.select(*cols).unionByName(restored.select(*cols))
