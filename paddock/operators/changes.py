"""Row-level changes on tables without a MERGE statement.

Parquet tables have no MERGE, UPDATE or DELETE, so each change is a pure
function from the old table to the new one, written back partition-wise by
``merge_into`` / ``rewrite_partitions``.  As with a MERGE, a source holding
two different rows for one key, or a NULL key, is an error raised before
anything is written.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions.scalar import any_null
from paddock.operators import sinks


class KeyConflictError(ValueError):
    """The source of a merge has NULL keys or several rows for one key."""


def one_row_per_key(source: DataFrame, keys: Sequence[str], within: Sequence[str] = ()) -> DataFrame:
    """Collapse exact copies and flag keys whose rows differ, in one aggregation.

    The result has one row per key plus ``_conflict`` (the key carried
    different rows) and ``_null_key``.  The aggregation combines map-side,
    so a key repeated across many tasks is reduced before the shuffle.
    Columns that follow from the key may be named in ``within``; a source
    already gathered by them is not shuffled again.
    """
    conflict_keys = keys
    keys = [*within, *(k for k in keys if k not in within)]
    rest = [c for c in source.columns if c not in keys]
    if not rest:
        return source.select(*keys).distinct().withColumns(
            {"_conflict": F.lit(False), "_null_key": any_null(conflict_keys)}
        )
    packed = F.struct(*[F.col(c) for c in rest])
    agg = source.groupBy(*keys).agg(F.min(packed).alias("_lo"), F.max(packed).alias("_hi"))
    return agg.select(
        *keys,
        *[F.col(f"_lo.{c}").alias(c) for c in rest],
        (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("_conflict"),
        any_null(conflict_keys).alias("_null_key"),
    ).select(*source.columns, "_conflict", "_null_key")


def stage_checked(wh: sinks.Warehouse, source: DataFrame, keys: Sequence[str], what: str,
                  allow_null: bool = False, stamp: Mapping[str, Column] | None = None) -> DataFrame:
    """Stage a merge source with one row per key; raise before any write on conflicts."""
    return checked(wh.stage(one_row_per_key(source, keys).withColumns(dict(stamp or {})), f"{what}-source"), keys, what, allow_null)


def checked(staged: DataFrame, keys: Sequence[str], what: str, allow_null: bool = False) -> DataFrame:
    """The rows of ``one_row_per_key`` without its flags; raise if they tell of conflicts."""
    bad = F.col("_conflict") | (F.lit(not allow_null) & F.col("_null_key"))
    row = staged.agg(
        F.count_if(F.col("_conflict")).alias("dup_keys"),
        F.count_if(F.col("_null_key")).alias("null_keys"),
        F.count_if(bad).alias("bad"),
    ).first()
    if row["bad"]:
        raise KeyConflictError(
            f"merge into {what}: {row['null_keys']} NULL key(s) and {row['dup_keys']} key(s) with "
            f"different rows on ({', '.join(keys)}); nothing was written"
        )
    return staged.drop("_conflict", "_null_key")


def upsert_all(
    target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Replace matched rows, insert new ones, keep the rest.

    With ``null_safe`` a NULL key value matches NULL (a NULL name is one group).
    """
    if null_safe:
        src = source.select(*[F.col(k).alias(f"_k_{k}") for k in keys])
        cond = [target[k].eqNullSafe(src[f"_k_{k}"]) for k in keys]
        kept = target.join(src, cond, "left_anti")
    else:
        kept = target.join(source.select(*keys), list(keys), "left_anti")
    return kept.unionByName(source.select(*target.columns))


def insert_missing(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert only source rows whose key is absent from the target."""
    new = source.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(new.select(*target.columns))


def upsert_columns(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update: Mapping[str, Column],
    insert: Mapping[str, Column],
) -> DataFrame:
    """Partial upsert.

    A matched target row takes the ``update`` expressions (over source columns,
    a NULL overwrites) and keeps its other columns; an unmatched source row is
    inserted with the ``insert`` expressions; columns not listed are NULL.
    Expressions refer to source columns by name.
    """
    t_cols = target.columns
    src = source.select(
        *[F.col(k) for k in keys],
        *[expr.alias(f"_u_{name}") for name, expr in update.items()],
        *[expr.alias(f"_i_{name}") for name, expr in insert.items()],
        F.lit(True).alias("_in_source"),
    )
    tgt = target.withColumn("_in_target", F.lit(True))
    joined = tgt.join(src, list(keys), "full_outer")
    matched = F.col("_in_target").isNotNull() & F.col("_in_source").isNotNull()
    only_source = F.col("_in_target").isNull()
    out = []
    for c in t_cols:
        if c in keys:
            out.append(F.col(c))
            continue
        old = F.col(c)
        upd = F.col(f"_u_{c}") if c in update else old
        ins = F.col(f"_i_{c}") if c in insert else F.lit(None)
        out.append(
            F.when(only_source, ins.cast(target.schema[c].dataType))
            .when(matched, upd.cast(target.schema[c].dataType))
            .otherwise(old)
            .alias(c)
        )
    return joined.select(*out)


def update_where(df: DataFrame, predicate: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Recompute columns where the predicate is true, from the old row's values."""
    hit = F.coalesce(predicate, F.lit(False))
    return df.withColumns(
        {c: F.when(hit, expr.cast(df.schema[c].dataType)).otherwise(F.col(c)) for c, expr in assignments.items()}
    )


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where the predicate is true; rows where it is NULL stay."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def merge_into(
    wh: sinks.Warehouse,
    layer: str,
    table: str,
    source: DataFrame,
    keys: Sequence[str],
    partition: str | None,
    partition_expr: Column | None = None,
    merge=None,
    create=None,
    null_safe: bool = False,
    prune_by: str = "values",
    whole_partitions: bool = False,
    near: str | None = None,
    stamp: Mapping[str, Column] | None = None,
) -> None:
    """Upsert ``source`` into a stored table.

    The source is reduced to one row per key (exact copies collapse; keys
    with different rows, or NULL keys, raise before anything is written) and
    staged once (lineage cut, computed once).  The first load creates the
    table, also without rows; it is the largest one, and is not staged but
    written once, by partition, and checked before it counts.

    In a partitioned table, rows with new keys are added to their partitions
    and rows that replace stored ones go to the table's overlay, so no stored
    partition is rewritten.  With ``whole_partitions`` the partitions that the
    source touches are merged and written anew instead, which suits sources
    that carry most rows of a partition.  An unpartitioned table is rewritten.

    ``partition_expr`` computes the partition value from the key columns.

    ``merge(target, source)`` defaults to replacing whole rows; it gets the
    stored rows that share a key with the source (with ``whole_partitions`` all
    rows of the touched partitions).  ``create(source)`` shapes the first load
    (default: the source as it is).

    ``prune_by="values"`` reads the target through a literal list of the
    touched partition values, which Spark prunes at planning time; the list
    has one entry per touched partition folder (metadata the driver lists
    anyway).  ``prune_by="join"`` keeps the touched values in Spark and
    semi-joins them instead, never bringing them to the driver, at the cost
    of scanning every partition of the target.

    ``near`` names a key column with few values in the source, such as the
    race of a lap.  Stored rows with other values are left out before the
    whole keys are compared, so that a large table is not shuffled for it.

    ``stamp`` adds columns that are the same in every row, such as the load's
    date, once the source is reduced: they need not be shuffled and compared.
    """
    wh = wh.session()
    stored = wh.table(layer, table)
    if partition and partition_expr is not None:
        source = source.withColumn(partition, partition_expr)
        if not stored.exists() and create is None:
            rows = one_row_per_key(source.repartition(partition), keys, [partition]).withColumns(dict(stamp or {}))
            stored.replace(rows, [partition], gathered=True, check=lambda written: checked(written, keys, table, null_safe))
            return
    staged = stage_checked(wh, source, keys, table, allow_null=null_safe, stamp=stamp)
    if not stored.exists():
        stored.replace(create(staged) if create else staged, [partition] if partition else [])
    elif not staged.isEmpty():
        by_key = partition and not whole_partitions
        target = stored.first_rows() if by_key and not merge else stored.read()
        if partition:
            target = read_touched(target, staged.select(partition).distinct(), partition, prune_by)
        if not by_key:
            merged = merge(target, staged) if merge else upsert_all(target, staged, keys, null_safe=null_safe)
            merged = merged.select(*target.columns)
            stored.replace_partitions(merged) if partition else stored.replace(merged)
        else:
            known = target if merge else target.select(*keys)
            if near:
                known = known.join(F.broadcast(staged.select(near).distinct()), near, "left_semi")
            known = wh.stage(known.join(staged.select(*keys), list(keys), "left_semi"), f"{table}-known")
            merged = merge(known, staged) if merge else staged
            stored.upsert(
                merged.join(known.select(*keys), list(keys), "left_anti"), merged.join(known.select(*keys), list(keys), "left_semi"), keys
            )
    wh.release_staged()


def read_touched(target: DataFrame, touched: DataFrame, partition: str, prune_by: str = "values") -> DataFrame:
    """The rows of ``target`` in the partitions listed by ``touched`` (see ``merge_into``)."""
    if prune_by == "join":
        return target.join(touched, [partition], "left_semi")
    if prune_by != "values":
        raise ValueError(f"prune_by must be 'values' or 'join', not {prune_by!r}")
    values = [row[0] for row in touched.collect()]
    return target.where(F.col(partition).isin(values))


def rewrite_partitions(
    wh: sinks.Warehouse,
    layer: str,
    table: str,
    change,
    touched_predicate: Column,
    partition: str,
) -> None:
    """Apply ``change`` (DataFrame -> DataFrame) to the partitions holding rows
    that match ``touched_predicate``; other partitions are not rewritten.
    Partitions the change leaves empty are removed.
    """
    wh = wh.session()
    stored = wh.table(layer, table)
    current = stored.read()
    touched = wh.stage(current.where(F.coalesce(touched_predicate, F.lit(False))).select(partition).distinct(), f"{table}-touched")
    before = read_touched(current, touched, partition, "values")
    after = wh.stage(change(before), f"{table}-rewrite")
    emptied = touched.join(after.select(partition).distinct(), [partition], "left_anti")
    # One value per partition folder.
    stored.replace_partitions(after, [row[0] for row in emptied.collect()])
    wh.release_staged()
