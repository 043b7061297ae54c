"""A competition rank over a whole table (or within groups), without a one-task window.

``rank() OVER (ORDER BY v DESC)`` without ``PARTITION BY`` sorts every row in
a single task.  Here the rank of a value is one plus the number of rows with
a greater value, found from the distinct values and their counts: they are
range-partitioned by value, each partition adds up its counts locally, and
only one subtotal per partition is combined across partitions.  Inputs are
checkpointed first, so every step reads the same values (floating-point
averages recomputed in another order could differ in the last bit).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import checkpoint_root


def _reliable(df: DataFrame) -> DataFrame:
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{checkpoint_root(df.sparkSession)}/rdd")
    return df.checkpoint(eager=True)


def global_rank(df: DataFrame, value: str, rank_col: str, partitions: int | None = None,
                groups: Sequence[str] = ()) -> DataFrame:
    """``df`` plus ``rank_col``: the competition rank of ``value`` within ``groups``
    (the whole table when empty), highest first, NULLs last; ties share a rank."""
    groups = list(groups)
    base = _reliable(df)
    n_parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = F.col(value).desc_nulls_last()
    counts = base.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n"))
    ranged = counts.repartitionByRange(n_parts, *[F.col(g).asc_nulls_first() for g in groups], order)
    ranged = ranged.withColumn("_part", F.spark_partition_id())
    above_here = Window.partitionBy("_part", *groups).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = _reliable(ranged.withColumn("_above_local", F.coalesce(F.sum("_n").over(above_here), F.lit(0))))
    # One subtotal per (partition, group); a group spans at most all partitions.
    subtotals = local.groupBy("_part", *groups).agg(
        F.sum("_n").alias("_total"),
        F.max(F.struct(F.col(value).isNotNull().alias("_known"), F.col(value))).alias("_first"),
    )
    earlier = Window.partitionBy(*groups).orderBy(F.desc("_first")).rowsBetween(Window.unboundedPreceding, -1)
    keys = ["_part", *groups]
    offsets = subtotals.withColumn("_offset", F.coalesce(F.sum("_total").over(earlier), F.lit(0))).select(
        *[F.col(k).alias(f"_o{i}") for i, k in enumerate(keys)], "_offset"
    )
    joined = local.join(offsets, [F.col(k).eqNullSafe(F.col(f"_o{i}")) for i, k in enumerate(keys)])
    matched = [*groups, value]
    ranks = joined.select(
        *[F.col(c).alias(f"_r{i}") for i, c in enumerate(matched)],
        (F.col("_offset") + F.col("_above_local") + F.lit(1)).cast("int").alias(rank_col),
    )
    on = [F.col(c).eqNullSafe(F.col(f"_r{i}")) for i, c in enumerate(matched)]
    out = base.join(ranks, on, "left")
    return out.select(*[F.col(c) for c in base.columns], rank_col)
