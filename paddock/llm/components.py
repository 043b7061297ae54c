"""Connected components of an undirected graph kept in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.session import run_folder


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links ``a, b``: the smallest node it can reach.

    Each round takes the smallest root among a node's neighbours, then follows
    that root's own root, so long chains shorten quickly.  Rounds are written
    to tables, which also cuts their lineage.
    """
    spark = links.sparkSession
    folder = run_folder(spark, "components")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "links")
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("root")), "0")
    turn = 0
    while True:
        turn += 1
        near = both.join(roots, F.col("b") == F.col("node")).groupBy(F.col("a").alias("_n")).agg(F.min("root").alias("_near"))
        moved = roots.join(near, F.col("node") == F.col("_n")).select("node", F.least("root", "_near").alias("_root"), F.col("root").alias("_old"))
        above = roots.select(F.col("node").alias("_m"), F.col("root").alias("_above"))
        after = stored(
            moved.join(above, F.col("_root") == F.col("_m"), "left").select("node", F.least("_root", "_above").alias("root"), "_old"), str(turn)
        )
        if not after.where("root != _old").limit(1).count():
            return after.select("node", "root")
        roots = after.select("node", "root")
