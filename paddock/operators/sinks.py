"""Writing tables: whole replaces, partition-wise overwrites and appends.

Stored tables are plain Parquet folders.  Two write paths destroy data if
used carelessly and are avoided here:

* a static overwrite of a path that the same plan reads deletes the input
  before reading it, so such writes go through a staged copy first;
* ``insertInto`` ignores a per-write dynamic-overwrite option, so partition
  overwrites are path writes with ``partitionOverwriteMode=dynamic``, which
  replace exactly the partitions present in the written rows.

Parquet has no atomic multi-file commit, so these operations assume a single
writer per path.  The tables of a ``Warehouse`` change by whole commits instead
(``paddock.operators.stored``).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from paddock.operators.stored import StoredTable, hadoop_path

# Spark's limit for the tasks that list the folders of one read.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def table_exists(spark: SparkSession, path: str) -> bool:
    """A stored table exists once a write has committed into its folder."""
    p, fs = hadoop_path(spark, path)
    if not fs.exists(p):
        return False
    return bool(fs.exists(hadoop_path(spark, f"{path}/_SUCCESS")[0]))


def write_path(df: DataFrame, path: str, mode: str = "errorifexists", fmt: str = "parquet") -> None:
    """Write files at ``path``; ``mode`` is overwrite, append, ignore or errorifexists."""
    df.write.mode(mode).format(fmt).save(path)


def write_partitioned_path(df: DataFrame, path: str, by: Sequence[str], mode: str = "errorifexists") -> None:
    """Write one folder per partition value."""
    df.write.mode(mode).partitionBy(*by).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df``; create the table on first use."""
    spark = df.sparkSession
    if not table_exists(spark, path):
        create_table(df, path, by)
        return
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .parquet(path)
    )


def create_table(df: DataFrame, path: str, by: Sequence[str] = ()) -> None:
    """Create (or fully replace) a table folder from rows not read from it."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if by:
        writer = writer.partitionBy(*by)
    writer.parquet(path)


def write_managed_table(df: DataFrame, name: str, mode: str = "overwrite", by: Sequence[str] = ()) -> None:
    """Create or replace a catalog-owned table."""
    writer = df.write.mode(mode).format("parquet")
    if by:
        writer = writer.partitionBy(*by)
    writer.saveAsTable(name)


def write_external_table(df: DataFrame, name: str, path: str, mode: str = "overwrite") -> None:
    """Write a table at a given location and register it; its files outlive DROP TABLE."""
    df.write.mode(mode).format("parquet").option("path", path).saveAsTable(name)


def create_table_as(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Store a query result as a new catalog table."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet AS {query}")
    return spark.table(name)


def insert_select(df: DataFrame, name: str) -> None:
    """Append rows to a declared catalog table by position."""
    df.write.insertInto(name, overwrite=False)


class Warehouse:
    """Stored tables under one root, as ``<root>/<layer>/<table>``.

    Also hands out staging folders: writing an intermediate result there and
    reading it back cuts its lineage, so a lost executor recomputes from the
    staged files rather than from the raw input, and a source that is read
    several times (validation, partition list, merge) is computed once.

    Every load adds a folder per partition to a table, and each read lists them
    all.  By default Spark starts one task per folder for that, which takes longer
    than a small load itself; unless the session sets its own limit, the folders
    are dealt to as many tasks as there are cores.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._staged: list[str] = []
        if spark.conf.get(LISTING_TASKS, None) is None:
            spark.conf.set(LISTING_TASKS, spark.sparkContext.defaultParallelism)

    def table(self, layer: str, table: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.root}/{layer}/{table}")

    def replace(self, layer: str, table: str, rows: DataFrame, by: Sequence[str] = ()) -> None:
        """Create a table, or replace it by ``rows``, which may be read from it."""
        self.table(layer, table).replace(rows, by)

    def session(self) -> "Warehouse":
        """The same tables with a staging list of its own, for one job or one thread."""
        return Warehouse(self.spark, self.root)

    def exists(self, layer: str, table: str) -> bool:
        return self.table(layer, table).exists()

    def read(self, layer: str, table: str) -> DataFrame:
        return self.table(layer, table).read()

    def stage(self, df: DataFrame, label: str) -> DataFrame:
        path = f"{self.root}/_staging/{label}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(path)
        self._staged.append(path)
        return self.spark.read.parquet(path)

    def release_staged(self, keep_last: int = 0) -> None:
        """Delete the staging folders this warehouse object wrote (and nothing else),
        except the ``keep_last`` most recent ones.

        Call once no DataFrame that reads them will be evaluated again.
        """
        while len(self._staged) > keep_last:
            p, fs = hadoop_path(self.spark, self._staged.pop(0))
            if fs.exists(p):
                fs.delete(p, True)
