"""Ingestion: raw drops into processed tables.

A drop is shaped by its feed spec (declared schema, snake_case names, derived
columns), stamped with lineage (``ingestion_date``, ``data_source``,
``file_date``) and then either replaces a dimension table or is upserted into
a fact table partition-wise.  Results are first reduced to one row per race
and driver within the drop (the lowest result id wins).

Two ways to reach the state after a series of drops give the same rows:

* ``ingest_batch`` per drop, in date order, against stored tables (the
  nightly path; it writes, and only the touched partitions are rewritten);
* ``processed_state`` over the whole archive in one pass (the backfill and
  reporting path; one aggregation per key, no intermediate tables).
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.scalar import audit_timestamp
from paddock.operators import changes, replay, sinks
from paddock.sources import feeds as fd

PROCESSED = "processed"


@dataclass(frozen=True)
class Batch:
    """Parameters of one load: the drop date, the source label and an optional clock."""

    file_date: str
    data_source: str = ""
    now: dt.datetime | None = field(default=None, compare=False)


def lineage(data_source: str, now=None, file_date: str | None = None) -> dict[str, Column]:
    """``ingestion_date``, ``data_source`` and, if given, ``file_date``."""
    cols = {
        "ingestion_date": audit_timestamp(now),
        "data_source": F.lit(data_source).cast("string"),
    }
    if file_date is not None:
        cols["file_date"] = F.lit(file_date)
    return cols


def stamp_lineage(df: DataFrame, data_source: str, now=None, file_date: str | None = None) -> DataFrame:
    """Add ``ingestion_date``, ``data_source`` and ``file_date`` (kept if present)."""
    return df.withColumns(lineage(data_source, now, file_date))


def shape_drop_rows(raw: DataFrame, spec: fd.Feed) -> DataFrame:
    """Processed business columns plus ``file_date``; rows may span several drops.

    Within each drop, exact copies count once and results keep one row per
    race and driver (the lowest result id).  Facts keep their per-drop keys
    otherwise untouched, so a conflict is still visible to the merge check.
    """
    shaped = raw.select(*[expr.alias(name) for name, expr in spec.columns], F.col("file_date"))
    if spec.name == "results":
        return replay.first_row_per_key(shaped, ["file_date", "race_id", "driver_id"], ["result_id"])
    if spec.kind == "fact":
        # The merge collapses copies and rejects conflicting keys in one pass.
        return shaped
    return shaped.dropDuplicates()


def processed_columns(spec: fd.Feed) -> list[str]:
    return [*spec.business_columns, *fd.LINEAGE_COLUMNS]


def ingest_feed(spark: SparkSession, source, wh: sinks.Warehouse, name: str, batch: Batch) -> None:
    """Load one drop of one feed into its stored processed table."""
    spec = fd.feed(name)
    rows = shape_drop_rows(source.drop(name, batch.file_date), spec)
    if spec.kind == "snapshot":
        rows = stamp_lineage(rows, batch.data_source, batch.now).select(*processed_columns(spec))
        wh.replace(PROCESSED, name, rows, [spec.partition] if spec.partition else [])
    else:
        changes.merge_into(
            wh, PROCESSED, name, rows.select(*spec.business_columns), spec.keys, spec.partition, spec.partition_expr(),
            near="race_id", stamp=lineage(batch.data_source, batch.now, batch.file_date),
        )


def read_processed(wh: sinks.Warehouse, name: str) -> DataFrame:
    """A stored processed table with its declared columns (partition helpers dropped)."""
    spec = fd.feed(name)
    return wh.read(PROCESSED, name).select(*processed_columns(spec))


def ingest_batch(spark: SparkSession, source, wh: sinks.Warehouse, batch: Batch, names=None,
                 parallel: int = 8) -> DataFrame:
    """Load all eight feeds of one drop; return the row count of each stored table.

    Feeds are independent, so their Spark jobs are submitted concurrently
    from ``parallel`` threads and share the cluster.  A failing feed does not
    stop the others; the error is raised once all have been tried.  Every
    load is idempotent, so rerunning the drop completes it.
    """
    names = list(names or fd.FEEDS)
    failures: dict[str, Exception] = {}

    def load(name: str) -> None:
        ingest_feed(spark, source, wh.session(), name, batch)

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = {name: pool.submit(load, name) for name in names}
    for name, fut in futures.items():
        exc = fut.exception()
        if exc is not None:
            failures[name] = exc
    if failures:
        detail = "; ".join(f"{n}: {e}" for n, e in failures.items())
        raise RuntimeError(f"drop {batch.file_date}: {len(failures)} feed(s) failed: {detail}")
    counts = None
    for name in names:
        one = wh.table(PROCESSED, name).first_rows().agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("feed"), "row_count"
        )
        counts = one if counts is None else counts.unionByName(one)
    return counts


def processed_state(source, name: str, data_source: str = "", now=None, until: str | None = None,
                    gathered: bool = False) -> DataFrame:
    """The processed table as loading every drop (up to ``until``) in date order leaves it.

    Dimensions: the latest drop's rows.  Facts: for each key the row of the
    latest drop that carried it.  Computed in one pass over the archive.

    ``gathered`` adds a fact's partition column and brings the rows of each
    partition value together, ready to be written by partition.
    """
    spec = fd.feed(name)
    raw = source.feed(name)
    if until is not None:
        raw = raw.where(F.col("file_date") <= F.lit(until))
    if spec.kind == "snapshot":
        shaped = raw.select(*[expr.alias(n) for n, expr in spec.columns], F.col("file_date"))
        rows = replay.latest_drop(shaped, list(spec.keys))
    else:
        per_drop = shape_fact_rows(raw, spec)
        if gathered:
            per_drop = per_drop.withColumn(spec.partition, spec.partition_expr()).repartition(spec.partition)
            rows = replay.last_row_per_key(per_drop, [spec.partition, *spec.keys], ["file_date"])
            return stamp_lineage(rows, data_source, now).select(*processed_columns(spec), spec.partition)
        rows = replay.last_row_per_key(per_drop, list(spec.keys), ["file_date"])
    return stamp_lineage(rows, data_source, now).select(*processed_columns(spec))


def shape_fact_rows(raw: DataFrame, spec: fd.Feed) -> DataFrame:
    """Fact rows of every drop, reduced as one drop's load reduces them.

    Exact copies within a drop share their key and drop date, so the
    per-key pick that follows removes them; only results need the per-drop
    race-and-driver reduction first.
    """
    shaped = raw.select(*[expr.alias(n) for n, expr in spec.columns], F.col("file_date"))
    if spec.name == "results":
        return replay.first_row_per_key(shaped, ["file_date", "race_id", "driver_id"], ["result_id"])
    return shaped


def dimension_rows_by_drop(source, name: str) -> DataFrame:
    """Every drop of a dimension, exact copies once, with ``file_date``."""
    spec = fd.feed(name)
    shaped = source.feed(name).select(*[expr.alias(n) for n, expr in spec.columns], F.col("file_date"))
    return shaped.dropDuplicates([*spec.keys, "file_date"])


def fact_rows_by_drop(source, name: str) -> DataFrame:
    """The rows each drop's load writes into a fact table, for every drop."""
    spec = fd.feed(name)
    rows = shape_fact_rows(source.feed(name), spec)
    if spec.name != "results":
        rows = replay.last_row_per_key(rows, [*spec.keys, "file_date"], ["file_date"])
    return rows
