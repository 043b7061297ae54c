"""Stored, drop-by-drop jobs: ingestion, publishing and backfills.

These jobs write.  Each run gets its own warehouse folder below the
cluster's checkpoint folder (``spark.checkpoint.dir``), so reruns never see
half-written state of another run, and staged intermediates survive the loss
of an executor.

* ``ingest_<feed>`` loads one feed drop by drop (dimensions: one drop);
* ``ingest_batch`` loads all eight feeds of one drop;
* ``publish_batch`` ingests one drop, then upserts race results and the
  scored table and refreshes both standings for the seasons it touched;
* ``backfill_all_batches`` rebuilds every table from the archive.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import sinks
from paddock.plans import archive_sql, ingest, presentation
from paddock.plans.ingest import PROCESSED, Batch
from paddock.plans.presentation import PRESENTATION
from paddock.session import run_folder
from paddock.sources import feeds as fd
from paddock.sources.drops import FeedArchive


def open_warehouse(spark: SparkSession, label: str) -> sinks.Warehouse:
    return sinks.Warehouse(spark, run_folder(spark, label))


def _dates_until(source, name: str | None, file_date: str | None) -> list[str]:
    dates = source.drop_dates(name)
    if file_date is not None:
        dates = [d for d in dates if d <= file_date]
    return dates


def load_feed(spark: SparkSession, source, wh: sinks.Warehouse, name: str,
              file_date: str | None = None, data_source: str = "", now=None) -> DataFrame:
    """Load a feed into its stored table and return the table.

    A dimension loads one drop (default the latest); a fact applies every
    drop up to and including ``file_date`` in date order.
    """
    spec = fd.feed(name)
    if spec.kind == "snapshot":
        d = file_date or source.latest_date(name)
        ingest.ingest_feed(spark, source, wh, name, Batch(d, data_source, now))
    else:
        for d in _dates_until(source, name, file_date):
            ingest.ingest_feed(spark, source, wh, name, Batch(d, data_source, now))
    return ingest.read_processed(wh, name)


def _load_job(name: str):
    def job(spark: SparkSession, raw_dir: str, file_date: str | None = None, data_source: str = "") -> DataFrame:
        source = FeedArchive(spark, raw_dir)
        wh = open_warehouse(spark, f"ingest-{name}")
        return load_feed(spark, source, wh, name, file_date, data_source)

    job.__name__ = f"ingest_{name}"
    job.__doc__ = f"Load the {name} feed from the archive at ``raw_dir`` into a fresh stored table."
    return job


ingest_circuits = _load_job("circuits")
ingest_races = _load_job("races")
ingest_constructors = _load_job("constructors")
ingest_drivers = _load_job("drivers")
ingest_results = _load_job("results")
ingest_pit_stops = _load_job("pit_stops")
ingest_lap_times = _load_job("lap_times")
ingest_qualifying = _load_job("qualifying")


def ingest_batch(spark: SparkSession, raw_dir: str, file_date: str | None = None, data_source: str = "") -> DataFrame:
    """Load all eight feeds of each drop up to ``file_date`` (default: every drop).

    Returns the row count of each stored table after the last drop.
    """
    source = FeedArchive(spark, raw_dir)
    wh = open_warehouse(spark, "ingest-batch")
    counts = None
    for d in _dates_until(source, None, file_date):
        counts = ingest.ingest_batch(spark, source, wh, Batch(d, data_source))
    return counts


# Presentation, drop by drop -------------------------------------------------


def stored_drop_inputs(wh: sinks.Warehouse, file_date: str) -> dict[str, DataFrame]:
    """The processed tables as a publish run for ``file_date`` reads them.

    Results are the rows that drop wrote (``file_date`` = the drop); the
    dimensions are the stored tables, which hold that drop's snapshot.
    """
    return {
        "results": ingest.read_processed(wh, "results").where(F.col("file_date") == F.lit(file_date)),
        **{name: ingest.read_processed(wh, name) for name in ("races", "circuits", "drivers", "constructors")},
    }


def archive_drop_inputs(source, file_date: str) -> dict[str, DataFrame]:
    """The same inputs taken straight from one drop of the archive."""
    out = {}
    for name in ("results", "races", "circuits", "drivers", "constructors"):
        spec = fd.feed(name)
        out[name] = ingest.shape_drop_rows(source.drop(name, file_date), spec)
    return out


def publish_presentation(wh: sinks.Warehouse, inputs: dict[str, DataFrame], file_date: str, now=None) -> None:
    """Upsert race results and scored results for one drop, then refresh standings.

    The two upserts are independent and run concurrently; both standings
    refreshes then read the updated race results, again concurrently.
    """
    rows = presentation.race_result_rows(
        inputs["results"], inputs["races"], inputs["circuits"], inputs["drivers"], inputs["constructors"], now
    )
    scored = presentation.calculated_rows(inputs["results"], inputs["races"], inputs["drivers"], inputs["constructors"])
    together(
        lambda: presentation.store_race_results(wh, rows),
        lambda: presentation.store_calculated(wh, scored, now),
    )
    together(
        lambda: presentation.refresh_standings(wh, file_date, "driver"),
        lambda: presentation.refresh_standings(wh, file_date, "constructor"),
    )


def together(*steps) -> list:
    """Run independent Spark steps from concurrent threads; return their results or re-raise the first failure."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
    return [fut.result() for fut in futures]


PUBLISHED_TABLES = (
    (PROCESSED, [*fd.FEEDS]),
    (PRESENTATION, ["race_results", "calculated_race_results", "driver_standings", "constructor_standings"]),
)


def table_counts(wh: sinks.Warehouse) -> DataFrame:
    """Row count of every stored table, one row per table."""
    out = None
    for layer, names in PUBLISHED_TABLES:
        for name in names:
            if not wh.exists(layer, name):
                continue
            one = wh.table(layer, name).first_rows().agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count"
            )
            out = one if out is None else out.unionByName(one)
    return out


def publish_drop(spark: SparkSession, source, wh: sinks.Warehouse, batch: Batch) -> None:
    ingest.ingest_batch(spark, source, wh, batch)
    publish_presentation(wh, stored_drop_inputs(wh, batch.file_date), batch.file_date, batch.now)


def publish_all(spark: SparkSession, raw_dir: str, file_date: str | None = None, data_source: str = "",
                wh: sinks.Warehouse | None = None) -> sinks.Warehouse:
    """Publish each drop up to ``file_date`` in order into a warehouse; return it."""
    source = FeedArchive(spark, raw_dir)
    wh = wh or open_warehouse(spark, "publish")
    for d in _dates_until(source, None, file_date):
        publish_drop(spark, source, wh, Batch(d, data_source))
    return wh


def publish_batch(spark: SparkSession, raw_dir: str, file_date: str | None = None, data_source: str = "") -> DataFrame:
    """Nightly entry point: publish each drop up to ``file_date`` in order, report table sizes."""
    return table_counts(publish_all(spark, raw_dir, file_date, data_source))


def backfill(spark: SparkSession, raw_dir: str, data_source: str = "") -> sinks.Warehouse:
    """Rebuild both layers from scratch in one pass per table; return the new warehouse.

    Replaying drops in date order leaves, for each key, the latest drop's
    row; the bulk replay computes that state directly and writes each table
    once.  The tables are independent and are written by concurrent Spark
    jobs; standings follow from the rebuilt race results.
    """
    from paddock.plans.lake import Lake

    lake = Lake(spark, raw_dir, data_source)
    wh = open_warehouse(spark, "backfill")

    def processed(name: str, spec: fd.Feed) -> None:
        if spec.kind == "fact":
            rows = ingest.processed_state(lake.source, name, data_source, gathered=True)
            wh.table(PROCESSED, name).replace(rows, [spec.partition], gathered=True)
            return
        rows = lake.processed(name)
        by = []
        if spec.partition:
            rows = rows.withColumn(spec.partition, spec.partition_expr())
            by = [spec.partition]
        wh.replace(PROCESSED, name, rows, by)

    def race_results_table() -> None:
        rr = lake.race_results().withColumn("race_block", fd.race_block(F.col("result_race_id")))
        wh.replace(PRESENTATION, "race_results", rr, ["race_block"])

    def scored_table() -> None:
        scored = lake.calculated_race_results().withColumn("race_block", fd.race_block(F.col("race_id")))
        wh.replace(PRESENTATION, "calculated_race_results", scored, ["race_block"])

    together(
        *[lambda name=name, spec=spec: processed(name, spec) for name, spec in fd.FEEDS.items()],
        race_results_table, scored_table,
    )
    stored_rr = presentation.read_table(wh, "race_results", presentation.RACE_RESULTS_COLUMNS)
    together(
        lambda: wh.replace(PRESENTATION, "driver_standings", presentation.driver_standings(stored_rr), ["race_year"]),
        lambda: wh.replace(PRESENTATION, "constructor_standings", presentation.constructor_standings(stored_rr), ["race_year"]),
    )
    return wh


def backfill_all_batches(spark: SparkSession, raw_dir: str, data_source: str = "") -> DataFrame:
    """Rebuild every table from the archive and report their sizes."""
    return table_counts(backfill(spark, raw_dir, data_source))


# Presentation jobs run drop by drop ------------------------------------------


def _replay_presentation(spark: SparkSession, raw_dir: str, until: str | None = None, now=None,
                         tables=("race_results",)) -> tuple[sinks.Warehouse, FeedArchive, list[str]]:
    source = FeedArchive(spark, raw_dir)
    wh = open_warehouse(spark, "presentation")
    dates = _dates_until(source, "results", until)
    for d in dates:
        inputs = archive_drop_inputs(source, d)
        if "race_results" in tables:
            rows = presentation.race_result_rows(
                inputs["results"], inputs["races"], inputs["circuits"], inputs["drivers"], inputs["constructors"], now
            )
            presentation.store_race_results(wh, rows)
        if "calculated_race_results" in tables:
            scored = presentation.calculated_rows(inputs["results"], inputs["races"], inputs["drivers"], inputs["constructors"])
            presentation.store_calculated(wh, scored, now)
        if "driver_standings" in tables:
            presentation.refresh_standings(wh, d, "driver")
        if "constructor_standings" in tables:
            presentation.refresh_standings(wh, d, "constructor")
    return wh, source, dates


def store_race_results(spark: SparkSession, raw_dir: str) -> sinks.Warehouse:
    """A warehouse with the race results of every drop."""
    return _replay_presentation(spark, raw_dir)[0]


def race_results(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Race results maintained drop by drop: each drop's results upserted on (race, driver)."""
    wh = store_race_results(spark, raw_dir)
    return presentation.read_table(wh, "race_results", presentation.RACE_RESULTS_COLUMNS)


def calculated_race_results(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The scored table maintained drop by drop with partial upserts."""
    wh, _, _ = _replay_presentation(spark, raw_dir, tables=("calculated_race_results",))
    return presentation.read_table(wh, "calculated_race_results", presentation.CALCULATED_COLUMNS)


def refresh_driver_standings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Driver standings refreshed per drop for the seasons it touched."""
    wh, _, _ = _replay_presentation(spark, raw_dir, tables=("race_results", "driver_standings"))
    return presentation.read_table(
        wh, "driver_standings", [*presentation.DRIVER_STANDING_KEYS, "total_points", "wins", "rank"]
    )


def refresh_constructor_standings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Team standings refreshed per drop for the seasons it touched."""
    wh, _, _ = _replay_presentation(spark, raw_dir, tables=("race_results", "constructor_standings"))
    return presentation.read_table(
        wh, "constructor_standings", [*presentation.CONSTRUCTOR_STANDING_KEYS, "total_points", "wins", "rank"]
    )


def reconcile_counts(spark: SparkSession, raw_dir: str, file_date: str | None = None) -> DataFrame:
    """A scored-results merge's source row count next to the target's after the merge."""
    source = FeedArchive(spark, raw_dir)
    d = file_date or source.latest_date("results")
    wh, _, _ = _replay_presentation(spark, raw_dir, until=d, tables=("calculated_race_results",))
    inputs = archive_drop_inputs(source, d)
    src = presentation.calculated_rows(inputs["results"], inputs["races"], inputs["drivers"], inputs["constructors"])
    tgt = wh.read(PRESENTATION, "calculated_race_results")
    sides = src.select(F.lit(1).alias("s"), F.lit(0).alias("t")).unionByName(
        tgt.select(F.lit(0).alias("s"), F.lit(1).alias("t"))
    )
    return sides.agg(
        F.lit(d).alias("file_date"),
        F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce(F.sum("t"), F.lit(0)).cast("bigint").alias("target_rows"),
    )


# Reference SQL (DuckDB) ------------------------------------------------------

RECONCILE_COUNTS_SQL = f"""
WITH d AS (SELECT max(file_date) AS file_date FROM results)
SELECT d.file_date,
       (SELECT count(*) FROM ({archive_sql.CALCULATED_ROWS_SQL}) s WHERE s.file_date = d.file_date) AS source_rows,
       (SELECT count(*) FROM ({archive_sql.CALCULATED_RACE_RESULTS_SQL})) AS target_rows
FROM d
"""
