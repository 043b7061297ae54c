"""Upkeep of the stored tables as a whole: erasing people and folding files."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import sinks
from paddock.plans import nightly, presentation, versions
from paddock.plans.ingest import PROCESSED
from paddock.plans.presentation import PRESENTATION

log = logging.getLogger(__name__)

# Report name of each table that holds rows about drivers, and where it is stored.
DRIVER_TABLES = {
    "drivers": (PROCESSED, "drivers"),
    "results": (PROCESSED, "results"),
    "qualifying": (PROCESSED, "qualifying"),
    "pit_stops": (PROCESSED, "pit_stops"),
    "lap_times": (PROCESSED, "lap_times"),
    "race_results": (PRESENTATION, "race_results"),
    "calculated_race_results": (PRESENTATION, "calculated_race_results"),
    "driver_history": (versions.HISTORY, "drivers"),
}


def _rows(wh: sinks.Warehouse, name: str, place: tuple[str, str]) -> int:
    """A table's rows, counted without comparing its keys with the re-sent ones."""
    rows = wh.table(*place).first_rows()
    return (versions.history_rows(rows) if name == "driver_history" else rows).count()


def forget(wh: sinks.Warehouse, driver_ids: Sequence[int]) -> DataFrame:
    """Remove drivers from every stored table and every kept version; report each table's rows before and after.

    Rows are removed from the files themselves, also from those a newer row had
    replaced.  The tables are independent and change at the same time, each in
    one commit, so after a stop running again removes the rest.  Standings are
    then computed anew.  Files of earlier processes that no table reads any more
    are not deleted here; they are logged.
    """
    about = F.col("driver_id").isin(list(driver_ids))

    def erase(name: str, place: tuple[str, str]) -> tuple[str, int, int]:
        before = _rows(wh, name, place)
        wh.table(*place).erase(about)
        if left := wh.table(*place).leftovers():
            log.warning("%s: %d folders are no longer read but still on disk, such as %s", name, len(left), left[0])
        return name, before, _rows(wh, name, place)

    report = nightly.together(*[partial(erase, name, place) for name, place in DRIVER_TABLES.items()])
    standings = (PRESENTATION, "driver_standings")
    before = wh.read(*standings).count()
    wh.replace(*standings, presentation.driver_standings(wh.read(PRESENTATION, "race_results")), ["race_year"])
    report.append(("driver_standings", before, wh.read(*standings).count()))
    return wh.spark.createDataFrame(report, "table_name string, rows_before long, rows_after long")


def forget_drivers(spark: SparkSession, raw_dir: str, driver_ids: Sequence[int] = (1,)) -> DataFrame:
    """Publish every drop and record the drivers' history, then erase the given drivers."""
    wh = nightly.publish_all(spark, raw_dir)
    versions.build_driver_history(spark, raw_dir, wh)
    return forget(wh, driver_ids)


LOADED_NIGHTLY = {name: DRIVER_TABLES[name] for name in ("results", "qualifying", "pit_stops", "lap_times", "race_results")}


def compact(wh: sinks.Warehouse) -> DataFrame:
    """Fold the files of the tables that nightly loads add to, all at the same time; report rows and files of each."""

    def fold(name: str, place: tuple[str, str]) -> tuple[str, int, int, int]:
        before, after = wh.table(*place).compact()
        return name, _rows(wh, name, place), before, after

    report = nightly.together(*[partial(fold, name, place) for name, place in LOADED_NIGHTLY.items()])
    return wh.spark.createDataFrame(report, "table_name string, row_count long, files_before long, files_after long")


def compact_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish every drop one by one, then fold the stored tables' files."""
    return compact(nightly.publish_all(spark, raw_dir))
