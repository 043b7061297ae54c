"""Version history of the drivers table: record, read back, audit, restore, purge.

Each drivers drop is a full snapshot and becomes one version, committed at
its drop date (00:00 UTC).  The history and versions tables are stored in the
run's warehouse; readers check the versions table first, so a purged or
unknown version fails instead of returning partial rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import history as hist
from paddock.operators import sinks
from paddock.plans import nightly
from paddock.session import run_folder
from paddock.sources.drops import FeedArchive

HISTORY = "history"
DRIVER_COLUMNS = ["driver_id", "driver_ref", "number", "code", "forename", "surname", "dob", "nationality"]
DRIVER_SCHEMA = (
    "driver_id BIGINT, driver_ref STRING, number INT, code STRING, forename STRING, surname STRING, "
    "dob DATE, nationality STRING"
)


def drop_commit_time(file_date: str) -> dt.datetime:
    """A drop's version is committed at its date, midnight UTC."""
    return dt.datetime.fromisoformat(file_date).replace(tzinfo=dt.timezone.utc)


def driver_snapshot(source, file_date: str) -> DataFrame:
    """One drivers drop with the name split into its fields; copies are kept."""
    return source.drop("drivers", file_date).select(
        F.col("driverId").alias("driver_id"), F.col("driverRef").alias("driver_ref"), "number", "code",
        F.col("name.forename").alias("forename"), F.col("name.surname").alias("surname"), "dob", "nationality",
    )


class DriverHistory:
    """The stored history of the drivers table in one warehouse."""

    def __init__(self, wh: sinks.Warehouse):
        self.wh = wh
        self.spark = wh.spark

    def history(self) -> DataFrame:
        return self.wh.read(HISTORY, "drivers")

    def versions(self) -> DataFrame:
        return self.wh.read(HISTORY, "drivers_versions")

    def _save(self, history: DataFrame, versions: DataFrame) -> None:
        # Both may read both tables, so they are computed before either is replaced.
        # A version counts once the second table lists it; until then a rerun records it again.
        staged_h = self.wh.stage(history, "drivers-history")
        staged_v = self.wh.stage(versions, "drivers-versions")
        self.wh.replace(HISTORY, "drivers", staged_h)
        self.wh.replace(HISTORY, "drivers_versions", staged_v)
        self.wh.release_staged()

    def commit(self, snapshot: DataFrame, committed_at: dt.datetime, operation: str) -> int:
        """Record ``snapshot`` as the next version and return its number."""
        if self.wh.exists(HISTORY, "drivers"):
            history, versions = self.history(), self.versions()
            version = hist.latest_version(versions) + 1
        else:
            history = hist.empty_history(self.spark, DRIVER_SCHEMA)
            versions = self.spark.createDataFrame([], hist.VERSIONS_SCHEMA)
            version = 0
        new_history = hist.record_version(history, snapshot, version, DRIVER_COLUMNS)
        new_versions = versions.unionByName(hist.version_row(self.spark, version, committed_at, operation))
        self._save(new_history, new_versions)
        return version

    def as_of_version(self, version: int) -> DataFrame:
        return hist.as_of_version(self.history(), self.versions(), version, DRIVER_COLUMNS)

    def as_of_timestamp(self, ts: dt.datetime) -> DataFrame:
        return hist.as_of_timestamp(self.history(), self.versions(), ts, DRIVER_COLUMNS)

    def purge(self, now: dt.datetime, retain_hours: float = hist.MIN_RETAIN_HOURS, force: bool = False) -> None:
        history, versions = hist.purge_history(self.history(), self.versions(), now, retain_hours, force)
        self._save(history, versions)


def build_driver_history(spark: SparkSession, raw_dir: str, wh: sinks.Warehouse | None = None) -> DriverHistory:
    """Record every drivers drop, oldest first, as versions 0, 1, ..."""
    source = FeedArchive(spark, raw_dir)
    dh = DriverHistory(wh or sinks.Warehouse(spark, run_folder(spark, "driver-history")))
    for d in source.drop_dates("drivers"):
        dh.commit(driver_snapshot(source, d), drop_commit_time(d), f"WRITE drop {d}")
    return dh


def history_rows(df: DataFrame) -> DataFrame:
    """One row per continuous interval of one occurrence."""
    return hist.expand_copies(df.select(*DRIVER_COLUMNS, *hist.VALIDITY, hist.COPIES))


# Jobs over a feed archive ----------------------------------------------------


def run_driver_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    return history_rows(build_driver_history(spark, raw_dir).history())


def run_drivers_as_of_version(spark: SparkSession, raw_dir: str, version: int = 1) -> DataFrame:
    return build_driver_history(spark, raw_dir).as_of_version(version)


def run_drivers_as_of_timestamp(spark: SparkSession, raw_dir: str, ts: dt.datetime | None = None) -> DataFrame:
    """Drivers as they were at ``ts`` (default: now, the latest version)."""
    ts = ts or dt.datetime.now(dt.timezone.utc)
    return build_driver_history(spark, raw_dir).as_of_timestamp(ts)


def run_change_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    dh = build_driver_history(spark, raw_dir)
    return hist.change_history(dh.history(), dh.versions())


def run_restore_deleted_drivers(spark: SparkSession, raw_dir: str, version: int = 0) -> DataFrame:
    """Bring back drivers deleted since ``version``; the restore is recorded as a new version."""
    dh = build_driver_history(spark, raw_dir)
    restored = dh.wh.stage(
        hist.restore_deleted(dh.history(), dh.versions(), version, ["driver_id"], DRIVER_COLUMNS), "restored"
    )
    new_version = dh.commit(restored, dt.datetime.now(dt.timezone.utc), f"RESTORE version {version}")
    return dh.as_of_version(new_version)


def run_purge_history(spark: SparkSession, raw_dir: str, now: dt.datetime | None = None,
                      retain_hours: float = hist.MIN_RETAIN_HOURS, force: bool = False) -> DataFrame:
    """Erase superseded driver states older than the window; return the remaining history."""
    now = now or dt.datetime.now(dt.timezone.utc)
    dh = build_driver_history(spark, raw_dir)
    dh.purge(now, retain_hours, force)
    return history_rows(dh.history())


def run_adopt_parquet(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Start history for the stored processed drivers table, as version 0."""
    source = FeedArchive(spark, raw_dir)
    wh = nightly.open_warehouse(spark, "adopt")
    drivers = nightly.load_feed(spark, source, wh, "drivers")
    stored = ["driver_id", "driver_ref", "number", "code", "name", "dob", "nationality"]
    adopted = hist.adopt(drivers.select(*stored))
    wh.replace(HISTORY, "drivers", adopted)
    versions = hist.version_row(spark, 0, dt.datetime.now(dt.timezone.utc), "CONVERT")
    wh.replace(HISTORY, "drivers_versions", versions)
    return wh.read(HISTORY, "drivers").select(*stored, *hist.VALIDITY)
