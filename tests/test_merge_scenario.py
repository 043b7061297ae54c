"""Three overlapping days merged into a driver table, then purged, deleted and
restored through the version history (all rows here are made up for the test)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paddock.operators import changes
from paddock.operators import history as hist

COLS = ["driver_id", "dob", "forename", "surname", "created_date", "updated_date"]
SCHEMA = "driver_id long, dob date, forename string, surname string, created_date date, updated_date date"


def _day(spark, ids, upper, day):
    rows = [(i, dt.date(1980, 1, i), f"First{i}", f"Last{i}") for i in ids]
    df = spark.createDataFrame(rows, "driver_id long, dob date, forename string, surname string")
    if upper:
        df = df.withColumns({"forename": F.upper("forename"), "surname": F.upper("surname")})
    return df.withColumns({"created_date": F.lit(day), "updated_date": F.lit(None).cast("date")})


def _merge(target, source, day):
    return changes.upsert_columns(
        target, source, ["driver_id"],
        update={"dob": F.col("dob"), "forename": F.col("forename"), "surname": F.col("surname"), "updated_date": F.lit(day)},
        insert={c: F.col(c) for c in COLS if c != "driver_id"},
    )


def test_three_day_merge_with_history(spark):
    days = [dt.date(2021, 3, 21), dt.date(2021, 3, 28), dt.date(2021, 4, 18)]
    target = spark.createDataFrame([], SCHEMA)
    history = hist.empty_history(spark, SCHEMA)
    versions = spark.createDataFrame([], hist.VERSIONS_SCHEMA)
    history = hist.record_version(history, target, 0, COLS)
    versions = versions.unionByName(hist.version_row(spark, 0, dt.datetime(2021, 3, 20), "CREATE"))
    inputs = [(range(1, 11), False), (range(6, 16), True), (list(range(1, 6)) + list(range(16, 21)), True)]
    counts = []
    for v, ((ids, upper), day) in enumerate(zip(inputs, days), start=1):
        # Materialize each day's state so the plans stay small in this test.
        target = spark.createDataFrame(_merge(target, _day(spark, ids, upper, day), day).collect(), SCHEMA)
        history = spark.createDataFrame(hist.record_version(history, target, v, COLS).collect(), history.schema)
        versions = versions.unionByName(hist.version_row(spark, v, dt.datetime.combine(day, dt.time()), "MERGE"))
        counts.append(target.count())
    assert counts == [10, 15, 20]
    rows = {r.driver_id: r for r in target.collect()}
    assert rows[1].forename == "FIRST1" and rows[1].updated_date == days[2]
    assert rows[8].updated_date == days[1] and rows[12].updated_date is None
    assert rows[20].created_date == days[2]

    with pytest.raises(ValueError):
        hist.purge_history(history, versions, dt.datetime(2021, 4, 19), retain_hours=0)
    purged_h, purged_v = hist.purge_history(history, versions, dt.datetime(2021, 4, 19), retain_hours=0, force=True)
    with pytest.raises(hist.VersionError):
        hist.as_of_version(purged_h, purged_v, 1, COLS)
    assert hist.as_of_version(purged_h, purged_v, 3, COLS).count() == 20

    deleted = changes.delete_where(target, F.col("driver_id") == 1)
    assert deleted.count() == 19
    history = spark.createDataFrame(hist.record_version(history, deleted, 4, COLS).collect(), history.schema)
    versions = versions.unionByName(hist.version_row(spark, 4, dt.datetime(2021, 4, 20), "DELETE"))
    assert hist.as_of_version(history, versions, 3, COLS).where("driver_id = 1").count() == 1
    restored = hist.restore_deleted(history, versions, 3, ["driver_id"], COLS)
    assert restored.count() == 20 and restored.where("driver_id = 1").count() == 1
