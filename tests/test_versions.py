"""Driver history: every version reads back as its drop; audit, restore and purge."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paddock.operators import history as hist
from paddock.plans import versions
from paddock.sources.drops import FeedArchive


@pytest.fixture(scope="module")
def recorded(spark):
    import os

    root = os.environ["TEST_DATA_DIR"]
    return versions.build_driver_history(spark, f"{root}/odd"), f"{root}/odd"


def _same_multiset(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_every_version_reads_back_as_its_drop(spark, recorded):
    dh, raw = recorded
    source = FeedArchive(spark, raw)
    for v, d in enumerate(source.drop_dates("drivers")):
        _same_multiset(dh.as_of_version(v), versions.driver_snapshot(source, d))


def test_intervals_are_well_formed(recorded):
    dh, _ = recorded
    h = dh.history()
    assert h.where(F.col("to_version").isNotNull() & (F.col("to_version") <= F.col("from_version"))).count() == 0


def test_as_of_timestamp_picks_last_commit(spark, recorded):
    dh, raw = recorded
    dates = FeedArchive(spark, raw).drop_dates("drivers")
    at_commit = dt.datetime.fromisoformat(dates[1])
    _same_multiset(dh.as_of_timestamp(at_commit), dh.as_of_version(1))
    _same_multiset(dh.as_of_timestamp(at_commit + dt.timedelta(hours=5)), dh.as_of_version(1))
    with pytest.raises(hist.VersionError):
        dh.as_of_timestamp(dt.datetime.fromisoformat(dates[0]) - dt.timedelta(seconds=1))


def test_unknown_version_is_an_error(recorded):
    dh, _ = recorded
    with pytest.raises(hist.VersionError):
        dh.as_of_version(99)


def test_change_history_counts(recorded):
    dh, _ = recorded
    rows = hist.change_history(dh.history(), dh.versions()).collect()
    assert [r["version"] for r in rows] == [3, 2, 1, 0]
    assert rows[-1]["rows_removed"] == 0
    assert rows[-1]["rows_added"] == dh.as_of_version(0).count()


def test_restore_brings_back_deleted_drivers(spark):
    import os

    raw = f"{os.environ['TEST_DATA_DIR']}/odd"
    restored = versions.run_restore_deleted_drivers(spark, raw, 0)
    dh = versions.build_driver_history(spark, raw)
    current = dh.as_of_version(3).distinct()
    then = dh.as_of_version(0).distinct()
    gone = then.join(current.select("driver_id"), ["driver_id"], "left_anti")
    _same_multiset(restored, current.unionByName(gone))


def test_purge_requires_force_and_blocks_old_versions(spark):
    import os

    raw = f"{os.environ['TEST_DATA_DIR']}/odd"
    dh = versions.build_driver_history(spark, raw)
    now = dt.datetime(2030, 1, 1)
    with pytest.raises(ValueError):
        dh.purge(now, retain_hours=0)
    latest_before = sorted(dh.as_of_version(3).collect(), key=str)
    dh.purge(now, retain_hours=0, force=True)
    with pytest.raises(hist.VersionError):
        dh.as_of_version(1)
    assert sorted(dh.as_of_version(3).collect(), key=str) == latest_before
    assert dh.history().where(F.col("to_version").isNotNull()).count() == 0


def test_adopt_keeps_rows(spark, sf001):
    adopted = versions.run_adopt_parquet(spark, sf001)
    assert adopted.where(F.col("from_version") != 0).count() == 0
    assert adopted.where(F.col("to_version").isNotNull()).count() == 0
    assert adopted.count() == adopted.select("driver_id").distinct().count()


def test_copies_open_and_close_one_by_one(spark):
    from collections import Counter

    cols = ["k"]
    schema = "k string"
    h = spark.createDataFrame([], "k string, from_version int, to_version int, copies bigint")
    for v, rows in enumerate([["X", "X", "Y"], ["X", "Y", "Z"], ["X", "X", "X"]]):
        h = hist.record_version(h, spark.createDataFrame([(r,) for r in rows], schema), v, cols)
    got = Counter(tuple(r) for r in hist.expand_copies(h, chunk=2).collect())
    assert got == Counter({("X", 0, None): 1, ("X", 0, 1): 1, ("X", 2, None): 2, ("Y", 0, 2): 1, ("Z", 1, 2): 1})
    versions = spark.createDataFrame(
        [(v, dt.datetime(2025, 1, 1 + v), "WRITE", False) for v in range(3)], hist.VERSIONS_SCHEMA
    )
    at1 = Counter(r.k for r in hist.as_of_version(h, versions, 1, cols).collect())
    assert at1 == Counter({"X": 1, "Y": 1, "Z": 1})
    at2 = Counter(r.k for r in hist.as_of_version(h, versions, 2, cols).collect())
    assert at2 == Counter({"X": 3})


def test_times_are_utc_in_any_time_zone(spark, monkeypatch):
    import time

    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        noon = dt.datetime(2025, 3, 9, 12)
        log = hist.version_row(spark, 0, noon, "a").union(hist.version_row(spark, 1, noon + dt.timedelta(hours=2), "b"))
        assert [r.at for r in log.selectExpr("date_format(committed_at, 'HH:mm') at").collect()] == ["12:00", "14:00"]
        for ts in (dt.datetime(2025, 3, 9, 13), dt.datetime(2025, 3, 9, 13, tzinfo=dt.timezone.utc)):
            assert hist.version_at(log, ts) == 0
    finally:
        monkeypatch.undo()
        time.tzset()
