"""Stored tables: commits, the overlay of re-sent rows, empty tables and compaction."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from paddock.operators import changes, sinks, stored
from paddock.plans import ingest, nightly
from paddock.plans.ingest import Batch
from paddock.sources.drops import FeedArchive

ROWS = "k long, part long, v string"


def _merge(wh, rows):
    changes.merge_into(wh, "t", "x", wh.spark.createDataFrame(rows, ROWS), ["k"], "part")


def _rows(wh):
    return sorted(map(tuple, wh.read("t", "x").select("k", "part", "v").collect()))


def _partition_folders(table):
    return {d: os.stat(d).st_mtime_ns for d, _, _ in os.walk(table.path) if "/part=" in d or "/race_block=" in d}


def test_resent_rows_go_to_the_overlay(spark, scratch):
    wh = sinks.Warehouse(spark, scratch)
    table = wh.table("t", "x")
    _merge(wh, [(1, 1, "a"), (2, 1, "b"), (3, 2, "c")])
    before = _partition_folders(table)
    _merge(wh, [(1, 1, "A"), (4, 3, "d")])
    _merge(wh, [(1, 1, "AA"), (3, 2, "C"), (4, 3, "D")])
    assert _rows(wh) == [(1, 1, "AA"), (2, 1, "b"), (3, 2, "C"), (4, 3, "D")]
    assert sorted(r.k for r in table.overlay().collect()) == [1, 3, 4]
    assert before.items() <= _partition_folders(table).items()  # no stored partition was rewritten


def test_partitions_replaced_after_an_overlay(spark, scratch):
    wh = sinks.Warehouse(spark, scratch)
    _merge(wh, [(1, 1, "a"), (2, 1, "b"), (3, 2, "c"), (4, 3, "d")])
    _merge(wh, [(1, 1, "drop"), (3, 2, "C")])
    changes.rewrite_partitions(wh, "t", "x", lambda df: changes.delete_where(df, F.col("v") == "drop"), F.col("v") == "drop", "part")
    assert _rows(wh) == [(2, 1, "b"), (3, 2, "C"), (4, 3, "d")]


def test_deleting_every_row_keeps_the_table(spark, scratch):
    wh = sinks.Warehouse(spark, scratch)
    _merge(wh, [(1, 1, "a"), (2, 2, "b")])
    changes.rewrite_partitions(wh, "t", "x", lambda df: df.limit(0), F.col("k") > 0, "part")
    assert wh.read("t", "x").columns == ["k", "part", "v"] and _rows(wh) == []
    _merge(wh, [(5, 2, "e")])
    assert _rows(wh) == [(5, 2, "e")]


def test_stopped_load_leaves_partitions_whole(spark, scratch, monkeypatch):
    wh = sinks.Warehouse(spark, scratch)
    _merge(wh, [(1, 1, "a"), (2, 1, "b")])
    write = stored.write_folder

    def stop(df, path, by=()):
        write(df.limit(1), path, by)  # made up for the test: the job stops after some files
        raise RuntimeError("stopped")

    monkeypatch.setattr(stored, "write_folder", stop)
    with pytest.raises(RuntimeError):
        _merge(wh, [(1, 1, "A"), (3, 1, "c")])
    monkeypatch.undo()
    assert _rows(wh) == [(1, 1, "a"), (2, 1, "b")]
    _merge(wh, [(1, 1, "A"), (3, 1, "c")])
    assert _rows(wh) == [(1, 1, "A"), (2, 1, "b"), (3, 1, "c")]


def test_compaction_changes_no_row(spark, scratch):
    wh = sinks.Warehouse(spark, scratch)
    for k in range(4):
        _merge(wh, [(k, 1, "a"), (k + 1, 1, f"v{k}")])
    rows = _rows(wh)
    before, after = wh.table("t", "x").compact()
    assert after < before and _rows(wh) == rows and wh.table("t", "x").overlay() is None
    assert wh.table("t", "x").compact() == (after, after)
    _merge(wh, [(0, 1, "later")])
    assert _rows(wh) == [(0, 1, "later"), *rows[1:]]


class _EmptyFeed:
    """An archive in which one feed has no rows yet (made up for the test)."""

    def __init__(self, inner, name):
        self.inner, self.name = inner, name

    def drop(self, name, file_date):
        df = self.inner.drop(name, file_date)
        return df.limit(0) if name == self.name else df


def test_a_feed_without_rows_is_counted(spark, sf001):
    source = FeedArchive(spark, sf001)
    counts = ingest.ingest_batch(spark, _EmptyFeed(source, "pit_stops"), nightly.open_warehouse(spark, "empty-feed"), Batch(source.drop_dates()[0]))
    counts = {r.feed: r.row_count for r in counts.collect()}
    assert counts["pit_stops"] == 0 and len(counts) == 8 and counts["results"] > 0


def test_a_first_load_is_written_once_and_checked_before_it_counts(spark, scratch, monkeypatch):
    wh = sinks.Warehouse(spark, scratch)
    monkeypatch.setattr(sinks.Warehouse, "stage", None)  # a first load needs no copy of its rows

    def load(rows):
        changes.merge_into(wh, "t", "x", spark.createDataFrame(rows, "k long, v string"), ["k"], "part", F.floor(F.col("k") / 10))

    for rows in ([(1, "a"), (1, "b")], [(1, "a"), (None, "b")]):
        with pytest.raises(changes.KeyConflictError):
            load(rows)
        assert not wh.exists("t", "x") and not [n for n in os.listdir(wh.table("t", "x").path) if n.startswith("_load=")]
    load([(1, "a"), (1, "a"), (12, None)])
    assert sorted(map(tuple, wh.read("t", "x").select("k", "v", "part").collect())) == [(1, "a", 0), (12, None, 1)]
    assert wh.read("t", "x").columns == ["k", "v", "part"]


def test_counting_a_table_compares_no_keys(spark, scratch):
    wh = sinks.Warehouse(spark, scratch)
    for rows in ([(1, 1, "a"), (2, 1, "b")], [(1, 1, "A"), (3, 2, "c")]):
        changes.merge_into(wh, "processed", "lap_times", spark.createDataFrame(rows, ROWS), ["k"], "part")
    counts = nightly.table_counts(wh)
    assert wh.table("processed", "lap_times").overlay().count() == 1
    assert "Join" not in counts._jdf.queryExecution().toString()
    assert [r.row_count for r in counts.collect()] == [3] == [wh.read("processed", "lap_times").count()]


def test_a_merge_looks_up_keys_near_its_rows(spark, scratch):
    wh = sinks.Warehouse(spark, scratch)
    for day, rows in (("1", [(1, 1, "a"), (1, 2, "b"), (2, 1, "c")]), ("2", [(1, 2, "B"), (1, 3, "d"), (3, 1, "e")]), ("3", [(1, 2, "BB"), (1, 3, "D")])):
        changes.merge_into(
            wh, "t", "x", spark.createDataFrame(rows, "race long, lap int, v string"), ["race", "lap"], "part",
            F.floor(F.col("race") / 10), near="race", stamp={"day": F.lit(day)},
        )
    rows = sorted(map(tuple, wh.read("t", "x").select("race", "lap", "v", "day").collect()))
    assert rows == [(1, 1, "a", "1"), (1, 2, "BB", "3"), (1, 3, "D", "3"), (2, 1, "c", "1"), (3, 1, "e", "2")]


def test_many_partition_folders_are_listed_in_few_tasks(spark, scratch):
    wh = sinks.Warehouse(spark, scratch)
    _merge(wh, [(k, k, "a") for k in range(60)])
    spark.sparkContext.setJobGroup("listing", "read the table")
    try:
        rows = wh.read("t", "x")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    status = spark.sparkContext.statusTracker()
    jobs = [status.getJobInfo(j) for j in status.getJobIdsForGroup("listing")]
    tasks = [status.getStageInfo(s).numTasks for job in jobs for s in job.stageIds]
    assert tasks and sum(tasks) <= spark.sparkContext.defaultParallelism
    assert rows.count() == 60
