"""Row-level update, delete and merge on stored tables match reference SQL."""

from __future__ import annotations

import os

import pytest

from paddock.plans import maintenance
from tests.oracle import assert_same


def test_update_points(spark, odd_dir):
    assert_same(maintenance.update_points_where(spark, odd_dir), odd_dir, maintenance.UPDATE_POINTS_WHERE_SQL)


def test_delete_keeps_unplaced_and_removes_empty_partitions(spark, odd_dir):
    out = maintenance.delete_results_where(spark, odd_dir)
    assert_same(out, odd_dir, maintenance.DELETE_RESULTS_WHERE_SQL)


def test_delete_removes_emptied_partition_folder(spark, scratch):
    from pyspark.sql import functions as F

    from paddock.operators import changes, sinks, stored

    wh = sinks.Warehouse(spark, scratch)
    rows = spark.createDataFrame([(1, 1, 11), (2, 1, 3), (3, 2, 12)], "id long, part long, position int")
    wh.replace("t", "r", rows, ["part"])
    changes.rewrite_partitions(
        wh, "t", "r", lambda df: changes.delete_where(df, F.col("position") > 10), F.col("position") > 10, "part"
    )
    assert sorted(r.id for r in wh.read("t", "r").collect()) == [2]
    kept = {d for _, folders, _ in os.walk(wh.table("t", "r").path) for d in folders if d.startswith("part=")}
    assert kept == {"part=1"}


def test_delete_in_a_later_process_leaves_no_rows(spark, scratch):
    from pyspark.sql import functions as F

    from paddock.operators import changes, sinks, stored

    wh = sinks.Warehouse(spark, scratch)
    rows = spark.createDataFrame([(1, 1, 11), (2, 1, 3), (3, 2, 12)], "id long, part long, position int")
    wh.replace("t", "r", rows, ["part"])
    stored._WRITTEN_HERE.clear()  # as in a process that did not create the table
    beyond = F.col("position") > 10
    changes.rewrite_partitions(wh, "t", "r", lambda df: changes.delete_where(df, beyond), beyond, "part")
    assert [r.id for r in wh.read("t", "r").collect()] == [2]


def test_empty_first_drop_does_not_spoil_the_table(spark, scratch):
    from paddock.operators import changes, sinks

    wh = sinks.Warehouse(spark, scratch)
    rows = spark.createDataFrame([(1, 1, "a")], "id long, part long, v string")
    for drop in (rows.limit(0), rows, rows.limit(0)):
        changes.merge_into(wh, "t", "r", drop, ["id"], "part")
    assert [r.v for r in wh.read("t", "r").collect()] == ["a"]


def test_stopped_rewrite_loses_nothing(spark, scratch, monkeypatch):
    from paddock.operators import changes, sinks, stored

    wh = sinks.Warehouse(spark, scratch)
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id long, v string")
    changes.merge_into(wh, "t", "r", rows, ["id"], None)
    write = stored.write_folder

    def stop(df, path, by=()):
        write(df.limit(1), path, by)  # made up for the test: some files are written, the commit is not
        raise RuntimeError("stopped")

    more = spark.createDataFrame([(3, "new"), (4, "d")], "id long, v string")
    monkeypatch.setattr(stored, "write_folder", stop)
    with pytest.raises(RuntimeError):
        changes.merge_into(wh, "t", "r", more, ["id"], None)
    monkeypatch.undo()
    assert sorted(r.v for r in wh.read("t", "r").collect()) == ["a", "b", "c"]
    changes.merge_into(wh, "t", "r", more, ["id"], None)
    assert sorted(r.v for r in sinks.Warehouse(spark, scratch).read("t", "r").collect()) == ["a", "b", "d", "new"]


def test_first_published_results(spark, odd_dir):
    assert_same(maintenance.first_published_results(spark, odd_dir), odd_dir, maintenance.FIRST_PUBLISHED_RESULTS_SQL)


def test_drivers_merge(spark, odd_dir):
    assert_same(maintenance.drivers_merge(spark, odd_dir), odd_dir, maintenance.DRIVERS_MERGE_SQL)
