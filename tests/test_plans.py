"""Physical plans: no Python evaluation, pruned scans, pruned merge targets."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from paddock.operators import changes, sinks
from paddock.plans import  reports


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_standings_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(reports.run_driver_standings(spark, sf001))
    results_schema = [line for line in plan.splitlines() if "ReadSchema" in line and "resultId" in line]
    assert results_schema and all("fastestLapTime" not in line and "statusId" not in line for line in results_schema)


def test_merge_reads_only_touched_partitions(spark, scratch):
    wh = sinks.Warehouse(spark, scratch)
    rows = spark.range(0, 1000).select(F.col("id").alias("k"), (F.col("id") % 20).alias("part"))
    wh.replace("t", "x", rows, ["part"])
    touched = spark.createDataFrame([(3,)], "part long")
    plan = _plan(changes.read_touched(wh.read("t", "x"), touched, "part"))
    filters = [line for line in plan.splitlines() if line.startswith("PartitionFilters")]
    assert filters and "= 3" in filters[0]
