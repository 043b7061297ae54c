"""Catalog names of the stored tables, erasing drivers, and compaction after nightly loads."""

from __future__ import annotations

import threading
from collections import Counter

import pytest
from pyspark.sql import functions as F

from paddock.operators.stored import StoredTable
from paddock.plans import catalog, nightly, presentation, upkeep, versions
from paddock.plans.ingest import Batch
from paddock.sources import raw_tables
from paddock.sources.drops import FeedArchive


@pytest.fixture(scope="module")
def published(spark, sf001):
    wh = nightly.publish_all(spark, sf001)
    versions.build_driver_history(spark, sf001, wh)
    return wh


def test_catalog_names_follow_the_stored_tables(spark, sf001, published):
    counts = {(r.table_schema, r.table_name): r.row_count for r in catalog.register_all(published).collect()}
    assert len(counts) == 13
    for layer, table in catalog.COLUMNS:
        rows = published.read(layer, table).select(*catalog.COLUMNS[layer, table])
        assert Counter(map(str, spark.table(f"{layer}.{table}").collect())) == Counter(map(str, rows.collect()))
        assert counts[layer, table] == rows.count()
    source = FeedArchive(spark, sf001)
    nightly.publish_drop(spark, source, published, Batch(source.drop_dates()[-1]))
    assert {(r.table_schema, r.table_name): r.row_count for r in catalog.register_all(published).collect()} == counts


def test_an_empty_table_has_a_catalog_name(spark, published):
    wh = nightly.open_warehouse(spark, "no-stops")
    wh.replace("processed", "pit_stops", published.read("processed", "pit_stops").limit(0), ["race_block"])
    assert spark.table(catalog.register(wh, "processed", "pit_stops")).count() == 0


def test_foreign_tables_are_never_replaced(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS foreign_feeds")
    spark.range(5).write.mode("overwrite").saveAsTable("foreign_feeds.circuits")
    with pytest.raises(ValueError, match="not registered"):
        raw_tables.external_table(spark, "foreign_feeds.circuits", "id long", "/nowhere", "parquet", {})
    assert spark.table("foreign_feeds.circuits").count() == 5


def _meet(monkeypatch, method, parties):
    """Let every call of a stored table's method wait until ``parties`` of them are under way."""
    inner, all_there = getattr(StoredTable, method), threading.Barrier(parties)

    def waiting(table, *args):
        all_there.wait(timeout=60)
        return inner(table, *args)

    monkeypatch.setattr(StoredTable, method, waiting)


def _small_tables(spark, places):
    wh = nightly.open_warehouse(spark, "small-tables")
    rows = spark.createDataFrame([(1, 7, "a"), (2, 7, "b")], "driver_id long, part long, v string")
    for place in places:
        wh.replace(*place, rows, ["part"])
    return wh


def test_tables_are_folded_at_the_same_time(spark, monkeypatch):
    wh = _small_tables(spark, upkeep.LOADED_NIGHTLY.values())
    _meet(monkeypatch, "compact", len(upkeep.LOADED_NIGHTLY))
    assert [(r.table_name, r.row_count) for r in upkeep.compact(wh).collect()] == [(name, 2) for name in upkeep.LOADED_NIGHTLY]


def test_drivers_are_erased_from_all_tables_at_the_same_time(spark, monkeypatch):
    wh = _small_tables(spark, upkeep.DRIVER_TABLES.values())
    _meet(monkeypatch, "erase", len(upkeep.DRIVER_TABLES))
    monkeypatch.setattr(versions, "history_rows", lambda rows: rows)
    monkeypatch.setattr(presentation, "driver_standings", lambda rows: rows.select(F.lit(2020).alias("race_year"), "driver_id"))
    wh.replace("presentation", "driver_standings", spark.createDataFrame([(2020, 1), (2020, 2)], "race_year int, driver_id long"), ["race_year"])
    report = {r.table_name: (r.rows_before, r.rows_after) for r in upkeep.forget(wh, [1]).collect()}
    assert len(report) == 9 and set(report.values()) == {(2, 1)}


def test_compaction_after_nightly_loads(spark, published):
    before = {n: Counter(map(str, published.read(*p).collect())) for n, p in upkeep.LOADED_NIGHTLY.items()}
    report = {r.table_name: r for r in upkeep.compact(published).collect()}
    for name, place in upkeep.LOADED_NIGHTLY.items():
        assert Counter(map(str, published.read(*place).collect())) == before[name]
        assert report[name].row_count == before[name].total() and report[name].files_after <= report[name].files_before
    assert all(r.files_before == r.files_after for r in upkeep.compact(published).collect())


def test_forgotten_drivers_are_in_no_stored_file(spark, published, monkeypatch):
    history = upkeep.DRIVER_TABLES["race_results"]
    erase, stopped = upkeep.sinks.StoredTable.erase, []

    def stop(table, predicate):
        if table.path.endswith("/".join(history)) and not stopped:
            stopped.append(table)  # made up for the test: the job stops half way
            raise RuntimeError("stopped")
        erase(table, predicate)

    others = {n: Counter(map(str, published.read(*p).where("driver_id not in (1, 2)").collect())) for n, p in upkeep.DRIVER_TABLES.items()}
    monkeypatch.setattr(upkeep.sinks.StoredTable, "erase", stop)
    with pytest.raises(RuntimeError):
        upkeep.forget(published, [1, 2])
    report = {r.table_name: (r.rows_before, r.rows_after) for r in upkeep.forget(published, [1, 2, -5]).collect()}
    assert len(report) == 9 and report["race_results"][0] > report["race_results"][1]
    for name, place in upkeep.DRIVER_TABLES.items():
        table = published.table(*place)
        assert Counter(map(str, table.read().collect())) == others[name]
        files = spark.read.option("recursiveFileLookup", "true").parquet(*[f"{table.path}/{f}" for f in table.state().folders()])
        assert files.where(F.col("driver_id").isin(1, 2)).count() == 0
        assert not table.leftovers()
    standings = published.read("presentation", "driver_standings").select("race_year", "driver_name", "driver_nationality", "total_points", "wins", "rank")
    fresh = presentation.driver_standings(published.read("presentation", "race_results"))
    assert Counter(map(str, standings.collect())) == Counter(map(str, fresh.collect()))
    assert all(r.rows_before == r.rows_after for r in upkeep.forget(published, [1, 2]).collect())
