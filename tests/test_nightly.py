"""Drop-by-drop stored loads equal the one-pass replay of the archive."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paddock.operators.changes import KeyConflictError
from paddock.plans import nightly, presentation, reports
from paddock.plans.archive_sql import (
    CALCULATED_RACE_RESULTS_SQL,
    PROCESSED_CIRCUITS_SQL,
    PROCESSED_LAP_TIMES_SQL,
    PROCESSED_RESULTS_SQL,
    RACE_RESULTS_SQL,
)
from paddock.plans.lake import Lake
from tests.oracle import assert_same

LINEAGE = ("ingestion_date", "data_source")


def _business(df):
    return df.drop(*[c for c in (*LINEAGE, "created_date", "updated_date") if c in df.columns])


def test_ingest_results_equals_replay(spark, odd_dir):
    stored = _business(nightly.ingest_results(spark, odd_dir))
    assert_same(stored, odd_dir, PROCESSED_RESULTS_SQL)


def test_ingest_lap_times_equals_replay(spark, sf001):
    stored = _business(nightly.ingest_lap_times(spark, sf001))
    assert_same(stored, sf001, PROCESSED_LAP_TIMES_SQL)


def test_ingest_circuits_latest_drop(spark, odd_dir):
    stored = nightly.ingest_circuits(spark, odd_dir, data_source="archive")
    assert stored.where(F.col("data_source") != "archive").count() == 0
    assert_same(_business(stored), odd_dir, PROCESSED_CIRCUITS_SQL)


def test_race_results_drop_by_drop(spark, odd_dir):
    assert_same(_business(nightly.race_results(spark, odd_dir)), odd_dir, RACE_RESULTS_SQL)


def test_calculated_drop_by_drop(spark, odd_dir):
    got = nightly.calculated_race_results(spark, odd_dir).withColumn("updated", F.col("updated_date").isNotNull())
    assert_same(_business(got), odd_dir, CALCULATED_RACE_RESULTS_SQL)


def test_refreshed_standings_match_full_standings(spark, odd_dir):
    refreshed = nightly.refresh_driver_standings(spark, odd_dir)
    full = reports.run_driver_standings(spark, odd_dir)
    from collections import Counter

    # Every current group is present with the same values; extra rows can
    # only be groups that vanished from a refreshed season.
    got = Counter(tuple(r) for r in refreshed.collect())
    want = Counter(tuple(r) for r in full.collect())
    assert not (want - got)
    keys = list(presentation.DRIVER_STANDING_KEYS)
    assert refreshed.select(*keys).distinct().count() == refreshed.count()


def test_reconcile_counts_one_row(spark, odd_dir):
    assert_same(nightly.reconcile_counts(spark, odd_dir), odd_dir, nightly.RECONCILE_COUNTS_SQL)


def test_merge_rejects_conflicting_source(spark, scratch):
    from paddock.operators import changes, sinks

    wh = sinks.Warehouse(spark, scratch)
    src = spark.createDataFrame([(1, 1, "a"), (1, 1, "b")], "race_id long, driver_id long, v string")
    with pytest.raises(KeyConflictError):
        changes.merge_into(wh, "t", "x", src, ["race_id", "driver_id"], None)
    assert not wh.exists("t", "x")


def test_backfill_writes_every_table(spark, sf001):
    counts = {r["table_name"]: r["row_count"] for r in nightly.backfill_all_batches(spark, sf001).collect()}
    lake = Lake(spark, sf001)
    assert counts["results"] == lake.processed("results").count()
    assert counts["race_results"] == lake.race_results().count()
    assert len(counts) == 12


def test_reports_over_published_tables_equal_replay(spark, sf001):
    from collections import Counter

    wh = nightly.publish_all(spark, sf001)
    stored = Lake(spark, sf001, stored=wh)
    replayed = Lake(spark, sf001)
    for name in ("results", "lap_times", "drivers"):
        a = stored.processed(name).drop(*LINEAGE)
        b = replayed.processed(name).drop(*LINEAGE)
        assert Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))
    a = reports.dominant_drivers(stored.calculated_race_results())
    b = reports.dominant_drivers(replayed.calculated_race_results())
    assert Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))


def _files(root):
    import os

    out = {}
    for d, _, names in os.walk(root):
        for n in names:
            if n.endswith(".parquet"):
                p = os.path.join(d, n)
                out[os.path.relpath(p, root)] = os.path.getmtime(p)
    return out


def test_refresh_rewrites_only_touched_seasons(spark, odd_dir):
    from paddock.sources.drops import FeedArchive

    dates = FeedArchive(spark, odd_dir).drop_dates("results")
    wh, source, _ = nightly._replay_presentation(
        spark, odd_dir, until=dates[-2], tables=("race_results", "driver_standings")
    )
    path = wh.table(presentation.PRESENTATION, "driver_standings").path
    before = _files(path)
    inputs = nightly.archive_drop_inputs(source, dates[-1])
    rows = presentation.race_result_rows(
        inputs["results"], inputs["races"], inputs["circuits"], inputs["drivers"], inputs["constructors"]
    )
    presentation.store_race_results(wh, rows)
    touched = {
        f"race_year={r.race_year}"
        for r in wh.read(presentation.PRESENTATION, "race_results")
        .where(F.col("file_date") == dates[-1]).select("race_year").distinct().collect()
    }
    presentation.refresh_standings(wh, dates[-1], "driver")
    after = _files(path)
    untouched_before = {k: v for k, v in before.items() if k.split("/")[1] not in touched}
    untouched_after = {k: v for k, v in after.items() if k.split("/")[1] not in touched}
    assert touched and untouched_before and untouched_before == untouched_after


def test_empty_drop_changes_nothing(spark, scratch):
    from paddock.operators import changes, sinks

    wh = sinks.Warehouse(spark, scratch)
    rows = spark.createDataFrame([(1, 1, "a"), (2, 1, "b")], "k long, part long, v string")
    changes.merge_into(wh, "t", "x", rows, ["k"], "part")
    before = _files(wh.table("t", "x").path)
    changes.merge_into(wh, "t", "x", rows.limit(0), ["k"], "part")
    assert _files(wh.table("t", "x").path) == before
    assert wh.read("t", "x").count() == 2


class _FlakySource:
    """A drop source whose one feed fails until it is switched on (made up for the test)."""

    def __init__(self, inner, broken: str):
        self.inner, self.broken = inner, broken

    def drop(self, name, file_date):
        if name == self.broken:
            raise OSError(f"{name} drop not readable")
        return self.inner.drop(name, file_date)


def test_rerun_after_a_failed_feed_completes_the_drop(spark, sf001):
    from collections import Counter

    from paddock.plans import ingest
    from paddock.plans.ingest import Batch
    from paddock.sources.drops import FeedArchive

    source = FeedArchive(spark, sf001)
    first = source.drop_dates()[0]
    wh = nightly.open_warehouse(spark, "flaky")
    with pytest.raises(RuntimeError, match="lap_times"):
        ingest.ingest_batch(spark, _FlakySource(source, "lap_times"), wh, Batch(first))
    assert wh.exists("processed", "results") and not wh.exists("processed", "lap_times")
    ingest.ingest_batch(spark, source, wh, Batch(first))
    snapshot = {n: Counter(map(tuple, ingest.read_processed(wh, n).drop(*LINEAGE).collect())) for n in ("results", "lap_times")}
    counts = {r.feed: r.row_count for r in ingest.ingest_batch(spark, source, wh, Batch(first)).collect()}
    again = {n: Counter(map(tuple, ingest.read_processed(wh, n).drop(*LINEAGE).collect())) for n in ("results", "lap_times")}
    assert snapshot == again
    assert counts["lap_times"] == sum(snapshot["lap_times"].values())


class _TamperedSource:
    """Wraps a source and alters one feed's drop (made up for the test)."""

    def __init__(self, inner, name, change):
        self.inner, self.name, self.change = inner, name, change

    def drop(self, name, file_date):
        df = self.inner.drop(name, file_date)
        return self.change(df) if name == self.name else df


@pytest.mark.parametrize(
    "name,change",
    [
        ("pit_stops", lambda df: df.unionByName(df.limit(1).withColumn("milliseconds", F.col("milliseconds") + 1))),
        ("lap_times", lambda df: df.unionByName(df.limit(1).withColumn("position", F.col("position") + 1))),
        ("results", lambda df: df.unionByName(
            df.limit(1).withColumns({"resultId": F.lit(None).cast("bigint"), "driverId": F.lit(-1).cast("bigint")})
        )),
    ],
    ids=["pit_stop_conflict", "lap_conflict", "result_null_key"],
)
def test_bad_drop_fails_and_leaves_table_unchanged(spark, sf001, name, change):
    from collections import Counter

    from paddock.plans import ingest
    from paddock.plans.ingest import Batch
    from paddock.sources.drops import FeedArchive

    source = FeedArchive(spark, sf001)
    dates = source.drop_dates(name)
    wh = nightly.open_warehouse(spark, "tampered")
    ingest.ingest_feed(spark, source, wh, name, Batch(dates[0]))
    before = Counter(map(tuple, ingest.read_processed(wh, name).collect()))
    with pytest.raises(KeyConflictError):
        ingest.ingest_feed(spark, _TamperedSource(source, name, change), wh, name, Batch(dates[1]))
    assert Counter(map(tuple, ingest.read_processed(wh, name).collect())) == before


def test_backfilled_facts_are_shuffled_once(spark, sf001, monkeypatch):
    from paddock.operators import stored

    plans = {}
    write = stored.write_folder

    def watch(rows, path, by=(), **how):
        plans[path.split("/")[-2]] = (rows.hint("rebalance", *by) if by and not how else rows)._jdf.queryExecution().executedPlan().toString()
        write(rows, path, by, **how)

    monkeypatch.setattr(stored, "write_folder", watch)
    nightly.backfill(spark, sf001)
    assert [plans[name].count("Exchange ") for name in ("lap_times", "pit_stops", "qualifying")] == [1, 1, 1]
