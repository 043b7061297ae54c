"""Race documents, revised standings and corrected names, and strategy reports on hand-written races."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest

from paddock.plans import nightly, presentation, publishing, strategy
from paddock.plans.lake import Lake
from tests.oracle import assert_same

KEYS = presentation.DRIVER_STANDING_KEYS

EXACT = [
    (strategy.run_undercuts, strategy.UNDERCUTS_SQL),
    (strategy.run_neutralised_periods, strategy.NEUTRALISED_PERIODS_SQL),
    (publishing.run_standings_revisions, publishing.STANDINGS_REVISIONS_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[c[0].__name__ for c in EXACT])
def test_matches_reference(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_undercuts_need_an_answer_and_one_more_lap(spark):
    # Places at the end of laps 1 to 6, and the laps of stops.  Driver 3 stops on lap 2, right behind driver 2.
    places = {1: [1, 1, 1, 1, 1, 1], 2: [2, 2, 2, 3, 3, 3], 3: [3, 4, 3, 2, 2, 2], 4: [4, 3, 4, 4, 4, 4]}
    rows = [(race, d, lap + 1, p) for race in (1, 2, 3) for d, own in places.items() for lap, p in enumerate(own)]
    laps = spark.createDataFrame(rows, "race_id long, driver_id long, lap int, position int")
    stops = [(1, 3, 2), (1, 2, 3), (1, 2, 3), (1, 1, 6)]  # race 1: answered on lap 3, and the place is won
    stops += [(2, 3, 2), (2, 2, 3), (2, 3, 4)]  # race 2: the driver stops again before the orders are compared
    stops += [(3, 3, 2), (3, 2, 6)]  # race 3: the answer comes on the last lap
    stops = spark.createDataFrame(stops, "race_id long, driver_id long, lap int")
    assert [tuple(r) for r in strategy.undercuts(laps, stops).collect()] == [(1, 3, 2, 2, 3, True)]


def test_neutralised_laps_are_slow_for_most_of_the_field(spark):
    slow = {1: {3, 4, 7}, 2: {3, 4, 7}, 3: {4, 5}}  # lap 5: one driver's stop; lap 7: driver 3 is out
    rows = [(1, d, lap, 150 if lap in own else 100) for d, own in slow.items() for lap in range(1, 10) if not (d == 3 and lap > 6)]
    laps = spark.createDataFrame([*rows, (1, 3, 7, None)], "race_id long, driver_id long, lap int, milliseconds int")
    got = strategy.neutralised_periods(laps).orderBy("first_lap").collect()
    assert [tuple(r) for r in got] == [(1, 3, 4, 3, 250), (1, 7, 7, 2, 100)]


def test_race_documents_are_whole_json(spark, scratch):
    name = 'Großer "Preis"\n  '
    races = spark.createDataFrame([(1, name, dt.date(2001, 5, 6), 5), (2, "later", None, 6)], "race_id long, name string, date date, circuit_id long")
    circuits = spark.createDataFrame([(5, "Ring")], "circuit_id long, name string")
    drivers = spark.createDataFrame([(7, "A B"), (8, None)], "driver_id long, name string")
    teams = spark.createDataFrame([(3, "Team ")], "constructor_id long, name string")
    results = [(10, 1, 7, 3, 2, 4, 2, 6.0, "a"), (12, 1, 7, 3, 1, 4, None, 0.5, "b"), (11, 1, 8, 4, 1, 3, 1, 8.0, "a"), (13, 1, 9, 3, 5, 3, 3, 0.0, "a")]
    results = spark.createDataFrame(results, "result_id long, race_id long, driver_id long, constructor_id long, grid int, position_order int, position int, points float, file_date string")
    grid = spark.createDataFrame([(1, 7, 4), (1, 7, 2)], "race_id long, driver_id long, position int")
    stops = spark.createDataFrame([(1, 7, 2, 9), (1, 7, 1, 30)], "race_id long, driver_id long, stop int, lap int")
    documents = publishing.race_documents(races, circuits, drivers, teams, results, grid, stops)
    got = {r.race_id: r.asDict(recursive=True) for r in publishing.publish_documents(documents, f"{scratch}/races").collect()}
    assert (got[1]["name"], got[1]["date"], got[1]["circuit"]) == (name, dt.date(2001, 5, 6), "Ring")
    assert [tuple(e.values()) for e in got[1]["entries"]] == [
        (8, None, None, 1, 1, 8.0, None, []), (9, None, "Team ", 5, 3, 0.0, None, []), (7, "A B", "Team ", 1, None, 0.5, 2, [30, 9])
    ]
    assert (got[2]["circuit"], got[2]["entries"]) == (None, [])
    lines = [json.loads(r.value) for r in spark.read.text(f"{scratch}/races").collect()]
    assert {d["race_id"]: d["name"] for d in lines} == {1: name, 2: "later"}


def test_applying_revisions_leads_to_the_last_standings(spark, sf001):
    lake = Lake(spark, sf001)
    first = lake.source.drop_dates()[0]
    table = lambda rows: {tuple(r[k] for k in KEYS): (r.total_points, r.wins, r["rank"]) for r in presentation.driver_standings(rows).collect()}
    state = table(presentation.race_results_state(lake.race_result_rows.where(f"file_date <= '{first}'")))
    revisions = publishing.run_standings_revisions(spark, sf001).orderBy("file_date").collect()
    assert revisions
    for r in revisions:
        key = tuple(r[k] for k in KEYS)
        assert state.pop(key, (None, None, None)) == (r.old_points, r.old_wins, r.old_rank)
        if r.new_rank is not None:
            state[key] = (r.new_points, r.new_wins, r.new_rank)
    assert state == table(lake.race_results())


def test_corrected_details_reach_results_and_standings(spark, odd_dir):
    wh, details = nightly.backfill(spark, odd_dir), publishing.current_details(Lake(spark, odd_dir))
    before = {(r.result_race_id, r.driver_id): r for r in wh.read("presentation", "race_results").collect()}
    fixed = publishing.repair(wh, details)
    assert_same(fixed, odd_dir, publishing.CORRECTED_ROWS_SQL)
    changed = {(r.result_race_id, r.driver_id): r.asDict() for r in fixed.collect()}
    results = wh.read("presentation", "race_results")
    after = {(r.result_race_id, r.driver_id): r.asDict() for r in results.collect()}
    assert changed and after == {k: r.asDict() | changed.get(k, {}) for k, r in before.items()}
    for name, fresh in (("driver_standings", presentation.driver_standings), ("constructor_standings", presentation.constructor_standings)):
        want = fresh(results)
        assert Counter(map(str, wh.read("presentation", name).select(*want.columns).collect())) == Counter(map(str, want.collect()))
    assert publishing.repair(wh, details).collect() == []
