"""Lap-by-lap, form, title and feed-watch jobs on hand-written rows."""

from __future__ import annotations

import datetime as dt
import json
import os

from paddock.plans import form, racecraft

DAY = lambda d: dt.date(2001, 5, d)


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=str)


def test_passes_leave_out_pit_stops_and_count_each_time(spark):
    orders = {1: "abc", 2: "bac", 3: "abc", 4: "cab"}  # race order at the end of each lap
    laps = [(1, ord(d), lap, place + 1) for lap, order in orders.items() for place, d in enumerate(order)] + [(2, 7, 1, 1)]
    laps = spark.createDataFrame(laps, "race_id long, driver_id long, lap int, position int")
    stops = spark.createDataFrame([(1, ord("b"), 4)], "race_id long, driver_id long, lap int")
    got = _rows(racecraft.overtakes(laps, stops))
    # Lap 2: b passes a.  Lap 3: a passes b.  Lap 4: c passes a; b stops, so c does not pass b.
    assert got == [(1, 97, 1, 2), (1, 98, 1, 1), (1, 99, 1, 0), (2, 7, 0, 0)]


def test_elapsed_time_ends_with_a_missing_lap_or_time(spark):
    laps = [(1, 1, 1, 100), (1, 1, 2, 90), (1, 1, 3, 95), (1, 2, 1, 101), (1, 2, 3, 80), (1, 3, 1, 99), (1, 3, 2, None), (1, 3, 3, 1)]
    laps = spark.createDataFrame([(*r[:3], 1, r[3]) for r in laps], "race_id long, driver_id long, lap int, position int, milliseconds int")
    assert _rows(racecraft.race_trace(laps), "driver_id", "lap", "elapsed_ms", "gap_ms") == [
        (1, 1, 100, 1), (1, 2, 190, 0), (1, 3, 285, 0), (2, 1, 101, 2), (2, 3, None, None), (3, 1, 99, 0), (3, 2, None, None), (3, 3, None, None)
    ]


def test_each_check_of_results_against_timing(spark):
    laps = [(1, d, lap, 100 - lap) for d in range(1, 6) for lap in (1, 2)]
    laps = spark.createDataFrame(laps, "race_id long, driver_id long, lap int, milliseconds int")
    results = [
        (11, 1, 1, 2, 197, 2, "b"), (12, 1, 2, 3, 197, 2, "b"), (13, 1, 3, 2, 198, None, "b"), (14, 1, 4, 2, 197, 1, "b"),
        (15, 1, 6, 0, None, None, "b"), (16, 9, 1, 5, 1, 1, "b"), (10, 1, 1, 9, 9, 9, "a"),
    ]
    results = spark.createDataFrame(results, "result_id long, race_id long, driver_id long, laps int, milliseconds int, fastest_lap int, file_date string")
    got = _rows(racecraft.timing_reconciliation(results, laps), "driver_id", "result_id", "laps_timed", "laps_differ", "time_differs", "fastest_lap_wrong")
    assert got == [(2, 12, 2, True, False, False), (3, 13, 2, False, True, False), (4, 14, 2, False, False, True), (5, None, 2, True, False, False)]


def test_form_counts_earlier_dates_only(spark):
    races = spark.createDataFrame([(1, 1, DAY(1)), (2, 2, DAY(5)), (3, 1, DAY(5)), (4, 1, DAY(9))], "race_id long, circuit_id long, date date")
    results = [(k, k, 7, 1 if k == 2 else None, k) for k in (1, 2, 3, 4)] + [(9, 4, 7, 1, 50), (10, 99, 7, 1, 1)]
    results = spark.createDataFrame(results, "result_id long, race_id long, driver_id long, position int, position_order int")
    assert _rows(form.driver_form(results, races, n=2)) == [
        (1, 7, 0, 0, 0, None, None), (2, 7, 1, 0, 0, 1.0, 4), (3, 7, 1, 0, 1, 1.0, 4), (4, 7, 3, 1, 2, 2.5, 4)
    ]


def _season(year, points):
    """Races on successive days; ``points`` lists what drivers 1, 2, ... score in each."""
    return [(year, year * 10 + k, DAY(k + 1), d + 1, float(p)) for k, race in enumerate(points) for d, p in enumerate(race) if p is not None]


def test_titles_decided_early_late_and_never(spark):
    rows = (
        _season(2001, [(10, 0), (10, 0), (10, 0), (0, 10)])  # after race 3: 30 against 0 + 10; after race 2: 20 against 20
        + _season(2002, [(10, 6), (0, 10), (10, 6)])  # level on what is open until the last race
        + _season(2003, [(10, 6), (6, 10)])  # equal points
        + _season(2004, [(10, 0), (10, 0)])  # still running
        + _season(2005, [(10, None), (9, None), (0, 5)])  # the rival joins late
    )
    results = spark.createDataFrame(rows, "race_year int, result_race_id long, race_date date, driver_id long, points double")
    races = spark.createDataFrame([(2004, dt.date(2004, 9, 1), "2004-08-01"), (2001, DAY(1), "2004-08-01")], "race_year int, date date, file_date string")
    assert _rows(form.title_decided(results, races)) == [
        (2001, 1, 30.0, DAY(3), 1), (2002, 2, 22.0, DAY(3), 0), (2003, None, 16.0, None, None), (2005, 1, 19.0, DAY(2), 1)
    ]
