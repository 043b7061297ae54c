"""Filters, joins, aggregates and ranks over the processed tables match reference SQL."""

from __future__ import annotations

import pytest

from paddock.plans import explore
from tests.oracle import assert_same

CASES = [
    (explore.run_races_in_season, explore.RACES_IN_SEASON_SQL),
    (explore.run_drivers_born_since, explore.DRIVERS_BORN_SINCE_SQL),
    (explore.run_drivers_filter_or, explore.DRIVERS_FILTER_OR_SQL),
    (explore.run_driver_name_parts, explore.DRIVER_NAME_PARTS_SQL),
    (explore.run_youngest_drivers, explore.YOUNGEST_DRIVERS_SQL),
    (explore.run_driver_dob_summary, explore.DRIVER_DOB_SUMMARY_SQL),
    (explore.run_drivers_per_nationality, explore.DRIVERS_PER_NATIONALITY_SQL),
    (explore.run_nationalities_with_many_drivers, explore.NATIONALITIES_WITH_MANY_DRIVERS_SQL),
    (explore.run_drivers_rank_by_age, explore.DRIVERS_RANK_BY_AGE_SQL),
    (explore.run_circuit_races, explore.CIRCUIT_RACES_SQL),
    (explore.run_circuit_races_left, explore.CIRCUIT_RACES_LEFT_SQL),
    (explore.run_circuit_races_right, explore.CIRCUIT_RACES_RIGHT_SQL),
    (explore.run_circuit_races_full, explore.CIRCUIT_RACES_FULL_SQL),
    (explore.run_circuits_with_races, explore.CIRCUITS_WITH_RACES_SQL),
    (explore.run_circuits_without_races, explore.CIRCUITS_WITHOUT_RACES_SQL),
    (explore.run_season_summary, explore.SEASON_SUMMARY_SQL),
    (explore.run_driver_points_and_races, explore.DRIVER_POINTS_AND_RACES_SQL),
    (explore.run_driver_season_points_rank, explore.DRIVER_SEASON_POINTS_RANK_SQL),
    (explore.run_season_comparison, explore.SEASON_COMPARISON_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_nationalities_threshold_is_strict(spark, odd_dir):
    counts = explore.run_drivers_per_nationality(spark, odd_dir).collect()
    top = counts[0]["driver_count"]
    above = explore.run_nationalities_with_many_drivers(spark, odd_dir, min_count=top).count()
    assert above == 0
    assert explore.run_nationalities_with_many_drivers(spark, odd_dir, min_count=top - 1).count() >= 1


def test_empty_season_list_gives_no_rows(spark, odd_dir):
    assert explore.run_driver_season_points_rank(spark, odd_dir, years=[]).count() == 0


@pytest.mark.parametrize("how,expected", [
    ("inner", [("Both", 10.0, 30.0)]),
    ("left", [("Both", 10.0, 30.0), ("First", 5.0, None), (None, 1.0, None)]),
    ("right", [("Both", 10.0, 30.0), ("Second", None, 7.0), (None, None, 2.0)]),
    ("full", [("Both", 10.0, 30.0), ("First", 5.0, None), ("Second", None, 7.0), (None, 1.0, None), (None, None, 2.0)]),
    ("semi", [("Both", 10.0, None)]),
    ("anti", [("First", 5.0, None), (None, 1.0, None)]),
])
def test_season_comparison_join_types(spark, how, expected):
    rows = [
        (2018, "Both", 10.0), (2018, "First", 5.0), (2018, None, 1.0), (2019, "First", 9.0),
        (2020, "Both", 30.0), (2020, "Second", 7.0), (2020, None, 2.0),
    ]
    standings = spark.createDataFrame(
        [(year, name, "X", points, 0, 1) for year, name, points in rows],
        "race_year int, driver_name string, driver_nationality string, total_points double, wins long, rank int",
    )
    out = explore.season_comparison(standings, 2018, 2020, how)
    assert out.columns == [
        "driver_name", "a_nationality", "a_total_points", "a_wins", "a_rank",
        "b_nationality", "b_total_points", "b_wins", "b_rank",
    ]
    found = [(r.driver_name, r.a_total_points, r.b_total_points) for r in out.collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
