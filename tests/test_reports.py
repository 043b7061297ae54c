"""Standings and dominance reports match their reference SQL."""

from __future__ import annotations

import pytest

from paddock.plans import reports
from tests.oracle import assert_same

CASES = [
    (reports.run_driver_standings, reports.DRIVER_STANDINGS_SQL),
    (reports.run_constructor_standings, reports.CONSTRUCTOR_STANDINGS_SQL),
    (reports.run_dominant_drivers, reports.DOMINANT_DRIVERS_SQL),
    (reports.run_dominant_drivers_in_era, reports.DOMINANT_DRIVERS_IN_ERA_SQL),
    (reports.run_dominant_teams, reports.DOMINANT_TEAMS_SQL),
    (reports.run_dominant_teams_in_era, reports.DOMINANT_TEAMS_IN_ERA_SQL),
    (reports.run_ranked_drivers, reports.RANKED_DRIVERS_SQL),
    (reports.run_ranked_teams, reports.RANKED_TEAMS_SQL),
    (reports.run_ranked_driver_seasons, reports.RANKED_DRIVER_SEASONS_SQL),
    (reports.run_top_driver_trend, reports.TOP_DRIVER_TREND_SQL),
    (reports.run_top_team_trend, reports.TOP_TEAM_TREND_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


@pytest.mark.parametrize("job,sql", CASES[:3], ids=[c[0].__name__ for c in CASES[:3]])
def test_report_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)
