"""Views of every scope and parameterized SQL over them."""

from __future__ import annotations

from paddock.plans import views
from paddock.plans.archive_sql import RACE_RESULTS_SQL
from tests.oracle import assert_same


def test_publish_views_and_query(spark, odd_dir):
    names = views.publish_views(spark, odd_dir)
    assert "race_results" in names and "global_temp.driver_standings" in names
    assert spark.sql("SELECT count(*) FROM global_temp.driver_standings").first()[0] > 0
    assert spark.table("raw.latest_drivers").count() > 0
    assert spark.newSession().sql("SELECT count(*) FROM global_temp.constructor_standings").first()[0] > 0


def test_season_race_results_parameters(spark, odd_dir):
    got = views.season_race_results(spark, odd_dir, 2020)
    assert_same(
        got, odd_dir,
        f"SELECT * FROM ({RACE_RESULTS_SQL}) WHERE race_year = 2020",
        columns=["result_race_id", "race_year", "race_name", "driver_name", "team", "grid", "position", "points"],
    )
    team = got.first()["team"]
    one_team = views.season_race_results(spark, odd_dir, 2020, team)
    assert one_team.count() == got.where(got.team == team).count() > 0
