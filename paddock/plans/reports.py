"""Dominance reports over the scored table.

All reports read ``calculated_race_results`` (one row per top-ten finish,
scored ``11 - position``) and compute three measures per driver or team:
``total_races`` (scored finishes, not races entered), ``total_points`` and
``avg_points``.  All-time ranks are competition ranks over the aggregated
rows, computed by ``operators.ranking.global_rank`` without sorting every
row in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.ranking import global_rank
from paddock.plans.archive_sql import CALCULATED_RACE_RESULTS_SQL, RACE_RESULTS_SQL


def measures(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    return scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_races"),
        F.sum("calculated_points").alias("total_points"),
        F.avg("calculated_points").alias("avg_points"),
    )


def in_era(scored: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Seasons ``first_year`` to ``last_year`` inclusive."""
    return scored.where(F.col("race_year").between(first_year, last_year))


def dominant(scored: DataFrame, key: str, min_races: int) -> DataFrame:
    """Measures per driver or team with at least ``min_races`` scored finishes, best average first."""
    return (
        measures(scored, [key])
        .where(F.col("total_races") >= min_races)
        .orderBy(F.desc("avg_points"), F.asc_nulls_first(key))
    )


def dominant_drivers(scored: DataFrame, min_races: int = 50) -> DataFrame:
    return dominant(scored, "driver_name", min_races)


def dominant_drivers_in_era(scored: DataFrame, first_year: int = 2011, last_year: int = 2020, min_races: int = 50) -> DataFrame:
    return dominant(in_era(scored, first_year, last_year), "driver_name", min_races)


def dominant_teams(scored: DataFrame, min_races: int = 100) -> DataFrame:
    return dominant(scored, "team_name", min_races)


def dominant_teams_in_era(scored: DataFrame, first_year: int = 2011, last_year: int = 2020, min_races: int = 100) -> DataFrame:
    return dominant(in_era(scored, first_year, last_year), "team_name", min_races)


def ranked(scored: DataFrame, key: str, rank_name: str, min_races: int) -> DataFrame:
    """``dominant`` plus an all-time competition rank by average."""
    base = measures(scored, [key]).where(F.col("total_races") >= min_races)
    return global_rank(base, "avg_points", rank_name).select(
        key, "total_races", "total_points", "avg_points", rank_name
    ).orderBy(rank_name, F.asc_nulls_first(key))


def ranked_drivers(scored: DataFrame, min_races: int = 50) -> DataFrame:
    return ranked(scored, "driver_name", "driver_rank", min_races)


def ranked_teams(scored: DataFrame, min_races: int = 100) -> DataFrame:
    return ranked(scored, "team_name", "team_rank", min_races)


def ranked_driver_seasons(scored: DataFrame) -> DataFrame:
    """Measures per season and driver, ranked across all seasons together."""
    base = measures(scored, ["race_year", "driver_name"])
    return global_rank(base, "avg_points", "driver_rank").select(
        "race_year", "driver_name", "total_races", "total_points", "avg_points", "driver_rank"
    ).orderBy("race_year", F.desc("avg_points"))


def top_k_with_ties(ranked_rows: DataFrame, rank_col: str, k: int) -> DataFrame:
    """Rows with rank at most ``k``; ties at rank ``k`` are all kept."""
    return ranked_rows.where(F.col(rank_col) <= k)


def trend(scored: DataFrame, key: str, top: DataFrame) -> DataFrame:
    """Season-by-season measures of the chosen drivers or teams.

    Seasons are aggregated before the names are matched, so a name with very
    many rows is one row per season in the join.  A NULL name never matches.
    """
    seasons = measures(scored, ["race_year", key])
    chosen = seasons.join(top.select(key).where(F.col(key).isNotNull()), [key], "left_semi")
    return chosen.orderBy("race_year", F.desc("avg_points"), key)


def top_driver_trend(scored: DataFrame, k: int = 10, min_races: int = 50) -> DataFrame:
    top = top_k_with_ties(ranked_drivers(scored, min_races), "driver_rank", k)
    return trend(scored, "driver_name", top).select(
        "race_year", "driver_name", "total_races", "total_points", "avg_points"
    )


def top_team_trend(scored: DataFrame, k: int = 5, min_races: int = 100) -> DataFrame:
    top = top_k_with_ties(ranked_teams(scored, min_races), "team_rank", k)
    return trend(scored, "team_name", top).select(
        "race_year", "team_name", "total_races", "total_points", "avg_points"
    )


# Jobs over a feed archive ----------------------------------------------------


def _scored(spark, raw_dir: str) -> DataFrame:
    from paddock.plans.lake import Lake

    return Lake(spark, raw_dir).calculated_race_results()


def run_dominant_drivers(spark, raw_dir: str, min_races: int = 50) -> DataFrame:
    return dominant_drivers(_scored(spark, raw_dir), min_races)


def run_dominant_drivers_in_era(spark, raw_dir: str, first_year: int = 2011, last_year: int = 2020, min_races: int = 50) -> DataFrame:
    return dominant_drivers_in_era(_scored(spark, raw_dir), first_year, last_year, min_races)


def run_dominant_teams(spark, raw_dir: str, min_races: int = 100) -> DataFrame:
    return dominant_teams(_scored(spark, raw_dir), min_races)


def run_dominant_teams_in_era(spark, raw_dir: str, first_year: int = 2011, last_year: int = 2020, min_races: int = 100) -> DataFrame:
    return dominant_teams_in_era(_scored(spark, raw_dir), first_year, last_year, min_races)


def run_ranked_drivers(spark, raw_dir: str, min_races: int = 50, view: str = "ranked_drivers") -> DataFrame:
    """Ranked drivers, also published as a session view for charting tools."""
    df = ranked_drivers(_scored(spark, raw_dir), min_races)
    df.createOrReplaceTempView(view)
    return df


def run_ranked_teams(spark, raw_dir: str, min_races: int = 100, view: str = "ranked_teams") -> DataFrame:
    df = ranked_teams(_scored(spark, raw_dir), min_races)
    df.createOrReplaceTempView(view)
    return df


def run_ranked_driver_seasons(spark, raw_dir: str) -> DataFrame:
    return ranked_driver_seasons(_scored(spark, raw_dir))


def run_top_driver_trend(spark, raw_dir: str, k: int = 10, min_races: int = 50) -> DataFrame:
    return top_driver_trend(_scored(spark, raw_dir), k, min_races)


def run_top_team_trend(spark, raw_dir: str, k: int = 5, min_races: int = 100) -> DataFrame:
    return top_team_trend(_scored(spark, raw_dir), k, min_races)


def run_driver_standings(spark, raw_dir: str) -> DataFrame:
    from paddock.plans.lake import Lake

    return Lake(spark, raw_dir).driver_standings()


def run_constructor_standings(spark, raw_dir: str) -> DataFrame:
    from paddock.plans.lake import Lake

    return Lake(spark, raw_dir).constructor_standings()


# Reference SQL (DuckDB) ------------------------------------------------------

def _standings_sql(keys: str) -> str:
    return f"""
SELECT {keys}, CAST(total_points AS DOUBLE) AS total_points, wins,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC, wins DESC) AS INTEGER) AS rank
FROM (
  SELECT {keys}, sum(points) AS total_points, CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins
  FROM ({RACE_RESULTS_SQL}) GROUP BY ALL
)
"""


DRIVER_STANDINGS_SQL = _standings_sql("race_year, driver_name, driver_nationality")
CONSTRUCTOR_STANDINGS_SQL = _standings_sql("race_year, team")


def _measures_sql(keys: str, where: str = "TRUE", having: str = "TRUE") -> str:
    return f"""
SELECT {keys}, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
       avg(calculated_points) AS avg_points
FROM ({CALCULATED_RACE_RESULTS_SQL}) WHERE {where}
GROUP BY {keys} HAVING {having}
"""


DOMINANT_DRIVERS_SQL = _measures_sql("driver_name", having="count(*) >= 50")
DOMINANT_DRIVERS_IN_ERA_SQL = _measures_sql("driver_name", "race_year BETWEEN 2011 AND 2020", "count(*) >= 50")
DOMINANT_TEAMS_SQL = _measures_sql("team_name", having="count(*) >= 100")
DOMINANT_TEAMS_IN_ERA_SQL = _measures_sql("team_name", "race_year BETWEEN 2011 AND 2020", "count(*) >= 100")
RANKED_DRIVERS_SQL = f"""
SELECT *, CAST(rank() OVER (ORDER BY avg_points DESC) AS INTEGER) AS driver_rank FROM ({DOMINANT_DRIVERS_SQL})
"""
RANKED_TEAMS_SQL = f"""
SELECT *, CAST(rank() OVER (ORDER BY avg_points DESC) AS INTEGER) AS team_rank FROM ({DOMINANT_TEAMS_SQL})
"""
RANKED_DRIVER_SEASONS_SQL = f"""
SELECT *, CAST(rank() OVER (ORDER BY avg_points DESC) AS INTEGER) AS driver_rank
FROM ({_measures_sql("race_year, driver_name")})
"""
TOP_DRIVER_TREND_SQL = _measures_sql(
    "race_year, driver_name",
    f"driver_name IN (SELECT driver_name FROM ({RANKED_DRIVERS_SQL}) WHERE driver_rank <= 10)",
)
TOP_TEAM_TREND_SQL = _measures_sql(
    "race_year, team_name",
    f"team_name IN (SELECT team_name FROM ({RANKED_TEAMS_SQL}) WHERE team_rank <= 5)",
)
