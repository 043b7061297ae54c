"""Everyday questions over the processed tables: filters, joins, aggregates, ranks.

Each job reads the processed tables of the latest drop (dimensions) or the
presentation race results, and is a single declarative plan: filters reach
the Parquet scan, joins are equi-joins planned by Spark, and ranks are window
functions over aggregated rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions import scalar
from paddock.operators.ranking import global_rank
from paddock.plans.archive_sql import (
    PROCESSED_CIRCUITS_SQL,
    PROCESSED_DRIVERS_SQL,
    PROCESSED_RACES_SQL,
    RACE_RESULTS_SQL,
)
from paddock.plans.lake import Lake

DEFAULT_YEAR = 2019
DEFAULT_MAX_CIRCUIT_ID = 70
DEFAULT_SINCE = dt.date(1990, 1, 1)
# Nationalities used when none is given (the two most common in the archive).
DEFAULT_NATIONALITY = "Velorian"
DEFAULT_OTHER_NATIONALITY = "Astrandian"

CIRCUIT_COLUMNS = ["circuit_id", "circuit_name", "location", "country"]
RACE_COLUMNS = ["race_id", "race_name", "round"]


# Races and drivers -------------------------------------------------------------


def races_in_season(races: DataFrame, year: int = DEFAULT_YEAR, max_round: int = 5) -> DataFrame:
    """Races of one season up to a round (inclusive)."""
    return races.where((F.col("race_year") == year) & (F.col("round") <= max_round)).select(
        "race_id", "race_year", "round", "circuit_id", "name", "date"
    )


def drivers_born_since(drivers: DataFrame, nationality: str = DEFAULT_NATIONALITY, since: dt.date = DEFAULT_SINCE) -> DataFrame:
    """Drivers of one nationality born on or after a date, youngest first."""
    return (
        drivers.where((F.col("nationality") == nationality) & (F.col("dob") >= F.lit(since)))
        .select("driver_id", "name", "dob", "nationality")
        .orderBy(F.desc("dob"), "driver_id")
    )


def drivers_filter_or(
    drivers: DataFrame,
    nat_a: str = DEFAULT_NATIONALITY,
    nat_b: str = DEFAULT_OTHER_NATIONALITY,
    since: dt.date = DEFAULT_SINCE,
) -> DataFrame:
    """Drivers where (nationality = nat_a AND dob >= since) OR nationality = nat_b."""
    pred = ((F.col("nationality") == nat_a) & (F.col("dob") >= F.lit(since))) | (F.col("nationality") == nat_b)
    return drivers.where(pred).select("driver_id", "name", "dob", "nationality")


def driver_name_parts(drivers: DataFrame) -> DataFrame:
    """A composite reference, the first two name tokens and formatted and shifted birth dates."""
    return drivers.select(
        "driver_id",
        scalar.concat_strings([F.col("driver_ref"), F.col("code")], "-").alias("ref_code"),
        scalar.split_token(F.col("name"), " ", 0).alias("first_token"),
        scalar.split_token(F.col("name"), " ", 1).alias("second_token"),
        scalar.format_date(F.col("dob"), "dd-MM-yyyy").alias("dob_text"),
        scalar.add_days(F.col("dob"), 1).alias("dob_next"),
    )


def youngest_drivers(drivers: DataFrame) -> DataFrame:
    """All drivers born on the latest birth date (a scalar subquery, ties kept)."""
    latest = drivers.select(F.max("dob")).scalar()
    return drivers.where(F.col("dob") == latest).select("driver_id", "name", "dob", "nationality")


def driver_dob_summary(drivers: DataFrame) -> DataFrame:
    """The latest birth date and the number of driver rows, in one pass."""
    return drivers.agg(F.max("dob").alias("max_dob"), F.count(F.lit(1)).alias("driver_rows"))


def drivers_per_nationality(drivers: DataFrame) -> DataFrame:
    return (
        drivers.groupBy("nationality")
        .agg(F.count(F.lit(1)).alias("driver_count"))
        .orderBy(F.desc("driver_count"), F.asc_nulls_first("nationality"))
    )


def nationalities_with_many_drivers(drivers: DataFrame, min_count: int = 100) -> DataFrame:
    """Nationalities with more than ``min_count`` drivers (a HAVING filter)."""
    return (
        drivers.groupBy("nationality")
        .agg(F.count(F.lit(1)).alias("driver_count"))
        .where(F.col("driver_count") > min_count)
    )


def drivers_rank_by_age(drivers: DataFrame) -> DataFrame:
    """Competition rank within nationality, youngest first; unknown birth dates last.

    A nationality may hold a large share of all drivers, so the rank is
    computed from counts per birth date spread over tasks rather than by
    sorting a whole nationality in one.
    """
    ranked = global_rank(drivers.select("driver_id", "nationality", "name", "dob"), "dob", "age_rank",
                         groups=["nationality"])
    return ranked.orderBy(F.asc_nulls_first("nationality"), "age_rank", "driver_id")


# Circuits and races: the join family -----------------------------------------


def _circuit_side(circuits: DataFrame, max_circuit_id: int | None) -> DataFrame:
    side = circuits
    if max_circuit_id is not None:
        side = side.where(F.col("circuit_id") < max_circuit_id)
    return side.select("circuit_id", F.col("name").alias("circuit_name"), "location", "country")


def _race_side(races: DataFrame, year: int) -> DataFrame:
    return races.where(F.col("race_year") == year).select(
        "circuit_id", "race_id", F.col("name").alias("race_name"), "round"
    )


def circuit_races(
    circuits: DataFrame,
    races: DataFrame,
    year: int = DEFAULT_YEAR,
    max_circuit_id: int = DEFAULT_MAX_CIRCUIT_ID,
    how: str = "inner",
) -> DataFrame:
    """Circuits below an id joined with one season's races (inner, left, right or full).

    With ``using`` semantics the circuit id comes from whichever side has it.
    """
    c, r = _circuit_side(circuits, max_circuit_id), _race_side(races, year)
    joined = c.join(r, ["circuit_id"], how)
    return joined.select(*CIRCUIT_COLUMNS, *RACE_COLUMNS)


def circuits_with_races(circuits: DataFrame, races: DataFrame, year: int = DEFAULT_YEAR,
                        max_circuit_id: int = DEFAULT_MAX_CIRCUIT_ID) -> DataFrame:
    """Semi join: circuits hosting at least one race of the season, each once."""
    return _circuit_side(circuits, max_circuit_id).join(_race_side(races, year), ["circuit_id"], "left_semi")


def circuits_without_races(circuits: DataFrame, races: DataFrame, year: int = DEFAULT_YEAR,
                           max_circuit_id: int = DEFAULT_MAX_CIRCUIT_ID) -> DataFrame:
    """Anti join: circuits hosting no race of the season."""
    return _circuit_side(circuits, max_circuit_id).join(_race_side(races, year), ["circuit_id"], "left_anti")


# Race results ----------------------------------------------------------------


def season_summary(race_results: DataFrame, year: int = 2020) -> DataFrame:
    """Global totals of one season: rows, named rows, distinct race names, points."""
    season = race_results.where(F.col("race_year") == year)
    return season.agg(
        F.lit(year).cast("int").alias("race_year"),
        F.count(F.lit(1)).alias("result_rows"),
        F.count("race_name").alias("named_rows"),
        F.count_distinct("race_name").alias("distinct_races"),
        F.sum("points").alias("total_points"),
    )


def driver_points_and_races(race_results: DataFrame, year: int = 2020) -> DataFrame:
    """Per driver in one season: points and distinct races, most points first."""
    return (
        race_results.where(F.col("race_year") == year)
        .groupBy("driver_name")
        .agg(F.sum("points").alias("total_points"), F.count_distinct("race_name").alias("number_of_races"))
        .orderBy(F.desc("total_points"), F.asc_nulls_first("driver_name"))
    )


def driver_season_points_rank(race_results: DataFrame, years: Sequence[int] = (2019, 2020)) -> DataFrame:
    """Per season and driver in a list of seasons: points, races and rank within the season."""
    agg = (
        race_results.where(F.col("race_year").isin(list(years)))
        .groupBy("race_year", "driver_name")
        .agg(F.sum("points").alias("total_points"), F.count_distinct("race_name").alias("number_of_races"))
    )
    w = Window.partitionBy("race_year").orderBy(F.desc("total_points"))
    return agg.withColumn("rank", F.rank().over(w)).orderBy("race_year", "rank")


def season_comparison(standings: DataFrame, year_a: int = 2018, year_b: int = 2020, how: str = "full") -> DataFrame:
    """Two seasons' driver standings side by side, matched on a non-NULL driver name."""
    hows = {"inner": "inner", "left": "left", "right": "right", "full": "full", "semi": "left_semi", "anti": "left_anti"}
    if how not in hows:
        raise ValueError(f"how must be one of {sorted(hows)}, not {how!r}")
    cols = ["driver_nationality", "total_points", "wins", "rank"]
    a = standings.where(F.col("race_year") == year_a).select(
        F.col("driver_name").alias("a_name"), *[F.col(c).alias(f"a_{c}") for c in cols]
    )
    b = standings.where(F.col("race_year") == year_b).select(
        F.col("driver_name").alias("b_name"), *[F.col(c).alias(f"b_{c}") for c in cols]
    )
    joined = a.join(b, F.col("a_name") == F.col("b_name"), hows[how])
    if how in ("semi", "anti"):
        joined = joined.select("*", *[F.lit(None).alias(f"b_{c}") for c in cols], F.lit(None).cast("string").alias("b_name"))
    return joined.select(
        F.coalesce("a_name", "b_name").alias("driver_name"),
        F.col("a_driver_nationality").alias("a_nationality"),
        F.col("a_total_points").cast("double").alias("a_total_points"),
        F.col("a_wins").cast("bigint").alias("a_wins"),
        F.col("a_rank").cast("int").alias("a_rank"),
        F.col("b_driver_nationality").cast("string").alias("b_nationality"),
        F.col("b_total_points").cast("double").alias("b_total_points"),
        F.col("b_wins").cast("bigint").alias("b_wins"),
        F.col("b_rank").cast("int").alias("b_rank"),
    )


# Jobs over a feed archive ----------------------------------------------------


def run_races_in_season(spark: SparkSession, raw_dir: str, year: int = DEFAULT_YEAR, max_round: int = 5) -> DataFrame:
    return races_in_season(Lake(spark, raw_dir).processed("races"), year, max_round)


def run_drivers_born_since(spark: SparkSession, raw_dir: str, nationality: str = DEFAULT_NATIONALITY,
                           since: dt.date = DEFAULT_SINCE) -> DataFrame:
    return drivers_born_since(Lake(spark, raw_dir).processed("drivers"), nationality, since)


def run_drivers_filter_or(spark: SparkSession, raw_dir: str, nat_a: str = DEFAULT_NATIONALITY,
                          nat_b: str = DEFAULT_OTHER_NATIONALITY, since: dt.date = DEFAULT_SINCE) -> DataFrame:
    return drivers_filter_or(Lake(spark, raw_dir).processed("drivers"), nat_a, nat_b, since)


def run_driver_name_parts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return driver_name_parts(Lake(spark, raw_dir).processed("drivers"))


def run_youngest_drivers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return youngest_drivers(Lake(spark, raw_dir).processed("drivers"))


def run_driver_dob_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return driver_dob_summary(Lake(spark, raw_dir).processed("drivers"))


def run_drivers_per_nationality(spark: SparkSession, raw_dir: str) -> DataFrame:
    return drivers_per_nationality(Lake(spark, raw_dir).processed("drivers"))


def run_nationalities_with_many_drivers(spark: SparkSession, raw_dir: str, min_count: int = 100) -> DataFrame:
    return nationalities_with_many_drivers(Lake(spark, raw_dir).processed("drivers"), min_count)


def run_drivers_rank_by_age(spark: SparkSession, raw_dir: str) -> DataFrame:
    return drivers_rank_by_age(Lake(spark, raw_dir).processed("drivers"))


def _circuits_and_races(spark: SparkSession, raw_dir: str) -> tuple[DataFrame, DataFrame]:
    lake = Lake(spark, raw_dir)
    return lake.processed("circuits"), lake.processed("races")


def run_circuit_races(spark: SparkSession, raw_dir: str, year: int = DEFAULT_YEAR,
                      max_circuit_id: int = DEFAULT_MAX_CIRCUIT_ID) -> DataFrame:
    return circuit_races(*_circuits_and_races(spark, raw_dir), year, max_circuit_id, "inner")


def run_circuit_races_left(spark: SparkSession, raw_dir: str, year: int = DEFAULT_YEAR,
                           max_circuit_id: int = DEFAULT_MAX_CIRCUIT_ID) -> DataFrame:
    return circuit_races(*_circuits_and_races(spark, raw_dir), year, max_circuit_id, "left")


def run_circuit_races_right(spark: SparkSession, raw_dir: str, year: int = DEFAULT_YEAR,
                            max_circuit_id: int = DEFAULT_MAX_CIRCUIT_ID) -> DataFrame:
    return circuit_races(*_circuits_and_races(spark, raw_dir), year, max_circuit_id, "right")


def run_circuit_races_full(spark: SparkSession, raw_dir: str, year: int = DEFAULT_YEAR,
                           max_circuit_id: int = DEFAULT_MAX_CIRCUIT_ID) -> DataFrame:
    return circuit_races(*_circuits_and_races(spark, raw_dir), year, max_circuit_id, "full")


def run_circuits_with_races(spark: SparkSession, raw_dir: str, year: int = DEFAULT_YEAR,
                            max_circuit_id: int = DEFAULT_MAX_CIRCUIT_ID) -> DataFrame:
    return circuits_with_races(*_circuits_and_races(spark, raw_dir), year, max_circuit_id)


def run_circuits_without_races(spark: SparkSession, raw_dir: str, year: int = DEFAULT_YEAR,
                               max_circuit_id: int = DEFAULT_MAX_CIRCUIT_ID) -> DataFrame:
    return circuits_without_races(*_circuits_and_races(spark, raw_dir), year, max_circuit_id)


def run_season_summary(spark: SparkSession, raw_dir: str, year: int = 2020) -> DataFrame:
    return season_summary(Lake(spark, raw_dir).race_results(), year)


def run_driver_points_and_races(spark: SparkSession, raw_dir: str, year: int = 2020) -> DataFrame:
    return driver_points_and_races(Lake(spark, raw_dir).race_results(), year)


def run_driver_season_points_rank(spark: SparkSession, raw_dir: str, years: Sequence[int] = (2019, 2020)) -> DataFrame:
    return driver_season_points_rank(Lake(spark, raw_dir).race_results(), years)


def run_season_comparison(spark: SparkSession, raw_dir: str, year_a: int = 2018, year_b: int = 2020,
                          how: str = "full") -> DataFrame:
    return season_comparison(Lake(spark, raw_dir).driver_standings(), year_a, year_b, how)


# Reference SQL (DuckDB) ------------------------------------------------------

RACES_IN_SEASON_SQL = f"""
SELECT race_id, race_year, round, circuit_id, name, date FROM ({PROCESSED_RACES_SQL})
WHERE race_year = {DEFAULT_YEAR} AND round <= 5
"""

DRIVERS_BORN_SINCE_SQL = f"""
SELECT driver_id, name, dob, nationality FROM ({PROCESSED_DRIVERS_SQL})
WHERE nationality = '{DEFAULT_NATIONALITY}' AND dob >= DATE '{DEFAULT_SINCE}'
"""

DRIVERS_FILTER_OR_SQL = f"""
SELECT driver_id, name, dob, nationality FROM ({PROCESSED_DRIVERS_SQL})
WHERE (nationality = '{DEFAULT_NATIONALITY}' AND dob >= DATE '{DEFAULT_SINCE}')
   OR nationality = '{DEFAULT_OTHER_NATIONALITY}'
"""

DRIVER_NAME_PARTS_SQL = f"""
SELECT driver_id, driver_ref || '-' || code AS ref_code,
       CASE WHEN len(string_split(name, ' ')) >= 1 THEN string_split(name, ' ')[1] END AS first_token,
       CASE WHEN len(string_split(name, ' ')) >= 2 THEN string_split(name, ' ')[2] END AS second_token,
       strftime(dob, '%d-%m-%Y') AS dob_text, CAST(dob + INTERVAL 1 DAY AS DATE) AS dob_next
FROM ({PROCESSED_DRIVERS_SQL})
"""

YOUNGEST_DRIVERS_SQL = f"""
WITH d AS ({PROCESSED_DRIVERS_SQL})
SELECT driver_id, name, dob, nationality FROM d WHERE dob = (SELECT max(dob) FROM d)
"""

DRIVER_DOB_SUMMARY_SQL = f"SELECT max(dob) AS max_dob, count(*) AS driver_rows FROM ({PROCESSED_DRIVERS_SQL})"

DRIVERS_PER_NATIONALITY_SQL = f"""
SELECT nationality, count(*) AS driver_count FROM ({PROCESSED_DRIVERS_SQL}) GROUP BY nationality
"""

NATIONALITIES_WITH_MANY_DRIVERS_SQL = f"""
SELECT nationality, count(*) AS driver_count FROM ({PROCESSED_DRIVERS_SQL}) GROUP BY nationality
HAVING count(*) > 100
"""

DRIVERS_RANK_BY_AGE_SQL = f"""
SELECT driver_id, nationality, name, dob,
       CAST(rank() OVER (PARTITION BY nationality ORDER BY dob DESC NULLS LAST) AS INTEGER) AS age_rank
FROM ({PROCESSED_DRIVERS_SQL})
"""

_CIRCUIT_SIDE_SQL = f"""
SELECT circuit_id, name AS circuit_name, location, country FROM ({PROCESSED_CIRCUITS_SQL})
WHERE circuit_id < {DEFAULT_MAX_CIRCUIT_ID}
"""
_RACE_SIDE_SQL = f"""
SELECT circuit_id, race_id, name AS race_name, round FROM ({PROCESSED_RACES_SQL})
WHERE race_year = {DEFAULT_YEAR}
"""


def _circuit_join_sql(how: str) -> str:
    return f"""
SELECT COALESCE(c.circuit_id, r.circuit_id) AS circuit_id, c.circuit_name, c.location, c.country,
       r.race_id, r.race_name, r.round
FROM ({_CIRCUIT_SIDE_SQL}) c {how} JOIN ({_RACE_SIDE_SQL}) r ON c.circuit_id = r.circuit_id
"""


CIRCUIT_RACES_SQL = _circuit_join_sql("INNER")
CIRCUIT_RACES_LEFT_SQL = _circuit_join_sql("LEFT")
CIRCUIT_RACES_RIGHT_SQL = _circuit_join_sql("RIGHT")
CIRCUIT_RACES_FULL_SQL = _circuit_join_sql("FULL")
CIRCUITS_WITH_RACES_SQL = f"""
SELECT * FROM ({_CIRCUIT_SIDE_SQL}) WHERE circuit_id IN (SELECT circuit_id FROM ({_RACE_SIDE_SQL}))
"""
CIRCUITS_WITHOUT_RACES_SQL = f"""
SELECT * FROM ({_CIRCUIT_SIDE_SQL}) c
WHERE NOT EXISTS (SELECT 1 FROM ({_RACE_SIDE_SQL}) r WHERE r.circuit_id = c.circuit_id)
"""

SEASON_SUMMARY_SQL = f"""
SELECT CAST(2020 AS INTEGER) AS race_year, count(*) AS result_rows, count(race_name) AS named_rows,
       count(DISTINCT race_name) AS distinct_races, sum(points) AS total_points
FROM ({RACE_RESULTS_SQL}) WHERE race_year = 2020
"""

DRIVER_POINTS_AND_RACES_SQL = f"""
SELECT driver_name, sum(points) AS total_points, count(DISTINCT race_name) AS number_of_races
FROM ({RACE_RESULTS_SQL}) WHERE race_year = 2020 GROUP BY driver_name
"""

DRIVER_SEASON_POINTS_RANK_SQL = f"""
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC) AS INTEGER) AS rank FROM (
  SELECT race_year, driver_name, sum(points) AS total_points, count(DISTINCT race_name) AS number_of_races
  FROM ({RACE_RESULTS_SQL}) WHERE race_year IN (2019, 2020) GROUP BY race_year, driver_name)
"""


def _season_comparison_sql() -> str:
    from paddock.plans.reports import DRIVER_STANDINGS_SQL

    return f"""
WITH s AS ({DRIVER_STANDINGS_SQL}),
a AS (SELECT * FROM s WHERE race_year = 2018), b AS (SELECT * FROM s WHERE race_year = 2020)
SELECT COALESCE(a.driver_name, b.driver_name) AS driver_name,
       a.driver_nationality AS a_nationality, a.total_points AS a_total_points, a.wins AS a_wins, a.rank AS a_rank,
       b.driver_nationality AS b_nationality, b.total_points AS b_total_points, b.wins AS b_wins, b.rank AS b_rank
FROM a FULL JOIN b ON a.driver_name = b.driver_name
"""


SEASON_COMPARISON_SQL = _season_comparison_sql()
