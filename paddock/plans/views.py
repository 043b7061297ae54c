"""SQL access: the tables as named views, and parameterized SQL over them.

Analysts query the archive in SQL.  ``publish_views`` names the processed and
presentation tables for the session (temporary views), shares the standings
across sessions (global temporary views) and stores a permanent view over
the raw catalog tables.  Queries take their values as named parameters,
never by formatting text into SQL.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from paddock.operators import sinks
from paddock.plans import catalog, nightly
from paddock.plans.lake import Lake
from paddock.sources import feeds as fd
from paddock.sources.raw_tables import register_archive


def temp_view(df: DataFrame, name: str) -> DataFrame:
    """Name a DataFrame for this session."""
    df.createOrReplaceTempView(name)
    return df


def global_temp_view(df: DataFrame, name: str) -> str:
    """Share a DataFrame with other sessions of the application, as ``global_temp.<name>``."""
    df.createOrReplaceGlobalTempView(name)
    return f"global_temp.{name}"


def permanent_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Store a query over catalog tables until it is dropped."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    return spark.table(name)


def parameterized_sql(spark: SparkSession, query: str, args: Mapping[str, object]) -> DataFrame:
    """Run SQL with caller-supplied values bound as named parameters (``:name``)."""
    return spark.sql(query, args=dict(args))


def session_views(lake: Lake) -> list[str]:
    """Name every table for SQL in this session, and the standings for all sessions; return the names."""
    names = []
    for name in fd.FEEDS:
        temp_view(lake.processed(name), f"processed_{name}")
        names.append(f"processed_{name}")
    temp_view(lake.race_results(), "race_results")
    temp_view(lake.calculated_race_results(), "calculated_race_results")
    names += ["race_results", "calculated_race_results"]
    names.append(global_temp_view(lake.driver_standings(), "driver_standings"))
    names.append(global_temp_view(lake.constructor_standings(), "constructor_standings"))
    return names


def publish_views(spark: SparkSession, raw_dir: str, database: str = "raw") -> list[str]:
    """Name every table of the archive for SQL, and register its raw feeds in ``database``."""
    names = session_views(Lake(spark, raw_dir))
    register_archive(spark, raw_dir, database)
    permanent_view(
        spark, f"{database}.latest_drivers",
        f"SELECT * FROM {database}.drivers WHERE file_date = (SELECT max(file_date) FROM {database}.drivers)",
    )
    names.append(f"{database}.latest_drivers")
    return names


SEASON_RACE_RESULTS_QUERY = """
SELECT result_race_id, race_year, race_name, race_date, circuit_location, driver_name, driver_nationality,
       team, grid, position, points
FROM presentation.race_results
WHERE race_year = :year AND (:team IS NULL OR team = :team)
ORDER BY race_date, result_race_id, position NULLS LAST, driver_name
"""


def season_race_results(spark: SparkSession, raw_dir: str, year: int = 2020, team: str | None = None,
                        stored: sinks.Warehouse | None = None) -> DataFrame:
    """One season's race results through parameterized SQL over the stored table's catalog name.

    Without the warehouse that the nightly jobs keep, race results are stored first.
    """
    wh = stored or nightly.store_race_results(spark, raw_dir)
    catalog.register(wh, "presentation", "race_results")
    session_views(Lake(spark, raw_dir, stored=wh))
    return parameterized_sql(spark, SEASON_RACE_RESULTS_QUERY, {"year": year, "team": team})
