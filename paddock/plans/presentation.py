"""Presentation layer: race results, season standings and the scored table.

``race_results`` is one wide row per result, joining the result to its race,
circuit, driver and team as they were in the same drop.  Standings aggregate
it per season; the scored table (``calculated_race_results``) gives every
top-ten finish ``11 - position`` points so that eras with different points
systems compare.

Each table has a bulk form (every drop at once; the join carries the drop
date so that each result meets the dimensions of its own drop, then the
latest drop wins per key) and a stored, per-drop form that upserts into
partitioned tables and rewrites only what the drop touched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.scalar import audit_timestamp, position_score
from paddock.operators import changes, replay, sinks
from paddock.sources.feeds import race_block

PRESENTATION = "presentation"

RACE_RESULTS_COLUMNS = [
    "result_race_id", "race_year", "race_name", "race_date", "circuit_location",
    "driver_id", "driver_name", "driver_number", "driver_nationality", "team",
    "grid", "fastest_lap", "race_time", "points", "position", "file_date", "created_date",
]
RACE_RESULTS_KEYS = ("result_race_id", "driver_id")

CALCULATED_COLUMNS = [
    "race_year", "team_name", "driver_id", "driver_name", "race_id", "position",
    "points", "calculated_points", "created_date", "updated_date",
]
CALCULATED_KEYS = ("driver_id", "race_id")

DRIVER_STANDING_KEYS = ("race_year", "driver_name", "driver_nationality")
CONSTRUCTOR_STANDING_KEYS = ("race_year", "team")


def race_result_rows(
    results: DataFrame,
    races: DataFrame,
    circuits: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
    now=None,
) -> DataFrame:
    """Wide result rows; every input carries ``file_date`` and joins on it.

    Results without a race, circuit, driver or team of their drop are dropped.
    Circuits are a fixed-size list (a few hundred per drop), so they are
    broadcast; the other joins are left to adaptive execution, which
    broadcasts a side only when its measured size allows.
    """
    r = results.select(
        "race_id", "driver_id", "constructor_id", "grid", "fastest_lap",
        F.col("time").alias("race_time"), "points", "position", "file_date",
    )
    ra = races.select(
        "race_id", "race_year", F.col("name").alias("race_name"),
        F.col("date").alias("race_date"), "circuit_id", "file_date",
    )
    ci = circuits.select("circuit_id", F.col("location").alias("circuit_location"), "file_date")
    dr = drivers.select(
        "driver_id", F.col("name").alias("driver_name"), F.col("number").alias("driver_number"),
        F.col("nationality").alias("driver_nationality"), "file_date",
    )
    co = constructors.select("constructor_id", F.col("name").alias("team"), "file_date")
    joined = (
        r.join(ra, ["race_id", "file_date"])
        .join(F.broadcast(ci), ["circuit_id", "file_date"])
        .join(dr, ["driver_id", "file_date"])
        .join(co, ["constructor_id", "file_date"])
    )
    return joined.select(
        F.col("race_id").alias("result_race_id"), "race_year", "race_name", "race_date",
        "circuit_location", "driver_id", "driver_name", "driver_number", "driver_nationality",
        "team", "grid", "fastest_lap", "race_time", "points", "position", "file_date",
        audit_timestamp(now).alias("created_date"),
    )


def race_results_state(rows: DataFrame) -> DataFrame:
    """Upserting every drop's rows in date order: the latest drop wins per race and driver."""
    return replay.last_row_per_key(rows, list(RACE_RESULTS_KEYS), ["file_date"]).select(*RACE_RESULTS_COLUMNS)


def standings(race_results: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Season standings: points, wins and competition rank by points then wins.

    The rank window is partitioned by season after aggregation, so it sorts
    one small row per entrant, never the results themselves.
    """
    agg = race_results.groupBy(*keys).agg(
        F.sum("points").alias("total_points"),
        F.count_if(F.col("position") == 1).alias("wins"),
    )
    w = Window.partitionBy("race_year").orderBy(F.desc_nulls_last("total_points"), F.desc_nulls_last("wins"))
    return agg.withColumn("rank", F.rank().over(w))


def driver_standings(race_results: DataFrame) -> DataFrame:
    return standings(race_results, DRIVER_STANDING_KEYS).select(
        *DRIVER_STANDING_KEYS, "total_points", "wins", "rank"
    )


def constructor_standings(race_results: DataFrame) -> DataFrame:
    return standings(race_results, CONSTRUCTOR_STANDING_KEYS).select(
        *CONSTRUCTOR_STANDING_KEYS, "total_points", "wins", "rank"
    )


def calculated_rows(results: DataFrame, races: DataFrame, drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Scored top-ten finishes of each drop; every input carries ``file_date``.

    ``points`` is the result's points truncated toward zero; the score is
    ``11 - position``.  A NULL position is not a top-ten finish.
    """
    r = results.where(F.col("position") <= 10).select(
        "race_id", "driver_id", "constructor_id", "position", "points", "file_date"
    )
    joined = (
        r.join(drivers.select("driver_id", F.col("name").alias("driver_name"), "file_date"), ["driver_id", "file_date"])
        .join(constructors.select("constructor_id", F.col("name").alias("team_name"), "file_date"), ["constructor_id", "file_date"])
        .join(races.select("race_id", "race_year", "file_date"), ["race_id", "file_date"])
    )
    return joined.select(
        "race_year", "team_name", "driver_id", "driver_name", "race_id", "position",
        F.col("points").cast("int").alias("points"),
        position_score(F.col("position")).alias("calculated_points"),
        "file_date",
    )


def calculated_state(rows: DataFrame, now=None) -> DataFrame:
    """Merging every drop's scored rows in date order, in one pass.

    The first drop that scored a key fixes race_year, team_name, driver_name
    and created_date; the latest fixes position, points and the score; a key
    scored by more than one drop has been updated.
    """
    clock = audit_timestamp(now)
    agg = rows.groupBy(*CALCULATED_KEYS).agg(
        F.min(F.struct("file_date", "race_year", "team_name", "driver_name")).alias("first"),
        F.max(F.struct("file_date", "position", "points", "calculated_points")).alias("last"),
        F.count(F.lit(1)).alias("drops"),
    )
    return agg.select(
        F.col("first.race_year").alias("race_year"),
        F.col("first.team_name").alias("team_name"),
        "driver_id",
        F.col("first.driver_name").alias("driver_name"),
        "race_id",
        F.col("last.position").alias("position"),
        F.col("last.points").alias("points"),
        F.col("last.calculated_points").alias("calculated_points"),
        clock.alias("created_date"),
        F.when(F.col("drops") > 1, clock).alias("updated_date"),
    )


# Stored, per-drop forms ----------------------------------------------------


def store_race_results(wh: sinks.Warehouse, rows: DataFrame) -> None:
    """Upsert one drop's wide rows on (race, driver), rewriting only touched race blocks."""
    changes.merge_into(
        wh, PRESENTATION, "race_results", rows.select(*RACE_RESULTS_COLUMNS),
        RACE_RESULTS_KEYS, "race_block", race_block(F.col("result_race_id")), near="result_race_id",
    )


def store_calculated(wh: sinks.Warehouse, rows: DataFrame, now=None) -> None:
    """Partial upsert of one drop's scored rows; the table is created on first use.

    A match updates position, points, score and updated_date only; a new key
    is inserted with created_date and a NULL updated_date.  Nothing is deleted.
    """
    clock = audit_timestamp(now)
    src = rows.select(
        "race_year", "team_name", "driver_id", "driver_name", "race_id", "position",
        "points", "calculated_points",
    ).withColumns({"created_date": clock, "updated_date": F.lit(None).cast("timestamp")})

    def merge(target: DataFrame, source: DataFrame) -> DataFrame:
        return changes.upsert_columns(
            target, source, CALCULATED_KEYS,
            update={
                "position": F.col("position"),
                "points": F.col("points"),
                "calculated_points": F.col("calculated_points"),
                "updated_date": clock,
            },
            insert={c: F.col(c) for c in [*CALCULATED_COLUMNS, "race_block"] if c not in CALCULATED_KEYS},
        )

    changes.merge_into(
        wh, PRESENTATION, "calculated_race_results", src, CALCULATED_KEYS,
        "race_block", race_block(F.col("race_id")), merge=merge, near="race_id",
    )


def refresh_standings(wh: sinks.Warehouse, file_date: str, entity: str) -> None:
    """Recompute the seasons a drop touched, from all their results, and upsert them.

    The touched seasons stay a DataFrame (a semi join), never a Python list.
    They are broadcast, at most one number per season, so that results are
    summed up before they are shuffled and no task gets a whole season;
    only those seasons' partitions of the standings table are rewritten.
    Groups that vanished from a touched season keep their stored row.
    """
    rr = wh.read(PRESENTATION, "race_results")
    touched = rr.where(F.col("file_date") == F.lit(file_date)).select("race_year").distinct()
    seasons = rr.join(F.broadcast(touched), ["race_year"], "left_semi")
    if entity == "driver":
        table, fresh, keys = "driver_standings", driver_standings(seasons), DRIVER_STANDING_KEYS
    elif entity == "constructor":
        table, fresh, keys = "constructor_standings", constructor_standings(seasons), CONSTRUCTOR_STANDING_KEYS
    else:
        raise ValueError(f"entity must be 'driver' or 'constructor', not {entity!r}")
    changes.merge_into(wh, PRESENTATION, table, fresh, keys, "race_year", None, null_safe=True, prune_by="join", whole_partitions=True)


def read_table(wh: sinks.Warehouse, table: str, columns: Sequence[str]) -> DataFrame:
    return wh.read(PRESENTATION, table).select(*columns)


def season_filter(df: DataFrame, years: Sequence[int]) -> DataFrame:
    """Rows of the listed seasons; an empty list gives no rows."""
    return df.where(F.col("race_year").isin(list(years)))
