"""What readers of the published results see: race documents, revised standings, and corrected names.

* ``race_documents``: one nested document per race, for a website or a search index;
* ``standings_revisions``: what each drop changed in the drivers' standings;
* ``repair``: brings stored race results and standings in line with later
  corrections to races, circuits, drivers and teams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators import changes, replay, sinks
from paddock.plans import ingest, nightly, presentation
from paddock.plans.archive_sql import PROCESSED_RESULTS_SQL, RACE_RESULT_ROWS_SQL, RACE_RESULTS_SQL
from paddock.plans.lake import Lake
from paddock.plans.presentation import DRIVER_STANDING_KEYS, PRESENTATION, RACE_RESULTS_KEYS
from paddock.session import run_folder
from paddock.sources.feeds import race_block

RACE_DRIVER = ["race_id", "driver_id"]

# Race documents ---------------------------------------------------------------

ENTRY = (
    "struct<driver_id: bigint, driver: string, team: string, grid: int, position: int, points: float, "
    "qualified: int, pit_laps: array<int>>"
)
DOCUMENT = f"race_id bigint, name string, date date, circuit string, entries array<{ENTRY}>"


def race_documents(races: DataFrame, circuits: DataFrame, drivers: DataFrame, constructors: DataFrame,
                   results: DataFrame, qualifying: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """One document per race with every entry, best qualifying place and the laps of the pit stops.

    A driver's latest result counts, then the one with the lowest id.  Unknown
    names and missing qualifying are NULL; lists without elements are empty.
    """
    latest = Window.partitionBy(*RACE_DRIVER).orderBy(F.desc("file_date"), "result_id")
    entries = results.withColumn("_pick", F.row_number().over(latest)).where("_pick = 1")
    grid = qualifying.groupBy(*RACE_DRIVER).agg(F.min("position").alias("qualified"))
    stops = pit_stops.groupBy(*RACE_DRIVER).agg(F.array_sort(F.collect_list(F.struct("stop", "lap")))["lap"].alias("pit_laps"))
    entries = (
        entries.select(*RACE_DRIVER, "constructor_id", "position_order", "grid", "position", "points")
        .join(grid, RACE_DRIVER, "left").join(stops, RACE_DRIVER, "left")
        .join(drivers.select("driver_id", F.col("name").alias("driver")), "driver_id", "left")
        .join(constructors.select("constructor_id", F.col("name").alias("team")), "constructor_id", "left")
        .withColumn("pit_laps", F.coalesce("pit_laps", F.array().cast("array<int>")))
    )
    entry = F.struct("driver_id", "driver", "team", "grid", "position", "points", "qualified", "pit_laps")
    ordered = F.array_sort(F.collect_list(F.struct("position_order", "driver_id", entry.alias("entry"))))["entry"]
    fields = entries.groupBy("race_id").agg(ordered.alias("entries"))
    about = races.join(circuits.select("circuit_id", F.col("name").alias("circuit")), "circuit_id", "left")
    return about.join(fields, "race_id", "left").select(
        "race_id", "name", "date", "circuit", F.coalesce("entries", F.array().cast(f"array<{ENTRY}>")).alias("entries")
    )


def publish_documents(documents: DataFrame, folder: str) -> DataFrame:
    """Write one JSON object per line below ``folder``, a new one, and return what a reader gets back."""
    documents.write.option("ignoreNullFields", "false").json(folder)
    return documents.sparkSession.read.schema(DOCUMENT).json(folder)


# Standings revisions ----------------------------------------------------------


def standings_revisions(rows: DataFrame, first_drop: str) -> DataFrame:
    """What each drop after ``first_drop`` changed in the drivers' standings.

    ``rows`` are the wide results of every drop.  A row counts from its own drop
    until a later one replaces it, so each drop adds and takes away points per
    season and driver.  Running sums of these give the standings after every
    drop that touched a season, without computing whole standings per drop.
    """
    keys = list(DRIVER_STANDING_KEYS)
    replaced = F.lead("file_date").over(Window.partitionBy(*RACE_RESULTS_KEYS).orderBy("file_date"))
    moves = F.array(F.struct(F.col("file_date").alias("drop"), F.lit(1).alias("sign")), F.struct(replaced.alias("drop"), F.lit(-1).alias("sign")))
    moved = rows.select(*keys, F.col("points").cast("double").alias("points"), "position", moves.alias("moves"))
    moved = moved.select(*keys, "points", "position", F.inline("moves")).where("drop is not null")
    sums = {
        "points": F.sum(F.coalesce(F.col("sign") * F.col("points"), F.lit(0.0))),
        "scored": F.sum(F.when(F.col("points").isNotNull(), F.col("sign")).otherwise(0)),
        "wins": F.sum(F.when(F.col("position") == 1, F.col("sign")).otherwise(0)),
        "entries": F.sum("sign"),
    }
    steps = moved.groupBy(*keys, "drop").agg(*[total.alias(name) for name, total in sums.items()])
    # Everyone in a season gets a row for each drop that touched it: a rank can change because of someone else.
    grid = steps.select(*keys).distinct().join(steps.select("race_year", "drop").distinct(), "race_year")
    grid = grid.select(*keys, "drop", F.lit(0.0).alias("points"), *[F.lit(0).cast("bigint").alias(n) for n in ("scored", "wins", "entries")])
    so_far = Window.partitionBy(*keys).orderBy("drop")
    state = steps.unionByName(grid).groupBy(*keys, "drop").agg(*[F.sum(n).alias(n) for n in sums])
    state = state.select(*keys, "drop", *[F.sum(n).over(so_far).alias(n) for n in sums])
    listed = F.col("entries") > 0
    state = state.select(*keys, "drop", listed.alias("listed"), F.when(F.col("scored") > 0, F.col("points")).alias("points"), F.when(listed, F.col("wins")).alias("wins"))
    place = F.rank().over(Window.partitionBy("race_year", "drop", "listed").orderBy(F.desc_nulls_last("points"), F.desc_nulls_last("wins")))
    state = state.withColumn("rank", F.when(F.col("listed"), place))
    values = ("points", "wins", "rank")
    both = state.select(
        F.col("drop").alias("file_date"), *keys, "listed", F.coalesce(F.lag("listed").over(so_far), F.lit(False)).alias("was_listed"),
        *[c for n in values for c in (F.lag(n).over(so_far).alias(f"old_{n}"), F.col(n).alias(f"new_{n}"))],
    )
    same_points = F.coalesce(F.abs(F.col("new_points") - F.col("old_points")) < 0.001, F.col("new_points").isNull() & F.col("old_points").isNull())
    same = same_points & F.col("old_wins").eqNullSafe(F.col("new_wins")) & F.col("old_rank").eqNullSafe(F.col("new_rank"))
    return both.where((F.col("file_date") > first_drop) & (~same | (F.col("listed") != F.col("was_listed")))).drop("listed", "was_listed")


# Corrections of published rows --------------------------------------------------

CORRECTED = ["race_year", "race_name", "race_date", "circuit_location", "driver_name", "driver_number", "driver_nationality", "team"]


def corrected_rows(race_results: DataFrame, results: DataFrame, races: DataFrame, circuits: DataFrame,
                   drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """The race results whose details are out of date, with the current ones; ``old_year`` is the season they stood in.

    The dimensions hold one row per id.  A row's team is that of the result it
    came from.  Details whose id is unknown stay as they are.
    """
    def details(rows: DataFrame, key: str, **columns: str) -> DataFrame:
        return rows.select(key, F.struct(*[F.col(c).alias(n) for n, c in columns.items()]).alias(f"_{key}"))

    races = races.join(details(circuits, "circuit_id", circuit_location="location"), "circuit_id", "left")
    race = F.struct("race_year", F.col("name").alias("race_name"), F.col("date").alias("race_date"))
    races = races.select(F.col("race_id").alias("result_race_id"), race.alias("_race_id"), "_circuit_id")
    source = results.select(F.col("race_id").alias("result_race_id"), "driver_id", "file_date", "constructor_id").join(
        details(constructors, "constructor_id", team="name"), "constructor_id"
    )
    found = (
        race_results.join(races, "result_race_id", "left")
        .join(details(drivers, "driver_id", driver_name="name", driver_number="number", driver_nationality="nationality"), "driver_id", "left")
        .join(source.drop("constructor_id"), ["result_race_id", "driver_id", "file_date"], "left")
    )
    where = {"circuit_location": "_circuit_id", "team": "_constructor_id"}
    where |= {c: "_driver_id" if c.startswith("driver_") else "_race_id" for c in CORRECTED if c not in where}
    current = {c: F.when(F.col(where[c]).isNull(), F.col(c)).otherwise(F.col(where[c])[c]) for c in CORRECTED}
    stale = F.lit(False)
    for column, value in current.items():
        stale = stale | ~value.eqNullSafe(F.col(column))
    others = [c for c in race_results.columns if c not in CORRECTED]
    return found.where(stale).select(*others, F.col("race_year").alias("old_year"), *[v.alias(c) for c, v in current.items()])


def repair(wh: sinks.Warehouse, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Correct the stored race results and both standings of every season concerned; return the corrected rows.

    ``dimensions`` hold the current row of every id ever seen.  The standings
    are replaced first and the results last: after a stop the rows still count
    as out of date, and running again does the whole repair.
    """
    stored = presentation.read_table(wh, "race_results", presentation.RACE_RESULTS_COLUMNS)
    rows = wh.stage(corrected_rows(stored, ingest.read_processed(wh, "results"), **dimensions), "corrected")
    fixed = rows.drop("old_year")
    if not rows.isEmpty():
        # One value per season, each a partition folder of the standings.
        seasons = [r[0] for r in rows.select(F.explode(F.array("old_year", "race_year"))).distinct().collect()]
        now = changes.upsert_all(stored, fixed, RACE_RESULTS_KEYS).where(F.col("race_year").isin(seasons))
        for table, standings in (("driver_standings", presentation.driver_standings), ("constructor_standings", presentation.constructor_standings)):
            wh.table(PRESENTATION, table).replace_partitions(standings(now), seasons)
        changes.merge_into(wh, PRESENTATION, "race_results", fixed, RACE_RESULTS_KEYS, "race_block", race_block(F.col("result_race_id")))
    return rows.select(*RACE_RESULTS_KEYS, *CORRECTED)


# Jobs over a feed archive ----------------------------------------------------


def run_race_documents(spark: SparkSession, raw_dir: str, folder: str | None = None) -> DataFrame:
    """Write the documents of all races as JSON, to ``folder`` or a folder of this run."""
    lake = Lake(spark, raw_dir)
    tables = ("races", "circuits", "drivers", "constructors", "results", "qualifying", "pit_stops")
    return publish_documents(race_documents(*map(lake.processed, tables)), folder or f"{run_folder(spark, 'race-documents')}/races")


def run_standings_revisions(spark: SparkSession, raw_dir: str) -> DataFrame:
    lake = Lake(spark, raw_dir)
    return standings_revisions(lake.race_result_rows, min(lake.source.drop_dates(), default=""))


def current_details(lake: Lake) -> dict[str, DataFrame]:
    """For every id of a race, circuit, driver or team, its row in the latest drop that holds it."""
    names = {"races": "race_id", "circuits": "circuit_id", "drivers": "driver_id", "constructors": "constructor_id"}
    return {name: replay.last_row_per_key(lake.dimension_by_drop(name), [key]) for name, key in names.items()}


def propagate_dimension_changes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build the published tables, then bring race results and standings up to date with corrected details."""
    return repair(nightly.backfill(spark, raw_dir), current_details(Lake(spark, raw_dir)))


# Reference SQL (DuckDB) ------------------------------------------------------

STANDINGS_REVISIONS_SQL = f"""
WITH d AS (SELECT file_date AS drop_date, lag(file_date) OVER (ORDER BY file_date) AS before FROM (SELECT DISTINCT file_date FROM races)),
r AS ({RACE_RESULT_ROWS_SQL}),
stored AS (
  SELECT d.drop_date, r.* FROM d JOIN r ON r.file_date <= d.drop_date
  QUALIFY row_number() OVER (PARTITION BY d.drop_date, result_race_id, driver_id ORDER BY file_date DESC) = 1
),
s AS (
  SELECT drop_date, race_year, driver_name, driver_nationality, sum(CAST(points AS DOUBLE)) AS points, count(*) FILTER (position = 1) AS wins
  FROM stored GROUP BY ALL
),
k AS (SELECT *, rank() OVER (PARTITION BY drop_date, race_year ORDER BY points DESC NULLS LAST, wins DESC) AS rank FROM s),
o AS (SELECT d.drop_date AS next_drop, k.* EXCLUDE (drop_date) FROM k JOIN d ON d.before = k.drop_date),
n AS (SELECT k.* FROM k JOIN d USING (drop_date) WHERE d.before IS NOT NULL)
SELECT coalesce(n.drop_date, o.next_drop) AS file_date, coalesce(n.race_year, o.race_year) AS race_year,
       coalesce(n.driver_name, o.driver_name) AS driver_name, coalesce(n.driver_nationality, o.driver_nationality) AS driver_nationality,
       o.points AS old_points, n.points AS new_points, o.wins AS old_wins, n.wins AS new_wins, o.rank AS old_rank, n.rank AS new_rank
FROM o FULL JOIN n ON n.drop_date = o.next_drop AND n.race_year = o.race_year
  AND n.driver_name IS NOT DISTINCT FROM o.driver_name AND n.driver_nationality IS NOT DISTINCT FROM o.driver_nationality
WHERE coalesce(abs(n.points - o.points) >= 0.001, n.points IS DISTINCT FROM o.points)
   OR n.wins IS DISTINCT FROM o.wins OR n.rank IS DISTINCT FROM o.rank
"""


def _current_sql(table: str, key: str) -> str:
    return f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY file_date DESC) = 1)"


CORRECTED_ROWS_SQL = f"""
WITH c AS (
  SELECT r.result_race_id, r.driver_id,
         CASE WHEN ra.raceId IS NULL THEN r.race_year ELSE ra.year END AS race_year,
         CASE WHEN ra.raceId IS NULL THEN r.race_name ELSE ra.name END AS race_name,
         CASE WHEN ra.raceId IS NULL THEN r.race_date ELSE ra.date END AS race_date,
         CASE WHEN ci.circuitId IS NULL THEN r.circuit_location ELSE ci.location END AS circuit_location,
         CASE WHEN d.driverId IS NULL THEN r.driver_name
              ELSE struct_extract(d.name, 'forename') || ' ' || struct_extract(d.name, 'surname') END AS driver_name,
         CASE WHEN d.driverId IS NULL THEN r.driver_number ELSE d.number END AS driver_number,
         CASE WHEN d.driverId IS NULL THEN r.driver_nationality ELSE d.nationality END AS driver_nationality,
         CASE WHEN co.constructorId IS NULL THEN r.team ELSE co.name END AS team
  FROM ({RACE_RESULTS_SQL}) r
  LEFT JOIN {_current_sql('races', 'raceId')} ra ON ra.raceId = r.result_race_id
  LEFT JOIN {_current_sql('circuits', 'circuitId')} ci ON ci.circuitId = ra.circuitId
  LEFT JOIN {_current_sql('drivers', 'driverId')} d ON d.driverId = r.driver_id
  LEFT JOIN ({PROCESSED_RESULTS_SQL}) p ON p.race_id = r.result_race_id AND p.driver_id = r.driver_id AND p.file_date = r.file_date
  LEFT JOIN {_current_sql('constructors', 'constructorId')} co ON co.constructorId = p.constructor_id
)
SELECT * FROM c EXCEPT
SELECT result_race_id, driver_id, race_year, race_name, race_date, circuit_location, driver_name, driver_number, driver_nationality, team
FROM ({RACE_RESULTS_SQL})
"""
