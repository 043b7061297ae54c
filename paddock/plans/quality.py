"""Data checks run after loads: counts, duplicate keys, profiles, validation.

Every check is an aggregation or an anti join; none collects rows to the
Python process.  ``validate_results`` also writes: failing rows go to a
quarantine table and passing rows to the clean table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators import sinks
from paddock.plans import presentation
from paddock.plans.archive_sql import PROCESSED_RESULTS_SQL
from paddock.plans.lake import Lake
from paddock.session import run_folder
from paddock.sources.drops import FeedArchive

PROFILE_COLUMNS = (
    "grid", "position", "positionOrder", "points", "laps", "milliseconds", "fastestLap", "rank", "fastestLapSpeed",
)


def partition_counts(df: DataFrame, by: str = "race_id") -> DataFrame:
    """Rows per partition value, highest value first."""
    return df.groupBy(by).agg(F.count(F.lit(1)).alias("row_count")).orderBy(F.desc(by))


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys held by more than one row, most frequent first."""
    return (
        df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
        .orderBy(F.desc("row_count"), *keys)
    )


def profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """n, mean, sample deviation, min and max per numeric column, in one pass.

    All statistics come from a single aggregation; the one-row result is
    then unpivoted to a row per column.
    """
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"{c}__n"), F.avg(v).alias(f"{c}__mean"), F.stddev_samp(v).alias(f"{c}__stddev"),
            F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("n"), F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__stddev").alias("stddev"), F.col(f"{c}__min").alias("min_value"),
            F.col(f"{c}__max").alias("max_value"),
        )
        for c in columns
    ])).alias("s")
    return wide.select(stacked).select("s.*")


def compare_profiles(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Summary statistics of two derivations of one table side by side, with agreement flags."""
    a = profile(left, columns).select("column_name", *[F.col(c).alias(f"left_{c}") for c in ("n", "mean", "stddev", "min_value", "max_value")])
    b = profile(right, columns).select("column_name", *[F.col(c).alias(f"right_{c}") for c in ("n", "mean", "stddev", "min_value", "max_value")])
    joined = a.join(b, ["column_name"], "full")
    agree = F.lit(True)
    for c in ("n", "min_value", "max_value"):
        agree = agree & F.col(f"left_{c}").eqNullSafe(F.col(f"right_{c}"))
    for c in ("mean", "stddev"):
        close = F.abs(F.col(f"left_{c}") - F.col(f"right_{c}")) <= F.lit(1e-9) * F.greatest(F.abs(F.col(f"left_{c}")), F.lit(1.0))
        agree = agree & (F.col(f"left_{c}").eqNullSafe(F.col(f"right_{c}")) | F.coalesce(close, F.lit(False)))
    return joined.withColumn("agree", agree)


VALIDATION_RULES = ("unknown_race", "unknown_driver", "unknown_constructor", "position_text", "negative")


def validation_reasons(results: DataFrame, races: DataFrame, drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Raw result rows with ``reason``: the first broken rule, NULL when the row passes.

    Known ids are the distinct ids of every drop of each dimension; they are
    matched with left joins that adaptive execution broadcasts when small.
    """
    def known(df: DataFrame, raw: str, flag: str) -> DataFrame:
        return df.select(F.col(raw).alias(f"_{flag}")).where(F.col(f"_{flag}").isNotNull()).distinct().withColumn(flag, F.lit(True))

    r = (
        results.join(known(races, "raceId", "race_ok"), F.col("raceId") == F.col("_race_ok"), "left")
        .join(known(drivers, "driverId", "driver_ok"), F.col("driverId") == F.col("_driver_ok"), "left")
        .join(known(constructors, "constructorId", "team_ok"), F.col("constructorId") == F.col("_team_ok"), "left")
    )
    bad_text = (
        (F.col("position").isNotNull() & ~F.col("positionText").eqNullSafe(F.col("position").cast("string")))
        | (F.col("position").isNull() & F.coalesce(F.col("positionText").rlike("^[0-9]+$"), F.lit(False)))
    )
    negative = (F.col("laps") < 0) | (F.col("points") < 0) | (F.col("grid") < 0)
    reason = (
        F.when(F.col("race_ok").isNull(), "unknown_race")
        .when(F.col("driver_ok").isNull(), "unknown_driver")
        .when(F.col("team_ok").isNull(), "unknown_constructor")
        .when(bad_text, "position_text")
        .when(F.coalesce(negative, F.lit(False)), "negative")
    )
    return r.select(*results.columns, reason.alias("reason"))


def late_corrections(results: DataFrame) -> DataFrame:
    """Results re-sent in a later drop under the same id with any value changed.

    Each drop's copy of an id is compared with the copy of the latest earlier
    drop holding it (a window per result id, which spans at most one row per
    drop); NULLs compare equal.
    """
    rows = results.dropDuplicates()
    w = Window.partitionBy("resultId").orderBy("file_date")
    value_cols = [c for c in results.columns if c != "file_date"]
    prev = rows.select(
        "*",
        F.lag("file_date").over(w).alias("previous_file_date"),
        F.lag(F.struct(*value_cols)).over(w).alias("_prev"),
    )
    changed = F.lit(False)
    for c in value_cols:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"_prev.{c}"))
    return prev.where(F.col("_prev").isNotNull() & changed).select(
        F.col("resultId").alias("result_id"), F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
        "previous_file_date", "file_date",
        F.col("_prev.points").alias("old_points"), F.col("points").alias("new_points"),
        F.col("_prev.positionText").alias("old_position_text"), F.col("positionText").alias("new_position_text"),
    )


ORPHAN_CHECKS = (
    ("results", "race_id", "races", "race_id"),
    ("results", "driver_id", "drivers", "driver_id"),
    ("results", "constructor_id", "constructors", "constructor_id"),
    ("qualifying", "race_id", "races", "race_id"),
    ("qualifying", "driver_id", "drivers", "driver_id"),
    ("qualifying", "constructor_id", "constructors", "constructor_id"),
    ("pit_stops", "race_id", "races", "race_id"),
    ("pit_stops", "driver_id", "drivers", "driver_id"),
    ("lap_times", "race_id", "races", "race_id"),
    ("lap_times", "driver_id", "drivers", "driver_id"),
)


def orphan_facts(tables: dict[str, DataFrame]) -> DataFrame:
    """Fact rows (and distinct ids) whose id is missing from the current dimension."""
    out = None
    for fact, col, dim, dim_col in ORPHAN_CHECKS:
        ids = tables[dim].select(F.col(dim_col).alias(col)).distinct()
        # Counted per id first, so that an id with very many rows is one row in the join.
        counted = tables[fact].groupBy(col).agg(F.count(F.lit(1)).alias("_rows"))
        orphans = counted.join(ids, [col], "left_anti")
        one = orphans.agg(
            F.lit(fact).alias("table_name"), F.lit(col).alias("column_name"),
            F.coalesce(F.sum("_rows"), F.lit(0)).alias("orphan_rows"), F.count(col).alias("orphan_ids"),
        )
        out = one if out is None else out.unionByName(one)
    return out


# Jobs over a feed archive ----------------------------------------------------


def run_partition_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return partition_counts(Lake(spark, raw_dir).processed("results"), "race_id")


def run_duplicate_result_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    return duplicate_keys(Lake(spark, raw_dir).processed("results"), ["race_id", "driver_id"])


def run_profile_results(spark: SparkSession, raw_dir: str) -> DataFrame:
    return profile(FeedArchive(spark, raw_dir).feed("results"), PROFILE_COLUMNS)


def run_compare_profiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Race results derived with two join orders (fact first, or driver first) agree."""
    lake = Lake(spark, raw_dir)
    first = lake.race_results()
    results, races = lake.fact_by_drop("results"), lake.dimension_by_drop("races")
    circuits, drivers = lake.dimension_by_drop("circuits"), lake.dimension_by_drop("drivers")
    constructors = lake.dimension_by_drop("constructors")
    driver_first = (
        drivers.select("driver_id", "file_date", F.col("name").alias("driver_name"),
                       F.col("number").alias("driver_number"), F.col("nationality").alias("driver_nationality"))
        .join(results.select("race_id", "driver_id", "constructor_id", "grid", "fastest_lap",
                             F.col("time").alias("race_time"), "points", "position", "file_date"),
              ["driver_id", "file_date"])
        .join(constructors.select("constructor_id", "file_date", F.col("name").alias("team")), ["constructor_id", "file_date"])
        .join(races.select("race_id", "file_date", "race_year", F.col("name").alias("race_name"),
                           F.col("date").alias("race_date"), "circuit_id"), ["race_id", "file_date"])
        .join(circuits.select("circuit_id", "file_date", F.col("location").alias("circuit_location")), ["circuit_id", "file_date"])
        .select(F.col("race_id").alias("result_race_id"), *[c for c in presentation.RACE_RESULTS_COLUMNS if c not in ("result_race_id", "created_date")], F.current_timestamp().alias("created_date"))
    )
    second = presentation.race_results_state(driver_first)
    return compare_profiles(first, second, ["race_year", "driver_number", "grid", "fastest_lap", "points", "position"])


def run_validate_results(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Quarantine raw results that break a rule; store the passing rows; return the failures."""
    source = FeedArchive(spark, raw_dir)
    wh = sinks.Warehouse(spark, run_folder(spark, "validate"))
    checked = wh.stage(
        validation_reasons(source.feed("results"), source.feed("races"), source.feed("drivers"), source.feed("constructors")),
        "results-checked",
    )
    failing = checked.where(F.col("reason").isNotNull())
    wh.replace("quarantine", "results", failing)
    passing = checked.where(F.col("reason").isNull()).drop("reason")
    wh.replace("raw_clean", "results", passing)
    return wh.read("quarantine", "results").select(
        F.col("resultId").alias("result_id"), F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"), "file_date", "reason",
    )


def run_orphan_facts(spark: SparkSession, raw_dir: str) -> DataFrame:
    lake = Lake(spark, raw_dir)
    names = ("results", "qualifying", "pit_stops", "lap_times", "races", "drivers", "constructors")
    return orphan_facts({n: lake.processed(n) for n in names})


def run_late_corrections(spark: SparkSession, raw_dir: str) -> DataFrame:
    return late_corrections(FeedArchive(spark, raw_dir).feed("results"))


def run_append_results_log(spark: SparkSession, raw_dir: str, table: str | None = None) -> DataFrame:
    """Append every results drop, in date order, by position to a log table; keep all copies."""
    import uuid

    source = FeedArchive(spark, raw_dir)
    name = table or f"results_log_{uuid.uuid4().hex[:8]}"
    path = run_folder(spark, "results-log")
    spark.sql(f"CREATE TABLE {name} ({RESULTS_LOG_DDL}) USING parquet LOCATION '{path}'")
    for d in source.drop_dates("results"):
        sinks.insert_select(source.drop("results", d), name)
    return spark.table(name)


# The log keeps every column of the feed, renamed to snake_case, in feed order.
RESULTS_LOG_DDL = (
    "result_id BIGINT, race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, number INT, grid INT, "
    "position INT, position_text STRING, position_order INT, points FLOAT, laps INT, time STRING, "
    "milliseconds INT, fastest_lap INT, rank INT, fastest_lap_time STRING, fastest_lap_speed FLOAT, "
    "status_id INT, file_date STRING"
)


# Reference SQL (DuckDB) ------------------------------------------------------

PARTITION_COUNTS_SQL = f"SELECT race_id, count(*) AS row_count FROM ({PROCESSED_RESULTS_SQL}) GROUP BY race_id"

DUPLICATE_RESULT_KEYS_SQL = f"""
SELECT race_id, driver_id, count(*) AS row_count FROM ({PROCESSED_RESULTS_SQL})
GROUP BY race_id, driver_id HAVING count(*) > 1
"""

PROFILE_RESULTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"stddev_samp(CAST({c} AS DOUBLE)) AS stddev, CAST(min({c}) AS DOUBLE) AS min_value, "
    f"CAST(max({c}) AS DOUBLE) AS max_value FROM results"
    for c in PROFILE_COLUMNS
)

VALIDATE_RESULTS_SQL = """
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, file_date, reason FROM (
  SELECT *, CASE
    WHEN raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL) THEN 'unknown_race'
    WHEN driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL) THEN 'unknown_driver'
    WHEN constructorId NOT IN (SELECT constructorId FROM constructors WHERE constructorId IS NOT NULL) THEN 'unknown_constructor'
    WHEN (position IS NOT NULL AND positionText IS DISTINCT FROM CAST(position AS VARCHAR))
      OR (position IS NULL AND COALESCE(regexp_matches(positionText, '^[0-9]+$'), FALSE)) THEN 'position_text'
    WHEN COALESCE(laps < 0 OR points < 0 OR grid < 0, FALSE) THEN 'negative'
  END AS reason FROM results
) WHERE reason IS NOT NULL
"""

_RESULT_VALUE_COLUMNS = (
    "resultId", "raceId", "driverId", "constructorId", "number", "grid", "position", "positionText",
    "positionOrder", "points", "laps", "time", "milliseconds", "fastestLap", "rank", "fastestLapTime",
    "fastestLapSpeed", "statusId",
)

LATE_CORRECTIONS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM results),
p AS (
  SELECT *, lag(file_date) OVER w AS previous_file_date,
         {", ".join(f"lag({c}) OVER w AS prev_{c}" for c in _RESULT_VALUE_COLUMNS)}
  FROM r WINDOW w AS (PARTITION BY resultId ORDER BY file_date)
)
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, previous_file_date, file_date,
       prev_points AS old_points, points AS new_points, prev_positionText AS old_position_text,
       positionText AS new_position_text
FROM p
WHERE previous_file_date IS NOT NULL
  AND ({" OR ".join(f"{c} IS DISTINCT FROM prev_{c}" for c in _RESULT_VALUE_COLUMNS)})
"""


def _orphan_sql() -> str:
    from paddock.plans import archive_sql as a

    facts = {
        "results": a.PROCESSED_RESULTS_SQL, "qualifying": a.PROCESSED_QUALIFYING_SQL,
        "pit_stops": a.PROCESSED_PIT_STOPS_SQL, "lap_times": a.PROCESSED_LAP_TIMES_SQL,
    }
    dims = {"races": a.PROCESSED_RACES_SQL, "drivers": a.PROCESSED_DRIVERS_SQL, "constructors": a.PROCESSED_CONSTRUCTORS_SQL}
    parts = []
    for fact, col, dim, dim_col in ORPHAN_CHECKS:
        parts.append(
            f"SELECT '{fact}' AS table_name, '{col}' AS column_name, count(*) AS orphan_rows, "
            f"count(DISTINCT {col}) AS orphan_ids FROM ({facts[fact]}) f "
            f"WHERE NOT EXISTS (SELECT 1 FROM ({dims[dim]}) d WHERE d.{dim_col} = f.{col})"
        )
    return " UNION ALL ".join(parts)


ORPHAN_FACTS_SQL = _orphan_sql()
