"""Row-level maintenance of stored tables: update, delete and merge.

Updates and deletes rewrite only the partitions that hold affected rows:
the affected partition values are found by Spark, the old rows of those
partitions are read, changed, staged and stored in their place.  Partitions a
delete empties are removed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.scalar import position_score
from paddock.operators import changes, replay, sinks
from paddock.plans import nightly
from paddock.plans.archive_sql import PROCESSED_RESULTS_SQL
from paddock.plans.ingest import PROCESSED
from paddock.sources import feeds as fd
from paddock.sources.drops import FeedArchive

RESULT_COLUMNS = ["result_id", "race_id", "driver_id", "position", "points"]


def rescore_top_ten(results: DataFrame) -> DataFrame:
    """Top-ten results get ``11 - position`` points; other rows keep theirs."""
    return changes.update_where(results, F.col("position") <= 10, {"points": position_score(F.col("position"))})


def drop_beyond_tenth(results: DataFrame) -> DataFrame:
    """Remove results placed beyond tenth; unplaced (NULL) results stay."""
    return changes.delete_where(results, F.col("position") > 10)


def _stored_results(spark: SparkSession, raw_dir: str) -> tuple[sinks.Warehouse, str]:
    wh = nightly.open_warehouse(spark, "results-maintenance")
    nightly.load_feed(spark, FeedArchive(spark, raw_dir), wh, "results")
    return wh, fd.RESULTS.partition


def update_points_where(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rescore the stored results table in place, rewriting only partitions with changes."""
    wh, part = _stored_results(spark, raw_dir)
    changed = (F.col("position") <= 10) & ~F.col("points").eqNullSafe(position_score(F.col("position")).cast("float"))
    changes.rewrite_partitions(wh, PROCESSED, "results", rescore_top_ten, changed, part)
    return wh.read(PROCESSED, "results").select(*RESULT_COLUMNS)


def delete_results_where(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Delete results placed beyond tenth from the stored table; emptied partitions go."""
    wh, part = _stored_results(spark, raw_dir)
    changes.rewrite_partitions(wh, PROCESSED, "results", drop_beyond_tenth, F.col("position") > 10, part)
    return wh.read(PROCESSED, "results").select(*RESULT_COLUMNS)


MERGE_COLUMNS = ["driver_id", "dob", "forename", "surname", "created_date", "updated_date"]


def drivers_merge(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Merge each drivers drop, in date order, into a target with created and updated dates.

    A match sets dob, forename and surname from the drop (a NULL overwrites)
    and stamps the drop date as updated_date; a new driver is inserted with
    the drop date as created_date.  Rows never leave the target.
    """
    source = FeedArchive(spark, raw_dir)
    wh = nightly.open_warehouse(spark, "drivers-merge")
    for d in source.drop_dates("drivers"):
        day = F.lit(dt.date.fromisoformat(d))
        # Rows that differ in any column conflict, also in columns the target leaves out.
        drop = changes.stage_checked(wh, source.drop("drivers", d), ["driverId"], "drivers drop").select(
            F.col("driverId").alias("driver_id"), "dob",
            F.col("name.forename").alias("forename"), F.col("name.surname").alias("surname"),
            day.alias("created_date"), F.lit(None).cast("date").alias("updated_date"),
        )

        def merge(target: DataFrame, src: DataFrame, day=day) -> DataFrame:
            return changes.upsert_columns(
                target, src, ["driver_id"],
                update={"dob": F.col("dob"), "forename": F.col("forename"), "surname": F.col("surname"),
                        "updated_date": day},
                insert={c: F.col(c) for c in MERGE_COLUMNS if c != "driver_id"},
            )

        changes.merge_into(wh, "demo", "drivers_merge", drop, ["driver_id"], None, merge=merge)
    return wh.read("demo", "drivers_merge").select(*MERGE_COLUMNS)


FIRST_RESULT_COLUMNS = [
    "race_id", "driver_id", "result_id", "constructor_id", "position", "position_text", "position_order", "points", "file_date",
]


def first_published_results(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each race's results as first published: drops only add missing race-driver pairs."""
    source = FeedArchive(spark, raw_dir)
    wh = nightly.open_warehouse(spark, "first-published")
    pair = ["race_id", "driver_id"]
    for d in source.drop_dates("results"):
        drop = source.drop("results", d).select(
            F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), F.col("resultId").alias("result_id"),
            F.col("constructorId").alias("constructor_id"), "position", F.col("positionText").alias("position_text"),
            F.col("positionOrder").alias("position_order"), "points", F.lit(d).alias("file_date"),
        )
        changes.merge_into(
            wh, "published", "first_results", replay.first_row_per_key(drop, pair, ["result_id"]), pair,
            "race_block", fd.race_block(F.col("race_id")), merge=lambda old, new: new.join(old.select(*pair), pair, "left_anti"),
        )
    return wh.read("published", "first_results").select(*FIRST_RESULT_COLUMNS)


# Reference SQL (DuckDB) ------------------------------------------------------

FIRST_PUBLISHED_RESULTS_SQL = """
SELECT raceId AS race_id, driverId AS driver_id, resultId AS result_id, constructorId AS constructor_id, position,
       positionText AS position_text, positionOrder AS position_order, points, file_date
FROM results
QUALIFY row_number() OVER (PARTITION BY raceId, driverId ORDER BY file_date, resultId) = 1
"""

UPDATE_POINTS_WHERE_SQL = f"""
SELECT result_id, race_id, driver_id, position,
       CASE WHEN position <= 10 THEN CAST(11 - position AS FLOAT) ELSE points END AS points
FROM ({PROCESSED_RESULTS_SQL})
"""

DELETE_RESULTS_WHERE_SQL = f"""
SELECT result_id, race_id, driver_id, position, points FROM ({PROCESSED_RESULTS_SQL})
WHERE NOT COALESCE(position > 10, FALSE)
"""

DRIVERS_MERGE_SQL = """
WITH d AS (
  SELECT DISTINCT driverId, dob, struct_extract(name, 'forename') AS forename,
         struct_extract(name, 'surname') AS surname, file_date FROM drivers
),
s AS (
  SELECT *, min(file_date) OVER (PARTITION BY driverId) AS first_seen,
         row_number() OVER (PARTITION BY driverId ORDER BY file_date DESC) AS k
  FROM d
)
SELECT driverId AS driver_id, dob, forename, surname, CAST(first_seen AS DATE) AS created_date,
       CASE WHEN file_date > first_seen THEN CAST(file_date AS DATE) END AS updated_date
FROM s WHERE k = 1
"""
