"""What happened lap by lap: passes on track, elapsed times, and how timing agrees with the published results.

A race's field and its number of laps are bounded, so arrays and windows per
race, lap or driver stay small however many races there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.plans.archive_sql import PROCESSED_LAP_TIMES_SQL, PROCESSED_PIT_STOPS_SQL, PROCESSED_RACES_SQL, PROCESSED_RESULTS_SQL
from paddock.plans.lake import Lake

RACE_DRIVER = ["race_id", "driver_id"]


def overtakes(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Places each driver won and lost on track, rival by rival and lap by lap.

    A driver passes a rival when their order on a lap is the reverse of that on
    the lap before.  Drivers who stop on either lap are left out of it.
    """
    before = Window.partitionBy(*RACE_DRIVER).orderBy("lap")
    stopped = pit_stops.select(*RACE_DRIVER, F.explode(F.array("lap", F.col("lap") + 1)).alias("lap")).distinct()
    moves = lap_times.select(
        *RACE_DRIVER, "lap", F.col("position").alias("now"),
        F.when(F.lag("lap").over(before) == F.col("lap") - 1, F.lag("position").over(before)).alias("was"),
    ).where(F.col("was").isNotNull())
    racing = moves.join(stopped, [*RACE_DRIVER, "lap"], "left_anti")
    field = racing.groupBy("race_id", "lap").agg(F.collect_list(F.struct("driver_id", "was", "now")).alias("field"))
    count = lambda test: F.size(F.filter("field", test))
    passes = F.transform("field", lambda x: F.struct(
        x["driver_id"].alias("driver_id"),
        count(lambda y: (y["was"] < x["was"]) & (y["now"] > x["now"])).alias("passes_made"),
        count(lambda y: (y["was"] > x["was"]) & (y["now"] < x["now"])).alias("passes_lost"),
    ))
    changes = field.select("race_id", F.inline(passes)).where("passes_made + passes_lost > 0")
    everyone = lap_times.select(*RACE_DRIVER, F.lit(0).alias("passes_made"), F.lit(0).alias("passes_lost"))
    return everyone.unionByName(changes).groupBy(*RACE_DRIVER).agg(F.sum("passes_made").alias("passes_made"), F.sum("passes_lost").alias("passes_lost"))


def race_trace(lap_times: DataFrame) -> DataFrame:
    """Elapsed time at the end of every lap, and the gap to the quickest driver at the end of the same lap.

    A missing lap or time leaves the driver's total unknown from there on.
    """
    so_far = Window.partitionBy(*RACE_DRIVER).orderBy("lap").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = F.when(F.col("lap") >= 1, F.col("milliseconds"))
    complete = F.count(counted).over(so_far) == F.col("lap")
    timed = lap_times.select(*RACE_DRIVER, "lap", "position", F.when(complete, F.sum(counted.cast("bigint")).over(so_far)).alias("elapsed_ms"))
    return timed.withColumn("gap_ms", F.col("elapsed_ms") - F.min("elapsed_ms").over(Window.partitionBy("race_id", "lap")))


def timing_reconciliation(results: DataFrame, lap_times: DataFrame) -> DataFrame:
    """Drivers whose published laps, race time or fastest lap disagree with lap-by-lap timing.

    Only timed races are compared.  A driver with laps but no result is listed
    as well, without the result's values.
    """
    timed = lap_times.groupBy(*RACE_DRIVER).agg(
        F.count(F.lit(1)).alias("laps_timed"),
        F.when(F.count("milliseconds") == F.count(F.lit(1)), F.sum(F.col("milliseconds").cast("bigint"))).alias("timed_ms"),
        F.min("milliseconds").alias("_quickest"),
        F.map_from_entries(F.collect_list(F.struct("lap", "milliseconds"))).alias("_times"),
    )
    latest = Window.partitionBy(*RACE_DRIVER).orderBy(F.desc("file_date"), "result_id")
    published = results.select(*RACE_DRIVER, "result_id", "laps", "milliseconds", "fastest_lap", F.row_number().over(latest).alias("_pick"))
    published = published.where("_pick = 1").drop("_pick").join(lap_times.select("race_id").distinct(), "race_id", "left_semi")
    both = published.join(timed, RACE_DRIVER, "full_outer").withColumn("laps_timed", F.coalesce("laps_timed", F.lit(0).cast("bigint")))
    known = F.col("result_id").isNotNull()
    named = F.try_element_at("_times", F.col("fastest_lap"))
    checked = both.select(
        *RACE_DRIVER, "result_id", "laps", "laps_timed", "milliseconds", "timed_ms",
        (~known | ~F.col("laps").cast("bigint").eqNullSafe(F.col("laps_timed"))).alias("laps_differ"),
        (known & F.coalesce(F.col("milliseconds") != F.col("timed_ms"), F.lit(False))).alias("time_differs"),
        (known & F.col("fastest_lap").isNotNull() & F.coalesce(named > F.col("_quickest"), F.lit(True))).alias("fastest_lap_wrong"),
    )
    return checked.where("laps_differ or time_differs or fastest_lap_wrong")


def lap_record_progression(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Every lap that broke its circuit's record, and how long the record stood.

    Each circuit's best lap of a date is found first, so that a circuit that
    hosts many races has one row a day to compare.
    """
    timed = lap_times.where("milliseconds is not null").select(*RACE_DRIVER, "lap", "milliseconds")
    timed = timed.join(races.select("race_id", "circuit_id", F.col("date").alias("race_date")), "race_id")
    days = timed.groupBy("circuit_id", "race_date").agg(F.min("milliseconds").alias("milliseconds"))
    by_date = Window.partitionBy("circuit_id").orderBy("race_date")
    standing = F.min("milliseconds").over(by_date.rowsBetween(Window.unboundedPreceding, -1))
    records = days.withColumn("previous_ms", standing).where("previous_ms is null or milliseconds < previous_ms")
    records = records.withColumn("days_stood", F.date_diff(F.lead("race_date").over(by_date), "race_date"))
    return timed.join(records, ["circuit_id", "race_date", "milliseconds"]).select(
        "circuit_id", "race_date", *RACE_DRIVER, "lap", "milliseconds", "previous_ms", "days_stood"
    )


# Jobs over a feed archive ----------------------------------------------------


def run_overtakes(spark: SparkSession, raw_dir: str) -> DataFrame:
    lake = Lake(spark, raw_dir)
    return overtakes(lake.processed("lap_times"), lake.processed("pit_stops"))


def run_race_trace(spark: SparkSession, raw_dir: str) -> DataFrame:
    return race_trace(Lake(spark, raw_dir).processed("lap_times"))


def run_timing_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    lake = Lake(spark, raw_dir)
    return timing_reconciliation(lake.processed("results"), lake.processed("lap_times"))


def run_lap_record_progression(spark: SparkSession, raw_dir: str) -> DataFrame:
    lake = Lake(spark, raw_dir)
    return lap_record_progression(lake.processed("lap_times"), lake.processed("races"))


# Reference SQL (DuckDB) ------------------------------------------------------

OVERTAKES_SQL = f"""
WITH l AS ({PROCESSED_LAP_TIMES_SQL}), s AS (SELECT DISTINCT race_id, driver_id, lap FROM ({PROCESSED_PIT_STOPS_SQL})),
m AS (
  SELECT n.race_id, n.driver_id, n.lap, p.position AS was, n.position AS now FROM l n
  JOIN l p ON p.race_id = n.race_id AND p.driver_id = n.driver_id AND p.lap = n.lap - 1
  WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.race_id = n.race_id AND s.driver_id = n.driver_id AND s.lap IN (n.lap, n.lap - 1))
),
p AS (SELECT a.race_id, a.driver_id AS winner, b.driver_id AS loser FROM m a JOIN m b USING (race_id, lap) WHERE a.was > b.was AND a.now < b.now)
SELECT race_id, driver_id, (SELECT count(*) FROM p WHERE p.race_id = d.race_id AND winner = driver_id) AS passes_made,
       (SELECT count(*) FROM p WHERE p.race_id = d.race_id AND loser = driver_id) AS passes_lost
FROM (SELECT DISTINCT race_id, driver_id FROM l) d
"""

RACE_TRACE_SQL = f"""
WITH t AS (
  SELECT race_id, driver_id, lap, position,
         CASE WHEN count(milliseconds) OVER w = lap THEN sum(milliseconds) OVER w END AS elapsed_ms
  FROM ({PROCESSED_LAP_TIMES_SQL}) WINDOW w AS (PARTITION BY race_id, driver_id ORDER BY lap)
)
SELECT *, elapsed_ms - min(elapsed_ms) OVER (PARTITION BY race_id, lap) AS gap_ms FROM t
"""

TIMING_RECONCILIATION_SQL = f"""
WITH l AS ({PROCESSED_LAP_TIMES_SQL}),
t AS (
  SELECT race_id, driver_id, count(*) AS laps_timed,
         CASE WHEN count(milliseconds) = count(*) THEN sum(milliseconds) END AS timed_ms, min(milliseconds) AS quickest
  FROM l GROUP BY ALL
),
r AS (
  SELECT * FROM ({PROCESSED_RESULTS_SQL}) WHERE race_id IN (SELECT race_id FROM l)
  QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY file_date DESC, result_id) = 1
),
c AS (
  SELECT race_id, driver_id, r.result_id, r.laps, coalesce(t.laps_timed, 0) AS laps_timed, r.milliseconds, t.timed_ms,
         r.result_id IS NULL OR r.laps IS DISTINCT FROM coalesce(t.laps_timed, 0) AS laps_differ,
         r.result_id IS NOT NULL AND coalesce(r.milliseconds <> t.timed_ms, false) AS time_differs,
         r.result_id IS NOT NULL AND r.fastest_lap IS NOT NULL AND coalesce(f.milliseconds > t.quickest, true) AS fastest_lap_wrong
  FROM r FULL JOIN t USING (race_id, driver_id)
  LEFT JOIN l f ON f.race_id = r.race_id AND f.driver_id = r.driver_id AND f.lap = r.fastest_lap
)
SELECT * FROM c WHERE laps_differ OR time_differs OR fastest_lap_wrong
"""

LAP_RECORD_PROGRESSION_SQL = f"""
WITH t AS (
  SELECT ra.circuit_id, ra.date AS race_date, l.race_id, l.driver_id, l.lap, l.milliseconds
  FROM ({PROCESSED_LAP_TIMES_SQL}) l JOIN ({PROCESSED_RACES_SQL}) ra USING (race_id) WHERE l.milliseconds IS NOT NULL
),
r AS (
  SELECT a.*, (SELECT min(milliseconds) FROM t b WHERE b.circuit_id = a.circuit_id AND b.race_date < a.race_date) AS previous_ms
  FROM t a WHERE milliseconds = (SELECT min(milliseconds) FROM t b WHERE b.circuit_id = a.circuit_id AND b.race_date = a.race_date)
),
k AS (SELECT * FROM r WHERE previous_ms IS NULL OR milliseconds < previous_ms)
SELECT *, date_diff('day', race_date, (SELECT min(race_date) FROM k n WHERE n.circuit_id = k.circuit_id AND n.race_date > k.race_date)) AS days_stood
FROM k
"""
