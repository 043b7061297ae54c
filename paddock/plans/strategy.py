"""Race strategy: stops made to get past a rival, and phases in which the whole field was slowed down.

Stops and laps are gathered per race and driver or per race and lap, groups
that a race's length and field bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.plans.archive_sql import PROCESSED_LAP_TIMES_SQL, PROCESSED_PIT_STOPS_SQL
from paddock.plans.lake import Lake

RACE_DRIVER = ["race_id", "driver_id"]


def undercuts(lap_times: DataFrame, pit_stops: DataFrame, window: int = 5) -> DataFrame:
    """Every stop made before the car directly ahead stopped too, and whether it won the place.

    The rival answers within ``window`` laps.  The order is compared one lap
    after that, so neither may stop again until then and both must be timed on it.
    """
    order = F.map_from_entries(F.collect_list(F.struct("lap", "position")))
    cars = lap_times.groupBy(*RACE_DRIVER).agg(order.alias("places")).join(
        pit_stops.groupBy(*RACE_DRIVER).agg(F.array_sort(F.collect_set("lap")).alias("stops")), RACE_DRIVER
    )
    own = cars.select(*RACE_DRIVER, "places", "stops", F.explode("stops").alias("lap"))
    own = own.withColumn("ahead", F.try_element_at("places", F.col("lap") - 1) - 1).where("ahead is not null")
    ahead = lap_times.select("race_id", (F.col("lap") + 1).alias("lap"), F.col("position").alias("ahead"), F.col("driver_id").alias("rival_id"))
    rivals = cars.select("race_id", F.col("driver_id").alias("rival_id"), F.col("places").alias("rival_places"), F.col("stops").alias("rival_stops"))
    answer = F.array_min(F.filter("rival_stops", lambda x: x > F.col("lap")))
    pairs = own.join(ahead, ["race_id", "lap", "ahead"]).join(rivals, ["race_id", "rival_id"]).withColumn("rival_lap", answer)
    after = F.col("rival_lap") + 1
    attempts = pairs.where(
        (F.col("rival_lap") <= F.col("lap") + window)
        & ~F.array_contains("rival_stops", F.col("lap"))
        & ~F.array_contains("rival_stops", after)
        & ~F.exists("stops", lambda x: (x > F.col("lap")) & (x <= after))
    )
    place, rival_place = F.try_element_at("places", after), F.try_element_at("rival_places", after)
    return attempts.select(*RACE_DRIVER, "lap", "rival_id", "rival_lap", (place < rival_place).alias("succeeded")).where("succeeded is not null")


def neutralised_periods(lap_times: DataFrame, slack: float = 0.2) -> DataFrame:
    """Unbroken runs of laps on which more than half of the timed drivers were slow.

    A lap is slow if it takes over ``1 + slack`` times the driver's lower-median lap of the race.
    """
    normal = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY milliseconds) OVER (PARTITION BY race_id, driver_id)").cast("int")
    timed = lap_times.where("milliseconds is not null").select(*RACE_DRIVER, "lap", "milliseconds", normal.alias("normal"))
    laps = timed.groupBy("race_id", "lap").agg(
        F.collect_list("driver_id").alias("drivers"),
        F.count_if(F.col("milliseconds") > F.lit(1 + slack) * F.col("normal")).alias("slow"),
        F.sum((F.col("milliseconds") - F.col("normal")).cast("bigint")).alias("lost_ms"),
    ).where(2 * F.col("slow") > F.size("drivers"))
    run = F.col("lap") - F.row_number().over(Window.partitionBy("race_id").orderBy("lap"))
    return laps.withColumn("run", run).groupBy("race_id", "run").agg(
        F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"),
        F.size(F.array_distinct(F.flatten(F.collect_list("drivers")))).cast("bigint").alias("drivers"),
        F.sum("lost_ms").alias("lost_ms"),
    ).drop("run")


# Jobs over a feed archive ----------------------------------------------------


def run_undercuts(spark: SparkSession, raw_dir: str, window: int = 5) -> DataFrame:
    lake = Lake(spark, raw_dir)
    return undercuts(lake.processed("lap_times"), lake.processed("pit_stops"), window)


def run_neutralised_periods(spark: SparkSession, raw_dir: str, slack: float = 0.2) -> DataFrame:
    return neutralised_periods(Lake(spark, raw_dir).processed("lap_times"), slack)


# Reference SQL (DuckDB) ------------------------------------------------------

UNDERCUTS_SQL = f"""
WITH l AS ({PROCESSED_LAP_TIMES_SQL}), s AS (SELECT DISTINCT race_id, driver_id, lap FROM ({PROCESSED_PIT_STOPS_SQL})),
a AS (
  SELECT s.race_id, s.driver_id, s.lap, r.driver_id AS rival_id,
         (SELECT min(n.lap) FROM s n WHERE n.race_id = s.race_id AND n.driver_id = r.driver_id AND n.lap > s.lap) AS rival_lap
  FROM s JOIN l d ON d.race_id = s.race_id AND d.driver_id = s.driver_id AND d.lap = s.lap - 1
  JOIN l r ON r.race_id = s.race_id AND r.lap = s.lap - 1 AND r.position = d.position - 1
)
SELECT a.*, x.position < y.position AS succeeded FROM a
JOIN l x ON x.race_id = a.race_id AND x.driver_id = a.driver_id AND x.lap = a.rival_lap + 1
JOIN l y ON y.race_id = a.race_id AND y.driver_id = a.rival_id AND y.lap = a.rival_lap + 1
WHERE a.rival_lap <= a.lap + 5
  AND NOT EXISTS (SELECT 1 FROM s WHERE s.race_id = a.race_id AND s.driver_id = a.rival_id AND s.lap IN (a.lap, a.rival_lap + 1))
  AND NOT EXISTS (SELECT 1 FROM s WHERE s.race_id = a.race_id AND s.driver_id = a.driver_id AND s.lap > a.lap AND s.lap <= a.rival_lap + 1)
"""

NEUTRALISED_PERIODS_SQL = f"""
WITH l AS (SELECT * FROM ({PROCESSED_LAP_TIMES_SQL}) WHERE milliseconds IS NOT NULL),
m AS (SELECT race_id, driver_id, quantile_disc(milliseconds, 0.5) AS normal FROM l GROUP BY ALL),
t AS (SELECT l.*, m.normal FROM l JOIN m USING (race_id, driver_id)),
n AS (SELECT race_id, lap FROM t GROUP BY ALL HAVING 2 * count(*) FILTER (5 * milliseconds > 6 * normal) > count(*)),
r AS (SELECT *, lap - row_number() OVER (PARTITION BY race_id ORDER BY lap) AS run FROM n)
SELECT race_id, min(lap) AS first_lap, max(lap) AS last_lap, count(DISTINCT driver_id) AS drivers,
       CAST(sum(milliseconds - normal) AS BIGINT) AS lost_ms
FROM r JOIN t USING (race_id, lap) GROUP BY race_id, run
"""
