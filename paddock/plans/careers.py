"""Careers, circuits, teams and seasons: aggregates across many races.

Counting distinct races under several conditions is done in two steps: one
aggregation to a row per (driver, race) carrying the conditions, then one
per driver.  Both combine map-side, so a driver who enters nearly every race
is pre-aggregated in every task instead of landing whole in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.plans.archive_sql import (
    PROCESSED_CIRCUITS_SQL,
    PROCESSED_QUALIFYING_SQL,
    PROCESSED_RACES_SQL,
    PROCESSED_RESULTS_SQL,
    RACE_RESULTS_SQL,
)
from paddock.plans.lake import Lake


def driver_career_summary(results: DataFrame, races: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Starts, wins, podiums, poles, points and first and last season per driver."""
    known = results.join(races.select("race_id", "race_year"), ["race_id"])
    per_race = known.groupBy("driver_id", "race_id").agg(
        F.first("race_year").alias("race_year"),
        F.min("position").alias("best_position"),
        F.sum("points").alias("points"),
    )
    career = per_race.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("starts"),
        F.count_if(F.col("best_position") == 1).alias("wins"),
        F.count_if(F.col("best_position") <= 3).alias("podiums"),
        F.sum("points").alias("points"),
        F.min("race_year").alias("first_year"),
        F.max("race_year").alias("last_year"),
    )
    poles = (
        qualifying.where(F.col("position") == 1)
        .select("driver_id", "race_id").distinct()
        .groupBy("driver_id").agg(F.count(F.lit(1)).alias("poles"))
    )
    return career.join(poles, ["driver_id"], "left").select(
        "driver_id", "starts", "wins", "podiums",
        F.coalesce("poles", F.lit(0)).cast("bigint").alias("poles"),
        F.col("points").cast("double").alias("points"), "first_year", "last_year",
    )


def circuit_summary(circuits: DataFrame, races: DataFrame, results: DataFrame) -> DataFrame:
    """Per circuit: races held, races with results, distinct winners and the top winner."""
    race_circuit = races.select("race_id", "circuit_id")
    held = race_circuit.groupBy("circuit_id").agg(F.count(F.lit(1)).alias("races_held"))
    with_results = (
        race_circuit.join(results.select("race_id").distinct(), ["race_id"], "left_semi")
        .groupBy("circuit_id").agg(F.count(F.lit(1)).alias("races_with_results"))
    )
    wins = (
        results.where(F.col("position") == 1).select("race_id", "driver_id").distinct()
        .join(race_circuit, ["race_id"])
        .groupBy("circuit_id", "driver_id").agg(F.count(F.lit(1)).alias("wins"))
    )
    winners = wins.groupBy("circuit_id").agg(
        F.count(F.lit(1)).alias("distinct_winners"),
        F.min(F.struct(F.negative("wins").alias("neg_wins"), F.col("driver_id"))).alias("_top"),
    )
    out = (
        circuits.select("circuit_id", "name")
        .join(held, ["circuit_id"], "left")
        .join(with_results, ["circuit_id"], "left")
        .join(winners, ["circuit_id"], "left")
    )
    return out.select(
        "circuit_id", "name",
        F.coalesce("races_held", F.lit(0)).cast("bigint").alias("races_held"),
        F.coalesce("races_with_results", F.lit(0)).cast("bigint").alias("races_with_results"),
        F.coalesce("distinct_winners", F.lit(0)).cast("bigint").alias("distinct_winners"),
        F.col("_top.driver_id").alias("top_winner"),
        F.coalesce(F.negative(F.col("_top.neg_wins")), F.lit(0)).cast("bigint").alias("top_wins"),
    )


def ordered_pairs(members, key: str):
    """All (a, b) pairs of a small array of structs with ``a.key < b.key``.

    Used on groups whose size is bounded by a race's field (a team's cars,
    a race's finishers), so the pairs never grow with the archive.
    """
    pairs = F.flatten(F.transform(members, lambda a: F.transform(members, lambda b: F.struct(a.alias("a"), b.alias("b")))))
    return F.filter(pairs, lambda p: p["a"][key] < p["b"][key])


def teammate_head_to_head(results: DataFrame, races: DataFrame) -> DataFrame:
    """How often each of two teammates finished ahead of the other, per season and team.

    Each (race, team) entry list is gathered once (a handful of cars) and
    paired in place, so the results are read and shuffled once; the pairs
    are bounded by the field size and do not grow with the archive.
    """
    entries = results.groupBy("race_id", "constructor_id", "driver_id").agg(F.min("position_order").alias("po"))
    cars = entries.groupBy("race_id", "constructor_id").agg(
        F.collect_list(F.struct("driver_id", "po")).alias("cars")
    )
    pairs = cars.select("race_id", "constructor_id", F.explode(ordered_pairs(F.col("cars"), "driver_id")).alias("p"))
    with_year = pairs.join(races.select("race_id", "race_year"), ["race_id"])
    return with_year.groupBy(
        "race_year", "constructor_id",
        F.col("p.a.driver_id").alias("driver_a"), F.col("p.b.driver_id").alias("driver_b"),
    ).agg(
        F.count(F.lit(1)).alias("races_together"),
        F.count_if(F.col("p.a.po") < F.col("p.b.po")).alias("a_ahead"),
        F.count_if(F.col("p.b.po") < F.col("p.a.po")).alias("b_ahead"),
    )


def constructor_reliability(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per season and team: entries, unclassified finishes and their share."""
    known = results.join(races.select("race_id", "race_year"), ["race_id"])
    agg = known.groupBy("race_year", "constructor_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("position").isNull()).alias("unclassified"),
    )
    return agg.withColumn("unclassified_rate", F.col("unclassified") / F.col("entries"))


def pole_conversion(qualifying: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    """Per season: races with a pole driver, and those the pole driver won."""
    poles = qualifying.where(F.col("position") == 1).select("race_id", "driver_id").distinct()
    winners = results.where(F.col("position") == 1).select("race_id", "driver_id").distinct()
    converted = poles.join(winners, ["race_id", "driver_id"], "left_semi").select("race_id").distinct()
    pole_races = poles.select("race_id").distinct()
    flagged = pole_races.join(converted.withColumn("_won", F.lit(True)), ["race_id"], "left")
    per_year = flagged.join(races.select("race_id", "race_year"), ["race_id"]).groupBy("race_year").agg(
        F.count(F.lit(1)).alias("pole_races"),
        F.count_if(F.col("_won").isNotNull()).alias("converted"),
    )
    return per_year.withColumn("rate", F.col("converted") / F.col("pole_races"))


def championship_progression(race_results: DataFrame) -> DataFrame:
    """Running season points per driver after each race date.

    Rows are first reduced to one per (season, date, driver), so the running
    sum's window holds at most one row per day of a season per driver.
    """
    daily = race_results.groupBy("race_year", "race_date", "driver_name").agg(
        F.sum("points").alias("points_on_date")
    )
    w = Window.partitionBy("race_year", "driver_name").orderBy("race_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.withColumn("cumulative_points", F.sum("points_on_date").over(w))


def distinct_drivers_per_season(results: DataFrame, races: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per season: exact result rows and a HyperLogLog estimate of distinct drivers."""
    known = results.select("race_id", "driver_id").join(races.select("race_id", "race_year"), ["race_id"])
    return known.groupBy("race_year").agg(
        F.count(F.lit(1)).alias("result_rows"),
        F.approx_count_distinct("driver_id", rsd).cast("double").alias("drivers_estimate"),
    )


# Jobs over a feed archive ----------------------------------------------------


def run_driver_career_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    lake = Lake(spark, raw_dir)
    return driver_career_summary(lake.processed("results"), lake.processed("races"), lake.processed("qualifying"))


def run_circuit_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    lake = Lake(spark, raw_dir)
    return circuit_summary(lake.processed("circuits"), lake.processed("races"), lake.processed("results"))


def run_teammate_head_to_head(spark: SparkSession, raw_dir: str) -> DataFrame:
    lake = Lake(spark, raw_dir)
    return teammate_head_to_head(lake.processed("results"), lake.processed("races"))


def run_constructor_reliability(spark: SparkSession, raw_dir: str) -> DataFrame:
    lake = Lake(spark, raw_dir)
    return constructor_reliability(lake.processed("results"), lake.processed("races"))


def run_pole_conversion(spark: SparkSession, raw_dir: str) -> DataFrame:
    lake = Lake(spark, raw_dir)
    return pole_conversion(lake.processed("qualifying"), lake.processed("results"), lake.processed("races"))


def run_championship_progression(spark: SparkSession, raw_dir: str) -> DataFrame:
    return championship_progression(Lake(spark, raw_dir).race_results())


def run_distinct_drivers_per_season(spark: SparkSession, raw_dir: str) -> DataFrame:
    lake = Lake(spark, raw_dir)
    return distinct_drivers_per_season(lake.processed("results"), lake.processed("races"))


# Reference SQL (DuckDB) ------------------------------------------------------

DRIVER_CAREER_SUMMARY_SQL = f"""
WITH r AS (SELECT r.*, ra.race_year FROM ({PROCESSED_RESULTS_SQL}) r JOIN ({PROCESSED_RACES_SQL}) ra USING (race_id)),
c AS (
  SELECT driver_id, count(DISTINCT race_id) AS starts,
         count(DISTINCT CASE WHEN position = 1 THEN race_id END) AS wins,
         count(DISTINCT CASE WHEN position <= 3 THEN race_id END) AS podiums,
         CAST(sum(points) AS DOUBLE) AS points, min(race_year) AS first_year, max(race_year) AS last_year
  FROM r GROUP BY driver_id
),
p AS (SELECT driver_id, count(DISTINCT race_id) AS poles FROM ({PROCESSED_QUALIFYING_SQL}) WHERE position = 1 GROUP BY driver_id)
SELECT c.driver_id, starts, wins, podiums, COALESCE(poles, 0) AS poles, points, first_year, last_year
FROM c LEFT JOIN p USING (driver_id)
"""

CIRCUIT_SUMMARY_SQL = f"""
WITH ra AS ({PROCESSED_RACES_SQL}), res AS ({PROCESSED_RESULTS_SQL}),
held AS (SELECT circuit_id, count(*) AS races_held FROM ra GROUP BY circuit_id),
wr AS (SELECT circuit_id, count(*) AS races_with_results FROM ra WHERE race_id IN (SELECT race_id FROM res) GROUP BY circuit_id),
w AS (
  SELECT ra.circuit_id, x.driver_id, count(*) AS wins
  FROM (SELECT DISTINCT race_id, driver_id FROM res WHERE position = 1) x JOIN ra USING (race_id)
  GROUP BY ra.circuit_id, x.driver_id
),
dw AS (SELECT circuit_id, count(*) AS distinct_winners FROM w GROUP BY circuit_id),
tw AS (
  SELECT circuit_id, driver_id AS top_winner, wins AS top_wins FROM (
    SELECT *, row_number() OVER (PARTITION BY circuit_id ORDER BY wins DESC, driver_id) AS k FROM w) WHERE k = 1
)
SELECT c.circuit_id, c.name, COALESCE(races_held, 0) AS races_held,
       COALESCE(races_with_results, 0) AS races_with_results,
       COALESCE(distinct_winners, 0) AS distinct_winners, top_winner, COALESCE(top_wins, 0) AS top_wins
FROM ({PROCESSED_CIRCUITS_SQL}) c
LEFT JOIN held USING (circuit_id) LEFT JOIN wr USING (circuit_id)
LEFT JOIN dw USING (circuit_id) LEFT JOIN tw USING (circuit_id)
"""

TEAMMATE_HEAD_TO_HEAD_SQL = f"""
WITH e AS (
  SELECT race_id, constructor_id, driver_id, min(position_order) AS po
  FROM ({PROCESSED_RESULTS_SQL}) GROUP BY ALL
), y AS (SELECT e.*, ra.race_year FROM e JOIN ({PROCESSED_RACES_SQL}) ra USING (race_id))
SELECT a.race_year, a.constructor_id, a.driver_id AS driver_a, b.driver_id AS driver_b,
       count(*) AS races_together, count(*) FILTER (WHERE a.po < b.po) AS a_ahead,
       count(*) FILTER (WHERE b.po < a.po) AS b_ahead
FROM y a JOIN y b ON a.race_id = b.race_id AND a.constructor_id = b.constructor_id AND a.driver_id < b.driver_id
GROUP BY ALL
"""

CONSTRUCTOR_RELIABILITY_SQL = f"""
SELECT ra.race_year, r.constructor_id, count(*) AS entries,
       count(*) FILTER (WHERE r.position IS NULL) AS unclassified,
       (count(*) FILTER (WHERE r.position IS NULL)) / count(*) AS unclassified_rate
FROM ({PROCESSED_RESULTS_SQL}) r JOIN ({PROCESSED_RACES_SQL}) ra USING (race_id)
GROUP BY ALL
"""

POLE_CONVERSION_SQL = f"""
WITH p AS (SELECT DISTINCT race_id, driver_id FROM ({PROCESSED_QUALIFYING_SQL}) WHERE position = 1),
w AS (SELECT DISTINCT race_id, driver_id FROM ({PROCESSED_RESULTS_SQL}) WHERE position = 1),
pr AS (
  SELECT race_id, bool_or(EXISTS (SELECT 1 FROM w WHERE w.race_id = p.race_id AND w.driver_id = p.driver_id)) AS won
  FROM p GROUP BY race_id
)
SELECT ra.race_year, count(*) AS pole_races, count(*) FILTER (WHERE won) AS converted,
       (count(*) FILTER (WHERE won)) / count(*) AS rate
FROM pr JOIN ({PROCESSED_RACES_SQL}) ra USING (race_id) GROUP BY ra.race_year
"""

CHAMPIONSHIP_PROGRESSION_SQL = f"""
WITH d AS (
  SELECT race_year, race_date, driver_name, sum(points) AS points_on_date
  FROM ({RACE_RESULTS_SQL}) GROUP BY ALL
)
SELECT *, sum(points_on_date) OVER (PARTITION BY race_year, driver_name ORDER BY race_date
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_points
FROM d
"""

# Exact distinct counts; the job's estimates must lie within 5% of these.
DISTINCT_DRIVERS_PER_SEASON_SQL = f"""
SELECT ra.race_year, count(*) AS result_rows, CAST(count(DISTINCT r.driver_id) AS DOUBLE) AS drivers_estimate
FROM ({PROCESSED_RESULTS_SQL}) r JOIN ({PROCESSED_RACES_SQL}) ra USING (race_id) GROUP BY ra.race_year
"""
