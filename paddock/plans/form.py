"""Records as they stood on a date: drivers' form before each race, and when titles were decided.

Entries are first summed up per driver and date.  However many races are held,
a driver has at most one such row a day, so not even a driver who enters nearly
every race gathers many rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators import replay
from paddock.plans.archive_sql import PROCESSED_RACES_SQL, PROCESSED_RESULTS_SQL, RACE_RESULTS_SQL
from paddock.plans.lake import Lake


def driver_form(results: DataFrame, races: DataFrame, n: int = 5) -> DataFrame:
    """Each entry with the driver's starts, wins and recent finishes on earlier dates."""
    entries = replay.first_row_per_key(
        results.select("race_id", "driver_id", "result_id", "position", "position_order"), ["race_id", "driver_id"], ["result_id"]
    ).join(races.select("race_id", "circuit_id", "date"), "race_id")
    latest = Window.partitionBy("driver_id", "date").orderBy(F.desc("race_id"))
    finishes = entries.select("driver_id", "date", "race_id", "position_order", F.row_number().over(latest).alias("_k")).where(F.col("_k") <= n)
    finishes = finishes.groupBy("driver_id", "date").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_k", "position_order"))), lambda x: x["position_order"]).alias("finishes")
    )
    days = entries.groupBy("driver_id", "date").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("position") == 1).alias("won"))
    by_date = Window.partitionBy("driver_id").orderBy("date")
    earlier = by_date.rowsBetween(Window.unboundedPreceding, -1)
    # Every date has a finish, so the latest n of them lie on the last n dates.
    recent = F.slice(F.flatten(F.reverse(F.collect_list("finishes").over(by_date.rowsBetween(-n, -1)))), 1, n)
    record = days.join(finishes, ["driver_id", "date"]).select(
        "driver_id", "date",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("starts"),
        F.coalesce(F.sum("won").over(earlier), F.lit(0)).alias("wins"),
        recent.alias("_recent"),
        F.date_diff("date", F.lag("date").over(by_date)).alias("days_since"),
    )
    there = Window.partitionBy("driver_id", "circuit_id").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    at_circuit = entries.groupBy("driver_id", "circuit_id", "date").agg(F.count(F.lit(1)).alias("n")).select(
        F.col("driver_id").alias("_driver"), F.col("circuit_id").alias("_at"), F.col("date").alias("_date"),
        F.coalesce(F.sum("n").over(there), F.lit(0)).alias("circuit_starts"),
    )
    total = F.aggregate("_recent", F.lit(0.0), lambda a, x: a + x)
    return (
        entries.select("race_id", "driver_id", "circuit_id", "date")
        .join(record, ["driver_id", "date"])
        .join(at_circuit, (F.col("driver_id") == F.col("_driver")) & (F.col("date") == F.col("_date")) & F.col("circuit_id").eqNullSafe(F.col("_at")))
        .select("race_id", "driver_id", "starts", "wins", "circuit_starts", F.when(F.size("_recent") > 0, total / F.size("_recent")).alias("recent_order"), "days_since")
    )


def title_decided(race_results: DataFrame, races: DataFrame) -> DataFrame:
    """Champion of every finished season, and the date from which no rival could catch up.

    A season is finished when none of its races lies on or after the date of
    the drop that ``races`` come from.  Every race still to come can give a rival
    as many points as its best entry got.
    """
    running = races.where(F.col("date") >= F.to_date("file_date")).select("race_year").distinct()
    rows = race_results.join(running, "race_year", "left_anti").select(
        "race_year", F.col("result_race_id").alias("race_id"), F.col("race_date").alias("date"), "driver_id", F.coalesce(F.col("points").cast("double"), F.lit(0.0)).alias("points")
    )
    daily = rows.groupBy("race_year", "driver_id", "date").agg(F.sum("points").alias("points"))
    totals = daily.groupBy("race_year", "driver_id").agg(F.sum("points").alias("points"))
    best = totals.groupBy("race_year").agg(F.max(F.struct("points", "driver_id")).alias("_first"), F.max("points").alias("champion_points"))
    level = totals.join(best, "race_year").where(F.col("points") == F.col("champion_points")).groupBy("race_year").agg(F.count(F.lit(1)).alias("_level"))
    champions = best.join(level, "race_year").select(
        "race_year", "champion_points", F.when(F.col("_level") == 1, F.col("_first.driver_id")).alias("champion_id")
    )

    # One row per season and date: the champion's lead over a rival without points, less what is still open.
    dates = rows.groupBy("race_year", "date", "race_id").agg(F.max("points").alias("most")).groupBy("race_year", "date").agg(
        F.sum("most").alias("most"), F.count(F.lit(1)).alias("races")
    )
    own = daily.join(champions.where("champion_id is not null"), "race_year").where("driver_id = champion_id").select("race_year", "date", F.col("points").alias("_own"))
    in_order = Window.partitionBy("race_year").orderBy("date")
    later = in_order.rowsBetween(1, Window.unboundedFollowing)
    margins = dates.join(own, ["race_year", "date"], "left").select(
        "race_year", "date",
        (F.coalesce(F.sum("_own").over(in_order), F.lit(0.0)) - F.coalesce(F.sum("most").over(later), F.lit(0.0))).alias("margin"),
        F.coalesce(F.sum("races").over(later), F.lit(0)).alias("races_left"),
    )
    season = margins.groupBy("race_year").agg(F.array_sort(F.collect_list(F.struct("date", "margin", "races_left"))).alias("_dates"))

    # A rival's points stay the same until their next date; find the last date on which they were enough.
    rivals = daily.join(champions.where("champion_id is not null"), "race_year").where("driver_id != champion_id")
    by_date = Window.partitionBy("race_year", "driver_id").orderBy("date")
    spans = rivals.select("race_year", "date", F.sum("points").over(by_date).alias("has"), F.lead("date").over(by_date).alias("until"), F.row_number().over(by_date).alias("_k"))
    first = spans.where("_k = 1").select("race_year", F.lit(None).cast("date").alias("date"), F.lit(0.0).alias("has"), F.col("date").alias("until"))
    spans = spans.drop("_k").unionByName(first)
    open_on = F.filter("_dates", lambda x: (
        (F.col("date").isNull() | (x["date"] >= F.col("date"))) & (F.col("until").isNull() | (x["date"] < F.col("until"))) & (x["margin"] <= F.col("has"))
    ))
    undecided = spans.join(season, "race_year").select("race_year", F.array_max(F.transform(open_on, lambda x: x["date"])).alias("_last"))
    undecided = undecided.groupBy("race_year").agg(F.max("_last").alias("_last"))
    decided = F.get(F.filter("_dates", lambda x: F.col("_last").isNull() | (x["date"] > F.col("_last"))), F.lit(0))
    known = F.col("champion_id").isNotNull()
    return champions.join(season, "race_year").join(undecided, "race_year", "left").select(
        "race_year", "champion_id", "champion_points", F.when(known, decided["date"]).alias("decided_on"), F.when(known, decided["races_left"]).alias("races_left")
    )


# Jobs over a feed archive ----------------------------------------------------


def run_driver_form(spark: SparkSession, raw_dir: str, n: int = 5) -> DataFrame:
    lake = Lake(spark, raw_dir)
    return driver_form(lake.processed("results"), lake.processed("races"), n)


def run_title_decided(spark: SparkSession, raw_dir: str) -> DataFrame:
    lake = Lake(spark, raw_dir)
    return title_decided(lake.race_results(), lake.processed("races"))


# Reference SQL (DuckDB) ------------------------------------------------------

DRIVER_FORM_SQL = f"""
WITH e AS (
  SELECT r.race_id, r.driver_id, r.position, r.position_order, ra.circuit_id, ra.date
  FROM ({PROCESSED_RESULTS_SQL}) r JOIN ({PROCESSED_RACES_SQL}) ra USING (race_id)
  QUALIFY row_number() OVER (PARTITION BY r.race_id, r.driver_id ORDER BY result_id) = 1
),
p AS (
  SELECT a.race_id, a.driver_id, a.date, a.circuit_id, b.race_id AS earlier, b.date AS earlier_date, b.position, b.position_order,
         b.circuit_id AS earlier_circuit,
         row_number() OVER (PARTITION BY a.race_id, a.driver_id ORDER BY b.date DESC, b.race_id DESC) AS k
  FROM e a LEFT JOIN e b ON b.driver_id = a.driver_id AND b.date < a.date
)
SELECT race_id, driver_id, count(earlier) AS starts, count(*) FILTER (position = 1) AS wins,
       count(*) FILTER (earlier_circuit = circuit_id) AS circuit_starts, avg(position_order) FILTER (k <= 5) AS recent_order,
       date_diff('day', max(earlier_date), date) AS days_since
FROM p GROUP BY race_id, driver_id, date
"""

TITLE_DECIDED_SQL = f"""
WITH ra AS ({PROCESSED_RACES_SQL}),
r AS (
  SELECT race_year, result_race_id, race_date, driver_id, CAST(points AS DOUBLE) AS points FROM ({RACE_RESULTS_SQL})
  WHERE race_year NOT IN (SELECT race_year FROM ra WHERE date >= CAST(file_date AS DATE))
),
t AS (SELECT race_year, driver_id, sum(points) AS total FROM r GROUP BY ALL),
c AS (SELECT race_year, max(total) AS champion_points, arg_max(driver_id, total) AS d, count(*) FILTER (total = m) AS level
      FROM (SELECT *, max(total) OVER (PARTITION BY race_year) AS m FROM t) GROUP BY race_year),
q AS (SELECT race_year, result_race_id, race_date, max(points) AS most FROM r GROUP BY ALL),
days AS (SELECT DISTINCT race_year, race_date FROM q),
s AS (
  SELECT days.race_year, days.race_date, t.driver_id,
         coalesce((SELECT sum(points) FROM r WHERE r.race_year = t.race_year AND r.driver_id = t.driver_id AND r.race_date <= days.race_date), 0) AS so_far
  FROM days JOIN t USING (race_year)
),
o AS (SELECT d.race_year, d.race_date, coalesce(sum(most), 0) AS still_open, count(most) AS races_left
      FROM days d LEFT JOIN q ON q.race_year = d.race_year AND q.race_date > d.race_date GROUP BY ALL),
ok AS (
  SELECT o.race_year, o.race_date, o.races_left FROM o JOIN c USING (race_year) JOIN s a ON a.race_year = o.race_year AND a.race_date = o.race_date AND a.driver_id = c.d
  WHERE c.level = 1 AND NOT EXISTS (
    SELECT 1 FROM s b WHERE b.race_year = o.race_year AND b.race_date = o.race_date AND b.driver_id <> c.d AND a.so_far <= b.so_far + o.still_open)
)
SELECT race_year, CASE WHEN level = 1 THEN d END AS champion_id, champion_points, min(ok.race_date) AS decided_on, arg_min(ok.races_left, ok.race_date) AS races_left
FROM c LEFT JOIN ok USING (race_year) GROUP BY ALL
"""
