"""Driver ratings and a finishing model learned from the archive.

* ``head_to_head_pagerank``: PageRank on the graph where each driver points
  at the drivers who finished ahead of them, weighted by how often; the
  power iteration works on race entries with running sums, never on pairs.
* ``driver_team_effects``: how much of beating rivals is owed to the driver and
  how much to the team, from all entries at once;
* ``points_finish_model``: the chance of a top-ten finish from facts known
  before the start, learned with Spark ML's distributed logistic regression
  on earlier seasons and applied to later ones.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators import replay, sinks
from paddock.plans.lake import Lake
from paddock.session import run_folder


def finishing_order(results: DataFrame) -> DataFrame:
    """Per race and driver, the best (lowest) classified order."""
    return results.groupBy("race_id", "driver_id").agg(F.min("position_order").alias("po"))


def head_to_head_pagerank(results: DataFrame, damping: float = 0.85, tol: float = 1e-9,
                          max_iter: int = 1000) -> DataFrame:
    """PageRank where each driver passes score to the drivers who finished ahead.

    The edge weight w(a, b) counts the races where b finished ahead of a.
    Edges are never materialized: in each race, what reaches b is the sum of
    the shares of everyone who finished behind b, a running sum over the
    race's finishing order.  A step is therefore a join of the entries with
    the scores, two windows per race (a field of a few dozen) and a sum per
    driver.  Drivers never beaten spread their score evenly; scores sum to
    1.  Each step's scores are written to the run's staging folder and read
    back, so the plan does not grow with the steps and a lost executor
    recomputes one step at most; only two sums per step (the change and the
    undistributed mass) reach the driver.
    """
    spark = results.sparkSession
    root = run_folder(spark, "pagerank")
    graph, steps = sinks.Warehouse(spark, f"{root}/graph"), sinks.Warehouse(spark, f"{root}/steps")
    in_race = Window.partitionBy("race_id").orderBy("po")
    entries = finishing_order(results).withColumn("ahead", F.rank().over(in_race) - 1)
    out_w = entries.groupBy("driver_id").agg(F.sum("ahead").alias("out_w"))
    entries = graph.stage(entries.join(out_w, ["driver_id"]).select("race_id", "driver_id", "po", "out_w"), "entries")
    n = out_w.count()
    if n == 0:
        return out_w.select("driver_id", F.lit(None).cast("double").alias("score"))
    scores = steps.stage(
        out_w.select("driver_id", (F.col("out_w") > 0).alias("has_out"), F.lit(1.0 / n).alias("score")), "scores"
    )
    dangling = scores.where(~F.col("has_out")).agg(F.coalesce(F.sum("score"), F.lit(0.0))).first()[0]
    behind = Window.partitionBy("race_id").orderBy(F.desc("po")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    tied = Window.partitionBy("race_id", "po")
    for _ in range(max_iter):
        shares = entries.join(scores.select("driver_id", "score"), ["driver_id"]).withColumn(
            "share", F.when(F.col("out_w") > 0, F.col("score") / F.col("out_w")).otherwise(F.lit(0.0))
        )
        received = shares.select(
            "driver_id", (F.sum("share").over(behind) - F.sum("share").over(tied)).alias("inflow")
        ).groupBy("driver_id").agg(F.sum("inflow").alias("inflow"))
        base = (1.0 - damping) / n + damping * dangling / n
        fresh = steps.stage(
            scores.join(received, ["driver_id"], "left").select(
                "driver_id", "has_out", F.col("score").alias("old"),
                (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("score"),
            ),
            "scores",
        )
        stats = fresh.agg(
            F.sum(F.abs(F.col("score") - F.col("old"))).alias("change"),
            F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("score"))), F.lit(0.0)).alias("dangling"),
        ).first()
        scores = fresh.select("driver_id", "has_out", "score")
        dangling = stats["dangling"]
        steps.release_staged(keep_last=1)
        if stats["change"] < tol:
            return scores.select("driver_id", "score")
    raise RuntimeError(f"scores still changed by {tol} or more after {max_iter} steps")


# Driver and team effects -----------------------------------------------------


def shares_beaten(results: DataFrame) -> DataFrame:
    """Per entry, the share of the race's other entries that finished behind it; races with one entry are left out."""
    entries = replay.first_row_per_key(results, ["race_id", "driver_id"], ["result_id"])
    behind = Window.partitionBy("race_id").orderBy(F.desc("position_order")).rangeBetween(Window.unboundedPreceding, -1)
    others = F.count(F.lit(1)).over(Window.partitionBy("race_id")) - 1
    rated = entries.select("driver_id", "constructor_id", F.count(F.lit(1)).over(behind).alias("beaten"), others.alias("others"))
    return rated.where("others > 0").select("driver_id", "constructor_id", (F.col("beaten") / F.col("others")).alias("share"))


def driver_team_effects(results: DataFrame, tolerance: float = 1e-6, max_steps: int = 2000) -> DataFrame:
    """Ratings of drivers and teams that together explain best who beats whom.

    An entry's expected share of beaten rivals is the overall mean plus an
    effect of its driver and one of its team: a least-squares fit with the
    squares of all effects added, which has exactly one solution.

    Entries are first summed up per driver and team.  Given the teams' effects,
    each driver's follows directly, which leaves equations for the teams alone.
    Conjugate gradients solve them: a step sends the teams' current direction to
    the drivers and back by two joins, writes it, and brings one row of sums to
    the driver program.  No effect is then off by more than ``tolerance``, since
    added squares keep the error below the length of the remaining residual.
    """
    wh = sinks.Warehouse(results.sparkSession, run_folder(results.sparkSession, "team-effects"))
    steps = wh.session()
    pairs = shares_beaten(results).groupBy("driver_id", "constructor_id").agg(F.count(F.lit(1)).alias("n"), F.sum("share").alias("y"))
    pairs = wh.stage(pairs, "pairs")
    mean = pairs.agg(F.sum("y") / F.sum("n")).first()[0] or 0.0
    pairs = pairs.withColumn("y", F.col("y") - mean * F.col("n"))

    def by_driver(rows: DataFrame, value: Column) -> DataFrame:
        return rows.groupBy("driver_id").agg((F.sum(value) / (F.sum("n") + 1)).alias("d"))

    def by_team(drivers: DataFrame, own: Column) -> DataFrame:
        """Per team, the sum of ``own`` less what its drivers account for."""
        rows = pairs.join(drivers, "driver_id")
        return rows.groupBy("constructor_id").agg(F.sum(own - F.col("n") * F.col("d")).alias("value"), F.sum("n").alias("n"))

    # t: effects, r: what is left to explain, p: direction of the next step; r is scaled by each team's entries.
    scaled = F.col("r") / (F.col("n") + 1)
    teams = by_team(by_driver(pairs, F.col("y")), F.col("y")).select("constructor_id", "n", F.lit(0.0).alias("t"), F.col("value").alias("r"))
    teams = steps.stage(teams.withColumn("p", scaled), "teams")
    left = teams.agg(F.sum(F.col("r") * scaled).alias("rz"), F.sum(F.col("r") * F.col("r")).alias("rr")).first()
    for _ in range(max_steps):
        if (left["rr"] or 0.0) <= tolerance**2:
            break
        directed = pairs.join(teams.select("constructor_id", "p"), "constructor_id")
        sent = by_team(by_driver(directed, F.col("n") * F.col("p")), F.lit(0.0)).select("constructor_id", F.col("value").alias("q"))
        moved = steps.stage(teams.join(sent, "constructor_id").withColumn("q", F.col("q") + (F.col("n") + 1) * F.col("p")), "moved")
        size = left["rz"] / moved.agg(F.sum(F.col("p") * F.col("q"))).first()[0]
        moved = moved.select("constructor_id", "n", (F.col("t") + size * F.col("p")).alias("t"), (F.col("r") - size * F.col("q")).alias("r"), "p")
        before, left = left, moved.agg(F.sum(F.col("r") * scaled).alias("rz"), F.sum(F.col("r") * F.col("r")).alias("rr")).first()
        teams = moved.withColumn("p", scaled + (left["rz"] / before["rz"]) * F.col("p"))
        steps.release_staged(keep_last=1)
    else:
        raise RuntimeError(f"effects were still uncertain by more than {tolerance} after {max_steps} steps")
    explained = pairs.join(teams.select("constructor_id", "t"), "constructor_id")
    drivers = explained.groupBy("driver_id").agg(F.sum("n").alias("n"), F.sum(F.col("y") - F.col("n") * F.col("t")).alias("y"))
    rated = lambda kind, key, effect: (F.lit(kind).alias("kind"), F.col(key).alias("id"), F.col("n").alias("entries"), (mean + effect).alias("rating"))
    return drivers.select(*rated("driver", "driver_id", F.col("y") / (F.col("n") + 1))).unionByName(
        teams.select(*rated("team", "constructor_id", F.col("t")))
    )


# Finishing model -------------------------------------------------------------

FEATURES = ["grid_eff", "grid_share", "qual_share", "has_qual", "field_size", "points_share", "season"]


def entry_features(results: DataFrame, qualifying: DataFrame, races: DataFrame) -> DataFrame:
    """One row per result of a known race: pre-race facts and the top-ten label."""
    quali = qualifying.groupBy("race_id", "driver_id").agg(F.min("position").alias("qual_pos"))
    field = Window.partitionBy("race_id")
    rows = (
        results.select("result_id", "race_id", "driver_id", "grid", "position")
        .join(races.select("race_id", "race_year"), ["race_id"])
        .join(quali, ["race_id", "driver_id"], "left")
        .withColumn("field_size", F.count(F.lit(1)).over(field).cast("double"))
    )
    grid_eff = F.when(F.col("grid") > 0, F.col("grid")).otherwise(F.col("field_size")).cast("double")
    return rows.select(
        "result_id", "race_id", "driver_id", "race_year",
        grid_eff.alias("grid_eff"),
        (grid_eff / F.col("field_size")).alias("grid_share"),
        (F.coalesce(F.col("qual_pos").cast("double"), F.col("field_size")) / F.col("field_size")).alias("qual_share"),
        F.col("qual_pos").isNotNull().cast("double").alias("has_qual"),
        "field_size",
        (F.lit(10.0) / F.col("field_size")).alias("points_share"),
        ((F.col("race_year") - F.lit(1950)) / F.lit(75.0)).alias("season"),
        (F.col("position").isNotNull() & (F.col("position") <= 10)).cast("double").alias("label"),
    )


def finish_pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=1e-4),
    ])


def train_finish_model(features: DataFrame, before_year: int = 2020) -> PipelineModel:
    return finish_pipeline().fit(features.where(F.col("race_year") < before_year))


def predict_finish(model: PipelineModel, features: DataFrame, from_year: int = 2020) -> DataFrame:
    scored = model.transform(features.where(F.col("race_year") >= from_year))
    return scored.select(
        "result_id", "race_id", "driver_id", vector_to_array("probability")[1].alias("probability")
    )


# Jobs over a feed archive ----------------------------------------------------


def run_head_to_head_pagerank(spark: SparkSession, raw_dir: str) -> DataFrame:
    return head_to_head_pagerank(Lake(spark, raw_dir).processed("results"))


def run_driver_team_effects(spark: SparkSession, raw_dir: str) -> DataFrame:
    return driver_team_effects(Lake(spark, raw_dir).processed("results"))


def run_points_finish_model(spark: SparkSession, raw_dir: str, split_year: int = 2020,
                            model_path: str | None = None) -> DataFrame:
    """Train on seasons before ``split_year``, store the model, score later seasons."""
    lake = Lake(spark, raw_dir)
    features = entry_features(lake.processed("results"), lake.processed("qualifying"), lake.processed("races"))
    model = train_finish_model(features, split_year)
    path = model_path or f"{run_folder(spark, 'finish-model')}/model"
    model.write().save(path)
    return predict_finish(PipelineModel.load(path), features, split_year)
