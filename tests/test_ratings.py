"""PageRank and driver and team effects match dense solutions; the finishing model beats chance."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.plans import ratings
from paddock.plans.lake import Lake


def _dense_pagerank(nodes, edges, d=0.85, tol=1e-12):
    idx = {n: i for i, n in enumerate(sorted(nodes))}
    n = len(idx)
    m = np.zeros((n, n))
    for a, b, w in edges:
        m[idx[a], idx[b]] += w
    out = m.sum(axis=1)
    s = np.full(n, 1.0 / n)
    for _ in range(10000):
        dangling = s[out == 0].sum()
        flow = np.zeros(n)
        nz = out > 0
        flow += (s[nz, None] * m[nz] / out[nz, None]).sum(axis=0)
        new = (1 - d) / n + d * dangling / n + d * flow
        if np.abs(new - s).sum() < tol:
            s = new
            break
        s = new
    return {k: s[i] for k, i in idx.items()}


def test_pagerank_small_graph(spark):
    # A made-up finishing order for three races.
    results = spark.createDataFrame(
        [(1, 10, 1), (1, 11, 2), (1, 12, 3), (2, 11, 1), (2, 10, 2), (3, 12, 1), (3, 13, 2), (3, 13, 5)],
        "race_id long, driver_id long, position_order int",
    )
    got = {r.driver_id: r.score for r in ratings.head_to_head_pagerank(results).collect()}
    order = [(r.race_id, r.driver_id, r.po) for r in ratings.finishing_order(results).collect()]
    edges = [(a, b, 1) for (ra, a, pa) in order for (rb, b, pb) in order if ra == rb and pb < pa]
    want = _dense_pagerank({d for _, d, _ in order}, edges)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for k in want:
        assert abs(got[k] - want[k]) < 1e-8


def test_pagerank_never_returns_unsettled_scores(spark):
    results = spark.createDataFrame([(1, 1, 1), (1, 2, 2), (2, 2, 1), (2, 3, 2)], "race_id long, driver_id long, position_order int")
    with pytest.raises(RuntimeError, match="after 2 steps"):
        ratings.head_to_head_pagerank(results, max_iter=2)


def test_pagerank_on_archive(spark, sf001):
    lake = Lake(spark, sf001)
    got = {r.driver_id: r.score for r in ratings.run_head_to_head_pagerank(spark, sf001).collect()}
    order = [(r.race_id, r.driver_id, r.po) for r in ratings.finishing_order(lake.processed("results")).collect()]
    by_race = {}
    for race, driver, po in order:
        by_race.setdefault(race, []).append((driver, po))
    edges = [(a, b, 1) for field in by_race.values() for a, pa in field for b, pb in field if pb < pa]
    nodes = {d for _, d, _ in order}
    want = _dense_pagerank(nodes, edges)
    assert set(got) == nodes
    for k in want:
        assert abs(got[k] - want[k]) < 1e-7


def test_finish_model_auc(spark, sf01):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    out = ratings.run_points_finish_model(spark, sf01)
    labels = Lake(spark, sf01).processed("results").select(
        "result_id", "race_id", (F.col("position").isNotNull() & (F.col("position") <= 10)).cast("double").alias("label")
    )
    scored = out.join(labels, ["result_id", "race_id"])
    assert scored.count() == out.count() > 0
    assert out.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(scored)
    assert auc >= 0.62, auc


def _least_squares(results):
    """Ratings by solving the dense equations of all entries at once."""
    first = {}
    for result, race, driver, team, place in sorted(results):
        first.setdefault((race, driver), (team, place))
    fields = {}
    for (race, driver), (team, place) in first.items():
        fields.setdefault(race, []).append((driver, team, place))
    rows = [(("driver", d), ("team", t), sum(q > p for *_, q in f) / (len(f) - 1)) for f in fields.values() if len(f) > 1 for d, t, p in f]
    names = sorted({n for d, t, _ in rows for n in (d, t)})
    x = np.zeros((len(rows), len(names)))
    for k, (d, t, _) in enumerate(rows):
        x[k, names.index(d)] = x[k, names.index(t)] = 1
    y = np.array([share for *_, share in rows])
    effects = np.linalg.solve(x.T @ x + np.eye(len(names)), x.T @ (y - y.mean()))
    return {n: (x[:, k].sum(), y.mean() + effects[k]) for k, n in enumerate(names)}


def test_driver_and_team_effects_solve_the_least_squares(spark):
    rng = np.random.default_rng(4)
    # Made-up races: driver 1 is always there and nearly always drives for team 1.
    rows = [(race * 10 + k, race, d, 1 if d == 1 and race % 9 else 1 + (d + race // 20) % 5, int(place))
            for race in range(1, 121) for k, (d, place) in enumerate(zip([1, *rng.choice(np.arange(2, 16), 5, replace=False).tolist()], rng.integers(1, 7, 6)))]
    rows += [(5000, 1, 1, 4, 1), (5001, 900, 77, 8, 1)]  # a second result of one entry, and a race of one
    results = spark.createDataFrame(rows, "result_id long, race_id long, driver_id long, constructor_id long, position_order int")
    got = {(r.kind, r.id): (r.entries, r.rating) for r in ratings.driver_team_effects(results).collect()}
    want = _least_squares(rows)
    assert got.keys() == want.keys()
    for name, (entries, rating) in want.items():
        assert got[name] == (entries, pytest.approx(rating, abs=1e-5))
    assert ratings.driver_team_effects(results.limit(0)).collect() == []
