"""Edge cases on small hand-built rows (all rows here are made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paddock.functions import scalar
from paddock.operators import changes, replay
from paddock.plans import presentation, reports

RR_SCHEMA = "race_year int, driver_name string, driver_nationality string, team string, points float, position int"


def test_rank_uses_wins_to_break_point_ties(spark):
    rr = spark.createDataFrame(
        [(2020, "A", "x", "T1", 10.0, 1), (2020, "B", "x", "T2", 10.0, 2), (2020, "B", "x", "T2", 0.0, 3),
         (2020, "C", "x", "T3", 5.0, 1), (2020, "D", "x", "T4", 5.0, 1), (2020, "E", "x", "T5", 1.0, 4)],
        RR_SCHEMA,
    )
    got = {r.driver_name: r["rank"] for r in presentation.driver_standings(rr).collect()}
    assert got == {"A": 1, "B": 2, "C": 3, "D": 3, "E": 5}


def test_null_position_is_no_win_and_half_points_add_up(spark):
    rr = spark.createDataFrame([(2020, "A", "x", "T", 4.5, None), (2020, "A", "x", "T", 4.5, 1)], RR_SCHEMA)
    row = presentation.driver_standings(rr).first()
    assert row.total_points == 9.0 and row.wins == 1


def test_scoring_truncates_points_and_excludes_beyond_tenth(spark):
    results = spark.createDataFrame(
        [(1, 1, 1, 1, 4.5, "d"), (1, 2, 1, 10, 1.0, "d"), (1, 3, 1, 11, 0.0, "d"), (1, 4, 1, None, 0.0, "d")],
        "race_id long, driver_id long, constructor_id long, position int, points float, file_date string",
    )
    drivers = spark.createDataFrame([(i, f"D{i}", "d") for i in range(1, 5)], "driver_id long, name string, file_date string")
    teams = spark.createDataFrame([(1, "T", "d")], "constructor_id long, name string, file_date string")
    races = spark.createDataFrame([(1, 2020, "d")], "race_id long, race_year int, file_date string")
    got = {r.driver_id: (r.points, r.calculated_points) for r in presentation.calculated_rows(results, races, drivers, teams).collect()}
    assert got == {1: (4, 10), 2: (1, 1)}


def test_threshold_and_ties_at_k(spark):
    rows = [("A", 2020, 10)] * 50 + [("B", 2020, 10)] * 49 + [("C", 2020, 10)] * 50 + [("E", 2020, 1)] * 50
    scored = spark.createDataFrame(rows, "driver_name string, race_year int, calculated_points int")
    names = {r.driver_name for r in reports.dominant_drivers(scored, 50).collect()}
    assert names == {"A", "C", "E"}
    top1 = {r.driver_name for r in reports.top_driver_trend(scored, k=1, min_races=50).collect()}
    assert top1 == {"A", "C"}


def test_date_time_parsing_never_fails(spark):
    df = spark.createDataFrame(
        [(dt.date(2020, 5, 1), "14:10:00"), (dt.date(2020, 5, 1), "\\N"), (dt.date(2020, 5, 1), None),
         (dt.date(2020, 5, 1), "25:00:00"), (dt.date(2020, 5, 1), "9:00:00")],
        "d date, t string",
    )
    got = [r.ts for r in df.select(scalar.combine_date_time(F.col("d"), F.col("t")).alias("ts")).collect()]
    assert got[0] == dt.datetime(2020, 5, 1, 14, 10) and got[1:] == [None, None, None, None]


def test_name_tokens_and_null_parts(spark):
    df = spark.createDataFrame([("Ann",), ("Ann Bea Cid",), (" Ann",), (None,)], "name string")
    rows = df.select(scalar.split_token(F.col("name"), " ", 0).alias("a"), scalar.split_token(F.col("name"), " ", 1).alias("b")).collect()
    assert [(r.a, r.b) for r in rows] == [("Ann", None), ("Ann", "Bea"), ("", "Ann"), (None, None)]
    full = spark.createDataFrame([("A", None), ("A", "B")], "f string, s string")
    got = [r.n for r in full.select(scalar.concat_strings([F.col("f"), F.col("s")], " ").alias("n")).collect()]
    assert got == [None, "A B"]


def test_lap_time_text(spark):
    df = spark.createDataFrame([("1:23.456",), ("12:05.000",), ("1:60.000",), ("",), ("\\N",), (None,), (" 1:23.456",)], "t string")
    got = [r.ms for r in df.select(scalar.lap_time_ms(F.col("t")).alias("ms")).collect()]
    assert got == [83456, 725000, None, None, None, None, None]


def test_lowest_result_id_wins_within_a_drop(spark):
    df = spark.createDataFrame([(7, 1, 1, "d"), (5, 1, 1, "d"), (9, 1, 2, "d")],
                               "result_id long, race_id long, driver_id long, file_date string")
    got = sorted(r.result_id for r in replay.first_row_per_key(df, ["file_date", "race_id", "driver_id"], ["result_id"]).collect())
    assert got == [5, 9]


def test_upsert_null_overwrites_and_rejects_conflicts(spark, scratch):
    from paddock.operators import sinks

    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "k long, v string, w string")
    source = spark.createDataFrame([(1, None, "z"), (3, "c", None)], "k long, v string, w string")
    got = {r.k: (r.v, r.w) for r in changes.upsert_all(target, source, ["k"]).collect()}
    assert got == {1: (None, "z"), 2: ("b", "y"), 3: ("c", None)}
    partial = changes.upsert_columns(target, source, ["k"], update={"v": F.col("v")}, insert={"v": F.col("v")})
    got = {r.k: (r.v, r.w) for r in partial.collect()}
    assert got == {1: (None, "x"), 2: ("b", "y"), 3: ("c", None)}
    wh = sinks.Warehouse(spark, scratch)
    with pytest.raises(changes.KeyConflictError):
        changes.merge_into(wh, "t", "nulls", spark.createDataFrame([(None, "a")], "k long, v string"), ["k"], None)
    copies = spark.createDataFrame([(1, "a"), (1, "a")], "k long, v string")
    changes.merge_into(wh, "t", "copies", copies, ["k"], None)
    assert wh.read("t", "copies").count() == 1


def test_delete_keeps_rows_where_predicate_is_null(spark):
    df = spark.createDataFrame([(1, 11), (2, None), (3, 3)], "id long, position int")
    assert sorted(r.id for r in changes.delete_where(df, F.col("position") > 10).collect()) == [2, 3]


def test_empty_season_list(spark):
    rr = spark.createDataFrame([(2020, "A", "x", "T", 1.0, 1)], RR_SCHEMA)
    assert presentation.season_filter(rr, []).count() == 0


def test_global_rank_matches_window_rank(spark):
    import random

    from pyspark.sql import Window

    from paddock.operators.ranking import global_rank

    rnd = random.Random(7)
    rows = [(i, float(rnd.choice([1.5, 2.0, 2.0, 3.25, 7.0, 7.0, 7.0, 9.5]) + rnd.randint(0, 40))) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, v double")
    want = {r.id: r.r for r in df.withColumn("r", F.rank().over(Window.orderBy(F.desc("v")))).collect()}
    got = {r.id: r.r for r in global_rank(df, "v", "r", partitions=7).collect()}
    assert got == want


def test_grouped_rank_with_nulls_matches_window_rank(spark):
    import random

    from pyspark.sql import Window

    from paddock.operators.ranking import global_rank

    rnd = random.Random(11)
    rows = [(i, rnd.choice(["a", "b", None]), rnd.choice([None, 1, 2, 2, 3, 5, 8])) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, g string, v int")
    w = Window.partitionBy("g").orderBy(F.desc_nulls_last("v"))
    want = {r.id: r.r for r in df.withColumn("r", F.rank().over(w)).collect()}
    got = {r.id: r.r for r in global_rank(df, "v", "r", partitions=5, groups=["g"]).collect()}
    assert got == want
