"""Readers and writers keep values and types through a round trip."""

from __future__ import annotations

import json
import os
import uuid

from paddock.operators import sinks
from paddock.sources import readers
from paddock.sources.drops import FeedArchive

RESULTS_COLS = ["resultId", "raceId", "driverId", "points", "positionText", "file_date"]


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_parquet_path_round_trip(spark, sf001, scratch):
    src = FeedArchive(spark, sf001).feed("results").select(*RESULTS_COLS)
    sinks.write_path(src, f"{scratch}/plain")
    back = readers.scan_parquet(spark, f"{scratch}/plain")
    assert back.schema == src.schema
    _same(back, src)
    sinks.write_partitioned_path(src, f"{scratch}/parts", ["file_date"])
    parts = readers.scan_parquet(spark, f"{scratch}/parts")
    assert any(d.startswith("file_date=") for d in os.listdir(f"{scratch}/parts"))
    _same(parts.select(*RESULTS_COLS), src)


def test_csv_and_json_readers_apply_declared_schemas(spark, scratch):
    # Made-up feed lines for the test.
    os.makedirs(f"{scratch}/csv")
    with open(f"{scratch}/csv/part-0.csv", "w") as fh:
        fh.write("id,name,alt\n1,Lenro,\\N\n2, spaced ,12\n")
    df = readers.scan_csv(spark, f"{scratch}/csv", "id BIGINT, name STRING, alt STRING")
    assert [tuple(r) for r in df.orderBy("id").collect()] == [(1, "Lenro", "\\N"), (2, " spaced ", "12")]
    with open(f"{scratch}/csv/part-1.csv", "w") as fh:
        fh.write("3,Velka,7\n")
    headerless = readers.scan_csv_folder(spark, f"{scratch}/csv/part-1.csv", "id BIGINT, name STRING, alt STRING")
    assert headerless.first().name == "Velka"
    with open(f"{scratch}/lines.json", "w") as fh:
        fh.write(json.dumps({"id": 1, "name": {"forename": "A", "surname": "B"}, "n": "3"}) + "\n")
        fh.write(json.dumps({"id": 2, "name": {"forename": None, "surname": "C"}, "n": 4}) + "\n")
    nested = readers.scan_json_lines(
        spark, f"{scratch}/lines.json", "id BIGINT, name STRUCT<forename: STRING, surname: STRING>, n INT"
    ).orderBy("id").collect()
    assert nested[0].name.surname == "B" and nested[0].n is None and nested[1].n == 4
    inferred = readers.scan_json_inferred(spark, f"{scratch}/lines.json")
    assert dict(inferred.dtypes)["id"] == "bigint"
    os.makedirs(f"{scratch}/multi")
    for i in range(2):
        with open(f"{scratch}/multi/doc-{i}.json", "w") as fh:
            json.dump([{"raceId": i, "stop": 1}, {"raceId": i, "stop": 2}], fh, indent=2)
    multi = readers.scan_json_multiline(spark, f"{scratch}/multi", "raceId BIGINT, stop INT")
    assert multi.count() == 4


def test_catalog_tables(spark, sf001, scratch):
    db = f"io_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch}/db'")
    src = FeedArchive(spark, sf001).feed("results").select(*RESULTS_COLS)
    sinks.write_managed_table(src, f"{db}.managed", by=["file_date"])
    _same(spark.table(f"{db}.managed").select(*RESULTS_COLS), src)
    sinks.write_external_table(src, f"{db}.ext", f"{scratch}/ext")
    spark.sql(f"DROP TABLE {db}.ext")
    _same(readers.scan_parquet(spark, f"{scratch}/ext"), src)
    made = sinks.create_table_as(spark, f"{db}.top", f"SELECT * FROM {db}.managed WHERE points > 0")
    assert made.count() == src.where("points > 0").count()
    sinks.insert_select(spark.table(f"{db}.top").select(*spark.table(f"{db}.managed").columns), f"{db}.managed")
    assert spark.table(f"{db}.managed").count() == src.count() + made.count()
    assert readers.scan_table(spark, f"{db}.top").count() == made.count()
