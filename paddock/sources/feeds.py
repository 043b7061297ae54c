"""Feed specifications: the eight raw feeds of the racing archive.

Each feed is described once: its declared raw schema, the file it lands in
within a dated drop, how it is read, how its columns become the processed
table's columns, and the key and partitioning of the processed table.
Ingestion, bulk replay, streaming and the raw catalog tables all read these
specs, so a schema change is made in one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions import scalar

# Raw feed schemas as the loaders declare them (the drop date is not part of
# the files; it is added from the drop folder or carried by an archive).
CIRCUITS_DDL = (
    "circuitId BIGINT, circuitRef STRING, name STRING, location STRING, country STRING, "
    "lat DOUBLE, lng DOUBLE, alt STRING, url STRING"
)
RACES_DDL = (
    "raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, date DATE, "
    "time STRING, url STRING"
)
CONSTRUCTORS_DDL = (
    "constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING"
)
DRIVERS_DDL = (
    "driverId BIGINT, driverRef STRING, number INT, code STRING, "
    "name STRUCT<forename: STRING, surname: STRING>, dob DATE, nationality STRING, url STRING"
)
RESULTS_DDL = (
    "resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
    "grid INT, position INT, positionText STRING, positionOrder INT, points FLOAT, laps INT, "
    "time STRING, milliseconds INT, fastestLap INT, rank INT, fastestLapTime STRING, "
    "fastestLapSpeed FLOAT, statusId INT"
)
PIT_STOPS_DDL = (
    "raceId BIGINT, driverId BIGINT, stop INT, lap INT, time STRING, duration STRING, "
    "milliseconds INT"
)
LAP_TIMES_DDL = (
    "raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds INT"
)
QUALIFYING_DDL = (
    "qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
    "position INT, q1 STRING, q2 STRING, q3 STRING"
)

# Lineage columns stamped on every processed row, in this order.
LINEAGE_COLUMNS = ("ingestion_date", "data_source", "file_date")

# Races per partition folder of the race-partitioned fact tables.  One folder
# per race would mean millions of tiny folders at full scale; a block of
# consecutive race ids keeps folders few and large while an upsert still
# rewrites only the blocks a drop touches.
RACE_BLOCK = 1000


def race_block(race_id: Column) -> Column:
    """Partition value of a race id: the block of RACE_BLOCK consecutive ids."""
    return F.floor(race_id / F.lit(RACE_BLOCK)).cast("bigint")


@dataclass(frozen=True)
class Feed:
    """One raw feed and the processed table it becomes.

    ``kind`` is ``"snapshot"`` for dimensions (each drop repeats every row and
    replaces the table) or ``"fact"`` (each drop is upserted on ``keys``).
    ``raw_keys`` is the key in raw column names; ``keys`` in processed names.
    """

    name: str
    ddl: str
    landing_file: str
    reader: str
    kind: str
    raw_keys: tuple[str, ...]
    keys: tuple[str, ...]
    column_specs: tuple[tuple[str, object], ...] = field(default=(), compare=False)
    partition: str | None = None

    @property
    def columns(self) -> list[tuple[str, Column]]:
        """(processed name, expression over raw columns); a string names a raw column."""
        return [
            (name, F.col(src) if isinstance(src, str) else src())
            for name, src in self.column_specs
        ]

    @property
    def raw_columns(self) -> list[str]:
        return [part.strip().split(" ", 1)[0] for part in _split_ddl(self.ddl)]

    def shape(self, raw: DataFrame) -> DataFrame:
        """Rename, derive and drop raw columns into the processed business columns."""
        return raw.select(*[expr.alias(name) for name, expr in self.columns])

    @property
    def business_columns(self) -> list[str]:
        return [name for name, _ in self.column_specs]

    def partition_expr(self) -> Column | None:
        if self.partition == "race_block":
            return race_block(F.col("race_id"))
        if self.partition == "race_year":
            return F.col("race_year")
        return None


def _split_ddl(ddl: str) -> list[str]:
    """Split a DDL column list on top-level commas (struct fields stay whole)."""
    parts, depth, cur = [], 0, []
    for ch in ddl:
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    parts.append("".join(cur))
    return [p.strip() for p in parts if p.strip()]


CIRCUITS = Feed(
    name="circuits",
    ddl=CIRCUITS_DDL,
    landing_file="circuits.csv",
    reader="csv",
    kind="snapshot",
    raw_keys=("circuitId",),
    keys=("circuit_id",),
    column_specs=(
        ("circuit_id", "circuitId"),
        ("circuit_ref", "circuitRef"),
        ("name", "name"),
        ("location", "location"),
        ("country", "country"),
        ("latitude", "lat"),
        ("longitude", "lng"),
        ("altitude", lambda: scalar.to_int_or_null(F.col("alt"))),
    ),
)

RACES = Feed(
    name="races",
    ddl=RACES_DDL,
    landing_file="races.csv",
    reader="csv",
    kind="snapshot",
    raw_keys=("raceId",),
    keys=("race_id",),
    column_specs=(
        ("race_id", "raceId"),
        ("race_year", "year"),
        ("round", "round"),
        ("circuit_id", "circuitId"),
        ("name", "name"),
        ("date", "date"),
        ("time", "time"),
        ("race_timestamp", lambda: scalar.combine_date_time(F.col("date"), F.col("time"))),
    ),
    partition="race_year",
)

CONSTRUCTORS = Feed(
    name="constructors",
    ddl=CONSTRUCTORS_DDL,
    landing_file="constructors.json",
    reader="json",
    kind="snapshot",
    raw_keys=("constructorId",),
    keys=("constructor_id",),
    column_specs=(
        ("constructor_id", "constructorId"),
        ("constructor_ref", "constructorRef"),
        ("name", "name"),
        ("nationality", "nationality"),
    ),
)

DRIVERS = Feed(
    name="drivers",
    ddl=DRIVERS_DDL,
    landing_file="drivers.json",
    reader="json",
    kind="snapshot",
    raw_keys=("driverId",),
    keys=("driver_id",),
    column_specs=(
        ("driver_id", "driverId"),
        ("driver_ref", "driverRef"),
        ("number", "number"),
        ("code", "code"),
        ("name", lambda: scalar.concat_strings([F.col("name.forename"), F.col("name.surname")], " ")),
        ("dob", "dob"),
        ("nationality", "nationality"),
    ),
)

RESULTS = Feed(
    name="results",
    ddl=RESULTS_DDL,
    landing_file="results.json",
    reader="json",
    kind="fact",
    raw_keys=("resultId", "raceId"),
    keys=("result_id", "race_id"),
    column_specs=(
        ("result_id", "resultId"),
        ("race_id", "raceId"),
        ("driver_id", "driverId"),
        ("constructor_id", "constructorId"),
        ("number", "number"),
        ("grid", "grid"),
        ("position", "position"),
        ("position_text", "positionText"),
        ("position_order", "positionOrder"),
        ("points", "points"),
        ("laps", "laps"),
        ("time", "time"),
        ("milliseconds", "milliseconds"),
        ("fastest_lap", "fastestLap"),
        ("rank", "rank"),
        ("fastest_lap_time", "fastestLapTime"),
        ("fastest_lap_speed", "fastestLapSpeed"),
    ),
    partition="race_block",
)

PIT_STOPS = Feed(
    name="pit_stops",
    ddl=PIT_STOPS_DDL,
    landing_file="pit_stops.json",
    reader="json_multiline",
    kind="fact",
    raw_keys=("raceId", "driverId", "stop"),
    keys=("race_id", "driver_id", "stop"),
    column_specs=(
        ("race_id", "raceId"),
        ("driver_id", "driverId"),
        ("stop", "stop"),
        ("lap", "lap"),
        ("time", "time"),
        ("duration", "duration"),
        ("milliseconds", "milliseconds"),
    ),
    partition="race_block",
)

LAP_TIMES = Feed(
    name="lap_times",
    ddl=LAP_TIMES_DDL,
    landing_file="lap_times",
    reader="csv_folder",
    kind="fact",
    raw_keys=("raceId", "driverId", "lap"),
    keys=("race_id", "driver_id", "lap"),
    column_specs=(
        ("race_id", "raceId"),
        ("driver_id", "driverId"),
        ("lap", "lap"),
        ("position", "position"),
        ("time", "time"),
        ("milliseconds", "milliseconds"),
    ),
    partition="race_block",
)

QUALIFYING = Feed(
    name="qualifying",
    ddl=QUALIFYING_DDL,
    landing_file="qualifying",
    reader="json_multiline",
    kind="fact",
    raw_keys=("qualifyId", "raceId"),
    keys=("qualify_id", "race_id"),
    column_specs=(
        ("qualify_id", "qualifyId"),
        ("race_id", "raceId"),
        ("driver_id", "driverId"),
        ("constructor_id", "constructorId"),
        ("number", "number"),
        ("position", "position"),
        ("q1", "q1"),
        ("q2", "q2"),
        ("q3", "q3"),
    ),
    partition="race_block",
)

# Load order of one drop: dimensions first, then facts.
FEEDS: dict[str, Feed] = {
    f.name: f
    for f in (CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS, PIT_STOPS, LAP_TIMES, QUALIFYING)
}


def feed(name: str) -> Feed:
    try:
        return FEEDS[name]
    except KeyError:
        raise ValueError(f"unknown feed {name!r}; known feeds: {sorted(FEEDS)}") from None
