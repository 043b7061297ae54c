"""The stored tables under catalog names, for reports in SQL.

Each table of a warehouse gets an external table over exactly the folders that
make up its current state, and a view that adds the overlay of re-sent rows
and shows the declared columns.  Registering again after a load moves the
names on to the new state.  Names that something else has taken are refused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paddock.operators import sinks
from paddock.plans import nightly, presentation
from paddock.plans.ingest import PROCESSED, processed_columns
from paddock.plans.presentation import PRESENTATION
from paddock.session import run_folder
from paddock.sources import feeds as fd
from paddock.sources.raw_tables import MADE_HERE, ensure_database, free_name, quote

COLUMNS = {
    (PROCESSED, name): processed_columns(spec) for name, spec in fd.FEEDS.items()
} | {
    (PRESENTATION, "race_results"): presentation.RACE_RESULTS_COLUMNS,
    (PRESENTATION, "calculated_race_results"): presentation.CALCULATED_COLUMNS,
    (PRESENTATION, "driver_standings"): [*presentation.DRIVER_STANDING_KEYS, "total_points", "wins", "rank"],
    (PRESENTATION, "constructor_standings"): [*presentation.CONSTRUCTOR_STANDING_KEYS, "total_points", "wins", "rank"],
}


def _external(spark: SparkSession, name: str, columns: StructType, path: str, by: list[str], folders: list[str]) -> None:
    """An external table over the listed partition folders below ``path``, or over ``path`` itself."""
    ddl = ", ".join(f"`{c.name}` {c.dataType.simpleString()}" for c in columns)
    partitioned = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in by)})" if by else ""
    free_name(spark, name)
    spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet {partitioned} LOCATION {quote(path)} TBLPROPERTIES ({MADE_HERE})")
    parts = [", ".join(f"`{c}`={quote(v)}" for c, v in (level.split("=", 1) for level in f.split("/"))) for f in folders]
    for k in range(0, len(parts), 500):
        spark.sql(f"ALTER TABLE {name} ADD " + " ".join(f"PARTITION ({p})" for p in parts[k : k + 500]))


def register(wh: sinks.Warehouse, layer: str, table: str) -> str:
    """Name the current state of a stored table ``<layer>.<table>``."""
    spark, stored = wh.spark, wh.table(layer, table)
    state, name = stored.state(), f"{layer}.{table}"
    schema = StructType.fromJson(state.columns)
    ensure_database(spark, layer)
    loads = sorted(state.folders() - {state.overlay})
    _external(spark, f"{name}_files", StructType([*schema]).add("_load", "integer"), stored.path, ["_load", *state.by], loads)
    columns = ", ".join(f"`{c}`" for c in COLUMNS[layer, table])
    query = f"SELECT {columns} FROM {name}_files"
    if state.overlay:
        _external(spark, f"{name}_resent", schema, f"{stored.path}/{state.overlay}", [], [])
        query += f" LEFT ANTI JOIN {name}_resent USING ({', '.join(state.keys)}) UNION ALL SELECT {columns} FROM {name}_resent"
    free_name(spark, name)
    spark.sql(f"CREATE VIEW {name} TBLPROPERTIES ({MADE_HERE}) AS {query}")
    return name


def create_season_results(spark: SparkSession, year: int) -> str:
    """Store one season of the race results as a catalog table of its own."""
    name = f"{PRESENTATION}.season_results"
    free_name(spark, name)
    spark.sql(
        f"CREATE TABLE {name} USING parquet LOCATION {quote(run_folder(spark, 'season-results'))} TBLPROPERTIES ({MADE_HERE}) "
        f"AS SELECT * FROM {PRESENTATION}.race_results WHERE race_year = {int(year)}"
    )
    return name


def register_all(wh: sinks.Warehouse, year: int = 2020) -> DataFrame:
    """Name every nightly table and one season's results; count their rows through SQL."""
    names = [register(wh, layer, table) for layer, table in COLUMNS] + [create_season_results(wh.spark, year)]
    counts = [
        f"SELECT '{layer}' AS table_schema, '{table}' AS table_name, count(*) AS row_count FROM {layer}.{table}"
        for layer, table in (n.split(".") for n in names)
    ]
    return wh.spark.sql(" UNION ALL ".join(counts))


def catalog_tables(spark: SparkSession, raw_dir: str, year: int = 2020) -> DataFrame:
    """Publish every drop, then save all tables under their catalog names and report their sizes."""
    return register_all(nightly.publish_all(spark, raw_dir), year)
