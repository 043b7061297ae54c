"""The raw feeds as typed catalog tables over their files, queryable in place.

Each feed becomes an external table with its declared schema: nothing is
copied, and dropping a table leaves its files alone.  Landed drops are read
as CSV or JSON with the feed's options; an archive is read as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.sources import feeds as fd

_FORMATS = {
    "csv": ("csv", {"header": "true"}),
    "csv_folder": ("csv", {"header": "false"}),
    "json": ("json", {}),
    "json_multiline": ("json", {"multiLine": "true", "recursiveFileLookup": "true"}),
}


# Marks what this library put into the catalog; only that may be replaced.
MADE_HERE = "'paddock.registered' = 'true'"


def free_name(spark: SparkSession, name: str) -> None:
    """Make a catalog name free for a new registration; its files stay.

    A table or view that something else has put there is never dropped.
    """
    if not spark.catalog.tableExists(name):
        return
    if not any(r.key == "paddock.registered" for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()):
        raise ValueError(f"{name} exists and was not registered by this library; choose another database")
    kind = "VIEW" if spark.catalog.getTable(name).tableType == "VIEW" else "TABLE"
    spark.sql(f"DROP {kind} {name}")


def quote(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def external_table(spark: SparkSession, name: str, ddl: str, path: str, fmt: str, options: dict[str, str]) -> DataFrame:
    """(Re)declare ``name`` as an external table over ``path`` with a typed schema."""
    opts = ", ".join(f"{k} {quote(v)}" for k, v in {**options, "path": path}.items())
    free_name(spark, name)
    spark.sql(f"CREATE TABLE {name} ({ddl}) USING {fmt} OPTIONS ({opts}) TBLPROPERTIES ({MADE_HERE})")
    return spark.table(name)


def external_csv_table(spark: SparkSession, name: str, ddl: str, path: str, header: bool = True) -> DataFrame:
    return external_table(spark, name, ddl, path, "csv", {"header": str(header).lower()})


def external_json_table(spark: SparkSession, name: str, ddl: str, path: str, multi_line: bool = False) -> DataFrame:
    options = {"multiLine": "true", "recursiveFileLookup": "true"} if multi_line else {}
    return external_table(spark, name, ddl, path, "json", options)


def ensure_database(spark: SparkSession, database: str) -> None:
    """Create the database if missing, located in the shared checkpoint folder."""
    from paddock.session import checkpoint_root

    location = f"{checkpoint_root(spark)}/paddock/catalog/{database}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {quote(location)}")


def register_landed_drop(spark: SparkSession, landing_root: str, file_date: str, database: str = "raw") -> list[str]:
    """Declare the eight feeds of one landed drop as ``<database>.<feed>`` tables."""
    ensure_database(spark, database)
    names = []
    for spec in fd.FEEDS.values():
        fmt, options = _FORMATS[spec.reader]
        path = f"{landing_root.rstrip('/')}/{file_date}/{spec.landing_file}"
        external_table(spark, f"{database}.{spec.name}", spec.ddl, path, fmt, options)
        names.append(f"{database}.{spec.name}")
    return names


def register_archive(spark: SparkSession, archive_root: str, database: str = "raw") -> list[str]:
    """Declare the eight archived feeds (every drop, with ``file_date``) as tables."""
    ensure_database(spark, database)
    names = []
    for spec in fd.FEEDS.values():
        path = f"{archive_root.rstrip('/')}/{spec.name}.parquet"
        external_table(spark, f"{database}.{spec.name}", f"{spec.ddl}, file_date STRING", path, "parquet", {})
        names.append(f"{database}.{spec.name}")
    return names


def table_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """Rows per registered table, through SQL over the catalog tables."""
    parts = [f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {n}" for n in names]
    return spark.sql(" UNION ALL ".join(parts))


def raw_feed_tables(spark: SparkSession, raw_dir: str, database: str = "raw") -> DataFrame:
    """Make the archived feeds queryable in place; report each table's row count."""
    return table_counts(spark, register_archive(spark, raw_dir, database))
