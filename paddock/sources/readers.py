"""Typed scans of raw files and stored tables.

Every reader applies a declared schema; no reader infers one except
``scan_json_inferred``.  Fields that do not parse become NULL rather than
failing the load, as the loaders of the archive always did.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_csv(spark: SparkSession, path: str, schema, header: bool = True) -> DataFrame:
    """A CSV file or folder with a header line; columns bind by position."""
    return spark.read.schema(schema).option("header", header).csv(path)


def scan_csv_folder(spark: SparkSession, folder: str, schema) -> DataFrame:
    """A folder of headerless CSV parts read as one table."""
    return spark.read.schema(schema).option("header", False).csv(folder)


def scan_json_lines(spark: SparkSession, path: str, schema) -> DataFrame:
    """One JSON object per line."""
    return spark.read.schema(schema).json(path)


def scan_json_multiline(spark: SparkSession, path: str, schema) -> DataFrame:
    """JSON documents spanning lines; a top-level array gives one row per element.

    A multi-line document cannot be split, so parallelism comes from the
    number of files: a path may be a single file or a folder of them.
    """
    return (
        spark.read.schema(schema)
        .option("multiLine", True)
        .option("recursiveFileLookup", True)
        .json(path)
    )


def scan_json_inferred(spark: SparkSession, path: str | list[str], multi_line: bool = False) -> DataFrame:
    """JSON lines or documents with an inferred schema (integers become BIGINT, dates stay text)."""
    if multi_line:
        return spark.read.option("multiLine", True).option("recursiveFileLookup", True).json(path)
    return spark.read.json(path)


def scan_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """A Parquet file or folder, discovering partition columns."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def scan_table(spark: SparkSession, name_or_path: str, fmt: str = "parquet") -> DataFrame:
    """The current state of a stored table, by catalog name or by location."""
    if "/" in name_or_path or ":" in name_or_path:
        return spark.read.format(fmt).load(name_or_path)
    return spark.table(name_or_path)


READERS = {
    "csv": scan_csv,
    "csv_folder": scan_csv_folder,
    "json": scan_json_lines,
    "json_multiline": scan_json_multiline,
}


def scan_file(spark: SparkSession, reader: str, path: str, schema) -> DataFrame:
    """Read one landed feed file with the reader its feed declares."""
    try:
        fn = READERS[reader]
    except KeyError:
        raise ValueError(f"unknown reader {reader!r}") from None
    return fn(spark, path, schema)
