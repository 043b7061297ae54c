"""Replaying a sequence of drops in one pass.

Loading drops one after another with upserts gives, for each key, the row
of the latest drop that carried it.  That final state can be computed
directly with one ranking per key instead of one merge per drop: it
shuffles once on the key, reads only the columns a report uses, and never
needs the intermediate tables.  These helpers are used for backfills and for every
report that reads a table "after all drops".
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "_pick"


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def last_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("file_date",)) -> DataFrame:
    """For each key, the row that sorts last by ``order`` (the latest drop wins).

    A window ranks each key's rows; columns the caller never uses are
    pruned before the scan, since the pick depends only on keys and order.
    """
    return _pick(df, keys, [F.col(c).desc_nulls_last() for c in order])


def first_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """For each key, the row that sorts first by ``order`` (the lowest id wins)."""
    return _pick(df, keys, [F.col(c).asc_nulls_last() for c in order])


def latest_drop(df: DataFrame, keys: Sequence[str] | None = None, date_col: str = "file_date") -> DataFrame:
    """Rows of the most recent drop only, one per key (exact copies once).

    The latest date is a scalar subquery, so it is found by Spark and never
    travels through the Python process.  Deduplicating on the key (copies
    share it) lets Spark prune the columns a report does not read.
    """
    latest: Column = df.select(F.max(date_col)).scalar()
    rows = df.where(F.col(date_col) == latest)
    return rows.dropDuplicates([*keys, date_col]) if keys else rows.dropDuplicates()
