"""Point-in-time history of a table kept as validity intervals.

Without a table format's transaction log, past states are kept the way a
Spark user keeps a slowly changing dimension: every row carries
``from_version`` and ``to_version`` (exclusive, NULL while current), and a
small ``versions`` table lists ``(version, committed_at, operation, purged)``.
Both are ordinary tables.  Rows are compared on all business columns with
NULLs equal.  Exact copies are separate occurrences, but they are stored as
one row with a ``copies`` count (the oldest copies stay open longest) and
only expanded when a state is read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

VALIDITY = ("from_version", "to_version")
COPIES = "copies"
VERSIONS_SCHEMA = "version INT, committed_at TIMESTAMP, operation STRING, purged BOOLEAN"


class VersionError(LookupError):
    """A version that was never recorded, or whose rows were purged, was requested."""


def empty_history(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], f"{schema}, from_version INT, to_version INT, copies BIGINT")


def record_version(history: DataFrame, snapshot: DataFrame, version: int, columns: Sequence[str]) -> DataFrame:
    """History after ``snapshot`` became ``version``.

    Identical rows are kept as one history row with a ``copies`` count, so a
    row repeated many times is one row here, not many.  Open rows whose
    copies are all still present stay open; when fewer copies remain, the
    most recently opened ones close at ``version``; extra copies open a new
    row at ``version``.  Rows are matched on all columns with NULLs equal.
    The windows below run per distinct row and hold at most one history row
    per version.
    """
    cols = list(columns)
    closed = history.where(F.col("to_version").isNotNull())
    open_rows = history.where(F.col("to_version").isNull())
    snap = snapshot.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("n_snap"))

    group = Window.partitionBy(*cols)
    newest_first = group.orderBy(F.desc("from_version")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = open_rows.select(
        *cols, "from_version", COPIES,
        F.sum(COPIES).over(group).alias("n_open"),
        F.sum(COPIES).over(newest_first).alias("newer_or_same"),
    )
    s = snap.select(*[F.col(c).alias(f"s_{c}") for c in cols], "n_snap")
    joined = ranked.join(s, [ranked[c].eqNullSafe(s[f"s_{c}"]) for c in cols], "left")
    to_close = F.greatest(F.col("n_open") - F.coalesce(F.col("n_snap"), F.lit(0)), F.lit(0))
    closing = F.least(F.greatest(to_close - (F.col("newer_or_same") - F.col(COPIES)), F.lit(0)), F.col(COPIES))
    parts = F.array(
        F.struct(F.lit(None).cast("int").alias("to_version"), (F.col(COPIES) - closing).alias(COPIES)),
        F.struct(F.lit(version).cast("int").alias("to_version"), closing.alias(COPIES)),
    )
    kept = (
        joined.select(*cols, "from_version", F.explode(parts).alias("_p"))
        .where(F.col(f"_p.{COPIES}") > 0)
        .select(*cols, "from_version", F.col("_p.to_version").alias("to_version"), F.col(f"_p.{COPIES}").alias(COPIES))
    )
    totals = open_rows.groupBy(*cols).agg(F.sum(COPIES).alias("n_open"))
    t = totals.select(*[F.col(c).alias(f"t_{c}") for c in cols], "n_open")
    added = (
        snap.join(t, [snap[c].eqNullSafe(t[f"t_{c}"]) for c in cols], "left")
        .select(*cols, (F.col("n_snap") - F.coalesce(F.col("n_open"), F.lit(0))).alias(COPIES))
        .where(F.col(COPIES) > 0)
        .select(*cols, F.lit(version).cast("int").alias("from_version"),
                F.lit(None).cast("int").alias("to_version"), COPIES)
    )
    out = [*cols, *VALIDITY, COPIES]
    return closed.select(*out).unionByName(kept.select(*out)).unionByName(added.select(*out))


def expand_copies(df: DataFrame, chunk: int = 100_000) -> DataFrame:
    """One row per copy (the ``copies`` column is dropped).

    Rows with more than ``chunk`` copies are first cut into chunks that are
    shuffled apart, so a row repeated very many times is not generated by
    one task alone; all other rows expand where they are.
    """
    cols = [c for c in df.columns if c != COPIES]
    small = df.where(F.col(COPIES) <= chunk)
    big = df.where(F.col(COPIES) > chunk)
    chunks = big.select(
        *cols, COPIES, F.explode(F.sequence(F.lit(0).cast("bigint"), ((F.col(COPIES) - 1) / F.lit(chunk)).cast("bigint"))).alias("_chunk")
    ).repartition("_chunk", *cols)
    sized = chunks.select(
        *cols, F.least(F.lit(chunk).cast("bigint"), F.col(COPIES) - F.col("_chunk") * F.lit(chunk)).alias(COPIES)
    )
    both = small.select(*cols, COPIES).unionByName(sized)
    return both.select(*cols, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col(COPIES))).alias("_copy")).drop("_copy")


def in_utc(ts: dt.datetime) -> dt.datetime:
    """A time with its zone; times without one are UTC, whatever zone the process is in."""
    return ts if ts.tzinfo else ts.replace(tzinfo=dt.timezone.utc)


def version_row(spark: SparkSession, version: int, committed_at: dt.datetime, operation: str) -> DataFrame:
    return spark.createDataFrame([(version, in_utc(committed_at), operation, False)], VERSIONS_SCHEMA)


def _versions_meta(versions: DataFrame) -> list:
    # The versions table has one row per commit: metadata, small by construction.
    return versions.orderBy("version").collect()


def check_readable(versions: DataFrame, version: int) -> None:
    meta = {r["version"]: r for r in _versions_meta(versions)}
    if version not in meta:
        raise VersionError(f"version {version} was never recorded (known: {sorted(meta)})")
    if meta[version]["purged"]:
        raise VersionError(f"version {version} has been purged and can no longer be read")


def valid_rows(history: DataFrame, versions: DataFrame, version: int) -> DataFrame:
    """History rows (with their copy counts) valid at ``version``."""
    check_readable(versions, version)
    valid = (F.col("from_version") <= version) & (F.col("to_version").isNull() | (F.col("to_version") > version))
    return history.where(valid)


def as_of_version(history: DataFrame, versions: DataFrame, version: int, columns: Sequence[str]) -> DataFrame:
    """The table as it was at ``version``, every copy a row."""
    return expand_copies(valid_rows(history, versions, version).select(*columns, COPIES))


def version_at(versions: DataFrame, ts: dt.datetime) -> int:
    """The last version committed at or before ``ts`` (UTC unless it names a zone)."""
    found = versions.where(F.col("committed_at") <= F.lit(in_utc(ts))).agg(F.max("version")).first()[0]
    if found is None:
        raise VersionError(f"{ts} is before the first recorded version")
    return found


def as_of_timestamp(history: DataFrame, versions: DataFrame, ts: dt.datetime, columns: Sequence[str]) -> DataFrame:
    return as_of_version(history, versions, version_at(versions, ts), columns)


def latest_version(versions: DataFrame) -> int:
    meta = _versions_meta(versions)
    if not meta:
        raise VersionError("no version recorded")
    return meta[-1]["version"]


def change_history(history: DataFrame, versions: DataFrame) -> DataFrame:
    """One row per version: commit time, operation, rows added and removed; newest first."""
    added = history.groupBy(F.col("from_version").alias("version")).agg(F.sum(COPIES).alias("rows_added"))
    removed = (
        history.where(F.col("to_version").isNotNull())
        .groupBy(F.col("to_version").alias("version")).agg(F.sum(COPIES).alias("rows_removed"))
    )
    return (
        versions.join(added, ["version"], "left").join(removed, ["version"], "left")
        .select(
            "version", "committed_at", "operation",
            F.coalesce("rows_added", F.lit(0)).cast("bigint").alias("rows_added"),
            F.coalesce("rows_removed", F.lit(0)).cast("bigint").alias("rows_removed"),
        )
        .orderBy(F.desc("version"))
    )


def restore_deleted(history: DataFrame, versions: DataFrame, version: int, keys: Sequence[str],
                    columns: Sequence[str]) -> DataFrame:
    """The current rows plus the rows of ``version`` whose key is no longer present.

    Rows present now keep their current values; exact copies count once.
    """
    current = valid_rows(history, versions, latest_version(versions)).select(*columns).distinct()
    then = valid_rows(history, versions, version).select(*columns).distinct()
    missing = then.join(current.select(*keys), list(keys), "left_anti")
    return current.unionByName(missing)


MIN_RETAIN_HOURS = 168


def purge_history(history: DataFrame, versions: DataFrame, now: dt.datetime, retain_hours: float = MIN_RETAIN_HOURS,
                  force: bool = False) -> tuple[DataFrame, DataFrame]:
    """Erase superseded rows whose closing version is older than the retention window.

    Returns (history, versions): current rows always stay, and every
    version that lost rows is marked purged so that reading it fails.  A
    window shorter than seven days needs ``force``.
    """
    if retain_hours < MIN_RETAIN_HOURS and not force:
        raise ValueError(
            f"retaining {retain_hours} hours is below the {MIN_RETAIN_HOURS}-hour minimum; pass force=True"
        )
    cutoff = in_utc(now) - dt.timedelta(hours=retain_hours)
    expired = versions.where(F.col("committed_at") < F.lit(cutoff)).select(F.col("version").alias("to_version"))
    gone = history.join(expired, ["to_version"], "left_semi")
    kept = history.join(expired, ["to_version"], "left_anti")
    lost = gone.select(
        F.explode(F.sequence(F.col("from_version"), F.col("to_version") - 1)).alias("version")
    ).distinct().withColumn("_lost", F.lit(True))
    marked = versions.join(lost, ["version"], "left").select(
        "version", "committed_at", "operation", (F.col("purged") | F.coalesce("_lost", F.lit(False))).alias("purged")
    )
    return kept.select(*history.columns), marked


def adopt(df: DataFrame) -> DataFrame:
    """Start history for an existing table: every row becomes version 0."""
    return df.withColumns({
        "from_version": F.lit(0).cast("int"), "to_version": F.lit(None).cast("int"), COPIES: F.lit(1).cast("bigint"),
    })
