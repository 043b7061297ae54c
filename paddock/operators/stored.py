"""Stored tables that change by whole commits.

A table is a folder.  Each load writes a Parquet folder of its own below it
(``_load=<n>``, with one folder per partition value), and a small state file
then names the folders that make up the table.  Readers follow the newest
state file, so a write that stops half way changes nothing and can simply be
run again.  The state file also keeps the schema: a table without rows stays
readable.

Rows that replace stored ones are few and scattered over all partitions.
They are kept in one sorted overlay instead of rewriting the partitions:
readers leave out the stored rows whose keys the overlay holds and add the
overlay's.  ``compact`` folds everything into one load.

One writer per table at a time is assumed; a second one fails when it tries
to publish the same state.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Folders written by this process.  Only these are removed once no state names them.
_WRITTEN_HERE: set[str] = set()


def hadoop_path(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_folder(rows: DataFrame, path: str, by: Sequence[str] = (), gathered: bool = False) -> None:
    """Write a new folder; rows of one partition value meet in few tasks, so that they make few files.

    They are moved there unless ``gathered`` says that they already meet in one.
    """
    if by and gathered:
        rows.write.partitionBy(*by).parquet(path)
    elif by:
        rows.hint("rebalance", *by).write.partitionBy(*by).parquet(path)
    else:
        rows.write.parquet(path)


@dataclass(frozen=True)
class State:
    """The folders that make up a table: per load its partition folders ("" for all of it), and the overlay."""

    columns: dict
    by: list[str] = field(default_factory=list)
    loads: dict[str, list[str]] = field(default_factory=dict)
    overlay: str | None = None
    keys: list[str] = field(default_factory=list)

    def folders(self) -> set[str]:
        return {f"{load}/{part}".rstrip("/") for load, parts in self.loads.items() for part in parts} | ({self.overlay} if self.overlay else set())


class StoredTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    # What is stored -------------------------------------------------------

    def _names(self, folder: str = "") -> list[str]:
        p, fs = hadoop_path(self.spark, f"{self.path}/{folder}".rstrip("/"))
        return [f.getPath().getName() for f in fs.listStatus(p)] if fs.exists(p) else []

    def _versions(self) -> list[int]:
        return sorted(int(n.split(".")[0]) for n in self._names("_states") if n.endswith(".json"))

    def state(self) -> State | None:
        versions = self._versions()
        if not versions:
            return None
        p, fs = hadoop_path(self.spark, f"{self.path}/_states/{versions[-1]}.json")
        stream = fs.open(p)
        try:
            return State(**json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
        finally:
            stream.close()

    def exists(self) -> bool:
        return bool(self._versions())

    def _read(self, state: State, folders: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(state.columns)
        paths = [f"{self.path}/{f}" for f in sorted(folders)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths).select(*schema.names)

    def overlay(self) -> DataFrame | None:
        state = self.state()
        return self._read(state, [state.overlay]) if state and state.overlay else None

    def first_rows(self) -> DataFrame:
        """Each key's row as it first came, whether or not the overlay replaces it.

        The overlay holds no other keys, so these rows tell which keys the
        table has, and how many, without a join.
        """
        state = self.state()
        if state is None:
            raise FileNotFoundError(f"no table is stored at {self.path}")
        return self._read(state, state.folders() - {state.overlay})

    def read(self) -> DataFrame:
        rows, state = self.first_rows(), self.state()
        if not state.overlay:
            return rows
        resent = self._read(state, [state.overlay])
        return rows.join(resent.select(*state.keys), state.keys, "left_anti").select(*rows.columns).unionByName(resent)

    def files(self) -> int:
        """The number of data files a reader of the table needs."""
        return len(self.read().inputFiles())

    # Changes --------------------------------------------------------------

    def _new_folder(self, kind: str) -> str:
        taken = [int(n.split("=")[1]) for n in self._names() if n.startswith("_load=") or n.startswith("_resent=")]
        return f"{kind}={1 + max(taken, default=0)}"

    def _write(self, rows: DataFrame, kind: str, by: Sequence[str] = (), **how: bool) -> tuple[str, list[str]]:
        """Write rows to a new folder; return it and its partition folders."""
        folder = self._new_folder(kind)
        _WRITTEN_HERE.add(f"{self.path}/{folder}")
        write_folder(rows, f"{self.path}/{folder}", by, **how)
        return folder, [n for n in self._names(folder) if "=" in n] if by else [""]

    def _publish(self, state: State) -> None:
        """Make ``state`` the table's current one, then remove what this process wrote and no longer needs."""
        before = self.state()
        versions = self._versions()
        number = versions[-1] + 1 if versions else 1
        final, fs = hadoop_path(self.spark, f"{self.path}/_states/{number}.json")
        draft, _ = hadoop_path(self.spark, f"{self.path}/_states/.{number}.draft")
        out = fs.create(draft, True)
        out.write(bytearray(json.dumps(asdict(state)), "utf-8"))
        out.close()
        if fs.exists(final) or not fs.rename(draft, final):
            raise RuntimeError(f"another writer has changed {self.path}")
        for folder in (before.folders() - state.folders()) if before else ():
            if f"{self.path}/{folder.split('/')[0]}" in _WRITTEN_HERE:
                fs.delete(hadoop_path(self.spark, f"{self.path}/{folder}")[0], True)

    def replace(self, rows: DataFrame, by: Sequence[str] = (), gathered: bool = False,
                check: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """Store ``rows`` in place of the whole table; they may be read from it.

        ``gathered``: the rows of a partition value already meet in one task.
        ``check`` gets the written rows before they count.  It returns them
        with the columns that the table shall have, or raises, and then the
        table stays as it was.
        """
        load, parts = self._write(rows, "_load", by, **({"gathered": True} if gathered else {}))
        if check:
            path = f"{self.path}/{load}"
            try:
                rows = check(self.spark.read.schema(rows.schema).parquet(path))
            except Exception:
                p, fs = hadoop_path(self.spark, path)
                fs.delete(p, True)
                raise
        columns = json.loads(rows.schema.json())
        for column in columns["fields"]:
            column["nullable"] = True
        self._publish(State(columns, list(by), {load: parts} if parts else {}))

    def upsert(self, new: DataFrame, resent: DataFrame, keys: Sequence[str]) -> None:
        """Add rows with new keys, and rows that replace the stored ones of their keys."""
        state = self.state()
        columns = StructType.fromJson(state.columns).names
        load, parts = self._write(new.select(*columns), "_load", state.by)
        loads = {**state.loads, load: parts} if parts else state.loads
        overlay = state.overlay
        resent = resent.select(*columns)
        if not resent.isEmpty():
            if overlay:
                rest = self._read(state, [overlay]).join(resent.select(*keys), list(keys), "left_anti")
                resent = rest.select(*columns).unionByName(resent)
            overlay, _ = self._write(resent.hint("rebalance").sortWithinPartitions(*keys), "_resent")
        self._publish(replace(state, loads=loads, overlay=overlay, keys=list(keys)))

    def replace_partitions(self, rows: DataFrame, emptied: Sequence = ()) -> None:
        """Replace the partitions that ``rows`` belong to, and drop those whose values are listed in ``emptied``.

        ``rows`` hold everything that these partitions shall hold afterwards.
        """
        state = self.state()
        column = state.by[0]
        load, parts = self._write(rows, "_load", state.by)
        gone = {*parts, *(f"{column}={v}" for v in emptied)}
        loads = {n: [p for p in old if p not in gone] for n, old in state.loads.items()} | ({load: parts} if parts else {})
        overlay = state.overlay
        if overlay:
            values = [p.split("=", 1)[1] for p in gone]
            rest = self._read(state, [overlay]).where(~F.col(column).cast("string").isin(values))
            overlay = None if rest.isEmpty() else self._write(rest, "_resent")[0]
        self._publish(replace(state, loads={n: p for n, p in loads.items() if p}, overlay=overlay))

    def erase(self, predicate: Column) -> None:
        """Remove the matching rows from every stored file, also where newer rows had replaced them."""
        state = self.state()
        found = self._read(state, state.folders() - {state.overlay})
        if state.overlay:
            found = found.unionByName(self._read(state, [state.overlay]))
        found = found.where(predicate)
        if not state.by or not state.loads:
            if not found.isEmpty():
                self.replace(self.read().where(~F.coalesce(predicate, F.lit(False))), state.by)
            return
        column = state.by[0]
        touched = [row[0] for row in found.select(column).distinct().collect()]  # one value per partition folder
        if touched:
            kept = self.read().where(F.col(column).isin(touched) & ~F.coalesce(predicate, F.lit(False)))
            self.replace_partitions(kept, touched)

    def leftovers(self) -> list[str]:
        """Folders that no longer belong to the table, left by loads that stopped or by earlier processes."""
        folders = self.state().folders()
        out = []
        for load in (n for n in self._names() if n.startswith(("_load=", "_resent="))):
            names = self._names(load)
            parts = [f"{load}/{n}" for n in names if "=" in n] + [load] * any(n.endswith(".parquet") for n in names)
            out += [f"{self.path}/{p}" for p in parts if p not in folders and load not in folders]
        return sorted(out)

    def compact(self) -> tuple[int, int]:
        """Fold all loads and the overlay into one load, if that leaves fewer files; return files before and after."""
        state, before = self.state(), self.files()
        if len(state.loads) < 2 and not state.overlay:
            return before, before
        load, parts = self._write(self.read(), "_load", state.by)
        folded = State(state.columns, state.by, {load: parts} if parts else {})
        after = len(self._read(folded, folded.folders()).inputFiles())
        if after > before:
            return before, before
        self._publish(folded)
        return before, after
