"""Where dated drops come from.

A drop is one delivery of a feed, named by its ``file_date``.  Two layouts are
supported behind one interface:

* ``LandingZone``: the loaders' native layout, ``<root>/<file_date>/<file>``,
  with CSV, JSON-lines and multi-line JSON files read with declared schemas.
* ``FeedArchive``: one columnar dataset per feed holding every drop, each row
  tagged with ``file_date`` (``<root>/<feed>.parquet``).

Both return raw rows with the feed's declared columns plus ``file_date``.
Listing the drop dates returns a handful of strings (one per delivery); it is
metadata, not data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.sources import feeds as fd
from paddock.sources import readers


class FeedArchive:
    """Every drop of every feed, one Parquet dataset per feed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._dates: dict[str, list[str]] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def feed(self, name: str) -> DataFrame:
        """All drops of a feed, with the declared schema and ``file_date``."""
        spec = fd.feed(name)
        return readers.scan_parquet(self.spark, self.path(name), f"{spec.ddl}, file_date STRING")

    def drop(self, name: str, file_date: str) -> DataFrame:
        return self.feed(name).where(F.col("file_date") == F.lit(file_date))

    def drops_until(self, name: str, file_date: str) -> DataFrame:
        return self.feed(name).where(F.col("file_date") <= F.lit(file_date))

    def drop_dates(self, name: str | None = None) -> list[str]:
        """Sorted drop dates of a feed, or of every drop.

        Every drop repeats the full dimension snapshots, so the drops are
        found from the dimension feeds alone; the large fact feeds are not
        scanned for it.  Only the ``file_date`` column is read, and only the
        handful of distinct dates reaches the driver.
        """
        key = name or "*"
        if key not in self._dates:
            names = [name] if name else [n for n, spec in fd.FEEDS.items() if spec.kind == "snapshot"]
            frames = [self.feed(n).select("file_date") for n in names]
            df = frames[0]
            for other in frames[1:]:
                df = df.unionByName(other)
            rows = df.distinct().orderBy("file_date").collect()
            self._dates[key] = [r.file_date for r in rows if r.file_date is not None]
        return self._dates[key]

    def latest_date(self, name: str | None = None) -> str:
        dates = self.drop_dates(name)
        if not dates:
            raise ValueError(f"no drops found for {name or 'any feed'} under {self.root}")
        return dates[-1]


class LandingZone:
    """The loaders' native layout: ``<root>/<file_date>/<landing file>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str, file_date: str) -> str:
        return f"{self.root}/{file_date}/{fd.feed(name).landing_file}"

    def drop(self, name: str, file_date: str) -> DataFrame:
        spec = fd.feed(name)
        raw = readers.scan_file(self.spark, spec.reader, self.path(name, file_date), spec.ddl)
        return raw.withColumn("file_date", F.lit(file_date))

    def drop_dates(self, name: str | None = None) -> list[str]:
        """Drop folders present under the root, oldest first."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = root.getFileSystem(conf)
        if not fs.exists(root):
            return []
        dates = []
        for status in fs.listStatus(root):
            if status.isDirectory():
                date = status.getPath().getName()
                if name is None or fs.exists(
                    jvm.org.apache.hadoop.fs.Path(self.path(name, date))
                ):
                    dates.append(date)
        return sorted(d for d in dates if not d.startswith(("_", ".")))

    def latest_date(self, name: str | None = None) -> str:
        dates = self.drop_dates(name)
        if not dates:
            raise ValueError(f"no drops found under {self.root}")
        return dates[-1]
