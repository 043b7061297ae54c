"""The processed and presentation tables of a feed archive.

``Lake`` is the entry point of the reporting jobs.  Given the folder holding
the raw feed archive it exposes every table "after all drops" as a lazy
DataFrame, computed by the bulk replay of ``ingest`` and ``presentation``:
nothing is collected and nothing is written, and Spark plans each report
from the raw scans down.  Given also a warehouse that the nightly jobs keep
current, it reads the stored tables instead, so reports do not replay the
archive at all.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from paddock.operators import sinks
from paddock.plans import ingest, presentation
from paddock.sources.drops import FeedArchive


class Lake:
    def __init__(self, spark: SparkSession, raw_dir: str, data_source: str = "", now=None,
                 stored: sinks.Warehouse | None = None):
        self.spark = spark
        self.source = FeedArchive(spark, raw_dir)
        self.data_source = data_source
        self.now = now
        self.stored = stored

    def _stored(self, layer: str, name: str) -> bool:
        return self.stored is not None and self.stored.exists(layer, name)

    def processed(self, name: str, until: str | None = None) -> DataFrame:
        """A processed table as loading every drop (up to ``until``) leaves it."""
        if until is None and self._stored(ingest.PROCESSED, name):
            return ingest.read_processed(self.stored, name)
        return ingest.processed_state(self.source, name, self.data_source, self.now, until)

    def dimension_by_drop(self, name: str) -> DataFrame:
        return ingest.dimension_rows_by_drop(self.source, name)

    def fact_by_drop(self, name: str) -> DataFrame:
        return ingest.fact_rows_by_drop(self.source, name)

    @cached_property
    def race_result_rows(self) -> DataFrame:
        """Every drop's wide result rows (results of a drop meet that drop's dimensions)."""
        return presentation.race_result_rows(
            self.fact_by_drop("results"),
            self.dimension_by_drop("races"),
            self.dimension_by_drop("circuits"),
            self.dimension_by_drop("drivers"),
            self.dimension_by_drop("constructors"),
            self.now,
        )

    def race_results(self) -> DataFrame:
        if self._stored(presentation.PRESENTATION, "race_results"):
            return presentation.read_table(self.stored, "race_results", presentation.RACE_RESULTS_COLUMNS)
        return presentation.race_results_state(self.race_result_rows)

    def driver_standings(self) -> DataFrame:
        return presentation.driver_standings(self.race_results())

    def constructor_standings(self) -> DataFrame:
        return presentation.constructor_standings(self.race_results())

    def calculated_rows(self) -> DataFrame:
        return presentation.calculated_rows(
            self.fact_by_drop("results"),
            self.dimension_by_drop("races"),
            self.dimension_by_drop("drivers"),
            self.dimension_by_drop("constructors"),
        )

    def calculated_race_results(self) -> DataFrame:
        if self._stored(presentation.PRESENTATION, "calculated_race_results"):
            return presentation.read_table(self.stored, "calculated_race_results", presentation.CALCULATED_COLUMNS)
        return presentation.calculated_state(self.calculated_rows(), self.now)
