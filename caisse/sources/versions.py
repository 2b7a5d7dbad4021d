"""Tables under one root that always change together.

Writers only ever add folders, ``<root>/<table>/version=<name>``. The last record in ``<root>/published``
names the versions that make up each table. A record is one small file, which file systems show whole
or not at all: readers switch to all new tables at once, and never see what a failed run left behind.
Nothing that was published is changed or deleted. One writer at a time is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caisse.sources.sinks import path_exists, write_counted, write_table

RECORDS = "published"
RECORD = "number long, tables map<string, array<string>>"


class TableSet:
    """The tables of one root. ``versions`` are those published when it was opened or last published to."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, StructType]):
        self.spark, self.root, self.schemas = spark, root.rstrip("/"), schemas
        self.number, self.versions = 0, {}
        if path_exists(spark, f"{self.root}/{RECORDS}"):
            last = spark.read.schema(RECORD).json(f"{self.root}/{RECORDS}").orderBy(F.desc("number")).first()
            if last:
                self.number, self.versions = last["number"], last["tables"]

    def folders(self, name: str, versions: list[str] | None = None) -> list[str]:
        return [f"{self.root}/{name}/version={v}" for v in (self.versions.get(name, []) if versions is None else versions)]

    def read(self, name: str, versions: list[str] | None = None) -> DataFrame:
        """The published rows of a table, or those of the given versions."""
        folders = self.folders(name, versions)
        return self.spark.read.schema(self.schemas[name]).parquet(*folders) if folders else self.spark.createDataFrame([], self.schemas[name])

    def write(self, name: str, rows: DataFrame, order: str | None = None, files: int | None = None,
              in_place: bool = False) -> tuple[str, int]:
        """Store rows as a new version that nobody sees yet; returns its name and number of rows.

        Rows are dealt to as few files as their size needs, or to ``files``. Within files they are sorted by
        ``order``, so that filters on it skip most of a large table.

        ``in_place`` spares the shuffle where rows are already well dealt: each task stores the rows that it has,
        in their order, and tasks are merged where there are more than ``files``.
        """
        version = uuid.uuid4().hex
        rows = rows.select(*self.schemas[name].names)
        if in_place:
            rows = rows.coalesce(files) if files else rows
        else:
            rows = rows.repartition(files) if files else rows.hint("rebalance")
        return version, write_counted(rows.sortWithinPartitions(order) if order else rows, self.folders(name, [version])[0])

    def publish(self, versions: dict[str, list[str]]) -> None:
        """Make the given versions the tables that readers see; other tables stay as they are."""
        tables = {**self.versions, **versions}
        record = self.spark.createDataFrame([(self.number + 1, tables)], RECORD)
        write_table(record.coalesce(1), f"{self.root}/{RECORDS}", "json", "append")
        self.number, self.versions = self.number + 1, tables
