"""Tables that grow run by run, several of them together.

Every run writes its rows to folders of its own and then a record that it is
complete. Readers see complete runs only, so a failure in between leaves all
tables as they were.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


class Run:
    """One run: ``add`` its rows table by table, then ``commit`` them all."""

    def __init__(self, tables: RunTables):
        self.tables, self.name = tables, uuid.uuid4().hex

    def add(self, table: str, rows: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
        """Write rows (in folders by the columns ``by``), and return them as they were written."""
        path = f"{self.tables.folder}/{table}/run={self.name}"
        rows.write.partitionBy(*by).parquet(path)
        return self.tables.spark.read.schema(rows.schema).parquet(path).select(rows.columns)

    def commit(self) -> None:
        spark = self.tables.spark
        spark.createDataFrame([(self.name,)], "run string").coalesce(1).write.parquet(f"{self.tables.folder}/complete/{self.name}")


class RunTables:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def start(self) -> Run:
        return Run(self)

    def read(self, table: str, schema: T.StructType | str) -> DataFrame:
        """The rows of all complete runs, with the columns of ``schema``."""
        empty = self.spark.createDataFrame([], schema)
        try:
            runs = [row["run"] for row in self.spark.read.parquet(f"{self.folder}/complete/*").collect()]  # a row for each run
        except AnalysisException:
            return empty
        paths = [f"{self.folder}/{table}/run={run}" for run in sorted(runs)]
        return self.spark.read.schema(empty.schema).option("basePath", f"{self.folder}/{table}").parquet(*paths).select(empty.columns)
