"""Small results that a stream replaces after every batch, for readers that come at any time.

Each batch writes a version of its own, which counts once it is complete; a
reader takes the newest one and never sees half a refresh.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

#: Versions that stay for readers that have begun with them.
KEPT = 5


class Versions:
    """Versions in folders named by the time of writing, the query and its batch.

    A query with a new checkpoint has a new id and counts its batches anew; its
    versions are still newer than those before it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder, self.written = spark, folder.rstrip("/"), []

    def _files(self, path: str):
        context = self.spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(path)
        return path.getFileSystem(context._jsc.hadoopConfiguration()), path

    def _complete(self) -> list[str]:
        """Folders of all complete versions, oldest first."""
        files, path = self._files(f"{self.folder}/version=*/_SUCCESS")
        return sorted(found.getPath().getParent().toString() for found in files.globStatus(path) or [])

    def publish(self, rows: DataFrame, batch_id: int) -> None:
        """Write a version, and remove the oldest of those that this object wrote."""
        path = f"{self.folder}/version={time.time_ns():020d}_{self.query()}_{batch_id}"
        rows.coalesce(1).write.parquet(path)
        self.written.append(path)
        while len(self.written) > KEPT:
            files, old = self._files(self.written.pop(0))
            files.delete(old, True)

    def query(self) -> str:
        """The id of the streaming query that runs this thread; it belongs to the checkpoint."""
        return str(self.spark.sparkContext.getLocalProperty("sql.streaming.queryId"))

    def before(self, batch_id: int) -> DataFrame | None:
        """What this query had published before a batch, which may be running for the second time."""
        for path in reversed(self._complete()):
            _, query, batch = path.rsplit("_", 2)
            if query == self.query() and int(batch) < batch_id:
                return self.spark.read.parquet(path)
        return None

    def newest(self) -> DataFrame:
        """The newest version."""
        complete = self._complete()
        if not complete:
            raise FileNotFoundError(f"nothing has been published in {self.folder} yet")
        return self.spark.read.parquet(complete[-1])
