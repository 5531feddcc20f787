"""Staged micro-batch merges that survive a restart.

A micro-batch merge reads rows of a table it is about to replace, so the
merged rows are first written to a staging folder named after the batch id.
If the job stops after staging, a rerun of the same batch reuses the staged
copy instead of reading a table that may be half replaced.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from quotelake.sources.tables import is_missing


def _complete(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(f"{path}/_SUCCESS").count()
        return True
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return False


class Staging:
    """The staged copies of one run of a stream; at most one is kept."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._made: list[str] = []

    def _path(self, batch_id: int) -> str:
        return f"{self.root}/batch={batch_id}"

    def holds(self, batch_id: int) -> bool:
        """Whether a complete copy of the batch exists."""
        return _complete(self.spark, self._path(batch_id))

    def rows(self, batch_id: int, build: Callable[[], DataFrame], schema: str) -> DataFrame:
        """The rows staged for a batch; built with ``build`` and written first
        unless a complete copy already exists.

        A batch starts only after the one before it is committed, so copies
        that this run made for earlier batches are removed first.
        """
        while self._made:
            self._remove(self._made.pop())
        path = self._path(batch_id)
        if not _complete(self.spark, path):
            build().write.mode("overwrite").parquet(path)
            self._made.append(path)
        return self.spark.read.schema(schema).parquet(path)

    def _remove(self, path: str) -> None:
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
