"""Intermediate tables in the cluster's shared folder, deleted once nothing reads them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.session import new_work_dir


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def with_small_batches(frame: DataFrame, rows: int = 1000) -> DataFrame:
    """The same frame, its session set to hand Python at most ``rows`` rows at once.

    Rows here hold whole texts. Spark's default of 10,000 would take tens of megabytes for each
    task, in its executor and again in Python.
    """
    conf = frame.sparkSession.conf
    if not 0 < int(conf.get(BATCH_ROWS)) <= rows:
        conf.set(BATCH_ROWS, str(rows))
    return frame


class Scratch:
    """Tables that one run writes under the shared checkpoint folder.

    Writing cuts the lineage: a lost executor costs at most the stage in flight. Only folders
    that this object made itself are ever deleted.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name, self._made = spark, name, {}

    def write(self, frame: DataFrame, label: str) -> DataFrame:
        """Write a table and return it read back."""
        path = new_work_dir(self.spark, f"{self.name}-{label}")
        frame.write.parquet(path)
        kept = self.spark.read.schema(frame.schema).parquet(path)
        self._made[id(kept)] = (path, kept)
        return kept

    def drop(self, *frames: DataFrame) -> None:
        """Delete tables that ``write`` returned and nothing reads any more."""
        for frame in frames:
            path, _ = self._made.pop(id(frame))
            where = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            where.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(where, True)
