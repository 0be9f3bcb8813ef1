"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import gc
import uuid

from pyspark.sql import DataFrame, SparkSession

from driftguard.session import shared_dir

# Has Spark delete the shuffle files of a query when it ends, and not only once its plan is collected.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Tables that one run of a job writes for itself.

    They lie in a new folder under ``spark.checkpoint.dir``, so a lost executor costs no more than the tasks
    it was running, and a table that is read twice is computed once.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.path = f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex}"
        self._made: set[str] = set()

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write a table and return it as read from its files."""
        path = f"{self.path}/{name}"
        cleanup = self.spark.conf.get(_CLEANUP)
        self.spark.conf.set(_CLEANUP, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(_CLEANUP, cleanup)
        self._made.add(name)
        gc.collect()
        self.spark.sparkContext._jvm.System.gc()  # for shuffle files of other queries, which go once their plans are collected
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self, *names: str) -> None:
        """Delete tables that this object wrote and that nothing reads any more."""
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        for name in names:
            if name in self._made:
                path = hadoop.Path(f"{self.path}/{name}")
                path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
                self._made.discard(name)
