"""Intermediate tables in the shared work folder, so that lost executors cost no earlier stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import new_run_dir, prepare


class Scratch:
    """A folder of one run below ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self.spark = prepare(spark)
        self.root = new_run_dir(spark, label)
        self._made: set[str] = set()

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet under ``name`` and return the table read back."""
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        self._made.add(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete a table that this run saved and no longer reads."""
        path = f"{self.root}/{name}"
        if path in self._made:
            self._made.remove(path)
            jvm = self.spark.sparkContext._jvm
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
