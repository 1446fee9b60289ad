"""Intermediate tables in the shared folder."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.session import new_run_dir


class Workspace:
    """Intermediate tables of one run, in a folder of their own."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.path = new_run_dir(spark, name)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write the rows to a new table and read them from there.

        The shuffle files behind them are no longer needed. Spark deletes those once
        the driver has collected the plan as garbage, so that is asked for here:
        otherwise the shuffles of all steps fill the executors' disks together.
        """
        schema = df.schema
        df.write.parquet(f"{self.path}/{name}")
        del df
        gc.collect()
        self.spark.sparkContext._jvm.System.gc()
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")

    def drop(self, *names: str) -> None:
        """Delete tables stored here that no later step reads."""
        for name in names:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows, written to a table in the shared folder."""
    return Workspace(df.sparkSession, name).store(df, name)
