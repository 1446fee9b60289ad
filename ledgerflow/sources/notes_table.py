"""An ID-keyed notes table that keeps the current version of every note.

Each merge writes a new numbered version of the table from the previous
version and the incoming rows; readers use the highest committed version.
A version is committed when Spark has written its ``_SUCCESS`` marker, so a
merge stopped half-way is ignored and simply run again. Earlier versions stay
for audit and for readers still using them.

The merge keeps, per ID, the row with the latest label edit time (text order,
null lowest), then the greatest label; rows still tied are exact copies. That
order makes merging idempotent and independent of arrival order: merging the
same rows twice changes nothing, and an older version never replaces a newer
one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators.profiling import latest_versions
from ledgerflow.sources.tables import NOTE_COLUMNS, NOTE_SCHEMA, conform_notes


class NotesTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _versions(self) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = root.getFileSystem(conf)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("version=") and fs.exists(
                    jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(name.split("=", 1)[1]))
        return sorted(found)

    def _version_path(self, version: int) -> str:
        return os.path.join(self.path, f"version={version:06d}")

    def read(self) -> DataFrame:
        """The current version; empty when nothing was merged yet."""
        versions = self._versions()
        if not versions:
            return self.spark.createDataFrame([], NOTE_SCHEMA)
        return (self.spark.read.schema(NOTE_SCHEMA).parquet(self._version_path(versions[-1]))
                .select(*NOTE_COLUMNS))

    def merge(self, incoming: DataFrame) -> int:
        """Merge rows into a new version and return its number."""
        versions = self._versions()
        current = self.read()
        merged = latest_versions(current.unionByName(conform_notes(incoming)))
        version = (versions[-1] + 1) if versions else 1
        merged.write.mode("overwrite").parquet(self._version_path(version))
        return version
