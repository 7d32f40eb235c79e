"""Tables that are replaced as a whole, in one step.

Each version is a folder of its own. Spark writes the marker ``_SUCCESS`` into a
folder last, when all files are in place, and a version counts from then on. So a
reader sees the old table or the new one, whenever a writer stops. Earlier versions
stay as they are; whoever runs the table decides when they may go.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_DONE = "_SUCCESS"


def finished_folders(spark: SparkSession, root: str, kind: str) -> list[tuple[int, str]]:
    """Number and path of the folders ``<kind>-<number>-...`` under ``root`` that were written to the end, in order."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []
    return sorted((int(name.split("-")[1]), f"{root}/{name}") for name in names
                  if name.startswith(f"{kind}-") and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{root}/{name}/{_DONE}")))


def write_folder(rows: DataFrame, root: str, kind: str, number: int, *partition_by: str) -> str:
    """Write ``rows`` as a folder that :func:`finished_folders` lists once it is complete."""
    path = f"{root}/{kind}-{number:08}-{uuid.uuid4().hex[:8]}"
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").partitionBy(*partition_by).parquet(path)
    return path


class VersionedTable:
    """A folder of numbered versions of one Parquet table; one writer at a time is assumed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self) -> list[tuple[int, str]]:
        """Number and folder of all complete versions, in order."""
        return finished_folders(self.spark, self.root, "version")

    def current(self) -> str | None:
        """The folder of the newest complete version."""
        versions = self._versions()
        return versions[-1][1] if versions else None

    def read(self) -> DataFrame | None:
        path = self.current()
        return self.spark.read.parquet(path) if path else None

    def replace(self, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Make ``rows``, which may come from the current version, the next one."""
        versions = self._versions()
        write_folder(rows, self.root, "version", versions[-1][0] + 1 if versions else 1, *partition_by)
        return self.read()
