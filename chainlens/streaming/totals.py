"""Totals of a stream, kept current by what each micro-batch adds and takes away.

A micro-batch writes its own share of the totals as one small table, before its
events are stored. If it is run again, its share is there already and counts once.
From time to time the shares so far are summed up into one table, so a reader
opens that one and the few shares after it, however long the stream has run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainlens.operators.versions import finished_folders, write_folder
from chainlens.plans.common import checked_sum, negate

SHARES_PER_SUM = 100


class RunningTotals:
    """Totals of ``aggregate(rows)``, whose columns outside ``keys`` must be sums or counts.

    ``root`` belongs to one stream with one checkpoint, by whose numbers its micro-batches are told apart.
    ``count`` names the column that counts rows: a key whose count is back at zero is left out.
    """

    def __init__(self, spark: SparkSession, root: str, aggregate: Callable[[DataFrame], DataFrame], keys: tuple[str, ...],
                 count: str, shares_per_sum: int = SHARES_PER_SUM):
        self.spark, self.root, self.aggregate = spark, root.rstrip("/"), aggregate
        self.keys, self.count, self.shares_per_sum = keys, count, shares_per_sum

    def _parts(self) -> list[tuple[int, str]]:
        """Last micro-batch and folder of the newest sum, if any, and of the shares after it."""
        sums = finished_folders(self.spark, self.root, "sum")[-1:]
        return sums + [part for part in finished_folders(self.spark, self.root, "share") if not sums or part[0] > sums[0][0]]

    def started(self) -> bool:
        return bool(self._parts())

    def _negated(self, totals: DataFrame) -> DataFrame:
        def opposite(field: T.StructField):
            if field.name in self.keys:
                return F.col(field.name)
            return (negate(F.col(field.name)) if isinstance(field.dataType, T.DecimalType) else -F.col(field.name)).alias(field.name)

        return totals.select(*map(opposite, totals.schema.fields))

    def _summed(self, parts: DataFrame) -> DataFrame:
        def total(field: T.StructField):
            column = F.col(field.name)
            return (checked_sum(column) if isinstance(field.dataType, T.DecimalType) else F.sum(column)).alias(field.name)

        return parts.groupBy(*self.keys).agg(*[total(f) for f in parts.schema.fields if f.name not in self.keys])

    def add(self, batch_id: int, added: DataFrame, removed: DataFrame | None) -> None:
        """Count in the rows that a micro-batch adds and removes; a micro-batch that is counted already changes nothing."""
        parts = self._parts()
        if parts and batch_id <= parts[-1][0]:
            return
        share = self.aggregate(added)
        if removed is not None:
            share = self._summed(share.unionByName(self._negated(self.aggregate(removed))))
        write_folder(share, self.root, "share", batch_id)
        if len(parts) >= self.shares_per_sum:
            write_folder(self.read(), self.root, "sum", batch_id)

    def read(self) -> DataFrame | None:
        """The current totals; None before the first micro-batch."""
        paths = [path for _, path in self._parts()]
        return self._summed(self.spark.read.parquet(*paths)).where(F.col(self.count) != 0) if paths else None
