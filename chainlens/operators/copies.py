"""Event tables whose rows depend on all copies of a log, whichever run brought them.

The copy from the lowest block counts. Where copies from that block contradict each
other, the log has no row until a copy from a lower block settles it. Rows are only
ever added; those that don't count are listed in ``superseded``, which readers leave out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.operators.decode import lowest_copies
from chainlens.operators.sinks import SUPERSEDED, Store, StoreTable, insert_if_absent
from chainlens.session import materialize


def merge_copies(store: Store, table: StoreTable, rows: DataFrame) -> DataFrame:
    """Add the copies in ``rows`` that matter to an event table; returns those added.

    ``rows`` may hold several copies of a log. The result doesn't depend on how copies are spread over
    runs, and a run that stopped between the two writes is completed by repeating it.
    """
    key, columns = list(table.key), table.schema.fieldNames()
    rows = rows.select(*columns)
    stored = _stored_copies(store, table, rows)
    lowest = materialize(lowest_copies(stored.unionByName(rows), key), "lowest-copies")
    added = materialize(lowest.subtract(stored), "added-copies")
    if not added.isEmpty():
        added.write.mode("append").partitionBy(*table.partition_by).parquet(store.path(table))
    verdict = lowest.groupBy(*key).agg(F.min("block_number").alias("_lowest"), (F.count(F.lit(1)) > 1).alias("_contradictory"))
    copies = stored.select(*SUPERSEDED.key).union(added.select(*SUPERSEDED.key)).distinct()
    void = copies.join(verdict, key).where(F.col("_contradictory") | (F.col("block_number") > F.col("_lowest")))
    insert_if_absent(store, SUPERSEDED, materialize(void.select(*SUPERSEDED.key), "void-copies"))
    return added


def _stored_copies(store: Store, table: StoreTable, rows: DataFrame) -> DataFrame:
    """The stored copies of the logs in ``rows``. Only keys are read of months that hold none."""
    key, stored = list(table.key), store.read_raw(table)
    if store.exists(table):
        hits = stored.select(*key, "block_month").join(rows.select(*key), key, "left_semi")
        months = [row.block_month for row in hits.select("block_month").distinct().collect()]
        found = stored.where(F.col("block_month").isin(months)).join(rows.select(*key), key, "left_semi")
        stored = materialize(found.select(*table.schema.fieldNames()), "stored-copies")
    return stored
