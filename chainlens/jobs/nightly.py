"""The nightly run: from newly arrived logs to the daily dashboard."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainlens.constants import STABLE_TOKEN, STABLE_WRAPPED_POOL
from chainlens.operators import ingest
from chainlens.operators.copies import merge_copies
from chainlens.operators.decode import decode_swaps, decode_transfers, lowest_copies
from chainlens.operators.sinks import SWAPS, TRANSFERS, Store, StoreTable, insert_if_absent
from chainlens.operators.versions import VersionedTable
from chainlens.plans.nightly import daily_dashboard
from chainlens.session import new_run_dir, scratch_scope
from chainlens.sources.headers import block_times
from chainlens.sources.tables import Tables

#: Up to which arrival time earlier runs have loaded the logs.
ARRIVALS = StoreTable("log_arrivals", T.StructType([T.StructField("fetched_at", T.TimestampType())]), ("fetched_at",))


def nightly_dashboard_refresh(spark: SparkSession, tables_dir: str, token: str = STABLE_TOKEN, pool: str = STABLE_WRAPPED_POOL,
                              store_root: str | None = None, overlap_minutes: int = 60) -> DataFrame:
    """Load the transfers and swaps that arrived since the last run, and bring the daily dashboard up to date; returns it.

    ``store_root`` belongs to one token and pool. Nothing is written if a block has no header. The dashboard comes last, as a
    new version made from all stored events, so a run that stopped anywhere is completed by the next one. Logs that arrived up
    to ``overlap_minutes`` before the end of the last run are read again, in case they were landed out of order; each counts once.
    """
    t, store = Tables(spark, tables_dir), Store(spark, store_root or new_run_dir(spark, "nightly"))
    table = VersionedTable(spark, f"{store.root}/daily_dashboard")
    with scratch_scope(spark):
        logs, arrived = _new_logs(store, t.chain_logs, overlap_minutes)
        times = partial(ingest.times_of, store, headers=block_times(t.header_batches))
        loads = [replace(ingest.transfer_load(token), decode=partial(decode_transfers, one_per_key=lowest_copies)),
                 replace(ingest.swap_load(pool), decode=partial(decode_swaps, one_per_key=lowest_copies))]
        batches = [ingest.prepare_batch(load, logs, times, None, None) for load in loads]  # fails here if a header is missing
        for load, (rows, bad) in zip(loads, batches):
            ingest.write_batch(store, load, rows, bad, merge=merge_copies)
        insert_if_absent(store, ARRIVALS, arrived)
        return table.replace(daily_dashboard(store.read(TRANSFERS), store.read(SWAPS), t.token_transfers, token, pool))


def _new_logs(store: Store, logs: DataFrame, overlap_minutes: int) -> tuple[DataFrame, DataFrame]:
    """The logs that no run has loaded, and the time of the last one (no row without logs); the bounds reach the scan."""
    since = store.read(ARRIVALS).agg((F.max("fetched_at") - F.make_dt_interval(mins=F.lit(overlap_minutes))).alias("t")).first().t
    until = logs.agg(F.max("fetched_at").alias("t")).first().t
    time = F.col("fetched_at")
    if since is not None:
        logs = logs.where(time.isNull() | (time >= F.lit(since)))
    if until is not None:  # leave logs that land during the run to the next one
        logs = logs.where(time.isNull() | (time <= F.lit(until)))
    return logs, store.spark.createDataFrame([(until,)] if until else [], ARRIVALS.schema)
