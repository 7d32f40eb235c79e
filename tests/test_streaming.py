"""Streaming loads: micro-batches, restarts and late lower-block copies equal the batch load."""

import os
import shutil
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chainlens.constants import STABLE_TOKEN, STABLE_WRAPPED_POOL, TRANSFER_TOPIC
from chainlens.jobs import loads, streams
from chainlens.operators import sinks
from chainlens.operators.versions import finished_folders
from chainlens.plans.pools import pool_flows
from chainlens.streaming.totals import RunningTotals
from tests import support


def _hex_block(v: str) -> int:
    return int(v[2:] if v[:2].lower() == "0x" else v, 16)


@pytest.fixture(scope="module")
def landing():
    """A table folder whose logs land as three files in arrival order, plus a late lower-block copy."""
    src = support.tables_dir("sf0.001")
    logs = pq.read_table(os.path.join(src, "chain_logs.parquet"))
    logs = logs.sort_by("fetched_at")
    # A stable-token transfer redelivered late under an earlier block that has a header (invented for the test).
    addr = pc.utf8_lower(pc.replace_substring_regex(logs["address"], "^0[xX]", ""))
    topic0 = pc.utf8_lower(pc.list_element(logs["topics"], 0))
    rows = logs.filter(pc.and_(pc.equal(addr, STABLE_TOKEN[2:]), pc.equal(topic0, TRANSFER_TOPIC))).to_pylist()
    rows = [r for r in rows if len(r["topics"]) == 3 and len(r["data"]) == 66]
    rows.sort(key=lambda r: _hex_block(r["block_number"]))
    early, late = rows[0], rows[-1]
    copy = dict(late, block_number=early["block_number"], fetched_at=logs["fetched_at"][-1].as_py())
    folder = tempfile.mkdtemp(prefix="chainlens-landing-")
    os.makedirs(os.path.join(folder, "chain_logs.parquet"))
    third = len(logs) // 3
    parts = [logs.slice(0, third), logs.slice(third, third), logs.slice(2 * third)]
    parts[2] = pa.concat_tables([parts[2], pa.Table.from_pylist([copy], schema=logs.schema)])
    shutil.copy(os.path.join(src, "header_batches.parquet"), os.path.join(folder, "header_batches.parquet"))
    shutil.copy(os.path.join(src, "load_ledger.parquet"), os.path.join(folder, "load_ledger.parquet"))
    return folder, parts


def _land(folder, parts, upto):
    for i, part in enumerate(parts[:upto]):
        path = os.path.join(folder, "chain_logs.parquet", f"part-{i}.parquet")
        if not os.path.exists(path):
            pq.write_table(part, path)


def rows_of(df):
    return sorted(support.spark_rows(df)[1], key=support._sort_key)


def test_stream_with_restart_equals_batch(spark, landing):
    folder, parts = landing
    store_root = tempfile.mkdtemp(prefix="chainlens-stream-")
    _land(folder, parts, 2)
    streams.stream_ingest_transfers(spark, folder, store_root=store_root, max_files_per_trigger=1)
    _land(folder, parts, 3)
    restarted = streams.stream_ingest_transfers(spark, folder, store_root=store_root, max_files_per_trigger=1)
    batch = loads.backfill_transfers(spark, folder)
    assert rows_of(restarted) == rows_of(batch)
    again = streams.stream_ingest_transfers(spark, folder, store_root=store_root)
    assert rows_of(again) == rows_of(batch)


def test_stream_daily_volume_and_block_times(spark, landing):
    folder, parts = landing
    _land(folder, parts, 3)
    store_root = tempfile.mkdtemp(prefix="chainlens-stream-")
    daily = streams.stream_daily_transfer_volume(spark, folder, store_root=store_root, max_files_per_trigger=1)
    batch = loads.backfill_transfers(spark, folder)
    from chainlens.functions.calendar import utc_day
    want = batch.groupBy(utc_day(F.col("block_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("transfers"), F.sum("amount_raw").alias("volume_raw"))
    assert rows_of(daily) == rows_of(want.select("day", "transfers", "volume_raw"))
    cache = streams.stream_load_block_times(spark, folder, store_root=tempfile.mkdtemp(prefix="chainlens-stream-"))
    assert rows_of(cache) == rows_of(loads.load_block_times(spark, folder))


def test_micro_batches_leave_no_intermediate_tables(spark, landing):
    folder, parts = landing
    _land(folder, parts, 3)
    before = support.scratch_tables(spark)
    stored = streams.stream_ingest_transfers(spark, folder, store_root=tempfile.mkdtemp(prefix="chainlens-stream-"),
                                             max_files_per_trigger=1)
    assert stored.count() > 0
    assert support.scratch_tables(spark) == before


def test_swap_streams_with_restart_equal_the_batch_load(spark, landing):
    """Three files of swaps in arrival order; the last one brings an old swap again, from an earlier block."""
    folder, parts = landing
    swaps = tempfile.mkdtemp(prefix="chainlens-landing-")
    os.makedirs(os.path.join(swaps, "chain_logs.parquet"))
    for name in ("header_batches.parquet", "load_ledger.parquet"):
        shutil.copy(os.path.join(folder, name), os.path.join(swaps, name))
    whole = pa.concat_tables(parts)
    address = pc.utf8_lower(pc.replace_substring_regex(whole["address"], "^0[xX]", ""))
    own = whole.filter(pc.equal(address, STABLE_WRAPPED_POOL[2:])).to_pylist()
    own = sorted((r for r in own if len(r["data"]) == 322 and len(r["tx_hash"]) == 66), key=lambda r: _hex_block(r["block_number"]))
    copy = dict(own[-1], block_number=own[0]["block_number"])  # made up for the test
    parts = [*parts[:2], pa.concat_tables([parts[2], pa.Table.from_pylist([copy], schema=whole.schema)])]
    stored, hourly = (tempfile.mkdtemp(prefix="chainlens-stream-") for _ in range(2))
    for upto in (2, 3, 3):  # a restart with one more file, and one without any
        _land(swaps, parts, upto)
        rows = streams.stream_ingest_swaps(spark, swaps, store_root=stored, max_files_per_trigger=1)
        flows = streams.stream_pool_hourly_flows(spark, swaps, store_root=hourly, max_files_per_trigger=1)
        batch = loads.backfill_swaps(spark, swaps)
        assert rows_of(rows) == rows_of(batch)
        want = pool_flows(batch, STABLE_WRAPPED_POOL, "hour")
        assert rows_of(flows) == rows_of(want.select(flows.columns))


def test_totals_count_each_micro_batch_once(spark, tmp_path):
    def rows(*amounts):
        return spark.createDataFrame([("a", Decimal(amount)) for amount in amounts], "key string, amount decimal(38,0)")

    def aggregate(rows):
        return rows.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").cast("decimal(38,0)").alias("total"))

    totals = RunningTotals(spark, str(tmp_path), aggregate, ("key",), "n", shares_per_sum=2)
    assert totals.read() is None
    steps = [(0, rows(5, 7), None, (2, 12)), (0, rows(5, 7), None, (2, 12)), (1, rows(1), rows(5), (2, 8)),
             (2, rows(), None, (2, 8)), (2, rows(9), None, (2, 8)), (4, rows(2), None, (3, 10))]
    for batch_id, added, removed, want in steps:
        totals.add(batch_id, added, removed)
        assert [(r.n, r.total) for r in totals.read().collect()] == [want]
    assert finished_folders(spark, str(tmp_path), "sum")
    totals.add(5, rows(), rows(7, 1, 2))
    assert totals.read().count() == 0


def test_totals_survive_a_stop_before_the_events_are_stored(spark, landing, monkeypatch):
    """The stop is made for the test: the first write of events fails once."""
    folder, parts = landing
    _land(folder, parts, 3)
    root = tempfile.mkdtemp(prefix="chainlens-stream-")
    write = sinks.insert_if_absent

    def stop(store, table, *rest):
        if table is sinks.TRANSFERS:
            raise RuntimeError("stopped")
        return write(store, table, *rest)

    monkeypatch.setattr(sinks, "insert_if_absent", stop)
    with pytest.raises(Exception, match="stopped"):
        streams.stream_daily_transfer_volume(spark, folder, store_root=root, max_files_per_trigger=1)
    monkeypatch.setattr(sinks, "insert_if_absent", write)
    resumed = streams.stream_daily_transfer_volume(spark, folder, store_root=root, max_files_per_trigger=1)
    assert rows_of(resumed) == rows_of(streams.stream_daily_transfer_volume(spark, folder))
