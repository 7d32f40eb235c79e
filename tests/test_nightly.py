"""The nightly run gives the same dashboard however logs arrive and wherever a run stops."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from chainlens.constants import STABLE_TOKEN, STABLE_WRAPPED_POOL, SWAP_TOPIC, TRANSFER_TOPIC
from chainlens.jobs import nightly
from chainlens.operators import copies, sinks
from chainlens.operators.sinks import SUPERSEDED, TRANSFERS, Store
from chainlens.operators.versions import VersionedTable
from chainlens.session import new_run_dir
from chainlens.sources.tables import Tables
from tests import support


@pytest.fixture(scope="module")
def runs(spark):
    """A folder with the logs of three nights, among them contradictory and lower-block copies made up for the test."""
    source = support.tables_dir("sf0.001")
    t = Tables(spark, source)
    logs = t.chain_logs
    number = F.conv(F.regexp_replace("block_number", "^0[xX]", ""), 16, 10).cast("long")
    plain = logs.where("length(tx_hash) = 66 AND length(address) = 42 AND size(topics) = 3").withColumn("n", number)
    transfers = plain.where((F.lower("address") == STABLE_TOKEN) & (F.lower(F.col("topics")[0]) == TRANSFER_TOPIC) & (F.length("data") == 66))
    swaps = plain.where((F.lower("address") == STABLE_WRAPPED_POOL) & (F.lower(F.col("topics")[0]) == SWAP_TOPIC) & (F.length("data") == 322))
    picked = transfers.orderBy("n", "tx_hash", "log_index").dropDuplicates(["tx_hash"]).orderBy("n", "tx_hash").limit(6).collect()
    swap = swaps.orderBy("n", "tx_hash").first()
    night = [dt.datetime(2026, 1, day) for day in (1, 2, 3)]
    one, first_block = "0x" + "1".rjust(64, "0"), picked[0].block_number
    two = "0x" + "2".rjust(64, "0")

    def copy(row, when, **changes):
        return {**row.asDict(), "fetched_at": when, **changes}

    late = [
        copy(picked[1], night[1], data=one),  # contradicts the stored copy: neither counts
        copy(picked[2], night[1], data=one), copy(picked[2], night[2], block_number=first_block, data=two),  # settled by a lower block
        copy(picked[3], night[1], block_number=first_block), copy(picked[3], night[2], block_number=first_block, data=one),
        copy(picked[4], night[2], data=one), copy(picked[4], night[2], data=two),
        copy(picked[5], night[2]),  # an exact copy changes nothing
        copy(swap, night[2], data="0x" + "0" * 63 + "5" + swap.data[66:]),
    ]
    late = spark.createDataFrame([{c: row[c] for c in logs.columns} for row in late], logs.schema)
    middle = logs.agg(F.expr("percentile_approx(fetched_at, 0.6)")).first()[0]
    parts = [logs.where(F.col("fetched_at") <= middle), logs.where(F.col("fetched_at") > middle).union(late.where(F.col("fetched_at") == night[1])),
             late.where(F.col("fetched_at") == night[2])]

    def land(upto):
        folder = new_run_dir(spark, "landed")
        os.makedirs(folder)
        for name in ("header_batches", "token_transfers"):
            os.symlink(f"{source}/{name}.parquet", f"{folder}/{name}.parquet")
        for part in parts[:upto]:
            part.write.mode("append").parquet(f"{folder}/chain_logs.parquet")
        return folder

    return [land(n) for n in (1, 2, 3)]


def dashboard(rows):
    return sorted(support.spark_rows(rows)[1])


def expected(folder):
    con = support.duck(folder, ("header_batches", "token_transfers"))
    con.execute(f"CREATE VIEW chain_logs AS SELECT * FROM read_parquet('{folder}/chain_logs.parquet/*.parquet')")
    return sorted(support.duck_rows(con, support.reference_sql("nightly_dashboard_refresh"), [
        "day", "transfers", "volume_usdc", "active_senders", "new_senders", "swaps", "pool_volume_raw", "unmatched"]))


def test_runs_by_arrival_equal_one_run(spark, runs):
    root = new_run_dir(spark, "nights")
    seen = []
    for folder in runs:
        seen.append(dashboard(nightly.nightly_dashboard_refresh(spark, folder, store_root=root)))
        assert seen[-1] == expected(folder)
    assert seen[0] != seen[1] != seen[2]
    assert dashboard(nightly.nightly_dashboard_refresh(spark, runs[2], store_root=root)) == seen[2]
    store = Store(spark, root)
    assert store.read(TRANSFERS).groupBy("tx_hash", "log_index").count().where("count > 1").isEmpty()
    assert not store.read(SUPERSEDED).isEmpty()


@pytest.mark.parametrize("stop_after", [1, 5, 8])  # transfers added but not marked, the same for swaps, all but the last time loaded
def test_a_run_that_stops_is_completed_by_the_next(spark, runs, monkeypatch, stop_after):
    """Stops before the given number of inserts into the tables that a run fills besides the events."""
    root = new_run_dir(spark, "stopped")
    calls, insert = [], sinks.insert_if_absent

    def stopping(*args, **kwargs):
        calls.append(1)
        if len(calls) > stop_after:
            raise RuntimeError("stop here")
        return insert(*args, **kwargs)

    with monkeypatch.context() as patched:
        for module in (sinks, nightly, copies):
            patched.setattr(module, "insert_if_absent", stopping)
        with pytest.raises(RuntimeError, match="stop here"):
            nightly.nightly_dashboard_refresh(spark, runs[2], store_root=root)
    assert VersionedTable(spark, f"{root}/daily_dashboard").read() is None
    assert dashboard(nightly.nightly_dashboard_refresh(spark, runs[2], store_root=root)) == expected(runs[2])


def test_a_missing_header_stops_the_run_before_any_write(spark, runs):
    folder, root = new_run_dir(spark, "headless"), new_run_dir(spark, "headless-store")
    os.makedirs(folder)
    for name in ("chain_logs", "token_transfers"):
        os.symlink(f"{runs[0]}/{name}.parquet", f"{folder}/{name}.parquet")
    Tables(spark, runs[0]).header_batches.limit(0).write.parquet(f"{folder}/header_batches.parquet")
    with pytest.raises(Exception, match="no valid block header"):
        nightly.nightly_dashboard_refresh(spark, folder, store_root=root)
    assert not os.path.exists(root)


def test_only_new_arrivals_are_read(spark, runs):
    store = Store(spark, new_run_dir(spark, "arrivals"))
    nightly.nightly_dashboard_refresh(spark, runs[0], store_root=store.root)
    logs = Tables(spark, runs[2]).chain_logs
    fresh, _ = nightly._new_logs(store, logs, overlap_minutes=0)
    assert 0 < fresh.count() < logs.count() / 2
    assert "GreaterThanOrEqual(fetched_at" in fresh._jdf.queryExecution().toString()
