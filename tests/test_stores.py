"""Tables that are repaired as a whole or grow run by run."""

import os
import re

import pytest
from pyspark.sql import functions as F

from chainlens.constants import STABLE_TOKEN
from chainlens.jobs import loads, stores
from chainlens.operators import log_store, sinks, validate
from chainlens.operators.sinks import Store
from chainlens.operators.versions import VersionedTable
from chainlens.plans import reconcile
from chainlens.session import new_run_dir
from chainlens.sources.tables import Tables


def plain(rows):
    def value(x):
        return bytes(x) if isinstance(x, bytearray) else tuple(map(value, x)) if isinstance(x, list) else x
    return sorted((tuple(map(value, row)) for row in rows.collect()), key=repr)


def test_a_version_counts_only_once_it_is_complete(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"))
    assert table.read() is None
    table.replace(spark.range(5).withColumn("part", F.col("id") % 2), "part")
    assert table.read().count() == 5
    with pytest.raises(Exception, match="stop here"):
        table.replace(table.read().select(F.when(F.col("id") == 4, F.raise_error(F.lit("stop here"))).otherwise(F.col("id")).alias("id"), "part"), "part")
    assert table.read().count() == 5
    newest = table.replace(table.read().where("id > 2"), "part")  # made from the version that it replaces
    assert newest.count() == table.read().count() == 2
    os.remove(f"{table.current()}/_SUCCESS")  # as a writer leaves a folder that stops just before the end
    assert table.read().count() == 5


@pytest.fixture(scope="module")
def repaired(spark, sf001):
    root = new_run_dir(spark, "repair-test")
    return root, stores.repair_warehouse_transfers(spark, sf001, root)


def test_repair_agrees_with_the_logs_and_keeps_the_rest(spark, sf001, repaired):
    _, table = repaired
    given, columns = Tables(spark, sf001).token_transfers, table.columns
    indexed = {(bytes(r.tx_hash), r.log_index): r for r in loads.decode_transfer_logs(spark, sf001).collect()}
    want = {}
    for r in given.distinct().collect():
        found = indexed.get((bytes(r.tx_hash), r.evt_index)) if r.blockchain == "ethereum" else None
        want[r.blockchain, bytes(r.tx_hash), r.evt_index] = found or r
    want.update({("ethereum", *key): r for key, r in indexed.items()})
    rows = table.collect()
    assert len(rows) == len(want) and columns == ["blockchain", "block_month", "block_time", "block_number", "tx_hash", "evt_index",
                                                  "contract_address", "from_address", "to_address", "amount_raw"]
    for r in rows:
        source = want[r.blockchain, bytes(r.tx_hash), r.evt_index]
        assert (r.block_number, r.from_address, r.to_address, r.amount_raw) == (
            source.block_number, source.from_address, source.to_address, source.amount_raw)
        assert (r.block_month.year, r.block_month.month, r.block_month.day) == (r.block_time.year, r.block_time.month, 1)
    kinds = reconcile.reconcile_transfers(loads.backfill_transfers(spark, sf001), table, STABLE_TOKEN, None, None)
    assert kinds.where("status IN ('mismatch', 'extra')").isEmpty()


def test_a_second_repair_changes_nothing(spark, sf001, repaired):
    root, table = repaired
    before = plain(table)
    assert plain(stores.repair_warehouse_transfers(spark, sf001, root)) == before


def clean(raw):
    return log_store.clean_rows(validate.valid_logs(raw)).drop("block_range")


def test_log_store_is_the_same_however_the_logs_arrive(spark, sf001):
    raw = Tables(spark, sf001).chain_logs
    store = Store(spark, new_run_dir(spark, "log-runs"))
    middle = raw.agg(F.expr("percentile_approx(fetched_at, 0.5)")).first()[0]
    for run in (raw.where(F.col("fetched_at") <= middle), raw.where(F.col("fetched_at") > middle), raw.where(F.col("fetched_at") > middle)):
        log_store.add_logs(store, run)
    whole = plain(stores.build_log_store(spark, sf001))
    assert plain(log_store.read_logs(store)) == whole == plain(clean(raw).select(*log_store.COLUMNS, "first_fetched_at"))
    assert store.read(sinks.QUARANTINE).count() == validate.quarantine_bad_logs(raw).distinct().count()


def test_a_stored_load_opens_only_its_ranges(spark, sf001):
    store = Store(spark, new_run_dir(spark, "stored-load"))
    stores.build_log_store(spark, sf001, store.root)
    head = log_store.last_block(store)
    window = log_store.read_logs(store, head - 100, head)
    ranges = store.read_raw(log_store.LOGS).select("block_range").distinct().count()
    files, opened = len(store.read_raw(log_store.LOGS).inputFiles()), window.select(F.input_file_name()).distinct().count()
    plan = window._jdf.queryExecution().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*block_range", plan) and ranges > 5 and opened <= files / 5
    stored = plain(stores.load_stored_transfers(spark, sf001, store.root, max_lookback=50_000))
    assert stored == plain(loads.backfill_transfers(spark, sf001, from_block=head - 50_000, to_block=head)) and stored
    # Every block time is stored now, so a further run gets by without any header.
    os.makedirs(empty := new_run_dir(spark, "no-headers"))
    spark.createDataFrame([], Tables(spark, sf001).header_batches.schema).write.parquet(f"{empty}/header_batches.parquet")
    assert plain(stores.load_stored_transfers(spark, empty, store.root, max_lookback=50_000)) == stored


def test_a_hash_with_a_line_break_is_set_aside(spark, sf001):
    good = Tables(spark, sf001).chain_logs.where("length(tx_hash) = 66 AND length(address) = 42").limit(3)
    odd = good.withColumn("tx_hash", F.concat("tx_hash", F.lit("\n")))  # made up for the test
    assert validate.valid_logs(odd).isEmpty()
    assert {r.reason for r in validate.quarantine_bad_logs(odd).collect()} == {"bad_tx_hash"}
