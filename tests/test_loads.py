"""Load invariants: windows, idempotence, split runs, crash healing and header checks."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chainlens.constants import STABLE_TOKEN, STABLE_WRAPPED_POOL, TRANSFER_TOPIC
from chainlens.operators import ingest, sinks
from chainlens.operators.sinks import Store
from chainlens.sources.headers import block_times
from chainlens.sources.tables import Tables
from tests import support


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, support.tables_dir("sf0.001"))


def fresh_store(spark):
    return Store(spark, tempfile.mkdtemp(prefix="chainlens-store-"))


def rows_of(df):
    return sorted(support.spark_rows(df)[1], key=support._sort_key)


def test_window_rules():
    assert ingest.load_window(None, 1000, 100) == (900, 1000)
    assert ingest.load_window(950, 1000, 100) == (950, 1000)
    assert ingest.load_window(900, 1000, 100) == (900, 1000)
    assert ingest.load_window(899, 1000, 100) == (900, 1000)
    assert ingest.load_window(1001, 1000, 100) == (1001, 1000)
    assert ingest.load_window(None, 1000, None) == (None, 1000)
    assert ingest.load_window(950, 1000, None) == (950, 1000)


def test_block_ranges(spark):
    def ranges(*args, **kw):
        return [tuple(r) for r in ingest.block_ranges(spark, *args, **kw).orderBy("from_block").collect()]
    assert ranges(0, 25) == [(0, 9), (10, 19), (20, 25)]
    assert ranges(0, 20, stride=9) == [(0, 9), (9, 18), (18, 20)]
    assert ranges(5, 3) == []


def test_rerun_adds_nothing(spark, tables):
    store = fresh_store(spark)
    headers = block_times(tables.header_batches)
    first = ingest.ingest_transfers(store, tables.chain_logs, headers, STABLE_TOKEN)
    n = store.read(sinks.TRANSFERS).count()
    assert first.events_added.count() == n > 0
    second = ingest.ingest_transfers(store, tables.chain_logs, headers, STABLE_TOKEN)
    assert second.events_added.count() == 0 and second.ledger_added.count() == 0
    assert store.read(sinks.TRANSFERS).count() == n
    ledger = store.read(sinks.LEDGER)
    assert ledger.count() == ledger.distinct().count()


def test_split_backfills_equal_one(spark, tables):
    headers = block_times(tables.header_batches)
    logs = tables.chain_logs
    lo, hi = logs.select(F.min(F.conv(F.regexp_replace("block_number", "^0[xX]", ""), 16, 10).cast("long")),
                         F.max(F.conv(F.regexp_replace("block_number", "^0[xX]", ""), 16, 10).cast("long"))).first()
    mid = (lo + hi) // 2
    whole, split = fresh_store(spark), fresh_store(spark)
    load = ingest.transfer_load(STABLE_TOKEN)
    ingest.backfill(whole, load, logs, headers, lo, hi)
    ingest.backfill(split, load, logs, headers, lo, mid)
    ingest.backfill(split, load, logs, headers, mid + 1, hi)
    assert rows_of(whole.read(sinks.TRANSFERS)) == rows_of(split.read(sinks.TRANSFERS))
    assert rows_of(whole.read(sinks.LEDGER)) == rows_of(split.read(sinks.LEDGER))


def test_crash_after_events_heals(spark, tables):
    headers = block_times(tables.header_batches)
    load = ingest.swap_load(STABLE_WRAPPED_POOL)
    clean, crashed = fresh_store(spark), fresh_store(spark)
    ingest.run_load(clean, load, tables.chain_logs, headers)
    rows, _ = ingest.prepare_batch(load, tables.chain_logs, headers, None, None)
    sinks.insert_if_absent(crashed, load.table, rows)  # the run stops here, before block times and ledger
    ingest.run_load(crashed, load, tables.chain_logs, headers)
    for table in (sinks.SWAPS, sinks.BLOCK_CACHE, sinks.LEDGER):
        assert rows_of(clean.read(table)) == rows_of(crashed.read(table))


def test_missing_header_fails_before_any_write(spark, tables):
    headers = block_times(tables.header_batches)
    first_block = (ingest.store_rows(ingest.transfer_load(STABLE_TOKEN), tables.chain_logs, headers)
                   .agg(F.min("block_number")).first()[0])
    store = fresh_store(spark)
    with pytest.raises(Exception, match=f"no valid block header for block {first_block}"):
        ingest.ingest_transfers(store, tables.chain_logs, headers.filter(F.col("block_number") != first_block),
                                STABLE_TOKEN)
    for table in (sinks.TRANSFERS, sinks.BLOCK_CACHE, sinks.LEDGER, sinks.QUARANTINE):
        assert not store.exists(table)


def test_existing_key_keeps_stored_row(spark):
    store = fresh_store(spark)
    t = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)
    row = ("ethereum", b"\x01" * 20, b"\x02" * 32, 7, 100, t, b"\x03" * 20, b"\x04" * 20, Decimal(1), b"\x00" * 31 + b"\x01", 6,
           dt.date(2025, 9, 1))
    first = spark.createDataFrame([row], sinks.TRANSFER_STORE_SCHEMA)
    changed = spark.createDataFrame([row[:8] + (Decimal(2),) + row[9:]], sinks.TRANSFER_STORE_SCHEMA)
    assert sinks.insert_if_absent(store, sinks.TRANSFERS, first).count() == 1
    assert sinks.insert_if_absent(store, sinks.TRANSFERS, changed).count() == 0
    assert [r["amount_raw"] for r in store.read(sinks.TRANSFERS).collect()] == [1]
    empty = spark.createDataFrame([], sinks.TRANSFER_STORE_SCHEMA)
    assert sinks.insert_if_absent(store, sinks.TRANSFERS, empty).count() == 0


def test_quarantine_is_written(spark, tables):
    store = fresh_store(spark)
    headers = block_times(tables.header_batches)
    result = ingest.ingest_transfers(store, tables.chain_logs, headers, STABLE_TOKEN)
    stored = store.read(sinks.QUARANTINE)
    assert stored.count() == result.quarantined.count()
    assert stored.filter(F.col("reason").isNull()).count() == 0


def test_replay_finishes_a_lower_copy_stopped_between_writes(spark, monkeypatch):
    """The stop is made for the test: the second write fails once."""
    from datetime import datetime
    row = dict.fromkeys(sinks.TRANSFER_STORE_SCHEMA.fieldNames()) | {"tx_hash": b"a", "log_index": 1}

    def copy(block):
        when = datetime(2025, 9, 1)
        return spark.createDataFrame([row | {"block_number": block, "block_time": when, "block_month": when.date()}],
                                     sinks.TRANSFER_STORE_SCHEMA)

    store, load = fresh_store(spark), ingest.transfer_load(STABLE_TOKEN)
    none = spark.createDataFrame([], sinks.QUARANTINE_SCHEMA)
    ingest.write_batch(store, load, copy(9), none, replace_higher_blocks=True)
    write = sinks.insert_if_absent

    def stop(store, table, *rest):
        if table is sinks.SUPERSEDED:
            raise RuntimeError("stopped")
        return write(store, table, *rest)

    monkeypatch.setattr(sinks, "insert_if_absent", stop)
    with pytest.raises(RuntimeError):
        ingest.write_batch(store, load, copy(7), none, replace_higher_blocks=True)
    monkeypatch.setattr(sinks, "insert_if_absent", write)
    for _ in range(2):
        ingest.write_batch(store, load, copy(7), none, replace_higher_blocks=True)
        assert [r.block_number for r in store.read(sinks.TRANSFERS).collect()] == [7]


def test_every_selected_log_is_decoded_or_set_aside(spark):
    topic, address = TRANSFER_TOPIC, "0x" + "00" * 12 + "11" * 20
    logs = [(STABLE_TOKEN, [topic, address, address], "0x" + "00" * 32, "0x5", "0x" + "ab" * 32, "0x1"),
            (STABLE_TOKEN, [topic, address, address, address], "0x", "0x5", "0x" + "ab" * 32, "0x2"),
            (STABLE_TOKEN, [topic, address, address], "0x" + "00" * 32, "none", "0x" + "ab" * 32, "0x3")]
    df = spark.createDataFrame(logs, "address string, topics array<string>, data string, block_number string, "
                                     "tx_hash string, log_index string").selectExpr("*", "timestamp'2025-09-01' AS fetched_at")
    headers = spark.sql("SELECT 5L AS block_number, timestamp'2025-09-01' AS block_time")
    rows, bad = ingest.prepare_batch(ingest.transfer_load(STABLE_TOKEN), df, headers, None, None)
    assert rows.count() == 1
    assert {r.reason for r in bad.collect()} == {"bad_transfer_layout", "bad_block_number"}


def test_scratch_scope_removes_only_its_own_tables(spark):
    from chainlens.session import materialize, scratch_scope
    kept = materialize(spark.range(5), "kept-outside")
    before = support.scratch_tables(spark)
    with scratch_scope(spark):
        inner = materialize(spark.range(3), "inner")
        assert inner.count() == 3
        assert len(support.scratch_tables(spark) - before) == 1
    assert support.scratch_tables(spark) == before
    assert kept.count() == 5


def test_load_jobs_leave_no_intermediate_tables(spark, sf001):
    from chainlens.jobs import loads as load_jobs
    before = support.scratch_tables(spark)
    root = tempfile.mkdtemp(prefix="chainlens-store-")
    stored = load_jobs.backfill_transfers(spark, sf001, store_root=root)
    assert stored.count() > 0
    assert support.scratch_tables(spark) == before
    again = load_jobs.ingest_transfers(spark, sf001, store_root=root)
    assert again.count() == stored.count()
    assert support.scratch_tables(spark) == before
