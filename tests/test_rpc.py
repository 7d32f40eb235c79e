"""JSON-RPC readers against recorded responses (all responses here are made up for the test)."""

import json
import os
import tempfile

import pytest

from chainlens.constants import TRANSFER_TOPIC
from chainlens.sources import rpc
from chainlens.sources.headers import parse_block_headers

TOKEN = "0x" + "11" * 20


def record(folder, payload, body, status=200):
    with open(os.path.join(folder, rpc.request_key(payload) + ".json"), "w") as f:
        json.dump({"status": status, "body": body}, f)


def fake_log(block, index):
    return {"address": TOKEN, "topics": [TRANSFER_TOPIC, "0x" + "00" * 32, "0x" + "00" * 32],
            "data": "0x" + "00" * 31 + "05", "blockNumber": hex(block), "transactionHash": "0x" + "ab" * 32,
            "logIndex": hex(index)}


def test_request_ranges():
    assert rpc.request_ranges(0, 25) == [(0, 9), (10, 19), (20, 25)]
    assert rpc.request_ranges(0, 20, 10, 9) == [(0, 9), (9, 18), (18, 20)]
    assert rpc.request_ranges(5, 3) == []


def test_logs_are_read_range_by_range(spark):
    folder = tempfile.mkdtemp(prefix="chainlens-replay-")
    for start, end in rpc.request_ranges(100, 124):
        record(folder, rpc.logs_request(TOKEN, TRANSFER_TOPIC, start, end),
               {"jsonrpc": "2.0", "id": 1, "result": [fake_log(start, 0), fake_log(end, 1)]})
    df = rpc.rpc_logs(spark, "replay://" + folder, TOKEN, TRANSFER_TOPIC, 100, 124, partitions=2, pace_seconds=0)
    rows = df.collect()
    assert sorted(int(r["block_number"], 16) for r in rows) == [100, 109, 110, 119, 120, 124]
    assert df.columns == ["address", "topics", "data", "block_number", "tx_hash", "log_index", "fetched_at"]


def test_strided_ranges_split_over_partitions_ask_each_range_once(spark):
    folder = tempfile.mkdtemp(prefix="chainlens-replay-")
    ranges = rpc.request_ranges(100, 140, 10, 9)
    for i, (start, end) in enumerate(ranges):
        record(folder, rpc.logs_request(TOKEN, TRANSFER_TOPIC, start, end),
               {"jsonrpc": "2.0", "id": 1, "result": [fake_log(start, i)]})
    for partitions in (1, 2, 3, 7):
        df = rpc.rpc_logs(spark, "replay://" + folder, TOKEN, TRANSFER_TOPIC, 100, 140, stride=9,
                          partitions=partitions, pace_seconds=0)
        assert sorted((int(r["block_number"], 16), int(r["log_index"], 16)) for r in df.collect()) == \
            [(start, i) for i, (start, _) in enumerate(ranges)]


def test_logs_for_a_table_of_ranges(spark):
    folder = tempfile.mkdtemp(prefix="chainlens-replay-")
    wanted = [(200, 209), (350, 359), (900, 904)]
    for start, end in wanted:
        record(folder, rpc.logs_request(TOKEN, TRANSFER_TOPIC, start, end),
               {"jsonrpc": "2.0", "id": 1, "result": [fake_log(start, 0), fake_log(end, 1)]})
    record(folder, rpc.logs_request(TOKEN, TRANSFER_TOPIC, 500, 509), {"jsonrpc": "2.0", "id": 1, "result": []})
    table = spark.createDataFrame(wanted + [(500, 509)], "from_block long, to_block long").repartition(3)
    df = rpc.rpc_logs_for_ranges(table, "replay://" + folder, TOKEN, TRANSFER_TOPIC, pace_seconds=0)
    assert sorted(int(r["block_number"], 16) for r in df.collect()) == [200, 209, 350, 359, 900, 904]
    assert df.columns == ["address", "topics", "data", "block_number", "tx_hash", "log_index", "fetched_at"]


def test_a_span_fetched_through_the_range_table_equals_the_data_source(spark):
    from chainlens.operators.ingest import block_ranges

    folder = tempfile.mkdtemp(prefix="chainlens-replay-")
    for i, (start, end) in enumerate(rpc.request_ranges(1000, 1057, 10, 9)):
        record(folder, rpc.logs_request(TOKEN, TRANSFER_TOPIC, start, end),
               {"jsonrpc": "2.0", "id": 1, "result": [fake_log(end, i)]})
    table = block_ranges(spark, 1000, 1057, 10, 9).repartition(4)
    via_table = rpc.rpc_logs_for_ranges(table, "replay://" + folder, TOKEN, TRANSFER_TOPIC, pace_seconds=0)
    via_source = rpc.rpc_logs(spark, "replay://" + folder, TOKEN, TRANSFER_TOPIC, 1000, 1057, stride=9,
                              partitions=3, pace_seconds=0)
    cols = ["block_number", "log_index"]
    assert sorted(via_table.select(*cols).collect()) == sorted(via_source.select(*cols).collect())
    assert via_table.count() == 7


def test_log_errors_fail(spark):
    folder = tempfile.mkdtemp(prefix="chainlens-replay-")
    record(folder, rpc.logs_request(TOKEN, TRANSFER_TOPIC, 0, 9), {"error": "busy"}, status=500)
    with pytest.raises(Exception, match="HTTP 500"):
        rpc.rpc_logs(spark, "replay://" + folder, TOKEN, TRANSFER_TOPIC, 0, 9, pace_seconds=0).collect()


def test_headers_in_batches(spark):
    folder = tempfile.mkdtemp(prefix="chainlens-replay-")
    blocks = list(range(1000, 1150))
    for i in range(0, len(blocks), 100):
        batch = blocks[i:i + 100]
        items = [{"jsonrpc": "2.0", "id": b, "result": {"number": hex(b), "hash": "0x" + "cd" * 32,
                                                        "parentHash": "0x" + "ef" * 32, "timestamp": hex(1700000000 + b),
                                                        "gasUsed": "0x10"}} for b in batch]
        items[0] = {"jsonrpc": "2.0", "id": batch[0], "result": None}
        record(folder, rpc.headers_request(batch), items)
    wanted = spark.createDataFrame([(b,) for b in blocks + blocks[:5]], "block_number long")
    for layout in (wanted.coalesce(1), wanted.repartition(5)):
        responses = rpc.rpc_block_headers(layout, "replay://" + folder)
        assert sorted(r["batch_id"] for r in responses.collect()) == [1000, 1100]
        parsed = parse_block_headers(responses)
        assert parsed.count() == len(blocks) - 2
        assert parsed.filter("base_fee_per_gas IS NOT NULL").count() == 0


def test_header_http_error_fails(spark):
    folder = tempfile.mkdtemp(prefix="chainlens-replay-")
    wanted = spark.createDataFrame([(7,)], "block_number long")
    with pytest.raises(Exception, match="HTTP 404"):
        rpc.rpc_block_headers(wanted, "replay://" + folder).collect()


def test_headers_refuse_hex_text_block_numbers(spark):
    wanted = spark.createDataFrame([("0x10",)], "block_number string")
    with pytest.raises(TypeError, match="integer block numbers"):
        rpc.rpc_block_headers(wanted, "replay:///nowhere")


def test_refused_requests_are_repeated(monkeypatch):
    answers = [(429, ""), (200, "[]")]
    monkeypatch.setattr(rpc, "post", lambda *_: answers.pop(0))
    assert rpc._Paced("http://node.example", 0, 1, 0, 1).answer(rpc.headers_request([1])) == "[]"
