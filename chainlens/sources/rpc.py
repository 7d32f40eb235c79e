"""JSON-RPC readers: contract logs (a Python data source) and block headers (``mapInPandas``).

Both send requests from Spark tasks. The log reader splits the block span
into fixed-size request ranges and gives each input partition a run of
them (or takes a table of ranges to ask for); every task paces its own
requests, so the request rate is at most ``partitions / pace_seconds``. HTTP 429 answers are retried a bounded
number of times with backoff; any other error fails the task. The header
fetcher posts batches of up to 100 ``eth_getBlockByNumber`` calls and emits
the raw responses, which :func:`chainlens.sources.headers.parse_block_headers`
flattens.

Transports are named by URL: ``http(s)://...`` posts to a node, and
``replay://<folder>`` answers from recorded response files (one JSON file
per request, named by the request's SHA-256), for tests and dry runs.

This module depends only on the standard library and PySpark, and is
shipped to Python workers by value, so workers need no installed package.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import json
import os
import sys
import time
import urllib.error
import urllib.request

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

LOG_SCHEMA = ("address string, topics array<string>, data string, block_number string, tx_hash string, "
              "log_index string, fetched_at timestamp")
HEADER_BATCH_SCHEMA = "batch_id long, requested_at timestamp, response string"


class RpcError(RuntimeError):
    """A node answered with an HTTP error or a JSON-RPC error object."""


def request_key(payload) -> str:
    """Stable name of a request, used by recorded-response folders."""
    return hashlib.sha256(json.dumps(payload, sort_keys=True, separators=(",", ":")).encode()).hexdigest()


def post(endpoint: str, payload, timeout: float = 30.0) -> tuple[int, str]:
    """Send one JSON-RPC request (or batch); returns (HTTP status, body text)."""
    if endpoint.startswith("replay://"):
        path = os.path.join(endpoint[len("replay://"):], request_key(payload) + ".json")
        if not os.path.exists(path):
            return 404, ""
        with open(path) as f:
            recorded = json.load(f)
        return int(recorded.get("status", 200)), json.dumps(recorded["body"])
    req = urllib.request.Request(endpoint, data=json.dumps(payload).encode(),
                                 headers={"Content-Type": "application/json"})
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.read().decode()
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode(errors="replace")


def logs_request(address: str, topic0: str, start: int, end: int, request_id: int = 1) -> dict:
    return {"jsonrpc": "2.0", "id": request_id, "method": "eth_getLogs",
            "params": [{"address": address, "topics": [topic0], "fromBlock": hex(start), "toBlock": hex(end)}]}


def headers_request(blocks: list[int]) -> list[dict]:
    return [{"jsonrpc": "2.0", "id": b, "method": "eth_getBlockByNumber", "params": [hex(b), False]}
            for b in blocks]


def request_ranges(start: int, end: int, size: int = 10, stride: int | None = None) -> list[tuple[int, int]]:
    """Inclusive request ranges over [start, end], never past ``end``; empty when start > end."""
    stride = stride or size
    return [(s, min(s + size - 1, end)) for s in range(start, end + 1, stride)]


class _Paced:
    """Sends requests no faster than one per ``pace`` seconds, retrying HTTP 429 with backoff."""

    def __init__(self, endpoint: str, pace: float, retries: int, backoff: float, timeout: float):
        self.endpoint, self.pace, self.retries, self.backoff, self.timeout = endpoint, pace, retries, backoff, timeout
        self.last = 0.0

    def call(self, payload):
        return json.loads(self.answer(payload))

    def answer(self, payload) -> str:
        for attempt in range(self.retries + 1):
            wait = self.pace - (time.monotonic() - self.last)
            if wait > 0:
                time.sleep(wait)
            self.last = time.monotonic()
            status, body = post(self.endpoint, payload, self.timeout)
            if status == 429 and attempt < self.retries:
                time.sleep(min(self.backoff * (2 ** attempt), 30.0))
                continue
            if status != 200:
                raise RpcError(f"HTTP {status} from {self.endpoint}: {body[:200]}")
            return body
        raise RpcError(f"rate limited after {self.retries} retries")


class RangeRun(InputPartition):
    """Request ranges ``first`` to ``last - 1`` (by index) of the reader's block span."""

    def __init__(self, first: int, last: int):
        self.first, self.last = first, last


def _range_params(o: dict) -> tuple[int, int, int, int]:
    size = int(o.get("chunk", 10))
    return int(o["from_block"]), int(o["to_block"]), size, int(o["stride"]) if "stride" in o else size


def _fetch_ranges(client: "_Paced", address: str, topic0: str, ranges):
    """Raw log rows of each inclusive block range, one request per range."""
    for start, end in ranges:
        answer = client.call(logs_request(address, topic0, start, end))
        if "error" in answer:
            raise RpcError(f"eth_getLogs {start}-{end}: {answer['error']}")
        fetched = _dt.datetime.now(_dt.timezone.utc)
        for log in answer.get("result") or []:
            yield (log.get("address"), log.get("topics"), log.get("data"), log.get("blockNumber"),
                   log.get("transactionHash"), log.get("logIndex"), fetched)


def _client(o: dict) -> "_Paced":
    return _Paced(o["endpoint"], float(o.get("pace_seconds", 0.1)), int(o.get("max_retries", 5)),
                  float(o.get("backoff_seconds", 2.0)), float(o.get("timeout_seconds", 30)))


class RpcLogsReader(DataSourceReader):
    def __init__(self, options: dict):
        self.o = options

    def partitions(self):
        # Partitions carry index bounds only, so a long span costs the driver O(partitions).
        start, end, _, stride = _range_params(self.o)
        n_ranges = len(range(start, end + 1, stride))
        n = max(1, min(int(self.o.get("partitions", 1)), n_ranges))
        step = -(-n_ranges // n) if n_ranges else 1
        return [RangeRun(i, min(i + step, n_ranges)) for i in range(0, n_ranges, step)] or [RangeRun(0, 0)]

    def read(self, partition):
        start, end, size, stride = _range_params(self.o)
        ranges = ((s, min(s + size - 1, end))
                  for s in (start + k * stride for k in range(partition.first, partition.last)))
        yield from _fetch_ranges(_client(self.o), self.o["address"], self.o["topic0"], ranges)


class RpcLogsDataSource(DataSource):
    """``spark.read.format("chainlens_rpc_logs")`` with options endpoint, address, topic0,
    from_block, to_block and optionally chunk, stride, partitions, pace_seconds, max_retries,
    backoff_seconds, timeout_seconds. Rows follow the raw ``chain_logs`` layout."""

    @classmethod
    def name(cls):
        return "chainlens_rpc_logs"

    def schema(self):
        return LOG_SCHEMA

    def reader(self, schema):
        return RpcLogsReader(dict(self.options))


cloudpickle.register_pickle_by_value(sys.modules[__name__])


def rpc_logs(spark: SparkSession, endpoint: str, address: str, topic0: str, from_block: int, to_block: int,
             chunk: int = 10, stride: int | None = None, partitions: int = 1, pace_seconds: float = 0.1,
             max_retries: int = 5) -> DataFrame:
    """Logs of one contract and event over an inclusive block range, read from a node."""
    spark.dataSource.register(RpcLogsDataSource)
    reader = (spark.read.format(RpcLogsDataSource.name()).option("endpoint", endpoint).option("address", address)
              .option("topic0", topic0).option("from_block", from_block).option("to_block", to_block)
              .option("chunk", chunk).option("partitions", partitions).option("pace_seconds", pace_seconds)
              .option("max_retries", max_retries))
    if stride:
        reader = reader.option("stride", stride)
    return reader.load()


def rpc_logs_for_ranges(ranges: DataFrame, endpoint: str, address: str, topic0: str,
                        pace_seconds: float = 0.1, max_retries: int = 5, backoff_seconds: float = 2.0,
                        timeout_seconds: float = 30.0) -> DataFrame:
    """Logs of one contract and event for a table of inclusive ``(from_block, to_block)`` ranges.

    Use it when the ranges worth asking for are known from data (gaps found in
    the ledger, blocks known to hold activity) rather than one long span. The
    ranges are spread over the table's partitions; each task paces its own
    requests, so repartition the table to set the request rate.
    """
    options = {"endpoint": endpoint, "pace_seconds": pace_seconds, "max_retries": max_retries,
               "backoff_seconds": backoff_seconds, "timeout_seconds": timeout_seconds}
    columns = [c.split(" ")[0] for c in LOG_SCHEMA.split(", ")]

    def fetch(frames):
        import pandas as pd
        client = _client(options)
        for frame in frames:
            spans = zip(frame["from_block"].astype("int64").tolist(), frame["to_block"].astype("int64").tolist())
            rows = list(_fetch_ranges(client, address, topic0, spans))
            yield pd.DataFrame(rows, columns=columns)

    return ranges.select("from_block", "to_block").mapInPandas(fetch, LOG_SCHEMA)


def rpc_block_headers(blocks: DataFrame, endpoint: str, batch_size: int = 100, timeout_seconds: float = 30.0,
                      block_col: str = "block_number", pace_seconds: float = 0.1, max_retries: int = 5,
                      backoff_seconds: float = 2.0) -> DataFrame:
    """Raw header batch responses for a table of block numbers; an HTTP error fails the job.

    Each task paces its requests and repeats those refused for their rate, up to ``max_retries`` times.

    Blocks are grouped by ``block // batch_size``, so a batch holds at most
    ``batch_size`` consecutive numbers whatever the partitioning, and each group
    is one request. The grouping is one shuffle with map-side combining, and no
    group can grow past ``batch_size`` entries, however skewed the input.
    """
    kind = blocks.schema[block_col].dataType.typeName()
    if kind not in ("long", "integer", "short", "byte"):
        raise TypeError(f"{block_col} must hold integer block numbers, not {kind}; "
                        "convert hex text with chainlens.functions.hexcodec.hex_to_long")
    batches = (blocks.select(F.col(block_col).cast("long").alias("b")).where(F.col("b").isNotNull())
               .groupBy(F.floor(F.col("b") / batch_size).alias("batch"))
               .agg(F.array_sort(F.collect_set("b")).alias("blocks")))

    def fetch(frames):
        import pandas as pd
        client = _Paced(endpoint, pace_seconds, max_retries, backoff_seconds, timeout_seconds)
        for frame in frames:
            rows = []
            for numbers in frame["blocks"]:
                batch = [int(b) for b in numbers]
                body = client.answer(headers_request(batch))
                rows.append((batch[0], _dt.datetime.now(_dt.timezone.utc), body))
            yield pd.DataFrame(rows, columns=["batch_id", "requested_at", "response"])

    return batches.select("blocks").mapInPandas(fetch, HEADER_BATCH_SCHEMA)
