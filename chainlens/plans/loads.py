"""Load monitoring: ledger progress, next window, skipped blocks, missing headers, late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.functions.calendar import utc_day
from chainlens.functions.hexcodec import hex_to_long
from chainlens.operators.ingest import chain_head, in_block_range, load_cursor, load_window
from chainlens.operators.running import in_ranges, with_earlier
from chainlens.operators.validate import matches_contract, valid_logs
from chainlens.session import materialize


def load_progress(ledger: DataFrame) -> DataFrame:
    """Per load: resume cursor, first block and number of distinct blocks recorded."""
    return ledger.groupBy("load_table").agg(
        F.max("block_number").alias("cursor"), F.min("block_number").alias("first_block"),
        F.count_distinct("block_number").alias("blocks_loaded"))


def _matching_valid_logs(logs: DataFrame, address: str | None, topic0: str | None) -> DataFrame:
    return valid_logs(logs.filter(matches_contract(address, topic0)))


def next_load_window(ledger: DataFrame, logs: DataFrame, load_table: str, address: str, topic0: str,
                     head: int | None = None, max_lookback: int | None = 100) -> DataFrame:
    """The window the next incremental run reads, and how many valid matching logs lie in it."""
    cursor = load_cursor(ledger, load_table)
    head = head if head is not None else chain_head(logs)
    matching = _matching_valid_logs(logs, address, topic0)
    if cursor is None and max_lookback is None:
        start = logs.agg(F.min(hex_to_long(F.col("block_number")))).first()[0]
    else:
        start, _ = load_window(cursor, head, max_lookback)
    end = head
    counted = matching.filter(in_block_range(F.col("block"), start, end)).agg(F.count(F.lit(1)).alias("n"))
    if start is not None and end is not None and start > end:
        counted = counted.select(F.lit(0).cast("long").alias("n"))
    return counted.select(
        F.lit(load_table).alias("load_table"), F.lit(cursor).cast("long").alias("cursor"),
        F.lit(start).cast("long").alias("start_block"), F.lit(end).cast("long").alias("end_block"),
        F.col("n").cast("long").alias("pending_logs"))


def unloaded_blocks(ledger: DataFrame, logs: DataFrame, load_table: str, address: str, topic0: str) -> DataFrame:
    """Blocks at or below the cursor with valid matching logs that the ledger does not list."""
    loaded = ledger.filter(F.col("load_table") == F.lit(load_table)).select("block_number")
    cursor = load_cursor(ledger, load_table)
    matching = _matching_valid_logs(logs, address, topic0)
    if cursor is None:
        matching = matching.filter(F.lit(False))
    per_block = (matching.filter(F.col("block") <= F.lit(cursor if cursor is not None else -1))
                 .groupBy(F.col("block").alias("block_number")).agg(F.count(F.lit(1)).alias("logs")))
    return per_block.join(loaded, "block_number", "left_anti")


def missing_block_headers(logs: DataFrame, headers: DataFrame, address: str | None = None,
                          topic0: str | None = None) -> DataFrame:
    """Blocks with valid matching logs but no valid header item."""
    per_block = (_matching_valid_logs(logs, address, topic0)
                 .groupBy(F.col("block").alias("block_number")).agg(F.count(F.lit(1)).alias("logs")))
    return per_block.join(headers.select("block_number"), "block_number", "left_anti")


def late_log_arrivals(logs: DataFrame, headers: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Per UTC day of block time: log rows, rows later than the threshold, and the largest lag."""
    timed = (logs.select(hex_to_long(F.col("block_number")).alias("block_number"), "fetched_at")
             .filter(F.col("block_number").isNotNull())
             .join(headers.select("block_number", "block_time"), "block_number", "inner"))
    lag = F.unix_seconds(F.col("fetched_at")) - F.unix_seconds(F.col("block_time"))
    return (timed.groupBy(utc_day(F.col("block_time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("log_rows"),
                 F.sum(F.when(lag > F.lit(threshold_seconds), 1).otherwise(0)).cast("long").alias("late_rows"),
                 F.max(lag).cast("long").alias("max_lag_seconds")))


def linked_block_spans(items: DataFrame) -> DataFrame:
    """The longest runs of successive blocks that name each other by hash, and each block whose headers contradict each other.

    ``items`` are parsed headers; those without a hash of either kind don't count.
    """
    blocks = (items.where("block_hash IS NOT NULL AND parent_hash IS NOT NULL").groupBy("block_number")
              .agg(F.min(F.struct("block_hash", "parent_hash")).alias("least"), F.max(F.struct("block_hash", "parent_hash")).alias("most")))
    blocks = materialize(blocks.select("block_number", "least.*", (F.col("least") != F.col("most")).alias("forked")), "blocks")
    single = blocks.where("NOT forked")
    before = single.select((F.col("block_number") + 1).alias("next"), F.col("block_hash").alias("expected"))
    follows = single.join(before, (F.col("block_number") == F.col("next")) & (F.col("parent_hash") == F.col("expected")), "left")
    starts = follows.select("block_number", F.col("next").isNull().cast("decimal(38,0)").alias("starts"))
    spans = with_earlier(in_ranges(starts, [], ["block_number"]), [], ["block_number"], earlier=("sum", F.col("starts")))
    spans = spans.groupBy((F.col("earlier") + F.col("starts")).alias("span")).agg(
        F.min("block_number").alias("from_block"), F.max("block_number").alias("to_block"), F.count(F.lit(1)).alias("blocks"))
    forked = blocks.where("forked").select("block_number", F.col("block_number").alias("to_block"), F.lit(1).cast("long"), F.lit(True))
    return spans.select("from_block", "to_block", "blocks", F.lit(False).alias("forked")).union(forked)
