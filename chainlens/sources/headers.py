"""Block-header batch responses (JSON-RPC ``eth_getBlockByNumber`` batches)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainlens.functions.hexcodec import hex_to_bytes, hex_to_long, is_hex_number

HEADER_ITEM_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("result", T.StructType([
        T.StructField("number", T.StringType()),
        T.StructField("hash", T.StringType()),
        T.StructField("parentHash", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("gasUsed", T.StringType()),
        T.StructField("baseFeePerGas", T.StringType()),
    ])),
    T.StructField("error", T.StructType([
        T.StructField("code", T.LongType()),
        T.StructField("message", T.StringType()),
    ])),
]))


def parse_block_headers(batches: DataFrame) -> DataFrame:
    """One typed row per valid header item; items with a null result or an error give nothing."""
    items = batches.select(
        "batch_id", F.explode(F.from_json(F.col("response"), HEADER_ITEM_SCHEMA)).alias("item"))
    r = F.col("item.result")
    valid = items.filter(r.isNotNull() & is_hex_number(r["number"]) & is_hex_number(r["timestamp"]))
    return valid.select(
        "batch_id",
        hex_to_long(r["number"]).alias("block_number"),
        F.timestamp_seconds(hex_to_long(r["timestamp"])).alias("block_time"),
        hex_to_bytes(r["hash"], 64).alias("block_hash"),
        hex_to_bytes(r["parentHash"], 64).alias("parent_hash"),
        hex_to_long(r["gasUsed"]).alias("gas_used"),
        hex_to_long(r["baseFeePerGas"]).alias("base_fee_per_gas"),
    )


def block_times(batches: DataFrame) -> DataFrame:
    """``block_cache`` rows: one time per block with a valid item (repeated answers agree)."""
    return (parse_block_headers(batches).groupBy("block_number")
            .agg(F.min("block_time").alias("block_time")))
