"""Explicit schemas and readers of the input tables.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a directory). Raw inputs are read with explicit schemas so a
drifting producer fails loudly instead of being silently re-typed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CHAIN_LOGS_SCHEMA = T.StructType([
    T.StructField("address", T.StringType()),
    T.StructField("topics", T.ArrayType(T.StringType())),
    T.StructField("data", T.StringType()),
    T.StructField("block_number", T.StringType()),
    T.StructField("tx_hash", T.StringType()),
    T.StructField("log_index", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

HEADER_BATCHES_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("response", T.StringType()),
])

LOAD_LEDGER_SCHEMA = T.StructType([
    T.StructField("block_number", T.LongType()),
    T.StructField("load_table", T.StringType()),
])

TOKEN_TRANSFERS_SCHEMA = T.StructType([
    T.StructField("blockchain", T.StringType()),
    T.StructField("block_month", T.DateType()),
    T.StructField("block_time", T.TimestampType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("tx_hash", T.BinaryType()),
    T.StructField("evt_index", T.LongType()),
    T.StructField("contract_address", T.BinaryType()),
    T.StructField("from_address", T.BinaryType()),
    T.StructField("to_address", T.BinaryType()),
    T.StructField("amount_raw", T.DecimalType(38, 0)),
])

DEX_TRADES_SCHEMA = T.StructType([
    T.StructField("blockchain", T.StringType()),
    T.StructField("project", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("block_month", T.DateType()),
    T.StructField("block_time", T.TimestampType()),
    T.StructField("token_pair", T.StringType()),
    T.StructField("token_bought_symbol", T.StringType()),
    T.StructField("token_sold_symbol", T.StringType()),
    T.StructField("amount_usd", T.DoubleType()),
    T.StructField("tx_hash", T.BinaryType()),
    T.StructField("tx_from", T.BinaryType()),
    T.StructField("project_contract_address", T.BinaryType()),
    T.StructField("evt_index", T.LongType()),
])

OWNER_LABELS_SCHEMA = T.StructType([
    T.StructField("blockchain", T.StringType()),
    T.StructField("address", T.BinaryType()),
    T.StructField("account_owner", T.StringType()),
    T.StructField("contract_name", T.StringType()),
    T.StructField("category", T.StringType()),
])

ENS_LABELS_SCHEMA = T.StructType([
    T.StructField("address", T.BinaryType()),
    T.StructField("name", T.StringType()),
])

SCHEMAS = {
    "chain_logs": CHAIN_LOGS_SCHEMA,
    "header_batches": HEADER_BATCHES_SCHEMA,
    "load_ledger": LOAD_LEDGER_SCHEMA,
    "token_transfers": TOKEN_TRANSFERS_SCHEMA,
    "dex_trades": DEX_TRADES_SCHEMA,
    "owner_labels": OWNER_LABELS_SCHEMA,
    "ens_labels": ENS_LABELS_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """The input tables of one folder, read lazily with explicit schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
