"""Insert-if-absent writes into a Parquet store.

Parquet has no unique constraint, so "insert if absent" is an anti-join of
the offered rows against the keys already stored, then an append. The rows
added are materialised (checkpointed to the shared checkpoint folder) before
the append, because they were computed from the very table they are added to.
Only stored keys that are offered again take part in it; adaptive execution
broadcasts the offered keys if they are few bytes. One writer per table is assumed.

A store is a folder holding ``erc20_transfers``, ``uniswap_v3_swaps``,
``block_cache``, ``block_load`` (the ledger), ``quarantine`` and, for
streams, ``superseded`` (log copies replaced by a copy from a lower block).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainlens.session import ensure_checkpoint_dir, materialize

TRANSFER_STORE_SCHEMA = T.StructType([
    T.StructField("blockchain", T.StringType()),
    T.StructField("token_address", T.BinaryType()),
    T.StructField("tx_hash", T.BinaryType()),
    T.StructField("log_index", T.LongType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("block_time", T.TimestampType()),
    T.StructField("from_address", T.BinaryType()),
    T.StructField("to_address", T.BinaryType()),
    T.StructField("amount_raw", T.DecimalType(38, 0)),
    T.StructField("amount_raw_word", T.BinaryType()),
    T.StructField("amount_decimals", T.IntegerType()),
    T.StructField("block_month", T.DateType()),
])

SWAP_STORE_SCHEMA = T.StructType([
    T.StructField("pool_address", T.BinaryType()),
    T.StructField("tx_hash", T.BinaryType()),
    T.StructField("log_index", T.LongType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("block_time", T.TimestampType()),
    T.StructField("sender", T.BinaryType()),
    T.StructField("recipient", T.BinaryType()),
    T.StructField("amount0_raw", T.DecimalType(38, 0)),
    T.StructField("amount0_raw_word", T.BinaryType()),
    T.StructField("amount1_raw", T.DecimalType(38, 0)),
    T.StructField("amount1_raw_word", T.BinaryType()),
    T.StructField("sqrt_price_x96", T.DecimalType(38, 0)),
    T.StructField("sqrt_price_x96_word", T.BinaryType()),
    T.StructField("liquidity", T.DecimalType(38, 0)),
    T.StructField("liquidity_word", T.BinaryType()),
    T.StructField("tick", T.IntegerType()),
    T.StructField("block_month", T.DateType()),
])

BLOCK_CACHE_SCHEMA = T.StructType([
    T.StructField("block_number", T.LongType()),
    T.StructField("block_time", T.TimestampType()),
])

LEDGER_SCHEMA = T.StructType([
    T.StructField("block_number", T.LongType()),
    T.StructField("load_table", T.StringType()),
])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("address", T.StringType()),
    T.StructField("topics", T.ArrayType(T.StringType())),
    T.StructField("data", T.StringType()),
    T.StructField("block_number", T.StringType()),
    T.StructField("tx_hash", T.StringType()),
    T.StructField("log_index", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("reason", T.StringType()),
])

SUPERSEDED_SCHEMA = T.StructType([
    T.StructField("tx_hash", T.BinaryType()),
    T.StructField("log_index", T.LongType()),
    T.StructField("block_number", T.LongType()),
])


@dataclass(frozen=True)
class StoreTable:
    name: str
    schema: T.StructType
    key: tuple[str, ...]
    partition_by: tuple[str, ...] = ()


TRANSFERS = StoreTable("erc20_transfers", TRANSFER_STORE_SCHEMA, ("tx_hash", "log_index"), ("block_month",))
SWAPS = StoreTable("uniswap_v3_swaps", SWAP_STORE_SCHEMA, ("tx_hash", "log_index"), ("block_month",))
BLOCK_CACHE = StoreTable("block_cache", BLOCK_CACHE_SCHEMA, ("block_number",))
LEDGER = StoreTable("block_load", LEDGER_SCHEMA, ("load_table", "block_number"))
QUARANTINE = StoreTable("quarantine", QUARANTINE_SCHEMA,
                        ("address", "topics", "data", "block_number", "tx_hash", "log_index", "fetched_at", "reason"))
SUPERSEDED = StoreTable("superseded", SUPERSEDED_SCHEMA, ("tx_hash", "log_index", "block_number"))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


class Store:
    """A folder of insert-if-absent Parquet tables shared by the loads."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: StoreTable) -> str:
        return f"{self.root}/{table.name}"

    def exists(self, table: StoreTable) -> bool:
        return path_exists(self.spark, self.path(table))

    def read_raw(self, table: StoreTable) -> DataFrame:
        """Stored rows as written (for event tables, superseded copies included)."""
        if not self.exists(table):
            return self.spark.createDataFrame([], table.schema)
        return self.spark.read.schema(table.schema).parquet(self.path(table))

    def read(self, table: StoreTable) -> DataFrame:
        """Current rows; for event tables, copies replaced by a lower block are left out."""
        rows = self.read_raw(table)
        if table in (TRANSFERS, SWAPS) and self.exists(SUPERSEDED):
            rows = rows.join(self.read_raw(SUPERSEDED), list(SUPERSEDED.key), "left_anti")
        return rows

    def seed_ledger(self, ledger: DataFrame) -> int:
        """Start the ledger from progress recorded elsewhere (insert-if-absent)."""
        return insert_if_absent(self, LEDGER, ledger.select("block_number", "load_table")).count()


def insert_if_absent(store: Store, table: StoreTable, rows: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Append the rows whose key is not stored yet; return those rows (materialised).

    ``rows`` must hold one row per key (callers resolve repeats first). A
    rerun with the same rows adds nothing; an empty offer writes nothing.
    """
    spark = store.spark
    ensure_checkpoint_dir(spark)
    key = list(table.key)
    rows = rows.select(*table.schema.fieldNames())
    if n_rows is None:
        n_rows = rows.count()
    if n_rows == 0:
        return spark.createDataFrame([], table.schema)
    own_parts = [name for name in table.partition_by if name in key]  # equal keys lie in one partition
    if store.exists(table):
        stored = store.read_raw(table)
        for name in own_parts:
            stored = stored.where(F.col(name).isin([row[0] for row in rows.select(name).distinct().collect()]))
        present = stored.select(*key).join(rows.select(*key), key, "left_semi")
        new = materialize(rows.join(present, key, "left_anti"), f"new-{table.name}")
    else:
        new = rows
    writer = (new.hint("rebalance", *own_parts) if own_parts else new).write.mode("append")
    if table.partition_by:
        writer = writer.partitionBy(*table.partition_by)
    writer.parquet(store.path(table))
    return new


def append_jdbc(rows: DataFrame, url: str, table: str, key: tuple[str, ...] = ("tx_hash", "log_index"),
                page_rows: int = 5000, properties: dict[str, str] | None = None,
                key_predicates: list[str] | None = None) -> DataFrame:
    """Insert-if-absent into a relational table, in pages of ``page_rows``; returns the rows added.

    The target should carry a unique constraint on ``key``; stored keys are
    read back (key columns only), offered rows whose key is stored are
    skipped, and the rest are appended with JDBC batches of ``page_rows``.
    Wide values travel as their 32-byte words alongside the decimals.
    ``rows`` must hold one row per key.

    Without ``key_predicates`` the stored keys come through one connection.
    For a large table pass disjoint SQL conditions that together cover every
    row (e.g. ``block_number`` ranges); each becomes one parallel read task.
    """
    spark = rows.sparkSession
    props = dict(properties or {})
    try:
        # Column pruning reaches the database: only the key columns are selected.
        if key_predicates:
            stored = spark.read.jdbc(url, table, predicates=list(key_predicates), properties=props)
        else:
            stored = spark.read.jdbc(url, table, properties=props)
        stored = stored.select(*key)
        stored.schema  # resolves the table; a missing table raises here
    except Exception:
        stored = None
    if stored is not None:
        offered = rows.select(*key)
        present = stored.join(offered, list(key), "left_semi")
        rows = materialize(rows.join(present, list(key), "left_anti"), f"jdbc-{table}")
    rows.write.jdbc(url, table, mode="append", properties={**props, "batchsize": str(page_rows)})
    return rows
