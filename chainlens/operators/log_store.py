"""Raw logs as one clean table, split by block range.

Values are stored as bytes and numbers, so the many spellings of one log become
one row. A window of blocks is read from the ranges that it overlaps alone.
Logs come in runs; a run adds the rows that its block ranges lack.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainlens.functions.hexcodec import to_hex
from chainlens.operators.sinks import QUARANTINE, Store, StoreTable, insert_if_absent
from chainlens.operators.validate import split_valid
from chainlens.session import materialize, scratch_scope

RANGE_BLOCKS = 10_000
COLUMNS = ("tx_hash", "log_index", "block_number", "address", "topics", "data")
LOGS = StoreTable("logs", T.StructType([
    T.StructField("tx_hash", T.BinaryType()), T.StructField("log_index", T.LongType()), T.StructField("block_number", T.LongType()),
    T.StructField("address", T.BinaryType()), T.StructField("topics", T.ArrayType(T.BinaryType())), T.StructField("data", T.BinaryType()),
    T.StructField("first_fetched_at", T.TimestampType()), T.StructField("block_range", T.LongType())]),
    ("block_range", *COLUMNS), ("block_range",))


def block_range(block: Column) -> Column:
    return F.floor(block / RANGE_BLOCKS).cast("long")


def clean_rows(valid: DataFrame) -> DataFrame:
    """Each distinct log of validated ones, with the time at which it first arrived."""
    rows = valid.select(F.col("tx_hash_bin").alias("tx_hash"), F.col("log_idx").alias("log_index"), F.col("block").alias("block_number"),
                        F.unhex("addr_hex").alias("address"), F.transform("topics_hex", F.unhex).alias("topics"),
                        F.unhex("data_hex").alias("data"), "fetched_at")
    return (rows.groupBy(*COLUMNS).agg(F.min("fetched_at").alias("first_fetched_at"))
            .withColumn("block_range", block_range(F.col("block_number"))))


def add_logs(store: Store, raw: DataFrame) -> None:
    """Add a run of raw logs: first the rejected rows to the quarantine, then the logs that the table lacks.

    A run that stopped between the two is completed by repeating it.
    """
    good, bad = split_valid(raw)
    with scratch_scope(store.spark):
        insert_if_absent(store, QUARANTINE, bad.dropDuplicates(list(QUARANTINE.key)))
        insert_if_absent(store, LOGS, materialize(clean_rows(good), "clean-logs"))


def read_logs(store: Store, from_block: int | None = None, to_block: int | None = None) -> DataFrame:
    """The logs of an inclusive window of blocks; only the ranges that it overlaps are opened."""
    rows = store.read_raw(LOGS)
    if from_block is not None:
        rows = rows.where((F.col("block_number") >= from_block) & (F.col("block_range") >= from_block // RANGE_BLOCKS))
    if to_block is not None:
        rows = rows.where((F.col("block_number") <= to_block) & (F.col("block_range") <= to_block // RANGE_BLOCKS))
    return rows.drop("block_range")


def last_block(store: Store) -> int | None:
    """The highest stored block; only the last range is opened for it."""
    rows = store.read_raw(LOGS)
    newest = rows.agg(F.max("block_range")).first()[0]
    return None if newest is None else rows.where(F.col("block_range") == newest).agg(F.max("block_number")).first()[0]


def as_raw(logs: DataFrame) -> DataFrame:
    """Stored logs in the form in which a node returns them, as the loads take them."""
    number = F.concat(F.lit("0x"), F.lower(F.hex("block_number")))
    return logs.select(to_hex(F.col("address")).alias("address"), F.transform("topics", to_hex).alias("topics"), to_hex(F.col("data")).alias("data"),
                       number.alias("block_number"), to_hex(F.col("tx_hash")).alias("tx_hash"),
                       F.concat(F.lit("0x"), F.lower(F.hex("log_index"))).alias("log_index"), F.col("first_fetched_at").alias("fetched_at"))
