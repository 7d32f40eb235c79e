"""Validation reasons, decoding of hand-built logs and deduplication."""

import datetime as dt

from pyspark.sql import functions as F

from chainlens.constants import SWAP_TOPIC, TRANSFER_TOPIC
from chainlens.operators.decode import decode_swap_logs, decode_transfer_logs, dedupe_logs, orphaned_block_logs
from chainlens.operators.validate import quarantine_bad_logs
from chainlens.sources.tables import CHAIN_LOGS_SCHEMA

TOKEN = "0x" + "11" * 20
A = "0x" + "00" * 12 + "aa" * 20
B = "0x" + "00" * 12 + "bb" * 20
TX = "0x" + "cd" * 32
T0 = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)


def word(v: int) -> str:
    return format(v % (1 << 256), "064x")


def log(address=TOKEN, topics=(TRANSFER_TOPIC, A, B), data="0x" + word(5), block="0x10", tx=TX, index="0x1"):
    return (address, list(topics) if topics is not None else None, data, block, tx, index, T0)


def test_reasons_in_order(spark):
    rows = [
        log(),                                                      # valid
        log(address="0x1234"),                                      # short address
        log(topics=(TRANSFER_TOPIC, A[:-1] + "z", B)),              # non-hex topic digit
        log(topics=(TRANSFER_TOPIC, A, B, A, B)),                   # five topics
        log(data="0x" + word(5)[:-1]),                              # odd data
        log(data=""),                                               # no prefix
        log(tx=TX[:-2]),                                            # short hash
        log(block="0xzz"),                                          # unreadable block
        log(index="0x"),                                            # empty log index
        log(topics=(TRANSFER_TOPIC, A)),                            # missing topic
        log(topics=(SWAP_TOPIC, A, B)),                             # swap with one word
        log(topics=(TRANSFER_TOPIC, A, B, A), data="0x"),           # NFT transfer: valid
        log(address="0X" + TOKEN[2:].upper(), block="10", index="1"),  # prefix and case variants: valid
    ]
    df = spark.createDataFrame(rows, CHAIN_LOGS_SCHEMA)
    got = [r["reason"] for r in quarantine_bad_logs(df).collect()]
    assert got == ["bad_address", "bad_topic", "bad_topic", "bad_data", "bad_data", "bad_tx_hash",
                   "bad_block_number", "bad_log_index", "bad_transfer_layout", "bad_swap_layout"]


def test_transfer_decoding_and_lowest_block(spark):
    rows = [
        log(block="0x11"),                                # orphaned copy in a later block
        log(block="0x10"),                                # kept
        log(block="0x10"),                                # exact repeat
        log(index="0x2", topics=(TRANSFER_TOPIC, A, A), data="0x" + word(0)),  # self-transfer of zero
        log(index="0x3", data="0x" + "f" * 64),           # too wide for 38 digits
        log(index="0x4", topics=(TRANSFER_TOPIC, A, B, A), data="0x"),  # NFT: not ERC-20
    ]
    df = spark.createDataFrame(rows, CHAIN_LOGS_SCHEMA)
    out = {r["log_index"]: r for r in decode_transfer_logs(df).collect()}
    assert sorted(out) == [1, 2, 3]
    assert out[1]["block_number"] == 16 and out[1]["amount_raw"] == 5
    assert out[1]["from_address"] == bytes.fromhex("aa" * 20) and out[1]["to_address"] == bytes.fromhex("bb" * 20)
    assert out[2]["amount_raw"] == 0 and out[2]["from_address"] == out[2]["to_address"]
    assert out[3]["amount_raw"] is None and out[3]["amount_raw_word"] == b"\xff" * 32
    orphans = orphaned_block_logs(df).collect()
    assert [(r["log_index"], r["block_numbers"], r["kept_block"]) for r in orphans] == [(1, [16, 17], 16)]
    deduped = {r["log_index"]: r for r in dedupe_logs(df).collect()}
    assert deduped[1]["copies"] == 3 and deduped[1]["block_number"] == 16
    assert deduped[4]["data"] == b"" and len(deduped[4]["topics"]) == 4


def test_swap_decoding(spark):
    data = "0x" + word(-2500000000) + word(10 ** 18) + word(79228162514264337593543950336) + word(2 ** 64) + word(-887272)
    df = spark.createDataFrame([log(topics=(SWAP_TOPIC, A, B), data=data)], CHAIN_LOGS_SCHEMA)
    r = decode_swap_logs(df).first()
    assert (r["amount0_raw"], r["amount1_raw"], r["sqrt_price_x96"], r["liquidity"], r["tick"]) == (
        -2500000000, 10 ** 18, 79228162514264337593543950336, 2 ** 64, -887272)
    assert r["sender"] == bytes.fromhex("aa" * 20) and r["recipient"] == bytes.fromhex("bb" * 20)
    assert decode_swap_logs(df).filter(F.col("tick").isNull()).count() == 0
