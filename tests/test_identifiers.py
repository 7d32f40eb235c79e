"""Hex identifiers and block numbers."""

import pytest
from pyspark.sql import functions as F

from chainlens.functions.hexcodec import normalize_addresses, normalize_block_numbers, normalize_hashes


def test_addresses(spark):
    raw = "A0b86991c6218b36c1d19D4a2e9Eb0cE3606eB48"
    df = spark.createDataFrame([("0x" + raw,), ("0X" + raw,), (raw,), (raw[:-1],), ("0x" + raw[:-1] + "g",), (None,)],
                               "a string")
    got = [r[0] for r in normalize_addresses(df, ["a"]).collect()]
    want = bytes.fromhex(raw)
    assert got == [want, want, want, None, None, None]


def test_address_errors_can_fail_the_query(spark):
    df = spark.createDataFrame([("0x1234",)], "a string")
    with pytest.raises(Exception, match="expected 40 hex digits"):
        normalize_addresses(df, ["a"], on_error="raise").collect()


def test_hashes(spark):
    h = "ab" * 32
    df = spark.createDataFrame([("0x" + h.upper(),), (h,), (h + "00",)], "h string")
    assert [r[0] for r in normalize_hashes(df, ["h"]).collect()] == [bytes.fromhex(h), bytes.fromhex(h), None]


def test_block_numbers(spark):
    ints = spark.createDataFrame([(16,)], "b long")
    assert normalize_block_numbers(ints, "b").first()[0] == 16
    texts = spark.createDataFrame([("0x10",), ("10",), ("0X1A",), ("zz",), ("0x",)], "b string")
    assert [r[0] for r in normalize_block_numbers(texts, "b").collect()] == [16, 16, 26, None, None]
    assert texts.select(F.col("b")).count() == 5


def test_numbers_up_to_the_largest_long_are_read(spark):
    from chainlens.functions.hexcodec import hex_to_long
    texts = spark.createDataFrame([("0x7fffffffffffffff",), ("0x8000000000000000",), ("0x00000000000000000a",), ("0x",)], "t string")
    assert [r[0] for r in texts.select(hex_to_long(texts.t)).collect()] == [2 ** 63 - 1, None, 10, None]
