"""256-bit word decoding and exact sums against Python integers."""

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chainlens.functions.words import signed_decimal, signed_int, sum_wide, unsigned_decimal

LIMIT = 10 ** 38


def _decode(spark, values, fn):
    words = [format(v, "064x") for v in values]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    return [r[0] for r in df.select(fn(F.col("w"))).collect()]


def _expected_unsigned(v):
    return Decimal(v) if v < LIMIT else None


def _to_signed(v):
    return v - (1 << 256) if v >> 255 else v


def _expected_signed(v):
    s = _to_signed(v)
    return Decimal(s) if abs(s) < LIMIT else None


def test_literal_vectors(spark):
    cases = [  # (word digits, pad digit, signed?, expected value or None)
        ("16e360", "0", False, 1500000),
        ("10000000000000000", "0", False, 2 ** 64),
        ("4e20000000000000000000000000", "0", False, 1584563250285286751870879006720000),
        ("4b3b4ca85a86c47a098a223fffffffff", "0", False, 10 ** 38 - 1),
        ("4b3b4ca85a86c47a098a224000000000", "0", False, None),
        ("f" * 64, "f", False, None),
        ("f" * 64, "f", True, -1),
        ("6afd0700", "f", True, -2500000000),
        ("f27618", "f", True, -887272),
    ]
    words = [digits.rjust(64, pad) for digits, pad, _, _ in cases]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = df.select(unsigned_decimal(F.col("w")).alias("u"), signed_decimal(F.col("w")).alias("s")).collect()
    for (digits, pad, signed, want), row in zip(cases, got):
        value = row["s"] if signed else row["u"]
        assert value == (None if want is None else Decimal(want)), (digits, value)


def test_tick_is_int(spark):
    words = ["f27618".rjust(64, "f"), "d89e8".rjust(64, "0")]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    assert [r[0] for r in df.select(signed_int(F.col("w"))).collect()] == [-887272, 887272]


BOUNDARIES = [0, 1, LIMIT - 1, LIMIT, LIMIT + 1, 2 ** 127, 2 ** 128 - 1, 2 ** 255 - 1, 2 ** 255,
              2 ** 256 - LIMIT, 2 ** 256 - LIMIT + 1, 2 ** 256 - 1]


def test_boundaries(spark):
    assert _decode(spark, BOUNDARIES, unsigned_decimal) == [_expected_unsigned(v) for v in BOUNDARIES]
    assert _decode(spark, BOUNDARIES, signed_decimal) == [_expected_signed(v) for v in BOUNDARIES]


words = st.one_of(st.integers(0, 2 ** 256 - 1), st.integers(0, 2 ** 130), st.integers(2 ** 256 - 2 ** 130, 2 ** 256 - 1))


@settings(max_examples=3, deadline=None)
@given(st.lists(words, min_size=40, max_size=40))
def test_decoding_matches_python(spark, values):
    assert _decode(spark, values, unsigned_decimal) == [_expected_unsigned(v) for v in values]
    assert _decode(spark, values, signed_decimal) == [_expected_signed(v) for v in values]


@settings(max_examples=3, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), words), min_size=1, max_size=60))
def test_exact_sums(spark, rows):
    df = spark.createDataFrame([(g, bytes.fromhex(format(v, "064x"))) for g, v in rows], "g int, w binary")
    unsigned = {r["g"]: r["total_raw"] for r in sum_wide(df, ["g"], "w").collect()}
    signed = {r["g"]: r["total_raw"] for r in sum_wide(df, ["g"], "w", signed=True).collect()}
    for g in {g for g, _ in rows}:
        assert unsigned[g] == str(sum(v for k, v in rows if k == g))
        assert signed[g] == str(sum(_to_signed(v) for k, v in rows if k == g))
