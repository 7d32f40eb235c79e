"""256-bit ABI words as Spark columns.

Spark decimals stop at 38 digits, while ``uint256``/``int256`` values reach 78.
A wide field is therefore kept twice: the lossless 32-byte word, and a
``DECIMAL(38,0)`` that is NULL when the magnitude reaches 10^38. Exact sums
over the full range split each word into eight 32-bit limbs, sum the limbs
with Spark aggregates, and recombine the (few) per-group limb totals.
"""

from __future__ import annotations

from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

WORD_DIGITS = 64
DECIMAL_38 = "decimal(38,0)"

# 10^38 and 10^38 - 1 as 64-digit words: the first value that no longer fits DECIMAL(38,0).
_TEN_POW_38 = format(10 ** 38, "064x")
_TEN_POW_38_MINUS_1 = format(10 ** 38 - 1, "064x")
_TWO_POW_64 = Decimal(2 ** 64)


def word_at(hex_body: Column, index: int) -> Column:
    """Word ``index`` (0-based) of lower-case hex data without prefix."""
    return F.substring(hex_body, 1 + WORD_DIGITS * index, WORD_DIGITS)


def _low_128_to_decimal(word: Column) -> Column:
    """The low 32 digits of a word as a decimal; callers ensure the value is below 10^38."""
    hi = F.conv(F.substring(word, 33, 16), 16, 10).cast("decimal(20,0)")
    lo = F.conv(F.substring(word, 49, 16), 16, 10).cast("decimal(20,0)")
    return (hi * F.lit(_TWO_POW_64) + lo).cast(DECIMAL_38)


def unsigned_decimal(word: Column) -> Column:
    """A 64-digit lower-case word as unsigned ``DECIMAL(38,0)``; NULL from 10^38 on."""
    return F.when(word < F.lit(_TEN_POW_38), _low_128_to_decimal(word))


def is_negative(word: Column) -> Column:
    """Sign bit of a two's-complement word."""
    return F.substring(word, 1, 1) >= F.lit("8")


def signed_decimal(word: Column) -> Column:
    """A 64-digit lower-case word as two's-complement ``DECIMAL(38,0)``; NULL when |value| reaches 10^38."""
    complement = F.translate(word, "0123456789abcdef", "fedcba9876543210")
    negative = F.when(
        complement < F.lit(_TEN_POW_38_MINUS_1),
        F.lit(Decimal(0)).cast(DECIMAL_38) - (_low_128_to_decimal(complement) + F.lit(Decimal(1))).cast(DECIMAL_38),
    )
    return F.when(is_negative(word), negative).otherwise(unsigned_decimal(word)).cast(DECIMAL_38)


def signed_int(word: Column) -> Column:
    """A small signed word (such as ``int24``) as INT; NULL if it does not fit."""
    return signed_decimal(word).try_cast("int")


def word_bytes(word: Column) -> Column:
    """The 32 bytes of a 64-digit word."""
    return F.unhex(word)


# ---------------------------------------------------------------------------
# Exact sums over the full 256-bit range


def limb_columns(word_bytes_col: Column) -> list[Column]:
    """Eight 32-bit limbs of a 32-byte word, most significant first, as decimals."""
    h = F.lower(F.hex(word_bytes_col))
    return [F.conv(F.substring(h, 1 + 8 * i, 8), 16, 10).cast("decimal(20,0)") for i in range(8)]


def limb_sum_aggregates(word_bytes_col: Column, signed: bool = False, prefix: str = "_limb") -> list[Column]:
    """Aggregates whose per-group results :func:`recombine_limbs` turns into an exact sum.

    Each limb total is a ``DECIMAL(30,0)``, exact for up to 10^20 rows per group.
    Spark combines them map-side, so a hot group costs no more than a cold one.
    """
    aggs = [F.sum(limb).alias(f"{prefix}{i}") for i, limb in enumerate(limb_columns(word_bytes_col))]
    if signed:
        neg = F.substring(F.lower(F.hex(word_bytes_col)), 1, 1) >= F.lit("8")
        aggs.append(F.sum(F.when(neg, 1).otherwise(0).cast("long")).alias(f"{prefix}_neg"))
    return aggs


def _make_recombiner(signed: bool):
    """A pandas function turning per-group limb totals into exact base-10 text.

    It is built as a closure so Spark ships it to Python workers by value,
    without needing this package installed there.
    """
    def recombine(*cols: pd.Series) -> pd.Series:
        limbs, negatives = cols[:8], (cols[8] if signed else None)
        out = []
        for row in range(len(limbs[0])):
            values = [limbs[i].iloc[row] for i in range(8)]
            if any(v is None or (isinstance(v, float) and v != v) for v in values):
                out.append(None)
                continue
            total = 0
            for v in values:
                total = (total << 32) + int(v)
            if negatives is not None:
                total -= int(negatives.iloc[row]) << 256
            out.append(str(total))
        return pd.Series(out, dtype=object)

    if signed:
        def recombine_signed(l0: pd.Series, l1: pd.Series, l2: pd.Series, l3: pd.Series, l4: pd.Series,
                             l5: pd.Series, l6: pd.Series, l7: pd.Series, neg: pd.Series) -> pd.Series:
            return recombine(l0, l1, l2, l3, l4, l5, l6, l7, neg)
        return recombine_signed

    def recombine_unsigned(l0: pd.Series, l1: pd.Series, l2: pd.Series, l3: pd.Series, l4: pd.Series,
                           l5: pd.Series, l6: pd.Series, l7: pd.Series) -> pd.Series:
        return recombine(l0, l1, l2, l3, l4, l5, l6, l7)
    return recombine_unsigned


_UDFS: dict[bool, object] = {}


def _recombiner(signed: bool):
    """The pandas UDF (built on first use, once a session exists)."""
    if signed not in _UDFS:
        _UDFS[signed] = pandas_udf(_make_recombiner(signed), "string")
    return _UDFS[signed]


def recombine_limbs(prefix: str = "_limb", signed: bool = False) -> Column:
    """Exact base-10 text of a limb-summed value (see :func:`limb_sum_aggregates`)."""
    limbs = [F.col(f"{prefix}{i}") for i in range(8)]
    if signed:
        return _recombiner(True)(*limbs, F.col(f"{prefix}_neg"))
    return _recombiner(False)(*limbs)


def sum_wide(df: DataFrame, keys: list[str], word_col: str, signed: bool = False,
             out_col: str = "total_raw") -> DataFrame:
    """Exact ``SUM`` of a 256-bit word column per group, as base-10 text."""
    agg = df.groupBy(*keys).agg(*limb_sum_aggregates(F.col(word_col), signed))
    limb_names = [f"_limb{i}" for i in range(8)] + (["_limb_neg"] if signed else [])
    return agg.withColumn(out_col, recombine_limbs(signed=signed)).drop(*limb_names)
