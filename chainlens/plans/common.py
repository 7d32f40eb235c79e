"""Shared filters and measures of the analytics plans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.functions.calendar import first_of_month, utc_midnight
from chainlens.functions.hexcodec import literal_bytes

# Columns that identify one warehouse row; rows equal in them are copies.
TRANSFER_ROW_KEY = ["blockchain", "tx_hash", "evt_index"]
TRADE_ROW_KEY = ["blockchain", "tx_hash", "evt_index"]


def token_rows(transfers: DataFrame, token: str | None, chain: str | None = None) -> DataFrame:
    """Rows of one token (any if None) on one chain (any if None); binary equality is pushed to the scan."""
    cond = F.lit(True)
    if chain is not None:
        cond = cond & (F.col("blockchain") == F.lit(chain))
    if token is not None:
        cond = cond & (F.col("contract_address") == literal_bytes(token))
    return transfers.filter(cond)


def since_filter(since, time_col: str = "block_time", month_col: str = "block_month") -> Column:
    """``time >= UTC midnight of since``, plus the equivalent month bound for partition pruning."""
    return (F.col(time_col) >= utc_midnight(since)) & (F.col(month_col) >= F.lit(first_of_month(since)))


def distinct_rows(df: DataFrame, key: list[str], *columns: str) -> DataFrame:
    """The ``key`` and ``columns`` of each row, without exact copies; all columns if none are named.

    Copies agree on all columns, so comparing what a plan needs and the columns
    that identify a row is enough, and Spark does it by hash, without sorting.
    """
    return (df.select(*key, *[c for c in columns if c not in key]) if columns else df).distinct()


def strict_amount(c: Column, what: str = "amount_raw") -> Column:
    """The amount, failing the query when it is NULL (a value too wide for 38 digits)."""
    return F.coalesce(c, F.raise_error(F.lit(f"{what} is NULL: the value does not fit DECIMAL(38,0)")))


def checked_sum(c: Column, window=None) -> Column:
    """Exact DECIMAL(38,0) sum that fails the query when the total needs more than 38 digits.

    The overflow check does not depend on ``spark.sql.ansi.enabled``: the sum is
    taken with ``try_sum`` (NULL on overflow) and a NULL total over non-NULL
    inputs raises. NULL inputs are skipped; all-NULL input gives NULL. Pass a
    window spec for running sums.
    """
    total, seen = F.try_sum(c), F.count(c)
    if window is not None:
        total, seen = total.over(window), seen.over(window)
    return F.when(total.isNull() & (seen > 0),
                  F.raise_error(F.lit("a sum needs more than 38 digits; it does not fit DECIMAL(38,0)"))
                  ).otherwise(total).cast("decimal(38,0)")


def zero_decimal() -> Column:
    return F.lit(0).cast("decimal(38,0)")


def negate(c: Column) -> Column:
    """Exact negation of a DECIMAL(38,0) (unary minus would round 38-digit values)."""
    return (zero_decimal() - c).cast("decimal(38,0)")
