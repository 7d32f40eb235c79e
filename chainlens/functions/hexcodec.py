"""Hex identifiers and numbers as Spark column expressions.

Raw JSON-RPC values are hex text that may carry ``0x`` or ``0X`` and any
letter case. These helpers validate such text and turn it into bytes or
integers without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PREFIX = r"^0[xX]"


def strip_prefix(c: Column) -> Column:
    """Text without a leading ``0x``/``0X``."""
    return F.regexp_replace(c, _PREFIX, "")


def hex_body(c: Column) -> Column:
    """Lower-case hex digits without prefix (no validation)."""
    return F.lower(strip_prefix(c))


def is_hex_digits(c: Column, digits: int) -> Column:
    """True when ``c`` is exactly ``digits`` hex digits after an optional prefix; NULL counts as false."""
    return F.coalesce(c.rlike(rf"^(0[xX])?[0-9a-fA-F]{{{digits}}}\z"), F.lit(False))


def is_hex_number(c: Column) -> Column:
    """True when ``c`` reads as a base-16 integer that fits a signed 64-bit long."""
    return F.coalesce(strip_prefix(c).rlike(r"^0*[0-7]?[0-9a-fA-F]{1,15}\z"), F.lit(False))


def hex_to_long(c: Column) -> Column:
    """Base-16 text (prefix optional) as a long; NULL unless :func:`is_hex_number`."""
    return F.when(is_hex_number(c), F.conv(strip_prefix(c), 16, 10).cast("long"))


def hex_to_bytes(c: Column, digits: int) -> Column:
    """Hex text of exactly ``digits`` digits as ``digits / 2`` bytes; NULL if malformed."""
    return F.when(is_hex_digits(c, digits), F.unhex(strip_prefix(c)))


def to_hex(c: Column) -> Column:
    """Bytes as lower-case ``0x`` text."""
    return F.concat(F.lit("0x"), F.lower(F.hex(c)))


def literal_bytes(value: str) -> Column:
    """A hex string literal such as an address as a binary literal."""
    return F.unhex(F.lit(value[2:] if value[:2].lower() == "0x" else value))


def bytes_literal_value(value: str) -> bytes:
    """A hex string such as an address as Python bytes."""
    return bytes.fromhex(value[2:] if value[:2].lower() == "0x" else value)


def normalize_identifier(c: Column, digits: int, on_error: str = "null") -> Column:
    """Validate and convert an address (40 digits) or hash (64 digits) to bytes.

    ``on_error`` is ``"null"`` (malformed values become NULL) or ``"raise"``
    (the query fails and names the value).
    """
    if on_error == "raise":
        return F.when(is_hex_digits(c, digits), F.unhex(strip_prefix(c))).otherwise(
            F.raise_error(F.concat(F.lit(f"expected {digits} hex digits, got: "), F.coalesce(c, F.lit("NULL")))))
    return hex_to_bytes(c, digits)


def normalize_addresses(df, cols, on_error: str = "null"):
    """Replace each address column (hex text) with its 20 bytes."""
    return df.withColumns({c: normalize_identifier(F.col(c), 40, on_error) for c in cols})


def normalize_hashes(df, cols, on_error: str = "null"):
    """Replace each hash column (hex text) with its 32 bytes."""
    return df.withColumns({c: normalize_identifier(F.col(c), 64, on_error) for c in cols})


def normalize_block_numbers(df, col: str):
    """Integer block numbers pass through; text is always read as base 16."""
    dtype = df.schema[col].dataType.typeName()
    if dtype in ("long", "integer", "short", "byte"):
        return df.withColumn(col, F.col(col).cast("long"))
    return df.withColumn(col, hex_to_long(F.col(col)))
