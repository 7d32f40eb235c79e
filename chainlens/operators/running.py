"""Totals over all earlier rows of a key, however many rows the key has.

A window function puts all rows of a key into one task. Here the rows are sorted
into ranges first, so a busy key spreads over several of them. Each range is
worked on by itself, and what lies before it comes from one row for each range and key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlens.plans.common import checked_sum
from chainlens.session import materialize

RANGE = "_range"


def in_ranges(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """``rows`` written in ranges of ``keys`` and ``order``, whose number stands in ``_range``."""
    return materialize(rows.repartitionByRange(*keys, *order).withColumn(RANGE, F.spark_partition_id()), "ranges")


def with_earlier(rows: DataFrame, keys: list[str], order: list[str], **wanted: tuple[str, Column]) -> DataFrame:
    """``rows`` of :func:`in_ranges` with an aggregate over all earlier rows of their key for each name in ``wanted``.

    An aggregate is ``("sum", column)``, an exact decimal sum that is 0 before the first row, ``("min", column)``,
    ``("max", column)`` or ``("last", column)``; these skip nulls and are null if there is nothing else. ``order`` must tell rows of a key apart.
    """
    here = Window.partitionBy(RANGE, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    local, whole, carried, joined = {}, [], {}, {}
    for name, (kind, value) in wanted.items():
        at, passed = f"_{name}", f"_before_{name}"
        before = F.col(passed)
        if kind == "sum":
            local[at], carried[passed] = checked_sum(value, here), checked_sum(F.col(at), earlier)
            whole.append(checked_sum(value).alias(at))
            zero = F.lit(0).cast("decimal(38,0)")
            joined[name] = (F.coalesce(F.col(at), zero) + F.coalesce(before, zero)).cast("decimal(38,0)")
        elif kind in ("min", "max"):
            among, between = (F.min, F.least) if kind == "min" else (F.max, F.greatest)
            local[at], carried[passed] = among(value).over(here), among(at).over(earlier)
            whole.append(among(value).alias(at))
            joined[name] = between(F.col(at), before)
        else:
            local[at], carried[passed] = F.last(value, True).over(here), F.last(at, True).over(earlier)
            whole.append(F.max(F.when(value.isNotNull(), F.struct(*order, value.alias("_value"))))["_value"].alias(at))
            joined[name] = F.coalesce(F.col(at), before)
    ends = rows.groupBy(RANGE, *keys).agg(*whole).withColumns(carried).drop(*local)
    return (rows.withColumns(local).join(ends, [RANGE, *keys])
            .withColumns(joined).select(*rows.columns, *wanted))
