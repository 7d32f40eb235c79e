"""Dashboard queries over a decentralised-exchange trade table.

Input columns: ``blockchain, project, version, block_month, block_time,
token_pair, token_bought_symbol, token_sold_symbol, amount_usd, tx_hash,
tx_from, project_contract_address, evt_index``. USD sums skip NULLs and are
NULL when every amount is NULL.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlens.constants import STABLE_WRAPPED_PAIRS
from chainlens.functions.calendar import as_date, utc_day
from chainlens.plans.common import TRADE_ROW_KEY, distinct_rows, since_filter


def _recent_pair_trades(trades: DataFrame, as_of, pairs, days: int) -> DataFrame:
    start = as_date(as_of) - _dt.timedelta(days=days)
    return trades.filter(F.col("token_pair").isin(list(pairs)) & since_filter(start))


def merged_pair(token_pair: Column) -> Column:
    """The pair's symbols in ascending order joined by '-', so both spellings are one pair."""
    return F.array_join(F.array_sort(F.split(token_pair, "-")), "-")


def daily_pair_volume(trades: DataFrame, as_of=None, chain: str = "ethereum", project: str = "uniswap",
                      pairs=STABLE_WRAPPED_PAIRS, days: int = 7, limit: int = 30) -> DataFrame:
    """USD volume per UTC day of a pair on one project and chain, from ``days`` before ``as_of`` on."""
    as_of = as_of or _dt.datetime.now(_dt.timezone.utc).date()
    rows = _recent_pair_trades(trades, as_of, pairs, days).filter(
        (F.col("blockchain") == F.lit(chain)) & (F.col("project") == F.lit(project)))
    return (rows.groupBy(utc_day(F.col("block_time")).alias("day"))
            .agg(F.sum("amount_usd").alias("volume_usd"))
            .orderBy(F.col("day").desc()).limit(limit))


def _named_trader_groups(trades: DataFrame, ens: DataFrame, as_of, pairs, days: int,
                         by_day: bool) -> DataFrame:
    """Trades paired with every name row of their sender, grouped per trader and name.

    Trades are pre-aggregated per trader (and day) before the join, so a
    trading bot sending many trades is one row on the join's probe side.
    """
    keys = ([utc_day(F.col("block_time")).alias("day")] if by_day else []) + [F.col("tx_from")]
    per_trader = (_recent_pair_trades(trades, as_of, pairs, days).groupBy(*keys)
                  .agg(F.count(F.lit(1)).alias("_n"), F.sum("amount_usd").alias("_usd")))
    names = ens.select(F.col("address").alias("tx_from"), "name")
    group = (["day"] if by_day else []) + ["tx_from", "name"]
    return (per_trader.join(names, "tx_from", "inner").groupBy(*group)
            .agg(F.sum("_n").alias("tx_count"), F.sum("_usd").alias("volume_usd")))


def top_named_traders(trades: DataFrame, ens: DataFrame, as_of=None, pairs=STABLE_WRAPPED_PAIRS,
                      days: int = 7, limit: int = 20) -> DataFrame:
    """Traders of the pair with a name row, by USD volume since ``days`` before ``as_of`` (any chain)."""
    as_of = as_of or _dt.datetime.now(_dt.timezone.utc).date()
    return (_named_trader_groups(trades, ens, as_of, pairs, days, by_day=False)
            .orderBy(F.col("volume_usd").desc_nulls_last(), F.col("tx_from").asc(), F.col("name").asc_nulls_first())
            .limit(limit))


def daily_named_trader_volume(trades: DataFrame, ens: DataFrame, as_of=None, pairs=STABLE_WRAPPED_PAIRS,
                              days: int = 7, top: int = 20) -> DataFrame:
    """Per UTC day, the ``top`` named traders of the pair by USD volume."""
    as_of = as_of or _dt.datetime.now(_dt.timezone.utc).date()
    groups = _named_trader_groups(trades, ens, as_of, pairs, days, by_day=True)
    w = Window.partitionBy("day").orderBy(F.col("volume_usd").desc_nulls_last(), F.col("tx_from").asc(),
                                          F.col("name").asc_nulls_first())
    return (groups.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= top)
            .select("day", "tx_from", "name", "tx_count", "volume_usd"))


def pair_daily_volume(trades: DataFrame) -> DataFrame:
    """Distinct trades and USD volume per chain, project, merged pair and UTC day."""
    rows = distinct_rows(trades.filter(F.col("token_pair").isNotNull()), TRADE_ROW_KEY,
                         "project", "token_pair", "block_time", "amount_usd")
    return (rows.groupBy("blockchain", "project", merged_pair(F.col("token_pair")).alias("pair"),
                         utc_day(F.col("block_time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("trades"), F.sum("amount_usd").alias("volume_usd")))


def pair_daily_traders(trades: DataFrame) -> DataFrame:
    """Exact distinct traders per merged pair and UTC day, over every chain and project."""
    rows = trades.filter(F.col("token_pair").isNotNull())
    return (rows.groupBy(merged_pair(F.col("token_pair")).alias("pair"), utc_day(F.col("block_time")).alias("day"))
            .agg(F.count_distinct("tx_from").alias("traders")))


def project_market_share(trades: DataFrame) -> DataFrame:
    """Each project's share of its chain's daily USD volume (priced trades only)."""
    rows = distinct_rows(trades.filter(F.col("amount_usd").isNotNull()), TRADE_ROW_KEY,
                         "project", "block_time", "amount_usd")
    daily = (rows.groupBy("blockchain", utc_day(F.col("block_time")).alias("day"), "project")
             .agg(F.sum("amount_usd").alias("volume_usd")))
    total = F.sum("volume_usd").over(Window.partitionBy("blockchain", "day"))
    return daily.withColumn("share", F.try_divide("volume_usd", total))


def trader_daily_activity(trades: DataFrame) -> DataFrame:
    """Per trader and UTC day: distinct trades, pairs as written, chains and USD volume."""
    rows = distinct_rows(trades, TRADE_ROW_KEY, "tx_from", "token_pair", "block_time", "amount_usd")
    return (rows.groupBy("tx_from", utc_day(F.col("block_time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("trades"), F.count_distinct("token_pair").alias("pairs"),
                 F.count_distinct("blockchain").alias("chains"), F.sum("amount_usd").alias("volume_usd")))
