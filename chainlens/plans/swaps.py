"""Prices, gains and attacks from decoded pool swaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.functions.words import is_negative
from chainlens.operators.running import in_ranges, with_earlier
from chainlens.plans.common import TRADE_ROW_KEY, negate, strict_amount, token_rows
from chainlens.plans.pools import swap_price, word_to_double

POSITION = ["block_number", "log_index", "tx_hash"]


def priced(swaps: DataFrame, decimals0: int, decimals1: int) -> DataFrame:
    """``swaps`` with the ``price`` they set, null for one that records none."""
    recorded = F.col("sqrt_price_x96_word") != F.unhex(F.lit("00" * 32))
    return swaps.withColumn("price", F.when(recorded, swap_price(decimals0, decimals1)))


def transfer_values(swaps: DataFrame, transfers: DataFrame, token: str, chain: str = "ethereum", decimals0: int = 6,
                    decimals1: int = 18) -> DataFrame:
    """Each distinct transfer of ``token`` with the pool price that the last swap before it set, and its value at that price.

    Both sides are sorted together by block and log index. A swap later in the transfer's own block doesn't count; before
    the first swap the price is null.
    """
    own = ["tx_hash", "evt_index", "block_time", "from_address", "to_address", "amount_raw"]
    moved = token_rows(transfers, token, chain).select(*own, "block_number").distinct()
    nothing = [F.lit(None).cast(moved.schema[name].dataType).alias(name) for name in own[1:]]
    sides = moved.select(*own, "block_number", F.col("evt_index").alias("log_index"), F.lit(0).alias("is_swap"),
                         F.lit(None).cast("double").alias("set_price")).union(
        priced(swaps, decimals0, decimals1).select("tx_hash", *nothing, "block_number", "log_index", F.lit(1), "price"))
    order = ["block_number", "log_index", "is_swap", "tx_hash"]
    found = with_earlier(in_ranges(sides, [], order), [], order, price=("last", F.col("set_price"))).where("is_swap = 0")
    return found.select(*own, "price", (F.col("amount_raw").cast("double") / 1e18 * F.col("price")).alias("value"))


def with_trader(swaps: DataFrame, trades: DataFrame, chain: str = "ethereum") -> DataFrame:
    """The swaps that a trade in the warehouse names, with its ``trader`` and ``traded_at``."""
    traders = trades.where(F.col("blockchain") == chain).select(
        *TRADE_ROW_KEY[1:], F.col("tx_from").alias("trader"), F.col("block_time").alias("traded_at")).distinct()
    return swaps.join(traders.withColumnRenamed("evt_index", "log_index"), ["tx_hash", "log_index"])


def signed_double(word: Column) -> Column:
    """A signed 32-byte word as a double, whatever its width."""
    digits = F.lower(F.hex(word))
    opposite = F.unhex(F.translate(digits, "0123456789abcdef", "fedcba9876543210"))
    return F.when(is_negative(digits), -(word_to_double(opposite) + 1)).otherwise(word_to_double(word))


def markouts(swaps: DataFrame, trades: DataFrame, horizon_seconds: int = 300, decimals0: int = 6, decimals1: int = 18) -> DataFrame:
    """What each trader paid and received, valued at the pool price ``horizon_seconds`` after each swap.

    ``swaps`` have their ``block_time``. The price is that of the last swap up to then, the trader's own included; a swap
    before which none has set a price is left out.
    """
    every = priced(swaps, decimals0, decimals1)
    marks = every.where("price IS NOT NULL").select("block_time", F.lit(0).alias("is_question"), *POSITION, "price", *[
        F.lit(None).cast(kind).alias(name) for name, kind in (("trader", "binary"), ("a0", "double"), ("a1", "double"))])
    asked = with_trader(every, trades).select(
        (F.col("block_time") + F.make_dt_interval(secs=F.lit(horizon_seconds))).alias("block_time"), F.lit(1), *POSITION,
        F.lit(None).cast("double"), "trader", signed_double(F.col("amount0_raw_word")) / 10.0 ** decimals0,
        signed_double(F.col("amount1_raw_word")) / 10.0 ** decimals1)
    order = ["block_time", "is_question", *POSITION]
    mark = F.when(F.col("is_question") == 0, F.struct(*POSITION, "price"))
    found = with_earlier(in_ranges(marks.union(asked), [], order), [], order, later=("max", mark)).where("is_question = 1 AND later IS NOT NULL")
    zero, a0, a1 = F.lit(0.0), F.col("a0"), F.col("a1") * F.col("later.price")
    return found.groupBy("trader").agg(F.count(F.lit(1)).alias("swaps"), F.sum(F.greatest(a0, zero) + F.greatest(a1, zero)).alias("paid"),
                                       F.sum(F.greatest(-a0, zero) + F.greatest(-a1, zero)).alias("received"))


def match_lots(swaps: DataFrame) -> DataFrame:
    """First-in-first-out matches of each trader's sales of token1 to earlier purchases; ``swaps`` as of :func:`with_trader`.

    Purchases lie end to end on a line, in the order in which they were made. So do sales, each as long as earlier purchases
    cover it. Where a purchase and a sale overlap, the sale draws on it. Total amounts over 38 digits fail the query.
    """
    zero = F.lit(0).cast("decimal(38,0)")
    amount0, amount1 = (strict_amount(F.col(f"amount{i}_raw"), f"amount{i}_raw") for i in (0, 1))
    rows = swaps.select("trader", *POSITION, "traded_at", amount0.alias("a0"), amount1.alias("a1")).where(
        "a0 > 0 AND a1 < 0 OR a0 < 0 AND a1 > 0")
    rows = rows.select("trader", *POSITION, "traded_at", F.abs(F.col("a0").cast("double")).alias("paid"),
                       F.when(F.col("a1") < 0, negate(F.col("a1"))).otherwise(zero).alias("bought"),
                       F.when(F.col("a1") > 0, F.col("a1")).otherwise(zero).alias("sold"))
    keys = ["trader"]
    rows = with_earlier(in_ranges(rows, keys, POSITION), keys, POSITION,
                        total_bought=("sum", F.col("bought")), total_sold=("sum", F.col("sold")))
    # What a sale leaves of all purchases if every sale were covered; below zero, that much stays unmatched from then on.
    rows = rows.withColumn("left_over", F.when(F.col("sold") > 0, F.col("total_bought") - F.col("total_sold") - F.col("sold")))
    rows = with_earlier(rows, keys, POSITION, least_left=("min", F.col("left_over")))
    start = F.col("total_sold") + F.least(zero, "least_left")
    end = F.col("total_sold") + F.col("sold") + F.least(zero, "least_left", "left_over")
    is_sale = F.col("sold") > 0
    lots = rows.select("trader", is_sale.cast("int").alias("is_sale"),
                       F.when(is_sale, start).otherwise(F.col("total_bought")).cast("decimal(38,0)").alias("start"),
                       F.when(is_sale, end).otherwise(F.col("total_bought") + F.col("bought")).cast("decimal(38,0)").alias("end"),
                       "tx_hash", "log_index", "traded_at", "paid", F.greatest("bought", "sold").alias("amount")).where("end > start")
    lot = F.struct("end", "tx_hash", "log_index", "traded_at", "paid", "amount")
    order = ["start", "is_sale"]
    cut = with_earlier(in_ranges(lots, keys, order), keys, order, purchase=("last", F.when(F.col("is_sale") == 0, lot)),
                       sale=("last", F.when(F.col("is_sale") == 1, lot)))
    cut = cut.select("trader", "start", F.when(F.col("is_sale") == 0, lot).otherwise(F.col("purchase")).alias("purchase"),
                     F.when(F.col("is_sale") == 1, lot).otherwise(F.col("sale")).alias("sale"))
    quantity = (F.least("purchase.end", "sale.end") - F.col("start")).cast("decimal(38,0)")

    def share(side: str) -> Column:
        return F.col(f"{side}.paid") * F.col("quantity").cast("double") / F.col(f"{side}.amount").cast("double")

    return cut.withColumn("quantity", F.when(F.col("purchase").isNotNull() & F.col("sale").isNotNull(), quantity)).where("quantity > 0").select(
        "trader", F.col("sale.tx_hash").alias("sale_tx_hash"), F.col("sale.log_index").alias("sale_log_index"),
        F.col("purchase.tx_hash").alias("purchase_tx_hash"), F.col("purchase.log_index").alias("purchase_log_index"),
        F.col("purchase.traded_at").alias("bought_at"), F.col("sale.traded_at").alias("sold_at"), "quantity",
        share("purchase").alias("cost"), share("sale").alias("proceeds"))


def sandwiched(swaps: DataFrame) -> DataFrame:
    """Swaps between two opposite swaps of someone else in the same pool and block, the first in the swap's own direction.

    The three lie in three transactions. Of each sender and direction, the three transactions that swap first and the three
    that swap last are enough: at most two of them can be those of the other swaps.
    """
    place = ["pool_address", "block_number"]
    negative = F.substring(F.hex("amount0_raw_word"), 1, 1) >= "8"
    rows = swaps.where(F.col("amount0_raw_word") != F.unhex(F.lit("00" * 32))).select(
        *place, "sender", "tx_hash", "log_index", negative.alias("direction"))
    by_tx = rows.groupBy(*place, "sender", "direction", "tx_hash").agg(F.min("log_index").alias("first"), F.max("log_index").alias("last"))
    ends = by_tx.groupBy(*place, F.col("sender").alias("attacker"), "direction").agg(
        F.slice(F.sort_array(F.collect_list(F.struct("first", "tx_hash"))), 1, 3).alias("fronts"),
        F.slice(F.sort_array(F.collect_list(F.struct("last", "tx_hash")), asc=False), 1, 3).alias("backs"))
    attacks = ends.drop("backs").join(ends.select(*place, "attacker", (~F.col("direction")).alias("direction"), "backs"),
                                      [*place, "attacker", "direction"])
    met = rows.join(attacks, [*place, "direction"]).where(
        (F.col("sender") != F.col("attacker")) & (F.col("fronts")[0]["first"] < F.col("log_index"))
        & (F.col("backs")[0]["last"] > F.col("log_index")))
    fronts = F.filter("fronts", lambda front: (front["first"] < F.col("log_index")) & (front["tx_hash"] != F.col("tx_hash")))
    backs = F.filter("backs", lambda back: (back["last"] > F.col("log_index")) & (back["tx_hash"] != F.col("tx_hash")))
    pairs = F.flatten(F.transform(fronts, lambda front: F.transform(
        F.filter(backs, lambda back: back["tx_hash"] != front["tx_hash"]),
        lambda back: F.struct(front["tx_hash"].alias("front"), back["tx_hash"].alias("back")))))
    return met.withColumn("pair", F.get(pairs, F.lit(0))).where("pair IS NOT NULL").select(
        "tx_hash", "log_index", "attacker", *place, F.col("pair.front").alias("front_tx_hash"), F.col("pair.back").alias("back_tx_hash"))
