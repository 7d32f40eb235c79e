"""Physical plans: filters reach the scan, columns are pruned, and hot paths stay in the JVM."""

import contextlib
import io

import pytest

from chainlens.jobs import dashboards, loads


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [dashboards.daily_transfer_volume, dashboards.top_senders,
                                 dashboards.top_labelled_senders, dashboards.daily_active_senders,
                                 dashboards.daily_new_senders, dashboards.daily_pair_volume,
                                 dashboards.top_named_traders, loads.decode_transfer_logs, loads.decode_swap_logs,
                                 loads.reconcile_transfers])
def test_no_python_evaluation(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert "EvalPython" not in text and "ArrowEvalPython" not in text


def test_token_filter_and_pruning_reach_the_scan(spark, sf001):
    text = plan_text(dashboards.top_senders(spark, sf001))
    assert "PushedFilters: [IsNotNull(blockchain), IsNotNull(contract_address)" in text or \
           "EqualTo(contract_address" in text
    assert "GreaterThanOrEqual(block_month" in text
    assert "ReadSchema: struct<blockchain:string,block_month:date,block_time:timestamp,contract_address:binary," \
           "from_address:binary,amount_raw:decimal(38,0)>" in text


def test_month_bound_is_pushed_for_trades(spark, sf001):
    text = plan_text(dashboards.daily_pair_volume(spark, sf001))
    assert "GreaterThanOrEqual(block_month,2025-12-01)" in text


def test_mint_and_burn_filter_reaches_the_scan(spark, sf001):
    text = plan_text(dashboards.token_supply_daily(spark, sf001))
    assert "Or(EqualTo(from_address," in text and "EqualTo(to_address," in text


def test_owner_netflow_scans_transfers_once(spark, sf001):
    text = plan_text(dashboards.owner_daily_netflow(spark, sf001))
    assert text.count("token_transfers.parquet") == 1


def test_checked_sum_fails_on_overflow_whatever_the_ansi_setting(spark):
    from pyspark.sql import functions as F

    from chainlens.plans.common import checked_sum

    big = "9" * 38
    df = spark.createDataFrame([(1, big), (1, "1"), (2, "5"), (2, None), (3, None)], "g int, v string") \
        .select("g", F.col("v").cast("decimal(38,0)").alias("v"))
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            ok = {r["g"]: r["s"] for r in df.filter("g > 1").groupBy("g").agg(checked_sum(F.col("v")).alias("s"))
                  .collect()}
            assert ok == {2: 5, 3: None}
            with pytest.raises(Exception, match="38 digits"):
                df.groupBy("g").agg(checked_sum(F.col("v")).alias("s")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_top_labelled_senders_of_a_small_table(spark):
    """Two invented senders: one with two owners, one without a label on this chain."""
    from datetime import datetime
    from decimal import Decimal

    from chainlens.constants import MAINNET_USDC
    from chainlens.plans.transfers import top_labelled_senders
    when, token = datetime(2025, 12, 1), bytes.fromhex(MAINNET_USDC[2:])
    moved = [("ethereum", token, when, when.date(), b"a", Decimal(5)), ("ethereum", token, when, when.date(), b"a", Decimal(7)),
             ("ethereum", token, when, when.date(), b"b", Decimal(50)), ("base", token, when, when.date(), b"a", Decimal(9))]
    transfers = spark.createDataFrame(moved, "blockchain string, contract_address binary, block_time timestamp, "
                                             "block_month date, from_address binary, amount_raw decimal(38,0)")
    owners = spark.createDataFrame([("ethereum", b"a", "Exchange", None), ("ethereum", b"a", "Fund", "Safe"), ("base", b"b", "X", None)],
                                   "blockchain string, address binary, account_owner string, contract_name string")
    rows = top_labelled_senders(transfers, owners).collect()
    assert [(bytes(r.sender), r.account_owner, r.tx_count, r.total_sent) for r in rows] == [
        (b"a", "Exchange", 2, 12), (b"a", "Fund", 2, 12)]


def test_repeated_rows_are_dropped_without_sorting(spark, sf001):
    for job in (dashboards.daily_token_volume, dashboards.token_balances, dashboards.trader_daily_activity):
        assert "SortAggregate" not in plan_text(job(spark, sf001))
