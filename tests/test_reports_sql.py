"""Report queries against independent DuckDB statements, on the sf0.01 tables and the odd tables."""

import os

import pytest

from marketmart.plans import market, quality, wallet
from marketmart.plans import sql as oracle
from tests.conftest import assert_same_rows, duck

CASES = [
    (market.latest_price_per_symbol, "latest_price_per_symbol"),
    (market.hourly_price_bars, "hourly_price_bars"),
    (market.price_feed_gaps, "price_feed_gaps"),
    (market.stale_symbols, "stale_symbols"),
    (market.top_movers_daily, "top_movers_daily"),
    (market.top_volume_daily, "top_volume_daily"),
    (market.bid_ask_spread_daily, "bid_ask_spread_daily"),
    (market.price_vs_stats_deviation, "price_vs_stats_deviation"),
    (market.trade_id_ranges, "trade_id_ranges"),
    (quality.data_coverage_daily, "data_coverage_daily"),
    (quality.response_status_daily, "response_status_daily"),
    (quality.repeated_id_audit, "repeated_id_audit"),
    (quality.null_value_report, "null_value_report"),
    (quality.out_of_calendar_rows, "out_of_calendar_rows"),
    (quality.stats_sanity_violations, "stats_sanity_violations"),
    (quality.price_spike_rows, "price_spike_rows"),
    (quality.name_seed_conflicts, "name_seed_conflicts"),
    (wallet.wallet_composition_daily, "wallet_composition_daily"),
    (wallet.wallet_change_attribution, "wallet_change_attribution"),
    (wallet.wallet_value_carried_prices, "wallet_value_carried_prices"),
    (wallet.wallet_drawdown, "wallet_drawdown"),
    (wallet.wallet_monthly_summary, "wallet_monthly_summary"),
    (wallet.asset_daily_returns, "asset_daily_returns"),
    (wallet.rolling_volatility_30d, "rolling_volatility_30d"),
    (wallet.market_beta, "market_beta"),
    (wallet.unpriced_holdings, "unpriced_holdings"),
    (wallet.untracked_assets, "untracked_assets"),
    (wallet.holdings_carry_forward, "holdings_carry_forward"),
    (wallet.balance_change_events, "balance_change_events"),
]


def test_dedupe_raw_tables(spark, data_dir, scratch):
    from marketmart.plans import build_jobs
    folder = os.path.join(data_dir, "odd")
    assert_same_rows(build_jobs.dedupe_raw_tables(spark, folder, scratch), duck(folder).sql(
        oracle.statement("dedupe_raw_tables")))
    for t in ["ticker_prices", "ticker_price_change", "account_snapshot"]:
        stored = spark.read.parquet(os.path.join(scratch, t))
        assert stored.count() == stored.select("id").distinct().count()


@pytest.mark.parametrize("job,sql", [(market.price_feed_gaps, "price_feed_gaps"),
                                     (quality.data_coverage_daily, "data_coverage_daily"),
                                     (market.stale_symbols, "stale_symbols")], ids=["gaps", "coverage", "stale"])
def test_reports_use_utc_days_in_any_session_zone(spark, data_dir, job, sql):
    folder = os.path.join(data_dir, "sf0.01")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert_same_rows(job(spark, folder), duck(folder).sql(oracle.statement(sql)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
