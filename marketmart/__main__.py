"""Command line: run a mart job with spark-submit or ``python -m marketmart``.

    python -m marketmart run      --responses /data/landing.jsonl --names names.csv --store /marts/portfolio --as-of 2024-04-01
    python -m marketmart nightly  --tables /data/raw --store /marts/portfolio --as-of 2024-04-01
    python -m marketmart ingest   --tables /data/landing --store /data/raw-store
    python -m marketmart backfill --tables /data/raw --store /marts/portfolio --start 2024-02-01 --end 2024-02-29
    python -m marketmart report   --tables /data/raw --name hourly_price_bars --out /reports/bars
    python -m marketmart stream   --tables /data/landing --name stream_ingest_responses --out /streams/ingest

The session comes from the environment (spark-submit settings); the cluster's
shared ``spark.checkpoint.dir`` holds scratch data.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from marketmart.plans import build_jobs, ingest, market, performance, quality, wallet
from marketmart.plans.imports import import_history
from marketmart.plans.portfolio_run import load_and_refresh
from marketmart.plans.refresh import LOOKBACK_DAYS, RAW_FEEDS
from marketmart.sources.raw import scan_file
from marketmart.streaming import jobs as streams

REPORTS = {
    name: getattr(module, name)
    for module, names in [
        (market, ["latest_price_per_symbol", "hourly_price_bars", "price_feed_gaps", "stale_symbols",
                  "top_movers_daily", "top_volume_daily", "bid_ask_spread_daily", "price_vs_stats_deviation",
                  "trade_id_ranges", "ema_daily_close", "approx_distinct_symbols_daily", "approx_price_quantiles"]),
        (quality, ["data_coverage_daily", "response_status_daily", "repeated_id_audit", "null_value_report",
                   "out_of_calendar_rows", "stats_sanity_violations", "price_spike_rows", "name_seed_conflicts"]),
        (wallet, ["wallet_composition_daily", "wallet_change_attribution", "wallet_value_carried_prices",
                  "wallet_drawdown", "wallet_monthly_summary", "asset_daily_returns", "rolling_volatility_30d",
                  "market_beta", "unpriced_holdings", "untracked_assets", "holdings_carry_forward",
                  "balance_change_events"]),
        (performance, ["time_weighted_return", "historical_value_at_risk", "daily_pnl_by_asset", "rebalancing_backtest",
                       "cross_quoted_valuation", "realized_gains_average_cost", "hourly_net_worth"]),
        (ingest, ["validate_response_elements"]),
    ]
    for name in names
}

STREAMS = {
    name: getattr(streams, name)
    for name in ["stream_dedupe_ticker_prices", "stream_latest_prices", "stream_hourly_price_bars",
                 "stream_daily_holdings", "stream_response_status", "stream_ingest_responses", "stream_refresh_marts"]
}


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def _now(text: str | None, day: dt.date) -> dt.datetime:
    return dt.datetime.fromisoformat(text) if text else dt.datetime.combine(day, dt.time(2))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marketmart", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("nightly", help="seed, calendar, then full (Sunday) or exact incremental refresh")
    p.add_argument("--tables", required=True)
    p.add_argument("--store", required=True)
    p.add_argument("--as-of", type=_date, default=dt.date.today())
    p.add_argument("--now", help="run time, ISO format; default as-of at 02:00")

    p = sub.add_parser("run", help="load landed responses, refresh the models and print the portfolio value")
    p.add_argument("--responses", required=True, help="landed responses: JSON lines or Parquet")
    p.add_argument("--names", required=True, help="asset names: CSV with a header, or Parquet")
    p.add_argument("--store", required=True)
    p.add_argument("--as-of", type=_date, default=dt.date.today())
    p.add_argument("--now", help="run time, ISO format; default as-of at 02:00")
    p.add_argument("--symbols", nargs="*", help="keep only these pairs in prices and statistics")
    p.add_argument("--days", type=int, default=LOOKBACK_DAYS, help="days before as-of to read again")

    p = sub.add_parser("import", help="load exported raw tables and print what became of each line")
    p.add_argument("--exports", required=True, help="folder with <table>.jsonl for each raw table")
    p.add_argument("--store", required=True, help="raw table store")
    p.add_argument("--quarantine", required=True, help="folder for lines with errors")

    p = sub.add_parser("ingest", help="load landed responses into the raw tables and print the report")
    p.add_argument("--tables", required=True, help="folder holding landed_responses.parquet")
    p.add_argument("--store", required=True, help="raw table store")
    p.add_argument("--quarantine", help="folder for rejected responses")

    p = sub.add_parser("backfill", help="rebuild the facts of a date range")
    p.add_argument("--tables", required=True)
    p.add_argument("--store", required=True)
    p.add_argument("--start", type=_date, required=True)
    p.add_argument("--end", type=_date, required=True)
    p.add_argument("--now")

    p = sub.add_parser("report", help="write one report as Parquet")
    p.add_argument("--tables", required=True)
    p.add_argument("--name", required=True, choices=sorted(REPORTS))
    p.add_argument("--out", required=True)

    p = sub.add_parser("stream", help="run a streaming job until its source is drained (or forever)")
    p.add_argument("--tables", required=True)
    p.add_argument("--name", required=True, choices=sorted(STREAMS))
    p.add_argument("--out", required=True)
    p.add_argument("--every", help="processing-time trigger, e.g. '1 minute'; default: drain and stop")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"marketmart-{args.command}").getOrCreate()

    if args.command == "nightly":
        build_jobs.nightly_model_build(spark, args.tables, args.store, as_of=args.as_of,
                                       now=_now(args.now, args.as_of)).show()
    elif args.command == "run":
        load_and_refresh(spark, scan_file(spark, args.responses, "landed_responses"), scan_file(spark, args.names, "name_mapping"),
                         args.store, args.as_of, _now(args.now, args.as_of), args.symbols, args.days).show()
    elif args.command == "import":
        import_history(spark, {t: f"{args.exports}/{t}.jsonl" for t in RAW_FEEDS}, args.store, args.quarantine).show(truncate=False)
    elif args.command == "ingest":
        ingest.ingest_landed_responses(spark, args.tables, args.store).groupBy("target_table", "outcome").count().show()
        if args.quarantine:
            ingest.quarantine_rejected_responses(spark, args.tables, args.quarantine)
    elif args.command == "backfill":
        build_jobs.backfill_fact_range(spark, args.tables, args.store, start=args.start, end=args.end,
                                       now=_now(args.now, dt.date.today())).show()
    elif args.command == "report":
        REPORTS[args.name](spark, args.tables).write.mode("overwrite").parquet(args.out)
    elif args.command == "stream":
        trigger = {"processingTime": args.every} if args.every else None
        STREAMS[args.name](spark, args.tables, args.out, trigger=trigger)


if __name__ == "__main__":
    main()
