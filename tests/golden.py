"""A small hand-worked portfolio, written as raw tables for the tests.

The symbols, names and balances are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from marketmart.sources.schemas import RAW_SCHEMAS, STATS_DECIMAL_FIELDS

DAY = {
    "01-01": dt.datetime(2024, 1, 1), "01-01 12:00": dt.datetime(2024, 1, 1, 12), "01-02": dt.datetime(2024, 1, 2),
    "01-02 12:00": dt.datetime(2024, 1, 2, 12), "01-03": dt.datetime(2024, 1, 3), "01-04": dt.datetime(2024, 1, 4),
    "01-05": dt.datetime(2024, 1, 5), "01-06": dt.datetime(2024, 1, 6), "01-06 12:00": dt.datetime(2024, 1, 6, 12),
}

NAMES = [("Bitcoin", "BTC"), ("Ethereum", "ETH")]
PRICES = [("BTCUSDT", "01-01"), ("ETHUSDT", "01-01"), ("FOOUSDT", "01-01")]
# (symbol, day, high, low)
STATS = [
    ("BTCUSDT", "01-01", 110, 90), ("BTCUSDT", "01-01 12:00", 120, 100), ("BTCUSDT", "01-02", 130, 110),
    ("BTCUSDT", "01-03", 100, 80), ("BTCUSDT", "01-04", 110, 90), ("BTCUSDT", "01-05", 120, 100),
    ("BTCUSDT", "01-06", 140, 120),
    ("ETHUSDT", "01-01", 11, 9), ("ETHUSDT", "01-02", 13, 11), ("ETHUSDT", "01-04", 12, 10),
    ("FOOUSDT", "01-01", 0.004, 0.002), ("ZZZUSDT", "01-01", 2, 1),
]
# (asset, day, free, locked)
BALANCES = [
    ("BTC", "01-01", 1, 0), ("BTC", "01-01 12:00", 1, 1), ("BTC", "01-02", 2, 0), ("BTC", "01-02 12:00", 0, 0),
    ("BTC", "01-03", 2, 0), ("BTC", "01-04", 3, 0), ("BTC", "01-05", 0, 3), ("BTC", "01-06", 1, 0),
    ("ETH", "01-01", 10, 0), ("ETH", "01-02", 10, 0), ("ETH", "01-03", 0, 0), ("ETH", "01-04", 5, 0),
    ("FOO", "01-01", 1000, 0), ("USDT", "01-01", 500, 0),
]
LATE_STATS = [("BTCUSDT", "01-06 12:00", 160, 140)]
LATE_BALANCES = [("BTC", "01-06 12:00", 2, 0)]


def _stats_row(i, symbol, day, high, low):
    ts = DAY[day]
    close_ms = int(ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    vals = {f: 1.0 for f in STATS_DECIMAL_FIELDS}
    vals["highPrice"], vals["lowPrice"] = float(high), float(low)
    return ((f"s{i}", symbol) + tuple(vals[f] for f in STATS_DECIMAL_FIELDS)
            + (close_ms - 86_400_000, close_ms, 1, 1, 1, ts))


def write_tables(spark, folder: str, late: bool = False) -> str:
    """Write the portfolio's raw tables as ``<table>.parquet`` under ``folder``; ``late`` adds the 01-06 12:00 rows."""
    stats = STATS + (LATE_STATS if late else [])
    balances = BALANCES + (LATE_BALANCES if late else [])
    prices = [(f"p{i}", s, 1.0, DAY[d]) for i, (s, d) in enumerate(PRICES)]
    prices.append(("p9", "BTCUSDT", 1.0, dt.datetime(2024, 1, 1, 0, 30)))
    tables = {
        "name_mapping": NAMES,
        "ticker_prices": prices,
        "ticker_price_change": [_stats_row(i, *row) for i, row in enumerate(stats)],
        "account_snapshot": [(f"b{i}", a, float(f), float(lk), DAY[d]) for i, (a, d, f, lk) in enumerate(balances)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder
