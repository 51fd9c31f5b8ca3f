"""The hand-worked portfolio: full refresh, then exact and literal incremental refreshes."""

import datetime as dt
import tempfile

import pytest

from marketmart.plans import refresh as R
from marketmart.sources.store import TableStore
from tests.golden import write_tables

NOW = dt.datetime(2024, 1, 7, 2)


def _quantities(store):
    tickers = {r["id"]: r["symbol_short"] for r in store.read("dim_tickers").collect()}
    rows = store.read("fact_daily_tickers_quantity").collect()
    return sorted((tickers[r["symbol_id"]], r["date_id"], r["quantity"], r["quantity_change"],
                   r["percentage_change"]) for r in rows)


def _wallet(store):
    return sorted((r["date_id"], r["wallet_value"], r["price_change"], r["percentage_change"])
                  for r in store.read("fact_daily_account_value").collect())


@pytest.fixture()
def built(spark):
    raw_dir = write_tables(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    R.full_refresh(R.RawTables.load(spark, raw_dir), store, NOW)
    return store


FULL_QUANTITIES = [
    ("BTC", 20240101, 1.5, 0.0, 0.0), ("BTC", 20240102, 2.0, 0.5, 33.33), ("BTC", 20240103, 2.0, 0.0, 0.0),
    ("BTC", 20240104, 3.0, 1.0, 50.0), ("BTC", 20240105, 3.0, 0.0, 0.0), ("BTC", 20240106, 1.0, -2.0, -66.67),
    ("ETH", 20240101, 10.0, 0.0, 0.0), ("ETH", 20240102, 10.0, 0.0, 0.0), ("ETH", 20240104, 5.0, -5.0, -50.0),
    ("FOO", 20240101, 1000.0, 0.0, 0.0),
]
FULL_WALLET = [
    (20240101, 257.5, 0.0, 0.0), (20240102, 360.0, 102.5, 39.81), (20240103, 180.0, -180.0, -50.0),
    (20240104, 355.0, 175.0, 97.22), (20240105, 330.0, -25.0, -7.04), (20240106, 130.0, -200.0, -60.61),
]


def test_full_refresh(built):
    tickers = built.read("dim_tickers").collect()
    assert sorted((r["symbol"], r["full_name"]) for r in tickers) == [
        ("BTCUSDT", "Bitcoin"), ("ETHUSDT", "Ethereum"), ("FOOUSDT", "N/A")]
    btc = [r for r in tickers if r["symbol"] == "BTCUSDT"][0]
    assert btc["id"] == "13b773da9ea80e873fc55b1e7838671c"
    prices = built.read("fact_ticker_prices").collect()
    assert len(prices) == 11
    assert [r["price"] for r in prices if r["symbol_id"] != btc["id"] and r["price"] < 1] == [0.0]
    assert _quantities(built) == FULL_QUANTITIES
    assert _wallet(built) == FULL_WALLET


def test_exact_incremental_equals_full(spark, built):
    raw_dir = write_tables(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), late=True)
    R.incremental_refresh(R.RawTables.load(spark, raw_dir), built, dt.date(2024, 1, 6), NOW)
    fresh = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    R.full_refresh(R.RawTables.load(spark, raw_dir), fresh, NOW)
    assert _quantities(built) == _quantities(fresh)
    assert _wallet(built) == _wallet(fresh)
    assert ("BTC", 20240106, 1.5, -1.5, -50.0) in _quantities(built)
    assert (20240106, 210.0, -120.0, -36.36) in _wallet(built)
    assert built.read("fact_ticker_prices").count() == 12
    # A second run with nothing new changes nothing.
    before = (_quantities(built), _wallet(built))
    R.incremental_refresh(R.RawTables.load(spark, raw_dir), built, dt.date(2024, 1, 6), NOW)
    assert (_quantities(built), _wallet(built)) == before


def test_literal_incremental_keeps_stale_rows(spark, built):
    raw_dir = write_tables(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), late=True)
    R.incremental_refresh(R.RawTables.load(spark, raw_dir), built, dt.date(2024, 1, 6), NOW, mode="literal")
    q, w = _quantities(built), _wallet(built)
    assert len(built.read("fact_ticker_prices").collect()) == 12
    assert len(q) == 11 and len(w) == 7
    assert ("ETH", 20240104, 5.0, 0.0, 0.0) in q
    assert ("BTC", 20240106, 1.5, -1.5, -50.0) in q and ("BTC", 20240106, 1.0, -2.0, -66.67) in q
    assert (20240103, 180.0, -180.0, -50.0) in w
    assert (20240104, 355.0, 0.0, 0.0) in w
    assert (20240106, 210.0, -120.0, -36.36) in w and (20240106, 130.0, -200.0, -60.61) in w
