"""Table store laws, approximate reports within their error bounds, the EMA against plain Python, plan shapes."""

import os
import tempfile

import duckdb
import pytest

from marketmart.plans import market, wallet
from marketmart.plans import models as M
from marketmart.plans.refresh import DEFAULT_NOW, RawTables
from marketmart.sources.store import DuplicateKeyError, TableStore


@pytest.fixture()
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_merge_upsert_laws(spark, store):
    target = spark.createDataFrame([("a", 1, 1.0), ("b", 1, 2.0), ("c", 2, 3.0)], "id string, date_id int, v double")
    updates = spark.createDataFrame([("b", 1, 20.0), ("d", 3, 4.0)], "id string, date_id int, v double")
    store.merge_upsert(updates, "t")
    assert _rows(store.read("t").select("id", "date_id", "v")) == [("b", 1, 20.0), ("d", 3, 4.0)]
    store.replace(target, "t", "date_id")
    store.merge_upsert(updates, "t")
    once = _rows(store.read("t").select("id", "date_id", "v"))
    assert once == [("a", 1, 1.0), ("b", 1, 20.0), ("c", 2, 3.0), ("d", 3, 4.0)]
    store.merge_upsert(updates, "t")
    assert _rows(store.read("t").select("id", "date_id", "v")) == once
    dup = spark.createDataFrame([("x", 1, 1.0), ("x", 1, 2.0)], "id string, date_id int, v double")
    with pytest.raises(DuplicateKeyError):
        store.merge_upsert(dup, "t")
    assert _rows(store.read("t").select("id", "date_id", "v")) == once


def test_replace_range_clears_emptied_dates(spark, store):
    old = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "id string, date_id int")
    store.replace(old, "t", "date_id")
    store.replace_range(spark.createDataFrame([("b2", 2)], "id string, date_id int"), "t", "date_id", 2)
    assert _rows(store.read("t").select("id", "date_id")) == [("a", 1), ("b2", 2)]


def test_sync_columns(spark, store):
    from pyspark.sql.types import StructType
    old = spark.createDataFrame([("a", 1, "v1")], "id string, date_id int, legacy_note string")
    store.replace(old, "t", "date_id")
    assert store.sync_columns("t", StructType.fromDDL("id string, date_id int, extra double"), "date_id")
    df = store.read("t")
    assert sorted(df.columns) == ["date_id", "extra", "id"] and df.first()["extra"] is None


def test_approx_reports_within_bounds(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    path = os.path.join(folder, "ticker_prices.parquet")
    exact = dict(duckdb.sql(f"""SELECT CAST(timezone('UTC', "timestamp") AS DATE), count(DISTINCT symbol)
                               FROM '{path}' WHERE symbol IS NOT NULL GROUP BY 1""").fetchall())
    got = {r["date"]: r["approx_symbols"] for r in market.approx_distinct_symbols_daily(spark, folder).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    rows = duckdb.sql(f"""SELECT symbol, list(price ORDER BY price) FROM (SELECT DISTINCT id, symbol, price FROM '{path}'
                         WHERE symbol IS NOT NULL AND price IS NOT NULL) GROUP BY symbol""").fetchall()
    import math
    want = {s: (len(p), p[math.ceil(0.5 * len(p)) - 1], p[math.ceil(0.95 * len(p)) - 1]) for s, p in rows}
    for r in market.approx_price_quantiles(spark, folder).collect():
        n, p50, p95 = want[r["symbol"]]
        assert r["n"] == n
        assert abs(r["p50"] - p50) <= 0.02 * abs(p50) and abs(r["p95"] - p95) <= 0.02 * abs(p95)


def test_ema_matches_plain_python(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    closes = {}
    for r in market.daily_close(spark, folder).collect():
        closes.setdefault(r["symbol"], []).append((r["date"], r["close"]))
    alpha = 2 / 21
    want = {}
    for s, series in closes.items():
        ema = None
        for d, c in sorted(series):
            ema = c if ema is None else alpha * c + (1 - alpha) * ema
            want[(s, d)] = (c, ema)
    got = {(r["symbol"], r["date"]): (r["close"], r["ema"]) for r in market.ema_daily_close(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k][1] - want[k][1]) <= 1e-9 * max(1.0, abs(want[k][1])) for k in want)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plan_shapes(spark, data_dir, store):
    folder = os.path.join(data_dir, "sf0.01")
    raw = RawTables.load(spark, folder)
    store.replace(M.dim_tickers(raw.price_scan, raw.names, DEFAULT_NOW), "dim_tickers")
    tickers = store.read("dim_tickers")
    fact = M.fact_ticker_prices(raw.stats, tickers, DEFAULT_NOW)
    plan = _plan(fact)
    assert "BroadcastHashJoin" in plan and "CartesianProduct" not in plan and "BatchEvalPython" not in plan
    recent = _plan(raw.since(__import__("datetime").date(2024, 3, 27)).stats.select("id"))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in recent
    bars = _plan(market.hourly_price_bars(spark, folder))
    assert "ReadSchema: struct<id:string,symbol:string,price:double,timestamp:timestamp>" in bars
    for job in (wallet.wallet_composition_daily, market.price_vs_stats_deviation, market.trade_id_ranges):
        p = _plan(job(spark, folder))
        assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p and "PythonUDF" not in p


def test_repeated_id_audit_finds_conflicts(spark):
    import datetime as dt

    from marketmart.plans import quality
    from marketmart.sources.schemas import RAW_SCHEMAS
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = dt.datetime(2024, 1, 1)
    # Made up for the test: a clean copy, a copy with NULLs, a real conflict and a sign-of-zero conflict.
    prices = [("a", "X", 1.0, t), ("a", "X", 1.0, t), ("b", None, None, t), ("b", None, None, t),
              ("c", "X", 1.0, t), ("c", "X", 2.0, t), ("d", "X", 0.0, t), ("d", "X", -0.0, t), ("e", "Y", 3.0, t)]
    tables = {"ticker_prices": prices, "ticker_price_change": [], "account_snapshot": [], "landed_responses": []}
    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    got = {r["table_name"]: tuple(r)[1:] for r in quality.repeated_id_audit(spark, folder).collect()}
    assert got["ticker_prices"] == (9, 5, 4, 2)
    assert got["account_snapshot"] == (0, 0, 0, 0)
