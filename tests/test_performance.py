"""Performance reports against plain Python loops over the same tables, and hand-worked cases on made-up rows."""

import datetime as dt
import math
import os
import re
from collections import defaultdict

import pytest

from marketmart.plans import performance as P
from marketmart.plans import sql
from marketmart.sources.schemas import RAW_SCHEMAS
from tests.conftest import duck

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


def same(got, want, keys):
    """Rows of a report and expected dicts agree, floats to nine digits."""
    got = {tuple(r[k] for k in keys): r.asDict() for r in got}
    want = {tuple(r[k] for k in keys): r for r in want}
    assert got.keys() == want.keys()
    for key, row in want.items():
        for name, value in row.items():
            other = got[key][name]
            close = isinstance(value, float) and other is not None and math.isclose(other, value, rel_tol=1e-9, abs_tol=1e-7)
            assert close or other == value, (key, name, other, value)


def mart(folder):
    """Positions by day (symbol_id -> quantity, average price), average prices by day, and the symbols."""
    con = duck(folder)
    positions, prices = defaultdict(dict), defaultdict(dict)
    rows = con.sql(f"SELECT date_id, symbol_id, quantity, avg_price FROM ({sql.statement('wallet_composition_daily')})").fetchall()
    for day, symbol, quantity, price in rows:
        positions[day][symbol] = quantity, price
    for day, symbol, price in con.sql(f"SELECT date_id, symbol_id, avg_price FROM ({sql.statement('asset_daily_returns')})").fetchall():
        prices[day][symbol] = price
    tickers = dict(con.sql(f"SELECT id, symbol FROM ({sql.statement('dim_tickers')})").fetchall())
    return dict(sorted(positions.items())), prices, tickers


def whole(folder, table, columns):
    rows = duck(folder).sql(f"SELECT DISTINCT id, {columns}, timestamp FROM {table} WHERE timestamp >= '2014-01-01'").fetchall()
    return [(*r[:-1], r[-1].replace(tzinfo=None)) for r in rows if None not in r]


def test_cross_quoted_valuation(spark, tables):
    mids, held = defaultdict(list), defaultdict(lambda: ([], []))
    stats = duck(tables).sql("SELECT DISTINCT id, symbol, highPrice, lowPrice, timestamp FROM ticker_price_change WHERE timestamp >= '2014-01-01'")
    for _, symbol, high, low, time in stats.fetchall():
        if None not in (symbol, high, low):
            mids[symbol, int(time.strftime("%Y%m%d"))].append((high + low) / 2)
    for _, asset, free, locked, time in duck(tables).sql(
            "SELECT DISTINCT id, asset, free, locked, timestamp FROM account_snapshot WHERE timestamp >= '2014-01-01'").fetchall():
        if (free or 0) > 0 or (locked or 0) > 0:
            for values, value in zip(held[asset, int(time.strftime("%Y%m%d"))], (free, locked)):
                values += [value] * (value is not None)
    def mean(values):
        return sum(values) / len(values)
    want = []
    for (symbol, day), prices in mids.items():
        parts = held.get((symbol[:-3], day), ((), ()))
        if symbol.endswith("VEX") and len(symbol) > 3 and (P.BENCHMARK_SYMBOL, day) in mids and all(parts):
            row = {"quantity": mean(parts[0]) + mean(parts[1]), "pair_price": mean(prices), "benchmark_price": mean(mids[P.BENCHMARK_SYMBOL, day])}
            want.append({"date_id": day, "symbol": symbol, "asset": symbol[:-3], **row, "cash_value": math.prod(row.values())})
    same(P.cross_quoted_valuation(spark, tables).collect(), want, ["date_id", "symbol"])


def expected_gains(balances, polls):
    """Sales at average cost, snapshot by snapshot."""
    prices, want, state = defaultdict(list), [], {}
    for _, symbol, price, time in polls:
        prices[symbol].append((time, price))
    for series in prices.values():
        series.sort()
    for i, asset, free, locked, time in sorted(balances, key=lambda r: (r[-1], r[0])):
        series = prices.get(asset + "USDQ")
        if not series:
            continue
        total, (before, cost) = max(round(free + locked, 8), 0), state.get(asset, (0, 0))
        earlier = [p for p in series if p[0] <= time]
        first = [p for p in series if p[0] == series[0][0]]
        price = (earlier or first)[-1][1]
        sold = before - total
        if sold > 0:
            gone = cost * sold / before
            want.append({"id": i, "asset": asset, "timestamp": time, "quantity_sold": sold, "proceeds": sold * price, "cost_sold": gone,
                         "realized_gain": sold * price - gone})
            cost = cost - gone if total else 0
        else:
            cost -= sold * price
        state[asset] = total, cost
    return want


def test_realized_gains(spark, tables):
    want = expected_gains(whole(tables, "account_snapshot", "asset, free, locked"), whole(tables, "ticker_prices", "symbol, price"))
    assert want
    same(P.realized_gains_average_cost(spark, tables).collect(), want, ["id"])


def expected_worth(balances, polls):
    """Net worth hour by hour from the last known states."""
    events = sorted([(t, 0, s, p) for _, s, p, t in polls] + [(t, 1, a, f + k) for _, a, f, k, t in balances], key=lambda e: (e[0], e[3]))
    state, want, at = ({}, {}), [], 0
    for hour in sorted({t.replace(minute=0, second=0, microsecond=0) for *_, t in polls}):
        while at < len(events) and events[at][0] < hour + dt.timedelta(hours=1):
            _, kind, key, value = events[at]
            state[kind][key], at = value, at + 1
        price, worth, priced, unpriced = state[0].get, 0.0, 0, 0
        e = price("VEXUSDQ") / price("VEXEURQ") if price("VEXEURQ") and price("VEXUSDQ") is not None else None
        for asset, balance in state[1].items():
            units = [1.0 if asset == "USDQ" else price(asset + "USDQ")]
            units += [p * q if None not in (p, q) else None for p, q in
                      ((price(asset + "VEX"), price("VEXUSDQ")), (1.0 if asset == "EURQ" else price(asset + "EURQ"), e))]
            unit = next((u for u in units if u is not None), None)
            if balance > 0:
                worth, priced, unpriced = worth + balance * (unit or 0), priced + (unit is not None), unpriced + (unit is None)
        want.append({"hour_start": hour, "net_worth": worth, "priced_assets": priced, "unpriced_assets": unpriced})
    return want


def test_hourly_net_worth(spark, tables):
    want = expected_worth(whole(tables, "account_snapshot", "asset, free, locked"), whole(tables, "ticker_prices", "symbol, price"))
    same(P.hourly_net_worth(spark, tables).collect(), want, ["hour_start"])


def test_made_up_account(spark, scratch):
    """Gaps of days, a sale of everything, a later first price, equal times, a copy and an asset without a price; all made up."""
    def at(day, hour=0, minute=0):
        return dt.datetime(2024, 1, day, hour, minute)
    polls = [("p1", "AUSDQ", 2.0, at(2)), ("p2", "AUSDQ", 3.0, at(2)), ("p3", "AUSDQ", 10.0, at(9, 5)), ("p4", "BVEX", 0.5, at(3, 1)),
             ("p5", "VEXUSDQ", 8.0, at(3, 1)), ("p6", "VEXEURQ", 4.0, at(20)), ("p7", "CEURQ", 1e-9, at(1))]
    balances = [("b1", "A", 1.0, 1.0, at(1)), ("b2", "A", 0.5, 0.0, at(5)), ("b3", "A", 0.0, 0.0, at(5, 1)), ("b4", "A", 4.0, 0.0, at(9, 5)),
                ("b5", "A", 1.0, 0.0, at(12)), ("b6", "B", 3.0, 0.0, at(1)), ("b7", "EURQ", 5.0, 0.0, at(2)), ("b8", "D", 1.0, 0.0, at(2)),
                ("b9", "C", 1e6, 0.0, at(2)), ("b0", "USDQ", 7.0, 0.0, at(2))]
    for name, rows in (("ticker_prices", polls), ("account_snapshot", balances)):
        spark.createDataFrame(rows + rows[:1], RAW_SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    for name in ("ticker_price_change", "name_mapping"):
        spark.createDataFrame([], RAW_SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    sales = P.realized_gains_average_cost(spark, scratch).collect()
    same(sales, expected_gains(balances, polls), ["id"])
    # Two bought at 3, the later first price; 1.5 and 0.5 sold at 3, then three of four bought at 10 sold at 10.
    assert {r["id"]: round(r["cost_sold"], 9) for r in sales} == {"b2": 4.5, "b3": 1.5, "b5": 30.0}
    same(P.hourly_net_worth(spark, scratch).collect(), expected_worth(balances, polls), ["hour_start"])


def test_gains_deal_out_each_feed_once(spark, scratch):
    """Nulls, copies, equal times, a symbol without a base and polls of other quotes, all made up; each feed is shuffled once, not step by step."""
    def at(day, hour=0):
        return dt.datetime(2024, 1, day, hour)
    polls = [("p1", "AUSDQ", 2.0, at(3)), ("p2", "AUSDQ", 5.0, at(3)), ("p3", "AUSDQ", 4.0, at(3)), ("p4", "AUSDQ", 7.0, at(4, 9)), ("p5", "AEURQ", 99.0, at(4)),
             ("p6", "USDQ", 3.0, at(1)), ("p7", "BUSDQ", 6.0, at(8))]
    balances = [("b1", "A", 4.0, 0.0, at(1)), ("b3", "A", 2.0, 0.0, at(4, 9)), ("b2", "A", 3.0, 0.0, at(4, 9)), ("b4", "A", 8.0, 0.0, at(4, 10)),
                ("b5", "A", 1.0, 0.0, at(4, 11)), ("b6", "", 2.0, 0.0, at(2)), ("b7", "", 1.0, 0.0, at(2, 1)), ("b8", "B", -1.0, 0.0, at(2)), ("b9", "C", 2.0, 0.0, at(2))]
    odd = {"ticker_prices": [("q1", None, 1.0, at(1)), ("q2", "AUSDQ", None, at(4, 9)), ("q3", "AUSDQ", 50.0, dt.datetime(2013, 1, 1))],
           "account_snapshot": [("c1", None, 1.0, 1.0, at(4)), ("c2", "A", None, 1.0, at(4)), ("c3", "A", 9.0, None, at(4, 10)), ("c4", "A", 9.0, 0.0, dt.datetime(2013, 1, 1))]}
    for name, rows in (("ticker_prices", polls), ("account_snapshot", balances)):
        spark.createDataFrame(rows + rows + odd[name], RAW_SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    for name in ("ticker_price_change", "name_mapping"):
        spark.createDataFrame([], RAW_SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    report = P.realized_gains_average_cost(spark, scratch)
    same(report.collect(), expected_gains(balances, polls), ["id"])
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(id#" not in plan
    assert re.search("ReusedExchange .*REPARTITION_BY_COL", plan)
