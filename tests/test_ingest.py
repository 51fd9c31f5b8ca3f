"""Ingestion of landed responses: edge cases on made-up responses, and a plain-Python check on the test tables."""

import datetime as dt
import json
import math
import os
import tempfile

import duckdb
import pytest

from marketmart.plans import ingest
from marketmart.sources.schemas import LANDED_RESPONSES
from marketmart.sources.store import TableStore

T0 = dt.datetime(2024, 1, 2, 12, 0)
PRICE, STATS, BAL = "/api/v3/ticker/price", "/api/v3/ticker/24hr", "/sapi/v1/accountSnapshot"


def _snap(*snapshots):
    return json.dumps({"code": 200, "msg": "", "snapshotVos": [
        {"type": "spot", "updateTime": 1, "data": {"totalAssetOfBtc": "1", "balances": b}} for b in snapshots]})


# Responses made up for the test: good ones, a repeated delivery, and deliberately broken ones.
RESPONSES = [
    ("r1", "every_30_min", PRICE, 200, T0, '[{"symbol":"AAAUSDQ","price":"1.5"},{"symbol":"BBBUSDQ","price":2}]'),
    ("r1", "every_30_min", PRICE, 200, T0, '[{"symbol":"AAAUSDQ","price":"1.5"},{"symbol":"BBBUSDQ","price":2}]'),
    ("r2", "every_30_min", PRICE, 200, T0, '[{"symbol":"AAAUSDQ","price":"1.6"},{"symbol":"B","price":"abc"}]'),
    ("r3", "every_30_min", PRICE, 200, T0, '[{"symbol":"AAAUSDQ","price":"1.6","extra":1}]'),
    ("r4", "every_30_min", PRICE, 429, T0, '{"code":-1003,"msg":"Too many requests"}'),
    ("r5", "EVERY_30_MIN", PRICE, 200, T0, '[{"symbol":"AAAUSDQ","price":"1.7"}]'),
    ("r6", "every_30_min", PRICE, 200, T0, "<html>oops</html>"),
    ("r7", "every_30_min", PRICE, 200, T0, '[{"symbol":null,"price":"3"}]'),
    ("r8", "2_times_a_day", BAL, 200, T0, _snap([{"asset": "OLD", "free": "1", "locked": "0"}],
                                                 [{"asset": "AAA", "free": "2", "locked": "0.5"},
                                                  {"asset": "CCC", "free": "0", "locked": "0"}])),
    ("r9", "2_times_a_day", BAL, 200, T0, _snap()),
    ("r10", "2_times_a_day", STATS, 200, T0, json.dumps([{"symbol": "AAAUSDQ", "openTime": 1, "closeTime": "2.0",
                                                          "count": 3, "lastPrice": "1e3"}])),
    ("r11", "2_times_a_day", STATS, 200, T0, json.dumps([{"symbol": "AAAUSDQ", "count": 1.5}])),
    ("r12", "2_times_a_day", STATS, 200, T0, json.dumps([{"symbol": "AAAUSDQ", "volume": "NaN"}])),
    ("r13", "every_30_min ", PRICE, 200, T0, '[{"symbol":"AAAUSDQ","price":"1.7"}]'),
]


@pytest.fixture()
def landed(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(RESPONSES, LANDED_RESPONSES).write.parquet(os.path.join(folder, "landed_responses.parquet"))
    return folder


def test_outcomes(spark, landed):
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rep = {r["response_id"]: r for r in ingest.ingest_landed_responses(spark, landed, store).collect()}
    assert len(rep) == 13
    want = {"r1": ("loaded", 2), "r2": ("bad_rows", 0), "r3": ("bad_rows", 0), "r4": ("bad_status", 0),
            "r5": ("bad_schedule", 0), "r6": ("bad_rows", 0), "r7": ("loaded", 1), "r8": ("loaded", 2),
            "r9": ("loaded", 0), "r10": ("loaded", 1), "r11": ("bad_rows", 0), "r12": ("bad_rows", 0),
            "r13": ("bad_schedule", 0)}
    assert {k: (v["outcome"], v["rows_loaded"]) for k, v in rep.items()} == want
    assert "429" in rep["r4"]["error"] and "EVERY_30_MIN" in rep["r5"]["error"]
    assert rep["r2"]["error"].startswith("element 1") and rep["r1"]["error"] is None
    raw = TableStore(spark, store)
    balances = sorted((r["asset"], r["free"], r["locked"]) for r in raw.read("account_snapshot").collect())
    assert balances == [("AAA", 2.0, 0.5), ("CCC", 0.0, 0.0)]
    stats = raw.read("ticker_price_change").first()
    assert (stats["openTime"], stats["closeTime"], stats["count"], stats["lastPrice"]) == (1, 2, 3, 1000.0)
    # Replaying the same responses appends nothing.
    again = {r["response_id"]: r["rows_loaded"] for r in ingest.ingest_landed_responses(spark, landed, store).collect()}
    assert sum(again.values()) == 0
    assert raw.read("ticker_prices").count() == 3


def test_symbol_filter_and_stable_ids(spark, landed):
    a = ingest.ingest_price_responses(spark, landed, symbols=["BBBUSDQ"]).collect()
    assert [r["symbol"] for r in a] == ["BBBUSDQ"]
    ids1 = sorted(r["id"] for r in ingest.ingest_price_responses(spark, landed).collect())
    ids2 = sorted(r["id"] for r in ingest.ingest_price_responses(spark, landed, symbols=[]).collect())
    assert ids1 == ids2 and len(set(ids1)) == 3


def test_invalid_elements_and_quarantine(spark, landed):
    bad = {(r["response_id"], r["element_index"]): list(r["errors"])
           for r in ingest.validate_response_elements(spark, landed).collect()}
    assert bad == {("r2", 1): ["bad value price"], ("r3", 0): ["unknown field extra"], ("r6", None): ["bad body"],
                   ("r11", 0): ["bad value count"], ("r12", 0): ["bad value volume"]}
    q = {r["response_id"]: (r["reason"], r["bad_index"]) for r in
         ingest.quarantine_rejected_responses(spark, landed).collect()}
    assert q == {"r2": ("bad_rows", 1), "r3": ("bad_rows", 0), "r4": ("bad_status", None),
                 "r5": ("bad_schedule", None), "r6": ("bad_rows", None), "r11": ("bad_rows", 0),
                 "r12": ("bad_rows", 0), "r13": ("bad_schedule", None)}


def _python_outcomes(path):
    """The outcome of every response, worked out in plain Python."""
    known = {PRICE: {"symbol": "t", "price": "d"}, BAL: {"asset": "t", "free": "d", "locked": "d"},
             STATS: {"symbol": "t"}}
    from marketmart.sources.schemas import STATS_DECIMAL_FIELDS, STATS_INTEGER_FIELDS
    known[STATS].update({f: "d" for f in STATS_DECIMAL_FIELDS})
    known[STATS].update({f: "i" for f in STATS_INTEGER_FIELDS})
    tags = {PRICE: "every_30_min", STATS: "2_times_a_day", BAL: "2_times_a_day"}
    out = {}
    for rid, sch, ep, st, body in duckdb.sql(
            f"SELECT DISTINCT response_id, schedule, endpoint, status, body FROM '{path}'").fetchall():
        if st != 200:
            out[rid] = ("bad_status", 0)
            continue
        if ep not in tags or sch != tags[ep]:
            out[rid] = ("bad_schedule", 0)
            continue
        try:
            doc = json.loads(body)
            elems = (doc["snapshotVos"][-1]["data"]["balances"] if doc["snapshotVos"] else []) if ep == BAL else doc
            assert isinstance(elems, list)
        except Exception:
            out[rid] = ("bad_rows", 0)
            continue
        ok = True
        for e in elems:
            for k, v in e.items():
                kind = known[ep].get(k)
                if kind is None:
                    ok = False
                elif kind != "t" and v is not None:
                    try:
                        f = float(v)
                        ok = ok and math.isfinite(f) and (kind == "d" or f == int(f))
                    except (TypeError, ValueError):
                        ok = False
        out[rid] = ("loaded", len(elems)) if ok else ("bad_rows", 0)
    return out


@pytest.mark.parametrize("tables", ["sf0.1", "odd"])
def test_outcomes_match_plain_python(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    got = {r["response_id"]: (r["outcome"], r["rows_loaded"])
           for r in ingest.ingest_landed_responses(spark, folder).collect()}
    assert got == _python_outcomes(os.path.join(folder, "landed_responses.parquet"))


def test_response_helpers(spark, landed):
    from marketmart.plans.refresh import lookback
    from marketmart.sources.responses import (
        check_status,
        decode_balances,
        decode_prices,
        decode_stats_24h,
        filter_symbols,
        route_responses,
    )
    responses = spark.read.parquet(os.path.join(landed, "landed_responses.parquet")).dropDuplicates(["response_id"])
    routed = {r["response_id"]: (r["target_table"], r["routable"]) for r in route_responses(responses).collect()}
    assert routed["r1"] == ("ticker_prices", True) and routed["r5"] == ("ticker_prices", False)
    assert check_status(responses, "drop").count() == 12
    with pytest.raises(Exception, match="status 429"):
        check_status(responses).count()
    assert decode_prices(responses).count() == 3 and decode_balances(responses).count() == 2
    assert decode_stats_24h(responses).count() == 1
    assert filter_symbols(decode_prices(responses), []).count() == 3
    assert filter_symbols(decode_prices(responses), ["BBBUSDQ"]).count() == 1
    early = spark.createDataFrame([(dt.datetime(2024, 1, 2, 23, 59, 59, 999999),), (dt.datetime(2024, 1, 3),)],
                                  "timestamp timestamp")
    assert [r[0] for r in lookback(early, dt.date(2024, 1, 6)).collect()] == [dt.datetime(2024, 1, 3)]
