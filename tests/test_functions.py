"""Column functions and the calendar."""

import datetime as dt

from pyspark.sql import functions as F

from marketmart.functions import base_asset, round2, surrogate_key
from marketmart.plans.models import dim_date


def test_round2_halves_away_from_zero(spark):
    df = spark.createDataFrame([(0.125,), (-0.125,), (1.005,), (-0.001,)], "x double")
    assert [r[0] for r in df.select(round2("x")).collect()] == [0.13, -0.13, 1.0, 0.0]


def test_base_asset_drops_four_characters(spark):
    df = spark.createDataFrame([("ETHBTC",), ("USDT",), ("BTC",), ("ORBAVEX",), (None,)], "s string")
    assert [r[0] for r in df.select(base_asset("s")).collect()] == ["ET", "", "", "ORB", None]


def test_surrogate_key_tells_null_positions_apart(spark):
    df = spark.createDataFrame([("a", None), (None, "a")], "x string, y string")
    keys = [r[0] for r in df.select(surrogate_key(("x", "string"), ("y", "string"))).collect()]
    assert keys[0] != keys[1]


def test_surrogate_key_text(spark):
    df = spark.createDataFrame([("BTCUSDT", "Bitcoin", dt.datetime(2024, 1, 1))], "s string, n string, t timestamp")
    key = df.select(surrogate_key(("s", "string"), ("n", "string"), ("t", "timestamp"))).first()[0]
    assert key == "13b773da9ea80e873fc55b1e7838671c"
    d = spark.createDataFrame([(41196.84,)], "v double").select(
        F.md5(F.lit("4119684000000")).alias("want"), surrogate_key(("v", "double")).alias("got")).first()
    assert d["want"] == d["got"]


def test_calendar(spark):
    cal = dim_date(spark)
    assert cal.count() == 13150
    assert cal.filter("day_is_weekday = 1").count() == 9393
    rows = {r["id"]: r for r in cal.filter(F.col("id").isin(
        20140101, 20230101, 20231231, 20240106, 20240107, 20240229, 20500101)).collect()}
    expect = {
        20140101: (0, 1, "1", "3", "Wednesday", 1), 20230101: (1, 1, "1", "0", "Sunday", 0),
        20231231: (53, 31, "4", "0", "Sunday", 0), 20240106: (0, 6, "1", "6", "Saturday", 0),
        20240107: (1, 7, "1", "0", "Sunday", 0), 20240229: (8, 29, "1", "4", "Thursday", 1),
        20500101: (0, 1, "1", "6", "Saturday", 0),
    }
    for key, want in expect.items():
        r = rows[key]
        assert (r["year_week"], r["year_day"], r["fiscal_qtr"], r["week_day"], r["day_name"],
                r["day_is_weekday"]) == want
