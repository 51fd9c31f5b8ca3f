"""Runs of trade ids against a plain loop, with slices so small that most runs cross several."""

import datetime as dt
import random

import pytest

from marketmart.plans import market
from marketmart.sources.schemas import RAW_SCHEMAS


def plain_runs(ranges):
    runs = []
    for symbol, lo, hi in sorted(ranges):
        if runs and runs[-1][0] == symbol and lo <= runs[-1][2] + 1:
            runs[-1] = (symbol, runs[-1][1], max(runs[-1][2], hi), runs[-1][3] + 1)
        else:
            runs.append((symbol, lo, hi, 1))
    return runs


@pytest.mark.parametrize("ids_per_slice", [1, 7, 50, 1 << 20])
def test_runs_across_slices(spark, ids_per_slice):
    chance = random.Random(ids_per_slice)
    ranges = [(s, lo, lo + chance.choice([0, 1, 3, 3, 90])) for s in "AB" for lo in (chance.randrange(2500) for _ in range(150))]
    ranges += [("C", 5, 5), ("C", 6, 400), ("C", 6, 400), ("C", 20, 21), ("C", 401, 401), ("C", 403, 403)]
    found = market.covered_ranges(spark.createDataFrame(ranges, "symbol string, lo long, hi long"), ids_per_slice)
    assert sorted((r["symbol"], r["lo"], r["hi"], r["n"]) for r in found.collect()) == plain_runs(ranges)


def test_no_ranges(spark):
    assert market.covered_ranges(spark.createDataFrame([], "symbol string, lo long, hi long")).count() == 0


def test_busy_hours_do_not_multiply_rows(spark, scratch):
    """Made-up feeds with 300 polls and 200 statistics rows in an hour, copies and ties among them."""
    chance, start = random.Random(5), dt.datetime(2024, 1, 1, 10)
    polls = [(f"p{k}", start + dt.timedelta(seconds=chance.randrange(-3000, 3600)), float(chance.randrange(9))) for k in range(300)]
    stats = [(f"s{k}", start + dt.timedelta(seconds=chance.randrange(-3600, 9000)), 5.0) for k in range(200)]
    for table, price, rows in (("ticker_prices", "price", polls), ("ticker_price_change", "lastPrice", stats)):
        made = [{"id": i, "symbol": "A", "timestamp": at.replace(tzinfo=dt.timezone.utc), price: value} for i, at, value in rows + rows[:50]]
        spark.createDataFrame(made, RAW_SCHEMAS[table]).write.parquet(f"{scratch}/{table}.parquet")
    found = market.price_vs_stats_deviation(spark, scratch)
    expected = {i: max(((p, v) for _, p, v in polls if dt.timedelta(0) <= at - p <= dt.timedelta(hours=1)), default=(None, None))[1] for i, at, _ in stats}
    got = [(r["stats_id"], r["poll_price"]) for r in found.collect()]
    assert len(got) == 200 and dict(got) == expected
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
