"""Performance and risk of the portfolio: returns, gains, net worth, value at risk, backtests.

Reports that need daily positions take them from the star schema (``Mart``).  Those
on cost and net worth read the balance and price feeds themselves.  One asset or
symbol may hold a large share of a feed, so feeds are reduced per day or hour
first, and what is known at the end of one is carried to the next.  The series over
days or hours that follow are bounded by the calendar.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from marketmart.functions.columns import base_asset, date_key, exact_mean, in_calendar, running_product, utc_date
from marketmart.plans.refresh import DEFAULT_NOW, RawTables
from marketmart.plans.wallet import BENCHMARK_SYMBOL, Mart, daily_returns

CASH, OTHER_CASH, CROSS = "USDQ", "EURQ", "VEX"


def _by_day() -> WindowSpec:
    """All days in order: one row each, so at most as many as the calendar has."""
    return Window.orderBy("date_id")


def _valued_days(positions: DataFrame) -> DataFrame:
    """The days with positions, each with the one before it."""
    return positions.select("date_id").distinct().withColumn("prev_id", F.lag("date_id").over(_by_day()))


def time_weighted_return(spark: SparkSession, tables_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Daily return of the previous day's positions, free of deposits and withdrawals, beside the benchmark pair's.

    The indexes chain the daily returns from 1.0 on.  A day's own quantities do not
    enter its return.
    """
    mart = Mart.build(spark, tables_dir, now)
    days = _valued_days(mart.positions)
    prices = mart.avg_prices.filter("avg_price IS NOT NULL")
    held = mart.positions.filter("usd_value IS NOT NULL").select(F.col("date_id").alias("prev_id"), "symbol_id", "quantity", "usd_value")
    moved = (days.join(held, "prev_id").join(prices, ["symbol_id", "date_id"]).groupBy("date_id")
             .agg(F.sum("usd_value").alias("before"), F.sum(F.col("quantity") * F.col("avg_price")).alias("after")))
    bench_ids = mart.tickers.filter(F.col("symbol") == BENCHMARK_SYMBOL).select(F.col("id").alias("symbol_id"))
    bench = prices.join(bench_ids, "symbol_id", "left_semi").groupBy("date_id").agg(F.max("avg_price").alias("bench"))

    def change(after: Column, before: Column) -> Column:
        return F.coalesce(F.try_divide(after, before) - 1, F.lit(0.0))

    returns = days.join(moved, "date_id", "left").join(bench, "date_id", "left").select(
        "date_id", change(F.col("after"), F.col("before")).alias("portfolio_return"),
        change(F.col("bench"), F.lag("bench").over(_by_day())).alias("benchmark_return"))
    so_far = _by_day().rowsBetween(Window.unboundedPreceding, 0)
    return returns.select("*", running_product(F.col("portfolio_return") + 1, so_far).alias("portfolio_index"),
                          running_product(F.col("benchmark_return") + 1, so_far).alias("benchmark_index"))


def historical_value_at_risk(spark: SparkSession, tables_dir: str, confidences: tuple[int, ...] = (95, 99),
                             now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """The one-day loss that the latest positions exceed on the worst days, if past price moves are replayed on them.

    ``value_at_risk`` is the loss of the last of the k worst days, ``expected_shortfall``
    their mean loss; k is the share of days beyond the confidence, rounded up.
    """
    mart = Mart.build(spark, tables_dir, now)
    days = _valued_days(mart.positions)
    latest = (mart.positions.join(days.agg(F.max("date_id").alias("date_id")), "date_id").filter("usd_value IS NOT NULL")
              .select("symbol_id", F.col("usd_value").alias("value"), F.sum("usd_value").over(Window.partitionBy("date_id")).alias("all")))
    moves = daily_returns(mart.avg_prices).filter("gap_days = 1 AND simple_return IS NOT NULL")
    scenarios = (moves.join(latest, "symbol_id").groupBy("date_id")
                 .agg(F.sum(F.col("value") * F.col("simple_return")).alias("result"), F.max("all").alias("all")))
    ranked = scenarios.select("result", "all", F.row_number().over(Window.orderBy("result")).alias("rank"),
                              F.count("result").over(Window.partitionBy()).alias("n"))
    share = F.explode(F.array(*map(F.lit, confidences)))
    worst = ranked.select("*", share.alias("confidence")).filter(F.col("rank") <= F.ceil((100 - F.col("confidence")) * F.col("n") / 100))
    return worst.groupBy("confidence").agg(
        F.max("n").alias("scenarios"), F.max("all").alias("portfolio_value"), (-F.max("result")).alias("value_at_risk"),
        (-F.avg("result")).alias("expected_shortfall"))


def daily_pnl_by_asset(spark: SparkSession, tables_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Each asset's part in the day's change of value: from price moves of what was held, and from changed quantities.

    A ticker without a price on either day counts as a changed quantity as a whole.
    """
    mart = Mart.build(spark, tables_dir, now)
    days = _valued_days(mart.positions).filter("prev_id IS NOT NULL")
    held = mart.positions.select("date_id", "symbol_id", "quantity")
    quantities = days.join(held, "date_id").select("date_id", "symbol_id", F.col("quantity").alias("q1")).join(
        days.join(held.withColumnRenamed("date_id", "prev_id"), "prev_id").select("date_id", "symbol_id", F.col("quantity").alias("q0")),
        ["date_id", "symbol_id"], "full_outer")
    earlier = days.join(mart.avg_prices.withColumnRenamed("date_id", "prev_id"), "prev_id").select(
        "date_id", "symbol_id", F.col("avg_price").alias("p0"))
    rows = (quantities.join(mart.avg_prices.withColumnRenamed("avg_price", "p1"), ["date_id", "symbol_id"], "left")
            .join(earlier, ["date_id", "symbol_id"], "left").fillna(0.0, ["q0", "q1"]))
    q0, q1, p0, p1 = map(F.col, ("q0", "q1", "p0", "p1"))
    both = p0.isNotNull() & p1.isNotNull()
    value = F.coalesce(q1 * p1, F.lit(0.0)) - F.coalesce(q0 * p0, F.lit(0.0))
    assets = mart.tickers.select(F.col("id").alias("symbol_id"), F.col("symbol_short").alias("asset"))
    sums = (rows.select("date_id", "symbol_id", F.when(both, q0 * (p1 - p0)).otherwise(0.0).alias("price_part"),
                        F.when(both, (q1 - q0) * p1).otherwise(value).alias("quantity_part"))
            .join(assets, "symbol_id").groupBy("date_id", "asset")
            .agg(F.sum("price_part").alias("price_part"), F.sum("quantity_part").alias("quantity_part")))
    return sums.withColumn("value_change", F.col("price_part") + F.col("quantity_part"))


def rebalancing_backtest(spark: SparkSession, tables_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """The first day's portfolio left untouched, beside the same one brought back to its starting weights every month.

    Between two rebalancings a value moves with the weighted price ratios since the last
    one, so the rebalanced value is a product of such ratios and needs no day-by-day loop.
    """
    mart = Mart.build(spark, tables_dir, now)
    first_id, last_id = mart.positions.agg(F.min(F.when(F.col("usd_value") > 0, F.col("date_id"))), F.max("date_id")).first()
    start = mart.positions.filter((F.col("date_id") == first_id) & (F.col("usd_value") > 0)).select(
        "symbol_id", "quantity", F.col("usd_value").alias("weight"))
    days = _valued_days(mart.positions).filter(F.col("date_id") >= first_id)
    # The price known on each valued day: its intervals between price days, cut at the valued days.
    day = F.to_date(F.col("date_id").cast("string"), "yyyyMMdd")
    last = F.to_date(F.lit(str(last_id)), "yyyyMMdd")
    priced = mart.avg_prices.filter("avg_price IS NOT NULL").join(start, "symbol_id", "left_semi").withColumn("day", day)
    until = F.lead("day").over(Window.partitionBy("symbol_id").orderBy("day"))
    spans = priced.withColumn("until", F.least(F.date_sub(until, 1), last)).filter(F.col("day") <= last)
    known = (spans.select("symbol_id", F.col("avg_price").alias("price"), F.explode(F.sequence("day", "until")).alias("day"))
             .select("symbol_id", "price", date_key("day").alias("date_id")))
    rows = known.join(days.select("date_id"), "date_id").join(start, "symbol_id")
    daily = rows.groupBy("date_id").agg(
        F.sum(F.col("quantity") * F.col("price")).alias("hold_value"), F.max("price").alias("highest"))
    month = F.floor(F.col("date_id") / 100)
    fresh = (month != F.lag(month).over(_by_day())) & (F.col("highest") > 0)
    base = F.last(F.when(fresh | (F.col("date_id") == first_id), F.col("date_id")), ignorenulls=True)
    daily = (daily.withColumn("fresh", F.coalesce(fresh, F.lit(False)))
             .withColumn("base_id", F.coalesce(base.over(_by_day().rowsBetween(Window.unboundedPreceding, -1)), F.col("date_id"))))
    then = rows.filter("price > 0").select("symbol_id", F.col("date_id").alias("base_id"), F.col("price").alias("base_price"))
    ratio = (rows.join(daily.select("date_id", "base_id"), "date_id").join(then, ["symbol_id", "base_id"]).groupBy("date_id")
             .agg((F.sum(F.col("weight") * F.col("price") / F.col("base_price")) / F.sum("weight")).alias("ratio")))
    earlier = _by_day().rowsBetween(Window.unboundedPreceding, -1)
    value = daily.join(ratio, "date_id").withColumn("factor", F.when(F.col("fresh"), F.col("ratio")).otherwise(1.0))
    first = F.first("hold_value").over(_by_day())
    return value.select("date_id", "hold_value", (first * F.coalesce(running_product(F.col("factor"), earlier), F.lit(1.0))
                                                  * F.col("ratio")).alias("rebalanced_value"))


def cross_quoted_valuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily value in cash of holdings that trade against the three-letter asset, by way of the benchmark pair.

    Prices stay unrounded, as they may lie far below a cent; nothing is carried forward.
    """
    raw = RawTables.load(spark, tables_dir)
    day = utc_date("timestamp")
    cross = F.endswith("symbol", F.lit(CROSS)) & (F.length("symbol") > len(CROSS))
    stats = raw.stats.filter((cross | (F.col("symbol") == BENCHMARK_SYMBOL)) & in_calendar(day))
    prices = (stats.groupBy("symbol", date_key(day).alias("date_id")).agg(F.avg((F.col("highPrice") + F.col("lowPrice")) / 2).alias("pair_price"))
              .filter("pair_price IS NOT NULL"))
    bench = prices.filter(F.col("symbol") == BENCHMARK_SYMBOL).select("date_id", F.col("pair_price").alias("benchmark_price"))
    pairs = prices.filter(cross).withColumn("asset", F.expr(f"left(symbol, length(symbol) - {len(CROSS)})"))
    held = (raw.balances.filter(((F.col("free") > 0) | (F.col("locked") > 0)) & in_calendar(day))
            .groupBy("asset", date_key(day).alias("date_id")).agg((exact_mean("free") + exact_mean("locked")).alias("quantity"))
            .filter("quantity IS NOT NULL"))
    # One benchmark row a day: bounded by the calendar.
    return pairs.join(held, ["asset", "date_id"]).join(F.broadcast(bench), "date_id").select(
        "date_id", "symbol", "asset", "quantity", "pair_price", "benchmark_price",
        (F.col("quantity") * F.col("pair_price") * F.col("benchmark_price")).alias("cash_value"))


def _whole_rows(df: DataFrame, copies: bool = False) -> DataFrame:
    """Rows without a null, dated inside the calendar.  Copies are dropped, unless they make no difference to the caller (``copies``)."""
    rows = df.dropna().filter(in_calendar(utc_date("timestamp")))
    return rows if copies else rows.dropDuplicates(["id"])


def _balances(raw: RawTables) -> DataFrame:
    """Each snapshot's total; copies are left in, as they repeat the total before them."""
    return _whole_rows(raw.balance_scan, copies=True).select(
        "id", "asset", "timestamp", F.greatest(F.round(F.col("free") + F.col("locked"), 8), F.lit(0.0)).alias("total"))


def _priced(snapshots: DataFrame, polls: DataFrame) -> DataFrame:
    """The snapshots that change an asset's total, with the total ``before`` and the ``price``: the latest up to then, else the asset's first.

    Both feeds are dealt by (asset, day) once and read in one ordered pass.  What is known
    at the end of a day, one row, is carried to the next.  Of prices at one time the
    greatest counts.  Assets without a price are left out.
    """
    # The filter drops nothing.  A join by day would add it to one of the two uses of these rows, and each would then deal them out anew.
    both = snapshots.unionByName(polls, allowMissingColumns=True).withColumn("day", utc_date("timestamp")).filter("day IS NOT NULL")
    # Polls have no id, so they come before a snapshot of the same time.
    in_day = Window.partitionBy("asset", "day").orderBy("timestamp", "id", "price")
    so_far = in_day.rowsBetween(Window.unboundedPreceding, 0)
    rows = both.repartition("asset", "day").select(
        "*", F.last("total", ignorenulls=True).over(in_day.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
        F.last("total", ignorenulls=True).over(so_far).alias("_total"), F.last("price", ignorenulls=True).over(so_far).alias("_price"),
        F.min(F.when(F.col("price").isNotNull(), F.struct("timestamp", (-F.col("price")).alias("negative")))).over(so_far).alias("_first"),
        F.lead("timestamp").over(in_day).isNull().alias("_ends_day"))
    by_day = Window.partitionBy("asset").orderBy("day")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    opening = rows.filter("_ends_day").select(
        "asset", "day", F.coalesce(F.last("_total", ignorenulls=True).over(earlier), F.lit(0.0)).alias("_opening_total"),
        F.coalesce(F.last("_price", ignorenulls=True).over(earlier),
                   -F.min("_first").over(Window.partitionBy("asset"))["negative"]).alias("_opening_price"))
    return (rows.filter("total IS NOT NULL AND (_before IS NULL OR total != _before)").join(opening, ["asset", "day"])
            .select("id", "asset", "timestamp", "day", "total", F.coalesce("_before", "_opening_total").alias("before"),
                    F.coalesce("_price", "_opening_price").alias("price"))
            .filter("total != before AND price IS NOT NULL"))


def _day_maps(rows: pa.Table) -> pa.Table:
    """What a day has done to an asset's cost before each of its moves: cost -> keep_before * cost + add_before."""
    rows = rows.sort_by([("timestamp", "ascending"), ("id", "ascending")])
    keep, add, keeps, adds = 1.0, 0.0, [], []
    for k, a in zip(rows["keep"].to_pylist(), rows["add"].to_pylist()):
        keeps.append(keep)
        adds.append(add)
        keep, add = k * keep, k * add + a
    ends_day = [False] * (len(keeps) - 1) + [True]
    return rows.append_column("keep_before", [keeps]).append_column("add_before", [adds]).append_column("ends_day", [ends_day])


def _opening_costs(days: pd.DataFrame) -> pd.DataFrame:
    """An asset's cost at the start of each day."""
    days, cost, found = days.sort_values("day"), 0.0, []
    for keep, add in days[["keep", "add"]].itertuples(index=False):
        found.append(cost)
        cost = keep * cost + add
    return days[["asset", "day"]].assign(opening=found)


def _sales(moves: DataFrame, opening: DataFrame) -> DataFrame:
    """The cost of what is sold, from the cost that the day opens with and what the day has done to it so far."""
    cost = F.col("keep_before") * F.col("opening") + F.col("add_before")
    return moves.filter("sold > 0").join(opening, ["asset", "day"]).select(
        "id", "asset", "timestamp", "sold", "price", (cost * (1 - F.col("keep"))).alias("cost_sold"))


def realized_gains_average_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The realised gain of every fall of an asset's balance, at average cost.

    Each snapshot turns the asset's cost into ``keep * cost + add``.  Such steps combine, so
    every day is summed up on its own, the days (one row each) give the cost each day
    opens with, and the sales of all days are then worked out side by side.
    """
    raw = RawTables.load(spark, tables_dir)
    polls = _whole_rows(raw.price_scan, copies=True).filter(F.endswith("symbol", F.lit(CASH))).select(
        base_asset("symbol").alias("asset"), "timestamp", "price")
    change = F.col("total") - F.col("before")
    steps = _priced(_balances(raw), polls).select(
        "id", "asset", "timestamp", "day", "price", F.greatest(-change, F.lit(0.0)).alias("sold"),
        F.when(change < 0, F.col("total") / F.col("before")).otherwise(1.0).alias("keep"),
        F.when(change > 0, change * F.col("price")).otherwise(0.0).alias("add"))
    moves = steps.groupBy("asset", "day").applyInArrow(
        _day_maps, "id string, asset string, timestamp timestamp, day date, price double, sold double, keep double, add double, "
                   "keep_before double, add_before double, ends_day boolean").cache()
    keep, add = F.col("keep") * F.col("keep_before"), F.col("keep") * F.col("add_before") + F.col("add")
    days = moves.filter("ends_day").select("asset", "day", keep.alias("keep"), add.alias("add"))
    opening = days.groupBy("asset").applyInPandas(_opening_costs, "asset string, day date, opening double")
    proceeds = F.col("sold") * F.col("price")
    return _sales(moves, opening).select("id", "asset", "timestamp", F.col("sold").alias("quantity_sold"), proceeds.alias("proceeds"), "cost_sold",
                                         (proceeds - F.col("cost_sold")).alias("realized_gain"))


def _by_hour(rows: DataFrame, key: str, value: str, hours: DataFrame, end: Column) -> DataFrame:
    """``value`` of each key's latest row before the end of every hour of ``hours``, however old; of equal times the greatest."""
    state = rows.groupBy(key, F.date_trunc("hour", "timestamp").alias("from")).agg(F.max(F.struct("timestamp", value)).alias("s"))
    until = F.lead("from").over(Window.partitionBy(key).orderBy("from"))
    hour = F.expr("INTERVAL 1 HOUR")
    spans = state.select(key, f"s.{value}", "from", F.least(until - hour, end).alias("until")).filter(F.col("from") <= end)
    held = spans.select(key, value, F.explode(F.sequence("from", "until", hour)).alias("hour_start"))
    return held.join(hours, "hour_start", "left_semi")


def hourly_net_worth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The account's worth in the main cash asset at the end of every hour with a price poll.

    An asset is worth its price in cash, else its price in the cross asset or in the other
    cash asset, converted.  Assets without any such price are counted, not valued.
    """
    raw = RawTables.load(spark, tables_dir)
    prices = _whole_rows(raw.price_scan).select("symbol", "timestamp", "price").cache()
    hours = prices.select(F.date_trunc("hour", "timestamp").alias("hour_start")).distinct()
    end = F.lit(hours.agg(F.max("hour_start").cast("string")).first()[0]).cast("timestamp")
    balances = _whole_rows(raw.balance_scan).select("asset", "timestamp", (F.col("free") + F.col("locked")).alias("balance"))
    held = _by_hour(balances, "asset", "balance", hours, end).filter("balance > 0")
    quotes = (CASH, CROSS, OTHER_CASH)
    wanted = balances.filter("balance > 0").select("asset").distinct().select(
        "asset", F.explode(F.array(*map(F.lit, quotes))).alias("quote")).withColumn("symbol", F.concat("asset", "quote"))
    pairs = _by_hour(prices.join(wanted, "symbol", "left_semi"), "symbol", "price", hours, end).join(wanted, "symbol")
    units = pairs.groupBy("asset", "hour_start").agg(*[F.max(F.when(F.col("quote") == q, F.col("price"))).alias(q) for q in quotes])
    two = [CROSS + CASH, CROSS + OTHER_CASH]
    rates = (_by_hour(prices.filter(F.col("symbol").isin(two)), "symbol", "price", hours, end).groupBy("hour_start")
             .agg(*[F.max(F.when(F.col("symbol") == s, F.col("price"))).alias(n) for s, n in zip(two, ("cross", "other"))]))
    # A row for each hour of the calendar at most.
    rows = held.join(units, ["asset", "hour_start"], "left").join(F.broadcast(rates), "hour_start", "left")
    in_other = F.when(F.col("asset") == OTHER_CASH, 1.0).otherwise(F.col(OTHER_CASH))
    unit = F.when(F.col("asset") == CASH, 1.0).otherwise(F.coalesce(
        F.col(CASH), F.col(CROSS) * F.col("cross"), F.try_divide("cross", "other") * in_other))
    worth = rows.withColumn("unit", unit).groupBy("hour_start").agg(
        F.sum(F.col("balance") * F.col("unit")).alias("net_worth"), F.count("unit").alias("priced_assets"),
        F.count_if(F.col("unit").isNull()).alias("unpriced_assets"))
    return hours.join(worth, "hour_start", "left").fillna(0).select("hour_start", "net_worth", "priced_assets", "unpriced_assets")
