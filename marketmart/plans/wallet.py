"""Portfolio analytics on top of the star schema.

The models are composed in memory from the raw tables.  The ticker
dimension is cached (it is small and every fact joins it); the rest is one
plan per report.  Series windows run over daily aggregates, one row per
ticker (or per wallet) and calendar day, so each window partition is
bounded by the calendar.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketmart.functions.columns import exact_mean, exact_sum, in_calendar, round2, utc_date
from marketmart.operators.joins import bounded_broadcast
from marketmart.plans import models as M
from marketmart.plans.refresh import DEFAULT_NOW, RawTables

BENCHMARK_SYMBOL = "VEXUSDQ"


@dataclass
class Mart:
    tickers: DataFrame
    prices: DataFrame
    holdings: DataFrame

    @classmethod
    def build(cls, spark: SparkSession, tables_dir: str, now: dt.datetime = DEFAULT_NOW) -> "Mart":
        raw = RawTables.load(spark, tables_dir)
        tickers = M.dim_tickers(raw.price_scan, raw.names, now).cache()
        tickers.count()
        return cls(tickers, M.fact_ticker_prices(raw.stats_scan, tickers, now), M.daily_holdings(raw.balance_scan, tickers))

    @property
    def avg_prices(self) -> DataFrame:
        return M.daily_avg_price(self.prices)

    @property
    def positions(self) -> DataFrame:
        return M.positions(self.holdings, self.avg_prices)

    @property
    def wallet(self) -> DataFrame:
        return M.daily_wallet(self.positions)

    def account_value(self, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
        return M.fact_daily_account_value(self.wallet, now)

    def symbols(self) -> DataFrame:
        return bounded_broadcast(self.tickers.select(F.col("id").alias("symbol_id"), "symbol"))


def wallet_composition_daily(spark: SparkSession, tables_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Each day's positions with their share of that day's total value."""
    mart = Mart.build(spark, tables_dir, now)
    pos = mart.positions.join(mart.symbols(), "symbol_id")
    day_total = F.sum("usd_value").over(Window.partitionBy("date_id"))
    return pos.select("date_id", "symbol_id", "symbol", "quantity", "avg_price", "usd_value",
                      F.try_divide(F.col("usd_value"), day_total).alias("share"))


def wallet_change_attribution(spark: SparkSession, tables_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Split each valued day's change in value into per-ticker contributions.

    A ticker held on the day or on the previous valued day contributes its
    value now minus its value then (0.0 where it had no position).
    """
    mart = Mart.build(spark, tables_dir, now)
    pos = mart.positions.select("date_id", "symbol_id", "usd_value")
    dates = mart.wallet.select("date_id").withColumn("prev_date_id", F.lag("date_id").over(Window.orderBy("date_id")))
    now_side = dates.join(pos, "date_id").select("date_id", "symbol_id", F.col("usd_value").alias("value_now"))
    before_side = dates.join(pos.withColumnRenamed("date_id", "prev_date_id"), "prev_date_id").select(
        "date_id", "symbol_id", F.col("usd_value").alias("value_before"))
    both = now_side.join(before_side, ["date_id", "symbol_id"], "full_outer")
    v_now, v_before = F.coalesce("value_now", F.lit(0.0)), F.coalesce("value_before", F.lit(0.0))
    return both.select("date_id", "symbol_id", v_before.alias("value_before"), v_now.alias("value_now"),
                       (v_now - v_before).alias("contribution"))


def wallet_value_carried_prices(spark: SparkSession, tables_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Daily value that prices a holding without a price that day at its ticker's latest earlier price."""
    mart = Mart.build(spark, tables_dir, now)
    prices = mart.avg_prices.filter(F.col("avg_price").isNotNull())
    hold = mart.holdings.select("symbol_id", "date_id", "quantity", F.lit(True).alias("_held"))
    series = hold.join(prices, ["symbol_id", "date_id"], "full_outer")
    w = Window.partitionBy("symbol_id").orderBy("date_id").rowsBetween(Window.unboundedPreceding, 0)
    carried = series.withColumn("_price", F.last("avg_price", ignorenulls=True).over(w))
    priced = carried.filter(F.col("_held") & F.col("_price").isNotNull())
    return priced.groupBy("date_id").agg(
        round2(exact_sum(F.col("_price") * F.col("quantity"))).alias("wallet_value"),
        F.count(F.when(F.col("avg_price").isNotNull(), 1)).alias("priced_now"),
        F.count(F.when(F.col("avg_price").isNull(), 1)).alias("carried"))


def _account_rows(spark: SparkSession, tables_dir: str, now: dt.datetime) -> DataFrame:
    return Mart.build(spark, tables_dir, now).account_value(now).select("date_id", "wallet_value")


def wallet_drawdown(spark: SparkSession, tables_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Running peak of the daily value and the drawdown from it."""
    rows = _account_rows(spark, tables_dir, now)
    peak = F.max("wallet_value").over(Window.orderBy("date_id").rowsBetween(Window.unboundedPreceding, 0))
    out = rows.withColumn("peak", peak)
    dd = F.when(F.col("peak") > 0, F.col("wallet_value") / F.col("peak") - 1)
    return out.withColumn("drawdown", dd)


def wallet_monthly_summary(spark: SparkSession, tables_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """First, last, lowest and highest daily value of each month, with the month's change."""
    rows = _account_rows(spark, tables_dir, now).filter(F.col("wallet_value").isNotNull())
    ym = rows.withColumn("year", (F.col("date_id") / 10000).cast("long")).withColumn(
        "month", ((F.col("date_id") / 100).cast("long") % 100).cast("long"))
    g = ym.groupBy("year", "month").agg(
        F.min_by("wallet_value", "date_id").alias("first_value"), F.max_by("wallet_value", "date_id").alias("last_value"),
        F.min("wallet_value").alias("min_value"), F.max("wallet_value").alias("max_value"),
        F.count(F.lit(1)).alias("days"))
    return g.withColumn("change", F.col("last_value") - F.col("first_value"))


def _day_number(date_id_col: str = "date_id"):
    d = F.to_date(F.col(date_id_col).cast("string"), "yyyyMMdd")
    return F.datediff(d, F.lit("1970-01-01").cast("date"))


def asset_daily_returns(spark: SparkSession, tables_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Day-over-day simple return of each ticker's average mid price between consecutive priced days."""
    return daily_returns(Mart.build(spark, tables_dir, now).avg_prices)


def daily_returns(avg_prices: DataFrame) -> DataFrame:
    """Each priced day's change from the ticker's priced day before it, with the days between them."""
    p = avg_prices.filter(F.col("avg_price").isNotNull())
    w = Window.partitionBy("symbol_id").orderBy("date_id")
    out = (p.withColumn("prev_date_id", F.lag("date_id").over(w)).withColumn("_prev", F.lag("avg_price").over(w))
           .withColumn("_day", _day_number()))
    gap = (_day_number() - _day_number("prev_date_id")).cast("int")
    return out.select("symbol_id", "date_id", "avg_price", "prev_date_id", gap.alias("gap_days"),
                      (F.try_divide(F.col("avg_price"), F.col("_prev")) - 1).alias("simple_return"))


def log_returns(mart: Mart) -> DataFrame:
    """ln(p_d / p_{d-1}) where a ticker has a positive average price on a day and on the calendar day before."""
    p = mart.avg_prices.filter(F.col("avg_price") > 0).withColumn("day", _day_number())
    prev = p.select("symbol_id", (F.col("day") + 1).alias("day"), F.col("avg_price").alias("_prev"))
    return p.join(prev, ["symbol_id", "day"]).select(
        "symbol_id", "date_id", "day", F.log(F.col("avg_price") / F.col("_prev")).alias("r"))


def rolling_volatility_30d(spark: SparkSession, tables_dir: str, days: int = 30,
                           now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Sample standard deviation of each ticker's log returns over the trailing ``days`` calendar days."""
    r = log_returns(Mart.build(spark, tables_dir, now))
    w = Window.partitionBy("symbol_id").orderBy("day").rangeBetween(-(days - 1), 0)
    out = r.withColumn("n", F.count("r").over(w)).withColumn("_sd", F.stddev_samp("r").over(w))
    return out.select("symbol_id", "date_id", "n", F.when(F.col("n") >= 2, F.col("_sd")).alias("vol_30d"))


def market_beta(spark: SparkSession, tables_dir: str, benchmark: str = BENCHMARK_SYMBOL, min_days: int = 20,
                now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Beta and correlation of each ticker's daily log returns against the benchmark pair's.

    The benchmark series has one row per calendar day, a size bounded by the
    calendar, so it is broadcast to the join with every other ticker.
    """
    mart = Mart.build(spark, tables_dir, now)
    r = log_returns(mart)
    bench_ids = mart.tickers.filter(F.col("symbol") == benchmark).select(F.col("id").alias("symbol_id"))
    bench = r.join(bench_ids, "symbol_id", "left_semi").select("date_id", F.col("r").alias("b")).dropDuplicates(["date_id"])
    others = r.join(bench_ids, "symbol_id", "left_anti")
    paired = others.join(F.broadcast(bench), "date_id")
    g = paired.groupBy("symbol_id").agg(
        F.count(F.lit(1)).alias("days"), F.covar_samp("r", "b").alias("_cov"), F.var_samp("b").alias("_vb"),
        F.var_samp("r").alias("_vr"))
    both = (F.col("_vb") != 0) & (F.col("_vr") != 0)
    return g.filter(F.col("days") >= min_days).select(
        "symbol_id", "days",
        F.when(both, F.col("_cov") / F.col("_vb")).alias("beta"),
        F.when(both, F.col("_cov") / F.sqrt(F.col("_vr") * F.col("_vb"))).alias("correlation"))


def unpriced_holdings(spark: SparkSession, tables_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Holdings the daily valuation leaves out because their ticker has no price that day."""
    mart = Mart.build(spark, tables_dir, now)
    priced = mart.prices.filter(F.col("price").isNotNull()).select("symbol_id", "date_id")
    left = mart.holdings.join(priced, ["symbol_id", "date_id"], "left_anti")
    return left.join(mart.symbols(), "symbol_id").select("symbol_id", "symbol", "date_id", "quantity")


def untracked_assets(spark: SparkSession, tables_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Assets held with a positive balance whose code is no ticker's base asset."""
    raw = RawTables.load(spark, tables_dir)
    shorts = M.dim_tickers(raw.price_scan, raw.names, now).select(F.col("symbol_short").alias("asset")).distinct()
    held = (M.positive_holdings(raw.balances).filter(F.col("asset").isNotNull())
            .withColumn("date", utc_date("timestamp")).filter(in_calendar("date")))
    shorts = shorts.cache()
    shorts.count()
    left = held.join(bounded_broadcast(shorts), "asset", "left_anti")
    return left.groupBy("asset").agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                                     F.countDistinct("date").alias("days_held"))


def holdings_carry_forward(spark: SparkSession, tables_dir: str, end: dt.date = dt.date(2024, 3, 31)) -> DataFrame:
    """Daily balance of every asset from its first snapshot to ``end``, carrying the last known value
    over days without a snapshot."""
    raw = RawTables.load(spark, tables_dir)
    rows = (raw.balances.filter(F.col("asset").isNotNull()).withColumn("date", utc_date("timestamp"))
            .filter(in_calendar("date") & (F.col("date") <= F.lit(end.isoformat()).cast("date"))))
    observed = rows.groupBy("asset", "date").agg((exact_mean("free") + exact_mean("locked")).alias("q"))
    first = observed.groupBy("asset").agg(F.min("date").alias("first"))
    spine = first.select("asset", F.explode(F.sequence("first", F.lit(end.isoformat()).cast("date"))).alias("date"))
    joined = spine.join(observed.withColumn("_obs", F.struct("q")), ["asset", "date"], "left")
    w = Window.partitionBy("asset").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    filled = joined.withColumn("_last", F.last("_obs", ignorenulls=True).over(w))
    return filled.select("asset", "date", F.col("_last.q").alias("quantity"), F.col("_obs").isNull().alias("carried"))


def balance_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of an asset's total balance (free + locked) between consecutive snapshots.

    Rows are ordered per asset by (timestamp, id).  To keep a heavily held
    asset from landing in one task, the previous row is found within
    (asset, UTC day), and the first row of a day takes the last total of the
    asset's previous day from a per-day summary (one row per asset and day).
    """
    rows = (RawTables.load(spark, tables_dir).balances
            .filter(F.col("asset").isNotNull() & F.col("free").isNotNull() & F.col("locked").isNotNull()
                    & (F.col("timestamp") >= F.lit("2014-01-01 00:00:00").cast("timestamp")))
            .withColumn("total", F.col("free") + F.col("locked")).withColumn("day", utc_date("timestamp")))
    last = rows.groupBy("asset", "day").agg(F.max(F.struct("timestamp", "id", "total")).alias("_last"))
    carry = last.select("asset", "day", F.lag("_last.total").over(Window.partitionBy("asset").orderBy("day"))
                        .alias("_day_prev"))
    w = Window.partitionBy("asset", "day").orderBy("timestamp", "id")
    prev = F.coalesce(F.lag("total").over(w), F.col("_day_prev"))
    first = F.row_number().over(w) == 1
    out = rows.join(carry, ["asset", "day"]).withColumn(
        "prev_total", F.when(first, F.col("_day_prev")).otherwise(prev))
    return (out.filter(F.col("prev_total").isNotNull() & (F.col("total") != F.col("prev_total")))
            .select("id", "asset", "timestamp", "prev_total", "total",
                    (F.col("total") - F.col("prev_total")).alias("delta")))
