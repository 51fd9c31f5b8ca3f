"""Market analytics over the price and 24-hour statistics feeds.

One symbol may hold a large share of all rows (the benchmark pair is in every
poll), so no job here sends all rows of a symbol through one window: rows are
first reduced per (symbol, day) or joined on (symbol, hour), and only those
summaries, bounded by the calendar, are ordered per symbol.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketmart.functions.columns import CALENDAR_START, date_lit, in_calendar, ts_lit, utc_date
from marketmart.sources.raw import raw_rows, scan_columns, scan_table


def _prices(spark: SparkSession, tables_dir: str, need_price: bool = True) -> DataFrame:
    df = raw_rows(spark, tables_dir, "ticker_prices").filter(F.col("symbol").isNotNull())
    return df.filter(F.col("price").isNotNull()) if need_price else df


def _stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_rows(spark, tables_dir, "ticker_price_change").filter(F.col("symbol").isNotNull())


def _stats_by_symbol_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct statistics rows with a symbol and their UTC day.

    Copies are dropped by id, which spreads a busy symbol evenly; sums by
    (symbol, day) are then merged from partial ones.
    """
    rows = (scan_table(spark, tables_dir, "ticker_price_change").filter(F.col("symbol").isNotNull())
            .withColumn("date", utc_date("timestamp")))
    return rows.dropDuplicates(["symbol", "date", "id"])


def latest_price_per_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest known price of every symbol: the row with the greatest timestamp, then the greatest price."""
    rows = scan_columns(spark, tables_dir, "ticker_prices", ["symbol", "price", "timestamp"])
    latest = (rows.filter(F.col("symbol").isNotNull() & F.col("price").isNotNull())
              .groupBy("symbol").agg(F.max(F.struct("timestamp", "price")).alias("m")))
    return latest.select("symbol", F.col("m.price").alias("price"), F.col("m.timestamp").alias("timestamp"))


def hourly_bars(rows: DataFrame) -> DataFrame:
    """Open-high-low-close bars per (symbol, UTC hour) from distinct price rows.

    Open is the earliest row's price (smallest on ties), close the latest
    row's (greatest on ties).  Every aggregate merges partial results, so a
    hot symbol is reduced on the map side before the shuffle.
    """
    if "hour_start" not in rows.columns:
        rows = rows.withColumn("hour_start", F.date_trunc("hour", "timestamp"))
    return (rows.groupBy("symbol", "hour_start")
            .agg(F.min(F.struct("timestamp", "price")).alias("o"), F.max(F.struct("timestamp", "price")).alias("c"),
                 F.max("price").alias("high"), F.min("price").alias("low"), F.count(F.lit(1)).alias("ticks"))
            .select("symbol", "hour_start", F.col("o.price").alias("open"), "high", "low",
                    F.col("c.price").alias("close"), "ticks"))


def hourly_price_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly OHLC bars per symbol; copies of one insert count once.

    Copies are dropped by id, which spreads a busy symbol evenly, and the bars
    are merged from partial ones.
    """
    rows = (scan_table(spark, tables_dir, "ticker_prices")
            .filter(F.col("symbol").isNotNull() & F.col("price").isNotNull())
            .withColumn("hour_start", F.date_trunc("hour", "timestamp")))
    rows = rows.dropDuplicates(["symbol", "hour_start", "id"])
    return hourly_bars(rows)


def price_feed_gaps(spark: SparkSession, tables_dir: str, max_gap_hours: float = 24.0) -> DataFrame:
    """Stretches longer than ``max_gap_hours`` between consecutive sightings of a symbol.

    Time is cut into stretches no longer than the gap asked for (a day at
    most), so a gap always runs from the last sighting in one to the first in a
    later one.  The rows are first reduced to one (first, last) pair per symbol
    and stretch; only those are ordered per symbol.
    """
    stretch = max(1, min(86_400_000_000, int(max_gap_hours * 3_600_000_000)))
    rows = (scan_columns(spark, tables_dir, "ticker_prices", ["symbol", "timestamp"])
            .filter(F.col("symbol").isNotNull() & (F.col("timestamp") >= ts_lit(CALENDAR_START))))
    days = rows.groupBy("symbol", F.expr(f"unix_micros(timestamp) div {stretch}").alias("day")).agg(
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    w = Window.partitionBy("symbol").orderBy("day")
    gaps = days.withColumn("gap_start", F.lag("last_ts").over(w)).select(
        "symbol", "gap_start", F.col("first_ts").alias("gap_end"))
    micros = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return (gaps.filter(micros > int(max_gap_hours * 3600 * 1_000_000))
            .withColumn("gap_seconds", F.floor(micros / 1_000_000).cast("long")))


def stale_symbols(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2024, 3, 31),
                  days: int = 7) -> DataFrame:
    """Symbols whose last poll is before ``as_of - days`` at 00:00 UTC, with whole days of silence."""
    rows = scan_columns(spark, tables_dir, "ticker_prices", ["symbol", "timestamp"])
    last = rows.filter(F.col("symbol").isNotNull()).groupBy("symbol").agg(F.max("timestamp").alias("last_seen"))
    limit = as_of - dt.timedelta(days=days)
    return (last.filter(F.col("last_seen") < ts_lit(limit))
            .withColumn("days_silent", F.datediff(date_lit(as_of), utc_date("last_seen")).cast("int")))


def _latest_per_symbol_day(stats: DataFrame, measure: str) -> DataFrame:
    """Per symbol and UTC date, the latest statistics row's ``measure`` (greatest on ties).

    A maximum is unchanged by copies of a row, so none need dropping first.
    """
    return (stats.filter(F.col(measure).isNotNull())
            .groupBy("symbol", utc_date("timestamp").alias("date"))
            .agg(F.max(F.struct("timestamp", measure)).alias("m"))
            .select("symbol", "date", F.col(f"m.{measure}").alias(measure)))


def top_movers_daily(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Each day's ``k`` largest 24-hour percent changes, rank 1 the largest, ties by symbol."""
    stats = scan_table(spark, tables_dir, "ticker_price_change").filter(F.col("symbol").isNotNull())
    daily = _latest_per_symbol_day(stats, "priceChangePercent")
    w = Window.partitionBy("date").orderBy(F.col("priceChangePercent").desc(), F.col("symbol"))
    return (daily.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("date", F.col("rank").cast("int"), "symbol",
                    F.col("priceChangePercent").alias("price_change_percent")))


def top_volume_daily(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each day's ``k`` most traded symbols by quote volume, with their share of the day's volume."""
    stats = scan_table(spark, tables_dir, "ticker_price_change").filter(F.col("symbol").isNotNull())
    daily = _latest_per_symbol_day(stats, "quoteVolume")
    w = Window.partitionBy("date").orderBy(F.col("quoteVolume").desc(), F.col("symbol"))
    total = F.sum("quoteVolume").over(Window.partitionBy("date"))
    return (daily.withColumn("rank", F.row_number().over(w)).withColumn("share", F.try_divide("quoteVolume", total))
            .filter(F.col("rank") <= k)
            .select("date", F.col("rank").cast("int"), "symbol", F.col("quoteVolume").alias("quote_volume"),
                    "share"))


def bid_ask_spread_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and largest relative bid-ask spread per symbol and day; crossed books are kept."""
    s = _stats_by_symbol_day(spark, tables_dir).filter((F.col("bidPrice") > 0) & (F.col("askPrice") > 0))
    spread = (F.col("askPrice") - F.col("bidPrice")) / ((F.col("askPrice") + F.col("bidPrice")) / 2)
    return (s.withColumn("spread", spread).groupBy("symbol", "date")
            .agg(F.avg("spread").alias("mean_spread"), F.max("spread").alias("max_spread"),
                 F.count(F.lit(1)).alias("samples")))


def price_vs_stats_deviation(spark: SparkSession, tables_dir: str, within_minutes: int = 60) -> DataFrame:
    """Each statistics row's last price against the latest price poll of its symbol within the prior hour.

    An as-of join in one ordered pass: both feeds are dealt by (symbol, hour), so a
    hot symbol spreads over all its hours, and each row takes the latest poll so far.
    The last poll of an hour also opens the next one.  No row meets more than one
    poll, however many an hour holds, and copies, being neighbours, are dropped there.
    """
    if within_minutes > 60:
        raise ValueError("the lookback must fit in one hour bucket")
    hour = F.floor(F.unix_seconds("timestamp") / 3600).alias("hour")
    polls = (scan_columns(spark, tables_dir, "ticker_prices", ["symbol", "price", "timestamp"])
             .filter("symbol IS NOT NULL AND price IS NOT NULL")
             .select("symbol", hour, "timestamp", F.lit(None).cast("string").alias("stats_id"), F.col("price").alias("value")))
    # Dealt out first: reducing a whole input split would sort all its polls in one task.
    last = (polls.repartition("symbol", "hour").groupBy("symbol", "hour").agg(F.max(F.struct("timestamp", "value")).alias("m"))
            .select("symbol", F.col("hour") + 1, "m.timestamp", F.lit(None).cast("string"), "m.value"))
    stats = (scan_columns(spark, tables_dir, "ticker_price_change", ["id", "symbol", "lastPrice", "timestamp"])
             .filter("symbol IS NOT NULL AND lastPrice IS NOT NULL")
             .select("symbol", hour, "timestamp", F.col("id").alias("stats_id"), F.col("lastPrice").alias("value")))
    in_order = Window.partitionBy("symbol", "hour").orderBy("timestamp", F.asc_nulls_first("stats_id"), "value")
    poll = F.when(F.col("stats_id").isNull(), F.struct(F.col("timestamp").alias("at"), F.col("value").alias("price")))
    found = (polls.union(last).union(stats)
             .withColumn("m", F.last(poll, ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
             .withColumn("copy", F.lag("stats_id").over(in_order).eqNullSafe(F.col("stats_id")))
             .filter("stats_id IS NOT NULL AND NOT copy")
             .withColumn("m", F.when(F.col("m.at") >= F.col("timestamp") - F.expr(f"INTERVAL {within_minutes} MINUTES"), F.col("m"))))
    return found.select("stats_id", "symbol", "timestamp", F.col("value").alias("last_price"), F.col("m.price").alias("poll_price"),
                        F.col("m.at").alias("poll_timestamp"),
                        F.try_divide(F.col("value") - F.col("m.price"), F.col("m.price")).alias("rel_diff"))


#: Trade ids in a slice, and so the most rows of a symbol that one task orders.
IDS_PER_SLICE = 1 << 20


def covered_ranges(ranges: DataFrame, ids_per_slice: int = IDS_PER_SLICE) -> DataFrame:
    """Disjoint runs of the ids that ``ranges`` (symbol, lo, hi) cover: symbol, lo, hi and n, the ranges inside.

    Ranges that start at the same id are one row from the start.  They are
    merged within slices of ids first, so a busy symbol spreads over its slices.
    One row per slice then tells how far earlier slices reach and where the run
    that is open there began.
    """
    starts = ranges.groupBy("symbol", "lo").agg(F.max("hi").alias("hi"), F.count(F.lit(1)).alias("n"))
    in_order = Window.partitionBy("symbol", "slice").orderBy("lo")
    reach = F.max("hi").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    runs = (starts.withColumn("slice", F.expr(f"lo div {ids_per_slice}")).withColumn("reach", reach)
            .withColumn("first", F.when(F.col("reach").isNull() | (F.col("lo") > F.col("reach") + 1), F.col("lo")))
            .withColumn("first", F.max("first").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("symbol", "slice", "first").agg(F.max("hi").alias("hi"), F.sum("n").alias("n")))
    earlier = Window.partitionBy("symbol").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (runs.groupBy("symbol", "slice").agg(F.max("first").alias("last_first"), F.max("hi").alias("hi"))
              .withColumn("reach", F.max("hi").over(earlier))
              .withColumn("begun", F.when(F.col("reach").isNull() | (F.col("last_first") > F.col("reach") + 1), F.col("last_first")))
              .select("symbol", "slice", "reach", F.max("begun").over(earlier).alias("open")))
    return (runs.join(slices, ["symbol", "slice"])
            .withColumn("lo", F.when(F.col("first") <= F.col("reach") + 1, F.col("open")).otherwise(F.col("first")))
            .groupBy("symbol", "lo").agg(F.max("hi").alias("hi"), F.sum("n").alias("n")))


def trade_id_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disjoint runs of covered trade ids per symbol, with the number of windows inside each."""
    windows = (_stats_by_symbol_day(spark, tables_dir)
               .filter((F.col("firstId") >= 0) & (F.col("lastId") >= F.col("firstId")))
               .select("symbol", F.col("firstId").alias("lo"), F.col("lastId").alias("hi")))
    return covered_ranges(windows).select("symbol", F.col("lo").alias("first_id"), F.col("hi").alias("last_id"),
                                          (F.col("hi") - F.col("lo") + 1).alias("trades"), F.col("n").alias("windows"))


def daily_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close per symbol and UTC day: price of the day's latest poll (greatest on ties), calendar days only."""
    p = _prices(spark, tables_dir).withColumn("date", utc_date("timestamp")).filter(in_calendar("date"))
    return (p.groupBy("symbol", "date").agg(F.max(F.struct("timestamp", "price")).alias("m"))
            .select("symbol", "date", F.col("m.price").alias("close")))


def _ema_group(alpha: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        close = pdf["close"].to_numpy(dtype="float64")
        ema = np.empty_like(close)
        prev = None
        for i, c in enumerate(close):
            prev = c if prev is None else alpha * c + (1.0 - alpha) * prev
            ema[i] = prev
        return pdf.assign(ema=ema)
    return run


def ema_daily_close(spark: SparkSession, tables_dir: str, span: int = 20) -> DataFrame:
    """Exponential moving average of each symbol's daily close, alpha = 2 / (span + 1).

    The recursion is sequential per symbol, which no built-in window
    expresses, so it runs in pandas per symbol.  A symbol's input is one row
    per calendar day it traded, at most the calendar's 13,150 rows.
    """
    alpha = 2.0 / (span + 1)
    closes = daily_close(spark, tables_dir)
    return closes.groupBy("symbol").applyInPandas(
        _ema_group(alpha), "symbol string, date date, close double, ema double")


def approx_distinct_symbols_daily(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct symbols per UTC day (HyperLogLog++), mergeable across partitions."""
    rows = scan_columns(spark, tables_dir, "ticker_prices", ["symbol", "timestamp"])
    return (rows.filter(F.col("symbol").isNotNull()).groupBy(utc_date("timestamp").alias("date"))
            .agg(F.approx_count_distinct("symbol", rsd).cast("double").alias("approx_symbols")))


def approx_price_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 20000) -> DataFrame:
    """Exact count and approximate median and 95th percentile of each symbol's prices.

    ``percentile_approx`` keeps a mergeable quantile sketch per symbol, so the
    work is partial-aggregated and a hot symbol does not need all its rows in one place.
    """
    q = F.percentile_approx("price", [0.5, 0.95], accuracy)
    return (_prices(spark, tables_dir).groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("symbol", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")))
