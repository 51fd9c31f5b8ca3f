"""The star schema: two dimensions and three facts.

Each model is a function from DataFrames to a DataFrame.  Time is always an
argument (``now``), so a rebuild with the same inputs gives the same rows.
Raw inputs may hold copies of a row (same id); each fact drops them where it is cheapest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.functions.columns import (
    CALENDAR_END,
    CALENDAR_START,
    date_key,
    date_labels,
    date_lit,
    date_parts,
    exact_mean,
    exact_sum,
    in_calendar,
    mid_price,
    millis_to_timestamp,
    position_value,
    round2,
    sunday_week,
    surrogate_key,
    ts_lit,
    utc_date,
    weekday_flag,
)
from marketmart.operators.joins import join_names, join_ticker_by_asset, join_ticker_by_symbol
from marketmart.operators.series import with_changes

# Raw 24-hour statistics fields and the fact columns they are rounded into, in fact order.
STATS_MEASURES = [
    ("priceChange", "price_change"),
    ("priceChangePercent", "price_change_percent"),
    ("weightedAvgPrice", "weighted_avg_price"),
    ("prevClosePrice", "prev_close_price"),
    ("lastPrice", "last_price"),
    ("lastQty", "last_qty"),
    ("bidPrice", "bid_price"),
    ("bidQty", "bid_qty"),
    ("askPrice", "ask_price"),
    ("askQty", "ask_qty"),
    ("openPrice", "open_price"),
    ("highPrice", "high_price"),
    ("lowPrice", "low_price"),
    ("volume", "volume"),
]


def dated(df: DataFrame, ts_col: str = "timestamp") -> DataFrame:
    """Add ``date_id`` from the UTC date of ``ts_col``; rows outside the calendar drop.

    This is the calendar join written as an expression: the calendar is a
    contiguous run of days, so an inner join on it keeps exactly the rows whose
    date lies between its first and last day.  No join or shuffle is needed.
    """
    d = utc_date(ts_col)
    return df.filter(in_calendar(d)).withColumn("date_id", date_key(d))


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included, in column ``full_date``."""
    return spark.range(1).select(F.explode(F.sequence(date_lit(start), date_lit(end))).alias("full_date"))


def join_date(df: DataFrame, dates: DataFrame, ts_col: str = "timestamp") -> DataFrame:
    """Inner join to a calendar table (``id``, ``full_date``) on the UTC date of ``ts_col``; adds ``date_id``.

    For an arbitrary, possibly gappy calendar.  The calendar has one row per
    day, a size bounded by its date range, and is broadcast.  The models use
    ``dated``, the same join written as a range filter for the contiguous
    standard calendar.
    """
    cal = F.broadcast(dates.select(F.col("id").alias("date_id"), F.col("full_date").alias("_day")))
    return df.join(cal, utc_date(ts_col) == F.col("_day"), "inner").drop("_day")


def stamp_updated(df: DataFrame, now: dt.datetime) -> DataFrame:
    """Add the run time as ``updated_timestamp``."""
    return df.withColumn("updated_timestamp", ts_lit(now))


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """The calendar: one row per day from ``start`` to ``end``, both included."""
    days = date_spine(spark, start, end)
    d = F.col("full_date")
    parts, labels = date_parts(d), date_labels(d)
    return days.select(
        date_key(d).alias("id"),
        d,
        parts["year"].alias("year"),
        sunday_week(d).alias("year_week"),
        parts["year_day"].alias("year_day"),
        parts["fiscal_year"].alias("fiscal_year"),
        parts["fiscal_qtr"].alias("fiscal_qtr"),
        parts["month"].alias("month"),
        labels["month_name"].alias("month_name"),
        labels["week_day"].alias("week_day"),
        labels["day_name"].alias("day_name"),
        weekday_flag(d).alias("day_is_weekday"),
    )


def first_seen(prices: DataFrame) -> DataFrame:
    """Earliest timestamp of every symbol; aggregated before any join, so the dimension
    work is proportional to the number of symbols, not of price rows."""
    return (prices.filter(F.col("symbol").isNotNull())
            .groupBy("symbol").agg(F.min("timestamp").alias("start_timestamp")))


def dim_tickers_from_first_seen(symbols: DataFrame, names: DataFrame, now: dt.datetime) -> DataFrame:
    """The ticker dimension from one ``(symbol, start_timestamp)`` row per symbol."""
    named = join_names(symbols, names).dropDuplicates(["symbol", "full_name"])
    return named.select(
        surrogate_key(("symbol", "string"), ("full_name", "string"), ("start_timestamp", "timestamp")).alias("id"),
        "symbol",
        "symbol_short",
        "full_name",
        "start_timestamp",
        ts_lit(now).alias("updated_timestamp"),
    )


def dim_tickers(prices: DataFrame, names: DataFrame, now: dt.datetime) -> DataFrame:
    """Each traded symbol with its base asset, display name and first sighting."""
    return dim_tickers_from_first_seen(first_seen(prices), names, now)


def stats_measures() -> list:
    """Fact columns computed from a raw statistics row: mid price, 14 measures in cents, three
    counters copied, window bounds as timestamps."""
    return [
        mid_price("highPrice", "lowPrice").alias("price"),
        *[round2(raw).alias(name) for raw, name in STATS_MEASURES],
        F.col("firstId").alias("first_id"),
        F.col("lastId").alias("last_id"),
        F.col("count"),
        millis_to_timestamp("openTime").alias("open_time"),
        millis_to_timestamp("closeTime").alias("close_time"),
    ]


def normalize_stats(stats: DataFrame) -> DataFrame:
    """Raw statistics in fact form; ``quoteVolume`` and the raw id are not carried."""
    return stats.select(*stats_measures())


def fact_ticker_prices(stats: DataFrame, tickers: DataFrame, now: dt.datetime) -> DataFrame:
    """Each 24-hour statistics row keyed to its ticker and date, with mid price and rounded measures.

    ``stats`` may hold copies of a row (same id).  The ticker join (broadcast)
    and the calendar filter run first, map-side; copies are dropped after
    them, so the one shuffle carries only rows that reach the fact.
    """
    joined = dated(join_ticker_by_symbol(stats, tickers))
    out = stamp_updated(joined.select(F.col("id").alias("_stats_id"), "symbol_id", "date_id", *stats_measures()), now)
    out = out.dropDuplicates(["_stats_id", "symbol_id"]).drop("_stats_id")
    key = surrogate_key(("symbol_id", "string"), ("date_id", "long"), ("price", "double"),
                        ("open_time", "timestamp"))
    return out.select(key.alias("id"), *out.columns)


def positive_holdings(balances: DataFrame) -> DataFrame:
    """Balances with something held: free > 0 or locked > 0 (NULL is not > 0)."""
    return balances.filter((F.col("free") > 0) | (F.col("locked") > 0))


def daily_holdings(balances: DataFrame, tickers: DataFrame) -> DataFrame:
    """Quantity held per (ticker, day): mean(free) + mean(locked), exact means.

    ``balances`` may hold copies of a row (same id).  They are dropped by id,
    which spreads a heavily held asset evenly, and the means are merged from
    partial sums.
    """
    rows = dated(join_ticker_by_asset(positive_holdings(balances), tickers))
    rows = rows.dropDuplicates(["symbol_id", "date_id", "id"])
    return rows.groupBy("symbol_id", "date_id").agg(
        (exact_mean("free") + exact_mean("locked")).alias("quantity"))


def fact_daily_tickers_quantity(holdings: DataFrame, now: dt.datetime, seed: DataFrame | None = None) -> DataFrame:
    """Daily holdings with the change from the previous held day of the same ticker.

    ``seed`` (``symbol_id, date_id, quantity``) holds stored rows that precede
    ``holdings``; they continue each series and are not returned.
    """
    changed = with_changes(holdings.select("symbol_id", "date_id", "quantity"), ["symbol_id"], "date_id",
                           "quantity", "quantity_change", "percentage_change", seed)
    key = surrogate_key(("symbol_id", "string"), ("date_id", "long"), ("quantity", "double"))
    return changed.select(key.alias("id"), "symbol_id", "date_id", "quantity", "quantity_change",
                          "percentage_change", ts_lit(now).alias("updated_timestamp"))


def daily_avg_price(price_facts: DataFrame) -> DataFrame:
    """avg_price = r2(mean of non-NULL mid prices) per (ticker, day)."""
    return price_facts.groupBy("symbol_id", "date_id").agg(round2(exact_mean("price")).alias("avg_price"))


def positions(holdings: DataFrame, avg_prices: DataFrame) -> DataFrame:
    """Holdings paired with that day's average price; a holding without a price drops.

    Both inputs are aggregates hash-partitioned on (symbol_id, date_id), so
    the join reuses their partitioning.
    """
    p = holdings.join(avg_prices, ["symbol_id", "date_id"], "inner")
    return p.withColumn("usd_value", position_value("avg_price", "quantity"))


def daily_wallet(positions_df: DataFrame) -> DataFrame:
    """wallet_value = r2(sum of position values) per day; NULL values are ignored."""
    return positions_df.groupBy("date_id").agg(round2(exact_sum("usd_value")).alias("wallet_value"))


def fact_daily_account_value(wallet: DataFrame, now: dt.datetime, seed: DataFrame | None = None) -> DataFrame:
    """Daily portfolio value with its change from the previous valued day.

    The change is one series over all days, computed in a single task; the
    input has one row per calendar day, so it is bounded by the calendar.
    """
    changed = with_changes(wallet.select("date_id", "wallet_value"), [], "date_id", "wallet_value",
                           "price_change", "percentage_change", seed)
    key = surrogate_key(("date_id", "long"), ("wallet_value", "double"))
    return changed.select(key.alias("id"), "date_id", "wallet_value", "price_change", "percentage_change",
                          ts_lit(now).alias("updated_timestamp"))
