"""Fixed schemas of the raw tables, the name seed, landed responses and the models."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Decimal fields of a 24-hour statistics element, in the order the exchange sends them.
STATS_DECIMAL_FIELDS = [
    "priceChange", "priceChangePercent", "weightedAvgPrice", "prevClosePrice",
    "lastPrice", "lastQty", "bidPrice", "bidQty", "askPrice", "askQty",
    "openPrice", "highPrice", "lowPrice", "volume", "quoteVolume",
]
# Integer fields of a 24-hour statistics element.
STATS_INTEGER_FIELDS = ["openTime", "closeTime", "firstId", "lastId", "count"]


def _struct(fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


TICKER_PRICES = _struct([
    ("id", StringType()), ("symbol", StringType()), ("price", DoubleType()), ("timestamp", TimestampType()),
])

TICKER_PRICE_CHANGE = _struct(
    [("id", StringType()), ("symbol", StringType())]
    + [(f, DoubleType()) for f in STATS_DECIMAL_FIELDS]
    + [(f, LongType()) for f in STATS_INTEGER_FIELDS]
    + [("timestamp", TimestampType())]
)

ACCOUNT_SNAPSHOT = _struct([
    ("id", StringType()), ("asset", StringType()), ("free", DoubleType()),
    ("locked", DoubleType()), ("timestamp", TimestampType()),
])

NAME_MAPPING = _struct([("full_name", StringType()), ("abbreviation", StringType())])

LANDED_RESPONSES = _struct([
    ("response_id", StringType()), ("schedule", StringType()), ("endpoint", StringType()),
    ("status", IntegerType()), ("fetched_at", TimestampType()), ("body", StringType()),
])

RAW_SCHEMAS = {
    "ticker_prices": TICKER_PRICES,
    "ticker_price_change": TICKER_PRICE_CHANGE,
    "account_snapshot": ACCOUNT_SNAPSHOT,
    "landed_responses": LANDED_RESPONSES,
    "name_mapping": NAME_MAPPING,
}

DIM_DATE = _struct([
    ("id", LongType()), ("full_date", DateType()), ("year", LongType()), ("year_week", LongType()),
    ("year_day", LongType()), ("fiscal_year", LongType()), ("fiscal_qtr", StringType()),
    ("month", LongType()), ("month_name", StringType()), ("week_day", StringType()),
    ("day_name", StringType()), ("day_is_weekday", LongType()),
])

DIM_TICKERS = _struct([
    ("id", StringType()), ("symbol", StringType()), ("symbol_short", StringType()),
    ("full_name", StringType()), ("start_timestamp", TimestampType()), ("updated_timestamp", TimestampType()),
])

FACT_TICKER_PRICES = _struct(
    [("id", StringType()), ("symbol_id", StringType()), ("date_id", LongType()), ("price", DoubleType())]
    + [(n, DoubleType()) for n in [
        "price_change", "price_change_percent", "weighted_avg_price", "prev_close_price", "last_price",
        "last_qty", "bid_price", "bid_qty", "ask_price", "ask_qty", "open_price", "high_price",
        "low_price", "volume"]]
    + [("first_id", LongType()), ("last_id", LongType()), ("count", LongType()),
       ("open_time", TimestampType()), ("close_time", TimestampType()), ("updated_timestamp", TimestampType())]
)

FACT_DAILY_TICKERS_QUANTITY = _struct([
    ("id", StringType()), ("symbol_id", StringType()), ("date_id", LongType()), ("quantity", DoubleType()),
    ("quantity_change", DoubleType()), ("percentage_change", DoubleType()), ("updated_timestamp", TimestampType()),
])

FACT_DAILY_ACCOUNT_VALUE = _struct([
    ("id", StringType()), ("date_id", LongType()), ("wallet_value", DoubleType()),
    ("price_change", DoubleType()), ("percentage_change", DoubleType()), ("updated_timestamp", TimestampType()),
])

MODEL_SCHEMAS = {
    "dim_date": DIM_DATE,
    "dim_tickers": DIM_TICKERS,
    "fact_ticker_prices": FACT_TICKER_PRICES,
    "fact_daily_tickers_quantity": FACT_DAILY_TICKERS_QUANTITY,
    "fact_daily_account_value": FACT_DAILY_ACCOUNT_VALUE,
}
