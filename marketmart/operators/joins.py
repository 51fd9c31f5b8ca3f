"""Joins of facts to dimensions.

Dimensions are small but derived from the data, so their size is checked
before they are broadcast.  Above the limit the join is left to the planner,
which shuffles both sides on the key; with adaptive execution enabled, skewed
key partitions are split at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmart.functions.columns import base_asset, null_default

# Largest dimension, in bytes, that is shipped whole to every executor.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024
# Row limit used instead when the optimizer's estimate is not reachable (a remote session).
BROADCAST_MAX_ROWS = 500_000


def plan_size(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` in bytes.

    For a stored table it is the size of its files (after column pruning);
    for a materialised cache, the cached size; for an unmaterialised
    aggregate it is the size of the input, which over-states the result, so
    the check errs on the side of not broadcasting.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def bounded_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when its estimated size is at most ``max_bytes``.

    Pass a stored, cached-and-materialised or seed DataFrame so that the
    estimate is its real size.  Above the limit the join is left to the
    planner: a shuffle join, with skewed partitions split at run time by
    adaptive execution.
    """
    try:
        small = plan_size(df) <= max_bytes
    except AttributeError:
        small = df.limit(BROADCAST_MAX_ROWS + 1).count() <= BROADCAST_MAX_ROWS
    return F.broadcast(df) if small else df


def join_names(symbols: DataFrame, names: DataFrame) -> DataFrame:
    """Attach display names to symbols by base asset; missing or NULL names become 'N/A'.

    ``symbols`` has one row per symbol.  Every seed row whose abbreviation equals
    the base asset exactly supplies a name, so a code with two names yields two
    rows per symbol.  The seed is a hand-kept list, checked and broadcast.
    """
    short = symbols.withColumn("symbol_short", base_asset("symbol"))
    seed = bounded_broadcast(names.select(F.col("abbreviation"), F.col("full_name")))
    joined = short.join(seed, short["symbol_short"] == seed["abbreviation"], "left")
    return joined.withColumn("full_name", null_default("full_name", "N/A")).drop("abbreviation")


def join_ticker_by_symbol(df: DataFrame, tickers: DataFrame) -> DataFrame:
    """Inner join on the trading pair; adds ``symbol_id``.  Rows of unknown pairs drop."""
    t = bounded_broadcast(tickers.select(F.col("id").alias("symbol_id"), F.col("symbol").alias("_t_symbol")))
    return df.join(t, df["symbol"] == t["_t_symbol"], "inner").drop("_t_symbol")


def join_ticker_by_asset(df: DataFrame, tickers: DataFrame) -> DataFrame:
    """Inner join of balances to every ticker whose base asset equals the asset.

    An asset traded in two pairs (or a base with two names) appears under each
    ticker; assets with no pair, such as cash, drop.
    """
    t = bounded_broadcast(tickers.select(F.col("id").alias("symbol_id"), F.col("symbol_short").alias("_t_short")))
    return df.join(t, df["asset"] == t["_t_short"], "inner").drop("_t_short")
