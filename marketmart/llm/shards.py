"""Sharding by weighted rendezvous hashing.

Every shard draws a number for a record's key; the lowest draw wins.  A draw
depends on the key and the shard alone, so a further shard can only take
records from the others: nothing moves between the shards that were there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmart.llm.common import running_total

#: Rows that one task numbers at a time.
ROWS_PER_BUCKET = 20_000


def _draw(key: Column, shard: int, weight: float) -> Column:
    """An exponential variate of rate ``weight``: the lowest of several falls to a shard in proportion to its weight."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) * F.lit(2.0**-53)
    return F.struct((-F.log(uniform) / F.lit(float(weight))).alias("draw"), F.lit(shard).alias("shard"))


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard (from 0) of a record key.  A shard of weight 0 gets nothing."""
    draws = [_draw(key, i, w) for i, w in enumerate(weights) if w > 0]
    if not draws:
        raise ValueError("at least one shard needs a weight above 0")
    return F.array_min(F.array(*draws))["shard"]


def assign_shards(records: DataFrame, key: str, weights: Sequence[float], added_weight: float = 1.0) -> DataFrame:
    """Add ``shard``, ``slot`` (the record's number within its shard, without gaps) and ``grown_shard``.

    ``grown_shard`` is the shard once one of ``added_weight`` has been added.
    Rows that repeat a key share its shard and get slots of their own; a null
    key counts as one more key.  An empty table gives an empty result.  The
    input must not have columns of the three names.
    """
    taken = {"shard", "slot", "grown_shard"} & {c.lower() for c in records.columns}
    if taken:
        raise ValueError(f"the input already has {sorted(taken)}")
    buckets = max(16, records.count() // (ROWS_PER_BUCKET * len(weights)))
    placed = (records
              .withColumn("shard", shard_of(F.col(key), weights))
              .withColumn("grown_shard", shard_of(F.col(key), [*weights, added_weight]))
              .withColumn("_bucket", F.pmod(F.xxhash64(F.col(key), F.lit("slot")), F.lit(buckets))))
    return running_total(placed, "shard", "_bucket", [key], F.lit(1), "slot").drop("_bucket")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, its rows in slot order within each file."""
    (sharded.repartition("shard", F.floor(F.col("slot") / F.lit(1_000_000)))
     .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))
