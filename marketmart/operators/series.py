"""Day-over-day change series.

A change compares each row with the previous ROW of its series in date order,
which need not be the previous calendar day.  Series are per ticker (at most
one row per calendar day, so a partition holds at most the calendar's 13,150
rows) or the single wallet series (one row per day, likewise bounded).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketmart.functions.columns import round2

SEED_FLAG = "_seed"


def with_changes(df: DataFrame, partition_cols: list[str], order_col: str, value_col: str,
                 change_col: str, pct_col: str, seed: DataFrame | None = None) -> DataFrame:
    """Add ``change_col = r2(v - prev)`` and ``pct_col = r2((v - prev) / prev * 100)``.

    ``prev`` is the previous row's value.  Both are 0.0 when there is no
    previous row or either value is NULL; the percentage is also 0.0 when
    ``prev`` is 0.  ``seed`` holds earlier rows (same columns) that only start
    the series: they set ``prev`` of the first row and are not returned.
    """
    src = df.withColumn(SEED_FLAG, F.lit(False))
    if seed is not None:
        src = src.unionByName(seed.select(*df.columns).withColumn(SEED_FLAG, F.lit(True)))
    w = Window.partitionBy(*partition_cols).orderBy(order_col) if partition_cols else Window.orderBy(order_col)
    v = F.col(value_col)
    prev = F.col("_prev")
    out = (
        src.withColumn("_prev", F.lag(value_col).over(w))
        .withColumn(change_col, F.coalesce(round2(v - prev), F.lit(0.0)))
        .withColumn(pct_col, F.coalesce(round2(F.try_divide(v - prev, prev) * 100.0), F.lit(0.0)))
    )
    return out.filter(~F.col(SEED_FLAG)).drop("_prev", SEED_FLAG)
