"""Blocks of query and candidate vectors for searches that hold many queries against all rows."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Candidates and queries that one task holds.
BLOCK_ROWS = 8192
QUERY_ROWS = 4096

FOUND = "query_id long, vec_id long, score {kind}"


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows that have an id and only finite components.

    Of rows that share an id, the least vector counts.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
            .groupBy("vec_id").agg(F.min("embedding").alias("vector")))


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Double precision rows; shorter vectors end in zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller id.  ``ids`` must be ascending."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        at = np.flatnonzero(scores >= least)
    else:
        at = np.arange(len(scores))
    return at[np.argsort(-scores[at], kind="stable")][:k]


def highest_products(ids: np.ndarray, rows: np.ndarray, query: np.ndarray, k: int, largest: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions and inner products of the k rows with the highest ones, ties to the smaller id (``ids`` ascending).

    A matrix product may give equal rows different last bits.  It only chooses the rows
    that can be among the best; these are then summed row by row, all in the same order.  No
    component of the rows is beyond ``largest`` in size.
    """
    rough = rows @ query
    at = np.arange(len(rows))
    if len(rows) > k:
        margin = 1e-14 * len(query) * np.abs(query).sum() * largest
        at = np.flatnonzero(rough >= np.partition(rough, len(rough) - k)[len(rough) - k] - margin)
    exact = (rows[at] * query).sum(axis=1)
    top = best(ids[at], exact, k)
    return at[top], exact[top]


def search_blocks(candidates: DataFrame, queries: DataFrame, parts: int,
                  compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], kind: str, k: int) -> DataFrame:
    """Hold each block of queries against each block of candidates it names, and merge the blocks' best k.

    Both tables have a column ``block``; queries also have ``part``, from 0 to ``parts - 1``.
    """
    every_part = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))
    both = (queries.withColumn("is_query", F.lit(True))
            .unionByName(candidates.withColumn("part", every_part).withColumn("is_query", F.lit(False)), allowMissingColumns=True))

    def held(group: pd.DataFrame) -> pd.DataFrame:
        is_query = group["is_query"].to_numpy()
        return compare(group[is_query], group[~is_query].sort_values("vec_id"))

    found = both.groupBy("block", "part").applyInPandas(held, FOUND.format(kind=kind))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
