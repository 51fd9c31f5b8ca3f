"""Approximate nearest vectors by a tree of k-means clusters.

The tree is fitted on a bounded sample; every row then descends to a leaf.  A
query walks the tree best-bin-first: a priority queue holds the nodes seen, the
one whose centre is nearest goes first, and leaves are visited in that order.
How many to visit is calibrated: the exact neighbours of some queries are found
among all rows, and the visits are widened until enough of them are reached.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmart.llm.common import stage
from marketmart.llm.vector_blocks import BLOCK_ROWS, QUERY_ROWS, best, highest_products, matrix, search_blocks, usable

#: Rows that the tree is fitted on at most, its fan-out, and the sample's rows in a leaf.
SAMPLE_ROWS = 20_000
BRANCHES = 8
LEAF_SAMPLE = 100
#: Queries that the number of visits is calibrated on, and the share of their neighbours to reach.
CALIBRATION_QUERIES = 100
TARGET_RECALL = 0.95


class ClusterTree:
    """Nodes with a centre each; leaves are numbered from 0."""

    def __init__(self, sample: np.ndarray, seed: int = 7):
        self.centres, self.children, self.leaf_of = [sample.mean(axis=0)], [[]], {}
        chance, open_nodes = np.random.default_rng(seed), [(0, sample)]
        while open_nodes:
            node, rows = open_nodes.pop()
            centres, nearest = self._split(rows, chance) if len(rows) > LEAF_SAMPLE else (rows[:0], None)
            if len(centres) < 2:
                self.leaf_of[node] = len(self.leaf_of)
                continue
            for i, centre in enumerate(centres):
                self.children[node].append(len(self.centres))
                open_nodes.append((len(self.centres), rows[nearest == i]))
                self.centres.append(centre)
                self.children.append([])
        self.centres = np.array(self.centres)

    @staticmethod
    def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
        return np.argmax(rows @ centres.T - (centres**2).sum(axis=1) / 2, axis=1)

    def _split(self, rows: np.ndarray, chance: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
        distinct = np.unique(rows, axis=0)
        centres = distinct[chance.permutation(len(distinct))[:BRANCHES]]
        for _ in range(10):
            nearest = self._nearest(rows, centres)
            used = np.unique(nearest)
            centres = np.array([rows[nearest == i].mean(axis=0) for i in used])
        nearest = self._nearest(rows, centres)
        used, nearest = np.unique(nearest, return_inverse=True)
        return centres[used], nearest

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """The leaf that each row descends to."""
        out, open_nodes = np.empty(len(rows), np.int64), [(0, np.arange(len(rows)))]
        while open_nodes:
            node, at = open_nodes.pop()
            if node in self.leaf_of:
                out[at] = self.leaf_of[node]
                continue
            nearest = self._nearest(rows[at], self.centres[self.children[node]])
            open_nodes += [(child, at[nearest == i]) for i, child in enumerate(self.children[node])]
        return out

    def visits(self, query: np.ndarray, most: int) -> list[int]:
        """The first ``most`` leaves on a best-bin-first walk."""
        score, queue, found = self.centres @ query, [(0.0, 0)], []
        while queue and len(found) < most:
            _, node = heapq.heappop(queue)
            if node in self.leaf_of:
                found.append(self.leaf_of[node])
            for child in self.children[node]:
                heapq.heappush(queue, (-score[child], child))
        return found


def _calibrated_visits(tree: ClusterTree, rows: DataFrame, queries: pd.DataFrame, width: int, k: int) -> int:
    """How many leaves to visit so that the calibration queries reach TARGET_RECALL of their exact neighbours."""
    asked, own = matrix(queries["vector"], width), queries["vec_id"].to_numpy()

    def exact(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.sort_values("vec_id")
            ids, leaf = batch["vec_id"].to_numpy(), batch["leaf"].to_numpy()
            scores = asked @ matrix(batch["vector"], width).T
            scores[own[:, None] == ids[None, :]] = -np.inf
            for number, row in enumerate(scores):
                at = best(ids, row, k)
                at = at[np.isfinite(row[at])]
                yield pd.DataFrame({"query_id": number, "vec_id": ids[at], "leaf": leaf[at], "score": row[at]})

    near = rows.mapInPandas(exact, "query_id int, vec_id long, leaf long, score double")
    best_k = near.groupBy("query_id").agg(F.slice(F.sort_array(F.collect_list(F.struct("score", "leaf")), False), 1, k).alias("near")).collect()
    needed = []
    for row in best_k:
        turn = {leaf: i + 1 for i, leaf in enumerate(tree.visits(asked[row["query_id"]], len(tree.leaf_of)))}
        needed += [turn[n["leaf"]] for n in row["near"]]
    return int(np.quantile(needed, TARGET_RECALL, method="higher")) if needed else 1


def nearest_vectors(vectors: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """The ``k`` nearest rows found for each query: query_id, rank (from 1), vec_id, score.

    Nearest means the largest inner product, in double precision.  Queries are
    the rows whose ``vec_id`` is divisible by ``every``, candidates all others'
    rows.  Ties go to the smaller vec_id; a query with fewer than ``k``
    candidates gets them all.  Vectors that are null or zero or hold a null or
    non-finite component take no part, nor do rows without id; of rows that
    share an id, the least vector counts.  Shorter vectors count as if they
    ended in zeros.  Other columns play no part.  An empty table gives an empty
    result.
    """
    rows = stage(usable(vectors).filter(F.exists("vector", lambda x: x != 0)), "vectors")
    count, width = rows.agg(F.count("vec_id"), F.max(F.size("vector"))).first()
    width = width or 0
    by_hash = F.pmod(F.xxhash64("vec_id", F.lit("sample")), F.lit(1_000_000)) / F.lit(1_000_000.0)
    sample = rows.filter(by_hash < SAMPLE_ROWS / max(count, 1)).limit(2 * SAMPLE_ROWS).select("vector").toPandas()
    tree = ClusterTree(matrix(sample["vector"], width) if len(sample) else np.zeros((1, width)))

    def descend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(leaf=tree.leaves(matrix(batch["vector"], width)))

    placed = stage(rows.mapInPandas(descend, f"vec_id long, vector {dict(rows.dtypes)['vector']}, leaf long"), "leaves")
    queries = placed.filter(F.col("vec_id") % every == 0)
    visits = _calibrated_visits(tree, placed, queries.orderBy(F.xxhash64("vec_id")).limit(CALIBRATION_QUERIES).toPandas(), width, k)
    sizes = np.zeros(len(tree.leaf_of), np.int64)
    for row in placed.groupBy("leaf").count().collect():  # a row for each leaf of the bounded tree
        sizes[row["leaf"]] = row["count"]
    # Small leaves share a block; a large one is spread over several.
    first, spread = (np.cumsum(sizes) - sizes) // BLOCK_ROWS, -(-sizes // BLOCK_ROWS)
    visits = max(visits, int(np.searchsorted(np.cumsum(np.sort(sizes)), k + 1)) + 1)  # enough for k candidates
    layout = F.array(*[F.struct(F.lit(int(f)).alias("first"), F.lit(max(1, int(s))).alias("spread")) for f, s in zip(first, spread)])
    block = F.get(layout, F.col("leaf").cast("int"))
    candidates = placed.withColumn("block", block["first"] + F.pmod(F.xxhash64("vec_id"), block["spread"]))
    parts = -(-count // every // QUERY_ROWS) or 1

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for own, vector, row in zip(batch["vec_id"], batch["vector"], matrix(batch["vector"], width)):
                by_block: dict[int, list[int]] = {}
                for leaf in tree.visits(row, visits):
                    for b in range(first[leaf], first[leaf] + max(1, spread[leaf])):
                        by_block.setdefault(int(b), []).append(leaf)
                found += [(own, vector, b, leaves) for b, leaves in by_block.items()]
            yield pd.DataFrame(found, columns=["vec_id", "vector", "block", "visited"])

    asked = (queries.select("vec_id", "vector")
             .mapInPandas(walk, f"vec_id long, vector {dict(rows.dtypes)['vector']}, block long, visited array<long>")
             .withColumn("part", F.pmod(F.xxhash64("vec_id", F.lit("part")), F.lit(parts))))

    def compare(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        ids, leaf = held["vec_id"].to_numpy(), held["leaf"].to_numpy()
        order = np.argsort(leaf, kind="stable")
        leaves, at = np.unique(leaf[order], return_index=True)
        members = dict(zip(leaves.tolist(), np.split(order, at[1:])))
        candidates, found = matrix(held["vector"], width), []
        largest = np.abs(candidates).max(initial=0)
        for own, query, visited in zip(asked["vec_id"], matrix(asked["vector"], width), asked["visited"]):
            near = [members[i] for i in visited if i in members]
            if not near:
                continue
            rows = np.sort(np.concatenate(near))
            rows = rows[ids[rows] != own]
            top, scores = highest_products(ids[rows], candidates[rows], query, k, largest)
            found.append(pd.DataFrame({"query_id": own, "vec_id": ids[rows][top], "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return search_blocks(candidates, asked, parts, compare, "double", k)
