"""Exact search for the highest integer inner products, by MaxScore.

A term is a component's number, a posting the component's value in each row.
Each block of rows knows the most that a term can add to a query's score.  The
terms that together cannot lift a row to the k-th best score so far are
non-essential: only the others' postings are traversed in full, and the
non-essential ones are probed, largest bound first, for the rows that can still
get there.  The best rows of all blocks are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmart.llm.vector_blocks import BLOCK_ROWS, QUERY_ROWS, best, matrix, search_blocks, usable

#: Rows between two updates of a query's threshold, and terms probed at a time.
STEP_ROWS = 4096
STEP_TERMS = 16


def _max_score(query: np.ndarray, own: int, ids: np.ndarray, postings: np.ndarray, top: np.ndarray, low: np.ndarray, k: int):
    """The best k rows (ascending ids) of one block for one query."""
    bound = np.maximum(query * top, query * low)
    terms = np.argsort(bound, kind="stable")
    reach = np.concatenate([[0], np.cumsum(bound[terms])])
    kept_ids, kept = np.empty(0, ids.dtype), np.empty(0, postings.dtype)
    for begin in range(0, len(ids), STEP_ROWS):
        threshold = kept.min() if len(kept) == k else None
        step = slice(begin, begin + STEP_ROWS)
        # The longest run of small bounds that stays below the threshold is non-essential.
        split = 0 if threshold is None else int(np.argmax(np.append(reach >= threshold, True)))
        split = min(max(split - 1, 0), len(terms))
        score = query[terms[split:]] @ postings[terms[split:], step] if split else query @ postings[:, step]
        others = ids[step] != own
        rows, score = np.flatnonzero(others) + begin, score[others]
        while split and len(rows):
            able = score + reach[split] >= threshold
            rows, score = rows[able], score[able]
            probed = terms[max(0, split - STEP_TERMS):split]
            score = score + query[probed] @ postings[np.ix_(probed, rows)]
            split = max(0, split - STEP_TERMS)
        kept_ids, kept = np.concatenate([kept_ids, ids[rows]]), np.concatenate([kept, score])
        at = best(kept_ids, kept, k)
        at.sort()
        kept_ids, kept = kept_ids[at], kept[at]
    return kept_ids, kept


def top_scores(vectors: DataFrame, scale: int = 64, every: int = 20, k: int = 20) -> DataFrame:
    """The ``k`` rows with the highest score for each query: query_id, rank (from 1), vec_id, score.

    A score is the inner product of the vectors' components, each turned into
    floor(scale * x).  Queries are the rows whose ``vec_id`` is divisible by
    ``every``, candidates all others' rows.  Ties go to the smaller vec_id.
    Vectors that are null or hold a null or non-finite component take no part,
    nor do rows without id; of rows that share an id, the least vector counts.
    Shorter vectors count as if they ended in zeros.  Other columns play no
    part.  An empty table gives an empty result.
    """
    rows = usable(vectors).select("vec_id", F.transform("vector", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
    count = vectors.count()
    blocks, parts = -(-count // BLOCK_ROWS) or 1, -(-count // every // QUERY_ROWS) or 1
    candidates = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    queries = (rows.filter(F.col("vec_id") % every == 0).withColumn("part", F.pmod(F.xxhash64("vec_id", F.lit("part")), F.lit(parts)))
               .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))))

    def compare(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        width = max([0, *map(len, asked["vector"]), *map(len, held["vector"])])
        questions, postings = matrix(asked["vector"], width), np.ascontiguousarray(matrix(held["vector"], width).T)
        most = np.abs(questions).max(initial=0) * np.abs(postings).max(initial=0) * max(width, 1)
        if most < 2**24:  # floats hold every sum exactly
            questions, postings = questions.astype(np.float32), postings.astype(np.float32)
        elif most >= 2**53:  # even doubles would round
            whole = lambda rows: np.array([[*v, *[0] * (width - len(v))] for v in rows], np.int64).reshape(len(rows), width)
            questions, postings = whole(asked["vector"]), np.ascontiguousarray(whole(held["vector"]).T)
        ids = held["vec_id"].to_numpy()
        if not len(ids) or not len(asked):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        top, low = postings.max(axis=1), postings.min(axis=1)
        found = [(own, *_max_score(query, own, ids, postings, top, low, k)) for own, query in zip(asked["vec_id"], questions)]
        return pd.DataFrame({"query_id": np.repeat([f[0] for f in found], [len(f[1]) for f in found]),
                             "vec_id": np.concatenate([f[1] for f in found]),
                             "score": np.concatenate([f[2] for f in found]).astype("int64")})

    return search_blocks(candidates, queries, parts, compare, "long", k)
