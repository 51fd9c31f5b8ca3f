"""Document quality by a conditional random field over lines.

Every line is labelled good or bad.  The features of a line and of its
neighbours say how likely either label is, and a weight for each pair of labels
ties neighbouring lines together.  The forward-backward algorithm gives each
line's probability of being good; their mean, weighted by length, is calibrated
to the document's quality.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents of either kind that the model is fitted on at most, on average.
TRAINING_ROWS = 1500
STEPS = 150
RATE = 0.1

_UPPER = bytes(range(65, 91))
_LETTERS = _UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
_DIGITS = b"0123456789"
_STOPS = b".,;:?'\"-()"
_SPACE = b" \t\r\x0b\x0c"
#: Values that describe a line; each is used for the line, the one before and the one after.
WIDTH = 9


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A row of values from 0 to 1 for each line, and the lines' lengths in bytes.  An empty text is one empty line."""
    lines, seen, words_seen, rows, sizes = (text or "").encode(errors="replace").split(b"\n"), set(), set(), [], []
    for line in lines:
        n, words = len(line), line.split()
        size, distinct = max(1, n), set(words)
        share = lambda kind: (n - len(line.translate(None, kind))) / size
        letters, digits, stops, space = share(_LETTERS), share(_DIGITS), share(_STOPS), share(_SPACE)
        rows.append((share(_UPPER), letters, digits, stops, max(0.0, 1 - letters - digits - stops - space),
                     len(distinct) / max(1, len(words)), len(distinct & words_seen) / max(1, len(distinct)),
                     float(line in seen and n > 0), min(1.0, n / 400)))
        seen.add(line)
        words_seen |= distinct
        sizes.append(n)
    return np.array(rows), np.array(sizes, float)


def _with_neighbours(rows: np.ndarray) -> np.ndarray:
    edge = np.zeros((1, WIDTH))
    return np.hstack([rows, np.vstack([edge, rows[:-1]]), np.vstack([rows[1:], edge]), np.ones((len(rows), 1))])


class LineField:
    """The random field: weights for the good label of a line, and for each pair of neighbouring labels."""

    def __init__(self, texts: list[str], good: np.ndarray):
        self.weights, self.pairs, self.scale, self.base = np.zeros(3 * WIDTH + 1), np.zeros((2, 2)), 1.0, 0.0
        if good.all() or not good.any():
            self.base = float(np.log((good.sum() + 0.5) / ((~good).sum() + 0.5)))
            return
        read = [line_features(t) for t in texts]
        order = np.argsort([-len(r) for r, _ in read], kind="stable")
        rows = [_with_neighbours(read[i][0]) for i in order]
        labels, lengths = good[order].astype(int), np.array([len(r) for r in rows])
        flat, start = np.vstack(rows), np.cumsum(lengths) - lengths
        wanted, moment, spread = np.repeat(labels, lengths), 0.0, 0.0
        pairs_seen = np.zeros((2, 2))
        np.add.at(pairs_seen, (labels, labels), lengths - 1)
        for step in range(1, STEPS + 1):  # gradient ascent with adaptive steps
            marginal, pairs = self._marginals(flat, start, lengths)
            slope = np.concatenate([(wanted - marginal) @ flat, (pairs_seen - pairs).ravel()]) / len(flat)
            slope -= 1e-4 * np.concatenate([self.weights, self.pairs.ravel()])
            moment, spread = 0.9 * moment + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
            change = RATE * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
            self.weights += change[:-4]
            self.pairs += change[-4:].reshape(2, 2)
        marginal, _ = self._marginals(flat, start, lengths)
        mean = np.array([self._mean(marginal[s:s + n], read[i][1]) for i, s, n in zip(order, start, lengths)])
        self._calibrate(mean, labels)

    @staticmethod
    def _mean(marginal: np.ndarray, sizes: np.ndarray) -> float:
        weight = sizes + 1.0
        return float(marginal @ weight / weight.sum())

    def _marginals(self, flat: np.ndarray, start: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each line's probability of being good, and the expected pairs of labels.  Longer documents come first."""
        odds = np.clip(flat @ self.weights, -30, 30)
        emit = np.stack([np.ones(len(flat)), np.exp(odds)], axis=1)
        emit /= emit.sum(axis=1, keepdims=True)
        move = np.exp(np.clip(self.pairs, -10, 10))
        ahead, back = np.empty_like(emit), np.ones_like(emit)
        ahead[start] = emit[start]
        active = [int(np.searchsorted(-lengths, -t, "left")) for t in range(int(lengths[0]))]  # documents longer than t lines
        for t in range(1, len(active)):
            at = start[:active[t]] + t
            ahead[at] = (ahead[at - 1] @ move) * emit[at]
            ahead[at] /= ahead[at].sum(axis=1, keepdims=True)
        pairs = np.zeros((2, 2))
        for t in range(len(active) - 1, 0, -1):
            at = start[:active[t]] + t
            later = back[at] * emit[at]
            joint = ahead[at - 1][:, :, None] * move * later[:, None, :]
            pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            back[at - 1] = later @ move.T
            back[at - 1] /= back[at - 1].sum(axis=1, keepdims=True)
        both = ahead * back
        return both[:, 1] / both.sum(axis=1), pairs

    def _calibrate(self, x: np.ndarray, y: np.ndarray) -> None:
        x, theta = np.stack([x - 0.5, np.ones(len(x))], axis=1), np.zeros(2)
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
            theta -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), x.T @ (p - y) + 0.1 * theta)
        self.scale, self.base = map(float, theta)

    def scores(self, texts: list[str]) -> np.ndarray:
        """The quality of each text, from 0 to 1."""
        read = [line_features(t) for t in texts]
        lengths = np.array([len(r) for r, _ in read])
        order = np.argsort(-lengths, kind="stable")
        flat = np.vstack([_with_neighbours(read[i][0]) for i in order])
        start = np.cumsum(lengths[order]) - lengths[order]
        marginal, _ = self._marginals(flat, start, lengths[order])
        mean = np.empty(len(texts))
        mean[order] = [self._mean(marginal[s:s + lengths[i]], read[i][1]) for i, s in zip(order, start)]
        return 1 / (1 + np.exp(-np.clip(self.scale * (mean - 0.5) + self.base, -30, 30)))


def train(docs: DataFrame, labels: DataFrame) -> LineField:
    """Fit on ``labels`` (doc_id, quality 0 or 1) of about TRAINING_ROWS documents of either kind; a document's label is its lines'."""
    labels = labels.filter("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    counts = {r["quality"]: r["count"] for r in labels.groupBy("quality").count().collect()}
    chance = F.pmod(F.xxhash64("doc_id", F.lit("train")), F.lit(1_000_000)) / F.lit(1_000_000.0)
    chosen = labels.filter(chance < F.when(F.col("quality") == 1, TRAINING_ROWS / max(1, counts.get(1, 0))).otherwise(TRAINING_ROWS / max(1, counts.get(0, 0))))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality").toPandas()
    return LineField([t or "" for t in rows["text"]], rows["quality"].to_numpy() == 1)


def score(text: Column, field: LineField) -> Column:
    """The quality of a text from 0 to 1.  A null text counts as empty, and an empty one as one empty line."""
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            texts = texts.tolist()
            parts = [field.scores(texts[i:i + 500]) for i in range(0, len(texts), 500)]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype="float64")

    return F.pandas_udf(scored, "double")(text)
