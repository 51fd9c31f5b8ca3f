"""Scoring documents for toxicity on text restored from disguises.

A disguised word is read as the output of a noisy channel: letters are written
as look-alike digits and signs, repeated, or set apart.  Its characters form a
lattice of the letters they may stand for, the places where a word may end, and
the signs, blanks and repeats that may be left out.  The path with the least cost
under a character language model of the corpus is taken as the words meant.
Restored words are
then weighed by how much more often toxic documents hold them or their stems.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmart.llm.wordhash import text_slices

#: Labelled documents of either kind that the weights are learned from at most, on average.
TRAINING_ROWS = 2000
#: Words whose weights a task remembers before it starts anew.
REMEMBERED = 400_000
STEMS = (4, 5, 6)
#: A stem counts if it is in this share of toxic training documents at least, and this many times likelier there.
LEAST_SHARE, LEAST_RATIO = 0.008, 12.0
#: It must also explain this share of them that other stems do not.
LEAST_GAIN = 0.004

#: What each sign may stand for besides itself.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
SUBSTITUTED, DROPPED, SPLIT, REPEATED, KEPT = 1.0, 1.5, 1.5, 2.0, 6.0
#: Characters that the language model looks back on, and the cost of looking back on one fewer.
CONTEXT, FALLBACK = 4, 1.5
#: Readings of a word's beginning that cost so much more than the best are given up.
BEAM = 15.0
#: Longer tokens are restored at once: the search for likely ones takes time that grows with the square of the length.
SEARCHED = 200

_EDGES = re.compile(r"^[\W_]+|[\W_]+$")
_DOUBLED = re.compile(r"(.)\1")
_SPACED = re.compile(r"(?<!\S)[\"'(]*\S(?:\s+\S){2,}[.,;:?!\"')]*(?!\S)")
#: Neighbouring tokens of up to four characters: they may be the pieces of one word.
_PIECES = re.compile(r"(?<!\S)\S{1,4}(?:\s+\S{1,4})+(?!\S)")
_LETTER = re.compile(r"[^\W\d_]")
_QUOTES = ".,;:?\"'()"


def _runs(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The characters of a text, each with up to CONTEXT before it in its word, and how often each such run stands there."""
    codes = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
    symbols = np.flatnonzero(np.bincount(codes))
    symbols = np.array([0, 32, *(s for s in symbols.tolist() if chr(s).isalnum())], np.uint32)
    if len(symbols) ** (CONTEXT + 1) >= 2**63:
        raise OverflowError
    number = np.ones(int(codes.max()) + 1, np.int64)  # all that is no letter or digit ends a word
    number[symbols[2:]] = np.arange(2, len(symbols))
    line = number[codes]
    line = line[np.concatenate([[True], (line[1:] > 1) | (line[:-1] > 1)])]
    keys, inside = line[1:].copy(), np.ones(len(line) - 1, bool)
    for back in range(1, CONTEXT + 1):
        before = np.concatenate([np.zeros(back - 1, np.int64), line[:-back]])[:len(keys)]
        keys += np.where(inside, before, 0) * len(symbols) ** back
        inside &= before > 1
    keys, times = np.unique(keys, return_counts=True)
    places = len(symbols) ** np.arange(CONTEXT, -1, -1)
    return symbols[keys[:, None] // places % len(symbols)], times


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count(text: str) -> Iterator[pa.RecordBatch]:
        try:
            runs, times = _runs(text)
        except OverflowError:  # too many different characters for one number to hold a run of them
            half = text.find(" ", len(text) // 2) if " " in text[len(text) // 2:] else len(text) // 2
            yield from count(text[:half])
            yield from count(text[half:])
            return
        runs = [run.lstrip("\0") for run in np.ascontiguousarray(runs).view(f"<U{CONTEXT + 1}")[:, 0].tolist()]
        yield pa.RecordBatch.from_arrays([pa.array(runs, pa.string()), pa.array(times, pa.int64())], names=["run", "times"])

    for batch in batches:
        for begin, end in text_slices(batch["text"]):
            yield from count(" ".join(t or "" for t in batch["text"][begin:end].to_pylist()).lower())


class Letters:
    """What each character costs after those before it in a word; a blank begins and ends a word."""

    def __init__(self, times: dict[str, int]):
        self.times = times
        self.total = 1 + sum(n for run, n in times.items() if len(run) == 1)

    def cost(self, before: str, char: str) -> float:
        price = 0.0
        while before:
            if times := self.times.get(before + char):
                return price + math.log(self.times[before] / times)
            before, price = before[1:], price + FALLBACK
        return price + math.log(self.total / self.times.get(char, 1))


def count_letters(docs: DataFrame) -> Letters:
    """The language model of all texts' words, from the runs of characters that occur more than once."""
    longest = docs.select("text").mapInArrow(_count_runs, "run string, times long").groupBy("run").agg(F.sum("times").alias("times"))
    ends = F.explode(F.transform(F.sequence(F.lit(1), F.length("run")), lambda n: F.substring("run", F.length("run") - n + 1, n)))
    runs = longest.select(ends.alias("run"), "times").groupBy("run").agg(F.sum("times").alias("times")).filter("times > 1")
    found = runs.toArrow()
    return Letters(dict(zip(found["run"].to_pylist(), found["times"].to_pylist())))


@cache
def _ways(char: str) -> list[tuple[str, float]]:
    """What a character may stand for, with costs: letters, the end of a word (a blank), or nothing."""
    if char.isspace():
        return [("", 0.0), (" ", 0.0)]
    ways = [(char, 0.0 if char.isalpha() else KEPT)] + [(letter, SUBSTITUTED) for letter in LOOKALIKES.get(char, "")]
    return ways if char.isalnum() else [*ways, ("", DROPPED), (" ", SPLIT)]


def restore(text: str, letters: Letters) -> str:
    """The likeliest words behind a disguised one, or behind letters set apart (lower case): Viterbi over the lattice."""
    # A state is the last characters of the word so far; each keeps the cheapest way there.
    best: dict[str, tuple[float, tuple | None]] = {" ": (0.0, None)}
    for char in text:
        after: dict[str, tuple[float, tuple | None]] = {}
        for state, (cost, path) in best.items():
            for letter, price in _ways(char):
                steps = [(state, cost + price, path)]
                if letter and not letter == state == " ":
                    steps = [(" " if letter == " " else (state + letter)[-CONTEXT:], cost + price + letters.cost(state, letter), (path, letter))]
                    if letter == state[-1]:
                        steps.append((state, cost + price + REPEATED, path))
                for new, total, way in steps:
                    if new not in after or total < after[new][0]:
                        after[new] = (total, way)
        limit = min(cost for cost, _ in after.values()) + BEAM
        best = {state: way for state, way in after.items() if way[0] <= limit}
    path = min((cost + (letters.cost(state, " ") if state != " " else 0.0), state) for state, (cost, _) in best.items())[1]
    path, found = best[path][1], []
    while path:
        path, letter = path
        found.append(letter)
    return "".join(reversed(found))


def _meant(token: str, letters: Letters) -> list[str]:
    """The words that a lower-case token or a run of letters set apart stands for, without signs at their edges."""
    token = token.strip(_QUOTES)
    if _LETTER.search(token) and (not token.isalpha() or _DOUBLED.search(token)):
        token = restore(token, letters)
    return [word for part in token.split() if (word := _EDGES.sub("", part))]


def _tokens(text: str) -> set[str]:
    """Distinct lower-case tokens, and the runs of letters set apart by blanks."""
    text = text.lower()
    return {*text.split(), *(" ".join(m[0].split()) for m in _SPACED.finditer(text))}


def _readable_as(stem: str) -> str:
    """A pattern found in every token that may be restored to a word with this stem."""
    kinds = ["[" + re.escape(c + "".join(k for k, v in LOOKALIKES.items() if c in v)) + "]" for c in stem]
    return "".join(rf"{kind}(?:{kind}|[\W_])*" for kind in kinds[:-1]) + kinds[-1]


def _stems(word: str) -> list[str]:
    return [f"={word}", *(word[:n] for n in STEMS if len(word) >= n)]


class Evidence:
    """Weights of words and stems, and a logistic scale for their sum."""

    def __init__(self, letters: Letters, texts: list[str], toxic: np.ndarray):
        self.letters, self.weights, self.known = letters, {}, {}
        self.likely = re.compile(r"(?!)")
        self.scale, self.base = 1.0, -2.0
        if toxic.all() or not toxic.any():
            self.base = float(np.log((toxic.sum() + 0.5) / ((~toxic).sum() + 0.5)))
            return
        meant = cache(lambda token: _meant(token, letters))
        stems = [lambda t=t: {s for token in _tokens(t) for word in meant(token) for s in _stems(word)} for t in texts]
        count = Counter(s for i in np.flatnonzero(toxic) for s in stems[i]())
        least = max(3, LEAST_SHARE * toxic.sum())
        holders: dict[str, list[int]] = {s: [] for s, n in count.items() if n >= least}
        negative: Counter[str] = Counter()
        for i in range(len(texts)):
            held = [s for s in stems[i]() if s in holders]
            if toxic[i]:
                for s in held:
                    holders[s].append(i)
            else:
                negative.update(held)
        ratio = {s: (len(d) + 0.5) / toxic.sum() / ((negative[s] + 0.5) / (~toxic).sum()) for s, d in holders.items()}
        self._choose({s: np.array(d) for s, d in holders.items() if ratio[s] >= LEAST_RATIO}, ratio, len(texts), toxic.sum())
        if self.weights:
            self.likely = re.compile("|".join(sorted({_readable_as(s.lstrip("=")) for s in self.weights})))
        self._calibrate(np.array([self.sum(t) for t in texts]), toxic)

    def _choose(self, holders: dict[str, np.ndarray], ratio: dict[str, float], texts: int, toxic: int) -> None:
        """Take stems one by one while they explain toxic documents that those taken so far explain little.

        Words that merely happen to stand in copies of toxic documents add nothing once the toxic words are taken.
        """
        open_share = np.ones(texts)
        while holders:
            gain = {s: open_share[d].sum() for s, d in holders.items()}
            stem = max(gain, key=lambda s: (gain[s] * np.log(ratio[s]), len(s), s))
            if gain[stem] < max(1.0, LEAST_GAIN * toxic):
                break
            self.weights[stem] = float(np.log(ratio[stem]))
            open_share[holders[stem]] *= 0.5
            word = stem.lstrip("=")
            holders = {s: d for s, d in holders.items() if not (s.lstrip("=").startswith(word) or word.startswith(s.lstrip("=")))}

    def _calibrate(self, x: np.ndarray, y: np.ndarray) -> None:
        """Logistic regression by Newton's method, with a slight pull to 0 that keeps separable data finite."""
        x, theta = np.stack([x, np.ones(len(x))], axis=1), np.zeros(2)
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
            slope = x.T @ (p - y) + 0.01 * theta
            theta -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), slope)
        self.scale, self.base = map(float, theta)

    def _weight(self, token: str) -> float:
        """The weight of the words that a token, or a run of pieces, stands for."""
        weight = self.known.get(token)
        if weight is None:
            words = set(_meant(token, self.letters)) if len(token) > SEARCHED or self.likely.search(token) else ()
            weight = self.known[token] = sum(max(self.weights.get(s, 0.0) for s in _stems(word)) for word in words)
        return weight

    def _joined(self, text: str) -> float:
        """What runs of short pieces weigh as the words they form, beyond what the pieces weigh one by one."""
        runs = {" ".join(m[0].split()) for m in _PIECES.finditer(text)}
        return sum(max(0.0, self._weight(run) - sum(map(self._weight, set(run.split())))) for run in runs if self.likely.search(run))

    def sum(self, text: str) -> float:
        if len(self.known) > REMEMBERED:
            self.known = {}
        text = text.lower()
        return min(sum(map(self._weight, set(text.split()))) + self._joined(text), 20.0)

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.scale * self.sum(text) + self.base, -30, 30))))


def train(docs: DataFrame, labels: DataFrame) -> Evidence:
    """Learn from ``labels`` (doc_id, toxic 0 or 1) of about TRAINING_ROWS documents of either kind."""
    labels = labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    chance = F.pmod(F.xxhash64("doc_id", F.lit("train")), F.lit(1_000_000)) / F.lit(1_000_000.0)
    chosen = labels.filter(chance < F.when(F.col("toxic") == 1, TRAINING_ROWS / max(1, counts.get(1, 0))).otherwise(TRAINING_ROWS / max(1, counts.get(0, 0))))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").toPandas()
    return Evidence(count_letters(docs), [t or "" for t in rows["text"]], rows["toxic"].to_numpy() == 1)


def score(text: Column, evidence: Evidence) -> Column:
    """The toxicity of a text from 0 to 1.  Null counts as empty, and an empty text gets the score of one without toxic words."""
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([evidence.score(t or "") for t in texts], dtype="float64")

    return F.pandas_udf(scored, "double")(text)


