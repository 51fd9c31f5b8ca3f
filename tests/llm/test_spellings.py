"""Variants of spellings against a comparison of all words, on texts made up for the test."""

import random
import re
from collections import Counter

import pytest

from marketmart.llm import spellings


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(texts, min_length=5, min_count=3, ratio=2):
    runs = Counter()
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            runs["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run)] += 1
    words = {w: n for w, n in runs.items() if len(w) >= min_length and n >= min_count}
    by_word = {w: [v for v in words if near(w, v)] for w in words}
    form = {}
    for w, others in by_word.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= ratio * words[w] else None
    out = set()
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, words[w], len(by_word[w]), words.get(form[w])))
    return out


def test_groups(spark):
    chance = random.Random(5)
    # Words of few letters have many neighbours, doubled letters and ties.
    short = ["".join(chance.choices("abé", k=chance.randint(4, 7))) for _ in range(400)]
    texts = [" ".join(chance.choices(short, k=200)) for _ in range(30)]
    chain = [("aardvark", 48), ("aardvarks", 24), ("aardvarkss", 12), ("Aardvarksss", 6), ("aardvarkssss", 3)]
    texts += [" ".join([w] * n) for w, n in chain] + [None, "", "1234 --", "ÀÉÎÕÜ àéîõü " * 3, "letter" * 20_000,
              *["m" * 30 + "nop" * 12 + end for end in ("", "x", "y", "yy") for _ in range(3 + len(end))], *["k" * 9000, "k" * 8999 + "l"] * 4, "x-letters9Letters_letters"]
    df = spark.createDataFrame([(t, "w", 1, "r") for t in texts], "text string, word string, n int, root string")
    got = spellings.spelling_groups(df).collect()
    assert {tuple(r) for r in got} == expected(texts) and len(got) == len(expected(texts))
    assert {r["root"] for r in got if r["word"].startswith("aardvark")} == {"aardvark"}


def test_no_words(spark):
    df = spark.createDataFrame([], "text string")
    assert spellings.spelling_groups(df).collect() == []
    with pytest.raises(ValueError):
        spellings.spelling_groups(df, ratio=1)
