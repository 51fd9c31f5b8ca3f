"""Groups of equal texts against plain Python, on rows made up for the test."""

import hashlib
import random

import pytest

from marketmart.llm import exact_copies

DOCS = "doc_id long, text string, digest string, row int, salt int, place string"


def expected(rows, largest):
    def fold(text):
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(fold(text), []).append(doc_id)
    out = []
    for doc_id, text in rows:
        ids = [i for i in groups[fold(text)] if i is not None]
        keep = (max(ids) if largest else min(ids)) if ids else None
        out.append((doc_id, keep, len(groups[fold(text)]), hashlib.sha256(fold(text).encode()).hexdigest()))
    return out


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_groups(spark, keep):
    chance = random.Random(3)
    texts = [None, "", "Same", "SAME", "same ", "É", "é", "x" * 300_000, "X" * 300_000, "a\x00b", "ẞ İ"]
    texts += [chance.choice(["hot", "Hot", f"text {chance.randrange(60)}"]) for _ in range(400)]
    rows = list(zip(chance.sample(range(-500, 5000), len(texts)), texts)) + [(7777, "twice"), (7777, "twice"), (None, "hot"), (None, None), (None, "no id")] * 2
    df = spark.createDataFrame([(*r, "d", 1, 2, "p") for r in rows], DOCS).repartition(7)
    # Runs of five rows take three rounds of exchange.
    got = exact_copies.equal_texts(df, keep, run_rows=5).collect()
    key = repr
    assert sorted(((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in got), key=key) == sorted(expected(rows, keep == "largest"), key=key)
    kept = [r for r in got if r["kept"]]
    assert len(kept) == len({r["text_sha256"] for r in got}) == len({r["text_sha256"] for r in kept})
    assert all(r["doc_id"] == r["keep_id"] for r in kept)


def test_no_rows(spark):
    assert exact_copies.equal_texts(spark.createDataFrame([], DOCS)).collect() == []


def test_unknown_order(spark):
    with pytest.raises(ValueError):
        exact_copies.equal_texts(spark.createDataFrame([], DOCS), "newest")
