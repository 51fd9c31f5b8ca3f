"""The trie of conversations against plain Python, on turns made up for the test."""

import hashlib
import random

import pytest

from marketmart.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, node string, depth int, place int"


def expected(conversations):
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = []
    for node, convs in members.items():
        below = [m for m in members if m[:len(node)] == node]
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(node))))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                    sum(len(m) == len(node) + 1 for m in below), sum(not any(len(x) > len(m) and x[:len(m)] == m for x in below) for m in below),
                    sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("stretch", [3, 1000])
def test_trie(spark, stretch, monkeypatch):
    # Short stretches put nearly every parent into another shard.
    for name in ("STRETCH", "ENDS"):
        monkeypatch.setattr(prefix_trie, name, stretch)
    chance = random.Random(1)
    conversations = {c: [(chance.choice(["user", "", "a:b"]), chance.choice(["hé", "", "x"])) for _ in range(chance.randint(1, 7))]
                     for c in chance.sample(range(-30, 400), 90)}
    conversations |= {c: [("user", "same")] * 3 for c in range(1000, 1040)} | {2000: [("user", f"turn {i % 3}") for i in range(40)]}
    rows = [(c, i if i else None, r or None, t or None, "n", 1, 1) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rows += [(None, 1, "user", "nobody", "n", 1, 1), (3000, 5, "user", "twice", "n", 1, 1), (3000, 5, "user", "twice", "n", 1, 1)]
    conversations |= {3000: [("user", "twice")] * 2, 5000: [], 5001: []}
    chance.shuffle(rows)
    without = spark.createDataFrame([(5000, 1), (5001, 1), (2000, 1), (None, 1)], "conv_id long, node int")
    got = prefix_trie.conversation_trie(spark.createDataFrame(rows, TURNS).repartition(5), without).collect()
    assert sorted(map(tuple, got), key=str) == expected(conversations)


def test_no_conversations(spark):
    assert prefix_trie.conversation_trie(spark.createDataFrame([], TURNS)).collect() == []
