"""The corpus operators against plain Python on small, made-up rows, odd ones included."""

from __future__ import annotations

import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from marketmart.llm import (
    chat,
    near_vectors,
    passages,
    pieces,
    quality,
    shards,
    similar_texts,
    source_mix,
    top_scores,
    toxicity,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, row string, owner string, places int"


def words(seed: int, n: int) -> list[str]:
    chance = random.Random(seed)
    return ["".join(chance.choices("abcdeghilmnorstu", k=chance.randint(2, 8))) for _ in range(n)]


def documents(spark, texts, sources=None):
    """Documents with extra columns whose names operators use inside."""
    return spark.createDataFrame([(i, t, (sources or ["s"] * len(texts))[i], "x", "y", 1) for i, t in enumerate(texts)], DOCS)


def odd_texts() -> list[str | None]:
    base, other = words(1, 120), words(2, 80)
    near = base.copy()
    near[60] = "changed"
    return [" ".join(base), " ".join(near), " ".join(base), None, "", " \n\t ", "one", "One", " ".join(other + base[10:50] + other),
            "ha " * 90, " ".join(words(3, 30_000)), "é ß　x  y", "\n".join(words(4, 50)), "a\x00b c"]


def test_words_decide_about_passages(spark):
    # Made-up words of a pattern whose polynomial digests are equal modulo 2^64, whatever the base.
    one, other = ["a"], ["b"]
    for _ in range(11):
        one, other = one + other, other + one
    rest = words(11, 39)
    texts = [" ".join(rest[:20] + ["".join(w)] + rest[20:]) for w in (one, other)]
    df = documents(spark, texts).withColumn("kept", F.lit("k")).withColumn("doc", F.lit(1))
    assert [r["n_removed"] for r in passages.remove_repeated_passages(df).collect()] == [0, 0]
    cut = passages.cut_passages(df)
    assert cut.columns == df.columns and {(r["text"], r["kept"], r["doc"]) for r in cut.collect()} == {(t, "k", 1) for t in texts}
    assert passages.cut_passages(df.limit(0)).collect() == []


def test_passages(spark):
    texts = odd_texts()
    split = [WORD.findall(t or "") for t in texts]
    starts: dict[tuple, int] = {}
    for w in split:
        for i in range(len(w) - 34):
            starts[tuple(w[i:i + 35])] = starts.get(tuple(w[i:i + 35]), 0) + 1
    got = {r["doc_id"]: r for r in passages.remove_repeated_passages(documents(spark, texts)).collect()}
    cut = {r["doc_id"]: r["text"] for r in passages.cut_passages(documents(spark, texts)).collect()}
    for i, w in enumerate(split):
        gone = {j + k for j in range(len(w) - 34) if starts[tuple(w[j:j + 35])] > 1 for k in range(35)}
        kept = " ".join(x for j, x in enumerate(w) if j not in gone)
        assert (got[i]["n_words"], got[i]["n_removed"], got[i]["kept"]) == (len(w), len(gone), kept)
        assert cut[i] == (kept if gone else texts[i])
    assert passages.remove_repeated_passages(documents(spark, [])).count() == 0


@pytest.mark.parametrize("group_bits", [2, 9])
def test_similar_documents(spark, group_bits):
    texts = odd_texts()
    for k in range(40):  # a cluster of near copies that fills ten groups of four
        text = words(70, 150)
        text[3 * k + 5] = f"other{k}"
        texts.append(" ".join(text))
    for seed in range(6):  # a chain of ever more changed copies, so that its ends are linked in steps only
        text = words(50 + seed % 2, 200)
        for k in range(8):
            text = text.copy()
            text[10 + 20 * k + seed] = f"new{seed}{k}"
            texts.append(" ".join(text))
    fold = {i: i + 32 for i in range(65, 91)}
    sets = []
    for t in texts:
        w = WORD.findall((t or "").translate(fold))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            root = [min(root[a], root[b]) if r in (root[a], root[b]) else r for r in root]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_texts.similar_documents(documents(spark, texts), group_bits=group_bits).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    assert similar_texts.similar_documents(documents(spark, [])).count() == 0


@pytest.mark.parametrize("own", [40, 16])
def test_a_common_passage_opens_no_groups(spark, monkeypatch, own):
    """Made-up documents that share a passage of 60 words, but too little to be linked."""
    opened, compared = [], similar_texts._compared
    monkeypatch.setattr(similar_texts, "_compared", lambda pairs, *rest: opened.append(pairs.count()) or compared(pairs, *rest))
    passage = " ".join(words(300, 60))
    texts = [passage + " " + " ".join(f"{w}{k}" for w in words(301 + k, own)) for k in range(100)]
    found = similar_texts.similar_documents(documents(spark, texts), group_bits=2).collect()
    assert {(r["doc_id"], r["component_id"]) for r in found} == {(k, k) for k in range(100)}
    assert opened == [0, 0]


def test_pieces_are_the_librarys(spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [*odd_texts(), " a", "a ", "  ", "a▁b ▁", "𐍈 <s> <0x41>"]
    model = pieces.model_bytes(spark, path)
    for r in pieces.decode(pieces.encode(documents(spark, texts), model), model).collect():
        assert r["ids"] == library.encode(texts[r["doc_id"]] or "")
        assert r["decoded"] == library.decode(r["ids"])


def test_shards(spark):
    rows = shards.assign_shards(documents(spark, ["t"] * 3000).select("doc_id"), "doc_id", [1.0, 2.0, 0.0, 1.0]).collect()
    held = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(4)}
    assert all(slots == list(range(len(slots))) for slots in held.values())
    assert not held[2] and 1300 < len(held[1]) < 1700
    assert all(r["grown_shard"] in (r["shard"], 4) for r in rows)


def test_source_mix(spark):
    texts = [" ".join(words(i, 40 + i % 50)) for i in range(300)] + [None, ""]
    sources = (["a"] * 200 + ["b"] * 50 + [None] * 52)
    docs = documents(spark, texts, sources)
    line = source_mix.lay_out(docs)
    spans = source_mix.mixed_spans(line, 64)
    rows = source_mix.words_taken(line, spans).collect()
    assert len(rows) == 302 and all(r["taken"] <= 2 * r["size"] for r in rows)
    taken = {s: (sum(r["taken"] for r in rows if r["source"] == s), next(r["target"] for r in rows if r["source"] == s)) for s in ("a", "b", None)}
    assert all(abs(t - target) <= 1 for t, target in taken.values())
    everything = sum(t for t, _ in taken.values())
    slots = {r["slot"]: r["source_no"] for r in spans.collect()}
    in_order = [slots[s] for s in sorted(slots)]
    for begin in range(0, len(in_order) - 60, 30):  # every stretch of the mix has the shares of the whole
        for number, source in enumerate(("a", "b", None)):
            assert abs(in_order[begin:begin + 60].count(number) / 60 - taken[source][0] / everything) < 0.1
    assert {r["first_slot"] for r in rows} - {None} <= set(slots) and all((r["first_slot"] is None) == (r["taken"] == 0) for r in rows)
    mixed = source_mix.mixed_documents(docs, spans)
    assert mixed.columns == docs.columns
    mixed = mixed.collect()
    assert sum(len(WORD.findall(r["text"])) for r in mixed) == everything
    for begin in range(0, len(mixed) - 80, 40):
        assert abs(sum(r["source"] == "a" for r in mixed[begin:begin + 80]) / 80 - taken["a"][0] / everything) < 0.15


VECTORS = "vec_id long, embedding array<float>, block int, score string"


@pytest.fixture(scope="module")
def vectors(spark):
    rows = np.random.default_rng(5).normal(size=(2500, 16)).astype("float32")
    rows[100:900] = rows[100]  # a vector that a third of all rows repeat
    odd = [(2500, None), (2501, [None] * 16), (2520, [float("nan")] * 16), (2540, [0.0] * 16), (2541, [float("inf")] * 16)]
    return rows, spark.createDataFrame([(i, v.tolist(), 0, "x") for i, v in enumerate(rows)] + [(i, v, 0, "x") for i, v in odd], VECTORS)


def _best(rows, i, k=20):
    score = rows @ rows[i]
    score[i] = -np.inf
    return np.argsort(-score, kind="stable")[:k].tolist()


def test_top_scores_are_exact(spark, vectors):
    rows, table = vectors
    whole = np.zeros((2541, 16))  # the last one, a zero vector, takes part
    whole[:2500] = np.floor(64 * rows.astype(float))
    found: dict[int, list[int]] = {}
    for r in top_scores.top_scores(table).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    for i in range(0, 2500, 20):
        score = whole @ whole[i]
        score[2500:2540], score[i] = -np.inf, -np.inf
        assert found[i] == np.argsort(-score, kind="stable")[:20].tolist()
    assert set(found) == {*range(0, 2500, 20), 2540}
    assert top_scores.top_scores(table.limit(0)).count() == 0


def test_near_vectors_recall(spark, vectors):
    rows, table = vectors
    found: dict[int, list[int]] = {}
    for r in near_vectors.nearest_vectors(table).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
        assert r["score"] == pytest.approx(float(rows[r["query_id"]].astype(float) @ rows[r["vec_id"]]))
    assert set(found) == set(range(0, 2500, 20)) and {len(v) for v in found.values()} == {20}
    hits = sum(len(set(v) & set(_best(rows.astype(float), i))) for i, v in found.items())
    assert hits / (20 * len(found)) >= 0.9
    assert near_vectors.nearest_vectors(table.limit(0)).count() == 0


def _least_cost(roles):
    """Every way to repair a few turns, tried one by one."""
    follows = {None: "su", "s": "u", "u": "a", "a": "u"}
    best = {None: 0}
    for role in roles:
        new: dict[str, int] = {}
        for last, cost in best.items():
            for now in "sua":
                change = chat.RELABEL * (now != role)
                ways = [chat.MERGE] if now == last else []
                ways += [0] if now in follows[last] else []
                ways += [chat.INSERT for between in follows[last] if now in follows[between]]
                for way in ways:
                    new[now] = min(new.get(now, 10**9), cost + change + way)
        best = new
    return min(best.values())


def test_chat_repair(spark, monkeypatch):
    names = {"s": "system", "u": "User ", "a": "assistant", "x": None}
    talks = ["".join(t) for n in (1, 2, 3) for t in itertools.product("suax", repeat=n)] + ["uuaasu" * 4]
    turns = [(c, i, names[r], f"t{i}" if i else None) for c, t in enumerate(talks) for i, r in enumerate(t)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    for r in chat.format_conversations(table).collect():
        assert r["cost"] == _least_cost(talks[r["conv_id"]])
        order = " ".join(r["roles"])
        assert re.fullmatch(r"(system ?)?(user assistant ?)*(user)?", order), order
        assert all(f"t{i}" in r["rendered"] for i in range(1, len(talks[r["conv_id"]])))
    monkeypatch.setattr(chat, "STRETCH", 5)
    cost, parts = chat.format_conversations(table.filter(f"conv_id = {len(talks) - 1}")).selectExpr("sum(cost)", "count(*)").first()
    assert (cost, parts) == (_least_cost(talks[-1]), 5)


def test_long_conversations_are_cut_by_rows(spark, monkeypatch):
    """Made-up turns without conv_id that share a number or have none, some of them equal."""
    monkeypatch.setattr(chat, "STRETCH", 7)
    monkeypatch.setattr(chat, "ORDERED", 5)
    turns = ([(None, 0, "user", f"t{i % 40:02}") for i in range(60)] + [(None, None, "assistant", "same")] * 30
             + [(5, i, ("user", "assistant")[i % 2], f"u{i}") for i in range(20)] + [(6, 0, "user", "x")])
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = chat.format_conversations(table).orderBy("conv_id", "part").collect()
    assert [(r["conv_id"], r["part"], r["n_turns"]) for r in rows] == (
        [(None, i, 7 if i < 12 else 6) for i in range(13)] + [(5, 0, 7), (5, 1, 7), (5, 2, 6), (6, 0, 1)])
    monkeypatch.setattr(chat, "STRETCH", 1000)
    for whole in chat.format_conversations(table).collect():
        parts = [r for r in rows if r["conv_id"] == whole["conv_id"]]
        assert whole["cost"] == sum(r["cost"] for r in parts)
        texts = re.findall(r"\b(?:[tu]\d+|same|x)\b", " ".join(r["rendered"] for r in parts))
        assert texts == re.findall(r"\b(?:[tu]\d+|same|x)\b", whole["rendered"])


def _labelled(spark, texts, column, marks):
    return documents(spark, texts), spark.createDataFrame(list(enumerate(marks)), f"doc_id long, {column} int")


def test_toxicity_of_disguised_words(spark):
    bad = ["idiot", "moron", "worthless"]  # the words that the made-up toxic texts share
    texts = [" ".join(words(i, 60) + ([bad[i % 3], bad[(i + 1) % 3]] if i % 4 == 0 else [])) for i in range(400)]
    docs, labels = _labelled(spark, texts, "toxic", [int(i % 4 == 0) for i in range(400)])
    evidence = toxicity.train(docs, labels)
    fresh = " ".join(words(999, 60))
    for word in ("1d10t", "m0r0n!", "i d i o t", "i.d.i.o.t", "mooooron", "WORTHLESS", "you are a m o r o n", "i  d  i  o  t", "idioot",
                 "m o r o n,", "x" * 45 + "-1d10t", "mo ron", "id iot", "you are an id i ot", "m0 r0n"):
        assert evidence.score(f"{fresh} {word} {fresh}") >= 0.5, word
    assert evidence.sum("such a mo ron") == evidence.sum("such a moron") == evidence.sum("he is a moron")
    scores = [r[0] for r in documents(spark, [fresh, "", None, "2024 1.5 a@b.c"]).select(toxicity.score(F.col("text"), evidence)).collect()]
    assert max(scores) < 0.5
    assert 0 <= toxicity.train(docs.limit(0), labels.limit(0)).score("x") <= 1


def test_disguises_are_read_as_words(spark):
    plain = "you are a moron and an idiot who said poop in a letter ; so stupid , très fatigué , un général idiot ; größer schön " * 5
    letters = toxicity.count_letters(documents(spark, [plain]))
    for written, words_meant in {"a m o r o n": "a moron", "m o r o n i d i o t": "moron idiot", "p o o p": "poop", "stuupid": "stupid",
                                 "letter": "letter", "moron/1d1ot": "moron idiot", "g é n é r 4 l": "général", "f4t1gué": "fatigué", "größ3r": "größer"}.items():
        assert toxicity.restore(written, letters) == words_meant


def test_quality_of_lines(spark):
    def text(i):
        line = [w + ("###" if i % 3 == 0 else "") for w in words(i, 40)]
        return "\n".join(" ".join(line[k:k + 10]) for k in range(0, 40, 10))

    docs, labels = _labelled(spark, [text(i) for i in range(300)], "quality", [int(i % 3 != 0) for i in range(300)])
    field = quality.train(docs, labels)
    right = [(s >= 0.5) == (i % 3 != 0) for i, s in zip(range(600, 700), field.scores([text(i) for i in range(600, 700)]))]
    assert np.mean(right) > 0.95
    scores = [r[0] for r in documents(spark, ["", None, "x" * 200_000]).select(quality.score(F.col("text"), field)).collect()]
    assert all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]


@pytest.mark.parametrize("stretch", [2, 3, 7])
def test_parts_of_a_long_conversation_join_up(spark, monkeypatch, stretch):
    # Made-up turns, some of which have to be merged, so that cuts fall before new turns and inside merged ones.
    roles = ["system", *(["user", "assistant", "user", "user", "assistant", "assistant", "assistant"] * 3)]
    df = spark.createDataFrame([(1, i, r, f"text {i}") for i, r in enumerate(roles)], "conv_id long, turn long, role string, text string")
    whole = [r["rendered"] for r in chat.format_conversations(df).collect()]
    monkeypatch.setattr(chat, "STRETCH", stretch)
    parts = sorted(chat.format_conversations(df).collect(), key=lambda r: r["part"])
    assert len(parts) == -(-len(roles) // stretch) and ["".join(r["rendered"] for r in parts)] == whole


def test_equal_vectors_rank_by_id(spark):
    chance = np.random.default_rng(2)
    kinds = chance.normal(size=(6, 64))
    rows = [(i, kinds[i % 6].tolist()) for i in range(700)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5)
    found: dict[int, list] = {}
    for r in near_vectors.nearest_vectors(df, every=50, k=200).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"]))
    scores = {i: (kinds * kinds[i % 6]).sum(axis=1) for i in found}
    for query, got in found.items():
        want = sorted((i for i, _ in rows if i != query), key=lambda i: (-scores[query][i % 6], i))[:116]
        # The nearest kind has 116 other rows at least; all of them come first, by id.
        assert [i for _, i in sorted(got)][:116] == want
