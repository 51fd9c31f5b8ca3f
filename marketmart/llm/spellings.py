"""Grouping variants of a spelling: words that differ by one letter, and the frequent form behind each.

A word with a mark at its end is turned until each of its letters has come last.
Two words that differ in one letter then have a rotation each that is the same
but for that last letter, and where one word has a letter more, its rotation
without it is a whole rotation of the other.  So near words stand side by side
once the rotations are sorted.  Such a group has one member for each letter at
most, whatever the number of words.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketmart.llm.common import stage

#: A word: Latin letters, those with accents included.
LETTERS = "[A-Za-zÀ-ÿ]+"
#: Distinct runs of letters, or rotations, that a task holds before it sends them on.
HELD_WORDS = 500_000
#: Rotations with more letters are given by digests.
LONG = 64
_END = "$"
_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    find, held = re.compile(LETTERS).findall, Counter()

    def words() -> pa.RecordBatch:
        folded: Counter = Counter()
        for word, n in held.items():
            folded[word.translate(_LOWER)] += n
        return pa.record_batch([pa.array(folded.keys(), pa.string()), pa.array(folded.values(), pa.int64())], names=["word", "n"])

    for batch in batches:
        for text in batch["text"]:
            held.update(find(text.as_py() or ""))
            if len(held) > HELD_WORDS:
                yield words()
                held.clear()
    yield words()


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``: how often each run of letters occurs in ``text``, A to Z in lower case."""
    return docs.select("text").mapInArrow(_counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _digests(letters: str) -> list[bytes]:
    """A digest of each beginning of the word, the empty one first."""
    so_far, found = hashlib.blake2b(digest_size=16), []
    for letter in ["", *letters]:
        so_far.update(letter.encode())
        found.append(so_far.copy().digest())
    return found


def _rotations(word: str) -> Iterator[tuple[bytes, bool | None]]:
    """All rotations of the marked word, whole, and once more without the last letter.

    The flag is None for a whole rotation.  Else it is true, but for a letter that
    repeats the one before it: leaving out either gives the same shorter word.
    A rotation of more than LONG letters is given by digests of its two parts.
    """
    many = len(word) > LONG
    begin, end = (_digests(word), _digests(word[::-1])[::-1]) if many else ([], [])
    for i in range(len(word) + 1):
        yield begin[i] + end[i] if many else (word[i:] + _END + word[:i]).encode(), None
        if i < len(word):
            short = begin[i] + end[i + 1] if len(word) - 1 > LONG else (word[i + 1:] + _END + word[:i]).encode()
            yield short, i == 0 or word[i] != word[i - 1]


def _turned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["rotation", "skipped", "id", "n"]
    kinds = [pa.binary(), pa.bool_(), pa.int64(), pa.int64()]
    for batch in batches:
        rows: list[tuple] = []
        for word, *own in zip(*(batch[c].to_pylist() for c in ("word", "id", "n"))):
            rows += [(*r, *own) for r in _rotations(word)]
            if len(rows) > HELD_WORDS:
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
                rows = []
        if rows:
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def near_words(words: DataFrame) -> DataFrame:
    """For each word with near ones: ``near_id``, their number ``n_near``, and ``best``, the ``n`` and ``id`` of the most frequent.

    ``words`` has ``word``, ``n`` and ``id``, which settles ties: the least goes first.
    Near means one letter put in, left out or replaced.
    """
    turned = words.mapInArrow(_turned, "rotation binary, skipped boolean, id long, n long")
    group = Window.partitionBy("rotation")
    in_order = group.orderBy(F.desc("n"), "id").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    member = F.struct((-F.col("n")).alias("less"), "id")
    # Two words that differ in a letter meet in one group only; a letter more or less counts where it is skipped first.
    seen = turned.select(
        "id", "skipped", F.count(F.lit(1)).over(group).alias("members"), F.count("skipped").over(group).alias("short"),
        F.count_if("skipped").over(group).alias("first"), F.first(member).over(in_order).alias("top"),
        F.nth_value(member, 2).over(in_order).alias("second"))
    others = (F.when(F.col("skipped").isNull(), F.col("first"))
              .otherwise(F.col("short") - 1 + F.when(F.col("skipped"), F.col("members") - F.col("short")).otherwise(0)))
    best = F.when(F.col("top.id") == F.col("id"), F.col("second")).otherwise(F.col("top"))
    near = seen.filter("members > 1").select("id", others.alias("others"), best.alias("best"))
    return (near.groupBy("id").agg(F.sum("others").alias("n_near"), F.min("best").alias("best"))
            .select(F.col("id").alias("near_id"), "n_near", F.struct((-F.col("best.less")).alias("n"), "best.id").alias("best")))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from id to id to the last one; every step of the loop doubles the stretch followed."""
    reached = stage(forms.select("id", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    while reached.filter("moved").limit(1).count():
        onward = reached.select(F.col("id").alias("root"), F.col("root").alias("next"))
        reached = stage(reached.join(onward, "root", "left").select(
            "id", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
    return reached.select("id", "root")


def spelling_groups(docs: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """Every frequent word of ``text`` with the form it varies: word, form, root, n, n_near, form_n.

    Words are runs of Latin letters with A to Z in lower case, those of
    ``min_length`` letters and ``min_count`` occurrences (``n``) at least.  The
    form is the near word that occurs most often (ties: the first in code-point
    order) if it occurs ``ratio`` times as often as the word or more, else null;
    ``ratio`` must be above 1.  ``root`` is where the forms lead, the word itself
    without one, so words of one root are one group.  Other columns play no part.
    Null and empty texts have no words, repeated rows count again, long texts and
    long words count whole, and an empty table gives an empty result.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1")
    frequent = word_counts(docs).filter((F.length("word") >= min_length) & (F.col("n") >= min_count))
    # Ids that follow the words' order stand for them in every comparison.
    words = stage(stage(frequent, "words").sort("word").withColumn("id", F.monotonically_increasing_id()), "sorted-words")
    near = words.join(near_words(words), F.col("id") == F.col("near_id"), "left")
    varied = F.col("best.n") >= ratio * F.col("n")
    near = stage(near.select("word", "id", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                             F.when(varied, F.col("best.id")).alias("form"), F.when(varied, F.col("best.n")).alias("form_n")), "near-words")
    ends = _roots(near.filter("form IS NOT NULL"))
    named = (near.filter("form IS NOT NULL").select("id", "form").join(ends, "id")
             .join(words.select(F.col("id").alias("form"), F.col("word").alias("form_word")), "form")
             .join(words.select(F.col("id").alias("root"), F.col("word").alias("root_word")), "root")
             .select("id", "form_word", "root_word"))
    return near.join(named, "id", "left").select(
        "word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n")
