"""Removing passages that occur more than once in a corpus.

A passage of ``window`` words contains the same short run of words with the least
digest wherever it stands.  So only those anchors are compared first, and where an
anchor occurs once, no passage around it can repeat.  The words around the anchors
that are left are split by anchor into groups that fit into memory.  Each group
sorts its suffixes word by word, in doubling steps: suffixes with the same first
words share a node of the group's suffix tree, and a node of ``window`` words with
several suffixes is a repeated passage.  Words decide, not digests.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmart.llm import recurrence
from marketmart.llm.wordhash import hashed_windows, hashed_words, text_slices, words_left

_WORD = rb"[^\x20\x09-\x0D]+"
#: Words of the short prefix.
ANCHOR = 8
_NONE = np.uint64(2**64 - 1)


def _lowest(values: np.ndarray, span: int) -> np.ndarray:
    """The least of each value and the ``span - 1`` after it."""
    def ahead(a: np.ndarray, by: int) -> np.ndarray:
        return np.concatenate([a[by:], np.full(min(by, len(a)), _NONE)])

    width = 1
    while width * 2 <= span:
        values = np.minimum(values, ahead(values, width))
        width *= 2
    return np.minimum(values, ahead(values, span - width)) if span > width else values


def _anchors(words: np.ndarray, left: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The digest of each word's short prefix, and the least one within each window (none where the text ends before)."""
    short = min(ANCHOR, window)
    grams = np.where(left >= short, hashed_windows(words, short), _NONE)
    return grams, np.where(left >= window, _lowest(grams, window - short + 1), _NONE)


def _anchor_keys(window: int, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in text_slices(batch["text"]):
                words, first = hashed_words(batch["text"][begin:end])
                grams, least = _anchors(words, words_left(first), window)
                reach = window - min(ANCHOR, window) + 1
                # An anchor is the least prefix of some window that holds it, so the greatest of those windows' least.
                chosen = np.flatnonzero((_NONE - _lowest(_NONE - np.where(least == _NONE, 0, least)[::-1], reach)[::-1] == grams)
                                        & (grams != _NONE))
                owner = np.repeat(np.asarray(batch["row"][begin:end]), np.diff(first))[chosen]
                place = (chosen - np.repeat(first[:-1], np.diff(first))[chosen]).astype(np.uint32)
                yield from recurrence.pack(grams[chosen], owner, place, buckets)
    return pack


def _places(lists: pa.Array, first: np.ndarray) -> np.ndarray:
    """Word numbers within the slice from each text's packed places."""
    found = [np.frombuffer(packed, np.uint32).astype(np.int64) + start
             for packed, start in zip(lists.to_pylist(), first) if packed]
    return np.concatenate(found) if found else np.empty(0, np.int64)


_STRETCHES = "bucket long, words binary, owner long, place long, windows long, known boolean"


def _stretches(window: int, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The words of neighbouring windows with the same repeated anchor, dealt by anchor.

    A stretch that repeats within the batch is settled on the spot: it is sent once, as
    ``known``, and its other occurrences go without words.
    """
    find = re.compile(_WORD).findall
    short = min(ANCHOR, window)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in text_slices(batch["text"]):
                texts = batch["text"][begin:end]
                words, first = hashed_words(texts)
                grams, least = _anchors(words, words_left(first), window)
                repeated = np.full(len(words), _NONE)
                at = _places(batch["places"][begin:end], first)
                repeated[at] = grams[at]
                starts = np.flatnonzero((_lowest(repeated, window - short + 1) == least) & (least != _NONE))
                # Windows side by side with one anchor; a new text begins a new stretch.
                text = np.searchsorted(first, starts, "right") - 1
                new = np.flatnonzero((np.diff(starts) != 1) | (least[starts][1:] != least[starts][:-1]) | (np.diff(text) != 0)) + 1
                begins = np.concatenate([[0], new]).astype(np.int64)[:len(starts)]
                sizes = np.diff(np.append(begins, len(starts)))
                rows: dict[bytes, list] = {}
                settled, current, split = [], -1, []
                owners = batch["row"][begin:end].to_pylist()
                for start, size, number in zip(starts[begins].tolist(), sizes.tolist(), text[begins].tolist()):
                    if number != current:
                        current, split = number, find(texts[number].as_py().encode())
                    place = start - int(first[number])
                    held = b" ".join(split[place:place + size + window - 1])
                    if held in rows:
                        rows[held][-1] = True
                        settled.append([owners[number] % buckets, None, owners[number], place, size, True])
                    else:
                        rows[held] = [int(least[start]) % buckets, held, owners[number], place, size, False]
                columns = zip(*rows.values(), *settled) if rows else [[]] * 6
                kinds = [pa.int64(), pa.binary(), *[pa.int64()] * 3, pa.bool_()]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      names=["bucket", "words", "owner", "place", "windows", "known"])
    return pack


def _nodes(words: np.ndarray, depth: int) -> np.ndarray:
    """For each suffix, the number of its node at ``depth`` words: equal for suffixes that begin with the same words."""
    def joined(ahead: int) -> np.ndarray:
        following = np.concatenate([node[ahead:], np.full(min(ahead, len(node)), -1)])
        return np.unique(node * np.int64(len(node) + 1) + following + 1, return_inverse=True)[1]

    node, reached = words, 1
    while reached * 2 <= depth:
        node, reached = joined(reached), reached * 2
    return joined(depth - reached) if depth > reached else node


def _repeats(window: int, buckets: int) -> Callable[[pa.Table], pa.Table]:
    def find(group: pa.Table) -> pa.Table:
        """The windows of one group that stand elsewhere too, dealt anew by owner."""
        owner, place, windows = (group[c].to_numpy() for c in ("owner", "place", "windows"))
        known, numbers = group["known"].to_numpy(zero_copy_only=False), {}
        held = [w.split(b" ") if w is not None else [] for w in group["words"].to_pylist()]
        words = np.array([numbers.setdefault(w, len(numbers)) for part in held for w in part], np.int64)
        has_words = np.array([bool(part) for part in held])
        from_word = np.concatenate([[0], np.cumsum([len(part) for part in held])])[:-1]
        # One entry for each window: its stretch, its number there, and whether it is known to repeat.
        stretch = np.repeat(np.arange(len(held)), windows)
        inside = np.arange(len(stretch)) - np.repeat(np.cumsum(windows) - windows, windows)
        repeated = known[stretch]
        compared = np.flatnonzero(has_words[stretch])
        if len(compared):
            _, node, count = np.unique(_nodes(words, window)[from_word[stretch[compared]] + inside[compared]], return_inverse=True, return_counts=True)
            repeated[compared] |= count[node] > 1
        found = np.flatnonzero(repeated)
        return recurrence.dealt_by_owner(owner[stretch[found]], (place[stretch[found]] + inside[found]).astype(np.uint32), buckets)
    return find


def repeated_windows(docs: DataFrame, window: int = 35) -> DataFrame:
    """``docs`` (row, doc_id, text) with ``places``: packed starts of the windows whose words also start elsewhere."""
    buckets = recurrence.bucket_count(docs)
    anchors = recurrence.recurring(docs.select("row", "text").mapInArrow(_anchor_keys(window, buckets), recurrence.PACKED), buckets)
    likely = docs.join(anchors, F.col("row") == F.col("owner")).select("row", "text", "places")
    stretches = likely.mapInArrow(_stretches(window, buckets), _STRETCHES)
    windows = recurrence.by_owner(stretches.groupBy("bucket").applyInArrow(_repeats(window, buckets), recurrence.PACKED))
    return docs.join(windows, F.col("row") == F.col("owner"), "left").drop("owner")


def _without(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    find = re.compile(_WORD).findall

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, spans, kept = [], [], [], []
            for text, places in zip(batch["text"].cast(pa.binary()), batch["places"]):
                words, own = find(text.as_py() or b""), []
                if packed := places.as_py():
                    starts = np.unique(np.frombuffer(packed, np.uint32)).astype(np.int64)
                    breaks = np.flatnonzero(np.diff(starts) > window) + 1
                    own = [(int(s[0]), int(s[-1]) + window) for s in np.split(starts, breaks)]
                counts.append(len(words))
                removed.append(sum(e - b for b, e in own))
                spans.append([{"first": b, "end": e} for b, e in own])
                for b, e in reversed(own):
                    del words[b:e]
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.string())],
                names=["doc_id", "n_words", "n_removed", "spans", "kept"])
    return cut


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Each document without the words covered by a repeated window.

    Reads ``doc_id`` and ``text``; other columns play no part.  Returns
    ``doc_id``, ``n_words``, ``n_removed``, ``spans`` (the passages removed, as
    word numbers) and ``kept`` (the words left, joined by one space).  Every
    occurrence of a repeated passage goes, the first one too.  A null or empty
    text has no words; a text shorter than the window is kept; documents with
    equal texts of ``window`` words or more lose everything, as do rows that
    repeat a document.  An empty table gives an empty result.
    """
    rows = docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "text")
    kind = dict(docs.dtypes)["doc_id"]
    return repeated_windows(rows, window).select("doc_id", "text", "places").mapInArrow(
        _without(window), f"doc_id {kind}, n_words long, n_removed long, spans array<struct<first: long, end: long>>, kept string")


def cut_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """``docs`` with the repeated passages cut out of ``text``; a text that has none keeps its white space too.

    Columns and rows are those of ``docs``; a text that is nothing but repeated
    passages becomes empty.  Cases are as in remove_repeated_passages.
    """
    found = repeated_windows(docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "text"), window).filter("places IS NOT NULL")
    cut = (found.select(F.col("row").alias("doc_id"), "text", "places")
           .mapInArrow(_without(window), "doc_id long, n_words long, n_removed long, spans array<struct<first: long, end: long>>, kept string")
           .groupBy("doc_id").agg(F.first("kept").alias("kept")))
    # The rows are packed into one column, so that no column of theirs can clash with those joined to them.
    packed = docs.select(F.struct(*docs.columns).alias("doc"), F.xxhash64("doc_id", "text").alias("doc_id"))
    return packed.join(cut, "doc_id", "left").select(
        *[F.coalesce("kept", "doc.text").alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])
