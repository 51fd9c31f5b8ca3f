"""Joining documents whose sets of word shingles are alike, by Jaccard similarity.

The join works on groups of similar documents and a matrix of which tokens each
group holds.

1.  A document's *head* is the first part of its shingles in an order that all
    documents follow.  Two linked documents share a known number of shingles of
    their heads, so a document that shares fewer with all others together has no
    link.  The first order is that of the digests.  In the second, common shingles
    come last: a passage that stands in many documents is then in few heads, and
    does not hold all these documents against each other.  The number is greater
    for partners of about the same size, so they are looked at by size, too.
2.  The rest are put in order of the most common shingle of their heads, which
    brings near copies together, and cut into groups of equal size.  The union
    of a group's heads is its line in the token-group matrix.
3.  The members of a group are compared exactly.  Where near copies fill more
    than a group, so are the second half of one and the first half of the next,
    which joins a large cluster in time that grows with its size.
4.  A document is held against the lines of other groups, as far as they hold
    documents it is not joined with in a large cluster.  Only where the overlap
    reaches the number that a link needs is the group opened for it.

Everything that can prune is a bound, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmart.llm import recurrence
from marketmart.llm.common import running_total, stage
from marketmart.llm.components import components
from marketmart.llm.wordhash import hashed_windows, hashed_words, text_slices, words_left

#: Documents in a group, as a power of two.
GROUP_BITS = 9
#: Documents with the same most common shingle that share a range while they are put in order, as a power of two.
RANGE_BITS = 10
#: Distinct shingles compared at a time.
COLUMNS = 8192
#: One text in so many is counted to learn which shingles are common.
COUNTED = 16


def _least_overlap(n, percent: int):
    """The fewest shingles that a set of n shares with one it is linked to."""
    return -(-n * percent // 100)


def _depth(n):
    """How many common shingles the heads of two linked documents share, if the smaller has n."""
    return np.maximum(1, n // 8)


def _shingles(words: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles in ascending order, and the texts they belong to.

    A text with fewer words has one shingle, its whole sequence.
    """
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    left = words_left(first)
    whole = left >= length
    keys, of = hashed_windows(words, length)[whole], text[whole]
    count = np.diff(first)
    for n in range(1, length):
        short = np.flatnonzero(count == n)
        if len(short):
            keys = np.concatenate([keys, hashed_windows(words, n)[first[short]]])
            of = np.concatenate([of, short])
    order = np.lexsort((keys, of))
    keys, of = keys[order], of[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (of[1:] != of[:-1])
    return keys[new], of[new]


def _each_slice(batches: Iterator[pa.RecordBatch], length: int):
    """For slices of texts: their rows' keys, set sizes, shingles, the shingles' texts and their ranks in the text."""
    for batch in batches:
        for begin, end in text_slices(batch["text"]):
            words, first = hashed_words(batch["text"][begin:end], fold_case=True)
            keys, of = _shingles(words, first, length)
            sizes = np.bincount(of, minlength=end - begin)
            rank = np.arange(len(keys)) - (np.cumsum(sizes) - sizes)[of]
            yield batch.slice(begin, end - begin), sizes, keys, of, rank


def _in_head(rank: np.ndarray, n: np.ndarray, percent: int) -> np.ndarray:
    return rank < n - _least_overlap(n, percent) + _depth(n)


def _sizes(length: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sizes, *_ in _each_slice(batches, length):
            needed = _depth(_least_overlap(sizes, percent))
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["text_key"], pa.array(sizes, pa.int64()), pa.array(needed, pa.int64())],
                                             names=["doc_id", "text_key", "n_shingles", "needed"])
    return count


def _head_keys(length: int, percent: int, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sizes, keys, of, rank in _each_slice(batches, length):
            owner = np.asarray(part["text_key"])
            once = np.zeros(len(owner), bool)
            once[np.unique(owner, return_index=True)[1]] = True
            use = _in_head(rank, sizes[of], percent) & once[of]
            yield from recurrence.pack(keys[use], owner[of[use]], np.zeros(use.sum(), np.uint32), buckets)
    return pack


def _members(length: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sizes, keys, of, rank in _each_slice(batches, length):
            head = np.bincount(of[_in_head(rank, sizes[of], percent)], minlength=len(sizes))
            first = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [part["text_key"], pa.array(_depth(_least_overlap(sizes, percent)), pa.int64()), pa.array(head, pa.int32()),
                 pa.ListArray.from_arrays(first, pa.array(keys.view(np.int64)))],
                names=["text_key", "needed", "in_head", "shingles"])
    return gather


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """The sizes of all intersections."""
    tokens, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = count[column] > 1
    number = np.cumsum(count > 1) - 1
    row, column = row[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float64)
    for begin in range(0, int(number[-1]) + 1, COLUMNS):
        a, b = np.searchsorted(column, [begin, begin + COLUMNS])
        matrix = np.zeros((len(sets), COLUMNS), np.float32)
        matrix[row[a:b], column[a:b] - begin] = 1
        total += matrix @ matrix.T
    return total


def _links(percent: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        """A spanning forest of the links between the documents of an opened pair of groups."""
        group = group.drop_duplicates("text_key")
        keys = group["text_key"].to_numpy()
        if len(keys) < 2:
            return pd.DataFrame({"a": keys[:0], "b": keys[:0]})
        sets = group["shingles"].tolist()
        n = np.array([len(s) for s in sets], np.float64)
        common = _overlaps(sets)
        linked = 100 * common >= percent * (n[:, None] + n[None, :] - common)
        unseen, found = np.ones(len(keys), bool), []
        for root in range(len(keys)):
            front = [root] if unseen[root] else []
            unseen[root] = False
            while front:
                new = np.flatnonzero(linked[front.pop()] & unseen)
                unseen[new] = False
                front += new.tolist()
                found += [(keys[root], keys[i]) for i in new]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")
    return compare


def _heads(sets: DataFrame, group_bits: int) -> DataFrame:
    """Each document's ``head`` in the order that puts shingles with more holders than a group last, by magnitude.

    No link depends on the order, as long as it is the same for all documents, so
    counts from a part of the texts are enough to choose it.
    """
    counted = sets.filter(F.pmod("text_key", F.lit(COUNTED)) == 0).select("text_key", F.explode("shingles").alias("token"))
    common = stage(counted.groupBy("token").agg(F.count("text_key").alias("holders")).filter(F.col("holders") * COUNTED > 2**group_bits)
                   .select("token", F.floor(F.log2("holders")).alias("magnitude")), "common")
    last = (sets.select("text_key", F.explode("shingles").alias("token")).join(common, "token")
            .groupBy("text_key").agg(F.sort_array(F.collect_list(F.struct("magnitude", "token")))["token"].alias("last")))
    shingles = F.when(F.col("last").isNull(), F.col("shingles")).otherwise(F.concat(F.array_except("shingles", "last"), "last"))
    return stage(sets.join(last, "text_key", "left").select("text_key", "needed", F.size("shingles").alias("size"),
                                                            F.slice(shingles, F.lit(1), F.col("in_head")).alias("head")), "heads")


def _may_link(tokens: DataFrame, percent: int) -> DataFrame:
    """The documents (text_key) whose heads share enough shingles with all documents of some range of sizes together.

    Linked sets of a and b shingles share percent * (a + b) / (100 + percent) or more.
    Those are in both heads except for as many as either set has beyond its head.
    """
    span = F.floor(F.log("size") * 10)
    held = tokens.groupBy("token", span.alias("span")).agg(F.min("size").alias("least"), F.max("size").alias("most"), F.count("text_key").alias("members"))
    alike = (tokens.withColumn("own", span).join(held, "token")
             .filter((F.col("most") * 100 >= F.col("size") * percent) & (F.col("least") * percent <= F.col("size") * 100))
             .filter("members > 1 OR span != own")
             .groupBy("text_key", "size", "needed", "span").agg(F.count("token").alias("shared"), F.min("least").alias("least"), F.max("most").alias("most")))
    size = F.col("size")
    partners = [F.greatest("least", size * percent / 100), F.least("most", size * 100 / percent)]
    # Beyond the head of a set of n are at most n * percent / 100 - n / 8 + 1.875.  All this is linear, so the ends of the range decide.
    bounds = [(size + b) * percent / (100 + percent) - n * (percent / 100 - 1 / 8) - 1.875 for b in partners for n in (size, b)]
    return alike.filter(F.col("shared") >= F.greatest("needed", F.least(*bounds))).select("text_key").distinct()


def _grouped(sets: DataFrame, percent: int, group_bits: int) -> tuple[DataFrame, DataFrame]:
    """The heads' shingles that two documents or more hold (text_key, needed, token), and the groups (text_key, grp, between).

    Documents that hold too few such shingles to have a link are in no group.  ``between`` numbers the
    groups that lie half a group further on; it is null where the most common shingle's
    documents fit in one group.  The order needs one light row per document.  A document's
    place in it is a running total over ranges, and a common shingle's documents fill several.
    """
    tokens = _heads(sets, group_bits).select("text_key", "needed", "size", F.explode("head").alias("token"))
    common = tokens.groupBy("token").agg(F.count("text_key").alias("holders")).filter("holders > 1")
    tokens = stage(tokens.join(common, "token"), "tokens")
    # The count in the upper bits, so the greatest value names the most common shingle.
    value = F.shiftleft(F.least("holders", F.lit(2**22)), 40) + F.shiftrightunsigned("token", 24)
    docs = (tokens.join(_may_link(tokens, percent), "text_key", "left_semi").groupBy("text_key").agg(F.max(value).alias("top"))
            .withColumn("place", F.xxhash64("top")).withColumn("all", F.lit(0)))
    ranges = F.least(F.lit(4096), F.shiftright("top", 40 + RANGE_BITS) + 1)
    docs = docs.withColumn("range", F.shiftrightunsigned("place", 50) * 4096 + F.pmod(F.col("text_key"), ranges))
    numbered = running_total(docs, "all", "range", ["place", "text_key"], F.lit(1), "number")
    between = F.when(F.shiftright("top", 40) > 2**group_bits, F.shiftright(F.col("number") + 2**group_bits // 2, group_bits))
    return tokens.drop("holders", "size"), stage(numbered.select("text_key", F.shiftright("number", group_bits).alias("grp"), between.alias("between")), "groups")


def _compared(opened: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The links among the documents (text_key) of each opened pair (one, two)."""
    return (opened.join(sets.select("text_key", "shingles"), "text_key")
            .groupBy("one", "two").applyInPandas(_links(percent), "a long, b long"))


def _open_groups(sets: DataFrame, percent: int, group_bits: int) -> DataFrame:
    """Links that join all linked documents, in steps at least."""
    tokens, groups = _grouped(sets, percent, group_bits)
    near = (groups.select("text_key", F.col("grp").alias("one"), F.col("grp").alias("two"))
            .union(groups.filter("between IS NOT NULL").select("text_key", "between", F.lit(-1).cast("long"))))
    joined = stage(components(_compared(near, sets, percent)), "joined")
    # Documents of a large cluster carry its name, all others 0.
    large = joined.groupBy("component").agg(F.count("node").alias("members")).filter(F.col("members") >= 2**group_bits)
    named = groups.join(joined.join(large, "component").select(F.col("node").alias("text_key"), F.col("component").alias("cluster")), "text_key", "left")
    tokens = stage(tokens.join(named.select("text_key", "grp", F.coalesce("cluster", F.lit(0)).alias("cluster")), "text_key"), "grouped")
    matrix = tokens.select("token", F.col("grp").alias("other"), F.col("cluster").alias("other_cluster")).distinct()
    held = tokens.select("token", "cluster").distinct()
    apart = (held.join(held.select("token", F.col("cluster").alias("other_cluster")), "token")
             .filter("cluster != other_cluster OR cluster = 0"))
    # A shingle that a group holds in two clusters counts twice: the bound is looser there, and still a bound.
    overlap = (tokens.join(apart, ["token", "cluster"]).join(matrix, ["token", "other_cluster"]).filter("grp != other")
               .groupBy("text_key", "grp", "other", "needed").agg(F.count("token").alias("shared")))
    opened = (overlap.filter("shared >= needed")
              .select("text_key", F.least("grp", "other").alias("one"), F.greatest("grp", "other").alias("two")))
    return joined.select(F.col("node").alias("a"), F.col("component").alias("b")).union(_compared(opened, sets, percent))


def _linked_texts(docs: DataFrame, shingle: int, percent: int, group_bits: int = GROUP_BITS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Each row's number of shingles, each distinct text that has any with its least doc_id, and the components of the linked ones."""
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    kind = dict(docs.dtypes)["doc_id"]
    sizes = stage(texts.mapInArrow(_sizes(shingle, percent), f"doc_id {kind}, text_key long, n_shingles long, needed long"), "sizes")
    buckets = recurrence.bucket_count(docs)
    shared = (recurrence.recurring(texts.select("text_key", "text").mapInArrow(_head_keys(shingle, percent, buckets), recurrence.PACKED), buckets)
              .select("owner", F.expr("octet_length(places) div 4").alias("shared")))
    first = sizes.filter("n_shingles > 0").groupBy("text_key", "needed").agg(F.min("doc_id").alias("first_id"))
    likely = (first.join(shared, F.col("text_key") == F.col("owner")).filter("shared >= needed")
              .select(F.col("text_key").alias("key"), "first_id"))
    one_each = (texts.join(likely, (F.col("text_key") == F.col("key")) & F.col("doc_id").eqNullSafe(F.col("first_id")))
                .select("text_key", "text").mapInArrow(_members(shingle, percent), "text_key long, needed long, in_head int, shingles array<long>"))
    together = components(_open_groups(stage(one_each, "sets"), percent, group_bits))
    named = (together.join(first, F.col("node") == F.col("text_key"))
             .select("node", "component", "first_id"))
    return sizes, first, named


def similar_documents(docs: DataFrame, shingle: int = 5, percent: int = 80, group_bits: int = GROUP_BITS) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``: the smallest doc_id reachable by links.

    Two documents are linked when their sets of ``shingle``-word shingles have a
    Jaccard similarity of ``percent`` hundredths or more; upper and lower case
    A-Z are the same.  Reads ``doc_id`` and ``text``; other columns play no part.
    A text with fewer words counts as one shingle; a null text or one without
    words has none and is alone.  Rows that repeat a document are linked.  A row
    without doc_id links like any other, and is its own null component if alone.
    An empty table gives an empty result.  Groups hold 2 to the power of
    ``group_bits`` documents; their size changes no result.
    """
    sizes, first, named = _linked_texts(docs, shingle, percent, group_bits)
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = first.join(named.join(names, "component").select("node", "component_id"), F.col("text_key") == F.col("node"), "left").select(
        F.col("text_key").alias("class_key"), F.coalesce("component_id", "first_id").alias("component_id"))
    return (sizes.join(classes, (F.col("text_key") == F.col("class_key")) & (F.col("n_shingles") > 0), "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def without_near_copies(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with exactly one row of each component of similar_documents: the least doc_id's, null last, then by text key.

    Components are told apart by their texts, so rows without doc_id lose their
    copies too, and rows that repeat a document leave one.  Texts without words
    are alone: they go only where a row repeats both doc_id and text.
    """
    sizes, first, named = _linked_texts(docs, shingle, percent)
    named = stage(named, "linked")
    chosen = (named.groupBy("component").agg(F.min(F.struct(F.col("first_id").isNull().alias("no_id"), "first_id", "node")).alias("best"))
              .select(F.col("best.node").alias("node")))
    others = named.select("node").join(chosen, "node", "left_anti")
    firsts = (first.join(others, F.col("text_key") == F.col("node"), "left_anti")
              .select(F.col("text_key").alias("first_key"), "first_id"))
    rows = sizes.groupBy("text_key", "doc_id").agg(F.max("n_shingles").alias("n_shingles"), F.count("text_key").alias("times"))
    kept = stage(rows.join(firsts, (F.col("text_key") == F.col("first_key")) & F.col("doc_id").eqNullSafe(F.col("first_id")), "left")
                 .filter("n_shingles = 0 OR first_key IS NOT NULL")
                 .select(F.col("text_key").alias("_key"), F.col("doc_id").alias("_id"),
                         F.expr("times > 1 AND (n_shingles > 0 OR doc_id IS NOT NULL)").alias("_repeated")), "kept")
    found = docs.join(kept, (F.xxhash64("text") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id")))
    # Only rows that stand more than once are dealt out by their key.
    return (found.filter("NOT _repeated").union(found.filter("_repeated").dropDuplicates(["_key", "_id"]))
            .select(*docs.columns))
