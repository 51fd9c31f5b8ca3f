"""A trie of the turns that conversations begin with, with totals over every subtree.

A node stands for the first turns of all conversations that share them, and
belongs to the least of these, so each conversation owns one run of nodes.
Totals travel upwards in time-forward order: a shard holds the nodes of
neighbouring conversations, Spark sorts them by falling depth, spilling to disk
where it must, and a queue ordered the same way holds what children have sent
until their parent comes up.  A shard root's parent lies in another shard.  Its
totals belong to all nodes above it, which are the first turns of the
conversation that owns it, so they are handed to these along the conversation.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketmart.llm.common import stage

#: Turns put in order together; turns of a conversation summed together, and depths and conversation ids of a shard.
ORDERED = 50_000
STRETCH = 1000
#: Ends of conversations hashed together, and parts that the children of a node are spread over.
ENDS = 4096
SALTS = 64


def numbered(turns: DataFrame, order: list[str]) -> DataFrame:
    """``turns`` with ``place``, from 1: its place among the rows of its conv_id (not null) by ``order``, nulls first.

    The rows are sorted in ranges over all conversations, so a long one is spread over several.
    """
    ranges = max(8, turns.count() // ORDERED)
    rows = stage(turns.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(ranges, "conv_id", *order, "_tie")
                 .sortWithinPartitions("conv_id", *order).drop("_tie").withColumn("_at", F.monotonically_increasing_id()), "ordered-turns")
    rows = rows.withColumn("_range", F.shiftright("_at", 33))
    earlier = Window.partitionBy("conv_id").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy("conv_id", "_range").agg(F.min("_at").alias("_from"), F.count("_at").alias("_rows"))
             .select("conv_id", "_range", (F.col("_from") - F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - 1).alias("_first")))
    return (rows.join(parts, ["conv_id", "_range"]).withColumn("place", F.col("_at") - F.col("_first"))
            .drop("_at", "_range", "_first"))


def _sums(rows: DataFrame, columns: list[str], later: bool) -> DataFrame:
    """Replace each column by its sum over a conversation's turns up to this one, or over the later ones."""
    sign = -1 if later else 1
    rows = rows.withColumn("_stretch", F.floor(F.col("place") / STRETCH) * sign).withColumn("_order", F.col("place") * sign)
    inside = Window.partitionBy("conv_id", "_stretch").orderBy("_order").rowsBetween(Window.unboundedPreceding, -1 if later else 0)
    before = Window.partitionBy("conv_id").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    nothing = F.lit(0)
    base = rows.groupBy("conv_id", "_stretch").agg(*[F.sum(c).alias(f"_{c}") for c in columns]).select(
        "conv_id", "_stretch", *[F.coalesce(F.sum(f"_{c}").over(before), nothing).alias(f"_{c}") for c in columns])
    kept = [c for c in rows.columns if c not in (*columns, "_order")]
    return (rows.select(*kept, *[F.coalesce(F.sum(c).over(inside), nothing).alias(c) for c in columns])
            .join(base, ["conv_id", "_stretch"])
            .select(*[c for c in kept if c != "_stretch"], *[(F.col(c) + F.col(f"_{c}")).alias(c) for c in columns]))


def _key(place: Column, a: Column, b: Column) -> Column:
    return F.md5(F.concat_ws(",", place.cast("string"), a.cast("string"), b.cast("string")))


def _prefixes(turns: DataFrame) -> DataFrame:
    """conv_id, place, node, parent, bytes: a row for each turn; ``node`` names it and all turns before it.

    The name is a digest of the sums of the turns' digests, each taken with its place.
    """
    part = F.sha2(F.concat_ws(":", F.col("place").cast("string"), F.octet_length("role").cast("string"), "role", "text"), 256)
    rows = turns.select("conv_id", "place", F.octet_length("text").cast("long").alias("bytes"), part.alias("part"))
    lanes = [F.conv(F.substring("part", at, 15), 16, 10).cast("decimal(38,0)") for at in (1, 16)]
    rows = rows.select("conv_id", "place", "bytes", *[c.alias(n) for c, n in zip(lanes * 2, ("own_a", "own_b", "a", "b"))])
    return _sums(rows, ["a", "b"], later=False).select(
        "conv_id", "place", _key(F.col("place"), F.col("a"), F.col("b")).alias("node"),
        _key(F.col("place") - 1, F.col("a") - F.col("own_a"), F.col("b") - F.col("own_b")).alias("parent"), "bytes")


_TOTALS = "node string, conv_id long, place long, leaves long, saved long"


def _send_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals of every node within its shard, and those of shard roots, without node but with their conversation and depth."""
    queue: list[tuple] = []
    shard = None

    def unclaimed(up_to: tuple | None) -> Iterator[tuple]:
        while queue and (up_to is None or queue[0][:2] < up_to):
            yield None, *heapq.heappop(queue)[2:]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.string(), *[pa.int64()] * 4]
        return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 5, kinds)],
                               names=["node", "conv_id", "place", "leaves", "saved"])

    for batch in batches:
        out: list[tuple] = []
        columns = (batch[c].to_pylist() for c in ("owners", "depths", "depth", "node", "parent", "conv_id", "leaves", "saved"))
        for owners, depths, depth, node, parent, conv_id, leaves, saved in zip(*columns):
            if (owners, depths) != shard:
                out += unclaimed(None)
                shard = owners, depths
            turn = -depth, node
            out += unclaimed(turn)
            while queue and queue[0][:2] == turn:
                *_, more_leaves, more_saved = heapq.heappop(queue)
                leaves, saved = leaves + more_leaves, saved + more_saved
            out.append((node, None, None, leaves, saved))
            if parent is not None:
                heapq.heappush(queue, (1 - depth, parent, conv_id, depth, leaves, saved))
        yield table(out)
    yield table(list(unclaimed(None)))


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each node of the texts that stand in order, joined by commas."""
    current, digest = None, None
    for batch in batches:
        done = []
        for node, text in zip(batch["node"].to_pylist(), batch["text"].to_pylist()):
            if node == current:
                digest.update(b",")
            else:
                if current is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = node, hashlib.sha256()
            digest.update(text.encode())
        yield pa.record_batch([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)], names=["node", "ends_sha256"])
    if current is not None:
        yield pa.record_batch([pa.array([current]), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])


def _ends(rows: DataFrame) -> DataFrame:
    """For each node where conversations end, the SHA-256 of their ids."""
    last = rows.groupBy("conv_id").agg(F.max_by("node", "place").alias("node"))
    ids = F.array_sort(F.collect_list("conv_id")).cast("array<string>")
    parts = last.groupBy("node", F.floor(F.col("conv_id") / ENDS).alias("part")).agg(F.array_join(ids, ",").alias("text"))
    return parts.repartition("node").sortWithinPartitions("node", "part").select("node", "text").mapInArrow(
        _hashed, "node string, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each distinct beginning of conversations, the empty one included.

    Reads ``conv_id`` (a whole number), ``turn``, ``role`` and ``text`` of ``turns``;
    ``conversations`` may list ids (``conv_id``) of which some have no turns.
    Turns go by number, those without one first, and turns that share a number
    by role and text; repeated rows are turns of their own.  Null roles and texts
    are empty, rows without conv_id play no part, and neither do other columns.
    Without conversations there are no nodes.

    Returns ``conv_id`` (the least that begins so), ``depth`` in turns,
    ``parent_conv_id`` (null for the root), ``n_convs`` that begin so,
    ``n_children``, ``n_leaves`` below or at the node, ``saved_tokens`` (text bytes
    that sharing saves in the subtree) and ``ends_sha256`` (of the comma-joined ids
    of the conversations that end here).
    """
    def ids(table: DataFrame) -> DataFrame:
        return table.select(F.col("conv_id").cast("long").alias("conv_id")).filter("conv_id IS NOT NULL").distinct()

    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")).filter("conv_id IS NOT NULL")
    known = ids(turns) if conversations is None else ids(turns).union(ids(conversations)).distinct()
    start = _key(F.lit(0), F.lit(0), F.lit(0))
    beginnings = known.select("conv_id", F.lit(0).cast("long").alias("place"), start.alias("node"),
                              F.lit(None).cast("string").alias("parent"), F.lit(0).cast("long").alias("bytes"))
    rows = stage(_prefixes(numbered(rows, ["turn", "role", "text"])).union(beginnings), "beginnings")

    nodes = stage(rows.groupBy("node", F.col("place").alias("depth"), "parent").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("bytes").alias("bytes"))
        .withColumn("salt", F.pmod(F.xxhash64("node"), F.lit(SALTS))), "nodes")
    # A node with many children is looked up by parts of them, never by all in one place.
    parts = nodes.filter("parent IS NOT NULL").groupBy("parent", "salt").agg(F.count("node").alias("children"))
    children = parts.groupBy(F.col("parent").alias("node")).agg(F.sum("children").alias("n_children"))
    parents = parts.join(nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent").drop("children")
    nodes = stage(nodes.join(children, "node", "left").join(parents, ["parent", "salt"], "left")
                  .withColumn("n_children", F.coalesce("n_children", F.lit(0))), "linked-nodes")

    shards = nodes.select(F.floor(F.col("conv_id") / STRETCH).alias("owners"), F.floor(F.col("depth") / STRETCH).alias("depths"),
                          "depth", "node", "parent", "conv_id", (F.col("n_children") == 0).cast("long").alias("leaves"),
                          ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    sent = stage(shards.repartition("owners", "depths").sortWithinPartitions("owners", "depths", F.desc("depth"), "node")
                 .mapInArrow(_send_up, _TOTALS), "subtree-totals")
    within = sent.filter("node IS NOT NULL").select("node", F.col("leaves").alias("own_leaves"), F.col("saved").alias("own_saved"))
    outside = sent.filter("node IS NULL").drop("node")
    passed = _sums(rows.select("conv_id", "place", "node").join(outside, ["conv_id", "place"], "left").fillna(0, ["leaves", "saved"]),
                   ["leaves", "saved"], later=True)
    above = passed.filter("leaves > 0 OR saved > 0").groupBy("node").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))

    def total(name: str) -> Column:
        return (F.col(f"own_{name}") + F.coalesce(name, F.lit(0))).cast("long")

    return nodes.join(within, "node").join(above, "node", "left").join(_ends(rows), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", total("leaves").alias("n_leaves"),
        total("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
