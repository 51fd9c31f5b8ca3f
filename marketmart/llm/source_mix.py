"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots, each worth one block of words.  Slot i looks at
the i-th van der Corput point and belongs to the source whose interval of the
cumulative weights holds that point, so at every moment each source is close
to its share.  A source's slots are ranked; slot k takes the k-th block of the
source's documents, which were shuffled by hash and cut into blocks of equal
size.  A source that owes more than it has starts its next pass over them.

Everything is DataFrame functions.  The only tables handled whole hold one row
per source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketmart.llm.common import WORD, running_total, stage

BITS = 48
ROWS_PER_BUCKET = 20_000
SLOTS_PER_BUCKET = 65_536


def source_targets(sized: DataFrame, weights: Sequence[float], share: float, most_passes: float) -> DataFrame:
    """One row per source: number, size, target.

    Sources in code-point order (null last) take ``weights`` in turn.  Together
    they get ``share`` times all words; a target stops at ``most_passes`` times
    the source's size, and what it leaves is shared by weight among the others.
    That is a common water level: target = min(limit, level * weight).
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    ranked = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("source_no", F.row_number().over(by_name) - 1)
              .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                 F.col("source_no") % len(weights) + 1))
              .withColumn("limit", F.col("source_size") * F.lit(float(most_passes)))
              .withColumn("wanted", F.sum("source_size").over(everything) * F.lit(float(share))))
    filled = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    return (ranked.withColumn("level", (F.col("wanted") - filled) / open_weight)
            .withColumn("target", F.least("limit", F.max("level").over(everything) * F.col("weight")))
            .select("source", "source_no", "source_size", "target", F.round("target").cast("long").alias("words")))


def _row() -> Column:
    """Names a document by its id and text; rows that repeat both share it."""
    return F.xxhash64("doc_id", "text")


def lay_out(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
            most_passes: float = 2.0) -> DataFrame:
    """One row per document: its size in words, its source's figures and its place in the source's shuffled line.

    Reads ``doc_id``, ``source`` and ``text``; other columns play no part.  A null
    text has no words, a null source is a source.  Rows that repeat a document
    each have their own place.
    """
    sized = stage(docs.select("doc_id", "source", _row().alias("row"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                              .cast("long").alias("size")), "mix-sizes")
    sources = stage(source_targets(sized, weights, share, most_passes), "mix-sources")
    buckets = max(64, sized.count() // ROWS_PER_BUCKET)
    order = F.xxhash64("doc_id", F.lit("mix"))
    line = (sized.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
            .drop("_source").withColumn("_order", order).withColumn("_bucket", F.pmod("_order", F.lit(buckets))))
    return stage(running_total(line, "source_no", "_bucket", ["_order", "row", "size"], F.col("size"), "start")
                 .drop("_order", "_bucket"), "mix-line")


def slot_schedule(line: DataFrame, block_words: int) -> DataFrame:
    """The slots: slot (their order), source_no, block (the slot's rank within its source).

    The first 2^m van der Corput points are the multiples of 2^-m in bit-reversed
    order.  The sources' intervals are made of whole cells of that size, one per
    block wanted, so every source gets exactly its blocks; a cell's slot is the
    cell's number with its bits reversed.
    """
    cells = (line.select("source_no", "words").distinct()
             .withColumn("blocks", F.ceil(F.col("words") / F.lit(block_words))).filter("blocks > 0")
             .withColumn("first", F.sum("blocks").over(Window.orderBy("source_no")) - F.col("blocks")))
    runs = cells.select("source_no", "first", "blocks", F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1, F.lit(SLOTS_PER_BUCKET).cast("long"))).alias("run"))
    last = F.least(F.col("run") + SLOTS_PER_BUCKET, F.col("blocks")) - 1
    slots = (runs.repartition("source_no", "run")
             .select("source_no", F.explode(F.sequence(F.col("first") + F.col("run"), F.col("first") + last)).alias("cell"))
             .withColumn("slot", F.conv(F.reverse(F.lpad(F.bin("cell"), BITS, "0")), 2, 10).cast("long"))
             .withColumn("_bucket", F.floor(F.col("slot") / F.lit(2.0 ** (BITS - 8))).cast("long")))
    return running_total(slots, "source_no", "_bucket", ["slot"], F.lit(1), "block").drop("cell", "_bucket")


def mixed_spans(line: DataFrame, block_words: int = 4096) -> DataFrame:
    """The mix itself: in slot order, the words ``first_word`` to ``first_word + n_words`` of a document.

    ``pass`` counts how often the source has been gone through before.
    """
    passes = F.ceil(F.col("words") / F.greatest("source_size", F.lit(1))).cast("long")
    begin = F.col("start") + F.col("pass") * F.col("source_size")
    taken = (line.filter("size > 0 AND words > 0")
             .withColumn("pass", F.explode(F.sequence(F.lit(0).cast("long"), passes - 1)))
             .withColumn("begin", begin).withColumn("end", F.least(F.col("begin") + F.col("size"), F.col("words")))
             .filter("end > begin"))
    block_words_ = F.lit(block_words).cast("long")
    parts = (taken.withColumn("block", F.explode(F.sequence(F.expr(f"begin div {block_words}"),
                                                            F.expr(f"(end - 1) div {block_words}"))))
             .withColumn("from", F.greatest("begin", F.col("block") * block_words_))
             .withColumn("to", F.least("end", (F.col("block") + 1) * block_words_)))
    return (parts.join(slot_schedule(line, block_words), ["source_no", "block"])
            .select("slot", "source_no", "doc_id", "row", "size", "start", "pass", (F.col("from") - F.col("begin")).alias("first_word"),
                    (F.col("to") - F.col("from")).alias("n_words")))


def words_taken(line: DataFrame, spans: DataFrame) -> DataFrame:
    """Each row of ``line`` with ``taken``, the words that the mix takes of it, repeats counted, and ``first_slot``.

    The first slot is where the document first comes up in the mix; null if it never does.
    """
    place = ["source_no", "start", "size"]  # unique among the documents that have words
    taken = spans.groupBy(*place).agg(F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot"))
    return line.join(taken, place, "left").withColumn("taken", F.coalesce("taken", F.lit(0)).cast("long"))


def mixed_documents(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """The documents in the order of the mix: one row for each pass that uses a document, columns as in ``docs``.

    A document stands where its first slot is.  Where a source's target ends
    inside a document, that row keeps only the words taken.
    """
    uses = (spans.groupBy("row", "source_no", "start", "pass", "size").agg(F.sum("n_words").alias("words"), F.min("slot").alias("slot"))
            .select("row", F.struct("words", "size", "slot", "start").alias("use")))
    once = docs.select(F.struct(*docs.columns).alias("doc"), _row().alias("row")).dropDuplicates(["row"])
    text, use = F.col("doc.text"), F.col("use")
    pieces = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    kept = (F.when(use["words"] >= use["size"], text)
            .otherwise(F.array_join(F.slice(pieces, F.lit(1), use["words"].cast("int")), "")))
    return (once.join(uses, "row").orderBy("use.slot", "use.start")
            .select(*[kept.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns]))
