"""Groups of documents with the same text, by merging sorted runs of text digests.

Every task sorts the digests of its rows into runs in which a text stands once,
with its number of rows and the row to keep.  The runs then meet in rounds: a
place holds a range of the digests, cuts it into equal parts, and exchanges them
with the places that differ from it in one digit of their number.  Each round
merges what comes together, so a text with many copies shrinks at every level,
and in the end each place holds every run's share of one small range.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmart.llm.common import stage

#: Places that exchange with each other in a round, and distinct texts that a place ends up with.
FAN = 8
RUN_ROWS = 100_000
#: Parts that the rows of one text are spread over when they learn their group.
SALTS = 64
#: An entry of a run: 32 bytes of digest, the rank and number of the row to keep, rows, and the parts that hold them.
_ENTRY = np.dtype([("digest", "u8", 4), ("rank", "i8"), ("row", "i8"), ("count", "i8"), ("salts", "u8")])
_RUN = "place long, entries binary"
_GROUPS = "digest binary, keep_row long, keep_rank long, group_size long, salts array<int>"


def folded(text: Column) -> Column:
    """The text with A to Z in lower case and everything else as it is; null is empty."""
    text = F.coalesce(text, F.lit(""))
    upper = "".join(map(chr, range(65, 91)))
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))


def _merged(entries: np.ndarray) -> np.ndarray:
    """One entry for each text, in order; the whole digests are compared, and the least (rank, row) stays."""
    if not len(entries):
        return entries
    digest = entries["digest"]
    entries = entries[np.lexsort((entries["row"], entries["rank"], *(digest[:, i] for i in (3, 2, 1, 0))))]
    digest = entries["digest"]
    first = np.flatnonzero(np.concatenate([[True], (digest[1:] != digest[:-1]).any(axis=1)]))
    out = entries[first]
    out["count"] = np.add.reduceat(entries["count"], first)
    out["salts"] = np.bitwise_or.reduceat(entries["salts"], first)
    return out


def _parts(entries: np.ndarray, place: int, level: int, rounds: int) -> Iterator[tuple[int, bytes]]:
    """What a place sends in a round: by the digit of the digest for this level, the part for each partner."""
    scale = FAN ** (rounds - 1 - level)
    digit = (entries["digest"][:, 0] >> np.uint64(16)) % np.uint64(FAN**rounds) // np.uint64(scale) % np.uint64(FAN)
    own = place // scale % FAN
    for d in np.unique(digit).astype(int).tolist():
        yield place + (d - own) * scale, entries[digit == d].tobytes()


def _first_runs(rounds: int, run_rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def run() -> pa.RecordBatch:
            entries = _merged(np.concatenate(held))
            place = int(entries["row"][0]) % FAN**rounds if len(entries) else 0
            sent = list(_parts(entries, place, 0, rounds))
            return pa.record_batch([pa.array([p for p, _ in sent], pa.int64()), pa.array([e for _, e in sent], pa.binary())],
                                   names=["place", "entries"])

        for batch in batches:
            new = np.zeros(len(batch), _ENTRY)
            if len(batch):
                new["digest"] = np.frombuffer(b"".join(batch["digest"].to_pylist()), ">u8").reshape(-1, 4)
            for name in ("rank", "row"):
                new[name] = batch[name].to_numpy()
            new["count"] = 1
            new["salts"] = np.uint64(1) << batch["salt"].to_numpy().astype(np.uint64)
            held.append(new)
            if sum(map(len, held)) >= run_rows:
                yield run()
                held = []
        if held:
            yield run()
    return sort


def _exchange(level: int, rounds: int) -> Callable[[pa.Table], pa.Table]:
    """Merge what a place has received; send it on, or give its groups of several rows after the last round."""
    def merge(table: pa.Table) -> pa.Table:
        entries = _merged(np.frombuffer(b"".join(table["entries"].to_pylist()), _ENTRY))
        if level < rounds:
            sent = list(_parts(entries, table["place"][0].as_py(), level, rounds))
            return pa.table([pa.array([p for p, _ in sent], pa.int64()), pa.array([e for _, e in sent], pa.binary())],
                            names=["place", "entries"])
        entries = entries[entries["count"] > 1]
        salts = [[s for s in range(SALTS) if bits >> s & 1] for bits in entries["salts"].tolist()]
        return pa.table([pa.array([d.tobytes() for d in entries["digest"].astype(">u8")], pa.binary()), pa.array(entries["row"]),
                         pa.array(entries["rank"]), pa.array(entries["count"]), pa.array(salts, pa.list_(pa.int32()))],
                        names=["digest", "keep_row", "keep_rank", "group_size", "salts"])
    return merge


def equal_texts(docs: DataFrame, keep: str = "smallest", run_rows: int = RUN_ROWS) -> DataFrame:
    """Each row's group of equal texts: doc_id, keep_id, group_size, kept, text_sha256.

    Reads ``doc_id`` (a whole number) and ``text``; other columns play no part.
    Texts are equal when they are the same but for the case of A to Z; a null
    text is an empty one.  Of each group exactly one row is ``kept``: the one
    with the smallest id, or the largest with ``keep='largest'``.  Rows without
    id come last in either case, and of rows that share id and text one stays.
    ``keep_id`` is the id of the row that stays, null if it has none.  Long texts
    count whole.  An empty table gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    doc_id = F.col("doc_id").cast("long")
    rank = doc_id if keep == "smallest" else F.bitwise_not(doc_id)
    rows = docs.select("doc_id", F.unhex(F.sha2(folded(F.col("text")), 256)).alias("digest"),
                       F.coalesce(rank, F.lit(2**63 - 1)).alias("rank"), F.monotonically_increasing_id().alias("row"))
    rows = stage(rows.withColumn("salt", F.pmod(F.xxhash64("row"), F.lit(SALTS)).cast("int")), "text-digests")
    rounds, count = 1, rows.count()
    while FAN**rounds * run_rows < count:
        rounds += 1
    runs = rows.select("digest", "rank", "row", "salt").mapInArrow(_first_runs(rounds, run_rows), _RUN)
    for level in range(1, rounds + 1):
        runs = runs.groupBy("place").applyInArrow(_exchange(level, rounds), _GROUPS if level == rounds else _RUN)
    # A group's row goes to the parts that hold its copies only, so no part gets all copies of a frequent text.
    groups = runs.withColumn("salt", F.explode("salts")).drop("salts")
    back = F.col("keep_rank") if keep == "smallest" else F.bitwise_not("keep_rank")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id").cast("long")).when(F.col("keep_rank") != 2**63 - 1, back)
    return rows.join(groups, ["digest", "salt"], "left").select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep_row") == F.col("row"), F.lit(True)).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
