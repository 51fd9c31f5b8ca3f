"""Finding keys that occur more than once among billions, packed as arrays.

A row per key would cost a multiple of the key itself in the shuffle, and a
frequent key would fill one task.  Here a task packs its keys into one array
for each range of key values.  A key that repeats within the packed rows is
settled on the spot and sent once, as a witness, so a key's share of the
shuffle grows with the number of packed arrays, not with its occurrences.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketmart.operators.joins import plan_size

PACKED = "bucket int, keys binary, owners binary, places binary"
FOUND = "owner long, places binary"
_SCHEMA = pa.schema([("bucket", pa.int32()), ("keys", pa.binary()), ("owners", pa.binary()), ("places", pa.binary())])
#: Bytes of input for each range of key values at most.
RANGE_BYTES = 128 << 20
#: Owner of a witness: a key whose occurrences are settled already.
_NOBODY = 0


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once; which are a later occurrence of their value."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    repeated, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    later[order[1:][same]] = True
    return repeated, later


def _dealt(number: np.ndarray, parts: list[np.ndarray | None], buckets: int) -> list[tuple]:
    """A row for each bucket that ``number`` falls into, with its share of the parts, their order kept."""
    bucket = ((number >> np.uint64(33)) % np.uint64(buckets)).astype(np.uint16 if buckets < 65536 else np.uint32)
    order = np.argsort(bucket, kind="stable")
    values, at = np.unique(bucket[order], return_index=True)
    parts = [None if p is None else p[order] for p in parts]
    return [(value, *(b"" if p is None else p[begin:end].tobytes() for p in parts))
            for value, begin, end in zip(values.tolist(), at, [*at[1:], len(order)])]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(_SCHEMA)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _SCHEMA.types)], schema=_SCHEMA)


def pack(keys: np.ndarray, owners: np.ndarray, places: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """Pack key occurrences, each with its owner (a row's long id, not 0) and its place there."""
    repeated, later = _repeated(keys)
    yield _batch(_dealt(keys[~later], [keys[~later], np.where(repeated, _NOBODY, owners)[~later], places[~later]], buckets)
                 + _dealt(owners[repeated].view(np.uint64), [None, owners[repeated], places[repeated]], buckets))


def _joined(group: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(group[name].to_pylist()), kind)


def _found(buckets: int) -> Callable[[pa.Table], pa.Table]:
    def find(group: pa.Table) -> pa.Table:
        """The occurrences of one bucket's repeated keys, dealt anew by owner."""
        settled = pa.compute.equal(pa.compute.binary_length(group["keys"]), 0)
        keyed, settled = group.filter(pa.compute.invert(settled)), group.filter(settled)
        repeated, _ = _repeated(_joined(keyed, "keys", np.uint64))
        repeated &= _joined(keyed, "owners", np.int64) != _NOBODY
        owners = np.concatenate([_joined(keyed, "owners", np.int64)[repeated], _joined(settled, "owners", np.int64)])
        places = np.concatenate([_joined(keyed, "places", np.uint32)[repeated], _joined(settled, "places", np.uint32)])
        return dealt_by_owner(owners, places, buckets)
    return find


def dealt_by_owner(owners: np.ndarray, places: np.ndarray, buckets: int) -> pa.Table:
    """Found places (uint32) packed for ``by_owner``."""
    return pa.Table.from_batches([_batch(_dealt(owners.view(np.uint64), [None, owners, places], buckets))])


def _gathered(group: pa.Table) -> pa.Table:
    """One row for each owner."""
    owners, places = _joined(group, "owners", np.int64), _joined(group, "places", np.uint32)
    order = np.argsort(owners, kind="stable")
    values, at = np.unique(owners[order], return_index=True)
    places = places[order]
    return pa.table([pa.array(values, pa.int64()),
                     pa.array([places[b:e].tobytes() for b, e in zip(at, [*at[1:], len(order)])], pa.binary())],
                    names=["owner", "places"])


def bucket_count(df: DataFrame) -> int:
    """Ranges of key values: one per shuffle partition, and more where the input is too large for that."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), plan_size(df) // RANGE_BYTES)


def by_owner(packed: DataFrame) -> DataFrame:
    """``owner`` and its ``places`` (packed uint32) from tables of ``dealt_by_owner``."""
    return packed.groupBy("bucket").applyInArrow(_gathered, FOUND)


def recurring(packed: DataFrame, buckets: int) -> DataFrame:
    """``owner`` and ``places`` (packed uint32): where the keys stand that occur at least twice."""
    return by_owner(packed.groupBy("bucket").applyInArrow(_found(buckets), PACKED))
