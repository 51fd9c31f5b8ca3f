"""Encoding texts with a SentencePiece model, and decoding the ids.

Where no piece of a model crosses from a word into the next whitespace marker,
the text can be cut before every run of markers, and each marked word has the
same ids wherever it stands.  A task keeps a table of the distinct marked words
it has met, segments each once, and joins the ids back by position.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

MARK = "▁"
_MARKED_WORD = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")
#: Characters of distinct words that a task keeps before it starts its table anew.
TABLE_CHARACTERS = 16 << 20


@lru_cache(maxsize=2)
def _processor(model: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model)


def model_bytes(spark: SparkSession, path: str) -> bytes:
    """The model file's content: a path on the driver, or a URI of a store that Spark can read."""
    if "://" not in path:
        with open(path, "rb") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


class WordTable:
    """The ids of each distinct marked word, segmented when first met."""

    def __init__(self, model: bytes):
        self.processor = _processor(model)
        pieces = map(self.processor.id_to_piece, range(self.processor.get_piece_size()))
        self.splits = not any(re.search(f"[^{MARK}]{MARK}", piece) for piece in pieces)
        probe = self.processor.encode("a", out_type=str)
        self.splits &= "".join(probe) == MARK + "a" and self.processor.decode(self.processor.encode("  a  b ")) == "  a  b "
        self.ids: dict[str, np.ndarray] = {}
        self.size = 0

    def _segment(self, word: str) -> np.ndarray:
        if word == MARK:
            ids = [self.processor.piece_to_id(MARK)]
        else:  # the library puts one marker before what it is given
            ids = self.processor.encode(word[1:])
        self.size += len(word)
        self.ids[word] = found = np.array(ids, np.int32)
        return found

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.empty(0, np.int32)
        if not self.splits:
            return np.array(self.processor.encode(text), np.int32)
        if self.size > TABLE_CHARACTERS:
            self.ids, self.size = {}, 0
        known = self.ids.get
        found = [i if (i := known(word)) is not None else self._segment(word)
                 for word in _MARKED_WORD.findall(MARK + text.replace(" ", MARK))]
        return np.concatenate(found)


def _encoder(model: bytes, column: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(model)
        for batch in batches:
            for begin in range(0, len(batch), 500):
                part = batch.slice(begin, 500)
                ids = [table.encode(text or "") for text in part[column].to_pylist()]
                offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids) if ids else np.empty(0, np.int32)))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], names=[*part.schema.names, "ids"])
    return encode


def encode(docs: DataFrame, model: bytes, column: str = "text") -> DataFrame:
    """Add ``ids``, the piece ids of a text column, without begin or end ids.

    A null or empty text has no ids.  The input must not have a column ``ids``.
    """
    if "ids" in (c.lower() for c in docs.columns):
        raise ValueError("the input already has a column ids")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(_encoder(model, column), f"{fields}, ids array<int>")


def _decoder(model: bytes, name: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = _processor(model)
        for batch in batches:
            for begin in range(0, len(batch), 500):
                part = batch.slice(begin, 500)
                texts = [processor.decode(ids) if ids else "" for ids in part["ids"].to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*part.schema.names, name])
    return decode


def decode(encoded: DataFrame, model: bytes, name: str = "decoded") -> DataFrame:
    """Add the text that the piece ids in ``ids`` stand for; no ids give an empty text."""
    if name.lower() in (c.lower() for c in encoded.columns):
        raise ValueError(f"the input already has a column {name}")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(_decoder(model, name), f"{fields}, `{name}` string")
