"""Pack tokenised documents into fixed-length training sequences.

Sum-of-squares packing: each piece goes where the sum, over residual gaps, of
the squared number of open sequences with that gap becomes smallest.  That
keeps a varied stock of gaps, so later pieces find one that they fill.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from cohortflow.llm.common import read_table, text_slices

CAPACITY = 2048
END_ID = 0
#: Documents that one packing task places; each task leaves a few sequences part empty.
DOCUMENTS_PER_TASK = 40_000
#: Words whose token ids a Python worker remembers.
REMEMBERED_WORDS = 350_000


class WordIds(dict):
    """Token ids of each word, as little-endian unsigned 32-bit numbers.

    The vocabulary's pre-tokenizer never joins across a space or a line feed,
    so the ids of a text are those of its words in a row.
    """

    def __init__(self, definition: str):
        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_str(definition)
        self.merge = self.tokenizer.model.tokenize

    def __missing__(self, word: str) -> bytes:
        """ASCII letters with one mark behind them are two parts.  Plain letters in
        lower case need no normalising, so the merges run on them directly."""
        stem, mark = word[:-1], word[-1]
        if mark in ".,!" and word.isascii() and stem.isalpha():
            found = self[stem] + self[mark]
        elif word.isascii() and word.isalpha():
            lower = word.lower()
            found = self[lower] if lower != word else self._packed([t.id for t in self.merge(word)])
        else:
            found = self._packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        if len(self) < REMEMBERED_WORDS:
            self[word] = found
        return found

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_worker_tokenizer: dict[str, WordIds] = {}


def _tokenizer(definition: str) -> WordIds:
    """One tokenizer per Python worker, so its remembered words serve later tasks."""
    if definition not in _worker_tokenizer:
        _worker_tokenizer.clear()
        _worker_tokenizer[definition] = WordIds(definition)
    return _worker_tokenizer[definition]


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY,
                 end_id: int = END_ID) -> DataFrame:
    """Tokenise each document, end it with ``end_id`` and cut it where it exceeds ``capacity``.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of
    the document before it), ``length``, ``ids_crc32`` and ``row`` (a running
    number within the reading task).  A null text counts as empty and so gives
    one piece that holds only the end id.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType),
        T.StructField("piece", T.IntegerType()),
        *(T.StructField(n, T.LongType()) for n in ("start", "length", "ids_crc32", "row")),
    ])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, row = _tokenizer(definition.value), 0
        for part, texts in text_slices(batches):
            source, piece, start, length, crc = [], [], [], [], []
            for i, text in enumerate(texts):
                ids = tokenizer.encode(text) + struct.pack("<I", end_id)
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    body = ids[at : at + 4 * capacity]
                    source.append(i), piece.append(k), start.append(at // 4)
                    length.append(len(body) // 4), crc.append(zlib.crc32(body))
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(source)), pa.array(piece, pa.int32()),
                 *(pa.array(x, pa.int64()) for x in (start, length, crc, range(row, row + len(piece))))],
                names=schema.names)
            row += len(piece)

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, placed in the given order.

    ``count[g]`` is the number of open sequences with ``g`` free ids.  Moving a
    sequence from gap ``g`` to ``g - s`` changes the sum of squares by
    ``2 * (count[g - s] - count[g]) + 2``; full sequences are not counted, and a
    new sequence starts from gap ``capacity``.  Ties go to the fullest sequence.
    """
    count = np.zeros(capacity + 1, dtype=np.int64)
    open_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset, used = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i, size in enumerate(lengths.tolist()):
        change = count[: capacity - size + 1] - count[size:]
        fits = count[size:] > 0
        fits[-1] = True
        left = int(np.where(fits, change, np.iinfo(np.int64).max).argmin())
        gap = left + size
        if gap == capacity:
            number, used = used, used + 1
        else:
            number = open_by_gap[gap].pop()
            count[gap] -= 1
        if left:
            open_by_gap[left].append(number)
            count[left] += 1
        sequence[i], offset[i] = number, capacity - gap
    return sequence, offset


def pack(pieces: DataFrame, n_documents: int, capacity: int = CAPACITY) -> DataFrame:
    """Give each piece its ``sequence_id`` and ``offset``.

    Pieces are dealt at random over tasks of about :data:`DOCUMENTS_PER_TASK`
    documents, longest first within a task.  Only lengths and ids move; a piece
    of full length is a sequence by itself.
    """
    groups = max(1, -(-n_documents // DOCUMENTS_PER_TASK))
    schema = T.StructType([f for f in pieces.schema if f.name != "row"]
                          + [T.StructField(n, T.LongType()) for n in ("sequence_id", "offset")])

    def place_group(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "ids_crc32", "row"], ascending=False, kind="stable")
        sequence, offset = place(rows["length"].to_numpy(), capacity)
        return rows.assign(sequence_id=sequence + (int(key[0]) << 40), offset=offset)[schema.names]

    dealt = pieces.withColumn("task", F.pmod(F.xxhash64("ids_crc32", "row"), F.lit(groups)))
    return dealt.groupBy("task").applyInPandas(place_group, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY,
                   end_id: int = END_ID) -> DataFrame:
    """Tokenise and pack ``docs`` (``doc_id``, ``text``) into sequences of ``capacity`` ids.

    Repeated rows are packed as often as they occur; an empty table gives no
    pieces; other columns are ignored.
    """
    return pack(token_pieces(docs, tokenizer_file, capacity, end_id), docs.count(), capacity)


def packed_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Pack every document into as few 2048-token sequences as possible."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, source, "documents"), vocabulary)
