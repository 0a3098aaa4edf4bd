"""Packing of tokenised documents into training sequences of one length.

Every partition packs its own documents as they come. A fixed number of windows
is open at any time; a piece of text goes into the window that it fills best.
If it fits in none, its head fills up the fullest window, which is emitted, and
the rest is placed again. At the end of the partition the open windows are
merged, and what is left is cut into sequences whose lengths are powers of two,
so no sequence needs padding. Memory is bounded by the open windows and one
document; there is no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.tokenizers_io import byte_level_encoder, read_tokenizer
from cohortkit.runtime import ship_package

SCHEMA = ("doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
          "offset bigint, ids binary")
_EMIT_BYTES = 4 << 20

#: (doc_id, start in the document, ids, tokens of the document)
Piece = tuple[int | None, int, np.ndarray, int]


class Windows:
    """The open windows of a partition; ``emit`` takes the pieces of a finished sequence."""

    def __init__(self, length: int, count: int, emit):
        self.length, self.emit = length, emit
        self.pieces: list[list[Piece]] = [[] for _ in range(count)]
        self.filled = [0] * count

    def add(self, piece: Piece) -> None:
        """Place a piece, cutting it where no open window has room for the whole."""
        doc, start, ids, total = piece
        while len(ids) >= self.length:
            self.emit([(doc, start, ids[:self.length], total)])
            start, ids = start + self.length, ids[self.length:]
        while len(ids):
            fitting = [(used, i) for i, used in enumerate(self.filled) if used + len(ids) <= self.length]
            used, i = max(fitting) if fitting else max((used, i) for i, used in enumerate(self.filled))
            head = ids[:self.length - used]
            self.pieces[i].append((doc, start, head, total))
            self.filled[i] += len(head)
            start, ids = start + len(head), ids[len(head):]
            if self.filled[i] == self.length:
                self.emit(self.pieces[i])
                self.pieces[i], self.filled[i] = [], 0

    def close(self) -> None:
        """Merge the open windows: the emptiest fill up the fullest; the last is cut at powers of two."""
        order = sorted(range(len(self.filled)), key=lambda i: -self.filled[i])
        stream = [piece for i in order for piece in self.pieces[i]]
        left = sum(self.filled)
        while left:
            size = min(self.length, 1 << (left.bit_length() - 1)) if left < self.length else self.length
            row, room = [], size
            while room:
                doc, start, ids, total = stream.pop(0)
                row.append((doc, start, ids[:room], total))
                if len(ids) > room:
                    stream.insert(0, (doc, start + room, ids[room:], total))
                room -= len(row[-1][2])
            self.emit(row)
            left -= size


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048, windows: int = 32,
                   end_id: int = 1) -> DataFrame:
    """Pack the texts of ``docs`` (doc_id, text) into sequences of ``length`` tokens.

    ``tokenizer`` is the JSON text of a byte-level BPE file; every document ends with
    ``end_id``. Returns one row per piece: doc_id, start (tokens of the document before
    it), length, doc_tokens, sequence_id, offset in the sequence, and ids as unsigned
    little-endian 32-bit integers. Each token lies in exactly one piece. A null or empty
    text is the end token alone; rows with equal or null doc_id are packed one by one;
    other columns are ignored; an empty table gives no rows.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_level_encoder(tokenizer)
        done: list[tuple] = []
        state = {"sequence": (TaskContext.get().partitionId() << 40), "bytes": 0}

        def emit(pieces: list[Piece]) -> None:
            offset = 0
            for doc, start, ids, total in pieces:
                done.append((doc, start, len(ids), total, state["sequence"], offset, ids.astype("<u4").tobytes()))
                offset += len(ids)
            state["sequence"] += 1
            state["bytes"] += 4 * offset

        def flush() -> pa.RecordBatch:
            columns = list(zip(*done, strict=True)) or [()] * 7
            types = [pa.int64()] * 6 + [pa.binary()]
            names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
            batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)
            done.clear()
            state["bytes"] = 0
            return batch

        open_windows = Windows(length, windows, emit)
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = np.append(encode(text.as_py() or ""), np.uint32(end_id))
                open_windows.add((doc.as_py(), 0, ids, len(ids)))
                if state["bytes"] > _EMIT_BYTES:
                    yield flush()
        open_windows.close()
        yield flush()

    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(pack, SCHEMA)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents of a folder; each piece comes with a checksum of its ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = pack_documents(docs, read_tokenizer("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
