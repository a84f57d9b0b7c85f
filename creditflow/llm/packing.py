"""Packing documents into training windows of a fixed number of tokens.

Every task packs its own documents online by the sum-of-squares rule: a piece
goes where the sum of squared counts of open windows per fill level becomes
least, which keeps the levels varied, so that later pieces find exact fits.
Only documents longer than a window are cut, and at the end of a task those in
windows that are still open, so at most one window per task has room left.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from creditflow.llm.encoding import text_encoder


@dataclass(frozen=True, slots=True)
class Piece:
    """Token ids of one document from ``start`` on."""

    doc_id: object
    start: int
    ids: bytes
    doc_tokens: int

    def __len__(self) -> int:
        return len(self.ids) // 4

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return replace(self, ids=self.ids[: 4 * at]), replace(self, start=self.start + at, ids=self.ids[4 * at :])


class WindowPacker:
    """Sum-of-squares packing into windows of ``size`` tokens. Full windows come out at once."""

    def __init__(self, size: int):
        self.size = size
        self.counts = np.zeros(size + 1, np.int64)  # open windows per fill level
        self.open: dict[int, list[list[Piece]]] = {}

    def _level_for(self, length: int) -> int:
        """The fill level to use; 0 for a new window. A full window leaves the count."""
        size, counts = self.size, self.counts
        old = counts[1 : size - length + 1]
        new = counts[length + 1 : size + 1]
        change = np.where(old > 0, new - old, size * size + counts.sum())
        if len(change):
            change[-1] -= old[-1] > 0  # an exact fit adds no open window
            best = len(change) - 1 - int(np.argmin(change[::-1]))  # of equal ones the fullest
            if old[best] > 0 and change[best] < counts[length]:
                return best + 1
        return 0

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        while len(piece) >= self.size:
            full, piece = piece.cut(self.size)
            yield [full]
        if not len(piece):
            return
        level = self._level_for(len(piece))
        window: list[Piece] = []
        if level:
            window = self.open[level].pop()
            self.counts[level] -= 1
        window.append(piece)
        level += len(piece)
        if level == self.size:
            yield window
        else:
            self.open.setdefault(level, []).append(window)
            self.counts[level] += 1

    def finish(self) -> Iterator[list[Piece]]:
        """Close the open windows: keep the fullest, and cut the pieces of the others to fill them."""
        rest = [(level, window) for level in sorted(self.open) for window in self.open[level]]
        pieces: list[Piece] = []
        low = 0
        while rest:
            level, window = rest.pop()
            while level < self.size and (pieces or low < len(rest)):
                if not pieces:
                    pieces = rest[low][1]
                    low += 1
                piece = pieces.pop()
                if len(piece) > self.size - level:
                    piece, later = piece.cut(self.size - level)
                    pieces.append(later)
                window.append(piece)
                level += len(piece)
            yield window
            if low == len(rest):
                rest, low = [(sum(map(len, pieces)), pieces)] if pieces else [], 0
                pieces = []


def pack_documents(
    docs: DataFrame, tokenizer: str, window: int = 1024, end_id: int = 0, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Pack all documents into windows; one row per piece of a document.

    Each document is its token ids and then ``end_id``; a null or empty text is
    ``end_id`` alone. ``start`` counts the document's ids before the piece, ``ids``
    holds the piece as little-endian unsigned 32-bit values, ``doc_tokens`` the
    document's ids in all, and ``offset`` the piece's place in window
    ``sequence_id``. Repeated rows are packed each time. An empty table gives no rows.
    """
    end = np.array([end_id], "<u4").tobytes()
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    longs = ("start", "doc_tokens", "sequence_id", "offset")
    schema = StructType(
        [StructField("doc_id", rows.schema["doc_id"].dataType)]
        + [StructField(x, LongType()) for x in longs]
        + [StructField("ids", BinaryType())]
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = text_encoder(tokenizer), WindowPacker(window)
        sequence = TaskContext.get().partitionId() << 33
        out: list[tuple] = []
        id_type = None

        def place(windows: Iterator[list[Piece]]) -> None:
            nonlocal sequence
            for pieces in windows:
                offset = 0
                for piece in pieces:
                    out.append((piece.doc_id, piece.start, piece.doc_tokens, sequence, offset, piece.ids))
                    offset += len(piece)
                sequence += 1

        def written() -> pa.RecordBatch:
            types = [id_type, *[pa.int64()] * 4, pa.binary()]
            columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)]
            out.clear()
            return pa.RecordBatch.from_arrays(columns, schema.names)

        for batch in batches:
            id_type = batch.column(0).type
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                for key, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1).to_pylist()), strict=True):
                    place(packer.add(Piece(key, 0, ids + end, len(ids) // 4 + 1)))
                if out:
                    yield written()
        place(packer.finish())
        if out:
            yield written()

    return rows.mapInArrow(pack, schema)
