"""A corpus as compressed files of token ids, in ascending order of document id.

The files are a Parquet dataset. Each row is a segment: some whole documents,
their ids and lengths, one frequency table, and blocks that decode on their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditflow.llm.encoding import text_encoder
from creditflow.llm.range_coding import Decoder, encode_block, scaled_frequencies

#: A segment ends with the document that reaches this many ids; a block holds this many at most.
SEGMENT_IDS = 4 << 20
BLOCK_IDS = 1 << 20

SEGMENTS = (
    "part long, first long, n_ids long, doc_ids array<long>, doc_tokens array<long>, "
    "symbols binary, shares binary, blocks array<binary>"
)


def _segment(part: int, first: int, doc_ids: list, pieces: list[bytes]) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(pieces), "<u4")
    symbols, shares = scaled_frequencies(ids)
    blocks = [encode_block(ids[k : k + BLOCK_IDS], symbols, shares) for k in range(0, len(ids), BLOCK_IDS)]
    row = {
        "part": pa.array([part], pa.int64()),
        "first": pa.array([first], pa.int64()),
        "n_ids": pa.array([len(ids)], pa.int64()),
        "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
        "doc_tokens": pa.array([[len(p) // 4 for p in pieces]], pa.list_(pa.int64())),
        "symbols": pa.array([symbols.astype("<u4").tobytes()]),
        "shares": pa.array([shares.astype("<u4").tobytes()]),
        "blocks": pa.array([blocks], pa.list_(pa.binary())),
    }
    return pa.RecordBatch.from_pydict(row)


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = 1, doc_id: str = "doc_id", text: str = "text"
) -> None:
    """Encode every text, add ``end_id`` to each, and write all ids to ``path``.

    A null or empty text is ``end_id`` alone. Documents are ordered by their
    (integer) id, nulls first; rows with equal ids stay next to each other.
    An empty table gives an empty dataset.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = text_encoder(tokenizer), TaskContext.get().partitionId()
        first, size, doc_ids, pieces = 0, 0, [], []
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.slice(at, 500)
                for key, ids in zip(rows.column(0).to_pylist(), encoder.encode(rows.column(1).to_pylist()), strict=True):
                    doc_ids.append(key)
                    pieces.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= SEGMENT_IDS:
                        yield _segment(part, first, doc_ids, pieces)
                        first, size, doc_ids, pieces = first + size, 0, [], []
        if pieces:
            yield _segment(part, first, doc_ids, pieces)

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, SEGMENTS).write.mode("overwrite").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: (doc_id, start, n_tokens, ids).

    ``start`` counts the ids of all documents before it. ``ids`` holds
    little-endian unsigned 32-bit values.
    """
    segments = spark.read.schema(SEGMENTS).parquet(path)
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per written partition, so the list is small whatever the corpus holds.
    offsets = parts.select("part", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("before"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = {name: batch.column(name)[k].as_py() for name in batch.schema.names}
                decoder = Decoder(np.frombuffer(row["symbols"], "<u4"), np.frombuffer(row["shares"], "<u4"))
                ids = b"".join(decoder.decode(b).astype("<u4").tobytes() for b in row["blocks"])
                sizes = np.array(row["doc_tokens"], np.int64)
                ends = np.cumsum(sizes)
                starts = ends - sizes
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(sizes), row["part"], np.int64)),
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(starts + row["first"]),
                        pa.array(sizes),
                        pa.array([ids[4 * a : 4 * b] for a, b in zip(starts, ends, strict=True)], pa.binary()),
                    ],
                    ["part", "doc_id", "place", "n_tokens", "ids"],
                )

    found = segments.mapInArrow(decode, "part long, doc_id long, place long, n_tokens long, ids binary")
    return found.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids"
    )
