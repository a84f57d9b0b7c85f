"""Draw documents that resemble a target collection, by hashed word features.

Words come from an untrained splitter over lower-cased text, with their byte
offsets. Runs of words fall into a fixed number of buckets. How much more
often the target fills a bucket than the corpus does is the bucket's gain; a
document weighs the sum over its features. Noise that depends on the document
alone then turns the best scores into a random draw by weight.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import PreTokenizedString, Regex, pre_tokenizers

#: Bytes of a text that are split at a time.
BLOCK = 1 << 20

_SPLIT = pre_tokenizers.Split(Regex(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "removed")
_WORD_BYTES = bytes(b for b in range(256) if b >= 0x80 or chr(b) in "0123456789abcdefghijklmnopqrstuvwxyz")


def split_words(text: str | None) -> Iterator[list[bytes]]:
    """The words of a text, block by block: runs of digits, letters a to z and characters beyond ASCII."""
    data = (text or "").encode().lower()
    at = 0
    while at < len(data):
        block = data[at : at + BLOCK]
        if at + BLOCK < len(data):
            block = block.rstrip(_WORD_BYTES)
        if block:
            split = PreTokenizedString(block.decode())
            _SPLIT.pre_tokenize(split)
            yield [block[start:end] for _, (start, end), _ in split.get_splits("original", "byte")]
        else:  # a single word longer than a block
            block = data[at : len(data) - len(data[at:].lstrip(_WORD_BYTES))]
            yield [block]
        at += len(block)


def feature_buckets(text: str | None, longest: int, buckets: int) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every run of 1 to ``longest`` words."""
    found, before, words = [], [], 0
    for block in split_words(text):
        words += len(block)
        block = before + block
        for size in range(1, longest + 1):
            first = max(0, len(before) - size + 1)  # runs that end in the words carried over are counted
            runs = block[first:] if size == 1 else [b" ".join(block[k : k + size]) for k in range(first, len(block) - size + 1)]
            found.append(np.fromiter(map(crc32, runs), np.uint32, len(runs)) % buckets)
        before = block[len(block) - longest + 1 :] if longest > 1 else []
    return words, np.concatenate(found) if found else np.zeros(0, np.uint32)


def hashed_features(docs: DataFrame, longest: int, buckets: int, doc_id: str, text: str) -> DataFrame:
    """``doc_id, n_words, n_features`` and the features' buckets as packed integers."""
    kind = np.min_scalar_type(buckets - 1)

    def read(batches):
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                found = [feature_buckets(t.as_py(), longest, buckets) for t in part.column("text")]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array([words for words, _ in found], pa.int64()),
                        pa.array([len(f) for _, f in found], pa.int64()),
                        pa.array([f.astype(kind).tobytes() for _, f in found], pa.binary()),
                    ],
                    ["doc_id", "n_words", "n_features", "features"],
                )

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(read, f"doc_id {id_type}, n_words long, n_features long, features binary")


def histogram(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features each bucket holds. Tasks count first, so one row per task and bucket moves."""
    kind = np.min_scalar_type(buckets - 1)

    def count(batches):
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for packed in batch.column(0):
                # Not bincount: its result would be as long as the histogram for every document.
                np.add.at(totals, np.frombuffer(packed.as_py(), kind), 1)
        filled = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(totals[filled])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    counted = features.select("features").mapInArrow(count, "bucket long, n long")
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row per bucket at most
        out[row.bucket] = row.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of both shares, one added to every bucket; rounded down."""
    s, t, buckets = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array(
        [
            math.floor(1000 * math.log((float(b) + 1) * (s + buckets) / ((float(a) + 1) * (t + buckets))))
            for a, b in zip(corpus, target, strict=True)
        ],
        np.int64,
    )


def _weighed(features: DataFrame, gains: np.ndarray) -> DataFrame:
    kind = np.min_scalar_type(len(gains) - 1)

    def weigh(batches):
        for batch in batches:
            weights = [int(gains[np.frombuffer(f.as_py(), kind)].sum()) for f in batch.column("features")]
            yield batch.drop_columns("features").append_column("weight", pa.array(weights, pa.int64()))

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in features.schema if f.name != "features"]
    return features.mapInArrow(weigh, ", ".join([*fields, "weight long"]))


def draw_noise(seed: str, doc_id: str = "doc_id") -> Column:
    """Gumbel noise in thousandths, from a hash of the seed and the id. A null id counts as an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share))).cast("long")


def resample(
    docs: DataFrame,
    target: DataFrame,
    folder: str,
    percent: int = 10,
    longest: int = 2,
    buckets: int = 10_000,
    min_words: int = 20,
    seed: str = "2024",
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Score every document by its likeness to the ``target`` texts and draw ``percent`` of those with ``min_words`` words.

    Returns ``doc_id, n_words, n_features, weight, score, rank``, one row for
    every document; ``rank`` counts from 1 over the drawn ones and is null for
    the others. Equal scores go to the smaller id; rows that repeat an id and a
    text are separate documents with neighbouring ranks. A null or empty text
    has no features and weight 0. An empty target or corpus changes gains, not
    the outcome's shape. ``folder`` is a new shared folder for intermediate tables.
    """
    spark = docs.sparkSession
    hashed_features(docs, longest, buckets, doc_id, text).withColumn("_row", F.monotonically_increasing_id()).write.parquet(
        f"{folder}/features"
    )
    features = spark.read.parquet(f"{folder}/features")
    wanted = hashed_features(target.select(F.lit(0).alias("doc_id"), text), longest, buckets, "doc_id", text)
    gains = bucket_gains(histogram(features, buckets), histogram(wanted, buckets))

    enough = F.col("n_words") >= min_words
    scored = _weighed(features, gains).withColumn("score", F.col("weight") + draw_noise(seed))
    order = [enough.desc(), F.col("score").desc(), F.col("doc_id").asc(), F.col("_row").asc()]
    # Ranks over the whole corpus without gathering it: sort by ranges, number each range, add what lies before it.
    ranges = scored.repartitionByRange(*order).sortWithinPartitions(*order)
    ranges.withColumn("_place", F.monotonically_increasing_id()).write.parquet(f"{folder}/ranges")
    ranges = spark.read.parquet(f"{folder}/ranges")
    part = F.shiftright("_place", 33)
    sizes = ranges.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.count_if(enough).alias("enough"))
    before, rows, eligible = [], 0, 0
    for size in sorted(sizes.collect()):  # one row per range
        before.append((size.part, rows))
        rows, eligible = rows + size.n, eligible + size.enough
    starts = F.broadcast(spark.createDataFrame(before, "_part long, _before long"))
    rank = F.col("_before") + F.col("_place").bitwiseAND((1 << 33) - 1) + 1
    return ranges.join(starts, part == F.col("_part"), "left").select(
        "doc_id", "n_words", "n_features", "weight", "score",
        F.when(rank <= eligible * percent // 100, rank).alias("rank"),
    )
