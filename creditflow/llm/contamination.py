"""Finding benchmark passages in documents, edited copies included.

The q-gram lemma bounds how many character q-grams survive a number of edits.
Q-grams that a document shares with a passage are counted in overlapping bands
of diagonals; bands that reach the bound are aligned, and those within the edit
budget are matches. Letters A to Z count as lower case, and white space as spaces.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from creditflow.llm.words import chunks, joined_bytes

Q = 8
#: Items are searched in parts of about this many bytes, so that half a passage is found as well.
PART_BYTES = 100
#: Edits allowed, as a share of a part's length.
EDIT_SHARE = 0.1
#: Benchmark text that one pass over the documents looks for; more takes more passes.
PASS_BYTES = 16 << 20

_TABLE_BITS = 22
_ODD = np.uint64(0x9E3779B97F4A7C15)
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[9:14] = 32


class Match(NamedTuple):
    row: int
    item: int
    start: int
    end: int
    edits: int


def grams(data: np.ndarray) -> np.ndarray:
    """Each run of 8 bytes as one integer."""
    if len(data) < Q:
        return np.zeros(0, np.uint64)
    two = data[:-1].astype(np.uint16) | (data[1:].astype(np.uint16) << np.uint16(8))
    four = two[:-2].astype(np.uint32) | (two[2:].astype(np.uint32) << np.uint32(16))
    return four[:-4].astype(np.uint64) | (four[4:].astype(np.uint64) << np.uint64(32))


def _slot(values: np.ndarray) -> np.ndarray:
    return (values * _ODD) >> np.uint64(64 - _TABLE_BITS)


def fit(part: np.ndarray, region: np.ndarray, budget: int) -> tuple[int, int, int] | None:
    """The best place of ``part`` in ``region``: (edits, start, end), or None beyond the budget.

    A row of the edit table covers the region, which is as wide as the part and the band together.
    """
    if (exact := region.tobytes().find(part.tobytes())) >= 0:
        return 0, exact, exact + len(part)
    columns = np.arange(len(region) + 1)

    def last_row(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        row = np.zeros(len(b) + 1, np.int64)
        for char in a:
            new = row + 1
            np.minimum(new[1:], row[:-1] + (b != char), out=new[1:])
            row = np.minimum.accumulate(new - columns[: len(new)]) + columns[: len(new)]
        return row

    row = last_row(part, region)
    end = int(np.argmin(row))
    if row[end] > budget:
        return None
    back = last_row(part[::-1], region[:end][::-1])
    return int(row[end]), end - int(np.argmin(back)), end


class PassageIndex:
    """The q-grams of benchmark items, for searching chunks of text."""

    def __init__(self, items: list[str | None]):
        self.parts: list[tuple[int, np.ndarray, int, int]] = []  # item, bytes, edits allowed, least shared q-grams
        found = []
        for item, text in enumerate(items):
            data = _FOLD[np.frombuffer((text or "").strip().encode(), np.uint8)]
            for piece in np.array_split(data, max(1, len(data) // PART_BYTES)):
                if len(piece) >= Q:
                    edits = max(0, min(int(EDIT_SHARE * len(piece)), (len(piece) - 4 * Q) // Q))
                    self.parts.append((item, piece, edits, len(piece) + 1 - Q * (edits + 1)))
                    found.append(grams(piece))
        sizes = [len(g) for g in found]
        values = np.concatenate([*found, np.zeros(0, np.uint64)])
        order = np.argsort(values, kind="stable")
        self.values = values[order]
        self.owner = np.repeat(np.arange(len(found)), sizes)[order]
        self.place = np.concatenate([*(np.arange(n) for n in sizes), np.zeros(0, np.int64)]).astype(np.int64)[order]
        self.least = min((p[3] for p in self.parts), default=1)
        self.reach = max((len(p[1]) + p[2] for p in self.parts), default=1)
        self.table = np.zeros(1 << _TABLE_BITS, bool)
        self.table[_slot(self.values)] = True

    def _bands(self, values: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int]]:
        """(part, diagonal) of the bands that share enough q-grams with a part."""
        low, high = np.searchsorted(self.values, values, "left"), np.searchsorted(self.values, values, "right")
        counts = high - low
        entry = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        part, place = self.owner[entry], self.place[entry]
        width = np.array([p[2] + 1 for p in self.parts])[part]
        band = (np.repeat(at, counts) - place) // width + (1 << 32)
        keys = (part << 34) + band
        # Band b covers the diagonals of b - 1 and b. Most are far too thin, which coarse counts show.
        spread = ((keys * np.int64(-7046029254386353131)) >> np.int64(20)) & np.int64((1 << 18) - 1)
        after = (((keys + 1) * np.int64(-7046029254386353131)) >> np.int64(20)) & np.int64((1 << 18) - 1)
        coarse = np.bincount(spread, minlength=1 << 18) + np.bincount(after, minlength=1 << 18)
        own, next_band = coarse[spread] >= self.least, coarse[after] >= self.least
        # Each q-gram of the part counts once.
        seen = np.unique(np.concatenate([keys[own] << 8 | place[own], (keys[next_band] + 1) << 8 | place[next_band]]))
        keys, shared = np.unique(seen >> 8, return_counts=True)
        for key, n in zip(keys.tolist(), shared.tolist(), strict=True):
            number = key >> 34
            if n >= self.parts[number][3]:
                yield number, ((key & ((1 << 34) - 1)) - (1 << 32) - 1) * (self.parts[number][2] + 1)

    def search(self, texts: pa.Array) -> Iterator[Match]:
        """The best match of each (text, item) pair, places in characters."""
        if not self.parts:
            return
        data, offsets = joined_bytes(texts)
        folded = _FOLD[data]
        values = grams(folded)
        hits = np.flatnonzero(self.table[_slot(values)])
        hits = hits[np.searchsorted(offsets, hits, "right") == np.searchsorted(offsets, hits + Q - 1, "right")]
        # From the first hit of a match on, the lemma's number of hits lies within a part's length.
        stop_at = np.searchsorted(hits, hits + self.reach)
        dense = np.flatnonzero(stop_at - np.arange(len(hits)) >= self.least)
        inside = np.zeros(len(hits) + 1, np.int64)
        inside[dense] += 1
        np.subtract.at(inside, stop_at[dense], 1)
        hits = hits[np.cumsum(inside[:-1]) > 0]
        best: dict[tuple[int, int], Match] = {}
        for number, diagonal in self._bands(values[hits], hits):
            item, part, edits, _ = self.parts[number]
            row = int(np.searchsorted(offsets, diagonal + len(part) // 2, "right")) - 1
            first, stop = max(int(offsets[row]), diagonal - edits), int(offsets[row + 1]) - 1
            if placed := fit(part, folded[first : min(stop, diagonal + len(part) + 3 * edits + 2)], edits):
                distance, start, end = placed
                if (row, item) not in best or distance < best[row, item].edits:
                    best[row, item] = Match(row, item, first + start, first + end, distance)
        for match in best.values():
            begin = int(offsets[match.row])
            chars = [int(np.count_nonzero(data[begin:x] & 0xC0 != 0x80)) for x in (match.start, match.end)]
            yield match._replace(start=chars[0], end=chars[1])


def _passes(benchmark: DataFrame, item_id: str, text: str) -> Iterator[tuple[list, PassageIndex]]:
    """The benchmark in shares of bounded size."""
    items = benchmark.select(F.col(item_id).alias("item_id"), F.col(text).cast("string").alias("text")).dropDuplicates()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shares = 1 + 2 * size // PASS_BYTES if size > PASS_BYTES else 1
    for share in range(shares):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(shares)) == share).collect()
        yield [r.item_id for r in rows], PassageIndex([r.text for r in rows])


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text: str = "text",
) -> DataFrame:
    """One row per document and benchmark item found in it: (doc_id, item_id, start, end, edits).

    ``start`` and ``end`` frame the best matching part, in characters. Null and
    empty texts match nothing; items under 8 bytes are not searched. Repeated
    documents match alike. An empty table on either side gives no rows.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    schema = StructType(
        [StructField("doc_id", rows.schema["doc_id"].dataType), StructField("item_id", benchmark.schema[item_id].dataType)]
        + [StructField("start", LongType()), StructField("end", LongType()), StructField("edits", IntegerType())]
    )
    found = None
    for ids, index in _passes(benchmark, item_id, text):

        def search(batches: Iterator[pa.RecordBatch], ids: list = ids, index: PassageIndex = index):
            for batch in batches:
                for at, texts in chunks(batch.column(1)):
                    if matches := list(index.search(texts)):
                        keys = batch.column(0).take(pa.array([at + m.row for m in matches]))
                        columns = [keys, pa.array([ids[m.item] for m in matches])]
                        columns += [pa.array([m[k] for m in matches], t) for k, t in ((2, pa.int64()), (3, pa.int64()), (4, pa.int32()))]
                        yield pa.RecordBatch.from_arrays(columns, schema.names)

        matches = rows.mapInArrow(search, schema)
        found = matches if found is None else found.unionAll(matches)
    return found


def without_passages(docs: DataFrame, benchmark: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """The documents in which no benchmark item is found, all columns as they are."""
    for _, index in _passes(benchmark, item_id, text):
        place = docs.columns.index(text)

        def keep(batches: Iterator[pa.RecordBatch], index: PassageIndex = index, place: int = place):
            for batch in batches:
                kept = np.ones(len(batch), bool)
                for at, texts in chunks(batch.column(place).cast(pa.string())):
                    kept[[at + m.row for m in index.search(texts)]] = False
                yield batch.filter(pa.array(kept))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
