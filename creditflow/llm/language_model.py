"""Corpus log-probabilities: a smoothed n-gram model and a word-count baseline.

The model is an interpolated modified Kneser-Ney model over the characters of
words, so unseen words get sensible values too. Spark counts and smooths the
n-grams, all of them; the finished model is sorted arrays that every worker maps
into memory.

The baseline needs the corpus count of every word of every document. Documents
are packed in blocks; each block sends every word once, with its count, and gets
the word's total back. So a frequent word costs one row for each block.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.llm.words import chunks, read_words

ORDER = 6

_SPACE, _EDGE = 32, 1

#: Where an n-gram's last symbol and those before it stand. The second and third last form the upper half of the
#: number, the pair: all that smoothing an n-gram of three or more symbols compares it with has the same pair.
_SHIFTS = (0, 32, 40, 8, 16, 24)
_LONG = range(3, ORDER + 1)


def symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case words with one space between them and an end mark after each text; each text's end; its number of words."""
    words = read_words(texts)
    data = words.data.copy()
    upper = (data >= 65) & (data <= 90)
    data[upper] += 32
    keep = np.zeros(len(data) + 1, np.int8)
    keep[words.starts] += 1
    keep[words.ends] -= 1
    keep = np.cumsum(keep[:-1], dtype=np.int8) > 0
    keep[words.ends], data[words.ends] = True, _SPACE
    filled = words.bounds[1:] > words.bounds[:-1]
    ends = np.zeros(len(filled), np.int64)
    ends[filled] = words.ends[words.bounds[1:][filled] - 1]
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends[~filled] = (np.cumsum(sizes + 1) - 1)[~filled]
    keep[ends], data[ends] = True, _EDGE
    return data[keep], np.cumsum(keep)[ends], np.diff(words.bounds)


def grams(text: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The last six symbols up to each place as one integer; edge marks stand before a text."""
    begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    place = np.arange(len(text)) - np.repeat(begins, ends - begins)
    out = text.astype(np.uint64)
    for lag in range(1, ORDER):
        before = np.full(len(text), _EDGE, np.uint64)
        before[lag:] = np.where(place[lag:] >= lag, text[:-lag], _EDGE)
        out |= before << np.uint64(_SHIFTS[lag])
    return out


def _gram_counts(texts: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            for _, part in chunks(batch.column(0)):
                new, n = np.unique(grams(*symbols(part)[:2]), return_counts=True)
                keys, place = np.unique(np.concatenate([keys, new]), return_inverse=True)
                counts = np.bincount(place, np.concatenate([counts, n]), len(keys)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["gram", "n"])

    return texts.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _orders(rest: np.ndarray, counts: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """N-grams and counts of one pair for each order from 3; those below the highest count the distinct symbols before them."""
    out = {ORDER: (rest, counts)}
    for order in reversed(_LONG[:-1]):
        out[order] = np.unique(out[order + 1][0] & np.uint32((1 << 8 * (order - 2)) - 1), return_counts=True)
    return out


def _pack_pair(rows: pa.Table) -> pa.Table:
    """All n-grams of one pair in a row, with how many of each order have the counts 1 to 4, and the symbols after the pair."""
    keys, counts = rows["gram"].to_numpy(), rows["n"].to_numpy()
    order = np.argsort(keys)
    rest, counts = (keys[order] & 0xFFFFFFFF).astype(np.uint32), counts[order]
    orders = _orders(rest, counts)
    row = {
        "pair": pa.array([int(keys[0]) >> 32], pa.int32()),
        "rest": pa.array([rest.tobytes()]),
        "counts": pa.array([counts.astype(np.int64).tobytes()]),
        "rare": pa.array([[int((orders[k][1] == n).sum()) for k in _LONG for n in range(1, 5)]], pa.list_(pa.int64())),
        "after": pa.array([orders[3][0].astype(np.int32)], pa.list_(pa.int32())),
    }
    return pa.table(row)


def discounts(n: np.ndarray) -> np.ndarray:
    """What to take from counts of 1, 2 and 3 or more, where n[k - 1] n-grams have the count k."""
    y = n[0] / (n[0] + 2 * n[1]) if n[0] and n[1] else 0.0
    cut = [k - (k + 1) * y * n[k] / n[k - 1] if y and n[k - 1] else 0.75 for k in (1, 2, 3)]
    return np.clip(cut, 0.05, [0.95, 1.9, 2.9])


def _short_chances(follows: np.ndarray) -> np.ndarray:
    """Chance of each symbol after each other one; ``follows`` counts the distinct symbols before such two."""
    below = np.full(256, 1 / 256)
    for counts in ((follows > 0).sum(0), follows):
        cut = discounts(np.array([(counts == k).sum() for k in range(1, 5)]))
        taken = np.where(counts > 0, np.minimum(cut[np.clip(counts, 1, 3) - 1], counts * 0.95), 0.0)
        total = counts.sum(-1, keepdims=True)
        below = np.where(
            total > 0, (counts - taken + taken.sum(-1, keepdims=True) * below) / np.maximum(total, 1), below
        )
    return below


def _smooth_pair(pair: int, rest: np.ndarray, counts: np.ndarray, cuts: np.ndarray, short: np.ndarray) -> list[bytes]:
    """For each order from 3: n-grams, their log10 chances, contexts and their log10 back-off weights."""
    out, lower = [], None
    orders = _orders(rest, counts)
    for order in _LONG:
        keys, counts = orders[order]
        taken = np.minimum(cuts[order - 3][np.minimum(counts, 3) - 1], counts * 0.95)
        contexts, place = np.unique(keys >> np.uint32(8), return_inverse=True)
        total = np.bincount(place, counts)
        weight = np.bincount(place, taken) / total
        if lower is None:
            below = short[pair & 0xFF][keys]
        else:
            below = lower[1][np.searchsorted(lower[0], keys & np.uint32((1 << 8 * (order - 3)) - 1))]
        chance = (counts - taken) / total[place] + weight[place] * below
        lower = (keys, chance)
        out += [keys.tobytes(), np.log10(chance).tobytes(), contexts.tobytes(), np.log10(weight).tobytes()]
    return out


_ARRAYS = [f"a{k}" for k in range(4 * len(_LONG))]


class CharacterModel:
    """Sorted arrays of n-grams and contexts with their values, which each machine maps into memory.

    Spark writes them as Parquet files, one row for each pair, and copies the files to
    each machine. The first worker there joins them into one file of plain arrays.
    """

    def __init__(self, files: list[str], short: np.ndarray):
        self.files, self.short = files, short
        self._arrays: list[np.ndarray] | None = None

    @classmethod
    def learn(cls, texts: DataFrame, folder: str) -> CharacterModel:
        """Learn from a column of texts; ``folder`` takes the tables of the model."""
        spark = texts.sparkSession
        by_pair = _gram_counts(texts).groupBy(F.shiftright("gram", 32).alias("pair"))
        packed = by_pair.applyInArrow(_pack_pair, "pair int, rest binary, counts binary, rare array<long>, after array<int>")
        packed.write.mode("overwrite").parquet(f"{folder}/grams")
        packed = spark.read.parquet(f"{folder}/grams")
        rare = packed.agg(*(F.sum(F.get("rare", F.lit(k))) for k in range(4 * len(_LONG)))).first()
        cuts = np.array([discounts(n) for n in np.array([n or 0 for n in rare]).reshape(-1, 4)])
        follows = np.zeros((256, 256), np.int64)
        last = packed.select((F.col("pair") % 256).alias("last"), F.explode("after").alias("next"))
        for row in last.groupBy("last", "next").count().collect():  # two bytes, so at most 65,536 rows
            follows[row["last"], row["next"]] = row["count"]
        short = _short_chances(follows)

        def smooth(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for pair, rest, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    arrays = _smooth_pair(pair, np.frombuffer(rest, np.uint32), np.frombuffer(counts, np.int64), cuts, short)
                    yield pa.RecordBatch.from_pydict({"pair": pa.array([pair], pa.int32())} | {
                        name: pa.array([array], pa.binary()) for name, array in zip(_ARRAYS, arrays, strict=True)
                    })

        schema = ", ".join(["pair int", *(f"{name} binary" for name in _ARRAYS)])
        smoothed = packed.select("pair", "rest", "counts").mapInArrow(smooth, schema)
        smoothed.write.mode("overwrite").parquet(f"{folder}/model")
        files = spark.read.schema(schema).parquet(f"{folder}/model").inputFiles()
        for file in files:
            spark.sparkContext.addFile(file)
        return cls([file.rsplit("/", 1)[-1] for file in files], np.log10(short))

    def __getstate__(self) -> dict:
        return {"files": self.files, "short": self.short, "_arrays": None}

    def _join_files(self, path: str) -> None:
        """Write every array, whole and in the order of its pairs, after a list of the arrays' lengths."""
        files = [SparkFiles.get(name) for name in self.files]
        pairs = pq.read_table(files, columns=["pair"])["pair"].to_numpy()
        order, lengths = np.argsort(pairs), []
        with tempfile.NamedTemporaryFile(dir=os.path.dirname(path), delete=False) as out:
            out.write(bytes(8 * len(_ARRAYS)))
            for k, name in enumerate(_ARRAYS):
                column, size = pq.read_table(files, columns=[name])[name], 0
                for at in order:
                    data = column[at].as_buffer()
                    if k % 2:
                        values = np.frombuffer(data, np.float64)
                    else:
                        values = np.frombuffer(data, np.uint32) | np.uint64(int(pairs[at]) << 32)
                    out.write(values.tobytes())
                    size += len(values)
                lengths.append(size)
            out.seek(0)
            out.write(np.array(lengths, np.uint64).tobytes())
        os.replace(out.name, path)

    def arrays(self) -> list[np.ndarray]:
        if self._arrays is None and self.files:
            path = SparkFiles.get(f"{self.files[0]}.arrays")
            if not os.path.exists(path):
                self._join_files(path)
            whole = np.memmap(path, np.uint64, "r")
            cuts = len(_ARRAYS) + np.cumsum([0, *whole[: len(_ARRAYS)].tolist()])
            parts = [whole[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            self._arrays = [part.view(np.float64) if k % 2 else part for k, part in enumerate(parts)]
        return self._arrays or [np.zeros(0, np.float64 if k % 2 else np.uint64) for k in range(len(_ARRAYS))]

    def scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The log10 probability of each text, its end included, and its number of words."""
        text, ends, sizes = symbols(texts)
        keys, which = np.unique(grams(text, ends), return_inverse=True)
        value, open_ = np.zeros(len(keys)), np.arange(len(keys))
        arrays, pair = self.arrays(), np.uint64(0xFFFF << 32)

        def look_up(known: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            if not len(known):
                return np.zeros(len(wanted), bool), np.zeros(len(wanted))
            at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
            found = known[at] == wanted
            return found, np.where(found, values[at], 0.0)

        for order in reversed(_LONG):
            known, chance, contexts, weight = arrays[4 * (order - 3) : 4 * (order - 2)]
            now = keys[open_] & (pair | np.uint64((1 << 8 * (order - 2)) - 1))
            found, add = look_up(known, chance, now)
            value[open_] += add
            open_, now = open_[~found], now[~found]
            value[open_] += look_up(contexts, weight, now & pair | (now & np.uint64(0xFFFFFFFF)) >> np.uint64(8))[1]
        last = keys[open_]
        value[open_] += self.short[(last >> np.uint64(32)) & np.uint64(0xFF), last & np.uint64(0xFF)]
        sums = np.concatenate([[0.0], np.cumsum(value[which])])
        return sums[ends] - sums[np.concatenate([[0], ends[:-1]]).astype(np.int64)], sizes


def _packed_words(rows: DataFrame) -> DataFrame:
    """Blocks of documents: their words, how often learning texts hold each, and one (word, document, count) entry for each pair."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            learn = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            for at, part in chunks(batch.column(1), 4 << 20):
                block += 1
                words = read_words(part)
                doc = np.repeat(np.arange(len(part)), np.diff(words.bounds))
                hashes, word = np.unique(words.hashes.view(np.int64), return_inverse=True)
                entries, counts = np.unique(word * len(part) + doc, return_counts=True)
                word, doc = np.divmod(entries, len(part))
                learned = np.bincount(word, counts * learn[at : at + len(part)][doc], len(hashes)).astype(np.int64)
                yield pa.RecordBatch.from_pydict(
                    {
                        "block": pa.array([block], pa.int64()),
                        "ids": pa.array([batch.column(0).slice(at, len(part)).to_pylist()], pa.list_(pa.int64())),
                        "words": pa.array([hashes], pa.list_(pa.int64())),
                        "learned": pa.array([learned], pa.list_(pa.int64())),
                        "places": pa.array([word.astype(np.uint32).tobytes()]),
                        "docs": pa.array([doc.astype(np.uint32).tobytes()]),
                        "counts": pa.array([counts.astype(np.uint32).tobytes()]),
                    }
                )

    return rows.mapInArrow(
        pack, "block long, ids array<long>, words array<long>, learned array<long>, places binary, docs binary, counts binary"
    )


def _block_sums(block: pa.Table, totals: pa.Table) -> pa.Table:
    """Give each document of a block the sum of log10(total + 0.1) over its words, and the number of those with a total."""
    row = block.slice(0, 1)
    total = totals["total"].to_numpy()[np.argsort(totals["place"].to_numpy())]
    places, docs, counts = (np.frombuffer(row[c][0].as_py(), np.uint32).astype(np.int64) for c in ("places", "docs", "counts"))
    ids = row["ids"].combine_chunks().flatten()
    base = np.bincount(docs, counts * np.log10(total + 0.1)[places], len(ids))
    known = np.bincount(docs, counts * (total > 0)[places], len(ids)).astype(np.int64)
    return pa.table([ids, pa.array(base), pa.array(known)], ["doc_id", "base", "n_known"])


def score_corpus(
    docs: DataFrame, learn: str, folder: str, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Score every document by models of the rows where the SQL condition ``learn`` holds.

    Returns doc_id, n_tokens (words and one end), n_known (tokens that learning
    texts hold), train_tokens, base_score (log10, counts plus 0.1) and score (the
    character model's log10 probability of the whole text). A null text counts as
    empty. Rows with the same id, or with null ids, count as one document: their
    values are sums. ``folder`` takes intermediate tables.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
        F.coalesce(F.expr(learn), F.lit(False)).alias("learn"),
    )
    _packed_words(rows).write.mode("overwrite").parquet(f"{folder}/blocks")
    words = spark.read.parquet(f"{folder}/blocks").select("block", F.posexplode(F.arrays_zip("words", "learned")).alias("place", "x"))
    words = words.select("block", "place", F.col("x.words").alias("word"), F.col("x.learned").alias("n"))
    words.groupBy("word").agg(F.sum("n").alias("total")).write.mode("overwrite").parquet(f"{folder}/totals")
    totals = spark.read.parquet(f"{folder}/totals")
    found = words.join(totals, "word").select("block", "place", "total")
    sums = (
        spark.read.parquet(f"{folder}/blocks")
        .drop("words", "learned")
        .groupBy("block")
        .cogroup(found.groupBy("block"))
        .applyInArrow(_block_sums, "doc_id long, base double, n_known long")
    )
    model = CharacterModel.learn(rows.where("learn").select("text"), folder)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in chunks(batch.column(1)):
                scores, sizes = model.scores(part)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(part)), pa.array(sizes + 1), pa.array(scores)],
                    ["doc_id", "n_tokens", "score"],
                )

    scored = rows.select("doc_id", "text").mapInArrow(score, "doc_id long, n_tokens long, score double")
    ends = rows.where("learn").count()
    learned = totals.agg(F.sum("total"), F.count_if(F.col("total") > 0)).first()
    train_tokens, distinct = (learned[0] or 0) + ends, learned[1] + (ends > 0)
    scale = float(np.log10(train_tokens + 0.1 * (distinct + 1)))
    end = float(np.log10(ends + 0.1))
    both = scored.select("doc_id", "n_tokens", "score", F.lit(end).alias("base"), F.lit(int(ends > 0)).cast("long").alias("n_known"))
    other = sums.select("doc_id", F.lit(0).cast("long").alias("n_tokens"), F.lit(0.0).alias("score"), "base", "n_known")
    return (
        both.unionByName(other)
        .groupBy("doc_id")
        .agg(*(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base", "score")))
        .select(
            "doc_id",
            "n_tokens",
            "n_known",
            F.lit(train_tokens).cast("long").alias("train_tokens"),
            (F.col("base") - F.col("n_tokens") * scale).alias("base_score"),
            "score",
        )
    )
