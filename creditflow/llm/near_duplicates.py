"""Near-duplicate documents by MinHash.

One hash per word shingle fills all positions of a signature (one-permutation
hashing): the top bits choose the position, the least hash there is its value,
and an empty position borrows from a filled one. Bands of positions put similar
documents into common buckets. Within a bucket only a star of pairs is compared,
around one member, so pairs grow with the bucket's size and not its square.
Every pair is confirmed on the full shingle sets. Buckets whose members still
belong to different groups get further stars, around other members, until a
round finds nothing new.

Stars link large groups cheaply, but can miss pairs. So the documents of buckets
that are still mixed are compared once more, in full: two similar texts must
share one of their rarest shingles, and every such pair from different groups is
tried. A template that many documents share is not rare, so it makes no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.llm.words import chunks, mix, read_words, runs

POSITIONS = 128
BANDS, ROWS = 25, 5
#: Stars around each bucket in the later rounds.
CENTRES = 3
#: Documents compared with the centre of a star in one go; larger stars are split.
STAR_PART = 200
#: Shingles are counted in 2 ** COUNTER_BITS cells. Collisions cost time but no pairs.
COUNTER_BITS = 18

_TRIES = np.stack([np.argsort(mix(np.arange(POSITIONS, dtype=np.uint64) + np.uint64(1000 * k + 7))) for k in range(POSITIONS)])


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, sorted. Texts under ``size`` words are one shingle."""
    words = read_words(texts)
    return [np.unique(runs(words.hashes[a:b], size)) for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """(sets, POSITIONS) values; no set may be empty."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate([*sets, np.zeros(0, np.uint64)])
    cell = owner * POSITIONS + (values >> np.uint64(57)).astype(np.int64)
    first = np.flatnonzero(np.diff(cell, prepend=-1))  # sets are sorted, so the first is the least
    out = np.zeros(len(sets) * POSITIONS, np.uint64)
    filled = np.zeros(len(out), bool)
    out[cell[first]], filled[cell[first]] = values[first], True
    empty = np.flatnonzero(~filled)
    for k in range(POSITIONS):
        source = empty // POSITIONS * POSITIONS + _TRIES[empty % POSITIONS, k]
        found = filled[source]
        out[empty[found]] = out[source[found]]
        empty = empty[~found]
        if not len(empty):
            break
    return out.reshape(-1, POSITIONS)


def bucket_keys(signature: np.ndarray) -> np.ndarray:
    """One key per band, which differs between bands."""
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(signature), 1))
    for row in range(ROWS):
        keys = mix(keys + signature[:, row : BANDS * ROWS : ROWS])
    return keys.view(np.int64)


def _sketches(rows: DataFrame, size: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in chunks(batch.column(1)):
                sets = shingle_sets(texts, size)
                some = [k for k, s in enumerate(sets) if len(s)]
                buckets: list = [None] * len(sets)
                for k, keys in zip(some, bucket_keys(signatures([sets[k] for k in some])), strict=True):
                    buckets[k] = keys
                names = [mix(s).sum().tobytes() + np.bitwise_xor.reduce(mix(s + np.uint64(1))).tobytes() if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, len(texts)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(names, pa.binary()),
                        pa.array(buckets, pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_shingles", "content", "buckets"],
                )

    return rows.mapInArrow(sketch, "doc_id long, n_shingles long, content binary, buckets array<long>")


def _confirmed(rows: DataFrame, pairs: DataFrame, size: int, similarity: float) -> DataFrame:
    """Those (centre, member) pairs whose shingle sets are similar enough.

    Texts travel to the centre of their star, whose own text comes first. Large
    stars are dealt over several tasks, each with a copy of the centre.
    """
    percent = round(100 * similarity)
    stars = pairs.groupBy("centre").agg(F.ceil(F.count("*") / STAR_PART).alias("parts"))
    members = pairs.join(stars, "centre").select(
        "centre", F.pmod(F.xxhash64("member"), "parts").alias("part"), F.col("member").alias("doc_id"), F.lit(1).alias("order")
    )
    centres = stars.select(
        "centre",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
        F.col("centre").alias("doc_id"),
        F.lit(0).alias("order"),
    )
    placed = (
        members.unionByName(centres)
        .join(rows, "doc_id")
        .repartition("centre", "part")
        .sortWithinPartitions("centre", "part", "order")
        .select("centre", "order", "doc_id", "text")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre = np.zeros(0, np.uint64)
        for batch in batches:
            links = []
            for at, texts in chunks(batch.column(3)):
                for k, own in enumerate(shingle_sets(texts, size), at):
                    if batch.column(1)[k].as_py() == 0:
                        centre = own
                        continue
                    both = len(np.intersect1d(centre, own, assume_unique=True))
                    if 100 * both >= percent * (len(centre) + len(own) - both):
                        links.append(k)
            found = batch.take(pa.array(links, pa.int64()))
            yield pa.RecordBatch.from_arrays([found.column(0), found.column(2)], ["a", "b"])

    return placed.mapInArrow(compare, "a long, b long")


def _rare_shingles(rows: DataFrame, size: int, similarity: float) -> DataFrame:
    """The rarest shingles of each text, with their ranks: as many as it takes to share one with any similar text."""
    percent, shift = round(100 * similarity), np.uint64(64 - COUNTER_BITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for _, texts in chunks(batch.column(1)):
                cells = np.concatenate([*shingle_sets(texts, size), np.zeros(0, np.uint64)]) >> shift
                counts += np.bincount(cells.astype(np.int64), minlength=len(counts))
        cells = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts[cells])], ["cell", "n"])

    # At most one row for each cell reaches the driver.
    cells = rows.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(1 << COUNTER_BITS, np.int64)
    frequency[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    shared = rows.sparkSession.sparkContext.broadcast(frequency)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in chunks(batch.column(1)):
                sets = shingle_sets(texts, size)
                rare = []
                for own in sets:
                    # Similar sets share at least percent / 100 of the larger one.
                    enough = len(own) - -(-percent * len(own) // 100) + 1 if len(own) else 0
                    rare.append(own[np.lexsort((own, shared.value[own >> shift]))][:enough])
                lengths = np.array([len(s) for s in sets])
                kept = np.array([len(r) for r in rare])
                rank = np.arange(kept.sum()) - np.repeat(np.cumsum(kept) - kept, kept)
                owner = np.repeat(np.arange(len(sets)), kept)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, len(texts)).take(pa.array(owner)),
                        pa.array(lengths[owner]),
                        pa.array(np.concatenate([*rare, np.zeros(0, np.uint64)]).view(np.int64)),
                        pa.array(rank),
                    ],
                    ["member", "length", "shingle", "rank"],
                )

    return rows.mapInArrow(choose, "member long, length long, shingle long, rank long")


def _rare_pairs(rare: DataFrame, similarity: float) -> DataFrame:
    """All (centre, member) pairs from different groups that share a rare shingle and may be similar.

    All texts rank shingles in one order. So what two texts share begins at their
    first common shingle, and its ranks limit how much that can be.

    Members of a shingle's largest group are not paired among themselves, so the
    work grows with the pairs that must be tried and not with that group's square.
    """
    percent = round(100 * similarity)
    sizes = rare.groupBy("shingle", "group").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("shingle").agg(F.max_by("group", F.struct("n", "group")).alias("largest"), F.count("*").alias("groups"))
    a = rare.join(largest.where("groups > 1"), "shingle").where("group != largest").alias("a")
    pairs = a.join(rare.alias("b"), "shingle").where(
        f"""a.group != b.group and (b.group = a.largest or a.member < b.member)
        and {100 + percent} * least(a.length - a.rank, b.length - b.rank) >= {percent} * (a.length + b.length)"""
    )
    return pairs.select(F.least("a.member", "b.member").alias("centre"), F.greatest("a.member", "b.member").alias("member")).distinct()


def connected(links: DataFrame, folder: str) -> DataFrame:
    """(node, root) for every linked node but the roots; a root is the smallest node of its component.

    Alternates two steps that move links towards smaller nodes until nothing
    changes. Each round is written to ``folder``.
    """
    spark = links.sparkSession
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node != root").distinct()
    before = None
    for step in range(1000):
        both = edges.unionAll(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        edges = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        edges = edges.distinct()
        least = edges.groupBy("node").agg(F.min("root").alias("least"))
        moved = edges.join(least, "node").select(
            F.explode(F.array(F.struct("root", "least"), F.struct(F.col("node").alias("root"), "least"))).alias("x")
        )
        edges = moved.select(F.col("x.root").alias("node"), F.col("x.least").alias("root")).where("node != root").distinct()
        edges.write.mode("overwrite").parquet(f"{folder}/{step}")
        edges = spark.read.parquet(f"{folder}/{step}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return edges
        before = now
    raise RuntimeError("components did not settle")


def near_duplicates(
    docs: DataFrame, folder: str, size: int = 5, similarity: float = 0.8, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Group documents that are linked by similar shingle sets, directly or through others.

    Returns doc_id, n_shingles, component_id (the smallest doc_id of the group)
    and kept (it is the document's own). Texts without words and null ids stand
    alone. Rows with the same id count as one document's copies. ``folder`` takes
    the intermediate tables. An empty table gives no rows.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.mode("overwrite").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    sketches = stored(_sketches(rows, size), "sketches")
    known = sketches.where("doc_id is not null and content is not null")
    # Documents with equal shingle sets are one class from here on.
    classes = known.groupBy("content").agg(F.min("doc_id").alias("member"))
    buckets = (
        known.join(classes.select(F.col("member").alias("doc_id")), "doc_id", "left_semi")
        .select(F.col("doc_id").alias("member"), F.explode("buckets").alias("bucket"))
        .distinct()
    )
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    buckets = stored(buckets.join(shared, "bucket"), "buckets")
    # A document in many full buckets resembles many others, as the original of edited copies does.
    fullness = buckets.groupBy("member").agg(F.sum("n").alias("fullness"))
    buckets = stored(buckets.join(fullness, "member"), "ranked")
    # Texts are read once; as a merge join, whose cost grows with the texts alone.
    rows = stored(rows.join(fullness.select(F.col("member").alias("doc_id")).hint("merge"), "doc_id", "left_semi"), "texts")
    roots = spark.createDataFrame([], "node long, root long")
    tried = spark.createDataFrame([], "centre long, member long")
    for step in range(1000):
        grouped = buckets.join(roots, buckets.member == roots.node, "left").select(
            "bucket", "member", "fullness", F.coalesce("root", "member").alias("group")
        )
        if step:
            orders = [F.xxhash64("member", F.lit(CENTRES * step + k)) for k in range(CENTRES)]
        else:
            orders = [F.struct(-F.col("fullness"), "member")]
        chosen = F.array(*(F.min_by(F.struct("member", "group"), order) for order in orders))
        centres = (
            grouped.groupBy("bucket")
            .agg(F.array_distinct(chosen).alias("centres"), F.min("group").alias("low"), F.max("group").alias("high"))
            .where("low < high")
            .select("bucket", F.explode("centres").alias("c"))
            .select("bucket", F.col("c.member").alias("centre"), F.col("c.group").alias("centre_group"))
        )
        pairs = grouped.join(centres, "bucket").where("group != centre_group").select("centre", "member").distinct()
        # Of a pair met both ways, one is enough.
        both_ways = pairs.select(F.col("member").alias("centre"), F.col("centre").alias("member")).where("centre > member")
        pairs = pairs.join(both_ways, ["centre", "member"], "left_anti").join(tried, ["centre", "member"], "left_anti")
        pairs = stored(pairs, f"pairs{step}")
        # A bucket whose members are all linked stays so, and one of two members has been compared in full.
        still_mixed = centres.select("bucket").distinct()
        buckets = stored(buckets.where("n > 2").join(still_mixed, "bucket", "left_semi"), f"mixed{step}")
        found = stored(_confirmed(rows, pairs, size, similarity), f"links{step}")
        tried = tried.unionAll(pairs)
        if found.isEmpty():
            break
        roots = connected(roots.select("node", "root").toDF("a", "b").unionAll(found), f"{folder}/components{step}")
    if not buckets.isEmpty():
        mixed = rows.join(buckets.select(F.col("member").alias("doc_id")).distinct(), "doc_id", "left_semi")
        rare = _rare_shingles(mixed, size, similarity).join(roots, F.col("member") == F.col("node"), "left")
        rare = stored(rare.select("shingle", "member", "length", "rank", F.coalesce("root", "member").alias("group")), "rare")
        before = tried.select(F.least("centre", "member").alias("centre"), F.greatest("centre", "member").alias("member"))
        pairs = stored(_rare_pairs(rare, similarity).join(before, ["centre", "member"], "left_anti"), "rare_pairs")
        found = stored(_confirmed(rows, pairs, size, similarity), "rare_links")
        if not found.isEmpty():
            roots = connected(roots.select("node", "root").toDF("a", "b").unionAll(found), f"{folder}/components")
    return (
        sketches.join(classes, "content", "left")
        .join(roots, F.col("member") == F.col("node"), "left")
        .select("doc_id", "n_shingles", F.coalesce("root", "member", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
