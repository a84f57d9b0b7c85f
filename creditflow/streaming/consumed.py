"""Which offsets of a topic have been consumed, as ranges.

A topic can deliver a message again, in the same batch or much later, and in
any order. Ranges of consumed offsets tell such copies from new messages. Their
number grows with the gaps between offsets, not with the messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditflow.operators.enrich import BROADCAST_MAX_BYTES, small_enough_to_broadcast

CONSUMED_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("first_offset", T.LongType()),
        T.StructField("end_offset", T.LongType()),
    ]
)

_PARTITION = ["topic", "msg_partition"]


#: Offsets joined into ranges by one task, so that a long topic partition is dealt over many.
_STRETCH = 100_000


def merged(ranges: DataFrame, *within: str, sums: tuple[str, ...] = ()) -> DataFrame:
    """The same offsets in as few ranges as possible, for each topic partition (and value of ``within``).

    The columns ``sums`` add up over the ranges that become one.
    """
    keys = [*_PARTITION, *within]
    ordered = Window.partitionBy(*keys).orderBy("first_offset", "end_offset")
    reached = F.max("end_offset").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.coalesce(F.col("first_offset") > reached, F.lit(True)).cast("int")
    return (
        ranges.select(*keys, "first_offset", "end_offset", *sums, gap.alias("_gap"))
        .withColumn("_island", F.sum("_gap").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*keys, "_island")
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("end_offset").alias("end_offset"),
            *(F.sum(c).alias(c) for c in sums),
        )
        .drop("_island", *within)
    )


def offset_ranges(messages: DataFrame, deliveries: str | None = None) -> DataFrame:
    """The offsets of some messages as ranges; ``end_offset`` is the next one to read.

    ``deliveries`` names a column for the number of rows with these offsets, copies included.
    """
    return merged(_pieces(messages, deliveries), sums=(deliveries,) if deliveries else ())


def with_offsets(ranges: DataFrame, messages: DataFrame, deliveries: str | None = None) -> DataFrame:
    """Ranges that cover the offsets of some messages as well; like ``offset_ranges``, but joined to others at once."""
    added = _pieces(messages, deliveries).select(*ranges.columns)
    return merged(ranges.unionByName(added), sums=(deliveries,) if deliveries else ())


def _pieces(messages: DataFrame, deliveries: str | None) -> DataFrame:
    """The offsets of some messages as short ranges, many times fewer than messages unless most offsets are missing."""
    if not deliveries:
        return _words(messages)
    offsets = messages.groupBy(*_PARTITION, F.col("msg_offset").alias("first_offset"))
    each = offsets.agg(F.count(F.lit(1)).alias(deliveries)).withColumns(
        {"end_offset": F.col("first_offset") + 1, "_stretch": F.floor(F.col("first_offset") / _STRETCH)}
    )
    return merged(each, "_stretch", sums=(deliveries,))


def _words(messages: DataFrame) -> DataFrame:
    """The offsets as ranges of at most 64, so that tasks send one row for 64 messages and not one for each.

    Bit ``i`` of ``_seen`` stands for the offset ``64 * _word + i``.
    """
    one = F.lit(1).cast("long")
    bit = F.call_function("shiftleft", one, F.col("msg_offset").bitwiseAND(F.lit(63)).cast("int"))
    words = messages.groupBy(*_PARTITION, F.shiftright("msg_offset", 6).alias("_word")).agg(F.bit_or(bit).alias("_seen"))

    def places(bits: Column) -> Column:
        return F.filter(F.sequence(F.lit(0), F.lit(63)), lambda i: F.call_function("getbit", bits, i) == 1)

    seen = F.col("_seen")
    firsts = places(seen.bitwiseAND(F.bitwise_not(F.shiftleft(seen, 1))))
    lasts = places(seen.bitwiseAND(F.bitwise_not(F.shiftrightunsigned(seen, 1))))
    whole = F.array(F.struct(F.lit(0).alias("first"), F.lit(63).alias("last")))
    runs = F.when(seen == -1, whole).otherwise(F.arrays_zip(firsts.alias("first"), lasts.alias("last")))
    start = F.col("_word") * 64
    return words.select(*_PARTITION, "_word", F.inline_outer(runs)).select(
        *_PARTITION, (start + F.col("first")).alias("first_offset"), (start + F.col("last") + 1).alias("end_offset")
    )


def unseen(messages: DataFrame, ranges: DataFrame, max_broadcast_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Messages whose offsets lie in none of the ranges.

    Ranges beyond ``max_broadcast_bytes``, as a log with very many gaps gives,
    aren't sent to every task: both sides then meet by stretches of offsets.
    """
    r = ranges.select(*CONSUMED_SCHEMA.names).toDF("_topic", "_partition", "_first", "_end")
    covered = (
        (F.col("topic") == F.col("_topic"))
        & (F.col("msg_partition") == F.col("_partition"))
        & (F.col("msg_offset") >= F.col("_first"))
        & (F.col("msg_offset") < F.col("_end"))
    )
    if small_enough_to_broadcast(r, max_broadcast_bytes):
        return messages.join(F.broadcast(r), covered, "left_anti")
    stretches = F.sequence(F.floor(F.col("_first") / _STRETCH), F.floor((F.col("_end") - 1) / _STRETCH))
    same_stretch = F.floor(F.col("msg_offset") / _STRETCH) == F.col("_stretch")
    return messages.join(r.withColumn("_stretch", F.explode(stretches)), covered & same_stretch, "left_anti")


def offsets_in(ranges: DataFrame) -> int:
    """How many offsets some ranges cover; ranges that overlap count once."""
    return merged(ranges).agg(F.sum(F.col("end_offset") - F.col("first_offset"))).first()[0] or 0
