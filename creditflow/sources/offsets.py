"""Consumer positions: the key-value offset store and the log's own end offsets.

The store keeps one entry per consumer group and ``topic-partition`` key, the
value being the next offset to read. Topic names may contain ``-``, so the
partition is the digits after the *last* hyphen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.streaming.consumed import offset_ranges

_TP_KEY = r"(?s)^(.*)-([0-9]+)\z"
_DIGITS = r"^[0-9]+\z"


def tp_key(topic: str = "topic", partition: str = "msg_partition"):
    """Store key of a topic partition: topic, '-', partition number."""
    return F.concat(F.col(topic), F.lit("-"), F.col(partition).cast("string"))


def saved_offset_read(saved: DataFrame) -> DataFrame:
    """Typed ``group_id, topic, msg_partition, next_offset``; malformed entries skipped."""
    ok = F.col("tp_key").rlike(_TP_KEY) & F.col("next_offset").rlike(_DIGITS)
    typed = saved.where(ok).dropDuplicates(["group_id", "tp_key"]).select(
        "group_id",
        F.regexp_extract("tp_key", _TP_KEY, 1).alias("topic"),
        F.regexp_extract("tp_key", _TP_KEY, 2).try_cast("int").alias("msg_partition"),
        F.col("next_offset").try_cast("long").alias("next_offset"),
    )
    # Entries equal in (group_id, tp_key) are copies; keep one.
    return typed.where(F.col("msg_partition").isNotNull() & F.col("next_offset").isNotNull()).drop(
        "tp_key"
    )


def partition_bounds(messages: DataFrame) -> DataFrame:
    """Per (topic, partition): smallest offset and end offset (largest + 1)."""
    return messages.groupBy("topic", "msg_partition").agg(
        F.min("msg_offset").alias("start_offset"),
        (F.max("msg_offset") + 1).alias("end_offset"),
    )


def offset_progress(messages: DataFrame) -> DataFrame:
    """Next offset to read per topic partition after the whole log, with its store key."""
    return (
        partition_bounds(messages)
        .select("topic", "msg_partition", F.col("end_offset").alias("next_offset"))
        .withColumn("tp_key", tp_key())
    )


def consumer_lag(messages: DataFrame, saved: DataFrame) -> DataFrame:
    """Per consumer group and log partition: end offset, committed offset and lag."""
    bounds = partition_bounds(messages)
    # The set of consumer groups is small (a handful of applications); it is
    # computed once as a scalar subquery and each partition row fans out to it.
    groups = saved.select(F.array_sort(F.collect_set("group_id"))).scalar()
    positions = saved_offset_read(saved).select(
        "group_id", "topic", "msg_partition", F.col("next_offset").alias("committed_offset")
    )
    grid = bounds.withColumn("group_id", F.explode(groups))
    return grid.join(positions, ["group_id", "topic", "msg_partition"], "left").select(
        "group_id",
        "topic",
        "msg_partition",
        "end_offset",
        "committed_offset",
        (
            F.col("end_offset") - F.coalesce(F.col("committed_offset"), F.col("start_offset"))
        ).alias("lag"),
    )


#: A start position that means the first message, as Kafka's source spells it.
EARLIEST = -2


def start_positions(messages: DataFrame, saved: DataFrame, topic: str) -> DataFrame:
    """Where each consumer group starts on every partition of ``topic``, and how many messages it then reads.

    A partition without a saved position starts at ``EARLIEST``, so it is never
    left out. If a group saved several positions for one partition, the lowest
    counts. The log is read once for all groups: it becomes ranges of offsets,
    and each group's count comes from those.
    """
    ranges = offset_ranges(messages.where(F.col("topic") == topic))
    positions = saved_offset_read(saved).where(F.col("topic") == topic).groupBy("group_id", "msg_partition").agg(
        F.min("next_offset").alias("saved")
    )
    groups = saved.select(F.array_sort(F.collect_set("group_id"))).scalar()  # a handful of applications
    start = F.coalesce("saved", F.lit(EARLIEST)).cast("long")
    unread = F.greatest(F.lit(0), F.col("end_offset") - F.greatest("first_offset", start))
    return (
        ranges.withColumn("group_id", F.explode(groups))
        .join(positions, ["group_id", "msg_partition"], "left")
        .groupBy("group_id", "msg_partition", start.alias("start_offset"))
        .agg(F.sum(unread).alias("messages"))
    )
