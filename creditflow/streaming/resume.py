"""Resuming consumption from the positions a consumer group saved.

The saved position of a partition is the next offset to read. Messages below
it were consumed by an earlier run and are skipped; partitions with no saved
position are read from their first message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.operators.enrich import small_enough_to_broadcast
from creditflow.sources.offsets import saved_offset_read



def group_positions(saved: DataFrame, group_id: str, topic: str) -> DataFrame:
    """``topic, msg_partition, next_offset`` saved by ``group_id`` for ``topic``; other topics ignored."""
    return (
        saved_offset_read(saved)
        .where((F.col("group_id") == group_id) & (F.col("topic") == topic))
        .select("topic", "msg_partition", F.col("next_offset").alias("_resume_at"))
    )


def unread_messages(source: DataFrame, positions: DataFrame) -> DataFrame:
    """Messages at or after their partition's saved position (all of a partition without one).

    Works on batch and streaming sources alike; the positions (one row per
    partition) join the source as a static side.
    """
    pos = positions.select("topic", "msg_partition", F.col("_resume_at"))
    if small_enough_to_broadcast(pos):
        pos = F.broadcast(pos)
    joined = source.join(pos, ["topic", "msg_partition"], "left")
    keep = F.col("_resume_at").isNull() | (F.col("msg_offset") >= F.col("_resume_at"))
    return joined.where(keep).drop("_resume_at")
