"""Publishing a stored log to a topic: Kafka, or a landing folder without a broker.

Every message is published once (redelivered copies in the stored log are
the same message), unchanged and with no key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.sources.messages import first_copies


def distinct_log(messages: DataFrame) -> DataFrame:
    """Each message once: copies share their (topic, partition, offset)."""
    return first_copies(messages)


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Send every message value to ``topic`` with no key (one distributed write)."""
    (
        distinct_log(messages)
        .select(F.lit(None).cast("string").alias("key"), "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


def publish_to_landing(
    messages: DataFrame,
    path: str,
    files: int | None = None,
    topic: str | None = None,
    per_partition: int = 10_000,
    each_once: bool = True,
) -> None:
    """Write the log as envelope files into a landing folder, in log order.

    Each file holds the next ``per_partition`` offsets of every topic partition,
    so a stream that reads one file per batch never takes more of a partition.
    ``files`` sets a number of files instead, each with a contiguous stretch of
    the log. ``topic`` renames the target topic; by default each message keeps
    its own. Without ``each_once``, redelivered copies are published as well.
    """
    rows = distinct_log(messages) if each_once else messages
    if topic is not None:
        rows = rows.withColumn("topic", F.lit(topic))
    rows = (
        rows.select(
            "topic",
            "msg_partition",
            "msg_offset",
            "msg_ts",
            F.lit(None).cast("string").alias("msg_key"),
            "value",
        )
    )
    if files is None:
        starts = rows.groupBy("topic", "msg_partition").agg(F.min("msg_offset").alias("_start"), F.max("msg_offset").alias("_end"))
        longest = starts.agg(F.max(F.col("_end") - F.col("_start"))).first()[0] or 0
        stretch = F.floor((F.col("msg_offset") - F.col("_start")) / per_partition).cast("int")
        rows = rows.join(F.broadcast(starts.drop("_end")), ["topic", "msg_partition"]).withColumn("_stretch", stretch)
        rows = rows.repartitionById(longest // per_partition + 1, "_stretch").drop("_start", "_stretch")
    else:
        rows = rows.repartitionByRange(files, "msg_partition", "msg_offset")
    rows.sortWithinPartitions("msg_partition", "msg_offset").write.mode("append").parquet(path)
