"""The notification topic as a streaming DataFrame with the envelope columns.

Two sources give the same columns (``topic, msg_partition, msg_offset,
msg_ts, msg_key, value``):

* a Kafka topic, read from the earliest offset (or explicit per-partition
  offsets) with Spark's Kafka source; and
* a landing folder of Parquet envelope files, for clusters without a broker
  and for tests; each file is consumed once, in arrival order.

Either way the query checkpoint records what was consumed, so a restarted
query continues after the last committed batch.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.sources.messages import ENVELOPE_SCHEMA
from creditflow.sources.offsets import EARLIEST
from creditflow.streaming.resume import group_positions

# Largest batch of the original job: 1,000 records/s per partition for 10 s.
MAX_RECORDS_PER_PARTITION_PER_BATCH = 10_000


def kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    partitions: int,
    starting_offsets: str = "earliest",
    extra_options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to ``topic``; batches hold at most 10,000 records per partition."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("maxOffsetsPerTrigger", str(MAX_RECORDS_PER_PARTITION_PER_BATCH * partitions))
        .option("failOnDataLoss", "true")
    )
    for k, v in (extra_options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(
        F.col("topic"),
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )


def landing_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Envelope rows from Parquet files landing in ``path``."""
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(path)


def kafka_starting_offsets(saved: DataFrame, group_id: str, topic: str, partitions: int) -> str:
    """``starting_offsets`` of ``kafka_stream`` from the positions that a consumer group saved.

    Kafka's source wants every partition of the topic; those without a saved
    position start at their first message. One row per partition is collected.
    """
    offsets = dict.fromkeys(map(str, range(partitions)), EARLIEST)
    positions = group_positions(saved, group_id, topic).where(F.col("msg_partition") < partitions)
    offsets |= {str(row.msg_partition): row._resume_at for row in positions.collect()}
    return json.dumps({topic: offsets})
