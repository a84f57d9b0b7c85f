"""Publishing the stored log to a topic so the streaming job can consume it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.session import dataset_tag, job_root
from creditflow.sinks.topic import publish_to_kafka, publish_to_landing
from creditflow.sources import tables as TB

DEFAULT_REPLAY_TOPIC = "topup-replay"


def log_replay_publish(
    spark: SparkSession,
    data_dir: str,
    landing: str | None = None,
    topic: str = DEFAULT_REPLAY_TOPIC,
    bootstrap_servers: str | None = None,
) -> DataFrame:
    """Publish every message value once, unchanged and without a key, to ``topic``.

    With ``bootstrap_servers`` the records go to Kafka; otherwise to a landing
    folder of envelope files. Returns the published records (``value, msg_key``)
    as read back from the landing folder, or the records sent to Kafka.
    """
    messages = TB.read_table(spark, data_dir, TB.MESSAGES)
    if bootstrap_servers:
        publish_to_kafka(messages, bootstrap_servers, topic)
        return messages.dropDuplicates(["topic", "msg_partition", "msg_offset"]).select(
            "value", F.lit(None).cast("string").alias("msg_key")
        )
    # A fresh folder per run by default: publishing twice would send every record twice.
    folder = landing or job_root(spark, "replay", dataset_tag(data_dir), topic, uuid.uuid4().hex)
    publish_to_landing(messages, folder, topic=topic)
    return spark.read.parquet(folder).where(F.col("topic") == topic).select("value", "msg_key")
