"""A permanent archive of the topic, by the day on which messages arrived.

A topic forgets its messages after some time; the archive keeps them as they
were, so that the log can be queried and replayed. Every message is stored once,
however often and late it is delivered. To tell copies, the job remembers ranges
of offsets, whose number grows with the gaps between them.

Rows and ranges change in one commit: readers see a batch whole or not at all,
and a batch that runs again changes nothing.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from creditflow.sinks.table_set import Commit, Overtaken, TableSet
from creditflow.sources.messages import ENVELOPE_SCHEMA, MESSAGE_KEY
from creditflow.streaming.consumed import CONSUMED_SCHEMA, unseen, with_offsets

ARCHIVE_SCHEMA = T.StructType([*ENVELOPE_SCHEMA.fields, T.StructField("arrival_day", T.StringType())])

#: Ranges of archived offsets, the rows delivered with them, and the latest batch that is part of them.
RANGES = "ranges"
RANGES_SCHEMA = T.StructType(
    [*CONSUMED_SCHEMA.fields, T.StructField("deliveries", T.LongType()), T.StructField("batch_id", T.LongType())]
)

_DAY = "arrival_day="


def arrival_day() -> Column:
    """The UTC date of ``msg_ts`` as yyyyMMdd, whatever the session's time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("msg_ts") / F.lit(86_400_000_000)).cast("int"))
    return F.date_format(day, "yyyyMMdd")


class ArchiveWriter:
    """``foreachBatch`` function that adds one micro-batch to the archive."""

    def __init__(self, spark: SparkSession, root: str):
        self.tables = TableSet(spark, root)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        while not self._added(batch, batch_id):
            pass  # another writer was first; look again at what is left to store

    def _added(self, batch: DataFrame, batch_id: int) -> bool:
        tables, base = self.tables, self.tables.current()
        before = tables.read(RANGES, RANGES_SCHEMA, base)
        if not before.where(F.col("batch_id") >= batch_id).isEmpty():
            return True
        new = unseen(batch, before).dropDuplicates(MESSAGE_KEY).withColumn("arrival_day", arrival_day())
        new = new.select(*ARCHIVE_SCHEMA.names).persist()
        try:
            written = self._with_rows(base, new)
        finally:
            new.unpersist()
        ranges = with_offsets(before.drop("batch_id"), batch, "deliveries")
        ranges = ranges.withColumn("batch_id", F.lit(batch_id).cast("long")).select(*RANGES_SCHEMA.names)
        written[RANGES] = [tables.write(RANGES, ranges)]
        try:
            tables.commit(base, written)
        except Overtaken:
            tables.discard(written, base)
            return False
        return True

    def _with_rows(self, base: Commit, new: DataFrame) -> dict[str, list[str]]:
        """Folders of each day that gets new messages. A batch spans few days, as brokers stamp messages on arrival."""
        days = [row.arrival_day for row in new.select("arrival_day").distinct().collect()]
        return {
            _DAY + day: self.tables.extended(
                base, _DAY + day, new.where(F.col("arrival_day") == day), ARCHIVE_SCHEMA, lambda rows: rows, whole=False
            )
            for day in days
        }


def start_archive_stream(
    source: DataFrame, root: str, available_now: bool = False, batch_interval: str = "10 seconds"
) -> StreamingQuery:
    """Archive a streaming envelope DataFrame under ``root``; a restart continues where the job stopped."""
    process = ArchiveWriter(source.sparkSession, root)
    w = source.writeStream.foreachBatch(process).option("checkpointLocation", f"{root.rstrip('/')}/_checkpoint")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=batch_interval)
    return w.start()


def read_archive(spark: SparkSession, root: str, days: Collection[str] | None = None) -> DataFrame:
    """Archived messages, each once, as of the latest commit; only the files of ``days`` where given.

    The rows can stand in for the topic wherever a job takes its messages.
    """
    tables = TableSet(spark, root)
    stored = {name.removeprefix(_DAY): folders for name, folders in tables.current().tables.items() if name != RANGES}
    wanted = stored if days is None else stored.keys() & set(days)
    return tables.read_folders([folder for day in wanted for folder in stored[day]], ARCHIVE_SCHEMA)


def read_consumed_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Longest runs of archived offsets, both ends included, and how many further rows repeated them."""
    offsets = F.col("end_offset") - F.col("first_offset")
    return TableSet(spark, root).read(RANGES, RANGES_SCHEMA).select(
        "topic",
        "msg_partition",
        "first_offset",
        (F.col("end_offset") - 1).alias("last_offset"),
        (F.col("deliveries") - offsets).alias("redeliveries"),
    )
