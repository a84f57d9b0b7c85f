"""Live counters: running totals of the topic's orders, brought up to date by every batch.

Each batch adds its orders to the totals of the buckets that they fall in and
stores these buckets anew. There is no watermark: a late message updates its
old bucket however old it is, and no bucket is ever closed.

To count a message once however often it is delivered, the job remembers ranges
of consumed offsets. They grow in number with the gaps between offsets, not with
the messages. Totals and ranges change in one commit, so a batch that runs again
after a restart adds nothing.

The leaderboard ranks the (province, day) totals of all messages so far after
every batch and replaces the top-10 snapshot in the same commit.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditflow.operators import counters as C
from creditflow.operators import orders as O
from creditflow.operators.enrich import with_province
from creditflow.operators.metrics import MONEY, rank_top10_pairs
from creditflow.sinks.table_set import TableSet
from creditflow.sources.dictionary import province_dictionary
from creditflow.sources.messages import ENVELOPE
from creditflow.streaming.consumed import CONSUMED_SCHEMA, unseen, with_offsets

TOTALS, SNAPSHOT, CONSUMED = "totals", "top10_snapshot", "consumed"


class LiveTotals(NamedTuple):
    """Sums over the orders of a stream, for each value of ``keys``."""

    messages: DataFrame
    keys: list[str]
    #: From orders, each once, to one row per value of the keys. All other columns add up.
    sums: Callable[[DataFrame], DataFrame]


def stream_orders(source: DataFrame) -> DataFrame:
    """What live totals read of a stream. Each batch decodes it, and leaves out copies, when it counts its orders."""
    return source.select(*ENVELOPE, "value")


def _count() -> Column:
    return F.count(F.lit(1))


def live_daily_kpis(orders: DataFrame) -> LiveTotals:
    sums = (
        _count().alias("orders"),
        F.count_if(F.col("is_success")).alias("success_orders"),
        F.sum("success_fee").cast(MONEY).alias("success_amount"),
        F.sum("latency_s").alias("total_latency_s"),
    )
    return LiveTotals(orders, ["day"], lambda rows: rows.groupBy("day").agg(*sums))


def live_minute_orders(orders: DataFrame) -> LiveTotals:
    return LiveTotals(orders, ["minute"], lambda rows: rows.groupBy("minute").agg(_count().alias("orders")))


def live_hourly_failures(orders: DataFrame) -> LiveTotals:
    def sums(rows: DataFrame) -> DataFrame:
        return rows.where(~F.col("is_success")).groupBy("hour").agg(_count().alias("failed_orders"))

    return LiveTotals(orders, ["hour"], sums)


def live_hourly_revenue(orders: DataFrame) -> LiveTotals:
    amount = F.sum("fee").cast(MONEY).alias("success_amount")

    def sums(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("is_success")).groupBy("hour").agg(_count().alias("success_orders"), amount)

    return LiveTotals(orders, ["hour"], sums)


def live_counters(orders: DataFrame) -> LiveTotals:
    """The six dashboard counters: ``metric, bucket, value``."""
    return LiveTotals(orders, ["metric", "bucket"], C.counter_table)


def live_province_orders(orders: DataFrame) -> LiveTotals:
    keys = ["province_code", "day"]
    sums = _count().alias("orders"), F.count_if(F.col("is_success")).alias("success_orders")
    return LiveTotals(orders, keys, lambda rows: rows.groupBy(*keys).agg(*sums))


def _latest(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Current totals of every bucket: its row from the latest batch that changed it."""
    values = [c for c in changes.columns if c not in keys]
    return changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v")).select(*keys, "v.*")


class TotalsWriter:
    """``foreachBatch`` function that adds one micro-batch to live totals.

    ``ranked`` makes the snapshot from the totals of all buckets, where one is kept.
    """

    def __init__(self, totals: LiveTotals, root: str, ranked: Callable[[DataFrame], DataFrame] | None = None):
        self.totals, self.ranked = totals, ranked
        self.tables = TableSet(totals.messages.sparkSession, root)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        tables, base, keys = self.tables, self.tables.current(), self.totals.keys
        consumed = tables.read(CONSUMED, CONSUMED_SCHEMA, base)
        added = self.totals.sums(O.order_table(unseen(batch, consumed)))
        added = added.withColumn("batch_id", F.lit(batch_id).cast("long"))
        schema = added.schema
        before = _latest(tables.read(TOTALS, schema, base), keys)
        sums = [F.sum(f.name).cast(f.dataType).alias(f.name) for f in schema if f.name not in (*keys, "batch_id")]
        both = before.withColumn("_changed", F.lit(False)).unionByName(added.withColumn("_changed", F.lit(True)))
        changed = both.groupBy(*keys).agg(*sums, F.max("_changed").alias("_changed")).where("_changed")
        changed = changed.withColumn("batch_id", F.lit(batch_id).cast("long")).select(*schema.names)
        with ThreadPoolExecutor(max_workers=1) as pool:
            # Ranges need no decoding, so they are found beside the totals.
            ranges = pool.submit(tables.write, CONSUMED, with_offsets(consumed, batch))
            folders = tables.extended(base, TOTALS, changed, schema, lambda old: _latest(old, keys), whole=True)
            written = {TOTALS: folders, CONSUMED: [ranges.result()]}
        if self.ranked:
            whole = _latest(tables.read_folders(folders, schema), keys).drop("batch_id")
            written[SNAPSHOT] = [tables.write(SNAPSHOT, self.ranked(whole).coalesce(1))]
        tables.commit(base, written)


def _start(writer: TotalsWriter, available_now: bool, batch_interval: str) -> StreamingQuery:
    w = writer.totals.messages.writeStream.foreachBatch(writer)
    w = w.option("checkpointLocation", f"{writer.tables.root}/_positions")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=batch_interval)
    return w.start()


def start_update_stream(
    totals: LiveTotals, out_root: str, available_now: bool = False, batch_interval: str = "10 seconds"
) -> StreamingQuery:
    """Keep live totals under ``out_root``; every batch stores the buckets that it changed."""
    return _start(TotalsWriter(totals, out_root), available_now, batch_interval)


def read_latest(spark: SparkSession, out_root: str, keys: list[str]) -> DataFrame:
    """Current totals of every bucket, as of the latest commit."""
    tables = TableSet(spark, out_root)
    changes = spark.read.parquet(*(f"{tables.root}/{folder}" for folder in tables.current().tables[TOTALS]))
    return _latest(changes, keys).drop("batch_id")


def start_leaderboard_stream(
    orders: DataFrame,
    dictionary_lines: Callable[[], DataFrame],
    out_root: str,
    available_now: bool = False,
    batch_interval: str = "10 seconds",
) -> StreamingQuery:
    """Cumulative (province, day) totals; each batch ranks all of them and replaces the top 10."""

    def ranked(totals: DataFrame) -> DataFrame:
        # The dictionary is read again for every batch, so edits take effect.
        named = with_province(totals, province_dictionary(dictionary_lines()))
        pairs = named.groupBy("province", "day").agg(
            F.sum("orders").alias("orders"), F.sum("success_orders").alias("success_orders")
        )
        return rank_top10_pairs(pairs)

    return _start(TotalsWriter(live_province_orders(orders), out_root, ranked), available_now, batch_interval)


def read_leaderboard(spark: SparkSession, out_root: str) -> DataFrame | None:
    tables = TableSet(spark, out_root)
    folders = tables.current().tables.get(SNAPSHOT)
    return spark.read.parquet(*(f"{tables.root}/{folder}" for folder in folders)) if folders else None
