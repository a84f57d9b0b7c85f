"""The streaming metrics job: one query that keeps every output current.

Each micro-batch is decoded and validated once, kept in memory for the
duration of the batch, and fanned out to:

* the reject quarantine,
* increments of the six dashboard counters,
* increments of the province order and hourly revenue tables,
* the top-10 snapshot over all increments, and
* the ranges of offsets counted so far.

All of these change in one commit. Messages whose offsets are in the committed
ranges are left out of a batch, so whatever runs again adds nothing: a batch
after a restart, a copy that arrives late, or the stretch of the log that a
rebuild has counted meanwhile (``rebuild_outputs``). Late messages count in
their old buckets: there is no watermark and no state is ever dropped. When a
table has many increments, a batch folds them together before it adds its own.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from creditflow.functions.parsing import ten_second_batch
from creditflow.operators import counters as C
from creditflow.operators import deltas as DL
from creditflow.operators import orders as O
from creditflow.sinks.table_set import Commit, Overtaken, TableSet
from creditflow.sources import dictionary as D
from creditflow.sources.messages import ENVELOPE
from creditflow.sources.offsets import tp_key
from creditflow.streaming.consumed import CONSUMED_SCHEMA, offsets_in, unseen, with_offsets

COUNTER_SCHEMA = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("bucket", T.StringType()),
        T.StructField("value", T.DecimalType(38, 2)),
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("rank", T.IntegerType()),
        T.StructField("province", T.StringType()),
        T.StructField("day", T.StringType()),
        T.StructField("orders", T.LongType()),
        T.StructField("success_rate", T.DoubleType()),
    ]
)

QUARANTINE, COUNTERS, PROVINCES, HOURS = "quarantine", "counters", "province_order_deltas", "hourly_money_deltas"
SNAPSHOT, CONSUMED = "top10_snapshot", "consumed"
SCHEMAS = {
    QUARANTINE: QUARANTINE_SCHEMA,
    COUNTERS: COUNTER_SCHEMA,
    PROVINCES: DL.PROVINCE_DELTA_SCHEMA,
    HOURS: DL.HOURLY_DELTA_SCHEMA,
}
#: Columns that identify a row of each table of increments; the other columns add up.
KEYS = {COUNTERS: ["metric", "bucket"], PROVINCES: ["province", "day"], HOURS: ["hour"]}

#: Stands for all batches whose increments have been folded together.
FOLDED = -1


def fold(name: str, rows: DataFrame) -> DataFrame:
    """Increments added up over all batches; rows of other tables as they are."""
    if name not in KEYS:
        return rows
    sums = [f for f in SCHEMAS[name] if f.name not in (*KEYS[name], "batch_id")]
    totals = rows.groupBy(*KEYS[name]).agg(*(F.sum(f.name).cast(f.dataType).alias(f.name) for f in sums))
    return totals.withColumn("batch_id", F.lit(FOLDED).cast("long")).select(*SCHEMAS[name].names)


def outputs_with(
    tables: TableSet, base: Commit, judged: DataFrame, batch_id: Column, dictionary_lines: Callable[[], DataFrame] | None
) -> dict[str, list[str]]:
    """Write what judged messages add to the tables of ``base``; returns the folders of every table.

    ``judged`` holds messages that ``base`` doesn't count yet, and should be
    stored or cached: several jobs read it side by side. Without a dictionary,
    only the quarantine and the counted offsets are kept.
    """
    orders, rejects = O.split_judged(judged.where("counts").drop("counts"))
    orders = orders.withColumn("batch_id", batch_id)
    rows = {QUARANTINE: rejects}
    if dictionary_lines:
        # The dictionary file is read again every time, so edits take effect.
        dictionary = D.province_dictionary(dictionary_lines())
        rows |= {
            COUNTERS: C.counter_table(orders),
            PROVINCES: DL.province_order_deltas(orders, dictionary),
            HOURS: DL.hourly_money_deltas(orders),
        }

    def add(name: str) -> dict[str, list[str]]:
        schema = SCHEMAS[name]
        added = rows[name].select(*schema.names)
        return {name: tables.extended(base, name, added, schema, lambda old: fold(name, old), whole=name in KEYS)}

    def add_provinces_and_rank() -> dict[str, list[str]]:
        added = add(PROVINCES)
        ranked = DL.top10_from_deltas(tables.read_folders(added[PROVINCES], DL.PROVINCE_DELTA_SCHEMA))
        return added | {SNAPSHOT: [tables.write(SNAPSHOT, ranked)]}

    def add_offsets() -> dict[str, list[str]]:
        before = tables.read(CONSUMED, CONSUMED_SCHEMA, base)
        return {CONSUMED: [tables.write(CONSUMED, with_offsets(before, judged))]}

    steps = [add_offsets, *(add_provinces_and_rank if name == PROVINCES else partial(add, name) for name in rows)]
    written: dict[str, list[str]] = {}
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        for done in [pool.submit(step) for step in steps]:
            written |= done.result()
    return written


class MetricsBatchWriter:
    """``foreachBatch`` function that adds one micro-batch to every output."""

    def __init__(self, spark: SparkSession, out_root: str, dictionary_lines: Callable[[], DataFrame] | None):
        self.tables = TableSet(spark, out_root)
        self.dictionary_lines = dictionary_lines

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        while not self._added(batch, F.lit(batch_id).cast("long")):
            pass  # another writer was first; look again at what is left to count

    def _added(self, batch: DataFrame, batch_id: Column) -> bool:
        tables, base = self.tables, self.tables.current()
        judged = O.judge_each(unseen(batch, tables.read(CONSUMED, CONSUMED_SCHEMA, base)))
        if not self.dictionary_lines:
            # Only rejects are kept, so no order columns are derived, compared and cached.
            judged = judged.select(*ENVELOPE, "counts", "value", "reason")
        judged.persist()
        try:
            if judged.isEmpty():
                return True
            written = outputs_with(tables, base, judged, batch_id, self.dictionary_lines)
        finally:
            judged.unpersist()
        try:
            tables.commit(base, written)
        except Overtaken:
            tables.discard(written, base)
            return False
        return True


def rebuild_outputs(
    spark: SparkSession, out_root: str, read_log: Callable[[], DataFrame], dictionary_lines: Callable[[], DataFrame]
) -> None:
    """Replace everything the streaming job has stored by a fresh count of the whole log.

    The stream may be stopped, or go on meanwhile. What it counts beyond the log
    as first read is counted here too, from the log as it is then; a log that
    lacks such messages raises a ValueError and changes nothing. Afterwards the
    stream leaves out what the rebuild has counted. Increments carry the
    ten-second batch of their messages.
    """
    tables, new = TableSet(spark, out_root), Commit(-1, {})
    while True:
        counted = tables.read(CONSUMED, CONSUMED_SCHEMA, new)
        # The stored table cuts the lineage: outputs scan it instead of decoding the log again.
        stored = tables.write("judged", O.judge_each(unseen(read_log(), counted)))
        judged = spark.read.parquet(f"{tables.root}/{stored}")
        grown = not judged.isEmpty()
        if grown or not new.tables:
            new = Commit(-1, outputs_with(tables, new, judged, ten_second_batch("msg_ts"), dictionary_lines))
        tables.discard({"judged": [stored]}, new)
        while True:
            base = tables.current()
            own, streamed = (tables.read(CONSUMED, CONSUMED_SCHEMA, at) for at in (new, base))
            missing = offsets_in(own.unionByName(streamed)) - offsets_in(own)
            if missing:
                break
            try:
                tables.commit(base, new.tables)
                return
            except Overtaken:
                continue
        if not grown:
            tables.discard(new.tables, base)
            raise ValueError(f"the log lacks {missing} messages that the stream has counted")


def start_metrics_stream(
    spark: SparkSession,
    source: DataFrame,
    out_root: str,
    dictionary_lines: Callable[[], DataFrame],
    available_now: bool = False,
    batch_interval: str = "10 seconds",
    writer: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Start the job over a streaming envelope DataFrame; returns the running query.

    ``available_now`` drains what is available and stops (catch-up runs and
    tests); otherwise a batch starts every ``batch_interval``.
    """
    process = writer or MetricsBatchWriter(spark, out_root, dictionary_lines)
    w = source.writeStream.foreachBatch(process).option("checkpointLocation", f"{out_root.rstrip('/')}/_checkpoint")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=batch_interval)
    return w.start()


# ------------------------------------------------------------------ readers


def read_output(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    """Rows of one output, as of the latest commit."""
    return TableSet(spark, out_root).read(name, SCHEMAS[name])


def read_counters(spark: SparkSession, out_root: str) -> DataFrame:
    """Current value of the six counters: increments summed over all batches."""
    return fold(COUNTERS, read_output(spark, out_root, COUNTERS))


def read_quarantine(spark: SparkSession, out_root: str) -> DataFrame:
    """Quarantined messages, each once even if delivered in several batches."""
    return read_output(spark, out_root, QUARANTINE)


def read_province_totals(spark: SparkSession, out_root: str) -> DataFrame:
    """Orders and successes per province and day: increments summed over all batches."""
    return fold(PROVINCES, read_output(spark, out_root, PROVINCES)).drop("batch_id")


def read_hourly_totals(spark: SparkSession, out_root: str) -> DataFrame:
    """Successful orders and amount per hour: increments summed over all batches."""
    return fold(HOURS, read_output(spark, out_root, HOURS)).drop("batch_id")


def read_snapshot(spark: SparkSession, out_root: str) -> DataFrame:
    return TableSet(spark, out_root).read(SNAPSHOT, SNAPSHOT_SCHEMA)


def read_positions(spark: SparkSession, out_root: str, group_id: str = "metrics-g1") -> DataFrame:
    """Next offset of each topic partition, in the form that consumer groups save."""
    ranges = TableSet(spark, out_root).read(CONSUMED, CONSUMED_SCHEMA)
    ends = ranges.groupBy("topic", "msg_partition").agg(F.max("end_offset").alias("next_offset"))
    return ends.select(F.lit(group_id).alias("group_id"), "topic", "msg_partition", tp_key().alias("tp_key"), "next_offset")


def read_daily_kpis(spark: SparkSession, out_root: str) -> DataFrame:
    """Daily orders, successes, amount and seconds from the stored counters."""
    counters = read_counters(spark, out_root).where(
        F.col("metric").isin(C.DAY_ORDERS, C.DAY_SUCCESSES, C.DAY_AMOUNT, C.DAY_SECONDS)
    )
    wide = counters.groupBy(F.col("bucket").alias("day")).pivot(
        "metric", [C.DAY_ORDERS, C.DAY_SUCCESSES, C.DAY_AMOUNT, C.DAY_SECONDS]
    ).agg(F.first("value"))
    return wide.select(
        "day",
        F.col(C.DAY_ORDERS).cast("long").alias("orders"),
        F.col(C.DAY_SUCCESSES).cast("long").alias("success_orders"),
        F.col(C.DAY_AMOUNT).cast("decimal(38,2)").alias("success_amount"),
        F.col(C.DAY_SECONDS).cast("long").alias("total_latency_s"),
    )


def start_quarantine_stream(
    source: DataFrame, out_root: str, available_now: bool = False, batch_interval: str = "10 seconds"
) -> StreamingQuery:
    """Route rejected messages to the quarantine as they arrive, each once; no other output is kept.

    Validation never raises: a bad message becomes a quarantine row and the
    rest of its batch is unaffected.
    """
    process = MetricsBatchWriter(source.sparkSession, out_root, dictionary_lines=None)
    w = source.writeStream.foreachBatch(process).option("checkpointLocation", f"{out_root.rstrip('/')}/_checkpoint")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=batch_interval)
    return w.start()
