"""Jobs that write outputs: batch rebuild, delta tables, snapshots and counter stores.

Every output is replaced in one step (a new committed version folder) or,
for per-batch increments, rewritten partition by partition, so running a job
twice leaves the same contents. Output roots default to folders under the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditflow.functions.parsing import parse_finite_double
from creditflow.operators import counters as C
from creditflow.operators import deltas as DL
from creditflow.operators import orders as O
from creditflow.operators import sales as S
from creditflow.session import dataset_tag, job_root
from creditflow.sinks import delta_table
from creditflow.sinks import versioned as V
from creditflow.sources import dictionary as D
from creditflow.sources import offsets as OFF
from creditflow.sources import tables as TB
from creditflow.streaming.consumed import merged, offset_ranges, unseen
from creditflow.streaming.metrics_job import read_counters, rebuild_outputs

STORE_SCHEMA = T.StructType(
    [
        T.StructField("store_key", T.StringType()),
        T.StructField("field", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)
# What a store has merged: whole sales logs by their id, and ranges of message offsets.
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("first_offset", T.LongType()),
        T.StructField("end_offset", T.LongType()),
    ]
)


def _root(spark: SparkSession, out_root: str | None, name: str, data_dir: str) -> str:
    """Explicit output root, or one per job and input dataset under the checkpoint folder."""
    if out_root:
        return out_root.rstrip("/")
    return job_root(spark, name, dataset_tag(data_dir))


def order_rejects(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Replace the quarantine table with every rejected message and its reason; returns it."""
    root = _root(spark, out_root, "quarantine", data_dir)
    V.replace_table(spark, f"{root}/table", O.order_rejects(TB.read_messages(spark, data_dir)))
    return V.read_current(spark, f"{root}/table")


def offset_progress(
    spark: SparkSession, data_dir: str, store_root: str | None = None, group_id: str = "metrics-g1"
) -> DataFrame:
    """Next offset of every topic partition of the log, stored under ``group_id``; returns them.

    The store keeps text values under ``topic-partition`` keys, the form saved
    positions take; a new version replaces the group's previous entries.
    """
    store = _root(spark, store_root, "offset_store", data_dir)
    progress = OFF.offset_progress(TB.read_messages(spark, data_dir))
    entries = progress.select(
        F.lit(group_id).alias("group_id"), "tp_key", F.col("next_offset").cast("string").alias("next_offset")
    )
    current = V.read_current(spark, store)
    if current is not None:
        entries = current.where(F.col("group_id") != group_id).unionByName(entries)
    V.replace_table(spark, store, entries)
    stored = OFF.saved_offset_read(V.read_current(spark, store)).where(F.col("group_id") == group_id)
    return stored.select("topic", "msg_partition", "next_offset").withColumn("tp_key", OFF.tp_key())


def province_order_deltas(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Rebuild the province order increments per ten-second batch; returns the stored rows."""
    root = _root(spark, out_root, "province_order_deltas", data_dir)
    orders = DL.with_ten_second_batch(O.order_table(TB.read_messages(spark, data_dir)))
    dictionary = D.province_dictionary(TB.read_table(spark, data_dir, TB.PROVINCE_LINES))
    delta_table.replace_all(spark, f"{root}/table", DL.province_order_deltas(orders, dictionary))
    return delta_table.read_all(spark, f"{root}/table", DL.PROVINCE_DELTA_SCHEMA)


def hourly_money_deltas(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Rebuild the hourly revenue increments per ten-second batch; returns the stored rows."""
    root = _root(spark, out_root, "hourly_money_deltas", data_dir)
    orders = DL.with_ten_second_batch(O.order_table(TB.read_messages(spark, data_dir)))
    delta_table.replace_all(spark, f"{root}/table", DL.hourly_money_deltas(orders))
    return delta_table.read_all(spark, f"{root}/table", DL.HOURLY_DELTA_SCHEMA)


def top10_snapshot(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Replace the top-10 snapshot with the ranking over all increments; returns it."""
    root = _root(spark, out_root, "top10_snapshot", data_dir)
    deltas = province_order_deltas(spark, data_dir, f"{root}/deltas")
    V.replace_table(spark, f"{root}/snapshot", DL.top10_from_deltas(deltas))
    return V.read_current(spark, f"{root}/snapshot")


def delta_compaction(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Fold the province increments into one row per (province, day), replacing the table in one step."""
    root = _root(spark, out_root, "delta_compaction", data_dir)
    deltas = province_order_deltas(spark, data_dir, root)
    return compact_deltas(spark, f"{root}/table", deltas)


def compact_deltas(spark: SparkSession, table_root: str, deltas: DataFrame) -> DataFrame:
    """Replace a province delta table by its per-(province, day) sums.

    The newest batch keeps its own rows, since it may be written again; older
    ones are folded under an id that no batch has. Sums over the table are
    unchanged. Returns one row per (province, day).
    """
    compacted = delta_table.with_old_batches_folded(deltas).groupBy("province", "day", "batch_id").agg(
        F.sum("orders").cast("long").alias("orders"),
        F.sum("success_orders").cast("long").alias("success_orders"),
    )
    delta_table.replace_all(spark, table_root, compacted.select(*DL.PROVINCE_DELTA_SCHEMA.names))
    stored = delta_table.read_all(spark, table_root, DL.PROVINCE_DELTA_SCHEMA)
    return stored.groupBy("province", "day").agg(
        F.sum("orders").alias("orders"), F.sum("success_orders").alias("success_orders")
    )


def metrics_backfill(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Rebuild every metric output from the whole log; returns the counters.

    Writes the quarantine, both increment tables, the top-10 snapshot, the six
    counters and the counted offsets, and replaces them in one step. With the
    streaming job's ``out_root`` they take the place of what the stream stored,
    and the stream can go on.
    """
    root = _root(spark, out_root, "metrics_backfill", data_dir)
    rebuild_outputs(
        spark, root, lambda: TB.read_messages(spark, data_dir), lambda: TB.read_table(spark, data_dir, TB.PROVINCE_LINES)
    )
    return read_counters(spark, root)


# ----------------------------------------------------------------- counter store


def _goods_identity(lines: DataFrame) -> DataFrame:
    """One-row frame with a stable id of a sales log: sums of hashes over its lines, in any order."""
    sums = [F.sum(F.xxhash64(F.lit(seed), "line_no", "line").cast("decimal(38,0)")).cast("string") for seed in (1, 2)]
    return lines.agg(
        F.sha2(F.concat_ws(":", F.lit("goods"), F.count(F.lit(1)).cast("string"), *sums), 256).alias("log_id")
    )


def _store_state(spark: SparkSession, store: str, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Current ``(entries, ledger)`` of a store; first use imports the stored dump."""
    folder = V.current_path(spark, store)
    if folder is None:
        entries = TB.read_table(spark, data_dir, TB.COUNTER_STATE).select(*STORE_SCHEMA.names)
        return entries.dropDuplicates(["store_key", "field"]), spark.createDataFrame([], LEDGER_SCHEMA)
    return (
        spark.read.schema(STORE_SCHEMA).parquet(f"{folder}/entries"),
        spark.read.schema(LEDGER_SCHEMA).parquet(f"{folder}/ledger"),
    )


def _merge_into_store(
    spark: SparkSession, store: str, state: tuple[DataFrame, DataFrame], merged: DataFrame, increments: DataFrame
) -> None:
    """Add ``increments`` (``store_key, field, value``) to the entries of ``state``.

    The new version holds every entry, summed where touched, and a ledger that
    also lists what has been ``merged``, so that callers can leave it out next time.
    """
    entries, ledger = state
    old = entries.select(
        "store_key", "field", "value", parse_finite_double("value").alias("_old")
    )
    inc = increments.select(
        F.col("store_key").alias("_k"), F.col("field").alias("_f"),
        F.col("value").cast("double").alias("_inc"),
    )
    cond = old["store_key"].eqNullSafe(inc["_k"]) & old["field"].eqNullSafe(inc["_f"])
    joined = old.join(inc, cond, "full_outer")
    total = F.coalesce(F.col("_old"), F.lit(0.0)) + F.col("_inc")
    value = (
        F.when(F.col("_inc").isNull(), F.col("value"))
        .when(F.col("value").isNotNull() & F.col("_old").isNull(), F.col("value"))
        .otherwise(total.cast("string"))
    )
    updated = joined.select(
        F.coalesce("store_key", "_k").alias("store_key"),
        F.coalesce("field", "_f").alias("field"),
        value.alias("value"),
    )

    def write(folder: str) -> None:
        updated.write.parquet(f"{folder}/entries")
        ledger.unionByName(merged, allowMissingColumns=True).coalesce(1).write.parquet(f"{folder}/ledger")

    V.commit_new_version(spark, store, write)


def _current_entries(spark: SparkSession, store: str) -> DataFrame:
    folder = V.current_path(spark, store)
    return spark.read.schema(STORE_SCHEMA).parquet(f"{folder}/entries")


def merge_messages(spark: SparkSession, store: str, data_dir: str, messages: DataFrame) -> None:
    """Add the counters of those messages that the store hasn't merged yet."""
    state = _store_state(spark, store, data_dir)
    fresh = unseen(messages, merged(state[1].where(F.col("log_id").isNull())))
    ranges = offset_ranges(fresh.where(F.col("msg_offset").isNotNull()))
    if ranges.isEmpty():
        return
    increments = C.counter_table(O.order_table(fresh)).select(
        F.col("metric").alias("store_key"), F.col("bucket").alias("field"), "value"
    )
    _merge_into_store(spark, store, state, ranges, increments)


def counter_merge(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Add this log's six counters into the counter store; returns the new stored values.

    The store starts from the stored key-value dump. The log's offsets are
    recorded in the store's ledger: merging it again changes nothing, and a log
    that has grown adds only its new messages.
    """
    store = _root(spark, store_root, "counter_store", data_dir)
    merge_messages(spark, store, data_dir, TB.read_messages(spark, data_dir))
    entries = _current_entries(spark, store)
    return entries.where(
        F.col("store_key").isin(*C.COUNTER_NAMES) & F.col("field").isNotNull()
    ).select(
        F.col("store_key").alias("metric"),
        F.col("field").alias("bucket"),
        parse_finite_double("value").alias("value"),
    )


def goods_revenue_counters(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Add this sales log's revenue per product to the product keys of the store.

    Rejected lines are kept in a table beside the store. Returns every plain
    key with its new value.
    """
    store = _root(spark, store_root, "counter_store", data_dir)
    lines = TB.read_table(spark, data_dir, TB.GOODS_LINES)
    V.replace_table(spark, f"{store}_goods_rejects", S.goods_line_rejects(lines))
    revenue = S.goods_revenue(lines).select(
        F.col("goods").alias("store_key"), F.lit(None).cast("string").alias("field"),
        F.col("amount").alias("value"),
    )
    state, log_id = _store_state(spark, store, data_dir), _goods_identity(lines)
    if state[1].join(log_id, "log_id", "left_semi").isEmpty():
        _merge_into_store(spark, store, state, log_id, revenue)
    entries = _current_entries(spark, store)
    return entries.where(F.col("field").isNull()).select(
        "store_key", parse_finite_double("value").alias("value")
    )
