"""Stored counter values before and after each merged log.

Every merge is recorded as the values it moved, so the store at any moment is
its first dump with the merges up to then. A ledger names the merged logs; one
that is in it is not merged again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditflow.functions.parsing import parse_finite_double, utc_date
from creditflow.operators.counters import counter_table
from creditflow.operators.orders import order_table
from creditflow.operators.sales import goods_revenue
from creditflow.session import dataset_tag, job_root
from creditflow.sinks.table_set import Commit, Overtaken, TableSet
from creditflow.sources import tables as TB

ENTRY = ["store_key", "field"]
HISTORY_SCHEMA = (
    T.StructType()
    .add("log_name", "string")
    .add("store_key", "string")
    .add("field", "string")
    .add("old_value", "double")
    .add("added", "decimal(38,2)")
    .add("new_value", "double")
)
LEDGER_SCHEMA = (
    T.StructType()
    .add("log_name", "string")
    .add("merge", "long")
)
HISTORY, LEDGER = "history", "ledger"
GOODS_LOG = "goods"


def _matches(a: DataFrame, b: DataFrame):
    return a["store_key"].eqNullSafe(b["store_key"]) & a["field"].eqNullSafe(b["field"])


def _first_values(dump: DataFrame) -> DataFrame:
    """Entries of a store dump as numbers; ``first`` is null where the text is none."""
    return dump.dropDuplicates(ENTRY).select(*ENTRY, F.lit(True).alias("stored"), parse_finite_double("value").alias("first"))


def merge_logs(spark: SparkSession, store_root: str, dump: DataFrame, added: DataFrame) -> None:
    """Merge logs one after the other, in the order of their names.

    ``dump`` is the store before any merge (``store_key, field, value`` as text);
    ``added`` holds what each log adds (``log_name, store_key, field, added``).
    Names in the ledger are left out. All values come from running sums, so any
    number of logs takes one pass.
    """
    tables = TableSet(spark, store_root)
    while True:
        base = tables.current()
        ledger = tables.read(LEDGER, LEDGER_SCHEMA, base)
        history = tables.read(HISTORY, HISTORY_SCHEMA, base)
        stored = tables.write("new", added.join(ledger, "log_name", "left_anti"))
        new = spark.read.parquet(f"{tables.root}/{stored}")
        names = new.select("log_name").distinct()
        if names.isEmpty():
            tables.discard({"new": [stored]}, base)
            return
        before = history.groupBy(*ENTRY).agg(F.sum("added").alias("before"))
        first = _first_values(dump)
        so_far = Window.partitionBy(*ENTRY).orderBy("log_name").rowsBetween(Window.unboundedPreceding, -1)
        moved = new.where("added != 0").withColumn("so_far", F.sum("added").over(so_far))
        known = moved.join(before, _matches(moved, before), "left").join(first, _matches(moved, first), "left")
        start = F.when(F.col("stored"), F.col("first")).otherwise(0.0)
        earlier = (F.coalesce("before", F.lit(0)) + F.coalesce("so_far", F.lit(0))).cast("double")
        rows = known.select(
            "log_name", moved["store_key"], moved["field"], (start + earlier).alias("old_value"), "added",
            (start + earlier + F.col("added").cast("double")).alias("new_value"),
        )
        merges = ledger.agg(F.max("merge")).first()[0] or 0
        number = (F.row_number().over(Window.orderBy("log_name")) + merges).cast("long")  # one row per log
        changes = {
            HISTORY: [*base.tables.get(HISTORY, []), tables.write(HISTORY, rows)],
            LEDGER: [*base.tables.get(LEDGER, []), tables.write(LEDGER, names.select("log_name", number.alias("merge")))],
        }
        tables.discard({"new": [stored]}, base)
        try:
            tables.commit(base, changes)
            return
        except Overtaken:
            tables.discard(changes, base)


def values_after(spark: SparkSession, store_root: str, dump: DataFrame, log_name: str) -> DataFrame:
    """The whole store as it was right after ``log_name`` was merged: ``store_key, field, value``."""
    tables = TableSet(spark, store_root)
    at: Commit = tables.current()
    ledger = tables.read(LEDGER, LEDGER_SCHEMA, at)
    until = ledger.where(F.col("log_name") == log_name).select("merge").scalar()
    merged = tables.read(HISTORY, HISTORY_SCHEMA, at).join(ledger.where(F.col("merge") <= until), "log_name")
    latest = merged.groupBy(*ENTRY).agg(F.max_by("new_value", "merge").alias("latest"), F.lit(True).alias("moved"))
    first = _first_values(dump)
    both = first.join(latest, _matches(first, latest), "full_outer")
    return both.select(
        *(F.when(F.col("moved"), latest[name]).otherwise(first[name]).alias(name) for name in ENTRY),
        F.when(F.col("moved"), F.col("latest")).otherwise(F.col("first")).alias("value"),
    )


def counter_store_history(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Merge each day's messages, by arrival, and then the sales log into the counter store; returns every moved value."""
    root = store_root or job_root(spark, "counter_history", dataset_tag(data_dir))
    orders = order_table(TB.read_messages(spark, data_dir)).withColumn("log_name", F.date_format(utc_date("msg_ts"), "yyyyMMdd"))
    counters = counter_table(orders, "log_name").select(
        "log_name", F.col("metric").alias("store_key"), F.col("bucket").alias("field"), F.col("value").alias("added")
    )
    sales = goods_revenue(TB.read_table(spark, data_dir, TB.GOODS_LINES)).select(
        F.lit(GOODS_LOG).alias("log_name"), F.col("goods").alias("store_key"), F.lit(None).cast("string").alias("field"),
        F.col("amount").cast("decimal(38,2)").alias("added"),
    )
    merge_logs(spark, root, TB.read_table(spark, data_dir, TB.COUNTER_STATE), counters.unionByName(sales))
    return TableSet(spark, root).read(HISTORY, HISTORY_SCHEMA)
