"""A table with one current row per order, for SQL users.

The log is loaded in pieces, in any split and order. Notifications of an order
collapse into one row that holds the latest of them. The table is stored by
request day; a load rewrites only the days that its orders are in or leave.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditflow.operators.enrich import with_province
from creditflow.operators.orders import order_table
from creditflow.session import dataset_tag, job_root
from creditflow.sinks.table_set import Commit, Overtaken, TableSet
from creditflow.sources import tables as TB
from creditflow.sources.dictionary import province_dictionary
from creditflow.sources.messages import MESSAGE_KEY
from creditflow.streaming.consumed import CONSUMED_SCHEMA, merged, offset_ranges, unseen

_LATEST = ["notify_ts", "msg_ts", "topic", "msg_partition", "msg_offset"]
SHOWN = ["order_id", "notifications", "province", "result_code", "is_success", "fee", "request_ts", "notify_ts", "day"]
SCHEMA = (
    T.StructType()
    .add("order_id", "string")
    .add("notifications", "long")
    .add("province", "string")
    .add("result_code", "string")
    .add("is_success", "boolean")
    .add("fee", "decimal(18,2)")
    .add("request_ts", "timestamp")
    .add("notify_ts", "timestamp")
    .add("day", "string")
    .add("msg_ts", "timestamp")
    .add("topic", "string")
    .add("msg_partition", "integer")
    .add("msg_offset", "long")
)
CONSUMED = "consumed"


def current_orders(rows: DataFrame) -> DataFrame:
    """One row per order id: notifications added up, all else from the latest.

    The latest has the greatest completion time; ties go to the greatest broker
    time, then to the later topic, partition and offset.
    """
    others = [name for name in SCHEMA.names if name not in ("order_id", "notifications")]
    latest = F.max_by(F.struct(*others), F.struct(*_LATEST)).alias("_latest")
    found = rows.groupBy("order_id").agg(F.sum("notifications").alias("notifications"), latest)
    return found.select("order_id", "notifications", "_latest.*").select(*SCHEMA.names)


def _folders(at: Commit) -> dict[str, list[str]]:
    return {name: folders for name, folders in at.tables.items() if name != CONSUMED}


def load_orders(spark: SparkSession, out_root: str, messages: DataFrame, dictionary_lines: Callable[[], DataFrame]) -> None:
    """Add the messages that the table doesn't hold yet; loading them again changes nothing."""
    tables = TableSet(spark, out_root)
    while True:
        base = tables.current()
        counted = tables.read(CONSUMED, CONSUMED_SCHEMA, base)
        fresh = unseen(messages, counted)
        orders = with_province(order_table(fresh), province_dictionary(dictionary_lines()))
        new = tables.write("new", current_orders(orders.withColumn("notifications", F.lit(1).cast("long")).select(*SCHEMA.names)))
        ranges = tables.write(CONSUMED, merged(counted.unionByName(offset_ranges(fresh.select(*MESSAGE_KEY)))))
        loaded = tables.read_folders([new], SCHEMA)
        stored = _folders(base)
        held = tables.read_folders([folder for folders in stored.values() for folder in folders], SCHEMA)
        # Only ids and days are read of the whole table; the days decide what is rewritten.
        days = loaded.select("day").unionAll(held.join(loaded, "order_id", "left_semi").select("day")).distinct()
        touched = {row.day for row in days.collect()}
        before = tables.read_folders([f for day, folders in stored.items() if day in touched for f in folders], SCHEMA)
        rows = current_orders(before.unionByName(loaded))
        written = tables.write_by("orders", rows, "day")
        changed = {day: [written[day]] if day in written else [] for day in touched}
        tables.discard({"new": [new]}, base)
        try:
            tables.commit(base, changed | {CONSUMED: [ranges]})
            return
        except Overtaken:
            tables.discard(changed | {CONSUMED: [ranges]}, base)


def read_orders(spark: SparkSession, out_root: str, days: list[str] | None = None) -> DataFrame:
    """The current orders, of all request days or of some; other days' files aren't opened."""
    tables = TableSet(spark, out_root)
    stored = _folders(tables.current())
    chosen = [folder for day, folders in stored.items() if days is None or day in days for folder in folders]
    return tables.read_folders(chosen, SCHEMA).select(*SHOWN)


def order_table_upsert(spark: SparkSession, data_dir: str, out_root: str | None = None, loads: int = 2) -> DataFrame:
    """Load the log into the order table, in ``loads`` stretches of arrival time; returns the table."""
    root = out_root or job_root(spark, "order_table", dataset_tag(data_dir))
    messages = TB.read_messages(spark, data_dir)
    first, last = messages.agg(F.min("msg_ts").cast("double"), F.max("msg_ts").cast("double")).first()
    stretch = F.least(F.floor((F.col("msg_ts").cast("double") - (first or 0)) * loads / max(1e-3, (last or 0) - (first or 0))), F.lit(loads - 1))
    for load in range(loads):
        load_orders(spark, root, messages.where(stretch == load), lambda: TB.read_table(spark, data_dir, TB.PROVINCE_LINES))
    return read_orders(spark, root)
