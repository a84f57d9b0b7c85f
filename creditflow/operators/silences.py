"""Periods in which a province sent no orders at all, which counts per hour can't show."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _running_counts(times: DataFrame) -> DataFrame:
    """``at, before, upto``: orders of all provinces earlier than, and not later than, each request time."""
    moments = times.groupBy("block", "at").agg(F.sum("n").alias("n"))
    days = moments.groupBy("block").agg(F.sum("n").alias("day_n"))
    # One row per day meets in one task; the moments of a day are counted on their own.
    earlier = F.coalesce(F.sum("day_n").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    upto = F.col("earlier") + F.sum("n").over(Window.partitionBy("block").orderBy("at"))
    joined = moments.join(days.select("block", earlier.alias("earlier")), "block")
    return joined.select("at", (upto - F.col("n")).alias("before"), upto.alias("upto"))


def province_silences(orders: DataFrame, dictionary: DataFrame, min_gap: int = 3600) -> DataFrame:
    """One row per province and period of more than ``min_gap`` seconds without an order of it.

    ``orders`` carries ``province`` and ``request_ts``, ``dictionary`` further
    provinces. Before a province's first order and after its last, a period
    begins or ends with the log's span. ``network_orders`` counts the orders of
    all provinces strictly within it; 0 means that the whole network was silent.
    """
    block = F.floor(F.unix_millis("request_ts") / 86_400_000)
    times = orders.groupBy("province", block.alias("block"), F.col("request_ts").alias("at")).agg(F.count("*").alias("n"))
    first, last = orders.agg(F.min("request_ts"), F.max("request_ts")).first()
    names = dictionary.select("province").union(times.select("province")).distinct()
    ends = names.select("province", F.explode(F.array(*(
        F.struct(F.lit(block).cast("long").alias("block"), F.lit(at).cast("timestamp").alias("first"), F.lit(at).cast("timestamp").alias("last"))
        for block, at in ((-(1 << 40), first), (1 << 40, last))
    ))).alias("end")).select("province", "end.*")

    def gaps(rows: DataFrame, start: str, following: Column) -> DataFrame:
        return rows.select("province", F.col(start).alias("silent_from"), following.alias("silent_to"))

    # Within days first, so that a busy province is dealt over many tasks; then from day to day.
    within = gaps(times, "at", F.lead("at").over(Window.partitionBy("province", "block").orderBy("at")))
    days = times.groupBy("province", "block").agg(F.min("at").alias("first"), F.max("at").alias("last")).unionByName(ends)
    between = gaps(days, "last", F.lead("first").over(Window.partitionBy("province").orderBy("block")))
    length = F.unix_millis("silent_to") - F.unix_millis("silent_from")
    silent = within.unionByName(between).where(length > 1000 * min_gap).withColumn("silent_s", F.floor(length / 1000).cast("long"))
    counts = _running_counts(times)
    return (
        silent.join(counts.select(F.col("at").alias("silent_from"), "upto"), "silent_from")
        .join(counts.select(F.col("at").alias("silent_to"), "before"), "silent_to")
        .select("province", "silent_from", "silent_to", "silent_s", (F.col("before") - F.col("upto")).cast("long").alias("network_orders"))
    )
