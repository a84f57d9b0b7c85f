"""Compare what the streaming job has stored with a fresh count of the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.operators import counters as C
from creditflow.operators import orders as O
from creditflow.streaming import metrics_job as MJ

MONEY = "decimal(38,2)"
PROVINCE_ORDERS, HOURLY_MONEY = "province_orders", "hourly_money"
OUTPUTS = (*C.COUNTER_NAMES, PROVINCE_ORDERS, HOURLY_MONEY)


def stored_per_day(spark: SparkSession, out_root: str) -> DataFrame:
    """``day, output, stored``: every stored output summed over its buckets, provinces and batches."""
    tables = MJ.TableSet(spark, out_root)
    at = tables.current()  # all three as of the same moment
    counters, provinces, hours = (tables.read(n, MJ.SCHEMAS[n], at) for n in (MJ.COUNTERS, MJ.PROVINCES, MJ.HOURS))
    rows = (
        counters.select(F.substring("bucket", 1, 8).alias("day"), F.col("metric").alias("output"), "value")
        .unionByName(provinces.select("day", F.lit(PROVINCE_ORDERS).alias("output"), F.col("orders").cast(MONEY).alias("value")))
        .unionByName(hours.select(F.substring("hour", 1, 8).alias("day"), F.lit(HOURLY_MONEY).alias("output"), F.col("success_amount").alias("value")))
    )
    return rows.groupBy("day", "output").agg(F.sum("value").cast(MONEY).alias("stored"))


def recounted_per_day(messages: DataFrame) -> DataFrame:
    """One row per request day with a column per output, straight from the log's orders."""
    orders, failed = F.count("*"), F.count_if(~F.col("is_success"))
    found = {
        C.DAY_ORDERS: orders,
        C.MINUTE_ORDERS: orders,
        PROVINCE_ORDERS: orders,
        C.DAY_SUCCESSES: F.count_if("is_success"),
        C.HOUR_FAILURES: failed,
        C.DAY_AMOUNT: F.sum("success_fee"),
        HOURLY_MONEY: F.sum("success_fee"),
        C.DAY_SECONDS: F.sum("latency_s"),
    }
    return O.order_table(messages).groupBy("day").agg(*(found[name].cast(MONEY).alias(name) for name in OUTPUTS))


def audit_outputs(spark: SparkSession, out_root: str, messages: DataFrame) -> DataFrame:
    """``day, output, stored, recounted, difference``: eight rows for each day that either side knows.

    ``difference`` is 0 everywhere unless messages were lost or counted twice, or
    stored values were changed.
    """
    wide = stored_per_day(spark, out_root).groupBy("day").pivot("output", list(OUTPUTS)).agg(F.first("stored"))
    both = wide.select(F.col("day").alias("_day"), *(F.col(n).alias(f"_{n}") for n in OUTPUTS)).join(
        recounted_per_day(messages), F.col("_day") == F.col("day"), "full_outer"
    )
    zero = F.lit(0).cast(MONEY)
    pairs = F.array(*(
        F.struct(F.lit(n).alias("output"), F.coalesce(f"_{n}", zero).alias("stored"), F.coalesce(n, zero).alias("recounted"))
        for n in OUTPUTS
    ))
    rows = both.select(F.coalesce("day", "_day").alias("day"), F.inline(pairs))
    return rows.withColumn("difference", (F.col("stored") - F.col("recounted")).cast(MONEY))
