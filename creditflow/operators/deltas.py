"""Per-batch increments of the province and hourly revenue tables.

In a batch rebuild, batches follow the broker time of each message: batch
``floor(epoch seconds / 10)``, the ten-second cadence of the streaming job.
Summing the increments over all batches gives the whole-log metrics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditflow.functions.parsing import ten_second_batch
from creditflow.operators.enrich import with_province
from creditflow.operators.metrics import MONEY, rank_top10_pairs

PROVINCE_DELTA_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("province", T.StringType()),
        T.StructField("day", T.StringType()),
        T.StructField("orders", T.LongType()),
        T.StructField("success_orders", T.LongType()),
    ]
)
HOURLY_DELTA_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("hour", T.StringType()),
        T.StructField("success_orders", T.LongType()),
        T.StructField("success_amount", T.DecimalType(38, 2)),
    ]
)


def with_ten_second_batch(orders: DataFrame) -> DataFrame:
    return orders.withColumn("batch_id", ten_second_batch("msg_ts"))


def province_order_deltas(orders: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Orders and successes per (batch_id, province, day); ``orders`` carries ``batch_id``.

    Aggregated by province code first, so the dictionary join sees one row per
    (batch, code, day).
    """
    by_code = orders.groupBy("batch_id", "province_code", "day").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("is_success")).alias("success_orders")
    )
    return (
        with_province(by_code, dictionary)
        .groupBy("batch_id", "province", "day")
        .agg(
            F.sum("orders").cast("long").alias("orders"),
            F.sum("success_orders").cast("long").alias("success_orders"),
        )
    )


def hourly_money_deltas(orders: DataFrame) -> DataFrame:
    """Successful orders and amount per (batch_id, hour); ``orders`` carries ``batch_id``."""
    return (
        orders.where(F.col("is_success"))
        .groupBy("batch_id", "hour")
        .agg(
            F.count(F.lit(1)).alias("success_orders"),
            F.sum("fee").cast(MONEY).alias("success_amount"),
        )
    )


def compact_province_deltas(deltas: DataFrame) -> DataFrame:
    """One row per (province, day), summed over every batch."""
    return deltas.groupBy("province", "day").agg(
        F.sum("orders").cast("long").alias("orders"),
        F.sum("success_orders").cast("long").alias("success_orders"),
    )


def top10_from_deltas(deltas: DataFrame) -> DataFrame:
    """Current top 10 (province, day) pairs from cumulative increments."""
    return rank_top10_pairs(compact_province_deltas(deltas))
