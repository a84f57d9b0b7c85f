"""Province enrichment: a left equi-join of orders with the dictionary.

The dictionary is broadcast only when Catalyst's size estimate (from the
stored file sizes, with no job run) is within a bound; beyond it, or when the
size is unknown, no hint is given and the planner picks a shuffle join, where
adaptive query execution splits a hot province code across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.functions.parsing import UNKNOWN_PROVINCE

# Dictionaries whose estimated size is at most this are shipped to every task.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df`` from file sizes and plan statistics (no job runs).

    Unknown sizes are reported as the largest value, so they never qualify.
    """
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def small_enough_to_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """True when the estimated size of ``df`` is within ``max_bytes``."""
    return estimated_bytes(df) <= max_bytes


def with_province(
    orders: DataFrame, dictionary: DataFrame, max_broadcast_bytes: int = BROADCAST_MAX_BYTES
) -> DataFrame:
    """Add ``province``: the name of the code exactly equal to ``province_code``, else 未知.

    ``dictionary`` has one row per code (``province_dictionary``), so every
    order keeps exactly one row.
    """
    names = dictionary.select(
        F.col("province_code").alias("_code"), F.col("province").alias("_name")
    )
    if small_enough_to_broadcast(names, max_broadcast_bytes):
        names = F.broadcast(names)
    joined = orders.join(names, orders["province_code"] == names["_code"], "left")
    return joined.withColumn(
        "province", F.coalesce(F.col("_name"), F.lit(UNKNOWN_PROVINCE))
    ).drop("_code", "_name")
