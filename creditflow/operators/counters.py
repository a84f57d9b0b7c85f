"""Dashboard counters in long form.

Six counters are kept per time bucket: orders, successful orders, successful
amount and processing seconds per day, orders per minute and failed orders per
hour. They are computed from one aggregation per minute, which is then rolled
up to hours and days, so the order table is shuffled once for all six.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Counter names as the store keeps them, with their bucket granularity.
DAY_ORDERS = "up_orders"
DAY_SUCCESSES = "s_orders"
DAY_AMOUNT = "moneys"
DAY_SECONDS = "up_times"
MINUTE_ORDERS = "up_mint_orders"
HOUR_FAILURES = "up_f_h_orders"
COUNTER_NAMES = (DAY_ORDERS, DAY_SUCCESSES, DAY_AMOUNT, DAY_SECONDS, MINUTE_ORDERS, HOUR_FAILURES)

VALUE = "decimal(38,2)"


def minute_rollup(orders: DataFrame, *within: str) -> DataFrame:
    """All counter inputs per request minute (and value of ``within``); every coarser bucket re-aggregates it."""
    return orders.groupBy(*within, "minute").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("is_success")).alias("success_orders"),
        F.count_if(~F.col("is_success")).alias("failed_orders"),
        F.sum("success_fee").alias("success_amount"),
        F.sum("latency_s").alias("latency_s"),
    )


def counters_from_minutes(minutes: DataFrame, *within: str) -> DataFrame:
    """``metric, bucket, value`` rows from a minute rollup; buckets without contribution omitted.

    Each minute row is expanded into its six contributions (to its day, its
    hour and itself) and one aggregation sums them, so the plan stays a single
    line: the minute rollup is computed once, not once per bucket size.
    """
    day = F.substring("minute", 1, 8)
    hour = F.substring("minute", 1, 10)

    def item(metric: str, bucket, value) -> F.Column:
        return F.struct(
            F.lit(metric).alias("metric"), bucket.alias("bucket"), value.cast(VALUE).alias("value")
        )

    items = F.array(
        item(DAY_ORDERS, day, F.col("orders")),
        item(DAY_SUCCESSES, day, F.col("success_orders")),
        item(DAY_AMOUNT, day, F.col("success_amount")),
        item(DAY_SECONDS, day, F.col("latency_s")),
        item(MINUTE_ORDERS, F.col("minute"), F.col("orders")),
        # Minutes without failures add no failure bucket.
        item(HOUR_FAILURES, hour, F.when(F.col("failed_orders") > 0, F.col("failed_orders"))),
    )
    contributions = minutes.select(*within, F.explode(items).alias("c")).select(*within, "c.*").where(F.col("value").isNotNull())
    return contributions.groupBy(*within, "metric", "bucket").agg(F.sum("value").cast(VALUE).alias("value"))


def counter_table(orders: DataFrame, *within: str) -> DataFrame:
    """The six counters of a log in long form: ``metric, bucket, value``; apart for each value of ``within``."""
    return counters_from_minutes(minute_rollup(orders, *within), *within)
