"""Business metrics over the typed order table.

Every metric is a hash aggregation with a map-side partial step, so a hot key
(one province holds a tenth of the orders) is pre-combined in each task before
the shuffle. Province metrics aggregate by province code first and join the
dictionary afterwards, so the join sees one row per (code, bucket) rather than
one per order; codes sharing a name are then merged by a second, tiny
aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditflow.functions.parsing import (
    exact_div,
    percent_one_decimal,
    ratio,
)
from creditflow.operators.enrich import with_province

MONEY = "decimal(38,2)"


def _orders() -> Column:
    return F.count(F.lit(1)).alias("orders")


def _successes() -> Column:
    return F.count_if(F.col("is_success")).alias("success_orders")


def _failures() -> Column:
    return F.count_if(~F.col("is_success")).alias("failed_orders")


def _success_amount(col: str = "success_fee") -> Column:
    return F.sum(col).cast(MONEY).alias("success_amount")


def _latency_total() -> Column:
    return F.sum("latency_s").cast("long").alias("total_latency_s")


# ---------------------------------------------------------------- network-wide


def daily_kpis(orders: DataFrame) -> DataFrame:
    """Per request day: orders, successes, successful amount, total processing seconds."""
    return orders.groupBy("day").agg(_orders(), _successes(), _success_amount(), _latency_total())


def orders_per_minute(orders: DataFrame) -> DataFrame:
    return orders.groupBy("minute").agg(_orders())


def failures_per_hour(orders: DataFrame) -> DataFrame:
    return orders.where(~F.col("is_success")).groupBy("hour").agg(_orders().alias("failed_orders"))


def hourly_revenue(orders: DataFrame) -> DataFrame:
    return (
        orders.where(F.col("is_success"))
        .groupBy("hour")
        .agg(_orders().alias("success_orders"), _success_amount("fee"))
    )


def hourly_success_rate(orders: DataFrame) -> DataFrame:
    return (
        orders.groupBy("hour")
        .agg(_orders(), _successes())
        .select(
            "hour",
            "orders",
            "success_orders",
            (F.col("orders") - F.col("success_orders")).alias("failed_orders"),
            ratio("success_orders", "orders").alias("success_rate"),
        )
    )


def peak_minute_per_day(orders: DataFrame) -> DataFrame:
    """Busiest minute of each day; ties go to the earliest minute."""
    per_minute = orders_per_minute(orders)
    best = F.min(F.struct((-F.col("orders")).alias("neg"), F.col("minute").alias("minute")))
    return (
        per_minute.groupBy(F.substring("minute", 1, 8).alias("day"))
        .agg(best.alias("b"))
        .select("day", F.col("b.minute").alias("minute"), (-F.col("b.neg")).alias("orders"))
    )


def average_latency_per_day(orders: DataFrame) -> DataFrame:
    return daily_kpis(orders).select(
        "day",
        "orders",
        "total_latency_s",
        ratio("total_latency_s", "orders").alias("avg_latency_s"),
    )


def failure_codes_per_day(orders: DataFrame) -> DataFrame:
    return (
        orders.where(~F.col("is_success"))
        .groupBy("day", "result_code")
        .agg(_orders().alias("failed_orders"))
    )


def approx_distinct_orders_per_day(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct order ids per day (relative std. error ``rsd``)."""
    return orders.groupBy("day").agg(
        F.approx_count_distinct("order_id", rsd).cast("double").alias("approx_distinct_orders")
    )


def latency_quantiles_per_day(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p95/p99 of processing seconds per day (rank error 1/accuracy)."""
    q = F.percentile_approx("latency_s", [0.5, 0.95, 0.99], accuracy)
    return (
        orders.groupBy("day")
        .agg(_orders(), q.alias("q"))
        .select(
            "day",
            "orders",
            F.col("q")[0].cast("long").alias("p50_s"),
            F.col("q")[1].cast("long").alias("p95_s"),
            F.col("q")[2].cast("long").alias("p99_s"),
        )
    )


def late_arrival_report(orders: DataFrame, threshold_s: int = 3600) -> DataFrame:
    """Per request day: orders, those reaching the topic over ``threshold_s`` late, largest delay."""
    delay_ms = F.unix_millis("msg_ts") - F.unix_millis("request_ts")
    return (
        orders.withColumn("_delay_ms", delay_ms)
        .groupBy("day")
        .agg(
            _orders(),
            F.count_if(F.col("_delay_ms") > F.lit(threshold_s * 1000)).alias("late_orders"),
            F.max("_delay_ms").alias("_max_ms"),
        )
        .select(
            "day",
            "orders",
            "late_orders",
            exact_div(F.col("_max_ms"), F.lit(1000)).alias("max_delay_s"),
        )
    )


# ------------------------------------------------------------------ provinces


def _by_province(
    orders: DataFrame, dictionary: DataFrame, buckets: list[str], aggs: dict[str, Column]
) -> DataFrame:
    """Aggregate by (code, buckets), name the codes, then merge codes sharing a name.

    ``aggs`` maps output names to counts or sums, which re-aggregate by summation.
    """
    by_code = orders.groupBy("province_code", *buckets).agg(
        *[c.alias(n) for n, c in aggs.items()]
    )
    named = with_province(by_code, dictionary)
    return named.groupBy("province", *buckets).agg(*[F.sum(n).alias(n) for n in aggs])


def orders_with_province(orders: DataFrame, dictionary: DataFrame) -> DataFrame:
    return with_province(orders, dictionary)


def province_daily_orders(orders: DataFrame, dictionary: DataFrame) -> DataFrame:
    counts = _by_province(orders, dictionary, ["day"], {"orders": _orders(), "success_orders": _successes()})
    return counts.select(
        "province",
        "day",
        F.col("orders").cast("long").alias("orders"),
        F.col("success_orders").cast("long").alias("success_orders"),
        ratio("success_orders", "orders").alias("success_rate"),
    )


def province_success_percentage(orders: DataFrame, dictionary: DataFrame) -> DataFrame:
    return province_daily_orders(orders, dictionary).select(
        "province",
        "day",
        "orders",
        "success_orders",
        percent_one_decimal("success_orders", "orders").alias("success_pct"),
    )


def top_ranked(rows: DataFrame, order: list[Column], n: int = 10) -> DataFrame:
    """The first ``n`` rows in ``order`` with ``rank`` 1..n (a bounded top-k, no full sort)."""
    top = rows.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def province_top10(orders: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Ten (province, day) pairs with most orders; ties by day, then province."""
    daily = province_daily_orders(orders, dictionary)
    order = [F.col("orders").desc(), F.col("day").asc(), F.col("province").asc()]
    return top_ranked(daily, order).select("rank", "province", "day", "orders", "success_rate")


def rank_top10_pairs(totals: DataFrame) -> DataFrame:
    """Rank cumulative ``(province, day, orders, success_orders)`` rows as ``province_top10``."""
    rows = totals.withColumn("success_rate", ratio("success_orders", "orders"))
    order = [F.col("orders").desc(), F.col("day").asc(), F.col("province").asc()]
    return top_ranked(rows, order).select("rank", "province", "day", "orders", "success_rate")


def province_top10_per_day(orders: DataFrame, dictionary: DataFrame) -> DataFrame:
    daily = province_daily_orders(orders, dictionary)
    w = Window.partitionBy("day").orderBy(F.col("orders").desc(), F.col("province").asc())
    return (
        daily.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= 10)
        .select("day", "rank", "province", "orders", "success_rate")
    )


def province_top10_overall(orders: DataFrame, dictionary: DataFrame) -> DataFrame:
    totals = _by_province(orders, dictionary, [], {"orders": _orders(), "success_orders": _successes()}).select(
        "province",
        F.col("orders").cast("long").alias("orders"),
        F.col("success_orders").cast("long").alias("success_orders"),
        ratio("success_orders", "orders").alias("success_rate"),
    )
    order = [F.col("orders").desc(), F.col("province").asc()]
    return top_ranked(totals, order).select(
        "rank", "province", "orders", "success_orders", "success_rate"
    )


def daily_kpis_by_province(orders: DataFrame, dictionary: DataFrame) -> DataFrame:
    aggs = {
        "orders": _orders(),
        "success_orders": _successes(),
        "success_amount": _success_amount(),
        "total_latency_s": _latency_total(),
    }
    out = _by_province(orders, dictionary, ["day"], aggs)
    return out.select(
        "province",
        "day",
        F.col("orders").cast("long").alias("orders"),
        F.col("success_orders").cast("long").alias("success_orders"),
        F.col("success_amount").cast(MONEY).alias("success_amount"),
        F.col("total_latency_s").cast("long").alias("total_latency_s"),
    )


def failures_per_hour_province(orders: DataFrame, dictionary: DataFrame) -> DataFrame:
    failed = orders.where(~F.col("is_success"))
    out = _by_province(failed, dictionary, ["hour"], {"failed_orders": _orders()})
    return out.select("province", "hour", F.col("failed_orders").cast("long").alias("failed_orders"))


def hourly_revenue_by_province(orders: DataFrame, dictionary: DataFrame) -> DataFrame:
    ok = orders.where(F.col("is_success"))
    aggs = {"success_orders": _orders(), "success_amount": _success_amount("fee")}
    out = _by_province(ok, dictionary, ["hour"], aggs)
    return out.select(
        "province",
        "hour",
        F.col("success_orders").cast("long").alias("success_orders"),
        F.col("success_amount").cast(MONEY).alias("success_amount"),
    )


def unknown_province_codes(orders: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Order codes the dictionary does not know, with their order counts."""
    by_code = orders.groupBy("province_code").agg(_orders())
    known = dictionary.select("province_code")
    return by_code.join(known, "province_code", "left_anti")


def province_hourly_failure_rate(orders: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Per province and request hour: orders, failed orders and the failed share.

    A provincial gateway that starts failing shows up here as a share jump in
    one province while the network-wide rate barely moves.
    """
    counts = _by_province(
        orders, dictionary, ["hour"], {"orders": _orders(), "failed_orders": _failures()}
    )
    return counts.select(
        "province",
        "hour",
        F.col("orders").cast("long").alias("orders"),
        F.col("failed_orders").cast("long").alias("failed_orders"),
        ratio("failed_orders", "orders").alias("failure_rate"),
    )
