"""Cross-checks between metrics that must agree on any log."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from creditflow.operators import metrics as M
from creditflow.operators import orders as O
from creditflow.sources import tables as TB
from creditflow.sources.dictionary import province_dictionary
from creditflow.sources.messages import MESSAGE_KEY, message_decode


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def log(request, spark, data_root):
    data = f"{data_root}/{request.param}"
    messages = TB.read_table(spark, data, TB.MESSAGES)
    orders = O.order_table(messages).cache()
    dictionary = province_dictionary(TB.read_table(spark, data, TB.PROVINCE_LINES))
    yield messages, orders, dictionary
    orders.unpersist()


def total(df, col):
    return df.agg(F.sum(col)).collect()[0][0]


def test_order_counts_agree(log):
    _, orders, dictionary = log
    daily = M.daily_kpis(orders)
    n = total(daily, "orders")
    assert n == total(M.orders_per_minute(orders), "orders")
    assert n == total(M.province_daily_orders(orders, dictionary), "orders")
    assert n == total(M.hourly_success_rate(orders), "orders")
    assert n - total(daily, "success_orders") == total(M.failures_per_hour(orders), "failed_orders")
    assert total(M.failures_per_hour(orders), "failed_orders") == total(
        M.failures_per_hour_province(orders, dictionary), "failed_orders"
    )


def test_amounts_agree(log):
    _, orders, dictionary = log
    amount = total(M.daily_kpis(orders), "success_amount")
    assert amount == total(M.hourly_revenue(orders), "success_amount")
    assert amount == total(M.daily_kpis_by_province(orders, dictionary), "success_amount")
    assert amount == total(M.hourly_revenue_by_province(orders, dictionary), "success_amount")


def test_every_message_is_an_order_another_service_or_a_reject(log):
    messages, orders, _ = log
    decoded = message_decode(messages)
    others = decoded.where(
        F.col("is_object")
        & F.col("service_name").isNotNull()
        & (F.lower("service_name") != "rechargenotifyreq")
    ).count()
    rejects = O.order_rejects(messages).count()
    distinct = messages.select(*MESSAGE_KEY).distinct().count()
    assert distinct == orders.count() + others + rejects


def test_late_arrival_report_matches_brute_force(log):
    _, orders, _ = log
    threshold = 120
    rows = orders.select(
        "day", F.unix_millis("msg_ts").alias("m"), F.unix_millis("request_ts").alias("r")
    ).collect()
    want = {}
    for row in rows:
        delay = row.m - row.r
        n, late, worst = want.get(row.day, (0, 0, None))
        worst = delay if worst is None else max(worst, delay)
        want[row.day] = (n + 1, late + (delay > threshold * 1000), worst)
    got = {r.day: (r.orders, r.late_orders, r.max_delay_s) for r in M.late_arrival_report(orders, threshold).collect()}
    assert got == {d: (n, late, int(worst / 1000)) for d, (n, late, worst) in want.items()}


def test_peak_minute_matches_brute_force(log):
    _, orders, _ = log
    counts = {}
    for row in orders.select("minute").collect():
        counts[row.minute] = counts.get(row.minute, 0) + 1
    want = {}
    for minute, n in sorted(counts.items()):
        day = minute[:8]
        if day not in want or n > want[day][1]:
            want[day] = (minute, n)
    got = {r.day: (r.minute, r.orders) for r in M.peak_minute_per_day(orders).collect()}
    assert got == want


def test_top10_per_day_matches_brute_force(log):
    _, orders, dictionary = log
    daily = [(r.day, r.province, r.orders) for r in M.province_daily_orders(orders, dictionary).collect()]
    want = set()
    for day in {d for d, _, _ in daily}:
        ranked = sorted((row for row in daily if row[0] == day), key=lambda row: (-row[2], row[1]))
        want |= {(day, i + 1, p, n) for i, (_, p, n) in enumerate(ranked[:10])}
    got = {(r.day, r.rank, r.province, r.orders) for r in M.province_top10_per_day(orders, dictionary).collect()}
    assert got == want
