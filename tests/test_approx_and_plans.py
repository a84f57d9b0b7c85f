"""Approximate metrics within their stated error, and the shape of the physical plans."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from creditflow.operators import metrics as M
from creditflow.operators import orders as O
from creditflow.plans import batch
from creditflow.sources import tables as TB


@pytest.fixture(scope="module")
def odd_orders(spark, data_root):
    return O.order_table(TB.read_table(spark, f"{data_root}/odd", TB.MESSAGES))


def test_approx_distinct_within_five_percent(odd_orders):
    approx = {r.day: r.approx_distinct_orders for r in M.approx_distinct_orders_per_day(odd_orders).collect()}
    exact = {r.day: r.n for r in odd_orders.groupBy("day").agg(F.count_distinct("order_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n


def test_latency_quantiles_meet_rank_bounds(odd_orders):
    lat = {}
    for r in odd_orders.select("day", "latency_s").collect():
        lat.setdefault(r.day, []).append(r.latency_s)
    for r in M.latency_quantiles_per_day(odd_orders).collect():
        values = lat[r.day]
        assert r.orders == len(values)
        for q, v in ((0.5, r.p50_s), (0.95, r.p95_s), (0.99, r.p99_s)):
            below = sum(x < v for x in values) / len(values)
            at_or_below = sum(x <= v for x in values) / len(values)
            assert below <= q + 0.01 and at_or_below >= q - 0.01
            assert v in values


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_province_metric_broadcasts_the_dictionary_and_uses_no_python(spark, data_root):
    df = batch.province_daily_orders(spark, f"{data_root}/sf0.001")
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
    assert "Python" not in text and "ArrowEval" not in text


def test_json_is_parsed_once_and_only_needed_columns_are_read(spark, data_root):
    df = batch.daily_kpis(spark, f"{data_root}/sf0.001")
    text = df._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("from_json") == 1
    scan = df._jdf.queryExecution().executedPlan().toString()
    assert "msg_key" not in scan


def test_each_field_is_looked_up_and_typed_once(spark, data_root):
    messages = TB.read_table(spark, f"{data_root}/sf0.001", TB.MESSAGES)
    orders = O.to_orders(O.valid_notifications(O.classify(messages)))
    text = orders._jdf.queryExecution().optimizedPlan().toString()
    # Looking up a number as written takes its pattern twice: to compare it, and as the result.
    assert text.count("regexp_extract(") <= 2 * 8
    assert text.count("as timestamp)") == 2


def test_sql_oracle_tables_are_registered(data_root):
    con = duckdb.connect()
    n = con.sql(f"SELECT count(*) FROM read_parquet('{data_root}/sf0.001/recharge_messages.parquet')").fetchall()
    assert n[0][0] > 0


def test_a_message_redelivered_very_often_is_collapsed_before_the_shuffle(spark):
    import datetime as dt
    import json

    from creditflow.operators import quality as Q

    # Made-up log: one notification repeated as a third of all rows, plus distinct ones.
    value = json.dumps({"serviceName": "reChargeNotifyReq", "orderId": "hot", "bussinessRst": "0000",
                        "chargefee": "10", "interFacRst": "0", "requestId": "20260501000000000",
                        "receiveNotifyTime": "20260501000001000", "provinceCode": "1"})
    ts = dt.datetime(2026, 5, 1)
    rows = [("t", 0, 0, ts, None, value)] * 2000
    rows += [("t", 1, i, ts, None, value.replace('"hot"', f'"o{i}"')) for i in range(4000)]
    messages = spark.createDataFrame(
        rows, "topic string, msg_partition int, msg_offset long, msg_ts timestamp, msg_key string, value string"
    ).repartition(8)
    kpis = M.daily_kpis(O.order_table(messages))
    assert [(r.orders, r.success_orders) for r in kpis.collect()] == [(4001, 4001)]
    plan = kpis._jdf.queryExecution().executedPlan().toString()
    assert "partial_first" in plan
    samples = Q.reject_samples(O.order_rejects(messages))
    assert samples.count() == 0


def test_enrichment_without_broadcast_gives_the_same_rows(spark, data_root):
    from creditflow.operators.enrich import with_province
    from creditflow.sources.dictionary import province_dictionary

    data = f"{data_root}/sf0.001"
    orders = O.order_table(TB.read_table(spark, data, TB.MESSAGES)).select("msg_offset", "province_code")
    dictionary = province_dictionary(TB.read_table(spark, data, TB.PROVINCE_LINES))
    broadcast = sorted(map(tuple, with_province(orders, dictionary).collect()))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = with_province(orders, dictionary, max_broadcast_bytes=0)
        rows = sorted(map(tuple, shuffled.collect()))
        plan = shuffled._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert rows == broadcast
    assert "Broadcast" not in plan


def test_silences_decode_the_log_once(spark, scratch_dir):
    # Orders made up for the test, at 1 and 4 o'clock.
    value = (
        '{{"serviceName":"reChargeNotifyReq","orderId":"o","bussinessRst":"0000","chargefee":"1","interFacRst":"0",'
        '"requestId":"2026050{0}0000000","receiveNotifyTime":"2026050{0}0000000","provinceCode":"100"}}'
    )
    rows = [("t", 0, n, None, value.format(at)) for n, at in enumerate(("101", "104"))]
    schema = "topic string, msg_partition int, msg_offset long, msg_key string, value string"
    messages = spark.createDataFrame(rows, schema).withColumn("msg_ts", F.timestamp_seconds(F.lit(0)))
    messages.write.parquet(f"{scratch_dir}/recharge_messages.parquet")
    lines = spark.createDataFrame([(1, "100 北京")], "line_no long, line string")
    lines.write.parquet(f"{scratch_dir}/province_lines.parquet")
    silences = batch.province_silences(spark, scratch_dir)
    assert [(r.province, r.silent_s, r.network_orders) for r in silences.collect()] == [("北京", 3 * 3600, 0)]
    # What is left to do starts from stored request times, not from messages.
    assert not any("recharge_messages" in file for file in silences.inputFiles())
