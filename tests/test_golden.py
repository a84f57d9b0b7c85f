"""Hand-computed results on a small log that covers the rules one by one.

All rows are made up for the test: orders, codes and times are invented.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from creditflow.operators import metrics as M
from creditflow.operators import orders as O
from creditflow.operators import quality as Q
from creditflow.plans import adhoc_sql
from creditflow.sources.dictionary import province_dictionary

TOPIC = "top-ups"


def notification(order, service, result, fee, request, notify, province, **extra):
    body = {
        "serviceName": service,
        "orderId": order,
        "bussinessRst": result,
        "chargefee": fee,
        "interFacRst": extra.pop("interface", "0000"),
        "requestId": request,
        "receiveNotifyTime": notify,
        "provinceCode": province,
    }
    body.update(extra)
    return json.dumps(body)


# (partition, offset, value); the order ids and amounts are made up.
GOLDEN = [
    (0, 10, notification("o1", "reChargeNotifyReq", "0000", "1000", "201704120300070670001", "20170412030009066", "311")),
    (0, 11, notification("o2", "RECHARGENOTIFYREQ", "0000", "50.50", "201704120300590000002", "20170412030100999", "311")),
    (0, 12, notification("o3", "reChargeNotifyReq", "9999", "3000", "201704120301000000003", "20170412030105000", "200")),
    (0, 13, notification("o4", "otherReq", "0000", "700", "201704120302000000004", "20170412030201000", "311")),
    (0, 14, notification("o5", "reChargeNotifyReq", "0000", "200", "201704122359595000005", "20170413000001500", "998", interface="9999")),
    (1, 20, notification("o6", "reChargeNotifyReq", "0001", "500", "201704120300300000006", "20170412030028500", "311")),
    (1, 21, notification("o1", "reChargeNotifyReq", "0000", "1000", "201704120300070670001", "20170412030009066", "311")),
    (1, 22, notification("o8", "reChargeNotifyReq", "0000", "100", "201704130000000000008", "20170413000000999", 311)),
    # A redelivery: the same partition and offset again, counted once.
    (1, 22, notification("o8", "reChargeNotifyReq", "0000", "100", "201704130000000000008", "20170413000000999", 311)),
    (1, 23, notification("o9", "reChargeNotifyReq", "9999", "10", "201704120400000000009", "20170412040003000", "999")),
]

DICTIONARY = [(1, "311 河北"), (2, "200\t广东")]


@pytest.fixture(scope="module")
def golden(spark):
    ts = dt.datetime(2017, 4, 13, 1, 0, 0)
    rows = [(TOPIC, p, o, ts, None, v) for p, o, v in GOLDEN]
    messages = spark.createDataFrame(
        rows, "topic string, msg_partition int, msg_offset long, msg_ts timestamp, msg_key string, value string"
    )
    lines = spark.createDataFrame(DICTIONARY, "line_no int, line string")
    return messages, province_dictionary(lines)


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_daily_kpis(golden):
    messages, _ = golden
    out = M.daily_kpis(O.order_table(messages))
    assert rows_of(out, "day", "orders", "success_orders", "success_amount", "total_latency_s") == [
        ("20170412", 7, 4, Decimal("2250.50"), 12),
        ("20170413", 1, 1, Decimal("100.00"), 0),
    ]


def test_orders_per_minute_and_failures(golden):
    messages, _ = golden
    orders = O.order_table(messages)
    assert rows_of(M.orders_per_minute(orders), "minute", "orders") == [
        ("201704120300", 4),
        ("201704120301", 1),
        ("201704120400", 1),
        ("201704122359", 1),
        ("201704130000", 1),
    ]
    assert rows_of(M.failures_per_hour(orders), "hour", "failed_orders") == [
        ("2017041203", 2),
        ("2017041204", 1),
    ]


def test_province_ranking(golden):
    messages, dictionary = golden
    top = M.province_top10(O.order_table(messages), dictionary).orderBy("rank").collect()
    assert [(r.province, r.day, r.orders, r.success_rate) for r in top] == [
        ("河北", "20170412", 4, 0.75),
        ("未知", "20170412", 2, 0.5),
        ("广东", "20170412", 1, 0.0),
        ("河北", "20170413", 1, 1.0),
    ]
    assert [r.rank for r in top] == [1, 2, 3, 4]


def test_hourly_revenue(golden):
    messages, _ = golden
    out = M.hourly_revenue(O.order_table(messages))
    assert rows_of(out, "hour", "success_orders", "success_amount") == [
        ("2017041203", 3, Decimal("2050.50")),
        ("2017041223", 1, Decimal("200.00")),
        ("2017041300", 1, Decimal("100.00")),
    ]


def test_adhoc_sql(spark, golden):
    messages, _ = golden
    assert adhoc_sql.sql_province_count(spark, messages, 311).collect()[0].records == 4
    counts = rows_of(adhoc_sql.sql_service_counts(spark, messages), "service_name", "records")
    assert counts == [("RECHARGENOTIFYREQ", 1), ("otherReq", 1), ("reChargeNotifyReq", 7)]


def test_latency_truncates_toward_zero(golden):
    messages, _ = golden
    lat = dict(rows_of(O.order_latency(messages), "order_id", "latency_s"))
    assert lat["o6"] == -1 and lat["o2"] == 1 and lat["o5"] == 2


# Each row below is deliberately broken, made up for the test.
BAD = [
    ("{oops", "malformed_json"),
    ("", "malformed_json"),
    ("[]", "malformed_json"),
    ("null", "malformed_json"),
    ("{'serviceName':'reChargeNotifyReq'}", "malformed_json"),
    ('{"serviceName":"reChargeNotifyReq"} tail', "malformed_json"),
    ('{"orderId":"x"}', "missing_field"),
    ('{"ServiceName":"reChargeNotifyReq"}', "missing_field"),
    (notification("b1", "reChargeNotifyReq", "0000", None, "20170412030007067", "20170412030009066", "1"), "missing_field"),
    (notification("b2", " reChargeNotifyReq", "0000", "abc", "x", "y", "1"), None),
    (notification("b3", "reChargeNotifyReq", "0000", "NaN", "20170412030007067", "20170412030009066", "1"), "bad_fee"),
    (notification("b4", "reChargeNotifyReq", "0000", "49,90", "20170412030007067", "20170412030009066", "1"), "bad_fee"),
    (notification("b5", "reChargeNotifyReq", "0000", "1e30", "20170412030007067", "20170412030009066", "1"), "bad_fee"),
    (notification("b6", "reChargeNotifyReq", "0000", "5", "2017041203000706", "20170412030009066", "1"), "bad_timestamp"),
    (notification("b7", "reChargeNotifyReq", "0000", "5", "20171312030007067", "20170412030009066", "1"), "bad_timestamp"),
    (notification("b8", "reChargeNotifyReq", " 0000", " 1.005 ", "20170412030007067", "20170412030009066", "1"), None),
    (notification("b9", "otherReq", None, None, None, None, None), None),
]


def test_reject_reasons(spark):
    ts = dt.datetime(2017, 4, 13)
    rows = [(TOPIC, 0, i, ts, None, v) for i, (v, _) in enumerate(BAD)]
    messages = spark.createDataFrame(
        rows, "topic string, msg_partition int, msg_offset long, msg_ts timestamp, msg_key string, value string"
    )
    got = dict(rows_of(O.order_rejects(messages), "msg_offset", "reason"))
    want = {i: reason for i, (_, reason) in enumerate(BAD) if reason}
    assert got == want
    orders = {r.order_id: r for r in O.recharge_orders(messages).collect()}
    assert set(orders) == {"b8"}
    assert orders["b8"].fee == Decimal("1.01") and orders["b8"].is_success is False
    counts = dict(rows_of(Q.reject_reason_counts(O.order_rejects(messages)), "reason", "messages"))
    assert counts == {"malformed_json": 6, "missing_field": 3, "bad_fee": 3, "bad_timestamp": 2}


def test_numbers_keep_their_text(spark):
    from creditflow.sources.messages import message_decode

    # Made-up payloads with bare numbers in several spellings.
    values = [
        '{"serviceName":"x","chargefee":1.50,"provinceCode":431}',
        '{"serviceName":"x","chargefee": 1e2}',
        '{"serviceName":"x","chargefee":"1.50"}',
        '{"serviceName":"x","orderId":{"chargefee":9.90},"chargefee":50.0}',
        '{"serviceName":"x","retMsg":"say \\"chargefee\\":7.0","chargefee":2.50}',
        '{"serviceName":"x","chargefee":true,"requestId":[1, 2.50]}',
        '{"serviceName":"x","chargefee" : 1e2,"provinceCode":1.50}',
    ]
    rows = [("t", 0, i, None, None, v) for i, v in enumerate(values)]
    messages = spark.createDataFrame(
        rows, "topic string, msg_partition int, msg_offset long, msg_ts timestamp, msg_key string, value string"
    )
    got = {r.msg_offset: (r.charge_fee, r.province_code, r.request_id) for r in message_decode(messages).collect()}
    assert got == {
        0: ("1.50", "431", None),
        1: ("1e2", None, None),
        2: ("1.50", None, None),
        3: ("50.0", None, None),
        4: ("2.50", None, None),
        5: ("true", None, "[1,2.5]"),
        6: ("1e2", "1.50", None),
    }


def test_only_one_whole_object_counts(spark):
    from creditflow.sources.messages import message_decode

    # Made-up payloads: one object, then text that is not, or not only, an object.
    values = [' {"serviceName":"a"}\n', '{"serviceName":"a"}{"x":1}', '{"serviceName":"a"} }', '{"serviceName":"a"},{"x":1}',
              '{"serviceName":"a"} tail', '[{"serviceName":"a"}]', "", "null", "{}", None,
              '{"serviceName":"a"}]}', '{"serviceName":"a"}],[{"x":1}', '{"serviceName":"a"},{"serviceName":"1"}],{}']
    rows = [("t", 0, i, None, None, v) for i, v in enumerate(values)]
    messages = spark.createDataFrame(
        rows, "topic string, msg_partition int, msg_offset long, msg_ts timestamp, msg_key string, value string"
    )
    got = {r.msg_offset for r in message_decode(messages).collect() if r.is_object}
    assert got == {0, 8}


def test_field_inventory_of_odd_objects(spark):
    from creditflow.operators.quality import message_field_inventory

    # Made-up payloads: a repeated name, every JSON type, no fields, no object, and a redelivered copy.
    values = ['{"a":1,"serviceName":"s","a":null}', '{"serviceName":"s","a":"1","b":[1],"c":{"d":1},"e":true,"f":1.5e3}', "{}", "[]", None]
    rows = [("t", 0, i, None, None, v) for i, v in enumerate(values)] * 2
    messages = spark.createDataFrame(
        rows, "topic string, msg_partition int, msg_offset long, msg_ts timestamp, msg_key string, value string"
    )
    got = sorted(map(tuple, message_field_inventory(messages).collect()), key=str)
    assert got == sorted(
        [("s", "a", "null", 1), ("s", "serviceName", "string", 2), ("s", "a", "string", 1), ("s", "b", "array", 1), ("s", "c", "object", 1),
         ("s", "e", "boolean", 1), ("s", "f", "number", 1), (None, None, "no_fields", 1), (None, None, "not_object", 2)],
        key=str,
    )
