"""Validation of notifications into typed orders, and the reject quarantine.

Every metric reads the typed order table built here, so a message is judged
once and by one rule set. A message that cannot be counted is never dropped
silently: it goes to the quarantine with the first reason it fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditflow.functions.parsing import (
    SUCCESS_CODE,
    is_notification,
    parse_compact_ts,
    parse_decimal,
    truncated_seconds,
)
from creditflow.sources.messages import ENVELOPE, MESSAGE_KEY, decode_payload, first_copies

# Reject reasons, in the order the checks run; the first failing one wins.
MALFORMED_JSON = "malformed_json"
MISSING_FIELD = "missing_field"
BAD_FEE = "bad_fee"
BAD_TIMESTAMP = "bad_timestamp"
REJECT_REASONS = (MALFORMED_JSON, MISSING_FIELD, BAD_FEE, BAD_TIMESTAMP)

# Payload fields a notification must carry besides its service name.
_REQUIRED = (
    "order_id",
    "result_code",
    "charge_fee",
    "interface_code",
    "request_id",
    "notify_time",
    "province_code",
)

ORDER_COLUMNS = [
    "topic",
    "msg_partition",
    "msg_offset",
    "order_id",
    "province_code",
    "result_code",
    "is_success",
    "fee",
    "success_fee",
    "request_ts",
    "notify_ts",
    "latency_s",
    "day",
    "hour",
    "minute",
]


def _any_null(names: tuple[str, ...]) -> Column:
    cond = F.lit(False)
    for name in names:
        cond = cond | F.col(name).isNull()
    return cond


def classify(messages: DataFrame) -> DataFrame:
    """Decode and validate every row; adds typed fields, ``is_notification`` and ``reason``.

    ``reason`` is NULL for rows that pass. Other services pass too: they are
    not rejected, they simply are not orders.
    """
    decoded = decode_payload(messages)
    notif = F.coalesce(is_notification(F.col("service_name")), F.lit(False))
    found = F.struct(
        notif.alias("is_notification"),
        parse_decimal("charge_fee").alias("fee"),
        parse_compact_ts("request_id").alias("request_ts"),
        parse_compact_ts("notify_time").alias("notify_ts"),
    )
    # A one-element generator, as in decoding: the reason, filters and later columns all read these fields.
    typed = decoded.select("*", F.inline(F.array(found)))
    reason = (
        F.when(~F.col("is_object"), F.lit(MALFORMED_JSON))
        .when(
            F.col("service_name").isNull() | (F.col("is_notification") & _any_null(_REQUIRED)),
            F.lit(MISSING_FIELD),
        )
        .when(F.col("is_notification") & F.col("fee").isNull(), F.lit(BAD_FEE))
        .when(
            F.col("is_notification")
            & (F.col("request_ts").isNull() | F.col("notify_ts").isNull()),
            F.lit(BAD_TIMESTAMP),
        )
    )
    return typed.withColumns({"reason": reason})


def order_rejects(messages: DataFrame) -> DataFrame:
    """Quarantine: each rejected message once, with its raw value and reason.

    The raw value is carried through the de-duplication only for rejected
    messages, so the shuffle stays narrow for the valid majority.
    """
    rejected = F.col("reason").isNotNull()
    return (
        classify(messages)
        .select(*ENVELOPE, F.when(rejected, F.col("value")).alias("value"), "reason")
        .transform(first_copies)
        .where(F.col("reason").isNotNull())
    )


def valid_notifications(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("is_notification") & F.col("reason").isNull())


def _typed_order_columns() -> list[Column]:
    """Order columns derived from a validated notification's payload."""
    is_success = F.col("result_code") == F.lit(SUCCESS_CODE)
    return [
        "order_id",
        "province_code",
        "result_code",
        is_success.alias("is_success"),
        "fee",
        F.when(is_success, F.col("fee"))
        .otherwise(F.lit(0).cast("decimal(18,2)"))
        .alias("success_fee"),
        "request_ts",
        "notify_ts",
        truncated_seconds("notify_ts", "request_ts").alias("latency_s"),
        F.substring("request_id", 1, 8).alias("day"),
        F.substring("request_id", 1, 10).alias("hour"),
        F.substring("request_id", 1, 12).alias("minute"),
    ]


def to_orders(valid: DataFrame) -> DataFrame:
    """Typed order columns of validated notifications (no de-duplication)."""
    return valid.select(*ENVELOPE, *_typed_order_columns())


def order_table(messages: DataFrame) -> DataFrame:
    """Each valid notification once, typed, plus its ``msg_ts``.

    Jobs select the columns they need from this table; Catalyst prunes the
    rest before the de-duplication shuffle, and the validity filter runs
    after it on the de-duplicated rows.
    """
    classified = classify(messages)
    valid = F.col("is_notification") & F.col("reason").isNull()
    rows = classified.select(*ENVELOPE, valid.alias("_valid"), *_typed_order_columns())
    return first_copies(rows).where(F.col("_valid")).drop("_valid")


def recharge_orders(messages: DataFrame) -> DataFrame:
    """Typed table of valid top-up notifications, one row per message."""
    return order_table(messages).select(*ORDER_COLUMNS)


def order_latency(messages: DataFrame) -> DataFrame:
    """Processing seconds of each valid order; negative values are kept."""
    return order_table(messages).select(*MESSAGE_KEY, "order_id", "latency_s")


def judge_each(messages: DataFrame) -> DataFrame:
    """Every message once, in one narrow table.

    Valid notifications carry their typed order columns and a NULL reason;
    rejected messages keep their raw value and reason. Messages of other
    services are marked by ``counts`` being false.
    """
    classified = classify(messages)
    return classified.select(
        *ENVELOPE,
        (F.col("is_notification") | F.col("reason").isNotNull()).alias("counts"),
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        "reason",
        *_typed_order_columns(),
    ).transform(first_copies)


def judged_messages(messages: DataFrame) -> DataFrame:
    """Notifications and rejects of ``judge_each``, other services left out.

    One scan and one de-duplication feed every output of a rebuild.
    """
    return judge_each(messages).where("counts").drop("counts")


def split_judged(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(orders, rejects)`` of a judged table."""
    orders = judged.where(F.col("reason").isNull()).drop("value", "reason")
    rejects = judged.where(F.col("reason").isNotNull()).select(*ENVELOPE, "value", "reason")
    return orders, rejects
