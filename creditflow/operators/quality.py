"""Data-quality reports over the raw log: volumes, duplicates and rejects.

None of these change what the metrics count; they explain the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditflow.functions.parsing import utc_date
from creditflow.operators.orders import classify
from creditflow.sources.messages import MESSAGE_KEY, decode_payload, first_copies


def service_daily_counts(messages: DataFrame) -> DataFrame:
    """Raw messages per arrival day (UTC date of ``msg_ts``) and exact service name."""
    rows = (
        decode_payload(messages)
        .select(*MESSAGE_KEY, utc_date("msg_ts").alias("day"), "service_name")
        .transform(first_copies)
    )
    return rows.groupBy("day", "service_name").agg(F.count(F.lit(1)).alias("messages"))


def message_field_inventory(messages: DataFrame) -> DataFrame:
    """In how many messages of each service a top-level field occurs with which JSON type.

    Every message counts: one that is no object has a null service and field and
    the type ``not_object``; an object without fields has the type ``no_fields``.
    If an object repeats a name, its last value counts, for which the session is
    set to accept repeated names.

    Messages are counted by the shape of their whole object, of which a log has
    few; only one sample of each shape is then taken apart.
    """
    spark = messages.sparkSession
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    shape = F.when(F.col("is_object"), F.schema_of_variant(F.try_parse_json("value")))
    shaped = decode_payload(messages).withColumn("shape", shape)
    counts = (
        shaped.select(*MESSAGE_KEY, "service_name", "is_object", "shape")
        .transform(first_copies)
        .groupBy("service_name", "is_object", "shape")
        .agg(F.count("*").alias("n"))
    )
    samples = shaped.where("shape is not null").groupBy("shape").agg(F.any_value("value").alias("sample"))
    fields = samples.lateralJoin(spark.tvf.variant_explode(F.try_parse_json(F.col("sample").outer()))).select(
        F.col("shape").alias("_shape"), F.col("key").alias("field"), F.schema_of_variant("value").alias("_type")
    )
    kind = F.regexp_extract("_type", "^[A-Z]+", 0)
    json_type = (
        F.when(~F.col("is_object"), "not_object")
        .when(F.col("field").isNull(), "no_fields")
        .when(kind == "VOID", "null")
        .when(kind.isin("STRING", "BOOLEAN", "OBJECT", "ARRAY"), F.lower(kind))
        .otherwise("number")
    )
    return (
        counts.join(fields, F.col("shape") == F.col("_shape"), "left")
        .groupBy("service_name", "field", json_type.alias("json_type"))
        .agg(F.sum("n").alias("messages"))
    )


def duplicate_orders(messages: DataFrame) -> DataFrame:
    """Order ids carried by two or more valid messages, and how many distinct texts they had.

    Raw texts are compared through their SHA-256 digest, so the shuffle moves
    32 bytes per message instead of the whole payload.
    """
    classified = classify(messages)
    valid = F.col("is_notification") & F.col("reason").isNull()
    per_message = (
        classified.select(
            *MESSAGE_KEY,
            valid.alias("_valid"),
            "order_id",
            F.unhex(F.sha2(F.col("value"), 256)).alias("_digest"),
        )
        .transform(first_copies)
        .where(F.col("_valid"))
    )
    return (
        per_message.groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_distinct("_digest").alias("distinct_values"),
        )
        .where(F.col("messages") >= 2)
    )


def reject_reason_counts(rejects: DataFrame) -> DataFrame:
    """Quarantined messages per reason (``rejects`` holds each message once)."""
    return rejects.groupBy("reason").agg(F.count(F.lit(1)).alias("messages"))


def reject_samples(rejects: DataFrame, per_reason: int = 5, salt_buckets: int = 64) -> DataFrame:
    """The first ``per_reason`` quarantined messages of each reason, in log order, for triage.

    One reason can hold most rejects, so the top-k runs in two steps: each
    reason is split into ``salt_buckets`` sub-groups by a hash of the message
    key and every sub-group keeps its own first ``per_reason`` rows; the final
    ranking per reason then sees at most ``salt_buckets * per_reason`` rows.
    The result is exact: a row among the first k of its reason is among the
    first k of its sub-group.
    """
    order = [F.col(c).asc() for c in MESSAGE_KEY]
    salted = rejects.withColumn("_salt", F.pmod(F.xxhash64(*MESSAGE_KEY), F.lit(salt_buckets)))
    within = Window.partitionBy("reason", "_salt").orderBy(*order)
    candidates = salted.withColumn("_n", F.row_number().over(within)).where(F.col("_n") <= per_reason)
    overall = Window.partitionBy("reason").orderBy(*order)
    return (
        candidates.withColumn("sample", F.row_number().over(overall).cast("int"))
        .where(F.col("sample") <= per_reason)
        .select("reason", "sample", *MESSAGE_KEY, "msg_ts", "value")
    )
