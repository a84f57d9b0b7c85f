"""Batch jobs over a directory of stored tables.

Each function takes a SparkSession and the directory holding the input tables
(``recharge_messages``, ``province_lines``, ``goods_lines``, ``saved_offsets``,
``counter_state``) and returns the result as a lazy DataFrame.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.operators import counters as C
from creditflow.operators import metrics as M
from creditflow.operators import orders as O
from creditflow.operators import quality as Q
from creditflow.operators import sales as S
from creditflow.operators.enrich import with_province
from creditflow.operators.silences import province_silences as _province_silences
from creditflow.plans import adhoc_sql
from creditflow.session import dataset_tag, job_root
from creditflow.sources import dictionary as D
from creditflow.sources import offsets as OFF
from creditflow.sources import tables as TB
from creditflow.sources.messages import message_decode as _message_decode


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return TB.read_messages(spark, data_dir)


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.order_table(_messages(spark, data_dir))


def _dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.province_dictionary(TB.read_table(spark, data_dir, TB.PROVINCE_LINES))


# ---------------------------------------------------------------- decoding


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return _message_decode(_messages(spark, data_dir))


def recharge_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.recharge_orders(_messages(spark, data_dir))


def order_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.order_rejects(_messages(spark, data_dir))


def order_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.order_latency(_messages(spark, data_dir))


def province_dictionary_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dictionary(spark, data_dir)


def dictionary_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.dictionary_conflicts(TB.read_table(spark, data_dir, TB.PROVINCE_LINES))


def orders_with_province(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = _orders(spark, data_dir).select(
        "topic", "msg_partition", "msg_offset", "order_id", "province_code"
    )
    return M.orders_with_province(orders, _dictionary(spark, data_dir))


# ---------------------------------------------------------------- metrics


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.daily_kpis(_orders(spark, data_dir))


def orders_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.orders_per_minute(_orders(spark, data_dir))


def failures_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.failures_per_hour(_orders(spark, data_dir))


def hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.hourly_revenue(_orders(spark, data_dir))


def hourly_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.hourly_success_rate(_orders(spark, data_dir))


def peak_minute_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.peak_minute_per_day(_orders(spark, data_dir))


def average_latency_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.average_latency_per_day(_orders(spark, data_dir))


def failure_codes_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.failure_codes_per_day(_orders(spark, data_dir))


def approx_distinct_orders_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.approx_distinct_orders_per_day(_orders(spark, data_dir))


def latency_quantiles_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.latency_quantiles_per_day(_orders(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str, threshold_s: int = 3600) -> DataFrame:
    return M.late_arrival_report(_orders(spark, data_dir), threshold_s)


def province_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.province_daily_orders(_orders(spark, data_dir), _dictionary(spark, data_dir))


def province_success_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.province_success_percentage(_orders(spark, data_dir), _dictionary(spark, data_dir))


def province_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.province_top10(_orders(spark, data_dir), _dictionary(spark, data_dir))


def province_top10_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.province_top10_per_day(_orders(spark, data_dir), _dictionary(spark, data_dir))


def province_top10_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.province_top10_overall(_orders(spark, data_dir), _dictionary(spark, data_dir))


def daily_kpis_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.daily_kpis_by_province(_orders(spark, data_dir), _dictionary(spark, data_dir))


def failures_per_hour_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.failures_per_hour_province(_orders(spark, data_dir), _dictionary(spark, data_dir))


def hourly_revenue_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.hourly_revenue_by_province(_orders(spark, data_dir), _dictionary(spark, data_dir))


def province_hourly_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.province_hourly_failure_rate(_orders(spark, data_dir), _dictionary(spark, data_dir))


def unknown_province_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.unknown_province_codes(_orders(spark, data_dir), _dictionary(spark, data_dir))


# ---------------------------------------------------------------- quality


def province_silences(spark: SparkSession, data_dir: str, min_gap: int = 3600) -> DataFrame:
    dictionary = _dictionary(spark, data_dir)
    orders = with_province(_orders(spark, data_dir).select("province_code", "request_ts"), dictionary)
    # Request times are needed several times over; stored once, they spare decoding the log for each.
    stored = job_root(spark, "silences", dataset_tag(data_dir), uuid.uuid4().hex)
    orders.select("province", F.unix_micros("request_ts").alias("micros")).write.parquet(stored)
    times = spark.read.parquet(stored).select("province", F.timestamp_micros("micros").alias("request_ts"))
    return _province_silences(times, dictionary, min_gap)


def service_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.service_daily_counts(_messages(spark, data_dir))


def message_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.message_field_inventory(_messages(spark, data_dir))


def duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_orders(_messages(spark, data_dir))


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.reject_reason_counts(O.order_rejects(_messages(spark, data_dir)))


def reject_samples(spark: SparkSession, data_dir: str, per_reason: int = 5) -> DataFrame:
    return Q.reject_samples(O.order_rejects(_messages(spark, data_dir)), per_reason)


# ---------------------------------------------------------------- ad-hoc SQL


def sql_province_count(spark: SparkSession, data_dir: str, code: int = 431) -> DataFrame:
    return adhoc_sql.sql_province_count(spark, _messages(spark, data_dir), code)


def sql_service_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return adhoc_sql.sql_service_counts(spark, _messages(spark, data_dir))


# ---------------------------------------------------------------- offsets


def saved_offset_read(spark: SparkSession, data_dir: str) -> DataFrame:
    return OFF.saved_offset_read(TB.read_table(spark, data_dir, TB.SAVED_OFFSETS))


def offset_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return OFF.offset_progress(_messages(spark, data_dir))


def stream_start_positions(spark: SparkSession, data_dir: str, topic: str = "topup-notify") -> DataFrame:
    return OFF.start_positions(_messages(spark, data_dir), TB.read_table(spark, data_dir, TB.SAVED_OFFSETS), topic)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return OFF.consumer_lag(_messages(spark, data_dir), TB.read_table(spark, data_dir, TB.SAVED_OFFSETS))


# ---------------------------------------------------------------- sales


def goods_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.goods_revenue(TB.read_table(spark, data_dir, TB.GOODS_LINES))


def goods_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.goods_line_rejects(TB.read_table(spark, data_dir, TB.GOODS_LINES))


# ---------------------------------------------------------------- counters


def counter_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.counter_table(_orders(spark, data_dir))
