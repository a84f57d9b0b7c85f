"""Locations of the stored input tables (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MESSAGES = "recharge_messages"
PROVINCE_LINES = "province_lines"
GOODS_LINES = "goods_lines"
SAVED_OFFSETS = "saved_offsets"
COUNTER_STATE = "counter_state"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored notification log."""
    return read_table(spark, data_dir, MESSAGES)
