"""Ad-hoc SQL over the raw notification log.

The log is exposed as a view and queried with Spark SQL; statements take
named parameters instead of string splicing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditflow.sources.messages import decode_payload, distinct_messages

# Notification records of one province: exact (case-sensitive) service name, and the
# province code read as a whole number (ASCII digits, optional sign, white space around).
PROVINCE_COUNT_SQL = """
SELECT count(*) AS records
FROM {log}
WHERE is_object
  AND service_name = 'reChargeNotifyReq'
  AND province_code RLIKE '^\\\\s*[+-]?[0-9]+\\\\s*$'
  AND try_cast(regexp_replace(province_code, '^\\\\s+|\\\\s+$', '') AS DECIMAL(38,0)) = :code
"""

# Records per exact service name; non-objects and missing names share the NULL row.
SERVICE_COUNTS_SQL = """
SELECT service_name, count(*) AS records
FROM {log}
GROUP BY service_name
"""


def decoded_log(messages: DataFrame) -> DataFrame:
    """Each message once with ``is_object`` and the payload fields, for SQL use."""
    decoded = decode_payload(messages)
    return distinct_messages(decoded, "is_object", "service_name", "province_code")


def sql_province_count(spark: SparkSession, messages: DataFrame, code: int = 431) -> DataFrame:
    return spark.sql(PROVINCE_COUNT_SQL, args={"code": code}, log=decoded_log(messages))


def sql_service_counts(spark: SparkSession, messages: DataFrame) -> DataFrame:
    return spark.sql(SERVICE_COUNTS_SQL, log=decoded_log(messages))


def json_log_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON-lines log with a schema inferred from the data (one full scan).

    The log spells some field names in more than one case (``serviceName`` and
    ``ServiceName``), so a session of its own compares names case-sensitively;
    otherwise inference would refuse the two as duplicates. The caller's session
    keeps its settings.
    """
    own = spark.newSession()
    own.conf.set("spark.sql.caseSensitive", "true")
    return own.read.json(path)


def json_log_sql(
    spark: SparkSession, path: str, statement: str, view: str = "t", args: dict | None = None
) -> DataFrame:
    """Load a JSON-lines log, register it as ``view`` and run ``statement`` on it."""
    log = json_log_scan(spark, path)
    log.createOrReplaceTempView(view)
    return log.sparkSession.sql(statement, args=args)
