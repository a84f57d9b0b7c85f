"""Product sales log: space-separated text lines ``user time product quantity amount``.

Lines are split at every single space (tabs are not separators); empty tokens
between adjacent spaces are kept and trailing empty tokens dropped. Token 2 is
the product and token 4 the amount. Lines that cannot be counted are listed
with a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.functions.parsing import parse_decimal

MISSING_FIELD = "missing_field"
BAD_AMOUNT = "bad_amount"


def parse_sales_lines(lines: DataFrame) -> DataFrame:
    """Adds ``goods``, ``amount`` (rounded to cents) and ``reason`` (NULL when countable)."""
    tokens = F.split(F.regexp_replace("line", " +$", ""), " ", -1)
    amount = parse_decimal(F.get(tokens, 4), precision=38, scale=2)
    out = lines.withColumn("_t", tokens).withColumn("_n", F.size("_t"))
    out = out.withColumn(
        "goods", F.when(F.col("_n") >= 5, F.get("_t", 2))
    ).withColumn("amount", F.when(F.col("_n") >= 5, amount))
    reason = F.when(F.col("_n") < 5, F.lit(MISSING_FIELD)).when(
        F.col("amount").isNull(), F.lit(BAD_AMOUNT)
    )
    return out.withColumn("reason", reason).drop("_t", "_n")


def goods_revenue(lines: DataFrame) -> DataFrame:
    """Revenue per exact product text; identical lines count each time."""
    return (
        parse_sales_lines(lines)
        .where(F.col("reason").isNull())
        .groupBy("goods")
        .agg(F.sum("amount").cast("decimal(38,2)").alias("amount"))
    )


def goods_line_rejects(lines: DataFrame) -> DataFrame:
    return (
        parse_sales_lines(lines)
        .where(F.col("reason").isNotNull())
        .select(F.col("line_no").cast("long").alias("line_no"), "line", "reason")
    )
