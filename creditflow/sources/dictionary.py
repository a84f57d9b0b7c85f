"""Province dictionary: a text file of ``code name`` lines.

Lines are split at every single white-space character, so doubled separators
give empty tokens; trailing empty tokens are dropped. A line needs two tokens;
the first is the code and the second the name, both kept exactly (a byte-order
mark stays part of the code). When a code repeats, the last line wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_WS = r"\s"
_TRAILING_WS = r"\s+$"


def read_dictionary_text(spark: SparkSession, path: str) -> DataFrame:
    """A plain text dictionary file as ``(line_no, line)`` rows, numbered from 1."""
    return read_numbered_lines(spark, path).select(F.col("line_no").cast("int"), "line")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files as ``(line_no, line)``, numbered from 1 in file order.

    Spark's text reader drops a byte-order mark at the very start of a file,
    so a code on the first line reads without it (the stored dictionary table
    keeps the mark as part of that code). The numbering is distributed: each partition's size is counted first, and
    every partition then numbers its own lines from its starting offset.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    numbered = lines.rdd.zipWithIndex().map(lambda pair: (pair[1] + 1, pair[0][0]))
    return spark.createDataFrame(numbered, "line_no long, line string")


def _tokens(line: Column) -> Column:
    # Removing trailing separators first drops exactly the trailing empty tokens.
    return F.split(F.regexp_replace(line, _TRAILING_WS, ""), _WS, -1)


def dictionary_entries(lines: DataFrame) -> DataFrame:
    """Every usable line: ``(line_no, province_code, province)``; short lines skipped."""
    tokens = _tokens(F.col("line"))
    return (
        lines.select(F.col("line_no").cast("int").alias("line_no"), tokens.alias("t"))
        .where(F.size("t") >= 2)
        .select("line_no", F.get("t", 0).alias("province_code"), F.get("t", 1).alias("province"))
    )


def province_dictionary(lines: DataFrame) -> DataFrame:
    """One row per code with the name of its last line: ``province_code, province, line_no``."""
    winner = F.max_by(F.struct("province", "line_no"), "line_no")
    return (
        dictionary_entries(lines)
        .groupBy("province_code")
        .agg(winner.alias("w"))
        .select("province_code", "w.province", "w.line_no")
    )


def dictionary_conflicts(lines: DataFrame) -> DataFrame:
    """Codes defined on several lines, how many names they had, and the winning name."""
    return (
        dictionary_entries(lines)
        .groupBy("province_code")
        .agg(
            F.count("*").alias("lines"),
            F.count_distinct("province").alias("distinct_names"),
            F.max_by("province", "line_no").alias("winning_name"),
        )
        .where(F.col("lines") >= 2)
    )
