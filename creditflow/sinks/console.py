"""Printing a result for a person to read, as an ad-hoc session does."""

from __future__ import annotations

from pyspark.sql import DataFrame


def print_result(df: DataFrame, rows: int = 20, truncate: bool = False) -> None:
    """Print the first ``rows`` rows as a table (only those rows reach the driver)."""
    df.show(rows, truncate=truncate)
