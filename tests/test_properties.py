"""Parsers against straightforward Python versions, over generated inputs."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from creditflow.functions import parsing as P

_NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def python_fee(text: str | None) -> Decimal | None:
    """The fee rule written plainly: strip, require a finite decimal, round half away from zero."""
    if text is None:
        return None
    t = text.strip(" \t\n\r\x0b\x0c")
    if not _NUMBER.fullmatch(t):
        return None
    try:
        value = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < Decimal("1e16") else None


fees = st.one_of(
    st.decimals(min_value=-10**17, max_value=10**17, allow_nan=False, places=3).map(str),
    st.from_regex(r"\A[ \t]?[+-]?[0-9]{0,4}(\.[0-9]{0,4})?([eE][+-]?[0-9]{1,2})?[ ]?\Z"),
    st.sampled_from(["NaN", "Infinity", "-Infinity", "49,90", "abc", "", " ", "1e400", "１２", "0x10"]),
)


@settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(fees, min_size=300, max_size=300))
def test_fee_parsing_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = [r[0] for r in df.select(P.parse_decimal(F.col("x"))).collect()]
    assert got == [python_fee(v) for v in values]


@settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(0, 10**6), st.integers(1, 10**6)), min_size=300, max_size=300))
def test_percent_matches_python(spark, pairs):
    rows = [(min(p, w), w) for p, w in pairs]
    df = spark.createDataFrame(rows, "p long, w long")
    got = [r[0] for r in df.select(P.percent_one_decimal("p", "w")).collect()]
    want = [(Decimal(100 * p) / Decimal(w)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP) for p, w in rows]
    assert got == want
