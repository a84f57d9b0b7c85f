"""Column expressions and text parsers, against values worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from creditflow.functions import parsing as P
from creditflow.operators import sales as S
from creditflow.sources import dictionary as D
from creditflow.sources import offsets as OFF


def one_col(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {kind}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_parse_decimal(spark):
    got = one_col(spark, ["1.005", "1e2", " 30", "-1.005", "NaN", "Infinity", "49,90", "abc", "", "１２",
                          "9999999999999999.994", "9999999999999999.995", ".5", "1.", "+5", None], P.parse_decimal)
    assert got == [Decimal("1.01"), Decimal("100.00"), Decimal("30.00"), Decimal("-1.01"), None, None, None,
                   None, None, None, Decimal("9999999999999999.99"), None, Decimal("0.50"),
                   Decimal("1.00"), Decimal("5.00"), None]


def test_parse_compact_ts(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = one_col(spark, ["20260501000356647", "20260501000356647123x", "2026050100035664", "20261301000000000",
                              "20250229000000000", "20240229000000000", "20260501240000000", "20260501235960000",
                              "x20260501000356647"], lambda c: F.unix_millis(P.parse_compact_ts(c)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    utc = dt.timezone.utc
    first = int(dt.datetime(2026, 5, 1, 0, 3, 56, 647000, tzinfo=utc).timestamp() * 1000)
    leap = int(dt.datetime(2024, 2, 29, tzinfo=utc).timestamp() * 1000)
    assert got == [first, first, None, None, None, leap, None, None, None]


def test_parse_compact_ts_knows_no_year_zero(spark):
    got = one_col(spark, ["00000101000000000", "00010101000000000"], lambda c: P.parse_compact_ts(c).isNull())
    assert got == [True, False]


def test_truncated_seconds_and_exact_percent(spark):
    df = spark.createDataFrame([(-1500,), (1999,), (-999,), (0,)], "ms long")
    got = [r[0] for r in df.select(P.exact_div(F.col("ms"), F.lit(1000))).collect()]
    assert got == [-1, 1, 0, 0]
    pct = spark.createDataFrame([(23, 80), (1, 3), (2, 3), (0, 5), (5, 5)], "p long, w long")
    got = [r[0] for r in pct.select(P.percent_one_decimal("p", "w")).collect()]
    assert got == [Decimal("28.8"), Decimal("33.3"), Decimal("66.7"), Decimal("0.0"), Decimal("100.0")]


def test_dictionary_lines(spark):
    # Made-up dictionary lines with the usual defects of a hand-edited file.
    lines = spark.createDataFrame(
        [(1, "﻿104 North"), (2, "117\tEast Bay"), (3, "126  West"), (4, "999"), (5, "   "),
         (6, "# list"), (7, "117 East"), (8, "138 South\r"), (9, " 150 Lead")],
        "line_no int, line string",
    )
    got = sorted(tuple(r) for r in D.province_dictionary(lines).collect())
    assert got == [("", "150", 9), ("#", "list", 6), ("117", "East", 7), ("126", "", 3),
                   ("138", "South", 8), ("﻿104", "North", 1)]
    conflicts = [tuple(r) for r in D.dictionary_conflicts(lines).collect()]
    assert conflicts == [("117", 2, 1, "East")]


def test_sales_lines(spark):
    # Made-up sales lines.
    lines = spark.createDataFrame(
        [(1, "a x phone 1 100.50"), (2, "b x cable 2 9.25"), (3, "c x phone 3 200 extra"),
         (4, "d x phone 1"), (5, "e x phone 1 N/A"), (6, "f  x cable 1 5"), (7, "g x cable 1 1,50"),
         (8, "a x phone 1 100.50"), (9, "h\tx y phone 1 2.005  ")],
        "line_no long, line string",
    )
    revenue = dict(tuple(r) for r in S.goods_revenue(lines).collect())
    # Line 6's doubled space shifts its tokens; line 9's tab joins its first two words.
    assert revenue == {"phone": Decimal("403.01"), "cable": Decimal("9.25"), "x": Decimal("1.00")}
    rejects = sorted((r.line_no, r.reason) for r in S.goods_line_rejects(lines).collect())
    assert rejects == [(4, "missing_field"), (5, "bad_amount"), (7, "bad_amount")]


def test_saved_offsets_parse_topic_with_hyphens(spark):
    saved = spark.createDataFrame(
        [("g", "top-ups-0", "12"), ("g", "top-ups-1", "x"), ("g", "nopartition", "3"), ("g", "a-b-c-7", "9"),
         ("g", "top-ups-0", "12")],
        "group_id string, tp_key string, next_offset string",
    )
    got = sorted(tuple(r) for r in OFF.saved_offset_read(saved).collect())
    assert got == [("g", "a-b-c", 7, 9), ("g", "top-ups", 0, 12)]


@pytest.mark.parametrize("value, expected", [("3.187725e+04", 31877.25), (" 12 ", 12.0), ("NaN", None), ("1,5", None)])
def test_parse_finite_double(spark, value, expected):
    assert one_col(spark, [value], P.parse_finite_double) == [expected]


def test_text_files_are_numbered_in_order(spark, scratch_dir):
    from creditflow.operators import sales as S2
    from creditflow.sources.dictionary import read_dictionary_text, read_numbered_lines

    # A made-up dictionary file with a byte-order mark and a carriage return.
    path = f"{scratch_dir}/city.txt"
    with open(path, "w", encoding="utf-8") as f:
        f.write("﻿100 North\n200\tSouth\r\n\n100 Norte\n")
    lines = read_dictionary_text(spark, path)
    # The file reader drops the byte-order mark and splits at "\n", keeping the "\r".
    assert [tuple(r) for r in lines.orderBy("line_no").collect()] == [
        (1, "100 North"), (2, "200\tSouth\r"), (3, ""), (4, "100 Norte")]
    names = dict(tuple(r)[:2] for r in D.province_dictionary(lines).collect())
    assert names == {"200": "South", "100": "Norte"}
    sales = f"{scratch_dir}/goods.txt"
    with open(sales, "w", encoding="utf-8") as f:
        f.write("u1 t phone 1 2.50\nu2 t phone 1 1.25\n")
    revenue = S2.goods_revenue(read_numbered_lines(spark, sales)).collect()
    assert [tuple(r) for r in revenue] == [("phone", Decimal("3.75"))]


def test_print_result_shows_rows(spark, capsys):
    from creditflow.sinks.console import print_result

    print_result(spark.createDataFrame([("a", 1)], "k string, n int"))
    out = capsys.readouterr().out.splitlines()
    assert [line.replace(" ", "") for line in out if line.startswith("|")] == ["|k|n|", "|a|1|"]
