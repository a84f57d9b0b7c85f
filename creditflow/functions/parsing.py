"""Column expressions shared by every job.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Message type of a top-up completion notification, compared ignoring case.
NOTIFICATION_SERVICE = "reChargeNotifyReq"
# Business result code that marks a successful top-up.
SUCCESS_CODE = "0000"
# Province name used for codes the dictionary does not know.
UNKNOWN_PROVINCE = "未知"

# A plain or exponent decimal number written with ASCII digits.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Java's white space class: space, tab, line feed, vertical tab, form feed, carriage return.
SURROUNDING_WS = r"^\s+|\s+$"
# Request and completion times start with 17 digits: yyyyMMddHHmmssSSS.
COMPACT_TS_PREFIX = r"^[0-9]{17}"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (not only spaces)."""
    return F.regexp_replace(col_of(c), SURROUNDING_WS, "")


def parse_decimal(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Text to a rounded decimal, or NULL when it is not a finite decimal number.

    The text is validated first, so ``NaN``, ``Infinity``, ``49,90`` and
    non-ASCII digits are refused; the cast rounds half away from zero and
    returns NULL when the integer part does not fit.
    """
    text = strip_ws(c)
    return F.when(
        text.rlike(DECIMAL_TEXT), text.try_cast(f"decimal({precision},{scale})")
    )


def parse_finite_double(c: Column | str) -> Column:
    """Text to a double, or NULL unless it is a finite decimal number."""
    text = strip_ws(c)
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def parse_compact_ts(c: Column | str) -> Column:
    """First 17 characters ``yyyyMMddHHmmssSSS`` read as a UTC timestamp.

    Impossible dates (year 0, month 13, day 32, hour 24, second 60) give NULL. The
    literal zone suffix makes the result independent of the session zone. A cast
    of the standard form reads several times faster than a pattern does.
    """
    c = col_of(c)
    parts = ((1, 4, "-"), (5, 2, "-"), (7, 2, "T"), (9, 2, ":"), (11, 2, ":"), (13, 2, "."), (15, 3, "Z"))
    stamp = F.concat(*(part for at, n, end in parts for part in (F.substring(c, at, n), F.lit(end))))
    return F.when(c.rlike(COMPACT_TS_PREFIX) & ~c.startswith("0000"), stamp.try_cast("timestamp"))


def truncated_seconds(later: Column | str, earlier: Column | str) -> Column:
    """Whole seconds between two timestamps, truncated toward zero (-1,500 ms gives -1)."""
    millis = F.unix_millis(col_of(later)) - F.unix_millis(col_of(earlier))
    return exact_div(millis, F.lit(1000))


def exact_div(numerator: Column, denominator: Column) -> Column:
    """Integer division truncating toward zero, with no floating-point step.

    The remainder takes the sign of the numerator, so the difference is an
    exact multiple of the denominator.
    """
    n = numerator.cast("long")
    d = denominator.cast("long")
    return ((n - n % d) / d).cast("long")


def is_notification(service_name: Column | str) -> Column:
    """True for the notification service name in any letter case, nothing trimmed."""
    return F.lower(col_of(service_name)) == NOTIFICATION_SERVICE.lower()


def ten_second_batch(ts: Column | str) -> Column:
    """Ten-second batch number of a timestamp: epoch seconds / 10, rounded down."""
    return F.floor(F.unix_millis(col_of(ts)) / F.lit(10_000)).cast("long")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(col_of(ts)) / F.lit(86_400_000_000)).cast("int")
    )


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    return col_of(numerator).cast("double") / col_of(denominator).cast("double")


def percent_one_decimal(part: Column | str, whole: Column | str) -> Column:
    """100 * part / whole rounded half up to one decimal, computed exactly.

    Integer arithmetic avoids any intermediate rounding: 23 of 80 gives 28.8
    and 1 of 3 gives 33.3.
    """
    p = col_of(part).cast("long")
    w = col_of(whole).cast("long")
    tenths = exact_div(p * 2000 + w, w * 2)
    return (tenths.cast("decimal(20,0)") / F.lit(10)).cast("decimal(4,1)")
