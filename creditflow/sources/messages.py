"""The notification log: envelope rows of a message topic and their JSON payload.

A message is identified by ``(topic, msg_partition, msg_offset)``. The log may
hold redeliveries, i.e. the same message repeated in full; every job counts a
message once. Jobs derive every column they need in one projection, de-duplicate that
narrow projection on the message key, and filter only afterwards: the
shuffle moves tens of bytes per message instead of the whole payload, and
no expression is evaluated twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_KEY = ["topic", "msg_partition", "msg_offset"]
ENVELOPE = MESSAGE_KEY + ["msg_ts"]

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_ts", T.TimestampType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

# JSON field name in the message -> column name in the decoded table.
PAYLOAD_FIELDS = (
    ("serviceName", "service_name"),
    ("orderId", "order_id"),
    ("bussinessRst", "result_code"),
    ("chargefee", "charge_fee"),
    ("interFacRst", "interface_code"),
    ("requestId", "request_id"),
    ("receiveNotifyTime", "notify_time"),
    ("provinceCode", "province_code"),
)
DECODED_COLUMNS = [name for _, name in PAYLOAD_FIELDS]

_PAYLOAD_SCHEMA = T.StructType([T.StructField(field, T.StringType()) for field, _ in PAYLOAD_FIELDS])
# Strict standard JSON: no single quotes, no NaN/Infinity tokens, no comments,
# no unquoted names or control characters. Field names match case-sensitively.
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowUnquotedControlChars": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
}
# An object, after JSON white space.
_OPENS_OBJECT = r"\A[ \t\n\r]*\{"


def decode_payload(messages: DataFrame) -> DataFrame:
    """Add ``is_object`` and the eight payload fields as text.

    A JSON string gives its text unchanged; a number, boolean or nested value
    gives its JSON text; a missing field, JSON null or a value that is not an
    object gives NULL. All other columns are kept, so callers decide when to
    drop the raw ``value``.
    """
    # Read as the first element of an array, before a mark that no message can foresee.
    # Whatever follows the object then spoils the array or keeps the mark from second
    # place, where a parser of one object would stop and not see it.
    mark = F.xxhash64("value").cast("string")
    listed = F.concat(F.lit("["), F.col("value"), F.lit(',{"serviceName":"'), mark, F.lit('"}]'))
    parsed = F.from_json(listed, T.ArrayType(_PAYLOAD_SCHEMA), _JSON_OPTIONS)

    def only_object(elements: Column) -> Column:
        whole = (F.size(elements) == 2) & (F.get(elements, F.lit(1))["serviceName"] == mark)
        # Nearly every object opens at once; only the others need the pattern.
        opens = F.col("value").startswith("{") | F.col("value").rlike(_OPENS_OBJECT)
        found = F.get(elements, F.lit(0))
        # Integers keep their digits through the parser; fractional and exponent numbers are rewritten.
        fields = [_as_written(field, found[field]).alias(name) for field, name in PAYLOAD_FIELDS]
        return F.when(whole & opens & found.isNotNull(), F.struct(*fields))

    # Parsing inside a one-element generator makes it a plan node of its own:
    # filters and projections on the decoded fields stay above it instead of being
    # given copies of what they read, so every value is parsed and judged once.
    out = messages.select("*", F.explode(F.transform(F.array(parsed), only_object)).alias("_payload"))
    out = out.withColumns({"is_object": F.col("_payload").isNotNull()})
    return out.withColumns({name: F.col("_payload")[name] for name in DECODED_COLUMNS}).drop("_payload")


def _as_written(field: str, parsed: Column) -> Column:
    """The text of a bare JSON number as written, where the parser normalized it.

    The parser renders a bare floating-point number in canonical form (``1e2``
    becomes ``100.0``, ``1.50`` becomes ``1.5``). For such fields the token after
    the key's last occurrence in the raw text is taken instead, but only when
    it is a number equal to the parsed one, so an occurrence inside a nested
    object or a string never replaces the value. Only values that look like
    normalized floats pay for the lookup.
    """
    # The parser always writes such a number with a point.
    looks_float = F.contains(parsed, F.lit("."))
    # Only the rare values with a point reach this branch, so the raw text is scanned and numbers
    # are read for them alone. Without a number after the key the token is empty and fails the check.
    token = F.regexp_extract("value", rf'(?s)^.*"{field}"[ \t\n\r]*:[ \t\n\r]*(-?[0-9][0-9.eE+-]*)', 1)
    checked = F.when(token.try_cast("double") == parsed.try_cast("double"), token)
    return F.when(looks_float, F.coalesce(checked, parsed)).otherwise(parsed)


def message_decode(messages: DataFrame) -> DataFrame:
    """One row per distinct message: envelope, ``is_object`` and the eight fields."""
    return (
        decode_payload(messages)
        .select(*ENVELOPE, "is_object", *DECODED_COLUMNS)
        .transform(first_copies)
    )


def first_copies(rows: DataFrame) -> DataFrame:
    """Keep one row per message key; redelivered copies are identical, so any one will do.

    This is an aggregation on the key with a map-side partial step (sort-based
    when string columns are carried, so it spills rather than fails): if one
    message were redelivered so often that its copies made up a large share of
    the log, each task would collapse its copies before the shuffle, so no
    single task receives them all. A filter applied to the result stays above
    the aggregation, so expressions below it are computed once.
    """
    return rows.dropDuplicates(MESSAGE_KEY)


def distinct_messages(messages: DataFrame, *columns: str) -> DataFrame:
    """Narrow projection of each message once (copies share their key)."""
    return first_copies(messages.select(*MESSAGE_KEY, *columns))
