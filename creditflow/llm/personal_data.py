"""Personal data and credentials in texts: fixed formats, and contexts learned from them.

E-mail addresses, IP addresses, card and phone numbers are found by format.
Together with opaque keys they are the seeds that show which contexts (a name
and a sign, such as ``token =``) announce identifiers. Spark scores contexts and
values in turn over the whole corpus; a context that nearly always announces
identifiers then marks every value that follows it, whatever it looks like.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

KINDS = ("email", "ip", "card", "phone", "secret")

#: A context needs so many distinct seeds, however large the corpus is.
SUPPORT = 3
CONFIDENCE = 0.8
ROUNDS = 3

#: What may stand before the @ of an e-mail address, and what must follow it.
_MAILBOX = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Every match begins with the first of its digits; starting there only keeps long numbers cheap.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_ACCESS_KEY = re.compile(r"AKIA[0-9A-Z]{16}(?![0-9A-Za-z])")
#: A sign, and the value after it.
_ASSIGNED = re.compile(r"""[=:]\x20?["']?([A-Za-z0-9+/_.@%-]+)""")
_NAME = re.compile(r"([A-Za-z][A-Za-z0-9_]{0,31})(\x20?)\Z")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def _passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[::-2]) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def _emails(text: str) -> Iterator[Span]:
    """Look outwards from each @, no further back than the last one or the last address."""
    at, sign = 0, text.find("@")
    while sign >= 0:
        start = at + len(text[at:sign].rstrip(_MAILBOX))
        domain = _DOMAIN.match(text, sign + 1) if start < sign else None
        if domain:
            yield Span("email", start, domain.end())
        at = domain.end() if domain else sign + 1
        sign = text.find("@", at)


def _is_byte(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) <= 3 and int(digits or 0) <= 255


def formatted_spans(text: str) -> list[Span]:
    """Addresses and numbers in fixed formats, by kind and place."""
    out = list(_emails(text))
    if _DIGIT.search(text):
        out += [Span("ip", *m.span()) for m in _IP.finditer(text) if all(map(_is_byte, m[0].split(".")))]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 16 and 16 <= len(digits := _digits(m[0])) <= 19 and _passes_luhn(digits):
                out.append(Span("card", *m.span()))
        if "+" in text:
            out += [Span("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return out


def assigned_values(text: str) -> Iterator[tuple[str, int, int]]:
    """(context, start, end) of every value that follows a name and a sign."""
    for m in _ASSIGNED.finditer(text):
        if name := _NAME.search(text, max(0, m.start() - 33), m.start()):
            yield f"{name[1].lower()}{text[m.start()]}", m.start(1), m.end(1)


def _is_seed(value: str) -> bool:
    """Whether a value is an identifier by its form: a fixed format, or an opaque key."""
    changes = len(re.findall(r"[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])", value))
    return (len(value) >= 12 and changes >= 3) or any(s.end - s.start == len(value) for s in formatted_spans(value))


def learn_contexts(docs: DataFrame, folder: str, text: str = "text") -> list[str]:
    """Contexts that announce identifiers, learned from all texts.

    The pattern graph (context, value) is written to ``folder``. Each round, a
    context's confidence is the mean reliability of its distinct values, and a
    value that isn't a seed is as reliable as its best context.
    """

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter(
                (context, t[a:b]) for t in batch.column(0).to_pylist() if t for context, a, b in assigned_values(t)
            )
            rows = [(context, value, _is_seed(value)) for context, value in found]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.string(), pa.string(), pa.bool_()))]
            if rows:
                yield pa.RecordBatch.from_arrays(columns, ["context", "value", "seed"])

    spark = docs.sparkSession
    graph = docs.select(F.col(text).cast("string")).mapInArrow(links, "context string, value string, seed boolean")
    graph.distinct().write.mode("overwrite").parquet(folder)
    graph = spark.read.parquet(folder)
    reliable = graph.withColumn("reliability", F.col("seed").cast("double"))
    for _ in range(ROUNDS):
        contexts = reliable.groupBy("context").agg(
            F.avg("reliability").alias("confidence"), F.count_if("seed").alias("support")
        )
        values = graph.join(contexts, "context").groupBy("value").agg(F.max("confidence").alias("best"))
        reliable = graph.join(values, "value").withColumn(
            "reliability", F.when(F.col("seed"), 1.0).otherwise(F.col("best"))
        )
    chosen = contexts.where((F.col("confidence") >= CONFIDENCE) & (F.col("support") >= SUPPORT))
    return sorted(r.context for r in chosen.select("context").collect())


def all_spans(text: str, contexts: frozenset[str]) -> list[Span]:
    """Spans by format, then secrets: access keys, and values in learned contexts that no other span touches."""
    out = formatted_spans(text)
    more = [m.span() for m in _ACCESS_KEY.finditer(text)] if "AKIA" in text else []
    if "=" in text or ":" in text:
        more += [(a, b) for context, a, b in assigned_values(text) if context in contexts]
    at = 0
    for a, b in sorted(more):
        if a >= at and all(b <= s.start or s.end <= a for s in out if s.kind != "secret"):
            out.append(Span("secret", a, b))
            at = b
    return out


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in angle brackets; touching spans count as one."""
    parts, at = [], 0
    for span in sorted(spans, key=lambda s: (s.start, -s.end)):
        if span.start >= at:
            parts += [text[at : span.start], f"<{span.kind}>"]
        at = max(at, span.end)
    return "".join([*parts, text[at:]])



def find_personal_data(docs: DataFrame, contexts: list[str], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, spans) for every row, places in code points. A null or empty text has no spans."""
    known = frozenset(contexts)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[s._asdict() for s in all_spans(t or "", known)] for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(span))], ["doc_id", "spans"])

    shape = ArrayType(StructType.fromDDL("kind string, start long, end long"))
    return rows.mapInArrow(find, StructType([rows.schema["doc_id"], StructField("spans", shape)]))


def without_personal_data(docs: DataFrame, contexts: list[str], text: str = "text") -> DataFrame:
    """The same rows and columns, with every span masked in the texts. Nulls stay null."""
    known, place = frozenset(contexts), docs.columns.index(text)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t if t is None else masked(t, all_spans(t, known)) for t in batch.column(place).to_pylist()]
            columns = list(batch.columns)
            columns[place] = pa.array(texts, batch.column(place).type)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return docs.mapInArrow(mask, docs.schema)
