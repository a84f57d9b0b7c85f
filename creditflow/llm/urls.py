"""Allow or block web pages by their addresses.

A short list of rules decides what it covers. The rest is judged by a naive
Bayes classifier over the words of host and path, learned from the pages that
the rules decide. Host names run words together; the likeliest split, by how
often each word occurs in the pages' own text, takes them apart.
"""

from __future__ import annotations

import math
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Letters of the longest word looked for in a host name.
LONGEST_WORD = 20
#: Longest part of a host name that the domain name system allows; longer ones aren't split.
LONGEST_LABEL = 63
#: Words share this many weights by their hashes, so the classifier's size is fixed.
BUCKETS = 1 << 20

_A_TO_Z = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PARTS = re.compile(r"[a-z]+|[0-9]+|[^a-z0-9.-]+")


class Rule(NamedTuple):
    """A verdict on a host with its subdomains, for paths that begin with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of an address; both empty where it is null or has no ``://``."""
    parts = r"(?s)://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), _A_TO_Z, _A_TO_Z.lower())
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def deciding_rule(rules: list[Rule], host: str = "host", path: str = "path") -> Column:
    """The longest rule that fits, as ``struct<rule, verdict>``; null where none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = (F.concat(F.lit("."), host).endswith(f".{rule.host}")) & F.startswith(F.col(path), F.lit(rule.path))
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def word_counts(html: DataFrame, column: str) -> DataFrame:
    """``word, n`` over the text between tags. Only words that a host name can hold are counted."""
    pieces = F.transform(F.split(F.lower(column), "<"), lambda piece: F.regexp_replace(piece, r"^[^>]*>", " "))
    words = html.select(F.explode(F.split(F.array_join(pieces, " "), r"[^\p{L}]+")).alias("word"))
    return words.where(F.col("word").rlike(f"^[a-z]{{2,{LONGEST_WORD}}}$")).groupBy("word").agg(F.count("*").alias("n"))


def split_name(name: str, known: dict[str, int], total: int) -> list[str]:
    """The likeliest words of a run of letters. An unknown word is the less likely the longer it is."""
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(max(0, end - LONGEST_WORD), end):
            n = known.get(name[start:end])
            share = math.log(n / total) if n else -math.log(total) - (end - start - 1) * math.log(10)
            options.append((best[start][0] + share, start))
        best.append(max(options))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def split_hosts(hosts: DataFrame, words: DataFrame) -> DataFrame:
    """``host, words`` for each row of ``hosts``, which holds distinct hosts.

    Every stretch of letters of a host is looked up among the counted words by
    a join, so the vocabulary may be of any size.
    """
    total = max(1, words.agg(F.sum("n")).first()[0] or 0)
    names = F.filter(F.regexp_extract_all("host", F.lit("([a-z]+)"), 1), lambda x: F.length(x).between(2, LONGEST_LABEL))

    def stretches(name: Column) -> Column:
        def from_start(start: Column) -> Column:
            longest = F.least(F.lit(LONGEST_WORD), F.length(name) - start + 1)
            return F.transform(F.sequence(F.lit(2), longest), lambda size: name.substr(start, size))

        return F.flatten(F.transform(F.sequence(F.lit(1), F.length(name) - 1), from_start))

    looked_up = hosts.select("host", F.explode(F.array_distinct(F.flatten(F.transform(names, stretches)))).alias("word"))
    known = looked_up.join(words, "word").groupBy("host").agg(F.collect_list("word").alias("known"), F.collect_list("n").alias("counts"))

    def split(batches):
        for batch in batches:
            out = []
            for host, known, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                among = dict(zip(known or (), counts or (), strict=True))
                out.append([
                    word
                    for part in _PARTS.findall(host)
                    for word in (split_name(part, among, total) if part.islower() and part.isascii() and len(part) <= LONGEST_LABEL else [part])
                ])
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(out, pa.list_(pa.string()))], ["host", "words"])

    return hosts.join(known, "host", "left").select("host", "known", "counts").mapInArrow(split, "host string, words array<string>")


def word_weights(counts: dict[str, np.ndarray], pages: dict[str, int]) -> tuple[np.ndarray, float]:
    """Log odds of blocking for each bucket, and before any word is seen; one is added to every count."""
    shares = {verdict: np.log((n + 1) / (n.sum() + len(n))) for verdict, n in counts.items()}
    return shares["block"] - shares["allow"], math.log((pages["block"] + 1) / (pages["allow"] + 1))


def judge_pages(
    pages: DataFrame, rules: list[Rule], folder: str, page_id: str = "page_id", url: str = "url", html: str = "html"
) -> DataFrame:
    """Verdicts on all pages: ``page_id, host, path, rule, verdict, odds``, one row per row of ``pages``.

    ``rule`` is the longest rule that fits. Where none does it is null, and the
    verdict is "block" if the words of host and path make that likelier, which
    is so if the log odds ``odds`` exceed 0; without any page that a rule
    decides, everything is allowed. A null address has an empty host and path.
    ``folder`` is a new shared folder for intermediate tables.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col(url).cast("string"))
    urls = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"))
    word_counts(pages, html).write.parquet(f"{folder}/counts")  # read twice from here on
    hosts = split_hosts(urls.select("host").distinct(), spark.read.parquet(f"{folder}/counts"))
    path_words = F.regexp_extract_all(F.translate("path", _A_TO_Z, _A_TO_Z.lower()), F.lit(r"([a-z]+|[0-9]+|[^\x00-\x7F]+)"), 1)
    hashed = F.transform(F.concat("words", path_words), lambda w: (F.crc32(w.cast("binary")) % BUCKETS).cast("int"))
    urls.join(hosts, "host").select(
        "page_id", "host", "path", deciding_rule(rules).alias("_decided"), hashed.alias("_words")
    ).write.parquet(f"{folder}/words")
    read = spark.read.parquet(f"{folder}/words")

    decided = read.where(F.col("_decided").isNotNull()).select("_decided.verdict", "_words")
    counts = {verdict: np.zeros(BUCKETS) for verdict in ("allow", "block")}
    filled = decided.select("verdict", F.explode("_words").alias("bucket")).groupBy("verdict", "bucket").agg(F.count("*").alias("n"))
    found = filled.toArrow()  # two rows per bucket at most
    for verdict, bins in counts.items():
        own = found.filter(pa.compute.equal(found["verdict"], verdict))
        bins[own["bucket"].to_numpy()] = own["n"].to_numpy()
    sizes = {r.verdict: r["count"] for r in decided.groupBy("verdict").count().collect()}
    weights, prior = word_weights(counts, {verdict: sizes.get(verdict, 0) for verdict in counts})
    shared = spark.sparkContext.broadcast(weights)  # BUCKETS numbers

    def judge(batches):
        for batch in batches:
            words = batch.column("_words")
            ends = np.concatenate([[0], np.cumsum(pa.compute.list_value_length(words).to_numpy(zero_copy_only=False))]).astype(int)
            sums = np.concatenate([[0.0], np.cumsum(shared.value[words.flatten().to_numpy()])])
            yield batch.drop_columns("_words").append_column("odds", pa.array(prior + sums[ends[1:]] - sums[ends[:-1]]))

    id_type = urls.schema["page_id"].dataType.simpleString()
    scored = read.select("page_id", "host", "path", "_decided.rule", "_decided.verdict", "_words").mapInArrow(
        judge, f"page_id {id_type}, host string, path string, rule string, verdict string, odds double"
    )
    judged = F.when(F.col("odds") > 0, "block").otherwise("allow") if sizes else F.lit("allow")
    return scored.withColumn("verdict", F.coalesce("verdict", judged))
