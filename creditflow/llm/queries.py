"""The text operators over a folder of tables, with production settings.

Each function takes the session and a folder that holds ``documents.parquet``
and, where needed, ``labels.parquet`` and ``benchmark.parquet``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.llm.contamination import find_passages
from creditflow.llm.importance import resample
from creditflow.llm.language_model import score_corpus
from creditflow.llm.near_duplicates import near_duplicates
from creditflow.llm.packing import pack_documents
from creditflow.llm.personal_data import find_personal_data, learn_contexts
from creditflow.llm.quality import judge_quality
from creditflow.llm.sharding import even_tree, place_documents
from creditflow.llm.token_files import read_token_files, write_token_files
from creditflow.llm.token_lengths import context_totals, length_histogram
from creditflow.llm.toxicity import ToxicityModel, learn_toxicity, with_toxicity
from creditflow.llm.urls import Rule, judge_pages
from creditflow.session import job_root
from creditflow.sources.tables import read_table

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"

PAGE_RULES = [
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
]


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the session's shared checkpoint folder."""
    return job_root(spark, "llm", name, uuid.uuid4().hex)


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents on eight equal shards, decided by document id, and where a ninth shard would take them."""
    placed = place_documents(documents(spark, data_dir), even_tree(regions=2, racks=2, shards=2))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and the verdict of the quality rules for every document."""
    return judge_quality(documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark passage found in a document, edited copies included."""
    return find_passages(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles, copies included."""
    folder = scratch_folder(spark, "near_duplicates")
    return near_duplicates(documents(spark, data_dir), folder, size=3, similarity=0.85)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probabilities of every document, learned from nine tenths of them."""
    learn = "crc32(cast(cast(doc_id as string) as binary)) % 10 != 0"
    scores = score_corpus(documents(spark, data_dir), learn, scratch_folder(spark, "word_sums"))
    held_out = F.coalesce(_remainder("doc_id", 10) == 0, F.lit(False))
    return scores.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def _remainder(doc_id: str, folds: int):
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Learned from labelled documents outside the held-out fifth."""
    labels = read_table(spark, data_dir, "labels").where(_remainder("doc_id", 5) != 0)
    return learn_toxicity(documents(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that hasn't seen the held-out ones."""
    texts = documents(spark, data_dir).select("doc_id", "text")
    scored = with_toxicity(texts, toxicity_model(spark, data_dir))
    held_out = F.coalesce(_remainder("doc_id", 5) == 0, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = documents(spark, data_dir)
    found = find_personal_data(docs, learn_contexts(docs, scratch_folder(spark, "contexts")))
    kinds = ("email", "ip", "card", "phone")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_format = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        *(count(kind) for kind in kinds),
        F.sha2(listed(by_format), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows of 1,024 tokens over all documents, one row per piece."""
    pieces = pack_documents(documents(spark, data_dir), tokenizer_file(BYTE_VOCABULARY), window=1024, end_id=0)
    return pieces.select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token files, read them back and give a checksum for each document."""
    path = scratch_folder(spark, "token_files")
    write_token_files(documents(spark, data_dir), path, tokenizer_file(WORD_VOCABULARY), end_id=1)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_length_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens that each context limit keeps or cuts."""
    return context_totals(length_histogram(documents(spark, data_dir), tokenizer_file(BYTE_VOCABULARY)))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark's."""
    drawn = resample(
        documents(spark, data_dir),
        read_table(spark, data_dir, "benchmark"),
        scratch_folder(spark, "importance"),
        percent=10,
        longest=1,
    )
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its address."""
    pages = read_table(spark, data_dir, "pages")
    return judge_pages(pages, PAGE_RULES, scratch_folder(spark, "urls")).select("page_id", "host", "path", "rule", "verdict")
