"""From raw documents to training windows, stage by stage.

Toxic documents go, one document of each group of near duplicates stays,
documents that hold benchmark passages go, personal data is masked, and what
remains is packed into windows of token ids.

Each stage is a function of (spark, docs, data folder) that returns a
DataFrame. ``run`` writes every result as Parquet and hands it, read again, to
the next stage, so a lost executor never costs more than one stage. All stages
but the last keep the columns of their input, whatever these are, besides
``doc_id`` and ``text``. Rows with null ids or texts pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.llm import queries as Q
from creditflow.llm.contamination import without_passages
from creditflow.llm.near_duplicates import near_duplicates
from creditflow.llm.packing import pack_documents
from creditflow.llm.personal_data import learn_contexts, without_personal_data
from creditflow.llm.toxicity import with_toxicity
from creditflow.sources.tables import read_table


def _unused_name(docs: DataFrame, name: str) -> str:
    while name in docs.columns:
        name = f"_{name}"
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score under one half, by a model learned from the folder's labels."""
    score = _unused_name(docs, "_toxicity")
    scored = with_toxicity(docs, Q.toxicity_model(spark, data_dir), score=score)
    return scored.where(F.col(score) < 0.5).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first stored document of each group that shares 80 % of its five-word shingles.

    Rows are told apart by their places in the stored table, as ids may repeat.
    """
    row = _unused_name(docs, "_row")
    numbered = docs.withColumn(row, F.monotonically_increasing_id())
    groups = near_duplicates(
        numbered, Q.scratch_folder(spark, "near_duplicates"), size=5, similarity=0.8, doc_id=row
    )
    copies = groups.where(~F.col("kept")).select(F.col("doc_id").alias(row))
    return numbered.join(copies, row, "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in which no benchmark passage is found."""
    return without_passages(docs, read_table(spark, data_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The same documents with personal data and credentials replaced by their kinds."""
    contexts = learn_contexts(docs, Q.scratch_folder(spark, "contexts"))
    return without_personal_data(docs, contexts)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Windows of 1,024 token ids, one row per piece of a document."""
    return pack_documents(docs, Q.tokenizer_file(Q.BYTE_VOCABULARY), window=1024, end_id=0)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; returns the last one's result."""
    folder = Q.scratch_folder(spark, "pipeline")
    docs = Q.documents(spark, data_dir)
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
