"""Exact token totals of a corpus for every context limit."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditflow.llm.encoding import text_encoder


def length_histogram(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Number of documents per encoded length: (n_tokens, documents).

    A null or empty text has length 0. An empty table gives no rows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, total = text_encoder(tokenizer), np.zeros(1, np.int64)
        for batch in batches:
            sizes = [len(ids) // 4 for ids in encoder.encode(batch.column(0).to_pylist())]
            here = np.bincount(np.array(sizes, np.int64), minlength=len(total))
            here[: len(total)] += total
            total = here
        lengths = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(lengths), pa.array(total[lengths])], ["n_tokens", "documents"])

    parts = docs.select(F.col(text).cast("string")).mapInArrow(count, "n_tokens long, documents long")
    return parts.groupBy("n_tokens").agg(F.sum("documents").alias("documents"))


def context_totals(histogram: DataFrame) -> DataFrame:
    """What each context limit keeps and cuts, from suffix sums over the histogram.

    One row per length that occurs, taken as the limit: documents of that length,
    ``documents_cut`` (longer ones), ``tokens_kept`` when every document is cut to
    the limit, ``tokens_cut``, and ``quantile``, the share of documents that fit.
    A limit between two rows keeps the lower row's tokens plus the difference
    times its ``documents_cut``. The window covers one row per distinct length,
    not the documents.
    """
    longer = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tokens = F.col("n_tokens") * F.col("documents")
    sums = histogram.select(
        F.col("n_tokens").alias("context_limit"),
        "documents",
        F.coalesce(F.sum("documents").over(longer), F.lit(0)).alias("documents_cut"),
        F.coalesce(F.sum(tokens).over(longer), F.lit(0)).alias("tokens_longer"),
        F.sum("documents").over(everything).alias("all_documents"),
        F.sum(tokens).over(everything).alias("all_tokens"),
    )
    cut = F.col("tokens_longer") - F.col("context_limit") * F.col("documents_cut")
    return sums.select(
        "context_limit",
        "documents",
        "documents_cut",
        (F.col("all_tokens") - cut).alias("tokens_kept"),
        cut.alias("tokens_cut"),
        (1 - F.col("documents_cut") / F.col("all_documents")).alias("quantile"),
    )
