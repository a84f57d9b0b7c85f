"""Tables of per-batch increments that readers sum.

Layout of one committed version folder::

    <root>/v=<n>/base/                     rows written in one step (backfill or compaction)
    <root>/v=<n>/batches/batch_id=<k>/     rows of one streaming batch

A streaming batch rewrites only its own ``batch_id`` partition, so running it
again replaces its rows. A backfill or a compaction writes a new version whose
``base`` holds every row, so readers switch from the old rows to the complete
new ones in one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditflow.sinks import versioned as V


def replace_all(spark: SparkSession, root: str, rows: DataFrame) -> int:
    """New version whose base holds ``rows`` (which carry their ``batch_id``)."""
    return V.commit_new_version(
        spark, root, lambda folder: rows.write.mode("errorifexists").parquet(f"{folder}/base")
    )


#: Stands for all batches that a compaction has folded together.
FOLDED = -1


def write_batch(spark: SparkSession, root: str, rows: DataFrame, batch_id: int, batch_column: str = "batch_id") -> None:
    """Add or replace one batch's rows in the current version; no rows replace them as well."""
    folder = V.ensure_version(spark, root)
    rows.drop(batch_column).write.mode("overwrite").parquet(f"{folder}/batches/{batch_column}={batch_id}")


def with_old_batches_folded(rows: DataFrame, batch_column: str = "batch_id") -> DataFrame:
    """Put all batches but the newest under ``FOLDED``."""
    newest = rows.agg(F.max(batch_column)).first()[0]
    return rows.withColumn(batch_column, F.when(F.col(batch_column) == newest, newest).otherwise(FOLDED).cast("long"))


def read_all(spark: SparkSession, root: str, schema: T.StructType, batch_column: str = "batch_id") -> DataFrame:
    """Every row of the current version, or an empty frame.

    Rows written for a batch id under ``batches`` take the place of the rows of
    the same batch id in ``base``, so rewriting one batch after a rebuild
    replaces that batch's rows instead of adding to them.
    """
    folder = V.current_path(spark, root)
    parts: dict[str, DataFrame] = {}
    rewritten: list[int] = []
    if folder is not None:
        fs, _ = V._fs(spark, folder)
        jvm = spark.sparkContext._jvm
        for sub in ("base", "batches"):
            p = jvm.org.apache.hadoop.fs.Path(f"{folder}/{sub}")
            if fs.exists(p):
                parts[sub] = spark.read.schema(schema).parquet(f"{folder}/{sub}").select(*schema.names)
                if sub == "batches":
                    names = [s.getPath().getName() for s in fs.listStatus(p)]
                    rewritten = [int(n.split("=")[1]) for n in names if n.startswith(f"{batch_column}=")]
    if not parts:
        return spark.createDataFrame([], schema)
    if len(parts) == 1:
        return next(iter(parts.values()))
    # A batch rewritten without rows still replaces its old ones.
    kept = parts["base"].where(~F.col(batch_column).isin(rewritten))
    return kept.unionByName(parts["batches"])
