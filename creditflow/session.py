"""Where jobs keep their state and outputs.

Jobs write to the shared folder the cluster names in ``spark.checkpoint.dir``
(readable by every executor and surviving the loss of any of them), or to the
folder set with ``SparkContext.setCheckpointDir``; failing both, under the
session's warehouse folder. The setting is read from the session; jobs never
invent a machine-local folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir", None)
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def job_root(spark: SparkSession, *parts: str) -> str:
    """Folder for one job's outputs under the session's checkpoint folder."""
    return "/".join([checkpoint_root(spark), "creditflow", *parts])


def dataset_tag(data_dir: str) -> str:
    """Short stable name for an input location, to keep outputs of datasets apart."""
    return hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
