"""Output folders that readers see either whole or not at all.

A table replaced in one step is written to a new numbered version folder
``<root>/v=<n>/``; an empty ``_COMMITTED`` marker is created once every file
is in place. Readers open the highest committed version, so a reader sees the
old or the new contents and never a mix.

Paths go through Hadoop's FileSystem API, so the same code works on a local
disk, HDFS or an object store.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

COMMITTED = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _join(*parts: str) -> str:
    return "/".join(p.rstrip("/") for p in parts)


def versions(spark: SparkSession, root: str) -> list[tuple[int, bool]]:
    """``(version, committed)`` of every version folder under ``root``, ascending."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v=") and name[2:].isdigit():
            n = int(name[2:])
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), COMMITTED)
            found.append((n, bool(fs.exists(marker))))
    return sorted(found)


def current_version(spark: SparkSession, root: str) -> int | None:
    committed = [n for n, ok in versions(spark, root) if ok]
    return committed[-1] if committed else None


def version_path(root: str, version: int) -> str:
    return _join(root, f"v={version}")


def current_path(spark: SparkSession, root: str) -> str | None:
    n = current_version(spark, root)
    return None if n is None else version_path(root, n)


def commit_new_version(spark: SparkSession, root: str, write: Callable[[str], None]) -> int:
    """Run ``write(folder)`` into a fresh version folder, then mark it committed."""
    existing = versions(spark, root)
    n = (existing[-1][0] + 1) if existing else 0
    folder = version_path(root, n)
    write(folder)
    fs, _ = _fs(spark, folder)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_join(folder, COMMITTED))
    fs.create(marker, True).close()
    return n


def replace_table(spark: SparkSession, root: str, df: DataFrame, partition_by: list[str] | None = None) -> int:
    """Replace a table in one step: new version folder, visible once complete."""

    def write(folder: str) -> None:
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(folder)

    return commit_new_version(spark, root, write)


def read_current(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """Current committed contents of a versioned table, or None when it has none."""
    path = current_path(spark, root)
    if path is None:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def ensure_version(spark: SparkSession, root: str) -> str:
    """Folder of the current version, creating an empty committed version 0 if none."""
    path = current_path(spark, root)
    if path is not None:
        return path
    n = commit_new_version(spark, root, lambda folder: _fs(spark, folder)[0].mkdirs(_fs(spark, folder)[1]))
    return version_path(root, n)


def is_committed(spark: SparkSession, root: str, version: int) -> bool:
    fs, _ = _fs(spark, root)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_join(version_path(root, version), COMMITTED))
    return bool(fs.exists(marker))


def latest_version_before(spark: SparkSession, root: str, version: int) -> int | None:
    """Highest committed version strictly below ``version``.

    Batch ids follow each other, so the previous id is checked first with one
    lookup; the folder is listed only when it is missing.
    """
    if version > 0 and is_committed(spark, root, version - 1):
        return version - 1
    earlier = [n for n, ok in versions(spark, root) if ok and n < version]
    return earlier[-1] if earlier else None


def drop_version(spark: SparkSession, root: str, version: int) -> None:
    """Delete one version folder. Callers pass only versions they wrote themselves in this run."""
    fs, p = _fs(spark, version_path(root, version))
    if fs.exists(p):
        fs.delete(p, True)
