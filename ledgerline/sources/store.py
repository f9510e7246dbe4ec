"""Atomic table publication on any Hadoop-compatible file system.

A published table is a folder ``<root>/<name>/`` holding one sub-folder per
version, ``v=<version>``. Spark's file committer writes ``_SUCCESS`` only when
the write job commits, so a version without it is an interrupted write and is
never read. Readers resolve the newest committed version; a reader therefore
sees the old or the new table, never a partial one. A rerun after a stop
writes a fresh version and leaves the abandoned one unused. Old versions are
kept (readers may still hold them); expiring them is left to the storage
retention policy.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def has_data_entries(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds at least one visible entry (not ``_``/``.`` metadata)."""
    fs, jpath, _ = _fs(spark, path)
    if not fs.exists(jpath):
        return False
    return any(not st.getPath().getName().startswith((".", "_")) for st in fs.listStatus(jpath))


def _committed_versions(spark: SparkSession, table_path: str) -> list[str]:
    fs, jpath, jvm = _fs(spark, table_path)
    if not fs.exists(jpath):
        return []
    names = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                names.append(name)
    return sorted(names)


def new_version(after: str | None = None) -> str:
    """A unique version label that sorts after ``after``, even if the clock has stepped back since."""
    earliest = int(after.split("-")[0]) + 1 if after else 0
    return f"{max(int(time.time() * 1000), earliest):015d}-{uuid.uuid4().hex[:8]}"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def publish(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None,
            version: str | None = None, note: str = "") -> str:
    """Write ``df`` as a new committed version of table ``name`` and return its path.

    The generated label sorts after all committed ones. ``note`` is added to it, and so is
    committed together with the data; ``version`` overrides the whole label.
    """
    label = version or new_version(latest_version(df.sparkSession, root, name)) + note
    path = version_path(root, name, label)
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def versions(spark: SparkSession, root: str, name: str) -> list[str]:
    """Labels of all committed versions, oldest first."""
    return [v[len(VERSION_PREFIX):] for v in _committed_versions(spark, table_path(root, name))]


def latest_version(spark: SparkSession, root: str, name: str) -> str | None:
    """Label of the newest committed version, or None."""
    return next(reversed(versions(spark, root, name)), None)


def version_path(root: str, name: str, version: str) -> str:
    return f"{table_path(root, name)}/{VERSION_PREFIX}{version}"


def latest_path(spark: SparkSession, root: str, name: str) -> str | None:
    version = latest_version(spark, root, name)
    return version_path(root, name, version) if version else None


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the newest committed version of a published table."""
    path = latest_path(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"no committed version of {name} under {root}")
    return spark.read.parquet(path)


def exists(spark: SparkSession, root: str, name: str) -> bool:
    return latest_path(spark, root, name) is not None


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs: the session's ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder the cluster can reach"
        )
    return root.rstrip("/")
