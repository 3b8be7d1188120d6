"""Folder checks on the cluster's filesystem (HDFS, S3, local), through Hadoop's API."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its success marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def files_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly in ``path`` (empty when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isFile())


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_new(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file in one step: readers see all of it or nothing.

    Fails when the file exists, so of two writers of one name only one wins.
    """
    fs, hpath = _fs(spark, path)
    unfinished = hpath.suffix(f".{uuid.uuid4().hex[:8]}.tmp")
    stream = fs.create(unfinished, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    if fs.exists(hpath) or not fs.rename(unfinished, hpath):
        raise FileExistsError(f"{path} was written by another run")


def fingerprint(spark: SparkSession, path: str) -> list:
    """What tells a changed input from an unchanged one: path, bytes, files and time of change."""
    fs, hpath = _fs(spark, path)
    found = []
    for status in fs.globStatus(hpath) or []:
        inside = fs.getContentSummary(status.getPath())
        found.append([str(status.getPath()), inside.getLength(), inside.getFileCount(), status.getModificationTime()])
    return found


def stream_id(spark: SparkSession, checkpoint: str) -> str | None:
    """The id that Spark gave to the streaming query of a checkpoint folder; None for a new one."""
    path = f"{checkpoint.rstrip('/')}/metadata"
    return json.loads(read_text(spark, path))["id"] if exists(spark, path) else None


def claim_output(spark: SparkSession, root: str, checkpoint: str) -> None:
    """Bind a streaming job's output to its checkpoint; fail when it belongs to another.

    A new checkpoint starts over from the first record, so on an old output
    it would count everything twice.
    """
    root = root.rstrip("/")
    owners = [n.removeprefix("owner-") for n in files_in(spark, root) if n.startswith("owner-")]
    current = stream_id(spark, checkpoint)
    if current is None and not owners and child_dirs(spark, root):
        raise ValueError(f"{root} holds the output of an earlier run; choose a new folder")
    if owners and current not in owners:
        raise ValueError(f"{root} belongs to another checkpoint than {checkpoint}; choose a new folder")
    if current and not owners:
        write_new(spark, f"{root}/owner-{current}", "")
