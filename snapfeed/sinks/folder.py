"""Folder output that readers never see half-written.

Each output is written by Spark into a staging folder whose name starts with
``_`` (Spark and Hadoop readers skip such paths) and then renamed into place
in one file-system operation. On HDFS and other file systems with atomic
rename the final folder appears complete or not at all; on object stores the
rename is a copy, so readers should also check the run summary.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def create(spark: SparkSession, path: str) -> None:
    """Create a folder, with its parents, unless it exists."""
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names directly inside a folder (none if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def safe_name(text: str) -> str:
    """A file-name-safe, reversible spelling of any text (``~`` and hex for others).

    A leading ``_`` or ``.`` is spelled out too: readers skip such names.
    """
    return re.sub(r"^[_.]|[^A-Za-z0-9_.\-]", lambda m: "".join(
        f"~{b:02x}" for b in m.group(0).encode("utf-8")), text)


def staging_path(final: str, staging_root: str | None = None) -> str:
    """A new staging folder: under ``staging_root`` if given, else beside ``final``."""
    if staging_root:
        return f"{staging_root.rstrip('/')}/{uuid.uuid4().hex}"
    parent = final.rstrip("/").rpartition("/")[0]
    return f"{parent}/_staging-{uuid.uuid4().hex}"


def commit(spark: SparkSession, staging: str, final: str) -> None:
    """Move a finished staging folder to its final name; refuse to overwrite."""
    fs, src = _fs(spark, staging)
    _, dst = _fs(spark, final)
    if fs.exists(dst):
        raise FileExistsError(f"{final} already exists")
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not move {staging} to {final}")


def write_lines(df: DataFrame, final: str, staging_root: str | None = None) -> None:
    """Write a one-string-column DataFrame as UTF-8 text lines, atomically."""
    staging = staging_path(final, staging_root)
    df.write.option("compression", "none").text(staging)
    commit(spark=df.sparkSession, staging=staging, final=final)


def write_table(df: DataFrame, final: str, fmt: str = "parquet",
                staging_root: str | None = None, partition_by: Sequence[str] = ()) -> None:
    """Write a DataFrame as a table folder, atomically."""
    staging = staging_path(final, staging_root)
    df.write.format(fmt).partitionBy(*partition_by).save(staging)
    commit(df.sparkSession, staging, final)


def write_small_text(spark: SparkSession, final: str, text: str) -> None:
    """Write one small text file (a summary record) atomically, without a Spark job."""
    fs, dst = _fs(spark, final)
    if fs.exists(dst):
        raise FileExistsError(f"{final} already exists")
    fs.mkdirs(dst.getParent())
    tmp_path = f"{final.rpartition('/')[0]}/_{uuid.uuid4().hex}.tmp"
    _, tmp = _fs(spark, tmp_path)
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, dst):
        raise OSError(f"could not move {tmp_path} to {final}")


def read_small_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = spark._jvm.java.io.BufferedReader(
            spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every committed line under a folder (staging folders are skipped)."""
    return spark.read.option("recursiveFileLookup", "true").text(folder)
