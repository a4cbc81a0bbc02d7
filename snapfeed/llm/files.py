"""Files that tasks write and read themselves, in a folder all executors share."""

from __future__ import annotations

import os

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path there."""
    return fs.FileSystem.from_uri(path if ":/" in path else os.path.abspath(path))


def one_task_each(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A table with one partition for each row, for tasks that each handle a file."""
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, max(1, len(rows))), schema)
