"""Publish backfill events as a stream, exactly once across stops and restarts.

The events folder of a backfill (one committed sub-folder per table) is read
as a file stream, so tables committed later are picked up by the next
trigger. The sink is Spark's file sink, whose commit log in the checkpoint
and in ``_spark_metadata`` makes every input file's lines appear exactly once,
however often the job is stopped and restarted from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def events_stream(spark: SparkSession, events_folder: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # One level of table folders; staging folders live outside this folder.
    return reader.load(f"{events_folder.rstrip('/')}/*")


def start_publish(spark: SparkSession, events_folder: str, sink_folder: str, checkpoint: str,
                  max_files_per_trigger: int | None = None,
                  available_now: bool = True) -> StreamingQuery:
    """Start copying event lines to ``sink_folder``; resumes from ``checkpoint``."""
    writer = (events_stream(spark, events_folder, max_files_per_trigger)
              .writeStream.format("text").option("path", sink_folder)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_published(spark: SparkSession, sink_folder: str) -> DataFrame:
    """Lines the sink has committed (the file sink's log hides partial output)."""
    return spark.read.text(sink_folder)
