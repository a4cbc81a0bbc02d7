"""Follow the live events of many tables as a stream.

Each message counts once, however often it is delivered. What a batch changes
is reduced to one row per key or image and committed under the batch's id, so
a batch that is repeated after a stop changes nothing.

Output folders: ``keys`` and ``counts`` (see ``snapfeed.operators.copies``),
``unusable`` and ``other_tables`` (messages set aside), each by batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snapfeed.operators import copies as C
from snapfeed.operators import feed as FD
from snapfeed.streaming.feed import _read_batches, _start, commit_batch

MESSAGE = ["feed", "partition_id", "seq_no", "enqueued_at", "body"]
EVENT = "payload struct<before: string, after: string, source: struct<schema: string, table: string>>"


def start_following(feeds: dict[str, DataFrame], tables: DataFrame, out: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Log what the events of ``feeds`` change in ``tables`` (schema, name and ``key_columns``)."""
    staging = f"{out}/_staging"
    stream = reduce(DataFrame.unionByName, (df.withColumn("feed", F.lit(name)) for name, df in feeds.items()))

    def each(batch: DataFrame, batch_id: int) -> None:
        def commit(df: DataFrame, name: str) -> None:
            commit_batch(df, f"{out}/{name}/batch_id={batch_id}", staging)

        # Stored, since four outputs are made from it and the stream's state must be read once.
        commit(FD.extracted(batch.select(*MESSAGE)).select(*MESSAGE, "op", "ts_ms", "reason"), "messages")
        messages = batch.sparkSession.read.parquet(f"{out}/messages/batch_id={batch_id}")
        event = F.from_json("body", EVENT)["payload"]
        usable = messages.where("reason IS NULL").select("*", event.alias("event")).select(
            *MESSAGE, "op", "ts_ms", "event.before", "event.after",
            F.col("event.source.schema").alias("schema_name"), F.col("event.source.table").alias("table_name"))
        known = F.broadcast(tables)  # a row for each published table
        effects = C.split_events(usable.join(known, C.TABLE))
        commit(C.key_changes(effects), "keys")
        commit(C.count_changes(effects), "counts")
        commit(messages.where("reason IS NOT NULL").select(*MESSAGE, "reason"), "unusable")
        commit(usable.join(known, C.TABLE, "left_anti").select(*MESSAGE, *C.TABLE), "other_tables")

    return _start(stream.dropDuplicates(["feed", *FD.MESSAGE_KEY]), each, checkpoint, available_now)


def current_copies(start: DataFrame, out: str) -> DataFrame:
    """The tables' rows after everything that the stream has logged in ``out``."""
    spark = start.sparkSession
    keys, counts = (_read_batches(spark, f"{out}/{name}", f"{schema}, batch_id int").drop("batch_id")
                    for name, schema in (("keys", C.KEY_CHANGES), ("counts", C.COUNT_CHANGES)))
    return C.current_rows(start, keys, counts)
