"""Keep copies of many tables current from change events that arrive in any order.

A row image is JSON text. Rows with a key follow their key's last event. Rows
without one (tables without a key, and keys with a NULL part) can't be told
apart if they are equal, so they are counted: one more for each after image,
one less for each before image. Both give the same result in whatever order,
and in whatever batches, the events come.

Every table is handled by the same expressions: its key columns are data, so
one job serves any number of tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfeed.functions.json_text import canonical_json

TABLE = ["schema_name", "table_name"]
ORDER = ["ts_ms", "seq_no", "partition_id", "feed"]
KEY_CHANGES = ("schema_name string, table_name string, key array<string>, last struct<"
               "ts_ms: bigint, seq_no: bigint, partition_id: int, feed: string>, image string")
COUNT_CHANGES = "schema_name string, table_name string, canonical string, image string, copies long"


def whole_key(key: Column) -> Column:
    """The key, or NULL if it has no columns or a part is NULL."""
    return F.when((F.size(key) > 0) & ~F.exists(key, lambda k: k.isNull()), key)


def key_of(image: Column, key_columns: Column) -> Column:
    """The key of a row image as text values; NULL if it can't tell a row from others."""
    # The one-element array binds the parsed image, so that it is parsed once.
    return whole_key(F.get(F.transform(F.array(F.from_json(image, "map<string, string>")), lambda values: F.transform(
        key_columns, lambda k: F.try_element_at(values, k))), F.lit(0)))


def split_events(events: DataFrame) -> DataFrame:
    """What each event does to single rows: one row of ``key``, ``image`` and ``copies`` for each effect.

    ``events`` has the table, its ``key_columns``, ``op``, the images and the
    columns of ``ORDER``. A keyed effect has a NULL image if it removes the row.
    """
    before = F.when(F.col("op") != "c", F.col("before"))
    after = F.when(F.col("op") != "d", F.col("after"))
    keyed = events.select(*TABLE, F.struct(*ORDER).alias("last"), before.alias("before"), after.alias("after"),
                          key_of(before, F.col("key_columns")).alias("old_key"),
                          key_of(after, F.col("key_columns")).alias("new_key"))

    def effect(key: Column, image: Column, copies: int) -> Column:
        return F.struct(key.alias("key"), image.alias("image"), F.lit(copies).cast("long").alias("copies"))

    gone = F.when(F.col("before").isNotNull() & ~F.coalesce(F.col("old_key") == F.col("new_key"), F.lit(False)), effect(
        F.col("old_key"), F.when(F.col("old_key").isNull(), F.col("before")), -1))
    come = F.when(F.col("after").isNotNull(), effect(F.col("new_key"), F.col("after"), 1))
    return keyed.select(*TABLE, "last", F.inline(F.filter(F.array(gone, come), lambda e: e.isNotNull())))


def key_changes(effects: DataFrame) -> DataFrame:
    """The last image of each key, NULL if its row was removed."""
    last = effects.where("key IS NOT NULL").groupBy(*TABLE, "key").agg(
        F.max("last").alias("last"), F.max_by(F.struct("image"), "last").alias("row"))
    return last.select(*TABLE, "key", "last", "row.image")


def counted(rows: DataFrame) -> DataFrame:
    """How many rows each distinct image stands for, summed over ``copies``."""
    return rows.groupBy(*TABLE, "canonical").agg(F.min("image").alias("image"), F.sum("copies").alias("copies"))


def count_changes(effects: DataFrame) -> DataFrame:
    """By how much the number of each image without a key changes."""
    return counted(effects.where("key IS NULL").select(*TABLE, canonical_json(F.col("image")).alias("canonical"), "image", "copies"))


def current_rows(start: DataFrame, keys: DataFrame, counts: DataFrame) -> DataFrame:
    """Each table's distinct row images and how many rows hold them.

    ``start`` has the tables' first rows: ``key`` and ``image``. ``keys`` and
    ``counts`` hold the changes of any number of batches.
    """
    last = keys.groupBy(*TABLE, "key").agg(F.max_by(F.struct("image"), "last").alias("row"))
    held = start.where("key IS NOT NULL").groupBy(*TABLE, "key", "image").agg(F.count(F.lit(1)).alias("copies"))
    kept = held.join(last, [*TABLE, "key"], "left_anti").select(*TABLE, "image", "copies")
    new = last.where("row.image IS NOT NULL").select(*TABLE, "row.image", F.lit(1).cast("long").alias("copies"))
    loose = start.where("key IS NULL").select(
        *TABLE, canonical_json(F.col("image")).alias("canonical"), "image", F.lit(1).cast("long").alias("copies"))
    left = counted(loose.unionByName(counts)).where("copies > 0").select(*TABLE, "image", "copies")
    return kept.unionByName(new).unionByName(left)
