"""Helpers the operators share: stored intermediate tables and text columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfeed.session import scratch_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table into the shared scratch folder and read it back.

    Later jobs then start from files that outlive any executor, instead of
    recomputing the lineage or depending on cached blocks.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """The text with A-Z in lower case and every other character as it is."""
    return F.translate(text, UPPER, LOWER)


def in_training_part(id_col: str) -> Column:
    """True for four of five documents; the fifth is held out of every training."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 != 0, F.lit(True))


def text_key(text: str) -> Column:
    """A 64-bit hash of a text column; null for null."""
    return F.when(F.col(text).isNotNull(), F.xxhash64(text)).alias("key")


def labelled_sample(keyed: DataFrame, texts: DataFrame, per_label: int) -> list[tuple[str, object]]:
    """``per_label`` distinct texts of each label, or all where there are fewer.

    ``keyed`` has a row's ``id``, the ``key`` of its text (``text_key``) and its
    ``label``; ``texts`` has ``id`` and ``text``. Those with the smallest keys
    are chosen, so the sample is the same on every run and each text counts once
    however often it was copied. No text moves before it is chosen.
    """
    keyed = keyed.dropna()
    counts = keyed.groupBy("label").agg(F.count_distinct("key").alias("texts")).collect()  # a row a label
    # Keys are spread evenly over all 64-bit integers; a few more than needed are cut off below.
    highest = {r["label"]: min(2**64 - 1, 2**64 * 6 * (per_label + 50) // (5 * r["texts"])) - 2**63 for r in counts if r["texts"]}
    low = F.lit(False)
    for label, most in highest.items():
        low = low | ((F.col("label") == label) & (F.col("key") <= most))
    found = keyed.where(low).groupBy("label", "key").agg(F.min("id").alias("id")).collect()
    chosen = [r for label in highest for r in sorted((r for r in found if r["label"] == label), key=lambda r: r["key"])[:per_label]]
    if not chosen:
        return []
    spark = texts.sparkSession
    wanted = spark.createDataFrame([(r["id"], r["key"]) for r in chosen], texts.select("id", text_key("text")).schema).distinct()
    rows = (texts.withColumn("key", text_key("text")).join(F.broadcast(wanted.toDF("id", "key")), ["id", "key"], "left_semi")
            .groupBy("key").agg(F.any_value("text").alias("text")).collect())
    text_of = {r["key"]: r["text"] for r in rows}
    return sorted((text_of[r["key"]], r["label"]) for r in chosen)
