"""Prepare a document table for training: filter, remove near copies, pack.

Each stage takes the documents that the one before it kept, and all but the
last return the same columns. ``run`` applies them in order, storing each
stage's result so that a failure repeats no finished stage.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfeed.llm import language, ngram_join, packing, toxicity
from snapfeed.llm.common import read_table, stored

# Below this, a text's language is anyone's guess: two languages fit it equally well.
LEAST_CERTAIN = 0.4


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that are more likely clean than toxic; all, if too few are labelled to learn from."""
    model = toxicity.train(docs, read_table(spark, folder, "labels"))
    if not model.trained:
        warnings.warn("Too few labels to learn toxicity from: all documents are kept", stacklevel=2)
        return docs
    return docs.where(toxicity.toxicity_of(spark, F.col("text"), model) < 0.5)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents written in a language that can be told; all, if none has a language to learn from."""
    model = language.train(docs)
    if not model.languages:
        warnings.warn("No languages to learn from: all documents are kept", stacklevel=2)
        return docs
    found = language.language_of(spark, F.col("text"), model)
    return docs.where((found["lang"] != "und") & (found["score"] >= LEAST_CERTAIN))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles are 80 % alike."""
    return ngram_join.without_near_copies(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the documents into power-of-two sequences of token ids."""
    # Executors still hold memory of the stages before, so this one takes less.
    return packing.pack_documents(docs, cache_size=300_000)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of all documents that every stage kept."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
