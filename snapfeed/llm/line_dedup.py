"""Drop lines that repeat across documents.

Every line is normalised and hashed. For each hash the documents that hold it
are counted, and a line found in too many of them is dropped everywhere but in
the document with the smallest id. The lines that stay are put together again
by position. Only hashes and positions are moved to be counted; each text is
moved once, to meet the positions it loses.

All steps are built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfeed.llm.common import ascii_lower, stored

BLANKS = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case."""
    trimmed = F.btrim(line, F.lit(BLANKS))
    # lower() is much faster and the same where all characters are ASCII.
    return F.when(F.octet_length(trimmed) == F.char_length(trimmed), F.lower(trimmed)).otherwise(ascii_lower(trimmed))


def hashed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Of ``docs`` (id, version, text): each line that can count as repeated, by position and 128-bit hash."""
    lines = docs.where("id is not null").select("id", "version", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    keyed = lines.select("id", "version", "at", line_key(F.col("line")).alias("key"))
    return (keyed.where(F.char_length("key") >= min_chars)
            .select("id", "version", "at", F.xxhash64("key").alias("low"), F.xxhash64(F.lit(1), "key").alias("high")))


def without_lines(text: Column, dropped: Column) -> Column:
    """The text without the lines at the given positions."""
    def rest(lines: Column) -> Column:
        stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)
        return F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "\n")

    # The one-element array binds the lines, so that the text is split once.
    return F.get(F.transform(F.array(F.split(text, "\n")), rest), F.lit(0))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = 10, least_docs: int = 2) -> DataFrame:
    """Each row's id, its text without repeated lines, ``n_lines`` (before) and ``n_dropped``.

    Lines are the parts between line feeds, so a null or empty text is one
    empty line. Lines of at least ``min_chars`` characters that stand in
    ``least_docs`` documents or more, compared without white space at their
    ends and in lower case, stay only in the one with the smallest id, however
    often it repeats them. A document that loses all lines has an empty text.

    Rows that repeat an id are versions of one document. Rows without an id
    keep all lines and make no other document lose any. Other columns are
    ignored, and an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("version"))
    lines = hashed_lines(rows, min_chars)
    # Two documents have a line exactly if its smallest and largest id differ, which needs no second shuffle.
    often = F.min("id") < F.max("id") if least_docs == 2 else F.count_distinct("id") >= least_docs
    # Stored, so that Spark can split a line that very many documents hold when it joins.
    shared = stored(lines.groupBy("low", "high").agg(F.min("id").alias("first"), often.alias("often"))
                    .where("often").drop("often"), "repeated-lines")
    dropped = (lines.join(shared, ["low", "high"]).where("id > first")
               .groupBy("id", "version").agg(F.collect_set("at").alias("dropped")))
    n_lines = F.char_length("text") - F.char_length(F.replace("text", F.lit("\n"))) + 1
    return rows.join(dropped, ["id", "version"], "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("dropped").isNull(), F.col("text"))
        .otherwise(without_lines(F.col("text"), F.col("dropped"))).alias(text_col),
        n_lines.cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))
