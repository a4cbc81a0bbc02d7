"""Ready-made jobs: each runs one operator over its whole table.

Every function takes the session and the folder that holds the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfeed.llm import (bpe, conversations, embeddings, language, licenses, line_dedup, ngram_join, packing,
                          periodic_runs, spotsigs, token_files, toxicity, warc)
from snapfeed.llm.common import in_training_part, read_table
from snapfeed.session import scratch_path


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, storing repeated payloads once, and list the records read back."""
    paths = warc.archive_pages(read_table(spark, folder, "pages"), scratch_path(spark, "archives"))
    return warc.read_archives(spark, paths).withColumnRenamed("id", "page_id")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document into power-of-two sequences of at most 2048 tokens."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def documents_from_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' ids as Arrow files and list the documents read back."""
    files = token_files.write_token_files(read_table(spark, folder, "documents"), scratch_path(spark, "tokens"))
    return token_files.read_documents(spark, files).withColumnRenamed("id", "doc_id")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids again, and give digests of both."""
    docs = read_table(spark, folder, "documents")
    ids = docs.select("doc_id", bpe.encode_text(spark, F.col("text")).alias("ids"))
    both = ids.select("doc_id", "ids", bpe.decode_ids(spark, F.col("ids")).alias("decoded"))
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label every document with the licenses that its text names or quotes."""
    found = licenses.find_licenses(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
                        F.array_min("places").cast("long").alias("first_word"),
                        F.array_max("places").cast("long").alias("last_word"),
                        F.array_join("phrase_labels", ",").alias("base_labels"),
                        F.array_join("labels", ",").alias("labels"), "score")


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """How alike each document is to the next one, and to itself with its second half replaced.

    The edited text ends in the first characters of the next document, in
    ascending order of ids, instead of its own second half.
    """
    rows, order = spotsigs.with_next(read_table(spark, folder, "documents"), "doc_id", "text")
    size = F.char_length("text")
    edited = F.concat(F.expr("left(text, char_length(text) - char_length(text) div 2)"),
                      F.expr("left(next_text, char_length(text) div 2)"))
    prints = rows.select(
        "range", "guest", "key", "text", F.col("id").alias("doc_id"), size.cast("long").alias("n_chars"),
        edited.alias("edited"), spotsigs.spot_signatures(F.col("text")).alias("own"))
    prints = prints.withColumn("following", F.lead("own").over(order)).where(~F.col("guest"))
    prints = prints.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "own", "following",
                           spotsigs.spot_signatures(F.col("edited")).alias("changed"))
    return prints.select("doc_id", "n_chars", "edited_sha256", spotsigs.as_text(F.col("own")).alias("fingerprint"),
                         spotsigs.as_text(F.col("changed")).alias("edited_fingerprint"),
                         spotsigs.likeness(F.col("own"), F.col("changed")).alias("near_edited"),
                         spotsigs.likeness(F.col("own"), F.col("following")).alias("near_next"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of 0.9 or more."""
    return ngram_join.similar_documents(read_table(spark, folder, "documents"), n=3, percent=90)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings of equal label whose cosine is 0.93 or more."""
    return embeddings.near_vectors(read_table(spark, folder, "embeddings"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language from its text."""
    docs = read_table(spark, folder, "documents")
    found = language.language_of(spark, F.col("text"), language.train(docs))
    return (docs.select("doc_id", (~in_training_part("doc_id")).alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.train(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", (~in_training_part("doc_id")).alias("held_out"),
                         toxicity.toxicity_of(spark, F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines of ten characters or more from all documents but the first that holds them."""
    found = line_dedup.drop_repeated_lines(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Each document's number of runs, its most repeated one, and digests of all runs and of the collapsed text.

    ``docs`` has ``doc_id`` and ``text``.
    """
    found = docs.select("doc_id", periodic_runs.periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    # Compared as exact fractions; of equal ones the first stays.
    most = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), most.alias("most"),
                         F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                         F.sha2("collapsed", 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", "most.start", "most.length", "most.period",
                    F.expr("1000 * most.length div most.period").alias("exponent_milli"),
                    "runs_sha256", "collapsed_sha256"))


def repair_digests(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """The repair report of each of ``conv_ids`` with a digest of the repaired text.

    A conversation without turns has nothing to repair, and its text is empty.
    """
    report, fixed = conversations.repair_conversations(turns)
    digests = conversations.text_digests(fixed)
    key = conv_ids.select("conv_id").distinct()
    for found in (report, digests):
        found = found.withColumnRenamed("conv_id", "found_id")
        key = key.join(found, key["conv_id"].eqNullSafe(found["found_id"]), "left").drop("found_id")
    return key.na.fill(0, [*conversations.COUNTS, "cost"]).na.fill("", ["audit"]).withColumn(
        "repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
