"""Exact Jaccard join of documents on word n-grams, with adaptive prefixes.

Every document's n-grams are put in one global order, rare ones first. If two
sets overlap in at least ``need`` n-grams, then for any k up to ``need`` their
first ``size - need + k`` n-grams share at least k. A longer prefix (larger k)
costs more index rows but demands more evidence before two sets are compared.
Each document picks the k that its own n-grams' estimated frequencies make
cheapest, and a pair is held to the smaller k of the two. Where the shared
n-grams stand tells how many more can follow, which rules out most other pairs.

Groups of copies would make every pair of them a candidate. So documents with
the same words are joined as one. Then each document is compared with a few
others: of the smallest ids under each of its n-grams, those it shares most
with. All pairs that this leaves in different components go through the full
join. The components are the same as
those of all links.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from snapfeed.llm.common import stored
from snapfeed.llm.components import connected_components

BUCKETS = 1 << 18
LONGEST_K = 8
FIRSTS = 3  # smallest ids that a document is compared with ahead of the full join
COMPARISON = 2  # cost of comparing a candidate, in index rows
MIX = np.uint64(0x9E3779B97F4A7C15)


def gram_sets(texts: pa.Array, n: int) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Each text's words and the hashes of its distinct word n-grams.

    Words lie between ASCII white space; A-Z count as lower case. A shorter
    text is one n-gram, a null or empty one has none.
    """
    for text in texts.cast(pa.binary()):
        words = (text.as_py() or b"").lower().split()
        hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
        count = max(1, len(words) - n + 1) if words else 0
        grams = np.zeros(count, np.uint64)
        for k in range(min(n, len(words))):
            grams = grams * MIX + hashes[k:k + count]
        yield words, np.unique(grams).view(np.int64)


def lists_of(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int64), *arrays])))


def words_key(words: list[bytes]) -> bytes:
    """Equal for texts that differ in white space and case only."""
    return md5(b" ".join(words), usedforsecurity=False).digest()


def keyed_sizes(text: Column, n: int) -> Column:
    """Each text's key and its number of distinct n-grams."""
    @F.arrow_udf("key binary, n_shingles long")
    def measure(texts: pa.Array) -> pa.Array:
        found = [(words_key(words), len(grams)) for words, grams in gram_sets(texts, n)]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.binary()),
                                           pa.array([f[1] for f in found], pa.int64())], ["key", "n_shingles"])

    return measure(text)


def shingles_of(text: Column, n: int) -> Column:
    """Hashes of each text's distinct n-grams."""
    @F.arrow_udf(T.ArrayType(T.LongType()))
    def shingles(texts: pa.Array) -> pa.Array:
        return lists_of([grams for _, grams in gram_sets(texts, n)])

    return shingles.asNondeterministic()(text)  # as in rare_prefix


def bucket_counts(texts: DataFrame, n: int) -> np.ndarray:
    """How many n-grams of all documents fall into each of a fixed number of hash buckets.

    An estimate of how common an n-gram is. Any estimate gives a valid order.
    """
    def count(batches):
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, grams in gram_sets(batch.column(0), n):
                np.add.at(total, grams & (BUCKETS - 1), 1)
        used = np.flatnonzero(total)
        yield pa.record_batch({"bucket": used, "n": total[used]})

    rows = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(BUCKETS, np.int64)
    out[rows.column("bucket").to_numpy()] = rows.column("n").to_numpy()
    return out


def overlap_needed(size: Column, percent: int) -> Column:
    return F.ceil(size * percent / 100)


def choose_prefix(costs: np.ndarray, need: int) -> int:
    """The k whose index rows and expected candidates cost least.

    ``costs`` are the estimated frequencies in global order. A candidate takes
    k rows, so the rows of a k-prefix hold at most a k-th as many candidates.
    """
    ks = np.arange(1, min(LONGEST_K, need) + 1)
    rows = np.cumsum(costs)[len(costs) - need + ks - 1]
    return int(ks[np.argmin(rows * (1 + COMPARISON / ks))])


def rare_prefix(text: Column, counts, n: int, percent: int) -> Column:
    """Each text's key, its set's size, and the set's prefix in global order, whose length tells k."""
    @F.arrow_udf("key binary, size int, prefix array<bigint>")
    def prefix(texts: pa.Array) -> pa.Array:
        common = counts.value
        usual = int(np.median(common))
        keys, sizes, out = [], [], []
        for words, grams in gram_sets(texts, n):
            keys.append(words_key(words))
            sizes.append(len(grams))
            if len(grams):
                often = common[grams & (BUCKETS - 1)]
                order = np.argsort(often, kind="stable")  # of equally common ones, by hash
                need = -(-len(grams) * percent // 100)
                k = choose_prefix(np.maximum(often[order] - usual, 0) + 1, need)
                grams = grams[order[:len(grams) - need + k]]
            out.append(grams)
        return pa.StructArray.from_arrays([pa.array(keys, pa.binary()), pa.array(sizes, pa.int32()), lists_of(out)],
                                          ["key", "size", "prefix"])

    # Spark repeats a deterministic function to filter its results ahead of a join, which here costs more than it saves.
    return prefix.asNondeterministic()(text)


def linked(pairs: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough, compared in full.

    Only texts that occur in a pair are cut into n-grams again. The sets of the
    ``b`` texts go where that of their ``a`` text is, so each moves once a pair.
    """
    def sets(side: str) -> DataFrame:
        wanted = stored(pairs.select(F.col(side).alias("node")).distinct(), "compared")
        return texts.join(wanted, "node", "left_semi").select(F.col("node").alias(side), shingles_of(F.col("text"), n).alias(side * 2))

    full = (sets("b").join(pairs, "b").join(sets("a"), "a")
            .withColumn("both", F.size(F.array_intersect("aa", "bb"))))
    return full.where(100 * F.col("both") >= percent * (F.size("aa") + F.size("bb") - F.col("both"))).select("a", "b")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      n: int = 5, percent: int = 80) -> DataFrame:
    """Each row's id, ``n_shingles`` and ``component_id``.

    Two documents link when their sets of word n-grams have a Jaccard
    similarity of at least ``percent``. The component is the smallest id
    reachable by links. Null and empty texts have no n-grams and link with
    nothing; so do rows without an id, whose component is null. Rows that
    repeat an id are versions of one document and share its links. Ids are
    integers; other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("node"), F.col(text_col).alias("text"))
    rows = stored(texts.select(F.col("node").alias("id"), keyed_sizes(F.col("text"), n).alias("own")).select("id", "own.*"),
                  "rows")
    # Texts that share an id are numbered, so that few bytes tell them apart.
    classes = stored(rows.where("n_shingles > 0 and id is not null").groupBy("key").agg(F.min("id").alias("node"))
                     .withColumn("version", F.row_number().over(Window.partitionBy("node").orderBy("key"))), "classes")

    counts = spark.sparkContext.broadcast(bucket_counts(texts.select("text"), n))  # of a fixed size
    prefixes = (texts.where("node is not null")
                .select("node", rare_prefix(F.col("text"), counts, n, percent).alias("own")).select("node", "own.*"))
    slack = F.col("size") - overlap_needed(F.col("size"), percent)
    index = (prefixes.join(classes, ["node", "key"]).dropDuplicates(["node", "key"])
             .select("node", "version", "size", (F.size("prefix") - slack).cast("int").alias("k"),
                     F.posexplode("prefix").alias("at", "gram")))
    by_gram = Window.partitionBy("gram")
    shared = stored(index.withColumn("first", F.min("node").over(by_gram))
                    .withColumn("last", F.max("node").over(by_gram)).where("first < last").drop("last"), "shared")

    closest = Window.partitionBy("b").orderBy(F.desc("n"), "a")
    near_first = stored(shared.where("first < node").groupBy(F.col("first").alias("a"), F.col("node").alias("b"))
                        .agg(F.count("*").alias("n"), F.min("k").alias("k")).where("n >= least(k, 2)")
                        .withColumn("at", F.row_number().over(closest)).where(F.col("at") <= FIRSTS)
                        .select("a", "b"), "pairs")
    links = stored(linked(near_first, texts, n, percent), "links")
    groups = stored(connected_components(links), "groups")

    by_group = (shared.drop("first").join(groups, "node", "left")
                .withColumn("component", F.coalesce("component", "node"))
                .withColumn("low", F.min("component").over(by_gram))
                .withColumn("high", F.max("component").over(by_gram)).where("low < high").drop("low", "high")
                .withColumn("grams", F.count("*").over(Window.partitionBy("node"))))
    fields = ("node", "version", "size", "k", "at", "component", "grams")
    a, b = (by_group.select("gram", *(F.col(c).alias(c + side) for c in fields)) for side in ("_a", "_b"))
    k = F.least("k_a", "k_b")
    # Similar sets of these two sizes share more than either size alone tells, so shorter prefixes do.
    need = F.ceil((F.col("size_a") + F.col("size_b")) * percent / (100 + percent))
    in_prefix = [F.col("at" + x) < F.col("size" + x) - need + k for x in ("_a", "_b")]
    # Both sets are in one order, so after the last n-gram they share here, only what follows it can still be shared.
    most = F.count("*") + F.least(*(F.max(F.col("size" + x) - 1) - F.max("at" + x) for x in ("_a", "_b")))
    across = (a.join(b, "gram").where("node_a < node_b and component_a != component_b")
              .where(in_prefix[0] & in_prefix[1] & (F.least("grams_a", "grams_b") >= k)
                     & (100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")))
              .groupBy(F.col("node_a").alias("a"), F.col("node_b").alias("b"), "version_a", "version_b")
              .agg(F.count("*").alias("n"), F.max(k).alias("k"), most.alias("most"),
                   F.max(F.col("size_a") + F.col("size_b")).alias("sizes"))
              .where((F.col("n") >= F.col("k")) & ((100 + percent) * F.col("most") >= percent * F.col("sizes")))
              .select("a", "b"))
    across = stored(across.join(near_first, ["a", "b"], "left_anti"), "pairs")
    if not across.isEmpty():
        more = stored(linked(across, texts, n, percent), "links")
        if not more.isEmpty():
            groups = stored(connected_components(more.union(groups.toDF("a", "b"))), "groups")
    named = stored(classes.join(groups, "node", "left")
                   .select("key", F.coalesce("component", "node").alias("component_id")), "components")
    return (rows.join(named, "key", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when((F.col("n_shingles") > 0) & F.col("id").isNotNull(), F.col("component_id"))
                    .otherwise(F.col("id")).alias("component_id")))


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        n: int = 5, percent: int = 80) -> DataFrame:
    """The documents, with one of each group of near copies: that with the smallest id.

    Different texts that share an id, or have none, count as documents of their
    own, so none is lost without a copy that stays. Of rows that repeat both id
    and text one stays. Null, empty and blank texts stay, one for each id.
    """
    own_id, text = F.col(id_col).cast("long"), F.col(text_col)
    keyed = docs.withColumn("__text", F.xxhash64(text_col))
    # Ids that stand for several texts; usually none.
    shared = stored(keyed.where(own_id.isNotNull()).groupBy(own_id.alias("__id"))
                    .agg(F.min("__text").alias("__first"), F.max("__text").alias("__last"))
                    .where("__first < __last").drop("__last"), "shared-ids")
    alone = F.col("__first").isNull() | (F.col("__first") == F.col("__text"))
    named = keyed.join(shared, own_id == F.col("__id"), "left").withColumn(
        "__own", F.when(own_id.isNotNull() & alone, own_id).otherwise(F.xxhash64(own_id, F.lit(id_col), "__text")))
    groups = similar_documents(named.select("__own", text.alias("text")), "__own", "text", n, percent)
    kept = stored(groups.where("__own = component_id").select("__own").distinct(), "kept")
    return named.join(kept, "__own", "left_semi").dropDuplicates(["__own"]).select(docs.columns)
