"""Fingerprints from chains of content words that follow common words.

Common words (articles, prepositions, forms of "to be") are dense in prose and
rare in menus and lists. Each one is an anchor: it and the next content words
make one signature. A document's fingerprint is the set of its signatures, and
two documents are as alike as the Jaccard similarity of their sets.

To find all pairs above a threshold, sets are partitioned by length: two sets
can only be that similar if the shorter has that share of the longer's length.
Everything is built-in column functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Common words of English, German, French and Spanish.
ANCHORS = (
    "the of and to in is that it was for on are with as be at by this from or an not have "
    "der die das und zu den von ist des sich mit dem ein eine auf nicht im für auch als "
    "le la les de et du une un que est pour qui dans par plus pas au sur ne se "
    "el los las en y del con no su al lo una como más pero sus"
).split()
CHAIN = 3


def spot_signatures(text: Column, anchors: list[str] | None = None, chain: int = CHAIN) -> Column:
    """The sorted, distinct signatures of a whole text, as an array of integers.

    The k-th anchor, at word p, is followed by the content words from number
    p - k on, so each chain is a slice of the list of content words. A text
    without anchors gets one signature for each chain of its words; a text
    without words gets an empty array, and null counts as empty.
    """
    anchors = sorted(set(ANCHORS if anchors is None else anchors))
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")

    def of(words: Column) -> Column:
        content = F.filter(words, lambda w: ~w.isin(anchors))
        spots = F.filter(F.transform(words, lambda w, i: F.when(w.isin(anchors), i)), lambda i: i.isNotNull())
        return F.struct(words.alias("words"), content.alias("content"), spots.alias("spots"))

    def chains(x: Column) -> Column:
        after = lambda at: [F.get(x["content"], at + j) for j in range(chain)]
        spotted = F.transform(x["spots"], lambda p, k: F.when(
            F.get(x["content"], p - k).isNotNull(), F.hash(F.get(x["words"], p), *after(p - k))))
        plain = F.transform(x["content"], lambda w, i: F.hash(w, *after(i + 1)[:-1]))
        return F.when(F.size(x["spots"]) > 0, spotted).otherwise(plain)

    # One-element arrays bind the intermediate lists, so that each is built once.
    bound = F.transform(F.transform(F.array(words), of), chains)
    return F.array_sort(F.array_distinct(F.array_compact(F.get(bound, F.lit(0)))))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two signature arrays; two empty ones are alike."""
    shared = F.size(F.array_intersect(a, b))
    either = F.size(a) + F.size(b) - shared
    return F.when(either == 0, 1.0).otherwise(shared / either)


def as_text(signatures: Column) -> Column:
    """A fingerprint as one string of fixed-width hexadecimal signatures."""
    return F.array_join(F.transform(signatures, lambda s: F.lpad(F.hex(s.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")), "")


def with_next(docs: DataFrame, id_col: str, text_col: str, ranges: int = 200) -> tuple[DataFrame, Window]:
    """Each document beside the next one's text, in ascending id order.

    Ids are cut into ranges of about equal size, each sorted on its own. The
    first document of a range is copied to the end of the range before, where
    it is only the next of its neighbour; the very first also follows the last.
    Returns the table with ``key``, ``guest`` (true for those copies) and
    ``next_text``, and the window that orders it. Documents without an id come
    first; equal ids are ordered by a hash of their text.
    """
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63)))
    keyed = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), key.alias("key"))
    steps = [i / ranges for i in range(1, ranges)]
    low, cuts = keyed.select("key").agg(F.min("key"), F.percentile_approx("key", steps, 10_000)).first()
    firsts = sorted({low, *cuts}) if low is not None else [0]

    def search(a: int, b: int) -> Column:
        """The number of the range among a..b-1 that holds the key."""
        if b - a == 1:
            return F.lit(a)
        mid = (a + b) // 2
        return F.when(F.col("key") < firsts[mid], search(a, mid)).otherwise(search(mid, b))

    place = search(0, len(firsts))
    before = F.when(F.col("key").isin(firsts), (place + len(firsts) - 1) % len(firsts))
    placed = keyed.select("*", F.explode(F.array_compact(F.array(
        F.struct(place.alias("range"), F.lit(False).alias("guest")),
        F.when(before.isNotNull(), F.struct(before.alias("range"), F.lit(True).alias("guest")))))).alias("at"))
    order = Window.partitionBy("range").orderBy("guest", "key", F.xxhash64("text"))
    rows = placed.select("id", "text", "key", "at.range", "at.guest")
    return rows.withColumn("next_text", F.lead("text").over(order)), order


def fingerprint_pairs(prints: DataFrame, threshold: float = 0.8) -> DataFrame:
    """All pairs of different fingerprints at least ``threshold`` alike.

    ``prints`` has ``id`` and ``signatures``. Documents with equal fingerprints
    form one class, named by its smallest id; pairs are between classes (``a``,
    ``b``, ``likeness``). Two sets of lengths m <= n can only be that alike if
    m >= threshold * n, so each set meets only those in its own length
    partition and the next, through its rarest signatures: of those, similar
    sets share at least one. Rows without an id or signatures pair with nothing.
    """
    classes = (prints.where(F.col("id").isNotNull() & (F.size("signatures") > 0))
               .groupBy("signatures").agg(F.min("id").alias("id")).withColumn("n", F.size("signatures")))
    spread = classes.select("id", "n", F.explode("signatures").alias("s"))
    common = spread.groupBy("s").agg(F.count("*").alias("df")).where("df > 1")
    rank = Window.partitionBy("id").orderBy(F.coalesce("df", F.lit(1)), "s")
    share = F.lit(threshold)
    first = (spread.join(common, "s", "left").withColumn("at", F.row_number().over(rank))
             .where((F.col("at") <= F.col("n") - F.ceil(share * F.col("n") - 1e-9) + 1) & F.col("df").isNotNull())
             .withColumn("part", F.floor(F.log(F.col("n").cast("double")) / -math.log(threshold) + 1e-9)))
    a = first.select("s", "part", F.col("id").alias("a"), F.col("n").alias("m"))
    b = first.select("s", F.explode(F.array("part", F.col("part") - 1)).alias("part"),
                     F.col("id").alias("b"), "n")
    near = (a.join(b, ["s", "part"]).where((F.col("m") < F.col("n")) | (F.col("m") == F.col("n")) & (F.col("a") < F.col("b")))
            .where(F.col("m") >= share * F.col("n") - 1e-9).select("a", "b").distinct())
    sets = classes.select("id", "signatures")
    full = (near.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
            .withColumn("likeness", likeness(F.col("x"), F.col("y"))).where(F.col("likeness") >= share - 1e-9))
    return full.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "likeness")
