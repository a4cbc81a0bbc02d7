"""Near-duplicate vectors through learned binary codes and exact comparison.

Iterative quantisation learns a rotation after which the signs of a vector's
components make a balanced binary code: every bit splits the data about in
half, and near vectors differ in few bits. Codes are cut into short parts, each
with a hash table of its own. Vectors that agree in any part meet in that table
and are compared by their original components.

Codes are taken from the centre of all vectors. The nearer a vector is to it,
the more tables its links need; those too near for any number of tables are all
compared with each other.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfeed.llm.common import stored
from snapfeed.llm.components import connected_components

SAMPLE = 10_000  # vectors that the rotations are learned from
BLOCK = 1500  # most vectors on one side of a comparison
MISSED = 0.001  # expected share of links at the threshold that no table finds
MOST_TABLES = 256


def learn_rotation(vectors: np.ndarray, seed: int, rounds: int = 30) -> np.ndarray:
    """The rotation that brings centred vectors nearest to the corners of a cube."""
    rng = np.random.default_rng(seed)
    turn = np.linalg.qr(rng.normal(size=(vectors.shape[1],) * 2))[0]
    for _ in range(rounds):
        u, _, v = np.linalg.svd(np.sign(vectors @ turn).T @ vectors)
        turn = (u @ v).T
    return turn


def tables_needed(radius: np.ndarray, bits: int, threshold: float) -> np.ndarray:
    """Tables that find a link of a vector this far from the centre with one no farther out.

    Seen from the centre, a link at the threshold spans a wider angle the
    nearer its ends are, and wider angles need more tables. Infinite where the
    angle has no bound.
    """
    reach = math.sqrt(max(0.0, 2 - 2 * threshold))  # length of such a link
    bounded = radius > reach
    angle = np.arcsin(reach / np.where(bounded, radius, np.inf))
    agree = np.minimum((1 - angle / math.pi) ** bits, 1 - MISSED)
    return np.where(bounded, np.ceil(math.log(MISSED) / np.log1p(-agree)), np.inf)


def plan_tables(radius: np.ndarray, rows: int, dim: int, threshold: float) -> tuple[int, int]:
    """Bits in a code part, and the number of tables, for so many vectors.

    ``radius`` has a sample's distances from the centre. Longer parts make
    smaller buckets, but miss more links, for which more tables make up.
    Vectors that need more than ``tables`` are to be compared with each other.
    """
    most = min(dim, 16, max(6, math.ceil(math.log2(max(rows, 2) / 200))))
    plans = []
    for bits in range(min(6, most), most + 1):
        need = tables_needed(radius, bits, threshold)
        inner = need > min(MOST_TABLES, 1 << bits)
        tables = int(need[~inner].max(initial=0))
        cost = (np.minimum(need, tables).mean() * (1 + rows / (1 << bits) / BLOCK)
                + inner.mean() ** 2 * rows / BLOCK)
        plans.append((cost, bits, tables))
    return min(plans)[1:]


def compare(group: pd.DataFrame, threshold: float, table: int) -> pd.DataFrame:
    """Links among one block's vectors, or between its two sides.

    Gives each linked vector its ``links`` (copies counted) and the smallest id
    it is connected to here. A pair that already met in an earlier table is not
    counted again.
    """
    group = group.sort_values("id")
    ids, copies, side = group["id"].to_numpy(), group["copies"].to_numpy(), group["side"].to_numpy()
    vectors = np.stack(group["unit"].to_numpy())
    near = vectors @ vectors.T >= threshold
    np.fill_diagonal(near, False)
    if side.max() > 0:
        near &= side[:, None] != side[None, :]
    if near.any() and table:
        codes = np.stack(group["codes"].to_numpy())
        new = near.copy()
        for earlier in range(table):
            new &= codes[:, earlier][:, None] != codes[:, earlier][None, :]
    else:
        new = near
    label = np.arange(len(ids))
    for _ in range(len(ids)):
        least = np.minimum(label, np.where(near, label[None, :], len(ids)).min(axis=1, initial=len(ids)))
        least = least[least]
        if (least == label).all():
            break
        label = least
    keep = near.any(axis=1)
    return pd.DataFrame({"id": ids, "links": new @ copies, "root": ids[label]})[keep]


def near_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label", threshold: float = 0.93) -> DataFrame:
    """Each row's id, ``n_links``, ``component_id`` and ``kept``.

    Vectors link when their labels are equal and their cosine is at least
    ``threshold``, in double precision. Vectors that are null or zero, or hold
    null or non-finite components, link with nothing; nor do rows with a null
    label or id. Vectors of another length than most are compared among
    themselves. Equal vectors are compared once, and counted as often as they
    occur. Ids are integers; other columns are ignored.
    """
    spark = table.sparkSession
    vector = F.col(vector_col).cast("array<double>")
    sound = (F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists(vector, lambda x: x != 0))
    rows = stored(table.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
        F.when(sound & F.col(label_col).isNotNull() & F.col(id_col).isNotNull(), vector).alias("vector"))
        .withColumn("key", F.when(F.col("vector").isNotNull(), F.sha1(F.concat_ws(
            ",", F.col("label"), F.col("vector").cast("string"))))), "vectors")
    classes = stored(rows.where("key is not null").groupBy("key", "label", "vector")
                     .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
                     .withColumn("dim", F.size("vector")), "classes")
    sizes = classes.groupBy("dim").count().collect()
    found = [_links(classes.where(F.col("dim") == r["dim"]), r["dim"], r["count"], threshold) for r in sizes]
    if found:
        links = found[0]
        for more in found[1:]:
            links = links.union(more)
        links = stored(links, "links")
        groups = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
        counts = links.groupBy("id").agg(F.sum("links").alias("links"))
        named = stored(classes.select("key", "id", "copies").join(counts, "id", "left")
                       .join(groups.withColumnRenamed("node", "id"), "id", "left")
                       .select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"),
                               F.coalesce("component", "id").alias("component")), "named")
        rows = rows.join(named, "key", "left")
    else:
        rows = rows.withColumns({"n": F.lit(0), "component": F.col("id")})
    component = F.coalesce("component", "id")
    return rows.select(F.col("id").alias(id_col), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
                       component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def _links(classes: DataFrame, dim: int, rows: int, threshold: float) -> DataFrame:
    """Link counts and local roots of vectors of one length, from every table."""
    sample = np.array([r[0] for r in classes.orderBy(F.xxhash64("key")).limit(SAMPLE).select("vector").collect()])
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    centre = sample.mean(axis=0) if rows > 1 else np.zeros(dim)
    bits, tables = plan_tables(np.linalg.norm(sample - centre, axis=1), rows, dim, threshold)
    per_turn = max(1, dim // bits)
    turns = np.hstack([np.empty((dim, 0)), *(learn_rotation(sample - centre, seed)[:, :per_turn * bits]
                                             for seed in range(math.ceil(tables / per_turn)))])[:, :tables * bits]
    weights = 1 << np.arange(bits)

    def encode(parts):
        for part in parts:
            if len(part):
                unit = np.stack(part["vector"].to_numpy())
                unit = unit / np.abs(unit).max(axis=1, keepdims=True)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                codes = (((unit - centre) @ turns > 0).reshape(len(unit), tables, bits) @ weights).astype(np.int32)
                # One more table, with a single bucket, is for vectors that need more tables than there are.
                codes = np.hstack([codes, np.zeros((len(unit), 1), np.int32)])
                need = tables_needed(np.linalg.norm(unit - centre, axis=1), bits, threshold)
                used = np.minimum(need, tables + 1).astype(int)
                yield pd.DataFrame({"id": part["id"], "label": part["label"], "copies": part["copies"],
                                    "unit": list(unit), "codes": [c[:n] for c, n in zip(codes, used, strict=True)]})

    coded = stored(classes.select("id", "label", "copies", "vector").mapInPandas(
        encode, "id long, label string, copies long, unit array<double>, codes array<int>"), "codes")
    # Large buckets are cut into slices; each pair of slices is compared on its own.
    places = coded.select("id", "label", F.posexplode("codes").alias("t", "code"))
    large = stored(places.groupBy("label", "t", "code").agg(F.count("*").alias("n")).where("n > 1")
                   .withColumn("slices", F.ceil(F.col("n") / BLOCK).cast("int")).drop("n"), "buckets")
    entries = (coded.select("*", F.posexplode("codes").alias("t", "code")).join(large, ["label", "t", "code"])
               .withColumn("slice", F.pmod(F.xxhash64("id"), F.col("slices")).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
               .select("id", "copies", "unit", F.slice("codes", F.lit(1), F.col("t")).alias("codes"), "label", "t", "code",
                       F.least("slice", "other").alias("low"), F.greatest("slice", "other").alias("high"),
                       F.when(F.col("slice") > F.col("other"), 1).otherwise(0).alias("side")))

    def block(key, group):
        crossing = key[3] != key[4]
        if crossing and group["side"].nunique() < 2:
            return pd.DataFrame({"id": [], "links": [], "root": []})
        return compare(group, threshold, int(key[1]))

    return entries.groupBy("label", "t", "code", "low", "high").applyInPandas(block, "id long, links long, root long")
