"""Reconciliation and estimation over snapshot pairs and their change rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapfeed.functions.encode import floor_div
from snapfeed.names import qcol
from snapfeed.operators.compare import (
    comparable, comparable_struct, differs, value_differs,
)
from snapfeed.operators.diff import (
    _key_names, _matched, diff_keyed, image, null_key_salt,
    signed_counts, split_repeated, NEW_SIDE, OLD_SIDE,
)
from snapfeed.session import checkpoint_root

# -- replay ------------------------------------------------------------------


def _comparable_cols(src: Column | None, fields: list[T.StructField],
                     source_types: dict[str, str]) -> list[Column]:
    out = []
    for f in fields:
        c = qcol(f.name) if src is None else src.getField(f.name)
        out.append(comparable(c, f.dataType, source_types.get(f.name)).alias(f.name))
    return out


def replay_check(old: DataFrame, new: DataFrame, changes: DataFrame,
                 source_types: dict[str, str] | None = None) -> DataFrame:
    """One row: snapshot and image counts, and whether old - before + after == new.

    Rows are compared as multisets, NULLs equal and JSON by its parsed form,
    with one signed aggregation over the four inputs.
    """
    st = source_types or {}
    fields = list(new.schema.fields)

    def tagged(df: DataFrame, src: Column | None, w: int, tag: str) -> DataFrame:
        cols = _comparable_cols(src, fields, st)
        return df.select(*cols, F.lit(w).alias("__w"), F.lit(tag).alias("__tag"))

    # Both images of a change row come out of one pass over the change rows.
    images = changes.select(F.inline(F.array(
        F.struct(F.col("before").alias("img"), F.lit(-1).alias("__w"), F.lit("before").alias("__tag")),
        F.struct(F.col("after").alias("img"), F.lit(1).alias("__w"), F.lit("after").alias("__tag")))))
    images = images.where(F.col("img").isNotNull()).select(
        *_comparable_cols(F.col("img"), fields, st), "__w", "__tag")
    u = reduce(lambda a, b: a.unionByName(b), [
        tagged(old, None, 1, "old"), images, tagged(new, None, -1, "new")])
    per_row = u.groupBy(*[qcol(f.name) for f in fields]).agg(
        F.sum("__w").alias("__s"),
        *[F.count_if(F.col("__tag") == t).alias(f"__{t}") for t in ("old", "new", "before", "after")])
    return per_row.agg(
        *[F.coalesce(F.sum(f"__{t}"), F.lit(0)).cast("long").alias(name) for t, name in (
            ("old", "old_rows"), ("new", "new_rows"), ("before", "before_images"), ("after", "after_images"))],
        (F.count_if(F.col("__s") != 0) == 0).alias("matches"))


# -- merge -------------------------------------------------------------------


def merge_changes(target: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Apply keyed change rows to a target table: c and u upsert, d removes.

    Keys must be non-NULL (a NULL key never matches). Merging the same changes
    into the result again changes nothing.
    """
    img_key = [F.coalesce(F.col("after").getField(k), F.col("before").getField(k)).alias(a)
               for k, a in zip(keys, _key_names(keys))]
    c = changes.select(*img_key, "op", "after")
    t = target.select(*[qcol(k).alias(a) for k, a in zip(keys, _key_names(keys))],
                      image(target.columns).alias("__row"))
    j = t.join(c, _key_names(keys), "full_outer")
    row = F.when(F.col("op").isin("c", "u"), F.col("after")).otherwise(F.col("__row"))
    kept = j.where(F.coalesce(F.col("op"), F.lit("")) != "d").select(row.alias("__r"))
    return kept.where(F.col("__r").isNotNull()).select(
        *[F.col("__r").getField(c).alias(c) for c in target.columns])


# -- journal totals ------------------------------------------------------------


def journal_totals(old: DataFrame, new: DataFrame, account: str = "account_id",
                   amount: str = "amount", source_types: dict[str, str] | None = None,
                   result_type: str = "decimal(28,2)") -> DataFrame:
    """Per account: totals of both snapshots and of inserted and deleted rows.

    The multiset diff gives, per distinct row, old count m and new count n;
    the totals follow without expanding any row: old = Σ m·amount, new =
    Σ n·amount, inserted = Σ max(n-m, 0)·amount, deleted = Σ max(m-n, 0)·amount.
    """
    sc = signed_counts(old, new, source_types)
    amt = qcol(amount)

    def times(cnt: Column) -> Column:
        return cnt.cast("decimal(20,0)") * amt

    zero = F.lit(0).cast(result_type)
    per = sc.groupBy(qcol(account)).agg(
        F.sum(times(F.col("__old"))).alias("old_total"),
        F.sum(times(F.col("__new"))).alias("new_total"),
        F.sum(times(F.greatest(F.col("__new") - F.col("__old"), F.lit(0)))).alias("inserted_total"),
        F.sum(times(F.greatest(F.col("__old") - F.col("__new"), F.lit(0)))).alias("deleted_total"))
    return per.select(qcol(account), *[F.coalesce(F.col(c).cast(result_type), zero).alias(c)
                                       for c in ("old_total", "new_total", "inserted_total",
                                                 "deleted_total")])


def top_changed_accounts(old: DataFrame, new: DataFrame, k: int = 10,
                         account: str = "account_id",
                         source_types: dict[str, str] | None = None) -> DataFrame:
    """The ``k`` accounts with most journal rows added or removed (ties: smaller id)."""
    per = (signed_counts(old, new, source_types)
           .groupBy(qcol(account))
           .agg(F.sum(F.abs(F.col("__new") - F.col("__old"))).cast("long").alias("changes"))
           .where(F.col("changes") > 0))
    top = per.orderBy(F.col("changes").desc(), qcol(account).asc()).limit(k)
    # The window sees at most k rows: the limit above is a top-k, not a sort.
    rank = F.row_number().over(Window.orderBy(F.col("changes").desc(), qcol(account).asc()))
    return top.select(rank.cast("int").alias("rank"), qcol(account), "changes")


# -- range reconciliation --------------------------------------------------------


def bucket_compare(old: DataFrame, new: DataFrame, key: str, bucket_width: int,
                   compare: list[str] | None = None,
                   source_types: dict[str, str] | None = None) -> DataFrame:
    """Per key range of ``bucket_width``: row counts and whether any row changed.

    Each side is reduced to a few numbers per range before anything is
    shuffled: its rows and two 64-bit hashes over them. Keys must be unique. A
    NULL key never matches, so the range of such rows always differs.
    """
    compare = [c for c in new.columns if c != key] if compare is None else compare

    def ranges(df: DataFrame, rows: str) -> DataFrame:
        h1, h2 = row_fingerprint(df.select(qcol(key), *(qcol(c) for c in compare)), source_types)
        return (df.select(floor_div(qcol(key), bucket_width).alias("bucket"), h1.alias("h1"), h2.alias("h2"))
                .groupBy("bucket").agg(F.count(F.lit(1)).alias(rows), F.bit_xor("h1").alias("x1"), F.bit_xor("h2").alias("x2"))
                .select("bucket", rows, F.struct(rows, "x1", "x2").alias(f"{rows}_print")))

    o, n = ranges(old, "old_rows"), ranges(new, "new_rows").withColumnRenamed("bucket", "new_bucket")
    differs_here = F.coalesce("bucket", "new_bucket").isNull() | ~F.col("old_rows_print").eqNullSafe(F.col("new_rows_print"))
    return o.join(n, F.col("bucket").eqNullSafe(F.col("new_bucket")), "full_outer").select(
        F.coalesce("bucket", "new_bucket").alias("bucket"),
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("old_rows", "new_rows")), differs_here.alias("differs"))


# JSON that keeps every field and every microsecond.
EXACT_JSON = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
              "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def one_zero(c: Column, dtype: T.DataType) -> Column:
    """The value with 0.0 for -0.0: both are equal, but their text differs."""
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return c + F.lit(0).cast(dtype)
    if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, (T.FloatType, T.DoubleType)):
        return F.transform(c, lambda x: one_zero(x, dtype.elementType))
    return c


def row_text(fields: list[T.StructField], source_types: dict[str, str] | None = None) -> Column:
    """A spelling of a row's ``fields`` that is equal exactly for equal values."""
    values = F.struct(*(one_zero(qcol(f.name), f.dataType).alias(f.name) for f in fields))
    return F.to_json(comparable_struct(values, fields, source_types), EXACT_JSON)


def row_fingerprint(df: DataFrame, source_types: dict[str, str] | None = None
                    ) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of a row's comparable JSON spelling.

    The JSON keeps NULL fields, so the spelling is injective; equal rows
    always hash equally and different rows collide with probability ~2^-128.
    """
    text = row_text(list(df.schema.fields), source_types)
    return F.xxhash64(F.lit("fp-a"), text), F.xxhash64(F.lit("fp-b"), text)


def bisection_diff(old: DataFrame, new: DataFrame, key: str,
                   compare: list[str] | None = None,
                   source_types: dict[str, str] | None = None,
                   fanout: int = 16, leaf_width: int = 64) -> DataFrame:
    """Keyed diff that narrows into key ranges whose content differs.

    Each side is reduced once to ``(key, two row hashes)`` and checkpointed.
    Every round splits the still-differing ranges ``fanout`` ways and keeps
    only sub-ranges whose row count or hash sums differ. When ranges are at
    most ``leaf_width`` keys wide, the exact keyed diff runs on the rows of the
    remaining ranges only. Returns ``op, key, rounds``. Rows with a NULL key
    always differ and go straight to the exact diff.
    """
    spark = old.sparkSession
    checkpoint_root(spark)
    k = qcol(key)

    def prints(df: DataFrame) -> DataFrame:
        h1, h2 = row_fingerprint(df, source_types)
        return df.where(k.isNotNull()).select(k.alias("__key"), h1.alias("h1"), h2.alias("h2"))

    fo, fn = prints(old).checkpoint(), prints(new).checkpoint()
    bounds = fo.unionByName(fn).agg(F.min("__key"), F.max("__key")).first()
    rounds = 0
    if bounds[0] is None:
        frontier, width, lo = None, 1, 0
    else:
        lo, hi = int(bounds[0]), int(bounds[1])
        depth = 1
        while fanout ** depth < hi - lo + 1:
            depth += 1
        width = fanout ** depth
        frontier = spark.range(1).select(F.lit(0).cast("long").alias("rid"))
        while width > leaf_width:
            parent_width, width = width, width // fanout
            rounds += 1

            def ranges(fp: DataFrame) -> DataFrame:
                cand = (fp.withColumn("parent", floor_div(F.col("__key") - lo, parent_width))
                        .join(frontier.withColumnRenamed("rid", "parent"), "parent", "left_semi"))
                return (cand.withColumn("rid", floor_div(F.col("__key") - lo, width))
                        .groupBy("rid").agg(F.count(F.lit(1)).alias("n"),
                                            F.bit_xor("h1").alias("x1"), F.bit_xor("h2").alias("x2")))

            ro, rn = ranges(fo), ranges(fn)
            diff = (ro.alias("o").join(rn.alias("n"), "rid", "full_outer")
                    .where(~F.struct("o.n", "o.x1", "o.x2").eqNullSafe(F.struct("n.n", "n.x1", "n.x2")))
                    .select("rid"))
            frontier = diff.checkpoint()
            if frontier.isEmpty():
                break

    def narrowed(df: DataFrame) -> DataFrame:
        nulls = df.where(k.isNull())
        if frontier is None:
            return nulls
        rid = floor_div(k - lo, width)
        inside = (df.where(k.isNotNull()).withColumn("__rid", rid)
                  .join(frontier.withColumnRenamed("rid", "__rid"), "__rid", "left_semi")
                  .drop("__rid"))
        return inside.unionByName(nulls)

    changes = diff_keyed(narrowed(old), narrowed(new), [key], compare, source_types)
    return changes.select("op", qcol(key), F.lit(rounds).cast("int").alias("rounds"))


# -- estimates -----------------------------------------------------------------


def estimated_changes(old: DataFrame, new: DataFrame, keys: list[str], kind: str,
                      compare: list[str] | None = None,
                      source_types: dict[str, str] | None = None,
                      keys_repeat: bool = False) -> DataFrame:
    """Number of change rows the table's diff will give, from row hashes only.

    Each side shuffles its key and a 64-bit hash of the row's comparable
    spelling instead of whole rows, so this costs a fraction of the diff. It
    is exact up to hash collisions. Returns one row ``estimate``.
    """
    st = source_types or {}
    if kind == "keyed" and keys_repeat:
        once, often = split_repeated(old, new, keys)
        return (estimated_changes(*once, keys, "keyed", compare, st)
                .union(estimated_changes(*often, [], "keyless", None, st)).agg(F.sum("estimate").alias("estimate")))
    if kind == "keyed":
        compare = [c for c in new.columns if c not in keys] if compare is None else compare

        def side(df: DataFrame, s: int, h: str) -> DataFrame:
            text = row_text([new.schema[c] for c in compare], st)
            return df.select(*[qcol(kk).alias(a) for kk, a in zip(keys, _key_names(keys))],
                             null_key_salt(keys, s).alias("__salt"), F.xxhash64(text).alias(h))

        j = side(old, OLD_SIDE, "ho").join(side(new, NEW_SIDE, "hn"),
                                            _key_names(keys) + ["__salt"], "full_outer")
        return j.agg(F.count_if(~F.col("ho").eqNullSafe(F.col("hn"))).cast("double").alias("estimate"))

    def hashed(df: DataFrame, is_old: int) -> DataFrame:
        h1, _ = row_fingerprint(df, st)
        salt = null_key_salt(keys, OLD_SIDE if is_old else NEW_SIDE) if kind == "keys_only" \
            else F.lit(0)
        return df.select(h1.alias("h"), salt.alias("__salt"),
                         F.lit(is_old).alias("__o"), F.lit(1 - is_old).alias("__n"))

    u = hashed(old, 1).unionByName(hashed(new, 0))
    if kind == "keys_only":
        g = u.groupBy("h", "__salt").agg(F.max("__o").alias("o"), F.max("__n").alias("n"))
        return g.agg(F.count_if(F.col("o") != F.col("n")).cast("double").alias("estimate"))
    g = u.groupBy("h").agg(F.sum("__o").alias("o"), F.sum("__n").alias("n"))
    return g.agg(F.coalesce(F.sum(F.abs(F.col("n") - F.col("o"))), F.lit(0))
                 .cast("double").alias("estimate"))


def sample_keys(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Rows whose key falls in a seeded hash sample of ``fraction`` of all keys.

    The same keys are chosen on both snapshot sides, so a sampled pair stays a
    pair; only the sample is shuffled.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), qcol(key)), F.lit(1 << 30))
    return df.where(bucket < F.lit(int(fraction * (1 << 30))))


def sampled_update_share(old: DataFrame, new: DataFrame, key: str, fraction: float = 0.1,
                         seed: int = 17, compare: list[str] | None = None,
                         source_types: dict[str, str] | None = None) -> DataFrame:
    """Estimate the share of keys on both sides that were updated, from a key sample."""
    compare = [c for c in new.columns if c != key] if compare is None else compare
    fields = [new.schema[c] for c in compare]
    pairs = _matched(sample_keys(old, key, fraction, seed), sample_keys(new, key, fraction, seed),
                     [key])
    changed = differs(F.col("before"), F.col("after"), fields, source_types)
    return pairs.agg(F.count(F.lit(1)).alias("sampled"), F.count_if(changed).alias("__u")).select(
        F.when(F.col("sampled") > 0, F.col("__u") / F.col("sampled")).otherwise(F.lit(0.0))
        .cast("double").alias("share"), F.col("sampled").cast("long").alias("sampled"))


def column_change_counts(old: DataFrame, new: DataFrame, keys: list[str],
                         compare: list[str] | None = None,
                         source_types: dict[str, str] | None = None) -> DataFrame:
    """For each compared column, how many matched keys changed it (zeros included)."""
    st = source_types or {}
    compare = [c for c in new.columns if c not in keys] if compare is None else compare
    b, a = F.col("before"), F.col("after")
    flags = []
    for i, c in enumerate(compare):
        f = new.schema[c]
        diff = value_differs(b.getField(c), a.getField(c), f.dataType, st.get(c))
        flags.append(F.count_if(diff).cast("long").alias(f"c{i}"))
    wide = _matched(old, new, keys).agg(*flags)
    stacked = wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("changes"))
        for i, c in enumerate(compare)])).alias("r"))
    return stacked.select("r.column_name", "r.changes")
