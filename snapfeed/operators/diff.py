"""The three diff kinds and their building blocks.

Every diff returns change rows ``op, <key columns>, before, after``: ``op`` is
``c`` (insert), ``u`` (update) or ``d`` (delete); ``before`` and ``after`` are
complete row images (structs of every column) and are NULL for an insert and
a delete respectively. Unchanged rows produce nothing. No order is promised.

* Keyed diff: one full outer join of ``(key, image)`` on the key, so each side
  is scanned once and shuffled once. A changed key shows as ``d`` plus ``c``.
* Keys-only diff (every column is in the key): a signed aggregation of the
  union of both sides; only ``c`` and ``d``; a repeated row counts once.
* Keyless diff: a multiset difference. A row held ``m`` times in old and ``n``
  times in new gives ``n - m`` inserts or ``m - n`` deletes, computed with one
  signed count per distinct row (partial aggregation runs map-side, so a row
  repeated millions of times is collapsed before the shuffle).

Keys with a NULL part never match anything: such a row always gives a ``d``
(old side) or a ``c`` (new side). Those rows carry a spreading salt into the
shuffle so that many of them do not pile up in one partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfeed.names import qcol
from snapfeed.operators.compare import comparable, differing_columns, differs, needs_conversion

# Keyless rows are expanded in chunks of at most this many copies, spread over
# tasks, so no task expands a huge duplicate group alone.
EXPAND_CHUNK = 10_000

OLD_SIDE, NEW_SIDE = -1, 1


def image(columns: list[str]) -> Column:
    """A row image: every column, in order, packed into one struct."""
    return F.struct(*[qcol(c) for c in columns])


def any_null(keys: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [qcol(k).isNull() for k in keys])


def null_key_salt(keys: list[str], side: int) -> Column:
    """0 for a usable key; for a key with a NULL part a value no other row has.

    So such rows never meet, neither across sides nor within one. The value
    depends only on the row's partition and its position there, so a
    re-executed task assigns the same salts.
    """
    return F.when(any_null(keys), (F.monotonically_increasing_id() + 1) * side).otherwise(0).cast("long")


def split_repeated(old: DataFrame, new: DataFrame, keys: list[str]
                   ) -> tuple[tuple[DataFrame, DataFrame], tuple[DataFrame, DataFrame]]:
    """Both sides' rows without, and with, a key that several rows of a side hold.

    A key with a NULL part never counts as repeated.
    """
    counted = [df.where(~any_null(keys)).groupBy(*[qcol(k) for k in keys]).count() for df in (old, new)]
    repeated = (counted[0].unionByName(counted[1]).where("count > 1")
                .select(*[qcol(k) for k in keys]).distinct())
    once = tuple(df.join(repeated, keys, "left_anti").select(*[qcol(c) for c in df.columns]) for df in (old, new))
    often = tuple(df.join(repeated, keys, "left_semi").select(*[qcol(c) for c in df.columns]) for df in (old, new))
    return once, often


def _key_names(keys: list[str]) -> list[str]:
    return [f"__k{i}" for i in range(len(keys))]


def _keyed_side(df: DataFrame, keys: list[str], name: str, side: int) -> DataFrame:
    salt = null_key_salt(keys, side)
    return df.select(*[qcol(k).alias(a) for k, a in zip(keys, _key_names(keys))],
                     salt.alias("__salt"), image(df.columns).alias(name))


def _out_key_name(k: str) -> str:
    return f"key_{k}" if k in ("op", "before", "after") else k


def _key_out(keys: list[str]) -> list[Column]:
    b, a = F.col("before"), F.col("after")
    return [F.coalesce(a.getField(k), b.getField(k)).alias(_out_key_name(k)) for k in keys]


def diff_keyed(old: DataFrame, new: DataFrame, keys: list[str],
               compare: list[str] | None = None,
               source_types: dict[str, str] | None = None,
               keys_repeat: bool = False) -> DataFrame:
    """Keyed diff: inserts, deletes and updates by ``keys``.

    ``old`` and ``new`` must have the same columns (see ``read_pair``). A pair
    matched on the key is an update when any ``compare`` column (default: all
    non-key columns) differs; see ``snapfeed.operators.compare``.
    Non-NULL keys must be unique on each side, unless ``keys_repeat`` is set:
    then rows whose key several rows of either side hold are compared whole, as
    a multiset, and give inserts and deletes only.
    """
    if keys_repeat:
        once, often = split_repeated(old, new, keys)
        return (diff_keyed(*once, keys, compare, source_types)
                .unionByName(diff_keyless(*often, source_types).select("op", *_key_out(keys), "before", "after")))
    compare = [c for c in new.columns if c not in keys] if compare is None else compare
    fields = [new.schema[c] for c in compare]
    o = _keyed_side(old, keys, "before", OLD_SIDE)
    n = _keyed_side(new, keys, "after", NEW_SIDE)
    joined = o.join(n, _key_names(keys) + ["__salt"], "full_outer")
    b, a = F.col("before"), F.col("after")
    # The filter evaluates the comparison once; the projection then only has
    # to look at which image is missing.
    keep = b.isNull() | a.isNull() | differs(b, a, fields, source_types)
    op = F.when(b.isNull(), "c").when(a.isNull(), "d").otherwise("u")
    return joined.where(keep).select(op.alias("op"), *_key_out(keys), "before", "after")


def diff_keys_only(old: DataFrame, new: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Diff of a table whose key covers every column: only inserts and deletes."""
    keys = list(new.columns) if keys is None else keys
    cols = list(new.columns)

    def side(df: DataFrame, s: int) -> DataFrame:
        return df.select(*[qcol(c) for c in cols], null_key_salt(keys, s).alias("__salt"),
                         F.lit(1 if s == OLD_SIDE else 0).alias("__in_old"),
                         F.lit(1 if s == NEW_SIDE else 0).alias("__in_new"))

    g = (side(old, OLD_SIDE).unionByName(side(new, NEW_SIDE))
         .groupBy(*[qcol(c) for c in cols], "__salt")
         .agg(F.max("__in_old").alias("__in_old"), F.max("__in_new").alias("__in_new")))
    op = (F.when((F.col("__in_old") == 1) & (F.col("__in_new") == 0), "d")
          .when((F.col("__in_old") == 0) & (F.col("__in_new") == 1), "c"))
    img = image(cols)
    return (g.select(op.alias("op"), *[qcol(k).alias(_out_key_name(k)) for k in keys],
                     F.when(op == "d", img).alias("before"),
                     F.when(op == "c", img).alias("after"))
            .where(F.col("op").isNotNull()))


def signed_counts(old: DataFrame, new: DataFrame,
                  source_types: dict[str, str] | None = None) -> DataFrame:
    """Per distinct row: ``__old`` and ``__new`` occurrence counts.

    Rows are grouped by value (NULLs equal, JSON by its parsed form); columns
    that need a comparable form keep one of their original spellings.
    """
    st = source_types or {}
    cols = list(new.columns)
    conv = [c for c in cols if needs_conversion(new.schema[c].dataType, st.get(c))]

    def side(df: DataFrame, is_old: int) -> DataFrame:
        extra = [comparable(qcol(c), new.schema[c].dataType, st.get(c)).alias(f"__cmp_{c}")
                 for c in conv]
        return df.select(*[qcol(c) for c in cols], *extra,
                         F.lit(is_old).alias("__old"), F.lit(1 - is_old).alias("__new"))

    u = side(old, 1).unionByName(side(new, 0))
    group = [qcol(c) for c in cols if c not in conv] + [F.col(f"__cmp_{c}") for c in conv]
    aggs = [F.first(qcol(c)).alias(c) for c in conv]
    g = u.groupBy(*group).agg(F.sum("__old").alias("__old"), F.sum("__new").alias("__new"),
                              *aggs)
    return g.select(*[qcol(c) for c in cols], "__old", "__new")


def _expand(counted: DataFrame, cols: list[str]) -> DataFrame:
    """One output row per unit of net count.

    Every distinct changed row becomes ``ceil(|net| / EXPAND_CHUNK)`` chunk
    descriptors, which one shuffle of the changed rows spreads over tasks
    before each chunk is expanded; so a row repeated a billion times is
    expanded by many tasks, and the signed counts are computed only once.
    """
    net = F.abs(F.col("__net"))
    last_chunk = F.call_function("div", net - 1, F.lit(EXPAND_CHUNK))
    return (counted
            .withColumn("__chunk", F.explode(F.sequence(F.lit(0).cast("long"), last_chunk)))
            .repartition(*[qcol(c) for c in cols], "__chunk")
            .withColumn("__i", F.explode(F.sequence(
                F.lit(1), F.least(F.lit(EXPAND_CHUNK), net - F.col("__chunk") * EXPAND_CHUNK)
                .cast("int"))))
            .drop("__chunk"))


def diff_keyless(old: DataFrame, new: DataFrame,
                 source_types: dict[str, str] | None = None) -> DataFrame:
    """Multiset diff of a table with no key (``EXCEPT ALL`` in both directions)."""
    cols = list(new.columns)
    counted = (signed_counts(old, new, source_types)
               .withColumn("__net", F.col("__new") - F.col("__old"))
               .where(F.col("__net") != 0))
    expanded = _expand(counted, cols)
    img = image(cols)
    is_c = F.col("__net") > 0
    return expanded.select(F.when(is_c, "c").otherwise("d").alias("op"),
                           F.when(~is_c, img).alias("before"),
                           F.when(is_c, img).alias("after"))


def change_counts(old: DataFrame, new: DataFrame, keys: list[str], kind: str, compare: list[str] | None = None,
                  source_types: dict[str, str] | None = None, keys_repeat: bool = False) -> DataFrame:
    """How many change rows ``diff_table`` gives: ``op, changes``, for operations that occur."""
    if kind != "keyless":
        changes = diff_table(old, new, keys, kind, compare, source_types, keys_repeat)
        return changes.groupBy("op").agg(F.count(F.lit(1)).alias("changes"))
    # Rows that repeat need not be expanded to be counted.
    net = F.col("__new") - F.col("__old")
    totals = signed_counts(old, new, source_types).agg(
        *(F.coalesce(F.sum(F.greatest(n, F.lit(0))), F.lit(0)).alias(op) for op, n in (("c", net), ("d", -net))))
    return totals.select(F.inline(F.array(*(F.struct(F.lit(op).alias("op"), F.col(op).alias("changes")) for op in "cd")))
                         ).where("changes > 0")


def diff_table(old: DataFrame, new: DataFrame, keys: list[str], kind: str | None = None,
               compare: list[str] | None = None,
               source_types: dict[str, str] | None = None,
               keys_repeat: bool = False) -> DataFrame:
    """The diff a table's key calls for: keyed, keys-only or keyless."""
    if kind is None:
        kind = ("keyless" if not keys else
                "keys_only" if set(new.columns) <= set(keys) else "keyed")
    if kind == "keyed":
        return diff_keyed(old, new, keys, compare, source_types, keys_repeat)
    if kind == "keys_only":
        return diff_keys_only(old, new, keys)
    if kind == "keyless":
        return diff_keyless(old, new, source_types)
    raise ValueError(f"unknown diff kind {kind!r}")


# -- single branches of the keyed diff ----------------------------------------

def _anti(left: DataFrame, right: DataFrame, keys: list[str], left_side: int) -> DataFrame:
    lk = left.select("*", *[qcol(k).alias(a) for k, a in zip(keys, _key_names(keys))],
                     null_key_salt(keys, left_side).alias("__salt"))
    rk = right.select(*[qcol(k).alias(a) for k, a in zip(keys, _key_names(keys))],
                      F.lit(0).alias("__salt")).where(~any_null(keys))
    return (lk.join(rk, _key_names(keys) + ["__salt"], "left_anti")
            .select(*[qcol(c) for c in left.columns]))


def inserted(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """New rows whose key is absent from old (a NULL key never matches)."""
    return _anti(new, old, keys, NEW_SIDE)


def deleted(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Old rows whose key is absent from new, in old's (projected) columns."""
    return _anti(old, new, keys, OLD_SIDE)


def _matched(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    o = old.select(*[qcol(k).alias(a) for k, a in zip(keys, _key_names(keys))],
                   image(old.columns).alias("before"))
    n = new.select(*[qcol(k).alias(a) for k, a in zip(keys, _key_names(keys))],
                   image(new.columns).alias("after"))
    return o.join(n, _key_names(keys), "inner")


def updated(old: DataFrame, new: DataFrame, keys: list[str],
            compare: list[str] | None = None,
            source_types: dict[str, str] | None = None) -> DataFrame:
    """Pairs matched on the key in which some compared column differs."""
    compare = [c for c in new.columns if c not in keys] if compare is None else compare
    fields = [new.schema[c] for c in compare]
    b, a = F.col("before"), F.col("after")
    return (_matched(old, new, keys).where(differs(b, a, fields, source_types))
            .select(F.lit("u").alias("op"), *_key_out(keys), "before", "after"))


def changed_pairs(old: DataFrame, new: DataFrame, keys: list[str],
                  compare: list[str] | None = None,
                  source_types: dict[str, str] | None = None) -> DataFrame:
    """Keys present on both sides with differing columns, and which columns differ."""
    compare = [c for c in new.columns if c not in keys] if compare is None else compare
    fields = [new.schema[c] for c in compare]
    b, a = F.col("before"), F.col("after")
    return (_matched(old, new, keys)
            .select(*_key_out(keys),
                    differing_columns(b, a, fields, source_types).alias("changed_columns"))
            .where(F.size("changed_columns") > 0))

