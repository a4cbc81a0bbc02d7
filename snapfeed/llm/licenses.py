"""Find license notices in text by an exact set-similarity join with templates.

Each template is a set of words. A block of text (as many consecutive words as
the template has) matches when it holds at least ``threshold`` of that set.
Two filters leave few blocks to compare, and lose none:

- prefix: with the template's words ordered from rare to frequent over all
  documents, a matching block must hold one of the first few, so only blocks
  around those words are looked at;
- length: a text with fewer words than must match has no matching block.

All steps are built-in column functions, without a shuffle of any text.
"""

from __future__ import annotations

import math
import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfeed.llm.common import ascii_lower

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that name a license outright.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}

# Opening sentences and customary notices of common licenses.
TEMPLATES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files, to deal in the Software without restriction"),
    ("mit", "Released under the MIT License"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, "
            "are permitted provided that the following conditions are met"),
    ("gpl", "licensed under the GNU General Public License, version"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of "
            "the GNU General Public License as published by the Free Software Foundation"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    # Related licenses differ in one word, so these are short enough for every word to be needed.
    ("cc-by-nc", "Creative Commons Attribution NonCommercial"),
    ("cc-by-sa", "Creative Commons Attribution ShareAlike"),
    ("cc-by-sa", "Attribution NonCommercial ShareAlike"),
]


def words_of(text: Column) -> Column:
    """The words of a text; null and empty texts have none."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def template_words(text: str) -> list[str]:
    return [w for w in re.split(SEPARATORS, text.lower()) if w]


def _strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values))


def word_frequencies(words: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """In how many documents each word of a fixed vocabulary occurs."""
    counts = (words.select(F.explode(F.array_intersect("words", _strings(vocabulary))).alias("word"))
              .groupBy("word").count())
    return {**dict.fromkeys(vocabulary, 0), **{r["word"]: r["count"] for r in counts.collect()}}


def _places(words: Column, phrase: str) -> Column:
    """Where the phrase's words stand one after another."""
    same = lambda i: reduce(Column.__and__, (F.get(words, i + k) == w for k, w in enumerate(phrase.split())))
    return F.filter(F.sequence(F.lit(0), F.size(words) - 1), same)


def _best_block(words: Column, rare_first: list[str], size: int, least: int) -> Column:
    """The largest share of the template's words in any block of ``size`` words, or 0.

    Only blocks around a word of the prefix are compared, and only they can match.    """
    n = len(rare_first)
    prefix = rare_first[:n - least + 1]
    spots = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: F.get(words, i).isin(prefix))
    starts = F.array_distinct(F.flatten(F.transform(
        spots, lambda i: F.sequence(F.greatest(i - size + 1, F.lit(0)), i))))
    shared = F.transform(starts, lambda s: F.size(F.array_intersect(
        F.slice(words, s + 1, size), _strings(rare_first))))
    best = F.coalesce(F.array_max(shared), F.lit(0))
    candidate = (F.size(words) >= least) & F.arrays_overlap(words, _strings(prefix))
    return F.when(candidate, F.when(best >= least, best / n)).otherwise(None)


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: list[tuple[str, str]] | None = None, threshold: float = 0.8) -> DataFrame:
    """One row for each document with its license labels.

    Columns: the id, ``n_words``, ``places`` (starts of license phrases, in
    order of the phrases), ``phrase_labels``, ``labels`` (those of phrases and
    of templates) and ``score`` (1 for a phrase, else the best template's
    share, else 0). Rows stay as they are, repeated or without an id; a null or
    empty text has no words and no labels; other columns are ignored.
    """
    templates = TEMPLATES if templates is None else templates
    words = docs.select(F.col(id_col), words_of(F.col(text_col)).alias("words"))
    sets = [(label, list(dict.fromkeys(template_words(t))), len(template_words(t))) for label, t in templates]
    counts = word_frequencies(words, sorted({w for _, s, _ in sets for w in s}))
    w = F.col("words")
    named = F.array_contains(w, "license") | F.array_contains(w, "cc")
    none = F.array().cast("array<int>")
    phrases = {label: F.when(named, _places(w, phrase)).otherwise(none) for label, phrase in PHRASES.items()}
    found = words.select(
        F.col(id_col), F.size(w).cast("long").alias("n_words"),
        F.struct(*(c.alias(label) for label, c in phrases.items())).alias("phrases"),
        F.filter(F.array(*(
            F.struct(F.lit(label).alias("label"), _best_block(
                w, sorted(s, key=lambda x: (counts[x], x)), size, math.ceil(threshold * len(s))).alias("share"))
            for label, s, size in sets)), lambda x: x["share"].isNotNull()).alias("blocks"))
    by_phrase = F.filter(F.array(*(
        F.when(F.size(F.col("phrases")[label]) > 0, F.lit(label)) for label in PHRASES)), lambda x: x.isNotNull())
    return found.select(
        id_col, "n_words", F.flatten(F.array(*(F.col("phrases")[label] for label in PHRASES))).alias("places"),
        F.array_sort(by_phrase).alias("phrase_labels"),
        F.array_sort(F.array_union(by_phrase, F.col("blocks.label"))).alias("labels"),
        F.when(F.size(by_phrase) > 0, 1.0).otherwise(
            F.coalesce(F.array_max(F.col("blocks.share")), F.lit(0.0))).alias("score"))
