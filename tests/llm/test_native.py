"""License notices and spot signatures against plain Python."""
import random
import re
from itertools import combinations

from pyspark.sql import functions as F

from snapfeed.llm import licenses, spotsigs

SCHEMA = "doc_id long, text string, words string, n_words string"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "own", "own") for i, t in enumerate(texts)], SCHEMA)


def test_phrases_stand_at_their_word_positions(spark, prose):
    texts = [None, "", "...", "Under the MIT License; under the mit-license", "Apache License, Version 2.0", "CC BY-NC 4.0",
             prose(1, 3000) + " CC\nBY\tNC", "under the MIT Licensee", "under thé mit license", "CC BY-NC CC BY-NC"]
    got = {r.doc_id: r for r in licenses.find_licenses(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").replace("U", "u").lower())
        want = {label: [k for k in range(len(words)) if words[k:k + len(p.split())] == p.split()]
                for label, p in licenses.PHRASES.items()}
        assert got[i].n_words == len(words)
        assert sorted(got[i].places) == sorted(k for v in want.values() for k in v)
        assert got[i].phrase_labels == sorted(k for k, v in want.items() if v)
        assert set(got[i].phrase_labels) <= set(got[i].labels)


def test_blocks_match_exactly_when_enough_words_are_contained(spark):
    rng = random.Random(2)
    template = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    pool = template.split() + ["x", "y", "z"]
    texts = [" ".join(rng.choices(pool, k=rng.randint(0, 25))) for _ in range(300)]
    found = {r.doc_id: r for r in licenses.find_licenses(
        table(spark, texts), templates=[("t", template)], threshold=0.6).collect()}
    for i, text in enumerate(texts):
        words = text.split()
        best = max((len(set(words[k:k + 10]) & set(template.split())) for k in range(len(words))), default=0)
        assert (found[i].labels == ["t"]) == (best >= 6)
        assert found[i].score == (best / 10 if best >= 6 else 0)


def test_license_scan_of_no_rows(spark):
    assert licenses.find_licenses(spark.createDataFrame([], SCHEMA)).count() == 0


def plain_chains(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    out = set()
    for i, w in enumerate(words):
        if w in spotsigs.ANCHORS:
            after = [x for x in words[i + 1:] if x not in spotsigs.ANCHORS][:spotsigs.CHAIN]
            if after:
                out.add((w, *after))
    return out


def test_signatures_follow_the_chains(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["the", "of", "der", "Rot", "blau", "gelb", "grün", "weiß,"], k=k)) for k in range(40)]
    rows = table(spark, texts).select("text", spotsigs.spot_signatures(F.col("text")).alias("s")).collect()
    for r in rows:
        if any(w in spotsigs.ANCHORS for w in r.text.split()):
            assert len(r.s) == len(plain_chains(r.text)) and r.s == sorted(r.s)


def test_texts_without_anchors_or_words(spark):
    got = table(spark, [None, "", "?!", "red blue green", "red blue green"]).select(
        spotsigs.spot_signatures(F.col("text")).alias("s")).collect()
    assert [len(r.s) for r in got] == [0, 0, 0, 3, 3] and got[3] == got[4]


def test_next_document_in_id_order(spark):
    rng = random.Random(6)
    ids = [None, *rng.sample(range(-500, 5000), 300)]
    df = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string").repartition(7)
    rows, _ = spotsigs.with_next(df, "doc_id", "text", ranges=9)
    got = {r.id: r.next_text for r in rows.where("not guest").collect()}
    order = sorted(ids, key=lambda i: -10_000 if i is None else i)
    assert got == {i: f"text {j}" for i, j in zip(order, [*order[1:], order[0]], strict=True)}


def test_pairs_equal_brute_force(spark):
    rng = random.Random(8)
    sets = []
    for _ in range(30):
        base = rng.sample(range(1000), rng.randint(1, 30))
        sets += [sorted({*base[rng.randint(0, 2):], *rng.sample(range(1000), rng.randint(0, 2))}) for _ in range(4)]
    rows = [(i, s) for i, s in enumerate(sets)] + [(900, sets[0]), (901, []), (None, [1, 2])]
    got = spotsigs.fingerprint_pairs(spark.createDataFrame(rows, "id long, signatures array<int>"), 0.7).collect()
    first = {}
    for i, s in enumerate(sets):
        first.setdefault(tuple(s), i)
    alike = lambda a, b: len({*a} & {*b}) / len({*a} | {*b})
    want = {(i, j) for (a, i), (b, j) in combinations(first.items(), 2) if a and b and alike(a, b) >= 0.7 - 1e-9}
    assert {(r.a, r.b) for r in got} == want and len(got) == len(want)


CC = "This work is licensed under a Creative Commons Attribution"
NOTICES = [
    (f"{CC}-NonCommercial 4.0 International License.", "cc-by-nc"),
    (f"{CC}-ShareAlike 4.0 International License.", "cc-by-sa"),
    (f"{CC}-NonCommercial-ShareAlike 4.0 International License.", "cc-by-nc cc-by-sa"),
    (f"{CC}-NonCommercial 3.0 Unported License.", "cc-by-nc"),
    (f"{CC}-ShareAlike 2.5 Generic License.", "cc-by-sa"),
    (f"{CC} 4.0 International License.", ""),
    ('Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated '
     'documentation files (the "Software"), to deal in the Software without restriction, including', "mit"),
    ('Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file', "apache-2"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
     "the following conditions are met:", "bsd"),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
     "Public License as published by the Free Software Foundation, either version 3 of the License, or", "gpl"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy", "mpl-2"),
]


def test_official_notices_get_their_own_labels_only(spark, prose):
    texts = [f"{prose(i, 30)} {notice} {prose(i + 50, 30)}" for i, (notice, _) in enumerate(NOTICES)]
    got = {r.doc_id: r.labels for r in licenses.find_licenses(table(spark, texts)).collect()}
    assert [" ".join(got[i]) for i in range(len(texts))] == [labels for _, labels in NOTICES]
