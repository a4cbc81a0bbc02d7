"""Similarity joins on text and vectors against brute force."""
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapfeed.llm import embeddings, ngram_join
from snapfeed.llm.components import connected_components


def grouped(n, links):
    """The smallest member of each one's group."""
    root = list(range(n))
    for _ in range(n):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_chains_stars_and_rings(spark):
    rng = random.Random(1)
    links = ([(i, i + 1) for i in range(40)] + [(60, i) for i in range(61, 90)] + [(100, 120), (120, 110), (110, 100)]
             + [(rng.randrange(130, 200), rng.randrange(130, 200)) for _ in range(40)] + [(5, 5)])
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    root = grouped(200, links)
    assert {r.node: r.component for r in got} == {i: root[i] for a, b in links if a != b for i in (a, b)}


def sets_of(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_groups_equal_brute_force(spark, prose, n, percent):
    rng = random.Random(n)
    texts = [None, "", " \n", "One two", "one  TWO", "one É", "one é", "x"]
    for base in range(14):
        words = prose(base, rng.choice([8, 40, 150, 400])).split()
        for _ in range(6):
            copy = [w for w in words if rng.random() > rng.choice([0, 0.005, 0.02, 0.04])]
            copy.insert(rng.randrange(len(copy) + 1), rng.choice(["new", "word", ""]))
            texts.append(" ".join(copy))
    shared = prose(99, 60)  # a passage that many unrelated documents hold
    texts += [f"{prose(200 + i, 80)} {shared}" for i in range(12)] + texts[20:24]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)],
                               "doc_id long, text string, node string, component_id int")
    got = {r.doc_id: r for r in ngram_join.similar_documents(df, n=n, percent=percent).collect()}
    sets = [sets_of(t, n) for t in texts]
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and sets[j]
             and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [got[i].component_id for i in range(len(texts))] == grouped(len(texts), links)


def test_one_of_each_group_stays(spark, prose):
    text = prose(1, 200)
    rows = [(5, text, "a"), (3, text + " end", "b"), (3, text + " end", "b"), (9, None, "c"), (None, text, "d"),
            (None, text, "d"), (11, prose(2, 200), "e"), (12, "", "f")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = ngram_join.without_near_copies(df)
    assert got.columns == df.columns
    assert sorted((r.doc_id or 0, r.lang) for r in got.collect()) == [(3, "b"), (9, "c"), (11, "e"), (12, "f")]


def test_texts_are_cut_once_although_a_join_filters_the_result(spark, prose, capsys):
    docs = spark.createDataFrame([(i, prose(i)) for i in range(5)], "node long, text string")
    counts = spark.sparkContext.broadcast(np.ones(ngram_join.BUCKETS, np.int64))
    found = docs.select("node", ngram_join.rare_prefix(F.col("text"), counts, 3, 90).alias("own")).select("node", "own.*")
    keys = found.select("key").distinct().localCheckpoint()
    capsys.readouterr()
    found.join(keys, "key").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_no_documents(spark):
    assert ngram_join.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_longer_prefixes_for_common_grams():
    assert ngram_join.choose_prefix(np.ones(10), 9) <= ngram_join.choose_prefix(np.full(200, 50.0), 160)


VECTORS = "vec_id long, embedding array<float>, label int, id string, links int"


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 40)  # so that buckets are cut into slices
    rng = np.random.default_rng(0)
    base = rng.normal(size=(12, 24))
    rows = [base[i % 12] + rng.normal(size=24) * rng.choice([0.05, 0.15, 0.3]) for i in range(400)]
    rows += rows[:30] + [rows[0] * 3]
    vectors = np.array(rows, np.float32)
    labels = [int(i) % 3 for i in rng.integers(0, 100, len(rows))]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] * 24, [None, *[1.0] * 23], vectors[0].tolist()]
    table = [(i, v.tolist(), k, "own", 5) for i, (v, k) in enumerate(zip(vectors, labels, strict=True))]
    table += [(1000 + i, v, None if i == 6 else 0, "own", 5) for i, v in enumerate(odd)]
    got = {r.vec_id: r for r in embeddings.near_vectors(spark.createDataFrame(table, VECTORS)).collect()}
    unit = vectors.astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.array(labels)[:, None] == np.array(labels))
    np.fill_diagonal(near, False)
    found = sum(got[i].n_links for i in range(len(rows)))
    assert 0.99 * near.sum() <= found <= near.sum()
    assert all(got[i].n_links <= near[i].sum() for i in range(len(rows)))
    assert all(got[1000 + i].n_links == 0 and got[1000 + i].kept for i in range(len(odd)))
    root = grouped(len(rows), np.argwhere(near).tolist())
    assert np.mean([got[i].component_id == root[i] for i in range(len(rows))]) > 0.99


@pytest.mark.parametrize("common", [0.7, 0.8, 0.9])
def test_links_of_vectors_with_a_common_direction(spark, common):
    rng = np.random.default_rng(3)
    own = rng.normal(size=(1500, 64))
    own[:, 0] = 0
    own /= np.linalg.norm(own, axis=1, keepdims=True)
    turned = rng.normal(size=own.shape)
    turned[:, 0] = 0
    turned -= (turned * own).sum(axis=1, keepdims=True) * own
    turned /= np.linalg.norm(turned, axis=1, keepdims=True)
    near = (0.935 - common) / (1 - common)  # so that the whole vectors' cosine is 0.935
    vectors = np.concatenate([own, near * own + np.sqrt(1 - near ** 2) * turned]) * np.sqrt(1 - common)
    vectors[:, 0] = np.sqrt(common)
    table = [(i, v.tolist(), 0, "own", 5) for i, v in enumerate(vectors.astype(np.float32))]
    got = {r.vec_id: r.n_links for r in embeddings.near_vectors(spark.createDataFrame(table, VECTORS)).collect()}
    unit = vectors.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    assert links.sum() >= 3000 and all(got[i] <= n for i, n in enumerate(links))
    assert sum(got.values()) >= 0.995 * links.sum()


def test_no_vectors(spark):
    assert embeddings.near_vectors(spark.createDataFrame([], VECTORS)).count() == 0


def test_only_texts_with_a_copy_go(spark, prose):
    near = lambda seed, k: prose(seed, 60) + f" ending {k}"
    rows = [(1, near(1, 0)), (2, near(1, 1)), (2, prose(2)), (3, prose(3)), (3, prose(3)), (None, near(1, 2)), (None, prose(4)),
            (5, None), (6, ""), (7, near(7, 1)), (7, near(7, 2))]
    docs = spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, text string, node string")
    kept = [(r.doc_id, r.text) for r in ngram_join.without_near_copies(docs).collect()]
    own = {(2, prose(2)), (3, prose(3)), (None, prose(4)), (5, None), (6, "")}
    assert own < set(kept) and len(kept) == len(own) + 2
    assert sum(t is not None and t.startswith(prose(1, 60)) for _, t in kept) == 1
    assert sum(t is not None and t.startswith(prose(7, 60)) for _, t in kept) == 1
