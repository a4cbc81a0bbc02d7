"""Language and toxicity models on held-out texts of invented words."""
import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from snapfeed.llm import language, toxicity
from snapfeed.llm.common import labelled_sample, text_key

STEMS = {"en": "thwesand", "de": "schunzei", "fr": "eauxiqlé", "es": "ciónasll"}


def test_languages_of_held_out_texts(spark, prose):
    rows = [(i, prose(i, 30, STEMS[k]), k, "x") for i, k in enumerate(list(STEMS) * 60)]
    odd = [(1000, None, "en", "x"), (1001, "12 34 !", "en", "x"), (1002, "", None, "x"), (1003, prose(1, 20), None, "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score string")
    found = language.language_of(spark, F.col("text"), language.train(docs))
    got = {r.doc_id: r for r in docs.select("doc_id", "lang", found.alias("found")).collect()}
    assert np.mean([got[i].found.lang == k for i, _, k, _ in rows]) > 0.97
    assert all(0 <= r.found.score <= 1 for r in got.values())
    assert [got[i].found.lang for i in (1000, 1001, 1002)] == ["und"] * 3 and got[1003].found.lang in STEMS


def test_nothing_or_one_language_to_learn_from(spark):
    none = language.learn_languages([])
    assert none.predict("text") == ("und", 0.0)
    assert language.learn_languages([("some text", "en"), ("123", "de")]).predict("other")[0] == "en"


def marked(prose, seed, toxic):
    """A text of invented words; toxic ones hold a few words made up for this test."""
    words = prose(seed, random.Random(seed).randint(5, 300)).split()
    if toxic:
        for bad in random.Random(seed).sample(["grubzak", "fleebnorg", "wuzzplat"], 2):
            words.insert(random.Random(seed + 1).randrange(len(words)), bad)
    return " ".join(words)


def test_toxic_words_are_found_anywhere_in_held_out_texts(spark, prose):
    rows = [(i, marked(prose, i, i % 4 == 0), int(i % 4 == 0)) for i in range(900)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int"))
    new = [(i, marked(prose, i, i % 2 == 0), i % 2 == 0) for i in range(5000, 5200)]
    long = prose(7, 20_000)
    texts = [t for _, t, _ in new] + [long, long + " grubzak fleebnorg", None, "", "!"]
    scores = model.score(texts)
    assert np.mean((scores[:200] >= 0.5) == [t for *_, t in new]) > 0.95
    assert scores[200] < 0.5 <= scores[201] and scores[202] == scores[203] == 0
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    got = df.select("i", toxicity.toxicity_of(spark, F.col("text"), model).alias("s")).orderBy("i").collect()
    assert np.allclose([r.s for r in got], scores, atol=1e-5)


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    net = toxicity.Network(4)
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}
    x, y = rng.normal(size=(6, 5, 4)), rng.integers(0, 2, 5).astype(float)
    mask = np.arange(6)[:, None, None] < np.array([6, 6, 3, 1, 5])[None, :, None]
    loss = lambda: np.mean(np.logaddexp(0, net.forward(x, mask)) - y * net.forward(x, mask))
    for name, g in net.gradients(x, mask, y).items():
        at = tuple(rng.integers(0, s) for s in g.shape)
        old, step = net.p[name][at], 1e-2
        net.p[name][at] = old + step
        up = loss()
        net.p[name][at] = old - step
        down = loss()
        net.p[name][at] = old
        assert abs((up - down) / (2 * step) - g[at]) < 1e-3


def test_nothing_to_learn_from():
    model = toxicity.learn_toxicity([])
    assert model.score([None, "a b"]).shape == (2,)


def test_the_sample_is_bounded_and_copies_take_no_place_in_it(spark):
    texts = ["copied"] * 3000 + [f"text {i}" for i in range(4000)] + ["other"] * 5 + [None]
    labels = ["a"] * 7000 + ["b"] * 6
    docs = spark.createDataFrame([(i // 2, t, k) for i, (t, k) in enumerate(zip(texts, labels, strict=True))],
                                 "id long, text string, label string")
    sample = labelled_sample(docs.select("id", text_key("text"), "label"), docs, 200)
    assert len(sample) == len(set(sample)) == 201 and ("other", "b") in sample
    assert all(t.startswith(("text", "copied")) for t, k in sample if k == "a")


def test_held_out_rows_are_not_learned_from(spark, prose):
    """Held-out rows say the opposite of all others, so learning from them would show."""
    bad = "grubzak"  # made up for this test
    held_out = lambda i: zlib.crc32(str(i).encode()) % 5 == 0
    rows = [(i, prose(i, 40) + f" {bad}" * (i % 2), int((i % 2 == 1) != held_out(i))) for i in range(800)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int"))
    scores = model.score([r[1] for r in rows if held_out(r[0])])
    assert np.mean([(s >= 0.5) == (r[0] % 2 == 1) for s, r in zip(scores, filter(lambda r: held_out(r[0]), rows), strict=True)]) > 0.95
