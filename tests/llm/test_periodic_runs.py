"""Periodic runs against a search that tries every period at every place."""
import random

import pytest
from pyspark.sql import functions as F

from snapfeed.llm import periodic_runs as P


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // P.LEAST_TIMES + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end - at + q >= max(P.LEAST_WORDS, P.LEAST_TIMES * q):
                found.setdefault((at, end + q), q)
            at = end + 1
    return sorted((s, e - s, q) for (s, e), q in found.items())


def made(rng):
    """Words of a small alphabet with repeated stretches inside repeated stretches."""
    word = lambda: str(rng.randrange(rng.choice([2, 3, 30]))).encode()
    out = []
    while len(out) < rng.choice([0, 30, 300, 1300]):
        part = [word() for _ in range(rng.choice([1, 2, 7, 40, 70, 150]))]
        if rng.random() < 0.5:
            part = part * rng.randint(2, 6) + [word() for _ in range(rng.randrange(9))]
        part = part * rng.randint(1, 5)
        out += part + part[:rng.randrange(len(part))]
    return out[:2000]


@pytest.mark.parametrize("seed", range(8))
def test_all_runs_are_found(seed):
    rng = random.Random(seed)
    texts = [made(rng) for _ in range(15)] + [[], [b"a"], [b"a"] * 23, [b"a"] * 24, [b"a"] * 1500, [b"a", b"b"] * 300]
    for words, runs in zip(texts, P.find_runs(texts), strict=True):
        assert runs == plain_runs(words)


def test_columns_of_odd_texts(spark):
    texts = [None, "", " \n", "one two", "a b " * 30 + "c", "x y " * 24, "é\tü\n" * 13]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    got = [r.found for r in df.select("i", P.periodic_runs(F.col("text")).alias("found")).orderBy("i").collect()]
    assert [[tuple(x) for x in r.runs] for r in got] == [
        [], [], [], [], [(0, 60, 2)], [(0, 24, 1)], [(0, 26, 2)]]
    assert [r.collapsed for r in got] == ["", "", "", "one two", "a b c", "x y", "é ü"]
    assert df.limit(0).select(P.periodic_runs(F.col("text"))).count() == 0
