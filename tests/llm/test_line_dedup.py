"""Repeated lines against plain Python."""
import random
from collections import defaultdict

import pytest

from snapfeed.llm.line_dedup import drop_repeated_lines

SCHEMA = "doc_id long, text string, n_lines string, at string"


def plain(rows, min_chars, least_docs):
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\f\r"))
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if i is not None:
                holders[key(line)].add(i)
    for i, text in rows:
        lines = (text or "").split("\n")
        stays = [x for x in lines if i is None or len(key(x)) < min_chars or len(holders[key(x)]) < least_docs
                 or min(holders[key(x)]) == i]
        yield i, "\n".join(stays), len(lines), len(lines) - len(stays)


@pytest.mark.parametrize("least_docs", [2, 3])
def test_lines_equal_plain_python(spark, least_docs):
    rng = random.Random(least_docs)
    pool = ["", "short", "ten chars!", "\tTen Chars! ", "a longer line of text", "A LONGER LINE OF TEXT\r", "zehn Ü ä öß",
            "ZEHN ü ä öß", "ZEHN Ü ä öß", " a longer line of text", "nine char", *(f"only line {k}" for k in range(40))]
    rows = [(i, "\n".join(rng.choices(pool, k=rng.randint(1, 12)))) for i in range(120)]
    rows += [(200, None), (201, ""), (202, "\n\n"), (None, "a longer line of text"), (None, None), rows[5], (7, "ten chars!")]
    docs = spark.createDataFrame([(*r, "own", "own") for r in rows], SCHEMA)
    got = [tuple(r) for r in drop_repeated_lines(docs, min_chars=10, least_docs=least_docs).collect()]
    order = lambda r: (r[0] is None, r[0] or 0, r)
    assert sorted(got, key=order) == sorted(plain(rows, 10, least_docs), key=order)


def test_no_rows(spark):
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
