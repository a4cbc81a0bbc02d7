"""Language identification: first the language family, then the language in it.

Related languages share many letter sequences, so one classifier over all
languages spends its weights on telling families apart. Here the family is
decided first. Within it, a linear support vector machine for each pair of
languages only has to weigh what separates those two.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass, field
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfeed.llm.common import in_training_part, labelled_sample, text_key

# Language codes by family; a language not listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl da sv no nb nn is af fy lb",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk be pl cs sk sl hr sr bs bg mk",
}
FEATURES = 1 << 12
SAMPLE = 1000  # texts a language that the classifiers learn from
PART = 1 << 20  # characters looked at together
SLOPE = 2.0  # how fast confidence grows with a classifier's margin


@cache
def letters() -> np.ndarray:
    return np.array([unicodedata.category(chr(i))[0] == "L" for i in range(0x110000)])


def letter_counts(text: str) -> np.ndarray | None:
    """Counts of hashed runs of two and three letters over a whole text; None without letters."""
    total, seen = np.zeros(FEATURES), False
    for at in range(0, len(text), PART):
        code = np.frombuffer(text[max(0, at - 2):at + PART].lower().encode("utf-32-le", "replace"), "<u4")
        letter = letters()[code]
        seen = seen or bool(letter.any())
        code = np.where(letter, code, 32).astype(np.uint32)
        code = np.concatenate([[np.uint32(32)], code, [np.uint32(32)]]).astype(np.uint32)
        two = code[:-1] * np.uint32(0x9E3779B1) + code[1:] * np.uint32(0x85EBCA77)
        three = (two[:-1] ^ (two[:-1] >> 15)) * np.uint32(0xC2B2AE3D) + code[2:] * np.uint32(0x27D4EB2F)
        for grams, inner in ((two, code[:-1] != 32), (three, code[1:-1] != 32)):
            total += np.bincount(grams[inner] >> 20, minlength=FEATURES)
    return total if seen else None


def features(text: str) -> np.ndarray | None:
    """Square roots of the shares of each hashed run, a vector of length 1."""
    counts = letter_counts(text)
    return None if counts is None or not counts.any() else np.sqrt(counts / counts.sum()).astype(np.float32)


def train_svm(x: np.ndarray, y: np.ndarray, c: float = 10.0, rounds: int = 20) -> np.ndarray:
    """A linear support vector machine by coordinate steps on the dual problem; y is 1 or -1."""
    weights, dual = np.zeros(x.shape[1]), np.zeros(len(x))
    rng = np.random.default_rng(0)
    size = (x * x).sum(axis=1)
    for _ in range(rounds):
        for i in rng.permutation(len(x)):
            new = min(max(dual[i] - (y[i] * (weights @ x[i]) - 1) / size[i], 0), c)
            if new != dual[i]:
                weights += (new - dual[i]) * y[i] * x[i]
                dual[i] = new
    return weights


@dataclass
class OneVersusOne:
    """A machine for each pair of classes; the class that wins most pairs is chosen."""

    classes: list[str]
    weights: np.ndarray = field(default_factory=lambda: np.zeros((0, FEATURES + 1)))

    @classmethod
    def learn(cls, x: np.ndarray, y: np.ndarray) -> OneVersusOne:
        classes = sorted(set(y))
        machines = [train_svm(x[w := np.isin(y, [a, b])], np.where(y[w] == a, 1.0, -1.0))
                    for a, b in combinations(classes, 2)]
        return cls(classes, np.array(machines).reshape(-1, x.shape[1]))

    def choose(self, x: np.ndarray) -> tuple[str, float]:
        """The class, and the least sure of its pairwise decisions, from 0 to 1."""
        margins = self.weights @ x
        won = {c: [] for c in self.classes}
        for (a, b), m in zip(combinations(self.classes, 2), margins.tolist(), strict=True):
            won[a].append(m)
            won[b].append(-m)
        best = max(self.classes, key=lambda c: (sum(m > 0 for m in won[c]), sum(won[c])))
        return best, float(min((1 / (1 + np.exp(-SLOPE * m)) for m in won[best]), default=1.0))


@dataclass
class LanguageModel:
    family_of: dict[str, str]
    families: OneVersusOne
    languages: dict[str, OneVersusOne]

    def predict(self, text: str | None) -> tuple[str, float]:
        x = features(text) if text else None
        if x is None or not self.languages:
            return "und", 0.0
        x = np.append(x, 1.0)
        family, sure = self.families.choose(x)
        language, surer = self.languages[family].choose(x)
        return language, sure * surer


def learn_languages(samples: list[tuple[str, str]]) -> LanguageModel:
    """A model from (text, language) pairs; texts without letters are left out."""
    family_of = {code: name for name, codes in FAMILIES.items() for code in codes.split()}
    known = [(np.append(x, np.float32(1)), lang) for text, lang in samples if (x := features(text)) is not None]
    x, lang = np.array([k[0] for k in known]), np.array([k[1] for k in known])
    family = np.array([family_of.get(k, k) for k in lang])
    return LanguageModel(family_of, OneVersusOne.learn(x, family) if known else OneVersusOne([]),
                         {f: OneVersusOne.learn(x[family == f], lang[family == f]) for f in sorted(set(family))})


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          per_language: int = SAMPLE) -> LanguageModel:
    """Learn from at most ``per_language`` labelled texts of each language, held-out rows excepted."""
    rows = docs.where(in_training_part(id_col)).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("label"))
    return learn_languages(labelled_sample(rows.select("id", text_key("text"), "label"), rows.select("id", "text"), per_language))


def language_of(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """A struct column ``lang``, ``score`` for each whole text.

    ``und`` with score 0 for null, empty and letterless texts, and for all
    texts if there was nothing to learn from.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                           pa.array([f[1] for f in found], pa.float64())], ["lang", "score"])

    return predict(text)
