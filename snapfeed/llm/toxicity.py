"""Toxicity of whole texts, from a bidirectional gated recurrent network.

A text is read in overlapping windows of words. Each word enters the network
with what is known of the word itself and of the letter sequences in it, so
that spellings never seen before still say something. Attention pools the
states of a window to one score, and a text scores as its worst window.

The network is trained in numpy. Word and letter inputs are learned from one
half of the sample and the network from the other, so that it meets words as
uncertain as they will be in new texts.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfeed.llm.common import in_training_part, labelled_sample, text_key

WIDTH, STRIDE = 32, 16  # words in a window, and from one window to the next
HIDDEN = 8
GRAMS = 1 << 18
SAMPLE = 3000  # texts a label that the model learns from
KNOWN_WORDS = 300_000  # inputs of words kept in memory
TOGETHER = 4000  # windows scored together
TEXTS_AT_ONCE = 1000  # texts held as strings together
WORDS_AT_ONCE = 20_000  # words whose letter runs are held together


def gram_slots(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash slots of each word: first the whole word's, then those of its 3- to 5-letter runs.

    Returns the slots of all words in one array, and where each word begins.
    """
    text = np.frombuffer(b"".join(b"<" + w + b">" for w in words), np.uint8).astype(np.uint32)
    size = np.array([len(w) + 2 for w in words])
    owner = np.repeat(np.arange(len(words)), size)
    slots = [np.array([zlib.crc32(w) for w in words], np.uint32) & np.uint32(GRAMS - 1)]
    owners = [np.arange(len(words))]
    run = text
    for n in (2, 3, 4, 5):
        run = run[:-1] * np.uint32(0x01000193) ^ text[n - 1:]
        if n > 2:
            inside = owner[:len(run)] == owner[n - 1:]
            mixed = run[inside] * np.uint32(0x9E3779B1)
            slots.append(mixed >> 14)
            owners.append(owner[:len(run)][inside])
    owners = np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return np.concatenate(slots)[order], np.searchsorted(owners[order], np.arange(len(words)))


def split_words(text: str) -> list[str]:
    return text.lower().split()


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Gated recurrent units in both directions, attention over their states, one output."""

    def __init__(self, inputs: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        new = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        self.p = {f"{d}{k}": v for d in "fb" for k, v in (
            ("x", new(inputs, 3 * HIDDEN)), ("h", new(HIDDEN, 3 * HIDDEN)), ("c", np.zeros(3 * HIDDEN, np.float32)))}
        self.p |= {"attend": new(2 * HIDDEN, 1), "out": new(2 * HIDDEN, 1), "bias": np.zeros(1, np.float32)}

    def _run(self, x: np.ndarray, mask: np.ndarray, d: str, keep: list | None) -> np.ndarray:
        """The states of one direction, (steps, windows, HIDDEN)."""
        steps, n, _ = x.shape
        given = x @ self.p[d + "x"] + self.p[d + "c"]
        h, out, u = np.zeros((n, HIDDEN), np.float32), np.empty((steps, n, HIDDEN), np.float32), self.p[d + "h"]
        for t in range(steps) if d == "f" else range(steps - 1, -1, -1):
            own = h @ u
            gates = sigmoid(given[t, :, :2 * HIDDEN] + own[:, :2 * HIDDEN])
            stay, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(given[t, :, 2 * HIDDEN:] + reset * own[:, 2 * HIDDEN:])
            after = np.where(mask[t], new + stay * (h - new), h)
            if keep is not None:
                keep.append((t, h, own, stay, reset, new))
            out[t] = h = after
        return out

    def forward(self, x: np.ndarray, mask: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """The logit of each window; x is (steps, windows, inputs), mask (steps, windows, 1)."""
        passes = {d: None if keep is None else [] for d in "fb"}
        h = np.concatenate([self._run(x, mask, d, passes[d]) for d in "fb"], axis=2)
        score = np.where(mask, h @ self.p["attend"], -1e9)
        share = np.exp(score - score.max(axis=0))
        share /= share.sum(axis=0)
        pooled = (share * h).sum(axis=0)
        if keep is not None:
            keep.update(passes, h=h, share=share, pooled=pooled)
        return (pooled @ self.p["out"] + self.p["bias"])[:, 0]

    def gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss."""
        keep: dict = {}
        d_logit = ((sigmoid(self.forward(x, mask, keep)) - y) / len(y)).astype(np.float32)[:, None]
        h, share = keep["h"], keep["share"]
        g = {"out": keep["pooled"].T @ d_logit, "bias": d_logit.sum(axis=0)}
        d_pooled = d_logit @ self.p["out"].T
        d_share = (h * d_pooled).sum(axis=2, keepdims=True)
        d_score = share * (d_share - (share * d_share).sum(axis=0))
        g["attend"] = np.einsum("tnh,tno->ho", h, d_score)
        d_h = share * d_pooled + d_score @ self.p["attend"].T
        for d, part in (("f", d_h[:, :, :HIDDEN]), ("b", d_h[:, :, HIDDEN:])):
            u, later = self.p[d + "h"], np.zeros_like(part[0])
            g |= {d + k: np.zeros_like(self.p[d + k]) for k in "xhc"}
            for t, h0, own, stay, reset, new in reversed(keep[d]):
                total = part[t] + later
                here = np.where(mask[t], total, 0)
                d_new = here * (1 - stay) * (1 - new * new)
                d_stay = here * (h0 - new) * stay * (1 - stay)
                d_reset = d_new * own[:, 2 * HIDDEN:] * reset * (1 - reset)
                d_given = np.hstack([d_stay, d_reset, d_new])
                d_own = np.hstack([d_stay, d_reset, d_new * reset])
                g[d + "x"] += x[t].T @ d_given
                g[d + "c"] += d_given.sum(axis=0)
                g[d + "h"] += h0.T @ d_own
                later = total - here + here * stay + d_own @ u.T
        return g


@dataclass
class ToxicityModel:
    odds: np.ndarray  # of each slot: log odds of toxic against clean texts, drawn to 0 where rare
    network: Network
    trained: bool = False  # on toxic and clean texts; if not, scores mean nothing
    known: dict[str, int] = field(default_factory=dict)
    inputs: np.ndarray = field(default_factory=lambda: np.zeros((0, 4), np.float32))

    def __getstate__(self):
        return {"odds": self.odds, "network": self.network, "trained": self.trained, "known": {}, "inputs": np.zeros((0, 4), np.float32)}

    def word_inputs(self, words: list[str]) -> np.ndarray:
        """Of each word: its own odds, and the largest, smallest and mean odds of its letter runs."""
        out = []
        for at in range(0, len(words), WORDS_AT_ONCE):
            slots, begins = gram_slots([w.encode("utf-8", "replace") for w in words[at:at + WORDS_AT_ONCE]])
            odds = self.odds[slots]
            own = odds[begins].copy()
            odds[begins] = 0
            size = np.diff([*begins, len(odds)])
            out.append(np.stack([own, np.maximum.reduceat(odds, begins), np.minimum.reduceat(odds, begins),
                                 np.add.reduceat(odds, begins) / size], axis=1).astype(np.float32))
        return np.concatenate([np.zeros((0, 4), np.float32), *out])

    def numbered(self, texts: list[list[str]]) -> list[np.ndarray]:
        """Each text's words as rows of ``inputs``."""
        new = list(set().union(*texts).difference(self.known))
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known, self.inputs = {}, self.inputs[:0]
            new = list(set().union(*texts))
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            self.inputs = np.concatenate([self.inputs, self.word_inputs(new)])
        find = self.known.__getitem__
        return [np.fromiter(map(find, t), np.int64, len(t)) for t in texts]

    @staticmethod
    def windows(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """All windows of the numbered texts, -1 where a text is shorter; and whose they are."""
        rows, owner = [], []
        for i, ids in enumerate(texts):
            if not len(ids):
                continue
            if len(ids) <= WIDTH:
                rows.append(np.pad(ids, (0, WIDTH - len(ids)), constant_values=-1)[None])
            else:
                starts = np.append(np.arange(0, len(ids) - WIDTH, STRIDE), len(ids) - WIDTH)
                rows.append(ids[starts[:, None] + np.arange(WIDTH)])
            owner.append(np.full(len(rows[-1]), i))
        if not rows:
            return np.zeros((0, WIDTH), np.int64), np.zeros(0, np.int64)
        return np.concatenate(rows), np.concatenate(owner)

    def read(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        steps = windows.T
        return self.inputs[steps], (steps >= 0)[:, :, None]

    def logits(self, windows: np.ndarray) -> np.ndarray:
        parts = [self.network.forward(*self.read(windows[i:i + TOGETHER])) for i in range(0, len(windows), TOGETHER)]
        return np.concatenate(parts) if parts else np.zeros(0, np.float32)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The toxicity of each whole text; 0 without words."""
        out = np.zeros(len(texts))
        group: list[list[str]] = []
        first = held = 0
        for i, text in enumerate(texts):
            group.append(split_words(text or ""))
            held += len(group[-1])
            if held > 200_000 or i == len(texts) - 1:  # bounds memory; texts stay whole
                windows, owner = self.windows(self.numbered(group))
                np.maximum.at(out, first + owner, sigmoid(self.logits(windows).astype(np.float64)))
                group, first, held = [], i + 1, 0
        return out


def gram_odds(texts: list[np.ndarray], toxic: np.ndarray, words: list[str]) -> np.ndarray:
    """Log odds of each slot, from the number of toxic and clean texts that have it.

    ``texts`` holds each text's words as numbers of ``words``.
    """
    slots, size = [], []
    for at in range(0, len(words), WORDS_AT_ONCE):
        part, begins = gram_slots([w.encode("utf-8", "replace") for w in words[at:at + WORDS_AT_ONCE]])
        slots.append(part.astype(np.int32))
        size.append(np.diff([*begins, len(part)]))
    seen = np.zeros((2, GRAMS))
    if slots:
        slots, size = np.concatenate(slots), np.concatenate(size)
        begins = np.cumsum(size) - size
    for ids, label in zip(texts, toxic, strict=True):
        if len(ids):
            own = np.unique(ids)
            n = size[own]
            inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            seen[int(label), np.unique(slots[np.repeat(begins[own], n) + inside])] += 1
    n = np.maximum(1, [np.sum(toxic == 0), np.sum(toxic == 1)])[:, None]
    share = (seen + 0.5) / (n + 1)
    total = seen.sum(axis=0)
    return (np.log(share[1] / share[0]) * total / (total + 5)).astype(np.float32)


def learn_toxicity(samples: list[tuple[str, int]], rounds: int = 12, seed: int = 0) -> ToxicityModel:
    """A model from (text, label) pairs, label 1 for toxic.

    In each round the network learns from the window of each text that now
    scores worst, and from one more of each clean text.
    """
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(samples))
    number: dict[str, int] = {}
    texts = []
    for i in order:  # one text's words at a time, as strings take far more memory than numbers
        words = split_words(samples[i][0])
        texts.append(np.array([number.setdefault(w, len(number)) for w in words], np.int32))
    toxic = np.array([int(samples[i][1]) for i in order], np.int64)
    half = len(texts) // 2
    model = ToxicityModel(gram_odds(texts[:half], toxic[:half], list(number)), Network(4, seed))
    model.known, model.inputs = number, model.word_inputs(list(number))
    windows, owner = model.windows(texts[half:])
    if not len(windows):
        return model
    y = toxic[half:][owner].astype(np.float32)
    worded = toxic[:half][[len(ids) > 0 for ids in texts[:half]]]
    model.trained = len(set(worded)) == len(set(y)) == 2
    logits = np.where(windows >= 0, model.inputs[windows, 0], -9).max(axis=1)  # at first, the worst word
    p, mean, square, step = model.network.p, {}, {}, 0
    for _ in range(rounds):
        worst = np.lexsort((-logits, owner))[np.unique(owner, return_index=True)[1]]
        extra = rng.choice(len(windows), min(len(windows), len(worst)))
        chosen = np.concatenate([worst, extra[y[extra] == 0]])
        for _ in range(3):
            rng.shuffle(chosen)
            for at in range(0, len(chosen), 128):
                part = chosen[at:at + 128]
                step += 1
                for k, g in model.network.gradients(*model.read(windows[part]), y[part]).items():
                    mean[k] = 0.9 * mean.get(k, 0) + 0.1 * g
                    square[k] = 0.99 * square.get(k, 0) + 0.01 * g * g
                    p[k] -= (0.01 * (mean[k] / (1 - 0.9 ** step))
                             / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
        logits = model.logits(windows)
    return model


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", per_label: int = SAMPLE) -> ToxicityModel:
    """Learn from at most ``per_label`` texts of each label, held-out rows excepted."""
    texts = docs.where(in_training_part(id_col)).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marks = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where(F.col("label").isin(0, 1))
    return learn_toxicity(labelled_sample(texts.select("id", text_key("text")).join(marks, "id"), texts, per_label))


def toxicity_of(spark: SparkSession, text: Column, model: ToxicityModel) -> Column:
    """The score of each whole text, from 0 to 1; null and empty texts score 0."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [shared.value.score(texts[at:at + TEXTS_AT_ONCE].to_pylist()) for at in range(0, len(texts), TEXTS_AT_ONCE)]
        return pa.array(np.concatenate([np.zeros(0), *parts]))

    return score(text)
