"""Find stretches of text that repeat themselves, and collapse them.

A run is a stretch of words that goes on with some period, at least three
times, and can't be made longer. The smallest periods are found by comparing
the text with itself, shifted by each of them. Longer ones are found scale by
scale: at each scale, hashes of word sequences of one length are reduced to
those that are the smallest in some window around them. Inside a run the
windows repeat, and so do their minima, exactly one period apart. Every pair of
equal minima at a distance that the scale covers is a seed, and comparing words
from there in both directions gives the run's true ends.

Sequences that themselves repeat with a much smaller period are left out of the
windows. They lie in runs that earlier scales have found, and without them
equal minima keep a distance, so the number of seeds stays in proportion to the
text. No run is lost, whatever its period.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

LEAST_WORDS, LEAST_TIMES = 24, 3
FIRST_WIDTH = 32  # words in the sequences of the first scale; it covers periods of 2 to 4 times as many
WORDS_AT_ONCE = 500_000
NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)
RESULT = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def equal_ahead(words: np.ndarray, i: int, j: int) -> int:
    """How many words from i on equal those from j on; i < j."""
    n, step = 0, 32
    while True:
        b = words[j + n:j + n + step]
        differ = words[i + n:i + n + len(b)] != b
        if differ.any():
            return n + int(differ.argmax())
        if len(b) < step:
            return n + len(b)
        n, step = n + step, 2 * step


class Runs:
    """The runs of one array of word numbers: ``found`` maps their ends to the smallest period.

    Add periods in rising order. A run's multiples of its period have the same
    ends, so the first one stays.
    """

    def __init__(self, words: np.ndarray):
        self.words, self.found = words, {}
        self.backwards = words[::-1]

    def add(self, lag: int, spots: np.ndarray) -> None:
        """Extend each of the rising ``spots``, where the words may equal those ``lag`` later."""
        k = 0
        while k < len(spots):
            at = int(spots[k])
            ahead = equal_ahead(self.words, at, at + lag)
            n = len(self.words)
            start = at - equal_ahead(self.backwards, n - at - lag, n - at) if ahead else at
            end = at + ahead
            if end - start + lag >= max(LEAST_WORDS, LEAST_TIMES * lag):
                self.found.setdefault((start, end + lag), lag)
            k = max(k + 1, int(np.searchsorted(spots, end)))


def scan_short_periods(runs: Runs) -> None:
    """Compare the words with themselves at each lag that the scales don't cover.

    A run makes at least ``least`` words in a row equal those a lag later, so
    three of the compared ones among them follow each other.
    """
    words = runs.words
    for lag in range(1, 2 * FIRST_WIDTH):
        least = max(LEAST_WORDS - lag, (LEAST_TIMES - 1) * lag)
        step = least // 3
        same = words[:-lag:step] == words[lag::step]
        runs.add(lag, np.flatnonzero(same[:-2] & same[1:-1] & same[2:]) * step)


def best_in_windows(values: np.ndarray, width: int, best: Callable) -> np.ndarray:
    """The smallest or largest of every ``width`` values in a row; ``width`` is a power of two."""
    reach = 1
    while reach < width:
        values = best(values[:-reach], values[reach:])
        reach *= 2
    return values


def minimizers(hashes: np.ndarray, dull: np.ndarray, width: int) -> np.ndarray:
    """Where a hash is the smallest of some ``width`` in a row, dull ones not counted."""
    values = np.where(dull, NEVER, hashes)
    lows = best_in_windows(values, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    return np.flatnonzero((best_in_windows(np.concatenate([edge, lows, edge]), width, np.maximum) == values) & ~dull)


def scan_scale(runs: Runs, hashes: np.ndarray, width: int) -> None:
    """Find the runs with periods from 2 to 4 times ``width``."""
    dull = np.zeros(len(hashes), bool)
    for (start, end), period in runs.found.items():
        if 3 * period <= width <= end - start:
            dull[start:end - width + 1] = True
    spots = minimizers(hashes, dull, width)
    spots = spots[np.argsort(hashes[spots], kind="stable")]
    values = hashes[spots]
    lags, starts, apart = [], [], 1
    while apart < len(spots):
        lag = spots[apart:] - spots[:-apart]
        near = (values[apart:] == values[:-apart]) & (lag < 4 * width)
        if not near.any():
            break
        seeds = near & (lag >= 2 * width)
        lags.append(lag[seeds])
        starts.append(spots[:-apart][seeds])
        apart += 1
    if lags:
        lag, start = np.concatenate(lags), np.concatenate(starts)
        order = np.lexsort((start, lag))
        lag, start = lag[order], start[order]
        each, begins = np.unique(lag, return_index=True)
        for period, part in zip(each.tolist(), np.split(start, begins[1:]), strict=False):
            runs.add(period, part)


def runs_in(words: np.ndarray, longest: int) -> dict[tuple[int, int], int]:
    """All runs of texts of at most ``longest`` words, put together with a unique number at each border."""
    runs = Runs(words)
    scan_short_periods(runs)
    hashes = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    hashes = (hashes ^ hashes >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(32)
    width, factor = 1, 0xD6E8FEB86659FD93
    while 2 * LEAST_TIMES * width <= longest and len(hashes) > 2 * width:
        if width >= FIRST_WIDTH:
            scan_scale(runs, hashes, width)
        hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
        width, factor = 2 * width, factor * factor & 0xFFFFFFFFFFFFFFFF
    return runs.found


def find_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text's words as (start, length, period), in that order.

    Texts of similar length are searched together, so that only long ones pay
    for long periods.
    """
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    by_size: dict[int, list[int]] = {}
    for i, words in enumerate(texts):
        if len(words) >= LEAST_WORDS:
            by_size.setdefault(len(words).bit_length(), []).append(i)
    for members in by_size.values():
        number: dict[bytes, int] = {}
        parts, begins, at = [np.array([-1])], [], 1
        for k, i in enumerate(members):
            begins.append(at)
            new = set(texts[i]).difference(number)
            number.update(zip(new, range(len(number), len(number) + len(new)), strict=True))
            parts += [np.fromiter(map(number.__getitem__, texts[i]), np.int64, len(texts[i])), np.array([-2 - k])]
            at += len(texts[i]) + 1
        found = runs_in(np.concatenate(parts), max(len(texts[i]) for i in members))
        for (start, end), period in sorted(found.items(), key=lambda r: (r[0][0], r[1])):
            k = int(np.searchsorted(begins, start, "right")) - 1
            out[members[k]].append((start - begins[k], end - start, period))
    return out


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words, joined by spaces, with only the first period of each run."""
    if runs:
        stays = np.ones(len(words), bool)
        for start, length, period in runs:
            stays[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(stays).tolist()]
    return b" ".join(words)


def periodic_runs(text: Column) -> Column:
    """A struct of each whole text's ``runs`` and its ``collapsed`` text.

    Words lie between ASCII white space. A run is a stretch of at least 24
    words, and of at least three periods, in which words one period apart are
    equal and which no neighbouring word extends; its period is the smallest
    such one. Runs are sorted by start, then period. ``collapsed`` leaves out
    every word that some run holds after its first period, and joins the others
    by single spaces. Null, empty and blank texts have no runs and collapse to
    an empty text.
    """
    @F.arrow_udf(RESULT)
    def find(texts: pa.Array) -> pa.Array:
        rows, collapsed, group, held = [], [], [], 0
        texts = texts.cast(pa.binary())
        for i, one in enumerate(texts):
            group.append((one.as_py() or b"").split())
            held += len(group[-1])
            if held > WORDS_AT_ONCE or i == len(texts) - 1:  # bounds memory; texts stay whole
                for words, runs in zip(group, find_runs(group), strict=True):
                    rows.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
                    collapsed.append(collapse(words, runs))
                group, held = [], 0
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        return pa.StructArray.from_arrays([pa.array(rows, kind), pa.array(collapsed, pa.binary()).cast(pa.string())],
                                          ["runs", "collapsed"])

    return find(text)
