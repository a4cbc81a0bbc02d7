"""Byte-level BPE encoding and decoding with a segment tree over pair ranks.

Each leaf of the tree holds the merge rank of one adjacent pair, with its
position in the low bits. The root is then the leftmost pair of lowest rank.
A merge changes at most three leaves, whose ancestors are updated in
logarithmic time, until the root holds no mergeable pair.

Short words, which make up nearly all text, are merged side by side: one
numpy step advances thousands of trees by one merge. Longer words get a tree
of their own.
"""

from __future__ import annotations

import json
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapfeed.llm.tokens import PieceEncoder, as_bytes, tokenizer_json

# The byte-level pre-split: contractions, letters, digits, other signs, spaces.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
                      r"| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
NONE = np.iinfo(np.int32).max  # no merge, in trees of short words
NEVER = np.iinfo(np.int64).max  # the same in those of long words, whose positions take more bits
SIDE_BY_SIDE = 64
ROWS_AT_ONCE = 2000  # their trees fit a processor's cache
KNOWN_WORDS, KNOWN_PIECES = 300_000, 600_000  # remembered with their ids
IDS_AT_ONCE = 1_000_000  # decoded together


def byte_letters() -> dict[int, str]:
    """The printable stand-in that vocabulary files use for each byte."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    moved = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(moved)}


class SegmentTreeBPE:
    """Encoder and decoder for one byte-level BPE vocabulary."""

    def __init__(self, content: str):
        spec = json.loads(content)
        vocab = spec["model"]["vocab"]
        letters = byte_letters()
        to_byte = {c: b for b, c in letters.items()}
        self.byte_id = np.array([vocab[letters[b]] for b in range(256)], np.int64)
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        pieces = [b""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for word, i in vocab.items():
            pieces[i] = bytes(to_byte[c] for c in word)
        for word, i in self.special.items():
            pieces[i] = word.encode()
        # All tokens' bytes in one array, with each token's place and size there.
        self.letters = np.frombuffer(b"".join(pieces), np.uint8)
        self.size = np.array([len(p) for p in pieces], np.int32)
        self.place = np.cumsum(self.size, dtype=np.int32) - self.size
        self.spaced = np.array([p.startswith(b" ") for p in pieces])
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.merged_list = self.merged.tolist()
        self.ranks = {vocab[a] << 32 | vocab[b]: r for r, (a, b) in enumerate(merges)}
        order = sorted(self.ranks)
        self.pair_keys = np.array([*order, NEVER], np.int64)
        self.pair_ranks = np.array([*(self.ranks[k] for k in order), NONE], np.int32)
        self.known: dict[str, bytes] = {}
        self.by_bytes = self.rank(np.repeat(self.byte_id, 256), np.tile(self.byte_id, 256)).reshape(256, 256)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.searchsorted(self.pair_keys, key)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], np.int32(NONE))

    def _merge_rows(self, words: list[bytes], width: int) -> list[bytes]:
        """Merge words of at most ``width`` bytes, a power of two, one tree a row."""
        n, levels = len(words), width.bit_length() - 1
        raw = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(n, width)
        size = np.array([len(w) for w in words])
        place = np.arange(width)
        # Column `width` stands for "no neighbour": a symbol that pairs with nothing.
        symbol = np.full((n, width + 1), -1, np.int64)
        symbol[:, :width] = np.where(place < size[:, None], self.byte_id[raw], -1)
        after = np.tile(np.arange(1, width + 2), (n, 1))
        after[np.arange(n), size - 1] = width
        before = np.tile(np.arange(-1, width), (n, 1))
        before[:, 0] = width
        tree = np.full((n, 2 * width), NONE, np.int32)
        first = self.by_bytes[raw[:, :-1], raw[:, 1:]]
        mergeable = (first != NONE) & (place[:-1] < size[:, None] - 1)
        tree[:, width:-1] = np.where(mergeable, np.where(mergeable, first, 0) << levels | place[:-1], NONE)
        for level in range(levels - 1, -1, -1):
            low, high = 1 << level, 2 << level
            tree[:, low:high] = np.minimum(tree[:, 2 * low:2 * high:2], tree[:, 2 * low + 1:2 * high:2])
        rows = np.flatnonzero(tree[:, 1] != NONE)
        while len(rows):
            root = tree[rows, 1]
            left = root & (width - 1)
            right = after[rows, left]
            beyond, ahead = after[rows, right], before[rows, left]
            new = self.merged[root >> levels]
            symbol[rows, left], symbol[rows, right] = new, -1
            after[rows, left] = beyond
            before[rows, beyond] = left
            here = self.rank(new, symbol[rows, beyond])
            there = self.rank(symbol[rows, ahead], new)
            tree[rows, width + right] = NONE
            tree[rows, width + left] = np.where(here == NONE, NONE, np.where(here == NONE, 0, here) << levels | left)
            has = ahead < width
            tree[rows[has], width + ahead[has]] = np.where(
                there == NONE, NONE, np.where(there == NONE, 0, there) << levels | ahead)[has]
            nodes = np.concatenate([width + right, width + left, width + np.where(has, ahead, left)])
            owner = np.concatenate([rows, rows, rows])
            for _ in range(levels):
                nodes >>= 1
                tree[owner, nodes] = np.minimum(tree[owner, 2 * nodes], tree[owner, 2 * nodes + 1])
            rows = rows[tree[rows, 1] != NONE]
        kept = symbol[:, :width]
        raw, ends = as_bytes(kept[kept >= 0].astype(np.uint32)), 4 * np.cumsum((kept >= 0).sum(axis=1))
        return [raw[a:b] for a, b in pairwise([0, *ends.tolist()])]

    def _merge_one(self, word: bytes) -> bytes:
        """Merge one long word with a tree held in a plain list."""
        n = len(word)
        width = 1 << (n - 1).bit_length()
        shift = width.bit_length() - 1
        symbol = [*self.byte_id[np.frombuffer(word, np.uint8)].tolist()]
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
        ranks, merged = self.ranks, self.merged_list
        tree = [NEVER] * (2 * width)

        def leaf(i: int) -> int:
            j = after[i]
            r = ranks.get(symbol[i] << 32 | symbol[j]) if j < n else None
            return NEVER if r is None else r << shift | i

        tree[width:width + n] = [leaf(i) for i in range(n)]
        for i in range(width - 1, 0, -1):
            tree[i] = min(tree[2 * i], tree[2 * i + 1])
        while tree[1] != NEVER:
            left = tree[1] & (width - 1)
            right = after[left]
            symbol[left], symbol[right] = merged[tree[1] >> shift], -1
            after[left] = after[right]
            if after[left] < n:
                before[after[left]] = left
            tree[width + right] = NEVER
            changed = [right, left]
            tree[width + left] = leaf(left)
            if before[left] >= 0:
                tree[width + before[left]] = leaf(before[left])
                changed.append(before[left])
            for i in changed:
                i = (width + i) >> 1
                while i:
                    tree[i] = min(tree[2 * i], tree[2 * i + 1])
                    i >>= 1
        return as_bytes([s for s in symbol if s >= 0])

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The ids of each non-empty word as unsigned 32-bit integers."""
        out = [b""] * len(words)
        by_width: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            by_width.setdefault(max(4, 1 << (len(word) - 1).bit_length()), []).append(i)
        for width, members in by_width.items():
            if width > SIDE_BY_SIDE:
                for i in members:
                    out[i] = self._merge_one(words[i])
                continue
            for at in range(0, len(members), ROWS_AT_ONCE):
                part = members[at:at + ROWS_AT_ONCE]
                for i, ids in zip(part, self._merge_rows([words[i] for i in part], width), strict=True):
                    out[i] = ids
        return out

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, special strings included."""
        split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        cuts, met = [], set()
        for text in texts:
            parts = split.split(text) if split and any(s in text for s in self.special) else [text]
            cut = []
            for part in parts:
                cut += [part] if part in self.special else WORDS.findall(part)
            cuts.append(cut)
            met.update(cut)
        new = met.difference(self.known)
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known, new = {}, met
        words = [w for w in new if w not in self.special]
        self.known.update(zip(words, self.merge([w.encode() for w in words]), strict=True))
        self.known.update({s: as_bytes([i]) for s, i in self.special.items()})
        ids = self.known.__getitem__
        return [np.frombuffer(b"".join(map(ids, cut)), np.uint32) for cut in cuts]

    def decode(self, lists: pa.ListArray) -> pa.Array:
        """The text of each list of ids; bytes that are not UTF-8 become U+FFFD."""
        out, ends, first = [], lists.offsets.to_numpy(), 0
        while first < len(lists):
            after = max(first + 1, int(np.searchsorted(ends, ends[first] + IDS_AT_ONCE, "right")) - 1)
            ids = lists.values[ends[first]:ends[after]].to_numpy()
            size = self.size[ids]
            at = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])
            raw = self.letters[np.repeat(self.place[ids] - at[:-1], size) + np.arange(at[-1])].tobytes()
            cut = at[ends[first:after + 1] - ends[first]].tolist()
            out.append(pa.array([raw[a:b].decode("utf-8", "replace") for a, b in pairwise(cut)], pa.string()))
            first = after
        found = pa.concat_arrays(out) if out else pa.array([], pa.string())
        return pc.if_else(lists.is_valid(), found, pa.scalar(None, pa.string()))


@lru_cache(maxsize=2)
def _codec(content: str) -> tuple[SegmentTreeBPE, PieceEncoder]:
    bpe = SegmentTreeBPE(content)
    return bpe, PieceEncoder(bpe.encode_all, list(bpe.special), bpe.spaced, cache_size=KNOWN_PIECES)


def encode_text(spark: SparkSession, text: Column, tokenizer: str | None = None) -> Column:
    """An array<int> column with the BPE ids of each whole text; null gives no ids."""
    content = spark.sparkContext.broadcast(tokenizer_json(tokenizer))

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def encode(texts: pa.Array) -> pa.Array:
        return _codec(content.value)[1].id_lists(texts)

    return encode(text)


def decode_ids(spark: SparkSession, ids: Column, tokenizer: str | None = None) -> Column:
    """The text of each array of ids; a null array gives null."""
    content = spark.sparkContext.broadcast(tokenizer_json(tokenizer))

    @F.arrow_udf(T.StringType())
    def decode(lists: pa.Array) -> pa.Array:
        return _codec(content.value)[0].decode(lists)

    return decode(ids)
