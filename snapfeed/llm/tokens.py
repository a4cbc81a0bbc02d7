"""Token ids of whole texts, as the ``tokenizers`` library gives them.

Byte-level BPE never merges across the border between a non-space character
and a space, so a text can be cut there and each piece encoded once and
remembered. Natural text repeats its words, which makes this several times
faster than encoding every text as a whole, with the same ids.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A space with white space on both sides is the one place where a cut before
# the space would change how a run of white space is split.
BLANK_RUN = re.compile(r"\s \s")
BLANK = r"[\pZ\x09-\x0D\x1C-\x1F\x{85}]"
BLANK_RUN_RE2 = f"{BLANK} {BLANK}"  # the same for Arrow, whose \s is ASCII only
CACHE_SIZE = 1_000_000  # pieces remembered
BYTES_AT_ONCE = 4 << 20  # of text cut into pieces together


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's content; by default byte_bpe_50k.json in TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        return f.read()


def cut_at_spaces(text: str) -> list[str]:
    """Pieces which, joined by single spaces, give the text again.

    Every cut is also a cut of the tokenizer's own pre-splitting.
    """
    pieces = text.split(" ")
    if not BLANK_RUN.search(text):
        return pieces
    out = pieces[:1]
    for before, piece in zip(pieces, pieces[1:], strict=False):
        blank_before = before == "" and len(out) > 1 or before[-1:].isspace()
        if (blank_before or before == "") and (piece == "" or piece[0].isspace()):
            out[-1] += " " + piece
        else:
            out.append(piece)
    return out


def as_bytes(ids: list[int] | np.ndarray) -> bytes:
    """The ids as unsigned 32-bit integers."""
    return ids.tobytes() if isinstance(ids, np.ndarray) else array("I", ids).tobytes()


class PieceEncoder:
    """Encodes texts piece by piece, remembering the ids of pieces it has seen.

    ``encode_all`` gives the ids of each of a list of strings; texts holding
    one of the ``special`` strings are passed to it whole. ``starts`` tells for
    each id whether its token begins with a space: unknown pieces are encoded
    as one text, and such tokens show where each piece begins.
    """

    def __init__(self, encode_all: Callable[[list[str]], Iterable[list[int] | np.ndarray]],
                 special: list[str], starts: np.ndarray, cut: bool = True, cache_size: int = CACHE_SIZE):
        self.encode_all, self.special, self.starts, self.cut = encode_all, special, starts, cut
        self.cache_size = cache_size
        self.known: dict[str, bytes] = {}

    def _learn(self, pieces: list[str]) -> None:
        new = [x for x in pieces if x not in self.known]
        if len(self.known) + len(new) > self.cache_size:
            self.known = {}
            new = pieces
        odd = [x for x in new if not x or x[0].isspace() or " " in x]
        if odd:
            new = list(set(new).difference(odd))
            self.known.update(zip(odd, map(as_bytes, self.encode_all([" " + x for x in odd])), strict=True))
        if new:
            ids = np.array(next(iter(self.encode_all([" " + " ".join(new)]))), np.uint32)
            begins = (np.flatnonzero(self.starts[ids]) * 4).tolist()
            raw = ids.tobytes()
            self.known.update(zip(new, map(raw.__getitem__, map(slice, begins, [*begins[1:], len(raw)])), strict=True))

    def _pieces(self, texts: pa.Array) -> pa.ListArray:
        """The pieces of each text, of which there is one at least."""
        whole = np.full(len(texts), not self.cut)
        for s in self.special:
            whole |= pc.match_substring(texts, s).to_numpy(zero_copy_only=False)
        odd = whole | pc.match_substring_regex(texts, BLANK_RUN_RE2).to_numpy(zero_copy_only=False)
        plain = pc.split_pattern(texts.filter(pa.array(~odd)), " ")
        if not odd.any():
            return plain
        cuts = [[t] if w else cut_at_spaces(t) for t, w in zip(texts.filter(pa.array(odd)).to_pylist(), whole[odd], strict=True)]
        order = np.empty(len(texts), np.int64)
        order[np.concatenate([np.flatnonzero(~odd), np.flatnonzero(odd)])] = np.arange(len(texts))
        return pa.concat_arrays([plain, pa.array(cuts, plain.type)]).take(pa.array(order))

    def _encode_part(self, texts: pa.Array) -> tuple[bytes, np.ndarray]:
        lists = self._pieces(texts)
        pieces, ends = lists.flatten(), np.cumsum([0, *pc.list_value_length(lists).to_numpy()])
        later = np.ones(len(pieces), bool)
        later[ends[:-1]] = False  # a text's first piece has no space before it
        found = pieces.filter(pa.array(later)).dictionary_encode()
        distinct = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(distinct)
        firsts = map(as_bytes, self.encode_all(pieces.take(pa.array(ends[:-1])).to_pylist()))
        ids = pa.array([*map(self.known.__getitem__, distinct), *firsts], pa.large_binary())
        at = np.empty(len(pieces), np.int64)
        at[later] = found.indices.to_numpy()
        at[ends[:-1]] = len(distinct) + np.arange(len(texts))
        joined = ids.take(pa.array(at))
        _, places, raw = joined.buffers()
        return raw, np.frombuffer(places, np.int64)[ends]

    def encode_parts(self, texts: pa.Array) -> Iterator[tuple[pa.Buffer, np.ndarray]]:
        """The ids of a few texts at a time, one after another as unsigned 32-bit integers.

        With them comes the byte at which each text's ids begin, and the end of
        the last. A null text counts as empty.
        """
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        ends, first = np.cumsum([0, *pc.binary_length(texts).to_numpy()]), 0
        while first < len(texts):
            after = max(first + 1, int(np.searchsorted(ends, ends[first] + BYTES_AT_ONCE, "right")) - 1)
            yield self._encode_part(texts[first:after])
            first = after

    def encode(self, texts: pa.Array | list[str | None]) -> list[bytes]:
        """The ids of each text as unsigned 32-bit integers; null counts as empty."""
        if isinstance(texts, list):
            texts = pa.array(texts, pa.large_string())
        out: list[bytes] = []
        for ids, at in self.encode_parts(texts):
            raw = ids.to_pybytes()
            out += [raw[a:b] for a, b in pairwise(at.tolist())]
        return out

    def id_lists(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text as Arrow lists of 32-bit integers."""
        parts = [pa.ListArray.from_arrays(pa.array(at // 4, pa.int32()), pa.Array.from_buffers(pa.int32(), at[-1] // 4, [None, ids]))
                 for ids, at in self.encode_parts(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))


_encoders: dict[int, PieceEncoder] = {}


def library_encoder(content: str, cache_size: int = CACHE_SIZE) -> PieceEncoder:
    """This process's encoder for a tokenizer file's content, remembering at most ``cache_size`` pieces."""
    if hash(content) not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        spec = json.loads(content)
        split = spec.get("pre_tokenizer") or {}
        cut = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
               and not split.get("add_prefix_space") and not spec.get("normalizer"))
        _encoders[hash(content)] = PieceEncoder(
            lambda texts: (e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)),
            [t["content"] for t in spec.get("added_tokens", [])],
            np.array([(tokenizer.id_to_token(i) or "").startswith("\u0120")
                      for i in range(tokenizer.get_vocab_size())]), cut)
    _encoders[hash(content)].cache_size = cache_size
    return _encoders[hash(content)]


def token_ids(spark: SparkSession, text: Column, tokenizer: str | None = None) -> Column:
    """An array<int> column with the ids of each whole text."""
    content = spark.sparkContext.broadcast(tokenizer_json(tokenizer))

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def encode(texts: pa.Array) -> pa.Array:
        return library_encoder(content.value).id_lists(texts)

    return encode(text)
