"""Token ids, packing, token files and BPE against the tokenizers library."""
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from snapfeed.llm import bpe, packing, token_files, tokens
from snapfeed.llm.tokens import library_encoder, tokenizer_json

PARTS = [" ", "  ", "\n", "\t", "'s", "a", "bc", "é", "12", "!", "漢字", "\x85", "\x1c", "<|endoftext|>", "x" * 90]
SCHEMA = "doc_id long, text string, ids string, id string, length int"


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def odd_texts(prose):
    rng = random.Random(3)
    mixed = ["".join(rng.choices(PARTS, k=rng.randint(0, 12))) for _ in range(1500)]
    return [*mixed, "", " ", prose(1, 5000), "ab" * 30_000]


def ids_of(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def rows(spark, texts):
    return spark.createDataFrame([(i, t, "own", "own", 7) for i, t in enumerate(texts)], SCHEMA)


@pytest.mark.parametrize("encoder", [library_encoder, lambda c: bpe._codec(c)[1]])
def test_pieces_give_the_ids_of_whole_texts(library, odd_texts, encoder):
    got = encoder(tokenizer_json()).encode(odd_texts)
    assert [np.frombuffer(x, "<u4").tolist() for x in got] == [ids_of(library, t) for t in odd_texts]


@pytest.mark.parametrize("encoder", [library_encoder, lambda c: bpe._codec(c)[1]])
def test_arrow_columns_are_encoded_in_parts(library, odd_texts, encoder, monkeypatch):
    monkeypatch.setattr(tokens, "BYTES_AT_ONCE", 2000)
    texts = [*odd_texts[:400], None, odd_texts[-2], None]
    found = encoder(tokenizer_json()).id_lists(pa.array(["before", *texts])[1:])
    assert found.to_pylist() == [ids_of(library, t) for t in texts]


def test_words_are_merged_to_unsigned_integers(library):
    words = ["a", "words", " together", "x" * 64, "longer" * 50]
    found = bpe.SegmentTreeBPE(tokenizer_json()).merge([w.encode() for w in words])
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [ids_of(library, w) for w in words]


def test_bpe_columns_round_trip(spark, library, odd_texts):
    df = rows(spark, [*odd_texts[:200], None])
    ids = df.select("text", bpe.encode_text(spark, F.col("text")).alias("out"))
    for r in ids.select("text", "out", bpe.decode_ids(spark, F.col("out")).alias("back")).collect():
        assert r.out == ids_of(library, r.text) and r.back == (r.text or "")


def test_ids_that_are_not_text_decode_like_the_library(library):
    codec = bpe.SegmentTreeBPE(tokenizer_json())
    rng = random.Random(5)
    for _ in range(300):
        ids = [rng.randrange(50_257) for _ in range(8)]
        found = codec.decode(pa.array([ids, None, []], pa.list_(pa.int32()))).to_pylist()
        assert found == [library.decode(ids, skip_special_tokens=False), None, ""]


def test_packing_covers_each_id_once_in_power_of_two_pieces(spark, library, odd_texts):
    texts = [*odd_texts[:100], None, odd_texts[-2], odd_texts[5], odd_texts[5]]
    pieces = packing.pack_documents(rows(spark, texts), longest=512).collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    by_doc = {}
    for p in pieces:
        assert p.length == len(p.ids) // 4 and p.length <= 512 and p.length & (p.length - 1) == 0 and p.offset == 0
        by_doc.setdefault(p.doc_id, []).append(p)
    for i, text in enumerate(texts):
        parts = sorted(by_doc[i], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in parts), "<u4").tolist()
        assert ids == [*ids_of(library, text), 1] and {p.doc_tokens for p in parts} == {len(ids)}
        assert [p.start for p in parts] == np.cumsum([0, *(p.length for p in parts)])[:-1].tolist()


def test_token_files_read_back_in_id_order(spark, library, odd_texts, tmp_dir):
    texts = [*odd_texts[:150], None, odd_texts[-2]]
    df = rows(spark, texts).repartition(5)
    files = token_files.write_token_files(df, f"{tmp_dir}/tokens", length=64)
    got = {r.id: r for r in token_files.read_documents(spark, files).collect()}
    start = 0
    for i, text in enumerate(texts):
        ids = [*ids_of(library, text), 2]
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (
            start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_token_file_is_random_access_and_masks_only_its_end(spark, tmp_dir, prose):
    [file] = token_files.write_token_files(rows(spark, [prose(2, 3000)]).coalesce(1), f"{tmp_dir}/one", length=64)
    table = pa.ipc.open_file(pa.memory_map(file.path)).read_all()
    mask = np.array(table.column("mask").to_pylist()).ravel()
    assert table.schema.field("ids").type.list_size == 64 and mask.sum() == file.tokens
    assert mask[:file.tokens].all()


def test_empty_tables(spark, tmp_dir):
    none = spark.createDataFrame([], SCHEMA)
    assert packing.pack_documents(none).count() == 0
    files = token_files.write_token_files(none, f"{tmp_dir}/none")
    assert files == [] and token_files.read_documents(spark, files).count() == 0


def test_longest_length_must_be_a_power_of_two(spark):
    with pytest.raises(ValueError):
        packing.pack_documents(spark.createDataFrame([], SCHEMA), longest=1000)
