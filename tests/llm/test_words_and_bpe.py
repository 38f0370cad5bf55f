"""Word fingerprints, byte-level BPE and its transducer."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playlog.llm import bpe, lexicon, words

SPLIT = re.compile(r"[^\x20\x09-\x0D]+")


def lowered(text):
    return text.translate({c: c + 32 for c in range(65, 91)})


@given(st.lists(st.text(alphabet=" \n\tabAB\xa0éß.", max_size=40), min_size=1, max_size=6), st.sampled_from([5, 1 << 21]))
@settings(max_examples=150, deadline=None)
def test_words_are_told_apart_like_strings(texts, piece):
    before, words.PIECE_BYTES = words.PIECE_BYTES, piece
    try:
        prints, bounds, starts, ends = words.word_fingerprints(pa.array(texts))
    finally:
        words.PIECE_BYTES = before
    expected = [SPLIT.findall(lowered(t)) for t in texts]
    flat = [w for ws in expected for w in ws]
    assert np.diff(bounds).tolist() == [len(ws) for ws in expected]
    raw = "".join(texts).encode()
    assert [lowered(raw[a:b].decode()) for a, b in zip(starts, ends, strict=True)] == flat
    assert len(set(prints.tolist())) == len(set(flat))
    assert len(set(zip(prints.tolist(), flat, strict=True))) == len(set(flat))


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def vocabulary(tokenizer_file):
    return bpe.Vocabulary(open(tokenizer_file, encoding="utf-8").read())


ODD = ["", " ", "a" * 3000, "!" * 400, "<|endoftext|>x <|endoftext|>", "é你😀ß— it's I'll 12 345", "\r\n\t \x1c\x85 a", " " * 300 + "x"]


def test_encoding_equals_the_library(vocabulary, tokenizer_file):
    reference = Tokenizer.from_file(tokenizer_file)
    rng = np.random.default_rng(4)
    alphabet = list(" \n\taAbBeethsld'123.,!é你😀ß—") + ["<|endoftext|>", " the", "ing"]
    texts = ODD + ["".join(rng.choice(alphabet, rng.integers(1, 80))) for _ in range(3000)]
    ids = bpe.Encoder(vocabulary).encode(texts)
    assert ids.to_pylist() == [reference.encode(t, add_special_tokens=False).ids for t in texts]
    assert bpe.decode(vocabulary, ids.values.to_numpy(), ids.offsets.to_numpy()) == texts


def test_cut_characters_decode_as_the_library_does(vocabulary, tokenizer_file):
    reference = Tokenizer.from_file(tokenizer_file)
    ids = reference.encode("é你😀", add_special_tokens=False).ids[:-1]
    assert bpe.decode(vocabulary, np.array(ids), np.array([0, len(ids)])) == [reference.decode(ids, skip_special_tokens=False)]


def test_transducer_finds_its_words_only(tmp_path):
    held = [b"", b"a", b"ab", b"abc", b"tab", b"tabs", b"stab", "é".encode()]
    path = tmp_path / "lexicon"
    path.write_bytes(lexicon.build(held, [[i, i + 1] for i in range(len(held))]))
    found = lexicon.Lexicon(str(path))
    asked = [w.decode() for w in held] + ["b", "abcd", "ta", "stabs", "x"]
    place = found.find(*lexicon.words_to_bytes(asked))
    assert (place[len(held) :] == -1).all()
    for i, p in enumerate(place[: len(held)]):
        assert found.ids[found.id_bounds[p] : found.id_bounds[p + 1]].tolist() == [i, i + 1]


def test_shared_endings_are_stored_once():
    many = lexicon.build([f"{x}ational".encode() for x in "abcdefgh"], [[1]] * 8)
    one = lexicon.build([b"aational"], [[1]])
    assert len(many) - len(one) < 8 * 8 * 8


def test_documents_round_trip(spark, tokenizer_file):
    rows = [(i, t, "x") for i, t in enumerate([*ODD, None, "the same", "the same"])]
    documents = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    encoded = bpe.encode_documents(documents, tokenizer_file, lexicon_words=4)
    decoded = {r["doc_id"]: r["decoded"] for r in bpe.decode_documents(encoded, tokenizer_file).collect()}
    assert decoded == {i: t or "" for i, t, _ in rows}
    assert bpe.encode_documents(documents.limit(0), tokenizer_file).count() == 0
