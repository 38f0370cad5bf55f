"""Packing: an exact round trip of every document, full sequences, and the
sources' shares in each of them."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from playlog.llm import packing


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pieces_of(packed):
    """Pieces by document and by sequence, checked for gaps."""
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in packed.collect():
        ids = np.frombuffer(r["token_ids"], dtype="<u4").tolist()
        assert len(ids) == r["length"] > 0
        documents[r["doc_id"]].append((r["start"], ids, r["doc_tokens"]))
        sequences[r["sequence_id"]].append((r["offset"], len(ids), r["source"]))
    for members in sequences.values():
        members.sort()
        ends = np.cumsum([n for _, n, _ in members])
        assert [at for at, _, _ in members] == [0, *ends[:-1]]
    return documents, sequences


def joined(pieces):
    pieces.sort()
    ids = [x for _, part, _ in pieces for x in part]
    assert [at for at, _, _ in pieces] == np.cumsum([0, *(len(p) for _, p, _ in pieces[:-1])]).tolist()
    assert {n for _, _, n in pieces} == {len(ids)}
    return ids


def test_every_id_lies_in_one_piece(spark, tokenizer_file):
    # Made-up texts: empty, repeated, odd and very long ones.
    texts = [None, "", "<|endoftext|> x", "the same", "the same", "long " * 9000, "é你😀 " * 50, *(f"text {i} " * (i % 40) for i in range(300))]
    rows = [(i, t, None if i % 11 == 0 else f"s{i % 3}", 7) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, length long").repartition(5)
    found, sequences = pieces_of(packing.pack_sources(documents, tokenizer_file, window=128, packet=16))
    library = Tokenizer.from_file(tokenizer_file)
    expected = {i: [*library.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    assert {i: joined(p) for i, p in found.items()} == expected
    fills = [sum(n for _, n, _ in sequences[i]) for i in range(len(sequences))]
    assert set(fills[:-1]) == {128} and 0 < fills[-1] <= 128


def shares(sequences, source):
    return np.array([sum(n for _, n, s in sequences[i] if s == source) for i in range(len(sequences) - 1)])


def test_sequences_hold_the_sources_in_their_shares(spark, tokenizer_file):
    rows = [(i, "a b c d " * (5 + i % 90), "big" if i % 3 else "small") for i in range(2000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    _, sequences = pieces_of(packing.pack_sources(documents, tokenizer_file, window=512, packet=32))
    small = shares(sequences, "small")
    # At most a packet is owed at each end of a sequence.
    assert abs(small[:-1] - small.mean()).max() <= 2 * 32
    # What is owed is paid back: the running share never drifts.
    drift = np.cumsum(small[:-1]) - np.arange(1, len(small)) * small[:-1].mean()
    assert abs(drift).max() <= 4 * 32


def test_given_weights_hold_until_a_source_runs_dry(spark, tokenizer_file):
    rows = [(i, "a b c d " * 20, "big" if i % 4 else "small") for i in range(1600)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    packed = packing.pack_sources(documents, tokenizer_file, {"small": 0.5, "big": 0.5}, window=512, packet=32)
    documents_found, sequences = pieces_of(packed)
    small = shares(sequences, "small")
    dry = np.flatnonzero(small == 0)[0]
    assert abs(small[: dry - 1] - 256).max() <= 2 * 32
    assert (small[dry:] == 0).all() and len(documents_found) == 1600


def test_many_small_sources_and_one_word_documents(spark, tokenizer_file):
    rows = [(i, "x", f"s{i % 400}") for i in range(3000)]
    found, sequences = pieces_of(packing.pack_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), tokenizer_file))
    assert len(found) == 3000 and all(len(joined(p)) == 2 for p in found.values())
    assert len(sequences) == 3


def test_no_documents_no_pieces(spark, tokenizer_file):
    documents = spark.createDataFrame([], "doc_id long, text string, source string")
    assert packing.pack_sources(documents, tokenizer_file).count() == 0
    with pytest.raises(ValueError):
        packing.pack_sources(documents, tokenizer_file, window=100, packet=16)
