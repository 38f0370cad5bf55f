"""Alignment of two tokenizations, against a plain version per text."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playlog.llm import alignment, bpe


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain_alignment(texts, files):
    """Tokens, groups and links of every text with loops and sets."""
    a_model = Tokenizer.from_file(files[0])
    a_model.encode_special_tokens = True
    as_byte = bpe._byte_of_char()
    b_model = sentencepiece.SentencePieceProcessor(model_file=files[1])
    rows, counts = [], Counter()
    for text in texts:
        whole = (" " + text).encode() if text else b""
        a = [(i, bytes(as_byte[c] for c in a_model.id_to_token(i))) for i in a_model.encode(f" {text}", add_special_tokens=False).ids] if text else []
        b = []
        for i in b_model.encode(text or ""):
            piece = b_model.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if b_model.is_byte(i) else piece.replace("▁", " ").encode()))
        if b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            a, b = [], []
        groups, held = [], ([], [])
        sizes = [0, 0]
        left = (list(a), list(b))
        while left[0] or left[1]:
            side = 0 if sizes[0] <= sizes[1] and left[0] else 1
            i, token = left[side].pop(0)
            held[side].append(i)
            sizes[side] += len(token)
            if sizes[0] == sizes[1]:
                groups.append(held)
                held = ([], [])
        links = Counter((x, y) for g in groups for x in g[0] for y in g[1])
        counts.update(links.keys())
        rows.append((len(a), len(b), groups, links))
    highest = Counter()
    for (x, _), n in counts.items():
        highest[x] = max(highest[x], n)
    result = []
    for n_a, n_b, groups, links in rows:
        written = ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups)
        best = sum(k for p, k in links.items() if counts[p] == highest[p[0]])
        total = sum(k * counts[p] for p, k in links.items())
        digest = hashlib.sha256(written.encode()).hexdigest() if groups else ""
        result.append((n_a, n_b, len(groups), sum(links.values()), best, total, digest))
    return result


# Made-up texts: odd characters, special tokens' strings, long runs.
TEXTS = [
    None, "", " ", "x", "the same text", "the same text", "<|endoftext|> and </s><unk>", "ﬁ ½ 😀　x ▁y", "aéß " * 40, "1234567890" * 9,
    "\x00\x01\n\t \r\n", "don't I'll " * 30, "日本語のテキスト" * 20, "z" * 5000, " " * 3000, "Eauouon. Enpaeux leaux le ouè eauenaux! " * 50,
]


@pytest.mark.parametrize("common_pairs", [1 << 20, 40, 0])
def test_alignment_equals_a_plain_version(spark, files, common_pairs):
    rows = [(i if i != 3 else None, t, i) for i, t in enumerate(TEXTS)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, row long").repartition(3)
    found = alignment.align_tokens(documents, *files, common_pairs=common_pairs).collect()
    expected = plain_alignment(TEXTS, files)
    assert len(found) == len(TEXTS)
    assert {tuple(r) for r in found} == {(i if i != 3 else None, *e) for i, e in enumerate(expected)}


def test_no_documents_no_rows(spark, files):
    assert alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0


def test_crowded_groups_count_every_link(files, monkeypatch):
    monkeypatch.setattr(alignment, "CROWDED", 3)
    aligner = alignment.Aligner(open(files[0], encoding="utf-8").read(), open(files[1], "rb").read())
    columns = aligner.align(TEXTS[1:])
    monkeypatch.undo()
    assert columns == aligner.align(TEXTS[1:])


@given(st.lists(st.integers(0, 400), min_size=1, max_size=200), st.lists(st.integers(0, 400), min_size=1, max_size=200))
@settings(max_examples=200, deadline=None)
def test_galloping_finds_what_a_binary_search_finds(asked, held):
    asked, held = np.unique(asked), np.unique(held)
    assert alignment.gallop(asked, held).tolist() == np.searchsorted(held, asked).tolist()


def test_counts_stay_whole_when_a_task_passes_them_on_early(spark, files, monkeypatch):
    monkeypatch.setattr(alignment, "COUNTED_PAIRS", 4)
    import pyarrow as pa

    lists = [np.array(x, dtype="<i8").tobytes() for x in ([1, 2, 3], [2, 3, 4, 5, 6, 7], [1, 7], list(range(20)))]
    parts = [pa.RecordBatch.from_arrays([pa.array([x], pa.binary())], names=["pairs"]) for x in lists]
    total = Counter()
    for batch in alignment._count_pairs(iter(parts)):
        for key, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            total[key] += n
    assert total == Counter(k for x in lists for k in np.frombuffer(x, dtype="<i8").tolist())
