"""Fast encoding against the tokenizers library."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from playlog.llm.byte_tokens import byte_level_tokens


@pytest.mark.parametrize("specials", [True, False])
def test_ids_equal_the_library(specials):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    library.encode_special_tokens = not specials
    tokens = byte_level_tokens(open(file, encoding="utf-8").read(), specials)
    rng = np.random.default_rng(1)
    # Made-up texts, mostly white space of all kinds.
    alphabet = [*" \n\t\r　\x85\xa0\x1caé'.1", " " * 9, "\n" * 10, "<|endoftext|>", "word", "'s"]
    texts = ["", "<|endoftext|>", *("".join(rng.choice(alphabet, rng.integers(1, 60))) for _ in range(5000))]
    assert [tokens.encode(t).tolist() for t in texts] == [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert len(tokens.encode(" " * 3_000_000 + "x")) > 1
