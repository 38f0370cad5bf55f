"""Fast encoding of whole texts with published tokenizers.

Texts become arrays of token ids; every id stands for the bytes it was made
from, so ids can be measured in bytes and joined back to the text.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import sentencepiece
import tiktoken

from playlog.llm.bpe import Vocabulary

# The split of text into words that byte-level BPE vocabularies are made for,
# but for white space: there, the last character before a word belongs to it.
# Texts are cut at these places first, as looking ahead slows the matcher down.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
# Unicode's white space.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_BEFORE_LAST_SPACE = re.compile(f"(?<=[{_SPACE}])(?=[{_SPACE}][^{_SPACE}])")


class ByteLevelTokens:
    """Ids of a byte-level BPE tokenizer file in JSON.

    With ``specials`` the strings of special tokens in a text become their
    ids; without, they are text like any other."""

    def __init__(self, content: str, specials: bool) -> None:
        vocabulary = Vocabulary(content)
        spec = json.loads(content)["model"]
        raw, bounds = vocabulary.token_bytes.tobytes(), vocabulary.token_bounds
        merges = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in spec["merges"]]
        # The library ranks tokens in the order in which they are merged.
        ids = [*vocabulary.of_byte.tolist(), *(spec["vocab"][m] for m in merges)]
        ranks = {raw[bounds[i] : bounds[i + 1]]: rank for rank, i in enumerate(ids)}
        self.ids = np.array(ids, dtype=np.int64)
        self.token_bytes, self.token_bounds = vocabulary.token_bytes, bounds
        self.words = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.special = vocabulary.special if specials else {}
        self.split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def encode(self, text: str) -> np.ndarray:
        if self.split and any(s in text for s in self.special):
            parts = self.split.split(text)
            return np.concatenate([np.array([self.special[p]]) if i % 2 else self._ordinary(p) for i, p in enumerate(parts)])
        return self._ordinary(text)

    def _ordinary(self, text: str) -> np.ndarray:
        ranks = [np.array(self.words.encode_ordinary(part), dtype=np.int64) for part in _BEFORE_LAST_SPACE.split(text)]
        return self.ids[ranks[0] if len(ranks) == 1 else np.concatenate(ranks)]

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        return [self.encode(t) for t in texts]


class PieceTokens:
    """Ids of a sentence-piece model, which puts a space before each text."""

    def __init__(self, model: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        tokens = []
        for i in range(self.model.get_piece_size()):
            piece = self.model.id_to_piece(i)
            tokens.append(bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode())
        self.token_bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.token_bounds = np.cumsum([0, *map(len, tokens)])

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, dtype=np.int64) for ids in self.model.encode(texts, num_threads=1)]


@lru_cache(maxsize=2)
def byte_level_tokens(content: str, specials: bool) -> ByteLevelTokens:
    """The tokenizer of a file's content, built once per Python worker."""
    return ByteLevelTokens(content, specials)


@lru_cache(maxsize=2)
def piece_tokens(model: bytes) -> PieceTokens:
    return PieceTokens(model)
